"""Extract a bulletin's three national rates from its text, falling back to its tables."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
)

from jornada.domain import (
    EMPLOYMENT,
    MONTH,
    MONTH_NAMES,
    PARTICIPATION,
    RATE_RANGES,
    RATES,
    TERRITORY,
    UNEMPLOYMENT,
)
from jornada.functions.numbers import parse_decimal_comma
from jornada.functions.periods import first_of_month, month_of_name
from jornada.plans.lake.layout import is_pdf

BULLETIN_KEYS = (TERRITORY, "nombre")

# The national summary is on these pages. Later ones use the same wording for cities and other periods.
SUMMARY_PAGES = range(1, 6)

# Patterns for the bulletin file name, a rate such as '10,2', the text before each rate, and the national table row.
_FILE_NAME_PATTERN = (
    rf"(?iu)\Abol-GEIH-({'|'.join(MONTH_NAMES)})([0-9]{{4}})(?:\.pdf.*)?\.pdf\z"
)
_RATE_VALUE_PATTERN = r"([0-9]{1,2}[,.][0-9])"
_RATE_PREFIX_PATTERNS = {
    UNEMPLOYMENT: r"(?:desocupaci[oó]n|desempleo)\s+del\s+total\s+nacional\s+fue\s+",
    EMPLOYMENT: r"tasa\s+de\s+ocupaci[oó]n\s+(?:fue|en)\s+",
    PARTICIPATION: r"participaci[oó]n\s+se\s+ubic[oó]\s+en\s+",
}
_NATIONAL_ROW_PATTERN = r"total\s*nacional"

# This flag makes non-breaking spaces match as whitespace. Text is lowercased once, which is much faster
# than running three case-insensitive searches.
_UNICODE_FLAG = "(?U)"


def parse_bulletin_month(file_name: Column) -> Column:
    """Parse the month from a bulletin file name, returning null if the name is invalid."""
    month, year = (
        regexp_extract(file_name, _FILE_NAME_PATTERN, group) for group in (1, 2)
    )
    return first_of_month(nullif(year, lit("")).cast("int"), month_of_name(month))


def extract_rates(pages: DataFrame) -> DataFrame:
    """Return one row per PDF with its month, rates (null if rejected) and extraction status (``resultado``).

    The status is 'texto' or 'tabla' for the source with all three rates in range, 'sin_datos' if neither has them,
    or 'nombre_invalido' if the file name has no valid month. Each summary page has its own aggregate expression,
    so duplicate pages are merged before the shuffle. The content of later pages is nulled first; their rows
    are kept only so that every file appears in the result.
    """
    page = col("pagina")
    page_texts = [F.max(when(page == number, col("texto"))) for number in SUMMARY_PAGES]
    table_rates = [
        F.max(when(page == number, col("from_table"))) for number in SUMMARY_PAGES
    ]
    bulletins = (
        pages.filter(is_pdf())
        .withColumns(
            {
                name: when(page.isin(*SUMMARY_PAGES), col(name))
                for name in ("texto", "filas_tabla")
            }
        )
        .withColumn("from_table", _extract_rates_from_table(col("filas_tabla")))
        .groupBy(*BULLETIN_KEYS)
        .agg(
            lower(concat_ws("\n", *page_texts)).alias("prose"),
            coalesce(*table_rates).alias("from_table"),
        )
        .withColumns(
            {
                "from_prose": _extract_rates_from_text(col("prose")),
                MONTH: parse_bulletin_month(col("nombre")),
            }
        )
    )
    status_expr = (
        when(col(MONTH).isNull(), "nombre_invalido")
        .when(_all_rates_in_range(col("from_prose")), "texto")
        .when(col("from_table").isNotNull(), "tabla")
        .otherwise("sin_datos")
    )
    status = col("resultado")
    rates = when(status == "texto", col("from_prose")).when(
        status == "tabla", col("from_table")
    )
    return bulletins.withColumn("resultado", status_expr).select(
        *BULLETIN_KEYS,
        "resultado",
        MONTH,
        *(rates[index].alias(rate) for index, rate in enumerate(RATES)),
    )


def _extract_rates_from_text(text: Column) -> Column:
    """Return an array with the first value matched for each rate, or null where there is no match."""
    matches = array(
        *(
            regexp_extract(
                text,
                _UNICODE_FLAG + _RATE_PREFIX_PATTERNS[rate] + _RATE_VALUE_PATTERN,
                1,
            )
            for rate in RATES
        )
    )
    return transform(matches, parse_decimal_comma)


def _extract_rates_from_table(table_rows: Column) -> Column:
    """Return the rates from the first national row with a value in every rate's range.

    The ranges overlap, so one value may be used for two rates.
    """

    def extract_values(row: Column) -> Column:
        return transform(
            regexp_extract_all(row, lit(_RATE_VALUE_PATTERN), 1), parse_decimal_comma
        )

    def find_first_in_range(values: Column, bounds: tuple[float, float]) -> Column:
        return get(F.filter(values, lambda value: value.between(*bounds)), 0)

    national_values = transform(
        F.filter(
            table_rows,
            lambda row: lower(row).rlike(_UNICODE_FLAG + _NATIONAL_ROW_PATTERN),
        ),
        extract_values,
    )
    candidates = transform(
        national_values,
        lambda values: array(
            *(find_first_in_range(values, RATE_RANGES[r]) for r in RATES)
        ),
    )
    return get(F.filter(candidates, _all_rates_in_range), 0)


def _all_rates_in_range(rates: Column) -> Column:
    return reduce(
        operator.and_,
        (rates[index].between(*RATE_RANGES[rate]) for index, rate in enumerate(RATES)),
    )
