"""Reshape the cells of wide-format workbooks with two header rows into informality facts.

Row 10 of a sheet holds each year once, above its first column, and row 11 holds the moving-quarter labels.
Reshaping takes two joins: each value is joined to its row's label and to its column's month.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    explode,
    inline,
    last,
    left,
    lit,
    regexp_substr,
    row_number,
    struct,
    when,
    year,
)

from jornada.domain import (
    CALENDAR_YEARS,
    INFORMALITY,
    MONTH,
    NATIONAL,
    TERRITORY,
    TOTAL,
)
from jornada.functions.numbers import parse_rounded, parse_whole_part
from jornada.functions.periods import first_of_month, month_of_name
from jornada.functions.text import strip
from jornada.operators.ranking import keep_first_per_key
from jornada.sources.inputs import read_table

WORKBOOK_ID = "libro_id"
FACT_KEY = (TERRITORY, MONTH, "ciudad", "sexo")

# Workbook layout; row and column indexes are zero-based.
RATES_SHEET = "Prop informalidad"
FIRST_CITY_ROW = 12
SEX_SHEET, FIRST_SEX_ROW = "Sexo", 13
YEAR_ROW, QUARTER_ROW = 10, 11
SEX_LABELS = ("Hombres", "Mujeres")
# Row offset of each worker count from its sex label.
_WORKER_ROW_OFFSETS = {"ocupados_formal": 1, "ocupados_informal": 2}
_SHEET_KEY = (TERRITORY, WORKBOOK_ID, "sheet")


def parse_column_periods(cells: DataFrame) -> DataFrame:
    """Return each labelled column with its header year and its quarter's middle month (null if unparseable).

    A two-digit year in the label overrides the header year. Each window partition holds only one sheet's header.
    """
    row, text = col("row_idx"), strip("valor")
    label = col("etiqueta")
    forward_fill_window = Window.partitionBy(*_SHEET_KEY).orderBy("col_idx")
    label_year = 2000 + regexp_substr(label, lit(r"\b[0-9]{2}\b")).cast("int")
    quarter_start = first_of_month(
        coalesce(label_year, "anio_cabecera"), month_of_name(left(label, lit(3)))
    )
    return (
        cells.filter(row.isin(YEAR_ROW, QUARTER_ROW) & (col("col_idx") >= 1))
        .select(
            *_SHEET_KEY,
            "col_idx",
            when(row == QUARTER_ROW, text).alias("etiqueta"),
            last(
                when(row == YEAR_ROW, parse_whole_part(text).try_cast("int")),
                ignorenulls=True,
            )
            .over(forward_fill_window)
            .alias("anio_cabecera"),
        )
        .filter(label != "")
        .withColumn(MONTH, add_months(quarter_start, 1))
    )


def extract_rate_readings(
    cells: DataFrame, years: tuple[int, int] = CALENDAR_YEARS
) -> DataFrame:
    """Extract the informality rates from all workbooks, with their source row and column indexes."""
    values = _extract_labelled_values(cells.filter(col("sheet") == RATES_SHEET), years)
    return values.select(
        *FACT_KEY, col("figure").alias(INFORMALITY), WORKBOOK_ID, "row_idx", "col_idx"
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep one reading per ``FACT_KEY``, preferring the oldest edition, then the lowest row and column index."""
    return keep_first_per_key(
        readings, FACT_KEY, [WORKBOOK_ID, "row_idx", "col_idx"]
    ).drop("row_idx", "col_idx")


def build_informality_facts(
    cells: DataFrame, years: tuple[int, int] = CALENDAR_YEARS
) -> DataFrame:
    """Build city rates (``sexo`` 'Total') and national worker counts by sex, one row per ``FACT_KEY``.

    Worker rows are kept only if both the formal and informal counts are non-null and non-zero.
    """
    formal, informal = map(col, _WORKER_ROW_OFFSETS)
    measures = {
        name: when(col("measure") == name, col("figure"))
        for name in (INFORMALITY, *_WORKER_ROW_OFFSETS)
    }
    readings = (
        _extract_labelled_values(
            cells.filter(col("sheet").isin(RATES_SHEET, SEX_SHEET)), years
        )
        .groupBy(
            *FACT_KEY,
            WORKBOOK_ID,
            "sheet",
            "col_idx",
            col("label_row").alias("row_idx"),
        )
        .agg(*(F.max(value).alias(name) for name, value in measures.items()))
        .filter(col(INFORMALITY).isNotNull() | ((formal != 0) & (informal != 0)))
        .withColumn("ocupados_total", F.round(formal + informal, 1))
        .select(
            *FACT_KEY,
            INFORMALITY,
            "ocupados_total",
            *_WORKER_ROW_OFFSETS,
            WORKBOOK_ID,
            "row_idx",
            "col_idx",
        )
    )
    return deduplicate_readings(readings)


def sheet_header_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each workbook column to its month, and flag columns that duplicate an earlier column's month."""
    cells = read_table(spark, data_dir, "sheet_cells").filter(
        col("sheet").isin(RATES_SHEET, SEX_SHEET)
    )
    occurrence = row_number().over(
        Window.partitionBy(*_SHEET_KEY, MONTH).orderBy("col_idx")
    )
    return (
        parse_column_periods(cells)
        .withColumn("repetida", col(MONTH).isNotNull() & (occurrence > 1))
        .drop(TERRITORY)
    )


def _extract_labelled_values(cells: DataFrame, years: tuple[int, int]) -> DataFrame:
    """Parse each numeric cell into ``figure`` and join it to its row's labels and its column's month."""
    text = strip("valor")
    value = when(col("sheet") == RATES_SHEET, parse_rounded(text, 2)).otherwise(
        parse_rounded(text, 1)
    )
    months = (
        parse_column_periods(cells)
        .filter(year(MONTH).between(*years))
        .select(*_SHEET_KEY, "col_idx", MONTH)
    )
    return (
        cells.filter((col("row_idx") >= FIRST_CITY_ROW) & (col("col_idx") >= 1))
        # Use explode so the value is parsed once; a filter on a plain projection would re-evaluate the expression.
        .select(
            *_SHEET_KEY, "row_idx", "col_idx", explode(array(value)).alias("figure")
        )
        .filter(col("figure").isNotNull())
        .join(_parse_row_labels(cells), [*_SHEET_KEY, "row_idx"])
        .join(months, [*_SHEET_KEY, "col_idx"])
    )


def _parse_row_labels(cells: DataFrame) -> DataFrame:
    """Return the ``ciudad``, ``sexo`` and ``measure`` of each data row, and the ``label_row`` they come from."""
    label = strip("valor")
    row = col("row_idx")
    sheet = col("sheet")

    def build_label(
        offset: int, city: Column | str, sex: Column | str, measure: str
    ) -> Column:
        fields = {
            "row_idx": row + offset,
            "ciudad": city,
            "sexo": sex,
            "measure": measure,
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    is_city = (sheet == RATES_SHEET) & (row >= FIRST_CITY_ROW) & ~label.isin("", "nan")
    is_sex = (sheet == SEX_SHEET) & (row >= FIRST_SEX_ROW) & label.isin(*SEX_LABELS)
    worker_labels = array(
        *(
            build_label(offset, NATIONAL, label, name)
            for name, offset in _WORKER_ROW_OFFSETS.items()
        )
    )
    row_labels = when(is_city, array(build_label(0, label, TOTAL, INFORMALITY))).when(
        is_sex, worker_labels
    )
    return cells.filter(col("col_idx") == 0).select(
        *_SHEET_KEY, row.alias("label_row"), inline(row_labels)
    )
