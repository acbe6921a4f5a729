"""Filters, deduplication and key lookups for the survey's person records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan

from jornada.domain import SURVEY_YEARS
from jornada.functions.labels import department_code
from jornada.functions.periods import first_of_month
from jornada.operators.joins import lookup_join

# Codes for ``condicion`` (labour status) and ``cotiza`` (employment type).
EMPLOYED, UNEMPLOYED, INACTIVE = 1, 2, 3
FORMAL, INFORMAL = 1, 2

WORKING_AGE = 15


def in_year_folder(years: Sequence[int] = SURVEY_YEARS) -> Column:
    """Match records in the folders for ``years``, excluding other folders such as incomplete downloads."""
    return col("carpeta").isin(*map(str, years))


def has_valid_month() -> Column:
    return col("mes").between(1, 12)


def survey_year() -> Column:
    return col("carpeta").try_cast("int")


def survey_month() -> Column:
    return first_of_month(survey_year(), col("mes"))


def is_positive(column_name: str) -> Column:
    return (col(column_name) > 0) & ~isnan(column_name)


def deduplicate_persons(
    records: DataFrame, *columns: Column | str, years: Sequence[int] = SURVEY_YEARS
) -> DataFrame:
    """Return one row per person in the yearly folders, with ``persona_id`` and the given columns.

    Records that share an id are exact duplicates. Pruning columns first keeps the shuffle small, and
    ``distinct`` deduplicates within each partition before the shuffle.
    """
    return (
        records.filter(in_year_folder(years)).select("persona_id", *columns).distinct()
    )


def with_department(records: DataFrame, departments: DataFrame) -> DataFrame:
    """Look up ``id_departamento`` from each record's ``dpto``; null if the code is unknown."""
    records_with_code = records.withColumn("codigo_dane", department_code(col("dpto")))
    department_lookup = departments.select("codigo_dane", "id_departamento")
    return lookup_join(
        records_with_code,
        department_lookup,
        ["codigo_dane"],
        first_by="id_departamento",
    ).drop("codigo_dane")
