"""Labour-market rates estimated from the person records and their weights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, count, explode, lit, when

from jornada.domain import (
    EMPLOYMENT,
    INFORMALITY,
    MONTH,
    PARTICIPATION,
    SURVEY_YEARS,
    TOTAL,
    UNEMPLOYMENT,
)
from jornada.functions.labels import SEXES, ZONES, code_label
from jornada.functions.numbers import percent
from jornada.plans.microdata import people
from jornada.plans.microdata.people import (
    EMPLOYED,
    FORMAL,
    INACTIVE,
    INFORMAL,
    UNEMPLOYED,
)
from jornada.sources.inputs import read_table

DEPARTMENT_ID = "id_departamento"
_TOTAL_COLUMNS = ("personas", "poblacion", "ocupados", "desocupados")


def compute_labour_totals(
    records: DataFrame, departments: DataFrame, years: Sequence[int] = SURVEY_YEARS
) -> DataFrame:
    """Run ``compute_monthly_totals`` by department, sex and zone."""
    totals = compute_monthly_totals(
        people.with_department(records, departments),
        years,
        DEPARTMENT_ID,
        "p6020",
        "clase",
    )
    return totals.withColumns(
        {
            "sexo": code_label(col("p6020"), SEXES),
            "zona": code_label(col("clase"), ZONES),
        }
    )


def compute_monthly_totals(
    records: DataFrame, years: Sequence[int], *dimensions: str
) -> DataFrame:
    """Compute respondent counts and weighted population, employed and unemployed totals by month and ``dimensions``."""
    valid_records = records.filter(
        col("condicion").isin(EMPLOYED, UNEMPLOYED, INACTIVE)
    )
    return (
        _select_weighted_adults(valid_records, years, *dimensions, "condicion")
        .groupBy(MONTH, *dimensions)
        .agg(
            count("*").alias("personas"),
            F.sum("fex").alias("poblacion"),
            _sum_weights_if(col("condicion") == EMPLOYED).alias("ocupados"),
            _sum_weights_if(col("condicion") == UNEMPLOYED).alias("desocupados"),
        )
    )


def compute_labour_rates(totals: DataFrame, *keys: str) -> DataFrame:
    """Sum the labour totals by ``keys`` and derive the unemployment, employment and participation rates."""
    labour_force = col("ocupados") + col("desocupados")
    return (
        totals.groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
        .select(
            *keys,
            "personas",
            "poblacion",
            percent("desocupados", labour_force).alias(UNEMPLOYMENT),
            percent("ocupados", "poblacion").alias(EMPLOYMENT),
            percent(labour_force, "poblacion").alias(PARTICIPATION),
        )
    )


def survey_labour_rates(
    spark: SparkSession, data_dir: str, years: Sequence[int] = SURVEY_YEARS
) -> DataFrame:
    """Estimate labour rates by month, department, sex and zone, with 'Total' rows for sex and zone.

    Totals are rolled up from the finest grain, so the person records are aggregated only once.
    """
    records, departments = (
        read_table(spark, data_dir, name) for name in ("survey_persons", "departments")
    )
    totals = compute_labour_totals(records, departments, years)
    for dimension in ("sexo", "zona"):
        totals = totals.withColumn(dimension, explode(array(dimension, lit(TOTAL))))
    return compute_labour_rates(totals, MONTH, DEPARTMENT_ID, "sexo", "zona")


def survey_informality_moving_quarter(
    spark: SparkSession, data_dir: str, years: Sequence[int] = SURVEY_YEARS
) -> DataFrame:
    """Estimate informality per department, pooling records over a centred three-month window."""
    workers = read_table(spark, data_dir, "survey_persons").filter(
        (col("condicion") == EMPLOYED) & col("cotiza").isin(FORMAL, INFORMAL)
    )
    workers_with_department = people.with_department(
        workers, read_table(spark, data_dir, "departments")
    )
    monthly_totals = (
        _select_weighted_adults(workers_with_department, years, DEPARTMENT_ID, "cotiza")
        .filter(col(DEPARTMENT_ID).isNotNull())
        .groupBy(DEPARTMENT_ID, MONTH)
        .agg(
            count("*").alias("personas"),
            F.sum("fex").alias("ocupados"),
            _sum_weights_if(col("cotiza") == INFORMAL).alias("informales"),
        )
    )
    centre_months = array(*(add_months(MONTH, offset) for offset in (-1, 0, 1)))
    return (
        monthly_totals.withColumn(MONTH, explode(centre_months))
        .filter(col(MONTH).between(f"{min(years)}-02-01", f"{max(years)}-11-01"))
        .groupBy(DEPARTMENT_ID, MONTH)
        .agg(
            F.sum("personas").alias("personas"),
            count("*").cast("int").alias("meses"),
            percent(F.sum("informales"), F.sum("ocupados")).alias(INFORMALITY),
        )
    )


def _select_weighted_adults(
    records: DataFrame, years: Sequence[int], *columns: str
) -> DataFrame:
    adults = records.filter(
        people.has_valid_month()
        & (col("p6040") >= people.WORKING_AGE)
        & people.is_positive("fex")
    )
    return people.deduplicate_persons(
        adults, people.survey_month().alias(MONTH), "fex", *columns, years=years
    )


def _sum_weights_if(condition: Column) -> Column:
    return F.sum(when(condition, col("fex")).otherwise(0.0))
