"""Training demand by occupation and skill level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    left,
    lit,
    zeroifnull,
)

from jornada.domain import ENROLMENT_COUNTS, LINE_ID, OCCUPATION, TERRITORY, UNKNOWN
from jornada.functions.numbers import parse_decimal, percent
from jornada.operators.joins import null_safe_join
from jornada.operators.ranking import top_rows
from jornada.plans.enrolments.cleaning import unpivot_by_year, clean_enrolments
from jornada.plans.warehouse.holdings import get_table_provider
from jornada.session import materialize
from jornada.sources.inputs import read_table

_LABEL_LENGTH = 30


def top_occupations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` raw occupation names by total enrolments across all territories and years."""
    totals = (
        unpivot_by_year(read_table(spark, data_dir, "enrolments"))
        .groupBy("ocupacion")
        .agg(F.sum("inscritos").alias("total"))
        .filter(col("total").isNotNull())
    )
    return top_rows(totals, k, [desc("total"), asc_nulls_last("ocupacion")]).select(
        "puesto", "ocupacion", "total"
    )


def top_enrolment_lines(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each territory's top ``k`` raw records by two-year total, for exploration before cleaning."""
    total = sum(
        zeroifnull(parse_decimal(column)) for column in ENROLMENT_COUNTS.values()
    )
    raw_enrolments = read_table(spark, data_dir, "enrolments").select(
        TERRITORY, LINE_ID, col(OCCUPATION).alias("ocupacion"), total.alias("total")
    )
    ranked = top_rows(raw_enrolments, k, [desc("total"), asc(LINE_ID)], [TERRITORY])
    return ranked.select(TERRITORY, "puesto", LINE_ID, "ocupacion", "total")


def occupation_year_comparison(
    spark: SparkSession, data_dir: str, k: int = 15
) -> DataFrame:
    """Compare enrolments between the two years for each territory's top ``k`` occupations."""
    earlier_count, later_count = (col(f"inscritos_{year}") for year in ENROLMENT_COUNTS)
    occupations = clean_enrolments(
        read_table(spark, data_dir, "enrolments")
    ).withColumn("total", earlier_count + later_count)
    return top_rows(occupations, k, [desc("total"), asc(LINE_ID)], [TERRITORY]).select(
        TERRITORY,
        "puesto",
        "ocupacion",
        left("ocupacion", lit(_LABEL_LENGTH)).alias("etiqueta"),
        earlier_count,
        later_count,
        "total",
        (later_count - earlier_count).alias("diferencia"),
    )


def compute_skill_level_shares(yearly_enrolments: DataFrame) -> DataFrame:
    """Aggregate ``unpivot_by_year`` output by territory, skill level and year, with each level's percentage share."""
    grouped = yearly_enrolments.groupBy(
        TERRITORY, coalesce("nivel", lit(UNKNOWN)).alias("nivel"), "anio"
    )
    level_totals = materialize(
        grouped.agg(
            count("*").alias("lineas"),
            zeroifnull(F.sum("inscritos")).alias("inscritos"),
        )
    )
    totals = level_totals.groupBy(TERRITORY, "anio").agg(
        F.sum("inscritos").alias("total")
    )
    return (
        null_safe_join(level_totals, totals, [TERRITORY, "anio"])
        .withColumn("pct", percent("inscritos", "total"))
        .drop("total")
    )


def enrolment_by_level(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate enrolments by skill level and year, with each level's share of the territory total."""
    return compute_skill_level_shares(
        get_table_provider(spark, data_dir, warehouse_dir).yearly_enrolments()
    )
