"""Compare the monthly unemployment series with yearly rates from an external source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when, year

from jornada.domain import MONTH, TERRITORY, UNEMPLOYMENT
from jornada.functions.labels import traffic_light
from jornada.functions.numbers import nan_to_null, round_float_noise
from jornada.operators.summaries import moments
from jornada.operators.variance import anova_table, one_way_anova, tukey_comparisons
from jornada.plans.series.monthly import (
    read_unemployment_series,
    build_unemployment_series,
)
from jornada.sources.inputs import read_table

# Inclusive year ranges for the external source and for each period of the monthly series compared with it.
EXTERNAL_YEARS = (2015, 2024)
SERIES_PERIODS = ((2023, 2024), (2025, 2026))


def build_comparison_groups(
    external_rates: DataFrame, raw_rates: DataFrame
) -> DataFrame:
    """Label each territory's rates (``tasa``) with a group (``grupo``): 'externa' or a period of the series."""
    yearly_rates = _aggregate_yearly_rates(external_rates).filter(
        col("anio").between(*EXTERNAL_YEARS) & col("tasa").isNotNull()
    )
    in_periods = col(MONTH).between(
        f"{SERIES_PERIODS[0][0]}-01-01", f"{SERIES_PERIODS[-1][1]}-12-31"
    )
    period = coalesce(
        *(
            when(year(MONTH).between(first, last), f"serie_{first}_{last}")
            for first, last in SERIES_PERIODS
        )
    )
    monthly_series = build_unemployment_series(raw_rates.filter(in_periods))
    return yearly_rates.select(
        TERRITORY, lit("externa").alias("grupo"), "tasa"
    ).unionByName(
        monthly_series.select(
            TERRITORY, period.alias("grupo"), col(UNEMPLOYMENT).alias("tasa")
        )
    )


def source_comparison_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the external source and the series' two recent periods, using the population standard deviation."""
    return (
        _read_values(spark, data_dir)
        .groupBy(TERRITORY, "grupo")
        .agg(*moments("tasa", population=True))
    )


def source_comparison_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the one-way ANOVA table that tests whether the external source and the two periods differ."""
    anova_results = one_way_anova(
        _read_values(spark, data_dir), [TERRITORY], "grupo", "tasa"
    )
    return anova_table(anova_results.withColumn("p", F.round("p", 4)), [TERRITORY])


def source_comparison_tukey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise Tukey comparisons of mean unemployment across the external source and the two periods."""
    return tukey_comparisons(
        _read_values(spark, data_dir), [TERRITORY], "grupo", "tasa"
    ).select(
        TERRITORY,
        "grupo_a",
        "grupo_b",
        "n_a",
        "n_b",
        F.round(round_float_noise("diferencia"), 6).alias("diferencia"),
        "p_ajustada",
        "significativo",
    )


def external_rate_traffic_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the external yearly rates as red, yellow or green, and join the yearly mean of each territory's series."""
    yearly_means = (
        read_unemployment_series(spark, data_dir)
        .groupBy(TERRITORY, year(MONTH).alias("anio"))
        .agg(count("*").alias("meses"), avg(UNEMPLOYMENT).alias("td_promedio"))
    )
    return (
        _aggregate_yearly_rates(read_table(spark, data_dir, "external_rates"))
        .withColumn("semaforo", traffic_light(col("tasa")))
        .join(yearly_means, [TERRITORY, "anio"], "left")
        .fillna({"meses": 0})
    )


def _aggregate_yearly_rates(external_rates: DataFrame) -> DataFrame:
    return external_rates.groupBy(TERRITORY, "anio").agg(
        F.max(nan_to_null("tasa")).alias("tasa")
    )


def _read_values(spark: SparkSession, data_dir: str) -> DataFrame:
    external_rates, raw_rates = (
        read_table(spark, data_dir, name)
        for name in ("external_rates", "monthly_rates")
    )
    return build_comparison_groups(external_rates, raw_rates)
