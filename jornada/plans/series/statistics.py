"""Descriptive statistics for each territory's valid monthly rates, or for a single series."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, month

from jornada.domain import MONTH, RATES, TERRITORY, UNEMPLOYMENT
from jornada.functions.periods import month_label
from jornada.operators.summaries import correlation_matrix, describe_series, histogram
from jornada.plans.series.monthly import (
    unpivot_rates,
    nullify_out_of_range_rates,
    read_deduplicated_rates,
)
from jornada.session import run_concurrently
from jornada.sources.outputs import Output


def monthly_profile(rates: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        rates.filter(col(UNEMPLOYMENT).isNotNull())
        .groupBy(*keys, month(MONTH).alias("mes"))
        .agg(count("*").alias("n"), avg(UNEMPLOYMENT).alias("td_promedio"))
        .select(
            *keys, "mes", month_label(col("mes")).alias("etiqueta"), "n", "td_promedio"
        )
    )


def rate_summaries(rates: DataFrame, keys: Sequence[str]) -> DataFrame:
    return describe_series(
        unpivot_rates(rates, keys=keys), [*keys, "indicador"], "valor", MONTH
    )


def rate_correlations(rates: DataFrame, keys: Sequence[str]) -> DataFrame:
    return correlation_matrix(rates, keys, RATES).select(
        *keys,
        col("a").alias("indicador_a"),
        col("b").alias("indicador_b"),
        "n",
        F.round("r", 6).alias("r"),
    )


def rate_histograms(rates: DataFrame, keys: Sequence[str]) -> DataFrame:
    return histogram(unpivot_rates(rates, keys=keys), [*keys, "indicador"], "valor")


_REPORTS = {
    "summary": rate_summaries,
    "histogram": rate_histograms,
    "correlation": rate_correlations,
    "monthly_profile": monthly_profile,
}


def publish_statistics(
    rates: DataFrame, output: Output, folder: str, keys: Sequence[str] = ()
) -> dict[str, str]:
    """Write all four reports as CSV and return their paths. If ``keys`` is empty, all rows are treated as one series."""
    write_tasks = (
        partial(output.csv, f"{folder}/{name}", build_report(rates, keys))
        for name, build_report in _REPORTS.items()
    )
    return {
        name: export.path
        for name, export in zip(_REPORTS, run_concurrently(output.spark, *write_tasks))
    }


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average unemployment by calendar month, to show each territory's seasonal pattern."""
    return monthly_profile(_read_valid_rates(spark, data_dir), [TERRITORY])


def rates_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each rate: count, mean, standard deviation, quartiles, min, max and latest value."""
    return rate_summaries(_read_valid_rates(spark, data_dir), [TERRITORY])


def rates_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the three rates, using the months in which both values are non-null."""
    return rate_correlations(_read_valid_rates(spark, data_dir), [TERRITORY])


def rates_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each rate with ten equal-width bins."""
    return rate_histograms(_read_valid_rates(spark, data_dir), [TERRITORY])


def _read_valid_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullify_out_of_range_rates(read_deduplicated_rates(spark, data_dir))
