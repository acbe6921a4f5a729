"""National time series of monthly labour rates, computed from all survey records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from jornada.domain import (
    MONTH,
    RATES,
    SURVEY_HISTORY_YEARS,
    SURVEY_YEARS,
    UNEMPLOYMENT,
)
from jornada.operators.series import change_over_twelve_rows, lags, moving_means
from jornada.plans.microdata.labour_rates import (
    compute_labour_rates,
    compute_monthly_totals,
)
from jornada.plans.series.features import LAGS, MOVING_AVERAGE_WINDOWS
from jornada.plans.series.statistics import publish_statistics
from jornada.session import materialize
from jornada.sources.inputs import read_table
from jornada.sources.outputs import Output

_YEARS_BY_TABLE = {
    "survey_history": SURVEY_HISTORY_YEARS,
    "survey_persons": SURVEY_YEARS,
}


def with_unemployment_features(series: DataFrame, *keys: str) -> DataFrame:
    """Add unemployment's year-over-year change, lags and moving averages. Without keys, all rows form one series."""
    return series.select(
        "*",
        change_over_twelve_rows(UNEMPLOYMENT, keys).alias("variacion_anual_td"),
        *lags(UNEMPLOYMENT, keys, LAGS),
        *moving_means(UNEMPLOYMENT, keys, MOVING_AVERAGE_WINDOWS),
    )


def survey_national_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the national monthly rates from five years of person records, and report their statistics.

    The records are aggregated to one row per month before any sorting.
    """
    output = Output(spark, output_dir)
    totals = (
        compute_monthly_totals(read_table(spark, data_dir, name), years)
        for name, years in _YEARS_BY_TABLE.items()
    )
    rates = compute_labour_rates(reduce(DataFrame.union, totals), MONTH).select(
        MONTH, "personas", *RATES
    )
    series = materialize(with_unemployment_features(rates))
    export = output.csv("primary/national_series", series)
    reports = publish_statistics(series, output, "reports/national_series")
    output.report(
        "survey_national_series", months=export.count, csv=export.path, **reports
    )
    return series
