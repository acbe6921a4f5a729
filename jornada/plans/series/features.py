"""Feature engineering for the monthly series."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from jornada.domain import MONTH, RATES, TERRITORY, UNEMPLOYMENT
from jornada.operators import series
from jornada.plans.series import monthly
from jornada.sources.inputs import read_table

LAGS = (1, 2, 3, 12)
MOVING_AVERAGE_WINDOWS = (3, 6)


def with_rate_features(
    rates: DataFrame, build_features: Callable[[str], list[Column]]
) -> DataFrame:
    """Return one row per territory, month and rate (``indicador``), with its ``valor`` and feature columns.

    The window functions run before the unpivot, so they shuffle and sort a third as many rows.
    """
    feature_structs = {
        rate: struct(col(rate).alias("valor"), *build_features(rate)) for rate in RATES
    }
    return monthly.unpivot_rates(rates.withColumns(feature_structs)).select(
        TERRITORY, MONTH, "indicador", "valor.*"
    )


def rates_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rate's year-over-year change by row offset and by calendar month; the two differ after a gap."""
    return with_rate_features(
        monthly.read_deduplicated_rates(spark, data_dir),
        lambda rate: [
            series.change_over_twelve_rows(rate, [TERRITORY]).alias("var_filas"),
            series.change_over_calendar_year(rate, [TERRITORY]).alias("var_calendario"),
        ],
    )


def rates_lags_and_moving_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lags and trailing moving averages to every rate of every series, with no look-ahead."""
    return with_rate_features(
        monthly.read_deduplicated_rates(spark, data_dir),
        lambda rate: series.lags(rate, [TERRITORY], LAGS)
        + series.moving_means(rate, [TERRITORY], MOVING_AVERAGE_WINDOWS),
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unemployment features (lags, moving averages, YoY change, month indicators), dropping rows with nulls."""
    raw_rates = read_table(spark, data_dir, "monthly_rates")
    features = monthly.build_unemployment_series(raw_rates).select(
        "*",
        *series.lags(UNEMPLOYMENT, [TERRITORY], LAGS),
        *series.moving_means(UNEMPLOYMENT, [TERRITORY], MOVING_AVERAGE_WINDOWS),
        series.change_over_twelve_rows(UNEMPLOYMENT, [TERRITORY]).alias("var_anual"),
    )
    return series.with_month_indicators(
        features.dropna(), levels_from=monthly.filter_valid_unemployment(raw_rates)
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every month 'train' or 'test' under two strategies: an 80/20 split and a holdout of at least six months."""

    def label_split(train_size: Column) -> Column:
        return when(col("posicion") <= train_size, "train").otherwise("test")

    return series.with_positions(
        monthly.read_unemployment_series(spark, data_dir), [TERRITORY]
    ).select(
        "*",
        label_split(series.train_on_four_fifths(col("n"))).alias("conjunto_80"),
        label_split(series.holdout_train_size(col("n"))).alias("conjunto_min6"),
    )
