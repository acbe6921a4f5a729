"""Forecast short, noisy series that may have gaps, using a level plus month effects with shrinkage.

Each calendar month's mean deviation is weighted by how consistent the seasonality is across years. Per-series
variances are shrunk towards the pooled variances, so even a series with one observation gets a forecast and a
standard error. The model is fitted with aggregations only.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    map_from_entries,
    month,
    sqrt,
    struct,
    try_divide,
    var_pop,
    zeroifnull,
)

from jornada.domain import MONTH
from jornada.functions.periods import months_after

# Weight of the pooled variance prior, expressed as months of a series' own data.
_POOLED_WEIGHT = 1.0


def forecast(
    df: DataFrame, key: str, value_col: str, horizon: int, sampling_variance: Column
) -> DataFrame:
    """Return the ``forecast`` and its standard error (``spread``) for the next ``horizon`` months of each series.

    Expects one non-null value per key and month. ``sampling_variance`` is the fallback for the pooled variance
    when no series has the two months needed to estimate it.
    """
    series_window = Window.partitionBy(key)
    level = F.sum(col("size") * col("mean")).over(series_window) / F.sum("size").over(
        series_window
    )
    effect = col("mean") - col("level")
    estimate = struct("size", effect.alias("effect"))
    series_stats = (
        df.groupBy(key, month(MONTH).alias("month"))
        .agg(
            count("*").alias("size"),
            avg(value_col).alias("mean"),
            (var_pop(value_col) * count("*")).alias("squares"),
            avg(sampling_variance).alias("sampling"),
            F.max(MONTH).alias("last"),
        )
        .withColumn("level", level)
        .groupBy(key, "level")
        .agg(
            F.sum("size").alias("n"),
            F.sum("squares").alias("noise_squares"),
            F.sum(col("size") - 1).alias("noise_freedom"),
            F.sum(col("squares") + col("size") * effect**2).alias("total_squares"),
            (F.sum("size") - 1).alias("total_freedom"),
            avg("sampling").alias("sampling"),
            F.max("last").alias("last"),
            map_from_entries(collect_list(struct("month", estimate))).alias("months"),
        )
    )

    def pooled_variance(component: str) -> Column:
        return try_divide(F.sum(f"{component}_squares"), F.sum(f"{component}_freedom"))

    def shrunk_variance(component: str) -> Column:
        prior = coalesce(col(f"pooled.{component}"), "pooled.total", "sampling")
        return (col(f"{component}_squares") + _POOLED_WEIGHT * prior) / (
            col(f"{component}_freedom") + _POOLED_WEIGHT
        )

    pooled_stats = series_stats.agg(
        struct(
            *(
                pooled_variance(component).alias(component)
                for component in ("noise", "total")
            )
        )
    )
    noise_var = shrunk_variance("noise")
    total_var = shrunk_variance("total")
    # Treat variance as seasonal only beyond two standard errors of the noise, which are large with two years of data.
    noise_std_error = noise_var * sqrt(2 / (col("noise_freedom") + _POOLED_WEIGHT))
    seasonal_var = greatest(total_var - noise_var - 2 * noise_std_error, lit(0.0))
    month_stats = col("months")[month(MONTH)]
    effect_weight = zeroifnull(
        try_divide(
            month_stats["size"] * seasonal_var,
            month_stats["size"] * seasonal_var + noise_var,
        )
    )
    return (
        series_stats.withColumn("pooled", pooled_stats.scalar())
        .withColumn(MONTH, explode(months_after("last", horizon)))
        .select(
            key,
            MONTH,
            (col("level") + effect_weight * zeroifnull(month_stats["effect"])).alias(
                "forecast"
            ),
            sqrt(total_var - effect_weight * seasonal_var + total_var / col("n")).alias(
                "spread"
            ),
        )
    )
