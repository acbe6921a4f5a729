"""Quantiles of groups too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    explode,
    floor,
    lit,
    map_from_arrays,
    nanvl,
    percentile_approx,
    try_divide,
    when,
)

from jornada.operators.joins import null_safe_join
from jornada.session import materialize

WEIGHT = "_weight"

_MAX_SORTED = 50_000


def quantile(q: float, value_at_rank: Callable[[Column], Column]) -> Column:
    """Compute quantile ``q`` of ``n`` values by linear interpolation, given a lookup by zero-based rank."""
    position = q * (col("n") - 1)
    lower = value_at_rank(floor(position))
    upper = value_at_rank(ceil(position))
    return lower + (upper - lower) * (position - floor(position))


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count occurrences of each non-null value per group, reducing even very frequent values to one row."""
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias(WEIGHT))
    )


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    max_sorted: int = _MAX_SORTED,
) -> DataFrame:
    """Compute each group's ``n``, mean (``media``) and named quantiles from the output of ``value_counts``.

    Spark's ``percentile`` collects a group's values in one task. Instead, a group with more than ``max_sorted``
    distinct values is split into that many buckets, keeping only those that contain a target rank. This repeats
    until the buckets are small enough to sort, which takes one or two passes for any realistic group.
    """
    value = col(value_col).cast("double")
    weight = col(WEIGHT)
    rank_offset = col("_below")
    bucket_aggs = [
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
        count("*").alias("_distinct"),
    ]
    target_ranks = array(
        *(
            round_fn(q * (col("n") - 1))
            for q in quantiles.values()
            for round_fn in (floor, ceil)
        )
    )

    def contains_rank(rank: Column) -> Column:
        return rank.between(rank_offset, rank_offset + weight - 1)

    def get_bucket_values(buckets: DataFrame) -> DataFrame:
        return null_safe_join(counts, buckets, keys).filter(
            value.between(col("_low"), col("_high"))
        )

    def filter_to_target_ranks(sub_buckets: DataFrame, order_col: str) -> DataFrame:
        """Keep the sub-buckets that contain a target rank; ``_below`` counts the group's values before each."""
        cumulative_weight = F.sum(weight).over(
            Window.partitionBy(*keys, "_below").orderBy(order_col)
        )
        return sub_buckets.withColumn(
            "_below", rank_offset + cumulative_weight - weight
        ).filter(exists(target_ranks, contains_rank))

    group_aggs = [
        F.sum(weight).alias("n"),
        (F.sum(weight * value) / F.sum(weight)).alias("media"),
    ]
    buckets = materialize(
        counts.groupBy(*keys).agg(*group_aggs, lit(0).alias("_below"), *bucket_aggs)
    )
    while not buckets.filter(
        (col("_distinct") > max_sorted) & (col("_low") < col("_high"))
    ).isEmpty():
        grouped = get_bucket_values(buckets).groupBy(
            *keys,
            "n",
            "media",
            "_below",
            _bucket_index(value, max_sorted).alias("_part"),
        )
        buckets = materialize(
            filter_to_target_ranks(
                grouped.agg(*bucket_aggs, F.sum(weight).alias(WEIGHT)), "_part"
            ).drop("_part", WEIGHT)
        )

    def value_at_rank(rank: Column) -> Column:
        return F.max(when(contains_rank(rank), value))

    quantile_aggs = [
        quantile(q, value_at_rank).alias(name) for name, q in quantiles.items()
    ]
    return (
        filter_to_target_ranks(get_bucket_values(buckets), value_col)
        .groupBy(*keys, "n", "media")
        .agg(*quantile_aggs)
    )


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate percentiles with a mergeable sketch, returning one row per group and ``percentil``.

    ``valor`` is accurate to within ``rank_error`` * n ranks.
    """
    estimates = percentile_approx(
        value_col,
        [percentile / 100 for percentile in percentiles],
        round(1 / rank_error),
    )
    return (
        df.groupBy(*keys)
        .agg(
            count(value_col).alias("n"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("_estimates"),
        )
        .select(*keys, "n", explode("_estimates").alias("percentil", "valor"))
        .select(*keys, "percentil", "n", "valor")
    )


def _bucket_index(value: Column, n_buckets: int) -> Column:
    """Return a value's equal-width sub-bucket index. The min and max get their own, so every split makes progress."""
    low, high = col("_low"), col("_high")
    fraction = nanvl(try_divide(value - low, high - low), lit(0.0))
    return (
        when(value == low, -1)
        .when(value == high, n_buckets + 1)
        .otherwise(floor(fraction * n_buckets))
    )
