"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from jornada.operators.ranking import keep_first_per_key

MAX_BROADCAST_ROWS = 100_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that null keys match, as in ``groupBy``, and hot keys in ``left`` can be split.

    Adaptive query execution (AQE) splits a skewed partition only when both sides read directly from a shuffle.
    A regular join to a per-key aggregate reuses the aggregate's partitioning, which disables skew handling;
    a null-safe join forces a new shuffle and keeps it enabled. A side found to be small is still broadcast.

    If ``keys`` is empty, all rows form one group and ``right`` must be its global aggregate.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " and ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
        or "true"
    )
    right = right.withColumnsRenamed(key_aliases) if keys else broadcast(right)
    return left.join(right, condition, how).drop(*key_aliases.values())


def lookup_join(
    df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    first_by: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a dimension table, preserving the row count by using the match with the lowest ``first_by``.

    The dimension's row count is checked first. A small dimension is broadcast to avoid shuffling ``df``.
    """
    lookup_df = keep_first_per_key(
        dimension_df.dropna(subset=list(keys)), keys, [first_by]
    )
    if dimension_df.offset(max_broadcast_rows).isEmpty():
        return df.join(broadcast(lookup_df), list(keys), "left")
    return null_safe_join(df, lookup_df, keys, "left")
