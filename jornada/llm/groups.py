"""Aggregation and join helpers for skewed keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from jornada.operators.joins import MAX_BROADCAST_ROWS, null_safe_join
from jornada.session import PARTITIONS_SETTING

SALT = "_salt"


def with_salt(df: DataFrame, *salt_by: str) -> DataFrame:
    """Add a salt column that distributes each key's rows across the shuffle partitions."""
    n_salts = int(df.sparkSession.conf.get(PARTITIONS_SETTING))
    return df.withColumn(SALT, pmod(xxhash64(*salt_by), lit(n_salts)))


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **aggs: tuple[Callable[..., Column], Column]
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without sending a whole group to one task.

    Each aggregate pairs ``F.sum``, ``F.min`` or ``F.max`` with a value. Groups are pre-aggregated by salt, so the
    window processes only one row per salt, and the result is joined back on key and salt.
    """
    salted = with_salt(df, salt_by)
    partials = salted.groupBy(key, SALT).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    merged = partials.withColumns(
        {
            name: agg_fn(name).over(Window.partitionBy(key))
            for name, (agg_fn, _) in aggs.items()
        }
    )
    return null_safe_join(salted, merged, [key, SALT]).drop(SALT)


def broadcast_if_small(
    keys: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a materialized table of join keys if it has at most ``max_rows`` rows. Triggers a count."""
    return broadcast(keys) if keys.count() <= max_rows else keys


def filter_documents(
    docs: DataFrame, doc_keys: DataFrame, keep: bool, row_key: Column | None = None
) -> DataFrame:
    """Keep or drop the rows of ``docs`` whose ``doc_id`` is in the materialized ``doc_keys``, preserving all columns.

    If ``row_key``, a hash of the evaluated content, is given, it must also match. This distinguishes rows with
    null or duplicate ids.
    """
    keys = broadcast_if_small(doc_keys.withColumnRenamed("doc_id", "listed_id"))
    join_condition = docs["doc_id"].eqNullSafe(keys["listed_id"])
    if row_key is not None:
        join_condition &= row_key == keys["row_key"]
    return docs.join(keys, join_condition, "left_semi" if keep else "left_anti")
