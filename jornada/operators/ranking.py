"""Deduplication, top-k selection and ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, min_by, row_number, struct
from pyspark.sql.types import BooleanType, DateType, NumericType

# Types that support hash aggregation, which avoids sorting the input.
_FIXED_WIDTH = (BooleanType, DateType, NumericType)


def keep_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the first row when sorted ascending by ``order_by``.

    ``count_as`` names an optional column for each key's original row count.

    The ``order_by`` columns must be non-null and uniquely order a key's distinct rows. This uses an aggregate
    rather than a window, so duplicates are reduced map-side before the shuffle.
    """
    value_fields = [field for field in df.schema if field.name not in keys]
    if len(order_by) == 1 and all(
        isinstance(field.dataType, _FIXED_WIDTH) for field in value_fields
    ):
        first_values = [
            min_by(field.name, order_by[0]).alias(field.name) for field in value_fields
        ]
    else:
        first_row = F.min(
            struct(
                *order_by,
                *(field.name for field in value_fields if field.name not in order_by)
            )
        )
        first_values = [
            first_row[field.name].alias(field.name) for field in value_fields
        ]
    count_aggs = {count_as: count("*").alias(count_as)} if count_as else {}
    return (
        df.groupBy(*keys)
        .agg(*first_values, *count_aggs.values())
        .select(*df.columns, *count_aggs)
    )


def top_rows(
    df: DataFrame, k: int, order_by: Sequence[Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows overall or per key, with the row number in ``puesto``.

    In both cases Spark keeps only each task's top ``k`` rows (per key) before the shuffle.
    """
    candidates = df if keys else df.orderBy(*order_by).limit(k)
    ranked = candidates.withColumn(
        "puesto", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col("puesto") <= k)


def descending_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Rank the distinct non-null values per key. ``puesto`` is one plus the number of rows with a higher value."""
    counts = df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    running_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(desc(value_col))
    )
    return counts.select(
        *keys, value_col, (running_count - col("count") + 1).cast("int").alias("puesto")
    )
