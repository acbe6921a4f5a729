"""Data quality metrics: missing values, duplicates, ordering and constraint violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    isnan,
    lag,
    lit,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from jornada.functions.numbers import percent
from jornada.operators.columns import stack
from jornada.operators.joins import null_safe_join
from jornada.operators.partitions import group_bounded

_LINES_PER_BLOCK = 65_536


def is_missing(df: DataFrame, name: str) -> Column:
    """Check whether a value is null or, depending on the column type, NaN or an empty string."""
    column = col(name)
    data_type = dict(df.dtypes)[name]
    if data_type == "string":
        return column.isNull() | (column == "")
    return (
        column.isNull() | isnan(column)
        if data_type in ("float", "double")
        else column.isNull()
    )


def exceeds_missing_threshold(missing_count: Column, total_count: Column) -> Column:
    """Check whether a column's missing values exceed the 20% alert threshold."""
    return missing_count * 5 > total_count


def missing_profile(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the row count, missing count, missing percentage and alert flag per key and column in one pass."""
    counts = df.groupBy(*keys).agg(
        count("*").alias("filas"),
        *(count_if(is_missing(df, name)).alias(name) for name in columns),
    )
    return counts.unpivot([*keys, "filas"], list(columns), "columna", "nulos").select(
        *keys,
        "columna",
        "filas",
        "nulos",
        percent("nulos", "filas").alias("pct_nulos"),
        exceeds_missing_threshold(col("nulos"), col("filas")).alias("alerta"),
    )


def duplicate_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count exact duplicate rows per key. Rows are compared by value, not by hash."""
    row_counts = group_bounded(df, df.columns, df.count()).agg(
        count("*").alias("_copies")
    )
    return row_counts.groupBy(*keys).agg(
        F.sum("_copies").alias("filas"),
        count("*").alias("distintas"),
        F.sum(col("_copies") - 1).alias("duplicados"),
        count_if(col("_copies") > 1).alias("filas_repetidas"),
        F.max("_copies").alias("max_copias"),
    )


def count_out_of_order_rows(
    df: DataFrame,
    keys: Sequence[str],
    line_col: str,
    value_col: str,
    block_size: int = _LINES_PER_BLOCK,
) -> DataFrame:
    """Count the rows per key whose value is lower than the previous row's by line number, as ``descensos``.

    Rows are compared within blocks of line numbers and then across block boundaries, so no single task
    sorts all the rows of a large key.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(line_col)
    block_stats = (
        df.withColumn("_block", floor(col(line_col) / block_size))
        .withColumn("_descends", col(value_col) < lag(value_col).over(block_window))
        .groupBy(*keys, "_block")
        .agg(
            count_if("_descends").alias("_inner"),
            min_by(value_col, line_col).alias("_first"),
            max_by(value_col, line_col).alias("_last"),
        )
    )
    decreases_at_boundary = col("_first") < lag("_last").over(
        Window.partitionBy(*keys).orderBy("_block")
    )
    return (
        block_stats.withColumn("_descends", decreases_at_boundary)
        .groupBy(*keys)
        .agg((F.sum("_inner") + count_if("_descends")).alias("descensos"))
    )


def audit_checks(
    df: DataFrame, violation_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one audit row (``regla``, ``filas``, ``violaciones``) per rule, computed in a single pass."""
    violations = [
        count_if(condition).alias(rule)
        for rule, condition in violation_conditions.items()
    ]
    counts = df.agg(count("*").alias("filas"), *violations)
    return stack(
        counts,
        ["filas"],
        "regla",
        {rule: {"violaciones": col(rule)} for rule in violation_conditions},
    )


def audit_unique_key(df: DataFrame, rule: str, keys: Sequence[str]) -> DataFrame:
    """Return an audit row counting duplicates, excluding the first row of each key."""
    return _audit_row(df.groupBy(*keys).count(), rule, col("count") - 1)


def audit_foreign_key(
    df: DataFrame, rule: str, keys: Sequence[str], parent_df: DataFrame
) -> DataFrame:
    """Return an audit row counting rows with no match in ``parent_df``. As in SQL, keys containing a null pass."""
    parent_keys = parent_df.select(*keys, lit(True).alias("_known")).distinct()
    key_counts = null_safe_join(df.groupBy(*keys).count(), parent_keys, keys, "left")
    keys_not_null = expr(" and ".join(f"`{name}` is not null" for name in keys))
    return _audit_row(
        key_counts, rule, when(keys_not_null & col("_known").isNull(), col("count"))
    )


def _audit_row(key_counts: DataFrame, rule: str, violations: Column) -> DataFrame:
    return key_counts.agg(
        zeroifnull(F.sum("count")).alias("filas"),
        lit(rule).alias("regla"),
        zeroifnull(F.sum(violations)).alias("violaciones"),
    )
