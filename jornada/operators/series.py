"""Operators for monthly time series.

Inputs must have one row per key and month, dated the first of the month. Aggregate raw rows to that grain first,
so every window and array is bounded by the number of months rather than by a key's raw row count. If ``keys``
is empty, all rows form one series.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    floor,
    greatest,
    lag,
    lit,
    month,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from jornada.domain import MONTH
from jornada.functions.periods import month_index
from jornada.operators.partitions import repartition_by_keys


def time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return the window spec shared by all series operators, so combining them requires only one sort."""
    return Window.partitionBy(*keys).orderBy(MONTH)


def lags(value_col: str, keys: Sequence[str], offsets: Iterable[int]) -> list[Column]:
    """Return a ``lag<offset>`` column for each row offset."""
    window = time_ordered_window(keys)
    return [
        lag(value_col, offset).over(window).alias(f"lag{offset}") for offset in offsets
    ]


def moving_means(
    value_col: str, keys: Sequence[str], window_sizes: Iterable[int], delay: int = 0
) -> list[Column]:
    """Return ``ma<size>`` moving averages of up to ``size`` rows ending ``delay`` rows back, rounded to 3 decimals."""
    window = time_ordered_window(keys)
    return [
        F.round(
            avg(value_col).over(window.rowsBetween(1 - size - delay, -delay)), 3
        ).alias(f"ma{size}")
        for size in window_sizes
    ]


def change_over_twelve_rows(value_col: str, keys: Sequence[str]) -> Column:
    """Return the year-over-year change using a 12-row lag, to 2 decimals. A missing month shifts the comparison."""
    return F.round(
        col(value_col) - lag(value_col, 12).over(time_ordered_window(keys)), 2
    )


def change_over_calendar_year(value_col: str, keys: Sequence[str]) -> Column:
    """Return the change from the same month of the previous year, to 2 decimals, or null if that month is missing."""
    partition_clause = (
        "partition by " + ", ".join(f"`{key}`" for key in keys) if keys else ""
    )
    frame = "range between interval 1 year preceding and interval 1 year preceding"
    return F.round(
        expr(
            f"`{value_col}` - max(`{value_col}`) over ({partition_clause} order by {MONTH} {frame})"
        ),
        2,
    )


def with_month_indicators(rows: DataFrame, levels_from: DataFrame) -> DataFrame:
    """Add ``mes_dummies``, a one-hot encoding over the calendar months in ``levels_from``, dropping the lowest."""
    levels = levels_from.agg(F.slice(sort_array(collect_set(month(MONTH))), 2, 11))
    indicators = transform("_levels", lambda level: (level == month(MONTH)).cast("int"))
    return (
        rows.withColumn("_levels", levels.scalar())
        .withColumn("mes_dummies", indicators)
        .drop("_levels")
    )


def with_positions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the one-based row number ``posicion`` and the series length ``n``."""
    window = time_ordered_window(keys)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "posicion": row_number().over(window),
            "n": count("*").over(full_window).cast("int"),
        }
    )


def train_on_four_fifths(n: Column) -> Column:
    """Return the training set size when the first 80% of a series is used for training."""
    return floor(n * 4 / 5).cast("int")


def holdout_train_size(n: Column) -> Column:
    """Return the training set size after holding out the last 20% of a series (at least six values)."""
    return (n - greatest(floor(n / 5), lit(6))).cast("int")


def gaps(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each gap in a series: first missing month (``desde``), last (``hasta``) and length (``meses``)."""
    with_previous = rows.select(
        *keys, MONTH, lag(MONTH).over(time_ordered_window(keys)).alias("_previous")
    )
    return with_previous.select(
        *keys,
        add_months("_previous", 1).alias("desde"),
        add_months(MONTH, -1).alias("hasta"),
        (month_index(MONTH) - month_index("_previous") - 1).alias("meses"),
    ).filter(col("meses") > 0)


def collect_series(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Collect each series into one row for model fitting.

    Each row has the date-ordered arrays ``fechas`` and ``valores``, plus ``n`` and ``ultima_fecha``.
    """
    point = when(col(value_col).isNotNull(), struct(MONTH, value_col))
    return (
        repartition_by_keys(rows, *keys)
        .groupBy(*keys)
        .agg(sort_array(collect_list(point)).alias("_points"))
        .select(
            *keys,
            col(f"_points.{MONTH}").alias("fechas"),
            col(f"_points.{value_col}").alias("valores"),
            F.size("_points").alias("n"),
            array_max(f"_points.{MONTH}").alias("ultima_fecha"),
        )
    )
