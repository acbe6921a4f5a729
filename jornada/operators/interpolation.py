"""Replace out-of-range values in monthly series using linear interpolation."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from jornada.domain import MONTH
from jornada.functions.numbers import is_out_of_range, null_if_out_of_range
from jornada.operators.joins import null_safe_join
from jornada.operators.series import time_ordered_window
from jornada.session import materialize


def repair_series(
    df: DataFrame,
    keys: Sequence[str],
    line_col: str,
    ranges: Mapping[str, tuple[float, float]],
) -> DataFrame:
    """Keep the first row per key and month and interpolate out-of-range values; ``lineas`` is the month's row count.

    If a series has out-of-range values in a column, those values and the column's nulls are linearly
    interpolated by row position (month, then ``line_col``), including duplicate months. Trailing nulls are
    forward-filled and leading nulls remain null. Columns with no out-of-range values are unchanged.

    No window runs over the raw rows. Each month is aggregated to its row count and the offsets of its
    first and last valid values, and positions are derived from those.
    """
    month_keys = [*keys, MONTH]
    validated_df = df.select(
        *month_keys,
        line_col,
        *(
            null_if_out_of_range(col(name), bounds).alias(name)
            for name, bounds in ranges.items()
        ),
        *(
            is_out_of_range(col(name), bounds).alias(f"{name}_outside")
            for name, bounds in ranges.items()
        ),
    )
    agg_exprs = [
        expr for name in ranges for expr in _monthly_aggregates(name, line_col)
    ]
    monthly_df = materialize(
        validated_df.groupBy(*month_keys).agg(count("*").alias("lineas"), *agg_exprs)
    )
    offsets = _count_month_boundary_gaps(
        validated_df, monthly_df, month_keys, line_col, list(ranges)
    )

    running_count = F.sum("lineas").over(time_ordered_window(keys))
    indexed_df = monthly_df.join(
        offsets.hint("shuffle_hash"), month_keys, "left"
    ).withColumn("_at", running_count - col("lineas"))
    base_cols = [*month_keys, "lineas", "_at", *ranges]
    return (
        indexed_df.select(
            *base_cols,
            *(column for name in ranges for column in _known_points(name, keys)),
        )
        .select(
            "*",
            *(
                column
                for name in ranges
                for column in _nearest_known_points(name, keys)
            ),
        )
        .select(
            *month_keys,
            *(_interpolate_missing(name).alias(name) for name in ranges),
            "lineas",
        )
    )


def _monthly_aggregates(name: str, line_col: str) -> list[Column]:
    valid_line = when(col(name).isNotNull(), col(line_col))
    return [
        min_by(name, line_col).alias(name),
        bool_or(f"{name}_outside").alias(f"{name}_outside"),
        F.min(valid_line).alias(f"{name}_first_line"),
        F.max(valid_line).alias(f"{name}_last_line"),
        min_by(name, valid_line).alias(f"{name}_first"),
        max_by(name, valid_line).alias(f"{name}_last"),
    ]


def _count_month_boundary_gaps(
    validated_df: DataFrame,
    monthly_df: DataFrame,
    month_keys: list[str],
    line_col: str,
    names: list[str],
) -> DataFrame:
    """Count the rows before the first valid value and after the last, for multi-row months that contain nulls."""
    null_rows = validated_df.filter(
        reduce(operator.or_, (col(name).isNull() for name in names))
    ).select(*month_keys, line_col)
    return (
        null_safe_join(null_rows, monthly_df.filter(col("lineas") > 1), month_keys)
        .groupBy(*month_keys)
        .agg(
            *(
                count_if(col(line_col) < col(f"{name}_first_line")).alias(
                    f"{name}_leading"
                )
                for name in names
            ),
            *(
                count_if(col(line_col) > col(f"{name}_last_line")).alias(
                    f"{name}_trailing"
                )
                for name in names
            ),
        )
    )


def _known_points(name: str, keys: Sequence[str]) -> list[Column]:
    """Return a month's first and last valid values with their positions, and whether the series needs repair."""
    full_window = time_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def build_point(offset: Column, column: str) -> Column:
        point = struct((col("_at") + offset).alias("at"), col(column).alias("value"))
        return when(col(column).isNotNull(), point).alias(column)

    return [
        build_point(zeroifnull(f"{name}_leading"), f"{name}_first"),
        build_point(col("lineas") - 1 - zeroifnull(f"{name}_trailing"), f"{name}_last"),
        bool_or(f"{name}_outside").over(full_window).alias(f"{name}_repair"),
    ]


def _nearest_known_points(name: str, keys: Sequence[str]) -> list[Column]:
    """Return the nearest valid points on either side of a month's first row."""
    previous_point = F.expr(f"lag(`{name}_last`) ignore nulls").over(
        time_ordered_window(keys)
    )
    next_point = F.expr(f"lead(`{name}_first`) ignore nulls").over(
        time_ordered_window(keys)
    )
    return [
        previous_point.alias(f"{name}_before"),
        coalesce(f"{name}_first", next_point).alias(f"{name}_after"),
    ]


def _interpolate_missing(name: str) -> Column:
    before = col(f"{name}_before")
    after = col(f"{name}_after")
    slope = (after["value"] - before["value"]) / (after["at"] - before["at"])
    interpolated = before["value"] + slope * (col("_at") - before["at"])
    return coalesce(
        col(name), when(col(f"{name}_repair"), coalesce(interpolated, before["value"]))
    )
