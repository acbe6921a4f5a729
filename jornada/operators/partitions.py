"""Partitioning helpers for workloads whose cost is not reflected in their input size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from jornada.session import PARTITIONS_SETTING

ROWS_PER_TASK = 500_000


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the session's configured number of shuffle partitions.

    Adaptive query execution coalesces partitions by size, which would leave a step such as model fitting
    with a few long-running tasks. An explicit partition count prevents this.
    """
    return df.repartition(int(df.sparkSession.conf.get(PARTITIONS_SETTING)), *keys)


def required_task_count(n_rows: int) -> int:
    """Return the number of tasks needed for each partition of ``n_rows`` total rows to fit in memory."""
    return math.ceil(n_rows / ROWS_PER_TASK)


def group_bounded(df: DataFrame, keys: Sequence[str], n_rows: int) -> GroupedData:
    """Group ``n_rows`` rows by nearly unique keys, with about ``ROWS_PER_TASK`` groups per task.

    With a plain ``groupBy``, a task holds every key of its input split before the shuffle and a fixed fraction
    of all keys after it. This shuffles first, scaling the partition count with the row count. ``_task`` is
    added to the grouping columns.
    """
    n_tasks = max(
        required_task_count(n_rows), df.sparkSession.sparkContext.defaultParallelism
    )
    with_task_id = df.withColumn(
        "_task", pmod(xxhash64(*keys), lit(n_tasks)).cast("int")
    )
    return with_task_id.repartitionById(n_tasks, "_task").groupBy(*keys, "_task")
