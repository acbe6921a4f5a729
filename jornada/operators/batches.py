"""Process partitions in Python in size-bounded batches, regardless of partition or row size."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20

_ROW_OVERHEAD_BYTES = 400
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_bytes``. An oversized row is yielded as its own batch."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            midpoint = batch.num_rows // 2
            yield from slice_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
        elif batch.num_rows:
            yield batch
            # Otherwise Arrow's pool retains the memory freed while processing this slice for the worker's lifetime.
            pa.default_memory_pool().release_unused()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to a few megabytes for actions in this context, unless the session already sets a limit.

    This matters for large rows: each batch is copied several times off-heap and again in the Python worker.
    """
    if spark.conf.get(_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_SETTING, "7m")
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_SETTING)


def map_partition_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition as an iterator of tuples, using Arrow batches for input and output."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: _tuples_to_batches(
            transform(_batches_to_tuples(batches)), arrow_schema
        ),
        spark_schema,
    )


def _batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slice_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _tuples_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += _ROW_OVERHEAD_BYTES + sum(
            len(value) for value in row if isinstance(value, (str, bytes, list))
        )
        if buffer_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
