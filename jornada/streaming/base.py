"""Base class for checkpointed streaming jobs that read Parquet files with an available-now or processing-time trigger."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jornada.domain import TERRITORY
from jornada.session import work_scope
from jornada.sources.outputs import Output
from jornada.sources.schemas import INPUT_SCHEMAS
from jornada.sources.tables import Table

# Hash partitioning for tables that are read by territory: the partition column and the expression that derives it.
TERRITORY_PARTITIONING = ["grupo"], {"grupo": f"pmod(xxhash64({TERRITORY}), 16)"}

# By default Spark silently skips files modified over a week before the newest one, which can drop late-arriving files.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


class StreamJob(ABC):
    """A job that streams the input table ``source`` into tables under ``streams/<name>``.

    On restart, Spark replays the micro-batch that was in progress, so ``apply`` must be idempotent.
    """

    name: str
    source: str
    output_mode = "append"

    def __init__(self, output: Output):
        self.output = output
        self.spark = output.spark

    @classmethod
    def with_data(cls, output: Output, data_dir: str, **options) -> Self:
        """Create the job, loading any static tables it needs from ``data_dir``."""
        return cls(output, **options)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, with any state managed by Spark."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the stream returned by ``prepare``."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result as of the last processed batch."""

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process the files that arrived since the last run, oldest first, and stop."""
        self._start(input_dir, files_per_batch, availableNow=True).awaitTermination()

    def follow(
        self,
        input_dir: str,
        every: str = "1 minute",
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Keep processing files as they arrive, until the returned query is stopped."""
        return self._start(input_dir, files_per_batch, processingTime=every)

    def compact(self) -> None:
        """Compact each of the job's tables. Call this only while the job is stopped."""
        for table in vars(self).values():
            if isinstance(table, Table) and table.has_rows():
                table.compact()

    def path(self, table_name: str) -> str:
        return self.output.path(f"streams/{self.name}/{table_name}")

    def _apply_and_release(self, batch_df: DataFrame, batch_id: int) -> None:
        with work_scope(self.spark):
            self.apply(batch_df, batch_id)

    def _start(
        self, input_dir: str, files_per_batch: int | None, **trigger_options
    ) -> StreamingQuery:
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[self.source]).options(
            **_FILE_SOURCE_OPTIONS
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return (
            self.prepare(reader.parquet(input_dir))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_and_release)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**trigger_options)
            .start()
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a batch, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
