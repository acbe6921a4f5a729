"""Publishing of a job's datasets and run report to its output directory."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jornada import reporting
from jornada.session import new_work_folder
from jornada.sources import filesystem
from jornada.sources.csv_files import STANDARD_CSV_OPTIONS

_CSV_OPTIONS = {**STANDARD_CSV_OPTIONS, "lineSep": "\n"}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
    "parquet": {},
}
# With a null sentinel that never occurs in the data, an unquoted empty field reads as null and a quoted one as ''.
_READ_OPTIONS = {
    "csv": {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\uffff"},
    "json": {},
    "parquet": {},
}


@dataclass(frozen=True)
class Export:
    """A published dataset, with its path, row count and the metrics observed during the write."""

    spark: SparkSession
    path: str
    file_format: str
    schema: StructType
    count: int
    figures: dict[str, Any]

    def read(self) -> DataFrame:
        return self.spark.read.load(
            self.path, self.file_format, self.schema, **_READ_OPTIONS[self.file_format]
        )


class Output:
    """A job's output directory. ``root`` defaults to a new directory under the session's checkpoint directory.

    Each dataset is a plain directory, readable by any tool, that holds only the last completed run's files.
    Aggregates passed as ``figures`` are computed during the write, without an extra pass over the data.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_work_folder(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def latest(self, name: str) -> str:
        """Return the path of a published dataset, or raise FileNotFoundError if it does not exist."""
        if not filesystem.exists(self.spark, self.path(name)):
            raise FileNotFoundError(f"Nothing is published at {self.path(name)}")
        return self.path(name)

    def publish(self, name: str, write: Callable[[str], None]) -> str:
        """Call ``write`` on a staging directory, move the result to the dataset's path, and return that path.

        The previous version stays readable until the write completes, and is then archived under ``_history``.
        """
        target_path = self.path(name)
        version_id = _generate_timestamped_id()
        staging_path, archive_path = (
            self.path(f"{area}/{name}/{version_id}")
            for area in ("_staging", "_history")
        )
        write(staging_path)
        if filesystem.exists(self.spark, target_path):
            filesystem.move(self.spark, target_path, archive_path)
        try:
            filesystem.move(self.spark, staging_path, target_path)
        finally:
            if filesystem.exists(self.spark, archive_path) and not filesystem.exists(
                self.spark, target_path
            ):
                filesystem.move(self.spark, archive_path, target_path)
        return target_path

    def csv(
        self, name: str, rows: DataFrame, omit: Sequence[str] = (), **figures: Column
    ) -> Export:
        """Write UTF-8 CSV with a header. Whitespace, quotes, line breaks and empty strings round-trip unchanged.

        Columns in ``omit`` are available to the ``figures`` aggregates but are not written.
        """
        return self._export(name, rows, "csv", figures, omit)

    def json(self, name: str, rows: DataFrame, **figures: Column) -> Export:
        """Write UTF-8 JSON Lines, one document per row."""
        return self._export(name, rows, "json", figures)

    def parquet(self, name: str, rows: DataFrame, **figures: Column) -> Export:
        return self._export(name, rows, "parquet", figures)

    def report(self, job: str, **figures: Any) -> None:
        """Log the job's metrics and save them as JSON under ``_runs``."""
        reporting.report(job, **figures)
        document = reporting.as_json({"job": job, "time": datetime.now(UTC), **figures})
        filesystem.write_text(
            self.spark,
            self.path(f"_runs/{_generate_timestamped_id()}-{job}.json"),
            document,
        )

    def _export(
        self,
        name: str,
        rows: DataFrame,
        file_format: str,
        figures: dict[str, Column],
        omit: Sequence[str] = (),
    ) -> Export:
        observation = Observation()
        metric_exprs = [expr.alias(label) for label, expr in figures.items()]
        observed_df = rows.observe(
            observation, F.count("*").alias("_rows"), *metric_exprs
        ).drop(*omit)
        path = self.publish(
            name,
            observed_df.write.format(file_format)
            .options(**_WRITE_OPTIONS[file_format])
            .save,
        )
        metrics = observation.get
        return Export(
            self.spark,
            path,
            file_format,
            observed_df.schema,
            metrics.pop("_rows"),
            metrics,
        )


def _generate_timestamped_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
