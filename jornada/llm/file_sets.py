"""Manifest-based commits that make files written directly by tasks safe under retries.

Each task attempt writes to a unique file name, and Spark commits the manifest rows of only one attempt.
Partial files left by a lost executor are therefore never read, and nothing is overwritten or deleted.
"""

import uuid

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

_MANIFEST = "manifest"


def attempt_file_name(prefix: str, suffix: str) -> str:
    """Return a unique file name for the current task attempt. Names sort by partition id."""
    return f"{prefix}-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}{suffix}"


def commit_manifest(files: DataFrame, base_dir: str) -> DataFrame:
    """Run the tasks that write ``files`` and commit the manifest. Fails before they start if one already exists."""
    files.write.parquet(f"{base_dir}/{_MANIFEST}")
    return read_manifest(files.sparkSession, base_dir)


def read_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return one row per committed file, with its full ``path``."""
    return spark.read.parquet(f"{base_dir}/{_MANIFEST}").withColumn(
        "path", concat(lit(f"{base_dir}/"), "file")
    )
