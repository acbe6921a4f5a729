"""Spark session setup and temporary storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from jornada.sources import filesystem

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_DEFAULT_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("jornada").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local_mode(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        spark.conf.set(PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local_mode(spark):
        raise RuntimeError(
            f"Set {_CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="jornada-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, deleted when the enclosing ``work_scope`` exits."""
    parent = _scope_folder.get() or f"{get_checkpoint_dir(spark)}/jornada"
    return f"{parent}/{uuid.uuid4().hex}"


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the temporary tables created inside the block on exit. Save any results you need before then."""
    work_dir = new_work_folder(spark)
    token = _scope_folder.set(work_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        filesystem.remove_own_folder(spark, work_dir)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so plans can reuse it without recomputation.

    Unlike a cache, the table survives executor loss, and its size is known to the join planner.
    """
    path = path or new_work_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently, so that short stages don't leave the cluster idle.

    All steps finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
