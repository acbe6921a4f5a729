"""Listing and streaming of lake files laid out as ``<root>/<territory id>/<folder>/<name>``.

Spark's ``binaryFile`` source skips empty files and directories whose name starts with '_', both of which
validation needs. The tree is therefore listed and read on the executors using ``pyarrow.fs``.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    substr,
    xxhash64,
)

from jornada.operators.batches import map_partition_rows
from jornada.operators.partitions import repartition_by_keys
from jornada.session import materialize
from jornada.sources.filesystem import qualify_path
from jornada.sources.task_files import resolve_uri, open_file

_PATH_PATTERN = r"(?s)\A/([0-9]+)/(?:(.*)/)?([^/]+)\z"
_FOLDER_LEVELS = 3


def list_lake_tree(spark: SparkSession, root: str) -> DataFrame:
    """List all files under the numeric territory directories with their ``bytes`` and ``uri``, without opening them.

    ``archivo_id`` is a hash of the file's path relative to ``root``. Directories are repartitioned at each level,
    so listing a large territory is spread across many tasks.
    """
    root = qualify_path(spark, root)

    def expand_entries(entries: DataFrame, recursive: bool) -> DataFrame:
        return map_partition_rows(
            repartition_by_keys(entries, "path"),
            lambda rows: _expand_folders(root, rows, recursive),
            "path string, is_file boolean, changed_ns bigint, bytes bigint",
        )

    entries = spark.range(1, numPartitions=1).selectExpr(
        "'' as path", "false as is_file"
    )
    for _ in range(_FOLDER_LEVELS):
        entries = expand_entries(entries, recursive=False).filter(
            col("path").rlike(r"\A/[0-9]+(/|\z)")
        )
    listing = expand_entries(entries, recursive=True).filter(
        col("path").rlike(_PATH_PATTERN)
    )
    return materialize(
        listing.select(
            xxhash64(substr("path", lit(2))).alias("archivo_id"),
            regexp_extract("path", _PATH_PATTERN, 1)
            .cast("bigint")
            .alias("territorio_id"),
            regexp_extract("path", _PATH_PATTERN, 2).alias("carpeta"),
            regexp_extract("path", _PATH_PATTERN, 3).alias("nombre"),
            expr(
                "timestampadd(microsecond, changed_ns div 1000, timestamp_ntz '1970-01-01')"
            ).alias("modificado"),
            "bytes",
            concat(lit(root), "path").alias("uri"),
        )
    )


def read_contents(
    files: DataFrame,
    passthrough_cols: Sequence[str],
    reader: Callable[..., Iterable[tuple]],
    schema: str,
    *options: Column,
) -> DataFrame:
    """Call ``reader(stream, *options)`` on each file and prepend the file's ``passthrough_cols`` to each output row.

    If ``files`` has a ``uri`` column, files are streamed one at a time; otherwise they are read from ``contenido``.
    """
    has_uri = "uri" in files.columns

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for source, *values in rows:
            passthrough_values, reader_args = (
                values[: len(passthrough_cols)],
                values[len(passthrough_cols) :],
            )
            stream: BinaryIO = open_file(source) if has_uri else io.BytesIO(source)
            with stream:
                yield from (
                    (*passthrough_values, *row) for row in reader(stream, *reader_args)
                )

    df = files.select("uri" if has_uri else "contenido", *passthrough_cols, *options)
    passthrough_schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in files.select(*passthrough_cols).dtypes
    )
    return map_partition_rows(
        repartition_by_keys(df, "uri") if has_uri else df,
        read_partition,
        f"{passthrough_schema}, {schema}",
    )


def _expand_folders(
    root: str, entries: Iterable[tuple], recursive: bool
) -> Iterator[tuple]:
    """Replace each directory entry with its children, passing file entries through unchanged."""
    file_system, base = resolve_uri(root)
    for path, is_file, *metadata in entries:
        if is_file:
            yield path, is_file, *metadata
        else:
            listing = file_system.get_file_info(fs.FileSelector(base + path))
            file_infos = (
                info
                for info in listing
                if info.type in (fs.FileType.File, fs.FileType.Directory)
            )
            children = (
                (info.path.removeprefix(base), info.is_file, info.mtime_ns, info.size)
                for info in file_infos
            )
            yield from (
                _expand_folders(root, children, recursive) if recursive else children
            )
