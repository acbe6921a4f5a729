"""Readers for the input tables in a data directory.

Each table is stored as ``<name>.parquet``, as ``<name>.csv``, or in a ``<name>/`` directory published by a
decoding job. The lake may also be a directory tree of raw files under ``lake_files/``.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from jornada.domain import TERRITORY
from jornada.operators.columns import column_name, conform_to_schema, normalise_names
from jornada.sources import filesystem
from jornada.sources.csv_files import STANDARD_CSV_OPTIONS
from jornada.sources.lake_tree import list_lake_tree
from jornada.sources.schemas import INPUT_SCHEMAS

# These are surrogate keys, so they can be generated on read when a file lacks them.
_ROW_ID_COLUMNS = (
    "fila_id",
    "persona_id",
    "prediccion_id",
    "enlace_id",
    "respuesta_id",
)
_DEFAULT_TERRITORY_ID = 1
# Number of low bits that hold the row number in a generated ID. The higher bits hold a hash of the file name.
_LINE_BITS = 26


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a required input with its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    if filesystem.exists(spark, path):
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)
    df = read_optional(spark, data_dir, name)
    if df is None:
        raise FileNotFoundError(
            f"{data_dir} holds neither {name}.parquet nor {name}.csv"
        )
    return df


def read_optional(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read an input and conform it to its declared schema to handle schema drift. Return None if it is missing."""
    df = read_raw_input(spark, data_dir, name)
    return None if df is None else conform_to_schema(df, INPUT_SCHEMAS[name])


def read_raw_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read an input with its source columns and normalise their names. Return None if it is missing."""
    base = f"{data_dir}/{name}"
    if filesystem.exists(spark, f"{base}.parquet"):
        return _with_identifiers(
            spark.read.parquet(f"{base}.parquet"),
            f"{base}.parquet",
            INPUT_SCHEMAS[name],
        )
    if filesystem.exists(spark, f"{base}.csv"):
        return read_csv(spark, f"{base}.csv", INPUT_SCHEMAS[name])
    return (
        spark.read.parquet(base)
        if name != "lake_files" and filesystem.exists(spark, base)
        else None
    )


def read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lake's files with their size in ``bytes``. Filter the result before passing it to ``read_contents``."""
    if filesystem.exists(spark, f"{data_dir}/lake_files"):
        return list_lake_tree(spark, f"{data_dir}/lake_files")
    return with_size(read_table(spark, data_dir, "lake_files"))


def with_size(files: DataFrame) -> DataFrame:
    return files.withColumn("bytes", octet_length("contenido").cast("bigint"))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files that share a header, in any column order. Columns in ``schema`` are cast; others stay strings."""
    raw_df = _with_identifiers(
        spark.read.csv(
            path, multiLine=True, enforceSchema=False, **STANDARD_CSV_OPTIONS
        ),
        path,
        schema,
    )
    target_schema = StructType(
        [
            schema[field.name] if field.name in schema.names else field
            for field in raw_df.schema
        ]
    )
    return conform_to_schema(raw_df, target_schema)


def _with_identifiers(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Add the territory and row IDs that single-publisher files omit, and normalise column names."""
    missing_cols = set(schema.names) - set(map(column_name, df.columns))
    if TERRITORY in missing_cols:
        df = df.withColumn(TERRITORY, lit(_DEFAULT_TERRITORY_ID).cast("bigint"))
    for name in missing_cols.intersection(_ROW_ID_COLUMNS):
        indexed_df = df.withColumns(
            {
                "_file": _relative_file_name(path),
                "_place": monotonically_increasing_id(),
            }
        )
        df = indexed_df.withColumn(name, _stable_row_id()).drop("_file", "_place")
    return normalise_names(df)


def _relative_file_name(path: str) -> Column:
    """Return each row's source file path relative to ``path``, or '' if ``path`` is a single file."""
    return regexp_extract(
        "_metadata.file_path", rf".*/{re.escape(path.rpartition('/')[2])}(/.+)", 1
    )


def _stable_row_id() -> Column:
    """Build a row ID that is stable when rows are appended or files are added. Single-file inputs start at 0.

    Row numbers are partitioned by file name hash, so IDs stay unique even when hashes collide.
    """
    file_hash = when(
        col("_file") != "", shiftrightunsigned(xxhash64("_file"), _LINE_BITS + 2)
    ).otherwise(0)
    order_by = ["_file", "_metadata.file_block_start", "_place"]
    return (
        shiftleft(file_hash, _LINE_BITS)
        + row_number().over(Window.partitionBy(file_hash).orderBy(*order_by))
        - 1
    )
