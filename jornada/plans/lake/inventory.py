"""Inventory the lake's data files and profile the columns of its CSV files."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    left,
    lit,
    map_from_entries,
    md5,
    min_by,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from jornada.domain import SURVEY_YEARS, TERRITORY
from jornada.functions.text import readable_size
from jornada.operators.quality import exceeds_missing_threshold
from jornada.plans.lake import layout
from jornada.sources import csv_files
from jornada.sources.inputs import read_lake
from jornada.sources.lake_tree import read_contents
from jornada.sources.outputs import Output

FILE_COLUMNS = ("archivo_id", TERRITORY, "carpeta", "nombre")
LISTING_COLUMNS = (*FILE_COLUMNS, "bytes", "modificado")


def build_inventory(files: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """List files with human-readable size and modification time, ``md5`` and any ``extra_columns``."""
    return files.select(
        *FILE_COLUMNS,
        "bytes",
        readable_size(col("bytes")).alias("tamanio"),
        # Truncate the timestamp_ntz string, because date_format would convert through the session time zone.
        left(col("modificado").cast("string"), lit(len("yyyy-MM-dd HH:mm"))).alias(
            "modificado"
        ),
        "md5",
        *extra_columns,
    )


def with_md5(files: DataFrame) -> DataFrame:
    if "contenido" in files.columns:
        return files.withColumn("md5", md5("contenido"))
    return read_contents(
        files,
        LISTING_COLUMNS,
        lambda file: [(hashlib.file_digest(file, "md5").hexdigest(),)],
        "md5 string",
    )


def profile_csv_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Add row (``registros``), duplicate (``duplicados``) and per-column null (``nulos``) counts to scanned files.

    Identical records are first aggregated across the cluster, so a large file is not profiled in a single task.
    """
    record_counts = records.groupBy("archivo_id", "campos").count()
    column_stats = (
        record_counts.select(
            "archivo_id", "count", posexplode("campos").alias("index", "field")
        )
        .groupBy("archivo_id", "index")
        .agg(
            F.sum("count").alias("registros"),
            F.sum(col("count") - 1).alias("duplicados"),
            F.sum(when(col("field") != "", col("count"))).alias("filled"),
        )
    )
    # Every record has a first field, so the first column's counts are the file-level counts.
    file_stats = column_stats.groupBy("archivo_id").agg(
        min_by("registros", "index").alias("registros"),
        min_by("duplicados", "index").alias("duplicados"),
        map_from_entries(collect_list(struct("index", "filled"))).alias("filled"),
    )
    null_counts = transform(
        "columnas", lambda _, index: col("registros") - zeroifnull(col("filled")[index])
    )
    return (
        files.join(file_stats, "archivo_id", "left")
        .fillna({"registros": 0, "duplicados": 0})
        .withColumn("nulos", null_counts)
        .drop("filled")
    )


def lake_file_inventory(
    spark: SparkSession, data_dir: str, years: Sequence[int] = SURVEY_YEARS
) -> DataFrame:
    """Inventory the lake's data files with human-readable size, modification time and content hash."""
    return build_inventory(
        with_md5(
            read_lake(spark, data_dir).filter(
                layout.classify_file_source(years).isNotNull()
            )
        )
    )


def lake_csv_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Discover the columns of every CSV file and count its empty fields and duplicate records.

    Files that are empty or not UTF-8 are logged instead.
    """
    output = Output(spark, output_dir)
    files, records = csv_files.scan(
        read_lake(spark, data_dir).filter(layout.is_csv()), FILE_COLUMNS
    )
    profiles = profile_csv_files(files, records)
    error_log = output.json(
        "logs/unreadable_csv",
        files.filter(col("motivo").isNotNull()).select(*FILE_COLUMNS, "motivo"),
    )
    output.report(
        "lake_csv_profile", unreadable_files=error_log.count, log=error_log.path
    )
    null_count = get("nulos", col("index"))
    return profiles.select(
        "*", posexplode("columnas").alias("index", "columna")
    ).select(
        "archivo_id",
        (col("index") + 1).alias("posicion"),
        "columna",
        "registros",
        null_count.alias("nulos"),
        "duplicados",
        exceeds_missing_threshold(null_count, col("registros")).alias("alerta"),
    )
