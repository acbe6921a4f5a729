"""Plan incremental downloads that skip files already in the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    lit,
    when,
)

from jornada.domain import MONTH, MONTH_NAMES, TERRITORY
from jornada.functions.text import contains_any, safe_file_name
from jornada.operators.joins import null_safe_join
from jornada.plans.bulletins.extraction import parse_bulletin_month
from jornada.plans.lake.layout import BULLETIN_FOLDER, SURVEY_EXTENSIONS, SURVEY_ROOT
from jornada.sources.inputs import read_lake, read_table
from jornada.sources.outputs import Output

# Link text keywords that identify the labour market survey modules.
TARGET_MODULES = (
    "caracteristicas",
    "ocupados",
    "desocupados",
    "inactivos",
    "fuerza de trabajo",
    "vivienda",
)

# (year, month) of the first and last expected bulletins.
FIRST_BULLETIN = (2022, 1)
LAST_BULLETIN = (2026, 2)


def plan_downloads(links: DataFrame, files: DataFrame) -> DataFrame:
    """Assign each target module link a sanitised file name and an ``accion``: 'descargar', 'repetido' or 'existe'."""
    file_keys = [TERRITORY, "carpeta", "nombre"]
    target_links = links.filter(contains_any(col("texto"), TARGET_MODULES)).withColumns(
        {
            "carpeta": concat_ws("/", lit(SURVEY_ROOT), "anio"),
            "nombre": safe_file_name(col("texto"), SURVEY_EXTENSIONS),
        }
    )
    existing_files = files.filter(col("carpeta").startswith(f"{SURVEY_ROOT}/")).select(
        *file_keys
    )
    file_status = (
        target_links.select(*file_keys, "enlace_id")
        .unionByName(existing_files, allowMissingColumns=True)
        .groupBy(*file_keys)
        .agg(
            F.min("enlace_id").alias("first_link"),
            bool_or(col("enlace_id").isNull()).alias("stored"),
        )
    )
    action = (
        when(col("stored"), "existe")
        .when(col("enlace_id") > col("first_link"), "repetido")
        .otherwise("descargar")
    )
    return null_safe_join(target_links, file_status, file_keys).select(
        "enlace_id",
        TERRITORY,
        "anio",
        "url",
        col("nombre").alias("nombre_archivo"),
        action.alias("accion"),
    )


def build_bulletin_inventory(
    files: DataFrame,
    first: tuple[int, int] = FIRST_BULLETIN,
    last: tuple[int, int] = LAST_BULLETIN,
) -> DataFrame:
    """List each territory's expected bulletins, with ``presente`` set if a file with that exact name exists."""
    expected_names = [
        f"bol-GEIH-{name}{year}.pdf"
        for year in range(first[0], last[0] + 1)
        for month, name in enumerate(MONTH_NAMES, start=1)
        if first <= (year, month) <= last
    ]
    matched_name = when(
        (col("carpeta") == BULLETIN_FOLDER) & col("nombre").isin(expected_names),
        col("nombre"),
    )
    return (
        files.groupBy(TERRITORY)
        .agg(collect_set(matched_name).alias("held"))
        .withColumn("nombre", explode(lit(expected_names)))
        .select(
            TERRITORY,
            parse_bulletin_month(col("nombre")).alias(MONTH),
            "nombre",
            array_contains("held", col("nombre")).alias("presente"),
        )
    )


def catalog_download_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the survey modules to download, sanitise their file names and skip those already in the lake."""
    return plan_downloads(
        read_table(spark, data_dir, "catalog_links"), read_lake(spark, data_dir)
    )


def bulletin_backlog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: tuple[int, int] = FIRST_BULLETIN,
    last: tuple[int, int] = LAST_BULLETIN,
) -> DataFrame:
    """List the missing monthly bulletins for each territory in the lake."""
    output = Output(spark, output_dir)
    inventory = build_bulletin_inventory(read_lake(spark, data_dir), first, last)
    export = output.parquet(
        "raw/bulletin_holdings", inventory, present=count_if("presente")
    )
    present_count = export.figures["present"]
    output.report(
        "bulletin_backlog", present=present_count, missing=export.count - present_count
    )
    return export.read().filter(~col("presente")).drop("presente")
