"""Validate each territory's raw files before loading."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_remove,
    col,
    collect_set,
    concat,
    count,
    count_if,
    current_timestamp,
    get,
    inline,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from jornada.domain import ENROLMENT_COUNTS, OCCUPATION, SURVEY_YEARS, TERRITORY
from jornada.functions.text import readable_size
from jornada.operators.quality import exceeds_missing_threshold
from jornada.operators.ranking import keep_first_per_key
from jornada.plans.lake import layout
from jornada.plans.lake.inventory import (
    LISTING_COLUMNS,
    profile_csv_files,
    build_inventory,
)
from jornada.session import run_concurrently
from jornada.sources import csv_files
from jornada.sources.inputs import read_lake
from jornada.sources.outputs import Export, Output

STATUSES = (OK, WARNING, PARTIAL, PENDING, ERROR) = (
    "OK",
    "ADVERTENCIA",
    "PARCIAL",
    "PENDIENTE",
    "ERROR",
)
REQUIRED_ENROLMENT_COLUMNS = (OCCUPATION, *ENROLMENT_COUNTS.values())

# Per source: (status when it has no usable files, status when it has files with alerts).
_STATUS_RULES = {
    "SENA": (ERROR, WARNING),
    "DANE_boletines": (ERROR, WARNING),
    "GEIH": (PENDING, PARTIAL),
    "FILCO": (PENDING, WARNING),
}


def scan_source_files(
    files: DataFrame, years: Sequence[int] = SURVEY_YEARS
) -> csv_files.ScanResult:
    """Scan each source file once for its MD5, also reading CSV headers and enrolment records.

    Headers are only lowercased, so schema drift that the loaders tolerate still triggers a warning.
    """
    is_expected_file = (
        col("carpeta") != layout.ENROLMENT_FOLDER
    ) | layout.is_enrolment_file()
    scan_depth = (
        when(layout.is_enrolment_file(), csv_files.RECORDS)
        .when(layout.is_csv(), csv_files.HEADER)
        .otherwise(csv_files.CHECKSUM)
    )
    source_files = files.filter(
        layout.classify_file_source(years).isNotNull() & is_expected_file
    )
    return csv_files.scan(source_files, LISTING_COLUMNS, scan_depth, name_of=str.lower)


def build_source_inventory(
    scanned_files: DataFrame, years: Sequence[int] = SURVEY_YEARS
) -> DataFrame:
    """Build the inventory of scanned files, each with its ``fuente``, any ``alerta`` and, for CSVs, ``columnas``."""
    source = layout.classify_file_source(years)
    alert = when(
        layout.is_small_bulletin(), f"PDF de menos de {layout.MIN_BULLETIN_BYTES} bytes"
    ).when((source == "FILCO") & (col("bytes") == 0), "archivo vacío")
    return build_inventory(
        scanned_files, source.alias("fuente"), alert.alias("alerta"), "columnas"
    )


def build_validation_reports(
    files: DataFrame, scan: csv_files.ScanResult, years: Sequence[int] = SURVEY_YEARS
) -> DataFrame:
    """Build one nested row per territory, with a status summary (``resumen``) and four source reports (``fuentes``).

    Reports have a fixed size: they only count files and alerts, which ``build_source_inventory`` lists individually.
    """
    sources = layout.get_sources(years)
    enrolment_files = scan.files.filter(layout.is_enrolment_file())
    inventory = build_source_inventory(scan.files, years)
    profiles = keep_first_per_key(
        profile_csv_files(enrolment_files, scan.records), [TERRITORY], ["archivo_id"]
    )
    source_stats = inventory.groupBy(TERRITORY).agg(
        *(_aggregate_source_stats(name).alias(name) for name in sources)
    )
    statuses = col("fuentes.estado")
    summary = struct(
        size(statuses).alias("total_fuentes"),
        *(
            (size(statuses) - size(array_remove(statuses, status))).alias(
                status.lower()
            )
            for status in STATUSES
        ),
        (~array_contains(statuses, ERROR)).alias("listo_para_f3"),
    )
    return (
        files.select(TERRITORY)
        .distinct()
        .join(source_stats, TERRITORY, "left")
        .join(profiles, TERRITORY, "left")
        .select(
            TERRITORY,
            array(*map(_build_source_report, sources, sources.values())).alias(
                "fuentes"
            ),
        )
        .select(
            TERRITORY,
            current_timestamp().alias("generado_en"),
            summary.alias("resumen"),
            "fuentes",
        )
    )


def publish_validation(
    files: DataFrame, output: Output, years: Sequence[int] = SURVEY_YEARS
) -> Export:
    """Write the file inventory, and one JSON report per territory that references it."""
    scan = scan_source_files(files, years)
    reports = build_validation_reports(files, scan, years).withColumn(
        "inventario", lit(output.path("validation/files"))
    )
    inventory_export, reports_export = run_concurrently(
        output.spark,
        partial(
            output.parquet,
            "validation/files",
            build_source_inventory(scan.files, years),
            alerts=count("alerta"),
        ),
        partial(
            output.json,
            "validation/reports",
            reports,
            ready=count_if("resumen.listo_para_f3"),
        ),
    )
    output.report(
        "lake_validation_report",
        territories=reports_export.count,
        ready=reports_export.figures["ready"],
        files=inventory_export.count,
        file_alerts=inventory_export.figures["alerts"],
        reports=reports_export.path,
    )
    return reports_export


def lake_validation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = SURVEY_YEARS,
) -> DataFrame:
    """Report the status of each territory's four sources. A territory is ready to load if none is 'ERROR'."""
    reports = publish_validation(
        read_lake(spark, data_dir), Output(spark, output_dir), years
    ).read()
    return reports.select(TERRITORY, "resumen.listo_para_f3", inline("fuentes")).select(
        TERRITORY, "fuente", "estado", "archivos", "bytes", "listo_para_f3"
    )


def _aggregate_source_stats(source: str) -> Column:
    def restrict_to_source(name: str) -> Column:
        return when(col("fuente") == source, col(name))

    return struct(
        count(restrict_to_source("archivo_id")).alias("files"),
        F.sum(restrict_to_source("bytes")).alias("bytes"),
        collect_set(restrict_to_source("carpeta")).alias("folders"),
        concat(
            F.max(restrict_to_source("alerta")),
            lit(": "),
            count(restrict_to_source("alerta")),
        ).alias("alert"),
    )


def _build_source_report(source: str, expected: layout.Source) -> Column:
    stats = col(source)
    file_count = zeroifnull(stats["files"])
    total_bytes = zeroifnull(stats["bytes"])
    alerts = [stats["alert"]] + [
        when(array_contains(stats["folders"], folder), None).otherwise(
            f"sin archivos en {folder}"
        )
        for folder in expected.folders
    ]
    is_usable, profile = file_count > 0, lit(None)
    if source == "SENA":
        is_usable &= col("motivo").isNull()
        profile = when(
            is_usable, struct("registros", "columnas", "nulos", "duplicados")
        )
        alerts += _build_enrolment_alerts()
    active_alerts = array_compact(array(*alerts))
    unusable_status, alert_status = _STATUS_RULES[source]
    return struct(
        lit(source).alias("fuente"),
        when(~is_usable, unusable_status)
        .when(size(active_alerts) > 0, alert_status)
        .otherwise(OK)
        .alias("estado"),
        file_count.alias("archivos"),
        total_bytes.alias("bytes"),
        readable_size(total_bytes).alias("tamanio_total"),
        active_alerts.alias("alertas"),
        profile.alias("perfil"),
    )


def _build_enrolment_alerts() -> list[Column]:
    def format_alert(prefix: str, column_names: Column) -> Column:
        return when(
            size(column_names) > 0, concat(lit(prefix), array_join(column_names, ", "))
        )

    sparse_columns = F.filter(
        "columnas",
        lambda _, index: exceeds_missing_threshold(
            get("nulos", index), col("registros")
        ),
    )
    return [
        col("motivo"),
        format_alert(
            "faltan columnas: ",
            array_except(lit(list(REQUIRED_ENROLMENT_COLUMNS)), "columnas"),
        ),
        format_alert("más del 20% de campos vacíos en: ", sparse_columns),
    ]
