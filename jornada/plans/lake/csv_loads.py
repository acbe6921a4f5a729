"""Load the lake's CSV files into declared schemas, resolving columns from each file's header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    lit,
    nullif,
    substring_index,
    when,
)

from jornada.domain import ENROLMENT_COUNTS, OCCUPATION, SURVEY_YEARS, TERRITORY
from jornada.functions.labels import SEXES, ZONES, age_band, code_label
from jornada.functions.numbers import parse_decimal, parse_number
from jornada.plans.lake import layout
from jornada.plans.lake.inventory import FILE_COLUMNS
from jornada.plans.microdata.people import with_department
from jornada.sources import csv_files
from jornada.sources.inputs import read_lake, read_table
from jornada.sources.outputs import Output
from jornada.sources.schemas import DOUBLE, ENROLMENT_COLUMNS, INT, LONG, STRING, schema
from jornada.sources.tables import AppendOnlyTable

ENROLMENT_SCHEMA = schema(
    territorio_id=LONG,
    linea=INT,
    ocupacion=STRING,
    nivel=STRING,
    inscritos_2019=DOUBLE,
    inscritos_2020=DOUBLE,
)
SURVEY_RECORD_SCHEMA = schema(
    archivo_id=LONG,
    linea=INT,
    territorio_id=LONG,
    anio=INT,
    mes=INT,
    id_departamento=LONG,
    sexo=STRING,
    grupo_edad=STRING,
    zona=STRING,
    ingreso_laboral=DOUBLE,
)
_SURVEY_COLUMNS = ("mes", "dpto", "clase", "p6020", "p6040", "inglabo")


def parse_enrolment_records(records: DataFrame) -> DataFrame:
    """Cast raw enrolment records to the schema. Empty fields, missing columns and unparseable counts become null."""
    return records.select(
        TERRITORY,
        "linea",
        nullif(OCCUPATION, lit("")).alias("ocupacion"),
        nullif("nivel", lit("")).alias("nivel"),
        *(
            parse_decimal(column).alias(f"inscritos_{year}")
            for year, column in ENROLMENT_COUNTS.items()
        ),
    ).to(ENROLMENT_SCHEMA)


def parse_survey_records(records: DataFrame, departments: DataFrame) -> DataFrame:
    """Parse and label raw survey records with a valid month. Files without ``mes`` are yearly and default to month 1."""

    def label_codes(column: str, labels: dict[int, str]) -> Column:
        return when(col(column).isNotNull(), code_label(parse_number(column), labels))

    records_with_month = records.withColumn(
        "mes", parse_number(coalesce("mes", lit("1")))
    )
    return with_department(
        records_with_month.filter(col("mes").isin(*range(1, 13))), departments
    ).select(
        "archivo_id",
        "linea",
        TERRITORY,
        substring_index("carpeta", "/", -1).cast("int").alias("anio"),
        col("mes").cast("int"),
        "id_departamento",
        label_codes("p6020", SEXES).alias("sexo"),
        age_band(parse_number("p6040")).alias("grupo_edad"),
        label_codes("clase", ZONES).alias("zona"),
        parse_number("inglabo").alias("ingreso_laboral"),
    )


def enrolment_csv_files_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all enrolment files into one table, regardless of header case, column order or missing columns."""
    output = Output(spark, output_dir)
    files = read_lake(spark, data_dir).filter(layout.is_enrolment_file())
    records, issue_summary = _read_columns(
        files, list(ENROLMENT_COLUMNS), output, "logs/enrolment_files"
    )
    table = output.parquet(
        "intermediate/enrolment_lines", parse_enrolment_records(records)
    )
    output.report("enrolment_csv_files_load", rows=table.count, **issue_summary)
    return table.read()


def survey_csv_files_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = SURVEY_YEARS,
) -> DataFrame:
    """Append the survey files in the yearly folders to one labelled table. The load is idempotent."""
    output = Output(spark, output_dir)
    files = read_lake(spark, data_dir).filter(
        col("carpeta").isin(*layout.get_survey_folders(years)) & layout.is_csv()
    )
    records, issue_summary = _read_columns(
        files, _SURVEY_COLUMNS, output, "logs/survey_files"
    )
    table = AppendOnlyTable(
        spark,
        output.path("intermediate/survey_records"),
        SURVEY_RECORD_SCHEMA,
        ["archivo_id", "linea"],
    )
    rows_added = table.append_new(
        parse_survey_records(records, read_table(spark, data_dir, "departments"))
    )
    output.report("survey_csv_files_load", rows_added=rows_added, **issue_summary)
    return table.read()


def _read_columns(
    files: DataFrame, columns: Sequence[str], output: Output, log_name: str
) -> tuple[DataFrame, dict]:
    """Log skipped files and missing columns; return the records with ``columns`` as strings, and a log summary."""
    scan = csv_files.scan(files, FILE_COLUMNS, names=columns)
    missing = array_except(lit(list(columns)), "columnas").alias("columnas_ausentes")
    issues = scan.files.select(*FILE_COLUMNS, "motivo", missing).filter(
        "motivo is not null or size(columnas_ausentes) > 0"
    )
    log = output.json(log_name, issues, skipped=count("motivo"))
    skipped_count = log.figures["skipped"]
    records = scan.readable_records().withColumns(
        {name: col("campos")[index] for index, name in enumerate(columns)}
    )
    return records, {
        "files_skipped": skipped_count,
        "files_lacking_columns": log.count - skipped_count,
        "log": log.path,
    }
