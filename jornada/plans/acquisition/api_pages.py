"""Convert landed responses from the paginated enrolment API into the raw enrolment file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    forall,
    from_json,
    isnotnull,
    lit,
    min_by,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from jornada.domain import TERRITORY
from jornada.operators.joins import null_safe_join
from jornada.session import materialize
from jornada.sources.inputs import read_table
from jornada.sources.outputs import Output
from jornada.sources.schemas import BOOLEAN, ENROLMENT_COLUMNS, STRING, schema

_ENVELOPE_SCHEMA = schema(
    records=ArrayType(schema(**ENROLMENT_COLUMNS)),
    complete=BOOLEAN,
    _corrupt_record=STRING,
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def resolve_page_retries(responses: DataFrame) -> DataFrame:
    """Deduplicate retries to one row per territory and offset.

    ``registros`` holds the records of the first valid response (null if none); ``intentos`` is the attempt count.
    """
    return (
        responses.withColumn(
            "registros", when(col("estado") == 200, _parse_records(col("cuerpo")))
        )
        .groupBy(TERRITORY, "desde")
        .agg(
            min_by(
                "registros", when(col("registros").isNotNull(), col("respuesta_id"))
            ).alias("registros"),
            count("*").alias("intentos"),
        )
    )


def find_terminal_pages(pages: DataFrame) -> DataFrame:
    """Return the offset (``fin``) of each download's first empty or failed page, if any."""
    return (
        pages.filter(col("registros").isNull() | (size("registros") == 0))
        .groupBy(TERRITORY)
        .agg(
            F.min("desde").alias("fin"),
            min_by(col("registros").isNull(), "desde").alias("fallida"),
            min_by("intentos", "desde").alias("intentos"),
        )
    )


def extract_page_records(pages: DataFrame, terminal_pages: DataFrame) -> DataFrame:
    """Explode the records of all pages before each download's terminal page."""
    return (
        null_safe_join(
            pages, terminal_pages.select(TERRITORY, "fin"), [TERRITORY], "left"
        )
        .filter(col("fin").isNull() | (col("desde") < col("fin")))
        .select(
            TERRITORY, "desde", posexplode("registros").alias("posicion", "registro")
        )
        .select(TERRITORY, "desde", "posicion", "registro.*")
    )


def api_pages_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert API responses into the raw enrolment CSV, handling retries and failures.

    Each download is truncated at its first empty or failed page, because keeping records after a gap would
    make the file look complete. Failed downloads are logged so that they can be resumed.
    """
    output = Output(spark, output_dir)
    pages = materialize(resolve_page_retries(read_table(spark, data_dir, "api_pages")))
    terminal_pages = find_terminal_pages(pages)
    failure_log = output.json(
        "logs/failed_downloads", terminal_pages.filter("fallida").drop("fallida")
    )
    export = output.csv("raw/enrolments", extract_page_records(pages, terminal_pages))
    output.report(
        "api_pages_landing",
        records=export.count,
        failed_downloads=failure_log.count,
        csv=export.path,
        log=failure_log.path,
    )
    return export.read()


def _parse_records(body: Column) -> Column:
    """Parse a response body into records, returning null unless it is exactly one JSON array of objects.

    On its own ``from_json`` would accept a bare object and ignore text after the array. Wrapping the
    body in an envelope with a trailing sentinel field makes both cases parse errors.
    """
    envelope = concat(lit('{"records":'), body, lit(',"complete":true}'))

    def get_records_if_valid(parsed: Column) -> Column:
        is_valid = (
            parsed["complete"]
            & parsed["_corrupt_record"].isNull()
            & forall(parsed["records"], isnotnull)
        )
        return when(is_valid, parsed["records"])

    return transform(
        array(from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)),
        get_records_if_valid,
    )[0]
