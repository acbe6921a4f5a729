"""Decode the lake's PDF bulletins and workbooks into page and cell tables for downstream jobs."""

from collections.abc import Callable, Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, pmod

from jornada.plans.lake import layout
from jornada.plans.lake.inventory import FILE_COLUMNS
from jornada.session import materialize
from jornada.sources import pdf, xlsx
from jornada.sources.inputs import read_lake
from jornada.sources.lake_tree import read_contents
from jornada.sources.outputs import Output
from jornada.sources.schemas import INPUT_SCHEMAS

# Parses one file's bytes into rows. Raises NotImplementedError for a valid but unsupported file.
Reader = Callable[[bytes], list[tuple]]

UNSUPPORTED, CORRUPT = "no soportado", "dañado"

_PAGE_SCHEMA = "pagina int, texto string, filas_tabla array<string>"
_CELL_SCHEMA = "sheet string, row_idx int, col_idx int, valor string"
_TIE_BREAKER_RANGE = 1 << 20


def decode_bulletins(
    files: DataFrame, output: Output, reader: Reader = pdf.read_pages
) -> DataFrame:
    """Decode the lake's bulletins, then write and return the ``bulletin_pages`` table."""
    bulletins = files.filter(
        (col("carpeta") == layout.BULLETIN_FOLDER) & layout.is_pdf()
    )
    return _publish(_decode(bulletins, reader, _PAGE_SCHEMA), "bulletin_pages", output)


def decode_workbooks(
    files: DataFrame,
    output: Output,
    reader: Reader = xlsx.read_cells,
    edition: Column | None = None,
) -> DataFrame:
    """Decode the lake's informality workbooks, then write and return the ``sheet_cells`` table.

    Newer editions must have a higher ``libro_id``. Unless ``edition`` supplies it, it is derived from the
    file's modification time in milliseconds, with the file id as a tie-breaker.
    """
    if edition is None:
        modified_ms = expr(
            "timestampdiff(millisecond, timestamp_ntz '1970-01-01', modificado)"
        )
        edition = modified_ms * _TIE_BREAKER_RANGE + pmod(
            "archivo_id", lit(_TIE_BREAKER_RANGE)
        )
    workbooks = files.filter(
        (layout.classify_file_source() == "FILCO") & ~layout.is_csv()
    )
    return _publish(
        _decode(workbooks, reader, _CELL_SCHEMA).withColumn("libro_id", edition),
        "sheet_cells",
        output,
    )


def bulletin_pdf_decode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode every PDF bulletin into page texts and table rows, logging the files that cannot be read."""
    return decode_bulletins(read_lake(spark, data_dir), Output(spark, output_dir))


def workbook_decode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode every informality workbook into a grid of cells, logging the files that cannot be read."""
    return decode_workbooks(read_lake(spark, data_dir), Output(spark, output_dir))


def _decode(files: DataFrame, reader: Reader, item_schema: str) -> DataFrame:
    """Return one row per decoded ``item``, or one error row with ``causa`` and ``motivo`` for a file that fails."""

    def decode_file(stream: BinaryIO) -> Iterator[tuple]:
        content = stream.read()
        # Catch broadly: a corrupt file can make a reader raise any exception, and must not fail the whole job.
        try:
            items = reader(content)
        except NotImplementedError as error:
            yield None, UNSUPPORTED, str(error)
        except Exception as error:
            yield None, CORRUPT, f"{type(error).__name__}: {error}"
        else:
            yield from ((item, None, None) for item in items)

    schema = f"item struct<{item_schema}>, causa string, motivo string"
    return materialize(
        read_contents(files, [*FILE_COLUMNS, "modificado"], decode_file, schema)
    )


def _publish(decoded: DataFrame, table_name: str, output: Output) -> DataFrame:
    failed_files = decoded.filter(col("causa").isNotNull()).select(
        *FILE_COLUMNS, "causa", "motivo"
    )
    log = output.json(
        f"logs/undecoded_{table_name}",
        failed_files,
        corrupt=count_if(col("causa") == CORRUPT),
    )
    rows = decoded.filter(col("causa").isNull()).select(
        "*", "item.*", col("modificado").alias("recibido")
    )
    export = output.parquet(
        f"decoded/{table_name}", rows.select(*INPUT_SCHEMAS[table_name].names)
    )
    output.report(
        f"{table_name}_decode",
        rows=export.count,
        files_corrupt=log.figures["corrupt"],
        files_unsupported=log.count - log.figures["corrupt"],
        table=export.path,
        log=log.path,
    )
    return export.read()
