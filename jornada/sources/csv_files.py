"""Reader for CSV files with differing headers.

Spark's CSV reader applies one schema, by position, to every file it reads, and silently replaces invalid
bytes. This module streams each file within a task instead, so files of any layout and size load in one
pass, and an invalid file produces a row with the failure reason rather than an exception.
"""

import csv
import hashlib
import io
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import BinaryIO, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from jornada.operators.columns import column_name
from jornada.operators.joins import lookup_join
from jornada.session import materialize
from jornada.sources.lake_tree import read_contents

# Options that make Spark's built-in reader and writer follow RFC 4180. By default they escape with a backslash,
# and the reader drops a NUL character before a quote.
STANDARD_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# Scan depth: how much of each file to parse.
CHECKSUM, HEADER, RECORDS = range(3)

_BUFFER_BYTES = 1 << 16


class ScanResult(NamedTuple):
    """``files`` holds each file's ``md5`` and either its header (``columnas``) or a failure reason (``motivo``).

    ``records`` holds the fields (``campos``) of each data record, numbered from 1 in ``linea``. It may include
    records from files that failed partway through; ``readable_records`` filters these out.
    """

    files: DataFrame
    records: DataFrame

    def readable_records(self) -> DataFrame:
        unreadable = self.files.filter(col("motivo").isNotNull()).select(
            "archivo_id", "motivo"
        )
        return (
            lookup_join(self.records, unreadable, ["archivo_id"], "motivo")
            .filter(isnull("motivo"))
            .drop("motivo")
        )


def scan(
    files: DataFrame,
    passthrough_cols: Sequence[str],
    depth: Column | int = RECORDS,
    names: Sequence[str] | None = None,
    name_of: Callable[[str], str] = column_name,
) -> ScanResult:
    """Read each file once, skipping blank lines. Both result DataFrames include ``passthrough_cols``.

    If ``names`` is given, ``campos`` holds only those columns: null for a missing column, '' for an empty field.
    """

    def parse_file(stream: BinaryIO, scan_depth: int) -> Iterator[tuple]:
        hashing_reader = _HashingReader(stream)
        header = None
        error = None
        text_stream = io.TextIOWrapper(
            io.BufferedReader(hashing_reader, _BUFFER_BYTES), "utf-8-sig", newline=""
        )
        csv.field_size_limit(sys.maxsize)
        try:
            if scan_depth >= HEADER:
                records = filter(None, csv.reader(text_stream))
                header = [name_of(name) for name in next(records, ())]
                if scan_depth >= RECORDS:
                    projected = (
                        records
                        if names is None
                        else _select_fields(records, header, names)
                    )
                    yield from (
                        (row_number, fields, None, None)
                        for row_number, fields in enumerate(projected, start=1)
                    )
                _drain(text_stream)
                error = None if header else "archivo vacío"
        except UnicodeDecodeError:
            error = "no es UTF-8"
        _drain(hashing_reader)
        yield 0, None if error else header, hashing_reader.md5.hexdigest(), error

    schema = "linea int, campos array<string>, md5 string, motivo string"
    parsed_df = materialize(
        read_contents(
            files, passthrough_cols, parse_file, schema, lit(depth).alias("depth")
        )
    )
    return ScanResult(
        parsed_df.filter("linea = 0").select(
            *passthrough_cols, "md5", "motivo", col("campos").alias("columnas")
        ),
        parsed_df.filter("linea > 0").select(*passthrough_cols, "linea", "campos"),
    )


class _HashingReader(io.RawIOBase):
    """Stream wrapper that computes the MD5 checksum of the bytes read."""

    def __init__(self, stream: BinaryIO):
        self._stream, self.md5 = stream, hashlib.md5()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: bytearray) -> int:
        bytes_read = self._stream.readinto(buffer)
        self.md5.update(buffer[:bytes_read])
        return bytes_read


def _select_fields(
    records: Iterator[list[str]], header: list[str], names: Sequence[str]
) -> Iterator[list[str | None]]:
    indices = [header.index(name) if name in header else None for name in names]
    for fields in records:
        yield [
            None if index is None else fields[index] if index < len(fields) else ""
            for index in indices
        ]


def _drain(stream: io.IOBase) -> None:
    while stream.read(_BUFFER_BYTES):
        pass
