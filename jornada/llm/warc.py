"""Read and write WARC archives as a table of chunks, so no step loads a whole record into memory.

A record is one header row plus payload rows keyed by ``record_id`` and ``chunk_no``. The writer and the reader
both stream these rows and compute SHA-1 incrementally, so memory usage is bounded by the chunk size.
"""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sequence,
    sha1,
    struct,
    substring,
    to_json,
    when,
)

from jornada.llm.expressions import string_or_empty
from jornada.llm.file_sets import attempt_file_name, commit_manifest
from jornada.llm.groups import with_group_aggregates
from jornada.operators.batches import map_partition_rows
from jornada.operators.partitions import repartition_by_keys
from jornada.session import materialize
from jornada.sources.filesystem import qualify_path
from jornada.sources.task_files import create_file, open_file

CHUNK_BYTES = 64 << 10

_CHUNK_SCHEMA = """archive string, record_id string, record_type string, url string, page_id long,
    refers_to_record string, stated_digest string, chunk_no long, data binary, bytes_so_far long,
    digest_so_far string, is_last boolean"""
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_MAX_HEADER_LINE = 1 << 20


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Build the records and chunks for ``write_archives`` from rows of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the response record and the others
    become revisit records. Null ids sort lowest. Exact duplicate rows produce one record, extra columns are
    ignored, and empty input produces no records.
    """
    payloads = pages.select(
        col("page_id").cast("long"),
        "url",
        string_or_empty("html").cast("binary").alias("payload"),
    )
    record_hash = md5(to_json(struct("page_id", "url", "sha1")))
    record_id = regexp_replace(
        record_hash, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "urn:uuid:$1-$2-3$3-8$4-$5"
    )
    size = octet_length("payload").cast("long")
    keyed_payloads = payloads.withColumns(
        {"sha1": sha1("payload"), "size": size}
    ).withColumn("record_id", record_id)

    latest_page_agg = (F.max, struct("page_id", "record_id"))
    with_latest = with_group_aggregates(
        materialize(keyed_payloads.drop("payload")),
        "sha1",
        "record_id",
        newest=latest_page_agg,
    )
    is_revisit = (col("size") >= min_revisit_bytes) & (
        col("newest.record_id") != col("record_id")
    )
    records = with_latest.withColumn(
        "refers_to_record", when(is_revisit, col("newest.record_id"))
    ).drop("newest")

    chunk_numbers = sequence(lit(0), expr(f"(size - 1) div {chunk_bytes}"))
    exploded = keyed_payloads.withColumn(
        "chunk_no", explode(when(col("size") > 0, chunk_numbers))
    )
    data = substring(
        "payload", (col("chunk_no") * chunk_bytes + 1).cast("int"), chunk_bytes
    )
    return records, exploded.select("record_id", "chunk_no", data.alias("data"))


def write_archives(
    records: DataFrame,
    chunks: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC 1.1 file per task, with one gzip member per record, and return the manifest.

    The job fails if a response's chunks don't match its ``sha1``. Chunks of revisit records are not written.
    """
    output_dir = qualify_path(records.sparkSession, output_dir)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        if first_row := next(rows, None):
            file_name = attempt_file_name("pages", ".warc.gz")
            n_records = 0
            with create_file(f"{output_dir}/{file_name}") as file:
                unique_rows = (
                    next(duplicates)
                    for _, duplicates in groupby(
                        chain([first_row], rows), itemgetter(0, 1)
                    )
                )
                for record_id, record_rows in groupby(unique_rows, itemgetter(0)):
                    compressor = zlib.compressobj(level=3, wbits=31)
                    for data in _serialize_record(
                        record_id,
                        next(record_rows)[3],
                        map(itemgetter(2), record_rows),
                        warc_date,
                    ):
                        file.write(compressor.compress(data))
                    file.write(compressor.flush())
                    n_records += 1
            yield file_name, n_records

    header = struct("page_id", "url", "sha1", "size", "refers_to_record").alias(
        "header"
    )
    headers_df = records.select(
        "record_id", lit(-1).cast("long").alias("chunk_no"), header
    )
    combined_df = chunks.select("record_id", "chunk_no", "data").unionByName(
        headers_df, allowMissingColumns=True
    )
    sorted_df = combined_df.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    return commit_manifest(
        map_partition_rows(sorted_df, write_partition, "file string, n_records long"),
        output_dir,
    )


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the plain or gzipped WARC files in the ``path`` column as rows of at most ``chunk_bytes`` of payload.

    Every record produces at least one row. Each row has the cumulative size and base32 SHA-1 of the payload,
    so the ``is_last`` row describes the full payload. A corrupt or truncated file fails the job.
    """

    def read_partition(paths: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in paths:
            with io.BufferedReader(open_file(path), 1 << 20) as file:
                stream = (
                    gzip.GzipFile(fileobj=file)
                    if file.peek(2).startswith(b"\x1f\x8b")
                    else file
                )
                try:
                    yield from (
                        (path, *row) for row in _iter_chunk_rows(stream, chunk_bytes)
                    )
                except (
                    EOFError,
                    KeyError,
                    ValueError,
                    gzip.BadGzipFile,
                    zlib.error,
                ) as error:
                    raise ValueError(f"Damaged archive {path}: {error}") from error

    return map_partition_rows(
        repartition_by_keys(archives.select("path").dropna()),
        read_partition,
        _CHUNK_SCHEMA,
    )


def resolve_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the full payload size and digest computed on read.

    A revisit inherits both from the record it references, whose page id is ``refers_to``. If that record is
    missing from ``chunks``, the revisit has only the digest declared in its header.
    """
    last_chunks = materialize(chunks.filter("is_last").drop("data"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    keyed = last_chunks.withColumn(
        "holder_id",
        when(is_revisit, col("refers_to_record")).otherwise(col("record_id")),
    )
    original_record_agg = (
        F.max,
        when(~is_revisit, struct("page_id", "bytes_so_far", "digest_so_far")),
    )
    return with_group_aggregates(
        keyed, "holder_id", "record_id", holder=original_record_agg
    ).select(
        "page_id",
        col("holder.bytes_so_far").alias("payload_bytes"),
        coalesce("holder.digest_so_far", "stated_digest").alias("payload_digest"),
        "record_type",
        when(is_revisit, col("holder.page_id")).alias("refers_to"),
        "record_id",
        "url",
        (col("chunk_no") + 1).alias("n_chunks"),
        (col("holder.digest_so_far") == col("stated_digest")).alias("digest_ok"),
    )


def _serialize_record(
    record_id: str, header: dict, chunks: Iterable[bytes], warc_date: str
) -> Iterator[bytes]:
    original_id = header["refers_to_record"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {header['size']}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(header["url"] or "about:blank", safe=_URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(header['sha1'])).decode()}",
        "WARC-Profile": original_id and _REVISIT_PROFILE,
        "WARC-Refers-To": original_id and f"<{original_id}>",
        "Page-ID": header["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + (0 if original_id else header["size"]),
    }
    warc_headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    yield f"WARC/1.1\r\n{warc_headers}\r\n{http_headers}".encode()
    if not original_id:
        digest = hashlib.sha1()
        for data in chunks:
            digest.update(data)
            yield data
        if digest.hexdigest() != header["sha1"]:
            raise ValueError(f"The chunks of {record_id} don't match its digest")
    yield b"\r\n\r\n"


def _iter_chunk_rows(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    while line := stream.readline(_MAX_HEADER_LINE):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:20]!r}")
        fields = _read_header_fields(stream)
        remaining_bytes = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            while remaining_bytes and line.strip():
                remaining_bytes -= len(
                    line := stream.readline(min(remaining_bytes, _MAX_HEADER_LINE))
                )
        record = (
            fields["warc-record-id"],
            fields.get("warc-type"),
            fields.get("warc-target-uri"),
            int(fields["page-id"]) if "page-id" in fields else None,
            fields.get("warc-refers-to"),
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        )
        digest, bytes_read = hashlib.sha1(), 0
        for chunk_no in count():
            data = stream.read(min(remaining_bytes, chunk_bytes))
            if remaining_bytes and not data:
                raise EOFError(f"{record[0]} lacks {remaining_bytes} bytes")
            digest.update(data)
            remaining_bytes = remaining_bytes - len(data)
            bytes_read = bytes_read + len(data)
            yield *record, chunk_no, data, bytes_read, base64.b32encode(
                digest.digest()
            ).decode(), not remaining_bytes
            if not remaining_bytes:
                break


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline(_MAX_HEADER_LINE).strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip(" \t<>")
    return fields
