"""All pages and archives in these tests are synthetic, including the corrupt ones."""

import base64
import gzip
import hashlib
import re
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from jornada.llm.warc import (
    build_page_records,
    read_chunks,
    resolve_records,
    write_archives,
)
from tests.llm.support import prose, create_df, with_clashing_columns
from tests.support import collect_sorted_tuples

RECORD_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\ncontent-length: 4\r\n\r\ninfo\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:b>\r\nWARC-Refers-To: <urn:elsewhere>\r\n"
    b"WARC-Payload-Digest: sha1:STATED\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:c>\r\nContent-Type: application/http\r\n"
    b"Content-Length: 23\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n"
)


def digest(text: str) -> str:
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def pages(spark, rows):
    return with_clashing_columns(
        create_df(spark, rows, "page_id long, url string, html string")
    )


def round_trip(spark, output_dir, rows, **options) -> list[tuple]:
    records_df = resolve_records(
        read_chunks(
            write_archives(
                *build_page_records(pages(spark, rows), **options), str(output_dir)
            )
        )
    )
    assert all(row.digest_ok for row in records_df.collect())
    return collect_sorted_tuples(
        records_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def test_deduplicates_payloads_keeping_largest_page_id(spark, tmp_path, small_pieces):
    payload = RECORD_LIKE_PAYLOAD
    rows = [
        (None, "u", payload),
        (0, None, None),
        (1, "a\r\nb ñ", ""),
        (2, "u", payload),
        (2, "u", payload),
    ]
    assert round_trip(
        spark, tmp_path, rows + [(n, "u", "hot") for n in range(3, 300)], chunk_bytes=5
    ) == [
        (None, 37, digest(payload), "revisit", 2),
        (0, 0, digest(""), "revisit", 1),
        (1, 0, digest(""), "response", None),
        (2, 37, digest(payload), "response", None),
        *((n, 3, digest("hot"), "revisit", 299) for n in range(3, 299)),
        (299, 3, digest("hot"), "response", None),
    ]


def test_small_payloads_skip_deduplication_and_empty_input_yields_no_records(
    spark, tmp_path
):
    records = round_trip(
        spark, tmp_path / "some", [(1, "u", "ab"), (2, "u", "ab")], min_revisit_bytes=3
    )
    assert [record[3] for record in records] == ["response", "response"]
    assert round_trip(spark, tmp_path / "none", []) == []


def test_reads_large_payload_in_chunks_with_running_digests(spark, tmp_path):
    html = prose(200_000, 1).replace("é", "e")
    manifest_df = write_archives(
        *build_page_records(pages(spark, [(1, "u", html)])), str(tmp_path)
    )
    chunks = read_chunks(manifest_df, chunk_bytes=100_000).orderBy("chunk_no").collect()
    assert b"".join(chunk.data for chunk in chunks).decode() == html
    assert max(len(chunk.data) for chunk in chunks) == 100_000
    assert all(
        chunk.digest_so_far == digest(html[: chunk.bytes_so_far]) for chunk in chunks
    )
    assert [chunk.is_last for chunk in chunks] == [False] * 17 + [True]


def test_writes_each_record_as_gzip_member_with_correct_content_length(spark, tmp_path):
    duplicates_df = pages(spark, [(1, "http://a.example/", "é"), (2, "u", "é")])
    manifest_df = write_archives(*build_page_records(duplicates_df), str(tmp_path))
    data = b"".join(
        Path(tmp_path, row.file).read_bytes() for row in manifest_df.collect()
    )
    payloads = []
    while data:
        decompressor = zlib.decompressobj(31)
        header, _, body = decompressor.decompress(data).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and re.search(
            rb"WARC-Date: \d{4}-\d\d-\d\dT[\d:]{8}Z", header
        )
        assert (
            body[int(re.search(rb"Content-Length: (\d+)", header)[1]) :] == b"\r\n\r\n"
        )
        data = decompressor.unused_data
        payloads = [*payloads, body.split(b"\r\n\r\n")[1]]
    assert sorted(payloads) == [b"", "é".encode()]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reads_third_party_archives_and_raises_on_truncation(spark, tmp_path, pack):
    (tmp_path / "whole").write_bytes(pack(THIRD_PARTY_WARC))
    (tmp_path / "cut").write_bytes(pack(THIRD_PARTY_WARC)[:-6])
    valid_df, truncated_df = (
        read_chunks(create_df(spark, [(str(tmp_path / name),)], "path string"))
        for name in ("whole", "cut")
    )
    assert collect_sorted_tuples(
        resolve_records(valid_df), "record_id", "payload_bytes", "payload_digest"
    ) == [
        ("urn:a", 4, digest("info")),
        ("urn:b", None, "STATED"),
        ("urn:c", 4, digest("body")),
    ]
    with pytest.raises(PySparkException, match="Damaged archive"):
        truncated_df.collect()


def test_write_fails_on_missing_chunk(spark, tmp_path):
    records_df, chunks_df = build_page_records(
        pages(spark, [(1, "u", "abcdef")]), chunk_bytes=2
    )
    with pytest.raises(PySparkException, match="don't match its digest"):
        write_archives(records_df, chunks_df.filter("chunk_no != 1"), str(tmp_path))
