import io
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from jornada.llm import tokenization
from jornada.llm.pfor import BLOCK, decode_blocks, encode_blocks
from jornada.llm.token_shards import (
    ShardReader,
    read_token_shards,
    write_shard,
    write_token_shards,
)
from jornada.llm.tokenization import (
    DocumentEncoder,
    to_uint32_ids,
    tokenize,
    tokenizer_file,
)
from tests.llm.support import documents, prose


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 9), min_size=1),
    st.floats(0, 100),
)
def test_block_encoding_round_trips(numbers, percentile):
    values = np.concatenate([np.resize(numbers, 2 * BLOCK), np.arange(BLOCK)]).astype(
        np.uint32
    )
    encoded, block_sizes = encode_blocks(values, percentile)
    assert len(encoded) == block_sizes.sum()
    assert (
        decode_blocks(encoded, block_sizes.cumsum() - block_sizes).tolist()
        == values.tolist()
    )


def test_patches_outlier_without_increasing_block_bit_width():
    values = 1000 + np.arange(BLOCK) % 2
    values[5] = 1000 + 0x20301
    header = bytes([0xE8, 3, 0, 0, 1, 1, 3])
    bit_plane = b"\x55" * 16
    exception = bytes([5, 0x80, 0x01, 0x01])
    assert encode_blocks(values, 90)[0] == header + bit_plane + exception


def test_shard_reader_reads_arbitrary_ranges():
    ids = np.random.default_rng(3).zipf(1.3, 1000).astype(np.uint32)
    buffer = io.BytesIO()
    write_shard(
        buffer,
        [
            (pa.array([7]), np.array([300]), ids[:300]),
            (pa.array([8]), np.array([700]), ids[300:]),
        ],
        90,
    )
    reader = ShardReader(buffer)
    for start, stop in [(0, 1000), (127, 129), (128, 256), (999, 5000), (40, 40)]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="cut short"):
        ShardReader(io.BytesIO(buffer.getvalue()[:-1]))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(
    spark, vocabulary, small_pieces, monkeypatch, name
):
    monkeypatch.setattr(tokenization, "_MAX_MEMO_BYTES", 5000)
    # Build synthetic texts from characters that are edge cases for whitespace splitting.
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0\u2003\u0301\x00",
        "e",
        "Σ",
        "İ",
        "'s",
        "1",
        "..",
        "😀",
        "語",
        "<|endoftext|>",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 30))
        for seed in range(600)
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = DocumentEncoder(spark, tokenizer_file(name), 70_000)
    rows = sorted(tokenize(documents(spark, enumerate(texts)), encoder).collect())
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 70_000]
        for text in texts
    ]
    assert [to_uint32_ids(row.ids, row.n_tokens).tolist() for row in rows] == expected


def test_shards_round_trip_in_doc_id_order(
    spark, tmp_path, vocabulary, plain_ids, small_pieces
):
    rows = [(-5, None), (0, ""), (1, prose(60_000, 0)), (2, "twice"), (2, "twice")]
    rows += [*((n, prose(n % 50, n)) for n in range(3, 200)), (None, "no id")]
    output_dir = str(tmp_path / "with space")
    encoder = DocumentEncoder(spark, vocabulary, 1)
    manifest = write_token_shards(
        documents(spark, rows[::-1]), output_dir, encoder
    ).collect()
    assert len(manifest) == 5 and all(
        Path(output_dir, shard.file).stat().st_size == shard.n_bytes
        for shard in manifest
    )
    # Simulate a partial file left by a lost executor.
    Path(output_dir, "tokens-00000001-lost.pfor").write_bytes(b"half")

    start = 0
    for (doc_id, text), row in zip(
        rows,
        read_token_shards(spark, output_dir).orderBy("start").collect(),
        strict=True,
    ):
        assert (
            row.doc_id,
            row.start,
            to_uint32_ids(row.ids, row.n_tokens).tolist(),
        ) == (doc_id, start, plain_ids(text, 1))
        start += row.n_tokens
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(documents(spark, rows), output_dir, encoder)


def test_empty_input_writes_no_shards(spark, tmp_path, vocabulary):
    assert write_token_shards(
        documents(spark, []), str(tmp_path), DocumentEncoder(spark, vocabulary, 1)
    ).isEmpty()
    assert read_token_shards(spark, str(tmp_path)).collect() == []
