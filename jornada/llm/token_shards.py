"""Read and write token ids as compressed binary shards with random access.

Each shard stores a range of documents in the following layout, with all integers little-endian::

    token data        concatenated token ids in ``pfor`` blocks; the last block is padded with its last id
    block index       start byte offset of each block, then the end offset of the last block (8 bytes each)
    document index    doc_id (8 bytes), doc_id validity flag (1 byte), token count (8 bytes)
    footer            block count, document count (8 bytes each), magic bytes "JPFOR001"
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from jornada.llm.expressions import string_or_empty
from jornada.llm.file_sets import attempt_file_name, commit_manifest, read_manifest
from jornada.llm.pfor import BLOCK, decode_blocks, encode_blocks
from jornada.llm.ragged import lengths_to_offsets
from jornada.llm.tokenization import DocumentEncoder
from jornada.operators.batches import map_partition_rows
from jornada.operators.partitions import repartition_by_keys
from jornada.sources.filesystem import qualify_path
from jornada.sources.task_files import create_file, open_file

_MAGIC = b"JPFOR001"
_FOOTER_FORMAT = "<qq8s"
_DOCUMENT_INDEX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")]
)
# Encode and decode token ids in batches small enough to fit in the CPU cache.
_TOKENS_PER_BATCH = 1024 * BLOCK


def write_token_shards(
    docs: DataFrame, folder: str, encoder: DocumentEncoder, percentile: float = 90
) -> DataFrame:
    """Tokenize ``text``, write one shard per task in ascending ``doc_id`` order, and return the manifest.

    Null text encodes to just the end token. Every row is written as a document: duplicate ids are ordered by
    text hash, and null ids sort last. Other columns are ignored, and empty input produces no shards.
    """
    folder = qualify_path(docs.sparkSession, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = encoder.encode(batches)
        if first_batch := next(encoded_batches, None):
            file_name = attempt_file_name("tokens", ".pfor")
            with create_file(f"{folder}/{file_name}") as file:
                doc_index = write_shard(
                    file, chain([first_batch], encoded_batches), percentile
                )
                stats = {
                    "n_documents": len(doc_index),
                    "n_tokens": doc_index["n_tokens"].sum(),
                    "n_bytes": file.tell(),
                }
            yield pa.RecordBatch.from_pylist([{"file": file_name, **stats}])

    sort_keys = [col("doc_id").asc_nulls_last(), col("text_hash")]
    texts = docs.select(
        col("doc_id").cast("long"), string_or_empty("text").alias("text")
    )
    sorted_texts = (
        texts.withColumn("text_hash", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = sorted_texts.mapInArrow(
        write_partition, "file string, n_documents long, n_tokens long, n_bytes long"
    )
    return commit_manifest(shards, folder)


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` contains little-endian uint32 values, so the result can be passed to ``pack_sequences``.
    """

    def read_partition(shards: Iterator[tuple]) -> Iterator[tuple]:
        for path, shard_start in shards:
            with open_file(path) as file:
                for doc_id, start, ids in ShardReader(file).documents():
                    yield doc_id, shard_start + start, len(ids), ids.astype(
                        "<u4", copy=False
                    ).tobytes()

    # An unpartitioned window is safe here because the manifest has only one small row per write task.
    token_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    shards = read_manifest(spark, qualify_path(spark, folder)).select(
        "path", token_offset.alias("start")
    )
    return map_partition_rows(
        repartition_by_keys(shards),
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def write_shard(
    file: BinaryIO, encoded_batches: Iterable[tuple], percentile: float
) -> np.ndarray:
    """Write the output of ``DocumentEncoder.encode`` as one shard and return its document index."""
    index_chunks = []
    block_sizes = []
    pending_ids = np.zeros(0, np.uint32)

    def write_blocks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), _TOKENS_PER_BATCH):
            data, sizes = encode_blocks(
                ids[start : start + _TOKENS_PER_BATCH], percentile
            )
            file.write(data)
            block_sizes.append(sizes)

    for doc_ids, counts, ids in encoded_batches:
        index_chunks.append(
            np.rec.fromarrays(
                [doc_ids.fill_null(0), doc_ids.is_valid(), counts],
                _DOCUMENT_INDEX_DTYPE,
            )
        )
        pending_ids = np.concatenate([pending_ids, ids])
        full_blocks, pending_ids = np.split(
            pending_ids, [len(pending_ids) // BLOCK * BLOCK]
        )
        write_blocks(full_blocks)
    write_blocks(np.pad(pending_ids, (0, -len(pending_ids) % BLOCK), mode="edge"))

    doc_index = np.concatenate(index_chunks)
    block_starts = lengths_to_offsets(np.concatenate(block_sizes)).astype("<i8")
    file.write(block_starts.tobytes() + doc_index.tobytes())
    file.write(
        struct.pack(_FOOTER_FORMAT, len(block_starts) - 1, len(doc_index), _MAGIC)
    )
    return doc_index


class ShardReader:
    """Random-access shard reader that decodes only the blocks covering the requested token range."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_offset = file.seek(-struct.calcsize(_FOOTER_FORMAT), 2)
        n_blocks, n_documents, magic = struct.unpack(_FOOTER_FORMAT, file.read())
        if magic != _MAGIC:
            raise ValueError("The file is not a token shard, or is cut short")
        file.seek(
            footer_offset
            - n_documents * _DOCUMENT_INDEX_DTYPE.itemsize
            - (n_blocks + 1) * 8
        )
        self._block_starts = np.frombuffer(file.read((n_blocks + 1) * 8), "<i8")
        self._documents = np.frombuffer(
            file.read(n_documents * _DOCUMENT_INDEX_DTYPE.itemsize),
            _DOCUMENT_INDEX_DTYPE,
        )
        self.n_tokens = int(self._documents["n_tokens"].sum())

    def ids(self, start: int, stop: int) -> np.ndarray:
        stop = min(stop, self.n_tokens)
        if start >= stop:
            return np.zeros(0, np.uint32)
        block_offsets = self._block_starts[start // BLOCK : (stop - 1) // BLOCK + 2]
        self._file.seek(int(block_offsets[0]))
        values = decode_blocks(
            self._file.read(int(block_offsets[-1] - block_offsets[0])),
            block_offsets[:-1] - block_offsets[0],
        )
        return values[start % BLOCK :][: stop - start]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield each document's id, token offset within the shard, and token ids."""
        start, buffer = 0, np.zeros(0, np.uint32)
        for doc_id, has_id, n_tokens in self._documents.tolist():
            if len(buffer) < n_tokens:
                buffer = self.ids(start, start + max(n_tokens, _TOKENS_PER_BATCH))
            yield doc_id if has_id else None, start, buffer[:n_tokens]
            start = start + n_tokens
            buffer = buffer[n_tokens:]
