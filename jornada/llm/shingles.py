"""Word shingles as sorted 64-bit hashes, and their MinHash signatures."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from jornada.operators.batches import slice_batches

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


def with_shingles(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Convert (``node``, ``text``) rows to (``node``, ``shingles``) rows."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = [
                shingles.view(np.int64)
                for shingles in shingle_sets(batch["text"], shingle_size)
            ]
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": pa.array(sets, pa.list_(pa.int64())),
                }
            )

    return texts.select("node", "text").mapInArrow(
        shingle_batches, "node long, shingles array<long>"
    )


def compute_sketches(texts: DataFrame, shingle_size: int, n_hashes: int) -> DataFrame:
    """Replace ``text`` with a sketch of its shingle set, keeping ``doc_id`` and ``row_key``.

    ``set_id`` is a 128-bit hash of the set. ``signature`` stores the low 16 bits of each MinHash value: all the
    low bytes, followed by all the high bytes.
    """
    multipliers = np.array(
        [xxh3_64_intdigest(b"", seed) % 2**32 | 1 for seed in range(n_hashes)],
        np.uint32,
    )

    def compute_signature(shingles: np.ndarray) -> bytes:
        min_hashes = np.full(n_hashes, 2**32 - 1, np.uint32)
        keys = (shingles >> 32).astype(np.uint32)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            min_hashes = np.minimum(
                min_hashes,
                (keys[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers).min(
                    axis=0
                ),
            )
        return np.concatenate([min_hashes, min_hashes >> 8]).astype(np.uint8).tobytes()

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = list(shingle_sets(batch["text"], shingle_size))
            sketch_columns = {
                "n_shingles": [len(shingles) for shingles in sets],
                "set_id": [xxh3_128_digest(shingles.tobytes()) for shingles in sets],
                "signature": [compute_signature(shingles) for shingles in sets],
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    **sketch_columns,
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, row_key long, n_shingles long, set_id binary, signature binary",
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_size`` words
    produces one shingle, or none if it has no words.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[encoded.indices.to_numpy()]
    empty_hash = xxh3_64_intdigest(b"")
    for word_hashes in np.split(hashes, words.offsets.to_numpy()[1:-1]):
        word_hashes = word_hashes[word_hashes != empty_hash]
        width = min(shingle_size, len(word_hashes))
        shingles = np.zeros(len(word_hashes) - width + bool(width), np.uint64)
        for offset in range(width):
            shingles = (
                shingles
                ^ (shingles >> 29)
                ^ word_hashes[offset : offset + len(shingles)]
            ) * _MULTIPLIER
        shingles.sort()
        yield np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))
