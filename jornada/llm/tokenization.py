"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from jornada.llm.expressions import string_or_empty
from jornada.llm.ragged import lengths_to_offsets, ranges_to_indices
from jornada.operators.batches import slice_batches

_SLICE_BYTES = 8 << 20
_MAX_MEMO_BYTES = 40 << 20
_WORDS_PER_CALL = 500
_WORDS_PER_BATCH = 100_000
_PROBE_TEXT = "A  probe, isn't\nit?\t 12 é\r\n"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes full documents on executors, without special tokens, and appends ``end_id`` to each.

    The vocabulary file is read on the driver and broadcast, so executors don't need a local copy.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        self.end_id = end_id
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield (doc ids, token counts, flattened token ids) for each slice of ``doc_id`` and ``text`` rows."""
        # Workers reuse broadcast values, so a word cache stored in one persists across tasks.
        state = self._shared.value
        if "memo" not in state:
            state["memo"] = _WordEncodingCache(Tokenizer.from_str(state["definition"]))
        for batch in slice_batches(batches, _SLICE_BYTES):
            doc_ids = batch["doc_id"]
            for counts, ids in state["memo"].encode(batch["text"]):
                yield doc_ids[: len(counts)], counts + 1, np.insert(
                    ids.astype(np.uint32), counts.cumsum(), self.end_id
                )
                doc_ids = doc_ids[len(counts) :]


def tokenize(docs: DataFrame, encoder: DocumentEncoder) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` for each input row. Null text encodes to just the end token.

    ``ids`` contains little-endian uint16 values if they fit, and uint32 otherwise; see ``to_uint32_ids``.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, counts, ids in encoder.encode(batches):
            compact_ids = ids.astype("<u2" if ids.max() < 1 << 16 else "<u4")
            offsets = (lengths_to_offsets(counts) * compact_ids.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(compact_ids)]
            packed_ids = pa.Array.from_buffers(pa.binary(), len(counts), buffers)
            yield pa.record_batch(
                {"doc_id": doc_ids, "n_tokens": counts, "ids": packed_ids}
            )

    texts = docs.select(
        col("doc_id").cast("long"), string_or_empty("text").alias("text")
    )
    return texts.mapInArrow(encode_batches, "doc_id long, n_tokens long, ids binary")


def to_uint32_ids(packed_ids: bytes, n_tokens: int) -> np.ndarray:
    """Decode packed token ids into a little-endian uint32 array."""
    return np.frombuffer(
        packed_ids, "<u2" if len(packed_ids) == 2 * n_tokens else "<u4"
    ).astype("<u4")


class _WordEncodingCache:
    """Caches token ids per word if the tokenizer discards whitespace; otherwise encodes each text in full.

    Most words in a corpus are repeats, and copying cached ids is much cheaper than rerunning the subword merges.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_word = self._whole(_PROBE_TEXT) == [
            token for word in _PROBE_TEXT.split() for token in self._whole(word)
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (token counts, flattened token ids) for small batches of ``texts``, in input order."""
        if not self._by_word:
            encoded = (np.array(self._whole(text.as_py())) for text in texts)
            yield from ((np.array([len(ids)]), ids) for ids in encoded)
            return
        if (
            self._words.nbytes + self._ids.nbytes + self._offsets.nbytes
            > _MAX_MEMO_BYTES
        ):
            self._forget()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        text_offsets = words.offsets.to_numpy()
        words = words.flatten().dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - self._offsets[cache_indices]

        split_points = (
            np.flatnonzero(np.diff(text_offsets[:-1] // _WORDS_PER_BATCH)) + 1
        )
        for start, stop in pairwise([0, *split_points, len(texts)]):
            bounds = text_offsets[start : stop + 1]
            batch = word_indices[bounds[0] : bounds[-1]]
            yield np.diff(
                lengths_to_offsets(lengths[batch])[bounds - bounds[0]]
            ), self._ids[ranges_to_indices(starts[batch], lengths[batch])]

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and adding any cache misses. ``words`` must be distinct."""
        cache_indices = np.full(len(words), -1)
        hit_positions = pc.index_in(self._words, words)
        cache_indices[hit_positions.drop_null().to_numpy()] = np.flatnonzero(
            hit_positions.is_valid().to_numpy(zero_copy_only=False)
        )
        miss_positions = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_positions] = len(self._words) + np.arange(
            len(miss_positions)
        )

        new_words = words.take(miss_positions)
        ids = [self._ids]
        offsets = [self._offsets]
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            batch = (
                new_words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self._ids.dtype))
            lengths = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            )
            offsets.append(offsets[-1][-1] + lengths.cumsum())
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(
            offsets, dtype=np.int32
        )
        return cache_indices

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._words, self._offsets = pa.array([], pa.string()), np.zeros(1, np.int32)
        self._ids = np.zeros(
            0, np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        )
