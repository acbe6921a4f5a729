import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from jornada.llm.jobs import pack_documents
from jornada.llm.packing import assemble_sequences, pack_sequences
from jornada.llm.packing_plan import non_negative_least_squares, plan_packing
from jornada.llm.tokenization import to_uint32_ids
from tests.llm.support import documents, prose, create_df, with_clashing_columns


def make_tokenized_documents(spark, lengths):
    """Build documents with consecutive token IDs starting at doc_id, alternating uint16 and uint32 encoding."""
    ids = [
        (doc_id + np.arange(length)).astype("<u4" if doc_id % 2 else "<u2")
        for doc_id, length in enumerate(lengths)
    ]
    rows = [
        (doc_id, len(token_ids), token_ids.tobytes())
        for doc_id, token_ids in enumerate(ids)
    ]
    return with_clashing_columns(
        create_df(spark, rows, "doc_id long, n_tokens long, ids binary")
    )


def sequence_lengths(chunks, window: int) -> list[int]:
    token_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == token_counts[chunk.sequence_id] and chunk.length > 0
        token_counts[chunk.sequence_id] += chunk.length
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= window
    )
    return list(token_counts.values())


@pytest.mark.parametrize(
    ("lengths", "window"),
    [
        (np.random.default_rng(1).lognormal(5.5, 1, 3000).astype(int) + 1, 1024),
        ([513] * 200, 1024),
        ([1] * 3000 + [64, 65, 128, 1000], 64),
    ],
    ids=["long tail", "no two fit together", "one length dominates"],
)
def test_packs_every_token_exactly_once_with_low_padding(
    spark, small_pieces, lengths, window
):
    chunks = pack_sequences(make_tokenized_documents(spark, lengths), window).collect()
    ids_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            len(ids_by_doc[chunk.doc_id]),
            lengths[chunk.doc_id],
        )
        ids_by_doc[chunk.doc_id] += to_uint32_ids(chunk.ids, chunk.length).tolist()
    assert ids_by_doc == {
        doc_id: list(range(doc_id, doc_id + length))
        for doc_id, length in enumerate(lengths)
    }
    assert np.mean(sequence_lengths(chunks, window)) > 0.98 * window


def test_plan_packs_nearly_all_chunks_of_large_corpus_without_splitting():
    lengths = np.random.default_rng(2).lognormal(6.5, 1, 200_000).astype(int) % 4096 + 1
    histogram = np.bincount(lengths, minlength=4097) * 1_000_000
    plan = plan_packing(histogram, 256)
    used_counts = Counter()
    for repeats, pattern in plan.recipes:
        assert (
            len(pattern) <= 3
            and sum(plan.sizes[bucket] * count for bucket, count in pattern.items())
            <= 4096
        )
        used_counts.update(
            {bucket: repeats * count for bucket, count in pattern.items()}
        )
    available_counts = np.diff(histogram.cumsum()[plan.sizes], prepend=0)
    assert all(
        count <= available_counts[bucket] for bucket, count in used_counts.items()
    )
    assert used_counts.total() > 0.9999 * histogram.sum()


@pytest.mark.parametrize("seed", range(10))
def test_non_negative_least_squares_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((4, 7))
    target = rng.normal(1, 1, 4)
    solution = non_negative_least_squares(
        np.tile(np.arange(4), (7, 1)), matrix.T, target
    )
    errors = [np.linalg.norm(target)]
    for support in (
        list(indices)
        for size in range(1, 5)
        for indices in combinations(range(7), size)
    ):
        x = np.linalg.lstsq(matrix[:, support], target)[0]
        errors.append(
            np.linalg.norm(matrix[:, support] @ x - target)
            if (x >= 0).all()
            else np.inf
        )
    assert min(solution.values(), default=0) >= 0
    assert np.linalg.norm(
        matrix[:, list(solution)] @ list(solution.values()) - target
    ) == pytest.approx(min(errors))


@pytest.mark.parametrize(("length", "padded"), [(5, 16), (8, 8), (16, 16)])
def test_pads_sequences_unless_length_is_a_power_of_two(spark, length, padded):
    (sequence,) = assemble_sequences(
        pack_sequences(make_tokenized_documents(spark, [length]), 16), 16, pad_id=99
    ).collect()
    assert sequence == (0, [*range(length), *[99] * (padded - length)], [length])


def test_packs_edge_case_documents(spark, plain_ids):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, prose(30_000, 1)),
    ]
    chunks = pack_documents(documents(spark, rows)).collect()
    ids_by_doc = {doc_id: np.array(plain_ids(text, 2), "<u4") for doc_id, text in rows}
    assert all(
        chunk.ids_crc32
        == zlib.crc32(ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )
    assert sum(sequence_lengths(chunks, 4096)) == sum(
        len(ids_by_doc[doc_id]) for doc_id, _ in rows
    )
    assert pack_documents(documents(spark, [])).collect() == []
