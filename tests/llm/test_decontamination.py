"""All benchmark items in these tests are synthetic."""

import math
import random

import pytest
from pyspark.sql.functions import array, col, lit

from jornada.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from jornada.llm.simhash import block_keys, flip_masks, with_fingerprint
from tests.llm.support import documents, prose, create_df, with_clashing_columns, words
from tests.support import collect_sorted_tuples


def make_benchmark(spark, items):
    return with_clashing_columns(
        create_df(spark, list(items), "item_id long, text string")
    )


def find_leaks_by_brute_force(
    texts: list[list[str]], items: dict[int, list[str]]
) -> dict[tuple, float]:
    """Return the highest passage similarity for each (doc_id, item_id) pair that scores at least 0.8."""

    def get_shingles(tokens: list[str]) -> set[tuple]:
        return set(zip(*(tokens[offset:] for offset in range(5))))

    item_shingles = {item_id: get_shingles(item) for item_id, item in items.items()}
    leaks = {}
    for item_id, item in items.items():
        weights = {
            s: math.log1p(
                len(items) / sum(s in other for other in item_shingles.values())
            )
            for s in item_shingles[item_id]
        }
        window_size = len(item) + 2 * (len(item) // 4)
        for doc_id, text in enumerate(texts):
            if get_shingles(text) & item_shingles[item_id]:
                max_weight = max(
                    sum(
                        weights.get(s, 0)
                        for s in get_shingles(text[start : start + window_size])
                    )
                    for start in range(len(text))
                )
                leaks[doc_id, item_id] = round(max_weight / sum(weights.values()), 9)
    return {pair: similarity for pair, similarity in leaks.items() if similarity >= 0.8}


def collect_detected_leaks(
    spark, texts: list[list[str]], items: dict[int, list[str]]
) -> dict[tuple, float]:
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    leaks_df = find_leaks(
        docs_df,
        make_benchmark(
            spark, [(item_id, " ".join(item)) for item_id, item in items.items()]
        ),
    )
    return {(row.doc_id, row.item_id): row.similarity for row in leaks_df.collect()}


def test_fingerprint_is_bitwise_majority_of_hashes(spark):
    rng = random.Random(1)
    widths = [1, 3, 5, 11, 21, 31]
    rows = [
        ([rng.getrandbits(64) - 2**63 for _ in range(40)], rng.randrange(9), width)
        for width in widths * 5
    ]
    for row in with_fingerprint(
        create_df(spark, rows, "hashes array<long>, start int, width int"), widths
    ).collect():
        window = row.hashes[row.start :][: row.width]
        bit_counts = [sum(value >> bit & 1 for value in window) for bit in range(64)]
        assert row.fingerprint % 2**64 == sum(
            1 << bit for bit in range(64) if 2 * bit_counts[bit] > row.width
        )


@pytest.mark.parametrize("radius", [3, 7, 8])
def test_fingerprints_within_hamming_radius_share_a_block_key(spark, radius):
    rng = random.Random(radius)
    evenly_spread_flips = [
        sum(1 << (16 * (n % 4) + n // 4 + shift) for n in range(radius))
        for shift in range(12)
    ]
    bit_flips = evenly_spread_flips + [
        sum(1 << bit for bit in rng.sample(range(63), radius)) for _ in range(300)
    ]
    pairs = [
        (original := rng.getrandbits(64) - 2**63, original ^ flip) for flip in bit_flips
    ]
    keys_df = create_df(spark, pairs, "a long, b long").select(
        *(array(*block_keys(col(name), lit(7))) for name in "ab")
    )
    assert all(
        {key ^ mask for key in a for mask in flip_masks(radius)} & set(b)
        for a, b in keys_df.collect()
    )


@pytest.mark.parametrize(
    "max_index_rows", [4_000_000, 20_000], ids=["one block", "several blocks"]
)
def test_detects_items_of_any_length_at_any_offset(spark, max_index_rows):
    lengths = [1, 2, 4, 5, 6, 9, 13, 14, 18, 19, 27, 39, 40, 500]
    items = {n: prose(n, n).replace(" ", "q ") + "q" for n in lengths}
    contaminated_rows = [
        (100 * n + offset, f"{prose(offset, 900)} {items[n]} {prose(offset % 3, 901)}")
        for n in lengths
        for offset in range(11)
    ]
    clean_rows = [(-n, prose(300, 1000 + n)) for n in range(1, 50)]
    config = LeakSearchConfig(max_index_rows=max_index_rows)
    leaks_df = find_leaks(
        documents(spark, contaminated_rows + clean_rows),
        make_benchmark(spark, items.items()),
        config,
    )
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id", "similarity") == [
        (doc_id, doc_id // 100, 1.0) for doc_id, _ in contaminated_rows
    ]


def test_flags_reformatted_and_lightly_edited_items_but_not_reordered_or_partial_items(
    spark,
):
    item = words(60, 1)
    variants = [
        ",\n".join(item).upper(),
        " ".join(item[:30] + ["new"] + item[30:]),
        " ".join(item[:29] + item[30:]),
    ]
    variants += [" ".join(item[::-1]), " ".join(item[:42])]
    docs_df = documents(
        spark,
        [
            (n, f"{prose(50, 2)} {text} {prose(50, 3)}")
            for n, text in enumerate(variants)
        ],
    )
    benchmark_df = make_benchmark(spark, [(7, " ".join(item))])
    flagged = collect_sorted_tuples(
        flag_contaminated(docs_df, benchmark_df), "doc_id", "contaminated", "similarity"
    )
    assert [row[1:] for row in flagged] == [
        (True, pytest.approx(n / 56)) for n in (56, 52, 51)
    ] + [(False, None)] * 2


def test_detects_trimmed_and_edited_items_at_every_alignment(spark):
    items, variants = {n: words(n, n) for n in (19, 29, 40)}, []
    # Generate synthetic trimmed and corrupted variants of each item.
    for n, item in items.items():
        min_length = math.ceil(0.8 * (n - 4)) + 4
        variants += [
            item[offset : offset + length]
            for length in (min_length - 1, min_length)
            for offset in range(n - length + 1)
        ]
        for offset in range(n):
            before, after = item[:offset], item[offset + 1 :]
            variants += [
                before + after,
                [*before, "new", *after],
                [*before, "new", item[offset], *after],
            ]
    texts = [
        words(offset, 1000 + n) + variant + words(offset % 3, 2000 + n)
        for n, variant in enumerate(variants)
        for offset in range(10)
    ]
    expected = find_leaks_by_brute_force(texts, items)
    actual = collect_detected_leaks(spark, texts, items)
    assert 0 < len(actual) == len(expected) < len(texts)
    assert actual == pytest.approx(expected)


def test_similarity_counts_distinct_shingles_within_a_single_passage(spark):
    rng, texts = random.Random(1), []
    items = {n: words(12, 1) + words(30, 10 + n) for n in range(3)} | {
        3: words(7, 2) * 4
    }
    # Synthetic texts: split an item into two overlapping fragments, shuffle them, repeat one and insert a gap.
    for item in list(items.values()) * 100:
        split_index = rng.randrange(len(item))
        first, second = rng.sample(
            [item[: split_index + rng.randrange(5)], item[split_index:]], 2
        )
        texts.append(first * rng.randint(1, 3) + words(rng.randrange(30), 99) + second)
    expected = find_leaks_by_brute_force(texts, items)
    actual = collect_detected_leaks(spark, texts, items)
    assert 0 < len(actual) == len(expected) < len(texts)
    assert actual == pytest.approx(expected)


def test_leak_start_word_matches_item_alignment(spark):
    item = words(40, 1)
    texts = [
        words(13, 2) + item + words(70, 3) + item,
        words(13, 2) + item[4:],
        item[4:],
        item[20:25] + item,
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(map(" ".join, texts))),
        make_benchmark(spark, [(1, " ".join(item))]),
    )
    assert collect_sorted_tuples(leaks_df, "doc_id", "start_word") == [
        (0, 13),
        (1, 9),
        (2, 0),
        (3, 5),
    ]


def test_downweights_shingles_shared_by_many_items(spark):
    instructions = prose(44, 1)
    benchmark_df = make_benchmark(
        spark, [(n, f"{instructions} {prose(8, 100 + n)}") for n in range(20)]
    )
    leaks_df = find_leaks(
        documents(spark, [(1, instructions)]),
        benchmark_df,
        LeakSearchConfig(min_similarity=0),
    )
    shared_weight = 40 * math.log(2)
    assert [row.similarity for row in leaks_df.collect()] == pytest.approx(
        [shared_weight / (shared_weight + 8 * math.log(21))] * 20
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = prose(20, 1)
    long_text = f"{prose(200_000, 2)} {item}"
    rows = [
        (None, item),
        (None, "clean"),
        (1, item),
        (1, item),
        (1, "clean"),
        (2, None),
        (3, ""),
        (4, long_text),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = make_benchmark(
        spark, [(None, item), (5, item), (5, item), (6, None), (7, "?!")]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, "clean"),
        (2, None),
        (3, ""),
    ]
    assert [
        n
        for _, n in collect_sorted_tuples(
            flag_contaminated(docs_df, benchmark_df), "doc_id", "n_items"
        )
    ] == [0, 2, 0, 2, 2, 0, 0, 2]
    assert find_leaks(docs_df, make_benchmark(spark, [])).collect() == []
    assert flag_contaminated(documents(spark, []), benchmark_df).collect() == []
