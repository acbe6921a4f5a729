"""All texts in these tests are synthetic, with nonsense words as placeholders for insults."""

import random

import numpy as np
import pytest

from jornada.llm.block_max import BlockMaxIndex
from jornada.llm.toxicity import NeighbourSettings, score_toxicity
from tests.llm.support import documents, prose, create_df
from tests.support import collect_sorted_tuples

INSULTS = ["grawlix", "jarns", "nittles", "quimp", "squean", "plewd"]


def labels(spark, rows):
    return create_df(spark, rows, "doc_id long, toxic int")


def make_corpus(n_docs: int) -> list[tuple]:
    """Build (doc_id, text) rows of 80 words, appending two insults to every fifth text."""
    return [
        (
            n,
            " ".join(
                [prose(80, n), *random.Random(n).sample(INSULTS, 2 * (n % 5 == 0))]
            ),
        )
        for n in range(n_docs)
    ]


@pytest.mark.parametrize("levels", [2, 1000], ids=["many ties", "few ties"])
@pytest.mark.parametrize("k", [1, 10, 5000])
def test_index_top_k_matches_brute_force(levels, k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, levels, (2050, 60)) * (
        rng.random((2050, 60)) < np.geomspace(0.5, 0.001, 60)
    )
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in matrix]
    index = BlockMaxIndex(vectors[:2000], 60, block_size=8)
    for query, row in zip(vectors[2000:], matrix[2000:]):
        scores = (matrix[:2000] @ row).round(9)
        expected_ids = [
            vector_id
            for vector_id in np.argsort(-scores, kind="stable")[:k]
            if scores[vector_id] > 0
        ]
        neighbour_ids, similarities = index.nearest(query, k)
        assert neighbour_ids.tolist() == expected_ids and similarities == pytest.approx(
            scores[expected_ids]
        )


@pytest.mark.parametrize("max_examples", [20_000, 100], ids=["all labels", "a sample"])
def test_scores_unlabelled_texts_by_nearest_neighbours(
    spark, small_pieces, max_examples
):
    rows = make_corpus(900)
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(600)])
    scores_df = score_toxicity(
        documents(spark, rows),
        labels_df,
        NeighbourSettings(max_examples_per_label=max_examples),
    )
    for row in scores_df.filter("doc_id >= 600").collect():
        assert row.score > 0.9 if row.doc_id % 5 == 0 else row.score < 0.05
        assert bool(row.terms) == (row.doc_id % 5 == 0) == (len(row.evidence) == 3)
        for example in row.evidence:
            assert (
                example.example_id < 600
                and example.toxic == 1
                and 0 < example.similarity <= 1
            )
            assert any(term in rows[example.example_id][1] for term in row.terms)


def test_ranks_toxic_texts_above_clean_texts_with_few_labels(spark):
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(30)])
    scored_rows = score_toxicity(
        documents(spark, make_corpus(200)), labels_df
    ).collect()
    assert all(row.evidence for row in scored_rows if row.doc_id % 5 == 0)
    toxic_scores, clean_scores = (
        [
            row.score
            for row in scored_rows
            if row.doc_id >= 30 and (row.doc_id % 5 == 0) == label
        ]
        for label in (1, 0)
    )
    assert np.greater.outer(toxic_scores, clean_scores).mean() > 0.9


def test_detects_rare_toxic_term_alongside_common_terms(spark):
    rare_term_rows = [(n, f"{prose(80, n)} briffit") for n in range(1000, 1005)]
    labels_df = labels(
        spark,
        [(n, int(n % 5 == 0)) for n in range(600)]
        + [(n, 1) for n in range(1000, 1004)],
    )
    rows_by_id = {
        row.doc_id: row
        for row in score_toxicity(
            documents(spark, make_corpus(700) + rare_term_rows), labels_df
        ).collect()
    }
    assert "briffit" in rows_by_id[1004].terms
    assert rows_by_id[1004].score > max(
        rows_by_id[n].score for n in range(600, 700) if n % 5
    )


def test_scores_are_calibrated_to_noisy_label_rates(spark):
    rng = random.Random(1)
    label_rows = [
        (n, int(rng.random() < (0.6 if n % 5 == 0 else 0.1))) for n in range(4000)
    ]
    scores = dict(
        collect_sorted_tuples(
            score_toxicity(
                documents(spark, make_corpus(4500)), labels(spark, label_rows)
            ),
            "doc_id",
            "score",
        )
    )
    assert np.mean([scores[n] for n in range(4000, 4500, 5)]) == pytest.approx(
        0.6, abs=0.08
    )
    assert np.mean([scores[n] for n in range(4001, 4500, 5)]) == pytest.approx(
        0.1, abs=0.04
    )


def test_scores_edge_case_rows_by_text_only(spark):
    rows = make_corpus(300)
    edge_case_rows = [
        (None, rows[0][1]),
        (1000, None),
        (1001, ""),
        (1002, f"{prose(200_000, 1)} GRAWLIX, jarns!"),
        rows[0],
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (7777, 1),
    ]
    scores = collect_sorted_tuples(
        score_toxicity(
            documents(spark, rows + edge_case_rows), labels(spark, label_rows)
        ),
        "doc_id",
        "score",
    )
    scores_by_id = dict(scores)
    assert (
        len(scores) == 305
        and scores_by_id[None] == scores_by_id[0] > 0.9
        and scores_by_id[1002] > 0.9
    )
    assert 0 < scores_by_id[1000] == scores_by_id[1001] < 0.05


@pytest.mark.parametrize(("label", "expected"), [(None, 0.5), (0, 0), (1, 1)])
def test_single_class_or_null_labels_fall_back_to_base_rate(spark, label, expected):
    scores_df = score_toxicity(
        documents(spark, make_corpus(50)),
        labels(spark, [(n, label) for n in range(50)]),
    )
    assert [row.score for row in scores_df.collect()] == pytest.approx(
        [expected] * 50, abs=0.02
    )


def test_empty_input_returns_no_scores(spark):
    assert score_toxicity(documents(spark, []), labels(spark, [(1, 1)])).collect() == []
