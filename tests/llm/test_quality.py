import random
import re
from collections import Counter

import numpy as np
import pytest

from jornada.llm.quality import fit_prior, evaluate_documents, filter_by_quality
from tests.llm.support import documents, prose, create_df
from tests.support import collect_sorted_tuples

CLEAN_TEXT = prose(30, 0)
# Synthetic low-quality text that violates only a soft rule.
SYMBOL_HEAVY_TEXT = CLEAN_TEXT.replace(" ", " | ")


def compute_expected_metrics(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_text_metrics_match_python_reference(spark):
    fragments = ["a "] * 12 + [
        "b ",
        "a\n",
        "a\r\n",
        "\n",
        " \n",
        "\t",
        "\x0b",
        "\xa0",
        "😀",
        "#",
        "<",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 90))
        for seed in range(400)
    ]
    texts += [
        None,
        "",
        "a " * 8,
        "a " * 9,
        f"{prose(60_000, 1)}\n{prose(40_000, 1)}",
        "x " * 100_000,
    ]
    evaluated_df = evaluate_documents(documents(spark, enumerate(texts)))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert collect_sorted_tuples(evaluated_df, "doc_id", *metric_columns) == [
        (n, *compute_expected_metrics(text)) for n, text in enumerate(texts)
    ]


def test_host_failure_rate_determines_which_documents_are_retained(spark, small_pieces):
    texts_by_host = {
        "https://www.Spam.example/page": [CLEAN_TEXT] * 10 + ["short"] * 90,
        "spam.example": [CLEAN_TEXT],
        "mixed.example": [CLEAN_TEXT] * 80 + [SYMBOL_HEAVY_TEXT] * 20,
        "unlucky.example": [CLEAN_TEXT, "short", "short"],
        "careful.example": [CLEAN_TEXT] * 998 + [SYMBOL_HEAVY_TEXT, "short"],
        None: [CLEAN_TEXT] + [SYMBOL_HEAVY_TEXT] * 50,
    }
    rows = [(text, host) for host, texts in texts_by_host.items() for text in texts]
    evaluated_df = evaluate_documents(
        documents(spark, [(n, *row) for n, row in enumerate(rows)])
    )
    assert collect_sorted_tuples(
        evaluated_df.groupBy("host", "host_verdict").agg({"kept": "count_if"})
    ) == [
        (None, "watched", 1),
        ("careful.example", "trusted", 999),
        ("mixed.example", "watched", 80),
        ("spam.example", "blocked", 0),
        ("unlucky.example", "watched", 1),
    ]
    host_rates = dict(
        collect_sorted_tuples(evaluated_df.select("host", "host_rate").distinct())
    )
    assert 0.44 < host_rates["unlucky.example"] < 0.6 and host_rates[
        "spam.example"
    ] == pytest.approx(90 / 101, abs=0.03)


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(5)
    doc_counts = rng.integers(1, 200, 4000)
    failure_counts = rng.binomial(doc_counts, rng.beta(4, 16, 4000))
    counts_df = create_df(
        spark, list(zip(doc_counts, failure_counts)), "documents long, failures long"
    )
    assert fit_prior(counts_df) == pytest.approx((0.2, 20), rel=0.15)


def test_filters_rows_with_null_or_duplicate_ids_individually(spark):
    rows = [
        (None, CLEAN_TEXT),
        (None, None),
        (1, CLEAN_TEXT),
        (1, CLEAN_TEXT),
        (1, ""),
        *[(2, "short")] * 40,
    ]
    docs_df = documents(spark, rows)
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == [
        (None, CLEAN_TEXT),
        (1, CLEAN_TEXT),
        (1, CLEAN_TEXT),
    ]
    assert evaluate_documents(documents(spark, [])).collect() == []
