"""All credentials in these tests are fake."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import col

from jornada.llm.jobs import secret_findings
from jornada.llm.randomness import generate_synthetic_samples, train_randomness_model
from jornada.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.support import documents, prose, create_df
from tests.support import collect_sorted_tuples

HEX = "0f3a9c1e7b5d2f8a4c6e0b1d"
ACCESS = "AKIA" + "MADE0UP0KEY0FOR0"
KEY = "q7ZxK2vP9wLmJ4tRb8YcH3nF"
IDENTIFIERS = """AbstractSingletonProxyFactoryBean getElementsByClassName MAX_CONNECTION_TIMEOUT_MS internationalization
    usr/local/share/applications content-security-policy 4111111111111111 2024-01-15_release_notes XMLHttpRequestUpload
    counterrevolutionary shouldComponentUpdate test_empty_table_gives_no_rows responsibilities version_2_backup_2023"""


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(
        generate_synthetic_samples(
            documents(spark, [(n, prose(50, n)) for n in range(20)])
        )
    )


def by_patterns(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    spans = [
        (kind, *match.span(1))
        for kind, (pattern, min_length) in rules.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_findings_match_python_regex_reference(spark, model):
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "to\u212aen",
        *"=:: \"'\n😀é",
        "abc",
        "abcdef",
        HEX,
        HEX[:12],
        ACCESS,
        "AKIA",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 25))
        for seed in range(1500)
    ]
    texts += ["token: token: abcdef", f"😀 {HEX} " * 20_000]
    findings = sorted(scan_secrets(documents(spark, enumerate(texts)), model).collect())
    assert [
        [span for span in row.secrets if span.kind != "random"] for row in findings
    ] == list(map(by_patterns, texts))


def test_model_flags_unseen_keys_but_not_unseen_identifiers(spark, model):
    rng = random.Random(1)
    letters = string.ascii_letters
    alphabets = [
        letters + string.digits + "+/",
        letters,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets * 100]
    tokens_df = create_df(
        spark, [(token,) for token in keys + IDENTIFIERS.split()], "token string"
    )
    flagged = {
        row.token for row in tokens_df.filter(model.is_random(col("token"))).collect()
    }
    assert flagged <= set(keys) and len(flagged) > 0.98 * len(keys)


def test_model_learns_from_custom_labels(spark):
    samples = [
        ("xy" * 50, True),
        ("xxyy" * 25, False),
        (None, True),
        ("", False),
        ("zz", None),
    ]
    model = train_randomness_model(
        create_df(spark, samples * 20, "token string, is_random boolean")
    )
    docs_df = documents(spark, [(1, f"{'yyxx' * 10} {'xy' * 20}")])
    assert collect_sorted_tuples(scan_secrets(docs_df, model)) == [
        (1, [("random", 41, 81)])
    ]


def test_model_findings_do_not_duplicate_pattern_matches(spark, model):
    (row,) = scan_secrets(
        documents(spark, [(1, f"é {KEY} token={HEX}")]), model
    ).collect()
    assert row.secrets == [("random", 2, 26), ("assign", 33, 57), ("hex", 33, 57)]


def test_redaction_replaces_only_secrets(spark, model):
    expected_by_text = {
        None: None,
        "": "",
        "nothing  here\n": "nothing  here\n",
        KEY: "#",
        f'😀 token = "x-{HEX}-{ACCESS}.y" and {HEX}, é': '😀 token = "#" and #, é',
        f"😀 {HEX} " * 20_000: "😀 # " * 20_000,
        KEY * 20_000: "#",
    }
    docs_df = documents(spark, [*enumerate(expected_by_text), (None, KEY), (None, KEY)])
    redacted_df = redact_secrets(docs_df, model, "#", length_column="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (n, text, len(text or "")) for n, text in enumerate(expected_by_text.values())
    ]
    assert collect_sorted_tuples(redacted_df, "doc_id", "text", "n_chars") == [
        (None, "#", 1),
        (None, "#", 1),
        *expected,
    ]


def test_trains_usable_model_from_empty_corpus(spark):
    model = train_randomness_model(generate_synthetic_samples(documents(spark, [])))
    assert scan_secrets(documents(spark, []), model).collect() == []
    assert collect_sorted_tuples(scan_secrets(documents(spark, [(1, KEY)]), model)) == [
        (1, [("random", 0, 24)])
    ]


def test_secret_findings_reports_full_match_spans_and_digest(spark, tmp_path):
    # Each case is (text, match counts, pattern spans, additional spans from the model).
    cases = [
        (None, (0, 0, 0), "", ""),
        ("password = short", (0, 0, 0), "", ""),
        (f'😀 Token = "{HEX}"', (1, 0, 1), "assign:2:35,hex:11:35", ""),
        (
            f"{HEX} 'API_KEY':{ACCESS}",
            (1, 1, 1),
            "hex:0:24,assign:26:55,access:35:55",
            "",
        ),
        (f"secret={KEY} {KEY}", (1, 0, 0), "assign:0:31", ",random:32:56"),
    ]
    documents(spark, enumerate(text for text, *_ in cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_tuples(secret_findings(spark, str(tmp_path))) == [
        (
            n,
            *counts,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            pattern_spans + model_spans,
        )
        for n, (_, counts, pattern_spans, model_spans) in enumerate(cases)
    ]
