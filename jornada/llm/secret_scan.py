"""Detect and redact credentials using known patterns and a Markov model of random strings.

Scans use only row-level Spark built-in functions, so they require no shuffle.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    exists,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from jornada.llm.expressions import let, evaluate_once, string_or_empty, prefix_scan
from jornada.llm.randomness import TOKEN_CHARACTER, RandomnessModel

RANDOM = "random"
PLACEHOLDER = "[REDACTED]"
# Kind -> (regex, capture group of the secret, minimum secret length). The group must be at the end of the match.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the ``secrets`` that ``find_secret_spans`` detects in ``text`` for each input row.

    Null or empty text has no secrets. Duplicate rows and null ids are scanned normally, other columns are
    ignored, and empty input produces empty output.
    """
    return docs.select(
        "doc_id",
        evaluate_once(
            find_secret_spans(string_or_empty("text"), model, whole_matches)
        ).alias("secrets"),
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    placeholder: str = PLACEHOLDER,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping secrets into one replacement.

    No rows are dropped. ``length_column`` is set to the new text length for redacted rows. Texts without secrets
    (including nulls) and all other columns are unchanged.
    """
    text = string_or_empty("text")

    def redact(spans: Column) -> Column:
        return when(
            size(spans) > 0, array_join(_split_around_spans(text, spans), placeholder)
        )

    # Make the name longer than any existing column name to avoid a collision.
    temp_column = "_" * max(map(len, docs.columns)) + "redacted"
    scanned = docs.withColumn(
        temp_column, evaluate_once(let(find_secret_spans(text, model), redact))
    )
    updates = {"text": coalesce(temp_column, "text")}
    if length_column in docs.columns:
        updates[length_column] = coalesce(F.length(temp_column), length_column)
    return scanned.withColumns(updates).drop(temp_column)


def find_secret_spans(
    text: Column, model: RandomnessModel, whole_matches: bool = False
) -> Column:
    """Return an array of ``kind``, ``start`` and ``end`` structs, sorted by start and then kind.

    Offsets are zero-based code points, end exclusive. Matches of the same kind are leftmost and non-overlapping,
    but different kinds may overlap. Model detections have kind ``random`` and are omitted where a pattern has
    already reported the same string.

    An assignment's span covers only the value, which is what gets redacted. With ``whole_matches``, it starts at
    the variable name.
    """

    def random_token_length(token: Column) -> Column:
        return when(model.is_random(token), F.length(token))

    detectors = {
        kind: (rule[0], _group_length(*rule)) for kind, rule in PATTERNS.items()
    }
    detectors[RANDOM] = (
        f"{TOKEN_CHARACTER}{{{model.min_length},}}",
        random_token_length,
    )
    all_spans = concat(
        *(
            _find_pattern_spans(text, rank, *detector)
            for rank, detector in enumerate(detectors.values())
        )
    )
    kinds = lit(list(detectors))

    def deduplicate_and_label(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            previous = get(spans, i - 1)
            is_covered = (
                (i > 0)
                & (previous["start"] == span["start"])
                & (previous["end"] >= span["end"])
            )
            return (kinds[span["rank"]] != RANDOM) | ~is_covered

        deduplicated = F.filter(spans, should_keep)
        return transform(
            (
                sort_array(transform(deduplicated, _expand_to_whole_match))
                if whole_matches
                else deduplicated
            ),
            lambda span: struct(
                kinds[span["rank"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )

    return let(sort_array(all_spans), deduplicate_and_label)


def _expand_to_whole_match(span: Column) -> Column:
    return span.withField("start", span["match_start"])


def _group_length(
    pattern: str, group: int, min_length: int
) -> Callable[[Column], Column]:
    return lambda match: let(
        F.length(regexp_extract(match, pattern, group)),
        lambda n: when(n >= min_length, n),
    )


def _find_pattern_spans(
    text: Column, rank: int, pattern: str, secret_length: Callable[[Column], Column]
) -> Column:
    """Return the span of the secret at the end of each match, skipping matches where ``secret_length`` is null.

    Spark's regex extraction returns no offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def locate_spans(matches: Column, lengths: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return struct(
                (end - get(lengths, i)).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                (end - F.length(get(matches, i))).alias("match_start"),
            )

        offset_deltas = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        spans = F.filter(
            transform(prefix_scan(offset_deltas, operator.add), build_span),
            lambda s: s["start"].isNotNull(),
        )
        return when(
            exists(lengths, lambda length: length.isNotNull()), spans
        ).otherwise(array())

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: let(
            transform(matches, secret_length),
            lambda lengths: locate_spans(matches, lengths),
        ),
    )


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text segments before, between and after ``spans``, which must be sorted by start."""
    segment_starts = concat(array(lit(0)), prefix_scan(spans["end"], greatest))
    segment_ends = concat(spans["start"], array(F.length(text)))

    def extract_segments(characters: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            return when(
                end >= start, concat_ws("", F.slice(characters, start + 1, end - start))
            )

        return zip_with(segment_starts, segment_ends, extract_segment)

    return F.filter(
        let(split(text, ""), extract_segments), lambda segment: segment.isNotNull()
    )
