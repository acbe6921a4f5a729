"""Text and array column expressions shared by the JVM-only operators."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    transform,
    xxhash64,
    zip_with,
)


def string_or_empty(col_name: str) -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def terms(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric terms, discarding whitespace and punctuation."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row.

    Without this, an expression used inside an array function's lambda is re-evaluated for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimiser does not inline it into downstream filters and projections."""
    return explode(array(value))


def word_windows(words: Column, size: int) -> Column:
    """Return all space-joined n-grams of ``size`` words, or an empty array if there are too few words."""
    starts = F.slice(words, 1, greatest(F.size(words) - size + 1, lit(0)))
    return transform(
        starts, lambda _, index: concat_ws(" ", F.slice(words, index + 1, size))
    )


def window_hashes(words: Column, size: int) -> Column:
    """Return a 64-bit hash per n-gram, using far less memory than ``word_windows``. Each pass doubles the span."""

    def extend_spans(span_hashes: Column, offset: int) -> Column:
        return zip_with(
            span_hashes,
            F.slice(span_hashes, offset + 1, F.size(span_hashes)),
            lambda x, y: xxhash64(x, y),
        )

    hashes = transform(words, lambda word: xxhash64(word))
    span = 1
    while span < size:
        step = min(span, size - span)
        hashes = let(hashes, partial(extend_spans, offset=step))
        span = span + step
    return F.slice(hashes, 1, greatest(F.size(words) - size + 1, lit(0)))


def total(values: Column, data_type: str = "long") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of the array in log n passes, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc,
            lambda value, index: coalesce(
                combine(get(acc, index - stride), value), value
            ),
        )

    def step_indices(bound: Column) -> Column:
        return sequence(lit(0), floor(log2(F.size(bound) + 1)))

    return let(values, lambda bound: aggregate(step_indices(bound), bound, scan_step))
