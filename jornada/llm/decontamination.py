"""Detect benchmark contamination in documents using weighted shingle overlap between passages and benchmark items.

The shingle at every word position in the corpus is looked up in a broadcast index of the benchmark, so no leak is
missed and only the matches are shuffled. Uses only built-in Spark functions.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from jornada.llm.expressions import evaluate_once, string_or_empty, terms
from jornada.llm.groups import filter_documents, with_group_aggregates
from jornada.operators.joins import null_safe_join
from jornada.session import materialize

_DOCUMENT_KEYS = ("doc_id", "row_key")
# Round similarities to this many decimals before comparing, so summation order cannot affect the result.
_DECIMALS = 9


@dataclass(frozen=True)
class LeakSearchConfig:
    """Shingle size in words and the similarity threshold for reporting a leak.

    The index has one row per shingle. An index larger than ``max_index_rows`` is split into blocks of about that
    size, and each block is broadcast for a separate scan of the corpus.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    max_index_rows: int = 4_000_000


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``contaminated``, the leak count ``n_items`` and the best ``find_leaks`` match for each row of ``docs``.

    Similarity ties are broken by earliest position in the text. The match columns are null for clean documents.
    """
    best_match = F.min(
        struct(
            (-col("similarity")).alias("order"), "start_word", "item_id", "similarity"
        )
    )
    by_document = _find_best_matches(docs, benchmark, config).groupBy(
        "doc_id", "row_key"
    )
    leaks = by_document.agg(count("*").alias("n"), best_match.alias("best"))
    return null_safe_join(
        docs.select("doc_id", _row_key().alias("row_key")),
        leaks,
        ["doc_id", "row_key"],
        "left",
    ).select(
        "doc_id",
        col("n").isNotNull().alias("contaminated"),
        coalesce("n", lit(0)).alias("n_items"),
        "best.item_id",
        "best.start_word",
        "best.similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that have no ``find_leaks`` match, preserving all columns."""
    return filter_documents(
        docs,
        materialize(_find_best_matches(docs, benchmark, config)),
        keep=False,
        row_key=_row_key(),
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) and benchmark item (``item_id``, ``text``) found in it.

    Matching ignores case, whitespace and punctuation. ``similarity`` is the fraction of the item's shingles found
    in the document's best passage, weighted by their rarity in the benchmark. A passage is a sliding window as long
    as the item plus a quarter on either side, so truncated or edited items are found if they meet the threshold.
    ``start_word`` is the item's estimated start position, based on the first of its shingles in that passage.

    Null texts and texts without words never match, on either side. An item shorter than a shingle must match in
    full. Duplicate rows count once, null ids are reported as null, other columns are ignored, and the result is
    empty if either input is empty.
    """
    return _find_best_matches(docs, benchmark, config).drop("row_key")


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    items = materialize(_prepare_benchmark_items(benchmark, config.shingle_words))
    n_windows = F.sum(size("words") - col("width") + 1)
    width_stats = (
        items.groupBy("width")
        .agg(count("*").alias("n_items"), n_windows.alias("n_windows"))
        .collect()
    )
    widths = sorted(row.width for row in width_stats) or [1]
    n_blocks = max(
        math.ceil(sum(row.n_windows for row in width_stats) / config.max_index_rows), 1
    )

    shingles = materialize(
        _weighted_shingles(items, sum(row.n_items for row in width_stats), config)
    )
    matches = materialize(_find_shingle_matches(docs, shingles, widths, n_blocks))
    # Generate candidate pairs from essential shingles only, to avoid join fan-out on common phrases.
    essential_shingles = shingles.filter("essential").select("shingle", "item_key")
    candidates = (
        null_safe_join(matches, essential_shingles, ["shingle"])
        .select(*_DOCUMENT_KEYS, "item_key")
        .distinct()
    )
    overlaps = null_safe_join(
        null_safe_join(candidates, shingles, ["item_key"]),
        matches,
        [*_DOCUMENT_KEYS, "shingle"],
    )

    start = greatest(col("position") - col("offset"), lit(0))
    best_match = F.min(
        struct(
            (-col("similarity")).alias("order"),
            "offset",
            start.alias("start_word"),
            "similarity",
        )
    )
    return (
        _score_passages(overlaps)
        .filter(col("similarity") >= config.min_similarity)
        .groupBy(*_DOCUMENT_KEYS, "item_id")
        .agg(best_match.alias("best"))
        .select(*_DOCUMENT_KEYS, "item_id", "best.start_word", "best.similarity")
    )


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Tokenize each item into ``words`` and add its shingle ``width`` and ``span`` (shingles per passage)."""
    n_words = size("words")
    width = least(n_words, lit(shingle_words))
    span = n_words + 2 * (n_words / 4).cast("int") - width + 1
    items = (
        benchmark.select("item_id", terms(string_or_empty("text")).alias("words"))
        .distinct()
        .filter(n_words > 0)
    )
    return items.withColumns(
        {"item_key": xxhash64("item_id", "words"), "width": width, "span": span}
    )


def _weighted_shingles(
    items: DataFrame, n_items: int, config: LeakSearchConfig
) -> DataFrame:
    """Return each item's distinct shingles with a normalized IDF weight, ``share``, that discounts common phrases.

    The highest-weighted shingles are marked ``essential``: the rest combined cannot reach the similarity threshold.
    """
    windows = _explode_word_windows(items, config.shingle_words).withColumn(
        "shingle", _shingle()
    )
    shingles = windows.groupBy("item_key", "item_id", "span", "key", "shingle").agg(
        F.min("position").alias("offset")
    )
    with_counts = with_group_aggregates(
        shingles, "shingle", "item_key", holders=(F.sum, lit(1))
    )
    item_window = Window.partitionBy("item_key")
    weight = log1p(n_items / col("holders"))
    # Use decimals to avoid floating-point drift as weights are added to and subtracted from the running sum.
    weighted = with_counts.withColumn(
        "share", (weight / F.sum(weight).over(item_window)).cast("decimal(18, 17)")
    )
    cumulative_share = _round_share(
        F.sum("share").over(item_window.orderBy("share", "offset"))
    )
    return weighted.withColumn(
        "essential", cumulative_share >= config.min_similarity
    ).drop("holders")


def _find_shingle_matches(
    docs: DataFrame, shingles: DataFrame, widths: list[int], n_blocks: int
) -> DataFrame:
    """Return each document ``shingle`` whose hash is in the benchmark index, with its ``position``."""
    tokenized = docs.select(
        "doc_id",
        _row_key().alias("row_key"),
        evaluate_once(terms(string_or_empty("text"))).alias("words"),
    )
    windows = _explode_word_windows(
        tokenized.withColumn("width", explode(lit(widths))), max(widths)
    )

    def join_index_block(block_id: int) -> DataFrame:
        keys = (
            shingles.filter(pmod("key", lit(n_blocks)) == block_id)
            .select("key")
            .distinct()
        )
        return windows.join(broadcast(keys), "key").select(
            *_DOCUMENT_KEYS, "position", _shingle().alias("shingle")
        )

    return reduce(DataFrame.union, map(join_index_block, range(n_blocks))).distinct()


def _score_passages(matches: DataFrame) -> DataFrame:
    """Compute ``similarity`` for the passage starting at each match; no other start position can score higher.

    As the window slides towards the start of the text, a match contributes from its own position until it leaves
    the window or is superseded by an earlier match of the same shingle.
    """
    pair_keys = [*_DOCUMENT_KEYS, "item_key"]
    prev_position = lag("position").over(
        Window.partitionBy(*pair_keys, "offset").orderBy("position")
    )
    intervals = matches.withColumn(
        "until", greatest(prev_position, col("position") - col("span"))
    )
    enter_event = struct(col("position").alias("at"), col("share").alias("change"))
    exit_event = struct(col("until").alias("at"), (-col("share")).alias("change"))
    events = intervals.select(
        *pair_keys,
        "item_id",
        "position",
        "offset",
        inline(array(enter_event, exit_event)),
    )
    similarity = _round_share(
        F.sum("change").over(Window.partitionBy(*pair_keys).orderBy(desc("at")))
    )
    return events.withColumn("similarity", similarity).filter(
        col("at") == col("position")
    )


def _explode_word_windows(tokenized: DataFrame, max_width: int) -> DataFrame:
    """Explode ``words`` into one row per n-gram of length ``width``, with its ``position`` and hash ``key``."""
    last_start = size("words") - col("width")
    windows = tokenized.withColumn(
        "position", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    window_words = (
        when(col("width") > i, get("words", col("position") + i))
        for i in range(max_width)
    )
    return windows.withColumn("key", xxhash64(*window_words))


def _shingle() -> Column:
    return concat_ws(" ", F.slice("words", col("position") + 1, col("width")))


def _round_share(share: Column) -> Column:
    return F.round(share, _DECIMALS).cast("double")


def _row_key() -> Column:
    return xxhash64("doc_id", string_or_empty("text"))
