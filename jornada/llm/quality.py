"""Host-aware quality filtering: a host's failure rate determines how strictly its documents are filtered.

Uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
    var_samp,
    when,
    xxhash64,
)

from jornada.llm.expressions import let, string_or_empty, total, window_hashes
from jornada.llm.groups import SALT, filter_documents, with_salt
from jornada.operators.joins import null_safe_join
from jornada.session import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
# Bounds on the prior's effective sample size in documents, regardless of the variance between hosts.
_PRIOR_STRENGTH = (5.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality, and for the fraction of a host's documents that fail any rule.

    The base rules check word count and repetition; the soft rules check symbols and duplicate lines.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 25
    max_duplicate_line_percent: int = 40
    trust_below: float = 0.02
    block_above: float = 0.5
    standard_errors: float = 2.0


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for each row of ``docs`` (``doc_id``, ``text``, a host name or URL).

    Documents that fail a base rule are always rejected. The rest are rejected if their host is ``blocked``, kept if
    it is ``trusted``, and must also pass the soft rules if it is ``watched``.

    Null text has no words, so it fails. Rows without a host are treated as watched and excluded from the prior.
    Duplicate rows and null ids are evaluated normally. Other columns are ignored, and empty input produces empty
    output.
    """
    return _apply_quality_rules(docs, rules, host_col).drop("row_key")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows of ``docs`` kept by ``evaluate_documents``, preserving all columns."""
    rejected = materialize(
        _apply_quality_rules(docs, rules, host_col)
        .filter(~col("kept"))
        .select("doc_id", "row_key")
    )
    return filter_documents(docs, rejected, keep=False, row_key=_row_key(host_col))


def evaluate_hosts(
    host_counts: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``host_rate`` and ``host_verdict`` to rows of ``host``, ``documents`` and ``failures``.

    The rate is the beta posterior mean, so hosts with few documents shrink toward the prior mean. A host is watched
    unless its rate clears a threshold by the configured number of standard errors. To be blocked, it must also be
    worse than the prior mean: if all hosts are low quality, the host carries no signal about a document.
    """
    prior_mean, prior_strength = fit_prior(host_counts.filter(col("host").isNotNull()))
    posterior_strength = col("documents") + prior_strength
    rate = (col("failures") + prior_mean * prior_strength) / posterior_strength
    margin = rules.standard_errors * sqrt(rate * (1 - rate) / (posterior_strength + 1))
    verdict = (
        when(col("host").isNull(), "watched")
        .when(rate - margin > max(rules.block_above, prior_mean), "blocked")
        .when(rate + margin < rules.trust_below, "trusted")
        .otherwise("watched")
    )
    return host_counts.withColumns({"host_rate": rate, "host_verdict": verdict})


def fit_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior mean and strength (alpha + beta) of host failure rates by beta-binomial method of moments.

    Hosts are weighted equally, so the largest cannot dominate the prior.
    """
    rate = col("failures") / col("documents")
    mean, variance, sampling_noise = host_counts.agg(
        avg(rate), var_samp(rate), avg(1 / col("documents"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH
    if not variance or sampling_noise == 1:
        return mean or 0.0, max_strength
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return mean, (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )


def text_measures(text: Column, ngram_size: int = 8) -> Column:
    """Return a struct of the counts used by the quality rules, computed over the full text."""

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, ngram_size),
            "n_lines": size(lines),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    all_words = regexp_extract_all(text, lit(_WORD), 0)
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting by hash makes duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(ngram_size)),
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes,
            lambda ngram_hash, i: struct(ngram_hash.alias("hash"), i.alias("start")),
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )

    return let(window_hashes(words, ngram_size), count_from_hashes)


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, host_col: str
) -> DataFrame:
    metrics = docs.select(
        "doc_id",
        inline(array(text_measures(string_or_empty("text"), rules.repeat_window))),
        _extract_domain(col(host_col).cast("string")).alias("host"),
        _row_key(host_col).alias("row_key"),
    )
    n_words = col("n_words")
    base_failed = col("base_failed")
    soft_failed = col("soft_failed")
    too_many_repeats = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    too_many_symbols = (
        100 * col("n_symbols") > rules.max_symbols_per_100_words * n_words
    )
    too_many_dup_lines = 100 * col(
        "n_dup_lines"
    ) > rules.max_duplicate_line_percent * col("n_lines")
    flagged = with_salt(materialize(metrics), "row_key").withColumns(
        {
            "base_failed": (n_words < rules.min_words) | too_many_repeats,
            "soft_failed": too_many_symbols | too_many_dup_lines,
        }
    )

    failures = count_if(base_failed | soft_failed)
    partial_counts = materialize(
        flagged.groupBy("host", SALT).agg(
            F.count("*").alias("documents"), failures.alias("failures")
        )
    )
    host_counts = partial_counts.groupBy("host").agg(
        F.sum("documents").alias("documents"),
        F.sum("failures").alias("failures"),
        collect_list(SALT).alias("salts"),
    )
    verdicts = evaluate_hosts(host_counts, rules).select(
        "host", explode("salts").alias(SALT), "host_rate", "host_verdict"
    )

    verdict = col("host_verdict")
    is_kept = ~base_failed & (
        (verdict == "trusted") | ((verdict == "watched") & ~soft_failed)
    )
    return (
        null_safe_join(flagged, verdicts, ["host", SALT])
        .drop(SALT)
        .withColumn("kept", is_kept)
    )


def _extract_domain(host_or_url: Column) -> Column:
    domain = regexp_extract(
        lower(trim(host_or_url)),
        r"^(?:[a-z0-9+.-]+://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)",
        1,
    )
    return nullif(domain, lit(""))


def _row_key(host_col: str) -> Column:
    return xxhash64("doc_id", string_or_empty("text"), string_or_empty(host_col))
