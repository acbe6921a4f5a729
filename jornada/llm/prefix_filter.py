"""Exact candidate generation for sets in overflowing LSH forest buckets, without an all-pairs comparison.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes, and both must
have enough shingles remaining from that position. Sets that share only boilerplate are therefore never paired, and
near-duplicates that are already connected are not paired again.

Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from jornada.operators.joins import null_safe_join

_POSTINGS_PER_PART = 256


def prefix_postings(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the shared shingles in each set's prefix, with the set ``size`` and inclusive suffix length (``rest``)."""
    exploded = shingle_sets.select(
        "node",
        size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shared_shingles = exploded.groupBy("shingle").count().filter(col("count") > 1)
    suffix_len = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "shingle"))
        .cast("long")
    )
    ranked = null_safe_join(exploded, shared_shingles, ["shingle"]).select(
        "shingle", "node", "size", suffix_len.alias("rest")
    )
    return ranked.filter(100 * col("rest") >= min_percent * col("size"))


def hub_pairs(postings: DataFrame, min_percent: int) -> DataFrame:
    """Pair each set with its most representative candidate, which in a near-duplicate group is the original."""
    posting = struct(
        (col("rest") / col("size")).alias("typicality"), "node", "size", "rest"
    )
    joined = null_safe_join(
        postings,
        postings.groupBy("shingle").agg(F.max(posting).alias("hub")),
        ["shingle"],
    )
    is_candidate = (col("node") != col("hub.node")) & _can_meet_threshold(
        col("hub"), min_percent
    )
    return (
        joined.filter(is_candidate)
        .groupBy("node")
        .agg(F.max("hub")["node"].alias("partner"))
    )


def cross_component_pairs(postings: DataFrame, min_percent: int) -> DataFrame:
    """Return every pair that could still merge two components, given postings with their current ``component``.

    At least one set in such a pair is outside the shingle's largest component, so only those sets probe for matches.
    Sets that cannot match even the most representative set in their posting list, such as pages sharing a template,
    are pruned first. Long posting lists are then salted, with the probes replicated to every salt value.
    """
    component_stats = postings.groupBy("shingle", "component").agg(
        count("*").alias("count"), F.min(col("size") - col("rest")).alias("unshared")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        ceil(F.sum("count") / _POSTINGS_PER_PART).alias("parts"),
        count("*").alias("parties"),
        F.min("unshared").alias("unshared"),
    )
    can_match = 100 * col("rest") >= min_percent * (col("size") + col("unshared"))
    candidates = null_safe_join(
        postings, shingle_stats.filter(col("parties") > 1), ["shingle"]
    ).filter(can_match)

    is_probe = col("component") != col("largest")
    all_salts = explode(sequence(lit(0), col("parts") - 1))
    probe = struct("node", "size", "rest", "component")
    probes = candidates.filter(is_probe).select(
        "shingle", all_salts.alias("part"), probe.alias("stray")
    )
    joined = null_safe_join(
        candidates.withColumn("part", pmod(xxhash64("node"), "parts")),
        probes,
        ["shingle", "part"],
    )
    is_canonical_pair = ~is_probe | (col("component") < col("stray.component"))
    return joined.filter(
        is_canonical_pair & _can_meet_threshold(col("stray"), min_percent)
    ).selectExpr("node", "stray.node AS partner")


def _can_meet_threshold(other: Column, min_percent: int) -> Column:
    max_overlap = least("rest", other["rest"])
    return 100 * max_overlap >= min_percent * (
        col("size") + other["size"] - max_overlap
    )
