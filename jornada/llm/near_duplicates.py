"""Near-duplicate detection: generate candidates with a MinHash LSH forest and verify them on full word shingle sets.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further cost.
2. The forest generates candidate pairs. Each node's closest candidate is verified first, which connects most groups.
3. Remaining candidates are verified only if they would merge two groups. Where forest buckets overflowed, an exact
   prefix filter supplies the missing candidates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    count,
    explode,
    expr,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from jornada.llm.components import connected_components, ordered_pairs, with_component
from jornada.llm.expressions import string_or_empty
from jornada.llm.groups import (
    broadcast_if_small,
    filter_documents,
    with_group_aggregates,
)
from jornada.llm.lsh_forest import LSHForestConfig, find_candidate_pairs
from jornada.llm.prefix_filter import hub_pairs, prefix_postings, cross_component_pairs
from jornada.llm.shingles import compute_sketches, with_shingles
from jornada.operators.batches import small_batches
from jornada.operators.joins import null_safe_join
from jornada.session import materialize, new_work_folder, work_scope


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are near-duplicates if the Jaccard similarity of their shingles is at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80
    forest: LSHForestConfig = LSHForestConfig()


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept``.

    Texts that are null or contain no words have no shingles and never match. Rows sharing an id are treated as one
    document, using the text with the smallest hash. Rows with a null id can't be identified and are dropped.
    Other columns are ignored, and empty input produces empty output.
    """
    groups = _build_duplicate_groups(docs, config).withColumnRenamed(
        "component", "component_id"
    )
    return groups.select(
        "doc_id",
        "n_shingles",
        "component_id",
        expr("doc_id = component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one full row per document kept by ``group_near_duplicates``. Rows with a null id are retained."""
    groups = _build_duplicate_groups(docs, config)
    is_kept = col("doc_id") == col("component")
    has_duplicate_id = col("n_rows") > 1
    unique_id_rows = filter_documents(
        docs, groups.filter(~is_kept | has_duplicate_id), keep=False
    )
    if groups.filter(is_kept & has_duplicate_id).isEmpty():
        return unique_id_rows
    duplicate_id_rows = filter_documents(
        docs, groups.filter(is_kept & has_duplicate_id), keep=True, row_key=_row_key()
    )
    return unique_id_rows.union(duplicate_id_rows.dropDuplicates(["doc_id"]))


def _build_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    result_dir = new_work_folder(docs.sparkSession)
    with work_scope(docs.sparkSession), small_batches(docs.sparkSession):
        texts = docs.select(
            col("doc_id").cast("long"),
            _row_key().alias("row_key"),
            string_or_empty("text").alias("text"),
        )
        sketches = materialize(
            compute_sketches(
                texts.dropna(), config.shingle_words, config.forest.n_hashes
            )
        )
        members = materialize(_assign_representative_nodes(sketches))

        nodes = members.filter((col("doc_id") == col("node")) & (col("n_shingles") > 0))
        signatures = sketches.join(
            nodes.select("doc_id", "row_key", "node"), ["doc_id", "row_key"]
        )
        signatures = signatures.select(
            "doc_id", "row_key", "node", "signature"
        ).distinct()
        candidates = materialize(find_candidate_pairs(signatures, config.forest))

        candidate_nodes = candidates.select(
            explode(array("node", "partner")).alias("node")
        ).distinct()
        candidate_keys = materialize(
            nodes.join(candidate_nodes, "node").select("doc_id", "row_key")
        )
        candidate_docs = filter_documents(
            docs, candidate_keys, keep=True, row_key=_row_key()
        )
        node_texts = candidate_docs.select(
            col("doc_id").cast("long").alias("node"), "text"
        ).distinct()
        shingle_sets = materialize(with_shingles(node_texts, config.shingle_words))

        components = _build_components(candidates, shingle_sets, config.min_percent)
        return materialize(with_component(members, components), result_dir)


def _assign_representative_nodes(sketches: DataFrame) -> DataFrame:
    """Return one row per document with its representative ``node``: the minimum id with the same shingle set."""
    min_key_sketch = F.min(struct("row_key", "n_shingles", "set_id")).alias("chosen")
    by_id = sketches.groupBy("doc_id").agg(min_key_sketch, count("*").alias("n_rows"))
    documents = by_id.select("doc_id", "n_rows", "chosen.*")
    grouped = with_group_aggregates(
        documents, "set_id", "doc_id", least=(F.min, col("doc_id"))
    )
    node = when(col("n_shingles") > 0, col("least")).otherwise(col("doc_id"))
    return grouped.select(
        "doc_id", "row_key", "n_rows", "n_shingles", node.alias("node")
    )


def _build_components(
    candidates: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    lsh_pairs = candidates.filter(col("partner").isNotNull())
    overflow_nodes = candidates.filter(col("partner").isNull()).select("node")
    postings = materialize(
        prefix_postings(
            shingle_sets.join(broadcast_if_small(overflow_nodes), "node"), min_percent
        )
    )

    closest = lsh_pairs.groupBy("node").agg(
        F.max(struct("closeness", "partner"))["partner"].alias("partner")
    )
    components = connected_components(
        _verify_candidate_pairs(
            closest.union(hub_pairs(postings, min_percent)), shingle_sets, min_percent
        )
    )

    # The prefix filter covers every pair in which both nodes are marked as overflowing.
    node_status = with_component(shingle_sets.select("node"), components)
    node_status = node_status.join(
        overflow_nodes.withColumn("crowded", lit(True)), "node", "left"
    )
    pair_status = null_safe_join(
        null_safe_join(lsh_pairs, node_status, ["node"]),
        node_status.toDF("partner", "other", "other_crowded"),
        ["partner"],
    )
    pending_lsh_pairs = pair_status.filter(
        "component != other AND (crowded IS NULL OR other_crowded IS NULL)"
    )
    prefix_pairs = cross_component_pairs(
        with_component(postings, components), min_percent
    )
    remaining_pairs = pending_lsh_pairs.select("node", "partner").union(prefix_pairs)
    new_edges = materialize(
        _verify_candidate_pairs(remaining_pairs, shingle_sets, min_percent)
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    with_partner_shingles = null_safe_join(
        ordered_pairs(pairs), shingle_sets.toDF("partner", "others"), ["partner"]
    )
    overlap = size(array_intersect("shingles", "others")).cast("long")
    is_similar = (100 + min_percent) * overlap >= min_percent * (
        size("shingles").cast("long") + size("others")
    )
    return (
        null_safe_join(with_partner_shingles, shingle_sets, ["node"])
        .filter(is_similar)
        .select("node", "partner")
    )


def _row_key() -> Column:
    return xxhash64(string_or_empty("text"))
