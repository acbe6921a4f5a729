"""Sort-based LSH forest: adjacent entries in each sorted tree share the longest signature prefixes.

Based on Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, substring, xxhash64

# Maximum number of levels a tree can grow beyond its minimum depth.
_BRANCH_LEVELS = 8


@dataclass(frozen=True)
class LSHForestConfig:
    """Settings for ``trees`` trees whose buckets share ``min_depth`` hashes, or more if they would exceed ``capacity``.

    Two sets with similarity s collide in no tree with probability (1 - s ** min_depth) ** trees. With the defaults,
    this false negative rate is 3 in a million at 0.8, and under 1 in 100 million at 0.85.
    """

    trees: int = 32
    min_depth: int = 5
    capacity: int = 16

    @property
    def n_hashes(self) -> int:
        return max(self.trees * self.min_depth, _BRANCH_LEVELS)


def find_candidate_pairs(signatures: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Return candidate pairs of a ``node`` and a smaller ``partner`` from rows of ``node`` and ``signature``.

    ``closeness`` is the pair's common prefix length summed over the trees. A null partner is an overflow marker:
    the node shares a minimum-depth bucket with nodes it was not paired with, all of which are also marked.

    The trees are range-partitioned, so a skewed bucket holding much of the corpus is spread across many tasks.
    """
    start = col("tree") * config.min_depth + 1
    low, high = (
        substring("signature", start + offset, config.min_depth)
        for offset in (0, config.n_hashes)
    )
    entries = signatures.withColumn(
        "tree", explode(sequence(lit(0), lit(config.trees - 1)))
    ).select(
        xxhash64("tree", low, high).alias("root"),
        substring("signature", start + config.min_depth, _BRANCH_LEVELS).alias(
            "branch"
        ),
        "node",
    )
    sorted_entries = entries.repartitionByRange(*entries.columns).sortWithinPartitions(
        *entries.columns
    )
    pairs = sorted_entries.mapInArrow(
        lambda batches: _scan_partition(batches, config),
        "node long, partner long, prefix long",
    )
    return pairs.groupBy("node", "partner").agg(F.sum("prefix").alias("closeness"))


def _scan_partition(
    batches: Iterable[pa.RecordBatch], config: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs and overflow markers for one sorted partition.

    The first and last buckets may continue in another partition, so they are always marked as overflowing.
    """
    carryover = None
    for batch in batches:
        n_carried = 0 if carryover is None else len(carryover)
        entries = pa.concat_batches([carryover, batch]) if n_carried else batch
        roots = entries["root"].to_numpy()
        nodes = entries["node"].to_numpy()
        branches = np.frombuffer(
            b"".join(entries["branch"].to_numpy(zero_copy_only=False)), np.uint8
        )
        left, right, levels, is_overflow = _pair_within_regions(
            roots, branches.reshape(-1, _BRANCH_LEVELS), config.capacity
        )

        is_new = right >= n_carried
        endpoints = np.sort([nodes[left[is_new]], nodes[right[is_new]]], axis=0)
        yield pa.record_batch(
            {
                "node": endpoints[1],
                "partner": endpoints[0],
                "prefix": config.min_depth + levels[is_new],
            }
        )
        yield _overflow_markers(
            nodes[is_overflow if n_carried else is_overflow | (roots == roots[0])]
        )
        carryover = entries.filter(roots == roots[-1])[-config.capacity :]
    if carryover is not None:
        yield _overflow_markers(carryover["node"].to_numpy())


def _pair_within_regions(
    roots: np.ndarray, branches: np.ndarray, capacity: int
) -> tuple[np.ndarray, ...]:
    """Return index pairs, the number of levels each pair shares below the root, and an overflow mask.

    A bucket within capacity yields all pairs. A larger one is split on longer prefixes until its sub-buckets fit,
    and within each only adjacent entries, which have the longest common prefixes, are paired.
    """
    prefix_lengths = np.where(
        roots[1:] == roots[:-1],
        np.cumprod(branches[1:] == branches[:-1], axis=1).sum(axis=1),
        -1,
    )
    # An entry must be one level deeper than the common prefix of any window of capacity + 1 entries containing it.
    window_prefix_lengths = sliding_window_view(
        np.pad(prefix_lengths, capacity, constant_values=-1), capacity
    ).min(axis=1)
    depth = sliding_window_view(window_prefix_lengths, capacity + 1).max(axis=1) + 1

    left = np.flatnonzero(prefix_lengths >= np.minimum(depth[:-1], _BRANCH_LEVELS))
    pairs = [(left, left + 1, prefix_lengths[left])]
    left = left[depth[left] == 0]
    levels = prefix_lengths[left]
    padded_lengths = np.append(prefix_lengths, -1)
    for gap in range(2, capacity):
        levels = np.minimum(levels, padded_lengths[left + gap - 1])
        left = left[levels >= 0]
        levels = levels[levels >= 0]
        pairs.append((left, left + gap, levels))
    return *map(np.concatenate, zip(*pairs)), depth > 0


def _overflow_markers(nodes: np.ndarray) -> pa.RecordBatch:
    nulls = pa.nulls(len(nodes), pa.int64())
    return pa.record_batch({"node": nodes, "partner": nulls, "prefix": nulls})
