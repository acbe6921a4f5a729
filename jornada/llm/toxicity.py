"""Score toxicity with k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

Toxic words are a small fraction of a text, so full-vocabulary vectors would match on topic rather than toxicity.
The vocabulary is therefore limited to terms associated with the toxic label, each weighted by the strength of
that association. Document frequencies are computed over the whole corpus.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    exists,
    explode,
    lit,
    log,
    pmod,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from jornada.llm.block_max import BlockMaxIndex, SparseVector
from jornada.llm.expressions import evaluate_once, string_or_empty, terms, word_windows
from jornada.operators.batches import slice_batches, map_partition_rows
from jornada.session import materialize

# G statistic at which a term gets full strength, corresponding to a p-value of about 1e-5.
_STRONG_ASSOCIATION_THRESHOLD = 19.5
# Minimum toxic-to-clean frequency ratio for a term. In large samples, even common words differ significantly.
_MIN_LIFT = 3
# Votes are weighted by similarity / (cosine distance + _DISTANCE_FLOOR) and smoothed with a prior of _PRIOR_WEIGHT.
_DISTANCE_FLOOR = 0.5
_PRIOR_WEIGHT = 1.0
# One of this many folds is held out of the index for calibration.
_CALIBRATION_FOLDS = 5
# Calibration is a logistic regression on the vote's log-odds, an intercept, a has-neighbours indicator and the log
# of the matched term count, the last two weighted by term strength. These coefficients leave the vote unchanged.
_IDENTITY_CALIBRATION = (1.0, 0.0, 0.0, 0.0)


@dataclass(frozen=True)
class NeighbourSettings:
    """Neighbour counts for voting and for reported evidence, and limits on model size.

    The model uses at most ``max_examples_per_label`` documents per label, sampled by id hash, and at most
    ``max_terms`` terms. These limits bound the data that is collected to the driver and broadcast.
    """

    neighbours: int = 15
    evidence: int = 3
    max_examples_per_label: int = 20_000
    max_terms: int = 2_000


@dataclass(frozen=True)
class _KnnModel:
    """The indexed examples with their ids, labels and sampling weights, and the strength of each term."""

    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    strengths: np.ndarray
    prior: float
    neighbours: int

    def vote(self, vector: SparseVector) -> tuple[tuple, np.ndarray, np.ndarray]:
        """Return the calibration features (see ``_IDENTITY_CALIBRATION``), neighbour indices and similarities."""
        indices, similarities = self.index.nearest(vector, self.neighbours)
        votes = (
            self.weights[indices] * similarities / (1 - similarities + _DISTANCE_FLOOR)
        )
        raw_score = (votes @ self.labels[indices] + _PRIOR_WEIGHT * self.prior) / (
            votes.sum() + _PRIOR_WEIGHT
        )
        strengths = self.strengths[vector[0]]
        max_strength = strengths.max() if len(indices) else 0
        return (
            (
                np.log(raw_score / (1 - raw_score)),
                1,
                max_strength,
                np.log1p(strengths.sum()),
            ),
            indices,
            similarities,
        )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: NeighbourSettings = NeighbourSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of label 1), ``terms`` and ``evidence`` for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for a subset of documents. ``terms`` lists the discriminative
    terms in the text, and ``evidence`` lists its nearest examples, with ties broken by lowest id. A row's score
    depends only on its text. Texts with no discriminative terms, including null or empty ones, have no neighbours
    and get the base rate for such texts.

    Null labels are skipped, and conflicting labels resolve to toxic. Duplicate rows and null ids are scored
    normally. Other columns are ignored. Without labels every score is 0.5. Empty input produces empty output.
    """
    sampled_labels, label_weights = _sample_examples(
        labels, settings.max_examples_per_label
    )
    texts = docs.select(
        col("doc_id").cast("long"), string_or_empty("text").alias("text")
    )
    associations = _select_discriminative_terms(
        texts.join(broadcast(sampled_labels.filter("NOT calibrates")), "doc_id"),
        settings.max_terms,
    )
    vocabulary = list(associations)
    strengths = _term_strengths(np.array(list(associations.values())))
    term_counts = materialize(_count_terms(texts, vocabulary))
    term_weights = strengths * _compute_idf(term_counts, len(vocabulary))

    labelled = term_counts.join(broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "toxic", "calibrates"
    )
    examples = (
        labelled.agg(F.min(struct("terms", "counts")).alias("bag"))
        .toArrow()
        .sort_by("doc_id")
    )
    model, coefficients = _fit(
        examples, term_weights, strengths, label_weights, settings.neighbours
    )

    def score_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, term_ids, counts in rows:
            features, indices, similarities = model.vote(
                _tfidf_vector(term_ids, counts, term_weights)
            )
            top_indices = indices[: settings.evidence]
            evidence = list(
                zip(
                    model.doc_ids[top_indices].tolist(),
                    model.labels[top_indices].tolist(),
                    similarities.tolist(),
                )
            )
            yield doc_id, _sigmoid(coefficients @ features), [
                vocabulary[term_id] for term_id in term_ids
            ], evidence

    evidence_type = "array<struct<example_id: long, toxic: int, similarity: double>>"
    return map_partition_rows(
        term_counts,
        score_partition,
        f"doc_id long, score double, terms array<string>, evidence {evidence_type}",
    )


def _sample_examples(
    labels: DataFrame, max_per_label: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a stratified sample of up to ``max_per_label`` rows per label, and each label's inverse sampling rate."""
    valid_labels = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("int"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    label_counts = dict(valid_labels.groupBy("toxic").count().collect())
    id_hash = xxhash64("doc_id")
    clean, toxic = (
        valid_labels.filter(col("toxic") == label).orderBy(id_hash).limit(max_per_label)
        for label in (0, 1)
    )
    sampled_labels = clean.union(toxic).withColumn(
        "calibrates", pmod(id_hash, lit(_CALIBRATION_FOLDS)) == 0
    )
    return materialize(sampled_labels), np.array(
        [max(label_counts.get(label, 0) / max_per_label, 1) for label in (0, 1)]
    )


def _select_discriminative_terms(
    examples: DataFrame, max_terms: int
) -> dict[str, float]:
    """Return Dunning's G statistic for the terms overrepresented in toxic examples, sorted by term.

    The first pass selects strongly associated terms, which are assumed to explain the label of any example that
    contains them. The second pass compares the remaining toxic examples (the majority when labels are scarce)
    with the clean ones and adds their overrepresented terms, however weak the association.
    """
    # Deduplicate first, or every word of a repeated text looks discriminative. Most near-duplicates share a MinHash.
    min_hash = array_min(
        transform(word_windows(col("words"), 3), lambda shingle: xxhash64(shingle))
    )
    tokenized = examples.select(
        "toxic", evaluate_once(terms(col("text"))).alias("words")
    )
    duplicate_groups = tokenized.groupBy(
        "toxic", coalesce(min_hash, xxhash64("words")).alias("family")
    )
    texts = materialize(
        duplicate_groups.agg(
            F.min(concat_ws(" ", array_distinct("words"))).alias("held")
        )
    )
    strong_terms = {
        term: g_stat
        for term, g_stat in _top_toxic_terms(texts, max_terms).items()
        if g_stat >= _STRONG_ASSOCIATION_THRESHOLD
    }
    is_explained = (col("toxic") == 1) & exists(
        split("held", " "), lambda term: term.isin(*strong_terms)
    )
    return dict(
        sorted(
            (
                strong_terms
                | _top_toxic_terms(
                    texts.filter(~is_explained), max_terms - len(strong_terms)
                )
            ).items()
        )
    )


def _top_toxic_terms(texts: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the G statistic of the terms in the ``held`` column that are most associated with the toxic label."""
    toxic_count = count_if(col("toxic") == 1)
    clean_count = count_if(col("toxic") == 0)
    n_toxic, n_clean = texts.agg(toxic_count, clean_count).first()
    if not n_toxic or not n_clean:
        return {}
    doc_terms = texts.select("toxic", explode(split("held", " ")).alias("term"))
    doc_freqs = doc_terms.groupBy("term").agg(
        toxic_count.alias("in_toxic"), clean_count.alias("in_clean")
    )

    def log_likelihood(hits: Column, n: int) -> Column:
        return sum(when(k > 0, k * log(k / n)).otherwise(0.0) for k in (hits, n - hits))

    in_toxic = col("in_toxic")
    in_clean = col("in_clean")
    alt_log_likelihood = log_likelihood(in_toxic, n_toxic) + log_likelihood(
        in_clean, n_clean
    )
    association = 2 * (
        alt_log_likelihood - log_likelihood(in_toxic + in_clean, n_toxic + n_clean)
    )
    candidates = doc_freqs.filter(
        in_toxic / n_toxic >= _MIN_LIFT * in_clean / n_clean
    ).select("term", association.alias("association"))
    return dict(
        candidates.orderBy(desc("association"), "term").limit(max_terms).collect()
    )


def _term_strengths(associations: np.ndarray) -> np.ndarray:
    """Return each term's likelihood ratio relative to the ratio at the strong association threshold, capped at 1."""
    return np.exp(np.minimum(associations - _STRONG_ASSOCIATION_THRESHOLD, 0) / 2)


def _count_terms(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Convert each document to a sparse bag of words: vocabulary indices (``terms``) and their ``counts``."""

    def vectorize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = batch["words"].flatten()
            term_ids = (
                pc.index_in(words, pa.array(vocabulary, words.type))
                .fill_null(-1)
                .to_numpy()
            )
            row_indices = np.repeat(
                np.arange(len(batch)), batch["words"].value_lengths().to_numpy()
            )
            row_term_keys, counts = np.unique(
                (row_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
            )
            offsets = np.searchsorted(
                row_term_keys >> 32, np.arange(len(batch) + 1)
            ).astype(np.int32)
            list_arrays = (
                pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                for values in (row_term_keys, counts)
            )
            yield pa.record_batch(
                [batch["doc_id"], *list_arrays], names=["doc_id", "terms", "counts"]
            )

    tokenized = docs.select("doc_id", terms(col("text")).alias("words"))
    return tokenized.mapInArrow(
        vectorize_batches, "doc_id long, terms array<int>, counts array<int>"
    )


def _compute_idf(term_counts: DataFrame, n_terms: int) -> np.ndarray:
    doc_freqs = np.zeros(n_terms)
    for term_id, n in (
        term_counts.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        doc_freqs[term_id] = n
    return np.log((1 + term_counts.count()) / (1 + doc_freqs)) + 1


def _tfidf_vector(
    term_ids: list[int], counts: list[int], term_weights: np.ndarray
) -> SparseVector:
    indices = np.array(term_ids, int)
    weights = (1 + np.log(counts)) * term_weights[indices]
    return indices, weights / (np.sqrt(weights @ weights) or 1)


def _fit(
    examples: pa.Table,
    term_weights: np.ndarray,
    strengths: np.ndarray,
    label_weights: np.ndarray,
    n_neighbours: int,
) -> tuple[_KnnModel, np.ndarray]:
    vectors = [
        _tfidf_vector(bag["terms"].as_py(), bag["counts"].as_py(), term_weights)
        for bag in examples["bag"]
    ]
    doc_ids, labels, is_holdout = (
        examples[name].to_numpy() for name in ("doc_id", "toxic", "calibrates")
    )
    weights = label_weights[labels]
    train_indices = np.flatnonzero(~is_holdout)
    holdout_indices = np.flatnonzero(is_holdout)
    index = BlockMaxIndex([vectors[i] for i in train_indices], len(term_weights))
    prior = (weights @ labels + 0.5) / (weights.sum() + 1)
    model = _KnnModel(
        index,
        doc_ids[train_indices],
        labels[train_indices],
        weights[train_indices],
        strengths,
        prior,
        n_neighbours,
    )
    features = np.array([model.vote(vectors[i])[0] for i in holdout_indices]).reshape(
        -1, len(_IDENTITY_CALIBRATION)
    )
    return model, _fit_calibration(
        features, labels[holdout_indices], weights[holdout_indices]
    )


def _fit_calibration(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit logistic regression coefficients, L2-regularized towards ``_IDENTITY_CALIBRATION``."""
    coefficients = np.array(_IDENTITY_CALIBRATION)
    # Use a global upper bound on the Hessian of the loss, so every step improves the objective.
    inverse_hessian = np.linalg.inv(
        (features.T * weights) @ features / 4 + np.eye(len(coefficients))
    )
    for _ in range(1000):
        coefficients = coefficients + inverse_hessian @ (
            (weights * (labels - _sigmoid(features @ coefficients))) @ features
            - (coefficients - _IDENTITY_CALIBRATION)
        )
    return coefficients


def _sigmoid(value):
    return 0.5 + np.tanh(value / 2) / 2
