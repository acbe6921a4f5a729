"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

from collections.abc import Sequence

import numpy as np

from jornada.llm.ragged import ranges_to_indices

SparseVector = tuple[np.ndarray, np.ndarray]

_INITIAL_BATCH_SIZE = 8
# Round similarities to this many decimals before comparing, so that summation order does not affect ties.
_DECIMALS = 9


class BlockMaxIndex:
    """Inverted index of non-negative (terms, weights) vectors, with postings grouped into (term, block) cells.

    A block is a range of vector ids. Each cell stores its maximum weight, which gives an upper bound on the scores
    in a block. A search scans blocks in descending bound order and stops once the bound is below the k-th best score.
    """

    def __init__(
        self, vectors: Sequence[SparseVector], n_terms: int, block_size: int = 32
    ):
        terms = np.concatenate([np.zeros(0, int), *(terms for terms, _ in vectors)])
        order = np.argsort(terms, kind="stable")
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(terms) for terms, _ in vectors]
        )[order]
        blocks, self._places = np.divmod(vector_ids, block_size)
        self._weights = np.concatenate(
            [np.zeros(0), *(weights for _, weights in vectors)]
        )[order]
        self._block_size = block_size
        self._n_blocks = len(vectors) // block_size + 1

        cell_keys = terms[order] * self._n_blocks + blocks
        cells, self._cell_starts, self._cell_sizes = np.unique(
            cell_keys, return_index=True, return_counts=True
        )
        self._cell_blocks = cells % self._n_blocks
        self._cell_maxima = np.maximum.reduceat(self._weights, self._cell_starts)
        self._first_cell = np.searchsorted(
            cells, np.arange(n_terms + 1) * self._n_blocks
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and dot products of the top ``k`` vectors with a query term, breaking ties by lowest id."""
        terms, weights = query
        n_cells = self._first_cell[terms + 1] - self._first_cell[terms]
        cells = ranges_to_indices(self._first_cell[terms], n_cells)
        cell_weights = np.repeat(weights, n_cells)
        blocks = self._cell_blocks[cells]
        bounds = np.bincount(
            blocks, cell_weights * self._cell_maxima[cells], self._n_blocks
        ).round(_DECIMALS)
        pending = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]

        vector_ids = np.zeros(0, int)
        scores = np.zeros(0)
        threshold = 10.0**-_DECIMALS
        batch_size = _INITIAL_BATCH_SIZE
        while len(pending := pending[bounds[pending] >= threshold]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * 8
            # Assign each block in the batch a contiguous range of slots to accumulate its vectors' dot products.
            first_slot = np.full(self._n_blocks, -1)
            first_slot[batch] = np.arange(len(batch)) * self._block_size
            mask = first_slot[blocks] >= 0
            sizes = self._cell_sizes[cells[mask]]
            postings = ranges_to_indices(self._cell_starts[cells[mask]], sizes)
            slots = np.repeat(first_slot[blocks[mask]], sizes) + self._places[postings]
            sums = np.bincount(
                slots, self._weights[postings] * np.repeat(cell_weights[mask], sizes)
            ).round(_DECIMALS)

            candidates = np.flatnonzero(sums >= threshold)
            batch_indices, offsets = np.divmod(candidates, self._block_size)
            vector_ids = np.append(
                vector_ids, batch[batch_indices] * self._block_size + offsets
            )
            scores = np.append(scores, sums[candidates])
            top_k = np.lexsort((vector_ids, -scores))[:k]
            vector_ids = vector_ids[top_k]
            scores = scores[top_k]
            threshold = scores[-1] if len(top_k) == k else threshold
        return vector_ids, scores
