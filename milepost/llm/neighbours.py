"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from milepost.llm import arrays


class SparseRows(NamedTuple):
    """CSR vectors with positive weights. Row `i` has the `terms` and `weights` at `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> SparseRows:
        counts = self.counts[rows]
        indices = arrays.concat_ranges(self.offsets[rows], counts)
        return SparseRows(
            arrays.counts_to_offsets(counts), self.terms[indices], self.weights[indices]
        )

    def normalised(self) -> SparseRows:
        row_ids = arrays.segment_ids(self.counts)
        return self._replace(
            weights=self.weights
            / np.sqrt(np.bincount(row_ids, self.weights**2))[row_ids]
        )


class BlockMaxIndex:
    """Posting lists split into blocks of entries, with the maximum weight of each term in each block.

    The maxima give an upper bound on the scores in a block. A search scans blocks in descending order of bound and
    stops once no remaining block can improve the top k. Pruning works best when similar entries are adjacent.
    """

    def __init__(self, entries: SparseRows, vocabulary_size: int, block_size: int = 64):
        self._block_size = block_size
        self._blocks = max(1, -(-len(entries.counts) // block_size))
        term_order = np.argsort(entries.terms, kind="stable")
        terms = entries.terms[term_order]
        weights = entries.weights[term_order]
        block_ids, slots = np.divmod(
            arrays.segment_ids(entries.counts)[term_order], block_size
        )

        starts = arrays.run_starts(terms, block_ids)
        self._keys = terms[starts].astype(np.int64) * self._blocks + block_ids[starts]
        self._postings = SparseRows(np.append(starts, len(terms)), slots, weights)
        term_offsets = terms[starts].searchsorted(np.arange(vocabulary_size + 1))
        self._maxima = SparseRows(
            term_offsets, block_ids[starts], np.maximum.reduceat(weights, starts)
        )

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top `k` entries by dot product for each query, best first.

        If fewer than `k` entries share a term with the query, indices are padded with -1 and scores with 0.
        """
        num_queries = len(queries.counts)
        row_ids = arrays.segment_ids(queries.counts)
        bounds = _accumulate(
            self._maxima,
            queries.terms,
            queries.weights,
            row_ids,
            (num_queries, self._blocks),
        )
        indices = np.full((num_queries, k), -1)
        scores = np.zeros((num_queries, k))
        active = np.arange(num_queries)
        while True:
            block_ids = bounds[active].argmax(axis=1)
            can_improve = bounds[active, block_ids] > scores[active, -1]
            active = active[can_improve]
            block_ids = block_ids[can_improve]
            if not len(active):
                return indices, scores
            bounds[active, block_ids] = 0
            all_scores = np.hstack(
                [scores[active], self._score_blocks(queries.take(active), block_ids)]
            )
            all_indices = np.hstack(
                [
                    indices[active],
                    block_ids[:, None] * self._block_size + np.arange(self._block_size),
                ]
            )
            top_k = np.argsort(-all_scores, axis=1, kind="stable")[:, :k]
            indices[active], scores[active] = (
                np.take_along_axis(rows, top_k, 1) for rows in (all_indices, all_scores)
            )

    def _score_blocks(self, queries: SparseRows, block_ids: np.ndarray) -> np.ndarray:
        """Compute the dot products of each query with the entries in its block."""
        row_ids = arrays.segment_ids(queries.counts)
        keys = queries.terms.astype(np.int64) * self._blocks + block_ids[row_ids]
        posting_ids = self._keys.searchsorted(keys)
        matched = self._keys.take(posting_ids, mode="clip") == keys
        shape = len(block_ids), self._block_size
        return _accumulate(
            self._postings,
            posting_ids[matched],
            queries.weights[matched],
            row_ids[matched],
            shape,
        )


def _accumulate(
    matrix: SparseRows,
    sources: np.ndarray,
    factors: np.ndarray,
    targets: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Scatter-add row `sources[i]` of `matrix`, scaled by `factors[i]`, into row `targets[i]` of a dense matrix."""
    rows = matrix.take(sources)
    flat_indices = np.repeat(targets * shape[1], rows.counts) + rows.terms
    return np.bincount(
        flat_indices,
        np.repeat(factors, rows.counts) * rows.weights,
        shape[0] * shape[1],
    ).reshape(shape)
