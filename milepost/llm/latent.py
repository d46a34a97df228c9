"""Latent semantic analysis using a randomised SVD (Halko, Martinsson and Tropp, 2011) of a distributed matrix."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm import arrays
from milepost.llm.neighbours import SparseRows
from milepost.llm.tables import checkpoint_rows

_OVERSAMPLING = 16
# Each task emits a partial sum as large as the basis regardless of its row count, so avoid small partitions.
_ROWS_PER_TASK = 10_000
# Sparse entries per block, sized so that the corresponding dense rows fit in the CPU cache.
_CELLS_PER_BLOCK = 512


def right_singular_vectors(
    matrix: DataFrame, num_columns: int, rank: int, power_iterations: int = 1
) -> np.ndarray:
    """Return the top `rank` right singular vectors, as columns, of a matrix with rows of `terms` and `weights`.

    Power iteration multiplies a random basis by the matrix and its transpose, in one pass over the rows per
    iteration, to approximate the dominant subspace. Driver memory is O(`num_columns` * `rank`), regardless of
    the row count. Vectors with near-zero singular values are dropped.
    """
    matrix = matrix.coalesce(1 + matrix.count() // _ROWS_PER_TASK)
    basis = np.random.default_rng(0).standard_normal(
        (num_columns, min(rank + _OVERSAMPLING, num_columns))
    )
    for _ in range(power_iterations):
        basis, _ = np.linalg.qr(_multiply_gram(matrix, basis))
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ _multiply_gram(matrix, basis))
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max())[::-1][:rank]
    return basis @ eigenvectors[:, top_indices]


def multiply(rows: SparseRows, dense: np.ndarray) -> np.ndarray:
    """Multiply a sparse matrix by a dense matrix, processing rows of equal length together in blocks."""
    length_order = np.argsort(rows.counts, kind="stable")
    lengths = rows.counts[length_order]
    weights = rows.weights.astype(dense.dtype)
    result = np.zeros((len(lengths), dense.shape[1]), dense.dtype)
    starts = arrays.run_starts(lengths)
    for length, row_ids in zip(
        lengths[starts].tolist(), np.split(length_order, starts[1:])
    ):
        entry_indices = rows.offsets[row_ids, None] + np.arange(length)
        terms = rows.terms[entry_indices]
        row_weights = weights[entry_indices][:, None]
        block_size = 1 + _CELLS_PER_BLOCK // max(length, 1)
        for start in range(0, len(row_ids), block_size):
            block = slice(start, start + block_size)
            result[row_ids[block]] = (
                row_weights[block] @ dense.take(terms[block], axis=0)
            )[:, 0]
    return result


def _multiply_gram(matrix: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute `A.T @ A @ basis` as per-partition partial sums, then aggregate them by term.

    Each batch is multiplied in single precision. Sums across batches grow with the matrix, so use double precision.
    """
    broadcast_basis = matrix.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(basis, np.float32)
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(broadcast_basis.value.shape)
        for batch in batches:
            terms, counts = arrays.from_lists(batch["terms"])
            rows = SparseRows(
                arrays.counts_to_offsets(counts),
                terms.to_numpy(),
                batch["weights"].flatten().to_numpy(),
            )
            projected = multiply(rows, broadcast_basis.value)
            order = np.argsort(rows.terms)
            terms = rows.terms[order]
            weights = rows.weights[order]
            row_ids = arrays.segment_ids(counts)[order]
            starts = arrays.run_starts(terms)
            total[terms[starts]] += multiply(
                SparseRows(np.append(starts, len(terms)), row_ids, weights), projected
            )
        yield _nonzero_rows_to_batch(total)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _nonzero_rows_to_batch(_sum_by_term(batches, shape))

    schema = "term bigint, values binary"
    shape = basis.shape
    partial_sums = matrix.select("terms", "weights").mapInArrow(
        compute_partial_sums, schema
    )
    sums = checkpoint_rows(
        partial_sums.repartition("term").mapInArrow(merge_partial_sums, schema)
    ).toArrow()
    broadcast_basis.destroy()
    return _sum_by_term(sums.to_batches(), shape)


def _nonzero_rows_to_batch(dense: np.ndarray) -> pa.RecordBatch:
    nonzero_rows = np.flatnonzero(dense.any(axis=1))
    values = arrays.to_binary(
        dense[nonzero_rows].ravel(), dense.shape[1] * np.arange(len(nonzero_rows) + 1)
    )
    return pa.record_batch({"term": nonzero_rows, "values": values})


def _sum_by_term(
    batches: Iterable[pa.RecordBatch], shape: tuple[int, int]
) -> np.ndarray:
    total = np.zeros(shape)
    for batch in batches:
        for term, values in zip(batch["term"].to_pylist(), batch["values"].to_pylist()):
            total[term] += np.frombuffer(values)
    return total
