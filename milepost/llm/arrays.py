"""Array helpers for the work that tasks do on Arrow batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def draw(seeds: np.ndarray, numbers: np.ndarray | int) -> np.ndarray:
    """The given element of the random sequence that each seed stands for."""
    return mix64(seeds + np.atleast_1d(numbers + 1).astype(np.uint64) * GOLDEN_GAMMA)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive hashes along the last axis."""
    count = max(0, hashes.shape[-1] - width + 1)
    total = hashes[..., :count].copy()
    for place in range(1, width):
        total *= GOLDEN_GAMMA
        total += hashes[..., place : place + count]
    return mix64(total)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive segments begins, and where the last one ends."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """For each element of consecutive segments, the number of its segment."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """`counts[i]` numbers from `starts[i]` upwards, for each `i` in turn."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The places at which any of the columns differs from the row before, and the first place."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each segment of `values`."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of strings or binaries without nulls, and the offsets of its values."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of a column of lists, and how many each list has. A null list has none."""
    return column.flatten(), pc.list_value_length(column).fill_null(0).to_numpy()


def split_batches(
    batches: Iterable[pa.RecordBatch], *columns: str, size: int = 1 << 20
) -> Batches:
    """The same rows in batches with about `size` bytes in the given columns. A row is never cut.

    Arrays with an element per byte or word then stay in the processor's cache, and a task's memory stays small.
    """
    for batch in batches:
        # Every row counts for something, so that a batch of very short texts is bounded too.
        weights = (
            sum(
                pc.binary_length(batch[name]).to_numpy().astype(np.int64)
                for name in columns
            )
            + 256
        )
        starts = run_starts(counts_to_offsets(weights)[:-1] // size)
        for start, count in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, count)
