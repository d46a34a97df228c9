"""DartMinHash (Christiani, 2020): weighted MinHash signatures whose cost grows slowly with signature length.

An element of weight w covers a region of width w, split into unit-width cells and unbounded along a second
axis, the rank. Darts are generated in each cell by a Poisson process seeded with the cell's hash, so two sets
share the same darts wherever their regions overlap. Each dart is hashed to one signature position, which keeps
the dart with the lowest rank. Two signatures then match at a position with probability equal to the weighted
Jaccard similarity of the sets.

Ranks are scanned in bands of increasing height, and a set is complete once a band ends with every position
filled. This takes about k ln k darts for a signature of length k, regardless of the size of the set.
"""

from functools import reduce
from math import ceil, log, sqrt

import numpy as np

from milepost.llm import arrays

_EMPTY = np.iinfo(np.uint64).max
_FIRST_HEIGHT, _GROWTH = 1.0, 1.25


def dart_signatures(
    elements: np.ndarray, weights: np.ndarray, counts: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a signature of `num_hashes` darts per set. Set `i` holds the next `counts[i]` elements (at least one).

    `elements` are 64-bit hashes, distinct within a set. `weights` must be positive and may be fractional.
    """
    cell_counts = np.ceil(weights).astype(np.int64)
    element_idx = arrays.segment_ids(cell_counts)
    cell_idx = arrays.concat_ranges(0, cell_counts)
    cells = arrays.draw(elements[element_idx], cell_idx)
    set_ids = arrays.segment_ids(counts)[element_idx]
    widths = np.minimum(weights[element_idx] - cell_idx, 1)
    has_partial_cells = bool((widths < 1).any())

    signatures = np.full((len(counts), num_hashes), _EMPTY)
    band = 0
    while len(cells):
        seeds = arrays.draw(cells, band)
        dart_counts = _poisson(seeds, _FIRST_HEIGHT * _GROWTH**band)
        darts = arrays.draw(
            np.repeat(seeds, dart_counts), arrays.concat_ranges(0, dart_counts)
        )
        slots = np.repeat(set_ids * num_hashes, dart_counts) + _scale_to_range(
            darts, num_hashes
        )
        if has_partial_cells:
            is_hit = arrays.mix64(darts) < np.repeat(widths, dart_counts) * 2.0**64
            darts, slots = darts[is_hit], slots[is_hit]
        # A dart's upper bits are its rank within the band, so prefixing the band index orders darts by overall rank.
        np.minimum.at(
            signatures.reshape(-1), slots, darts >> np.uint64(8) | np.uint64(band << 56)
        )
        is_active = (signatures.max(axis=1) == _EMPTY)[set_ids]
        cells = cells[is_active]
        set_ids = set_ids[is_active]
        widths = widths[is_active]
        band = band + 1
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeding with the band index so that keys differ across bands."""
    rows = signatures.reshape(
        len(signatures), num_bands, signatures.shape[1] // num_bands
    ).transpose(2, 0, 1)
    return reduce(
        lambda acc, row: arrays.mix64(acc + row),
        rows,
        np.arange(num_bands, dtype=np.uint64),
    )


def _scale_to_range(darts: np.ndarray, limit: int) -> np.ndarray:
    """Map the lower 32 bits of each dart to an integer in `[0, limit)`."""
    return ((darts & np.uint64(0xFFFFFFFF)) * np.uint64(limit) >> np.uint64(32)).view(
        np.int64
    )


def _poisson(seeds: np.ndarray, mean: float) -> np.ndarray:
    """Draw a Poisson sample for each uniform 64-bit seed using inverse transform sampling."""
    support = np.arange(ceil(mean + 10 * sqrt(mean) + 10))
    log_factorials = np.cumsum(np.log(np.maximum(support, 1)))
    cdf = np.cumsum(np.exp(support * log(mean) - mean - log_factorials))
    return cdf.searchsorted((seeds >> np.uint64(11)).view(np.int64) * 2.0**-53)
