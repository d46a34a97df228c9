"""Exact n-gram hash lookups that find (text, item) pairs with sufficient overlap in a batch."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from milepost.llm import arrays

_HITS_PER_BLOCK = 1 << 20


class Probe(NamedTuple):
    """A rule that matches a text if at least `needed` positions within `span` words have a hash in `hashes`."""

    item: int
    hashes: np.ndarray
    needed: int = 1
    span: int = 1


class ProbeIndex:
    """An index of probes whose hashes are the `arrays.rolling_hashes` of `ngram_size` words."""

    def __init__(self, ngram_size: int, probes: Sequence[Probe]):
        self._width = ngram_size
        hashes = [np.unique(probe.hashes) for probe in probes]
        unique_hashes, self._terms = np.unique(
            np.concatenate([np.empty(0, np.uint64), *hashes]), return_inverse=True
        )
        self._vocabulary = pd.Index(unique_hashes)
        sizes = np.array([len(probe_hashes) for probe_hashes in hashes], np.int64)
        self._owners = arrays.segment_ids(sizes)
        self._offsets = arrays.counts_to_offsets(sizes)
        rules = np.array(
            [(probe.item, probe.needed, probe.span) for probe in probes], np.int64
        )
        self._items, self._needed, self._spans = rules.reshape(-1, 3).T

    def passed(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the (text index, item) pair for every probe match. Text `i` spans words `offsets[i]:offsets[i + 1]`.

        A match may extend past the end of its text into the words that follow it.
        """
        term_ids = self._vocabulary.get_indexer(
            arrays.rolling_hashes(word_hashes, self._width)
        )
        matched_positions = np.flatnonzero(term_ids >= 0)
        postings = (
            np.sort(term_ids[matched_positions] << 32 | matched_positions) & 0xFFFFFFFF
        )
        frequencies = np.bincount(
            term_ids[matched_positions], minlength=len(self._vocabulary)
        )
        starts = arrays.counts_to_offsets(frequencies)[self._terms]
        counts = frequencies[self._terms]
        block_starts = arrays.run_starts(
            arrays.counts_to_offsets(counts)[self._offsets[:-1]] // _HITS_PER_BLOCK
        )
        bounds = [*self._offsets[block_starts], len(counts)]
        matches = set()
        for block in map(slice, bounds, bounds[1:]):
            probe_ids = np.repeat(self._owners[block], counts[block])
            hits = np.sort(
                probe_ids << 32
                | postings[arrays.concat_ranges(starts[block], counts[block])]
            )
            last_idx = np.arange(len(hits)) + self._needed[probe_ids] - 1
            first_hits = hits[
                (last_idx < len(hits))
                & (hits.take(last_idx, mode="clip") - hits < self._spans[probe_ids])
            ]
            text_idx = offsets.searchsorted(first_hits & 0xFFFFFFFF, "right") - 1
            items = self._items[first_hits >> 32]
            distinct_idx = arrays.run_starts(text_idx, items)
            matches.update(
                zip(text_idx[distinct_idx].tolist(), items[distinct_idx].tolist())
            )
        return matches
