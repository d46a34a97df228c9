"""Word-level alignment of a benchmark item with a document span, using the longest common subsequence (LCS)."""

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

# Maximum paraphrase length as a multiple of the item length. Matches further apart aren't counted together.
_MAX_STRETCH = 2


class Alignment(NamedTuple):
    """The fraction of an item's words in the LCS, the longest contiguous match, and whether its answer was found."""

    lcs_share: float
    longest_run: int
    has_answer: bool


class ItemMatcher:
    """Matches a benchmark item using a bitmask of each word's positions. Words can be any hashable values."""

    def __init__(self, words: Sequence[int], answer: Sequence[int]):
        self.length = len(words)
        self.span = _MAX_STRETCH * self.length
        self._answer = ItemMatcher(answer, ()) if answer else None
        self._places: dict[int, int] = {}
        for position, word in enumerate(words):
            self._places[word] = self._places.get(word, 0) | 1 << position

    def align(self, words: Sequence[int], min_share: float) -> Alignment:
        """Align the item with the best span of `words`. An `lcs_share` below `min_share` is only an upper bound."""
        hits = self._hits(words)
        lcs_length = self._common_subsequence([mask for _, mask in hits])
        if lcs_length >= min_share * self.length:
            lcs_length = self._best_span(hits, lcs_length)
        answer = self._answer
        has_answer = (
            answer is not None and _longest_run(answer._hits(words)) == answer.length
        )
        return Alignment(lcs_length / self.length, _longest_run(hits), has_answer)

    def _hits(self, words: Sequence[int]) -> list[tuple[int, int]]:
        word_masks = self._places
        return [
            (position, word_masks[word])
            for position, word in enumerate(words)
            if word in word_masks
        ]

    def _common_subsequence(self, masks: list[int]) -> int:
        """Compute the LCS length using the Allison-Dix bit-parallel algorithm."""
        unmatched = full_mask = (1 << self.length) - 1
        for mask in masks:
            matched = unmatched & mask
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
        return self.length - unmatched.bit_count()

    def _best_span(self, hits: list[tuple[int, int]], upper_bound: int) -> int:
        best_length = 0
        for start_idx, (start_pos, _) in enumerate(hits):
            if best_length >= min(upper_bound, len(hits) - start_idx):
                break
            end_idx = bisect_left(hits, (start_pos + self.span, 0), start_idx)
            if end_idx - start_idx > best_length:
                best_length = max(
                    best_length,
                    self._common_subsequence(
                        [mask for _, mask in hits[start_idx:end_idx]]
                    ),
                )
        return best_length


def _longest_run(hits: list[tuple[int, int]]) -> int:
    """Return the length of the longest contiguous word sequence shared with the item."""
    masks = run_ends = dict(hits)
    length = 0
    while run_ends:
        length += 1
        run_ends = {
            end + 1: next_mask
            for end, mask in run_ends.items()
            if (next_mask := mask << 1 & masks.get(end + 1, 0))
        }
    return length
