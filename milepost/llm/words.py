"""Split batches of texts into words without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.arrays import (
    draw,
    from_binary,
    mix64,
    counts_to_offsets,
    concat_ranges,
    to_binary,
)

_BYTES = np.arange(256, dtype=np.uint8)
_IN_FOLDED_WORD = np.array([byte > 127 or chr(byte).isalnum() for byte in _BYTES])
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# UTF-8 prefix and encoded length of Latin-1 symbols, general punctuation and CJK punctuation.
_WIDE_PUNCTUATION = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as byte ranges into `data`. Text `i` has the words `offsets[i]:offsets[i + 1]`.

    `data` holds the UTF-8 encoded texts, each followed by a space. Text `i` starts at `text_starts[i]`.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def verbatim(cls, texts: pa.Array) -> Words:
        """Split the texts on ASCII whitespace, preserving case and punctuation."""
        data, text_starts = _append_space(texts)
        return cls._runs(data, text_starts, (data != 32) & ((data < 9) | (data > 13)))

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Lowercase the texts and split them on whitespace and punctuation."""
        data, text_starts = _append_space(pc.utf8_lower(texts))
        is_word_byte = _IN_FOLDED_WORD.take(data)
        for prefix, length in _WIDE_PUNCTUATION:
            match_starts = np.flatnonzero(data == prefix[0])
            match_starts = match_starts[
                data[match_starts + len(prefix) - 1] == prefix[-1]
            ]
            is_word_byte[match_starts[:, None] + np.arange(length)] = False
        return cls._runs(data, text_starts, is_word_byte)

    @classmethod
    def _runs(
        cls, data: np.ndarray, text_starts: np.ndarray, is_word_byte: np.ndarray
    ) -> Words:
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, text_starts, starts, ends, starts.searchsorted(text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunk(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            return draw(
                mix64(
                    uint64_windows[starts] & _LOW_BYTES.take(bytes_left, mode="clip")
                ),
                bytes_left,
            )

        lengths = self.ends - self.starts
        hashes = hash_chunk(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, extra_chunks)
        byte_offsets = 8 * concat_ranges(1, extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunk(
                self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
            ),
        )
        return hashes

    def dictionary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct strings and each word's index into them."""
        encoded = pc.dictionary_encode(pa.array(self.hashes()))
        word_indices = encoded.indices.to_numpy()
        occurrence_idx = np.empty(len(encoded.dictionary), np.int64)
        occurrence_idx[word_indices] = np.arange(len(word_indices))
        lengths = self.ends[occurrence_idx] - self.starts[occurrence_idx]
        distinct_words = to_binary(
            self.data[concat_ranges(self.starts[occurrence_idx], lengths)],
            counts_to_offsets(lengths),
        )
        return distinct_words.cast(pa.string()), word_indices


def _append_space(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return from_binary(pc.binary_join_element_wise(texts.cast(pa.string()), "", " "))
