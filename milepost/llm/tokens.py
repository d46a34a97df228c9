"""Tokenize documents and split the token ids into chunks."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from milepost.llm import arrays
from milepost.llm.tables import select_texts
from milepost.llm.words import Words
from milepost.session import repartition_small_input

TOKEN_ID = np.dtype("<u4")

_MAX_CACHED_WORDS = 600_000
_WORDS_PER_CALL = 2_000
_LETTERS = "".join(
    letter for letter in map(chr, [*range(128), *range(192, 256)]) if letter.isalpha()
)
_PLAIN_WORD = f"^(?P<letters>[{_LETTERS}]+)(?P<signs>[!#$%&*,.:;?]*)$"
_PROBE_TEXT = " One  WORD, Ça süß?!\tit's\n\nanother 12 ; \u00e9 \u0301x end.\r\n"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the ids into chunks of `max_length`; the last may be shorter.

    `tokenizer_path` is a `tokenizers` JSON file that only needs to be readable on the driver. Returns `doc_id`,
    `piece` (zero-based chunk index), `start` (token offset within the document), `length` and `token_ids`
    (little-endian uint32). A null or empty text produces one chunk containing only `end_id`.
    Duplicate rows each produce their own chunks.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(Tokenizer.from_str(tokenizer_json.value))
        for batch in arrays.split_batches(batches, "text", size=1 << 21):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // max_length)
            row_idx = arrays.segment_ids(chunk_counts)
            chunk_idx = arrays.concat_ranges(0, chunk_counts)
            chunk_lengths = np.minimum(
                doc_lengths[row_idx] - chunk_idx * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * max_length,
                    "length": chunk_lengths,
                    "token_ids": arrays.to_binary(
                        ids, arrays.counts_to_offsets(chunk_lengths)
                    ),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
    return repartition_small_input(select_texts(docs)).mapInArrow(
        tokenize_batches, schema
    )


class _Encoder:
    """Text encoder with two optimisations, enabled only if they match the tokenizer's output on a probe text.

    Each distinct word is encoded once and cached. Words of Latin-1 letters bypass the normaliser and pre-tokenizer,
    which take three times as long as the BPE merges themselves.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known: dict[str, bytes] = {}
        self._spelling = {
            ord(letter): _preprocess_text(tokenizer, letter) for letter in _LETTERS
        }
        self._by_word = self._encode_by_word(pa.array([_PROBE_TEXT]))[
            0
        ].tobytes() == self._encode_whole(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._by_word:
            return self._encode_by_word(texts)
        return _as_ids(
            pa.array(map(self._encode_whole, texts.to_pylist()), pa.binary())
        )

    def _encode_whole(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID
        ).tobytes()

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.verbatim(texts)
        distinct_words, word_indices = words.dictionary()
        letters, punctuation = pc.extract_regex(distinct_words, _PLAIN_WORD).flatten()
        letter_ids = self._look_up(
            pc.utf8_lower(letters).fill_null(""), self._encode_letters
        )
        remainder_ids = self._look_up(
            pc.coalesce(punctuation, distinct_words), self._encode_words
        )
        ids, offsets = _as_ids(
            pc.binary_join_element_wise(letter_ids, remainder_ids, b"").take(
                word_indices
            )
        )
        return ids, offsets[words.offsets]

    def _look_up(
        self, strings: pa.Array, encode: Callable[[list[str]], pa.Array]
    ) -> pa.Array:
        cache = self._known
        dict_array = pc.dictionary_encode(strings)
        if len(cache) > _MAX_CACHED_WORDS:
            cache.clear()
        words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(cache.get, words), object, len(words))
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            encoded[batch_indices] = encode(words[batch_indices].tolist()).to_numpy(
                zero_copy_only=False
            )
        cache.update(zip(words[cache_misses], encoded[cache_misses]))
        return pa.array(encoded, pa.binary()).take(dict_array.indices)

    def _encode_letters(self, words: list[str]) -> pa.Array:
        preprocessed = "\n".join(words).translate(self._spelling).split("\n")
        tokens = list(map(self._tokenizer.model.tokenize, preprocessed))
        ids = np.array(
            [token.id for word_tokens in tokens for token in word_tokens], TOKEN_ID
        )
        return arrays.to_binary(
            ids, arrays.counts_to_offsets(np.array(list(map(len, tokens))))
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.array(encoding.word_ids, np.int64).searchsorted(
            np.arange(len(words) + 1)
        )
        return arrays.to_binary(np.array(encoding.ids, TOKEN_ID), offsets)


def _preprocess_text(tokenizer: Tokenizer, text: str) -> str:
    """Apply the tokenizer's normaliser and pre-tokenizer to `text`."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is not None:
        text = "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )
    return text


def _as_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.from_binary(encoded)
    return data.view(TOKEN_ID), offsets // TOKEN_ID.itemsize
