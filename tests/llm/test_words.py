import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.arrays import split_batches
from milepost.llm.words import Words


def to_word_lists(words: Words) -> list[list[str]]:
    vocabulary, indices = words.dictionary()
    flat_words = vocabulary.take(indices).to_pylist()
    return [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("ab\0é云😀 \t\n\xa0", max_size=40), max_size=6))
def test_verbatim_words_match_regex_tokenization(texts):
    words = Words.verbatim(pa.array(["skipped", *texts], pa.string())[1:])
    assert to_word_lists(words) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]


def test_folded_words_ignore_case_and_punctuation():
    words = Words.folded(pa.array(["“Été”, it’s\xa0A-1… 云。潮", "?!", ""]))
    assert to_word_lists(words) == [["été", "it", "s", "a", "1", "云", "潮"], [], []]


def test_long_words_differing_at_any_position_have_distinct_hashes():
    variants = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert len(set(Words.verbatim(pa.array(variants)).hashes())) == 100


def test_split_batches_keeps_rows_intact():
    texts = ["a" * 5000, "", "b", "c" * 900, "d"]
    batches = list(split_batches([pa.record_batch({"text": texts})], "text", size=1000))
    assert (
        len(batches) > 2
        and [text for batch in batches for text in batch["text"].to_pylist()] == texts
    )
