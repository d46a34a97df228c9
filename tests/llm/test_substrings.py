import hashlib
import re
from collections import Counter
from random import Random

import pytest

from milepost.llm.queries import substring_dedup
from milepost.llm.substrings import remove_duplicate_substrings
from milepost.llm.tables import DOCUMENTS
from tests.llm.corpora import documents, replace_random_words, random_text


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows: list[tuple], n: int) -> list[tuple]:
    """Remove duplicate word n-grams and return each row's ID, word count, removed word count and remaining text."""
    word_lists = [split(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
        for words in word_lists
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = []
    for (doc_id, _), words, ngrams in zip(rows, word_lists, ngrams_by_doc):
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results.append((doc_id, len(words), len(removed), deduped_text))
    return results


def run(spark, rows: list[tuple], **options) -> Counter:
    result = remove_duplicate_substrings(documents(spark, rows), **options).collect()
    assert all(
        row.n_removed == sum(end - start for start, end in row.repeats)
        for row in result
    )
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split(row.text)))
        for row in result
    )


def test_matches_brute_force_on_edge_cases_and_heavily_duplicated_passage(spark):
    rng = Random(1)
    shared = random_text(rng, 60)
    duplicate = random_text(rng, 50)
    long = random_text(rng, 60_000)
    min_length = random_text(rng, 35)
    too_short = random_text(rng, 34)
    rows = [
        (
            n,
            f"{random_text(rng, 20)} {replace_random_words(rng, shared, n % 3)}\n{random_text(rng, 9)}",
        )
        for n in range(300)
    ]
    rows += [
        (300, None),
        (301, ""),
        (302, " \n\t"),
        (None, shared),
        (None, None),
        (303, duplicate),
        (303, duplicate),
    ]
    rows += [
        (304, f"a {min_length}"),
        (304, f"{min_length} b"),
        (305, f"c {too_short} d"),
        (306, f"e {too_short} f"),
        (307, "ha " * 200),
    ]
    rows += [
        (308, f"{long} {long[-400:]}"),
        (309, shared.upper()),
        (310, "x" * 300_000),
    ]
    assert run(spark, rows) == Counter(brute_force(rows, 35))


def test_removes_duplicate_ngrams_that_differ_from_pivot(spark):
    rng = Random(2)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(60)))) for n in range(150)]
    assert run(spark, rows, min_words=9, seed_words=2) == Counter(brute_force(rows, 9))


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "one\ttwo  a b c d e\n\nthree\n"), (2, "a b c d"), (3, "b\nc d e")]
    result = {
        row.doc_id: row
        for row in remove_duplicate_substrings(documents(spark, rows), 4, 2).collect()
    }
    assert (result[1].text, result[1].repeats) == ("one\ttwo  three\n", [(2, 7)])
    assert result[2].text == result[3].text == ""


def test_accepts_empty_input_and_rejects_invalid_seed_words(spark):
    assert not run(spark, [])
    with pytest.raises(ValueError, match="seed_words"):
        run(spark, [], min_words=5, seed_words=5)


def test_substring_dedup_query_on_sample_tables(spark, medium_tables):
    rows = DOCUMENTS.read(spark, medium_tables).select("doc_id", "text").collect()
    expected = [
        (*stats, hashlib.sha256(text.encode()).hexdigest())
        for *stats, text in brute_force(rows, 35)
    ]
    assert sorted(substring_dedup(spark, medium_tables).collect()) == sorted(expected)
