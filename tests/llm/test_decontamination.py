from collections import Counter
from math import ceil
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.alignment import ItemMatcher
from milepost.llm.decontamination import Decontaminator, split_into_chunks
from milepost.llm.latent import right_singular_vectors
from milepost.llm.queries import benchmark_decontamination
from milepost.llm.tables import BENCHMARK, DOCUMENTS, checkpoint_rows
from tests.llm.corpora import (
    VOCABULARY,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)


def lcs_length(left: list, right: list) -> int:
    lengths = [0] * (len(right) + 1)
    for left_word in left:
        prev_lengths, lengths = lengths, [0]
        for i, right_word in enumerate(right):
            lengths.append(
                prev_lengths[i] + 1
                if left_word == right_word
                else max(prev_lengths[i + 1], lengths[-1])
            )
    return lengths[-1]


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=8), st.text("abcd", max_size=40))
def test_alignment_metrics_match_brute_force(item, text):
    alignment = ItemMatcher(item, item[-2:]).align(text, min_share=0)
    spans = [text[start : start + 2 * len(item)] for start in range(len(text) + 1)]
    substrings = [
        item[start:end]
        for start in range(len(item))
        for end in range(start, len(item) + 1)
    ]
    assert alignment.lcs_share == max(lcs_length(item, span) for span in spans) / len(
        item
    )
    assert alignment.longest_run == max(
        len(substring) for substring in substrings if substring in text
    )
    assert alignment.has_answer == (item[-2:] in text)


def test_distributed_svd_finds_top_singular_vectors(spark):
    rng = np.random.default_rng(1)
    dense = rng.random((300, 4)) @ rng.random((4, 60)) + rng.random((300, 60)) / 100
    rows = [(list(range(60)), weights) for weights in dense.tolist()]
    vectors = right_singular_vectors(
        spark.createDataFrame(rows, "terms array<bigint>, weights array<double>"), 60, 4
    )
    assert np.abs(np.linalg.svd(dense)[2][:4] @ vectors) == pytest.approx(
        np.eye(4), abs=1e-3
    )


def test_latent_space_is_fitted_on_all_passages(spark, monkeypatch):
    fitted_row_counts = []

    def svd_spy(matrix, columns, rank):
        fitted_row_counts.append(matrix.count())
        return right_singular_vectors(matrix, columns, rank)

    monkeypatch.setattr("milepost.llm.decontamination.right_singular_vectors", svd_spy)
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id = 7, 'a b c d e f', concat('a w', id)) AS text"
    )
    result_df = Decontaminator().find(
        docs_df, spark.createDataFrame([(1, "a b c d e f")], BENCHMARK.schema)
    )
    assert result_df.filter("contaminated").select("doc_id").collect() == [(7,)]
    assert fitted_row_counts == [60_000 + 1]


def test_paraphrase_recall_matches_brute_force_alignment(spark):
    rng = Random(2)
    items = [random_text(rng, rng.randint(15, 90)) for _ in range(150)]
    leaks = [
        replace_random_words(rng, item, len(item.split()) * (i % 4) // 10)
        for i, item in enumerate(items)
    ]
    texts = [
        f"{random_text(rng, rng.randrange(80))} {leak} {random_text(rng, 40)}"
        for leak in leaks
    ]
    texts += [random_text(rng, 150) for _ in range(60)]
    decontaminator = Decontaminator()
    matchers = [ItemMatcher(item.split(), item.split()[-5:]) for item in items]
    expected = {
        (doc_id, item_id)
        for doc_id, words in enumerate(map(str.split, texts))
        for item_id, matcher in enumerate(matchers)
        if decontaminator.is_leak(matcher.align(words, 0.4))
    }
    result_df = decontaminator.find(
        documents(spark, enumerate(texts)),
        spark.createDataFrame(enumerate(items), BENCHMARK.schema),
    )
    actual = {
        (row.doc_id, match.item_id)
        for row in result_df.collect()
        for match in row.matches
    }
    assert actual == expected
    assert {(i, i) for i in range(0, 150, 4)} <= actual
    assert all(doc_id < len(leaks) for doc_id, _ in actual)


def test_detects_all_leaks_near_rule_thresholds(spark):
    rng = Random(5)
    items = [random_text(rng, rng.randint(40, 96)).split() for _ in range(40)]

    def mask_words(item: list[str], keep_indices: list[int]) -> list[str]:
        return [
            word if pos in keep_indices else "other" for pos, word in enumerate(item)
        ]

    # Synthetic leaks: quotes spanning the middle of an item, and paraphrases that keep its most frequent words.
    leaks = []
    for i, item in enumerate(items):
        item_length, quote_length = len(item), 13 + i % 13
        indices_by_frequency = sorted(
            range(item_length - 5), key=lambda pos: VOCABULARY.index(item[pos])
        )
        leaks += [
            item[(item_length - quote_length) // 2 :][:quote_length],
            mask_words(item, indices_by_frequency[: ceil(0.65 * item_length)]),
            mask_words(item[:-5], indices_by_frequency[: ceil(0.4 * item_length) - 5])
            + item[-5:],
            mask_words(item, indices_by_frequency[: ceil(0.4 * item_length)])
            + ["other"] * 300
            + item[-5:],
        ]
    near_misses = [item[10:22] for item in items]
    texts = [
        f"{random_text(rng, rng.randrange(70))} {' '.join(words)}"
        for words in leaks + near_misses
    ]
    decontaminator = Decontaminator()
    matchers = [ItemMatcher(item, item[-5:]) for item in items]
    expected = {
        (doc_id, item_id)
        for doc_id, words in enumerate(map(str.split, texts))
        for item_id, matcher in enumerate(matchers)
        if decontaminator.is_leak(matcher.align(words, 0.4))
    }
    assert {(i, i // 4) for i in range(len(leaks))} <= expected
    benchmark_df = spark.createDataFrame(
        enumerate(map(" ".join, items)), BENCHMARK.schema
    )
    result = decontaminator.find(
        documents(spark, enumerate(texts)), benchmark_df
    ).collect()
    actual = {(row.doc_id, match.item_id) for row in result for match in row.matches}
    assert actual == expected, f"{len(actual)} of {len(expected)}"
    assert all(abs(match.cosine) < 1.001 for row in result for match in row.matches)


def test_keep_clean_handles_answers_fragments_and_edge_cases(spark):
    rng = Random(3)
    question = " ".join(f"ask{n}" for n in range(20))
    passage = " ".join(f"read{n}" for n in range(90))
    paraphrase = " ".join(
        word if n % 9 < 5 else "other" for n, word in enumerate(question.split())
    )
    items = [
        (1, question, "Forty-two"),
        (2, passage, None),
        (None, None, None),
        (3, "ka lo", "ka"),
    ]
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(items, f"{BENCHMARK.schema}, answer string")
    )
    clean = [
        (1, paraphrase),
        (2, None),
        (3, ""),
        (4, "ka lo forty two"),
        (4, "ka lo forty two"),
        (5, "ask3 " * 500),
    ]
    contaminated = [
        (1, f"{paraphrase}? forty two"),
        (None, question.upper()),
        (6, passage[300:450]),
    ]
    contaminated.append((7, f"{random_text(rng, 100_000)} {passage}"))
    docs_df = documents(spark, clean + contaminated)
    result_df = Decontaminator().keep_clean(docs_df, benchmark_df)
    assert result_df.columns == docs_df.columns and Counter(
        row[:2] for row in result_df.collect()
    ) == Counter(clean)


def test_empty_inputs(spark):
    benchmark_df = spark.createDataFrame([(1, "a b c d e f")], BENCHMARK.schema)
    docs_df = documents(spark, [(1, "a")])
    assert Decontaminator().find(docs_df.limit(0), benchmark_df).collect() == []
    assert Decontaminator().find(docs_df, benchmark_df.limit(0)).collect() == [
        (1, False, [])
    ]


def test_chunks_contain_each_item_once_and_respect_size_limit(spark):
    items = [(i, "x" * 42, "") for i in range(12)] + [(None, "x" * 500, "")]
    benchmark_df = spark.createDataFrame(items, f"{BENCHMARK.schema}, answer string")
    chunks = [
        chunk_df.collect()
        for chunk_df in split_into_chunks(checkpoint_rows(benchmark_df), max_bytes=400)
    ]
    assert Counter(tuple(row) for rows in chunks for row in rows) == Counter(items)
    assert all(
        len(rows) == 1 or sum(len(row.text) + 8 for row in rows) <= 400
        for rows in chunks
    )


def test_benchmark_over_broadcast_limit_returns_same_matches(spark):
    rng = Random(4)
    items = [random_text(rng, 40) for _ in range(8)]
    benchmark_df = spark.createDataFrame(
        [*enumerate(items), (0, items[0]), (None, None)], BENCHMARK.schema
    )
    rows = [
        (1, " ".join(items)),
        (2, items[3]),
        (2, items[3]),
        (None, items[5]),
        (3, None),
        (4, random_text(rng, 90)),
    ]
    expected = {
        (1, True, *range(8)): 1,
        (2, True, 3): 2,
        (None, True, 5): 1,
        (3, False): 1,
        (4, False): 1,
    }
    for decontaminator in Decontaminator(), Decontaminator(
        max_benchmark_bytes=len(" ".join(items))
    ):
        result_df = decontaminator.find(documents(spark, rows), benchmark_df).select(
            "doc_id", "contaminated", "matches.item_id"
        )
        assert (
            Counter((*row[:2], *row.item_id) for row in result_df.collect()) == expected
        )


def test_report_flags_only_sample_documents_quoting_benchmark_items(
    spark, medium_tables
):
    items = [row.text for row in BENCHMARK.read(spark, medium_tables).collect()]
    docs = DOCUMENTS.read(spark, medium_tables).collect()
    expected = {row.doc_id: any(item in row.text for item in items) for row in docs}
    assert (
        dict(benchmark_decontamination(spark, medium_tables).drop("matches").collect())
        == expected
    )
