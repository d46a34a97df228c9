import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from milepost.llm.arrays import mix64
from milepost.llm.darts import dart_signatures
from milepost.llm.near_duplicates import NearDuplicateDetector
from tests.llm.corpora import documents, replace_random_words, random_text
from tests.llm.test_linking import expected_component_labels


def shingles(text: str) -> Counter:
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    )


def jaccard_similarity(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (left.total() + right.total() - intersection)


@pytest.mark.parametrize("size", [1, 5, 3000])
def test_signature_collision_rate_matches_weighted_jaccard(size):
    left, right = np.random.default_rng(size).uniform(0.05, 3, (2, size))
    elements = mix64(np.arange(1, size + 1, dtype=np.uint64))
    signatures = dart_signatures(
        np.tile(elements, 2), np.append(left, right), np.array([size, size]), 4000
    )
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(expected, abs=0.03)
    assert (
        dart_signatures(elements, right, np.array([size]), 4000) == signatures[1]
    ).all()


def test_clusters_match_all_pairs_comparison(spark):
    rng = Random(5)
    originals = [random_text(rng, 150) for _ in range(30)]
    long_text = random_text(rng, 30_000)
    texts = [
        replace_random_words(rng, text, num_edits)
        for text in originals
        for num_edits in (0, 2, 3, 4, 12)
    ]
    texts += [replace_random_words(rng, originals[0], 1) for _ in range(80)] + [
        originals[1]
    ] * 40
    texts += [
        None,
        "",
        "?!",
        "?!",
        "...",
        "Two words",
        "two, WORDS",
        "two",
        long_text,
        replace_random_words(rng, long_text, 200),
    ]
    texts += ["la " * 50, "la " * 55, "la " * 500]
    shingle_counts = [shingles(text or "") for text in texts]
    component_labels = expected_component_labels(
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if (texts[i] or "") == (texts[j] or "")
        or jaccard_similarity(shingle_counts[i], shingle_counts[j]) >= 0.8
    )
    class_ids = [component_labels.get(doc_id, doc_id) for doc_id in range(len(texts))]
    expected = [
        (doc_id, class_id, class_ids.count(class_id))
        for doc_id, class_id in enumerate(class_ids)
    ]
    assert (
        sorted(
            NearDuplicateDetector()
            .classify(documents(spark, enumerate(texts)))
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize("with_original", [True, False])
def test_clusters_many_variants_correctly_with_few_comparisons(spark, with_original):
    rng = Random(6)
    original = random_text(rng, 150)
    texts = [replace_random_words(rng, original, 1 + i % 5) for i in range(600)] + [
        original
    ] * with_original
    shingle_counts = list(map(shingles, texts))
    similar_pairs = (
        pair
        for pair in combinations(range(len(texts)), 2)
        if jaccard_similarity(shingle_counts[pair[0]], shingle_counts[pair[1]]) >= 0.8
    )
    comparison_count = spark.sparkContext.accumulator(0)

    class CountingDetector(NearDuplicateDetector):
        def _verify(self, batches):
            for batch in batches:
                comparison_count.add(len(batch))
                yield from super()._verify([batch])

    duplicates_df = (
        CountingDetector()
        .classify(documents(spark, enumerate(texts)))
        .filter("doc_id != class_id")
    )
    assert dict(
        duplicates_df.drop("class_size").collect()
    ) == expected_component_labels(similar_pairs)
    assert comparison_count.value < 20 * len(texts)


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    rows = [
        (3, "a b c"),
        (3, "a b c"),
        (4, "A b c"),
        (4, "other"),
        (None, "no id"),
        (1, "no id"),
        (9, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = NearDuplicateDetector().keep_first(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        rows[i] for i in (0, 3, 4, 6)
    )


def test_empty_input(spark):
    assert NearDuplicateDetector().classify(documents(spark, [])).collect() == []
