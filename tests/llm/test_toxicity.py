"""These tests use nonsense words as stand-ins for toxic language."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from milepost.llm.arrays import counts_to_offsets
from milepost.llm.neighbours import BlockMaxIndex, SparseRows
from milepost.llm.queries import is_held_out, toxicity_examples, toxicity_scores
from milepost.llm.tables import LABELS
from milepost.llm.toxicity import (
    drop_toxic,
    fit_logistic,
    sample_examples,
    score_toxicity,
)
from tests.llm.corpora import documents, random_text


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    return SparseRows(
        counts_to_offsets((dense > 0).sum(axis=1)), dense.nonzero()[1], dense[dense > 0]
    )


def random_toxic_text(rng: Random) -> str:
    toxic_words = [
        rng.choice(["blarg", "snorf", f"grox{rng.randrange(10**6)}"]) for _ in range(4)
    ]
    return f"{random_text(rng, 100)} {' '.join(toxic_words)}"


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(1)
    docs_df = documents(
        spark,
        (
            (n, random_text(rng, 100) if n % 5 else random_toxic_text(rng))
            for n in range(400)
        ),
    )
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (999, 1),
    ]
    return sample_examples(
        docs_df, spark.createDataFrame(labels, LABELS.schema), max_examples=300
    )


def test_index_returns_exact_top_k_dot_products():
    rng = np.random.default_rng(1)
    vectors, queries = (
        rng.integers(1, 4, (n, 40)) * (rng.random((n, 40)) < 0.06) / 4
        for n in (500, 200)
    )
    indices, scores = BlockMaxIndex(to_sparse_rows(vectors), 40, block_size=16).search(
        to_sparse_rows(queries), 7
    )
    dot_products = queries @ vectors.T
    assert (scores == -np.sort(-dot_products)[:, :7]).all()
    assert (
        np.where(indices >= 0, np.take_along_axis(dot_products, indices, 1), 0)
        == scores
    ).all()


def test_calibration_recovers_known_logistic_coefficients():
    rng = np.random.default_rng(2)
    votes = rng.random(20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(2 - 5 * votes))
    assert fit_logistic(votes, labels) == pytest.approx([5, -2], abs=0.2)


def test_scores_and_filters_unseen_and_edge_case_documents(spark, examples):
    rng = Random(2)
    toxic = [(n, random_toxic_text(rng)) for n in range(1000, 1040)]
    toxic.append((1040, " ".join(random_toxic_text(rng) for _ in range(300))))
    clean = [(n, random_text(rng, 100)) for n in range(40)]
    clean += [(40, None), (41, ""), (None, "a"), (42, random_text(rng, 50_000))]
    docs_df = documents(spark, toxic + clean + clean[:1])
    scores = score_toxicity(docs_df, examples).collect()
    assert examples.count() <= 300 and len(scores) == len(toxic) + len(clean) + 1
    for row in scores:
        if (row.doc_id or 0) >= 1000:
            assert 0.7 < row.score < 1 and row.marks and row.evidence[0].doc_id % 5 == 0
        else:
            assert 0 < row.score < 0.1
    filtered_df = drop_toxic(docs_df, examples, 0.3)
    assert filtered_df.columns == docs_df.columns and Counter(
        row[:2] for row in filtered_df.collect()
    ) == Counter(clean + clean[:1])


def test_sharded_index_matches_single_index_cosines_and_predictions(
    spark, examples, monkeypatch
):
    rng = Random(3)
    docs_df = documents(
        spark,
        (
            (n, random_text(rng, 100) if n % 3 else random_toxic_text(rng))
            for n in range(60)
        ),
    )

    def collect_predictions() -> list:
        scores_df = score_toxicity(docs_df, examples, evidence=7)
        return sorted(
            scores_df.select("doc_id", "evidence.cosine", col("score") >= 0.3).collect()
        )

    expected = collect_predictions()
    monkeypatch.setattr("milepost.llm.toxicity._VECTORS_PER_INDEX", 3)
    monkeypatch.setattr("milepost.llm.toxicity._QUERIES_PER_INDEX", 5)
    assert collect_predictions() == expected


def test_handles_empty_inputs_and_single_class_examples(spark, examples):
    docs_df = documents(spark, [(1, "blarg"), (2, None)])
    assert score_toxicity(docs_df.limit(0), examples).collect() == []
    assert {
        row.score for row in score_toxicity(docs_df, examples.limit(0)).collect()
    } == {0}
    assert {
        row.score for row in score_toxicity(docs_df, examples.filter("toxic")).collect()
    } == {1}


def test_held_out_accuracy_on_sample_tables(spark, medium_tables):
    assert toxicity_examples(spark, medium_tables).filter(is_held_out()).isEmpty()
    held_out_df = (
        toxicity_scores(spark, medium_tables)
        .filter("held_out")
        .join(LABELS.read(spark, medium_tables), "doc_id")
    )
    confusion_matrix = Counter(held_out_df.select("toxic", col("predicted")).collect())
    assert confusion_matrix[1, 1] >= 0.7 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]
