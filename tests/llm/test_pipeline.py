from collections import Counter
from random import Random
from zlib import crc32

import pytest

import corpus_pipeline
from milepost.llm.tables import BENCHMARK, DOCUMENTS, LABELS, materialize_as_parquet
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.llm.test_packing import count_sequences
from tests.llm.test_toxicity import random_toxic_text
from tests.odd_tables import write_tables

ITEM = random_text(Random(0), 40)


def to_document_rows(rows: list[tuple]) -> list[tuple]:
    return [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    rng = Random(1)
    docs = [
        (n, random_text(rng, 100) if n % 5 else random_toxic_text(rng))
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_tables(
        corpus_dir,
        {DOCUMENTS: to_document_rows(docs), LABELS: labels, BENCHMARK: [(1, ITEM)]},
    )


def test_each_stage_drops_only_expected_documents(spark, tables):
    rng = Random(2)
    original = random_text(rng, 200)
    duplicate = random_text(rng, 50)
    unique = random_text(rng, 50)
    rewrapped = "\n".join(
        " ".join(original.split()[start : start + 20]) for start in range(0, 200, 20)
    )
    rows = [
        (1, original),
        (2, random_toxic_text(rng)),
        (3, original),
        (4, f"{unique}\n{original}"),
        (5, rewrapped),
    ]
    rows += [
        (6, f"{random_text(rng, 60)} {ITEM}"),
        (7, None),
        (8, ""),
        (9, duplicate),
        (9, duplicate),
    ]
    rows.append((None, random_text(rng, 30_000)))
    docs_df = with_conflicting_columns(
        spark.createDataFrame(to_document_rows(rows), DOCUMENTS.schema)
    )
    expected_ids = Counter(doc_id for doc_id, _ in rows)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[2], [3], [5, 8, 9], [6]]
    ):
        result_df = materialize_as_parquet(stage(spark, docs_df, tables))
        expected_ids -= Counter(dropped_ids)
        assert (
            result_df.dtypes == docs_df.dtypes
            and Counter(row.doc_id for row in result_df.collect()) == expected_ids
        )
        docs_df = result_df
    assert docs_df.filter("doc_id = 4").select(
        "text", "n_chars", "source"
    ).collect() == [(unique, len(unique), "web")]

    packed = corpus_pipeline.pack(spark, docs_df, tables).collect()
    assert {row.doc_id for row in packed} == set(expected_ids)
    count_sequences([(row.sequence_id, row.offset, row.length) for row in packed], 2048)


def test_toxicity_filter_trains_on_all_labels_outside_holdout_set(
    spark, tmp_path, monkeypatch
):
    # "blarg" is a synthetic stand-in for a toxic word.
    ids = range(30_000)
    docs = to_document_rows([(n, "ka lo" if n % 5 else "ka blarg") for n in ids])
    tables = write_tables(
        tmp_path, {DOCUMENTS: docs, LABELS: [(n, int(n % 5 == 0)) for n in ids]}
    )
    example_counts = []
    original_drop_toxic = corpus_pipeline.drop_toxic

    def drop_toxic_spy(df, examples, threshold):
        example_counts.append(examples.count())
        return original_drop_toxic(df, examples, threshold)

    monkeypatch.setattr(corpus_pipeline, "drop_toxic", drop_toxic_spy)
    filtered_df = corpus_pipeline.filter_toxicity(
        spark, DOCUMENTS.read(spark, tables), tables
    )
    assert filtered_df.groupBy("text").count().collect() == [("ka lo", 24_000)]
    assert example_counts == [sum(crc32(str(n).encode()) % 4 != 2 for n in ids)]


def test_empty_tables(spark, tmp_path):
    tables = write_tables(tmp_path, {DOCUMENTS: [], LABELS: [], BENCHMARK: []})
    assert corpus_pipeline.run(spark, tables).collect() == []
