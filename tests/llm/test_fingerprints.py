from random import Random

import pytest

from milepost.llm.__main__ import main
from milepost.llm.fingerprints import (
    Sketcher,
    containment,
    merge,
    merge_sketches,
    jaccard_similarity,
    sketch_to_hex,
)
from tests.llm.corpora import documents, random_text
from tests.llm.test_near_duplicates import shingles


def test_sketch_keeps_shingle_hashes_below_threshold(spark, jvm_only):
    texts = [
        None,
        "",
        "?!",
        "Two words",
        "two, WORDS",
        "a b c d e",
        "la " * 99,
        random_text(Random(1), 50_000),
    ]
    docs_df = Sketcher(fraction=1).add_sketches(
        documents(spark, [(None, text) for text in texts])
    )
    rows = jvm_only(
        docs_df.select(
            "sketch", Sketcher(fraction=0.25).sketch("text"), sketch_to_hex("sketch")
        )
    ).collect()
    for text, (full_sketch, sampled_sketch, _) in zip(texts, rows):
        assert len(full_sketch) == len(shingles(text or ""))
        assert sampled_sketch == [value for value in full_sketch if 0 <= value < 2**62]
    assert rows[3] == rows[4] and rows[0][2] == ""


def test_containment_between_texts_of_very_different_lengths(spark):
    rng = Random(2)
    shared_text = random_text(rng, 700)
    short_only = random_text(rng, 300)
    long_only = random_text(rng, 100_000)
    row = f"{shared_text} {short_only}", f"{long_only} {shared_text}", None
    texts_df = spark.createDataFrame([row], "short string, long string, no string")
    sketches_df = texts_df.select(
        *(Sketcher().sketch(name).alias(name) for name in texts_df.columns)
    )
    estimates = (
        containment("short", "long"),
        containment("long", "short"),
        jaccard_similarity("short", "long"),
    )
    assert list(sketches_df.select(*estimates).first()) == pytest.approx(
        [0.7, 0.007, 0.007], rel=0.25
    )
    null_text_estimates = (
        containment("no", "long"),
        jaccard_similarity("no", "no"),
        jaccard_similarity("no", "long"),
    )
    assert sketches_df.select(*null_text_estimates).first() == (None, None, 0)


def test_merged_sketches_equal_full_text_sketch(spark):
    words = random_text(Random(3), 2000).split()
    rows = [
        (1, " ".join(words[:1004])),
        (1, " ".join(words[1000:])),
        (2, " ".join(words)),
    ]
    sketches_df = Sketcher().add_sketches(documents(spark, rows))
    first, second, full = (row.sketch for row in sketches_df.collect())
    assert (
        spark.createDataFrame([(first, second)], ["one", "other"])
        .select(merge("one", "other"))
        .first()[0]
        == full
    )
    assert (
        sorted(
            row.hash
            for row in merge_sketches(sketches_df, ["doc_id"])
            .filter("doc_id = 1")
            .collect()
        )
        == full
    )


def test_empty_input(spark):
    assert Sketcher().add_sketches(documents(spark, [])).collect() == []


def test_cli_writes_fingerprint_report(spark, small_tables, tmp_path):
    main(
        [
            "document_fingerprints",
            "--tables",
            small_tables,
            "--output",
            str(tmp_path / "sketches"),
        ]
    )
    sketches_df = spark.read.parquet(str(tmp_path / "sketches"))
    assert sketches_df.columns == ["doc_id", "sketch"]
    assert (
        sketches_df.count()
        == spark.read.parquet(f"{small_tables}/documents.parquet").count()
    )
