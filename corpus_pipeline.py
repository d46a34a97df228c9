"""Convert raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

`TABLES` contains `documents`, `labels` and `benchmark`. Each stage reads the full output of the previous stage
and is materialized to shared storage before the next starts. All stages but the last preserve their input columns.
Null text is treated as empty, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct

from milepost.llm.decontamination import Decontaminator
from milepost.llm.lines import remove_repeated_lines
from milepost.llm.near_duplicates import NearDuplicateDetector
from milepost.llm.packing import pack_pieces
from milepost.llm.queries import TOKENIZER, TOXICITY_THRESHOLD, is_held_out
from milepost.llm.tables import BENCHMARK, DOCUMENTS, LABELS, materialize_as_parquet
from milepost.llm.tokens import tokenize_pieces, tokenizer_file
from milepost.llm.toxicity import drop_toxic, labelled_examples
from milepost.session import build_session

SEQUENCE_LENGTH = 2048


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic, training on all non-held-out labels in `sf_dir`. Empty texts are kept."""
    examples = labelled_examples(
        DOCUMENTS.read(spark, sf_dir), LABELS.read(spark, sf_dir).filter(~is_held_out())
    )
    return drop_toxic(docs, examples, TOXICITY_THRESHOLD)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents left blank as a result, and recompute `n_chars`."""
    deduped_df = remove_repeated_lines(
        docs.select(
            "doc_id", "text", struct(*_other_columns(docs, "text")).alias("others")
        )
    )
    filtered_df = deduped_df.filter(
        (size("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    return filtered_df.select(
        *(
            updated_cols.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each cluster of exact and near duplicates. Identical rows are kept once."""
    return NearDuplicateDetector(threshold=0.8, shingle_words=5).keep_first(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`."""
    return Decontaminator().keep_clean(docs, BENCHMARK.read(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, their checksum and its position in a packed sequence."""
    pieces = tokenize_pieces(docs, tokenizer_file(TOKENIZER), SEQUENCE_LENGTH)
    return pack_pieces(pieces, SEQUENCE_LENGTH).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    df = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        df = materialize_as_parquet(stage(spark, df, sf_dir))
    return df


def _other_columns(docs: DataFrame, name: str) -> list[str]:
    return [f"`{col_name}`" for col_name in docs.columns if col_name != name]


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder with the input tables")
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
