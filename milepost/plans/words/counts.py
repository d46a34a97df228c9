"""Batch tokenization and word counts."""

from pyspark.sql import DataFrame, SparkSession

from milepost.functions.registry import register_table_function
from milepost.functions.text import (
    ASCII_WORD_CHARACTERS,
    UNICODE_WORD_CHARACTERS,
    explode_words,
)
from milepost.session import repartition_small_input
from milepost.sources.feeds import DOCUMENTS, TEXT_LINES

# Sort and run-length encode each line's words, so long lines cost no more per word than short ones.
# `transform(array(x), name -> ...)[0]` binds x to a name; using a subquery instead would add a shuffle.
_DISTINCT_WORDS = f"""
    SELECT inline(transform(
        array(sort_array(transform(
            regexp_extract_all(lower(line), '[{ASCII_WORD_CHARACTERS}]+', 0),
            (word, pos) -> named_struct('word', word, 'pos', pos)))),
        sorted -> transform(
            array(filter(transform(sorted, (token, at) -> at),
                         at -> at = 0 OR sorted[at].word != sorted[at - 1].word)),
            run_starts -> transform(run_starts, (at, run) -> struct(
                sorted[at].word, sorted[at].pos, coalesce(get(run_starts, run + 1), size(sorted)) - at))
        )[0]
    )[0])
"""


def count_words(
    df: DataFrame, text_column: str, word_characters: str = ASCII_WORD_CHARACTERS
) -> DataFrame:
    """Return the `count` of each lower-cased `word` in a column, with partial aggregation before the shuffle."""
    return (
        explode_words(
            repartition_small_input(df.select(text_column)),
            text_column,
            word_characters,
        )
        .groupBy("word")
        .count()
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word in the documents. Words consist of ASCII letters, digits and underscores."""
    return count_words(DOCUMENTS.read(spark, data_dir), "text")


def word_count_unicode(
    spark: SparkSession, data_dir: str, word_characters: str = UNICODE_WORD_CHARACTERS
) -> DataFrame:
    """Count each word in the text lines without splitting accented or non-Latin words."""
    return count_words(TEXT_LINES.read(spark, data_dir), "line", word_characters)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every word in the text lines with its line and position, as input for a concordance."""
    return explode_words(TEXT_LINES.read(spark, data_dir).select("seq", "line"), "line")


def table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's distinct words with their first position and count, using a SQL table function."""
    return_schema = "word STRING, first_pos INT, occurrences INT"
    register_table_function(
        spark, "distinct_words", "line STRING", return_schema, _DISTINCT_WORDS
    )
    return spark.sql(
        "SELECT seq, words.* FROM {lines}, LATERAL distinct_words(line) AS words",
        lines=TEXT_LINES.read(spark, data_dir),
    )
