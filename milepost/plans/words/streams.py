"""Word counts over a stream of text lines."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.measures import count, total
from milepost.functions.text import explode_words, text_line
from milepost.operators.salting import explode_range
from milepost.operators.windows import group_by_window, top_n_per_group
from milepost.session import repartition_small_input
from milepost.sinks.tables import KeyedTable
from milepost.sources.feeds import DELIVERY_COLUMN, TEXT_FILES, TEXT_LINES
from milepost.streaming.frequent import frequent_values
from milepost.streaming.job import ROWS, MicroBatch, StreamJob
from milepost.streaming.keyed import update_running_aggregates
from milepost.streaming.replay import replay, replay_text

# Output line format for each occurrence: word and count.
COUNT_LINE_FORMAT = "单词：%s，数量:%s"


def start_running_word_count(job: StreamJob, lines: DataFrame) -> StreamingQuery:
    """Emit the running count for every word occurrence, as both a table row and a text line."""

    def process_batch(batch: MicroBatch) -> None:
        words = batch.cache(explode_words(repartition_small_input(batch.rows), "line"))
        counts = update_running_aggregates(
            batch, words, ["word"], ["seq", "pos"], {"count": count()}
        )
        batch.append_with_lines(
            counts.withColumn(
                "text_line", text_line(COUNT_LINE_FORMAT, "word", "count")
            ),
            "text_line",
        )

    return job.in_order(lines.select("seq", "line"), process_batch)


def stream_word_count_job(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Return one row per word occurrence, with the word's running count."""
    return replay(
        spark, data_dir, [TEXT_LINES], start_running_word_count, batches
    ).result()


def start_file_word_count(job: StreamJob, lines: DataFrame) -> StreamingQuery:
    """Maintain a running word count over plain text files, emitting a row and a text line per occurrence.

    Occurrences of a word within one delivery are interchangeable, so they are pre-aggregated and the output rows
    are generated by exploding the delivery's count range. This avoids sorting or shuffling individual occurrences.
    """

    def process_batch(batch: MicroBatch) -> None:
        deltas = (
            explode_words(batch.rows, "raw_line")
            .groupBy("word", DELIVERY_COLUMN)
            .agg(F.count("*").alias("new"))
        )
        totals = update_running_aggregates(
            batch,
            batch.cache(deltas),
            ["word"],
            [DELIVERY_COLUMN],
            {"total": total("new")},
        )
        counts = explode_range(totals, col("total") - col("new") + 1, "total", "count")
        line_col = text_line(COUNT_LINE_FORMAT, "word", "count").alias("text_line")
        batch.append_with_lines(
            counts.select("word", "count", DELIVERY_COLUMN, line_col), "text_line"
        )

    return job.in_order(
        lines.select(DELIVERY_COLUMN, "raw_line"), process_batch, by=DELIVERY_COLUMN
    )


def text_file_word_count_job(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Replay the stored lines as plain text files, restarting halfway, and return the running word counts."""
    lines = TEXT_LINES.read(spark, data_dir).select(DELIVERY_COLUMN, "line").dropna()
    return replay_text(lines, TEXT_FILES, start_file_word_count, batches).result()


def start_word_count_table(job: StreamJob, lines: DataFrame) -> StreamingQuery:
    """Upsert each word's count and the sequence number of the last line containing it."""
    counts = (
        explode_words(lines.select("seq", "line"), "line")
        .groupBy("word")
        .agg(F.count("*").alias("count"), F.max("seq").alias("last_seq"))
    )
    return job.upsert(counts, ["word"])


def word_count_upsert(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Return the word count table after a replay that stops and resumes between batches."""
    return replay(
        spark, data_dir, [TEXT_LINES], start_word_count_table, batches
    ).result()


def start_hourly_word_counts(
    job: StreamJob, lines: DataFrame, *, lateness: timedelta | None = None
) -> StreamingQuery:
    """Upsert word counts per one-hour event-time window."""
    words = explode_words(lines.select("ts", "line"), "line")
    counts = group_by_window(
        words,
        ["word"],
        "ts",
        {"count": F.count("*")},
        size=timedelta(hours=1),
        lateness=lateness,
    )
    return job.upsert(counts, ["window_start", "word"])


def read_top_words(job: StreamJob, *, places: int = 10) -> DataFrame:
    """Return the top words per hour. Ranking happens at read time because late data can update any window."""
    ranked = top_n_per_group(
        job.result(), ["window_start"], [desc("count"), asc("word")], places
    )
    return ranked.select("window_start", "place", "word", "count")


def hourly_top_words(
    spark: SparkSession, data_dir: str, batches: int = 1, places: int = 10
) -> DataFrame:
    """Return the most frequent words per hour."""
    return read_top_words(
        replay(spark, data_dir, [TEXT_LINES], start_hourly_word_counts, batches),
        places=places,
    )


def start_frequent_words(
    job: StreamJob, lines: DataFrame, *, share: float = 0.001, error: float = 0.00025
) -> StreamingQuery:
    """Maintain a table of words with a relative frequency of at least `share`, using bounded state."""

    def process_batch(batch: MicroBatch) -> None:
        frequent_df = frequent_values(
            batch, explode_words(batch.rows, "line"), "word", share=share, error=error
        )
        table = KeyedTable(batch.output / ROWS, ["word"])
        table.replace(
            frequent_df.withColumnRenamed("total", "total_words"), batch.number
        )

    return job.each_batch(lines.select("line"), process_batch)


def approx_frequent_words(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Return the words that make up at least 0.1% of the text, with approximate counts."""
    return replay(spark, data_dir, [TEXT_LINES], start_frequent_words, batches).result()
