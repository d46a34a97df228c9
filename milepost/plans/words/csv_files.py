"""Batch word count from single-column CSV files into a CSV table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from milepost.operators.salting import explode_range
from milepost.sources.catalog import scratch_database, temporary_tables
from milepost.sources.csv import create_csv_table, insert_csv, parse_csv, read_csv_table
from milepost.sources.feeds import WORD_LINES
from milepost.storage import materialize, create_scratch_folder

# Subdirectories of the job's output path.
COUNTS = "counts"
MALFORMED = "malformed"


def count_csv_words(
    spark: SparkSession, source: str, output: str, *, table: str = "word_counts"
) -> DataFrame:
    """Count words in the headerless CSV files in `source`, append the counts to `table` and return its contents.

    Each field is treated as one word, with no normalization. The permanent `table` is created over the `COUNTS`
    subdirectory of `output`; an existing table at a different location raises ValueError. Malformed lines are
    quarantined in `MALFORMED`. Duplicate lines are aggregated first, so the files are read once and each
    distinct line is parsed once.
    """
    create_csv_table(spark, table, "word string, count bigint", f"{output}/{COUNTS}")
    line_counts = (
        spark.read.text(source).groupBy(col("value").alias("raw_line")).count()
    )
    parsed_df = materialize(parse_csv(line_counts, "word string"))
    malformed_df = explode_range(
        parsed_df.filter(col("status") == "malformed"), lit(1), "count", "copy"
    )
    malformed_df.select("raw_line").write.mode("append").text(f"{output}/{MALFORMED}")
    with temporary_tables(csv_words=parsed_df.filter(col("status") == "ok")):
        insert_csv(spark.table("csv_words").groupBy("word").agg(F.sum("count")), table)
    return read_csv_table(spark, table)


def batch_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the source CSV files from the stored word lines and run `count_csv_words` on them."""
    scratch_dir = create_scratch_folder(spark)
    source = scratch_dir / "source"
    output = scratch_dir / "output"
    lines = WORD_LINES.read(spark, data_dir).select("raw_line")
    # A record with an embedded line break would be read back as two valid records.
    has_line_break = col("raw_line").rlike("[\r\n]")
    lines.filter(has_line_break).write.text((output / MALFORMED).uri)
    # U+FEFF at the start of a file would be read as a byte-order mark. Prepend an empty line, which is skipped.
    bom_guard = when(col("raw_line").startswith("\ufeff"), "\n").otherwise("")
    lines.filter(~has_line_break).select(concat(bom_guard, "raw_line")).write.text(
        source.uri
    )
    with scratch_database(spark):
        return count_csv_words(spark, source.uri, output.uri)
