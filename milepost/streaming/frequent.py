"""Find a stream's frequent values (heavy hitters) with lossy counting, without tracking every distinct value.

Based on Manku and Motwani, "Approximate Frequency Counts over Data Streams" (VLDB 2002).
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from milepost.streaming.job import MicroBatch


def frequent_values(
    batch: MicroBatch, df: DataFrame, value_col: str, *, share: float, error: float
) -> DataFrame:
    """Return the values that make up at least `share` of all rows so far, with `approx_count` and the exact `total`.

    Counts are never underestimated, and are overestimated by at most `error * total`. There are therefore no
    false negatives, and no value with a frequency below `share - error` is returned. A value is pruned once its
    count falls within the error bound, leaving about log(error * total) / error counters regardless of cardinality.
    """
    if not 0 < error < share:
        raise ValueError("the error must be positive and less than the share")
    counts_df = batch.cache(df.groupBy(value_col).agg(count("*").alias("new")))
    previous_total = batch.recall("total", 0)
    total = previous_total + (counts_df.agg(F.sum("new")).first()[0] or 0)
    batch.remember("total", total)

    # An untracked value may have been pruned earlier, in which case it had at most this many occurrences.
    max_pruned_count = math.floor(error * previous_total)
    approx_count = coalesce(F.max("approx_count"), lit(max_pruned_count)) + F.sum(
        zeroifnull("new")
    )
    merged_df = batch.with_carried(
        "counts", counts_df.withColumn("approx_count", lit(None).cast("long"))
    )
    candidates_df = batch.cache(
        merged_df.groupBy(value_col)
        .agg(approx_count.alias("approx_count"))
        .filter(col("approx_count") > math.floor(error * total))
    )
    batch.carry("counts", candidates_df)
    return candidates_df.filter(col("approx_count") >= share * total).withColumn(
        "total", lit(total).cast("long")
    )
