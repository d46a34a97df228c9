"""Flush records on watermarks (marks), which signal that a source has sent all records up to a given time.

Records and marks share one arrival order, given by `position`. A mark sorts after records with the same
position, and ties between marks are broken by `mark_id`. A mark flushes every record of its key that has
arrived, is still pending, and has a `time` at or before its own. Each record is therefore assigned to the
first subsequent mark that covers its time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitwise_not,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from milepost.functions.columns import all_not_null, alias_columns, union_all
from milepost.functions.measures import (
    Measures,
    count,
    max_measure,
    min_measure,
    partial_measures,
    summarize,
)
from milepost.operators.running import aggregate_as_of, running
from milepost.storage import materialize


@dataclass(frozen=True)
class FlushResult:
    """`flushed` has one row per mark that flushed any records, and `pending` holds the records not yet flushed.

    Both contain the keys, the maximum `position` and `time` of their records, and the measures. `flushed`
    also has `mark_id` and `mark_position`. `last_position` is the maximum position across all records.
    """

    flushed: DataFrame
    pending: DataFrame
    last_position: int | None


def flush_by_marks(
    df: DataFrame, keys: Sequence[str], measures: Measures
) -> FlushResult:
    """Aggregate the records flushed by each mark.

    Every row of `df` must have non-null keys, `position` and `time`. Marks have a unique `mark_id`.
    Records have a null `mark_id` and hold their contribution to each measure in a column of the same name.
    """
    merge_measures = {
        "position": max_measure("position"),
        "time": max_measure("time"),
        **partial_measures(measures),
    }
    merged_df = materialize(_merge_into_next_marks(df, keys, measures))
    is_mark = all_not_null("mark_id")
    is_deferred = ~is_mark & coalesce(col("_reach") >= col("time"), lit(False))
    max_marks_ahead, last_position = merged_df.agg(
        F.max(when(is_deferred, col("_marks_ahead"))), F.max("position")
    ).first()

    mark_keys = [*keys, "mark_id", "mark_position"]
    flushed = merged_df.filter(is_mark & all_not_null("position")).select(
        *mark_keys, *merge_measures
    )
    if max_marks_ahead:
        deferred_records = merged_df.filter(is_deferred).select(
            *keys, "_marks_ahead", *merge_measures
        )
        marks = merged_df.filter(is_mark).select(
            *mark_keys, "mark_time", "_marks_ahead"
        )
        matched_records = _find_marks(
            deferred_records, marks, keys, max_marks_ahead.bit_length()
        )
        flushed = summarize(
            union_all(flushed, matched_records), mark_keys, merge_measures
        )
    return FlushResult(
        flushed,
        merged_df.filter(~is_mark & ~is_deferred).select(*keys, *merge_measures),
        last_position,
    )


def _merge_into_next_marks(
    df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Merge each record into the next mark if that mark covers its time, which is by far the most common case.

    Other records remain separate rows. Every row gets the number of subsequent marks in `_marks_ahead`
    and their maximum time in `_reach`.
    """
    is_mark = all_not_null("mark_id")
    position = col("position")
    time = col("time")
    lookahead_df = running(
        df,
        keys,
        ["position", "mark_id"],
        after={
            "_marks_ahead": count(is_mark),
            "_next_mark": min_measure(when(is_mark, struct(position, "mark_id", time))),
            "_reach": max_measure(when(is_mark, time)),
        },
    ).fillna({"_marks_ahead": 0})
    is_unmatched = ~is_mark & coalesce(col("_next_mark.time") < time, lit(True))
    group_cols = {
        "_marks_left": col("_marks_ahead") + is_mark.cast("int"),
        "_own_position": when(is_unmatched, position),
        "_own_time": when(is_unmatched, time),
    }
    merge_measures = {
        "_marks_ahead": min_measure("_marks_ahead"),
        "_reach": max_measure("_reach"),
        "mark_id": max_measure("mark_id"),
        "mark_position": max_measure(when(is_mark, position)),
        "mark_time": max_measure(when(is_mark, time)),
        "position": max_measure(when(~is_mark, position)),
        "time": max_measure(when(~is_mark, time)),
        **partial_measures(measures),
    }
    return summarize(
        lookahead_df, [*keys, *alias_columns(group_cols)], merge_measures
    ).drop(*group_cols)


def _find_marks(
    records: DataFrame, marks: DataFrame, keys: Sequence[str], num_bits: int
) -> DataFrame:
    """Assign each record to the first subsequent mark that covers its time, without an inequality join.

    A mark follows a record if its `_marks_ahead` is smaller: at the most significant bit where the two
    counts differ, the record has a 1 and the mark a 0. Grouping by that bit and the higher bits leaves only
    the time condition, which is evaluated with an as-of aggregate in descending time order.
    """

    def explode_bits(df: DataFrame, bit_value: int) -> DataFrame:
        return (
            df.withColumn("_bit", explode(sequence(lit(0), lit(num_bits - 1))))
            .filter(bit_get("_marks_ahead", "_bit") == bit_value)
            .withColumn("_higher_bits", expr("_marks_ahead >> (_bit + 1)"))
        )

    candidates = aggregate_as_of(
        explode_bits(records, 1),
        explode_bits(marks, 0),
        [*keys, "_bit", "_higher_bits"],
        row_position=bitwise_not("time"),
        event_position=bitwise_not("mark_time"),
        measures={"_mark": min_measure(struct("mark_position", "mark_id"))},
    )
    first_marks = candidates.groupBy(*records.columns).agg(
        F.min("_mark").alias("_mark")
    )
    return first_marks.select(*records.columns, "_mark.*")
