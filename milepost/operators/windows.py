"""Tumbling, sliding and session windows over event time, for batch and streaming DataFrames."""

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.types import IntegralType

from milepost.functions.clock import from_instant, format_interval, millis, to_instant
from milepost.functions.columns import all_not_null, floor_div, floor_to, alias_columns
from milepost.functions.measures import (
    Measures,
    max_measure,
    min_measure,
    partial_measures,
    summarize,
)
from milepost.operators.running import running
from milepost.operators.slices import plan_slices

SESSION_PIECE = "piece"


def group_by_window(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    aggregates: Mapping[str, Column],
    *,
    size: timedelta,
    slide: timedelta | None = None,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Aggregate per key and window, returning `window_start`, the keys and the aggregates.

    `time` is a UTC `timestamp_ntz` or epoch milliseconds, and `window_start` uses the same representation.
    Windows start at multiples of `slide`, which defaults to `size`, and are end-exclusive. Rows with a null
    time are dropped.

    On a stream, every window stays open for late rows unless `lateness` is set. In that case, Spark's
    watermark closes a window and evicts its state once event time is that far past the window's end.
    """
    slide = slide or size
    is_epoch_millis = isinstance(rows.schema[time].dataType, IntegralType)
    rows = rows.filter(all_not_null(time))
    if lateness is not None:
        instant = timestamp_millis(time) if is_epoch_millis else to_instant(time)
        rows = rows.withColumn("_instant", instant).withWatermark(
            "_instant", format_interval(lateness)
        )
        window = F.window("_instant", format_interval(size), format_interval(slide))
        start = (
            unix_millis("window.start")
            if is_epoch_millis
            else from_instant("window.start")
        )
    elif is_epoch_millis:
        # Use integer arithmetic, since a faulty clock can report values outside the timestamp range.
        latest_start = floor_to(time, millis(slide))
        starts = array(
            *(
                latest_start - millis(slide) * offset
                for offset in range(math.ceil(size / slide))
            )
        )
        window = start = col("window")
        rows = rows.withColumn("window", explode(starts)).filter(
            col(time) - start < millis(size)
        )
    else:
        window = F.window(time, format_interval(size), format_interval(slide))
        start = col("window.start")
    grouped = rows.groupBy(window, *keys).agg(*alias_columns(aggregates))
    return grouped.select(start.alias("window_start"), *keys, *aggregates)


def session_pieces(
    rows: DataFrame, keys: Sequence[str], time: str, gap: int, measures: Measures
) -> DataFrame:
    """Pre-aggregate per key and time bucket of width `gap`. A bucket never spans two sessions.

    This is the sessionization step that processes every input row. It is a plain aggregation, so it runs on
    a stream and accepts arbitrarily late rows. The result is keyed by `keys` and `SESSION_PIECE`.
    """
    bucket = floor_div(time, gap).alias(SESSION_PIECE)
    bounds = {"first_time": min_measure(time), "last_time": max_measure(time)}
    return summarize(
        rows.filter(all_not_null(time)), [*keys, bucket], {**bounds, **measures}
    )


def merge_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], gap: int, measures: Measures
) -> DataFrame:
    """Merge the partial sessions from `session_pieces` that are at most `gap` apart."""
    order = [SESSION_PIECE]
    slices = plan_slices(partial_sessions, keys, order)
    with_previous = running(
        partial_sessions,
        keys,
        order,
        before={"_previous": max_measure("last_time")},
        slices=slices,
    )
    is_new_session = isnull("_previous") | (col("first_time") - gap > col("_previous"))
    session_id = max_measure(when(is_new_session, col(SESSION_PIECE)))
    labelled = running(
        with_previous, keys, order, through={"_session": session_id}, slices=slices
    )
    return summarize(
        labelled,
        [*keys, "_session"],
        {**session_bound_measures(), **partial_measures(measures)},
    ).drop("_session")


def session_bound_measures() -> Measures:
    """Return the measures that compute a session's first and last time from its partial sessions."""
    return {
        "first_time": min_measure("first_time"),
        "last_time": max_measure("last_time"),
    }


def sessionize(
    rows: DataFrame, keys: Sequence[str], time: str, gap: int, measures: Measures
) -> DataFrame:
    """Split each key's rows into sessions at inactivity longer than `gap`, in units of the integer `time` column.

    Returns the keys, `first_time`, `last_time` and the measures of each session.
    """
    return merge_sessions(
        session_pieces(rows, keys, time, gap, measures), keys, gap, measures
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based row number in `place`.

    Spark applies the per-group limit in each task before the shuffle, so large groups don't cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= n)
