"""Stream-stream joins where either side may lag behind the other."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    sequence,
    stack,
    struct,
    unix_micros,
    when,
)

from milepost.functions.clock import format_interval, micros
from milepost.functions.columns import ColumnOrName, all_not_null, floor_div, union_all
from milepost.sinks.tables import AppendTable
from milepost.sources.feeds import DELIVERY_COLUMN
from milepost.streaming.job import MicroBatch
from milepost.streaming.periods import PERIOD, filter_by_periods
from milepost.streaming.watermarks import advance_watermark

# A function that inner-joins a left and a right DataFrame. It must pass through any extra columns.
Join = Callable[[DataFrame, DataFrame], DataFrame]


def connect_streams(
    left_df: DataFrame, right_df: DataFrame, shared_cols: Sequence[str]
) -> DataFrame:
    """Union two streams with different schemas. `shared_cols` stay top-level; the rest go in one struct per side."""

    def nest_columns(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *shared_cols,
            struct(*df.drop(*shared_cols).columns).alias(side),
            lit(side).alias("side"),
        )

    return union_all(nest_columns(left_df, "left"), nest_columns(right_df, "right"))


def incremental_join(
    batch: MicroBatch, join_fn: Join, join_keys: Sequence[str]
) -> DataFrame:
    """Return the new inner join matches for a micro-batch of two connected streams.

    The streams share `join_keys` and `PERIOD`, and rows can match only if their periods differ by at most 1.
    Both sides are buffered in a Parquet state table, so no match is lost however far one side lags. Each match
    is emitted once, in the batch where its second row arrives. A batch reads state only for its own and
    adjacent periods. If lateness is bounded, use `incremental_bounded_join`, which also evicts old rows.
    """
    state = AppendTable(batch.state / "held", partition_by=["side"], sort_by=PERIOD)
    new_df = batch.cache(batch.rows)
    # This write populates the cache. A concurrent join would re-read the input on other executors.
    state.append(new_df, batch.number)
    if batch.number == 0:
        return join_fn(_select_side(new_df, "left"), _select_side(new_df, "right"))

    adjacent_periods = explode(sequence(col(PERIOD) - 1, col(PERIOD) + 1))
    lookup_df = batch.measured(
        new_df.select(*join_keys, PERIOD)
        .distinct()
        .withColumn(PERIOD, adjacent_periods)
    )
    buffered_df = batch.cache(
        filter_by_periods(state.read(before=batch.number), lookup_df)
    )
    return _join_new_rows(
        join_fn,
        union_all(_with_status(buffered_df, "held"), _with_status(new_df, "new")),
    )


def incremental_bounded_join(
    batch: MicroBatch, join_fn: Join, time_col: str, reach: int, delay: int
) -> tuple[DataFrame, DataFrame]:
    """Like `incremental_join`, but drop late rows and evict buffered rows once they can no longer match.

    The streams share the delivery column and the integer column `time_col`. A left row at time t can match
    right rows in [t - `reach`, t]. The watermark trails the slower stream by `delay`. Returns the matches and
    per-delivery metrics: the number of late rows (`dropped`) and of rows remaining in state (`held`).
    """
    is_left = col("side") == "left"
    is_new = col("_status") == "new"
    df = batch.cache(batch.with_carried("held", _with_status(batch.rows, "new")))
    # This also populates the cache, so the concurrent writes that follow don't each re-read the input.
    watermarks = advance_watermark(
        batch, df.filter(is_new), time_col, delay, inputs=[is_left, ~is_left]
    )
    watermarks = replace(watermarks, unrolled=True)
    is_late = is_new & watermarks.is_late(time_col)
    eviction_delivery = watermarks.passed_by(
        col(time_col) + when(is_left, 0).otherwise(reach)
    )
    batch.carry(
        "held", _with_status(df.filter(eviction_delivery.isNull() & ~is_late), "held")
    )

    # Each row contributes to the metrics once on arrival and again on eviction.
    arrival_event = col(DELIVERY_COLUMN), is_new, col("_late"), expr("int(NOT _late)")
    eviction_event = (
        when(~col("_late"), col("_freed_by")),
        lit(False),
        lit(False),
        lit(-1),
    )
    metrics_df = (
        df.withColumns({"_late": is_late, "_freed_by": eviction_delivery})
        .select(
            stack(lit(2), *arrival_event, *eviction_event).alias(
                DELIVERY_COLUMN, "new", "late", "change"
            )
        )
        .filter(all_not_null(DELIVERY_COLUMN))
        .groupBy(DELIVERY_COLUMN)
        .agg(
            expr("count_if(late) AS dropped"),
            expr("sum(change) AS held"),
            expr("any(new) AS due"),
        )
        .withColumn("held", F.sum("held").over(Window.orderBy(DELIVERY_COLUMN)))
    )
    return _join_new_rows(join_fn, df.filter(~is_late)), metrics_df.filter("due").drop(
        "due"
    )


def stream_interval_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    *,
    left_time: str,
    right_time: str,
    reach: timedelta,
    lateness: timedelta,
) -> DataFrame:
    """Join two streams on `join_keys` where `right_time` is in [`left_time` - `reach`, `left_time`].

    Both times are `timestamp` columns. Spark buffers the faster stream's rows until the slower stream is
    `lateness` past them, and drops rows that arrive later than that. State is also keyed by time bucket,
    which spreads a hot key across many tasks.
    """
    lower_bound = col(left_time) - expr(f"INTERVAL {format_interval(reach)}")

    def to_bucket(time_col: ColumnOrName) -> Column:
        return floor_div(unix_micros(time_col), micros(reach))

    left_df = left_df.withColumn(
        "_stretch", explode(array(to_bucket(lower_bound), to_bucket(left_time)))
    )
    right_df = right_df.withColumn("_stretch", to_bucket(right_time))
    return (
        left_df.withWatermark(left_time, format_interval(lateness))
        .join(
            right_df.withWatermark(right_time, format_interval(lateness)),
            [*join_keys, "_stretch"],
        )
        .filter(col(right_time).between(lower_bound, col(left_time)))
        .drop("_stretch")
    )


def _join_new_rows(join_fn: Join, df: DataFrame) -> DataFrame:
    """Return matches with at least one new row. Matches between two buffered rows were emitted in an earlier batch."""
    is_new = col("_status") == "new"
    left_df, right_df = (
        _select_side(df.withColumn(f"_new_{side}", is_new), side)
        for side in ("left", "right")
    )
    return (
        join_fn(left_df, right_df)
        .filter("_new_left OR _new_right")
        .drop("_new_left", "_new_right")
    )


def _with_status(df: DataFrame, status: str) -> DataFrame:
    return df.withColumn("_status", lit(status))


def _select_side(connected_df: DataFrame, side: str) -> DataFrame:
    side_df = connected_df.filter(col("side") == side).select("*", f"{side}.*")
    return side_df.drop("side", "left", "right", "_status")
