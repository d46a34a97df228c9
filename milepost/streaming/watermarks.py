"""A watermark that advances with each delivery, and the stateful operators that use it.

Spark's built-in watermark advances with each micro-batch, drops late rows only one batch later, and can't be
read in a query. What it finalizes or drops therefore depends on how files are grouped into batches. This
watermark follows the delivery numbers in the data, so a job that catches up on ten deliveries in one
micro-batch produces the same rows as one that processes them individually. Deliveries must arrive atomically
and in ascending order; otherwise the job fails rather than evaluate rows against the wrong watermark.

Event time is an integer, such as epoch milliseconds, and all durations use the same unit. An event time is
late (the watermark has passed it) when it is at or below the watermark.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, get, lit, when

from milepost.functions.columns import (
    ColumnOrName,
    column,
    count_below,
    all_not_null,
    floor_div,
    floor_to,
    int_array_literal,
)
from milepost.functions.measures import (
    Measures,
    measure_inputs,
    count,
    partial_measures,
    summarize,
)
from milepost.operators.windows import (
    SESSION_PIECE,
    merge_sessions,
    session_bound_measures,
    session_pieces,
)
from milepost.sources.feeds import DELIVERY_COLUMN
from milepost.streaming.job import MicroBatch
from milepost.streaming.keyed import update_running_aggregates


@dataclass(frozen=True)
class Watermarks:
    """The watermark before a micro-batch and after each of its deliveries. None means no watermark is set yet.

    `unrolled` lookups (see `count_below`) are faster for jobs that check each row several times.
    """

    initial: int | None
    after: Mapping[int, int | None]
    unrolled: bool = False

    def on_arrival(self) -> Column:
        """Return the watermark in effect before each row's delivery."""
        return self._by_delivery([self.initial, *self.after.values()])

    def after_delivery(self) -> Column:
        """Return the watermark in effect after each row's delivery."""
        return self._by_delivery(list(self.after.values()))

    def is_late(self, time_col: ColumnOrName) -> Column:
        """Return whether the watermark had passed `time_col` when the row arrived. Never null."""
        return coalesce(column(time_col) <= self.on_arrival(), lit(False))

    def passed_by(self, time_col: ColumnOrName) -> Column:
        """Return the first delivery in this batch after which the watermark has passed `time_col`, or null."""
        non_null = {
            delivery: watermark
            for delivery, watermark in self.after.items()
            if watermark is not None
        }
        return get(
            int_array_literal(list(non_null)),
            count_below(list(non_null.values()), time_col, self.unrolled),
        ).cast("int")

    def _by_delivery(self, watermarks: Sequence[int | None]) -> Column:
        return get(
            int_array_literal(watermarks),
            count_below(list(self.after), DELIVERY_COLUMN, self.unrolled),
        )


def advance_watermark(
    batch: MicroBatch,
    df: DataFrame,
    time_col: ColumnOrName,
    delay: int,
    inputs: Sequence[Column] | None = None,
) -> Watermarks:
    """After each delivery, advance the watermark to the maximum event time seen so far minus `delay`.

    For a union of several inputs, `inputs` holds one predicate per input to identify its rows. The watermark
    then follows the slowest input, and is unset until every input has produced an event time.
    """
    event_times = (
        [when(is_input, column(time_col)) for is_input in inputs]
        if inputs
        else [column(time_col)]
    )
    deliveries = df.groupBy(DELIVERY_COLUMN).agg(*map(F.max, event_times)).collect()

    def compute_watermark(max_times: Sequence[int | None]) -> int | None:
        return None if None in max_times else min(max_times) - delay

    last_delivery, max_times = batch.recall(
        "watermark", (None, [None] * len(event_times))
    )
    initial, after = compute_watermark(max_times), {}
    for delivery, *delivery_max_times in sorted(deliveries):
        if last_delivery is not None and delivery <= last_delivery:
            raise ValueError(
                f"delivery {delivery} came in parts or after {last_delivery}; it must land whole"
            )
        last_delivery = delivery
        max_times = [
            max(set(pair) - {None}, default=None)
            for pair in zip(max_times, delivery_max_times)
        ]
        after[delivery] = compute_watermark(max_times)
    batch.remember("watermark", (last_delivery, max_times))
    return Watermarks(initial, after)


def close_windows(
    batch: MicroBatch,
    df: DataFrame,
    watermarks: Watermarks,
    keys: Sequence[str],
    time_col: ColumnOrName,
    window_size: int,
    measures: Measures,
) -> DataFrame:
    """Emit each tumbling window exactly once, in the batch where the watermark passes its end.

    Returns `window_start`, the keys, the measures and `closed_by`, the delivery that closed the window. Rows
    for an already closed window are dropped. The state holds one row per key and open window.
    """
    window_end = col("window_start") + window_size
    on_time_df = (
        df.withColumn("window_start", floor_to(time_col, window_size))
        .filter(~watermarks.is_late(window_end))
        .select("window_start", *keys, *measure_inputs(measures))
    )
    windows_df = batch.cache(
        summarize(
            batch.with_carried("open_windows", on_time_df),
            ["window_start", *keys],
            partial_measures(measures),
        )
    )
    closed_by = watermarks.passed_by(window_end)
    batch.carry("open_windows", windows_df.filter(closed_by.isNull()))
    return windows_df.withColumn("closed_by", closed_by).filter(
        all_not_null("closed_by")
    )


def close_sessions(
    batch: MicroBatch,
    df: DataFrame,
    watermarks: Watermarks,
    keys: Sequence[str],
    time_col: str,
    gap: int,
    measures: Measures,
) -> DataFrame:
    """Emit each session exactly once, in the batch where the watermark passes its last event time plus `gap`.

    Returns the keys, `first_time`, `last_time`, the measures and `closed_by`, the delivery that closed the session.
    Late rows are dropped, so a closed session is never extended. The state holds one row per open session.
    """
    partial_df = session_pieces(
        df.filter(~watermarks.is_late(time_col)), keys, time_col, gap, measures
    ).drop(SESSION_PIECE)
    time_bucket = floor_div("first_time", gap).alias(SESSION_PIECE)
    merged_df = summarize(
        batch.with_carried("open", partial_df),
        [*keys, time_bucket],
        {**session_bound_measures(), **partial_measures(measures)},
    )
    sessions_df = batch.cache(
        merge_sessions(batch.cache(merged_df), keys, gap, measures)
    )
    closed_by = watermarks.passed_by(col("last_time") + gap)
    batch.carry("open", sessions_df.filter(closed_by.isNull()))
    return sessions_df.withColumn("closed_by", closed_by).filter(
        all_not_null("closed_by")
    )


def release_in_order(
    batch: MicroBatch,
    df: DataFrame,
    watermarks: Watermarks,
    keys: Sequence[str],
    time_col: ColumnOrName,
    order_by: Sequence[str],
) -> DataFrame:
    """Buffer rows until the watermark passes them, then number them per key. Late rows are dropped.

    `order_by` must start with the event time. Each emitted row gets `place`, a 1-based row number, and
    `released_by`, the delivery that released it. The state holds the buffered rows and one count per key.
    """
    buffered_df = batch.cache(
        batch.with_carried("waiting", df.filter(~watermarks.is_late(time_col)))
    )
    released_by = watermarks.passed_by(time_col)
    batch.carry("waiting", buffered_df.filter(released_by.isNull()))
    released_df = buffered_df.withColumn("released_by", released_by).filter(
        all_not_null("released_by")
    )
    return update_running_aggregates(
        batch, released_df, keys, order_by, {"place": count()}
    )


def detect_silences(
    batch: MicroBatch,
    df: DataFrame,
    watermarks: Watermarks,
    keys: Sequence[str],
    time_col: str,
    timeout: int,
) -> DataFrame:
    """Fire an inactivity timer `timeout` after each event, unless its key has a later event by then.

    A timer fires as soon as the watermark passes it, without waiting for the key's next event. Returns the
    keys and the `last_time` before each period of inactivity. Late rows are dropped.

    Within a time bucket of width `timeout`, only the last event's timer can fire, and only the first event is
    needed to cancel a timer from the previous bucket. Each bucket is therefore reduced to these two events
    before the shuffle, and the state holds two event times per bucket with a pending timer.
    """
    event_times_df = batch.with_carried(
        "timers", df.filter(~watermarks.is_late(time_col)).select(*keys, time_col)
    )
    is_own_bucket = col("_back") == 0
    buckets_df = batch.cache(
        event_times_df.withColumn("_back", explode(lit([0, 1])))
        .groupBy(*keys, (floor_div(time_col, timeout) - col("_back")).alias("_stretch"))
        .agg(
            F.min(when(is_own_bucket, col(time_col))).alias("first_time"),
            F.max(when(is_own_bucket, col(time_col))).alias("last_time"),
            F.min(when(~is_own_bucket, col(time_col))).alias("next_time"),
        )
        .filter(all_not_null("last_time"))
    )
    deadline = col("last_time") + timeout
    is_due = watermarks.passed_by(deadline).isNotNull()
    boundary_times = explode(array("first_time", "last_time")).alias(time_col)
    batch.carry("timers", buckets_df.filter(~is_due).select(*keys, boundary_times))
    is_cancelled = coalesce(col("next_time") <= deadline, lit(False))
    return buckets_df.filter(is_due & ~is_cancelled).select(*keys, "last_time")
