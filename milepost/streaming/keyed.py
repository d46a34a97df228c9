"""Operators that maintain per-key state across micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.columns import ColumnOrName, column, union_all
from milepost.functions.measures import (
    Measures,
    measure_inputs,
    max_measure,
    partial_measures,
    summarize,
    total,
)
from milepost.operators.folds import Fold, FoldResult, fold_by_key
from milepost.operators.frames import LookBack, with_trailing_row_window
from milepost.operators.running import running
from milepost.sinks.tables import KeyedTable
from milepost.streaming.job import ROWS, MicroBatch, StreamJob
from milepost.streaming.periods import PERIOD, filter_by_periods


def update_totals(
    batch: MicroBatch, totals_df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Merge a batch's totals (one row per key) into the stored totals, and return the updated rows.

    `keys` must include `PERIOD`. Stored totals are read only for the periods in this batch.
    """
    state = KeyedTable(batch.state / "totals", keys, sort_by=PERIOD)
    totals_df = batch.measured(totals_df)
    if batch.number > 0:
        changed_keys_df = totals_df.select(*keys)
        previous_df = state.read(
            before=batch.number,
            narrow=lambda df: filter_by_periods(df, changed_keys_df),
        )
        totals_df = batch.cache(
            summarize(
                union_all(totals_df, previous_df), keys, partial_measures(measures)
            )
        )
    batch.meanwhile(lambda: state.upsert(totals_df, batch.number))
    return totals_df


def update_running_aggregates(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Measures,
) -> DataFrame:
    """Add per-key running aggregates to each row, over earlier batches and then this batch sorted by `order_by`.

    The state has one row per key, which sorts before that key's new rows. `df` is scanned several
    times, so cache it if it is expensive to compute.
    """
    state = KeyedTable(batch.state / "running", keys)
    input_df = df.select("*", lit(True).alias("_is_new"), *measure_inputs(measures))
    if batch.number > 0:
        input_df = union_all(input_df, _load_previous_state(batch, state, df))
    merge_measures = partial_measures(measures)
    batch.meanwhile(
        lambda: state.upsert(summarize(input_df, keys, merge_measures), batch.number)
    )
    return (
        running(input_df, keys, ["_is_new", *order_by], through=merge_measures)
        .filter("_is_new")
        .drop("_is_new")
    )


def incremental_fold(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fold: Fold,
) -> FoldResult:
    """Fold this batch's rows sorted by `order_by`, starting from each key's previous state."""
    state = KeyedTable(batch.state / "fold", keys)
    previous_df = _load_previous_state(batch, state, df) if batch.number > 0 else None
    result = fold_by_key(df, keys, order_by, fold, previous_df)
    batch.cache(result.rows)
    batch.meanwhile(lambda: state.upsert(result.states(), batch.number))
    return result


def revise_trailing_rows(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    period: ColumnOrName,
    reach: int,
    look_back: LookBack,
) -> None:
    """Maintain `with_trailing_row_window` over all rows so far in the job's main table, however late they arrive.

    Each row is written immediately, and upserted again if a late row falls within the `reach` rows before it.
    `keys` must be non-null and, together with `order_by`, uniquely identify a row. `period` is a coarse bucket
    of the sort order, such as the hour, and is stored as `PERIOD`. Only the periods around new rows are re-read.
    """
    table = KeyedTable(batch.output / ROWS, [*keys, *order_by], sort_by=PERIOD)
    df = df.withColumn(PERIOD, column(period))
    periods_df = _find_affected_periods(batch, df, keys, reach)
    input_df = df.withColumn("_is_new", lit(True))
    if batch.number > 0:
        adjacent_df = table.read(
            before=batch.number,
            narrow=lambda stored_df: filter_by_periods(
                stored_df, batch.measured(periods_df)
            ),
        )
        input_df = batch.cache(union_all(input_df, adjacent_df.select(*df.columns)))

    def look_back_and_flag(window: WindowSpec) -> dict:
        return {
            **look_back(window),
            "_changed": F.max("_is_new").over(window.rowsBetween(-reach, 0)),
        }

    recomputed_df = with_trailing_row_window(
        input_df, keys, order_by, reach, look_back_and_flag
    )
    table.upsert(
        recomputed_df.filter("_changed").drop("_is_new", "_changed"), batch.number
    )


def append_deduplicated(
    job: StreamJob, stream_df: DataFrame, arrival_col: str
) -> StreamingQuery:
    """Deduplicate on all columns except the unique `arrival_col`, appending each first occurrence to the job's table.

    `dropDuplicates` would keep an arbitrary duplicate within a micro-batch, and shuffle all of them. This
    aggregation combines duplicates before the shuffle. Its state never expires, so duplicates are detected however
    late they arrive. A row is new if its first arrival is above the high-water mark of earlier batches.
    """

    def append_new_rows(batch: MicroBatch) -> None:
        df = batch.cache(batch.rows)
        previous_max = batch.advance(df, "_last_arrival")
        batch.append(
            (
                df
                if previous_max is None
                else df.filter(col(arrival_col) > previous_max)
            ).select(*stream_df.columns)
        )

    grouped = stream_df.groupBy(*stream_df.drop(arrival_col).columns)
    arrivals_df = grouped.agg(
        F.min(arrival_col).alias(arrival_col), F.max(arrival_col).alias("_last_arrival")
    )
    return job.each_batch(arrivals_df, append_new_rows, "update")


def _find_affected_periods(
    batch: MicroBatch, df: DataFrame, keys: Sequence[str], reach: int
) -> DataFrame:
    """Return the keys and periods that contain the new rows and the `reach` rows on either side of them.

    Adjacent rows can be arbitrarily far apart in time, so the state tracks each key's row count per period.
    """
    state = KeyedTable(batch.state / "calendar", keys)
    periods_df = df.select(
        *keys, PERIOD, lit(1).cast("long").alias("_rows"), lit(True).alias("_is_new")
    )
    if batch.number > 0:
        periods_df = union_all(
            periods_df,
            _load_previous_state(batch, state, df).select(*keys, inline("periods")),
        )
    periods_df = batch.cache(
        summarize(
            periods_df,
            [*keys, PERIOD],
            {"_rows": total("_rows"), "_is_new": max_measure("_is_new")},
        )
    )
    new_state_df = periods_df.groupBy(*keys).agg(
        collect_list(struct(PERIOD, "_rows")).alias("periods")
    )
    batch.meanwhile(lambda: state.upsert(new_state_df, batch.number))

    for flag_col, sort_order in (("_after", asc), ("_before", desc)):
        running_window = Window.partitionBy(*keys).orderBy(sort_order(PERIOD))
        cumulative_df = periods_df.withColumn(
            "_passed", F.sum("_rows").over(running_window)
        )
        count_at_last_new = F.max(when(col("_is_new"), col("_passed"))).over(
            running_window
        )
        periods_df = cumulative_df.withColumn(
            flag_col, col("_passed") - col("_rows") - count_at_last_new < reach
        )
    return periods_df.filter("_after OR _before").select(*keys, PERIOD)


def _load_previous_state(
    batch: MicroBatch, state: KeyedTable, df: DataFrame
) -> DataFrame:
    """Load the state for the keys in `df`. State for other keys is neither shuffled nor rewritten."""
    return batch.cache(
        state.look_up(
            batch.measured(df.select(*state.keys).distinct()), before=batch.number
        )
    )
