"""Incrementally flush a stream's records at its marks. See `milepost.operators.marks` for mark semantics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from milepost.functions.columns import all_not_null, union_all
from milepost.functions.measures import Measures
from milepost.operators.marks import flush_by_marks
from milepost.streaming.job import MicroBatch


def incremental_flush(
    batch: MicroBatch, df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Return the `flush_by_marks` results that this batch creates or updates. Pending records stay in state.

    If marks come from a separate stream that runs ahead, some of a mark's records may not have arrived yet.
    That mark also stays in state, with its partial aggregate as a single record, and is re-emitted until the
    records catch up. Callers should therefore upsert the result by `mark_id`.
    """
    batch.advance(df.filter(isnull("mark_id")), "position")
    pending_df = batch.with_carried("unsettled", df)
    result = flush_by_marks(pending_df, keys, measures)
    high_water_mark = max(
        {batch.recall("reached"), result.last_position} - {None}, default=None
    )
    batch.remember("reached", high_water_mark)

    flushed_df = open_flushes_df = batch.cache(result.flushed)
    open_marks_df = pending_df.filter(all_not_null("mark_id"))
    if high_water_mark is not None:
        open_marks_df = open_marks_df.filter(col("position") > high_water_mark)
        open_flushes_df = flushed_df.filter(col("mark_position") > high_water_mark)
    batch.carry(
        "unsettled",
        union_all(
            result.pending,
            open_flushes_df.drop("mark_id", "mark_position"),
            open_marks_df,
        ),
    )
    return flushed_df
