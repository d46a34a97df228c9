"""Processing-time timers for streaming queries."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    from_json,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from milepost.functions.clock import millis
from milepost.session import shuffle_partition_count

# Spark calls Python once per state group and each call costs milliseconds, so keys are grouped into shards.
_SHARDS_PER_TASK = 8

_POLL_SECONDS = 0.1


def flush_after(
    stream_df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column],
    delay: timedelta,
) -> DataFrame:
    """Sum integer values per key, then emit and reset a key's sums `delay` after its first pending row.

    The timer fires even if no further input arrives, and every row is included in exactly one flush. Rows are
    pre-aggregated before the shuffle, so the task that holds a hot key's state receives only a few partial sums.
    """
    num_shards = _SHARDS_PER_TASK * shuffle_partition_count(stream_df)
    key_schema = stream_df.select(*keys).schema
    # Serialize the key as JSON so that columns of any type pass through pandas unchanged.
    keyed_df = stream_df.select(
        to_json(struct(*keys)).alias("_key"),
        *(zeroifnull(value).cast("long").alias(name) for name, value in sums.items()),
    )
    schema = keyed_df.schema.toNullable()
    delay_ms = millis(delay)
    arrow_schema = to_arrow_schema(schema)
    sum_aggs = [(name, "sum") for name in sums]

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _aggregate_by_key(pa.table(batch), sum_aggs).to_batches()

    def update_and_flush(
        shard: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        now_ms = state.getCurrentProcessingTimeMs()
        tables = [pa.ipc.open_stream(state.get[0]).read_all()] if state.exists else []
        for pdf in () if state.hasTimedOut else pdfs:
            incoming = pa.Table.from_pandas(pdf, arrow_schema)
            tables.append(
                incoming.append_column(
                    "_due", pa.repeat(now_ms + delay_ms, len(incoming))
                )
            )
        pending = _aggregate_by_key(
            pa.concat_tables(tables), [*sum_aggs, ("_due", "min")]
        )
        is_due = pc.field("_due") <= now_ms
        if remaining := pending.filter(~is_due):
            state.update((_to_bytes(remaining),))
            state.setTimeoutDuration(pc.min(remaining["_due"]).as_py() - now_ms)
        else:
            state.remove()
        if due := pending.filter(is_due):
            yield due.drop_columns("_due").to_pandas()

    flushed_df = (
        keyed_df.mapInArrow(pre_aggregate, schema)
        .withColumn("_shard", pmod(xxhash64("_key"), lit(num_shards)))
        .groupBy("_shard")
        .applyInPandasWithState(
            update_and_flush,
            schema,
            "pending binary",
            "append",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
    )
    return flushed_df.withColumn("_key", from_json("_key", key_schema)).select(
        "_key.*", *sums
    )


def stop_when_drained(query: StreamingQuery) -> None:
    """Wait until a query has consumed all input and its state is empty, then stop it.

    A query with processing-time timers never terminates by itself, because Spark keeps running batches to fire them.
    """
    first_batch_id = None
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if (progress := query.lastProgress) is None:
                continue
            # The first batch may replay an interrupted batch, in which case it hasn't checked for new input.
            if first_batch_id is None:
                first_batch_id = progress.batchId
            no_new_input = all(
                source.startOffset == source.endOffset for source in progress.sources
            )
            state_row_counts = [
                operator.numRowsTotal for operator in progress.stateOperators
            ]
            if (
                progress.batchId > first_batch_id
                and no_new_input
                and state_row_counts
                and not any(state_row_counts)
            ):
                return
    finally:
        query.stop()


def _aggregate_by_key(table: pa.Table, aggregates: list[tuple[str, str]]) -> pa.Table:
    aggregated = table.group_by("_key", use_threads=False).aggregate(aggregates)
    return aggregated.rename_columns(["_key", *(name for name, _ in aggregates)])


def _to_bytes(table: pa.Table) -> bytes:
    buffer = pa.BufferOutputStream()
    with pa.ipc.new_stream(buffer, table.schema) as writer:
        writer.write_table(table)
    return buffer.getvalue().to_pybytes()
