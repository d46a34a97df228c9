"""Stateful folds: ordered, per-key computations in which each row depends on the state after the previous row.

Spark shuffles and sorts the rows, and each task streams through them in Arrow batches, keeping only the
current key's state.

Hot keys are split into slices. First, all slices are summarized in parallel, without knowing their start
states. A short sequential pass over the summaries then resolves each slice's exact start state, and finally
all slices are folded in parallel. If a summary can't determine its slice's end state, that slice and the later
ones are summarized again with updated guesses. If this makes too little progress, which is unavoidable for a
function that is not associative and never converges from different start states, the rest of the key is
processed in a single task. The result is exact in every case.
"""

import pickle
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise
from math import inf
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    max_by,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructType

from milepost.functions.columns import all_not_null, join_on_keys, union_all
from milepost.operators.fold_rows import Outputs, Row, array_of, dicts_of, to_struct
from milepost.operators.slices import (
    SLICE,
    TASK,
    HotKeySlices,
    repartition_by_slice,
    plan_slices,
)
from milepost.session import forced_settings, shuffle_partition_count
from milepost.storage import materialize

State = dict[str, Any]

STATE = "_state"
_START = "_start"
_OUTPUT = "_output"
_SUMMARY = "_summary"
_LOST_IN = "_lost_in"

# Number of rows at the start of a slice within which the guessed and true states may converge.
WARM_UP_ROWS = 2000

# Summarize again only if the last attempt resolved the start state of at least this fraction of unresolved slices.
_MIN_GAIN = 0.25

# Summaries can be large, so limit the Arrow batch size in the pass that reads them.
_STITCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}


class Fold(ABC):
    """A deterministic, stateful computation over the ordered rows of one key.

    `reads` lists the input columns. `counter` optionally names a state field that is only a count and does
    not affect the other fields. Rows are passed as a list of dictionaries, or as a structured array if
    `takes_arrays` is set, which requires all input columns to be numeric and non-null.
    """

    reads: Sequence[str]
    counter: str | None = None
    takes_arrays = False

    @abstractmethod
    def state_type(self, input_schema: StructType) -> StructType:
        """Return the state schema for the given input schema."""

    @abstractmethod
    def output_type(self, input_schema: StructType) -> StructType:
        """Return the schema of the columns added to emitted rows."""

    @abstractmethod
    def advance(self, state: State | None, rows: list[Row]) -> tuple[State, Outputs]:
        """Process `rows` and return the new state and the emitted outputs.

        `state` is None before a key's first row, and must not be modified.
        """

    def stored(self, state: State) -> State | None:
        """Return the state to store after a key's last row."""
        return state

    def slice_context(
        self, sliced_df: DataFrame, states: DataFrame, keys: Sequence[str]
    ) -> DataFrame | None:
        """Return any extra columns that `summarize` needs, with one row per key and slice."""
        return None

    def summarize(self, summary: Any, rows: list[Row], guess: State | None) -> Any:
        """Update a slice's summary, initially None, with its next rows.

        By default, fold the slice speculatively from `guess` and keep its first rows for replay. This suits
        folds that converge: once the true and guessed states are equal, they remain equal.
        """
        warm_up_rows, warm_up_state, end_state = summary or ([], guess, None)
        capacity = WARM_UP_ROWS - len(warm_up_rows)
        if capacity:
            warm_up_rows = warm_up_rows + rows[:capacity]
            warm_up_state = self.advance(warm_up_state, rows[:capacity])[0]
        if len(rows) > capacity:
            end_state = self.advance(end_state or warm_up_state, rows[capacity:])[0]
        return warm_up_rows, warm_up_state, end_state

    def finish(self, summary: Any) -> Any:
        """Finalize the summary after the slice's last rows, before it is passed to `skip`."""
        return summary

    def skip(self, state: State | None, summary: Any) -> State | None:
        """Return the end state of a slice that starts from `state`, or None if the summary can't determine it."""
        warm_up_rows, guessed, end_state = summary
        actual = self.advance(state, warm_up_rows)[0]
        if end_state is None:
            return actual
        if any(
            actual[field] != guessed[field] for field in actual if field != self.counter
        ):
            return None
        if self.counter is None:
            return end_state
        return {
            **end_state,
            self.counter: end_state[self.counter]
            + actual[self.counter]
            - guessed[self.counter],
        }

    def guess_end(self, state: State | None, summary: Any) -> State | None:
        """Estimate a slice's end state when `skip` can't determine it. A wrong guess only affects performance."""
        warm_up_rows, warm_up_state, end_state = summary
        is_unchanged = end_state == warm_up_state
        return self.advance(state, warm_up_rows)[0] if is_unchanged else end_state


class Reduce(Fold):
    """Reduce a key's rows in order with an arbitrary function, which may be order-dependent.

    `combine` takes the accumulator and the next row, both as dictionaries of the columns in `reads`, and
    returns a new accumulator. The state holds the accumulator in `reduced` and the row count in `rows`. With
    `emit_each`, every row is emitted with the running result.
    """

    counter = "rows"

    def __init__(
        self,
        reads: Sequence[str],
        combine: Callable[[Row, Row], Row],
        emit_each: bool = False,
    ):
        self.reads = reads
        self.combine = combine
        self.emit_each = emit_each

    def state_type(self, input_schema: StructType) -> StructType:
        return StructType().add("reduced", input_schema).add("rows", LongType())

    def output_type(self, input_schema: StructType) -> StructType:
        return StructType().add("reduced", input_schema)

    def advance(self, state: State | None, rows: list[Row]) -> tuple[State, Outputs]:
        acc, row_count = (state["reduced"], state["rows"]) if state else (None, 0)
        results = list(accumulate(rows, self.combine, initial=acc))
        emitted = results[len(results) - len(rows) :] if self.emit_each else []
        return {"reduced": results[-1], "rows": row_count + len(rows)}, Outputs(
            range(len(emitted)), {"reduced": emitted}
        )


class AssociativeReduce(Reduce):
    """A reduce, such as a sum, whose `combine` is associative and accepts partial results in place of rows.

    It need not be commutative. Each slice of a hot key is reduced independently, so no state is guessed.
    """

    def summarize(self, summary: Any, rows: list[Row], guess: State | None) -> Any:
        return self.advance(summary, rows)[0]

    def skip(self, state: State | None, summary: Any) -> State | None:
        if state is None:
            return summary
        return {
            "reduced": self.combine(state["reduced"], summary["reduced"]),
            "rows": state["rows"] + summary["rows"],
        }


@dataclass(frozen=True)
class FoldResult:
    """The emitted rows and final states of a fold. Cache `rows` before using both, or the fold runs twice."""

    rows: DataFrame
    keys: Sequence[str]

    def emitted(self) -> DataFrame:
        """Return the emitted rows with the fold's output columns added."""
        return (
            self.rows.where(all_not_null(_OUTPUT))
            .select("*", f"{_OUTPUT}.*")
            .drop(_OUTPUT, STATE, SLICE)
        )

    def states(self) -> DataFrame:
        """Return each key with its final state in the `STATE` struct column."""
        end_states = self.rows.where(all_not_null(STATE))
        if SLICE in end_states.columns:
            return end_states.groupBy(*self.keys).agg(max_by(STATE, SLICE).alias(STATE))
        return end_states.select(*self.keys, STATE)


def fold_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fold: Fold,
    states: DataFrame | None = None,
) -> FoldResult:
    """Run `fold` over each key's rows sorted by `order_by`, resuming from the `states` of an earlier run if given."""
    if states is None:
        state_schema = fold.state_type(_row_type(df, fold))
        states = df.select(*keys, lit(None).cast(state_schema).alias(STATE)).limit(0)
    # Start states are passed in an extra column. Serializing them keeps the overhead minimal for rows without one.
    start_states = states.select(
        *keys, arrow_udf(_pickle_each, BinaryType())(STATE).alias(_START)
    )
    slices = plan_slices(df, keys, order_by)
    if not slices:
        return FoldResult(_fold_groups(df, keys, order_by, fold, start_states), keys)

    group_keys = [*keys, SLICE]
    hot_df = slices.hot_rows(df)
    input_cols = list(fold.reads)
    context_df = fold.slice_context(hot_df, states.where(slices.is_hot), keys)
    if context_df is not None:
        hot_df = join_on_keys(hot_df, broadcast(context_df), group_keys)
        input_cols += [name for name in context_df.columns if name not in group_keys]
    slice_states = _find_start_states(
        hot_df, slices, fold, input_cols, start_states.where(slices.is_hot)
    )

    # Merge slices whose start state is unresolved into the last slice with a known start state.
    target_slice = coalesce(_LOST_IN, SLICE)
    labelled_df = join_on_keys(
        slices.label(df), broadcast(slice_states.drop(_START)), group_keys, "left"
    )
    regrouped_df = labelled_df.withColumn(SLICE, target_slice).drop(_LOST_IN)
    all_start_states = union_all(
        start_states.where(~slices.is_hot).withColumn(SLICE, lit(0)),
        slice_states.where(target_slice == col(SLICE))
        .where(all_not_null(_START))
        .drop(_LOST_IN),
    )
    return FoldResult(
        _fold_groups(regrouped_df, group_keys, order_by, fold, all_start_states), keys
    )


def _find_start_states(
    hot_df: DataFrame,
    slices: HotKeySlices,
    fold: Fold,
    input_cols: Sequence[str],
    key_start_states: DataFrame,
) -> DataFrame:
    """Return one row per slice with its `_START` state, which is only a guess for slices after `_LOST_IN`."""
    group_keys = [*slices.keys, SLICE]
    summary_fold = _Summarize(fold, input_cols)
    input_df = hot_df.select(*dict.fromkeys([*group_keys, *slices.order, *input_cols]))
    pending_df = input_df
    guessed_states = None
    resolved_dfs = []
    unresolved_count = inf
    while True:
        summarized_df = _fold_groups(
            pending_df, group_keys, slices.order, summary_fold, guessed_states
        )
        summaries = summarized_df.select(*group_keys, f"{STATE}.{_SUMMARY}")
        stitched_df = _fold_groups(
            summaries, slices.keys, [SLICE], _Stitch(fold), key_start_states
        )
        with forced_settings(hot_df.sparkSession, _STITCH_SETTINGS):
            slice_states = materialize(
                stitched_df.where(all_not_null(_OUTPUT)).select(
                    *group_keys, f"{_OUTPUT}.*"
                )
            )
        resolved_dfs.append(slice_states.where(isnull(_LOST_IN)))
        unresolved_df = slice_states.where(all_not_null(_LOST_IN))
        previous_count = unresolved_count
        unresolved_count = unresolved_df.where(col(SLICE) > col(_LOST_IN)).count()
        if not 0 < unresolved_count <= (1 - _MIN_GAIN) * previous_count:
            break
        pending_df = join_on_keys(
            input_df,
            broadcast(unresolved_df.select(*group_keys)),
            group_keys,
            "left_semi",
        )
        retry_states = unresolved_df.where(all_not_null(_START))
        guessed_states = retry_states.drop(_LOST_IN)
        key_start_states = retry_states.where(col(SLICE) == col(_LOST_IN)).select(
            *slices.keys, _START
        )
    return union_all(*resolved_dfs, unresolved_df)


class _Summarize(Fold):
    """Computes the wrapped fold's summary of each slice, starting from a guessed state."""

    def __init__(self, fold: Fold, reads: Sequence[str]):
        self.fold = fold
        self.reads = reads
        self.takes_arrays = fold.takes_arrays

    def state_type(self, input_schema: StructType) -> StructType:
        return StructType().add(_SUMMARY, BinaryType())

    output_type = state_type

    def advance(self, state: State | None, rows: list[Row]) -> tuple[State, Outputs]:
        if not len(rows):
            return state, Outputs()
        summary, guess = (
            (state[_SUMMARY], None) if state and _SUMMARY in state else (None, state)
        )
        return {_SUMMARY: self.fold.summarize(summary, rows, guess)}, Outputs()

    def stored(self, state: State) -> State | None:
        return {
            _SUMMARY: zlib.compress(pickle.dumps(self.fold.finish(state[_SUMMARY])), 1)
        }


class _Stitch(Fold):
    """Emits each slice's start state from a key's summaries: exact until a summary is inconclusive, then guessed."""

    reads = (SLICE, _SUMMARY)

    def __init__(self, fold: Fold):
        self.fold = fold

    def output_type(self, input_schema: StructType) -> StructType:
        return StructType().add(_LOST_IN, IntegerType()).add(_START, BinaryType())

    state_type = output_type

    def advance(self, state: State | None, rows: list[Row]) -> tuple[State, Outputs]:
        first_unresolved, fold_state = (
            (state[_LOST_IN], state[STATE])
            if state and _LOST_IN in state
            else (None, state)
        )
        columns = {_LOST_IN: [], _START: []}
        for row in rows:
            columns[_START].append(fold_state and pickle.dumps(fold_state))
            fold_state, is_exact = self._cross(fold_state, row[_SUMMARY])
            if not is_exact and first_unresolved is None:
                first_unresolved = row[SLICE]
            columns[_LOST_IN].append(first_unresolved)
        return {_LOST_IN: first_unresolved, STATE: fold_state}, Outputs(
            range(len(rows)), columns
        )

    def stored(self, state: State) -> State | None:
        return None

    def _cross(
        self, state: State | None, compressed_summary: bytes
    ) -> tuple[State | None, bool]:
        summary = pickle.loads(zlib.decompress(compressed_summary))
        end_state = self.fold.skip(state, summary)
        return (
            (self.fold.guess_end(state, summary), False)
            if end_state is None
            else (end_state, True)
        )


def _row_type(df: DataFrame, fold: Fold) -> StructType:
    return StructType([df.schema[name] for name in fold.reads]).toNullable()


def _pickle_each(states: pa.Array) -> pa.Array:
    return pa.array(map(pickle.dumps, states.to_pylist()), pa.binary())


def _fold_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    fold: Fold,
    start_states: DataFrame | None = None,
) -> DataFrame:
    """Fold each group in one task. A group's start state, pickled and never null, is inserted as its first row."""
    input_schema = _row_type(df, fold)
    state_schema = fold.state_type(input_schema)
    output_schema = fold.output_type(input_schema)
    arrow_state = to_arrow_type(state_schema)
    arrow_output = to_arrow_type(output_schema)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch, group_ranges in _group_runs(batches, group_keys):
            batch_rows = (array_of if fold.takes_arrays else dicts_of)(
                batch, fold.reads
            )
            batch_start_states = batch[_START]
            indexes = []
            emitted = []
            end_indexes = []
            end_states = []
            for start, stop, is_group_end in group_ranges:
                if (pickled_state := batch_start_states[start]).is_valid:
                    state = pickle.loads(pickled_state.as_py())
                    start = start + 1
                state, outputs = fold.advance(state, batch_rows[start:stop])
                if len(outputs.indexes):
                    indexes.append(np.add(outputs.indexes, start))
                    emitted.append(outputs)
                if is_group_end:
                    end_indexes.append(stop - 1)
                    end_states.append(fold.stored(state))
                    state = None
            if emitted:
                values = to_struct(emitted, arrow_output)
                yield _build_result_batch(
                    batch,
                    np.concatenate(indexes),
                    values,
                    pa.nulls(len(values), arrow_state),
                )
            if end_indexes:
                values = pa.array(end_states, arrow_state)
                yield _build_result_batch(
                    batch, end_indexes, pa.nulls(len(values), arrow_output), values
                )

    input_df = df.withColumn(_START, lit(None).cast("binary"))
    if start_states is not None:
        input_df = union_all(input_df, start_states)
    # Repartition explicitly, or Spark would coalesce partitions by byte size, a poor proxy for their compute cost.
    if SLICE in group_keys:
        partitioned_df = repartition_by_slice(input_df, group_keys).drop(TASK)
    else:
        partitioned_df = input_df.repartition(shuffle_partition_count(df), *group_keys)
    sorted_df = partitioned_df.sortWithinPartitions(
        *group_keys, isnull(_START), *order_by
    )
    result_schema = (
        df.schema.toNullable().add(_OUTPUT, output_schema).add(STATE, state_schema)
    )
    return sorted_df.mapInArrow(fold_partition, result_schema)


def _build_result_batch(
    batch: pa.RecordBatch, indexes: Sequence[int], outputs: pa.Array, states: pa.Array
) -> pa.RecordBatch:
    return (
        batch.drop_columns([_START])
        .take(indexes)
        .append_column(_OUTPUT, outputs)
        .append_column(STATE, states)
    )


def _group_runs(
    batches: Iterator[pa.RecordBatch], group_keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, int, bool]]]]:
    """Yield each non-empty batch with the row range of each group in it, as (start, stop, is_group_end)."""
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        is_group_end = np.zeros(len(batch), dtype=bool)
        for name in group_keys:
            next_value = (next_batch or batch)[name][:1]
            codes = pc.dictionary_encode(
                pa.concat_arrays([batch[name], next_value]), null_encoding="encode"
            )
            is_group_end |= np.diff(codes.indices.to_numpy()) != 0
        is_group_end[-1] |= next_batch is None
        bounds = [0, *(np.flatnonzero(is_group_end[:-1]) + 1).tolist(), len(batch)]
        yield batch, [
            (start, stop, is_group_end[stop - 1]) for start, stop in pairwise(bounds)
        ]
