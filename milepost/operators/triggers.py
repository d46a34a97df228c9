"""Stateful folds that emit a row when a key's change since the last firing exceeds a threshold."""

from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from milepost.functions.columns import union_all
from milepost.operators.fold_rows import Outputs, Row, as_array, as_dicts
from milepost.operators.folds import STATE, Fold, State
from milepost.operators.slices import SLICE


class Trigger(Fold):
    """Emits a row when its delta from the anchor row exceeds a threshold, and makes it the new anchor.

    A key's first row becomes its anchor without firing. Emitted rows include `anchor` (the previous anchor),
    `delta`, and `firing_no` (a 1-based sequence number per key).
    """

    counter = "firings"

    def state_type(self, row_type: StructType) -> StructType:
        return StructType().add("anchor", row_type).add("firings", LongType())

    def output_type(self, row_type: StructType) -> StructType:
        return (
            StructType()
            .add("anchor", row_type)
            .add("delta", DoubleType())
            .add("firing_no", LongType())
        )


class DeltaTrigger(Trigger):
    """Fires when `delta(anchor, row)` exceeds the threshold. Both arguments are dicts of the `input_cols`."""

    def __init__(
        self,
        input_cols: Sequence[str],
        delta: Callable[[Row, Row], float],
        threshold: float,
    ):
        self.reads = input_cols
        self.delta = delta
        self.threshold = threshold

    def advance(self, state: State | None, rows: list[Row]) -> tuple[State, Outputs]:
        anchor, prior_firings = (
            (state["anchor"], state["firings"]) if state else (None, 0)
        )
        fired_indices, anchors, deltas = [], [], []
        for index, row in enumerate(rows):
            if anchor is None:
                anchor = row
            elif (delta := self.delta(anchor, row)) > self.threshold:
                fired_indices.append(index)
                anchors.append(anchor)
                deltas.append(delta)
                anchor = row
        total_firings = prior_firings + len(fired_indices)
        columns = {
            "anchor": anchors,
            "delta": deltas,
            "firing_no": range(prior_firings + 1, total_firings + 1),
        }
        return {"anchor": anchor, "firings": total_firings}, Outputs(
            fired_indices, columns
        )


class IncreaseTrigger(Trigger):
    """Vectorized trigger that fires on the signed increase of a finite numeric column, such as an odometer.

    Only a row that sets a new running maximum can fire, so the next firing is found by binary search. A slice's
    first firing is one of its entry points: the maxima within about one threshold of the maximum before the slice.
    The summary records where the chain of firings from each entry point ends, so it always gives the exact state.
    """

    takes_arrays = True

    def __init__(self, input_cols: Sequence[str], column: str, threshold: float):
        if not 0 <= threshold < np.inf:
            raise ValueError("the threshold must be finite and not negative")
        self.reads = input_cols
        self.column = column
        self.threshold = threshold

    def advance(self, state: State | None, rows: np.ndarray) -> tuple[State, Outputs]:
        anchor, prior_firings = (
            (as_array([state["anchor"]], rows.dtype), state["firings"])
            if state
            else (rows[:1], 0)
        )
        all_rows = np.concatenate([anchor, rows], dtype=rows.dtype)
        max_indices = _new_max_indices(all_rows[self.column], above=-np.inf)
        next_indices = self._following(all_rows[self.column][max_indices]).tolist()
        chain = [0]
        while (next_index := next_indices[chain[-1]]) < len(next_indices):
            chain.append(next_index)
        anchor_indices = max_indices[chain]
        anchors = all_rows[anchor_indices]
        total_firings = prior_firings + len(anchor_indices) - 1
        columns = {
            "anchor": anchors[:-1],
            "delta": np.diff(anchors[self.column]),
            "firing_no": np.arange(prior_firings + 1, total_firings + 1),
        }
        return {"anchor": as_dicts(anchors[-1:])[0], "firings": total_firings}, Outputs(
            anchor_indices[1:] - 1, columns
        )

    def _following(self, maxima: np.ndarray) -> np.ndarray:
        """Return the next firing index for each of the increasing `maxima` as anchor, or `len(maxima)` if none."""
        next_indices = maxima.searchsorted(maxima + self.threshold, "right")
        padded = np.append(maxima, np.inf)
        # Correct for floating-point rounding: the search uses a sum, but the firing condition uses a difference.
        while True:
            too_low = padded[next_indices] - maxima <= self.threshold
            too_high = padded[next_indices - 1] - maxima > self.threshold
            if not (too_low | too_high).any():
                return next_indices
            next_indices = next_indices + too_low - too_high

    def slice_context(
        self, sliced: DataFrame, states: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        slice_maxima = union_all(
            sliced.groupBy(*keys, SLICE).agg(F.max(self.column).alias("_high")),
            states.select(
                *keys,
                lit(0).alias(SLICE),
                col(STATE)["anchor"][self.column].alias("_high"),
            ),
        )
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_max = coalesce(F.max("_high").over(preceding_window), lit(-np.inf))
        return slice_maxima.select(*keys, SLICE, prior_max.alias("_earlier_high"))

    def summarize(self, summary: Any, rows: np.ndarray, guess: State | None) -> Any:
        running_max, chunks = summary or (rows["_earlier_high"][0], [])
        values = rows[self.column]
        return max(running_max, values.max()), [
            *chunks,
            rows[_new_max_indices(values, above=running_max)],
        ]

    def finish(self, summary: Any) -> Any:
        """Return each entry point's value, firing count and final anchor index, along with the final anchors."""
        max_rows = np.concatenate(summary[1])
        values = max_rows[self.column]
        next_indices = self._following(values)
        has_next = next_indices < len(values)
        chain_ends = np.where(has_next, next_indices, np.arange(len(values)))
        steps = has_next.astype(np.int64)
        while has_next[chain_ends].any():
            chain_ends, steps = chain_ends[chain_ends], steps + steps[chain_ends]
        num_entries = (
            np.count_nonzero(values - max_rows["_earlier_high"] <= self.threshold) + 1
        )
        unique_ends, anchor_indices = np.unique(
            chain_ends[:num_entries], return_inverse=True
        )
        return (
            values[:num_entries],
            steps[:num_entries] + 1,
            anchor_indices,
            max_rows[unique_ends],
        )

    def skip(self, state: State | None, summary: Any) -> State | None:
        entry_values, firing_counts, anchor_indices, final_anchors = summary
        # Without a state, the entry point is the key's first row, which doesn't fire.
        anchor_value, prior_firings = (
            (state["anchor"][self.column], state["firings"]) if state else (-np.inf, -1)
        )
        entry = np.count_nonzero(entry_values - anchor_value <= self.threshold)
        if entry == len(entry_values):
            return state
        return {
            "anchor": as_dicts(final_anchors[[anchor_indices[entry]]])[0],
            "firings": prior_firings + int(firing_counts[entry]),
        }


class RecentMaxOnTrigger(Fold):
    """Emits each row that fires `trigger`, adding `top`: the row with the maximum `by` in a trailing window.

    A row is in the window while its `time` exceeds the maximum time seen minus `horizon`, so a late row may
    already be expired on arrival. Ties go to the first row, and firing evicts nothing. The state holds only
    rows that can still become the maximum, at most one per unit of time in the horizon.
    """

    takes_arrays = True

    def __init__(self, trigger: Trigger, *, by: str, time: str, horizon: int):
        if horizon <= 0:
            raise ValueError("the horizon must be positive")
        self.trigger = trigger
        self.reads = list(dict.fromkeys([*trigger.reads, by, time]))
        self.by = by
        self.time = time
        self.horizon = horizon

    def state_type(self, row_type: StructType) -> StructType:
        return self.trigger.state_type(row_type).add("contenders", ArrayType(row_type))

    def output_type(self, row_type: StructType) -> StructType:
        return StructType().add("top", row_type)

    def advance(self, state: State | None, rows: np.ndarray) -> tuple[State, Outputs]:
        trigger_state, (fired_indices, _) = self.trigger.advance(
            state, self._for_trigger(rows)
        )
        all_rows = self._after_contenders(state, rows)
        top_rows = self._tops(
            all_rows, np.asarray(fired_indices, np.int64) + len(all_rows) - len(rows)
        )
        return {
            **trigger_state,
            "contenders": as_dicts(self._contenders(all_rows)),
        }, Outputs(fired_indices, {"top": top_rows})

    def _tops(self, rows: np.ndarray, fired_indices: np.ndarray) -> np.ndarray:
        """Return the top row at each firing. A row is eligible from its arrival until it expires."""
        if not len(fired_indices):
            return rows[:0]
        ranked_indices = self._ranking(rows)
        cutoffs = np.maximum.accumulate(rows[self.time])[fired_indices] - self.horizon
        starts = fired_indices.searchsorted(ranked_indices)
        ends = cutoffs.searchsorted(rows[self.time][ranked_indices])
        return rows[
            ranked_indices[_first_covering_range(starts, ends, len(fired_indices))]
        ]

    def _contenders(self, rows: np.ndarray) -> np.ndarray:
        """Return the rows in the window that expire later than every higher-ranked row, in rank order."""
        ranked_indices = self._ranking(rows)
        times = rows[self.time][ranked_indices]
        return rows[
            ranked_indices[_new_max_indices(times, above=times.max() - self.horizon)]
        ]

    def _ranking(self, rows: np.ndarray) -> np.ndarray:
        return len(rows) - 1 - rows[self.by][::-1].argsort(kind="stable")[::-1]

    def _after_contenders(self, state: State | None, rows: np.ndarray) -> np.ndarray:
        return (
            np.concatenate(
                [as_array(state["contenders"], rows.dtype), rows], dtype=rows.dtype
            )
            if state
            else rows
        )

    def _for_trigger(self, rows: np.ndarray) -> np.ndarray | list[Row]:
        return rows if self.trigger.takes_arrays else as_dicts(rows)

    def slice_context(
        self, sliced: DataFrame, states: DataFrame, keys: Sequence[str]
    ) -> DataFrame | None:
        return self.trigger.slice_context(sliced, states, keys)

    def summarize(self, summary: Any, rows: np.ndarray, guess: State | None) -> Any:
        trigger_summary, candidates = summary or (None, rows[:0])
        candidates = self._contenders(np.concatenate([candidates, rows]))
        return (
            self.trigger.summarize(trigger_summary, self._for_trigger(rows), guess),
            candidates,
        )

    def finish(self, summary: Any) -> Any:
        trigger_summary, candidates = summary
        return self.trigger.finish(trigger_summary), candidates

    def skip(self, state: State | None, summary: Any) -> State | None:
        trigger_summary, new_candidates = summary
        trigger_state = self.trigger.skip(state, trigger_summary)
        candidates = self._contenders(self._after_contenders(state, new_candidates))
        return trigger_state and {**trigger_state, "contenders": as_dicts(candidates)}

    def guess_end(self, state: State | None, summary: Any) -> State | None:
        trigger_summary, candidates = summary
        trigger_state = self.trigger.guess_end(state, trigger_summary)
        return trigger_state and {**trigger_state, "contenders": as_dicts(candidates)}


def _new_max_indices(values: np.ndarray, above: float) -> np.ndarray:
    """Return the indices of the values that exceed both `above` and all preceding values."""
    is_new_max = values > above
    is_new_max[1:] &= values[1:] > np.maximum.accumulate(values)[:-1]
    return is_new_max.nonzero()[0]


def _first_covering_range(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return the index of the first range that covers each position below `size`.

    Uses a reverse sparse table: each range is stored as two power-of-two blocks, which propagate to their halves.
    """
    range_indices = (starts < ends).nonzero()[0]
    starts = starts[range_indices]
    ends = ends[range_indices]
    levels = np.log2(ends - starts).astype(np.int64)
    blocks = np.full((levels.max() + 1, size), range_indices[-1])
    for block_starts in (starts, ends - (1 << levels)):
        np.minimum.at(blocks.reshape(-1), levels * size + block_starts, range_indices)
    for level in range(len(blocks) - 1, 0, -1):
        upper = blocks[level]
        lower = blocks[level - 1]
        half = 1 << level - 1
        np.minimum(lower, upper, out=lower)
        np.minimum(lower[half:], upper[:-half], out=lower[half:])
    return blocks[0]
