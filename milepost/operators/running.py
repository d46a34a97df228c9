"""Skew-aware running aggregates per key, and the as-of join and row numbering built on them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, broadcast, col, desc, isnull, lit, struct

from milepost.functions.columns import (
    ColumnOrName,
    column,
    all_not_null,
    join_on_keys,
    alias_columns,
    union_all,
)
from milepost.functions.measures import (
    Measures,
    measure_inputs,
    count,
    partial_measures,
    summarize,
)
from milepost.operators.slices import (
    SLICE,
    TASK,
    TIE_BREAKER,
    HotKeySlices,
    repartition_by_slice,
    ensure_shuffle_reuse,
    plan_slices,
    tie_breaker,
)


@dataclass(frozen=True)
class _RunningMeasures:
    """Cumulative measures in one sort direction, including or excluding the current row."""

    measures: Measures
    direction: Callable[[str], Column]
    inclusive: bool

    def over(
        self, partition_cols: Sequence[str], order: Sequence[str]
    ) -> dict[str, Column]:
        if not self.measures:
            return {}
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*map(self.direction, order))
            .rowsBetween(Window.unboundedPreceding, 0 if self.inclusive else -1)
        )
        return {
            name: measure.aggregate(measure.value).over(window)
            for name, measure in self.measures.items()
        }


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    through: Measures | None = None,
    before: Measures | None = None,
    after: Measures | None = None,
    slices: HotKeySlices | None = None,
) -> DataFrame:
    """Add running aggregates per key, using a single shuffle.

    `through` aggregates up to and including the current row, `before` the preceding rows and `after` the
    following rows. `order` is ascending with nulls first, and should be unique within a key. A hot key is
    aggregated per slice, and each slice is then combined with the totals of the other slices. Pass
    `slices` to reuse boundaries planned for the same keys and order. All columns of `df` may be
    shuffled, so select only the required ones first.
    """
    specs = [
        _RunningMeasures(through or {}, asc, inclusive=True),
        _RunningMeasures(before or {}, asc, inclusive=False),
        _RunningMeasures(after or {}, desc, inclusive=False),
    ]

    def build_window_columns(partition_cols: Sequence[str]) -> dict[str, Column]:
        return {
            name: value
            for spec in specs
            for name, value in spec.over(partition_cols, order).items()
        }

    if slices is None:
        slices = plan_slices(df, keys, order)
    if not slices:
        return df.withColumns(build_window_columns(keys))

    slice_keys = [*keys, SLICE]
    measures = {
        name: measure for spec in specs for name, measure in spec.measures.items()
    }
    cross_slice_columns = {
        name: value
        for spec in specs
        for name, value in _RunningMeasures(
            partial_measures(spec.measures), spec.direction, False
        )
        .over(keys, [SLICE])
        .items()
    }
    repartitioned = ensure_shuffle_reuse(repartition_by_slice(slices.label(df), keys))
    slice_totals = summarize(
        repartitioned.filter(col(SLICE) > 0), [*slice_keys, TASK], measures
    )
    cross_slice_totals = slice_totals.select(
        *slice_keys, struct(*alias_columns(cross_slice_columns)).alias("_other_slices")
    )
    within_slices = repartitioned.withColumns(build_window_columns([*slice_keys, TASK]))
    combined = {
        name: measure.combine(col(name), col("_other_slices")[name])
        for name, measure in measures.items()
    }
    joined = join_on_keys(
        within_slices, broadcast(cross_slice_totals), slice_keys, "left"
    )
    return joined.withColumns(combined).drop(SLICE, TASK, "_other_slices")


def aggregate_as_of(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    row_position: ColumnOrName,
    event_position: ColumnOrName,
    measures: Measures,
    inclusive: bool = True,
) -> DataFrame:
    """Add measures to each row, aggregated over the events with the same key up to the row's position.

    An event at the same position counts only if `inclusive`. With `max_measure` of a struct whose first field
    is the position, this is an as-of join. Both sides are unioned and sorted, which avoids a range join.
    A null key or position matches nothing.
    """
    valid_events = events.withColumn("_position", column(event_position)).filter(
        all_not_null(*keys, "_position")
    )
    unioned = union_all(
        df.select(
            "*",
            column(row_position).alias("_position"),
            lit(0).alias("_turn"),
            tie_breaker(df),
        ),
        valid_events.select(
            *keys,
            "_position",
            lit(-1 if inclusive else 1).alias("_turn"),
            tie_breaker(events),
            *measure_inputs(measures),
        ),
    )
    aggregated = running(
        unioned,
        keys,
        ["_position", "_turn", TIE_BREAKER],
        through=partial_measures(measures),
    )
    return aggregated.filter(col("_turn") == 0).select(*df.columns, *measures)


def number_in_time_order(
    df: DataFrame, time: str, order: Sequence[str], output_col: str = "place"
) -> DataFrame:
    """Add a global, 1-based row number, sorting ascending with nulls last.

    The first sort key must be the table's time column, since only such an order can be replayed as a stream.
    """
    if not order or order[0] != time:
        raise ValueError(f"the first sort key must be the time column {time!r}")
    null_flags = {f"_no_{key}": isnull(key) for key in order}
    nulls_last_order = [name for pair in zip(null_flags, order) for name in pair]
    return running(
        df.withColumns(null_flags), [], nulls_last_order, through={output_col: count()}
    ).drop(*null_flags)
