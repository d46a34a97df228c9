"""Point-in-interval range joins and aggregations by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    length,
    lit,
    sequence,
    struct,
    when,
)

from milepost.functions.columns import (
    ColumnOrName,
    column,
    all_not_null,
    floor_div,
    union_all,
)
from milepost.functions.measures import (
    Measures,
    measure_inputs,
    count,
    max_measure,
    partial_measures,
    summarize,
)
from milepost.operators.running import running
from milepost.operators.salting import salted_join
from milepost.operators.slices import TIE_BREAKER, tie_breaker
from milepost.storage import materialize

# At the same position, interval starts sort before points and interval ends after them, so both bounds are inclusive.
_OPENS, _POINT, _CLOSES = 0, 1, 2


def join_within(
    rows: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    *,
    start: ColumnOrName,
    end: ColumnOrName,
    position: ColumnOrName,
    usual_length: int,
) -> DataFrame:
    """Join each row to the points with the same key and a position between its `start` and `end`, inclusive.

    Intended for short integer intervals. The join key includes a bin of width `usual_length`, which spreads a
    hot key over many tasks and compares each row only with nearby points. Longer intervals still get all
    their matches. Apart from the keys, the two sides must not share column names.
    """
    # Compute the bounds as columns so the join doesn't re-evaluate them for every candidate point.
    intervals = rows.withColumns({"_start": column(start), "_end": column(end)}).filter(
        "_start <= _end"
    )
    bins = sequence(floor_div("_start", usual_length), floor_div("_end", usual_length))
    joined_df = salted_join(
        intervals.withColumn("_stretch", explode(bins)),
        points.withColumn("_stretch", floor_div(position, usual_length)),
        [*keys, "_stretch"],
    )
    return joined_df.filter(column(position).between(col("_start"), col("_end"))).drop(
        "_start", "_end", "_stretch"
    )


def aggregate_intervals(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    *,
    interval_id: str,
    start: ColumnOrName,
    end: ColumnOrName,
    position: ColumnOrName,
    measures: Measures,
) -> DataFrame:
    """Aggregate the points that fall within each interval of the same key, with both bounds inclusive.

    Returns the keys, the unique `interval_id` and the measures of every interval that contains a point. A
    null key, bound or position matches nothing.

    Points are never joined to intervals directly, so intervals may have any length and overlap arbitrarily.
    A key's interval endpoints split its positions into disjoint segments, and each point is aggregated into
    one segment. Each interval then combines a logarithmic number of pre-aggregated segment tree nodes (runs).
    """
    endpoints = array(
        struct(column(start).alias("_position"), lit(_OPENS).alias("_turn")),
        struct(column(end).alias("_position"), lit(_CLOSES).alias("_turn")),
    )
    events = union_all(
        intervals.filter(column(start) <= column(end)).select(
            *keys, interval_id, inline(endpoints)
        ),
        points.select(
            *keys,
            column(position).alias("_position"),
            lit(_POINT).alias("_turn"),
            tie_breaker(points),
            *measure_inputs(measures),
        ),
    ).filter(all_not_null(*keys, "_position"))

    is_point = col("_turn") == _POINT
    merge_measures = partial_measures(measures)
    # Endpoints never tie in this order, so segment numbering is deterministic across task retries.
    order_by = ["_position", "_turn", TIE_BREAKER, interval_id]
    numbered_df = running(
        events, keys, order_by, through={"_segment": count(~is_point)}
    )
    segments = materialize(
        summarize(
            numbered_df.filter(col("_segment") > 0),
            [*keys, "_segment"],
            {
                interval_id: max_measure(interval_id),
                "_has_points": max_measure(is_point),
                **merge_measures,
            },
        )
    )

    segment_levels = segments.filter("_has_points").withColumn(
        "_level", _explode_levels("_segment")
    )
    runs = summarize(
        segment_levels,
        [*keys, "_level", expr("_segment >> _level").alias("_index")],
        merge_measures,
    )
    segment_ranges = segments.groupBy(*keys, interval_id).agg(
        F.min("_segment").alias("_from"), F.max("_segment").alias("_until")
    )
    # A join key that differs from the grouping key lets Spark split a skewed run shared by many intervals.
    interval_runs = _decompose_into_runs(segment_ranges).select(
        *keys, interval_id, _run_id()
    )
    joined_df = interval_runs.join(
        runs.select(*keys, _run_id(), *measures), [*keys, "_run"]
    )
    return summarize(joined_df, [*keys, interval_id], merge_measures)


def _decompose_into_runs(segment_ranges: DataFrame) -> DataFrame:
    """Decompose each segment range `[_from, _until)` into the fewest runs (segment tree nodes) that cover it.

    The run at `_level` and `_index` contains the segments where `_segment >> _level == _index`. A run is
    selected if it lies within the range and its sibling doesn't, which is possible only for the first and
    last run at each level.
    """
    first = expr("((_from - 1) >> _level) + 1")
    last = expr("(_until >> _level) - 1")
    unpaired_indexes = array(when(first % 2 == 1, first), when(last % 2 == 0, last))
    return (
        segment_ranges.withColumn(
            "_level", _explode_levels(col("_until") - col("_from"))
        )
        .filter(first <= last)
        .withColumn("_index", explode(unpaired_indexes))
        .filter(all_not_null("_index"))
    )


def _explode_levels(size: ColumnOrName) -> Column:
    """Generate one row for each tree level whose run length is at most `size`."""
    return explode(sequence(lit(0), length(F.bin(size)) - 1))


def _run_id() -> Column:
    return expr("(2 * _index + 1) << _level").alias("_run")
