"""Trailing window aggregates over row-based and time-based frames."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    inline,
    isnull,
    lag,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from milepost.functions.columns import ColumnOrName, floor_div, union_all
from milepost.functions.measures import Measures
from milepost.operators.running import running
from milepost.operators.slices import (
    SLICE,
    TASK,
    TIE_BREAKER,
    repartition_by_slice,
    has_hot_key,
    plan_slices,
    tie_breaker,
)

LookBack = Callable[[WindowSpec], Mapping[str, Column]]

# Roles of a row's replicas in a time-based frame, in sort order.
_IN_OWN_BLOCK, _IN_NEXT_BLOCK, _COLLECTS = 0, 1, 2


def with_trailing_row_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_lag: int,
    build_columns: LookBack,
) -> DataFrame:
    """Add window columns, such as lags and moving averages, that use at most `max_lag` preceding rows of a key.

    `build_columns` takes the ordered window spec and returns the new columns. Each slice of a hot key is
    padded with copies of the `max_lag` rows that precede it.
    """
    slices = plan_slices(rows, keys, order_by)
    if not slices:
        return rows.withColumns(
            dict(build_columns(Window.partitionBy(*keys).orderBy(*order_by)))
        )

    reverse_rank = row_number().over(
        Window.partitionBy(*keys, SLICE).orderBy(*map(desc, order_by))
    )
    tails_df = (
        slices.hot_rows(rows)
        .withColumn("_from_end", reverse_rank)
        .filter(col("_from_end") <= max_lag)
    )
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    is_new_slice = lag(SLICE).over(key_window) != col(SLICE)
    preceding_rows = collect_list(struct(*rows.columns)).over(
        key_window.rowsBetween(-max_lag, -1)
    )
    overlap_df = tails_df.select(
        SLICE, when(is_new_slice, preceding_rows).alias("_preceding")
    ).select(inline("_preceding"), SLICE, lit(True).alias("_borrowed"))
    return (
        repartition_by_slice(union_all(slices.label(rows), overlap_df), keys)
        .withColumns(
            dict(
                build_columns(Window.partitionBy(*keys, SLICE, TASK).orderBy(*order_by))
            )
        )
        .filter(isnull("_borrowed"))
        .drop(SLICE, TASK, "_borrowed")
    )


def with_trailing_time_window(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: ColumnOrName,
    span: int,
    measures: Measures,
    *,
    include_start: bool = False,
) -> DataFrame:
    """Add measures to each row, aggregated over its key's rows with a time in `(time_col - span, time_col]`.

    `time_col` must be a non-null integer, and `span` uses the same unit. Rows with equal times are in each
    other's frames. With `include_start`, the lower bound is inclusive.

    Spark recomputes a sliding frame for every row, which is quadratic for a hot key. Instead, time is
    bucketed into blocks of one span. Each frame is then a suffix of one block plus a prefix of the next.
    Both are running aggregates, so the cost is linear regardless of the frame size.
    """
    if span <= 0:
        raise ValueError("the span must be positive")
    width = span + 1 if include_start else span
    bucketed_df = rows.withColumns(
        {"_block": floor_div(time_col, width), "_offset": pmod(time_col, lit(width))}
    )
    blocks = [*keys, "_block"]
    add_partials = (
        _partial_windows_by_slice
        if has_hot_key(bucketed_df, blocks)
        else _partial_windows_by_block
    )
    older = _measures_for_part(_IN_NEXT_BLOCK, measures)
    newer = _measures_for_part(_IN_OWN_BLOCK, measures)
    combined_cols = (
        measure.combine(col(older_col), col(newer_col)).alias(name)
        for (name, measure), older_col, newer_col in zip(measures.items(), older, newer)
    )
    return add_partials(bucketed_df, blocks, older, newer).select(
        *rows.columns, *combined_cols
    )


def _partial_windows_by_block(
    rows: DataFrame, blocks: Sequence[str], older: Measures, newer: Measures
) -> DataFrame:
    """Aggregate the previous block's suffix and the current block's prefix, processing each block in one task."""
    suffix = (
        Window.partitionBy(*blocks)
        .orderBy(desc("_offset"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prefix = (
        Window.partitionBy(*blocks)
        .orderBy("_offset")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    return (
        _replicate_for_parts(rows, _IN_OWN_BLOCK, _IN_NEXT_BLOCK)
        .withColumns(
            {
                name: measure.aggregate(measure.value).over(suffix)
                for name, measure in older.items()
            }
        )
        .filter(col("_part") == _IN_OWN_BLOCK)
        .withColumns(
            {
                name: measure.aggregate(measure.value).over(prefix)
                for name, measure in newer.items()
            }
        )
    )


def _partial_windows_by_slice(
    rows: DataFrame, blocks: Sequence[str], older: Measures, newer: Measures
) -> DataFrame:
    """Compute the suffix and prefix aggregates when a block, or even one timestamp, has too many rows for one task.

    Rows with the same timestamp may fall into different slices, so a third replica of each row receives the
    result. It sorts after all rows that contribute to it.
    """
    replicas = _replicate_for_parts(
        rows.select("*", tie_breaker(rows)), _IN_OWN_BLOCK, _IN_NEXT_BLOCK, _COLLECTS
    )
    partials_df = running(
        replicas, blocks, ["_offset", "_part", TIE_BREAKER], through=newer, after=older
    )
    return partials_df.filter(col("_part") == _COLLECTS)


def _replicate_for_parts(rows: DataFrame, *parts: int) -> DataFrame:
    replicas = rows.withColumn("_part", explode(lit(list(parts))))
    return replicas.withColumn(
        "_block", col("_block") + (col("_part") == _IN_NEXT_BLOCK).cast("int")
    )


def _measures_for_part(part: int, measures: Measures) -> Measures:
    in_part = col("_part") == part
    return {
        f"_{part}_{name}": replace(m, value=when(in_part, m.value))
        for name, m in measures.items()
    }
