"""Mergeable aggregates that support partial aggregation.

Because partial results can be merged, one definition works across table slices, streaming micro-batches and
interval segments. All measures ignore nulls and return null for empty input.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
)

from milepost.functions.columns import ColumnOrName, column


@dataclass(frozen=True)
class Measure:
    """A per-row input expression, its aggregate function, and a function that merges two partial results."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


Measures = Mapping[str, Measure]


def total(value: ColumnOrName) -> Measure:
    return Measure(
        column(value), F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def count(condition: Column | None = None) -> Measure:
    """Count all rows, or only those matching `condition` if given."""
    indicator = lit(1) if condition is None else when(condition, 1).otherwise(0)
    return total(indicator.cast("long"))


def max_measure(value: ColumnOrName) -> Measure:
    return Measure(column(value), F.max, greatest)


def min_measure(value: ColumnOrName) -> Measure:
    return Measure(column(value), F.min, least)


def top_row(
    order_col: str,
    arrival_col: str,
    extra_cols: Sequence[str] = (),
    *,
    last_wins: bool = False
) -> Measure:
    """Select the row with the highest `order_col`, as a struct of `order_col`, `arrival_col` and `extra_cols`.

    Ties are broken by the lowest value of the integer `arrival_col`, or the highest if `last_wins` is set.
    """
    tie_breaker = col(arrival_col) if last_wins else bitwise_not(arrival_col)
    row = struct(order_col, tie_breaker.alias("_tie_break"), arrival_col, *extra_cols)
    return max_measure(when(col(order_col).isNotNull(), row))


def measure_inputs(measures: Measures) -> list[Column]:
    """Return each measure's input expression, aliased with the measure's name."""
    return [measure.value.alias(name) for name, measure in measures.items()]


def partial_measures(measures: Measures) -> dict[str, Measure]:
    """Rebind each measure to the column of the same name, which holds its inputs or partial aggregates."""
    return {
        name: replace(measure, value=col(name)) for name, measure in measures.items()
    }


def summarize(
    df: DataFrame, keys: Sequence[ColumnOrName], measures: Measures
) -> DataFrame:
    """Group by `keys` and compute the measures. Spark applies map-side aggregation before the shuffle."""
    aggregates = [
        measure.aggregate(measure.value).alias(name)
        for name, measure in measures.items()
    ]
    return df.groupBy(*keys).agg(*aggregates)
