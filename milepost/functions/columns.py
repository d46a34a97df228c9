"""Small helpers for building column expressions."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    from_json,
    get,
    isnotnull,
    lit,
    pmod,
    when,
)

ColumnOrName = Column | str

# More comparisons than this would bloat the plan and the generated code.
_MAX_UNROLLED = 32


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [column(value).alias(name) for name, value in columns.items()]


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to the scan and keeps NaN."""
    return reduce(and_, map(isnotnull, col_names))


def is_finite(value: ColumnOrName) -> Column:
    """Check that `value` is not null, NaN or infinite."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round the integer `value` down to a multiple of `step`."""
    return column(value) - pmod(value, lit(step))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform integer floor division. Spark's `/` would cast to double and lose precision."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def int_array_literal(values: Sequence[int | None]) -> Column:
    """Build an array literal. Unlike `lit`, this is a single plan node regardless of the array's length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def count_below(
    sorted_values: Sequence[int], value: ColumnOrName, unrolled: bool = False
) -> Column:
    """Count the `sorted_values` (ascending) that are less than `value` by binary search. Null input returns null.

    Spark runs the search in interpreted mode. If `unrolled`, short lists use a code-generated linear scan instead,
    which is cheaper per row but has to be compiled for each list.
    """
    array_col, value = int_array_literal(sorted_values), column(value)
    if unrolled and len(sorted_values) <= _MAX_UNROLLED:
        indicators = (
            when(get(array_col, index) < value, 1).otherwise(0)
            for index in range(len(sorted_values))
        )
        return when(value.isNotNull(), sum(indicators, lit(0)))

    def search_step(acc: Column, step: Column) -> Column:
        return when(get(array_col, acc + step - 1) < value, acc + step).otherwise(acc)

    steps = lit(
        [1 << bit for bit in reversed(range(max(len(sorted_values), 1).bit_length()))]
    )
    return when(value.isNotNull(), aggregate(steps, lit(0), search_step))


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, as in `groupBy`. Keep only the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union batch or streaming DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
