"""Prune reads of a job's history to the event-time periods that a micro-batch touches.

Tables that grow with a stream are sorted on write by the integer column `PERIOD`, such as the hour. Range
filters on that column can then use Parquet statistics to skip all other files, row groups and pages.
"""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from milepost.functions.columns import join_on_keys

PERIOD = "period"

# Above this limit, the ranges separated by the smallest gaps are merged, at the cost of reading slightly more data.
_MAX_RANGES = 32


def filter_by_periods(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Semi-join `df` with `lookup_df` on all of the lookup's columns, which must include `PERIOD`."""
    periods = sorted(lookup_df.agg(collect_set(PERIOD)).first()[0])
    gaps = [
        (previous, current)
        for previous, current in pairwise(periods)
        if current > previous + 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = sorted(
        [*periods[:1], *periods[-1:], *(bound for gap in largest_gaps for bound in gap)]
    )
    in_range = reduce(
        or_, map(col(PERIOD).between, bounds[::2], bounds[1::2]), lit(False)
    )
    return join_on_keys(df.filter(in_range), lookup_df, lookup_df.columns, "left_semi")
