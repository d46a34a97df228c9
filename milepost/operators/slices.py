"""Range partition hot keys, which are too large for one task, into consecutive slices.

Order-dependent operations can't use random salting. Instead, sampling identifies the keys with more than
one task's share of the rows, and the boundaries at which to split them. An operator then processes each
slice in its own task and passes only a small summary between slices. If there are no hot keys, nothing
is split and the operator uses its regular plan.

The boundaries are literals in the query plan, so a retried task assigns every row to the same slice. They
affect only how the work is distributed, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    from_json,
    get,
    isnull,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from milepost.session import shuffle_partition_count

SLICE = "_slice"
TASK = "_task"
TIE_BREAKER = "_tie_breaker"

# A key with fewer rows than this setting is never split.
MIN_HOT_ROWS_SETTING = "spark.milepost.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 10_000

# A slice is a quarter of a task's share of rows, so an uneven slice count has little effect on a task's load.
# A table with one row per slice thus has about four rows per task regardless of input size, and can be broadcast.
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 64
SAMPLES_PER_TASK = SLICES_PER_TASK * SAMPLES_PER_SLICE

_EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class HotKeySlices:
    """Slice boundaries for a table's hot keys. Falsy if there are no hot keys.

    `is_hot` is true for rows whose key is split. `search_tree` holds the sorted boundaries as a binary search
    tree, with one constant array per level.
    """

    keys: Sequence[str]
    order: Sequence[str]
    is_hot: Column | None = None
    search_tree: Sequence[Column] = ()

    def __bool__(self) -> bool:
        return len(self.search_tree) > 0

    def label(self, df: DataFrame) -> DataFrame:
        """Add `SLICE`: a positive id that increases with sort order within a hot key, or 0 for other keys."""
        sort_key = when(self.is_hot, _position(self.keys, self.order))
        labelled = df.withColumns({"_sought": sort_key, SLICE: lit(0)})
        node, target = col(SLICE), col("_sought")
        # Use one projection per level, since looping over an array would break whole-stage code generation.
        for level in self.search_tree:
            labelled = labelled.withColumn(
                SLICE, node * 2 + when(get(level, node) <= target, 1).otherwise(0)
            )
        return labelled.withColumn(
            SLICE, when(target.isNull(), 0).otherwise(node + 1)
        ).drop("_sought")

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows of the hot keys, labelled with their slice."""
        return self.label(df.filter(self.is_hot))


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    return _hot_key_threshold(_sample_sort_keys(df, keys, [])) is not None


def plan_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> HotKeySlices:
    """Detect the hot keys in `df` and compute their slice boundaries by `order`.

    This scans the key and order columns once. Rows that tie on `order` stay in the same slice, so the last
    sort column should be a tie-breaker.
    """
    sample = _sample_sort_keys(df, keys, order).persist()
    try:
        hot_threshold = _hot_key_threshold(sample)
        if hot_threshold is None:
            return HotKeySlices(keys, order)
        fraction = min(1.0, SAMPLES_PER_TASK / hot_threshold)
        return _compute_slice_boundaries(
            sample.sample(fraction, seed=1), keys, order, hot_threshold * fraction
        )
    finally:
        sample.unpersist()


def _compute_slice_boundaries(
    sample: DataFrame, keys: Sequence[str], order: Sequence[str], hot_threshold: float
) -> HotKeySlices:
    key_window = Window.partitionBy("cut._key_hash")
    row_number = F.row_number().over(key_window.orderBy("cut"))
    is_boundary = (count("*").over(key_window) > hot_threshold) & (
        row_number % max(1, int(hot_threshold / SLICES_PER_TASK)) == 0
    )
    boundaries_json = transform(
        sort_array(collect_list("cut")),
        lambda boundary: to_json(boundary, _EXACT_TIMES),
    )
    boundary_rows = sample.withColumn("is_cut", is_boundary).filter("is_cut")
    hot_hashes, boundaries = boundary_rows.agg(
        collect_set("cut._key_hash"), boundaries_json
    ).first()
    if not boundaries:
        return HotKeySlices(keys, order)

    level_type = ArrayType(sample.schema["cut"].dataType)
    strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    levels = (
        f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]" for stride in strides
    )
    search_tree = [from_json(lit(level), level_type, _EXACT_TIMES) for level in levels]
    return HotKeySlices(keys, order, _key_hash(keys).isin(hot_hashes), search_tree)


def repartition_by_slice(labelled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition labelled rows, assigning slices round-robin and all other keys by hash.

    Hash partitioning the slices would give some tasks several times their share. Adds `TASK`; a window that
    includes it in its partition columns needs no further shuffle.
    """
    num_partitions = shuffle_partition_count(labelled)
    partition_key = when(col(SLICE) > 0, col(SLICE)).otherwise(_key_hash(keys))
    return labelled.withColumn(
        TASK, pmod(partition_key, lit(num_partitions)).cast("int")
    ).repartitionById(num_partitions, TASK)


def ensure_shuffle_reuse(shuffled: DataFrame) -> DataFrame:
    """Add a no-op filter so that all uses of `shuffled` within one query read the same shuffle.

    Spark reuses an exchange only between identical plans, and predicate pushdown and column pruning make them
    differ. This filter, which is always true and references every column, blocks both optimizations.
    """
    return shuffled.filter(
        (spark_partition_id() >= 0) | (struct("*").cast("string") != "")
    )


def tie_breaker(df: DataFrame) -> Column:
    """Return a final sort key that lets large groups of ties be split. Use only if the order of ties doesn't matter."""
    return pmod(
        xxhash64(*df.columns), lit(shuffle_partition_count(df) * SAMPLES_PER_TASK)
    ).alias(TIE_BREAKER)


def _min_hot_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
    )


def _sample_sort_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Sample the sort keys at a rate that yields enough samples for the smallest possible hot key."""
    fraction = min(1.0, SAMPLES_PER_TASK / _min_hot_rows(df))
    return df.select(_position(keys, order).alias("cut")).sample(fraction, seed=0)


def _hot_key_threshold(sample: DataFrame) -> float | None:
    """Return the sample count above which a key is hot, or None if no key exceeds it."""
    total_count, max_key_count = (
        sample.groupBy("cut._key_hash")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    threshold = max(
        min(_min_hot_rows(sample), SAMPLES_PER_TASK),
        (total_count or 0) / shuffle_partition_count(sample),
    )
    return threshold if (max_key_count or 0) > threshold else None


def _key_hash(keys: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so hash the null flags too: (1, null) must differ from (null, 1).
    return xxhash64(lit(0), *keys, *map(isnull, keys))


def _position(keys: Sequence[str], order: Sequence[str]) -> Column:
    order_cols = (
        col(name).alias(f"_order_{index}") for index, name in enumerate(order)
    )
    return struct(_key_hash(keys).alias("_key_hash"), *order_cols)
