"""Cluster similar items into connected components from candidate buckets, using only DataFrame operations."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_overlap,
    bit_count,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    nth_value,
    posexplode,
    struct,
    when,
    zip_with,
)

from milepost.llm.tables import checkpoint_rows, materialize_as_parquet

# Both thresholds only affect performance. Buckets above the first count as large. Buckets up to the second are
# prefiltered by sketch distance to drop chance collisions before any content is fetched.
_SMALL_BUCKET, _SIFTED_BUCKET = 16, 64
# How many of each member's largest buckets are tracked to skip duplicate pairs. Also only affects performance.
_MAX_TRACKED_BUCKETS = 4

SketchLimit = int | Callable[[str, str], Column]


class Refinement(NamedTuple):
    """A strategy for splitting large buckets without separating similar items.

    `buckets_of` receives a bucket's pivot as `one` and each member as `other`, with their contents, and returns rows
    of `node`, `bucket` and `sketch`. Any two similar members must share a bucket in which `may_match` holds for their
    `one_sketch` and `other_sketch`.
    """

    buckets_of: Callable[[DataFrame], DataFrame]
    may_match: Column


def cluster_by_buckets(
    items: DataFrame,
    fetch_contents: Callable[[DataFrame], DataFrame],
    verify: Callable[[DataFrame], DataFrame],
    max_distance: SketchLimit,
    refinement: Refinement | None = None,
) -> DataFrame:
    """Compute connected components, with an edge between items that share a bucket and are verified as similar.

    `items` has a unique `node`, an array of `buckets` and a `sketch` (an array of bit patterns). Pairs whose
    sketches differ in more than `max_distance` bits are not candidates. `fetch_contents` adds a `content` column to
    a DataFrame of nodes. `verify` receives `one`, `other`, `one_content` and `other_content`, and returns `one` and
    `other` for the similar pairs. For other sketch types, pass a function as `max_distance` that takes two sketch
    column names and returns a predicate for whether they are close enough.

    The result matches an all-pairs comparison within each bucket, with far fewer comparisons. Each member is first
    compared with its bucket's most central member, which merges a large bucket of near-duplicates in linear time.
    Then only members outside a bucket's largest group are compared with members of other groups. For that step,
    `refinement` splits large buckets. Without it, a pair that shares many large buckets is compared in the largest.

    Returns `node` and `group` (the smallest node in the component) for every node except those smallest nodes.
    """
    members = _shared_buckets(items, max_distance)
    candidates = checkpoint_rows(
        members.groupBy("node", "sketch").agg(F.sum("size").alias("company"))
    )
    contents = checkpoint_rows(fetch_contents(candidates.select("node")))

    def with_contents(pairs: DataFrame) -> DataFrame:
        pairs = pairs.distinct()
        for side in ("one", "other"):
            pairs = pairs.join(
                contents.selectExpr(f"node AS {side}", f"content AS {side}_content"),
                side,
            )
        return pairs

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return checkpoint_rows(
            verify(
                with_contents(
                    pairs.selectExpr(
                        "least(one, other) one", "greatest(one, other) other"
                    )
                )
            )
        )

    is_close = _within_distance("one_sketch", "other_sketch", max_distance)
    pivot_pairs = _pairs_with_pivots(members, candidates)
    groups = connected_components(
        verify_pairs(pivot_pairs.filter("one != other").filter(is_close))
    )

    def find_unresolved_pairs(
        bucket_members: DataFrame, may_match: Column
    ) -> DataFrame:
        labelled = bucket_members.join(groups, "node", "left").withColumn(
            "group", coalesce("group", "node")
        )
        cross_pairs = (
            _pairs_across_groups(checkpoint_rows(labelled))
            if refinement
            else _deduplicated_pairs_across_groups(labelled)
        )
        return cross_pairs.filter(may_match).select("one", "other")

    needs_refinement = col("size") > _SMALL_BUCKET if refinement else lit(False)
    pairs = find_unresolved_pairs(
        members.filter((col("size") > 2) & ~needs_refinement), is_close
    )
    if not members.filter(needs_refinement).isEmpty():
        sub_buckets = refinement.buckets_of(
            with_contents(
                pivot_pairs.filter(needs_refinement)
                .filter("turn = 0")
                .select("one", "other")
            )
        )
        pairs = pairs.unionByName(
            find_unresolved_pairs(sub_buckets, refinement.may_match)
        )
    if (new_edges := verify_pairs(pairs)).isEmpty():
        return groups
    return connected_components(
        new_edges.unionByName(groups.selectExpr("node AS one", "group AS other"))
    )


def _within_distance(left_col: str, right_col: str, limit: SketchLimit) -> Column:
    return (
        limit(left_col, right_col)
        if callable(limit)
        else hamming_distance(left_col, right_col) <= limit
    )


def _shared_buckets(items: DataFrame, max_distance: SketchLimit) -> DataFrame:
    """Return `bucket`, `size`, `node` and `sketch` for shared buckets, dropping chance collisions in smaller ones."""
    members = items.select("node", explode("buckets").alias("bucket"))
    sizes = checkpoint_rows(
        members.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    members = checkpoint_rows(
        members.join(sizes, "bucket").join(items.select("node", "sketch"), "node")
    )

    is_small = col("size") <= _SIFTED_BUCKET
    small_buckets = members.filter(is_small)
    other_members = small_buckets.selectExpr(
        "bucket AS other_bucket", "node AS other", "sketch AS other_sketch"
    )
    is_close = _within_distance("sketch", "other_sketch", max_distance)
    matched = small_buckets.join(
        other_members,
        expr("bucket = other_bucket AND node != other") & is_close,
        "left_semi",
    )
    return checkpoint_rows(matched.unionByName(members.filter(~is_small)))


def _pairs_with_pivots(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair each member with its bucket's pivot, the member with the largest total bucket size.

    That member is likely the original among its variants. Large buckets also get an arbitrary member as a second
    pivot, in case the first turns out not to be similar to the rest.
    """
    member = struct("node", "sketch")
    central_pivot = max_by(member, struct("company", "node"))
    fallback_pivot = F.min(member)
    pivot_array = when(
        count("*") > _SMALL_BUCKET, array(central_pivot, fallback_pivot)
    ).otherwise(array(central_pivot))
    scored_members = members.select("bucket", "node").join(candidates, "node")
    pivots = checkpoint_rows(
        scored_members.groupBy("bucket").agg(
            posexplode(pivot_array).alias("turn", "pivot")
        )
    )
    pair_exprs = (
        "pivot.node AS one",
        "pivot.sketch AS one_sketch",
        "node AS other",
        "sketch AS other_sketch",
    )
    return members.join(pivots, "bucket").selectExpr("size", "turn", *pair_exprs)


def _pairs_across_groups(members: DataFrame) -> DataFrame:
    """Pair each bucket's members across groups, without generating the pairs within its largest group."""
    minority_members = checkpoint_rows(
        _alias_join_side(_exclude_largest_group(members), "one")
    )
    return minority_members.join(_alias_join_side(members, "other"), "bucket").filter(
        "one_group != other_group"
    )


def _deduplicated_pairs_across_groups(members: DataFrame) -> DataFrame:
    """Like `_pairs_across_groups`, but skip most duplicate pairs. A node must have the same sketch in all buckets.

    Members with the same tracked larger buckets form a cell. A member skips the whole cell if it was already
    paired with it in one of those buckets.
    """
    largest_first = Window.partitionBy("node").orderBy(desc("size"), "bucket")
    preceding_window = largest_first.rowsBetween(Window.unboundedPreceding, -1)
    larger_buckets = array(
        *(
            nth_value("bucket", i + 1).over(preceding_window)
            for i in range(_MAX_TRACKED_BUCKETS)
        )
    )
    members = checkpoint_rows(
        members.withColumn("earlier", larger_buckets).withColumn(
            "earlier", array_compact("earlier")
        )
    )
    minority_members = checkpoint_rows(
        _alias_join_side(
            _exclude_largest_group(members), "one", "largest", "earlier AS met_in"
        )
    )
    cells = members.select("bucket", "earlier").distinct()
    return (
        minority_members.join(cells, "bucket")
        .filter(~arrays_overlap("met_in", "earlier"))
        .join(_alias_join_side(members, "other", "earlier"), ["bucket", "earlier"])
        .filter("other_group = largest OR one_group < other_group")
    )


def _exclude_largest_group(members: DataFrame) -> DataFrame:
    """Return the members outside their bucket's `largest` group."""
    largest_groups = checkpoint_rows(
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(max_by("group", "count").alias("largest"), count("*").alias("groups"))
        .filter("groups > 1")
    )
    return members.join(largest_groups, "bucket").filter("group != largest")


def _alias_join_side(members: DataFrame, side: str, *extra_exprs: str) -> DataFrame:
    return members.selectExpr(
        "bucket",
        f"node AS {side}",
        f"group AS {side}_group",
        f"sketch AS {side}_sketch",
        *extra_exprs,
    )


def hamming_distance(left_col: str, right_col: str) -> Column:
    """Count the bits that differ between two integer array columns."""
    differences = zip_with(
        left_col, right_col, lambda left, right: bit_count(left.bitwiseXOR(right))
    )
    return aggregate(differences, lit(0), lambda total, bits: total + bits)


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` with its `group`, the smallest node reachable over the edges between `one` and `other`.

    The smallest node of each component gets no row. In each iteration, every node takes its smallest neighbour as
    its parent and the edges are redirected to the parents. This halves long chains until only star graphs remain.
    """

    def orient_edge(left: Column, right: Column) -> list[Column]:
        return [greatest(left, right).alias("high"), least(left, right).alias("low")]

    edges = links.filter("one != other").select(*orient_edge(col("one"), col("other")))
    while True:
        parents = checkpoint_rows(
            edges.groupBy("high").agg(F.min("low").alias("parent"))
        )
        is_parent_edge = col("low") == col("parent")
        new_high = when(is_parent_edge, col("high")).otherwise(col("parent"))
        has_moved = ~is_parent_edge | isnotnull("low_parent")
        edges = materialize_as_parquet(
            edges.join(parents, "high")
            .join(
                parents.selectExpr("high AS low", "parent AS low_parent"), "low", "left"
            )
            .groupBy(*orient_edge(new_high, coalesce("low_parent", "low")))
            .agg(F.max(has_moved).alias("moved"))
            .filter("high != low")
        )
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS group")
