from collections.abc import Hashable, Iterable
from itertools import combinations, pairwise
from random import Random

from pyspark.sql.functions import lit

from milepost.llm import linking
from milepost.llm.linking import connected_components, cluster_by_buckets


def expected_component_labels(edges: Iterable[tuple]) -> dict[Hashable, Hashable]:
    """Map each node to the smallest node in its connected component, omitting the smallest node itself."""
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return {node: find_root(node) for node in parents}


def test_connected_components_handles_chains_cycles_stars_and_self_loops(spark):
    chain = Random(1).sample(range(-20, 20), 40)
    edges = [
        *pairwise(chain),
        *combinations(range(50, 55), 2),
        *((99, n) for n in range(60, 90)),
        (7, 7),
        (100, 100),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "one bigint, other bigint")
    )
    assert sorted(components_df.collect()) == sorted(
        expected_component_labels(edges).items()
    )


def test_clusters_hot_bucket_correctly_without_comparing_all_pairs(spark):
    # Nodes are similar if their contents differ by at most 1. Only one node in the bucket is similar to node 1000.
    contents = {
        **dict.fromkeys(range(999), 0),
        999: 1,
        1000: 2,
        1001: 7,
        1002: 8,
        1003: 20,
    }
    contents_df = spark.createDataFrame(
        list(contents.items()), "node bigint, content bigint"
    )
    items_df = contents_df.select(
        "node", lit([1, 2]).alias("buckets"), lit([0]).alias("sketch")
    )
    comparison_counts = []

    def verify(pairs_df):
        comparison_counts.append(pairs_df.count())
        return pairs_df.filter("abs(one_content - other_content) <= 1").select(
            "one", "other"
        )

    clusters_df = cluster_by_buckets(
        items_df, lambda df: df.join(contents_df, "node"), verify, max_distance=0
    )
    assert dict(clusters_df.collect()) == {
        **dict.fromkeys(range(1, 1001), 0),
        1002: 1001,
    }
    assert sum(comparison_counts) < 6 * len(contents)


def test_candidate_pairs_are_deduplicated_across_buckets(spark):
    groups = {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4}
    # Node 3 is missing from the two largest buckets, so its candidate pairs must come from a later bucket.
    rows = [
        (bucket, 100 - bucket, node, group, 0)
        for bucket in range(20)
        for node, group in groups.items()
        if node != 3 or bucket > 1
    ]
    members_df = spark.createDataFrame(
        rows, "bucket bigint, size bigint, node bigint, group bigint, sketch bigint"
    )
    pairs = [
        tuple(sorted(pair))
        for pair in linking._deduplicated_pairs_across_groups(members_df)
        .select("one", "other")
        .collect()
    ]
    assert sorted(pairs) == [
        (left, right)
        for left, right in combinations(groups, 2)
        if groups[left] != groups[right]
    ]
