"""Tests that compare the operators with brute-force implementations on small, skewed inputs."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from grantlens.operators.graph import (
    Reachability,
    connected_components,
    shortest_paths,
    strong_components,
)
from grantlens.operators.itemsets import frequent_itemsets
from grantlens.operators.joins import skew_aware_join, find_hot_keys
from grantlens.operators.ranking import top_n_per_group, add_global_row_number
from grantlens.operators.sampling import stratified_sample
from grantlens.operators.staging import stage
from tests.support import simulate_large_cluster, frame, sorted_rows


@pytest.fixture(scope="module")
def wide_spark(spark):
    """Return a session with 16 shuffle partitions, and with AQE coalescing and broadcast joins disabled."""
    session = simulate_large_cluster(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(scope="module")
def edges():
    rng = random.Random(3)
    random_edges = {(rng.randrange(70), rng.randrange(70)) for _ in range(85)}
    cycle_nodes = rng.sample(range(100, 200), 23)
    chain_edges = {(node, node + 1) for node in range(200, 240)}
    linked_cycle_edges = {
        (301, 302),
        (302, 301),
        (302, 300),
        (300, 303),
        (303, 304),
        (304, 303),
        (305, 305),
    }
    return sorted(
        random_edges
        | set(zip(cycle_nodes, cycle_nodes[1:] + cycle_nodes[:1]))
        | chain_edges
        | linked_cycle_edges
    )


def brute_force_shortest_paths(edges):
    """Run breadth-first search from every node, breaking ties between paths lexicographically."""
    adjacency, paths = defaultdict(list), {}
    for source, target in edges:
        adjacency[source].append(target)
    for source in list(adjacency):
        frontier = [[source]]
        while frontier:
            candidates, frontier = (
                sorted(
                    [*path, node] for path in frontier for node in adjacency[path[-1]]
                ),
                [],
            )
            for path in candidates:
                if (source, path[-1]) not in paths:
                    paths[source, path[-1]] = path[1:]
                    frontier.append(path)
    return paths


@pytest.mark.parametrize("broadcast", [True, False])
def test_reachability_finds_all_nodes_reachable_from_roots(spark, edges, broadcast):
    roots = [3, 17, 200, 301, 999]
    staged_edges = stage(
        frame(
            spark,
            "source target",
            [(str(source), str(target)) for source, target in edges],
        )
    )
    reachability = Reachability(
        staged_edges if broadcast else replace(staged_edges, size=2**40)
    )
    reachable_df = reachability.of(
        frame(spark, "label node", [(root, str(root)) for root in roots])
    )
    expected = {
        (source, target): len(path)
        for (source, target), path in brute_force_shortest_paths(edges).items()
        if source in roots
    }
    expected |= {(root, root): 0 for root in roots}
    assert sorted(sorted_rows(reachable_df)) == sorted(
        (root, str(node), depth) for (root, node), depth in expected.items()
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_reachability_returns_lexicographically_smallest_shortest_path(
    spark, edges, broadcast
):
    diamond_edges = [
        ("top", "b"),
        ("top", "a"),
        ("a", "z"),
        ("b", "y"),
        ("y", "end"),
        ("z", "end"),
    ]
    string_edges = [
        (str(source), str(target)) for source, target in edges
    ] + diamond_edges
    roots = ["3", "220", "301", "top"]
    staged_edges = stage(frame(spark, "source target", string_edges))
    reachability = Reachability(
        staged_edges if broadcast else replace(staged_edges, size=2**40)
    )
    paths_df = reachability.of(
        frame(spark, "label node", zip(roots, roots)), with_path=True
    )
    expected = {
        pair: path
        for pair, path in brute_force_shortest_paths(string_edges).items()
        if pair[0] in roots
    }
    expected |= {(root, root): [] for root in roots}
    assert expected["top", "end"] == ["a", "z", "end"]
    assert sorted(sorted_rows(paths_df)) == sorted(
        (*pair, len(path), path) for pair, path in expected.items()
    )


@pytest.mark.parametrize(
    "value", ["binary(text)", "array(text)", "map(id, text)", "struct(text)"]
)
def test_stage_measures_size_of_variable_length_types(spark, value):
    text_df = spark.range(50).selectExpr("id", "repeat('x', 1000) AS text")
    assert (
        stage(text_df.selectExpr(f"IF(id = 0, NULL, {value}) AS value")).size
        > 49 * 1000
    )


def test_stage_compares_measured_size_with_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "10kb")
    small, large = (
        stage(session.range(50).selectExpr(f"repeat('é', {n}) AS text"))
        for n in (5, 500)
    )
    assert (small.rows, small.is_small, large.is_small) == (50, True, False)
    assert large.size > 50 * 1000


def test_skew_aware_join_salts_hot_keys_on_either_side(wide_spark):
    left = (
        [("many left", n) for n in range(600)]
        + [("many right", n) for n in range(9)]
        + [(None, 0), ("alone", 0)]
    )
    right = (
        [("many left", n) for n in range(9)]
        + [("many right", n) for n in range(600)]
        + [(None, 0)]
    )
    left, right = (rows + [(str(n), n) for n in range(50)] for rows in (left, right))
    left_df = frame(wide_spark, "key a", left)
    right_df = frame(wide_spark, "key b", right)

    joined_rows = (
        skew_aware_join(left_df, stage(right_df), ["key"])
        .select("*", F.spark_partition_id())
        .collect()
    )

    assert Counter(row[:3] for row in joined_rows) == Counter(
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key is not None and key == right_key
    )
    assert max(Counter(row[3] for row in joined_rows).values()) < len(joined_rows) / 5
    hot_keys_df = find_hot_keys(left_df, ["key"], right_df).frame
    assert sorted_rows(hot_keys_df, "key", "_cut_left") == [
        ("many left", True),
        ("many right", False),
    ]


def test_salted_left_join_keeps_unmatched_and_null_keys(wide_spark):
    left = [(key, n) for key in ("known", "unknown", None) for n in range(200)]
    lookup = stage(frame(wide_spark, "key found", [("known", True), ("unused", True)]))
    joined_df = skew_aware_join(
        frame(wide_spark, "key n", left), lookup, ["key"], "left"
    )
    rows = joined_df.select("*", F.spark_partition_id()).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (key, n, key == "known" or None) for key, n in left
    )
    assert max(Counter(row[3] for row in rows).values()) < 120


def test_global_row_numbers_are_consecutive_across_partitions(wide_spark):
    values = random.Random(1).sample(range(10_000), 700)
    numbered_df = add_global_row_number(
        frame(wide_spark, "value", zip(values)), [F.desc("value")], "number"
    )
    assert dict(sorted_rows(numbered_df, "number", "value")) == dict(
        enumerate(sorted(values, reverse=True), start=1)
    )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 8


@pytest.mark.parametrize("count", [0, 3, 1200])
def test_top_n_per_group_below_and_above_window_threshold(spark, count):
    rows = [("hot", n) for n in range(1500)] + [("cold", n) for n in range(2)]
    top_n_df = top_n_per_group(
        frame(spark, "key n", rows), ["key"], ["n"], count, "place"
    )
    assert set(sorted_rows(top_n_df, "key", "n", "place")) == {
        (key, n, n + 1) for key, n in rows if n < count
    }


def test_shortest_paths(spark, edges):
    actual = shortest_paths(
        frame(spark, "source target", edges), with_path=True
    ).frame.collect()
    assert {
        (row.source, row.target): row.path for row in actual
    } == brute_force_shortest_paths(edges)
    assert all(row.depth == len(row.path) for row in actual)


def test_connected_components(spark, edges):
    component_by_node = {}
    for node, target in brute_force_shortest_paths(
        edges + [edge[::-1] for edge in edges]
    ):
        component_by_node[node] = min(component_by_node.get(node, node), target)
    actual = sorted_rows(
        connected_components(frame(spark, "source target", edges)), "node", "component"
    )
    assert sorted(actual) == sorted(component_by_node.items())


def test_strong_components(spark, edges):
    paths = brute_force_shortest_paths(edges)
    component_by_node = {}
    for node, target in paths:
        if (target, node) in paths:
            component_by_node[node] = min(component_by_node.get(node, node), target)
    actual = sorted_rows(
        strong_components(frame(spark, "source target", edges)), "node", "component"
    )
    assert sorted(actual) == sorted(component_by_node.items())


@pytest.mark.parametrize("components", [connected_components, strong_components])
def test_components_converge_in_few_jobs_on_long_cycle(spark, components):
    cycle_nodes = random.Random(0).sample(range(1000), 1000)
    job_group = components.__name__
    spark.sparkContext.setJobGroup(job_group, job_group)
    components_df = components(
        frame(
            spark, "source target", zip(cycle_nodes, cycle_nodes[1:] + cycle_nodes[:1])
        )
    )
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)) < 80
    assert sorted_rows(components_df.groupBy("component").count()) == [(0, 1000)]


@pytest.mark.parametrize("min_support", [1, 5])
def test_frequent_itemsets(spark, min_support):
    rng = random.Random(7)
    baskets = [
        sorted({0, *rng.sample(range(14), rng.randint(1, 5))}) for _ in range(60)
    ]
    baskets += [list(range(25))] * 3 + [list(range(5, 20))] * 2
    support = Counter(
        items
        for basket in baskets
        for size in (1, 2, 3)
        for items in combinations(basket, size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    actual = frequent_itemsets(
        frame(spark, "basket thing", rows), ["basket"], "thing", min_support
    ).collect()

    assert sorted(
        (tuple(row["items"]), row.support, row.largest) for row in actual
    ) == sorted(
        (items, count, max(support[item,] for item in items))
        for items, count in support.items()
        if len(items) > 1 and count >= min_support
    )


def test_stratified_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    population_df = spark.range(30_000).selectExpr(
        "id", "CASE WHEN id < 3 THEN 'tiny' ELSE 'large' END AS stratum"
    )

    def draw_sample(df, seed):
        return sorted_rows(
            stratified_sample(
                df, ["stratum"], ["id"], lambda n: F.ceil(n / 10) + 5, seed
            )
        )

    sample = draw_sample(population_df, 1)
    assert Counter(row[1:] for row in sample) == {
        ("tiny", 3): 3,
        ("large", 29_997): 3005,
    }
    assert abs(sum(row[0] < 15_000 for row in sample) - 1504) < 120
    assert (
        sample
        == draw_sample(population_df.repartition(7, F.col("id") % 11), 1)
        != draw_sample(population_df, 2)
    )
