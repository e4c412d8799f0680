"""Tests comparing generic operators to brute force on their default and large-group code paths."""

import random
from collections import defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from martflow.operators.components import connected_components
from martflow.operators.dependencies import descendants, longest_paths
from martflow.operators.intervals import overlapping_pairs
from martflow.operators.ordered import max_before, min_after, with_running_aggregates
from martflow.operators.quantiles import distribution
from martflow.operators.skew import HotKeys, find_hot_keys, lookup_join
from martflow.session import GRAPH_MAX_TASK_LINKS, HOT_KEY_MIN_ROWS, session_options
from tests.support import collect_sorted_rows

SHUFFLE_JOIN_OPTIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 7 and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id)
    return spark.range(120_000).withColumn("key", key)


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_find_hot_keys_detects_only_high_frequency_keys(skewed):
    hot_keys = find_hot_keys(skewed, "key")
    assert collect_sorted_rows(
        skewed.filter(hot_keys.holds_row()).select("key").distinct()
    ) == [(7,), (None,)]
    assert not find_hot_keys(skewed, "id")


def test_lookup_join_distributes_hot_keys_across_partitions(spark, skewed):
    dimension_df = (
        spark.range(1000)
        .groupBy(F.col("id").alias("key"))
        .agg(F.max("id").alias("value"))
    )
    with session_options(spark, SHUFFLE_JOIN_OPTIONS):
        unsalted_df, salted_df = (
            lookup_join(skewed, dimension_df, hot_keys, ["id"]).filter(
                F.nvl("value", F.lit(0)) >= 0
            )
            for hot_keys in (HotKeys(("key",)), find_hot_keys(skewed, "key"))
        )
        assert largest_partition_share(unsalted_df) > 1 / 3
        assert largest_partition_share(salted_df) < 1 / 8


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, how):
    rows = [(7, "a"), (7, "b"), (8, "c"), (None, "d")]
    dimension_df = spark.createDataFrame(rows, "key long, v string")
    result_df = lookup_join(
        skewed, dimension_df, find_hot_keys(skewed, "key"), ["id"], how
    )
    expected_df = skewed.join(dimension_df, "key", how)
    assert (
        result_df.exceptAll(expected_df).isEmpty()
        and expected_df.exceptAll(result_df).isEmpty()
    )


@pytest.mark.parametrize("min_rows", ["10", "10000"])
def test_running_aggregates_span_range_boundaries(spark, min_rows):
    rng = random.Random(3)
    keys = ["hot", "hot", None, "warm"]
    values = [None] * 30 + [*range(9)]
    rows = [
        (rng.choice([*keys, str(n % 40)]), n, rng.choice(values)) for n in range(600)
    ]
    rows.append(("hot", None, 4))
    df = spark.createDataFrame(rows, "key string, position int, value int")

    def compute_expected_row(key, position, value):
        group = [
            (-1 if p is None else p, v)
            for k, p, v in rows
            if k == key and v is not None
        ]
        sort_key = -1 if position is None else position
        preceding_max = max((v for p, v in group if p < sort_key), default=None)
        return (
            key,
            position,
            value,
            preceding_max,
            min((v for p, v in group if p > sort_key), default=None),
        )

    with session_options(spark, {HOT_KEY_MIN_ROWS.key: min_rows}):
        hot_keys = find_hot_keys(df, "key")
    assert bool(hot_keys) == (min_rows == "10")
    result_df = with_running_aggregates(
        df, hot_keys, ["position"], a=max_before("value"), b=min_after("value")
    )
    assert set(collect_sorted_rows(result_df)) == {
        compute_expected_row(*row) for row in rows
    }
    assert result_df.count() == len(rows)


def test_exact_percentiles_match_nearest_rank(spark):
    rng = random.Random(4)
    groups = {
        "single": [5],
        "even": list(range(100)),
        "ties": [1] * 95 + [2] * 5,
        "wide": [rng.randint(-(10**15), 10**15) for _ in range(997)],
        "one band": [10**18 + rng.randint(0, 500) for _ in range(300)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "g string, v long")
    percentiles = {"a": 1, "b": 50, "c": 95, "d": 100}
    result_df = distribution(
        df, ["g"], F.col("v"), {"n_null": F.isnull("v")}, percentiles
    )
    assert collect_sorted_rows(result_df) == sorted(
        (
            name,
            1,
            *(
                sorted(values)[-(-len(values) * p // 100) - 1]
                for p in percentiles.values()
            ),
        )
        for name, values in groups.items()
    )


def test_overlapping_pairs_match_brute_force(spark):
    rng = random.Random(5)
    rows = [("touch", 1000, 0, 5), ("touch", 1001, 5, 9), ("touch", 1002, 5, 6)]
    for interval_id in range(400):
        start = rng.randint(-1, 1) * rng.randint(0, 10 ** rng.randint(0, 13))
        group = rng.choice("ab")
        length = rng.randint(1, 10 ** rng.randint(0, 12))
        rows.append((group, interval_id, start, start + length))
    intervals_df = spark.createDataFrame(
        rows, "g string, id long, start long, end long"
    )
    assert collect_sorted_rows(overlapping_pairs(intervals_df, ["g"])) == sorted(
        (a_group, a_id, b_id, min(a_end, b_end) - b_start)
        for a_group, a_id, a_start, a_end in rows
        for b_group, b_id, b_start, b_end in rows
        if a_group == b_group and (a_start, a_id) < (b_start, b_id) and b_start < a_end
    )


@pytest.fixture(params=["in one task", "by joins"])
def either_graph_path(request, spark):
    max_edges = "100000" if request.param == "in one task" else "0"
    with session_options(spark, {GRAPH_MAX_TASK_LINKS.key: max_edges}):
        yield


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain = rng.sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(1001, 1300))]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(90)] * 2
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    actual = defaultdict(list)
    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    for node, component in labels_df.collect():
        actual[component].append(node)
    expected = set(map(frozenset, component_by_node.values()))
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def generate_dependency_graphs():
    rng = random.Random(7)
    chain = {str(n): [str(n - 1)] for n in range(70)}
    cyclic_graph = {
        "a": ["c"],
        "b": ["a"],
        "c": ["b", "ok"],
        "d": ["c"],
        "self": ["self"],
        "ok": None,
    }
    random_dag = {
        str(n): [None, *map(str, rng.choices(range(-1, n), k=3))] for n in range(16)
    }
    return [
        (
            graph_id,
            node,
            parents,
            rng.randint(0, 9),
            rng.random() < 0.2 or node in "0a",
            node < "3",
        )
        for graph_id, nodes in enumerate((chain, cyclic_graph, random_dag))
        for node, parents in nodes.items()
    ]


NODES = generate_dependency_graphs()
NODE_SCHEMA = """
    graph long, node string, parents array<string>, weight long, is_origin boolean, flag boolean"""
NODES_BY_KEY = {row[:2]: row for row in NODES}


def get_parents(key):
    return {(key[0], name) for name in NODES_BY_KEY[key][2] or []} & NODES_BY_KEY.keys()


def get_ancestor_distances(key):
    distances, frontier, hops = {}, {key}, 0
    while frontier:
        hops += 1
        frontier = {
            parent for node in frontier for parent in get_parents(node)
        } - distances.keys()
        distances |= dict.fromkeys(frontier, hops)
    return distances


def test_longest_paths_match_recursive_reference(spark, either_graph_path):
    @cache
    def compute_longest_path(key):
        if any(
            ancestor in get_ancestor_distances(ancestor)
            for ancestor in get_ancestor_distances(key)
        ):
            return None, None
        depths, lengths = zip((-1, 0), *map(compute_longest_path, get_parents(key)))
        return max(depths) + 1, max(lengths) + NODES_BY_KEY[key][3]

    result_df = longest_paths(spark.createDataFrame(NODES + NODES[::3], NODE_SCHEMA))
    assert collect_sorted_rows(result_df) == [
        (*key, *compute_longest_path(key)) for key in sorted(NODES_BY_KEY)
    ]


def test_descendants_match_breadth_first_search(spark, either_graph_path):
    result_df = descendants(spark.createDataFrame(NODES + NODES[::3], NODE_SCHEMA))
    assert collect_sorted_rows(result_df) == sorted(
        (*ancestor, key[1], hops, row[5])
        for key, row in NODES_BY_KEY.items()
        for ancestor, hops in get_ancestor_distances(key).items()
        if NODES_BY_KEY[ancestor][4] and ancestor != key
    )
