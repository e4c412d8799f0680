"""Longest paths and descendants across many dependency graphs.

Input rows are nodes: ``graph`` (bigint), ``node`` (string) and ``parents`` (array of node names).
Duplicate rows are allowed. Null and unknown parents are ignored.

Graphs are first split by size. Each small graph is traversed in a single task after one shuffle.
Large graphs are processed together by iterative joins, writing each iteration to shared storage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.operators import small_graphs
from martflow.operators.skew import find_hot_keys, lookup_join
from martflow.session import GRAPH_MAX_TASK_LINKS
from martflow.sources.scratch import ScratchSpace, materialize

NODE_KEY = ["graph", "node"]
# Maximum number of origins from which one task may traverse a graph at the size limit.
TRAVERSALS_PER_TASK = 100


def longest_paths(nodes: DataFrame) -> DataFrame:
    """Return ``(graph, node, depth, length)`` for nodes with a non-negative bigint ``weight``.

    ``depth`` is the maximum edge count and ``length`` the maximum total weight over all paths
    ending at the node. Both are null for nodes on or downstream of a cycle.
    """
    small, large = _split_by_size(nodes, walks=F.lit(1))
    result = _group_by_graph(small, "weight").mapInArrow(
        small_graphs.longest_paths, "graph long, node string, depth long, length long"
    )
    return (
        result if large is None else result.unionByName(_longest_paths_by_joins(large))
    )


def descendants(nodes: DataFrame) -> DataFrame:
    """Return ``(graph, origin, node, hops, flag)`` for the descendants of each ``is_origin`` node.

    ``hops`` is the shortest path length and ``flag`` is the descendant's boolean flag.
    Cycles are allowed, but an origin is never returned as its own descendant.
    """
    small, large = _split_by_size(nodes, walks=F.count_if("is_origin"))
    graphs = _group_by_graph(small, "is_origin", "flag").filter(
        F.array_contains("is_origin", True)
    )
    result = graphs.mapInArrow(
        small_graphs.descendants,
        "graph long, origin string, node string, hops long, flag boolean",
    )
    return result if large is None else result.unionByName(_descendants_by_joins(large))


def _split_by_size(
    nodes: DataFrame, walks: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split nodes into graphs that fit in one task and oversized graphs (``None`` if all fit)."""
    spark = nodes.sparkSession
    nodes = nodes.withColumn("parents", F.coalesce("parents", F.array()))
    load = F.sum(1 + F.size("parents")) * F.greatest(
        F.lit(1), walks / TRAVERSALS_PER_TASK
    )
    loads = nodes.groupBy("graph").agg(load.alias("load"))
    oversized = loads.filter(F.col("load") > GRAPH_MAX_TASK_LINKS.of(spark)).select(
        "graph"
    )
    oversized, n_oversized = ScratchSpace(spark).keep_counted(oversized)
    if not n_oversized:
        return nodes, None
    hot_keys = find_hot_keys(nodes, "graph")
    nodes = nodes.dropDuplicates(NODE_KEY)
    small = lookup_join(nodes, oversized, hot_keys, ["node"], "left_anti")
    return small, materialize(
        lookup_join(nodes, oversized, hot_keys, ["node"], "left_semi")
    )


def _group_by_graph(nodes: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect each graph into one row with an array per column. Graphs must fit in one task."""
    columns = ["node", "parents", *extra_cols]
    graphs = nodes.groupBy("graph").agg(
        F.collect_list(F.struct(*columns)).alias("nodes")
    )
    return graphs.select(
        "graph", *(F.col("nodes")[name].alias(name) for name in columns)
    )


def _build_edges(nodes: DataFrame) -> DataFrame:
    """Return one row per node and distinct existing ``parent``, with the node's other columns."""
    edges = nodes.withColumn("parent", F.explode(F.array_distinct("parents"))).drop(
        "parents"
    )
    return _join_parent(edges, nodes.select(*NODE_KEY), "left_semi")


def _join_parent(edges: DataFrame, parents: DataFrame, how: str) -> DataFrame:
    """Join each edge to its parent, salting parents with high fan-out to avoid skew."""
    hot_keys = find_hot_keys(edges, "graph", "parent")
    return lookup_join(
        edges, parents.withColumnRenamed("node", "parent"), hot_keys, ["node"], how
    )


def _longest_paths_by_joins(nodes: DataFrame) -> DataFrame:
    """Compute longest paths by pointer jumping, extending paths upstream until they reach a root.

    A row ``(node, parent, depth, length)`` holds what the node adds to the result of ``parent``;
    a null parent marks a resolved path. A parent with at most one unresolved row is replaced by its
    own rows, so each iteration expands a row into at most two and halves the length of a chain.
    """

    def build_path(parent: Column, depth: Column, length: Column) -> Column:
        return F.struct(
            parent.alias("parent"), depth.alias("depth"), length.alias("length")
        )

    parent = F.col("parent")
    depth = F.col("depth")
    length = F.col("length")
    current_path = build_path(parent, depth, length)
    # Sums around a cycle double every iteration and may overflow, but are never returned.
    extended_paths = F.transform(
        "upstream",
        lambda p: build_path(
            p["parent"], F.try_add(p["depth"], depth), F.try_add(p["length"], length)
        ),
    )
    state_aggs = (
        F.count(parent).alias("n_open"),
        F.max(F.when(parent.isNull(), current_path)).alias("best"),
        F.max(F.when(parent.isNotNull(), current_path)).alias("open"),
    )
    weight = F.col("weight").alias("length")
    node_paths = nodes.select(*NODE_KEY, weight, F.lit(0).cast("long").alias("depth"))
    edge_paths = _build_edges(nodes).select(
        *NODE_KEY, "parent", weight, F.lit(1).alias("depth")
    )

    with ScratchSpace(nodes.sparkSession) as scratch:
        paths = scratch.keep(
            node_paths.unionByName(edge_paths, allowMissingColumns=True)
        )
        prev_n_unresolved = None
        while True:
            states = scratch.keep(paths.groupBy(*NODE_KEY).agg(*state_aggs))
            n_unresolved = states.filter(F.col("n_open") > 0).count()
            if n_unresolved in (0, prev_n_unresolved):
                result = F.when(F.col("n_open") == 0, F.col("best"))
                columns = (result[name].alias(name) for name in ("depth", "length"))
                return materialize(states.select(*NODE_KEY, *columns))
            prev_n_unresolved = n_unresolved
            replaceable = states.filter(F.col("n_open") <= 1).select(
                *NODE_KEY, F.array_compact(F.array("best", "open")).alias("upstream")
            )
            paths = scratch.keep(
                _join_parent(paths, replaceable, "left")
                .select(
                    *NODE_KEY,
                    F.inline(F.coalesce(extended_paths, F.array(current_path)))
                )
                .groupBy(*NODE_KEY, "parent")
                .agg(F.max(depth).alias("depth"), F.max(length).alias("length"))
            )


def _descendants_by_joins(nodes: DataFrame) -> DataFrame:
    """Find descendants by relaxing edges from the frontier until no distance improves."""
    pair_key = ["graph", "origin", "node"]
    with ScratchSpace(nodes.sparkSession) as scratch:
        edges = _with_shortcut_edges(
            _build_edges(nodes).select(*NODE_KEY, "parent"), scratch
        )
        frontier = distances = nodes.filter("is_origin").select(
            "graph",
            F.col("node").alias("origin"),
            "node",
            F.lit(0).cast("long").alias("hops"),
        )
        while not frontier.isEmpty():
            # Either side may be skewed. Both are materialized, so AQE can split their partitions.
            candidates = (
                frontier.withColumnRenamed("node", "parent")
                .join(edges, ["graph", "parent"])
                .select(*pair_key, (F.col("hops") + F.col("span")).alias("offered"))
            )
            min_hops = F.least(F.min("hops"), F.min("offered"))
            distances = scratch.keep(
                distances.unionByName(candidates, allowMissingColumns=True)
                .groupBy(*pair_key)
                .agg(
                    min_hops.alias("hops"),
                    (~min_hops.eqNullSafe(F.min("hops"))).alias("improved"),
                )
            )
            frontier = distances.filter("improved")
        reachable = distances.filter(F.col("hops") > 0)
        flagged = lookup_join(
            reachable, nodes, find_hot_keys(reachable, *NODE_KEY), ["origin"]
        )
        return materialize(flagged.select(*pair_key, "hops", "flag"))


def _with_shortcut_edges(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add shortcut edges that ``span`` 2, 4, 8, ... hops along single-parent chains."""
    edges, n_edges = scratch.keep_counted(edges)
    degrees = edges.groupBy(*NODE_KEY).agg(
        F.count("*").alias("n"), F.max("parent").alias("parent")
    )
    shortcuts, n_shortcuts = scratch.keep_counted(
        degrees.filter(F.col("n") == 1).drop("n")
    )
    span = 1
    edges = edges.withColumn("span", F.lit(span))
    while n_shortcuts and 2 * span <= n_edges:
        span *= 2
        doubled = _join_parent(
            shortcuts, shortcuts.withColumnRenamed("parent", "above"), "inner"
        )
        shortcuts, n_shortcuts = scratch.keep_counted(
            doubled.select(*NODE_KEY, F.col("above").alias("parent"))
        )
        edges = edges.unionByName(shortcuts.withColumn("span", F.lit(span)))
    return edges
