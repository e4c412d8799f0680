"""Connected components by iterative graph contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.skew import HotKeys, find_hot_keys, lookup_join
from martflow.sources.scratch import ScratchSpace, materialize
from martflow.sources.tables import create_empty_df


def connected_components(edges: DataFrame) -> DataFrame:
    """Return materialized ``(node, component)`` rows for undirected edges ``(a, b)`` of bigint ids.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, applies
    that mapping twice and drops self-loops. Stars and cliques contract within two iterations and
    chains in O(log n). Every iteration uses joins, so no task has to hold a whole component.
    """
    spark = edges.sparkSession
    with ScratchSpace(spark) as scratch:
        edges, n_edges = scratch.keep_counted(_normalize_edges(edges))
        contractions: list[tuple[DataFrame, HotKeys]] = []
        while n_edges:
            endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"))
            hot_nodes = find_hot_keys(endpoints, "node", max_rows=n_edges)
            min_neighbours = _min_neighbours(edges)
            mapping = scratch.keep(
                _relabel_nodes(min_neighbours, "component", min_neighbours, hot_nodes)
            )
            contractions.append(
                (mapping, find_hot_keys(mapping, "component", max_rows=n_edges + 1))
            )
            relabelled = _relabel_nodes(
                _relabel_nodes(edges, "a", mapping, hot_nodes), "b", mapping, hot_nodes
            )
            edges, n_edges = scratch.keep_counted(_normalize_edges(relabelled))

        labels = create_empty_df(spark, "node long, component long")
        for mapping, hot_components in reversed(contractions):
            labels = _relabel_nodes(mapping, "component", labels, hot_components)
        return materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    sort_keys = [
        F.struct(F.xxhash64(name), F.col(name).alias("id")) for name in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*sort_keys).alias("best"),
        )
        .groupBy("node")
        .agg(F.min("best")["id"].alias("component"))
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace node ids in ``column`` with their mapped component, keeping unmapped ids as is."""
    lookup = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_place")
    )
    joined = lookup_join(
        df, lookup, replace(hot_keys, columns=(column,)), spread_by=df.columns
    )
    return joined.withColumn(column, F.coalesce("_place", column)).select(*df.columns)
