"""Helpers for skewed groups: hot-key joins, bounded-size blocks and duplicate clusters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.operators.components import connected_components
from martflow.operators.skew import find_hot_keys, broadcast_or_salted_join, lookup_join
from martflow.sources.scratch import ScratchSpace


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: list[str],
    salt_cols: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with few rows per key, salting the hot keys in ``facts``."""
    return lookup_join(facts, lookup, find_hot_keys(facts, *on), salt_cols, how)


def assign_blocks(
    rows: DataFrame, key: str, id_col: str, block_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Add ``block`` and ``n_blocks``, splitting each key into blocks of about ``block_size`` rows."""
    block_counts = rows.groupBy(key).agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    hot_keys, n_hot_keys = scratch.keep_counted(
        block_counts.filter(F.col("n_blocks") > 1)
    )
    return (
        broadcast_or_salted_join(rows, hot_keys, n_hot_keys, [key], [id_col])
        .withColumn("n_blocks", F.coalesce("n_blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64(id_col), "n_blocks"))
    )


def collect_blocks(rows: DataFrame, member: Column) -> DataFrame:
    """Aggregate each block into a ``members`` array, dropping buckets with only one row."""
    blocks = rows.groupBy("bucket", "block", "n_blocks").agg(
        F.array_agg(member).alias("members")
    )
    return blocks.filter((F.size("members") > 1) | (F.col("n_blocks") > 1))


def pair_blocks(
    blocks: DataFrame, left_cols: list[str], broadcast: bool = False
) -> DataFrame:
    """Pair each block with itself and with every later block in its bucket.

    Each row holds the left block's ``left_cols`` and the right block's members as ``probes``. Every
    pair has its own join key, so the work of a hot bucket is spread across all tasks. Callers that
    have checked the size of the left side can ``broadcast`` it instead of using a sort-merge join.
    """
    self_pairs = blocks.select(*left_cols, F.col("members").alias("probes"))
    block = F.col("block")
    last_block = F.col("n_blocks") - 1
    left_blocks = blocks.filter(block < last_block).select(
        "bucket",
        block.alias("sender"),
        F.explode(F.sequence(block + 1, last_block)).alias("to"),
        *left_cols
    )
    right_blocks = blocks.filter(block > 0).select(
        "bucket",
        F.explode(F.sequence(F.lit(0), block - 1)).alias("sender"),
        block.alias("to"),
        F.col("members").alias("probes"),
    )
    left_blocks = left_blocks.hint("broadcast" if broadcast else "merge")
    cross_pairs = left_blocks.join(right_blocks, ["bucket", "sender", "to"])
    return self_pairs.unionByName(cross_pairs.select(*self_pairs.columns))


def assign_component_ids(
    nodes: DataFrame, edges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add ``component_id`` to ``(node, first_id)`` rows: the component's minimum ``first_id``."""
    joined = nodes.join(connected_components(edges), "node", "left")
    with_component = scratch.keep(
        joined.withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = with_component.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(with_component, component_ids, ["component"], ["node"]).drop(
        "component"
    )
