"""Link large groups of near-duplicate vectors without pairwise comparison of their members.

Angles obey the triangle inequality, so all vectors within half the threshold angle of one centre
form a clique, and only its size is needed to count their links. Members are still indexed and
compared with every candidate outside the clique, so the choice of centres affects cost, not recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.groups import pair_blocks, assign_blocks
from martflow.llm.itq import normalize_rows
from martflow.sources.scratch import ScratchSpace

# Clique id for a vector that is not near any centre.
NO_CLIQUE = -1
# Minimum number of sampled vectors assigned to each centre, which bounds the number of cliques.
MIN_SAMPLED = 8
# Prevents rounding errors from admitting a vector right at the membership threshold.
MARGIN = 1e-9


@dataclass(frozen=True)
class Cliques:
    """Unit centres per scope, and a member's minimum cosine similarity to its centre (``rim``)."""

    centres: dict[str, np.ndarray]
    rim: float

    @classmethod
    def fit(cls, sample: pa.Table, min_cosine: float, min_share: float) -> "Cliques":
        """Find cliques holding at least ``min_share`` of the sampled ``(scope, embedding)`` rows."""
        member_threshold = sqrt((1 + min_cosine) / 2) + MARGIN
        min_members = max(MIN_SAMPLED, min_share * len(sample))
        scopes, counts = sample["scope"].value_counts().flatten()
        centres = {}
        for scope in scopes.filter(counts.to_numpy() >= min_members).to_pylist():
            vectors = (
                sample["embedding"]
                .filter(pc.equal(sample["scope"], scope))
                .combine_chunks()
            )
            unit_vectors = normalize_rows(vectors, len(vectors[0]))
            if scope_centres := list(
                _find_dense_centres(
                    unit_vectors, min_cosine, member_threshold, min_members
                )
            ):
                centres[scope] = np.array(scope_centres)
        return cls(centres, member_threshold)

    def __bool__(self) -> bool:
        return bool(self.centres)

    def assign(self, scopes: pa.Array, vectors: pa.Array) -> np.ndarray:
        """Return the index of each vector's first matching centre in its scope, or ``NO_CLIQUE``."""
        clique_ids = np.full(len(vectors), NO_CLIQUE, np.int32)
        for scope in self.centres.keys() & scopes.unique().to_pylist():
            rows = np.flatnonzero(pc.equal(scopes, scope))
            centres = self.centres[scope]
            is_near = (
                normalize_rows(vectors.take(rows), centres.shape[1]) @ centres.T
                >= self.rim
            )
            clique_ids[rows] = np.where(
                is_near.any(axis=1), is_near.argmax(axis=1), NO_CLIQUE
            )
        return clique_ids


def needs_comparison(clique_a: np.ndarray, clique_b: np.ndarray) -> np.ndarray:
    """Flag the pairs that do not share a clique and so still have to be compared."""
    return (clique_a != clique_b) | (clique_a == NO_CLIQUE)


def links_within_cliques(vectors: DataFrame) -> DataFrame:
    """Return ``(vec_id, n_links, root)`` for each clique member.

    ``n_links`` counts the clique's rows excluding the member's own copies, and ``root`` is the
    clique's minimum id.
    """
    members = vectors.filter(F.col("clique") != NO_CLIQUE)
    totals = members.groupBy("scope", "clique").agg(
        F.sum("copies").alias("n_rows"), F.min("vec_id").alias("root")
    )
    n_links = (F.col("n_rows") - F.col("copies")).alias("n_links")
    return members.join(F.broadcast(totals), ["scope", "clique"]).select(
        "vec_id", n_links, "root"
    )


def pair_blocks_across_cliques(
    blocks: DataFrame, block_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Like ``pair_blocks``, but skip pairs within the same clique in multi-block (hot) buckets."""
    hot_members = blocks.filter("n_blocks > 1").select(
        "bucket", F.explode("members").alias("member")
    )
    hot_members = hot_members.select("*", "member.vec_id", "member.clique")
    hot_members = hot_members.withColumn("side", F.xxhash64("bucket", "clique"))
    clique_blocks = scratch.keep(
        assign_blocks(hot_members, "side", "vec_id", block_size, scratch)
        .groupBy("bucket", "clique", "block", "n_blocks")
        .agg(F.array_agg("member").alias("members"))
    )
    unassigned = clique_blocks.filter(F.col("clique") == NO_CLIQUE).drop("clique")
    regular_pairs = pair_blocks(
        blocks.filter("n_blocks = 1").unionByName(unassigned), ["members"]
    )

    # Build the join keys from one narrow row per (bucket, clique) before shuffling any members.
    block_counts = clique_blocks.select("bucket", "clique", "n_blocks").distinct()
    pair_keys = (
        block_counts.join(block_counts.toDF("bucket", "other", "n_other"), "bucket")
        .filter("clique < other")
        .withColumn("block", F.expr("explode(sequence(0, n_blocks - 1))"))
        .withColumn("to", F.expr("explode(sequence(0, n_other - 1))"))
    )
    left_blocks = clique_blocks.select("bucket", "clique", "block", "members")
    right_blocks = left_blocks.toDF("bucket", "other", "to", "probes")
    cross_clique_pairs = pair_keys.join(
        left_blocks, ["bucket", "clique", "block"]
    ).join(right_blocks.hint("merge"), ["bucket", "other", "to"])
    return regular_pairs.unionByName(cross_clique_pairs.select("members", "probes"))


def _find_dense_centres(
    unit_vectors: np.ndarray,
    min_cosine: float,
    member_threshold: float,
    min_members: float,
) -> Iterator[np.ndarray]:
    """Greedily yield centres, trying the mean of each unassigned vector's neighbours in turn."""
    while len(unit_vectors) >= min_members:
        neighbour_sum = unit_vectors[unit_vectors @ unit_vectors[0] >= min_cosine].sum(
            axis=0
        )
        centre = neighbour_sum / (np.linalg.norm(neighbour_sum) or 1)
        is_member = unit_vectors @ centre >= member_threshold
        if is_member.sum() >= min_members:
            yield centre
            unit_vectors = unit_vectors[~is_member]
        else:
            unit_vectors = unit_vectors[1:]
