"""Find near-duplicate vectors: generate candidates from binary codes, verify by exact cosine.

Only ids and codes pass through the Hamming tables. Candidate pairs are never materialized, since a
large group of near duplicates has too many. Instead, vectors are partitioned into tiles of similar
codes, each vector is sent once as a probe to every tile in which it has a candidate, and the tile
returns link counts and a spanning forest. Pairs within a large, dense group are excluded from
candidate generation (see ``cliques``).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.arrays import (
    Batches,
    list_array,
    list_sizes,
    sizes_to_offsets,
    parent_indices,
    ranges,
    slice_by_weight,
    connected_component_roots,
)
from martflow.llm.cliques import (
    Cliques,
    needs_comparison,
    links_within_cliques,
    pair_blocks_across_cliques,
)
from martflow.llm.documents import deduplicate_by_id, stepwise
from martflow.llm.groups import (
    pair_blocks,
    collect_blocks,
    assign_blocks,
    assign_component_ids,
    skew_join,
)
from martflow.llm.itq import BinaryCoder, normalize_rows
from martflow.sources.scratch import ScratchSpace, materialize
from martflow.sources.tables import create_empty_df

# A tile combines 2 ** TILE_BITS adjacent buckets of the first table.
TILE_BITS = 4
# Per-task memory limits: code pairs compared at once, and code bits computed at once.
MAX_PAIRS = 1 << 19
MAX_BITS = 1 << 22

CODED_SCHEMA = (
    "vec_id long, scope string, code array<long>, keys array<long>, clique int"
)
RERANKED_SCHEMA = "vec_id long, n_links long, root long"


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.999,
    sample_size: int = 4096,
    block_size: int = 512,
) -> DataFrame:
    """Cluster ``(vec_id, embedding, label)`` and return ``(vec_id, n_links, component_id, kept)``.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity
    is at least ``min_cosine``. There are no false positives, and the tables are sized to achieve
    ``recall`` for pairs right at the threshold. The rotation and the clique centres are fitted on
    at most ``sample_size`` vectors, but all vectors are indexed. ``kept`` marks the minimum id of
    each connected component.

    Rows with a null label, and vectors that are null, empty, zero or contain a null or non-finite
    value, are never linked. Identical vectors are searched once, but every occurrence is counted.
    Rows with a null id are dropped, and for duplicate ids the greatest vector is kept. Other
    columns are ignored, and empty input gives empty output.
    """
    if not (-1 <= min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in [-1, 1], and recall between 0 and 1")
    spark = embeddings.sparkSession
    rows = _with_scope_and_digest(embeddings)
    with stepwise(spark) as scratch:
        digests = scratch.keep(rows.select("vec_id", "digest"))
        distinct, n_distinct = scratch.keep_counted(
            rows.filter(F.isnotnull("digest"))
            .groupBy("digest", "scope")
            .agg(
                F.min("vec_id").alias("vec_id"),
                F.count("*").alias("copies"),
                F.first("embedding").alias("embedding"),
            )
        )
        reranked = create_empty_df(spark, RERANKED_SCHEMA)
        if n_distinct:
            sample = _sample_vectors(distinct, n_distinct, sample_size)
            coder = _fit_coder(distinct, sample, min_cosine, recall)
            cliques = Cliques.fit(sample, min_cosine, min_share=block_size / n_distinct)
            encoded = scratch.keep(
                _assign_tiles(distinct, coder, cliques, block_size, scratch)
            )
            candidate_tiles = scratch.keep(
                _find_candidate_tiles(
                    encoded, coder.radius, cliques, block_size, scratch
                )
            )
            assignments = encoded.select("vec_id", "tile", "clique")
            vectors = scratch.keep(distinct.join(assignments, "vec_id"))
            verified = _rerank(
                vectors, candidate_tiles, min_cosine, block_size, scratch
            )
            reranked = scratch.keep(verified.unionByName(links_within_cliques(vectors)))

        link_counts = reranked.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
        nodes = distinct.join(link_counts, "vec_id", "left").select(
            "digest",
            F.col("vec_id").alias("node"),
            F.col("vec_id").alias("first_id"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        components = assign_component_ids(
            nodes, reranked.selectExpr("vec_id AS a", "root AS b"), scratch
        )
        component_id = F.coalesce("component_id", "vec_id")
        return materialize(
            skew_join(digests, components, ["digest"], ["vec_id"], "left").select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("vec_id")).alias("kept"),
            )
        )


def _with_scope_and_digest(embeddings: DataFrame) -> DataFrame:
    """Add the ``scope`` within which a vector is compared, and a ``digest`` if it is comparable."""
    columns = F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label"
    rows = deduplicate_by_id(embeddings.select(*columns), "vec_id", "embedding")
    is_comparable = (
        F.isnotnull("label")
        & F.forall("embedding", lambda value: F.abs(value) < float("inf"))
        & F.exists("embedding", lambda value: value != 0)
    )
    digest = F.array([F.xxhash64(F.lit(seed), "scope", "embedding") for seed in (0, 1)])
    with_scope = rows.withColumn(
        "scope", F.to_json(F.struct("label", F.size("embedding").alias("n")))
    )
    return with_scope.withColumn("digest", F.when(is_comparable, digest))


def _sample_vectors(vectors: DataFrame, n_distinct: int, sample_size: int) -> pa.Table:
    sampled = vectors.filter(
        F.pmod(F.xxhash64("vec_id"), F.lit(n_distinct)) < 2 * sample_size
    )
    return (
        sampled.orderBy("digest")
        .limit(sample_size)
        .select("scope", "embedding")
        .toArrow()
    )


def _fit_coder(
    distinct: DataFrame, sample: pa.Table, min_cosine: float, recall: float
) -> BinaryCoder:
    vectors = sample["embedding"].combine_chunks()
    max_scope_size = distinct.groupBy("scope").count().agg(F.max("count")).first()[0]
    unit_vectors = normalize_rows(vectors, int(np.quantile(list_sizes(vectors), 0.9)))
    return BinaryCoder.fit(unit_vectors, max_scope_size, min_cosine, recall)


def _assign_tiles(
    distinct: DataFrame,
    coder: BinaryCoder,
    cliques: Cliques,
    block_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    vectors = distinct.select("vec_id", "scope", "embedding")
    encoded = scratch.keep(
        vectors.mapInArrow(partial(_encode, coder, cliques), CODED_SCHEMA)
    )
    cell = F.xxhash64("scope", F.shiftright(F.col("keys")[0], TILE_BITS))
    with_blocks = assign_blocks(
        encoded.withColumn("cell", cell), "cell", "vec_id", block_size, scratch
    )
    return with_blocks.select(
        *encoded.columns, F.xxhash64("cell", "block").alias("tile")
    )


def _find_candidate_tiles(
    encoded: DataFrame,
    radius: int,
    cliques: Cliques,
    block_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``(vec_id, tile)`` for each tile where the Hamming tables find a candidate match."""
    postings = encoded.select("*", F.posexplode("keys").alias("table", "key"))
    postings = postings.withColumn("bucket", F.xxhash64("scope", "table", "key"))
    with_blocks = assign_blocks(postings, "bucket", "vec_id", block_size, scratch)
    blocks = scratch.keep(
        collect_blocks(with_blocks, F.struct("vec_id", "tile", "clique", "code"))
    )
    if cliques:
        block_pairs = pair_blocks_across_cliques(blocks, block_size, scratch)
    else:
        block_pairs = pair_blocks(blocks, ["members"])
    return block_pairs.mapInArrow(
        partial(_match_codes_within_radius, radius), "vec_id long, tile long"
    ).distinct()


def _rerank(
    vectors: DataFrame,
    candidate_tiles: DataFrame,
    min_cosine: float,
    block_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Cogroup and compare each tile with its probes, replicating the tile per block of probes."""
    group_cols = ["scope", "tile", "block"]
    value_cols = ["vec_id", "copies", "clique", "embedding"]
    candidate_tiles = assign_blocks(
        candidate_tiles, "tile", "vec_id", 4 * block_size, scratch
    )
    probes = candidate_tiles.join(vectors.drop("tile"), "vec_id").select(
        *group_cols, *value_cols
    )
    members = vectors.join(candidate_tiles.select("tile", "block").distinct(), "tile")
    members = members.select(
        [F.col(name).alias(name) for name in group_cols + value_cols]
    )
    return (
        members.groupBy(group_cols)
        .cogroup(probes.groupBy(group_cols))
        .applyInArrow(
            lambda left, right: _compare(left, right, min_cosine), RERANKED_SCHEMA
        )
    )


def _encode(
    coder: BinaryCoder, cliques: Cliques, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_weight(
            np.full(len(batch), sum(coder.projection.shape)), MAX_BITS
        ):
            rows = batch[chunk].select(["vec_id", "scope"])
            vectors = batch["embedding"][chunk]
            matrices = coder.encode(normalize_rows(vectors, len(coder.centre)))
            for name, matrix in zip(("code", "keys"), matrices):
                offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
                rows = rows.append_column(name, list_array(matrix.ravel(), offsets))
            yield rows.append_column(
                "clique", pa.array(cliques.assign(rows["scope"], vectors))
            )


def _match_codes_within_radius(
    radius: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield ``(vec_id, tile)`` for pairs of codes within Hamming distance ``radius``.

    In each pair, the vector with the lower ``(tile, vec_id)`` probes the other vector's tile.
    """
    for batch in batches:
        n_members = list_sizes(batch["members"])
        n_probes = list_sizes(batch["probes"])
        for chunk in slice_by_weight(n_members * n_probes, MAX_PAIRS):
            members = batch["members"][chunk].flatten()
            probes = batch["probes"][chunk].flatten()
            combined = pa.concat_arrays([members, probes])
            ids, tiles, cliques = (
                combined.field(f).to_numpy() for f in ("vec_id", "tile", "clique")
            )
            codes = (
                combined.field("code")
                .flatten()
                .to_numpy()
                .view(np.uint64)
                .reshape(len(ids), -1)
            )

            n_pairs = np.repeat(n_probes[chunk], n_members[chunk])
            probe_starts = np.repeat(
                sizes_to_offsets(n_probes[chunk])[:-1], n_members[chunk]
            )
            a, b = parent_indices(n_pairs), len(members) + ranges(probe_starts, n_pairs)
            distance = sum(
                np.bitwise_count(word[a] ^ word[b]).astype(np.int16) for word in codes.T
            )
            a, b = a[distance <= radius], b[distance <= radius]
            is_candidate = (ids[a] != ids[b]) & needs_comparison(cliques[a], cliques[b])
            a, b = a[is_candidate], b[is_candidate]

            a_is_lower = (tiles[a] < tiles[b]) | (
                (tiles[a] == tiles[b]) & (ids[a] < ids[b])
            )
            tile_ids, tile_indices = np.unique(tiles, return_inverse=True)
            packed = (
                np.where(a_is_lower, a, b) * len(tile_ids)
                + tile_indices[np.where(a_is_lower, b, a)]
            )
            vector_idx, target_idx = np.divmod(np.unique(packed), len(tile_ids))
            yield pa.record_batch(
                {"vec_id": ids[vector_idx], "tile": tile_ids[target_idx]}
            )


def _compare(members: pa.Table, probes: pa.Table, min_cosine: float) -> pa.Table:
    """Return the link count and minimum connected id of each vector matched in this group."""
    if not len(members) or not len(probes):
        return pa.table(
            dict.fromkeys(("vec_id", "n_links", "root"), np.empty(0, np.int64))
        )
    n_dims = len(members["embedding"][0])
    member_vectors = normalize_rows(members["embedding"].combine_chunks(), n_dims)
    probe_vectors = normalize_rows(probes["embedding"].combine_chunks(), n_dims)
    member_ids = members["vec_id"].to_numpy()
    probe_ids = probes["vec_id"].to_numpy()
    # Two members of a tile may both probe it. Count their pair once, with the lower id as probe.
    is_eligible = ~np.isin(probe_ids, member_ids)[:, None] | (
        probe_ids[:, None] < member_ids
    )
    is_eligible &= needs_comparison(
        probes["clique"].to_numpy()[:, None], members["clique"].to_numpy()
    )
    probe_idx, member_idx = np.nonzero(
        (probe_vectors @ member_vectors.T >= min_cosine) & is_eligible
    )

    ids, node_idx = np.unique(
        np.concatenate([member_ids, probe_ids]), return_inverse=True
    )
    a = node_idx[member_idx]
    b = node_idx[len(member_ids) + probe_idx]
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, a, probes["copies"].to_numpy()[probe_idx])
    np.add.at(n_links, b, members["copies"].to_numpy()[member_idx])
    roots = ids[connected_component_roots(len(ids), a, b)]
    return pa.table({"vec_id": ids, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )
