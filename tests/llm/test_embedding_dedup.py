from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from martflow.llm.cliques import NO_CLIQUE, Cliques, pair_blocks_across_cliques
from martflow.llm.embedding_dedup import cluster_embeddings
from martflow.llm.groups import collect_blocks, assign_blocks
from martflow.llm.itq import BinaryCoder, learn_rotation
from martflow.sources.scratch import ScratchSpace
from tests.llm.brute_force import find_connected_components
from tests.llm.support import collect_by_id

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_similar_vectors(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def collect_dedup_results(spark, ids, vectors, labels, **options):
    df = spark.createDataFrame(pa.table([ids, vectors, labels], schema=SCHEMA))
    df = df.selectExpr("*", "1 AS n_links", "2 AS scope", "3 AS digest")
    clusters_df = cluster_embeddings(df, **options)
    return collect_by_id(clusters_df, "n_links", "component_id", "kept", key="vec_id")


def assert_equals_brute_force(spark, vectors, labels):
    unit_vectors = unit(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    ids = list(range(len(vectors)))
    component_ids = find_connected_components(ids, np.argwhere(adjacency).tolist())
    expected = {
        n: (adjacency[n].sum(), component_ids[n], component_ids[n] == n) for n in ids
    }
    assert (
        collect_dedup_results(
            spark, ids, vectors.tolist(), labels.tolist(), block_size=32
        )
        == expected
    )


def test_rotation_is_orthogonal_and_reduces_quantization_error():
    points = np.random.default_rng(0).normal(size=(500, 16)) * np.linspace(0.1, 2, 16)
    rotation = learn_rotation(points, np.eye(16))
    assert np.allclose(rotation.T @ rotation, np.eye(16))
    error_before, error_after = (
        ((np.sign(p) - p) ** 2).sum() for p in (points, points @ rotation)
    )
    assert error_after < error_before


def test_binary_codes_are_balanced_and_recall_held_out_pairs_at_threshold():
    rng = np.random.default_rng(0)
    sample, held_out = np.split(unit(rng.normal(size=(4000, 64)) + 0.4), 2)
    coder = BinaryCoder.fit(sample, n_vectors=50_000, min_cosine=0.93, recall=0.999)
    codes, keys = coder.encode(held_out)
    near_codes, near_keys = coder.encode(generate_similar_vectors(held_out, 0.93, rng))
    assert (
        np.abs(np.unpackbits(codes.view(np.uint8), axis=1).mean(axis=0) - 0.5).max()
        < 0.1
    )
    within_radius = (
        np.bitwise_count((codes ^ near_codes).view(np.uint64)).sum(axis=1)
        <= coder.radius
    )
    assert ((keys == near_keys).any(axis=1) & within_radius).mean() > 0.99
    assert (keys == np.roll(keys, 1, axis=0)).any(axis=1).mean() < 0.03


def test_clusters_match_brute_force_with_skewed_cluster_sizes(spark):
    rng = np.random.default_rng(0)
    base_vectors = unit(rng.normal(size=(300, 64)))
    chain = [base_vectors[1:2]]
    for _ in range(6):
        chain.append(generate_similar_vectors(chain[-1], 0.95, rng))
    large_cluster = generate_similar_vectors(
        np.repeat(base_vectors[:1], 250, axis=0), 0.985, rng
    )
    above_threshold = generate_similar_vectors(base_vectors[50:100], 0.95, rng)
    below_threshold = generate_similar_vectors(base_vectors[100:150], 0.929, rng)
    vectors = np.vstack(
        [
            base_vectors,
            *chain,
            large_cluster,
            above_threshold,
            below_threshold,
            base_vectors[:20],
        ]
    ).astype(np.float32)
    labels = np.array([0] * (len(vectors) - 10) + [1] * 10)
    assert_equals_brute_force(spark, vectors, labels)


def test_edges_between_cliques_duplicates_and_border_vectors_are_counted_once(spark):
    rng = np.random.default_rng(0)
    centre = unit(rng.normal(size=(1, 64)))
    centres = np.vstack([centre, generate_similar_vectors(centre, 0.925, rng)])
    core_vectors = generate_similar_vectors(np.repeat(centres, 100, axis=0), 0.997, rng)
    border_vectors = generate_similar_vectors(np.repeat(centre, 60, axis=0), 0.935, rng)
    vectors = np.vstack(
        [core_vectors, border_vectors, core_vectors[::20], core_vectors[:40]]
    ).astype(np.float32)
    labels = np.array([0] * 270 + [1] * 40)

    batch = pa.record_batch(
        {"scope": labels.astype(str), "embedding": vectors.tolist()}
    )
    clique_ids = Cliques.fit(pa.table(batch), 0.93, min_share=0.1).assign(
        *batch.columns
    )
    assert clique_ids[:260].tolist() == [0] * 100 + [1] * 100 + [NO_CLIQUE] * 60
    assert 0 < (core_vectors[:100] @ core_vectors[100:].T >= 0.93).mean() < 1
    assert_equals_brute_force(spark, vectors, labels)


def test_skewed_bucket_generates_all_pairs_except_within_cliques(spark):
    clique_ids = [0] * 200 + [1] * 9 + [2] + [NO_CLIQUE] * 9
    postings_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(clique_ids)), "clique": clique_ids})
    )
    with ScratchSpace(spark) as scratch:
        assigned_df = assign_blocks(
            postings_df.withColumn("bucket", F.lit(7)), "bucket", "vec_id", 4, scratch
        )
        blocks_df = collect_blocks(assigned_df, F.struct("vec_id", "clique"))
        block_pairs = pair_blocks_across_cliques(blocks_df, 4, scratch).collect()
    candidate_pairs = [
        (a.vec_id, b.vec_id)
        for row in block_pairs
        for a in row.members
        for b in row.probes
    ]
    all_pairs = combinations(range(len(clique_ids)), 2)
    expected = {
        (a, b)
        for a, b in all_pairs
        if clique_ids[a] != clique_ids[b] or clique_ids[a] == NO_CLIQUE
    }
    assert {(min(a, b), max(a, b)) for a, b in candidate_pairs if a != b} == expected


def test_invalid_vectors_and_null_labels_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    vectors = [
        [1.0, 0.0],
        [3e38, 1e37],
        [1.0, 0.0],
        [1.0, 0.0],
        [1.0, 0.0, 0.0],
        *invalid_vectors,
    ]
    labels = [7, 7, None, None, *[7] * (1 + len(invalid_vectors))]
    ids = list(range(len(vectors)))
    actual = collect_dedup_results(
        spark, [*ids, 0, None], vectors + [[1.0, 0.0]] * 2, [*labels, 7, 7]
    )
    assert actual == {0: (1, 0, True), 1: (1, 0, False)} | {
        n: (0, n, True) for n in ids[2:]
    }


def test_empty_input_returns_no_clusters(spark):
    assert collect_dedup_results(spark, [], [], []) == {}
