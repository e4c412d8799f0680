import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from martflow.llm.bk_trees import NO_PARENT, build_trees, search_trees
from martflow.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_edges,
    simhash_clusters,
    pair_trees_with_probes,
)
from martflow.sources.scratch import ScratchSpace
from tests.llm.brute_force import (
    hamming_distance,
    fingerprint,
    find_connected_components,
    signed,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    create_dirty_documents,
)


def random_walk(n_values):
    """Generate distinct 64-bit values from four seeds by flipping 1-5 bits of an earlier value."""
    rng = random.Random(0)
    values = [rng.getrandbits(64) for _ in range(4)]
    while len(values) < n_values:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        values.append(rng.choice(values) ^ flip_mask)
    return list(map(signed, dict.fromkeys(values)))


def test_bk_trees_key_children_by_distance_and_find_all_values_within_radius():
    values = random_walk(300)
    array = np.array(values)
    sizes = np.array([1, len(values) - 1])
    parents = build_trees(array, sizes)
    assert np.flatnonzero(parents == NO_PARENT).tolist() == [0, 1]
    edges = [
        (p, hamming_distance(v, values[1 + p]))
        for v, p in zip(values[2:], parents[2:].tolist())
    ]
    assert len(set(edges)) == len(edges)

    levels = search_trees(array, parents, sizes, array, np.ones(len(values), int), 3)
    actual = [
        pair
        for probes, matches in levels
        for pair in zip(probes.tolist(), matches.tolist())
    ]
    indices = range(len(values))
    expected = [
        (a, b)
        for a in indices
        for b in indices[1:]
        if hamming_distance(values[a], values[b]) <= 3
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize(
    "max_nodes, join", [(1 << 18, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_splitting_skewed_buckets_preserves_connected_components(
    spark, monkeypatch, max_nodes, join
):
    monkeypatch.setattr("martflow.llm.simhash.MAX_BROADCAST_NODES", max_nodes)
    values = random_walk(400)
    with ScratchSpace(spark) as scratch:
        fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values}))
        edges_df = near_duplicate_edges(fingerprints_df, 3, 8, scratch)
        assert join in spark.sql("EXPLAIN TABLE {found}", found=edges_df).first().plan
        edges = edges_df.collect()
    expected_edges = [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= 3
    ]
    assert find_connected_components(values, edges) == find_connected_components(
        values, expected_edges
    )


def test_splitting_oversized_bucket_prunes_candidates_without_missing_near_duplicates(
    spark,
):
    # All values match in two of the five bands, and each near-duplicate pair differs in the other
    # three, so it shares only the oversized bucket. Most values also match in a quarter of the
    # remaining bits.
    rng = random.Random(0)
    free_bits = [bit for bit in range(64) if bit % 5 > 1]
    free_bit_subset = [bit for index, bit in enumerate(free_bits) if index % 4]
    expected_pairs = []
    for bits in [free_bits] * 300 + [free_bit_subset] * 700:
        value = sum(rng.getrandbits(1) << bit for bit in bits)
        flip_mask = sum(
            1 << rng.choice([bit for bit in bits if bit % 5 == k]) for k in (2, 3, 4)
        )
        expected_pairs.append(frozenset(map(signed, (value, value ^ flip_mask))))
    values = sorted(frozenset.union(*expected_pairs))

    with ScratchSpace(spark) as scratch:
        fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values}))
        tree_probe_pairs = pair_trees_with_probes(
            fingerprints_df, 3, 32, scratch
        ).collect()
    candidate_pairs = [
        frozenset((a, b))
        for row in tree_probe_pairs
        for a in row.members
        for b in row.probes
    ]
    assert set(expected_pairs) <= set(candidate_pairs)
    assert len(candidate_pairs) < len(values) ** 2 / 20


def test_clusters_match_brute_force_on_edge_cases(spark):
    base = generate_text("base", 600)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        base.upper(),
        generate_text("long", 10_000),
        "a b c d",
        "ONE",
    ]
    texts += [f"{base} {generate_text(n, n)}" for n in range(1, 25)]
    fingerprints = list(map(fingerprint, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    component_ids = find_connected_components(ids, edges)
    assert any(fingerprints[n] != fingerprints[component_ids[n]] for n in ids)

    clusters_df = simhash_clusters(create_dirty_documents(spark, texts))
    assert collect_by_id(clusters_df, "fingerprint", "component_id") == {
        n: (fingerprints[n], component_ids[n]) for n in ids
    }


def test_dedup_keeps_one_document_per_cluster_and_preserves_columns(spark):
    docs = create_dirty_documents(
        spark,
        [None, "", generate_text(1, 80), generate_text(1, 80), generate_text(2, 80)],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_by_id(deduped_df, "fingerprint") == dict.fromkeys(
        [0, 2, 4], "theirs"
    )


def test_empty_input_returns_no_clusters(spark):
    assert simhash_clusters(documents(spark, [])).collect() == []
