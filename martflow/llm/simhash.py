"""Near-duplicate document detection using SimHash fingerprints and sharded BK-trees.

Probing every tree with every fingerprint would be quadratic. Instead, the 64 bits are split into
``max_distance + 2`` bands: fingerprints within that Hamming distance match on at least two bands
(Manku, Jain and Das Sarma, WWW 2007), so each pair of bands is used as a bucket key. Each bucket is
split into shards of bounded size, with one BK-tree per shard. A tree is joined to the other shards
in its bucket, using a broadcast join if the trees are small enough and a shuffle join otherwise.

Buckets with too many shards are split recursively by the same pigeonhole argument. This bounds the
number of shards each tree is compared with, even in a very large cluster of near-duplicates.
"""

from functools import partial, reduce
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.bk_trees import add_parents, link_probes
from martflow.llm.documents import (
    select_texts_by_id,
    deduplicate_by_id,
    partition_count,
    stepwise,
    select_texts,
    extract_words,
)
from martflow.llm.groups import (
    pair_blocks,
    collect_blocks,
    assign_blocks,
    assign_component_ids,
    skew_join,
)
from martflow.operators.skew import broadcast_or_salted_join
from martflow.sources.scratch import ScratchSpace, materialize
from martflow.sources.tables import union_all

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TREE_SIZE = 512
MAX_SHARDS = 8
# Maximum number of tree nodes (12 bytes each) per broadcast.
MAX_BROADCAST_NODES = 1 << 18

TREE_SCHEMA = (
    "bucket long, block long, n_blocks long, members array<long>, parents array<int>"
)


def simhash_clusters(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, fingerprint, component_id)``.

    Fingerprints that differ in at most ``max_distance`` bits are connected, and ``component_id`` is
    the minimum document id in the connected component. Texts are not truncated. A text shorter than
    ``shingle_words`` words forms a single shingle, and null or wordless texts have fingerprint
    zero. Tied bit votes resolve to 0. Rows with a null id are dropped, and duplicate ids keep the
    maximum text. Other columns are ignored, and empty input returns no rows.
    """
    return _cluster_texts(
        select_texts_by_id(docs), shingle_words, max_distance, tree_size
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the lowest-id document of each ``simhash_clusters`` cluster, with columns unchanged."""
    docs = deduplicate_by_id(docs)
    clusters = _cluster_texts(
        select_texts(docs), shingle_words, max_distance, TREE_SIZE
    )
    duplicates = clusters.filter(F.col("doc_id") != F.col("component_id"))
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def compute_fingerprints(
    texts: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``(doc_id, fingerprint)``, taking a bitwise majority vote over the shingle hashes."""
    text = F.col("text")
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )
    n_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    word_cols = [f"word{k}" for k in range(shingle_words)]
    shifted = [
        F.slice("words", k + 1, n_shingles).alias(name)
        for k, name in enumerate(word_cols)
    ]
    hashes = (
        texts.select("doc_id", extract_words(lowered).alias("words"))
        .select("doc_id", F.inline_outer(F.arrays_zip(*shifted)))
        .withColumn(
            "h",
            F.when(F.isnotnull(word_cols[0]), F.xxhash64(F.concat_ws(" ", *word_cols))),
        )
    )
    # Each sum packs two counters: bit k in the lower 32 bits and bit k + 32 in the upper 32 bits.
    sums = [
        F.expr(f"sum(shiftright(h, {k}) & {1 << 32 | 1}) AS votes{k}")
        for k in range(32)
    ]
    votes = [
        f"(shiftright(votes{k % 32}, {k // 32 * 32}) & {(1 << 32) - 1})"
        for k in range(64)
    ]
    bits = [
        F.expr(f"if(2 * {vote} > n, shiftleft(1L, {k}), 0L)")
        for k, vote in enumerate(votes)
    ]
    bit_counts = hashes.groupBy("doc_id").agg(F.count("h").alias("n"), *sums)
    return bit_counts.select(
        "doc_id", reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fingerprint")
    )


def near_duplicate_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    tree_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return fingerprint edges ``(a, b)`` with the same connectivity as all near-duplicate pairs."""
    shard_pairs = pair_trees_with_probes(
        distinct_fingerprints, max_distance, tree_size, scratch
    )
    return shard_pairs.mapInArrow(partial(link_probes, max_distance), "a long, b long")


def pair_trees_with_probes(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    tree_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Join trees ``(members, parents)`` to ``probes`` so every near-duplicate pair shares a row."""
    n_bands = max_distance + 1
    # Splitting replicates a bucket n times and shrinks it by its n-th root, so it only helps for
    # buckets larger than n ** n.
    max_shards = max(
        MAX_SHARDS, partition_count(min(n_bands**n_bands, 1 << 62), tree_size)
    )
    is_oversized = F.col("n_blocks") > max_shards
    n_sent = F.when(
        ~is_oversized, F.size("members") * (F.col("n_blocks") - 1 - F.col("block"))
    )
    metrics = F.struct(F.count_if(is_oversized), F.zeroifnull(F.sum(n_sent)))

    postings = distinct_fingerprints.select(
        "fingerprint", F.explode(_bucket_keys(max_distance)).alias("bucket")
    )
    shard_pairs = []
    while True:
        sharded = assign_blocks(postings, "bucket", "fingerprint", tree_size, scratch)
        trees = collect_blocks(sharded, F.col("fingerprint")).mapInArrow(
            add_parents, TREE_SCHEMA
        )
        trees, (n_oversized, n_nodes) = scratch.keep_observed(trees, metrics)
        broadcast = n_nodes <= MAX_BROADCAST_NODES
        shard_pairs.append(
            pair_blocks(trees.filter(~is_oversized), ["members", "parents"], broadcast)
        )
        if not n_oversized:
            return union_all(shard_pairs)
        postings = _split_buckets(trees.filter(is_oversized), n_bands, scratch)


def _cluster_texts(
    texts: DataFrame, shingle_words: int, max_distance: int, tree_size: int
) -> DataFrame:
    with stepwise(texts.sparkSession) as scratch:
        fingerprints = scratch.keep(compute_fingerprints(texts, shingle_words))
        first_id = F.min("doc_id").alias("first_id")
        distinct_fingerprints = scratch.keep(
            fingerprints.groupBy("fingerprint").agg(first_id)
        )
        edges = near_duplicate_edges(
            distinct_fingerprints, max_distance, tree_size, scratch
        )
        components = assign_component_ids(
            distinct_fingerprints.withColumn("node", F.col("fingerprint")),
            edges,
            scratch,
        )
        clustered = skew_join(fingerprints, components, ["fingerprint"], ["doc_id"])
        return materialize(clustered.select("doc_id", "fingerprint", "component_id"))


def _bucket_keys(max_distance: int) -> Column:
    n_bands = max_distance + 2
    band_masks = [
        sum(1 << bit for bit in range(k, 64, n_bands)) for k in range(n_bands)
    ]
    masks = [
        int.from_bytes((a | b).to_bytes(8), signed=True)
        for a, b in combinations(band_masks, 2)
    ]
    fingerprint = F.col("fingerprint")
    return F.array(
        [F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks]
    )


def _split_buckets(shards: DataFrame, n_bands: int, scratch: ScratchSpace) -> DataFrame:
    """Split each bucket by banding its varying bits. Near-duplicates match on at least one band."""
    fingerprint = F.col("fingerprint")
    postings = shards.select("bucket", F.explode("members").alias("fingerprint"))
    varying = F.bit_or(fingerprint).bitwiseXOR(F.bit_and(fingerprint)).alias("varying")
    bits = (
        "array_remove(transform(sequence(0, 63), k -> varying & shiftleft(1L, k)), 0L)"
    )
    band_masks = [
        F.expr(
            f"aggregate(filter({bits}, (_, at) -> at % {n_bands} = {k}), 0L, (a, b) -> a | b)"
        )
        for k in range(n_bands)
    ]
    buckets, n_buckets = scratch.keep_counted(
        postings.groupBy("bucket")
        .agg(varying)
        .select("bucket", F.array(band_masks).alias("fields"))
    )
    sub_bucket = F.xxhash64("bucket", "field", fingerprint.bitwiseAND(F.col("field")))
    return (
        broadcast_or_salted_join(
            postings, buckets, n_buckets, ["bucket"], ["fingerprint"]
        )
        .withColumn("field", F.explode("fields"))
        .select(fingerprint, sub_bucket.alias("bucket"))
    )
