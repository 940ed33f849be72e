"""Detect near-duplicate documents with a chosen-path join on word shingles (Christiani, Pagh and Sivertsen,
"Scalable and robust set similarity join", 2018).

1. Documents with identical shingle sets are deduplicated into one set with a copy count.
2. Sets are bucketed by a sampled token, and large buckets are split recursively. All repetitions of the
   ``PathForest`` are processed together, and only sketches are shuffled.
3. Buckets that are small or contain mostly similar sets are compared by brute force: first by sketch,
   then exactly. Large buckets are split into tiles across tasks and are never truncated.
4. Tiles emit link counts and a spanning forest rather than all pairs. The connected components of
   these forests are the clusters.

Counting links requires comparing all pairs in a bucket, but clustering alone does not: a large group of
near-duplicates merges into one cluster after within-block comparisons, and only the sets outside that
cluster need cross-block comparisons.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesieve.llm.batches import Columns, map_batches, map_text_batches
from tablesieve.llm.components import connected_components
from tablesieve.llm.documents import (
    KEY_TYPE,
    select_keyed_rows,
    select_keyed_texts,
    deduplicate_by_key,
)
from tablesieve.llm.path_forest import PathForest, compute_shingle_sets
from tablesieve.llm.tile_comparison import screen_tiles, verify_tiles
from tablesieve.operators.joins import lookup
from tablesieve.sources.scratch import Stage, stage, staging

# Approximate limits on the text size and number of sets in each block of a bucket.
BLOCK_BYTES = 2**22
BLOCK_SETS = 1024

# Maps tile assignments to the links found by ``verify_tiles``.
CompareFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Every link is verified exactly, and each is found with probability at least ``recall``. Buckets with more
    than ``small_bucket`` sets are split, for up to ``depth`` levels.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    small_bucket: int = 64
    depth: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return each input row's ``class_id``, ``is_duplicate`` and, with ``count_links``, its ``n_links`` to other rows.

    A cluster is a connected component of the link graph. Its ``class_id`` is the id of its first document in key
    order (nulls first), and the other documents are duplicates. Texts are tokenized on whitespace with A-Z
    lowercased, and a text shorter than the shingle size forms a single shingle. Null and empty texts have no
    links. Identical rows link to each other and get the same result, and empty input yields empty output.
    """
    forest = PathForest.grow(config.threshold, config.recall, config.depth, config.seed)
    with staging(docs.sparkSession) as keep:
        sketches = keep(_compute_sketches(docs, forest, config.shingle_words))
        shingle_sets = keep(_deduplicate_shingle_sets(sketches))
        members = keep(
            _enrich_bucket_members(
                _split_recursively(shingle_sets, forest, config, keep), shingle_sets
            )
        )

        def compare(tiles: DataFrame) -> DataFrame:
            return keep(
                _verify_candidates(
                    keep(_screen_candidates(tiles, forest)),
                    docs,
                    sketches,
                    config,
                    keep,
                )
            )

        linked_sets = (
            _cluster_with_link_counts if count_links else _cluster_without_link_counts
        )(members, compare, keep)
        clustered_sets = keep(
            shingle_sets.select("key", "set_digest", "copies")
            .join(linked_sets, "key", "left")
            .where((F.col("copies") > 1) | F.isnotnull("root"))
            .select(
                "set_digest",
                F.coalesce("root", "key").alias("root"),
                (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
            )
        )
        root = F.coalesce("root", "key")
        clusters = stage(
            lookup(
                sketches.select("key", "set_digest"), clustered_sets, ["set_digest"]
            ).select(
                "key.doc_id",
                root["doc_id"].alias("class_id"),
                F.zeroifnull("n_links").alias("n_links"),
                (root != F.col("key")).alias("is_duplicate"),
                "key",
            )
        )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster from ``cluster_near_duplicates``: its first document, with all columns."""
    clusters = cluster_near_duplicates(docs, config, count_links=False)
    duplicate_keys = stage(clusters.where("is_duplicate").select("key").distinct())
    representatives = lookup(
        select_keyed_rows(docs), duplicate_keys, ["key"], "left_anti", row_keys=clusters
    )
    return deduplicate_by_key(
        representatives, clusters.where(~F.col("is_duplicate"))
    ).select("row.*")


def _compute_sketches(
    docs: DataFrame, forest: PathForest, shingle_words: int
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = compute_shingle_sets(batch["text"], shingle_words)
        has_words = offsets[1:] > offsets[:-1]
        return [
            batch["key"],
            has_words,
            pc.binary_length(batch["text"]),
            *forest.sketch(shingles, offsets),
        ]

    schema = f"key {KEY_TYPE}, has_words boolean, n_bytes int, set_digest binary, roots array<int>, sketch binary"
    return map_text_batches(select_keyed_texts(docs), sketch_batch, schema)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per shingle set, keyed by its first document. ``load`` is its contribution to block size."""
    load = F.least(
        F.greatest("n_bytes", F.lit(BLOCK_BYTES // BLOCK_SETS)), F.lit(BLOCK_BYTES)
    ).alias("load")
    return (
        sketches.where("has_words")
        .groupBy("set_digest")
        .agg(
            F.min(F.struct("key", load, "roots", "sketch")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("set_digest", "copies", "first.*")
    )


def _split_recursively(
    shingle_sets: DataFrame, forest: PathForest, config: SimilarityConfig, keep: Stage
) -> DataFrame:
    """Split buckets recursively and return ``key``, ``bucket`` and ``n_blocks`` for leaf buckets with multiple sets."""
    assignments = shingle_sets.select(
        "key", "load", F.posexplode("roots").alias("node", "token")
    )
    assignments = assignments.select(
        "key", "load", "node", F.xxhash64("node", "token").alias("bucket")
    )
    children = F.expr(
        f"array({', '.join(f'array({str(nodes)[1:-1]})' for nodes in forest.children)})"
    )
    leaves = []
    for level in range(1, config.depth + 1):
        is_leaf = (F.count("*") <= config.small_bucket) | F.lit(level == config.depth)
        if level > 1:
            is_leaf |= _is_sampled_pair_similar(len(forest.children), config.threshold)
        buckets = assignments.groupBy("bucket").agg(
            F.count("*").alias("n_sets"),
            F.ceil(F.sum("load") / BLOCK_BYTES).alias("n_blocks"),
            is_leaf.alias("final"),
        )
        buckets = keep(buckets.where(F.col("n_sets") > 1).drop("n_sets"))
        members = lookup(assignments, buckets, ["bucket"], "inner")
        leaves.append(members.where("final").select("key", "bucket", "n_blocks"))
        if buckets.where(~F.col("final")).isEmpty():
            break
        members_to_split = members.where(~F.col("final"))
        if level == 1:
            members_to_split = members_to_split.join(
                shingle_sets.select("key", "sketch"), "key"
            )
        assignments = members_to_split.select(
            "key",
            "load",
            "sketch",
            "bucket",
            F.explode(children[F.col("node")]).alias("node"),
        )
        assignments = keep(
            assignments.withColumn(
                "bucket",
                F.xxhash64("bucket", "node", F.expr("substring(sketch, node + 1, 1)")),
            )
        )
    return reduce(DataFrame.union, leaves)


def _is_sampled_pair_similar(sketch_bytes: int, threshold: float) -> Column:
    """Build an aggregate expression that tests whether two random sets in a bucket have similar sketches.

    Splitting cannot separate linked sets and would only replicate them across more buckets. A mixed bucket
    stops splitting with probability equal to its fraction of similar pairs, so the expected number of
    brute-force comparisons equals the number of such pairs.
    """
    sample_hash = F.xxhash64("bucket", "key")
    left_sketch = F.min_by("sketch", sample_hash)
    right_sketch = F.max_by("sketch", sample_hash)
    positions = F.sequence(F.lit(1), F.lit(sketch_bytes))
    matching_positions = F.filter(
        positions,
        lambda pos: F.substring(left_sketch, pos, 1)
        == F.substring(right_sketch, pos, 1),
    )
    return F.size(matching_positions) >= threshold * sketch_bytes


def _enrich_bucket_members(leaves: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return one row per set and bucket, with the set's sketch and its buckets with lower ids (``lower_buckets``)."""
    return (
        leaves.groupBy("key")
        .agg(F.collect_list(F.struct("bucket", "n_blocks")).alias("leaves"))
        .join(shingle_sets, "key")
        .select(
            "key",
            "copies",
            "load",
            "sketch",
            F.col("leaves.bucket").alias("lower_buckets"),
            F.inline("leaves"),
        )
        .withColumn(
            "lower_buckets",
            F.filter("lower_buckets", lambda bucket: bucket < F.col("bucket")),
        )
    )


def _cluster_with_link_counts(
    members: DataFrame, compare: CompareFn, keep: Stage
) -> DataFrame:
    """Return each linked set's ``key``, cluster ``root`` and number of ``links`` to documents."""
    n_blocks = F.col("n_blocks")
    links = compare(
        _assign_tiles(members, _hash_to_block(n_blocks), F.lit(0), n_blocks - 1)
    )
    roots = connected_components(links.select("key", "anchor"), keep).toDF(
        "key", "root"
    )
    return roots.join(links.groupBy("key").agg(F.sum("links").alias("links")), "key")


def _cluster_without_link_counts(
    members: DataFrame, compare: CompareFn, keep: Stage
) -> DataFrame:
    """Compute the same clusters without link counts, skipping pairs already in their bucket's largest cluster."""
    n_blocks = F.col("n_blocks")
    n_outside = F.col("n_outside")
    block = _hash_to_block(n_blocks)
    roots = connected_components(
        compare(_assign_tiles(members, block, block, block)).select("key", "anchor"),
        keep,
    )
    if not (large_bucket_members := members.where(n_blocks > 1)).isEmpty():
        large_bucket_members = large_bucket_members.join(
            roots.toDF("key", "root"), "key", "left"
        )
        large_bucket_members = keep(
            large_bucket_members.withColumn("root", F.coalesce("root", "key"))
        )
        multi_cluster_buckets = keep(
            large_bucket_members.groupBy("bucket", "root")
            .agg(F.sum("load").alias("load"))
            .groupBy("bucket")
            .agg(
                F.max_by("root", F.struct("load", "root")).alias("largest"),
                F.ceil((F.sum("load") - F.max("load")) / BLOCK_BYTES).alias(
                    "n_outside"
                ),
            )
            .where(n_outside > 0)
        )
        # Assign sets outside the largest cluster to the first blocks, and only build tiles involving those blocks.
        in_largest_cluster = F.col("root") == F.col("largest")
        block = F.when(in_largest_cluster, n_outside + block).otherwise(
            _hash_to_block(n_outside)
        )
        last_block = n_outside - 1 + F.when(in_largest_cluster, 0).otherwise(n_blocks)
        extra_links = compare(
            _assign_tiles(
                lookup(
                    large_bucket_members, multi_cluster_buckets, ["bucket"], "inner"
                ),
                block,
                F.lit(0),
                last_block,
            )
        )
        if not extra_links.isEmpty():
            roots = connected_components(
                roots.union(extra_links.select("key", "anchor")), keep
            )
    return roots.toDF("key", "root").withColumn("links", F.lit(0))


def _hash_to_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("key", "bucket"), n_blocks)


def _assign_tiles(
    members: DataFrame, block: Column, first_block: Column, last_block: Column
) -> DataFrame:
    """Replicate each set to every ``tile`` that pairs its ``block`` with one from ``first_block`` to ``last_block``."""
    replicated = members.withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(first_block, last_block))
    )
    tile = F.struct(
        "bucket",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    )
    member = F.struct("block", "key", "copies", "lower_buckets")
    return replicated.select(tile.alias("tile"), member.alias("member"), "sketch")


def _group_by_tile(members: DataFrame, payload_column: str) -> DataFrame:
    """Collect members into one row per tile. Each tile contains at most two blocks."""
    return members.groupBy("tile").agg(
        F.sort_array(F.collect_list(F.struct("member", payload_column))).alias(
            "members"
        )
    )


def _screen_candidates(tiles: DataFrame, forest: PathForest) -> DataFrame:
    """Prefilter by sketch and return the ``tile`` and ``member`` of each set that needs an exact comparison."""
    blocks = F.col("members.member.block")
    lower_buckets = F.col("members.member.lower_buckets")
    has_both_blocks = (F.array_min(blocks) == F.col("tile.low")) & (
        F.array_max(blocks) == F.col("tile.high")
    )
    all_share_lower_bucket = (
        F.size(F.aggregate(lower_buckets, lower_buckets[0], F.array_intersect)) > 0
    )
    grouped_tiles = _group_by_tile(tiles, "sketch").where(
        has_both_blocks & ~all_share_lower_bucket
    )
    min_agreement = forest.min_agreement
    return map_batches(
        grouped_tiles,
        lambda batches: (screen_tiles(batch, min_agreement) for batch in batches),
        tiles.select("tile", "member").schema.simpleString(),
    )


def _verify_candidates(
    candidates: DataFrame,
    docs: DataFrame,
    keys: DataFrame,
    config: SimilarityConfig,
    keep: Stage,
) -> DataFrame:
    """Return the links confirmed by ``verify_tiles``. Only the texts of ``candidates`` are fetched and shuffled."""
    candidates = candidates.withColumn("key", F.col("member.key"))
    candidate_keys = keep(candidates.select("key").distinct())
    texts = lookup(
        select_keyed_texts(docs), candidate_keys, ["key"], "left_semi", row_keys=keys
    ).dropDuplicates(["key"])
    return map_batches(
        _group_by_tile(candidates.join(texts, "key"), "text"),
        lambda batches: (
            verify_tiles(batch, config.threshold, config.shingle_words)
            for batch in batches
        ),
        f"key {KEY_TYPE}, anchor {KEY_TYPE}, links bigint",
    )
