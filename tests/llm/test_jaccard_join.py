import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tablesieve.llm.components import connected_components
from tablesieve.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tablesieve.llm.path_forest import PathForest, compute_shingle_sets
from tablesieve.sources.readers import create_local_dataframe
from tablesieve.sources.scratch import staging
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    replace_words,
    lowercase_ascii,
    prose,
    table,
    split_words,
)


def make_synthetic_rows():
    rng = random.Random(0)
    original = prose("original", 150)
    passage = prose("passage", 60)
    near_duplicates = [
        replace_words(original, *rng.sample(range(150), rng.randint(0, 3)))
        for _ in range(70)
    ]
    partial_overlaps = [f"{prose(i, 40)} {passage}" for i in range(50)]
    chain = [
        replace_words(prose("chain", 100), *range(10, 10 + 10 * n_edits, 10))
        for n_edits in range(6)
    ]
    at_threshold = [
        prose("edge", 44),
        prose("edge", 54),
        prose("under", 44),
        prose("under", 55),
    ]
    short_texts = ["One two", "one  TWO", "two one", None, ""]
    texts = (
        near_duplicates
        + partial_overlaps
        + chain
        + at_threshold
        + short_texts
        + [original] * 5
    )
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (950, prose("no id", 61))]


def brute_force_clusters(rows):
    """Compare all pairs and return each row's (doc_id, class_id, n_links) and the row indices in its cluster."""
    texts = [split_words(lowercase_ascii(row[1])) for row in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in texts
    ]
    clusters = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            link_counts[i], link_counts[j], merged = (
                link_counts[i] + 1,
                link_counts[j] + 1,
                clusters[i] | clusters[j],
            )
            for member in merged:
                clusters[member] = merged
    cluster_ids = [
        min(
            (rows[i][0] for i in cluster),
            key=lambda doc_id: (doc_id is not None, doc_id),
        )
        for cluster in clusters
    ]
    return [
        (row[0], cluster_id, count)
        for row, cluster_id, count in zip(rows, cluster_ids, link_counts, strict=True)
    ], clusters


def test_clusters_and_link_counts_match_brute_force(spark):
    rows = make_synthetic_rows()
    actual = (
        cluster_near_duplicates(table(spark, rows))
        .select("doc_id", "class_id", "n_links")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(brute_force_clusters(rows)[0])


def test_finds_all_links_with_deep_splits_small_blocks_and_shuffle_joins(
    spark, monkeypatch
):
    monkeypatch.setattr("tablesieve.llm.jaccard_join.BLOCK_SETS", 3)
    monkeypatch.setattr("tablesieve.operators.joins.BROADCAST_BYTES", -1)
    rows = make_synthetic_rows()
    clusters_df = cluster_near_duplicates(
        table(spark, rows), SimilarityConfig(small_bucket=2, recall=0.999999, depth=3)
    )
    assert sort_rows(
        clusters_df.select("doc_id", "class_id", "n_links").collect()
    ) == sort_rows(brute_force_clusters(rows)[0])


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark, monkeypatch):
    monkeypatch.setattr("tablesieve.llm.jaccard_join.BLOCK_SETS", 1)
    rows = make_synthetic_rows()
    docs_df = table(spark, rows)
    assignments, clusters = brute_force_clusters(rows)
    deduplicated = drop_near_duplicates(docs_df).collect()
    assert set(deduplicated) <= set(docs_df.collect())
    assert sort_rows((row.doc_id,) for row in deduplicated) == sort_rows(
        (assignments[i][1],) for i in {min(cluster) for cluster in clusters}
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(table(spark, [])).collect() == []


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_path_forest_meets_target_recall_at_similarity_threshold(recall):
    forest = PathForest.grow(0.8, recall, depth=5, seed=0)
    texts = pa.array(
        [prose(seed, n_words) for seed in range(1500) for n_words in (44, 54)]
    )
    sketches = np.array(
        [
            list(sketch)
            for sketch in forest.sketch(*compute_shingle_sets(texts, 5))[-1].to_pylist()
        ]
    )
    matches = sketches[::2] == sketches[1::2]

    def has_matching_path(nodes):
        return (
            np.any(
                [
                    matches[:, node] & has_matching_path(forest.children[node])
                    for node in nodes
                ],
                axis=0,
            )
            if nodes
            else True
        )

    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert (
        has_matching_path(forest.roots) & (matches.sum(axis=1) >= forest.min_agreement)
    ).mean() >= recall


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(0).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(199, leaf) for leaf in range(100, 199)],
        (500, 500),
    ]
    with staging(spark) as materialize:
        roots = dict(
            connected_components(
                create_local_dataframe(spark, edges, "a int, b int"), materialize
            ).collect()
        )
    assert roots == dict.fromkeys(range(24), 0) | dict.fromkeys(range(100, 200), 100)
