import math
import random

import pytest
from pyspark.sql import functions as F

from tablesieve.llm.importance import (
    ImportanceModel,
    count_ngrams,
    gumbel_top_k,
    resample,
)
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, table, split_words


def make_number_sequence(seed: int, step: int) -> str:
    """Return an ascending or descending token sequence. Both directions share a vocabulary and differ only in bigrams."""
    start = random.Random(seed).randrange(50)
    return " ".join(f"w{(start + step * i) % 50}" for i in range(40))


def test_selects_documents_similar_to_target_regardless_of_partitioning(spark):
    rows = [(i, make_number_sequence(i, 1 if i % 3 else -1)) for i in range(150)]
    target_df = table(
        spark, [(i, make_number_sequence(1000 + i, 1)) for i in range(100)]
    )
    model = ImportanceModel.fit(
        target_df, table(spark, rows), buckets=1024, smoothing=1
    )
    resampled = resample(table(spark, rows), model, 100).collect()
    assert {row.doc_id for row in resampled if row.selected} == {
        i for i in range(150) if i % 3
    }
    assert sort_rows(
        resample(table(spark, rows[::-1], partitions=1), model, 100).collect()
    ) == sort_rows(resampled)


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    key = F.struct(F.col("id").alias("doc_id")).alias("key")
    log_weight = (F.col("id") % 2 * math.log(3)).alias("log_weight")
    weights_df = spark.range(100_000).select(key, F.lit(1).alias("n_words"), log_weight)
    count, high_weight_fraction = (
        gumbel_top_k(weights_df, 2000)
        .where("selected")
        .agg(F.count("*"), F.avg(F.col("doc_id") % 2))
        .first()
    )
    assert (count, high_weight_fraction) == (2000, pytest.approx(0.75, abs=0.03))


def test_counts_all_unigrams_and_bigrams(spark):
    word_counts = [len(split_words(row[1])) for row in EDGE_CASE_ROWS]
    assert count_ngrams(table(spark, EDGE_CASE_ROWS), 1000).sum() == sum(
        count + max(count - 1, 0) for count in word_counts
    )


def test_ranks_edge_case_rows_with_empty_target(spark):
    docs_df = table(spark, EDGE_CASE_ROWS)
    empty_df = table(spark, [])
    resampled = resample(docs_df, ImportanceModel.fit(empty_df, docs_df), 100).collect()
    assert sorted(row.rank for row in resampled) == list(
        range(1, len(EDGE_CASE_ROWS) + 1)
    )
    assert {row.doc_id for row in resampled if not row.selected} == {900, 901, 902}
    assert {row.log_weight for row in resampled} == {0}
    assert (
        resample(empty_df, ImportanceModel.fit(empty_df, empty_df), 5).collect() == []
    )
