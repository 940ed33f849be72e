"""Select documents that resemble a target corpus (Xie et al., "Data selection for language models via
importance resampling", 2023).

The target and raw corpora are each modelled as a distribution over hashed unigrams and bigrams, counted
over all their documents. A document's importance weight is its target-to-raw likelihood ratio. Adding
Gumbel noise to the log weights and taking the top k samples k documents without replacement, in
proportion to their weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesieve.llm.arrays import parent_indices
from tablesieve.llm.batches import (
    Columns,
    map_batches,
    map_text_batches,
    iter_text_slices,
)
from tablesieve.llm.documents import KEY_TYPE, select_keyed_texts, deterministic_uniform
from tablesieve.llm.prefix_sums import add_exclusive_prefix_sums
from tablesieve.llm.words import Words
from tablesieve.session import run_concurrently
from tablesieve.sources.scratch import stage

NGRAM_WIDTHS = (1, 2)


@dataclass(frozen=True)
class ImportanceModel:
    """The target-to-raw log probability ratio of each hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        raw: DataFrame,
        buckets: int = 2**16,
        smoothing: float = 10,
    ) -> "ImportanceModel":
        """Fit the model on n-gram counts from the ``text`` column of both DataFrames.

        The target model has a prior of ``smoothing`` pseudocounts per bucket, distributed like the raw text.
        Buckets with few observations therefore stay neutral, and an empty target weights all documents equally.
        """
        target_counts, raw_counts = run_concurrently(
            raw.sparkSession,
            lambda: count_ngrams(target, buckets),
            lambda: count_ngrams(raw, buckets),
        )
        raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
        prior = smoothing * buckets
        return cls(
            np.log((target_counts / raw_probs + prior) / (target_counts.sum() + prior))
        )

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return ``key``, ``n_words`` and ``log_weight`` for each row. Texts without words have a log weight of 0."""
        broadcast_log_ratios = docs.sparkSession.sparkContext.broadcast(self.log_ratios)

        def compute_log_weights(batch: pa.RecordBatch) -> Columns:
            words = Words.of(batch["text"])
            log_ratios = broadcast_log_ratios.value
            log_weights = np.zeros(batch.num_rows)
            for features, offsets in _hash_ngram_features(words, len(log_ratios)):
                log_weights += np.bincount(
                    parent_indices(np.diff(offsets)),
                    log_ratios[features],
                    batch.num_rows,
                )
            return [batch["key"], words.counts, log_weights]

        return map_text_batches(
            select_keyed_texts(docs),
            compute_log_weights,
            f"key {KEY_TYPE}, n_words bigint, log_weight double",
        )


def count_ngrams(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts. Each task emits at most one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(buckets, np.int64)
        for batch in iter_text_slices(batches):
            for features, _ in _hash_ngram_features(Words.of(batch["text"]), buckets):
                counts += np.bincount(features, minlength=buckets)
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_batches(
        docs.select("text"), count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def resample(
    docs: DataFrame, model: ImportanceModel, k: int, seed: int = 0
) -> DataFrame:
    """Return the ``log_weight``, 1-based sampling ``rank`` and ``selected`` flag for each input row.

    Null and empty texts rank last and are never selected, so the sample may have fewer than ``k`` rows. The
    noise is derived from a document hash, so reruns are reproducible. Duplicate rows get consecutive ranks,
    and empty input yields empty output.
    """
    return gumbel_top_k(stage(model.weigh(docs)), k, seed)


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Sample from the output of ``ImportanceModel.weigh``. Ranking is range-partitioned, so it scales to large ``k``."""
    has_words = F.col("n_words") > 0
    noise = -F.log(-F.log(deterministic_uniform(F.lit(seed), "key")))
    perturbed = weights.withColumn(
        "draw", F.when(has_words, F.col("log_weight") + noise)
    )
    ranked = add_exclusive_prefix_sums(
        perturbed, [F.desc_nulls_last("draw"), F.col("key")], {"ahead": F.lit(1)}
    )
    return ranked.select(
        "key.doc_id",
        "n_words",
        "log_weight",
        (F.col("ahead") + 1).alias("rank"),
        (has_words & (F.col("ahead") < k)).alias("selected"),
        "key",
    )


def _hash_ngram_features(
    words: Words, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram bucket indices and per-text offsets for each n-gram width."""
    for width in NGRAM_WIDTHS:
        hashes, offsets = words.ngrams(width)
        yield ((hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64), offsets
