"""Detect documents that contain benchmark items, so that models are not evaluated on their training data.

The benchmark is indexed into Wu-Manber tables, which are broadcast to avoid shuffling the corpus.
A benchmark larger than ``BLOCK_BYTES`` is split into blocks of that size, with one corpus scan per block.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesieve.llm.arrays import to_list_array, merge_spans, concat_ranges
from tablesieve.llm.batches import (
    Columns,
    map_text_batches,
    ship_package,
    iter_text_slices,
)
from tablesieve.llm.documents import KEY_TYPE, drop_documents, select_keyed_texts
from tablesieve.llm.prefix_sums import add_exclusive_prefix_sums
from tablesieve.llm.words import ALPHANUMERIC, Words
from tablesieve.llm.wu_manber import PatternTable
from tablesieve.operators.joins import ROW_OVERHEAD_BYTES, lookup, measure_size_bytes
from tablesieve.sources.scratch import stage

# A block's pattern tables use about 20x as much memory as its text.
BLOCK_BYTES = 8 * 2**20


class BenchmarkIndex:
    """Index of benchmark n-grams, with one table per length so that short items do not limit every shift distance."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC)
        self._item_ids = items["item_id"].combine_chunks()
        self._item_offsets = words.offsets
        lengths = np.minimum(words.counts, window)
        self._tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            length_mask = lengths == length
            starts = concat_ranges(
                words.offsets[:-1][length_mask], words.counts[length_mask] - length + 1
            )
            self._tables.append(PatternTable.build(words, starts, length))

    def match(self, texts: pa.Array) -> Columns:
        """Return the word count, matched word positions and matching item ids for each text."""
        words = Words.of(texts, ALPHANUMERIC)
        n_items = max(len(self._item_ids), 1)
        starts, stops, text_item_pairs = ([np.zeros(0, np.int64)] for _ in range(3))
        for table in self._tables:
            for match_starts, patterns in table.search(words):
                starts.append(match_starts)
                stops.append(match_starts + table.length)
                text_idx, pattern_idx = np.unique(
                    [
                        np.searchsorted(words.offsets, match_starts, "right") - 1,
                        patterns,
                    ],
                    axis=1,
                )
                n_occurrences = (
                    table.offsets[pattern_idx + 1] - table.offsets[pattern_idx]
                )
                positions = table.places[
                    concat_ranges(table.offsets[pattern_idx], n_occurrences)
                ]
                matched_items = (
                    np.searchsorted(self._item_offsets, positions, "right") - 1
                )
                text_item_pairs.append(
                    np.unique(
                        np.repeat(text_idx, n_occurrences) * n_items + matched_items
                    )
                )

        starts, stops = merge_spans(np.concatenate(starts), np.concatenate(stops))
        hits = concat_ranges(starts, stops - starts)
        hit_offsets = np.searchsorted(hits, words.offsets)
        text_idx, item_idx = np.divmod(
            np.unique(np.concatenate(text_item_pairs)), n_items
        )
        return [
            words.counts,
            to_list_array(
                hits - np.repeat(words.offsets[:-1], np.diff(hit_offsets)), hit_offsets
            ),
            to_list_array(
                self._item_ids.take(item_idx),
                np.searchsorted(text_idx, np.arange(len(texts) + 1)),
            ),
        ]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Return ``n_words``, ``hit_words`` (matched positions), ``item_ids`` and ``contaminated`` for each input row.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Every ``window``-word
    n-gram of an item is a search pattern; shorter items must match in full. Each word within a match is a hit.
    A document is contaminated if it has at least one hit and hits cover at least ``min_percent`` of its words.

    Null texts in either input have no words. ``item_ids`` are distinct and sorted as strings; items with a null
    id produce hits but are not listed. Duplicate rows get the same result, and an empty benchmark matches nothing.
    """
    matches, *other_matches = (
        _match_documents(docs, BenchmarkIndex(block, window))
        for block in _iter_benchmark_blocks(_select_benchmark_items(benchmark))
    )
    if other_matches:
        matches = _merge_matches(
            matches, reduce(DataFrame.union, other_matches), select_keyed_texts(docs)
        )
    n_hit = F.size("hit_words").cast("bigint")
    return matches.select(
        "key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "hit_words",
        F.sort_array(F.array_distinct(F.array_compact("item_ids"))).alias("item_ids"),
        _is_contaminated(n_hit, F.col("n_words"), min_percent).alias("contaminated"),
        "key",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns.

    If the benchmark fits in one block, this is a plain filter: a single corpus scan with no shuffle.
    """
    items = _select_benchmark_items(benchmark)
    if measure_size_bytes(items) > BLOCK_BYTES:
        return drop_documents(
            docs,
            find_contamination(docs, items, window, min_percent).where("contaminated"),
        )
    ship_package(docs.sparkSession)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(items.toArrow(), window)
    )

    @F.arrow_udf("boolean")
    def is_contaminated_udf(texts: pa.Array) -> pa.Array:
        flags = [np.zeros(0, np.bool_)]
        for batch in iter_text_slices([pa.record_batch({"text": texts})]):
            n_words, hit_words, _ = broadcast_index.value.match(batch["text"])
            flags.append(
                _is_contaminated(
                    np.array(hit_words.value_lengths(), np.int64), n_words, min_percent
                )
            )
        return pa.array(np.concatenate(flags))

    return docs.where(~is_contaminated_udf("text"))


def _is_contaminated[Counts: (Column, np.ndarray)](
    n_hit: Counts, n_words: Counts, min_percent: int
) -> Counts:
    return (n_hit > 0) & (100 * n_hit >= min_percent * n_words)


def _select_benchmark_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(F.col("item_id").cast("string"), "text")


def _iter_benchmark_blocks(items: DataFrame) -> Iterator[pa.Table]:
    """Yield all items in blocks that exceed ``BLOCK_BYTES`` by at most one item."""
    if measure_size_bytes(items) <= BLOCK_BYTES:
        yield items.toArrow()
        return
    item_bytes = F.octet_length(F.concat_ws("", "item_id", "text")) + ROW_OVERHEAD_BYTES
    items_with_offsets = add_exclusive_prefix_sums(
        items, [F.col("item_id"), F.col("text")], {"before": item_bytes}
    )
    items_with_offsets = stage(
        items_with_offsets.withColumn("block", F.floor(F.col("before") / BLOCK_BYTES))
    )
    for (block,) in items_with_offsets.select("block").distinct().collect():
        yield items_with_offsets.where(F.col("block") == block).toArrow()


def _match_documents(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    return map_text_batches(
        select_keyed_texts(docs),
        lambda batch: [batch["key"], *broadcast_index.value.match(batch["text"])],
        f"key {KEY_TYPE}, n_words bigint, hit_words array<int>, item_ids array<string>",
    )


def _merge_matches(
    matches: DataFrame, other_matches: DataFrame, keys: DataFrame
) -> DataFrame:
    """Merge the hits and item ids from other blocks into ``matches``. Only documents with hits are aggregated."""
    array_columns = ("hit_words", "item_ids")
    aggregations = [
        F.flatten(F.collect_set(name)).alias(f"more_{name}") for name in array_columns
    ]
    other_matches = stage(
        other_matches.where(F.size("hit_words") > 0).groupBy("key").agg(*aggregations)
    )
    merged_columns = [
        F.sort_array(F.array_union(name, F.coalesce(f"more_{name}", name))).alias(name)
        for name in array_columns
    ]
    return lookup(matches, other_matches, ["key"], row_keys=keys).select(
        "key", "n_words", *merged_columns
    )
