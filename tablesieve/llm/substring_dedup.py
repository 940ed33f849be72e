"""Remove passages that are exact or near duplicates of earlier passages in the corpus.

1. Compute a MinHash signature per band for every passage, using compact windows.
2. Pair each occurrence of a signature with its earliest occurrence (the origin), so the number of
   candidates grows linearly with the number of occurrences.
3. Verify candidates on their shingles, which are fetched per tile to avoid shuffling full texts.
4. A signature's earliest passage may not match the later ones, so use an inverted shingle index to search
   all earlier passages with that signature for the remaining matches. Signatures that share an origin tile
   are searched together, so a later tile is shuffled once for all of them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesieve.llm.arrays import (
    to_binary_array,
    iter_batch_bounds,
    changes,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    merge_spans,
    parent_indices,
    concat_ranges,
    to_offsets,
)
from tablesieve.llm.batches import (
    Columns,
    map_batches,
    map_text_batches,
    iter_text_slices,
)
from tablesieve.llm.documents import (
    KEY_TYPE,
    document_key,
    select_keyed_texts,
    deduplicate_by_key,
)
from tablesieve.llm.passage_candidates import (
    ALIGNED_SPAN_DTYPE,
    SHINGLES_PER_TILE,
    PassageHasher,
    find_candidates,
    materialize_step,
)
from tablesieve.llm.words import Words, mix_hash64
from tablesieve.operators.joins import lookup, measure_size_bytes
from tablesieve.sources.scratch import Stage, stage, staging

# Fraction of rows sampled to detect frequent signatures.
_SAMPLE_SHARE = 0.02

_COMPARED_AT_ONCE = 2**13

# Target block size when splitting the tiles paired with one origin. A task holds two blocks at a time.
_BLOCK_RUNS = 2**13

# Repetitive text has a run at almost every word. Tiles with more runs than this get extra weight when sizing blocks.
_RUNS_PER_TILE = 2**9

# Maximum total number of runs for bands decoded in the same batch.
_UNPACKED_RUNS = 2**18

# Maximum number of runs searched for origins at a time, regardless of how many runs a signature has.
_INDEXED_RUNS = 2**13

_DIGEST_BASE = 0x9E3779B97F4A7C15

# Each search pass shuffles every tile about once. This is the minimum shuffle budget per pass, in tiles.
_FEWEST_TILES_AT_ONCE = 2**17

_ORIGIN = ["origin_key", "origin_tile"]
_MATCHES = f"key {KEY_TYPE}, start int, stop int, origin_key {KEY_TYPE}, origin_start int, origin_stop int"


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for passage deduplication.

    A passage of ``min_words`` words duplicates an origin if the Jaccard similarity of their shingles is at least
    ``threshold``. It must start and end with shared shingles, which preserves the surrounding words. It may overlap
    the origin only on an exact match, since any passage is similar to itself shifted by one word. If it omits
    words, its boundary shingles are further apart in the origin, so the search for them is widened by ``slack``.
    No match can end just after an edit, which would leave up to ``shingle_words`` words at the edge of a near
    duplicate. Matches are therefore extended by up to that many words on each side, while they equal the origin's.

    A near duplicate with similarity s becomes a candidate with probability 1 - (1 - s ** band_hashes) ** bands,
    which is at least ``recall``. Longer passages get multiple chances to be detected.
    """

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    band_hashes: int = 2

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    @property
    def bands(self) -> int:
        """Minimum number of bands needed to reach the target recall at the threshold."""
        miss_probability = 1 - self.threshold**self.band_hashes
        return (
            math.ceil(math.log(1 - self.recall, miss_probability))
            if miss_probability
            else 1
        )

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def slack(self) -> int:
        """Number of shingles a passage can gain while still meeting the similarity threshold."""
        return math.floor(self.width / self.threshold) - self.width

    @property
    def reach(self) -> int:
        """Number of context shingles a comparison reads on each side of a passage."""
        return self.slack + self.shingle_words

    @property
    def margin(self) -> int:
        """Maximum distance from a passage's centre that a comparison can read, in shingles."""
        return self.width - 1 + self.reach

    @property
    def signer(self) -> PassageHasher:
        """Hasher that computes passage signatures for these settings."""
        return PassageHasher(
            self.shingle_words, self.width, self.bands, self.band_hashes
        )

    def tile_start(self, tile: np.ndarray) -> np.ndarray:
        """Return each tile's first shingle position, padded to cover every passage centred in the tile."""
        return np.maximum(tile * SHINGLES_PER_TILE - self.margin, 0)


class _Excerpts(NamedTuple):
    """Flat ``shingles`` split into rows by ``offsets``. ``zero`` is the index where each row's full text would start."""

    shingles: np.ndarray
    offsets: np.ndarray
    zero: np.ndarray

    @classmethod
    def of(cls, shingles: pa.Array, starts: np.ndarray) -> "_Excerpts":
        content, offsets = flatten_bytes(shingles)
        return cls(content.view(np.uint32), offsets // 4, offsets[:-1] // 4 - starts)

    def at(
        self, row: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingles at ``positions`` for each ``row``, and a mask of those within the row's bounds."""
        in_bounds = (positions >= self.offsets[row, None]) & (
            positions < self.offsets[row + 1, None]
        )
        return self.shingles.take(positions, mode="clip"), in_bounds

    def digests(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each shingle range without copying the ranges."""
        powers = np.full(len(self.shingles), _DIGEST_BASE, np.uint64).cumprod()
        prefix_sums = np.zeros(len(powers) + 1, np.uint64)
        np.cumsum(self.shingles * powers, out=prefix_sums[1:])
        return (prefix_sums[starts + sizes] - prefix_sums[starts]) * powers[::-1][
            starts
        ]


class _Runs(NamedTuple):
    """Runs of ``size`` consecutive passages that share a ``signature``, starting at ``first`` in a tile ``row``."""

    signature: np.ndarray
    row: np.ndarray
    first: np.ndarray
    size: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "_Runs":
        return _Runs(*(column[selection] for column in self))

    def places(self, tiles: _Excerpts) -> np.ndarray:
        """Return the start position in ``tiles`` of every passage in every run."""
        return concat_ranges(tiles.zero[self.row] + self.first, self.size)

    def around(
        self, tiles: _Excerpts, config: PassageDedupConfig
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each run's shingle range in ``tiles``, including comparison context."""
        starts = tiles.zero[self.row] + np.maximum(self.first - config.reach, 0)
        stops = tiles.zero[self.row] + self.first + self.size + config.margin
        return starts, np.minimum(stops, tiles.offsets[self.row + 1]) - starts

    def are_open(self, tiles: _Excerpts, is_pending: np.ndarray) -> np.ndarray:
        """Return a mask of the runs that contain a pending passage."""
        pending = np.append(np.flatnonzero(is_pending), len(is_pending))
        starts = tiles.zero[self.row] + self.first
        return pending[np.searchsorted(pending, starts)] < starts + self.size


def remove_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return one row per input row, with the zero-based ``removed`` word spans and the remaining ``text``.

    The earliest occurrence is kept, ordered by ``doc_id`` (nulls first) and then by position in the text.
    ``n_shared_words`` counts the words in both duplicates and their origins. Words are split on whitespace and
    compared after ASCII lowercasing. Null, empty and short texts are unchanged. Duplicate rows are treated as one
    document and get the same result. Empty input produces empty output.
    """
    spans = find_repeated_passages(docs, config)
    schema = (
        "doc_id bigint, n_words bigint, n_shared_words bigint, n_removed_words bigint, "
        "removed array<struct<start: bigint, stop: bigint>>, text string"
    )
    return map_text_batches(
        lookup(select_keyed_texts(docs), spans, ["key"]),
        _remove_duplicate_spans,
        schema,
    )


def find_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return the ``key`` and word ``spans`` (start, stop, is_repeat) of each document with shared passages."""
    texts = deduplicate_by_key(_with_compact_keys(docs))
    with staging(docs.sparkSession) as keep:
        candidates = find_candidates(texts, config.signer, _SAMPLE_SHARE, keep)
        tiles = materialize_step(
            _compute_tile_shingles(candidates, texts, config, keep), keep
        )
        matches = materialize_step(_verify_candidates(candidates, tiles, config), keep)
        matches = reduce(
            DataFrame.union,
            _find_remaining_matches(candidates, tiles, matches, config, keep),
            matches,
        )
        keys = texts.select("key", "key.doc_id", "text").select(
            "key", document_key().alias("whole_key")
        )
        spans = _group_spans_by_document(matches, config.min_words).join(
            keys.hint("merge"), "key"
        )
        return materialize_step(
            spans.select(F.col("whole_key").alias("key"), "spans"), stage
        )


def _with_compact_keys(docs: DataFrame) -> DataFrame:
    """Key texts like ``select_keyed_texts``, but use a digest of 0 where ``doc_id`` is unique, to save space."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    duplicate_ids = stage(texts.groupBy("doc_id").count().where(F.col("count") > 1))
    digest = F.lit(0).cast("bigint")
    if size_bytes := measure_size_bytes(duplicate_ids):
        texts = lookup(texts, duplicate_ids, ["doc_id"], table_bytes=size_bytes)
        digest = F.when(
            F.isnull("doc_id") | F.isnotnull("count"), document_key()["digest"]
        ).otherwise(digest)
    return texts.select(F.struct("doc_id", digest.alias("digest")).alias("key"), "text")


def _compute_tile_shingles(
    candidates: DataFrame, texts: DataFrame, config: PassageDedupConfig, keep: Stage
) -> DataFrame:
    """Return ``key``, ``tile``, ``is_later``, ``is_origin`` and 32-bit ``shingles`` for each tile in a candidate pair."""

    def extract_tiles(rows: pa.RecordBatch) -> Columns:
        shingles, offsets = Words.of(rows["text"]).ngrams(config.shingle_words)
        tile_structs, bounds = flatten_lists(rows["tiles"])
        tiles, *side_flags = tile_structs.flatten()
        tiles = tiles.to_numpy()
        doc_idx = parent_indices(np.diff(bounds))
        starts = offsets[doc_idx] + config.tile_start(tiles)
        sizes = (
            np.minimum(
                offsets[doc_idx] + (tiles + 1) * SHINGLES_PER_TILE + config.margin,
                offsets[doc_idx + 1],
            )
            - starts
        )
        content = to_binary_array(
            shingles.astype(np.uint32)[concat_ranges(starts, sizes)], to_offsets(sizes)
        )
        return [rows["key"].take(doc_idx), tiles, *side_flags, content]

    required_tiles = keep(
        candidates.selectExpr(
            "stack(2, key, tile, true, origin_key, origin_tile, false) AS (key, tile, later)"
        )
        .groupBy("key", "tile")
        .agg(
            F.max("later").alias("is_later"), F.max(~F.col("later")).alias("is_origin")
        )
        .groupBy("key")
        .agg(F.collect_list(F.struct("tile", "is_later", "is_origin")).alias("tiles"))
    )
    schema = f"key {KEY_TYPE}, tile bigint, is_later boolean, is_origin boolean, shingles binary"
    return map_text_batches(
        lookup(texts, required_tiles, ["key"], "inner"), extract_tiles, schema
    )


def _split_join_sides(tiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the later tiles and the origin tiles, with the origin columns prefixed by ``origin_``."""
    later_tiles, origin_tiles = (
        tiles.where(side).select("key", "tile", "shingles")
        for side in ("is_later", "is_origin")
    )
    return later_tiles, origin_tiles.toDF(*_ORIGIN, "origin_shingles")


def _verify_candidates(
    candidates: DataFrame, tiles: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Return the word spans that match the earliest passage of one of their signatures."""
    later_tiles, origin_tiles = _split_join_sides(tiles)
    pairs = lookup(
        candidates.drop("runs"), origin_tiles, _ORIGIN, "inner", table_bytes=math.inf
    )
    pairs = pairs.withColumn("same_text", F.col("key") == F.col("origin_key"))
    pairs = pairs.join(later_tiles.hint("merge"), ["key", "tile"])
    return map_text_batches(
        pairs, lambda rows: _verify_slice(rows, config), _MATCHES, "shingles"
    )


def _verify_slice(rows: pa.RecordBatch, config: PassageDedupConfig) -> Columns:
    aligned_spans, row = _decode_records(rows["stretches"], ALIGNED_SPAN_DTYPE)
    query_tiles = _Excerpts.of(
        rows["shingles"], config.tile_start(rows["tile"].to_numpy())
    )
    origin_tiles = _Excerpts.of(
        rows["origin_shingles"], config.tile_start(rows["origin_tile"].to_numpy())
    )

    diagonals, diagonal_idx = np.unique(
        row << 32 | aligned_spans["shift"].astype(np.uint32), return_inverse=True
    )
    pair_ids = concat_ranges(
        diagonal_idx << 32 | aligned_spans["first"],
        aligned_spans["stop"] - aligned_spans["first"],
    )
    row, start = diagonals[pair_ids >> 32] >> 32, pair_ids.astype(np.int32)
    query_pos = query_tiles.zero[row] + start
    origin_pos = (
        origin_tiles.zero[row] + start + diagonals[pair_ids >> 32].astype(np.int32)
    )
    origin_pos = origin_pos.clip(
        origin_tiles.offsets[row], origin_tiles.offsets[row + 1] - config.width
    )
    same_text = rows["same_text"].to_numpy(zero_copy_only=False)[row]
    is_match, spans = _compare_passages(
        query_tiles, row, query_pos, origin_tiles, row, origin_pos, same_text, config
    )

    first_pairs, (query_spans, origin_spans) = _merge_adjacent_matches(
        pair_ids[is_match], spans[is_match]
    )
    keys, origin_keys = (
        rows[name].take(row[is_match][first_pairs]) for name in ("key", "origin_key")
    )
    return [keys, *query_spans, origin_keys, *origin_spans]


def _decode_records(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into structured records and the row index of each record."""
    content, bounds = flatten_bytes(packed)
    return content.view(dtype), parent_indices(np.diff(bounds) // dtype.itemsize)


def _merge_adjacent_matches(
    positions: np.ndarray, spans: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge matches at consecutive ``positions``, returning each group's first pair index and both sides' bounds."""
    first_pairs = np.flatnonzero(changes(positions - np.arange(len(positions))))
    starts = np.minimum.reduceat(spans[:, :, 0], first_pairs)
    stops = np.maximum.reduceat(spans[:, :, 1], first_pairs)
    return first_pairs, np.stack([starts.T, stops.T], axis=1)


def _find_remaining_matches(
    candidates: DataFrame,
    tiles: DataFrame,
    matches: DataFrame,
    config: PassageDedupConfig,
    keep: Stage,
) -> Iterator[DataFrame]:
    """Yield matches between still-unmatched passages and any earlier passage with the same signature."""
    weight = F.greatest(
        F.length("runs") / (config.signer.tiled.itemsize * _RUNS_PER_TILE), F.lit(1)
    )
    tile_counts = keep(
        candidates.groupBy(_ORIGIN).agg(F.ceil(F.sum(weight)).alias("count"))
    )
    n_blocks = F.greatest(F.ceil(F.col("count") / _BLOCK_RUNS), F.lit(2))
    n_tiles, n_shuffled = tile_counts.agg(
        *(F.zeroifnull(F.sum(F.col("count") * factor)) for factor in (1, n_blocks - 1))
    ).first()
    n_passes = math.ceil(n_shuffled / max(1.25 * n_tiles, _FEWEST_TILES_AT_ONCE))

    later_tiles, origin_tiles = _split_join_sides(tiles)
    later_tiles = later_tiles.join(
        _group_matches_by_tile(matches, config).hint("merge"), ["key", "tile"], "left"
    )
    later_tiles = candidates.drop("stretches").join(
        later_tiles.hint("merge"), ["key", "tile"]
    )
    origin_tiles = origin_tiles.selectExpr(
        *_ORIGIN,
        "origin_key AS key",
        "origin_tile AS tile",
        "origin_shingles AS shingles",
    )

    # Split each origin's tiles into blocks and create one group per pair of blocks, with the origin sorted first.
    is_later = F.isnotnull("runs")
    block = F.col("block")
    assigned_blocks = F.when(
        is_later, F.array(F.pmod(F.xxhash64("key", "tile"), n_blocks))
    )
    other_block = (block + F.col("step")) % n_blocks
    group = F.xxhash64(
        *_ORIGIN,
        F.isnull("origin_key.doc_id"),
        F.least(block, other_block),
        F.greatest(block, other_block),
    )
    replicated_tiles = (
        later_tiles.unionByName(origin_tiles, allowMissingColumns=True)
        .join(F.broadcast(tile_counts.where(n_blocks > 2)), _ORIGIN, "left")
        .withColumn(
            "block",
            F.explode(assigned_blocks.otherwise(F.sequence(F.lit(0), n_blocks - 1))),
        )
        .withColumn("step", F.explode(F.sequence(F.lit(1), n_blocks - 1)))
        .where(is_later | (block < other_block))
        .select(group.alias("group"), "key", "tile", "runs", "matched", "shingles")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in _rebatch_by_group(iter_text_slices(batches, "shingles")):
            yield from _search_tiles(rows, config)

    for pass_idx in range(n_passes):
        grouped = (
            replicated_tiles.where(F.pmod("group", F.lit(n_passes)) == pass_idx)
            .repartition("group")
            .sortWithinPartitions("group", is_later, "key", "tile")
            .withColumn("text", F.xxhash64("key", F.isnull("key.doc_id")))
        )
        yield materialize_step(map_batches(grouped, search_partition, _MATCHES), keep)


def _group_matches_by_tile(matches: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Collect, per ``key`` and ``tile``, the ``matched`` word spans that may contain the tile's passages."""
    tile_bounds = (
        F.floor(position / SHINGLES_PER_TILE)
        for position in (F.col("start"), F.col("stop") - config.shingle_words)
    )
    spans = matches.withColumn("tile", F.explode(F.sequence(*tile_bounds)))
    return spans.groupBy("key", "tile").agg(
        F.collect_set(F.struct("start", "stop")).alias("matched")
    )


def _flag_pending_passages(
    rows: pa.RecordBatch,
    tiles: _Excerpts,
    group: np.ndarray,
    config: PassageDedupConfig,
) -> np.ndarray:
    """Flag the start positions of pending passages: unmatched ones that could still match within their group.

    A passage is ruled out if it starts or ends with a previously unseen shingle, or contains too many of them.
    """
    sizes = np.diff(tiles.offsets)
    width = config.width
    shingle_keys = (group << 32).repeat(sizes) | tiles.shingles
    order = np.argsort(shingle_keys, kind="stable")
    key_starts = np.flatnonzero(changes(shingle_keys[order]))
    del shingle_keys
    # Adjacent tiles overlap, so identify occurrences by their position in the full text.
    positions = (
        (np.cumsum(changes(rows["text"].to_numpy())) << 32) - tiles.zero
    ).repeat(sizes)[order]
    positions += order
    is_new = np.ones(len(order) + width - 1, np.bool_)
    is_new[order] = positions == positions[key_starts].repeat(
        np.diff(key_starts, append=len(order))
    )
    del positions, order

    n_new = to_offsets(is_new)
    is_pending = n_new[width:] - n_new[:-width] <= width * (1 - config.threshold) + 1e-9
    is_pending &= ~is_new[: len(is_pending)] & ~is_new[width - 1 :]

    spans, bounds = flatten_lists(rows["matched"])
    row, (start, stop) = parent_indices(np.diff(bounds)), (
        field.to_numpy() for field in spans.flatten()
    )
    matched_bounds = tiles.zero[row] + [start, stop - config.min_words + 1]
    starts, stops = merge_spans(
        *matched_bounds.clip(tiles.offsets[row], tiles.offsets[row + 1])
    )
    is_pending[concat_ranges(starts, stops - starts)] = False
    return is_pending


def _search_tiles(
    rows: pa.RecordBatch, config: PassageDedupConfig
) -> Iterator[Columns]:
    """Yield matches for the pending passages in complete tile groups, batching by band and then by signature."""
    is_origin = changes(rows["group"].to_numpy())
    group = np.cumsum(is_origin) - 1
    origin_rows = np.flatnonzero(is_origin)[group]
    tiles = _Excerpts.of(rows["shingles"], config.tile_start(rows["tile"].to_numpy()))
    is_pending = _flag_pending_passages(rows, tiles, group, config)

    run_bands = flatten_bytes(rows["runs"])[0].view(config.signer.tiled)["band"]
    band_sizes = np.array(
        [np.count_nonzero(run_bands == band) for band in range(config.bands)]
    )
    for start, stop in iter_batch_bounds(band_sizes, _UNPACKED_RUNS):
        runs = _select_pending_runs(
            rows,
            np.flatnonzero((run_bands >= start) & (run_bands < stop)),
            origin_rows,
            tiles,
            is_pending,
            config,
        )
        runs = _without_twins(runs, tiles, is_pending, config)
        bounds = np.append(np.flatnonzero(changes(runs.signature)), len(runs.row))
        for low, high in iter_batch_bounds(np.diff(bounds), _INDEXED_RUNS // 4):
            yield from _search_in_chunks(
                rows,
                runs.take(slice(bounds[low], bounds[high])),
                tiles,
                is_pending,
                config,
            )


def _select_pending_runs(
    rows: pa.RecordBatch,
    run_indices: np.ndarray,
    origin_rows: np.ndarray,
    tiles: _Excerpts,
    is_pending: np.ndarray,
    config: PassageDedupConfig,
) -> _Runs:
    """Return the runs at ``run_indices`` whose signature has a pending passage, sorted by signature and position.

    Each signature's earliest run is prepended. ``origin_rows`` maps each row to the row containing those runs.
    """
    run_dtype = config.signer.tiled
    tile = rows["tile"].to_numpy().astype(np.int32)
    content, bounds = flatten_bytes(rows["runs"])
    run_pairs = content.view(run_dtype).take(run_indices)
    row = parent_indices(
        np.diff(np.searchsorted(run_indices, bounds // run_dtype.itemsize))
    )

    def decode_extent(
        tile: np.ndarray, run: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            tile * SHINGLES_PER_TILE + run["centre"] + run["first"],
            run["last"].astype(np.int32) - run["first"] + 1,
        )

    signature = (
        origin_rows[row] * config.bands + run_pairs["band"]
    ) << 32 | decode_extent(tile[origin_rows][row], run_pairs["origin"])[0]
    runs = _Runs(signature, row, *decode_extent(tile[row], run_pairs["own"]))
    pending_idx = np.flatnonzero(runs.are_open(tiles, is_pending))
    first_idx = pending_idx[np.unique(signature[pending_idx], return_index=True)[1]]
    origin_runs = _Runs(
        signature[first_idx],
        origin_rows[row[first_idx]],
        *decode_extent(
            tile[origin_rows[row[first_idx]]], run_pairs["origin"][first_idx]
        ),
    )
    is_selected = np.isin(signature, origin_runs.signature)
    runs = _Runs(
        *(
            np.append(origin_col, later_col[is_selected])
            for origin_col, later_col in zip(origin_runs, runs, strict=True)
        )
    )
    return runs.take(np.lexsort([runs.first, runs.row, runs.signature]))


def _without_twins(
    runs: _Runs, tiles: _Excerpts, is_pending: np.ndarray, config: PassageDedupConfig
) -> _Runs:
    """Drop runs that have no pending passage and duplicate an earlier run, including its context shingles.

    Any passage that matches such a run also matches the earlier one, and only the earliest match is needed.
    """
    starts, sizes = runs.around(tiles, config)
    digests = tiles.digests(starts, sizes)
    for field in (
        runs.signature,
        np.minimum(runs.first, config.reach),
        runs.size,
        sizes,
    ):
        digests = mix_hash64(digests) + field.astype(np.uint64)
    keep_mask = runs.are_open(tiles, is_pending)
    keep_mask[np.unique(digests, return_index=True)[1]] = True
    return runs.take(keep_mask)


def _search_in_chunks(
    rows: pa.RecordBatch,
    runs: _Runs,
    tiles: _Excerpts,
    is_pending: np.ndarray,
    config: PassageDedupConfig,
) -> Iterator[Columns]:
    """Search each chunk of runs for origins of its own pending passages, then of those in later chunks."""
    is_pending = is_pending.copy()
    n_runs = len(runs.row)
    pending_idx = np.arange(n_runs)
    for start in range(0, n_runs, _INDEXED_RUNS):
        chunk = np.arange(start, min(start + _INDEXED_RUNS, n_runs))
        yield from _search_runs(
            rows, runs.take(chunk), len(chunk), tiles, is_pending, config
        )
        pending_idx = pending_idx[pending_idx > chunk[-1]]
        if not len(pending_idx):
            return
        is_pending[runs.take(chunk).places(tiles)] = False
        pending_idx = pending_idx[runs.take(pending_idx).are_open(tiles, is_pending)]
        for offset in range(0, len(pending_idx), _INDEXED_RUNS):
            combined_runs = runs.take(
                np.append(chunk, pending_idx[offset : offset + _INDEXED_RUNS])
            )
            yield from _search_runs(
                rows, combined_runs, len(chunk), tiles, is_pending, config
            )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``group`` so that no group is split across batches."""
    buffer: list[pa.RecordBatch] = []
    for rows in batches:
        group = rows["group"].to_numpy()
        last_group_start = np.searchsorted(group, group[-1])
        if last_group_start or (buffer and buffer[0]["group"][0].as_py() != group[0]):
            yield pa.concat_batches([*buffer, rows.slice(0, last_group_start)])
            buffer = []
        buffer.append(rows.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)


class _Index(NamedTuple):
    """Inverted index from each (group, shingle) to a sorted posting list of the ``rows`` that contain it.

    ``entry`` maps an excerpt position to its row's posting, which has ``n_earlier`` postings before it in the list.
    ``inner_entry`` points into a second list, of rows with the shingle inside a passage rather than only in its
    context. Only those rows can count it as shared, and they are often few even among many near duplicates.
    """

    rows: np.ndarray
    n_earlier: np.ndarray
    entry: np.ndarray
    inner_entry: np.ndarray

    @classmethod
    def of(
        cls, excerpts: _Excerpts, group: np.ndarray, is_inner: np.ndarray
    ) -> "_Index":
        row = parent_indices(np.diff(excerpts.offsets)).astype(np.int32)
        shingle_keys = group[row] << 32 | excerpts.shingles
        order = np.argsort(shingle_keys, kind="stable")
        size = len(order)
        order = np.append(order, order[is_inner[order]])
        row = row[order]
        is_list_start = changes(shingle_keys[order])
        is_list_start[size] = True
        is_new_entry = is_list_start | changes(row)
        entry, inner_entry = np.zeros((2, size), np.int32)
        entry[order[:size]], inner_entry[order[size:]] = np.split(
            np.cumsum(is_new_entry, dtype=np.int32) - 1, [size]
        )
        entry_ids = np.arange(np.count_nonzero(is_new_entry), dtype=np.int32)
        return cls(
            row[is_new_entry],
            entry_ids - np.maximum.accumulate(entry_ids * is_list_start[is_new_entry]),
            entry,
            inner_entry,
        )

    def probes(
        self,
        query_pos: np.ndarray,
        min_distinct: np.ndarray,
        config: PassageDedupConfig,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return passage indices and entries to probe. Every origin of a passage precedes one of its entries.

        An origin with at least ``min_distinct`` distinct shingles must contain both boundary shingles and can miss
        at most some number k of the passage's shingles. It is enough to probe either the rarer boundary shingle
        or the k + 1 rarest shingles (prefix filtering), so use whichever has the shorter posting lists.
        """
        windows = sliding_window_view(self.inner_entry, config.width)[query_pos]
        head = self.entry[query_pos]
        tail = self.entry[query_pos + config.width - 1]
        boundary_entry = np.where(
            self.n_earlier[head] <= self.n_earlier[tail], head, tail
        )
        windows.sort()
        is_distinct = np.diff(windows, prepend=-1) != 0
        n_distinct = is_distinct.sum(axis=1)
        threshold = config.threshold
        min_overlap = np.ceil(
            threshold
            * np.maximum(n_distinct, (n_distinct + min_distinct) / (1 + threshold))
            - 1e-9
        )
        costs = np.where(is_distinct, self.n_earlier[windows], len(self.rows)).astype(
            np.int64
        )
        by_cost = np.sort(costs << 32 | windows)
        in_prefix = np.arange(config.width) <= (n_distinct - min_overlap)[:, None]
        use_boundary = self.n_earlier[boundary_entry] <= (by_cost >> 32).sum(
            axis=1, where=in_prefix
        )
        in_prefix[use_boundary] = False
        passage_idx = np.append(np.flatnonzero(use_boundary), np.nonzero(in_prefix)[0])
        return passage_idx, np.append(
            boundary_entry[use_boundary], by_cost[in_prefix].astype(np.int32)
        )


def _search_runs(
    rows: pa.RecordBatch,
    runs: _Runs,
    n_origins: int,
    tiles: _Excerpts,
    is_pending: np.ndarray,
    config: PassageDedupConfig,
) -> Iterator[Columns]:
    """Find each pending passage's earliest match with the same signature, and clear it in ``is_pending`` if found.

    Only the first ``n_origins`` runs are considered as origins.
    """
    doc_hashes = rows["text"].to_numpy()[runs.row]
    sizes = runs.size
    width = config.width
    keys = rows["key"].take(runs.row)
    is_group_start = changes(runs.signature)
    group, (starts, lengths) = np.cumsum(is_group_start) - 1, runs.around(tiles, config)
    offsets = to_offsets(lengths)
    tile_shifts = starts - offsets[:-1]
    excerpts = _Excerpts(
        tiles.shingles[concat_ranges(starts, lengths)],
        offsets,
        tiles.zero[runs.row] - tile_shifts,
    )
    no_match = offsets[n_origins]
    run_starts = excerpts.zero + runs.first
    is_inner = np.zeros(offsets[-1], np.bool_)
    is_inner[concat_ranges(run_starts, sizes + width - 1)] = True
    index = _Index.of(excerpts, group, is_inner)
    n_repeated = sizes + width - 1 - np.bincount(index.rows[index.entry.max() + 1 :])
    min_distinct = width - np.maximum.reduceat(
        n_repeated, np.flatnonzero(is_group_start)
    )

    pending_pos = concat_ranges(run_starts, sizes)[is_pending[runs.places(tiles)]]
    is_seen = (index.n_earlier > 0)[index.entry]
    pending_pos = pending_pos[is_seen[pending_pos] & is_seen[pending_pos + width - 1]]
    row_at = parent_indices(np.diff(excerpts.offsets))

    def compare(
        query_pos: np.ndarray, origin_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        query_row = row_at[query_pos]
        origin_row = row_at[origin_pos]
        return _compare_passages(
            excerpts,
            query_row,
            query_pos,
            excerpts,
            origin_row,
            origin_pos,
            doc_hashes[query_row] == doc_hashes[origin_row],
            config,
        )

    def has_min_overlap(query_pos: np.ndarray, origin_run: np.ndarray) -> np.ndarray:
        """Check whether ``origin_run`` as a whole shares enough shingles with the query passage to allow a match."""
        run_offsets = np.minimum(
            np.arange(sizes[origin_run].max() + width - 1),
            sizes[origin_run, None] + width - 2,
        )
        query_shingles = sliding_window_view(excerpts.shingles, width)[query_pos]
        origin_shingles = excerpts.shingles[run_starts[origin_run, None] + run_offsets]
        n_distinct = _count_distinct(query_shingles)
        n_shared = (
            n_distinct
            + _count_distinct(origin_shingles)
            - _count_distinct(np.hstack([query_shingles, origin_shingles]))
        )
        return (
            n_shared
            / np.maximum(
                n_distinct, n_distinct + min_distinct[group[origin_run]] - n_shared
            )
            >= config.threshold
        )

    for batch_start in range(0, len(pending_pos), _COMPARED_AT_ONCE):
        query_pos = pending_pos[batch_start : batch_start + _COMPARED_AT_ONCE]
        passage_idx, stop = index.probes(
            query_pos, min_distinct[group[row_at[query_pos]]], config
        )
        entry = stop - index.n_earlier[stop]
        earliest_match = np.full(len(query_pos), no_match)
        stride = 1
        # Scan posting lists in doubling strides and stop at the first match, so heavily duplicated passages stay cheap.
        while (
            is_active := (entry < stop)
            & (run_starts[index.rows[entry]] < earliest_match[passage_idx])
        ).any():
            passage_idx = passage_idx[is_active]
            entry = entry[is_active]
            stop = stop[is_active]
            counts = np.minimum(stop - entry, stride)
            for batch in (
                slice(*bounds)
                for bounds in iter_batch_bounds(counts, _COMPARED_AT_ONCE)
            ):
                query_idx, origin_run = (
                    passage_idx[batch].repeat(counts[batch]),
                    index.rows[concat_ranges(entry[batch], counts[batch])],
                )
                is_candidate = has_min_overlap(query_pos[query_idx], origin_run)
                query_idx, origin_run = (
                    query_idx[is_candidate],
                    origin_run[is_candidate],
                )
                query_idx, origin_pos = query_idx.repeat(
                    sizes[origin_run]
                ), concat_ranges(run_starts[origin_run], sizes[origin_run])
                is_match, _ = compare(query_pos[query_idx], origin_pos)
                np.minimum.at(earliest_match, query_idx[is_match], origin_pos[is_match])
            entry, stride = entry + counts, 2 * stride

        query_pos, origin_pos = (
            query_pos[earliest_match < no_match],
            earliest_match[earliest_match < no_match],
        )
        is_pending[query_pos + tile_shifts[row_at[query_pos]]] = False
        first_pairs, (query_spans, origin_spans) = _merge_adjacent_matches(
            (query_pos - origin_pos) << 32 | query_pos,
            compare(query_pos, origin_pos)[1],
        )
        yield [
            keys.take(row_at[query_pos[first_pairs]]),
            *query_spans,
            keys.take(row_at[origin_pos[first_pairs]]),
            *origin_spans,
        ]


def _count_distinct(shingles: np.ndarray) -> np.ndarray:
    """Count the distinct shingles in each row. Sorts each row in place."""
    shingles.sort()
    return 1 + np.count_nonzero(shingles[:, 1:] != shingles[:, :-1], axis=1)


def _compare_passages(
    queries: _Excerpts,
    query_row: np.ndarray,
    query_pos: np.ndarray,
    origins: _Excerpts,
    origin_row: np.ndarray,
    origin_pos: np.ndarray,
    same_text: np.ndarray,
    config: PassageDedupConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Check pairwise whether the passages at ``query_pos`` duplicate those at ``origin_pos``.

    Return a match mask and, for each pair, the (start, stop) word spans of the query and the origin.
    """

    def count_extension(
        pair_idx: np.ndarray,
        query_end: np.ndarray,
        origin_end: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        query_shingles, in_query = queries.at(
            query_row[pair_idx], query_end[:, None] + steps
        )
        origin_shingles, in_origin = origins.at(
            origin_row[pair_idx], origin_end[:, None] + steps
        )
        return (
            ((query_shingles == origin_shingles) & in_query & in_origin)
            .cumprod(axis=1)
            .sum(axis=1)
        )

    width = config.width
    query_start = query_pos - queries.zero[query_row]
    origin_start = origin_pos - origins.zero[origin_row]
    overlaps = same_text & (query_start - origin_start < config.min_words)
    min_pos = origins.offsets[origin_row]
    max_pos = origins.offsets[origin_row + 1] - 1
    # End the slack window before the query passage, where its first shingle would always match itself.
    same_text_limit = origins.zero[origin_row] + query_start - config.shingle_words
    max_pos = np.where(same_text, np.minimum(max_pos, same_text_limit), max_pos)
    slack_steps = np.arange(1, config.slack + 1)
    extension_steps = np.arange(1, config.shingle_words + 1)
    search_offsets = np.append(
        np.arange(width), np.column_stack([-slack_steps, width - 1 + slack_steps])
    )

    query_windows, origin_windows = (
        sliding_window_view(side.shingles, width) for side in (queries, origins)
    )
    is_match = np.empty(len(query_pos), np.bool_)
    spans = np.column_stack([query_start, origin_start])[:, :, None] + [
        0,
        config.min_words,
    ]
    for batch_start in range(0, len(query_pos), _COMPARED_AT_ONCE):
        batch = slice(batch_start, batch_start + _COMPARED_AT_ONCE)
        query_shingles, origin_shingles = (
            query_windows[query_pos[batch]],
            origin_windows[origin_pos[batch]],
        )
        is_match[batch] = (query_shingles == origin_shingles).all(axis=1)
        fuzzy_idx = np.flatnonzero(~is_match[batch] & ~overlaps[batch])
        union_sizes = _count_distinct(
            np.hstack([query_shingles[fuzzy_idx], origin_shingles[fuzzy_idx]])
        )
        is_candidate = width / union_sizes >= config.threshold
        fuzzy_idx = fuzzy_idx[is_candidate]
        union_sizes = union_sizes[is_candidate]
        n_shared = (
            _count_distinct(query_shingles[fuzzy_idx])
            + _count_distinct(origin_shingles[fuzzy_idx])
            - union_sizes
        )
        fuzzy_idx = fuzzy_idx[n_shared / union_sizes >= config.threshold]

        pair_idx = batch_start + fuzzy_idx
        context = origins.shingles[
            (origin_pos[pair_idx, None] + search_offsets).clip(
                min_pos[pair_idx, None], max_pos[pair_idx, None]
            )
        ]
        is_boundary = np.stack(
            [
                context == query_shingles[fuzzy_idx, :1],
                context == query_shingles[fuzzy_idx, -1:],
            ]
        )
        is_match[pair_idx] = is_boundary.any(axis=2).all(axis=0)
        head, tail = boundaries = search_offsets[is_boundary.argmax(axis=2)]
        n_before = count_extension(
            pair_idx, query_pos[pair_idx], origin_pos[pair_idx] + head, -extension_steps
        )
        n_after = count_extension(
            pair_idx,
            query_pos[pair_idx] + width - 1,
            origin_pos[pair_idx] + tail,
            extension_steps,
        )
        spans[pair_idx, 0] += np.column_stack([-n_before, n_after])
        boundaries = np.vstack([boundaries, head - n_before, tail + n_after])
        spans[pair_idx, 1] += np.column_stack(
            [
                boundaries.min(axis=0, initial=0),
                (boundaries - width + 1).max(axis=0, initial=0),
            ]
        )
    return is_match & ~(same_text & (origin_start >= query_start)), spans


def _group_spans_by_document(matches: DataFrame, min_words: int) -> DataFrame:
    """Collect the duplicate and origin spans of all matches per document.

    Spans that start in the same ``min_words``-sized bucket overlap, so they are merged before being collected.
    This keeps each document's span list small, regardless of how often it is duplicated.
    """
    unpivot_expr = (
        "stack(2, key, start, stop, true, origin_key, origin_start, origin_stop, false)"
    )
    return (
        matches.selectExpr(f"{unpivot_expr} AS (key, start, stop, is_repeat)")
        .groupBy("key", F.floor(F.col("start") / min_words), "is_repeat")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "stop", "is_repeat")).alias("spans"))
    )


def _remove_duplicate_spans(rows: pa.RecordBatch) -> Columns:
    """Count the words in the spans, and remove each duplicate span along with its trailing whitespace."""
    words = Words.of(rows["text"])
    spans, bounds = flatten_lists(rows["spans"])
    starts, stops, is_repeat = (
        field.to_numpy(zero_copy_only=False) for field in spans.flatten()
    )
    doc_idx = parent_indices(np.diff(bounds))
    starts, stops = words.offsets[doc_idx] + starts, np.minimum(
        words.offsets[doc_idx] + stops, words.offsets[doc_idx + 1]
    )

    def merge_selected(selection: np.ndarray | slice) -> tuple[np.ndarray, ...]:
        span_starts, span_stops = merge_spans(starts[selection], stops[selection])
        offsets = np.searchsorted(span_starts, words.offsets)
        return (
            span_starts,
            span_stops,
            offsets,
            np.diff(to_offsets(span_stops - span_starts)[offsets]),
        )

    n_shared = merge_selected(slice(None))[-1]
    span_starts, span_stops, offsets, n_removed = merge_selected(is_repeat)
    doc_idx = parent_indices(np.diff(offsets))
    removed = pa.StructArray.from_arrays(
        [span_starts - words.offsets[doc_idx], span_stops - words.offsets[doc_idx]],
        ["start", "stop"],
    )

    content, text_offsets = flatten_bytes(rows["text"])
    word_starts = np.append(words.edges[::2], len(words.content))
    byte_starts, byte_stops = (
        np.minimum(word_starts[word_idx] - doc_idx - 1, text_offsets[doc_idx + 1])
        for word_idx in (span_starts, span_stops)
    )
    content = np.delete(content, concat_ranges(byte_starts, byte_stops - byte_starts))
    remaining_texts = to_binary_array(
        content, text_offsets - to_offsets(byte_stops - byte_starts)[offsets]
    ).cast(pa.string())
    texts = pc.if_else(rows["text"].is_valid(), remaining_texts, None)
    return [
        rows["key"].field("doc_id"),
        words.counts,
        n_shared,
        n_removed,
        to_list_array(removed, offsets),
        texts,
    ]
