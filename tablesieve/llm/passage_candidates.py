"""Link each run of passages to the earliest run with the same signature, and group the links by text tile."""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesieve.llm.arrays import to_binary_array, changes, merge_spans, concat_ranges
from tablesieve.llm.batches import Columns, map_batches, iter_text_slices
from tablesieve.llm.compact_windows import compute_band_signatures
from tablesieve.llm.documents import KEY_TYPE
from tablesieve.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    buffer_records,
    map_buckets,
    pack_records,
)
from tablesieve.llm.words import Words, mix_hash64
from tablesieve.sources.scratch import Stage, release_shuffles, staging

SHINGLES_PER_TILE = 256

# A span of passages starting in [``first``, ``stop``), whose origins are offset by ``shift``.
ALIGNED_SPAN_DTYPE = np.dtype(
    [("first", np.int32), ("stop", np.int32), ("shift", np.int32)]
)

# Shuffle a few bands at a time, so the signatures of all bands are never on disk at once.
_BANDS_PER_BATCH = 4

# Use one signature bucket per this many bytes of text, so bucket size does not grow with the corpus.
_BUCKET_TEXT_BYTES = 2**22
_MIN_BUCKETS = 256

# Hot signatures are detected in a sample of the rows, and the most frequent are salted to reduce skew.
_HOT_SAMPLE_ROWS = 4
_MAX_HOT_SIGNATURES = 100_000
_RUNS_PER_SALT = 2**13


class PassageHasher(NamedTuple):
    """Computes signatures for passages of ``width`` shingles and defines the record dtypes for their runs."""

    shingle_words: int
    width: int
    bands: int
    band_hashes: int

    @property
    def place(self) -> np.dtype:
        """Dtype of a run's location: document key and ``first`` and ``last`` passage starts, relative to ``centre``.

        The field order is the sort order that determines which run is the earliest.
        """
        return np.dtype(
            [
                ("has_id", "?"),
                ("doc_id", "i8"),
                ("digest", "i8"),
                ("centre", "i4"),
                *self._ends,
            ]
        )

    @property
    def signed(self) -> np.dtype:
        """Dtype of a run with its signature. A replica can be the origin of other runs, but gets no origin itself."""
        return np.dtype(
            [("signature", "i8"), self._band, ("is_copy", "?"), ("own", self.place)]
        )

    @property
    def tied(self) -> np.dtype:
        """Dtype of a link from a run to the earliest with its signature. Band and origin identify that signature."""
        return np.dtype([self._band, ("own", self.place), ("origin", self.place)])

    @property
    def tiled(self) -> np.dtype:
        """Compact form of ``tied`` for a known tile pair, with centres relative to their tiles."""
        location_fields = [
            ("centre", np.min_scalar_type(SHINGLES_PER_TILE - 1)),
            *self._ends,
        ]
        return np.dtype(
            [self._band, ("own", location_fields), ("origin", location_fields)]
        )

    @property
    def _band(self) -> tuple[str, np.dtype]:
        return "band", np.min_scalar_type(self.bands)

    @property
    def _ends(self) -> list[tuple[str, np.dtype]]:
        return [(name, np.min_scalar_type(-self.width)) for name in ("first", "last")]

    def sign(
        self, batches: Iterator[pa.RecordBatch], bands: Sequence[int]
    ) -> Iterator[np.ndarray]:
        """Yield arrays of ``signed`` runs for batches with ``key`` and ``text`` columns."""
        for batch in iter_text_slices(batches):
            shingles, offsets = Words.of(batch["text"]).ngrams(self.shingle_words)
            doc_id, digest = batch["key"].flatten()
            keys = np.zeros(len(batch), self.signed)
            for name, values in {
                "has_id": doc_id.is_valid(),
                "doc_id": doc_id.fill_null(0),
                "digest": digest,
            }.items():
                keys["own"][name] = values.to_numpy(zero_copy_only=False)
            for band in bands:
                seeds = range(band * self.band_hashes, (band + 1) * self.band_hashes)
                signatures, (first, last, centre) = compute_band_signatures(
                    shingles, offsets, self.width, seeds
                )
                text_indices = np.searchsorted(offsets, centre, "right") - 1
                runs = keys.take(text_indices)
                runs["signature"], runs["band"], locations = (
                    signatures.view(np.int64),
                    band,
                    runs["own"],
                )
                locations["centre"], locations["first"], locations["last"] = (
                    centre - offsets[text_indices],
                    first - centre,
                    last - centre,
                )
                yield runs


def materialize_step(df: DataFrame, keep: Stage) -> DataFrame:
    """Materialize ``df`` with ``keep`` and release its upstream shuffle files to free disk space."""
    staged_df = keep(df)
    # Spark holds a reference to the last executed plan, so run a cheap action before releasing its shuffles.
    staged_df.isEmpty()
    release_shuffles(df.sparkSession)
    return staged_df


def find_candidates(
    texts: DataFrame, hasher: PassageHasher, sample_fraction: float, keep: Stage
) -> DataFrame:
    """Return the ``tiled`` ``runs`` and the spans they cover (``stretches``) for each (tile, origin tile) pair.

    The texts are sampled to detect skew, which affects partitioning but not the result.
    """
    text_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    n_buckets = max(math.ceil(text_bytes / _BUCKET_TEXT_BYTES), _MIN_BUCKETS)
    hot_signatures, counts = _find_frequent_signatures(
        texts.sample(sample_fraction, seed=0), hasher
    )
    salt_counts = np.minimum(
        2 + counts // (sample_fraction * _RUNS_PER_SALT), n_buckets
    ).astype(np.int64)

    def compute_signatures(bands: Sequence[int]) -> DataFrame:
        def hash_and_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for runs in buffer_records(hasher.sign(batches, bands)):
                yield _partition_by_signature(
                    runs, hot_signatures, salt_counts, n_buckets
                )

        return map_batches(texts, hash_and_partition, PACKED_RECORDS_SCHEMA)

    def link_runs(buckets: Iterator[np.ndarray]) -> Iterator[Columns]:
        for links in buffer_records(
            _link_to_earliest_run(runs, hasher) for runs in buckets
        ):
            yield pack_records(links, _document_hash(links["own"]) % n_buckets)

    schema = f"key {KEY_TYPE}, tile bigint, origin_key {KEY_TYPE}, origin_tile bigint, runs binary, stretches binary"
    with staging(texts.sparkSession) as temp_stage:
        band_batches = batched(range(hasher.bands), _BANDS_PER_BATCH)
        link_dfs = [
            materialize_step(
                map_buckets(
                    compute_signatures(bands),
                    hasher.signed,
                    link_runs,
                    PACKED_RECORDS_SCHEMA,
                ),
                temp_stage,
            )
            for bands in band_batches
        ]
        all_links = reduce(DataFrame.union, link_dfs)
        tile_pairs = map_buckets(
            all_links,
            hasher.tied,
            lambda buckets: (_group_by_tile_pair(links, hasher) for links in buckets),
            schema,
        )
        return materialize_step(tile_pairs, keep)


def _find_frequent_signatures(
    sample: DataFrame, hasher: PassageHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent signatures, sorted by value, and their run counts."""

    def iter_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            [runs["signature"].copy()]
            for runs in hasher.sign(batches, range(hasher.bands))
        )

    counts = (
        map_batches(sample, iter_signatures, "signature bigint")
        .groupBy("signature")
        .count()
    )
    hot_signatures = (
        counts.where(F.col("count") >= _HOT_SAMPLE_ROWS)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_SIGNATURES)
    )
    return tuple(
        np.array(sorted(hot_signatures.collect()), np.int64).reshape(-1, 2).T.copy()
    )


def _document_hash(locations: np.ndarray) -> np.ndarray:
    return mix_hash64((locations["doc_id"] ^ locations["digest"]).view(np.uint64)).view(
        np.int64
    )


def _find_earliest_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given runs sorted by signature, return the index of each signature's earliest run and each run's group ID."""
    is_group_start = changes(runs["signature"])
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    is_earliest = np.ones(len(runs), np.bool_)
    for name in runs["own"].dtype.names:
        values = np.where(is_earliest, runs["own"][name], np.int64(2**63 - 1))
        is_earliest &= values == np.minimum.reduceat(values, group_starts)[group_ids]
    earliest_indices = np.flatnonzero(is_earliest)
    return earliest_indices[changes(group_ids[earliest_indices])], group_ids


def _partition_by_signature(
    runs: np.ndarray,
    hot_signatures: np.ndarray,
    salt_counts: np.ndarray,
    n_buckets: int,
) -> Columns:
    """Pack runs by signature, salting hot signatures and replicating their earliest run to each salted bucket."""
    bucket_ids = runs["signature"] % n_buckets
    if not len(hot_signatures):
        return pack_records(runs, bucket_ids)
    signature_indices = np.searchsorted(hot_signatures, runs["signature"])
    hot_run_indices = np.flatnonzero(
        hot_signatures.take(signature_indices, mode="clip") == runs["signature"]
    )
    hot_run_indices = hot_run_indices[np.argsort(signature_indices[hot_run_indices])]
    hot_runs = runs.take(hot_run_indices)
    earliest_indices = hot_run_indices[_find_earliest_runs(hot_runs)[0]]
    n_replicas = salt_counts[signature_indices[earliest_indices]]
    replicas = runs.take(earliest_indices.repeat(n_replicas))
    replica_buckets = concat_ranges(bucket_ids[earliest_indices], n_replicas)
    replicas["is_copy"] = True
    bucket_ids[hot_run_indices] += (
        _document_hash(hot_runs["own"])
        % salt_counts[signature_indices[hot_run_indices]]
    )
    return pack_records(
        np.concatenate([runs, replicas]),
        np.append(bucket_ids, replica_buckets) % n_buckets,
    )


def _link_to_earliest_run(runs: np.ndarray, hasher: PassageHasher) -> np.ndarray:
    """Return ``tied`` records linking each later run in a bucket to the earliest run with the same signature."""
    order = np.argsort(runs["signature"])
    is_group_start = changes(runs["signature"][order])
    runs = runs.take(order[~(is_group_start & np.append(is_group_start[1:], True))])
    earliest_indices, group_ids = _find_earliest_runs(runs)
    locations = runs["own"]
    origins = runs["own"].take(earliest_indices[group_ids])
    later_indices = np.flatnonzero((locations != origins) & ~runs["is_copy"])
    links = np.empty(len(later_indices), hasher.tied)
    links["band"], links["own"], links["origin"] = (
        runs["band"][later_indices],
        locations.take(later_indices),
        origins.take(later_indices),
    )
    return links


def _group_by_tile_pair(links: np.ndarray, hasher: PassageHasher) -> Columns:
    """Group links into one row per (tile, origin tile) pair."""
    sides = ("own", "origin")
    key_fields = ("has_id", "doc_id", "digest")
    sort_keys = [links[side][name].copy() for side in sides for name in key_fields]
    sort_keys += [links[side]["centre"] // SHINGLES_PER_TILE for side in sides]
    order = np.lexsort(sort_keys)
    links, is_group_start = links.take(order), np.any(
        [changes(sort_key[order]) for sort_key in sort_keys], axis=0
    )
    group_starts = np.flatnonzero(is_group_start)
    pair_ids = np.cumsum(is_group_start) - 1

    columns = []
    runs = np.empty(len(links), hasher.tiled)
    runs["band"] = links["band"]
    for side in sides:
        doc_locs = links[side]
        tile_locs = runs[side]
        first_locs = links[side][group_starts]
        tile_locs["centre"], tile_locs["first"], tile_locs["last"] = (
            doc_locs["centre"] % SHINGLES_PER_TILE,
            doc_locs["first"],
            doc_locs["last"],
        )
        key = [
            pa.array(first_locs["doc_id"].copy(), mask=~first_locs["has_id"]),
            first_locs["digest"].copy(),
        ]
        columns += [
            pa.StructArray.from_arrays(key, ["doc_id", "digest"]),
            first_locs["centre"] // SHINGLES_PER_TILE,
        ]

    # Runs with the same tile pair and shift lie on one diagonal. Merge them so no passage is compared twice.
    locations = links["own"]
    shift = links["origin"]["centre"] - links["own"]["centre"]
    diagonals, diagonal = np.unique(
        pair_ids << 32 | shift.astype(np.uint32), return_inverse=True
    )
    centre = diagonal << 32 | locations["centre"]
    starts, stops = merge_spans(
        centre + locations["first"], centre + locations["last"] + 1
    )
    diagonal = diagonals[starts >> 32]
    spans = np.empty(len(starts), ALIGNED_SPAN_DTYPE)
    spans["first"], spans["stop"], spans["shift"] = starts, stops, diagonal
    offsets = np.searchsorted(diagonal >> 32, np.arange(len(group_starts) + 1))
    return [
        *columns,
        to_binary_array(runs, np.append(group_starts, len(runs))),
        to_binary_array(spans, offsets),
    ]
