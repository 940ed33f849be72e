"""Shuffling many small NumPy records as compressed parcels, since a row of its own would triple each one's size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablesieve.llm.arrays import changes
from tablesieve.llm.batches import Columns, map_batches, iter_text_slices

PACKED_RECORDS_SCHEMA = "bucket int, size int, parcel binary"

# A task gathers about this many bytes of records before it deals them into parcels.
_BUFFER_BYTES = 2**24


def buffer_records(pieces: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """The records of all pieces, in arrays that are large enough to fill many parcels."""
    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += piece.nbytes
        if size >= _BUFFER_BYTES:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


def pack_records(records: np.ndarray, bucket: np.ndarray) -> Columns:
    """One row of ``PARCELS`` per bucket. Like bytes of all records are put together, where they compress best."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    cells = records.view(np.uint8).reshape(-1, records.itemsize)
    codec = pa.Codec("zstd")
    bounds = np.append(np.flatnonzero(changes(bucket[order])), len(order))
    planes = (
        cells.take(order[low:high], axis=0).T.tobytes()
        for low, high in pairwise(bounds)
    )
    return [
        bucket[order[bounds[:-1]]],
        np.diff(bounds),
        [codec.compress(content, asbytes=True) for content in planes],
    ]


def map_buckets(
    parcels: DataFrame,
    record: np.dtype,
    work: Callable[[Iterator[np.ndarray]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Shuffle the parcels, and give ``work`` all records of one bucket after another."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        codec = pa.Codec("zstd")
        slices = iter_text_slices(batches, "parcel")
        rows = (
            row
            for batch in slices
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for _, bucket in groupby(rows, itemgetter(0)):
            contents = (
                codec.decompress(parcel, size * record.itemsize)
                for _, size, parcel in bucket
            )
            planes = np.hstack(
                [
                    np.frombuffer(content, np.uint8).reshape(record.itemsize, -1)
                    for content in contents
                ]
            )
            yield planes.T.flatten().view(record)

    grouped = parcels.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(grouped, lambda batches: work(unpack(batches)), schema)
