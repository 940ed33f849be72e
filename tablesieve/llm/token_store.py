"""Store a tokenised corpus as binary shards of Simple-8b blocks, which a trainer can read without Spark.

A store is a directory containing the shards and a Parquet ``manifest`` that lists them in order. A shard is a
sequence of little-endian 64-bit integers:

    packed words
    block word offsets (n_blocks + 1)     block token offsets (n_blocks + 1)
    document token offsets (n_docs + 1)   doc_ids (n_docs)     doc_id validity flags (n_docs, 1 if not null)
    n_blocks     n_docs     ``MAGIC``

Executors write each shard to a temporary file and rename it on completion. Shards only become part of the
store when Spark commits the manifest, which happens last, so failed or retried tasks are safe.
"""

import itertools
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesieve.llm import simple8b
from tablesieve.llm.arrays import (
    to_binary_array,
    iter_batch_bounds,
    to_list_array,
    to_offsets,
)
from tablesieve.llm.batches import Columns, map_batches, iter_text_slices
from tablesieve.llm.tokenizing import TextEncoder, shared_encoder
from tablesieve.sources.filesystem import Location
from tablesieve.sources.readers import read_parquet

MAGIC = b"SIMPLE8B"
SHARD_TOKENS = 2**28

_MANIFEST_NAME = "manifest"
_TEXT_SLICE_BYTES = 2**21
_DECODE_BATCH_TOKENS = 2**18


class _EncodedBatch(NamedTuple):
    doc_ids: pa.Array
    sizes: np.ndarray
    ids: np.ndarray


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int,
    by_word: bool = False,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write each document's untruncated token ids, followed by ``eos_token_id``, in ascending ``doc_id`` order.

    Null or empty text is written as ``eos_token_id`` alone. Null ``doc_id`` values sort first, ties are broken
    by text hash, and duplicate rows are kept. Empty input produces an empty store. See ``TextEncoder`` for
    ``by_word``. ``shard_tokens`` is a soft limit on tokens per shard. The directory must be new or empty.
    """
    spark = docs_df.sparkSession
    store = Location(spark, path)
    if store.names():
        raise FileExistsError(f"{path} is not empty")
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    uri = store.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = iter_text_slices(batches, slice_bytes=_TEXT_SLICE_BYTES)
        for shard_index, first_slice in enumerate(slices):
            encoder = shared_encoder(tokenizer_broadcast.value, by_word)
            file_name = (
                f"shard-{first_slice['range'][0].as_py():07d}-{shard_index:05d}.s8b"
            )
            encoded = (
                _encode_batch(batch, encoder, eos_token_id)
                for batch in itertools.chain([first_slice], slices)
            )
            n_documents, n_tokens = _write_shard(
                f"{uri}/{file_name}", encoded, shard_tokens
            )
            yield [[file_name], [n_documents], [n_tokens]]

    # Use the input partition id as the last sort key, so heavily duplicated rows can be split across partitions.
    input_df = docs_df.select(
        F.col("doc_id").cast("bigint"), "text", F.spark_partition_id().alias("origin")
    )
    sorted_df = input_df.orderBy("doc_id", F.xxhash64("text"), "origin").withColumn(
        "range", F.spark_partition_id()
    )
    manifest_df = map_batches(
        sorted_df, write_partition, "file string, n_documents bigint, n_tokens bigint"
    )
    manifest_df.write.parquet((store / _MANIFEST_NAME).url)


def read_token_store(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary column of little-endian unsigned 32-bit integers if ``as_bytes`` is set.
    """
    store = Location(spark, path)
    uri = store.uri

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            start = shard["start"]
            for doc_ids, sizes, ids in _read_shard(f"{uri}/{shard['file']}"):
                offsets = to_offsets(sizes)
                ids_col = (
                    to_binary_array(ids.astype("<u4", copy=False), offsets)
                    if as_bytes
                    else to_list_array(ids, offsets)
                )
                yield [doc_ids, start + offsets[:-1], sizes, ids_col]
                start += len(ids)

    # The manifest has one row per shard, so this unpartitioned window stays small.
    manifest_df = read_parquet(spark, (store / _MANIFEST_NAME).url)
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    shards_df = manifest_df.select("file", start_offset.alias("start"))
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<bigint>'}"
    return map_batches(
        shards_df.repartition(max(manifest_df.count(), 1)), read_shards, schema
    )


def _encode_batch(
    batch: pa.RecordBatch, encoder: TextEncoder, eos_token_id: int
) -> _EncodedBatch:
    ids, offsets = encoder.encode(batch["text"])
    return _EncodedBatch(
        batch["doc_id"], np.diff(offsets) + 1, np.insert(ids, offsets[1:], eos_token_id)
    )


def _write_shard(
    uri: str, batches: Iterable[_EncodedBatch], shard_tokens: int
) -> tuple[int, int]:
    """Stream batches into one shard until it reaches ``shard_tokens``, and return its document and token counts."""
    filesystem, path = _open_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    index = []
    n_tokens = 0
    with filesystem.open_output_stream(temp_path) as stream:
        for doc_ids, sizes, ids in batches:
            blocks = simple8b.encode(ids)
            stream.write(blocks.words.astype("<u8", copy=False))
            doc_id_arrays = np.array(doc_ids.fill_null(0)), np.array(doc_ids.is_valid())
            index.append(
                (
                    np.diff(blocks.word_offsets),
                    np.diff(blocks.id_offsets),
                    sizes,
                    *doc_id_arrays,
                )
            )
            n_tokens += len(ids)
            if n_tokens >= shard_tokens:
                break
        word_counts, id_counts, sizes, doc_ids, has_id = map(
            np.concatenate, zip(*index, strict=True)
        )
        footer = [
            *map(to_offsets, (word_counts, id_counts, sizes)),
            doc_ids,
            has_id,
            [len(id_counts), len(sizes)],
        ]
        stream.write(np.concatenate(footer).astype("<i8").tobytes() + MAGIC)
    filesystem.move(temp_path, path)
    return len(sizes), n_tokens


def _read_shard(uri: str) -> Iterator[_EncodedBatch]:
    """Yield a shard's documents in bounded batches, decoding only the blocks that each batch needs."""
    filesystem, path = _open_filesystem(uri)
    with filesystem.open_input_file(path) as file:

        def read_int64(start: int, stop: int) -> np.ndarray:
            return np.frombuffer(file.read_at(8 * (stop - start), 8 * start), "<i8")

        index_end = file.size() // 8 - 3
        if index_end < 0 or file.read_at(8, file.size() - 8) != MAGIC:
            raise ValueError(f"{uri} is not a whole token shard")
        n_blocks, n_docs = read_int64(index_end, index_end + 2)
        section_offsets = to_offsets(
            [n_blocks + 1, n_blocks + 1, n_docs + 1, n_docs, n_docs]
        )
        word_offsets, id_offsets, doc_offsets, doc_ids, has_id = np.split(
            read_int64(index_end - section_offsets[-1], index_end),
            section_offsets[1:-1],
        )
        doc_ids, sizes = pa.array(doc_ids, mask=has_id == 0), np.diff(doc_offsets)
        for start, stop in iter_batch_bounds(sizes, _DECODE_BATCH_TOKENS):
            block_start = np.searchsorted(id_offsets, doc_offsets[start], "right") - 1
            block_stop = np.searchsorted(id_offsets, doc_offsets[stop])
            words = read_int64(
                word_offsets[block_start], word_offsets[block_stop]
            ).view("<u8")
            ids = simple8b.decode(
                simple8b.PackedBlocks(
                    words,
                    word_offsets[block_start : block_stop + 1],
                    id_offsets[block_start : block_stop + 1],
                )
            )
            token_start, token_stop = (
                doc_offsets[[start, stop]] - id_offsets[block_start]
            )
            yield _EncodedBatch(
                doc_ids[start:stop], sizes[start:stop], ids[token_start:token_stop]
            )


def _open_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
