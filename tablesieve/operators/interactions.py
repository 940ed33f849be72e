"""Compute two-way target rates for every pair of categorical columns."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.names import column, name_at, quoted
from tablesieve.operators.user_code import map_batches

# Approximate rows per chunk. A chunk is flushed early if its dictionary-encoded size reaches CHUNK_BYTES.
CHUNK_ROWS = 200_000
CHUNK_BYTES = 8 * 2**20

_CELL_COLUMNS = ("a", "b", "level_a", "level_b", "row_count", "positives")
_CELL_SCHEMA = (
    "a int, b int, level_a string, level_b string, row_count bigint, positives bigint"
)


def compute_pairwise_rates(
    df: DataFrame, cols: Sequence[str], target: str
) -> DataFrame:
    """Compute ``row_count`` and the positive ``rate`` for each observed level pair in every column pair.

    ``column_a`` sorts before ``column_b``, and rows whose target is not 0 or 1 are excluded. With 34
    columns, a row contributes to 561 contingency table cells. To avoid exploding the rows, each task
    pre-aggregates with vectorised operations, and only the partial counts are shuffled and summed.
    """
    sorted_cols = sorted(cols)
    labelled_df = df.where(column(target).isin(0, 1)).selectExpr(
        *[
            f"cast({quoted(name)} AS string) AS level_{index}"
            for index, name in enumerate(sorted_cols)
        ],
        f"cast({quoted(target)} AS bigint) AS target",
    )
    return (
        map_batches(
            labelled_df,
            partial(_count_level_pairs, chunk_rows=CHUNK_ROWS),
            _CELL_SCHEMA,
        )
        .groupBy("a", "b", "level_a", "level_b")
        .agg(
            F.sum("row_count").alias("row_count"), F.sum("positives").alias("positives")
        )
        .select(
            name_at(sorted_cols, "a").alias("column_a"),
            name_at(sorted_cols, "b").alias("column_b"),
            "level_a",
            "level_b",
            "row_count",
            (F.col("positives") / F.col("row_count")).alias("rate"),
        )
    )


def _count_level_pairs(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches, chunk_rows):
        *features, target = (values.combine_chunks() for values in chunk.columns)
        levels = [
            pa.concat_arrays([values.dictionary, pa.nulls(1, values.dictionary.type)])
            for values in features
        ]
        codes = [
            values.indices.fill_null(len(values.dictionary)).to_numpy()
            for values in features
        ]
        partial_counts, buffered_bytes = [], 0
        for a, b in combinations(range(len(codes)), 2):
            num_levels_b = len(levels[b])
            cell_ids = codes[a].astype(np.int64) * num_levels_b + codes[b]
            observed_ids, counts = _count_by_target(
                cell_ids, len(levels[a]) * num_levels_b, target.to_numpy()
            )
            col_indices = [
                np.full(len(observed_ids), index, np.int32) for index in (a, b)
            ]
            level_values = [
                levels[a].take(observed_ids // num_levels_b),
                levels[b].take(observed_ids % num_levels_b),
            ]
            partial_counts.append(
                pa.record_batch(
                    [*col_indices, *level_values, counts.sum(axis=1), counts[:, 1]],
                    _CELL_COLUMNS,
                )
            )
            buffered_bytes += partial_counts[-1].get_total_buffer_size()
            if b == len(codes) - 1 or buffered_bytes >= CHUNK_BYTES:
                yield pa.concat_batches(partial_counts)
                partial_counts, buffered_bytes = [], 0


def _count_by_target(
    cell_ids: np.ndarray, num_cells: int, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed cell ids and each cell's row counts for target 0 and 1."""
    if num_cells > len(cell_ids):
        unique_ids, cell_ids = np.unique(cell_ids, return_inverse=True)
    else:
        unique_ids = np.arange(num_cells)
    counts = np.bincount(cell_ids * 2 + target, minlength=2 * len(unique_ids)).reshape(
        -1, 2
    )
    is_observed = counts.any(axis=1)
    return unique_ids[is_observed], counts[is_observed]


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    """Yield Arrow tables of bounded size, dictionary-encoding each batch to avoid buffering a string per row."""
    buffered_batches = []
    buffered_rows = 0
    buffered_bytes = 0
    for batch in batches:
        *features, target = batch.columns
        # A batch's columns share one buffer. Copy the target so that the buffer can be released.
        encoded = [
            *(values.dictionary_encode() for values in features),
            target.to_numpy().astype(np.int8),
        ]
        buffered_batches.append(pa.record_batch(encoded, batch.schema.names))
        buffered_rows = buffered_rows + batch.num_rows
        buffered_bytes = buffered_bytes + buffered_batches[-1].nbytes
        if buffered_rows >= chunk_rows or buffered_bytes >= CHUNK_BYTES:
            yield pa.Table.from_batches(buffered_batches)
            buffered_batches = []
            buffered_rows = 0
            buffered_bytes = 0
    if buffered_rows:
        yield pa.Table.from_batches(buffered_batches)
