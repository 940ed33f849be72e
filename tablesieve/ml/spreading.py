"""Repartition encoded rows to limit per-task memory use during training."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.names import quoted

# Maximum in-memory size of the training rows in one task.
TASK_BYTES = 128 * 2**20

# MLlib's trees cache one integer per vector slot, regardless of sparsity, using a few objects per row.
_SLOT_BYTES = 4
_ROW_BYTES = 128


def repartition_if_oversized(df: DataFrame, vector_size: int) -> DataFrame:
    """Repartition only if a partition's size, estimated from ``vector_size``, exceeds ``TASK_BYTES``.

    File splits are sized by compressed bytes and can grow 50x when encoded. Repartitioned rows are
    sorted within each partition so that seeded sampling is reproducible across runs.
    """

    def count_partition_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"rows": [sum(map(len, batches))]})

    max_partition_rows = max(TASK_BYTES // (_ROW_BYTES + _SLOT_BYTES * vector_size), 1)
    row_counts = [
        stats.rows
        for stats in df.select(F.lit(True))
        .mapInArrow(count_partition_rows, "rows bigint")
        .collect()
    ]
    if max(row_counts, default=0) <= max_partition_rows:
        return df
    num_partitions = max(
        math.ceil(sum(row_counts) / max_partition_rows), len(row_counts)
    )
    return df.repartition(num_partitions).sortWithinPartitions(
        F.xxhash64(*map(quoted, df.columns))
    )
