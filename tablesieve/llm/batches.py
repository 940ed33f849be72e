"""Helpers for running this package's NumPy code on executors over size-bounded Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablesieve.llm.arrays import iter_batch_bounds
from tablesieve.sources.filesystem import Location
from tablesieve.sources.scratch import new_scratch_path

# Process text in slices of about this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 2**19

_ARCHIVE_NAME = "tablesieve-code.zip"
_ship_lock = threading.Lock()

Columns = list[pa.Array | np.ndarray | list]


def map_batches(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns in ``schema`` order."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_text_batches(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    text: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work`` to each batch slice produced by ``iter_text_slices``."""
    return map_batches(
        df,
        lambda batches: map(work, iter_text_slices(batches, text, slice_bytes)),
        schema,
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
    text: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``slice_bytes`` in column ``text``. An oversized row gets its own slice."""
    for batch in batches:
        sizes = pc.binary_length(batch[text]).fill_null(0).to_numpy()
        for start, stop in iter_batch_bounds(sizes, slice_bytes):
            yield batch.slice(start, stop - start)


def ship_package(spark: SparkSession) -> None:
    """Ship the library source to executors once per application, so they do not need it installed."""
    with _ship_lock:
        if any(name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles):
            return
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        target = Location(spark, new_scratch_path(spark, _ARCHIVE_NAME))
        target.write_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(target.url)
