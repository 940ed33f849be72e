"""Checkpointing, staging and caching of intermediate results, resilient to executor loss."""

import atexit
import itertools
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablesieve.session import is_single_machine
from tablesieve.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Stage = Callable[[DataFrame], DataFrame]


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back to a temporary folder, which goes
    when the application ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tablesieve-")
        atexit.register(lambda: shutil.rmtree(shared_dir, ignore_errors=True))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory. Its contents are deleted when the application exits."""
    scratch_dir = Location(spark, get_shared_dir(spark)).new_folder("tablesieve")
    scratch_dir.remove_on_exit()
    return (scratch_dir / name).url


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and truncate its lineage, preserving partitioning and order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame to Parquet so that later passes benefit from column pruning."""
    return _through_parquet(df, new_scratch_path(df.sparkSession, "staged"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``stage`` whose tables are deleted when the context exits."""
    staging_dir = Location(spark, get_shared_dir(spark)).new_folder("tablesieve")
    counter = itertools.count()
    try:
        yield lambda df: _through_parquet(
            df, (staging_dir / f"staged-{next(counter)}").url
        )
    finally:
        staging_dir.remove()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a driver JVM garbage collection to delete unreferenced shuffle files from executor disks.

    Spark cleans up shuffles after a garbage collection, which it otherwise requests only every 30 minutes.
    """
    spark._jvm.System.gc()


def _through_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
