"""Helpers for building a SparkSession tuned for wide tables and running jobs concurrently."""

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    # Capturing the Python call site of every expression makes wide plans three times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Clean up checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

WIDE_TABLE_SETTINGS = {
    # The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen exceeds at 60 columns.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    app_name: str = "tablesieve", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Reuse the active session or create one with ``settings``, then apply wide-table defaults where unset.

    This function does not choose a master. Operators work on any session and do not modify its configuration.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_SETTINGS | dict(settings or {})
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    defaults = dict(WIDE_TABLE_SETTINGS)
    if is_single_machine(spark):
        # Streaming state partitions are never coalesced, so the default of 200 would add seconds to every micro-batch.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run a few independent Spark actions concurrently so the cluster is not idle while one waits."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
