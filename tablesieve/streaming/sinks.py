"""Exactly-once streaming sinks.

Each checkpoint is stored inside its output directory, so the two stay in sync. Restarting a job with
the same output resumes from that checkpoint. Without ``every``, a job processes all available data and
then stops; with a trigger interval such as ``"1 minute"`` it keeps running.
"""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablesieve.sources.filesystem import Location
from tablesieve.sources.keyed_table import KeyedTable
from tablesieve.sources.readers import create_local_dataframe

# RocksDB keeps state on disk, so it can exceed the executor heap. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query. ``read`` returns its output table as of the last committed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def append_stream(df: DataFrame, output: str, every: str | None = None) -> StreamJob:
    """Append rows to a Parquet table. The sink's metadata log hides uncommitted files from readers."""
    query = _start_query(
        df.writeStream.format("parquet").option("path", output),
        output,
        every,
        df.sparkSession,
    )
    return StreamJob(
        query, lambda: df.sparkSession.read.schema(df.schema).parquet(output)
    )


def append_batches(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output: str,
    every: str | None = None,
) -> StreamJob:
    """Apply ``transform`` to each micro-batch and append the result, for whole-batch work such as counting keys.

    Each batch is moved to the Parquet partition ``batch=<batch_id>`` once fully written, so replays are skipped.
    """
    spark = df.sparkSession
    target = Location(df.sparkSession, output)
    schema = transform(create_local_dataframe(spark, [], df.schema.toDDL())).schema

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (partition := target / f"batch={batch_id}").exists():
            return
        staging_dir = target.new_folder("_pending")
        try:
            transform(batch_df).write.parquet((staging_dir / "rows").url)
            (staging_dir / "rows").move_to(partition)
        finally:
            staging_dir.remove()

    query = _start_query(df.writeStream.foreachBatch(write_batch), output, every, spark)
    return StreamJob(
        query, lambda: spark.read.schema(schema).parquet(output).drop("batch")
    )


def upsert_stream(
    df: DataFrame,
    table: KeyedTable,
    every: str | None = None,
    transform: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, batch_id: batch_df,
) -> StreamJob:
    """Upsert only the groups of a streaming aggregation that changed in each micro-batch.

    The optional ``transform`` takes a batch's changed rows and its batch ID, and returns the rows to upsert.
    """
    writer = df.writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: table.upsert(
            transform(batch_df, batch_id), version=batch_id
        )
    )
    return StreamJob(
        _start_query(writer, table.path, every, df.sparkSession), table.read
    )


def _start_query(
    writer: DataStreamWriter, output: str, every: str | None, spark: SparkSession
) -> StreamingQuery:
    """Start a streaming query, then restore the session config, which the query copies at startup."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _STREAM_START_LOCK:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_SETTINGS[key])
            return (
                writer.option("checkpointLocation", f"{output}/_checkpoint")
                .trigger(**trigger)
                .start()
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
