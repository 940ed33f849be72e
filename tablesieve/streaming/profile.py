"""Exact, incremental stream profiling. The cost of each micro-batch depends only on that batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.names import name_at
from tablesieve.functions.text import is_missing_sql
from tablesieve.operators.levels import melt
from tablesieve.sources.keyed_table import KeyedTable
from tablesieve.streaming.sinks import StreamJob, upsert_stream

# Length of a SHA-256 hex digest. Values of at least this many bytes are stored in state as their digest.
_DIGEST_LENGTH = 64


def profile_stream(
    df: DataFrame, cols: Sequence[str], output: str, every: str | None = None
) -> StreamJob:
    """Upsert each column's cumulative row, missing and distinct counts after every micro-batch.

    The state store holds one entry per column and value, partitioned across executors, plus running
    totals per column. Each batch adds its previously unseen values to the stored distinct counts.
    """
    table = KeyedTable(df.sparkSession, output, ["column_name"])
    value = F.col("_value")
    melted_df = melt(df, cols).select(
        "_index",
        F.when(F.octet_length(value) >= _DIGEST_LENGTH, F.sha2(value, 256))
        .otherwise(value)
        .alias("value"),
        F.expr(is_missing_sql("_value")).alias("missing"),
        # In a streaming query this is the batch timestamp, which stays the same on replay.
        F.current_timestamp().alias("batch_time"),
    )
    counts_df = melted_df.groupingSets(
        [["_index", "value"], ["_index", "missing"], ["_index"]],
        "_index",
        "value",
        "missing",
    ).agg(
        F.count("*").alias("cells"),
        (F.grouping("value") == 0).alias("is_value"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )

    def compute_updated_profile(batch_df: DataFrame, batch_id: int) -> DataFrame:
        profile_df = batch_df.select(
            name_at(cols, "_index").alias("column_name"),
            F.col("cells").alias("row_count"),
            F.when(F.col("missing"), F.col("cells"))
            .otherwise(0)
            .alias("missing_count"),
            (F.col("is_value") & F.col("is_new"))
            .cast("bigint")
            .alias("distinct_count"),
        )
        if table.exists(before=batch_id):
            profile_df = profile_df.unionByName(
                table.read(before=batch_id).drop("missing_ratio")
            )
        # Totals never decrease and no group count exceeds its column's total, so the max is the current total.
        return profile_df.groupBy("column_name").agg(
            F.max("row_count").alias("row_count"),
            F.max("missing_count").alias("missing_count"),
            (F.max("missing_count") / F.max("row_count")).alias("missing_ratio"),
            F.sum("distinct_count").alias("distinct_count"),
        )

    return upsert_stream(counts_df, table, every, compute_updated_profile)
