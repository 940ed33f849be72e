"""Distributed prefix sums over a sorted table, without a single-partition window."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesieve.sources.scratch import checkpoint


def add_exclusive_prefix_sums(
    df: DataFrame, order_by: Sequence[Column], value_cols: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each integer expression in ``value_cols``, holding its sum over all preceding rows.

    Rows are range-partitioned and summed within each partition, so only per-partition totals are collected
    to the driver. Tied rows can span partitions, and their order is unspecified. The sorted data is
    checkpointed because its partition boundaries are determined by sampling.
    """
    sorted_df = checkpoint(
        df.withColumn("_serial", F.monotonically_increasing_id())
        .orderBy(*order_by, "_serial")
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    sum_exprs = [F.sum(value).alias(name) for name, value in value_cols.items()]
    partition_totals = {
        row["_range"]: row
        for row in sorted_df.groupBy("_range").agg(*sum_exprs).collect()
    }
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def build_prefix_sum(name: str) -> Column:
        totals = [
            partition_totals[index][name] if index in partition_totals else 0
            for index in range(max(partition_totals, default=0))
        ]
        offsets_sql = ", ".join(
            f"{offset}L" for offset in accumulate(totals, initial=0)
        )
        return (
            F.expr(f"array({offsets_sql})[_range]")
            + F.sum(value_cols[name]).over(running_window)
            - value_cols[name]
        )

    return sorted_df.withColumns(
        {name: build_prefix_sum(name) for name in value_cols}
    ).drop("_range", "_serial")
