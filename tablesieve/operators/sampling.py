"""Previews and random samples of large tables.

``orderBy(...).limit(n)`` sends n rows from every input partition to a single task. Both operators
pre-filter the table to slightly more than n rows, so that task's workload does not grow with the input.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.names import column, quoted
from tablesieve.sources.scratch import checkpoint


def preview(
    df: DataFrame,
    n: int,
    cols: Sequence[str] | None = None,
    order_by: str | None = None,
) -> DataFrame:
    """Return ``n`` arbitrary rows, or deterministically the first ``n`` by ``order_by``, which must not contain nulls."""
    if order_by is not None:
        df = df.where(
            column(order_by) <= _nth_value_upper_bound(df, order_by, n).scalar()
        ).orderBy(column(order_by))
    return df.limit(n).select(*map(quoted, cols or df.columns))


def sample_rows(df: DataFrame, n: int, seed: int = 11) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement, or return all rows if there are fewer.

    The sample is checkpointed so that all downstream computations use the same rows.
    """
    # Oversample so that the probability of fewer than n rows passing the filter is below 1e-20.
    fraction = (n + 10 * math.sqrt(n) + 100) / max(df.count(), 1)
    sampled_df = df.withColumn("_draw", F.rand(seed)).where(F.col("_draw") < fraction)
    return checkpoint(sampled_df.orderBy("_draw").limit(n).drop("_draw"))


def _nth_value_upper_bound(df: DataFrame, col_name: str, n: int) -> DataFrame:
    """Return a single-value DataFrame with a close upper bound on the column's n-th smallest value.

    Values are hashed into 2n buckets. The n smallest bucket minima come from n different rows, so
    their maximum is an upper bound, with about 1.4n distinct values below it.
    """
    value = column(col_name)
    return (
        df.groupBy(F.pmod(F.xxhash64(value), F.lit(2 * max(n, 1))))
        .agg(F.min(value).alias("lowest"), F.max(value).alias("highest"))
        .orderBy("lowest")
        .limit(n)
        .agg(
            F.when(F.count("lowest") == n, F.max("lowest")).otherwise(F.max("highest"))
        )
    )
