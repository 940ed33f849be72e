"""Sort, number and deduplicate rows without shuffling a whole table or key to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.names import column, quoted
from tablesieve.sources.scratch import checkpoint


def sort_rows(
    df: DataFrame, by: Sequence[str], ascending: bool | Sequence[bool] = True
) -> DataFrame:
    """Sort globally into range partitions, so files written from the result are also ordered."""
    directions = ascending if isinstance(ascending, bool) else list(ascending)
    return df.orderBy(*map(column, by), ascending=directions)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort the rows and add consecutive row numbers starting at 1.

    Unlike a global ``row_number``, which runs in a single task, each task numbers its own sorted partition
    and only per-partition statistics are collected. The sorted data is checkpointed because range
    partition boundaries are determined by sampling.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, row_count, min_row_id in partition_stats:
        offsets[partition_id] = next_row_number - min_row_id
        next_row_number += row_count
    offset_expr = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return sorted_df.withColumn(output_col, F.col("_serial") + offset_expr).drop(
        "_range", "_serial"
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, nulls last; ``count_as`` adds the key's row count.

    The remaining columns break ties, so the result is independent of row order and partitioning.
    Each task pre-aggregates to one row per key before the shuffle.
    """
    rank_exprs = [
        expr for name in order_by for expr in (F.isnull(quoted(name)), column(name))
    ]
    return _deduplicate_by_rank(df, keys, rank_exprs, order_by, F.min, count_as)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Like ``first_per_key``, but return the row with the highest ``order_by`` per key, ranking nulls lowest."""
    return _deduplicate_by_rank(
        df, keys, [column(name) for name in order_by], order_by, F.max, count_as
    )


def _deduplicate_by_rank(
    df: DataFrame,
    keys: Sequence[str],
    rank_exprs: Sequence[Column],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    count_as: str | None,
) -> DataFrame:
    tiebreaker_cols = [
        quoted(name) for name in df.columns if name not in (*keys, *order_by)
    ]
    count_exprs = [F.count("*").alias(count_as)] if count_as else []
    deduplicated_df = df.groupBy(*map(quoted, keys)).agg(
        agg_func(F.struct(*rank_exprs, *tiebreaker_cols)).alias("_best"), *count_exprs
    )
    select_exprs = [
        quoted(name) if name in keys else f"_best.{quoted(name)}" for name in df.columns
    ]
    return deduplicated_df.selectExpr(
        *select_exprs, *([quoted(count_as)] if count_as else [])
    )
