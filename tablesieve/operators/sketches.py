"""Approximate profiling for tables too large for exact value counts.

Every row is scanned, but each task emits only a fixed-size sketch per column. Sketches are merged in
two stages so that no single task has to merge the output of all the others.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.arithmetic import rounded_ratio
from tablesieve.functions.names import quoted
from tablesieve.operators.levels import (
    group_columns_by_type,
    add_column_placeholder_rows,
)
from tablesieve.operators.profiling import aggregate_per_column
from tablesieve.operators.screening import DEFAULT_THRESHOLDS, ScreeningThresholds

# Per-task sketches are merged within each salt bucket first, then across buckets.
_SALT_BUCKETS = 1024


class _Sketch(NamedTuple):
    """SQL templates to build a sketch of column ``{}`` and to merge partial sketches into a result."""

    build: str
    merge: str

    def of(self, col_name: str) -> str:
        return self.build.format(quoted(col_name))


_NON_NULL_COUNT_SKETCH = _Sketch("count({})", "sum({})")

# 2^14 HyperLogLog registers give a standard error of 0.8%. Values are hashed first because the sketch
# would otherwise skip or reject nulls, empty strings and floats.
_DISTINCT_COUNT_SKETCH = _Sketch(
    "hll_sketch_agg(xxhash64({}), 14)", "hll_sketch_estimate(hll_union_agg({}))"
)

# Worst-case error of a frequent-items sketch tracking 1,000 levels, as a fraction of the row count.
_SHARE_ERROR_BOUND = 0.0035
_TOP_K_SKETCH = _Sketch(
    "approx_top_k_accumulate({}, 1000)",
    "cast(approx_top_k_estimate(approx_top_k_combine({}, 1000), 1000)"
    " AS array<struct<level_value: string, level_rows: bigint>>)",
)


def approx_distinct_counts(
    df: DataFrame, cols: Sequence[str] | None = None
) -> DataFrame:
    """Estimate each column's distinct count, including null, as ``distinct_estimate``."""
    cols = df.columns if cols is None else cols
    estimates_df = add_column_placeholder_rows(
        _compute_sketches(df, cols, levels=_DISTINCT_COUNT_SKETCH), cols
    )
    return estimates_df.groupBy("column_name").agg(
        F.zeroifnull(F.max("row_count")).alias("row_count"),
        F.zeroifnull(F.max(F.least("levels", "row_count"))).alias("distinct_estimate"),
    )


def approx_heavy_levels(
    df: DataFrame, cols: Sequence[str], min_share: float = ScreeningThresholds.min_share
) -> DataFrame:
    """Return all levels covering at least ``min_share`` of the rows. False positives are at most 0.007 below it."""
    if min_share <= 2 * _SHARE_ERROR_BOUND:
        raise ValueError(
            f"min_share must be above {2 * _SHARE_ERROR_BOUND}; use value_counts for rarer levels"
        )
    return (
        _compute_sketches(df, cols, top=_TOP_K_SKETCH)
        .selectExpr("column_name", "row_count", "inline(top)")
        .selectExpr(
            "column_name", "level_value", "level_rows / row_count AS share_estimate"
        )
        .where(F.col("share_estimate") >= min_share - _SHARE_ERROR_BOUND)
    )


def approx_screen_columns(
    df: DataFrame,
    cols: Sequence[str],
    thresholds: ScreeningThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Screen categorical columns using sketches. Verdicts can differ from exact screening only near a threshold."""
    row_count = F.col("row_count")
    stats_df = _compute_sketches(
        df,
        cols,
        filled=_NON_NULL_COUNT_SKETCH,
        levels=_DISTINCT_COUNT_SKETCH,
        top=_TOP_K_SKETCH,
    ).withColumns(
        {
            "null_ratio": rounded_ratio(row_count - F.col("filled"), row_count),
            "level_count": F.least("levels", row_count),
            # The sketch returns no levels when all frequencies are below its error bound.
            "top_count": F.coalesce(F.array_max("top.level_rows"), F.lit(1)),
        }
    )
    return stats_df.select(
        "column_name",
        "null_ratio",
        F.col("level_count").alias("level_estimate"),
        (F.col("top_count") / row_count).alias("top_share_estimate"),
        thresholds.verdict().alias("verdict"),
    )


def _compute_sketches(
    df: DataFrame, cols: Sequence[str], **sketches: _Sketch
) -> DataFrame:
    """Return ``column_name``, ``row_count`` and each sketch's result, or no rows for an empty table."""
    salted_df = df.withColumn("_lane", F.spark_partition_id() % _SALT_BUCKETS)
    sql_builders = {name: sketch.of for name, sketch in sketches.items()}
    merge_exprs = [
        F.expr(sketch.merge.format(name)).alias(name)
        for name, sketch in sketches.items()
    ]

    # Sketch schemas depend on the column type, so merge each group before the union.
    def aggregate_group(group_cols: Sequence[str]) -> DataFrame:
        partial_sketches_df = aggregate_per_column(
            salted_df, group_cols, ["_lane"], **sql_builders
        )
        return partial_sketches_df.groupBy("column_name").agg(
            F.sum("row_count").alias("row_count"), *merge_exprs
        )

    return reduce(
        DataFrame.union, map(aggregate_group, group_columns_by_type(df, cols))
    )
