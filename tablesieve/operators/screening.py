"""Screen out uninformative columns.

A column's verdict is the first matching rule: ``sparse`` (too many nulls), ``id_like`` (nearly
unique), ``dominant`` (nearly constant) or ``diffuse`` (no frequent level). The default is
``kept``. Only the first rule applies to numeric columns. Null counts as a level.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.arithmetic import exact_fraction_of, rounded_ratio
from tablesieve.functions.names import is_in_sql
from tablesieve.operators.levels import value_counts
from tablesieve.operators.profiling import null_ratios


@dataclass(frozen=True)
class ScreeningThresholds:
    """Thresholds for dropping columns and collapsing levels, as fractions of the row count."""

    max_null_ratio: float = 0.4
    max_distinct_ratio: float = 0.85
    max_share: float = 0.85
    min_share: float = 0.05
    coverage: float = 0.85

    def rules(self) -> dict[str, Column]:
        """Map each drop reason, in priority order, to a predicate on ``compute_screening_statistics`` output."""
        row_count = F.col("row_count")
        return {
            "sparse": F.col("null_ratio") > self.max_null_ratio,
            "id_like": F.col("level_count")
            > exact_fraction_of(row_count, self.max_distinct_ratio),
            "dominant": F.col("top_count")
            > exact_fraction_of(row_count, self.max_share),
            "diffuse": F.col("top_count")
            < exact_fraction_of(row_count, self.min_share),
        }

    def verdict(self, numeric: Collection[str] = ()) -> Column:
        """Build the verdict expression for ``compute_screening_statistics`` output."""
        sparse_case, *categorical_cases = (
            F.when(condition, reason) for reason, condition in self.rules().items()
        )
        return F.coalesce(
            sparse_case,
            F.when(F.expr(is_in_sql("column_name", numeric)), "kept"),
            *categorical_cases,
            F.lit("kept")
        )


DEFAULT_THRESHOLDS = ScreeningThresholds()


def compute_screening_statistics(levels_df: DataFrame) -> DataFrame:
    """Compute per-column ``row_count``, ``null_ratio``, ``level_count`` and ``top_count`` from a level table.

    The null ratio is rounded to four decimals before the threshold check, so 0.40004 is treated as 0.4.
    """
    null_count = F.sum(F.when(F.isnull("level_value"), F.col("row_count")).otherwise(0))
    return levels_df.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"),
        rounded_ratio(null_count, F.sum("row_count")).alias("null_ratio"),
        F.count("*").alias("level_count"),
        F.max("row_count").alias("top_count"),
    )


def build_band_aggregates() -> list[Column]:
    """Build aggregates that derive the ``compute_screening_statistics`` metrics from a column's frequency bands."""
    total_rows = F.sum("band_rows")
    return [
        total_rows.alias("row_count"),
        rounded_ratio(
            total_rows - F.sum(F.col("named_levels") * F.col("row_count")), total_rows
        ).alias("null_ratio"),
        F.sum(F.expr("band_rows div row_count")).alias("level_count"),
        F.max("row_count").alias("top_count"),
    ]


def screen_columns(
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str] = (),
    thresholds: ScreeningThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the screening statistics and verdict for each feature, or no rows for an empty table.

    Value counts are not computed for numeric columns.
    """
    stats_df = compute_screening_statistics(value_counts(df, categorical))
    if numeric:
        numeric_stats_df = (
            null_ratios(df, numeric).where(F.col("row_count") > 0).drop("null_count")
        )
        stats_df = stats_df.unionByName(numeric_stats_df, allowMissingColumns=True)
    return stats_df.withColumn("verdict", thresholds.verdict(numeric))


def drop_sparse_columns(
    df: DataFrame,
    max_null_ratio: float = ScreeningThresholds.max_null_ratio,
    protect: Collection[str] = (),
) -> DataFrame:
    """Drop columns whose null ratio exceeds ``max_null_ratio``, except those in ``protect``."""
    stats_df = null_ratios(df, [name for name in df.columns if name not in protect])
    return _drop_columns_where(
        df,
        stats_df,
        ScreeningThresholds(max_null_ratio=max_null_ratio).rules()["sparse"],
    )


def drop_id_like_columns(
    df: DataFrame,
    cols: Sequence[str],
    max_distinct_ratio: float = ScreeningThresholds.max_distinct_ratio,
) -> DataFrame:
    """Drop columns in ``cols`` whose ratio of distinct values to rows exceeds ``max_distinct_ratio``."""
    rule = ScreeningThresholds(max_distinct_ratio=max_distinct_ratio).rules()["id_like"]
    return _drop_columns_where(
        df, compute_screening_statistics(value_counts(df, cols)), rule
    )


def drop_dominant_columns(
    df: DataFrame, cols: Sequence[str], max_share: float = ScreeningThresholds.max_share
) -> DataFrame:
    """Drop columns in ``cols`` whose most frequent level covers more than ``max_share`` of the rows."""
    rule = ScreeningThresholds(max_share=max_share).rules()["dominant"]
    return _drop_columns_where(
        df, compute_screening_statistics(value_counts(df, cols)), rule
    )


def drop_diffuse_columns(
    df: DataFrame, cols: Sequence[str], min_share: float = ScreeningThresholds.min_share
) -> DataFrame:
    """Drop columns in ``cols`` where no level covers at least ``min_share`` of the rows."""
    rule = ScreeningThresholds(min_share=min_share).rules()["diffuse"]
    return _drop_columns_where(
        df, compute_screening_statistics(value_counts(df, cols)), rule
    )


def _drop_columns_where(df: DataFrame, stats_df: DataFrame, rule: Column) -> DataFrame:
    return df.drop(
        *[
            row.column_name
            for row in stats_df.where(rule).select("column_name").collect()
        ]
    )
