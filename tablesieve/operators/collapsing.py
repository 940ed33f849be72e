"""Collapse rare levels of categorical columns into a single level.

A level is kept if it accounts for at least ``min_share`` of the rows, or if the cumulative share of
all levels at least as frequent is at most ``coverage``. Tied levels are therefore kept or collapsed
together. Null counts towards coverage like any other level, but is always collapsed.
"""

from bisect import insort
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablesieve.functions.arithmetic import exact_fraction_of
from tablesieve.functions.names import literal, is_in_sql, quoted
from tablesieve.functions.wide import replace_columns
from tablesieve.operators.joins import ROW_OVERHEAD_BYTES, lookup
from tablesieve.operators.levels import compute_frequency_bands, value_counts
from tablesieve.operators.repairs import RepairRules
from tablesieve.operators.screening import (
    DEFAULT_THRESHOLDS,
    ScreeningThresholds,
    build_band_aggregates,
)
from tablesieve.sources.filesystem import Location
from tablesieve.sources.readers import read_parquet
from tablesieve.sources.scratch import checkpoint
from tablesieve.sources.writers import write_parquet

# Replacement level for all collapsed values, named to sort after typical levels.
OTHER = "zzz_others"

# Maximum size of a column's kept levels to inline in the query plan (about 1,000 short levels).
INLINE_BYTES = 64 * 2**10


def find_frequent_levels(
    df: DataFrame,
    cols: Sequence[str],
    thresholds: ScreeningThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the level table rows that qualify ``by_share`` or ``by_coverage``, including null levels."""
    return (
        _flag_frequent_levels(value_counts(df, cols), thresholds)
        .where(_is_kept())
        .select("column_name", "level_value", "row_count", "by_share", "by_coverage")
    )


def sweep_coverage_limits(
    df: DataFrame,
    cols: Sequence[str],
    percentages: Sequence[int],
    min_share: float = ScreeningThresholds.min_share,
) -> DataFrame:
    """Count the ``kept_levels`` and collapsed ``other_rows`` for each column and coverage limit."""
    total_rows = F.col("total_rows")
    by_coverage = F.col("covered_rows") * 100 <= total_rows * F.col("coverage_pct")
    kept_count = F.when(
        by_coverage | (F.col("row_count") >= exact_fraction_of(total_rows, min_share)),
        F.col("named_levels"),
    )
    return (
        compute_frequency_bands(value_counts(df, cols))
        .withColumn("coverage_pct", F.explode(F.lit(list(percentages))))
        .groupBy("column_name", "coverage_pct")
        .agg(
            F.zeroifnull(F.sum(kept_count)).alias("kept_levels"),
            (
                F.max(total_rows) - F.zeroifnull(F.sum(kept_count * F.col("row_count")))
            ).alias("other_rows"),
        )
    )


def collapse_level_table(
    levels: DataFrame,
    repairs: RepairRules | None = None,
    thresholds: ScreeningThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Derive the level table of the repaired and collapsed data without rescanning the source.

    Levels are selected by their counts before repair. Additional count columns in ``levels`` are also summed,
    and ``raw_levels`` is the number of original values mapped to each level. ``levels`` is read twice.
    """
    raw_value = repaired_value = F.col("level_value")
    for name in repairs.columns if repairs else ():
        repair_expr = repairs.repaired(name, raw_value, "string")
        repaired_value = F.when(F.col("column_name") == name, repair_expr).otherwise(
            repaired_value
        )
    count_cols = [*levels.drop("column_name", "level_value").columns, "raw_levels"]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    # A repaired value is kept only if the identical raw level is kept.
    is_kept = F.bool_or(_is_kept() & (raw_value == repaired_value))
    return (
        _flag_frequent_levels(levels, thresholds)
        .withColumn("raw_levels", F.lit(1))
        .groupBy("column_name", repaired_value.alias("repaired"))
        .agg(is_kept.alias("kept"), *sum_exprs)
        .groupBy(
            "column_name",
            F.expr(_level_or_other_sql("kept", "repaired")).alias("level_value"),
        )
        .agg(*sum_exprs)
    )


def list_kept_levels(
    levels: DataFrame, thresholds: ScreeningThresholds = DEFAULT_THRESHOLDS
) -> list[Row]:
    """Collect each column's screening ``verdict`` and the size of its kept levels in a single action.

    Only lists small enough to inline include a row per ``level_value``, so at most ``INLINE_BYTES`` per column
    are collected.
    """
    inline_level = F.when(
        _is_kept() & (F.col("kept_bytes") <= INLINE_BYTES), F.col("level_value")
    ).alias("level_value")
    flagged_df = _flag_frequent_levels(levels, thresholds)
    return (
        flagged_df.select(
            "column_name",
            "total_rows",
            "null_ratio",
            "verdict",
            "kept_bytes",
            inline_level,
        )
        .distinct()
        .collect()
    )


@dataclass(frozen=True)
class LevelCollapser:
    """Collapses rare levels in any DataFrame, using the kept levels fitted on one table.

    Small level lists are held in ``inline`` and applied as membership tests. Larger lists, which grow
    with the data, stay in the ``stored`` DataFrame and are joined; ``stored_bytes`` holds their sizes.
    """

    inline: Mapping[str, Sequence[str]]
    stored_bytes: Mapping[str, int]
    stored: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        cols: Sequence[str],
        thresholds: ScreeningThresholds = DEFAULT_THRESHOLDS,
    ) -> "LevelCollapser":
        """Fit the kept levels in one scan, plus a second scan of columns whose lists are too large to inline."""
        listing = list_kept_levels(value_counts(df, cols), thresholds)
        return cls.from_listing(listing, cols, partial(value_counts, df), thresholds)

    @classmethod
    def from_levels(
        cls,
        levels: DataFrame,
        cols: Sequence[str],
        thresholds: ScreeningThresholds = DEFAULT_THRESHOLDS,
    ) -> "LevelCollapser":
        """Fit the kept levels from a materialised level table."""
        listing = list_kept_levels(levels, thresholds)
        return cls.from_listing(
            listing,
            cols,
            lambda stored_cols: levels.where(is_in_sql("column_name", stored_cols)),
            thresholds,
        )

    @classmethod
    def from_listing(
        cls,
        listing: Sequence[Row],
        cols: Sequence[str],
        get_levels: Callable[[list[str]], DataFrame],
        thresholds: ScreeningThresholds,
    ) -> "LevelCollapser":
        """Build inline lists from ``list_kept_levels`` output, and stored lists from their columns' level table."""
        bytes_by_col = {row.column_name: row.kept_bytes or 0 for row in listing}
        stored_bytes = {
            name: bytes_by_col[name]
            for name in cols
            if bytes_by_col.get(name, 0) > INLINE_BYTES
        }
        inline: dict[str, list[str]] = {
            name: [] for name in cols if name not in stored_bytes
        }
        for row in listing:
            if row.column_name in inline and row.level_value is not None:
                insort(inline[row.column_name], row.level_value)
        if not stored_bytes:
            return cls(inline, stored_bytes)
        kept_levels_df = _flag_frequent_levels(
            get_levels(list(stored_bytes)), thresholds
        ).where(_is_kept())
        return cls(
            inline,
            stored_bytes,
            checkpoint(kept_levels_df.select("column_name", "level_value")),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Cast the fitted columns to string and replace null, rare and unseen levels with ``OTHER``."""
        string_df = replace_columns(
            df,
            {
                name: f"string({quoted(name)})"
                for name in (*self.inline, *self.stored_bytes)
            },
        )
        result_df = replace_columns(
            string_df,
            {
                name: _level_or_other_sql(is_in_sql(name, levels), name)
                for name, levels in self.inline.items()
            },
        )
        for name, size_bytes in self.stored_bytes.items():
            kept_levels_df = self.stored.where(F.col("column_name") == name).select(
                F.col("level_value").alias(name), F.lit(True).alias("_kept")
            )
            joined_df = lookup(
                result_df,
                kept_levels_df,
                [name],
                table_bytes=size_bytes,
                row_keys=string_df,
            )
            result_df = replace_columns(
                joined_df, {name: _level_or_other_sql("_kept", name)}
            ).selectExpr(*map(quoted, df.columns))
        return result_df

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory, with inline lists as JSON and stored lists as Parquet."""
        directory = Location(spark, path)
        if self.stored is not None:
            write_parquet(self.stored, (directory / "long_lists").url)
        (directory / "levels.json").write_json(
            {"inline": self.inline, "stored_bytes": self.stored_bytes}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LevelCollapser":
        """Load a collapser written by ``save``."""
        directory = Location(spark, path)
        metadata = (directory / "levels.json").read_json()
        stored_df = (
            read_parquet(spark, (directory / "long_lists").url)
            if metadata["stored_bytes"]
            else None
        )
        return cls(metadata["inline"], metadata["stored_bytes"], stored_df)


def collapse_rare_levels(
    df: DataFrame,
    cols: Sequence[str],
    thresholds: ScreeningThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Collapse rare levels in ``cols`` using the DataFrame's own level counts."""
    return LevelCollapser.fit(df, cols, thresholds).transform(df)


def _is_kept() -> Column:
    return F.col("by_share") | F.col("by_coverage")


def _level_or_other_sql(condition: str, name: str) -> str:
    return f"if({condition}, {quoted(name)}, {literal(OTHER)})"


def _flag_frequent_levels(
    levels: DataFrame, thresholds: ScreeningThresholds
) -> DataFrame:
    """Add ``by_share``, ``by_coverage``, and each column's screening results and size of kept levels (``kept_bytes``)."""
    row_count = F.col("row_count")
    total_rows = F.col("total_rows")
    by_share = row_count >= exact_fraction_of(total_rows, thresholds.min_share)
    by_coverage = F.col("covered_rows") <= exact_fraction_of(
        total_rows, thresholds.coverage
    )
    band_bytes = F.col("text_bytes") + F.col("named_levels") * ROW_OVERHEAD_BYTES
    # One row per column, so the broadcast size is bounded by the number of columns.
    cutoffs_df = (
        compute_frequency_bands(levels)
        .groupBy("column_name")
        .agg(
            *build_band_aggregates(),
            F.min(F.when(by_coverage, row_count)).alias("coverage_floor"),
            F.sum(F.when(by_share | by_coverage, band_bytes)).alias("kept_bytes"),
        )
        .withColumn("verdict", thresholds.verdict())
        .withColumnRenamed("row_count", "total_rows")
    )
    return levels.join(F.broadcast(cutoffs_df), "column_name", "left").withColumns(
        {
            "by_share": by_share,
            "by_coverage": (row_count >= F.col("coverage_floor")).eqNullSafe(True),
        }
    )
