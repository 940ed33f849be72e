"""Build the level tables used for profiling, screening and collapsing.

A *level table* has one row per column and value: ``column_name``, ``level_value`` (the value cast to
string; null counts as a level) and ``row_count``. It takes one pass over the data for any number of
columns. Tasks pre-aggregate before the shuffle, so even a heavily skewed value costs only one
shuffled row per task.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesieve.functions.names import name_at, quoted, string_array_literal

# Generated code for more columns than this grows too large for the JVM to compile.
_MAX_COLUMNS_PER_GROUP = 24

# Maximum number of salt buckets when joining a column's levels to their frequency band.
_BAND_SALT_BUCKETS = 2048


def group_columns_by_type(df: DataFrame, cols: Sequence[str]) -> list[tuple[str, ...]]:
    """Split columns into small groups that share a data type.

    Scanning a columnar table one group at a time reads each column only once, avoids casting
    integers to strings, and runs about twice as fast as a single scan of 70 columns.
    """
    dtypes = dict(df.dtypes)
    cols_by_type: dict[str, list[str]] = {}
    for name in cols:
        cols_by_type.setdefault(dtypes[name], []).append(name)
    groups = []
    for names in cols_by_type.values():
        num_groups = math.ceil(len(names) / _MAX_COLUMNS_PER_GROUP)
        groups += batched(names, math.ceil(len(names) / num_groups))
    return groups or [()]


def melt(df: DataFrame, cols: Sequence[str], as_text: bool = True) -> DataFrame:
    """Unpivot ``cols`` into one row each, adding ``_index`` and ``_value`` to the original columns."""
    value_exprs = [
        f"cast({quoted(name)} AS string)" if as_text else quoted(name) for name in cols
    ]
    return df.selectExpr(
        "*", f"posexplode(array({', '.join(value_exprs)})) AS (_index, _value)"
    )


def value_counts(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    by: Sequence[str] = (),
    measures: Mapping[str, Column] | None = None,
    single_scan: bool = False,
) -> DataFrame:
    """Compute the level table for ``cols``, grouped by ``by``, with any additional aggregates in ``measures``.

    Set ``single_scan`` when the input is expensive to recompute, such as rows parsed from text.
    Streaming DataFrames always use a single scan.
    """
    cols = df.columns if cols is None else cols
    measures = {"row_count": F.count("*"), **(measures or {})}
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    single_scan = single_scan or df.isStreaming

    def count_levels(col_group: Sequence[str]) -> DataFrame:
        return (
            melt(df, col_group, as_text=single_scan)
            .groupBy(*map(quoted, by), "_index", "_value")
            .agg(*aggregates)
            .select(
                *map(quoted, by),
                name_at(col_group, "_index").alias("column_name"),
                F.expr("cast(_value AS string) AS level_value"),
                *measures,
            )
        )

    return reduce(
        DataFrame.union,
        map(count_levels, [cols] if single_scan else group_columns_by_type(df, cols)),
    )


def distinct_values(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return each column's distinct values as separate rows, so they need not fit in memory."""
    return value_counts(df, cols).drop("row_count")


def merge_level_tables(*level_tables: DataFrame) -> DataFrame:
    """Merge level tables from disjoint subsets of the data by summing their row counts."""
    count_dfs = (
        levels.select("column_name", "level_value", "row_count")
        for levels in level_tables
    )
    return (
        reduce(DataFrame.union, count_dfs)
        .groupBy("column_name", "level_value")
        .agg(F.sum("row_count").alias("row_count"))
    )


def compute_frequency_bands(levels: DataFrame) -> DataFrame:
    """Group each column's levels into bands of equal frequency, with a running total in descending frequency order.

    Each band has the per-level ``row_count``, the number of non-null levels (``named_levels``) and their
    ``text_bytes``, the inclusive running total ``covered_rows``, and the column's ``total_rows``.
    N rows produce at most sqrt(2N) bands, so the window stays small even for a column of unique ids.
    """
    column_window = Window.partitionBy("column_name")
    return (
        levels.groupBy("column_name", "row_count")
        .agg(
            F.sum("row_count").alias("band_rows"),
            F.count("level_value").alias("named_levels"),
            F.coalesce(F.sum(F.octet_length("level_value")), F.lit(0)).alias(
                "text_bytes"
            ),
        )
        .withColumns(
            {
                "covered_rows": F.sum("band_rows").over(
                    column_window.orderBy(F.desc("row_count"))
                ),
                "total_rows": F.sum("band_rows").over(column_window),
            }
        )
    )


def cumulative_share(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute each level's share of rows and the cumulative share of all levels at least as frequent."""
    levels = value_counts(df, cols)
    # All levels of an id column fall in one band, which skews the join. At most N/n levels can have n rows,
    # so salting in proportion to 1/n bounds the rows per join key without scanning the data first.
    num_salts = F.ceil(_BAND_SALT_BUCKETS / F.col("row_count"))
    bands_df = compute_frequency_bands(levels).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        levels.withColumn("_salt", F.pmod(F.xxhash64("level_value"), num_salts))
        .join(bands_df, ["column_name", "row_count", "_salt"], "left")
        .select(
            "column_name",
            "level_value",
            (F.col("row_count") / F.col("total_rows")).alias("level_share"),
            (F.col("covered_rows") / F.col("total_rows")).alias("cumulative_share"),
        )
    )


def compute_level_drift(
    baseline_df: DataFrame, current_df: DataFrame, cols: Sequence[str]
) -> DataFrame:
    """Compare each column's level distribution between two DataFrames.

    ``new_levels`` counts levels found only in ``current_df``, and ``new_level_rows`` counts their rows.
    ``share_gap`` is the total variation distance between the distributions, or null if either input is empty.
    """
    combined_df = baseline_df.select(
        *map(quoted, cols), F.lit(False).alias("_is_current")
    ).union(current_df.select(*map(quoted, cols), F.lit(True)))
    levels = value_counts(
        combined_df, cols, measures={"current_rows": F.count_if("_is_current")}
    )
    current_count = F.col("current_rows")
    baseline_count = F.col("row_count") - F.col("current_rows")
    current_total, baseline_total = (
        df.agg(F.count("*")).scalar() for df in (current_df, baseline_df)
    )
    share_diff = F.abs(
        F.try_divide(baseline_count, baseline_total)
        - F.try_divide(current_count, current_total)
    )
    return (
        add_column_placeholder_rows(levels, cols)
        .groupBy("column_name")
        .agg(
            F.count_if(baseline_count > 0).alias("baseline_levels"),
            F.count_if(current_count > 0).alias("current_levels"),
            F.count_if(baseline_count == 0).alias("new_levels"),
            F.sum(F.when(baseline_count == 0, current_count).otherwise(0)).alias(
                "new_level_rows"
            ),
            F.when(F.sum(share_diff) > 2, 1.0)
            .otherwise(F.sum(share_diff) / 2)
            .alias("share_gap"),
        )
    )


def add_column_placeholder_rows(levels: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add a row per column with only ``column_name`` set, so every column is reported even for empty input."""
    column_names = F.explode(string_array_literal(cols)).alias("column_name")
    return levels.unionByName(
        levels.sparkSession.range(1, numPartitions=1).select(column_names), True
    )
