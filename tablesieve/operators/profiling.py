"""Exact per-column statistics. Results have one row per column and are independent of partitioning."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.arithmetic import rounded_ratio
from tablesieve.functions.names import (
    literal,
    name_at,
    position_in,
    quoted,
    string_array_literal,
)
from tablesieve.functions.parsing import FLOATING_TYPES
from tablesieve.functions.text import PLACEHOLDERS, is_missing_sql
from tablesieve.operators.levels import (
    group_columns_by_type,
    melt,
    merge_level_tables,
    value_counts,
    add_column_placeholder_rows,
)


def aggregate_per_column(
    df: DataFrame,
    cols: Sequence[str] | None,
    by: Sequence[str] = (),
    **aggregates: Callable[[str], str],
) -> DataFrame:
    """Apply the same aggregates to each column. An aggregate maps a column name to a SQL expression.

    The result contains the ``by`` columns, ``column_name`` and ``row_count``, followed by the aggregates.
    """
    cols = df.columns if cols is None else cols
    group_keys = list(map(quoted, by))

    def aggregate_group(group_cols: Sequence[str]) -> DataFrame:
        rows = (
            ", ".join(
                [literal(name), *(build_sql(name) for build_sql in aggregates.values())]
            )
            for name in group_cols
        )
        summary = F.expr(
            f"array({', '.join(f'struct({row})' for row in rows)}) AS _summary"
        )
        return (
            df.groupBy(*group_keys)
            .agg(F.expr("count(*) AS row_count"), summary)
            .selectExpr(
                *group_keys,
                "row_count",
                f"inline(_summary) AS (column_name, {', '.join(aggregates)})",
            )
        )

    column_groups = [cols] if df.isStreaming else group_columns_by_type(df, cols)
    summary_df = reduce(DataFrame.union, map(aggregate_group, column_groups))
    return summary_df.selectExpr(*group_keys, "column_name", "row_count", *aggregates)


def describe_table(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type and nullability, with the table's row and column counts."""
    names, types = zip(*df.dtypes, strict=True)
    return (
        df.agg(F.count("*").alias("row_count"))
        .select(
            "row_count",
            F.posexplode(string_array_literal(names)).alias("_index", "column_name"),
        )
        .select(
            (F.col("_index") + 1).alias("column_position"),
            "column_name",
            name_at(types, "_index").alias("data_type"),
            F.get(F.lit([field.nullable for field in df.schema]), "_index").alias(
                "nullable"
            ),
            "row_count",
            F.lit(len(names)).alias("column_count"),
        )
    )


def null_ratios(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    by: Sequence[str] = (),
    digits: int = 4,
) -> DataFrame:
    """Return each column's null count and rounded null ratio. NaN and empty strings do not count as null."""
    null_count = F.col("row_count") - F.col("_filled")
    return (
        aggregate_per_column(
            df, cols, by, _filled=lambda name: f"count({quoted(name)})"
        )
        .withColumns(
            {
                "null_count": null_count,
                "null_ratio": rounded_ratio(null_count, F.col("row_count"), digits),
            }
        )
        .drop("_filled")
    )


def profile_missing_values(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    by: Sequence[str] = (),
    placeholders: Sequence[str] = PLACEHOLDERS,
) -> DataFrame:
    """Return the count and ratio of values that are null or exactly match a placeholder, without trimming."""
    counts_df = aggregate_per_column(
        df,
        cols,
        by,
        missing_count=lambda name: f"count_if({is_missing_sql(name, placeholders)})",
    )
    return counts_df.withColumn(
        "missing_ratio", F.try_divide("missing_count", "row_count")
    )


def profile_levels(
    levels_df: DataFrame,
    cols: Sequence[str],
    placeholders: Sequence[str] = PLACEHOLDERS,
) -> DataFrame:
    """Compute each column's row, missing, distinct and most-frequent-value counts from a level table.

    Null and each placeholder count as missing, and each also counts as a distinct value.
    """
    is_missing = F.expr(is_missing_sql("level_value", placeholders))
    return (
        add_column_placeholder_rows(levels_df, cols)
        .groupBy("column_name")
        .agg(
            F.zeroifnull(F.sum("row_count")).alias("row_count"),
            F.zeroifnull(F.sum(F.when(is_missing, F.col("row_count")))).alias(
                "missing_count"
            ),
            F.count("row_count").alias("distinct_count"),
            F.max("row_count").alias("top_count"),
        )
        .select(
            position_in(cols, "column_name").alias("column_position"),
            "column_name",
            "row_count",
            "missing_count",
            F.try_divide("missing_count", "row_count").alias("missing_ratio"),
            "distinct_count",
            "top_count",
        )
    )


def profile_table(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    placeholders: Sequence[str] = PLACEHOLDERS,
) -> DataFrame:
    """Compute a table's value counts and profile them with ``profile_levels``."""
    cols = df.columns if cols is None else cols
    return profile_levels(value_counts(df, cols), cols, placeholders)


def count_distinct_values(
    df: DataFrame, cols: Sequence[str] | None = None
) -> DataFrame:
    """Return each column's exact distinct count. Unlike ``count_distinct``, this counts null as a value."""
    return profile_table(df, cols).select("column_name", "distinct_count")


def merge_profiles(
    slice_levels_df: DataFrame,
    slice_col: str,
    cols: Sequence[str],
    placeholders: Sequence[str] = PLACEHOLDERS,
) -> DataFrame:
    """Build a combined profile from the level tables of slices identified by ``slice_col``.

    Counts are summed and value sets are unioned. ``max_slice_distinct`` is the highest distinct count of any slice.
    """
    max_distinct_df = (
        slice_levels_df.groupBy("column_name", quoted(slice_col))
        .count()
        .groupBy("column_name")
        .agg(F.max("count").alias("max_slice_distinct"))
    )
    profile_df = profile_levels(merge_level_tables(slice_levels_df), cols, placeholders)
    return profile_df.join(max_distinct_df, "column_name", "left").na.fill(
        {"max_slice_distinct": 0}
    )


def compute_row_loss(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Measure the impact of dropping incomplete rows: count rows missing each column, and missing only that column."""
    types = dict(df.dtypes)

    def null_check_sql(name: str) -> str:
        return (
            f"isnull(nanvl({quoted(name)}, NULL))"
            if types[name] in FLOATING_TYPES
            else f"isnull({quoted(name)})"
        )

    def row_loss_sql(name: str) -> str:
        return f"struct({literal(name)}, count_if({null_check_sql(name)}), count_if({null_check_sql(name)} AND _gaps = 1))"

    return (
        df.selectExpr(
            "*",
            " + ".join(f"int({null_check_sql(name)})" for name in cols) + " AS _gaps",
        )
        .selectExpr(
            f"array({', '.join(map(row_loss_sql, cols))}) AS losses",
            "count(*) AS rows_before",
            "count_if(_gaps = 0) AS rows_after",
        )
        .selectExpr(
            "inline(losses) AS (column_name, missing_rows, only_missing_rows)",
            "rows_before",
            "rows_after",
        )
    )


def compute_numeric_ranges(
    df: DataFrame, cols: Sequence[str] | None = None
) -> DataFrame:
    """Compute the non-null count, minimum, mean and maximum of each numeric column in a single scan."""
    cols = df.columns if cols is None else cols
    numeric_df = df.selectExpr(
        *[f"double({quoted(name)}) AS {quoted(name)}" for name in cols]
    )
    return (
        melt(numeric_df, cols, as_text=False)
        .groupBy("_index")
        .agg(
            F.count("*"),
            F.count("_value"),
            F.min("_value"),
            F.avg("_value"),
            F.max("_value"),
        )
        .withColumn("_index", name_at(cols, "_index"))
        .toDF(
            "column_name",
            "row_count",
            "filled_rows",
            "min_value",
            "mean_value",
            "max_value",
        )
    )
