"""Counts, sums, per-row price metrics and text formatting."""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.arithmetic import exact_sum, finite_or_null, round_half_up
from tablesieve.functions.names import column, quoted
from tablesieve.functions.text import line_count


def count_lines(df: DataFrame, text_col: str | None = None) -> DataFrame:
    """Return one row with ``line_count``. Each input row is one line, or a whole file if ``text_col`` is given."""
    total_lines = (
        F.count("*")
        if text_col is None
        else F.zeroifnull(F.sum(line_count(column(text_col))))
    )
    return df.agg(total_lines.alias("line_count"))


def sum_by_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the ``row_count`` and exact integer ``total`` per key. The total is null only on 64-bit overflow."""
    return df.groupBy(quoted(key_col)).agg(
        F.count("*").alias("row_count"), exact_sum(column(value_col)).alias("total")
    )


def summarise_cohorts(
    df: DataFrame,
    flag: str,
    category: str,
    match: str,
    measure: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute summary statistics, optionally grouped by the ``by`` columns.

    Returns ``row_count``, ``flag_sum``, ``matching`` (count of rows where ``category`` equals ``match``),
    ``others`` (count of the rest, including nulls) and the ``mean`` of non-null ``measure`` values.
    """
    is_match = column(category).eqNullSafe(match)
    return df.groupBy(*map(quoted, by)).agg(
        F.count("*").alias("row_count"),
        exact_sum(column(flag)).alias("flag_sum"),
        F.count_if(is_match).alias("matching"),
        F.count_if(~is_match).alias("others"),
        F.avg(quoted(measure)).alias("mean"),
    )


def add_daily_return(
    df: DataFrame,
    open_col: str,
    close_col: str,
    digits: int | None = None,
    output_col: str = "yield_pct",
) -> DataFrame:
    """Add the percentage change from open to close, or null if the open price is zero.

    If ``digits`` is given, the result is rounded half up and non-finite values become null.
    """
    pct_change = (
        F.try_divide(column(close_col) - column(open_col), column(open_col)) * 100
    )
    df = df.withColumn(output_col, pct_change)
    return (
        df
        if digits is None
        else df.withColumn(
            output_col, finite_or_null(round_half_up(column(output_col), digits))
        )
    )


def mid_price(
    df: DataFrame, first_col: str, second_col: str, output_col: str = "mid_price"
) -> DataFrame:
    """Add the row-wise mean of two price columns, or null if either price is null."""
    first_price = column(first_col)
    second_price = column(second_col)
    # Halving before adding can underflow for tiny values, so do it only when the sum overflows.
    return df.withColumn(
        output_col,
        F.coalesce(
            finite_or_null((first_price + second_price) / 2),
            first_price / 2 + second_price / 2,
        ),
    )


def format_rows(df: DataFrame, template: str, output_col: str = "line") -> DataFrame:
    """Add ``template`` with each ``{name}`` replaced by that column's value, or null if any such value is null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(column(name).cast("string"))
    return df.withColumn(output_col, F.concat(*parts))
