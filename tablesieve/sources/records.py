"""Parse lines of delimited text into named, typed columns.

A *line table* has a string column ``line``, and usually also ``line_id`` and ``file_name``.
``split_fields`` adds the ``fields`` array that later steps use. All transformations are stateless
and row-wise, so they also work on streaming DataFrames.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tablesieve.functions.names import quoted
from tablesieve.functions.parsing import cast_field
from tablesieve.functions.text import is_blank, split_plain, split_quoted, strip
from tablesieve.functions.wide import ColumnTransform, transform_column_groups
from tablesieve.sources.readers import read_lines


def strip_lines(lines: DataFrame) -> DataFrame:
    """Trim leading and trailing whitespace from every line."""
    return lines.withColumn("line", strip(F.col("line")))


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop empty and whitespace-only lines."""
    return lines.where(~is_blank(F.col("line")))


def split_fields(lines: DataFrame, sep: str = ",", quotes: bool = False) -> DataFrame:
    """Add a ``fields`` array by splitting each line on ``sep``, respecting CSV quoting if ``quotes`` is set."""
    fields = (split_quoted if quotes else split_plain)(F.col("line"), sep)
    # The generator blocks predicate pushdown. With a plain projection, each pushed-down filter would
    # inline the expression and split the line again.
    return lines.select("*", F.explode(F.array(fields)).alias("fields"))


def field(position: int) -> Column:
    """Return the field at a 1-based position, or null if the line has too few fields."""
    if position < 1:
        raise ValueError(f"field positions count from 1, got {position}")
    return F.expr(f"get(fields, {position - 1})")


def is_header(marker: str) -> Column:
    """Return whether the line's first field equals ``marker``."""
    return field(1).eqNullSafe(marker)


def drop_header_rows(df: DataFrame, marker: str) -> DataFrame:
    """Drop header rows by content, since they can appear anywhere in concatenated files."""
    return df.where(~is_header(marker))


def filter_field_count(df: DataFrame, count: int, or_more: bool = False) -> DataFrame:
    """Keep lines with exactly ``count`` fields, or at least ``count`` if ``or_more`` is set."""
    return df.where(F.size("fields") >= count if or_more else F.size("fields") == count)


def extract_string_fields(
    df: DataFrame, column_names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the leading fields as string columns. Missing fields are null."""
    field_exprs = [
        f"get(fields, {index}) AS {quoted(name)}"
        for index, name in enumerate(column_names)
    ]
    return df.selectExpr(*map(quoted, keep), *field_exprs)


def extract_typed_fields(
    df: DataFrame,
    schema: StructType,
    keep: Sequence[str] = (),
    only: Collection[str] | None = None,
) -> DataFrame:
    """Select the ``keep`` columns, then the fields named and cast per ``schema``, limited to ``only`` if given.

    An empty, missing or unparseable field becomes null without affecting the rest of the row.
    """
    selected_fields = [spec for spec in schema if only is None or spec.name in only]
    string_df = extract_string_fields(df, schema.names, keep).selectExpr(
        *map(quoted, [*keep, *(spec.name for spec in selected_fields)])
    )

    def build_cast_group(dtype: DataType) -> tuple[list[str], ColumnTransform]:
        column_names = [spec.name for spec in selected_fields if spec.dataType == dtype]
        return column_names, lambda col: cast_field(col, dtype.simpleString())

    return transform_column_groups(
        string_df,
        *map(
            build_cast_group, dict.fromkeys(spec.dataType for spec in selected_fields)
        ),
    )


def split_csv(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` array by parsing each line as quoted CSV."""
    return split_fields(lines, quotes=True)


def csv_records(lines: DataFrame, header_marker: str) -> DataFrame:
    """Parse quoted CSV lines into ``fields``, dropping blank lines and header rows."""
    return drop_header_rows(drop_blank_lines(split_csv(lines)), header_marker)


def read_typed_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files with headers using an explicit schema. Values that cannot be cast become null."""
    return extract_typed_fields(
        csv_records(read_lines(spark, paths), schema[0].name), schema
    )
