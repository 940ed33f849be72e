"""Text, CSV and Parquet sources."""

from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tablesieve.sources.filesystem import Location

# Schema of a persisted line table; line_id increases in arrival order.
LINE_SCHEMA = "line_id bigint, file_name string, line string"

# Quotes are escaped by doubling, backslashes are literal, and whitespace around values is preserved.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files into a line table with columns ``line_id``, ``file_name`` and ``line``.

    ``line_id`` orders lines by file name and then by position in the file. It is a struct because
    assigning consecutive line numbers across file splits would require a second pass.
    """
    line_id = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("sequence"),
    )
    return spark.read.text(paths if isinstance(paths, str) else list(paths)).select(
        line_id.alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
    )


def read_head(
    spark: SparkSession, paths: str | Sequence[str], line_count: int
) -> DataFrame:
    """Read a line table from just enough whole files, in name order, to cover ``line_count`` lines."""
    files = []
    for file in sorted(read_lines(spark, paths).inputFiles()):
        files.append(unquote(file))
        line_count -= spark.read.text(files[-1]).limit(line_count).count()
        if not line_count:
            break
    return read_lines(spark, files or paths)


def read_csv(
    spark: SparkSession, path: str, column_names: Sequence[str], sep: str = ","
) -> DataFrame:
    """Read headerless, well-formed quoted CSV as string columns, allowing multiline records.

    Empty fields become empty strings, and a record with the wrong field count fails the read. Each file
    is read by one task. For malformed or very large single files, use ``read_lines`` and ``split_fields``.
    """
    schema = StructType([StructField(name, StringType()) for name in column_names])
    df = spark.read.csv(
        path, schema, sep=sep, multiLine=True, mode="FAILFAST", **CSV_DIALECT
    )
    return df.na.fill("")


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table, raising ``FileNotFoundError`` if its success marker is missing."""
    if not Location(spark, path).is_complete():
        raise FileNotFoundError(f"{path} is not a completely written table")
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow so that reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
