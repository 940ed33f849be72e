"""Text, CSV and Parquet sinks.

Every sink fails if its path exists, unless ``replace`` is set. Replacing is non-destructive: the new
output is written first, and only then are the old part files moved to a ``_replaced-*`` subdirectory,
which Spark's readers ignore. A failed write therefore leaves the previous output intact, and other
files in the directory are never modified.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tablesieve.functions.names import column
from tablesieve.functions.text import concat_columns
from tablesieve.sources.filesystem import SUCCESS_MARKER, Location
from tablesieve.sources.readers import CSV_DIALECT, read_parquet

# Object stores implement a move as a copy, so run moves in parallel.
_PARALLEL_MOVES = 32


def write_lines(lines: DataFrame, path: str, replace: bool = False) -> None:
    """Write a DataFrame with a single string column as text, one line per non-null row."""
    (column_name,) = lines.columns
    # explode blocks predicate pushdown, which would otherwise evaluate the line expression twice.
    non_null_df = lines.select(
        F.explode(F.array(column(column_name))).alias("line")
    ).where(F.isnotnull("line"))
    _save(non_null_df.write.format("text"), Location(lines.sparkSession, path), replace)


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = "\t",
    null_text: str = "",
    replace: bool = False,
) -> None:
    """Write headerless delimited text without quoting or escaping values."""
    line = concat_columns(df.columns, sep, null_text)
    write_lines(df.select(line.alias("line")), path, replace)


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = ",",
    header: bool = False,
    replace: bool = False,
) -> None:
    """Write fully quoted CSV so that arbitrary strings round-trip through ``read_csv``."""
    writer = df.write.format("csv").options(
        sep=sep, header=header, quoteAll=True, **CSV_DIALECT
    )
    _save(writer, Location(df.sparkSession, path), replace)


def write_parquet(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads from it."""
    _save(df.write.format("parquet"), Location(df.sparkSession, path), replace)
    return read_parquet(df.sparkSession, path, df.schema)


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Write a new Parquet table partitioned by ``partition_col`` and return a DataFrame that reads from it."""
    _save(
        df.write.format("parquet").partitionBy(partition_col),
        Location(df.sparkSession, path),
        replace=False,
    )
    return read_parquet(df.sparkSession, path, df.schema)


def _save(writer: DataFrameWriter, target: Location, replace: bool) -> None:
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    if not target.exists():
        writer.save(target.url)
        return
    if not replace or target.is_file():
        raise FileExistsError(f"{target.url} already exists")

    staging_dir = target.new_folder("_pending")
    try:
        staged_output = staging_dir / "output"
        writer.save(staged_output.url)
        backup_dir = target.new_folder(f"_replaced-{datetime.now(UTC):%Y%m%dT%H%M%S}")
        # Move the old success marker out first and the new one in last, so a partial swap never looks complete.
        if target.is_complete():
            (target / SUCCESS_MARKER).move_to(backup_dir / SUCCESS_MARKER)
        _move_part_files(target, backup_dir)
        _move_part_files(staged_output, target)
        (staged_output / SUCCESS_MARKER).move_to(target / SUCCESS_MARKER)
    finally:
        staging_dir.remove()


def _move_part_files(source: Location, target: Location) -> None:
    part_files = [name for name in source.names() if name.startswith("part-")]
    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        list(pool.map(lambda name: (source / name).move_to(target / name), part_files))
