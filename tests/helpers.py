"""Shared test helpers."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tablesieve.sources.readers import create_local_dataframe


def table(spark: SparkSession, schema: str, *rows) -> DataFrame:
    """Create a DataFrame from the given rows. Single-column rows may be passed as bare values."""
    return create_local_dataframe(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def make_line_table(spark: SparkSession, *lines: str) -> DataFrame:
    rows = [(line_id, "test.txt", line) for line_id, line in enumerate(lines, 1)]
    return table(spark, "line_id bigint, file_name string, line string", *rows)


def fail_on_read(df: DataFrame) -> DataFrame:
    """Add a filter to ``df`` that fails any task that reads a row."""
    return df.where("assert_true(spark_partition_id() < 0, 'made to fail') IS NULL")


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return _sort_rows(map(tuple, df.collect()))


def values_of(df: DataFrame, name: str | None = None) -> list:
    """Collect the values of one column (the first by default) in row order."""
    return [row[name or 0] for row in df.collect()]


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Read the lines of a text output directory in part-file order."""
    return [
        line
        for part in sorted(Path(output_dir).glob("part-*"))
        for line in part.read_text().split("\n")[:-1]
    ]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, with a tolerance for floating-point summation error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        differences = [
            (a, b)
            for a, b in zip(actual_row, expected_row, strict=True)
            if not _values_match(a, b)
        ]
        assert not differences, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(map(tuple, df.collect()), expected)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (0,) if v is None else (2,) if v != v else (1, v) for v in row
        ],
    )


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and type(a) is type(b)
