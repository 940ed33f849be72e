"""Jobs for plain text files: field extraction, line counts, word count aggregation and MapReduce."""

import os
import shlex
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.parsing import to_number
from tablesieve.operators.columns import select_positions
from tablesieve.operators.external import map_reduce
from tablesieve.operators.ordering import add_row_numbers
from tablesieve.operators.summaries import count_lines, sum_by_key
from tablesieve.sources.readers import read_lines
from tablesieve.sources.records import (
    field,
    filter_field_count,
    extract_string_fields,
    split_fields,
    strip_lines,
)
from tablesieve.sources.scratch import checkpoint
from tablesieve.sources.writers import write_delimited, write_lines


def run_extract(
    lines: DataFrame, positions: Sequence[int], output_path: str, sep: str = ","
) -> DataFrame:
    """Write each line's fields at ``positions`` as tab-separated text, leaving missing fields empty."""
    fields = extract_string_fields(
        split_fields(lines, sep), [f"field_{n}" for n in range(1, max(positions) + 1)]
    )
    selected = select_positions(fields, positions).na.fill("")
    write_delimited(selected, output_path, replace=True)
    return selected


def run_line_count(
    df: DataFrame, output_path: str, text_col: str | None = None
) -> DataFrame:
    """Write the total line count of a DataFrame of lines, or of the multiline text in ``text_col``."""
    total = checkpoint(count_lines(df, text_col))
    write_delimited(total, output_path, replace=True)
    return total


def word_totals(lines: DataFrame) -> DataFrame:
    """Sum counts by word from ``<word> <integer>`` lines (single space), skipping malformed lines."""
    pairs = filter_field_count(split_fields(strip_lines(lines), " "), 2)
    counts = pairs.select(
        field(1).alias("word"), to_number(field(2), "bigint").alias("count")
    )
    return sum_by_key(counts.na.drop(), "word", "count").withColumnRenamed(
        "row_count", "line_count"
    )


def run_word_totals(lines: DataFrame, output_path: str) -> DataFrame:
    """Write each word and its total as tab-separated text, sorted by word across all output files."""
    totals = add_row_numbers(
        word_totals(lines).select("word", "total"), [F.col("word")], "word_position"
    )
    write_delimited(totals.select("word", "total"), output_path, replace=True)
    return totals


def run_map_reduce(
    lines: DataFrame,
    mapper: str | Path,
    reducer: str | Path,
    output_path: str,
    combiner: str | Path | None = None,
    side_files: Sequence[str | Path] = (),
) -> DataFrame:
    """Run a user-supplied mapper and reducer over the lines and write the reducer's output.

    A program given as a local file path is shipped to the executors and run there. Any other value is
    treated as a shell command. In both cases, ``side_files`` are available in the working directory.
    """
    files = list(side_files)

    def prepare_command(program: str | Path) -> str:
        if not os.path.isfile(program):
            return str(program)
        files.append(program)
        return shlex.quote(f"./{Path(program).name}")

    commands = (
        prepare_command(mapper),
        prepare_command(reducer),
        combiner and prepare_command(combiner),
    )
    write_lines(map_reduce(lines, *commands, files=files), output_path, replace=True)
    return read_lines(lines.sparkSession, output_path).select("line")
