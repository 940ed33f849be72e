"""Pipe a DataFrame through user-supplied external programs, with one process per task.

Programs are shell commands that read and write UTF-8 lines. Spark's ``TRANSFORM`` streams input to
them from the JVM, and a non-zero exit status fails the job. Tasks can be retried after a failure, so
programs should be deterministic and free of side effects.
"""

import io
import tarfile
import uuid
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesieve.functions.names import column
from tablesieve.functions.parsing import FLOATING_TYPES, INTEGER_TYPES, to_number
from tablesieve.functions.text import concat_columns
from tablesieve.sources.filesystem import Location
from tablesieve.sources.records import field, split_fields
from tablesieve.sources.scratch import new_scratch_path

# Escape sequences pipe_rows uses for characters that would break a line or field. "%" must come first.
_ESCAPES = {"%": "%25", "\t": "%09", "\n": "%0A", "\r": "%0D", "\0": "%00"}
_NULL_MARKER = "%N"


def ship_files(spark: SparkSession, files: Sequence[str | Path]) -> str | None:
    """Distribute local programs and supporting files to all current and future executors.

    Returns the directory that holds the files under their base names. Each call uses a unique
    directory, so jobs in the same session can use different files with the same name.
    """
    if not files:
        return None
    paths = sorted({Path(file).absolute() for file in files})
    if len({path.name for path in paths}) < len(paths):
        raise ValueError(
            f"shipped files need different names: {[str(path) for path in paths]}"
        )
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w", dereference=True) as archive:
        for path in paths:
            archive.add(path, path.name)
    archive_name = f"programs-{uuid.uuid4().hex}.tar"
    archive_location = Location(spark, new_scratch_path(spark, archive_name))
    archive_location.write_bytes(buffer.getvalue())
    spark.sparkContext.addArchive(archive_location.url)
    return archive_name


def pipe_lines(
    lines_df: DataFrame, command: str, working_dir: str | None = None
) -> DataFrame:
    """Pipe the ``line`` column through a command, optionally run in a ``ship_files`` directory, and return its output lines."""
    # Spark does not preserve file permissions when it extracts archives.
    script = (
        "set -o pipefail; "
        + (f"cd {working_dir} && chmod -R u+x . || exit; " if working_dir else "")
        + command
    )
    # Unicode escapes protect quotes, braces and ${...} from SQL parsing and variable substitution.
    escaped_script = "".join(
        char if char.isalnum() or char == " " else f"\\U{ord(char):08X}"
        for char in script
    )
    row_format = r"ROW FORMAT DELIMITED FIELDS TERMINATED BY '\n'"
    output_df = lines_df.sparkSession.sql(
        f"SELECT TRANSFORM(line) {row_format} USING '{escaped_script}' AS (line STRING) {row_format} FROM {{lines}}",
        lines=lines_df.select("line"),
    )
    # TRANSFORM parses the line \N as null, so restore the original text.
    return output_df.select(F.coalesce("line", F.lit(r"\N")).alias("line"))


def pipe_rows(
    df: DataFrame,
    command: str,
    schema: StructType | str,
    files: Sequence[str | Path] = (),
) -> DataFrame:
    """Pipe rows through a command as tab-separated lines and parse its output using ``schema``.

    In both directions, null is encoded as ``%N``, and percent signs, tabs, line breaks and NUL within
    a field are percent-encoded, so any string round-trips. Output fields that are missing or cannot
    be cast to their type become null.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    cols_to_escape = [
        name for name, dtype in df.dtypes if dtype not in INTEGER_TYPES + FLOATING_TYPES
    ]
    escaped_df = df.withColumns(
        {name: _escape_field(column(name).cast("string")) for name in cols_to_escape}
    )
    input_df = escaped_df.select(
        concat_columns(df.columns, "\t", _NULL_MARKER).alias("line")
    )
    output_df = split_fields(
        pipe_lines(input_df, command, ship_files(df.sparkSession, files)), "\t"
    )
    return output_df.select(
        *[
            _parse_field(field(position), schema_field.dataType.simpleString()).alias(
                schema_field.name
            )
            for position, schema_field in enumerate(schema, 1)
        ]
    )


def map_reduce(
    lines_df: DataFrame,
    mapper: str,
    reducer: str,
    combiner: str | None = None,
    files: Sequence[str | Path] = (),
) -> DataFrame:
    """Run mapper and reducer commands over the ``line`` column and return the reducer's output lines.

    A mapped line's key is the text before its first tab. All lines for a key reach the same reducer
    consecutively. A ``combiner`` pre-aggregates each mapper's sorted output before the shuffle, which
    distributes the work for a hot key across all mappers. Without one, duplicate lines are shuffled
    and sorted as a single line with a count, then expanded again for the reducer.
    """
    working_dir = ship_files(lines_df.sparkSession, files)
    key = F.substring_index("line", "\t", 1)

    def shuffle_and_sort(df: DataFrame) -> DataFrame:
        return df.repartition(key).sortWithinPartitions(key, "line")

    mapped_df = pipe_lines(lines_df, mapper, working_dir)
    if combiner:
        return pipe_lines(
            shuffle_and_sort(
                pipe_lines(mapped_df.sortWithinPartitions(key), combiner, working_dir)
            ),
            reducer,
            working_dir,
        )
    line_counts_df = mapped_df.groupBy("line").agg(F.count("*").alias("copies"))
    return pipe_lines(
        _replicate_lines(shuffle_and_sort(line_counts_df)), reducer, working_dir
    )


def _replicate_lines(
    line_counts_df: DataFrame, block_size: int = 1_000_000
) -> DataFrame:
    """Repeat each line ``copies`` times, in blocks because one array cannot hold billions of elements."""
    blocks_df = line_counts_df.selectExpr(
        "line", f"explode(sequence(copies, 1, -{block_size})) AS remaining"
    )
    return blocks_df.selectExpr(
        "line", f"explode(sequence(1, int(least(remaining, {block_size}))))"
    ).select("line")


def _escape_field(text: Column) -> Column:
    escaped = text
    for char, escape_seq in _ESCAPES.items():
        escaped = F.replace(escaped, F.lit(char), F.lit(escape_seq))
    return F.when(text.rlike(f"[{''.join(_ESCAPES)}]"), escaped).otherwise(text)


def _parse_field(raw_value: Column, dtype: str) -> Column:
    if dtype in INTEGER_TYPES + FLOATING_TYPES:
        return to_number(_unescape_field(raw_value), dtype)
    return _unescape_field(raw_value).try_cast(dtype)


def _unescape_field(raw_value: Column) -> Column:
    unescaped = raw_value
    for char, escape_seq in reversed(_ESCAPES.items()):
        unescaped = F.replace(unescaped, F.lit(escape_seq), F.lit(char))
    return F.when(~raw_value.contains("%"), raw_value).when(
        raw_value != _NULL_MARKER, unescaped
    )
