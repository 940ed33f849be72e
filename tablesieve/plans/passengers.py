"""Jobs for ship passenger manifests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesieve.datasets.passengers import FIELD_NAMES, FIELD_TYPES, KEY
from tablesieve.functions.arithmetic import finite_or_null, round_half_up
from tablesieve.functions.parsing import cast_field
from tablesieve.functions.text import is_blank
from tablesieve.operators.cleaning import trim_cells
from tablesieve.operators.joins import flag_by_keys, lookup_records
from tablesieve.operators.summaries import summarise_cohorts, format_rows
from tablesieve.plans.programs import VOYAGE_MAPPER, VOYAGE_REDUCER
from tablesieve.plans.text import run_map_reduce
from tablesieve.sources.records import (
    drop_header_rows,
    field,
    filter_field_count,
    extract_string_fields,
    split_fields,
)
from tablesieve.sources.scratch import checkpoint
from tablesieve.sources.writers import write_delimited, write_lines, write_parquet

_SUMMARY_TEMPLATE = "Passengers: {passengers}\tSurvived: {survived}\tMale: {male}\tFemale: {female}\tMean age: {age}"


def parse_manifest_entries(
    lines: DataFrame, last_required_field: str, exactly: bool = False
) -> DataFrame:
    """Parse passenger lines that have all fields up to ``last_required_field`` into ``line_id`` and string columns."""
    entries = drop_header_rows(split_fields(lines), KEY)
    entries = filter_field_count(
        entries, FIELD_NAMES.index(last_required_field) + 1, or_more=not exactly
    )
    return extract_string_fields(entries, FIELD_NAMES, keep=["line_id"])


def run_ingest(lines: DataFrame, output_path: str) -> DataFrame:
    """Write lines with the expected field count as a typed table. Values are trimmed; unparseable ones become null."""
    entries = parse_manifest_entries(lines, FIELD_NAMES[-1], exactly=True)
    entries = trim_cells(
        entries, [name for name, dtype in FIELD_TYPES.items() if dtype == "string"]
    )
    typed = entries.withColumns(
        {name: cast_field(F.col(name), dtype) for name, dtype in FIELD_TYPES.items()}
    )
    return write_parquet(typed, output_path)


def parse_entries_with_age(lines: DataFrame) -> DataFrame:
    """Return the trimmed ID, ``line_id`` and ``survived`` of entries with a non-blank age. Supports streaming input."""
    entries = (
        parse_manifest_entries(lines, "age")
        .where(~is_blank(F.col("age")))
        .select(KEY, "line_id", "survived")
    )
    return trim_cells(entries, [KEY])


def lookup_passengers(lines: DataFrame, key_lines: DataFrame) -> DataFrame:
    """Return the first entry with a non-blank age for each passenger in ``key_lines``."""
    return lookup_records(
        parse_entries_with_age(lines),
        key_lines.select("line"),
        KEY,
        order_by=["line_id"],
    )


def run_lookup(lines: DataFrame, key_lines: DataFrame, output_path: str) -> DataFrame:
    """Write one tab-separated line per matched passenger with their survival status."""
    matched = checkpoint(lookup_passengers(lines, key_lines).drop("line_id"))
    write_delimited(matched, output_path, replace=True)
    return matched


def run_survival_summary(lines: DataFrame, output_path: str) -> DataFrame:
    """Write the passenger, survivor, male and female counts and the mean age as one formatted line."""
    summary = _summarise_survival(parse_manifest_entries(lines, "age"))
    # Fall back to the unrounded mean if rounding overflows; a value that large has no fractional part.
    mean_age = F.coalesce(
        finite_or_null(round_half_up(F.col("mean_age"), 2)), "mean_age"
    )
    summary = checkpoint(summary.withColumn("mean_age", mean_age))
    with_age = summary.withColumn(
        "age", F.coalesce(F.col("mean_age").cast("string"), F.lit("NA"))
    )
    write_lines(
        format_rows(with_age, _SUMMARY_TEMPLATE).select("line"),
        output_path,
        replace=True,
    )
    return summary


def summarise_voyage_cohorts(lines: DataFrame, key_lines: DataFrame) -> DataFrame:
    """Summarise survival per voyage, separately for passengers ``listed`` in ``key_lines`` and all others."""
    entries = trim_cells(parse_manifest_entries(lines, "voyage"), [KEY])
    return _summarise_survival(
        flag_by_keys(entries, key_lines.select("line"), KEY, "listed"),
        "voyage",
        "listed",
    )


def run_voyage_map_reduce(lines: DataFrame, output_path: str) -> DataFrame:
    """Count passengers and survivors per voyage with external programs.

    The reducer is also used as a combiner, so no single process reads all passengers of the largest voyage.
    """
    valid_lines = lines.where(~F.col("line").rlike("[\t\n\r]"))
    totals = run_map_reduce(
        valid_lines, VOYAGE_MAPPER, VOYAGE_REDUCER, output_path, combiner=VOYAGE_REDUCER
    )
    return split_fields(totals, "\t").select(
        field(1).alias("voyage"),
        field(2).cast("bigint").alias("passengers"),
        field(3).cast("bigint").alias("survivors"),
    )


def _summarise_survival(entries: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate survival statistics. Any ``sex`` value other than exactly ``male`` is counted as ``female``."""
    typed = entries.withColumns(
        {
            name: cast_field(F.col(name), FIELD_TYPES[name])
            for name in ("survived", "age")
        }
    )
    summary = summarise_cohorts(
        typed,
        flag="survived",
        category="sex",
        match="male",
        measure="age",
        by=group_cols,
    )
    return summary.toDF(
        *group_cols, "passengers", "survived", "male", "female", "mean_age"
    )
