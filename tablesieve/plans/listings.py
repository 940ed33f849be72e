"""Jobs for raw car listing files: ingestion, auditing rejected lines, profiling, cleaning and modelling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesieve.datasets.listings import RAW_COLUMNS, CLEANING_SPEC, KEY, MEASURES
from tablesieve.functions.text import is_blank
from tablesieve.ml.experiment import Experiment
from tablesieve.ml.splitting import assign_subsets
from tablesieve.operators.cleaning import (
    CleaningSpec,
    clean_cells,
    has_measure,
    trim_cells,
)
from tablesieve.operators.columns import Roles
from tablesieve.operators.levels import value_counts
from tablesieve.operators.profiling import merge_profiles, profile_levels
from tablesieve.sources.readers import read_parquet
from tablesieve.sources.records import (
    drop_header_rows,
    filter_field_count,
    is_header,
    extract_string_fields,
    split_csv,
)
from tablesieve.sources.scratch import stage
from tablesieve.sources.writers import write_delimited, write_parquet, write_partitioned

_DAILY_PROFILE_SCHEMA = (
    "crawl_date date, column_name string, level_value string, row_count bigint"
)


def parse_listing_records(lines: DataFrame) -> DataFrame:
    """Parse each non-header line with exactly 66 fields into ``line_id`` and 66 string columns."""
    records = filter_field_count(
        drop_header_rows(split_csv(lines), KEY), len(RAW_COLUMNS)
    )
    return extract_string_fields(records, RAW_COLUMNS, keep=["line_id"])


def run_ingest(lines: DataFrame, output_path: str) -> DataFrame:
    """Write the parsed records to Parquet as named string columns."""
    return write_parquet(parse_listing_records(lines), output_path)


def run_quarantine(lines: DataFrame, output_path: str) -> DataFrame:
    """Write each line that is not a valid record, with its full text, rejection ``reason`` and ``field_count``."""
    blank = is_blank(F.col("line"))
    num_fields = F.size("fields")
    reason = _first_matching_label(
        blank=blank,
        header=is_header(KEY),
        too_few_fields=num_fields < len(RAW_COLUMNS),
        too_many_fields=num_fields > len(RAW_COLUMNS),
    )
    classified = split_csv(lines).select(
        "line_id",
        "file_name",
        reason.alias("reason"),
        F.when(blank, 0).otherwise(num_fields).alias("field_count"),
        "line",
    )
    return write_parquet(classified.where(F.isnotnull("reason")), output_path)


def compute_cleaning_funnel(lines: DataFrame) -> DataFrame:
    """Count the lines dropped at each cleaning step and the lines kept, per file."""
    outcomes = {
        "blank_lines": is_blank(F.col("line")),
        "header_lines": is_header(KEY),
        "wrong_width": F.size("fields") != len(RAW_COLUMNS),
        "no_power": ~has_measure("peak_power", MEASURES["peak_power"]),
        "no_torque": ~has_measure("peak_torque", MEASURES["peak_torque"]),
        "kept": F.lit(True),
    }
    parsed = extract_string_fields(
        split_csv(lines), RAW_COLUMNS, keep=["file_name", "line", "fields"]
    )
    return (
        parsed.withColumn("fate", _first_matching_label(**outcomes))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            *[F.count_if(F.col("fate") == name).alias(name) for name in outcomes],
        )
    )


def run_profile(lines: DataFrame, output_path: str) -> DataFrame:
    """Write each column's value counts to ``values`` and one summary row per column to ``report``."""
    levels = value_counts(parse_listing_records(lines), RAW_COLUMNS, single_scan=True)
    levels = write_parquet(levels, f"{output_path}/values", replace=True)
    report = profile_levels(levels, RAW_COLUMNS).withColumnRenamed(
        "row_count", "record_count"
    )
    return write_parquet(report, f"{output_path}/report", replace=True)


def save_daily_profiles(listings: DataFrame, output_path: str) -> None:
    """Write daily value counts, partitioned by ``crawl_date``."""
    write_partitioned(
        value_counts(listings, RAW_COLUMNS, by=["crawl_date"]),
        output_path,
        "crawl_date",
    )


def merge_daily_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Build a profile across all days using only the saved daily value counts."""
    daily_counts = read_parquet(spark, path, StructType.fromDDL(_DAILY_PROFILE_SCHEMA))
    return merge_profiles(daily_counts, "crawl_date", RAW_COLUMNS)


def clean_listings(
    lines: DataFrame, spec: CleaningSpec = CLEANING_SPEC, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert records to numeric columns, dropping records missing power or torque. Supports streaming input."""
    return clean_cells(parse_listing_records(lines), spec, keep)


def run_cleaning(
    lines: DataFrame, output_path: str, spec: CleaningSpec = CLEANING_SPEC
) -> DataFrame:
    """Write the cleaned records as headerless comma-separated text, with nulls as empty fields."""
    cleaned = clean_listings(lines, spec)
    write_delimited(cleaned, output_path, sep=",", replace=True)
    return lines.sparkSession.read.csv(
        output_path, cleaned.schema, pathGlobFilter="part-*"
    )


def score_accidents(lines: DataFrame) -> DataFrame:
    """Predict ``has_accidents`` from the other cleaned columns of every complete record.

    Rows are split by car, so duplicate listings cannot leak between the training and test sets.
    """
    cleaned = stage(trim_cells(clean_listings(lines, keep=["line_id", KEY]), [KEY]))
    roles = Roles.by_type(cleaned.drop("line_id", KEY), "has_accidents")
    with Experiment.on(
        assign_subsets(cleaned, KEY), roles, keep=["line_id"]
    ) as experiment:
        return experiment.predictions(experiment.training.fit("logistic"))


def _first_matching_label(**conditions: Column) -> Column:
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
