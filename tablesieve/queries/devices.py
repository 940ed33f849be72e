"""Queries that profile, screen and prepare the typed device table."""

from pyspark.sql import DataFrame, SparkSession

from tablesieve.datasets.telemetry import (
    CATEGORICAL_COLUMNS,
    KEY,
    LABEL,
    MODEL_CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    REPAIRS,
)
from tablesieve.operators import collapsing, levels, profiling, screening, sketches
from tablesieve.plans.detection import model_table
from tablesieve.queries.tables import load_table, table_path
from tablesieve.sources.scratch import checkpoint

LONG_TAIL_COLUMNS = (
    "av_sig_version",
    "country_identifier",
    "city_identifier",
    "census_oem_model_identifier",
    "census_processor_model_identifier",
    "census_firmware_version_identifier",
)
COVERAGE_PERCENTAGES = (50, 70, 85, 95, 99)


def devices_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's dimensions and each column's name and stored data type."""
    return profiling.describe_table(
        spark.read.parquet(table_path(data_dir, "devices"))
    ).drop("nullable")


def devices_null_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and null ratio of each column."""
    return profiling.null_ratios(load_table(spark, data_dir, "devices")).drop(
        "row_count"
    )


def devices_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each column."""
    return profiling.count_distinct_values(load_table(spark, data_dir, "devices"))


def devices_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each categorical column."""
    return levels.value_counts(
        load_table(spark, data_dir, "devices"), CATEGORICAL_COLUMNS
    )


def devices_cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each level's share of devices and its cumulative share by descending frequency."""
    return levels.cumulative_share(
        load_table(spark, data_dir, "devices"), CATEGORICAL_COLUMNS
    )


def devices_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows lost to missing values in each column, and how many dropping that column would recover."""
    return profiling.compute_row_loss(
        load_table(spark, data_dir, "devices"), [*NUMERIC_COLUMNS, LABEL]
    )


def devices_repair_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls that have a known meaning and correct misspellings in the two repairable columns."""
    return REPAIRS.transform(
        load_table(spark, data_dir, "devices").select(KEY, *REPAIRS.columns)
    )


def devices_screen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feature as kept, too sparse, ID-like, near-constant or diffuse."""
    return screening.screen_columns(
        load_table(spark, data_dir, "devices"), CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
    ).drop("row_count")


def devices_frequent_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent levels of each categorical column and the rules that selected them."""
    return collapsing.find_frequent_levels(
        load_table(spark, data_dir, "devices"), CATEGORICAL_COLUMNS
    )


def devices_coverage_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained levels and collapsed rows at each coverage limit."""
    devices = load_table(spark, data_dir, "devices")
    return collapsing.sweep_coverage_limits(
        devices, MODEL_CATEGORICAL_COLUMNS, COVERAGE_PERCENTAGES
    )


def devices_collapsed_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the levels remaining after repair and collapsing, with the number of raw values mapped to each."""
    counts = checkpoint(
        levels.value_counts(
            load_table(spark, data_dir, "devices"), MODEL_CATEGORICAL_COLUMNS
        )
    )
    return collapsing.collapse_level_table(counts, REPAIRS)


def devices_collapse_long_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse rare levels in six high-cardinality columns."""
    devices = load_table(spark, data_dir, "devices").select(KEY, *LONG_TAIL_COLUMNS)
    return collapsing.collapse_rare_levels(devices, LONG_TAIL_COLUMNS)


def devices_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete device records with 34 collapsed categorical features, eight numeric features and the label."""
    return model_table(load_table(spark, data_dir, "devices"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count using fixed-size sketches."""
    return sketches.approx_distinct_counts(load_table(spark, data_dir, "devices"))


def approx_heavy_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (levels covering at least 5% of devices) without computing full value counts."""
    return sketches.approx_heavy_levels(
        load_table(spark, data_dir, "devices"), CATEGORICAL_COLUMNS
    )


def approx_screen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a preliminary screening of the categorical columns using sketches."""
    return sketches.approx_screen_columns(
        load_table(spark, data_dir, "devices"), CATEGORICAL_COLUMNS
    )
