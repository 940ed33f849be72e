"""Queries over the raw telemetry export."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesieve.datasets.telemetry import (
    CATEGORICAL_COLUMNS,
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
    SCHEMA,
)
from tablesieve.functions.text import concat_columns
from tablesieve.operators.type_audit import audit_cells, infer_types
from tablesieve.plans import telemetry
from tablesieve.queries.tables import load_table
from tablesieve.sources.scratch import new_scratch_path


def telemetry_head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first 10,000 lines of the export to a sample file and return them."""
    sample = telemetry.run_head_sample(
        load_table(spark, data_dir, "device_lines"), new_scratch_path(spark, "trial")
    )
    return sample.select("line_id", "sample_position", "file_name", "line")


def telemetry_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from the first 10,000 lines and count type mismatches in the full export."""
    return infer_types(
        load_table(spark, data_dir, "device_lines"), SCHEMA.names, telemetry.TRIAL_LINES
    )


def telemetry_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per numeric column, values that fail to cast to the declared type and those that need 64 bits."""
    return audit_cells(load_table(spark, data_dir, "device_lines"), SCHEMA)


def telemetry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export into a stored table with the declared schema."""
    records = telemetry.run_ingest(
        load_table(spark, data_dir, "device_lines"), new_scratch_path(spark, "devices")
    )
    return records.select(
        "line_id",
        KEY,
        *build_feature_projection([n for n in records.columns if n != KEY]),
        LABEL,
    )


def telemetry_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the export's columns, repair values, collapse rare levels and drop incomplete rows."""
    cleaned, _ = telemetry.run_cleaning(
        load_table(spark, data_dir, "device_lines"), new_scratch_path(spark, "cleaned")
    )
    return cleaned.select(*build_feature_projection(cleaned.columns), LABEL)


def telemetry_clean_and_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export, fit a decision tree and return its train and test metrics."""
    lines = load_table(spark, data_dir, "device_lines")
    metrics = telemetry.run_cleaning_and_modelling(
        lines, new_scratch_path(spark, "work")
    )["metrics"]
    return metrics.select(
        "subset",
        metrics.agg(F.sum("row_count")).scalar().alias("total_rows"),
        metrics.agg(F.sum("positives")).scalar().alias("total_positives"),
        *["feature_count", "row_count", "tp", "fp", "tn", "fn", "weighted_recall"],
    )


def build_feature_projection(input_cols: Sequence[str]) -> list[Column]:
    """Build a fixed-schema projection of the features in ``input_cols``.

    Categorical columns are concatenated with ``|`` into ``joined_levels``. The eight numeric
    columns follow, with nulls for any that are absent.
    """
    joined_levels = concat_columns(
        [name for name in CATEGORICAL_COLUMNS if name in input_cols], "|"
    ).alias("joined_levels")
    numeric_cols = [
        F.col(n) if n in input_cols else F.lit(None).cast(SCHEMA[n].dataType).alias(n)
        for n in NUMERIC_COLUMNS
    ]
    return [joined_levels, *numeric_cols]
