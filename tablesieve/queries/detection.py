"""Queries for malware detection rates by device configuration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesieve.datasets.telemetry import (
    LABEL,
    MODEL_CATEGORICAL_COLUMNS,
    MONITORED_PAIRS,
)
from tablesieve.operators import rates
from tablesieve.operators.collapsing import OTHER
from tablesieve.operators.interactions import compute_pairwise_rates
from tablesieve.plans.detection import (
    filter_complete_devices,
    compute_level_rates,
    select_model_columns,
    model_table,
)
from tablesieve.plans.modelling import save_report
from tablesieve.queries.tables import load_table
from tablesieve.sources.scratch import new_scratch_path


def detection_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance of the detection label among complete device records."""
    return rates.class_balance(
        filter_complete_devices(load_table(spark, data_dir, "devices")), LABEL
    )


def detection_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection rate per level of each categorical model feature, after collapsing rare levels."""
    return compute_level_rates(
        load_table(spark, data_dir, "devices")
    ).withColumnRenamed("rate", "detection_rate")


def detection_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categorical model features by the spread of detection rates across their levels."""
    return rates.rank_by_rate_spread(
        compute_level_rates(load_table(spark, data_dir, "devices"))
    )


def detection_rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pivot table of detection rates by activation channel and secure boot status."""
    channel_col = "census_activation_channel"
    boot_col = "census_is_secure_boot_enabled"
    model_df = select_model_columns(
        load_table(spark, data_dir, "devices"), [channel_col, boot_col]
    )
    model_df = model_df.withColumn(
        boot_col,
        F.when(F.col(boot_col).isin("0", "1"), F.col(boot_col)).otherwise(OTHER),
    )
    pivot_df = rates.pivot_target_rate(
        model_df, channel_col, boot_col, LABEL, values=["0", "1", OTHER]
    )
    return pivot_df.toDF(
        channel_col, "secure_boot_0", "secure_boot_1", "secure_boot_others"
    )


def detection_rate_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the three monitored rate crosstabs in wide format and return them in long format, including empty cells."""
    columns = sorted({name for pair in MONITORED_PAIRS for name in pair})
    model_df = select_model_columns(load_table(spark, data_dir, "devices"), columns)
    crosstabs = rates.Crosstabs.count(model_df, MONITORED_PAIRS, LABEL)
    save_report(spark, crosstabs.wide_tables(), new_scratch_path(spark, "crosstabs"))
    return crosstabs.long().withColumnRenamed("rate", "detection_rate")


def detection_rate_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two-way detection rates for every pair of categorical model features, to find interactions."""
    model_df = model_table(load_table(spark, data_dir, "devices"))
    return compute_pairwise_rates(
        model_df, MODEL_CATEGORICAL_COLUMNS, LABEL
    ).withColumnRenamed("rate", "detection_rate")
