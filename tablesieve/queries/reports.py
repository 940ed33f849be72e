"""Queries that apply statistics and models fitted on the devices to their later reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesieve.datasets.telemetry import (
    CATEGORICAL_COLUMNS,
    KEY,
    LABEL,
    MODEL_CATEGORICAL_COLUMNS,
    REPAIRS,
    ROLES,
    MONITORED_SETTINGS,
)
from tablesieve.ml.indexing import CategoryIndex
from tablesieve.operators.cleaner import TableCleaner
from tablesieve.operators.joins import filter_by_keys
from tablesieve.operators.level_store import LevelStore
from tablesieve.operators.levels import compute_level_drift
from tablesieve.plans.detection import Detector
from tablesieve.plans.device_store import DeviceStore
from tablesieve.queries.tables import load_table
from tablesieve.queries.telemetry import build_feature_projection
from tablesieve.sources.scratch import new_scratch_path


def devices_filter_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices that have at least one report."""
    devices, reports = _load_devices_and_reports(spark, data_dir)
    devices = devices.select(KEY, "engine_version", "smart_screen", LABEL)
    return filter_by_keys(devices, reports.select(KEY), KEY, unique=True)


def devices_merge_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each device's latest report into a stored copy of the devices table and return it."""
    devices, reports = _load_devices_and_reports(spark, data_dir)
    store = DeviceStore(spark, new_scratch_path(spark, "device_store"))
    store.create(devices)
    store.merge(reports)
    return store.read().select(
        KEY,
        "outcome",
        "reported_at",
        "engine_version",
        "app_version",
        "smart_screen",
        LABEL,
    )


def reports_level_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert daily report batches into the level store and return its contents.

    The first run merges every day except the last. The second run receives all days and merges
    only the unprocessed one.
    """
    reports = load_table(spark, data_dir, "device_reports")
    path = new_scratch_path(spark, "level_store")
    day = F.col("received_at").cast("date")
    LevelStore(spark, path, CATEGORICAL_COLUMNS).merge(
        reports.where(day < reports.agg(F.max(day)).first()[0]), day
    )
    store = LevelStore(spark, path, CATEGORICAL_COLUMNS)
    store.merge(reports, day)
    return store.read()


def reports_level_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift from devices to reports for each categorical model feature."""
    drift = compute_level_drift(
        *_load_devices_and_reports(spark, data_dir), MODEL_CATEGORICAL_COLUMNS
    )
    return drift.withColumnsRenamed(
        {"baseline_levels": "device_levels", "current_levels": "report_levels"}
    )


def reports_apply_cleaner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a cleaner on the devices, save and reload it, then apply it to the reports."""
    devices, reports = _load_devices_and_reports(spark, data_dir)
    path = new_scratch_path(spark, "cleaner")
    TableCleaner.fit(devices, ROLES, REPAIRS).save(spark, path)
    # The key is also a feature, so pass it through the cleaner under an alias.
    cleaned = TableCleaner.load(spark, path).transform(
        reports.withColumn("id", F.col(KEY)), ["id", "received_at"]
    )
    return cleaned.select(
        F.col("id").alias(KEY),
        "received_at",
        *build_feature_projection(cleaned.columns)
    )


def reports_setting_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each report's monitored settings using the device vocabularies, with an extra index for unseen levels."""
    devices, reports = _load_devices_and_reports(spark, data_dir)
    index = CategoryIndex.fit(devices, MONITORED_SETTINGS)
    return index.transform(
        reports.select(KEY, "received_at", *MONITORED_SETTINGS)
    ).drop(*MONITORED_SETTINGS)


def reports_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each report's categorical features using vocabularies fitted on the devices."""
    devices, reports = _load_devices_and_reports(spark, data_dir)
    return CategoryIndex.fit(devices, MODEL_CATEGORICAL_COLUMNS).one_hot(
        reports, keep=[KEY, "received_at"]
    )


def reports_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each report's detection probability with a saved and reloaded logistic regression model."""
    devices, reports = _load_devices_and_reports(spark, data_dir)
    path = new_scratch_path(spark, "detector")
    Detector.fit(devices, "logistic").save(spark, path)
    return Detector.load(spark, path).score(reports)


def _load_devices_and_reports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "devices"), load_table(
        spark, data_dir, "device_reports"
    )
