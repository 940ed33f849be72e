"""Queries that run a streaming job over a table's files and return its output once all files are processed."""

from pyspark.sql import DataFrame, SparkSession

from tablesieve.plans.detection import Detector
from tablesieve.queries.listings import concat_dummies
from tablesieve.queries.tables import load_stream, load_table
from tablesieve.sources.scratch import new_scratch_path
from tablesieve.streaming import jobs


def stream_listings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming listing lines and append each listing to the output once."""
    lines = load_stream(spark, data_dir, "listing_lines")
    return concat_dummies(
        jobs.start_listing_cleaning(lines, new_scratch_path(spark, "cleaned")).result()
    )


def stream_listings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each listing column's missing-value ratio and exact cardinality on every micro-batch."""
    listings = load_stream(spark, data_dir, "listings")
    return jobs.start_listing_profile(
        listings, new_scratch_path(spark, "profile")
    ).result()


def stream_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running total for each word."""
    lines = load_stream(spark, data_dir, "word_count_lines")
    return jobs.start_word_totals(lines, new_scratch_path(spark, "totals")).result()


def stream_passenger_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record in the manifest stream for each passenger in the key list."""
    lines = load_stream(spark, data_dir, "passenger_lines")
    keys = load_table(spark, data_dir, "passenger_keys")
    return jobs.start_passenger_lookup(
        lines, keys, new_scratch_path(spark, "lookup")
    ).result()


def stream_stock_yield_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert yield and mid price by symbol and date, applying late records and corrections."""
    return jobs.start_stock_yields(
        load_stream(spark, data_dir, "stock_lines"), new_scratch_path(spark, "yields")
    ).result()


def stream_detection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute detection rates by each of the four monitored settings from the raw telemetry stream."""
    lines = load_stream(spark, data_dir, "device_lines")
    return jobs.start_detection_rates(lines, new_scratch_path(spark, "rates")).result()


def stream_reports_daily_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's null ratio per report day, updating it as late reports arrive."""
    reports = load_stream(spark, data_dir, "device_reports")
    return jobs.start_null_monitor(reports, new_scratch_path(spark, "monitor")).result()


def stream_reports_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each incoming report's detection probability with a saved decision tree."""
    detector_path = new_scratch_path(spark, "detector")
    Detector.fit(load_table(spark, data_dir, "devices"), "tree").save(
        spark, detector_path
    )
    reports = load_stream(spark, data_dir, "device_reports")
    return jobs.start_report_scoring(
        reports, detector_path, new_scratch_path(spark, "scores")
    ).result()
