"""Schemas and loaders for the tables in a data directory. Each is a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from tablesieve.datasets import listings, telemetry
from tablesieve.sources.readers import LINE_SCHEMA
from tablesieve.streaming.sources import stream_table

SCHEMAS = {
    "devices": telemetry.SCHEMA,
    "device_reports": telemetry.REPORT_SCHEMA,
    "listings": listings.SCHEMA,
    "documents": "text string",
    "device_lines": LINE_SCHEMA,
    "listing_lines": LINE_SCHEMA,
    "passenger_lines": LINE_SCHEMA,
    "passenger_keys": LINE_SCHEMA,
    "stock_lines": LINE_SCHEMA,
    "word_count_lines": LINE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table's files as a streaming DataFrame."""
    return stream_table(spark, table_path(data_dir, name), SCHEMAS[name])
