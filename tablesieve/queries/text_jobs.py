"""Queries over passenger manifests, stock prices, word counts and documents."""

from pyspark.sql import DataFrame, SparkSession

from tablesieve.datasets.passengers import FIELD_NAMES
from tablesieve.plans import passengers, stocks, text
from tablesieve.queries.tables import load_table
from tablesieve.sources.scratch import new_scratch_path


def passenger_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up survival for each passenger in the key list, using their first record with an age."""
    lines, keys = (
        load_table(spark, data_dir, name)
        for name in ("passenger_lines", "passenger_keys")
    )
    return passengers.run_lookup(lines, keys, new_scratch_path(spark, "lookup"))


def passenger_column_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ID, survival, fare and port fields by position from every raw manifest line."""
    names = ("passenger_id", "survived", "fare", "port")
    positions = [FIELD_NAMES.index(name) + 1 for name in names]
    lines = load_table(spark, data_dir, "passenger_lines")
    return text.run_extract(lines, positions, new_scratch_path(spark, "extract")).toDF(
        *names
    )


def passenger_survival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with passenger, survivor, male and female counts and the mean age."""
    lines = load_table(spark, data_dir, "passenger_lines")
    return passengers.run_survival_summary(lines, new_scratch_path(spark, "summary"))


def passenger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest manifest lines with the expected field count into a stored, typed table."""
    return passengers.run_ingest(
        load_table(spark, data_dir, "passenger_lines"),
        new_scratch_path(spark, "passengers"),
    )


def passenger_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate survival by voyage and by whether the passenger is in the key list."""
    lines, keys = (
        load_table(spark, data_dir, name)
        for name in ("passenger_lines", "passenger_keys")
    )
    return passengers.summarise_voyage_cohorts(lines, keys)


def external_map_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers and survivors per voyage with an awk mapper and reducer."""
    lines = load_table(spark, data_dir, "passenger_lines")
    return passengers.run_voyage_map_reduce(lines, new_scratch_path(spark, "voyages"))


def stock_daily_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price record's open-to-close yield as a number and a formatted report line."""
    return stocks.run_daily_yields(
        load_table(spark, data_dir, "stock_lines"), new_scratch_path(spark, "yields")
    )


def stock_mid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of the open and close prices for each price record."""
    return stocks.run_mid_prices(
        load_table(spark, data_dir, "stock_lines"),
        new_scratch_path(spark, "mid_prices"),
    )


def stock_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean yield and mean mid price per symbol over the whole period."""
    return stocks.summarise_by_symbol(load_table(spark, data_dir, "stock_lines"))


def stock_external_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's high and low prices with an awk program and return typed rows."""
    return stocks.extract_price_ranges(load_table(spark, data_dir, "stock_lines"))


def text_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines across all documents."""
    return text.run_line_count(
        load_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "count"),
        "text",
    )


def word_count_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the partial counts for each word and number the words in sorted order."""
    return text.run_word_totals(
        load_table(spark, data_dir, "word_count_lines"),
        new_scratch_path(spark, "totals"),
    )
