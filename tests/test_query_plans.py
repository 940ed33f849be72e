"""Tests for the physical plan properties that determine whether a job scales to very large inputs."""

import re

import pytest

from tablesieve.datasets.telemetry import CATEGORICAL_COLUMNS
from tablesieve.plans.listings import clean_listings
from tablesieve.plans.telemetry import parse_telemetry_records
from tablesieve.queries import devices, listings, reports, text_jobs
from tablesieve.queries.tables import load_table
from tests.helpers import get_executed_plan


@pytest.fixture(autouse=True)
def whole_plans(spark, settings, monkeypatch):
    """Expose full plans by raising the plan string limits and disabling checkpoints, which truncate lineage."""
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)
    settings("spark.sql.maxMetadataStringLength", "10000")
    settings("spark.sql.debug.maxToStringFields", "1000")


def get_scanned_columns(plan: str) -> list[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return sorted(name for schema in schemas for name in re.findall(r"(\w+):", schema))


@pytest.mark.parametrize(
    ("name", "parse"),
    [
        ("listing_lines", clean_listings),
        ("device_lines", lambda df: parse_telemetry_records(df).where("os_build > 0")),
    ],
)
def test_lines_are_parsed_once_in_the_jvm_without_a_shuffle(
    spark, odd_dir, name, parse
):
    plan = get_executed_plan(parse(load_table(spark, odd_dir, name)))
    assert sum("regexp_extract_all" in node for node in plan.split("\n")) == 1
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        devices.devices_value_counts,
        devices.devices_cumulative_share,
        devices.devices_frequent_levels,
    ],
)
def test_level_statistics_scan_each_required_column_once(spark, tiny_dir, query):
    plan = get_executed_plan(query(spark, tiny_dir))
    assert get_scanned_columns(plan) == sorted(CATEGORICAL_COLUMNS)
    assert (
        "SinglePartition" not in plan
        and "NestedLoop" not in plan
        and "Cartesian" not in plan
    )


def test_sketches_scan_each_column_once_and_are_merged_in_parallel(spark, tiny_dir):
    plan = get_executed_plan(devices.approx_screen_columns(spark, tiny_dir))
    assert get_scanned_columns(plan) == sorted(CATEGORICAL_COLUMNS)
    assert set(re.findall(r"Exchange (\w+\(?\w*)", plan)) == {
        "hashpartitioning(_lane",
        "hashpartitioning(column_name",
    }


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (listings.listings_map_options, ["listing_id", "major_options"]),
        (listings.listings_reduce_sellers, ["price", "seller_id"]),
        (text_jobs.stock_symbol_summary, ["line"]),
    ],
)
def test_scans_use_column_pruning(spark, tiny_dir, query, columns):
    assert get_scanned_columns(get_executed_plan(query(spark, tiny_dir))) == columns


@pytest.mark.parametrize(
    "query",
    [
        listings.listings_first_per_vin,
        listings.listings_missing_by_seller,
        listings.listings_reduce_sellers,
        reports.reports_level_drift,
        text_jobs.stock_symbol_summary,
    ],
)
def test_partial_aggregation_precedes_first_shuffle(spark, tiny_dir, query):
    exchange_subplans = get_executed_plan(query(spark, tiny_dir)).split("Exchange ")[1:]
    scan_subplans = [subplan for subplan in exchange_subplans if "FileScan" in subplan]
    assert scan_subplans and all(
        "Aggregate" in subplan.split("\n")[1] for subplan in scan_subplans
    )
