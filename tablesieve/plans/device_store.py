"""A persistent device table, updated incrementally from telemetry reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesieve.datasets.telemetry import (
    FEATURE_COLUMNS,
    KEY,
    LABEL,
    REPORT_TIMESTAMP_COLUMNS,
)
from tablesieve.operators.ordering import last_per_key
from tablesieve.sources.keyed_table import KeyedTable

# The latest report sorts last by these columns. A hash of all its features is the final tie-breaker.
_RECENCY_ORDER = (
    *REPORT_TIMESTAMP_COLUMNS,
    "engine_version",
    "app_version",
    "smart_screen",
    "_report_hash",
)


class DeviceStore:
    """A table with one row per device, holding its latest features, their report timestamps and the label.

    ``outcome`` is ``unchanged`` for an initial device with no report, ``updated`` for one with a report, and
    ``inserted`` for a device that appears only in reports and so has no label.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, [KEY])

    def exists(self) -> bool:
        """Return whether ``create`` has completed."""
        return self._table.exists()

    def create(self, devices: DataFrame) -> None:
        """Initialise the store with a copy of the labelled devices."""
        if self.exists():
            raise FileExistsError(f"{self._table.path} already holds a device store")
        default_cols = {
            name: F.lit(None).cast("timestamp_ntz") for name in REPORT_TIMESTAMP_COLUMNS
        }
        default_cols |= {
            "_report_hash": F.lit(None).cast("bigint"),
            "outcome": F.lit("unchanged"),
        }
        self._table.upsert(devices.withColumns(default_cols))

    def read(self) -> DataFrame:
        """Return all devices as of the last completed merge."""
        return self._table.read().drop("_report_hash")

    def merge(self, reports: DataFrame) -> None:
        """Upsert each device's latest report, unless the stored report is at least as recent.

        Stale and duplicate reports are ignored, so merges are idempotent and order-independent.
        """
        # xxhash64 skips nulls, so also hash a null indicator for each feature.
        hash_args = ", ".join(f"{name}, isnull({name})" for name in FEATURE_COLUMNS)
        reports = reports.where(F.isnotnull(KEY))
        reports = reports.selectExpr(
            *FEATURE_COLUMNS,
            *REPORT_TIMESTAMP_COLUMNS,
            f"xxhash64({hash_args}) AS _report_hash",
        )
        recency = f"struct({', '.join(_RECENCY_ORDER)})"
        stored = self._table.read().selectExpr(
            KEY, LABEL, "outcome", f"{recency} AS stored_recency"
        )
        changes = (
            last_per_key(reports, [KEY], _RECENCY_ORDER)
            .join(stored, KEY, "left")
            .where(f"stored_recency IS NULL OR {recency} > stored_recency")
            .withColumn(
                "outcome",
                F.when(F.col("outcome") != "inserted", "updated").otherwise("inserted"),
            )
        )
        self._table.upsert(changes.drop("stored_recency"))
