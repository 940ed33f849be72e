"""Streaming jobs. Each takes a streaming DataFrame and an output directory, and starts the query.

No job uses a watermark, because late data must never be dropped. State therefore grows with the
output table, one entry per key, and is stored on disk. Joins run per micro-batch, where hot keys
can be detected and salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesieve.datasets import listings, passengers, telemetry
from tablesieve.operators.joins import KeySet
from tablesieve.operators.profiling import null_ratios
from tablesieve.operators.rates import compute_target_rate
from tablesieve.operators.screening import DEFAULT_THRESHOLDS
from tablesieve.plans.detection import Detector
from tablesieve.plans.listings import clean_listings
from tablesieve.plans.passengers import parse_entries_with_age
from tablesieve.plans.stocks import PRICE_KEY, get_latest_price_metrics
from tablesieve.plans.telemetry import parse_telemetry_records
from tablesieve.plans.text import word_totals
from tablesieve.sources.keyed_table import KeyedTable
from tablesieve.streaming.profile import profile_stream
from tablesieve.streaming.sinks import (
    StreamJob,
    append_batches,
    append_stream,
    upsert_stream,
)


def start_listing_cleaning(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Clean incoming listing lines and append the resulting rows with their ``line_id``."""
    return append_stream(clean_listings(lines, keep=["line_id"]), output, every)


def start_listing_profile(
    rows: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Maintain a missing-value and cardinality profile of the listings."""
    return profile_stream(rows, listings.RAW_COLUMNS, output, every)


def start_word_totals(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Maintain a running total per word."""
    return upsert_stream(
        word_totals(lines), KeyedTable(lines.sparkSession, output, ["word"]), every
    )


def start_passenger_lookup(
    lines: DataFrame, key_lines: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Maintain the earliest entry for each passenger in a static key list, even if entries arrive out of order.

    The output table is the only state, so nothing is stored for passengers outside the key list.
    """
    table = KeyedTable(lines.sparkSession, output, [passengers.KEY])
    lookup_keys = KeySet.of(key_lines.select("line"), passengers.KEY).fixed()

    def get_entries_to_upsert(batch_df: DataFrame, batch_id: int) -> DataFrame:
        earliest_df = lookup_keys.first_records(batch_df, ["line_id"])
        if not table.exists(before=batch_id):
            return earliest_df
        join_condition = F.expr(
            f"old.{passengers.KEY} = new.{passengers.KEY} AND old.line_id <= new.line_id"
        )
        return earliest_df.alias("new").join(
            table.read(before=batch_id).alias("old"), join_condition, "left_anti"
        )

    return upsert_stream(
        parse_entries_with_age(lines), table, every, get_entries_to_upsert
    )


def start_stock_yields(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Maintain yield and mid price per symbol and date, with corrections overwriting earlier records."""
    return upsert_stream(
        get_latest_price_metrics(lines),
        KeyedTable(lines.sparkSession, output, PRICE_KEY),
        every,
    )


def start_detection_rates(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Maintain the detection rate for each level of the monitored settings from raw telemetry."""
    label_col = telemetry.LABEL
    setting_cols = telemetry.MONITORED_SETTINGS
    labelled_df = parse_telemetry_records(lines, only=[*setting_cols, label_col]).where(
        F.col(label_col).isin(0, 1)
    )
    rates_df = compute_target_rate(
        labelled_df, setting_cols, label_col
    ).withColumnRenamed("rate", "detection_rate")
    return upsert_stream(
        rates_df,
        KeyedTable(lines.sparkSession, output, ["column_name", "level_value"]),
        every,
    )


def start_null_monitor(
    reports: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Maintain each feature's null ratio per report day, flagging sparse features by the default screening rule."""
    dated_df = reports.where(F.isnotnull("reported_at")).withColumn(
        "report_day", F.col("reported_at").cast("date")
    )
    ratios_df = null_ratios(dated_df, telemetry.FEATURE_COLUMNS, by=["report_day"])
    ratios_df = ratios_df.withColumn("too_sparse", DEFAULT_THRESHOLDS.rules()["sparse"])
    return upsert_stream(
        ratios_df,
        KeyedTable(reports.sparkSession, output, ["report_day", "column_name"]),
        every,
    )


def start_report_scoring(
    reports: DataFrame, detector_path: str, output: str, every: str | None = None
) -> StreamJob:
    """Score incoming reports with a saved detector and append the results."""
    detector = Detector.load(reports.sparkSession, detector_path)
    return append_batches(reports, detector.score, output, every)
