"""Tests that streaming results match batch results regardless of arrival order, batching, restarts and replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablesieve.operators.joins import lookup
from tablesieve.plans.detection import Detector
from tablesieve.queries import streams_sql
from tablesieve.queries.listings import concat_dummies
from tablesieve.queries.tables import SCHEMAS, load_stream, load_table
from tablesieve.streaming import jobs
from tablesieve.streaming.profile import profile_stream
from tablesieve.streaming.sinks import STATE_SETTINGS, append_batches
from tablesieve.streaming.sources import stream_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    table,
    values_of,
)


def run_with_interruptions(
    spark, data_dir: str, table_name: str, start_job, work_dir: Path
):
    """Stream a table as three files over two runs, simulating a failure before the first run's last commit."""
    source_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    input_dir = work_dir / "inbox"
    output_dir = work_dir / "output"
    input_dir.mkdir()

    def run_stream(*parts):
        for part in parts:
            pq.write_table(
                source_table.take(list(range(part, len(source_table), 3))),
                input_dir / f"{part}.parquet",
            )
        return start_job(
            stream_table(spark, str(input_dir), SCHEMAS[table_name], files_per_batch=1),
            str(output_dir),
        ).result()

    assert not run_stream(0, 1).isEmpty()
    # Delete the second batch's commit log entry so it is replayed even though its output is already written.
    for commit_file in ("1", ".1.crc"):
        (output_dir / "_checkpoint" / "commits" / commit_file).unlink()
    return run_stream(2)


@pytest.mark.parametrize(
    ("name", "start", "sql"),
    [
        pytest.param(
            "listings",
            jobs.start_listing_profile,
            streams_sql.STREAM_LISTINGS_PROFILE,
            id="profile",
        ),
        pytest.param(
            "word_count_lines",
            jobs.start_word_totals,
            streams_sql.STREAM_WORD_TOTALS,
            id="words",
        ),
        pytest.param(
            "stock_lines",
            jobs.start_stock_yields,
            streams_sql.STREAM_STOCK_YIELD_UPSERT,
            id="yields",
        ),
        pytest.param(
            "device_lines",
            jobs.start_detection_rates,
            streams_sql.STREAM_DETECTION_RATES,
            id="rates",
        ),
        pytest.param(
            "device_reports",
            jobs.start_null_monitor,
            streams_sql.STREAM_REPORTS_DAILY_NULLS,
            id="nulls",
        ),
    ],
)
def test_aggregates_count_each_row_exactly_once(
    spark, odd_dir, tmp_path, name, start, sql
):
    assert_matches_sql(
        run_with_interruptions(spark, odd_dir, name, start, tmp_path), sql, odd_dir
    )


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, tiny_dir, tmp_path
):
    job = jobs.start_word_totals(
        load_stream(spark, tiny_dir, "word_count_lines"), str(tmp_path)
    )
    assert not any(spark.conf.get(key, None) for key in STATE_SETTINGS)
    job.result()
    assert "rocksdbGetCount" in job.query.lastProgress.stateOperators[0].customMetrics


@pytest.mark.parametrize("join_strategy", ["shuffled"], indirect=True)
def test_micro_batch_join_distributes_hot_key_across_tasks(
    spark, settings, tmp_path, join_strategy
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.files.maxPartitionBytes", "4m")
    spark.range(800, numPartitions=8).selectExpr("'hot' AS key").write.parquet(
        str(tmp_path / "inbox")
    )
    lookup_df = table(spark, "key string, name string", ("hot", "found"))

    def join_batch(batch_df):
        return lookup(batch_df, lookup_df, ["key"]).selectExpr(
            "name", "spark_partition_id() AS task"
        )

    stream_df = stream_table(spark, str(tmp_path / "inbox"), "key string")
    joined_df = append_batches(stream_df, join_batch, str(tmp_path / "out")).result()
    assert (
        values_of(joined_df, "name") == ["found"] * 800
        and len(set(values_of(joined_df, "task"))) > 2
    )


def test_passenger_lookup_keeps_first_entry_despite_late_arrival(
    spark, odd_dir, tmp_path, join_strategy
):
    def start_job(lines_df, output_dir):
        return jobs.start_passenger_lookup(
            lines_df, load_table(spark, odd_dir, "passenger_keys"), output_dir
        )

    result_df = run_with_interruptions(
        spark, odd_dir, "passenger_lines", start_job, tmp_path
    )
    assert_matches_sql(result_df, streams_sql.STREAM_PASSENGER_LOOKUP, odd_dir)
    assert not (tmp_path / "output" / "_checkpoint" / "state").exists()


def test_cleaned_listings_are_appended_exactly_once(spark, odd_dir, tmp_path):
    cleaned_df = run_with_interruptions(
        spark, odd_dir, "listing_lines", jobs.start_listing_cleaning, tmp_path
    )
    assert len(cleaned_df.columns) == 67
    assert_matches_sql(
        concat_dummies(cleaned_df), streams_sql.STREAM_LISTINGS_CLEAN, odd_dir
    )


def test_streaming_scores_match_batch_scores(spark, odd_dir, tmp_path):
    detector = Detector.fit(load_table(spark, odd_dir, "devices"), "tree")
    detector.save(spark, str(tmp_path / "detector"))

    def start_job(reports_df, output_dir):
        return jobs.start_report_scoring(
            reports_df, str(tmp_path / "detector"), output_dir
        )

    streamed_df = run_with_interruptions(
        spark, odd_dir, "device_reports", start_job, tmp_path
    )
    assert_same_rows(
        collect_sorted_rows(streamed_df),
        collect_sorted_rows(
            detector.score(load_table(spark, odd_dir, "device_reports"))
        ),
    )


def test_cumulative_profile_is_published_after_each_micro_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = profile_stream(
        stream_table(spark, str(input_dir), "x string"),
        ["x"],
        str(tmp_path / "out"),
        every="1 second",
    )
    long_text = "a" * 100
    batches = [
        ([None, long_text], (2, 1, 0.5, 2)),
        ([long_text, long_text + "b"], (4, 1, 0.25, 3)),
    ]
    try:
        for values, expected_profile in batches:
            table(spark, "x string", *values).coalesce(1).write.mode("append").parquet(
                str(input_dir)
            )
            job.query.processAllAvailable()
            assert collect_sorted_rows(job.read()) == [("x", *expected_profile)]
    finally:
        job.query.stop()
