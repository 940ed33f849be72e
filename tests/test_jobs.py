"""End-to-end tests that run jobs through the CLI, from input files to output files."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablesieve.cli import main
from tablesieve.datasets import listings, telemetry
from tablesieve.operators.level_store import LevelStore
from tablesieve.plans import telemetry as telemetry_jobs
from tablesieve.plans.device_store import DeviceStore
from tablesieve.queries import listings_sql, reports_sql, telemetry_sql, text_jobs_sql
from tablesieve.queries.tables import load_table
from tablesieve.queries.telemetry import build_feature_projection
from tablesieve.sources.keyed_table import KeyedTable
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    read_output_lines,
)

MANIFEST_CSV = "passenger_id,survived\n1,0,3,male,,0,0,T,V,7.25,,S\n1,1,3,female,30,0,0,T,V,8,,C\n\n2,1,1,male,21\n"
PRICES_CSV = "AB,2025-01-06,100,103,99,102.5\nAB,2025-01-07,0,4,0,4\ncut off\n"


@pytest.fixture
def run(spark, settings):
    """Return a function that runs a CLI command on the test session. Session settings are restored afterwards."""
    return lambda *args: main([str(arg) for arg in args])


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


@pytest.fixture
def text_file(tmp_path):
    def write(content: str, name: str = "input.txt") -> Path:
        (tmp_path / name).write_text(content)
        return tmp_path / name

    return write


@pytest.fixture
def exported(tiny_dir, tmp_path):
    """Return a function that exports a line table to a directory, recreating its source text files."""

    def export(table_name: str) -> Path:
        (tmp_path / table_name).mkdir()
        lines_pdf = (
            pq.read_table(f"{tiny_dir}/{table_name}.parquet")
            .to_pandas()
            .sort_values("line_id")
        )
        for file_name, rows in lines_pdf.groupby("file_name"):
            (tmp_path / table_name / file_name).write_text(
                "".join(line + "\n" for line in rows.line)
            )
        return tmp_path / table_name

    return export


@pytest.mark.parametrize(
    ("job", "content", "expected"),
    [
        ("count-lines", "a\r\n\nb\rc", ["4"]),
        (
            "word-totals",
            "b 2\nB 1\n a -1\t\nb 3\nb  1\nb 1.5\n",
            ["B\t1", "a\t-1", "b\t5"],
        ),
        (
            "stock-yields",
            PRICES_CSV,
            ["Stock name: AB     Date: 2025-01-06     Today's yield: 2.5 %"],
        ),
        (
            "stock-mid-prices",
            PRICES_CSV,
            ["AB\t2025-01-06\t101.25", "AB\t2025-01-07\t2.0", "cut off\tNA\tNA"],
        ),
        (
            "summarize-passengers",
            MANIFEST_CSV,
            ["Passengers: 3\tSurvived: 2\tMale: 2\tFemale: 1\tMean age: 25.5"],
        ),
    ],
)
def test_rerun_overwrites_previous_output(
    run, text_file, output, job, content, expected
):
    run(job, text_file("x,1,1,1,1,1\nold 1\n", "earlier.txt"), output)
    run(job, text_file(content), output)
    assert read_output_lines(output) == expected


def test_extract_fields(run, text_file, output):
    run("extract-fields", text_file(MANIFEST_CSV), output, 1, 12)
    assert read_output_lines(output) == ["passenger_id\t", "1\tS", "1\tC", "\t", "2\t"]


def test_word_totals_are_sorted_across_part_files(
    run, settings, exported, output, tiny_dir
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    run("word-totals", exported("word_count_lines"), output)
    expected = sorted(run_sql(text_jobs_sql.WORD_COUNT_TOTALS, tiny_dir)[1])
    assert len(list(output.glob("part-*"))) > 1
    assert read_output_lines(output) == [
        f"{word}\t{total}" for word, total, _ in expected
    ]


def test_passenger_lookup_and_ingest_match_reference_sql(
    spark, run, exported, output, tiny_dir
):
    manifests_dir = exported("passenger_lines")
    run(
        "lookup-passengers",
        manifests_dir,
        exported("passenger_keys"),
        output / "lookup",
    )
    expected = run_sql(text_jobs_sql.PASSENGER_LOOKUP, tiny_dir)[1]
    assert sorted(read_output_lines(output / "lookup")) == sorted(
        map("\t".join, expected)
    )

    run("ingest-passengers", manifests_dir, output / "table")
    ingested_df = spark.read.parquet(str(output / "table")).drop("line_id")
    assert_matches_sql(
        ingested_df,
        f"SELECT * EXCLUDE (line_id) FROM ({text_jobs_sql.PASSENGER_INGEST})",
        tiny_dir,
    )


def test_map_reduce_distributes_scripts_and_side_files(run, text_file, output):
    mapper = text_file("#!/bin/sh\ncut -d, -f1,2 | tr , '\\t'\n", "my mapper.sh")
    reducer = text_file(
        "#!/bin/sh\nawk 'NR == FNR { keys[$1]; next } $1 in keys' keys.txt -\n",
        "reducer.sh",
    )
    run(
        "map-reduce",
        mapper,
        reducer,
        text_file(MANIFEST_CSV),
        output,
        "--files",
        text_file("1\n9\n", "keys.txt"),
    )
    assert read_output_lines(output) == ["1\t0", "1\t1"]
    with pytest.raises(Exception, match="exited with status 4"):
        run("map-reduce", mapper, "cat; exit 4", text_file(MANIFEST_CSV), output)
    assert read_output_lines(output) == ["1\t0", "1\t1"]


@pytest.mark.parametrize(
    "arguments",
    [
        ["map-reduce", "a", "b", "c"],
        ["map-reduce", *"abcde"],
        ["model-telemetry", "a", "svm", "b"],
        [],
    ],
)
def test_invalid_arguments_exit_with_usage(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2 and "usage:" in capsys.readouterr().err


def test_listing_jobs_do_not_overwrite_each_others_output(
    spark, run, exported, output, tiny_dir
):
    input_dir = exported("listing_lines")
    run("profile-listings", input_dir, output / "profile")
    run("profile-listings", input_dir, output / "profile")
    run("clean-listings", input_dir, output)

    report_df = spark.read.parquet(str(output / "profile" / "report"))
    assert_matches_sql(
        report_df.drop("top_count"), listings_sql.LISTINGS_PROFILE, tiny_dir
    )
    values_df = spark.read.parquet(str(output / "profile" / "values"))
    assert values_df.count() == report_df.agg(F.sum("distinct_count")).first()[0]

    actual = [
        tuple(float(cell) if cell else None for cell in line.split(","))
        for line in read_output_lines(output)
    ]
    expected = [
        (*row[:32], *"".join(row[32:]))
        for row in run_sql(listings_sql.LISTINGS_CLEAN, tiny_dir)[1]
    ]
    assert {len(row) for row in actual} == {66}
    assert_same_rows(
        actual,
        [
            tuple(None if cell is None else float(cell) for cell in row)
            for row in expected
        ],
    )


def test_every_listing_line_is_loaded_or_quarantined(
    spark, run, exported, output, tiny_dir
):
    run(
        "ingest-listings",
        exported("listing_lines"),
        output / "table",
        "--quarantine",
        output / "rejected",
    )
    loaded_df, rejected_df = (
        spark.read.parquet(str(output / name)) for name in ("table", "rejected")
    )
    assert loaded_df.columns == ["line_id", *listings.RAW_COLUMNS]
    assert (
        loaded_df.count() + rejected_df.count()
        == load_table(spark, tiny_dir, "listing_lines").count()
    )
    assert rejected_df.where("reason = 'header'").first().line == ",".join(
        listings.RAW_COLUMNS
    )


def test_telemetry_is_sampled_and_ingested_from_files(
    spark, run, exported, output, tiny_dir, capsys
):
    input_dir = exported("device_lines")
    run("head-sample", input_dir, output / "trial", "--lines", 120)
    first_lines = run_sql(
        "SELECT line FROM device_lines ORDER BY line_id LIMIT 120", tiny_dir
    )[1]
    assert len(list((output / "trial").glob("part-*"))) == 1
    assert read_output_lines(output / "trial") == [line for (line,) in first_lines]

    run("suggest-schema", output / "trial")
    assert "has_detections: integer" in capsys.readouterr().out

    run("ingest-telemetry", input_dir, output / "table")
    assert (
        spark.read.parquet(str(output / "table")).drop("line_id").schema
        == telemetry.SCHEMA
    )
    with pytest.raises(FileExistsError):
        run("ingest-telemetry", input_dir, output / "table")


def test_telemetry_cleaning_report_matches_output(
    spark, run, exported, output, tiny_dir, capsys
):
    input_dir = exported("device_lines")
    run("clean-telemetry", input_dir, output)
    clean_df = spark.read.parquet(str(output))
    projected_df = clean_df.select(
        *build_feature_projection(clean_df.columns), telemetry.LABEL
    )
    assert_matches_sql(projected_df, telemetry_sql.TELEMETRY_CLEAN, tiny_dir)

    report = json.loads(capsys.readouterr().out)
    assert report == json.loads((output / telemetry_jobs.REPORT_FILE).read_text())
    assert report["rows_before"] == len(
        run_sql(telemetry_sql.TELEMETRY_INGEST, tiny_dir)[1]
    )
    assert report["rows_after"] == clean_df.count() and len(report["null_ratios"]) == 82
    assert (
        report["columns_before"] - len(report["dropped_columns"])
        == report["columns_after"]
        == len(clean_df.columns)
    )
    assert report["dropped_columns"][telemetry.KEY] == "id_like"
    assert list(report["level_counts"]) == [
        name for name, dtype in clean_df.dtypes if dtype == "string"
    ]
    assert (
        report["level_counts"]["smart_screen"]
        == clean_df.select("smart_screen").distinct().count()
    )
    with pytest.raises(FileExistsError):
        run("clean-telemetry", input_dir, output)


def test_modelling_resumes_only_from_completed_cleaning_run(
    spark, run, exported, text_file, output, monkeypatch
):
    input_dir = exported("device_lines")
    # Simulate a cleaning run that stopped before writing its report, then a crash during modelling.
    spark.range(3).write.parquet(str(output / "cleaning-0" / "table"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(telemetry_jobs, "run_modelling", lambda *args: 1 / 0)
        run("clean-and-model", input_dir, output)

    with pytest.raises(ValueError, match="other input"):
        run("clean-and-model", text_file(""), output)
    run("clean-and-model", input_dir, output, "--kind", "logistic")
    assert len(list(output.glob("cleaning-*"))) == 2
    (metrics_path,) = output.glob("modelling-logistic-*/metrics")
    tables = {
        path.name: spark.read.parquet(str(path))
        for path in metrics_path.parent.iterdir()
    }
    crosstab_names = {
        f"{row_col}_by_{pivot_col}" for row_col, pivot_col in telemetry.MONITORED_PAIRS
    }
    assert set(tables) == {
        "class_balance",
        "detection_rates",
        "scored_examples",
        "metrics",
        *crosstab_names,
    }
    assert tables["scored_examples"].count() == 10
    assert "RequireAdmin" in tables["engine_version_by_smart_screen"].columns
    totals = {
        tables[name].agg(F.sum("row_count")).first()[0]
        for name in ("metrics", "class_balance")
    }
    assert len(totals) == 1 and totals.pop() > 100


def test_trained_detector_gives_same_scores_in_batch_and_streaming(
    spark, run, output, tiny_dir
):
    reports_path = f"{tiny_dir}/device_reports.parquet"
    run(
        "train-detector", f"{tiny_dir}/devices.parquet", "logistic", output / "detector"
    )
    run("score-reports", output / "detector", reports_path, output / "batch")
    run("stream-scores", output / "detector", reports_path, output / "streamed")
    batch, streamed = (
        collect_sorted_rows(spark.read.parquet(str(output / name)))
        for name in ("batch", "streamed")
    )
    assert [(*row, 0) for row in batch] == streamed and len(
        batch
    ) == spark.read.parquet(reports_path).count()


def test_streaming_job_runs_from_cli(spark, run, output, tiny_dir):
    run("stream", "word-totals", f"{tiny_dir}/word_count_lines.parquet", output)
    assert_matches_sql(
        KeyedTable(spark, str(output), ["word"]).read(),
        text_jobs_sql.WORD_TOTALS,
        tiny_dir,
    )


def test_streaming_lookup_reads_keys_from_text_files(
    spark, run, exported, output, tiny_dir
):
    run(
        "stream-lookup",
        f"{tiny_dir}/passenger_lines.parquet",
        exported("passenger_keys"),
        output,
    )
    matched_df = KeyedTable(spark, str(output), ["passenger_id"]).read()
    assert_matches_sql(matched_df, text_jobs_sql.FIRST_LISTED_ENTRIES, tiny_dir)


def test_merge_levels_is_idempotent(spark, run, output, tiny_dir):
    for _ in range(2):
        run("merge-levels", f"{tiny_dir}/device_reports.parquet", output)
    levels_df = LevelStore(spark, str(output), telemetry.CATEGORICAL_COLUMNS).read()
    assert_matches_sql(levels_df, reports_sql.REPORTS_LEVEL_STORE_UPSERT, tiny_dir)


def test_device_store_merge_is_order_independent_and_idempotent(
    spark, run, odd_dir, output
):
    run(
        "merge-reports",
        f"{odd_dir}/devices.parquet",
        f"{odd_dir}/device_reports.parquet",
        output / "at_once",
    )
    reports_df = load_table(spark, odd_dir, "device_reports")
    is_recent = F.col("received_at") >= datetime(2025, 3, 10)
    store = DeviceStore(spark, str(output / "in_parts"))
    store.create(load_table(spark, odd_dir, "devices"))
    for batch_df in (
        reports_df.where(is_recent),
        reports_df.where(~is_recent),
        reports_df.where(~is_recent),
    ):
        store.merge(batch_df)
    assert set(telemetry.FEATURE_COLUMNS) < set(store.read().columns)
    assert_same_rows(
        collect_sorted_rows(store.read()),
        collect_sorted_rows(DeviceStore(spark, str(output / "at_once")).read()),
    )
