import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tablesieve.operators import levels, profiling, sampling, sketches, type_audit
from tablesieve.operators.level_store import LevelStore
from tablesieve.queries import devices, devices_sql, listings, streams_sql
from tablesieve.sources.readers import read_lines
from tests.helpers import (
    fail_on_read,
    make_line_table,
    collect_sorted_rows,
    run_sql,
    table,
    values_of,
)


def test_placeholders_count_as_missing_and_as_distinct_values(spark):
    df = table(spark, "`a.b` string", "", " ", "-", "--", "  ", "x,y", None, "x,y")
    (profile,) = profiling.profile_table(df).collect()
    assert (
        profile.column_name,
        profile.missing_count,
        profile.distinct_count,
        profile.top_count,
    ) == ("a.b", 5, 7, 2)
    assert collect_sorted_rows(profiling.profile_missing_values(df)) == [
        ("a.b", 8, 5, 0.625)
    ]


def test_nans_and_signed_zeros_are_normalised_and_nan_is_not_null(spark):
    df = table(spark, "x float", math.nan, -math.nan, 0.0, -0.0, None)
    assert collect_sorted_rows(profiling.count_distinct_values(df)) == [("x", 3)]
    assert collect_sorted_rows(profiling.null_ratios(df)) == [("x", 5, 1, 0.2)]


def test_value_counts_are_independent_of_partitioning_and_scan_strategy(spark):
    df = spark.range(200).selectExpr(
        *[f"nullif(id % {n + 2}, 0) AS c{n}" for n in range(30)], "string(id % 3) AS s"
    )
    expected = collect_sorted_rows(
        levels.value_counts(df.coalesce(1), single_scan=True)
    )
    assert collect_sorted_rows(levels.value_counts(df.repartition(7))) == expected
    assert [len(group) for group in levels.group_columns_by_type(df, df.columns)] == [
        15,
        15,
        1,
    ]


def test_merge_profiles_sums_counts_instead_of_averaging_ratios(spark):
    df = table(
        spark,
        "day int, x string",
        (1, ""),
        (1, "a"),
        (2, "--"),
        *[(2, "a"), (2, "b")] * 3,
        (2, "b"),
    )
    (merged,) = profiling.merge_profiles(
        levels.value_counts(df, ["x"], by=["day"]), "day", ["x"]
    ).collect()
    assert (merged.missing_ratio, merged.distinct_count, merged.max_slice_distinct) == (
        0.2,
        4,
        3,
    )


def test_tied_levels_have_the_same_cumulative_share(spark):
    shares = levels.cumulative_share(
        table(spark, "x string", *"aaaaabbc", None, None), ["x"]
    )
    assert collect_sorted_rows(shares) == [
        ("x", None, 0.2, 0.9),
        ("x", "a", 0.5, 0.5),
        ("x", "b", 0.2, 0.9),
        ("x", "c", 0.1, 1.0),
    ]


def test_drift_counts_unseen_null_as_new_level(spark):
    drift_df = levels.compute_level_drift(
        table(spark, "x string", "a", "b"),
        table(spark, "x string", *"aac", None),
        ["x"],
    )
    assert collect_sorted_rows(drift_df) == [("x", 2, 3, 2, 2, 0.5)]


def test_types_are_inferred_from_sample_and_validated_on_remaining_rows(spark):
    lines_df = make_line_table(
        spark,
        "a,b,c,d,e",
        "1,4294967295,1,x,",
        "",
        "2,3,1.5,1",
        "3000000000,4.0,1e400,y,7",
    )
    inferred_df = type_audit.infer_types(lines_df, list("abcde"), sample_lines=4).drop(
        "column_position"
    )
    assert collect_sorted_rows(inferred_df) == [
        ("a", "int", 2, 1),
        ("b", "bigint", 2, 1),
        ("c", "double", 2, 1),
        ("d", "string", 2, 0),
        ("e", "string", 0, 0),
    ]


def test_infers_schema_from_files(spark, tmp_path):
    (tmp_path / "export.csv").write_text("id,size in.\na,15.5\nb,14\nc,late text\n")
    schema = type_audit.infer_schema(read_lines(spark, str(tmp_path)), sample_lines=3)
    assert schema.simpleString() == "struct<id:string,size in.:double>"


@pytest.mark.parametrize("n", [0, 1, 50, 700, 1000, 5000])
def test_preview_returns_first_n_rows_by_sort_key(spark, n):
    df = spark.range(1000, numPartitions=5).select(
        (F.col("id") * 7919 % 1000 + 2**62).alias("id")
    )
    assert values_of(sampling.preview(df, n, order_by="id")) == [
        2**62 + i for i in range(min(n, 1000))
    ]


def test_sample_has_exact_size_and_is_uniform(spark):
    sampled_ids = values_of(
        sampling.sample_rows(spark.range(100_000, numPartitions=4), 2000)
    )
    assert (
        len(set(sampled_ids)) == 2000 and abs(sum(sampled_ids) / 2000 - 50_000) < 3000
    )
    assert sampling.sample_rows(spark.range(7), 2000).count() == 7


@pytest.mark.parametrize(
    ("tables", "tolerance"), [("large_dir", 0.025), ("odd_dir", 0), ("empty_dir", 0)]
)
def test_sampled_profile_matches_exact_profile_within_tolerance(
    spark, request, tables, tolerance
):
    data_dir = request.getfixturevalue(tables)
    exact = {
        row[0]: row for row in run_sql(streams_sql.STREAM_LISTINGS_PROFILE, data_dir)[1]
    }
    estimates = listings.listings_sampled_profile(spark, data_dir).collect()
    assert {row.column_name for row in estimates} == set(exact)
    for name, sample_rows, estimate in estimates:
        _, row_count, _, missing_ratio, _ = exact[name]
        assert (
            sample_rows == min(row_count, 10_000)
            and abs(estimate - missing_ratio) <= tolerance
        )


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir", "empty_dir"])
class TestSketches:
    @pytest.fixture
    def data_dir(self, request, tables):
        return request.getfixturevalue(tables)

    def test_distinct_counts(self, spark, data_dir):
        exact = dict(run_sql(devices_sql.DEVICES_DISTINCT_COUNTS, data_dir)[1])
        estimates = devices.approx_distinct_counts(spark, data_dir).collect()
        assert len(estimates) == len(exact) == 83
        for name, row_count, estimate in estimates:
            assert (
                abs(estimate - exact[name]) <= max(2, 0.05 * exact[name])
                and 0 <= estimate <= row_count
            )

    def test_heavy_hitters(self, spark, data_dir):
        frequent_levels_sql = f"SELECT * FROM ({devices_sql.DEVICES_CUMULATIVE_SHARE}) WHERE level_share >= 0.04"
        exact = {
            (name, level): share
            for name, level, share, _ in run_sql(frequent_levels_sql, data_dir)[1]
        }
        estimates = {
            row[:2]: row.share_estimate
            for row in devices.approx_heavy_levels(spark, data_dir).collect()
        }
        assert (
            {level for level, share in exact.items() if share >= 0.05}
            <= set(estimates)
            <= set(exact)
        )
        assert all(
            abs(share - exact[level]) <= 0.01 for level, share in estimates.items()
        )

    def test_screening(self, spark, data_dir):
        categorical_sql = f"SELECT * FROM ({devices_sql.DEVICES_SCREEN_COLUMNS}) WHERE level_count IS NOT NULL"
        exact = sorted(run_sql(categorical_sql, data_dir)[1])
        ((row_count,),) = run_sql("SELECT count(*) FROM devices", data_dir)[1]
        estimates = sorted(devices.approx_screen_columns(spark, data_dir).collect())
        for row, (name, null_ratio, level_count, top_count, verdict) in zip(
            estimates, exact, strict=True
        ):
            assert (row.column_name, row.null_ratio, row.verdict) == (
                name,
                null_ratio,
                verdict,
            )
            assert abs(row.level_estimate - level_count) <= max(2, 0.05 * level_count)
            assert abs(row.top_share_estimate - top_count / row_count) <= 0.01


def test_detects_heavy_hitter_at_threshold_in_high_cardinality_column(spark):
    df = spark.range(200_000, numPartitions=4).selectExpr(
        "CASE WHEN id % 20 = 0 THEN NULL WHEN id % 26 = 1 THEN -1 ELSE id END AS x"
    )
    assert collect_sorted_rows(sketches.approx_heavy_levels(df, ["x"])) == [
        ("x", None, 0.05)
    ]


def test_level_store_merge_is_idempotent_and_order_independent(spark, tmp_path):
    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)
    friday = date(2025, 3, 7)
    rows = [
        (monday, "a"),
        (monday, "a"),
        (tuesday, None),
        (friday, None),
        (friday, "a"),
    ]
    df = table(spark, "day date, x string", *rows)
    day_col = F.col("day")

    def open_store():
        return LevelStore(spark, str(tmp_path), ["x"])

    open_store().merge(df.where(day_col == friday), day_col)
    with pytest.raises(Exception, match="made to fail"):
        open_store().merge(fail_on_read(df), day_col)
    assert open_store().merged_days() == {friday: 2}
    open_store().merge(df, day_col)
    open_store().merge(df.where(day_col == monday), day_col)
    with pytest.raises(ValueError, match="merged with 1 rows, but now has 3"):
        open_store().merge(
            df.union(
                table(spark, "day date, x string", (tuesday, "b"), (tuesday, "b"))
            ),
            day_col,
        )
    assert collect_sorted_rows(open_store().read()) == [
        ("x", None, 2, tuesday, friday),
        ("x", "a", 3, monday, friday),
    ]
