from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablesieve.operators import collapsing, screening
from tablesieve.operators.cleaner import TableCleaner, screen_features
from tablesieve.operators.collapsing import OTHER, LevelCollapser
from tablesieve.operators.columns import Roles
from tablesieve.operators.levels import value_counts
from tablesieve.operators.repairs import RepairRules
from tests.helpers import collect_sorted_rows, table, values_of


def make_table_from_counts(spark, *counts):
    """Build a DataFrame with one column ``x`` in which each value n occurs ``counts[n]`` times."""
    return table(
        spark,
        "x int",
        *[value for value, count in enumerate(counts) for _ in range(count)],
    )


def test_null_ratio_is_rounded_before_threshold_comparison(spark):
    df = spark.range(100_000).selectExpr(
        *[f"if(id < {n}, NULL, 1) AS nulls_{n}" for n in (40_000, 40_004, 40_005)]
    )
    assert screening.drop_sparse_columns(df).columns == ["nulls_40000", "nulls_40004"]
    assert (
        screening.drop_sparse_columns(df, protect=["nulls_40005"]).columns == df.columns
    )


def test_thresholds_are_compared_exactly(spark):
    df = spark.range(100).selectExpr(
        "id % 85 AS levels_85",
        "nullif(id % 86, 0) AS levels_86",
        "id < 85 AS top_85",
        "if(id < 86, NULL, 1) AS top_86",
        "id % 20 AS even_20",
        "id % 25 AS even_25",
    )

    def get_dropped_columns(operator, *cols):
        return set(df.columns) - set(operator(df, cols).columns)

    assert get_dropped_columns(
        screening.drop_id_like_columns, "levels_85", "levels_86"
    ) == {"levels_86"}
    assert get_dropped_columns(screening.drop_dominant_columns, "top_85", "top_86") == {
        "top_86"
    }
    assert get_dropped_columns(
        screening.drop_diffuse_columns, "even_20", "even_25"
    ) == {"even_25"}


def test_first_matching_rule_applies_and_numerics_are_only_screened_for_sparsity(spark):
    df = spark.range(100).selectExpr(
        "id", "int(NULL) AS empty", "id AS size", "int(NULL) AS weight"
    )
    verdicts_df = screening.screen_columns(
        df, ["id", "empty"], ["size", "weight"]
    ).select("column_name", "verdict")
    assert dict(collect_sorted_rows(verdicts_df)) == {
        "id": "id_like",
        "empty": "sparse",
        "size": "kept",
        "weight": "sparse",
    }


@pytest.mark.parametrize(
    ("counts", "kept"),
    [
        ((50, 30, 4, 4, 4, 4, 4), 2),
        ((81, 4, 3, 3, 3, 3, 3), 2),
        ((60, 30, 6, 4), 3),
        ((4,) * 25, 0),
    ],
)
def test_frequent_levels(spark, counts, kept):
    levels_df = collapsing.find_frequent_levels(
        make_table_from_counts(spark, *counts), ["x"]
    )
    assert sorted(values_of(levels_df, "level_value")) == [
        str(value) for value in range(kept)
    ]


def test_null_counts_towards_coverage_but_is_collapsed(spark):
    df = table(spark, "x int", *[1] * 50, *[None] * 34, *[2] * 12, *[3] * 4)
    assert Counter(values_of(collapsing.collapse_rare_levels(df, ["x"]))) == {
        "1": 50,
        "2": 12,
        OTHER: 38,
    }


def test_large_level_lists_use_join_and_match_inline_results(
    spark, monkeypatch, join_strategy, tmp_path
):
    df = spark.range(900, numPartitions=3).selectExpr(
        "id",
        "if(id % 3 = 0, 0, nullif(int(sqrt(id)), 20)) AS tail",
        "string(id % 2) AS short",
    )
    expected = collect_sorted_rows(
        collapsing.collapse_rare_levels(df, ["tail", "short"])
    )
    monkeypatch.setattr(collapsing, "INLINE_BYTES", 200)
    LevelCollapser.fit(df, ["tail", "short"]).save(spark, str(tmp_path))
    collapser = LevelCollapser.load(spark, str(tmp_path))
    assert (list(collapser.inline), list(collapser.stored_bytes)) == (
        ["short"],
        ["tail"],
    )
    assert collect_sorted_rows(collapser.transform(df)) == expected


def test_collapsing_level_table_matches_collapsing_rows(spark):
    df = table(
        spark,
        "x string",
        *["Off"] * 50,
        *["on"] * 30,
        *[None] * 14,
        "off",
        "OFF",
        "On",
        "?",
        OTHER,
        "!",
    )
    repairs = RepairRules({"x": "off"}, {"x": {"Off": ["off", "OFF"], "On": ["on"]}})
    counts_from_levels = collapsing.collapse_level_table(value_counts(df), repairs)
    counts_from_rows = value_counts(
        LevelCollapser.fit(df, ["x"]).transform(repairs.transform(df))
    )
    assert collect_sorted_rows(counts_from_levels) == [
        ("x", "Off", 66, 4),
        ("x", OTHER, 34, 5),
    ]
    assert collect_sorted_rows(
        counts_from_levels.drop("raw_levels")
    ) == collect_sorted_rows(counts_from_rows)


class TestTableCleaner:
    ROLES = Roles(["id", "setting", "guard"], ["size", "rare"], "label")
    REPAIRS = RepairRules({"guard": 0}, {"setting": {"On": ["on"]}})

    @pytest.fixture
    def raw(self, spark):
        return spark.range(100).selectExpr(
            "id",
            "nullif(id % 3, 2) AS label",
            "nullif(id, 0) AS size",
            "if(id < 10, 1, NULL) AS rare",
            "CASE WHEN id < 60 THEN 'On' WHEN id < 98 THEN 'Off' WHEN id = 98 THEN '?' ELSE 'on' END AS setting",
            "nullif(id % 2, 0) AS guard",
        )

    def test_statistics_are_computed_before_repairs(self, raw):
        cleaned_df, report = screen_features(raw, self.ROLES, self.REPAIRS)
        assert report.dropped == {"id": "id_like", "guard": "sparse", "rare": "sparse"}
        assert (report.row_count, report.null_ratios["size"]) == (100, 0.01)
        assert cleaned_df.columns == ["setting", "size", "label"]
        assert Counter(values_of(cleaned_df, "setting")) == {"On": 40, "Off": 26}

    def test_count_repaired_computes_statistics_after_repairs(self, raw):
        assert (
            "guard"
            in TableCleaner.fit(
                raw, self.ROLES, self.REPAIRS, count_repaired=True
            ).roles.categorical
        )

    def test_saved_cleaner_transforms_new_unlabelled_rows(self, spark, raw, tmp_path):
        TableCleaner.fit(raw, self.ROLES, self.REPAIRS).save(spark, str(tmp_path))
        new_df = table(
            spark,
            "setting string, size bigint",
            ("on", 1),
            ("new", 2),
            (None, 3),
            ("On", None),
        )
        cleaned_df = TableCleaner.load(spark, str(tmp_path)).transform(
            new_df.withColumn("rare", F.lit(None))
        )
        assert collect_sorted_rows(cleaned_df) == [("On", 1), (OTHER, 2), (OTHER, 3)]
