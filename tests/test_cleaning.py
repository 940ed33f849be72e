import math

import pytest

from tablesieve.datasets import listings
from tablesieve.datasets.telemetry import REPAIRS
from tablesieve.operators import cleaning, columns, repairs, shapes
from tablesieve.operators.cleaning import CleaningSpec, MeasureSpec
from tablesieve.queries.listings import (
    listings_derive_cleaning_spec,
    listings_derived_spec_trial,
)
from tests.helpers import collect_sorted_rows, table, values_of

POWER = MeasureSpec(" hp @ ", ("hp", "rpm"))


def test_column_positions_are_one_based(spark):
    df = table(spark, "a int, `b.x` int, c int", (1, 2, 3))
    assert collect_sorted_rows(columns.select_positions(df, [3, 2, 7])) == [
        (3, 2, None)
    ]
    assert columns.drop_positions(df, [1, 7]).columns == ["b.x", "c"]
    with pytest.raises(ValueError, match="from 1"):
        columns.select_positions(df, [0])


def test_select_features_orders_categoricals_then_numerics_then_label(spark):
    df = table(spark, "y int, n int, c string, d string", (1, 2, "a", "b"))
    roles = columns.Roles.by_type(df, "y").without(["d", "y"])
    assert columns.select_features(df, roles).columns == ["c", "n", "y"]
    assert columns.select_features(df.drop("y"), roles, keep=["d"]).columns == [
        "d",
        "c",
        "n",
    ]


def test_detects_incomplete_and_non_finite_rows(spark):
    df = table(spark, "`a.b` double", 1.0, None, math.nan, -math.inf)
    assert values_of(columns.drop_incomplete_rows(df)) == [1.0, -math.inf]
    assert values_of(df.select(columns.all_finite(df, ["a.b"]))) == [
        True,
        False,
        False,
        False,
    ]
    assert columns.drop_incomplete_rows(df, []).count() == 4


def test_normalize_cells_only_trims_and_nullifies_whole_cell_placeholders(spark):
    df = table(
        spark,
        "x string",
        " a  b\t",
        "\xa0--\u3000",
        "Two--Tone",
        "-1",
        "None",
        "  ",
        None,
    )
    normalized_df = cleaning.normalize_cells(df)
    assert values_of(normalized_df) == [
        "a  b",
        None,
        "Two--Tone",
        "-1",
        "None",
        None,
        None,
    ]
    assert values_of(cleaning.normalize_cells(normalized_df)) == values_of(
        normalized_df
    )
    assert values_of(cleaning.nullify_missing(table(spark, "x string", " ", "  "))) == [
        None,
        "  ",
    ]


def test_nullify_missing_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="typo"):
        cleaning.nullify_missing(table(spark, "x string"), ["typo"])


def test_split_measure_requires_exactly_two_parts(spark):
    cells = [
        "177 hp @ 5,750 RPM",
        '"1,001" hp @ n/a',
        "210 hp",
        "1 hp @ 2 hp @ 3",
        "1 HP @ 2",
        "",
        None,
    ]
    parts_df = cleaning.split_measure(
        table(spark, "x string", *cells), "x", POWER, ["RPM"]
    ).drop("x")
    assert parts_df.collect() == [(177.0, 5750.0), (1001.0, None), *[(None, None)] * 5]


def test_dummy_encode_handles_known_unknown_and_missing_values(spark):
    dummies_df = cleaning.dummy_encode(
        table(spark, "x string", "M", "CVT", "Others", "--", None), "x", ["A", "M"]
    )
    assert dummies_df.columns == ["x", "x_a", "x_m", "x_others"]
    assert dummies_df.drop("x").collect() == [
        (0, 1, 0),
        (0, 0, 1),
        (0, 0, 1),
        (0, 0, 0),
        (0, 0, 0),
    ]


def test_dummy_names_never_collide():
    assert cleaning.dummy_names("x", ["A / B", "a b", "Others"]) == [
        "x_a_b",
        "x_a_b_",
        "x_others_",
        "x_others",
    ]


def test_clean_cells_drops_rows_with_missing_measures_only_when_required(spark):
    df = table(
        spark,
        "id int, new string, room string, power string, gear string, note string",
        (1, "True", " 35.1 in", "177 hp @ 5,750 RPM", " M ", "x"),
        (2, "--", "", "", "A", "y"),
    )
    spec = CleaningSpec(
        ["room"], ["in", "RPM"], ["new"], {"power": POWER}, {"gear": ["M"]}
    )
    cleaned_df = cleaning.clean_cells(df, spec, keep=["id"])
    assert cleaned_df.columns == [
        "id",
        "new",
        "room",
        "hp",
        "rpm",
        "gear_m",
        "gear_others",
    ]
    assert collect_sorted_rows(cleaned_df) == [(1, 1, 35.1, 177.0, 5750.0, 1, 0)]
    assert collect_sorted_rows(cleaning.clean_cells(df, spec, require_measures=False))[
        0
    ] == (None, None, None, None, 0, 1)


def test_recode_values_uses_exact_case_sensitive_match(spark):
    df = table(spark, "x string", "OFF", "Promt", "warn", "Off ", "", None)
    recoded_df = repairs.recode_values(df, "x", REPAIRS.synonyms["smart_screen"])
    assert values_of(recoded_df) == ["Off", "Prompt", "warn", "Off ", "Warn", None]


def test_fill_nulls_preserves_column_types(spark):
    filled_df = repairs.fill_nulls(
        table(spark, "a bigint, b string", (None, None)), {"a": 0}
    )
    assert (collect_sorted_rows(filled_df), filled_df.dtypes) == (
        [(0, None)],
        [("a", "bigint"), ("b", "string")],
    )


def test_repair_rules_reject_chained_synonyms():
    with pytest.raises(ValueError, match="both labels and variants"):
        repairs.RepairRules(synonyms={"x": {"a": ["b"], "b": ["c"]}})


def test_recommend_cleaning_infers_units_and_separators(spark):
    rows = [
        (
            f"id{n}",
            f"{n % 30} kg",
            ["True", "false"][n % 2],
            f"{n} kW @ 4,{n:03} U",
            "aab"[n % 3],
            "--",
            f"{n % 2}",
        )
        for n in range(99)
    ]
    names = ["id", "mass", "new", "power", "kind", "empty", "code"]
    df = table(
        spark,
        ", ".join(f"{name} string" for name in names),
        *rows,
        ("x", "3 lb", "?", "", "", "1", "0"),
    )
    recommendations_df = shapes.recommend_cleaning(df, names, codes=["code"])
    assert shapes.spec_from_recommendations(recommendations_df) == CleaningSpec(
        quantities=["mass"],
        units=["U", "kg"],
        flags=["new"],
        measures={"power": MeasureSpec(" kW @ ", ("power_value", "power_at"))},
        dummies={"kind": ["a", "b"], "code": ["0", "1"]},
    )
    dropped_df = recommendations_df.where("action = 'drop'").select(
        "column_name", "reason"
    )
    assert collect_sorted_rows(dropped_df) == [("empty", "sparse"), ("id", "id_like")]


def test_recommend_cleaning_drops_column_whose_only_frequent_value_is_missing(spark):
    links_df = spark.range(1000).selectExpr(
        "if(id < 300, '--', concat('link ', id)) AS link"
    )
    assert collect_sorted_rows(
        shapes.recommend_cleaning(links_df, ["link"]).select("action", "reason")
    ) == [("drop", "diffuse")]


def test_listings_recommendations_match_standard_cleaning_spec(spark, small_dir):
    by_column = {
        row.column_name: row
        for row in listings_derive_cleaning_spec(spark, small_dir).collect()
    }
    assert set(by_column) == set(listings.RAW_COLUMNS)
    assert {by_column[name].action for name in listings.QUANTITY_COLUMNS} == {
        "quantity"
    }
    assert {by_column[name].action for name in listings.FLAG_COLUMNS} == {"flag"}
    assert all(
        by_column[name].separator == measure.sep
        for name, measure in listings.MEASURES.items()
    )
    assert {row.unit for row in by_column.values()} == {None, *listings.UNITS}
    assert {
        by_column[name].action
        for name in ("vin", "description", "listing_id", "bed", "picture_url")
    } == {"drop"}
    assert (by_column["major_options"].reason, by_column["exterior_color"].reason) == (
        "list_cells",
        "low_coverage",
    )
    assert all(
        0.8 <= row.coverage <= 1
        for row in by_column.values()
        if row.action == "dummies"
    )
    assert by_column["wheel_system_display"].same_as == "wheel_system"
    assert (
        sum(
            by_column[name].action == "dummies"
            for name in ("seller_id", "seller_name", "dealer_zip")
        )
        <= 1
    )


def test_derived_spec_trial_reports_plausible_column_stats(spark, small_dir, empty_dir):
    column_stats = {
        row.column_name: row
        for row in listings_derived_spec_trial(spark, small_dir).collect()
    }
    assert all(row.filled_rows > row.row_count / 2 for row in column_stats.values())
    assert all(
        row.min_value <= row.mean_value <= row.max_value
        for row in column_stats.values()
    )
    assert (
        1000 < column_stats["peak_power_at"].mean_value < 9000
        and column_stats["transmission_cvt"].max_value == 1
    )
    assert listings_derived_spec_trial(spark, empty_dir).isEmpty()
