"""Tests that check queries on small synthetic inputs against hand-calculated results."""

from itertools import product

import pytest
from pyspark.sql.types import StructType

from tablesieve.datasets.listings import RAW_COLUMNS
from tablesieve.datasets.telemetry import KEY, LABEL, NUMERIC_COLUMNS, SCHEMA
from tablesieve.operators.profiling import describe_table
from tablesieve.queries import devices, listings, streams, telemetry, text_jobs
from tablesieve.queries.tables import SCHEMAS, table_path
from tests.helpers import make_line_table, collect_sorted_rows, table, values_of


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on tables given as text lines or row dicts (omitted columns are null)."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            if isinstance(schema := SCHEMAS[name], StructType):
                df = table(
                    spark,
                    schema.toDDL(),
                    *[tuple(map(row.get, schema.names)) for row in rows],
                )
            else:
                df = make_line_table(spark, *rows)
            df.write.parquet(table_path(str(tmp_path), name))
        return query(spark, str(tmp_path))

    return run_query


def test_cell_audit(run):
    values = ["8192", "4294967296", "8 GB", "4.0", ""]
    column_index = SCHEMA.names.index("census_total_physical_ram")
    lines = [
        ",".join(SCHEMA.names),
        "",
        "cut off",
        *("id" + "," * column_index + value for value in values),
    ]
    audit_df = run(telemetry.telemetry_cell_audit, device_lines=lines).where(
        "column_name = 'census_total_physical_ram'"
    )
    assert collect_sorted_rows(audit_df) == [
        ("census_total_physical_ram", "bigint", 2, 2, 2, 1)
    ]


def test_cell_format_counts(run):
    values = [
        None,
        " -- ",
        " 12 ",
        "TRUE",
        "36.4 in",
        "5 seats",
        "163 hp @ 6,150 RPM",
        "12 inches",
        "1,200",
    ]
    formats_df = run(
        listings.listings_cell_shapes, listings=[{"bed": value} for value in values]
    ).where("column_name = 'bed'")
    expected = {
        "missing": 2,
        "number": 1,
        "flag": 1,
        "unit_in": 1,
        "unit_seats": 1,
        "measure": 1,
        "text": 2,
    }
    assert dict(collect_sorted_rows(formats_df.drop("column_name"))) == expected


def test_unparseable_quantities(run):
    values = ["35 in", "--", "92 cm", " 104 cm", "1,200 in", None]
    unparseable_df = run(
        listings.listings_unreadable_quantities,
        listings=[{"wheelbase": value} for value in values],
    )
    assert list(map(tuple, unparseable_df.collect())) == [
        ("wheelbase", "9 cm", 2, "104 cm"),
        ("wheelbase", "9,9", 1, "1,200 in"),
    ]


def test_cleaning_funnel(run):
    def make_line(**overrides):
        return ",".join(overrides.get(name, "x") for name in RAW_COLUMNS)

    power = {"peak_power": '"163 hp @ 6,150 RPM"'}
    torque = {"peak_torque": "214 lb-ft @ 3300"}
    lines = [
        " ",
        ",".join(RAW_COLUMNS),
        "a,b",
        make_line() + ",",
        make_line(),
        make_line(**torque),
        make_line(**power),
        make_line(**power, **torque),
    ]
    assert collect_sorted_rows(
        run(listings.listings_clean_funnel, listing_lines=lines)
    ) == [("test.txt", 8, 1, 1, 2, 2, 1, 1)]


def test_distinct_values_per_column(run):
    rows = [{"city": city} for city in ("Ely", "Ely", "ely", "Ely, Old", "", None)]
    values_df = run(listings.listings_value_sets, listings=rows).where(
        "column_name IN ('city', 'bed')"
    )
    assert collect_sorted_rows(values_df) == [
        ("bed", None),
        *[("city", city) for city in (None, "", "Ely", "Ely, Old", "ely")],
    ]


def test_mapper_explodes_option_lists(run):
    options_by_id = {
        "1": "['Rear Camera', 'Tow, Heavy']",
        "2": "['Roof', 'cut o",
        "3": "[]",
        "4": None,
    }
    options_df = run(
        listings.listings_map_options,
        listings=[
            {"listing_id": i, "major_options": options_by_id[i]} for i in options_by_id
        ],
    )
    assert collect_sorted_rows(options_df) == [
        ("1", 1, "Rear Camera"),
        ("1", 2, "Tow, Heavy"),
        ("2", 1, "Roof"),
    ]


def test_derived_spec_output_statistics(run):
    rows = [
        {
            "wheelbase": f"{100 + n} in" if n < 9 else "--",
            "fleet": str(n < 2),
            "peak_power": f"{100 + 10 * n} hp @ 6,000 RPM",
            "transmission": "A" if n < 7 else "M",
            "major_options": ["['Roof']", "['Roof', 'Tow']"][n % 2],
        }
        for n in range(10)
    ]
    assert collect_sorted_rows(
        run(listings.listings_derived_spec_trial, listings=rows)
    ) == [
        ("fleet", 10, 10, 0.0, 0.2, 1.0),
        ("peak_power_at", 10, 10, 6000.0, 6000.0, 6000.0),
        ("peak_power_value", 10, 10, 100.0, 145.0, 190.0),
        ("transmission_a", 10, 10, 0.0, 0.7, 1.0),
        ("transmission_m", 10, 10, 0.0, 0.3, 1.0),
        ("transmission_others", 10, 10, 0.0, 0.0, 0.0),
        ("wheelbase", 10, 9, 100.0, 104.0, 108.0),
    ]


def test_redundant_columns(run):
    sellers = [
        ("1", "Ace", "Ely"),
        ("1", " Ace", "Ely"),
        ("2", "Bix", "Ely"),
        ("3", "Cox", "Rye"),
        ("3", "--", "Rye"),
    ]
    rows = [
        dict(zip(("seller_id", "seller_name", "city"), row, strict=True))
        for row in sellers
    ]
    assert collect_sorted_rows(
        run(listings.listings_redundant_columns, listings=rows)
    ) == [
        ("city", "seller_id", 5, 2, 4, 2 / 3, False),
        ("city", "seller_name", 4, 2, 3, 0.5, False),
        ("seller_id", "city", 5, 3, 5, 1.0, False),
        ("seller_id", "seller_name", 4, 2, 4, 1.0, True),
        ("seller_name", "city", 4, 3, 4, 1.0, False),
        ("seller_name", "seller_id", 4, 2, 4, 1.0, True),
    ]


def test_csv_round_trip_preserves_special_characters(run):
    values = [
        "".join(chars)
        for length in range(4)
        for chars in product('a"\0,\r\n\\', repeat=length)
    ]
    round_trip_df = run(
        listings.listings_csv_round_trip,
        listings=[{"description": value, "vin": value} for value in values],
    )
    assert collect_sorted_rows(round_trip_df.select("description", "vin")) == [
        (value, value) for value in sorted(values)
    ]


def test_row_loss_from_missing_values(run):
    cores_col = NUMERIC_COLUMNS[0]
    size_col = NUMERIC_COLUMNS[4]
    complete_row = dict.fromkeys((*NUMERIC_COLUMNS, LABEL), 1)
    rows = [
        complete_row,
        complete_row | {cores_col: None},
        complete_row | {cores_col: None, LABEL: None},
        complete_row | {size_col: float("nan")},
    ]
    row_loss_df = run(devices.devices_row_loss, devices=rows).where("missing_rows > 0")
    assert collect_sorted_rows(row_loss_df) == [
        (size_col, 1, 1, 4, 1),
        (cores_col, 2, 1, 4, 1),
        (LABEL, 1, 0, 4, 1),
    ]


def test_coverage_sweep(run):
    counts = {"a": 60, None: 20, "b": 5, "c": 4, "d": 4, "e": 3, "f": 2, "g": 1, "h": 1}
    rows = [
        {"sku_edition": level} for level, count in counts.items() for _ in range(count)
    ]
    sweep_df = (
        run(devices.devices_coverage_sweep, devices=rows)
        .where("column_name = 'sku_edition'")
        .drop("column_name")
    )
    assert collect_sorted_rows(sweep_df) == [
        (50, 2, 35),
        (70, 2, 35),
        (85, 2, 35),
        (95, 4, 27),
        (99, 6, 22),
    ]


def test_describe_table_reports_schema_and_dimensions(spark, run):
    column_metadata = collect_sorted_rows(
        run(devices.devices_describe, devices=[{}, {}])
    )
    assert (column_metadata[0], column_metadata[-1]) == (
        (1, KEY, "string", 2, 83),
        (83, LABEL, "bigint", 2, 83),
    )
    assert values_of(
        describe_table(spark.range(1).selectExpr("id", "nullif(id, 0)")), "nullable"
    ) == [False, True]


def test_symbol_summary(run):
    lines = [
        "A,d1,10,,,15",
        "A,d1,20,,,15",
        "A,d2,8,,,12",
        "A,d3,0,,,5",
        "a,d1,4,,,5",
        "B,d1,x,,,1",
        "A,d4,1",
    ]
    summary_df = run(text_jobs.stock_symbol_summary, stock_lines=lines)
    assert collect_sorted_rows(summary_df) == [
        ("A", 3, 2, 25.0, 40 / 3),
        ("a", 1, 1, 25.0, 4.5),
    ]


def test_streaming_yield_upsert_keeps_latest_record(run):
    lines = ["A,d1,10,,,15", "A,d2,8,,,12", "A,d1,20,,,15", "A,d2,0,,,5", "A,d1,1"]
    yields_df = run(streams.stream_stock_yield_upsert, stock_lines=lines)
    assert collect_sorted_rows(yields_df) == [
        ("A", "d1", 3, -25.0, 17.5),
        ("A", "d2", 4, None, 2.5),
    ]


def test_passenger_cohorts(run):
    lines = [
        "1,1,,male,30,,,,V",
        " 2 ,0,,Male,,,,,V",
        "02,1,,female,20,,,,V",
        "3,yes,,male,41,,,,V",
        "1,1,,male,5",
    ]
    cohorts_df = run(
        text_jobs.passenger_cohorts,
        passenger_lines=lines,
        passenger_keys=["1", " 2", "2", ""],
    )
    assert collect_sorted_rows(cohorts_df) == [
        ("V", False, 2, 1, 1, 1, 30.5),
        ("V", True, 2, 1, 1, 1, 30.0),
    ]


def test_means_of_extreme_values_do_not_overflow_or_underflow(run):
    prices_df = run(
        text_jobs.stock_mid_price,
        stock_lines=["A,d,1e308,,,1e308", "B,d,5e-324,,,5e-324"],
    )
    assert collect_sorted_rows(prices_df) == [("A", "d", 1e308), ("B", "d", 5e-324)]
    assert (
        run(text_jobs.passenger_survival_summary, passenger_lines=["1,1,,male,1e307"])
        .first()
        .mean_age
        == 1e307
    )
