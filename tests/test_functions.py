import csv
import io
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablesieve.functions import arithmetic, names, parsing, text
from tests.helpers import table, values_of
from tests.odd_tables import EDGE_CASE_TEXTS

UNITS = ("in", "seats", "gal", "RPM")


def apply_to_values(spark, column_fn, values, dtype="string"):
    return values_of(table(spark, f"x {dtype}", *values).select(column_fn(F.col("x"))))


def assert_maps(spark, column_fn, expected: dict, dtype="string"):
    assert (
        dict(
            zip(
                expected,
                apply_to_values(spark, column_fn, expected, dtype),
                strict=True,
            )
        )
        == expected
    )


def test_white_space_matches_unicode_property():
    non_whitespace_separators = "\x1c\x1d\x1e\x1f"
    spaces = {
        chr(code_point) for code_point in range(0x110000) if chr(code_point).isspace()
    }
    assert set(text.WHITE_SPACE) == spaces - set(non_whitespace_separators)


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    assert_maps(
        spark,
        text.strip,
        {
            "\t a b\xa0\u3000\n": "a b",
            "\u200ba\x1f": "\u200ba\x1f",
            " ": "",
            None: None,
        },
    )


def test_to_number_parses_integers(spark):
    expected = {
        "007": 7,
        "+7": 7,
        "\xa0-1\n": -1,
        "4294967295": 4294967295,
        str(-(2**63)): -(2**63),
    }
    expected |= dict.fromkeys(
        [str(2**63), "4.0", "8 GB", "1e3", "\u0663", "\x011", "-", "", None]
    )
    assert_maps(spark, lambda col: parsing.to_number(col, "bigint"), expected)


def test_to_number_parses_floating_point_values(spark):
    expected = {
        "4.0": 4.0,
        "5.": 5.0,
        "-.5": -0.5,
        "1.2E4": 12000.0,
        "\u30001e-400": 0.0,
        "1e39": 1e39,
    }
    expected |= dict.fromkeys(
        ["NaN", "Infinity", "1e400", "1,200", "0x1F", "3d", ".", "1e", "1 2", "", None]
    )
    assert_maps(spark, parsing.to_number, expected)
    assert_maps(
        spark, lambda col: parsing.to_number(col, "float"), {"15.5": 15.5, "1e39": None}
    )


def test_units_must_follow_a_digit_and_one_space(spark):
    expected = {"36.4 in": 36.4, "\t5 seats ": 5.0, "1e2 gal": 100.0, "12": 12.0}
    expected |= dict.fromkeys(
        ["36 inches", "35.5in", "38 IN", "36  in", "5. in", "3 in in", "built in"]
    )
    assert_maps(spark, lambda col: parsing.to_number(col, units=UNITS), expected)
    unchanged = {cell: cell for cell in ("12 inches", "built in", "17 in of room")}
    assert_maps(
        spark,
        lambda col: parsing.strip_unit(col, UNITS),
        {"35.1 in": "35.1", **unchanged},
    )


def test_to_number_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="date"):
        parsing.to_number(F.col("x"), "date")


def test_to_flag_matches_whole_value_ignoring_ascii_case(spark):
    expected = {"True": 1, " tRUE\xa0": 1, "FALSE": 0} | dict.fromkeys(
        ["Construed", "fal\u017fe", "1", "", None]
    )
    assert_maps(spark, parsing.to_flag, expected)


def test_split_quoted_parses_quoted_fields(spark):
    expected = {
        '1,"a ""q"", b",z': ["1", 'a "q", b', "z"],
        'a,"",': ["a", "", ""],
        'a,"cut, off': ["a", "cut, off"],
        'a,"': ["a", ""],
        '"a\\",b': ["a\\", "b"],
        '"""",""""""': ['"', '""'],
        "": [""],
    }
    assert_maps(spark, text.split_quoted, expected)
    assert_maps(
        spark, lambda line: text.split_quoted(line, "|"), {'a,b|"c|d"': ["a,b", "c|d"]}
    )


def test_split_quoted_parses_large_field_with_many_escaped_quotes(spark):
    cell = 'say ", " ' * 50_000
    assert apply_to_values(
        spark, text.split_quoted, ['1,"' + cell.replace('"', '""') + '",2']
    ) == [["1", cell, "2"]]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text(',"\\ \n\ra\xe9'), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_split_quoted_round_trips_csv_writer_output(spark, records):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    assert (
        apply_to_values(spark, text.split_quoted, map(to_csv_line, records)) == records
    )


def test_line_count(spark):
    expected = {
        None: 0,
        "": 0,
        "a": 1,
        "a\n": 1,
        "\n\n": 2,
        "a\r\nb": 2,
        "a\n\rb\r": 3,
        "a b\x0bc": 1,
    }
    assert_maps(spark, text.line_count, expected)


def test_ratios_round_half_up_exactly(spark):
    counts = [
        (115, 100_000),
        (40_005, 100_000),
        (40_004, 100_000),
        (10**17, 3 * 10**17),
        (0, 0),
    ]
    ratios_df = table(spark, "a bigint, b bigint", *counts).select(
        arithmetic.rounded_ratio(F.col("a"), F.col("b"))
    )
    assert values_of(ratios_df) == [0.0012, 0.4001, 0.4, 0.3333, None]


def test_round_half_up(spark):
    expected = {0.125: 0.13, -0.125: -0.12, 1e300: 1e300, None: None}
    assert_maps(spark, lambda col: arithmetic.round_half_up(col, 2), expected, "double")


def test_finite_or_null(spark):
    assert apply_to_values(
        spark, arithmetic.finite_or_null, [1.5, math.inf, math.nan], "double"
    ) == [1.5, None, None]


def test_short_decimal(spark):
    expected = {
        -0.07: "-0.07",
        2.5: "2.5",
        0.0: "0.0",
        0.29: "0.29",
        12345678.9: "12345678.9",
        None: None,
    }
    large_values = [
        1e16 - 2,
        1e16,
        -1.25e19,
        2e23,
        1e23,
        2.0**63,
        1.7e308,
        *(1.37**power for power in range(120, 400)),
    ]
    assert_maps(
        spark,
        arithmetic.short_decimal,
        expected | {value: repr(value) for value in large_values},
        "double",
    )


def test_exact_sum_avoids_intermediate_overflow(spark):
    def sum_values(*values):
        return (
            table(spark, "x bigint", *values)
            .agg(arithmetic.exact_sum(F.col("x")))
            .first()[0]
        )

    max_long = 2**63 - 1
    assert [
        sum_values(max_long, max_long, -max_long),
        sum_values(max_long, 1),
        sum_values(),
    ] == [max_long, None, 0]


def test_string_array_literal_round_trips_edge_case_strings(spark):
    texts = [*EDGE_CASE_TEXTS, "it's", "${spark.app.name}", "\0", None]
    assert spark.range(1).select(names.string_array_literal(texts)).first()[0] == texts


def test_make_names_unique_is_case_insensitive():
    assert names.make_names_unique(["Off", "OFF", "", "off_"]) == [
        "Off",
        "OFF_",
        "_",
        "off__",
    ]
