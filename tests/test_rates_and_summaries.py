import random
from collections import defaultdict
from itertools import combinations
from statistics import fmean

import pyarrow as pa
import pytest

from tablesieve.operators import interactions, rates, summaries
from tests.helpers import assert_same_rows, collect_sorted_rows, table, values_of


@pytest.fixture
def machines(spark):
    rows = [(1, "v1.2", 1), (1, "v1.2", 0), (1, "V1.2", 1), (None, None, 1)]
    return table(spark, "boot int, version string, hit int", *rows)


def test_class_balance_and_target_rates(machines):
    assert collect_sorted_rows(rates.class_balance(machines, "hit")) == [
        (0, 1, 0.25),
        (1, 3, 0.75),
    ]
    assert collect_sorted_rows(
        rates.compute_target_rate(machines, ["boot"], "hit")
    ) == [("boot", None, 1, 1.0), ("boot", "1", 3, 2 / 3)]


def test_pivot_fills_cells_but_not_keys_and_avoids_column_name_collisions(machines):
    pivot_df = rates.pivot_target_rate(machines, "boot", "version", "hit")
    assert pivot_df.columns == ["boot", "null", "V1.2", "v1.2_"]
    assert collect_sorted_rows(pivot_df) == [
        (None, 1.0, 0.0, 0.0),
        ("1", 0.0, 1.0, 0.5),
    ]
    selected_df = rates.pivot_target_rate(
        machines, "boot", "version", "hit", values=["v1.2"], fill=None
    )
    assert collect_sorted_rows(selected_df) == [(None, None), ("1", 0.5)]


def test_long_crosstabs_include_empty_cells(machines):
    long_df = rates.Crosstabs.count(machines, [("boot", "version")], "hit").long()
    assert sorted(values_of(long_df, "row_count")) == [0, 0, 0, 1, 1, 2]


def test_pivot_raises_when_pivot_max_values_is_exceeded(machines, settings):
    settings("spark.sql.pivotMaxValues", "2")
    with pytest.raises(ValueError, match="pivotMaxValues"):
        rates.pivot_target_rate(machines, "boot", "version", "hit")


def test_long_and_paginated_crosstabs_can_exceed_pivot_max_values(machines, settings):
    settings("spark.sql.pivotMaxValues", "2")
    crosstabs = rates.Crosstabs.count(machines, [("boot", "version")], "hit")
    assert sorted(values_of(crosstabs.long(), "row_count")) == [0, 0, 0, 1, 1, 2]
    assert {
        name: wide_df.columns for name, wide_df in crosstabs.wide_tables().items()
    } == {
        "boot_by_version": ["boot", "null", "V1.2"],
        "boot_by_version_2": ["boot", "v1.2"],
    }


def test_crosstab_of_column_with_itself_gives_one_way_target_rates(machines):
    crosstabs = rates.Crosstabs.count(
        machines, [("boot", "version"), ("boot", "boot")], "hit"
    )
    assert collect_sorted_rows(crosstabs.one_way(["boot"])) == collect_sorted_rows(
        rates.compute_target_rate(machines, ["boot"], "hit")
    )


def test_rank_by_rate_spread_handles_ties(spark):
    rows = [
        ("a", "y", 0.5),
        ("a", "x", 0.5),
        ("b", "x", 0.0),
        ("b", "y", 0.5),
        ("c", "x", 1.0),
        ("c", "y", 0.5),
    ]
    ranking = rates.rank_by_rate_spread(
        table(spark, "column_name string, level_value string, rate double", *rows)
    )
    assert collect_sorted_rows(ranking) == [
        ("a", "x", "x", 0.0, 3),
        ("b", "x", "y", 0.5, 1),
        ("c", "y", "x", 0.5, 1),
    ]


def test_pairwise_rates_match_brute_force_across_chunks(spark, settings, monkeypatch):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    monkeypatch.setattr(interactions, "CHUNK_ROWS", 100)
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["x", "", None]),
            str(rng.randrange(400)),
            str(rng.randrange(300)),
            rng.choice([0, 1, 1, None]),
        )
        for _ in range(900)
    ]
    cell_targets = defaultdict(list)
    for *levels, target in rows:
        for (col_a, level_a), (col_b, level_b) in combinations(
            zip("abc", levels, strict=True), 2
        ):
            if target is not None:
                cell_targets[col_a, col_b, level_a, level_b].append(target)
    actual_df = interactions.compute_pairwise_rates(
        table(spark, "a string, b string, c string, y int", *rows), list("cab"), "y"
    )
    assert_same_rows(
        collect_sorted_rows(actual_df),
        [
            (*cell, len(targets), fmean(targets))
            for cell, targets in cell_targets.items()
        ],
    )


@pytest.mark.parametrize("levels", [3, 2000])
def test_pairwise_counts_use_bounded_memory_with_long_level_values(levels):
    """Mimic Spark's Arrow input by giving each batch its own buffer. The batches total 100 MB."""
    values = pa.array([f"{row % levels:0250}" for row in range(2000)])
    batch = pa.record_batch([values, values, [1] * len(values)], ["a", "b", "target"])
    baseline_bytes = pa.total_allocated_bytes()
    memory_samples = []

    def generate_batches():
        for _ in range(100):
            memory_samples.append(pa.total_allocated_bytes() - baseline_bytes)
            yield pa.ipc.read_record_batch(batch.serialize(), batch.schema)

    partial_counts = interactions._count_level_pairs(
        generate_batches(), interactions.CHUNK_ROWS
    )
    assert (
        sum(counts["row_count"].sum().as_py() for counts in partial_counts) == 200_000
    )
    assert max(memory_samples) < 32 * 2**20


def test_cohort_summary(spark):
    people_df = table(
        spark,
        "ok int, sex string, age double",
        (1, "male", 20.0),
        (0, "Male", 30.0),
        (1, None, None),
    )
    assert collect_sorted_rows(
        summaries.summarise_cohorts(people_df, "ok", "sex", "male", "age")
    ) == [(3, 2, 1, 2, 25.0)]
    assert collect_sorted_rows(
        summaries.summarise_cohorts(people_df.limit(0), "ok", "sex", "male", "age")
    ) == [(0, 0, 0, 0, None)]


def test_daily_return_and_mid_price(spark):
    prices_df = table(
        spark,
        "open double, close double",
        (100.0, 102.5),
        (0.0, 4.0),
        (3.0, None),
        (1e-300, 1e300),
    )
    metrics_df = summaries.mid_price(
        summaries.add_daily_return(prices_df, "open", "close", digits=2),
        "open",
        "close",
    )
    assert metrics_df.drop("open", "close").collect() == [
        (2.5, 101.25),
        (None, 2.0),
        (None, None),
        (None, 5e299),
    ]


def test_rows_are_formatted_by_column_name(spark):
    df = table(spark, "a string, n int", ("x", 1), (None, 2))
    assert values_of(summaries.format_rows(df, "{{{a}}}: {n} %"), "line") == [
        "{x}: 1 %",
        None,
    ]
