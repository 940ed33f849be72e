from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablesieve.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, prose, table, split_words

RECIPE = MixConfig((3, 1, 2), volume=1.5, max_epochs=2)
SOURCE_SIZES = {"B": 10, "a": 40, "é": 40, None: 10}
ROWS = [
    (i, prose(f"{source}{i}", 10), "en", source)
    for source, count in SOURCE_SIZES.items()
    for i in range(count)
]


def sum_words_by(rows, key_fn, count_fn):
    totals = Counter()
    for row in rows:
        totals[key_fn(row)] += count_fn(row)
    return +totals


def test_redistributes_excess_and_meets_word_budgets_exactly(spark, join_strategy):
    plan = plan_mix(table(spark, ROWS), RECIPE).collect()
    targets = {"B": 200, "a": 1100 / 3, "é": 2200 / 3, None: 200}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sum_words_by(plan, lambda row: row.source, lambda row: row.taken) == {
        "B": 200,
        "a": 367,
        "é": 733,
        None: 200,
    }
    assert Counter(row.taken for row in plan if row.source == "é") == {
        20: 33,
        13: 1,
        10: 6,
    }


def test_plan_is_independent_of_partitioning(spark, settings):
    expected = sort_rows(
        plan_mix(table(spark, ROWS + EDGE_CASE_ROWS, partitions=1), RECIPE).collect()
    )
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert (
        sort_rows(
            plan_mix(
                table(spark, (ROWS + EDGE_CASE_ROWS)[::-1], partitions=5), RECIPE
            ).collect()
        )
        == expected
    )
    assert sort_rows(row[:2] for row in expected) == sort_rows(
        (row[0], len(split_words(row[1]))) for row in ROWS + EDGE_CASE_ROWS
    )


def test_mix_matches_planned_word_count_per_document(spark):
    rows = ROWS + EDGE_CASE_ROWS + [(7, prose(7, 7), "en", "all alike")] * 900
    docs_df = table(spark, rows).withColumn("n_chars", F.length("text"))
    config = MixConfig((3, 1, 2), volume=0.2)
    plan = plan_mix(docs_df, config).collect()
    mixed_df = mix_documents(docs_df, config)
    mixed_rows = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns and all(
        row.n_chars == len(row.text) for row in mixed_rows
    )
    assert sum_words_by(
        mixed_rows,
        lambda row: (row.source, row.doc_id),
        lambda row: len(split_words(row.text)),
    ) == sum_words_by(plan, lambda row: (row.source, row.doc_id), lambda row: row.taken)


def test_named_weights_exclude_unlisted_sources(spark):
    plan = plan_mix(
        table(spark, ROWS), MixConfig({"a": 1, None: 3}, volume=0.4, max_epochs=5)
    ).collect()
    assert sum_words_by(plan, lambda row: row.source, lambda row: row.taken) == {
        "a": 100,
        None: 300,
    }


def test_plan_handles_null_text_and_empty_input(spark):
    assert sort_rows(plan_mix(table(spark, [(1, None)]), RECIPE).collect()) == [
        (1, 0, 0, 0.0, 0, None)
    ]
    assert plan_mix(table(spark, []), RECIPE).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig((1, -1))
