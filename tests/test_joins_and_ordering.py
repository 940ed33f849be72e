import pytest
from pyspark.sql import functions as F

from tablesieve.operators import joins, ordering
from tests.helpers import get_executed_plan, collect_sorted_rows, table, values_of


def test_join_keys_are_trimmed_and_do_not_duplicate_rows(spark, join_strategy):
    df = table(
        spark,
        "n int, id string",
        (1, "7"),
        (2, "7"),
        (3, "7"),
        (4, "07"),
        (5, ""),
        (6, None),
        (7, " 7"),
    )
    keys_df = table(spark, "line string", "7", " 7\t", "", " ", None, "9")
    assert collect_sorted_rows(joins.filter_by_keys(df, keys_df, "id")) == [
        (1, "7"),
        (2, "7"),
        (3, "7"),
    ]
    assert [
        row[2]
        for row in collect_sorted_rows(joins.flag_by_keys(df, keys_df, "id", "listed"))
    ] == [True] * 3 + [False] * 4


def test_lookup_records_returns_first_complete_row_per_requested_key(
    spark, join_strategy
):
    rows = [("1", 3, 30), ("1", 2, 20), ("1", 1, None), ("2", 4, 5), ("3", 5, 6)]
    df = table(spark, "id string, at int, age int", *rows)
    matched_df = joins.lookup_records(
        df,
        table(spark, "key string", "1", "1", "3", "4"),
        "id",
        ["at"],
        require=["age"],
    )
    assert collect_sorted_rows(matched_df) == [("1", 2, 20), ("3", 5, 6)]
    assert ("SortMergeJoin" in get_executed_plan(matched_df)) == (
        join_strategy == "shuffled"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_builtin_join(spark, join_strategy, how):
    df = spark.range(60, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 10, 1)) AS key", "id"
    )
    lookup_df = spark.range(0, 20, 2).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        joins.lookup(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_distributes_skewed_key_across_partitions(
    spark, settings, monkeypatch, hot_key
):
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.shuffle.partitions", "24")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 500)
    skewed_df = spark.range(30_000, numPartitions=20).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    joined_df = joins.lookup(
        skewed_df, spark.range(30_000).selectExpr("id AS key", "1 AS value"), ["key"]
    )
    partition_sizes = values_of(
        joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), F.sum("value")
        ),
        "rows",
    )
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3000


def test_first_and_last_per_key_prefer_non_null_and_break_ties_deterministically(spark):
    rows = [
        ("a", None, "x"),
        ("a", 1, "z"),
        ("a", 1, "y"),
        ("a", 2, "v"),
        ("a", 2, "w"),
        (None, None, "n"),
    ]
    for input_rows in (rows, rows[::-1]):
        df = table(spark, "key string, at int, note string", *input_rows)
        first_df = ordering.first_per_key(df, ["key"], ["at"], count_as="rows")
        assert collect_sorted_rows(first_df) == [(None, None, "n", 1), ("a", 1, "y", 5)]
        assert collect_sorted_rows(ordering.last_per_key(df, ["key"], ["at"])) == [
            (None, None, "n"),
            ("a", 2, "w"),
        ]


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    words_df = spark.range(5000).selectExpr("string(id * 7919 % 5000) AS word")
    numbered_df = ordering.add_row_numbers(words_df, [F.col("word")], "place")
    assert numbered_df.rdd.getNumPartitions() > 4
    assert numbered_df.collect() == [
        (word, row_num) for row_num, word in enumerate(sorted(map(str, range(5000))), 1)
    ]


def test_text_sorts_by_code_point(spark):
    words = ["\U0001f697", "\uffff", "\xe9", "b", "B"]
    assert values_of(
        ordering.sort_rows(table(spark, "x string", *words), ["x"])
    ) == sorted(words)
    assert (
        values_of(
            ordering.sort_rows(table(spark, "x string", *words), ["x"], ascending=False)
        )
        == words
    )
