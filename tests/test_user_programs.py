import random
from collections import Counter
from statistics import median

import pytest
from pyspark import TaskContext

from tablesieve.operators import external, user_code
from tablesieve.plans.offers import summarise_seller_prices
from tablesieve.plans.passengers import run_voyage_map_reduce
from tablesieve.plans.programs import VOYAGE_MAPPER, VOYAGE_REDUCER
from tablesieve.plans.text import run_map_reduce
from tests.helpers import make_line_table, collect_sorted_rows, table, values_of
from tests.odd_tables import EDGE_CASE_TEXTS


def repeat_id(row):
    return [(row["id"],)] * row["times"]


def describe_group(group):
    rows = sorted(group.rows, key=lambda row: [value or 0 for value in row[0]])
    yield *group.key, sum(count for _, count in rows), str(rows)


def first_row_only(group):
    (value,), _ = next(group.rows)
    yield *group.key, value % 3


def fail_on_first_attempt(row):
    if TaskContext.get().attemptNumber() == 0:
        raise RuntimeError("a lost executor, made up for the test")
    yield (row["id"],)


def test_mapper_emits_zero_or_more_rows_and_preserves_types(spark):
    df = table(spark, "id bigint, times int", (2**63 - 1, 2), (None, 1), (5, 0))
    assert collect_sorted_rows(user_code.map_rows(df, repeat_id, "id bigint")) == [
        (None,),
        (2**63 - 1,),
        (2**63 - 1,),
    ]


def test_task_retry_does_not_duplicate_rows(spark):
    mapped_df = user_code.map_rows(
        spark.range(10, numPartitions=2), fail_on_first_attempt, "id bigint"
    )
    assert values_of(mapped_df) == list(range(10))


def test_reducer_receives_distinct_rows_with_counts_for_hot_key(spark):
    df = spark.range(300_000).selectExpr(
        "if(id < 3, NULL, 'hot') AS key", "nullif(id % 3, 0) AS value"
    )
    reduced_df = user_code.reduce_groups(
        df, ["key"], describe_group, "key string, size bigint, rows string"
    )
    assert collect_sorted_rows(reduced_df) == [
        (None, 3, "[((None,), 1), ((1,), 1), ((2,), 1)]"),
        ("hot", 299_997, "[((None,), 99999), ((1,), 99999), ((2,), 99999)]"),
    ]


def test_reduce_groups_supports_key_only_table(spark):
    df = table(spark, "key string", "a", "a", "b")
    reduced_df = user_code.reduce_groups(
        df, ["key"], describe_group, "key string, size bigint, rows string"
    )
    assert collect_sorted_rows(reduced_df) == [
        ("a", 2, "[((), 2)]"),
        ("b", 1, "[((), 1)]"),
    ]


def test_reducer_can_stop_reading_early(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = spark.range(100).selectExpr("id % 3 AS key", "id")
    first_rows_df = user_code.reduce_groups(
        df, ["key"], first_row_only, "key bigint, id bigint"
    )
    assert collect_sorted_rows(first_rows_df) == [(0, 0), (1, 1), (2, 2)]


def sum_slice(part):
    values = [value for (value,), count in part.rows for _ in range(count)]
    assert values == list(range(part.rows_before, part.rows_before + len(values)))
    yield *part.key, len(values), sum(values)


def mean_of_slices(group):
    sizes, sums = zip(
        *[summary for summary, count in group.rows for _ in range(count)], strict=True
    )
    yield *group.key, sum(sums) / sum(sizes), max(sizes)


def test_hot_key_is_split_into_ordered_slices_with_exact_mean(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(300_003).selectExpr(
        "if(id > 300000, 'cold', NULL) AS key", "id % 300001 AS value"
    )
    schemas = (
        "key string, size bigint, total bigint",
        "key string, mean double, largest_slice bigint",
    )
    hot_key_row, cold_key_row = collect_sorted_rows(
        user_code.reduce_groups_in_slices(
            df, ["key"], sum_slice, schemas[0], mean_of_slices, schemas[1]
        )
    )
    assert hot_key_row[:2] == (None, 150_000.0) and hot_key_row[2] < 75_000
    assert cold_key_row[:2] == ("cold", 0.5)


def test_medians_are_exact_across_batches_and_slices(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(2)
    prices_by_seller = {
        str(size): [float(rng.randrange(-5, 40)) for _ in range(size)]
        for size in (1, 2, 3, 10, 101, 500)
    }
    rows = [
        (seller, str(price))
        for seller in prices_by_seller
        for price in [*prices_by_seller[seller], "Call"]
    ]
    summary_df = summarise_seller_prices(
        table(spark, "seller_id string, price string", *rows, (None, None))
    )
    expected = [
        (seller, len(prices) + 1, len(prices), min(prices), median(prices), max(prices))
        for seller, prices in prices_by_seller.items()
    ]
    assert collect_sorted_rows(summary_df) == [
        (None, 1, 0, None, None, None),
        *sorted(expected),
    ]


def test_pipe_rows_round_trips_edge_case_values(spark):
    schema = "id bigint, text string, size double"
    df = table(
        spark,
        schema,
        *[
            (2**63 - 1 - n, text, n / 3)
            for n, text in enumerate([*EDGE_CASE_TEXTS, "\0", "%25", None])
        ],
    )
    assert collect_sorted_rows(
        external.pipe_rows(df, "cat", schema)
    ) == collect_sorted_rows(df)
    assert collect_sorted_rows(
        external.pipe_rows(df.select("text"), "cat", "text string")
    ) == collect_sorted_rows(df.select("text"))


def test_commands_are_passed_to_shell_unchanged(spark):
    command = """word="it's"; awk -v w="${word}" '{ print w "\\t" $1 }'"""
    result_df = external.pipe_rows(
        table(spark, "n int", 4), command, "a string, b int, c int"
    )
    assert collect_sorted_rows(result_df) == [("it's", 4, None)]


@pytest.mark.parametrize(
    "command", ["cat; exit 3", "(cat; exit 3) | cat", "no-such-program"]
)
def test_external_command_failure_fails_job(spark, command):
    with pytest.raises(Exception, match="exited with status|Broken pipe|Stream closed"):
        external.pipe_rows(table(spark, "n int", 1), command, "n int").collect()


def test_side_files_with_same_name_do_not_collide(spark, tmp_path):
    for key in ("a", "b"):
        (tmp_path / "keys.txt").write_text(key + "\n")
        matched_df = external.pipe_rows(
            table(spark, "x string", "a", "b").coalesce(1),
            "grep -f keys.txt",
            "x string",
            [tmp_path / "keys.txt"],
        )
        assert values_of(matched_df) == [key]


def test_reducer_receives_lines_grouped_by_key(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = [["a", "a b", "", "A", "a\x01"][n % 5] for n in range(203)]
    lines_df = make_line_table(
        spark, *[f"{key}\t{n % 4}" for n, key in enumerate(keys)]
    ).repartition(3)
    output_lines = values_of(external.map_reduce(lines_df, "cat", "cut -f1 | uniq -c"))
    assert sorted((line[8:], int(line[:7])) for line in output_lines) == sorted(
        Counter(keys).items()
    )


def test_duplicate_line_count_is_preserved_across_blocks(spark):
    lines_df = spark.range(2_000_003).selectExpr("'same' AS line")
    assert values_of(external.map_reduce(lines_df, "cat", "wc -l")) == ["2000003"]


def test_combiner_does_not_change_voyage_counts(spark, tmp_path):
    entries = [("1", "7"), ("1.0", "7"), ("01", "07"), ("1", ""), ("", ""), ("1", "7")]
    lines_df = make_line_table(
        spark, *[f"9,{survived},,,,,,,{voyage}" for survived, voyage in entries]
    ).repartition(2)
    no_combiner_df = run_map_reduce(
        lines_df, VOYAGE_MAPPER, VOYAGE_REDUCER, str(tmp_path / "plain")
    )
    assert sorted(values_of(no_combiner_df)) == ["\t2\t1", "07\t1\t0", "7\t3\t2"]
    assert collect_sorted_rows(
        run_voyage_map_reduce(lines_df, str(tmp_path / "combined"))
    ) == [("", 2, 1), ("07", 1, 0), ("7", 3, 2)]
