from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesieve.sources import readers, records, scratch, writers
from tablesieve.sources.filesystem import Location
from tablesieve.sources.keyed_table import KeyedTable
from tests.helpers import (
    fail_on_read,
    make_line_table,
    collect_sorted_rows,
    table,
    values_of,
    read_output_lines,
)
from tests.odd_tables import EDGE_CASE_TEXTS


def test_line_ids_follow_file_and_line_order_across_splits(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", "700")
    lines_a = [f"a{n}" for n in range(300)]
    lines_b = [f"b{n}" for n in range(900)]
    (tmp_path / "a.txt").write_text("\r\n".join(lines_a), newline="")
    (tmp_path / "b 2.txt").write_text("\n".join(lines_b))
    lines_df = readers.read_lines(spark, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() > 4
    assert values_of(lines_df.orderBy("line_id"), "line") == lines_a + lines_b
    for count, expected in ((300, lines_a), (301, lines_a + lines_b)):
        assert (
            values_of(
                readers.read_head(spark, str(tmp_path), count).orderBy("line_id"),
                "line",
            )
            == expected
        )


def test_drops_headers_and_rows_with_wrong_field_count_at_any_position(spark):
    lines_df = make_line_table(
        spark, "id,a,b", "3,6", "4,7,y,z", "5,8,", "", '"id",a,b', " id,1,2"
    )
    fields_df = records.drop_header_rows(
        records.split_fields(lines_df, quotes=True), "id"
    )
    valid_df = records.extract_string_fields(
        records.filter_field_count(fields_df, 3), ["id", "a", "b"]
    )
    assert collect_sorted_rows(valid_df) == [(" id", "1", "2"), ("5", "8", "")]
    assert valid_df.count() == 2


def test_typed_csv_nulls_only_values_that_fail_to_cast(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        'id,n,x\n" a,",4294967295,"15,6"\n\nb,8 GB,1.5,extra\nid,n,x\n""\n'
    )
    typed_df = records.read_typed_csv(
        spark, str(tmp_path), StructType.fromDDL("id string, n bigint, x float")
    )
    assert collect_sorted_rows(typed_df) == [
        (None, None, None),
        (" a,", 4294967295, None),
        ("b", None, 1.5),
    ]


@pytest.mark.parametrize("sep", [",", "\t", "|"])
def test_csv_round_trip_is_exact(spark, tmp_path, sep):
    values = ["\ufeffa", *EDGE_CASE_TEXTS, "\0", '\n"', '",\r\n"', "x" * 100_000]
    rows = list(zip(values, reversed(values), strict=True))
    path = str(tmp_path / "csv")
    writers.write_csv(
        table(spark, "a string, b string", *rows, (None, None)), path, sep
    )
    assert collect_sorted_rows(
        readers.read_csv(spark, path, ["a", "b"], sep)
    ) == sorted([*rows, ("", "")])


def test_write_delimited_preserves_values_and_null_positions(spark, tmp_path):
    df = table(spark, "a string, b int, c string", (' "x" ', None, ""))
    writers.write_delimited(df, str(tmp_path / "out"), null_text="NA")
    assert read_output_lines(tmp_path / "out") == [' "x" \tNA\t']


def test_overwrite_requires_replace_flag_and_backs_up_previous_output(spark, tmp_path):
    output_dir = tmp_path / "out"
    writers.write_lines(table(spark, "line string", "old"), str(output_dir))
    (output_dir / "notes.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        writers.write_lines(table(spark, "line string", "new"), str(output_dir))

    writers.write_lines(
        table(spark, "line string", "new", None), str(output_dir), replace=True
    )
    (backup_dir,) = output_dir.glob("_replaced-*")
    assert (read_output_lines(output_dir), read_output_lines(backup_dir)) == (
        ["new"],
        ["old"],
    )
    assert (output_dir / "notes.txt").read_text() == "not ours"
    assert (output_dir / "_SUCCESS").exists() and not list(output_dir.glob("_pending*"))


def test_failed_overwrite_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "out")
    writers.write_parquet(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        writers.write_parquet(fail_on_read(spark.range(5)), path, replace=True)
    assert readers.read_parquet(spark, path).count() == 3
    assert writers.write_parquet(spark.range(5), path, replace=True).count() == 5


def test_read_parquet_raises_without_success_marker(spark, tmp_path):
    spark.range(3).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(f"{tmp_path}/t")
    with pytest.raises(FileNotFoundError):
        readers.read_parquet(spark, f"{tmp_path}/t")


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    json_file = Location(spark, str(tmp_path)) / "new" / "a.json"
    json_file.write_json({"level": "\xe9"})
    with pytest.raises(FileExistsError):
        json_file.write_json({})
    assert json_file.read_json() == {"level": "\xe9"}


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first_path = scratch.new_scratch_path(spark, "x")
    second_path = scratch.new_scratch_path(spark, "x")
    assert first_path != second_path and not Location(spark, first_path).exists()
    assert scratch.get_shared_dir(spark).removeprefix("file:") in first_path


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(cluster_session)


def test_local_mode_falls_back_to_temp_checkpoint_dir_and_removes_it_on_exit(
    monkeypatch, tmp_path
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs, exit_handlers = [], []
    monkeypatch.setattr("atexit.register", exit_handlers.append)
    context = SimpleNamespace(
        master="local[8]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    ] == checkpoint_dirs
    assert [str(path) for path in tmp_path.iterdir()] == checkpoint_dirs
    exit_handlers.pop()()
    assert not list(tmp_path.iterdir())


def test_staged_tables_are_deleted_on_context_exit(spark):
    with scratch.staging(spark) as stage:
        staged_df = stage(spark.range(3))
        files = staged_df.inputFiles()
        assert sorted(values_of(staged_df)) == [0, 1, 2]
    assert files and not any(Location(spark, file).exists() for file in files)


class TestKeyedTable:
    @pytest.fixture
    def store(self, spark, tmp_path):
        return KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)

    @staticmethod
    def rows(spark, *rows):
        return table(spark, "key string, value int", *rows)

    def test_upserts_match_reference_dict_across_snapshots(
        self, spark, store, tmp_path
    ):
        expected = {}
        for step in range(8):
            changes = {[None, "a", "b"][step % 3]: step, f"k{step // 2}": step}
            store.upsert(self.rows(spark, *changes.items()))
            expected |= changes
            assert dict(
                collect_sorted_rows(store.read())
            ) == expected and store.read().count() == len(expected)
        assert len(list(tmp_path.iterdir())) == 5

    def test_small_upserts_are_merged_without_rewriting_large_snapshot(
        self, spark, store, tmp_path
    ):
        store.upsert(
            spark.range(5000).selectExpr("md5(string(id)) AS key", "-1 AS value")
        )
        for step in range(6):
            store.upsert(self.rows(spark, ("a", step), (f"k{step}", step)))
        assert (
            len(list(tmp_path.glob("*-snapshot-*"))) == 1
            and store.read().count() == 5007
        )
        assert dict(collect_sorted_rows(store.read().where("value >= 0"))) == {
            "a": 5
        } | {f"k{step}": step for step in range(6)}

    def test_replay_is_idempotent_and_stale_version_is_rejected(self, spark, store):
        store.upsert(self.rows(spark, ("a", 0)), version=0)
        store.upsert(self.rows(spark, ("a", 1)), version=1)
        store.upsert(self.rows(spark, ("a", 9)), version=1)
        assert (
            collect_sorted_rows(store.read()),
            collect_sorted_rows(store.read(before=1)),
        ) == ([("a", 1)], [("a", 0)])
        with pytest.raises(ValueError, match="at version 1"):
            store.upsert(self.rows(spark, ("a", 9)), version=0)

    def test_failed_upsert_is_not_committed_and_can_be_retried(self, spark, store):
        store.upsert(self.rows(spark, ("a", 0)))
        updates_df = spark.range(1).select(
            F.lit("a").alias("key"), F.lit(1).alias("value")
        )
        with pytest.raises(Exception, match="made to fail"):
            store.upsert(fail_on_read(updates_df))
        assert collect_sorted_rows(store.read()) == [("a", 0)]
        store.upsert(updates_df)
        assert collect_sorted_rows(store.read()) == [("a", 1)]

    def test_directories_from_previous_run_are_not_deleted(self, spark, tmp_path):
        KeyedTable(spark, str(tmp_path), ["key"]).upsert(self.rows(spark, ("a", 0)))
        (previous_dir,) = tmp_path.iterdir()
        store = KeyedTable(spark, str(tmp_path), ["key"], max_changes=0)
        for step in range(3):
            store.upsert(self.rows(spark, ("b", step)))
        assert previous_dir.exists() and collect_sorted_rows(store.read()) == [
            ("a", 0),
            ("b", 2),
        ]
