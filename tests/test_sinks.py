from __future__ import annotations

import os
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stockframe import storage
from stockframe.operators.relational import last_per_key
from stockframe.sinks.exports import export_table
from stockframe.sinks.incremental import RunLog, UpsertTable
from stockframe.sinks.parts import ManifestTable
from stockframe.sinks.snapshots import BaselineStore, SnapshotStore
from stockframe.sinks.sql_table import replace_database_table, replace_table
from stockframe.sources.baseline import (
    HEADER_LINE,
    get_baseline_entries,
    get_malformed_lines,
    read_baseline_file,
)
from tests.building import day, collect_sorted_rows


def sheet(spark, run_ts, *codes):
    rows = [(run_ts, code, 1.5) for code in codes]
    return spark.createDataFrame(
        rows, "run_ts timestamp_ntz, code string, stock double"
    ).coalesce(2)


def with_injected_failure(df):
    return df.withColumn(
        "code",
        F.when(F.col("stock") > 0, F.raise_error(F.lit("disk full"))).cast("string"),
    )


def test_retention_keeps_two_latest_runs_regardless_of_publish_order(spark, output_dir):
    store = SnapshotStore(spark, output_dir, keep=2)
    accepted = [
        store.publish(day(run), sheet(spark, day(run), f"run{run}"))
        for run in (2, 4, 3, 1, 4)
    ]
    assert accepted == [True, True, True, False, True]
    snapshots_df = SnapshotStore(spark, output_dir).current_and_previous()
    assert collect_sorted_rows(snapshots_df, "slot", "code") == [
        ("current", "run4"),
        ("previous", "run3"),
    ]
    assert len([path for path in Path(output_dir).iterdir() if path.is_dir()]) == 2


def test_failed_publish_preserves_existing_snapshot(spark, output_dir):
    store = SnapshotStore(spark, output_dir, keep=1)
    store.publish(day(1), sheet(spark, day(1), "kept"))
    with pytest.raises(Exception, match="disk full"):
        store.publish(day(2), with_injected_failure(sheet(spark, day(2), "lost")))
    assert collect_sorted_rows(store.read(), "code") == [("kept",)]


def test_backfill_overwrites_only_targeted_runs(spark, output_dir):
    store = SnapshotStore(spark, output_dir)
    same_second_ts = day(2) + timedelta(milliseconds=250)
    runs = [day(1), day(2), same_second_ts]
    store.backfill(
        sheet(spark, day(1), "a")
        .union(sheet(spark, day(2), "b"))
        .union(sheet(spark, same_second_ts, "c"))
    )
    assert (
        store.backfill(sheet(spark, same_second_ts, "d"), at_least=[day(2)]) == runs[1:]
    )
    assert store.runs() == runs
    assert collect_sorted_rows(store.read(), "code") == [("a",), ("d",)]
    assert collect_sorted_rows(store.latest(2), "code") == [("d",)]


def test_directories_from_other_processes_are_listed_as_unused_but_not_deleted(
    spark, output_dir, monkeypatch
):
    table = ManifestTable(spark, output_dir)
    table.put("rows", sheet(spark, day(1), "old"))
    old_dir = table.location("rows")
    monkeypatch.setattr(storage, "_made_by_this_process", set())
    table.put("rows", sheet(spark, day(1), "new"))
    assert collect_sorted_rows(table.read(), "code") == [("new",)]
    assert table.unused_folders() == [old_dir]
    assert Path(old_dir).is_dir()


def test_replaced_snapshot_in_shared_directory_is_deleted_or_listed_as_unused(
    spark, output_dir, monkeypatch
):
    store = SnapshotStore(spark, output_dir)
    store.backfill(
        sheet(spark, day(1), "a")
        .union(sheet(spark, day(2), "b"))
        .union(sheet(spark, day(3), "c"))
    )
    owned_dir = store.location(day(1))
    unowned_dir = store.location(day(2))
    store.publish(day(1), sheet(spark, day(1), "A"))
    monkeypatch.setattr(storage, "_made_by_this_process", set())
    store.publish(day(2), sheet(spark, day(2), "B"))
    assert (
        not Path(owned_dir).exists()
        and Path(unowned_dir).is_dir()
        and store.table.unused_folders() == [unowned_dir]
    )
    assert collect_sorted_rows(store.read(), "code") == [("A",), ("B",), ("c",)]


def test_cluster_requires_shared_checkpoint_directory():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(session)


def test_staged_result_is_readable_after_intermediate_table_cleanup(
    spark, output_dir, monkeypatch
):
    def stage_and_double(df):
        return storage.stage(df).rows.selectExpr("2 * id AS id")

    monkeypatch.setattr(storage, "shared_folder", lambda _: output_dir)
    input_df = storage.stage(spark.range(3)).rows
    result = storage.stage_result(
        lambda: stage_and_double(
            storage.stage_result(lambda: stage_and_double(input_df)).rows
        )
    )
    with pytest.raises(AnalysisException):
        storage.stage_result(lambda: stage_and_double(input_df).select("unknown"))
    assert len(storage.scratch_files(spark).names("stage-*")) == 2
    assert (collect_sorted_rows(input_df), collect_sorted_rows(result.rows)) == (
        [(0,), (1,), (2,)],
        [(0,), (4,), (8,)],
    )


def test_baseline_round_trip_is_lossless(spark, output_dir):
    codes = [
        "007",
        " 7 ",
        "a,b",
        'q"q',
        '"',
        '""',
        "#1",
        "x\ny",
        "x\r\ny",
        "x\r",
        "\\",
        '\\"',
        "null",
        "Ж",
        "\t",
    ]
    store = BaselineStore(spark, output_dir)
    assert store.load() is None
    store.save(day(1), sheet(spark, day(1), "older"))
    store.save(day(2), sheet(spark, day(2), *codes, "Код товара", "", None))
    assert collect_sorted_rows(store.load()) == [
        (code, 1.5) for code in [None, None, *sorted([*codes, "Код товара"])]
    ]
    for part_file in Path(store.snapshots.location(day(2))).glob("*.csv"):
        assert part_file.read_text(encoding="utf-8").startswith(HEADER_LINE + "\n")


def test_saved_baseline_can_seed_another_sync(spark, output_dir):
    stocks = [("huge", 123456789.5), ("plain", -0.25), ("tiny", 0.0001)]
    store = BaselineStore(spark, output_dir)
    store.save(day(1), spark.createDataFrame(stocks, "code string, stock double"))
    lines_df = read_baseline_file(spark, store.snapshots.location(day(1)))
    assert (
        collect_sorted_rows(get_baseline_entries(lines_df))
        == collect_sorted_rows(store.load())
        == stocks
    )


def test_failed_write_preserves_previous_baseline(spark, output_dir):
    store = BaselineStore(spark, output_dir)
    store.save(day(1), sheet(spark, day(1), "old"))
    with pytest.raises(Exception, match="disk full"):
        store.save(day(2), with_injected_failure(sheet(spark, day(2), "new")))
    assert collect_sorted_rows(store.load()) == [("old", 1.5)]


def test_hand_edited_baseline_is_split_into_entries_and_malformed_lines(
    spark, tmp_path
):
    path = tmp_path / "baseline.csv"
    assert read_baseline_file(spark, str(path)) is None
    # The malformed lines are synthetic test data.
    path.write_text(
        f'{HEADER_LINE}\r\n007,5.0\r\n"a,""b",\r\n8;1\r\n9,1,5\r\n',
        encoding="utf-8",
        newline="",
    )
    lines_df = read_baseline_file(spark, str(path))
    assert collect_sorted_rows(get_baseline_entries(lines_df)) == [
        ("007", 5.0),
        ('a,"b', None),
    ]
    assert collect_sorted_rows(get_malformed_lines(lines_df)) == [("8;1",), ("9,1,5",)]


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_export_round_trips_and_rejects_overwrite(spark, output_dir, file_format):
    df = sheet(spark, day(1), "007", 'two\n"lines"')
    assert collect_sorted_rows(
        export_table(df, output_dir, "first", file_format)
    ) == collect_sorted_rows(df)
    with pytest.raises(FileExistsError):
        export_table(df, output_dir, "first", file_format)


def test_empty_and_failed_exports_leave_no_files(spark, output_dir):
    assert export_table(sheet(spark, day(1)), output_dir, "empty").isEmpty()
    with pytest.raises(Exception, match="disk full"):
        export_table(
            with_injected_failure(sheet(spark, day(1), "x").coalesce(1)),
            output_dir,
            "failed",
        )
    assert not list(Path(output_dir).glob("*"))


def test_replace_table_overwrites_data_and_schema_unless_write_fails(spark, output_dir):
    replace_table(spark.range(3), "replaced", output_dir)
    replace_table(
        sheet(spark, day(1), "older").drop("run_ts"), "replaced", output_dir
    ).count()
    replace_table(sheet(spark, day(1), "a").drop("run_ts"), "replaced", output_dir)
    with pytest.raises(Exception, match="disk full"):
        replace_table(
            with_injected_failure(sheet(spark, day(1), "b")), "replaced", output_dir
        )
    assert collect_sorted_rows(spark.sql("SELECT * FROM replaced")) == [("a", 1.5)]


def test_replace_table_supports_relative_path(spark, output_dir):
    assert (
        replace_table(
            spark.range(3), "relative", os.path.relpath(f"{output_dir}/it's here")
        ).count()
        == 3
    )


def test_replace_table_does_not_drop_managed_table(spark, output_dir):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="MANAGED"):
        replace_table(spark.range(1), "precious", output_dir)
    assert spark.table("precious").count() == 3


def test_jdbc_overwrite_limits_connections():
    mock_df = mock.Mock()
    replace_database_table(mock_df, "products", "jdbc:example", connections=3)
    mock_df.write.option.assert_called_once_with("numPartitions", 3)
    mock_df.write.option().jdbc.assert_called_once_with(
        "jdbc:example", "products", mode="overwrite", properties={}
    )


def test_compaction_preserves_rows(spark, output_dir):
    table = UpsertTable(
        spark, output_dir, lambda df: last_per_key(df, "code", "run_ts"), max_deltas=2
    )
    for run, codes in [(3, "ab"), (1, "bc"), (2, "cd"), (4, "a")]:
        table.upsert(sheet(spark, day(run), *codes))
    assert collect_sorted_rows(table.read(), "code", "run_ts") == list(
        zip("abcd", map(day, (4, 3, 2, 2)))
    )
    assert len(table.table.names()) == 2


def test_run_log_compacts_parts_within_run_and_prunes_old_manifests(spark, output_dir):
    log = RunLog(spark, output_dir, max_parts=3)
    log.append(sheet(spark, day(1), "old").withColumn("kind", F.lit("rows")))
    for number in range(11):
        log.append(
            sheet(spark, day(2), f"{number:02d}").withColumn("kind", F.lit("rows"))
        )
    second_run_df = log.read("rows", runs_of=sheet(spark, day(2), "any"))
    assert collect_sorted_rows(second_run_df, "code") == [
        (f"{number:02d}",) for number in range(11)
    ]
    assert log.read("rows").count() == 12 and len(log.table.names()) == 3
    assert len(list(Path(output_dir).glob("_manifest-*"))) == 10


def test_small_batches_do_not_rewrite_large_part(spark, tmp_path):
    def make_batch(num_rows):
        exprs = [
            "timestamp_ntz'2025-01-01 09:05:00' AS run_ts",
            "md5(string(id)) AS code",
            "'rows' AS kind",
        ]
        return spark.range(0, num_rows, 1, 1).selectExpr(*exprs)

    upsert_table = UpsertTable(
        spark, str(tmp_path / "keyed"), lambda df: df.distinct(), max_deltas=2
    )
    log = RunLog(spark, str(tmp_path / "log"), max_parts=2)
    for table, write_batch in [
        (upsert_table.table, upsert_table.upsert),
        (log.table, log.append),
    ]:
        write_batch(make_batch(60_000))
        (large_part,) = table.names()
        for _ in range(4):
            write_batch(make_batch(2))
        assert large_part in table.names() and len(table.names()) <= 3
    assert (upsert_table.read().count(), log.read("rows").count()) == (60_000, 60_008)
