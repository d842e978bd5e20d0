"""Streaming jobs must produce the same tables regardless of arrival order, batching, duplicates and restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from stockframe.operators.catalog import select_reported_stock
from stockframe.operators.diff import build_change_history
from stockframe.schemas import TABLES
from stockframe.streaming.catalog import ChangeFeed
from stockframe.streaming.entities import EntityMirror
from stockframe.streaming.pages import FetchHealth, PageIngest
from stockframe.streaming.stock import LatestStock, StockoutAlerts, StockReport
from tests.building import (
    day,
    fetch,
    product,
    collect_sorted_rows,
    sent_variant,
    stock_row,
    table,
    variant,
)
from tests.plans import executed_plans


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a job's input directory and processes all available data."""

    def run_job(job, *rows):
        table(spark, job.source, list(rows)).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        job.start(str(tmp_path / "inbox")).awaitTermination()
        return job.result()

    return run_job


def marker(run, feed="assortment"):
    return {"run_ts": day(run), "feed": feed, "marked_at": day(9)}


def test_late_run_recomputes_diff_of_next_run(spark, output_dir, deliver):
    stock_by_run = {1: {"a": 1, "b": 1}, 2: {"a": 2}, 3: {"a": 2}, 4: {"z": 1}}
    rows = [
        variant(code, run=run, stock=stock)
        for run in stock_by_run
        for code, stock in stock_by_run[run].items()
    ]
    items_df = table(spark, "assortment", rows)
    job = ChangeFeed(spark, output_dir, lambda: items_df)
    initial_df = deliver(job, marker(1), marker(3), marker(4, "stock_rows"), marker(5))
    assert collect_sorted_rows(
        initial_df.where("day(run_ts) = 3"), "code", "change"
    ) == [("a", "Stock Changed"), ("b", "Disappeared")]
    final_df = deliver(job, marker(2), marker(3))
    assert collect_sorted_rows(final_df.where("day(run_ts) = 3"), "code", "change") == [
        ("a", "")
    ]
    expected_df = build_change_history(
        select_reported_stock(items_df), [day(1), day(2), day(3)]
    )
    assert collect_sorted_rows(final_df) == collect_sorted_rows(
        expected_df, *final_df.columns
    )


def test_late_arriving_earlier_fetch_replaces_page(spark, output_dir, deliver):
    job = PageIngest(spark, output_dir)
    second_fetch = fetch([sent_variant("b"), "junk", sent_variant("c")], fetch_id=2)
    other_page_fetch = fetch([sent_variant("x")], offset=10, fetch_id=7)
    # Simulate a gateway error page.
    malformed_fetch = fetch(None, body="<html>", fetch_id=0)
    assert collect_sorted_rows(
        deliver(job, second_fetch, other_page_fetch, malformed_fetch), "code"
    ) == [("b",), ("c",), ("x",)]
    assert collect_sorted_rows(job.rejects(), "raw") == [('"junk"',)]
    first_fetch = fetch([sent_variant("a")], fetch_id=1)
    empty_fetch = fetch([], offset=10, fetch_id=6)
    deliver(job, first_fetch, second_fetch, empty_fetch, malformed_fetch)
    assert collect_sorted_rows(
        deliver(job, first_fetch, fetch([sent_variant("d")], fetch_id=3)), "code"
    ) == [("a",)]
    assert job.rejects().isEmpty()
    assert collect_sorted_rows(job.unreadable_bodies(), "body") == [("<html>",)]


def test_late_fetches_are_counted_once_in_their_event_time_window(
    spark, output_dir, deliver
):
    job = FetchHealth(spark, output_dir)
    throttled_fetch = fetch(None, status=429, fetch_id=1)
    deliver(job, throttled_fetch, fetch([], run=2, fetch_id=2))
    health_df = deliver(
        job,
        throttled_fetch,
        fetch(None, status=None, attempt=2, elapsed_ms=300, fetch_id=3),
    )
    assert collect_sorted_rows(health_df) == [
        (day(1), 2, 0, 1, 1, 0, 1, 200.0, 300),
        (day(2), 1, 1, 0, 0, 0, 0, 100.0, 100),
    ]


def test_late_older_row_does_not_overwrite_latest_stock(spark, output_dir, deliver):
    job = LatestStock(spark, output_dir)
    deliver(job, stock_row("a", 2, None, row_id=1), stock_row("b", 1, 3, row_id=2))
    latest_df = deliver(
        job, stock_row("a", 1, 7, row_id=3), stock_row(None, 3, 1, row_id=4)
    )
    assert collect_sorted_rows(latest_df, "code", "stock", "first_run_ts") == [
        ("a", 0, day(1)),
        ("b", 3, day(1)),
    ]


def test_batch_replay_after_crash_is_idempotent(spark, output_dir, deliver):
    class CrashesAfterWriting(StockReport):
        def process(self, batch_df):
            super().process(batch_df)
            raise RuntimeError("killed")

    details_df = table(spark, "item_details", [product("a")])
    matched_row = stock_row("a", 1, 5, row_id=1)
    unmatched_row = stock_row("x", 1, 5, row_id=2)
    with pytest.raises(StreamingQueryException, match="killed"):
        deliver(
            CrashesAfterWriting(spark, output_dir, details_df),
            matched_row,
            unmatched_row,
        )
    job = StockReport(spark, output_dir, details_df)
    assert collect_sorted_rows(
        deliver(job, matched_row, stock_row("a", 2, 4, row_id=3)), "row_id"
    ) == [(1,), (3,)]
    assert collect_sorted_rows(job.rejects(), "row_id", "reject_reason") == [
        (2, "no_detail")
    ]


def test_late_rows_update_and_retract_alerts(spark, output_dir, deliver):
    job = StockoutAlerts(spark, output_dir)

    def ingest_and_get_alerts(*rows):
        return collect_sorted_rows(
            deliver(job, *rows), "run_ts", "alert", "previous_run_ts"
        )

    assert ingest_and_get_alerts(
        stock_row("a", 1, 5, row_id=1), stock_row("a", 3, 0, row_id=3)
    ) == [(day(3), "out", day(1))]
    assert ingest_and_get_alerts(stock_row("a", 2, -1, row_id=2)) == [
        (day(2), "out", day(1))
    ]
    assert (
        ingest_and_get_alerts(
            *(stock_row("a", run, None, row_id=10 + run) for run in (1, 2, 3))
        )
        == []
    )


def test_entity_mirror_keeps_most_recently_updated_version(spark, output_dir, deliver):
    def make_doc(doc_id, text):
        return {
            "doc_id": doc_id,
            "entity_type": "store",
            "fetched_at": day(doc_id),
            "doc": text,
        }

    job = EntityMirror(spark, output_dir)
    invalid_id_doc = make_doc(2, '{"id": 5}')
    deliver(
        job,
        make_doc(1, '{"id": "s", "updated": "2025-02", "name": "new"}'),
        invalid_id_doc,
    )
    stale_docs = [
        make_doc(3, '{"id": "s", "updated": "2025-01", "name": "old"}'),
        make_doc(4, '{"id": "s"}'),
    ]
    assert collect_sorted_rows(
        deliver(job, *stale_docs, invalid_id_doc, make_doc(5, None)), "id", "name"
    ) == [("s", "new")]
    assert collect_sorted_rows(job.rejects(), "doc_id", "reject_reason") == [
        (2, "no_id"),
        (5, "not_object"),
    ]


def test_small_batch_pushes_filters_down_to_store_scans(spark, tmp_path):
    large_batch_df = table(
        spark, "stock_rows", [stock_row(str(number), 1, 5) for number in range(50)]
    )
    small_batch_df = table(spark, "stock_rows", [stock_row("7", 1, 0, row_id=900)])
    report = StockReport(
        spark, str(tmp_path / "report"), table(spark, "item_details", [product("7")])
    )
    alerts = StockoutAlerts(spark, str(tmp_path / "alerts"))
    for job, pushed_filter in [
        (report, "GreaterThanOrEqual(row_id,900)"),
        (alerts, "EqualTo(bucket,"),
    ]:
        job.process(large_batch_df)
        with executed_plans(spark) as plans:
            job.process(small_batch_df)
        scans = [scan for scan in plans.nodes("Scan parquet") if "row_id" in scan]
        assert scans and all(pushed_filter in scan for scan in scans)


def test_change_feed_reads_only_new_and_adjacent_runs(spark, tmp_path, output_dir):
    assortment_path = str(tmp_path / "assortment")
    table(
        spark, "assortment", [variant("a", run=run) for run in (1, 2, 3)]
    ).write.parquet(assortment_path, partitionBy="run_ts")
    job = ChangeFeed(
        spark,
        output_dir,
        lambda: spark.read.schema(TABLES["assortment"]).parquet(assortment_path),
    )
    job.process(table(spark, "run_markers", [marker(1), marker(2)]))
    # Corrupt the oldest run's partition so that any attempt to read it fails.
    for part_file in tmp_path.glob("assortment/run_ts=2025-01-01*/*.parquet"):
        part_file.write_bytes(b"not a table")
    job.process(table(spark, "run_markers", [marker(1), marker(3)]))
    assert collect_sorted_rows(job.result(), "run_ts") == [
        (day(1),),
        (day(2),),
        (day(3),),
    ]
