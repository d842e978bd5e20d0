"""Pull API collections into the input tables used by all other jobs, or directly into a report.

Tables are updated only after the whole collection has been read. Until then, responses are checkpointed under
``pulls``, and a restart with the same run timestamp resumes from them. Invalid elements go to ``quarantine``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockframe.functions import links
from stockframe.functions.times import time_literal
from stockframe.jobs.catalog_sync import CatalogSync
from stockframe.jobs.exports import export_per_request
from stockframe.jobs.stock_sync import (
    is_published,
    get_marked_stock_sheets,
    sync_stock_report,
)
from stockframe.layout import BARCODE_HEADERS, apply_report_layout
from stockframe.operators import placement
from stockframe.operators.catalog import build_catalog_report, get_latest_per_href
from stockframe.operators.diff import with_change_highlight, diff_snapshots
from stockframe.operators.entities import ENTITY_TYPES
from stockframe.operators.hierarchy import build_folder_nodes
from stockframe.operators.relational import lookup, measured, lookup_staged
from stockframe.operators.runs import filter_runs
from stockframe.schemas import TABLES
from stockframe.session import temporary_settings
from stockframe.sinks.exports import build_export_name, export_table
from stockframe.sinks.snapshots import SnapshotStore, parse_run_time, sheet_name
from stockframe.sources import api
from stockframe.sources.client import Endpoint
from stockframe.sources.ledger import (
    PAGES_PER_FILE,
    DocumentLedger,
    PageLedger,
    read_progress,
    resumable,
)
from stockframe.sources.pages import parse_elements
from stockframe.sources.tables import (
    MASTER_TABLES,
    master_store,
    read_table,
    read_table_if_exists,
)
from stockframe.storage import Files, run_in_parallel, stage

FEEDS = ("assortment", "stock_rows")
PULLED_TABLES = (*FEEDS, *MASTER_TABLES)
_ITEM_DETAILS_REPORT_SCHEMA = StructType(
    [TABLES["item_details"][name] for name in ("characteristics", "sale_prices")]
)
# Pages can be up to 2 MB each, and Spark would otherwise send dozens per batch to a Python worker.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}

logger = logging.getLogger(__name__)


def pull_table(
    spark: SparkSession, endpoint: Endpoint, table: str, data_dir: str, run_ts: datetime
) -> None:
    """Store the collection at ``endpoint`` as a new run of a feed, or as the new state of a master table."""
    if table not in PULLED_TABLES:
        raise ValueError(
            f"Cannot pull {table!r}; choose one of {', '.join(PULLED_TABLES)}."
        )
    if table in MASTER_TABLES:
        pull_master_table(spark, endpoint, table, data_dir, run_ts)
    elif not _pull_run(spark, endpoint, table, data_dir, run_ts):
        raise ValueError(f"{table} already has rows for the run of {run_ts}.")


def pull_catalog(
    spark: SparkSession,
    endpoint: Endpoint,
    data_dir: str,
    output_dir: str,
    run_ts: datetime,
    table: str | None = None,
) -> DataFrame:
    """Run the daily job: pull the item list, publish its report, and return the report with removed rows.

    Restarting with the same ``run_ts`` resumes an interrupted run and fetches only pages that are not yet
    checkpointed. Returns no rows if the pull is empty or older than the published run.
    """
    _pull_run(spark, endpoint, "assortment", data_dir, run_ts)
    items_df = read_table(spark, data_dir, "assortment")
    sync = CatalogSync(spark, output_dir, table)
    sync.run(items_df, run_ts)
    if sync.baselines.latest_run() == run_ts:
        return sync.changes(run_ts)
    return with_change_highlight(
        apply_report_layout(
            diff_snapshots(build_catalog_report(items_df.limit(0)), None)
        )
    )


def pull_stock_report(
    spark: SparkSession,
    endpoint: Endpoint,
    data_dir: str,
    output_dir: str,
    run_ts: datetime,
) -> DataFrame:
    """Pull the stock report and only the item cards it references, then add the report to the history.

    Returns the two latest sheets with added and removed paths marked, like ``sync_stock_report``. Empty links
    are treated as null, and cards with an unparseable category or prices as missing. Restarting with the
    same ``run_ts`` fetches only the pages and cards that are not yet checkpointed.
    """
    _pull_run(spark, endpoint, "stock_rows", data_dir, run_ts)
    if is_published(spark, output_dir, run_ts):
        return get_marked_stock_sheets(spark, output_dir)
    stock_df = filter_runs(read_table(spark, data_dir, "stock_rows"), [run_ts])
    stock_df = stock_df.withColumn(
        "meta", F.when(F.col(links.HREF) != "", F.col("meta"))
    )
    hrefs_df = stock_df.select(links.strip_query_string(links.HREF).alias("href"))
    with _response_checkpoint(spark, data_dir, "cards", run_ts) as ledger_dir:
        responses_df = DocumentLedger(spark, endpoint, ledger_dir).fetch(hrefs_df)
        cards_df = parse_elements(
            responses_df.where("raw IS NOT NULL"), _ITEM_DETAILS_REPORT_SCHEMA
        )
        rejects_df = cards_df.where("NOT valid").select("href", "reason", "raw")
        SnapshotStore(spark, f"{data_dir}/quarantine/cards").publish(run_ts, rejects_df)
        details_df = cards_df.where("valid").selectExpr(
            "0L AS row_id", "struct(href) AS meta", "item.*"
        )
        return sync_stock_report(stock_df, details_df, output_dir)


def get_provenance_store(
    spark: SparkSession, data_dir: str, feed: str
) -> SnapshotStore:
    """Return the store of ``position``, ``page_offset`` and job attempt (``fetched_in``) per run and ``row_id``."""
    return SnapshotStore(spark, f"{data_dir}/provenance/{feed}")


def list_unfinished_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ``collection`` with a pending checkpoint, along with the ``run_ts`` to resume and its progress."""
    files = Files(spark, f"{data_dir}/pulls")
    pending_pulls = []
    for name in files.names("*/*"):
        if progress := read_progress(spark, files.path(name)):
            collection, run_name = name.split("/")
            pending_pulls.append((collection, parse_run_time(run_name), *progress))
    progress_schema = "starts int, rows_kept long, rows_declared long"
    return spark.createDataFrame(
        pending_pulls,
        f"collection string, run_ts timestamp_ntz, {progress_schema}, failure string",
    )


def pull_master_table(
    spark: SparkSession,
    endpoint: Endpoint,
    table: str,
    data_dir: str,
    pulled_at: datetime,
) -> DataFrame:
    """Atomically replace ``folders`` or ``item_details``, retiring records that were deleted at the source.

    Returns every ``href`` in the current or previous pull with its ``status``: added, changed, retired or kept.
    This change log is also stored under ``changes``. A row is changed if its name, code or parent differs.
    Records that are still listed but fail to parse keep their last valid version. Repeating the latest pull
    is a no-op.
    """
    store = master_store(spark, data_dir, table)
    change_store = SnapshotStore(spark, f"{data_dir}/changes/{table}")
    if store.notes().get("pulled_at") == pulled_at.isoformat():
        return change_store.read([pulled_at])

    def select_tracked_fields(rows: DataFrame, alias: str) -> DataFrame:
        parent = F.col(links.FOLDER_LINK)
        code = F.lit(None).cast("string")
        if table == "item_details":
            parent = F.when(links.is_variant(), F.col(links.PRODUCT_LINK)).otherwise(
                parent
            )
            code = F.col("code")
        tracked_fields = F.struct(
            "name", code.alias("code"), parent.alias("parent_href")
        )
        return get_latest_per_href(rows, tracked_fields.alias(alias)).drop("row_id")

    status_expr = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'retired'
                     WHEN old = new THEN 'kept' ELSE 'changed' END AS status"""
    fields = [name for name in TABLES[table].names if name != "row_id"]
    with _scan_collection(spark, endpoint, table, data_dir, pulled_at) as elements_df:
        pulled_df = _to_table_rows(elements_df, table)
        previous_df = read_table_if_exists(spark, data_dir, table) or pulled_df.limit(0)
        invalid_df = elements_df.where("NOT valid").select(
            "row_id", F.get_json_object("raw", "$.meta.href").alias("href")
        )
        invalid_only_hrefs = measured(
            invalid_df.dropna().join(pulled_df.select(links.HREF), "href", "left_anti")
        )
        current_df = pulled_df.where(F.isnotnull(links.HREF))
        if invalid_only_hrefs.totals["bytes"]:
            last_valid_df = lookup_staged(
                previous_df.select("*", links.HREF),
                invalid_only_hrefs,
                "href",
                "left_semi",
            )
            fallback_df = invalid_only_hrefs.rows.join(
                get_latest_per_href(last_valid_df, *fields).drop("row_id"), "href"
            ).drop("href")
            current_df = current_df.unionByName(fallback_df)
        # Duplicates are rare. Identify them by href and row id alone to avoid sorting or shuffling full rows.
        latest_ids_df = current_df.groupBy(links.HREF).agg(
            F.max("row_id").alias("row_id")
        )
        superseded_ids = measured(
            current_df.select("row_id").join(latest_ids_df, "row_id", "left_anti")
        )
        latest_df = lookup_staged(current_df, superseded_ids, "row_id", "left_anti")
        joined_df = select_tracked_fields(previous_df, "old").join(
            select_tracked_fields(current_df, "new"), "href", "full"
        )
        changes_df = joined_df.selectExpr(
            "href", "coalesce(new, old) AS last", status_expr
        ).select("href", "last.*", "status")
        change_store.publish(pulled_at, changes_df)
        store.put("rows", latest_df, notes={"pulled_at": pulled_at.isoformat()})
    invalid_only_hrefs.release()
    superseded_ids.release()
    return change_store.read([pulled_at])


def pull_subtrees(
    entities: Endpoint,
    requests: DataFrame,
    output_dir: str,
    pulled_at: datetime,
    file_format: str = "parquet",
) -> DataFrame:
    """Export a barcode list per request directly from the API under ``entities``, without a stored catalog.

    Fetches the current folder list, then only the items in the requested subtrees, scanning each folder once.
    The full items are written to the ``items`` dataset, never as a run, and returned with their
    ``folder_href``, their ``position`` in that folder and the number of ``requests`` that include it.
    """
    spark = requests.sparkSession
    with _scan_collection(
        spark, entities.below("productfolder"), "folders", output_dir, pulled_at
    ) as elements_df:
        subtrees = placement.resolve_requested_subtrees(
            requests, build_folder_nodes(_to_table_rows(elements_df, "folders"))
        )
    request_counts_df = subtrees.rows.groupBy("folder_href").agg(
        F.expr("count(*) AS requests")
    )
    with _response_checkpoint(spark, output_dir, "items", pulled_at) as ledger_dir:
        staged_scan = stage(
            api.scan_folders(
                entities.below("assortment"), request_counts_df, ledger_dir=ledger_dir
            )
        )
        rejects_df = staged_scan.rows.where("NOT valid").select(
            "folder_href", "position", "reason", "raw"
        )
        SnapshotStore(spark, f"{output_dir}/quarantine/items").publish(
            pulled_at, rejects_df
        )
        valid_df = staged_scan.rows.where("valid").select(
            "folder_href", "position", "item.*"
        )
        items_df = export_table(
            valid_df, output_dir, build_export_name("items", pulled_at)
        )
    staged_scan.release()

    item_barcodes_df = items_df.select(
        "folder_href", "position", *placement.barcode_columns()
    )
    barcodes_df = lookup_staged(
        item_barcodes_df, subtrees, "folder_href", "inner"
    ).drop("include_subfolders")
    export_per_request(
        barcodes_df, subtrees.rows, output_dir, "barcodes", file_format, BARCODE_HEADERS
    )
    return lookup(items_df, request_counts_df, "folder_href", "inner")


def pull_pages(
    spark: SparkSession, endpoint: Endpoint, data_dir: str, run_ts: datetime
) -> None:
    """Scan the item list once and append every request and its raw response to ``page_fetches``."""
    first_id = _next_id(spark, data_dir, "page_fetches")
    page_number = F.expr(f"page_offset DIV {endpoint.page_size}")
    metadata_cols = {
        "fetch_id": first_id
        + page_number * endpoint.max_attempts
        + F.col("attempt")
        - 1,
        "scan_id": F.lit(first_id).cast("long"),
        "run_ts": time_literal(run_ts),
    }
    with _response_checkpoint(spark, data_dir, "page_fetches", run_ts) as ledger_dir:
        _append(
            api.read_fetch_log(spark, endpoint, ledger_dir).withColumns(metadata_cols),
            data_dir,
            "page_fetches",
            PAGES_PER_FILE,
        )


def pull_documents(
    spark: SparkSession,
    entities: Endpoint,
    entity_types: Sequence[str],
    data_dir: str,
    fetched_at: datetime,
) -> DataFrame:
    """Append all documents of the given registered types, unmodified, to ``entity_docs``.

    Returns the documents with their ``position`` in their collection. ``doc_id`` increases with ``position``.
    """
    type_index = F.array_position(F.lit(list(ENTITY_TYPES)), F.col("entity_type")) - 1
    first_id = _next_id(spark, data_dir, "entity_docs")
    num_types = len(ENTITY_TYPES)
    with _response_checkpoint(spark, data_dir, "entity_docs", fetched_at) as ledger_dir:
        docs_df = api.scan_documents(
            spark, entities, entity_types, fetched_at, ledger_dir
        )
        numbered_df = docs_df.withColumn(
            "doc_id", first_id + F.col("position") * num_types + type_index
        )
        with temporary_settings(spark, _SMALL_ARROW_BATCH_CONF):
            _append(numbered_df, data_dir, "entity_docs")
    stored_df = read_table(spark, data_dir, "entity_docs").where(
        F.col("doc_id") >= first_id
    )
    return stored_df.withColumn(
        "position", F.expr(f"(doc_id - {first_id}) DIV {num_types}")
    )


def _pull_run(
    spark: SparkSession, endpoint: Endpoint, feed: str, data_dir: str, run_ts: datetime
) -> bool:
    """Write a run as one partition of ``feed``, then mark it complete. Return False if it was already complete.

    The partition is committed atomically, so after an interruption a stored run can only be missing its marker.
    """
    markers_df = read_table_if_exists(spark, data_dir, "run_markers")
    if (
        markers_df is not None
        and not filter_runs(markers_df, [run_ts]).where(F.col("feed") == feed).isEmpty()
    ):
        return False
    existing_df = read_table_if_exists(spark, data_dir, feed)
    if existing_df is not None and not all(
        "/run_ts=" in path for path in existing_df.inputFiles()
    ):
        raise ValueError(
            f"Runs can be pulled only into a table {feed} that is partitioned by run_ts."
        )
    if existing_df is None or filter_runs(existing_df, [run_ts]).isEmpty():
        files = Files(spark, f"{data_dir}/{feed}.parquet")
        with _scan_collection(
            spark, endpoint, feed, data_dir, run_ts, _next_id(spark, data_dir, feed)
        ) as elements_df:
            staging_dir = files.reserve("_draft")
            provenance_df = elements_df.where("valid").select(
                "run_ts", "row_id", "position", "page_offset", "fetched_in"
            )
            write_tasks = [
                lambda: _to_table_rows(elements_df, feed).write.parquet(
                    files.path(staging_dir), partitionBy="run_ts"
                ),
                lambda: get_provenance_store(spark, data_dir, feed).publish(
                    run_ts, provenance_df
                ),
            ]
            run_in_parallel(spark, write_tasks)
            for partition in files.names(f"{staging_dir}/run_ts=*"):
                files.reveal(partition, partition.removeprefix(f"{staging_dir}/"))
            files.discard(staging_dir)
    else:
        logger.info(
            "The run of %s is stored already and only lacks its marker.", run_ts
        )
    marker_cols = {
        "run_ts": time_literal(run_ts),
        "feed": F.lit(feed),
        "marked_at": F.localtimestamp(),
    }
    _append(spark.range(0, 1, 1, 1).withColumns(marker_cols), data_dir, "run_markers")
    return True


@contextmanager
def _scan_collection(
    spark: SparkSession,
    endpoint: Endpoint,
    table: str,
    data_dir: str,
    run_ts: datetime,
    first_id: int = 0,
) -> Iterator[DataFrame]:
    """Yield a collection's elements, parsed with the schema of ``table`` and numbered from ``first_id``.

    Raw responses stay checkpointed until the ``with`` block has completed its writes.
    """
    metadata_cols = {
        "row_id": F.col("position") + first_id,
        "run_ts": time_literal(run_ts),
        "landed_at": F.localtimestamp(),
    }
    payload_schema = StructType(
        [field for field in TABLES[table] if field.name not in metadata_cols]
    )
    with _response_checkpoint(spark, data_dir, table, run_ts) as ledger_dir:
        staged_scan = stage(
            parse_elements(
                api.scan_elements(PageLedger(spark, endpoint, ledger_dir)),
                payload_schema,
            )
        )
        rejects_df = staged_scan.rows.where("NOT valid").select(
            "position", "reason", "raw"
        )
        SnapshotStore(spark, f"{data_dir}/quarantine/{table}").publish(
            run_ts, rejects_df
        )
        yield staged_scan.rows.withColumns(metadata_cols)
        staged_scan.release()


def _to_table_rows(elements: DataFrame, table: str) -> DataFrame:
    return elements.where("valid").select("*", "item.*").select(*TABLES[table].names)


def _response_checkpoint(
    spark: SparkSession, data_dir: str, name: str, run_ts: datetime
) -> AbstractContextManager[str]:
    return resumable(spark, f"{data_dir}/pulls/{name}/{sheet_name(run_ts)}")


def _next_id(spark: SparkSession, data_dir: str, table: str) -> int:
    existing_df = read_table_if_exists(spark, data_dir, table)
    return (
        0
        if existing_df is None
        else existing_df.selectExpr(
            f"coalesce(max({TABLES[table].names[0]}) + 1, 0)"
        ).first()[0]
    )


def _append(rows: DataFrame, data_dir: str, table: str, rows_per_file: int = 0) -> None:
    writer = rows.select(*TABLES[table].names).write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.parquet(f"{data_dir}/{table}.parquet", mode="append")
