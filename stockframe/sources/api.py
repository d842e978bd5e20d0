"""Scan a full API collection with Spark tasks. Rows that exist throughout the scan are returned exactly once.

Responses are persisted first, so downstream steps never call the API again. A scan fails if a page cannot be
read, or if offsets keep drifting faster than ``sources.paging`` can backfill the gaps. If ``ledger_dir``
is set, responses are checkpointed there and a later call resumes from them.

Filters are arguments rather than ``where`` clauses. Spark 4.1 stores pushed-down filters
on the Python data source itself, so a second query on the same DataFrame silently
returns the first query's rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockframe.functions.times import time_literal
from stockframe.operators.borders import PAGES
from stockframe.operators.entities import require_registered
from stockframe.schemas import ITEM
from stockframe.sources.client import Endpoint, ScanError, extract_raw_rows
from stockframe.sources.ledger import PAGES_PER_TASK, PageLedger
from stockframe.sources.pages import (
    parse_responses,
    explode_page_elements,
    parse_elements,
)
from stockframe.sources.paging import read_collections, read_pages_once


def read_fetch_log(
    spark: SparkSession, endpoint: Endpoint, ledger_dir: str | None = None
) -> DataFrame:
    """Fetch a collection and return every page request with its raw response.

    Consumers of the log position rows by offset, so pagination drift raises an error instead of being repaired.
    """
    ledger = PageLedger(spark, endpoint, ledger_dir)
    if read_pages_once(ledger, _create_scans_df(spark, [""])).totals["bytes"]:
        ledger.forget()
        raise ScanError(
            f"The pages of {endpoint.name} do not join: they repeat some rows or leave others out."
        )
    return ledger.log().where(F.col("sweep") == PAGES)


def scan_elements(ledger: PageLedger, scans_df: DataFrame | None = None) -> DataFrame:
    """Return every element of the ledger's collection, or of each scan in ``scans_df``, with its JSON as ``raw``.

    ``position`` is zero-based in source order. ``page_offset`` and ``fetched_in`` identify the source response.
    """
    segments_df = read_collections(
        ledger, _create_scans_df(ledger.spark, [""]) if scans_df is None else scans_df
    )
    elements_df = explode_page_elements(parse_responses(segments_df)).where(
        "page_index BETWEEN first_index AND last_index"
    )
    position_expr = "first_position + page_index - first_index AS position"
    return elements_df.selectExpr(
        "scan", position_expr, "page_offset", "fetched_in", "raw"
    )


def scan_raw(
    spark: SparkSession,
    endpoint: Endpoint,
    pages_per_task: int = PAGES_PER_TASK,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Return each element of a collection once, with ``position``, ``page_offset`` and its JSON as ``raw``."""
    ledger = PageLedger(spark, endpoint, ledger_dir, pages_per_task=pages_per_task)
    return scan_elements(ledger).drop("scan", "fetched_in")


def scan_paged(
    spark: SparkSession,
    endpoint: Endpoint,
    schema: StructType = ITEM,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Scan and parse a collection with ``schema``, returning each element's position and ``item`` or ``reason``."""
    return parse_elements(scan_raw(spark, endpoint, ledger_dir=ledger_dir), schema)


def scan_filtered(
    spark: SparkSession,
    endpoint: Endpoint,
    schema: StructType = ITEM,
    *,
    in_stock: bool = False,
    folder_href: str | None = None,
    product_id: str | None = None,
) -> DataFrame:
    """Run ``scan_paged`` with server-side filters on stock availability, folder or product."""
    filters = []
    if in_stock:
        filters.append("stockMode=positiveOnly")
    if folder_href is not None:
        filters.append(f"productFolder={folder_href}")
    if product_id is not None:
        filters.append(f"product={product_id}")
    return scan_paged(spark, endpoint.where(*filters), schema)


def scan_folders(
    endpoint: Endpoint,
    folders: DataFrame,
    schema: StructType = ITEM,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Scan and parse the items in each ``folder_href`` of ``folders``, numbering positions per folder."""
    ledger = PageLedger(
        folders.sparkSession,
        endpoint,
        ledger_dir,
        narrow=lambda base, href: base.where(f"productFolder={href}"),
    )
    elements_df = scan_elements(ledger, folders.selectExpr("folder_href AS scan"))
    return parse_elements(
        elements_df.selectExpr("scan AS folder_href", "position", "raw"), schema
    )


def scan_documents(
    spark: SparkSession,
    entities: Endpoint,
    entity_types: Sequence[str],
    fetched_at: datetime,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Scan registered entity types under the ``entities`` endpoint, returning each raw ``doc`` and its ``position``.

    Spark's JSON readers would lose precision on long numbers, so pages are split in Python. They are decoded one
    at a time because a full batch takes several times as much memory as Python strings.
    """
    require_registered(entity_types)
    columns = ["entity_type", "position", "doc"]

    def extract_documents(batches):
        for page in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        ):
            docs = pa.array(
                extract_raw_rows(page["body"])[
                    page["first_index"] : page["last_index"] + 1
                ],
                pa.string(),
            )
            positions = pa.array(
                range(page["first_position"], page["first_position"] + len(docs)),
                pa.int64(),
            )
            yield pa.record_batch(
                [pa.repeat(page["scan"], len(docs)), positions, docs], columns
            )

    pages_df = read_collections(
        PageLedger(spark, entities, ledger_dir, Endpoint.below),
        _create_scans_df(spark, entity_types),
    )
    docs_df = pages_df.mapInArrow(
        extract_documents, "entity_type string, position long, doc string"
    )
    return docs_df.withColumn("fetched_at", time_literal(fetched_at))


def _create_scans_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(names)).cast("array<string>")).alias("scan")
    )
