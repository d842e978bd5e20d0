"""Parse raw API pages from the fetch log into typed items.

A page may have been fetched several times. The accepted fetch is the first one with status 200 and
a valid JSON object as its body. Elements are parsed individually, so one invalid item
does not cause the whole page to be rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stockframe.functions.json import (
    STANDARD_JSON,
    json_type,
    evaluate_once,
    string_at,
    typed_value,
    parse_strict_struct,
)
from stockframe.operators.relational import measured, lookup_staged, union_aligned
from stockframe.schemas import ITEM, TABLES, to_api_type
from stockframe.session import temporary_settings
from stockframe.storage import Stage, stage

PAGE_KEY = ["run_ts", "scan_id", "page_offset"]
ELEMENT_KEY = [*PAGE_KEY, "page_index"]

# A response body can be up to 2 MB. By default Spark would buffer 4,096 Parquet rows per task.
LARGE_ROW_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "32",
    "parquet.page.size.row.check.min": "1",
}

_CORRUPT_RECORD_FIELD = StructField("_misfit", StringType())
_CORRUPT_RECORD_OPTIONS = {
    **STANDARD_JSON,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD.name,
}


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of JSON Lines files, one fetch per line, using the ``page_fetches`` schema."""
    return spark.read.schema(TABLES["page_fetches"]).json(path, mode="FAILFAST")


def read_pages(spark: SparkSession, path: str, schema: StructType = ITEM) -> DataFrame:
    """Read saved API responses, one per file, and parse their elements with ``parse_elements``.

    ``position`` is an element's index in the full collection. A truncated file fails the read.
    """
    files_df = spark.read.text(path, wholetext=True).selectExpr(
        "value AS body", "_metadata.file_path"
    )
    error_message = F.concat(F.lit("Not a whole JSON page: "), "file_path")
    responses_df = parse_responses(files_df.withColumn("status", F.lit(200))).where(
        F.isnull(F.assert_true("good", error_message))
    )
    elements_df = parse_elements(
        explode_page_elements(responses_df.select("declared_offset", "texts")), schema
    )
    return elements_df.withColumn(
        "position", F.expr("coalesce(declared_offset, 0) + page_index")
    )


def stage_large_rows(rows: DataFrame, **totals: Column) -> Stage:
    """Run ``storage.stage`` with small Parquet batches, for rows derived from large page bodies."""
    with temporary_settings(rows.sparkSession, LARGE_ROW_SETTINGS):
        return stage(rows, **totals)


def parse_responses(fetches_df: DataFrame) -> DataFrame:
    """Parse each fetch's ``body`` once, retaining it only if the status is 200 but parsing fails.

    ``good`` indicates whether the response is valid. ``texts`` holds the JSON text of each element of
    ``rows``, or null if there is no such array. ``declared_size`` and ``declared_offset`` are taken from
    ``meta`` when they are integers.
    """
    body = F.expr("if(status = 200, body, NULL)")
    texts = F.col("envelope.rows")
    # Parsing as array<string> unquotes string elements, so one containing JSON could be mistaken for an
    # object or a number. The rare pages where this is possible are reparsed as variants.
    is_ambiguous = (
        F.exists(texts, lambda text: ~text.startswith("{"))
        | body.contains('"{')
        | body.contains('"\\u007')
    )
    requoted = F.zip_with(
        texts,
        F.from_json(body, "rows array<variant>")["rows"],
        lambda text, value: F.when(
            json_type(value) == "string", F.to_json(value)
        ).otherwise(text),
    )
    parsed_columns = {
        "good": F.isnotnull("envelope"),
        "declared_size": typed_value("envelope.meta", "$.size", LongType()),
        "declared_offset": typed_value("envelope.meta", "$.offset", LongType()),
        "texts": F.when(is_ambiguous, requoted).otherwise(texts),
        "body": F.when(F.isnull("envelope"), body),
    }
    envelope = parse_strict_struct(body, "meta variant", "rows array<string>")
    return (
        fetches_df.withColumn("envelope", evaluate_once(envelope))
        .withColumns(parsed_columns)
        .drop("envelope")
    )


def stage_accepted_elements(
    responses_df: DataFrame,
    read: Callable[[DataFrame], DataFrame],
    existing_markers_df: DataFrame | None = None,
    keep_unreadable: bool = False,
    **totals: Column,
) -> Stage:
    """Stage the elements of each page's accepted fetch, transformed by ``read``, plus one marker row per page.

    Each response is parsed in the task that scans it. Fetches are then deduplicated using only the narrow marker
    rows, so page bodies are never shuffled. A failed page keeps the marker of one response that is not ``good``;
    with ``keep_unreadable``, every such fetch keeps its own. A page is skipped if ``existing_markers_df`` already
    has the same or an earlier fetch of it. ``totals`` are aggregated over all responses.
    """
    elements_df = explode_page_elements(
        responses_df.withColumn("delivery", F.monotonically_increasing_id()),
        with_receipts=True,
    )
    staged = stage_large_rows(read(elements_df), **totals)
    markers_df = staged.rows.where("page_index < 0").select(
        *PAGE_KEY, "good", "fetch_id", "delivery"
    )
    candidates_df = (
        markers_df
        if existing_markers_df is None
        else union_aligned(
            markers_df, existing_markers_df.select(*PAGE_KEY, "good", "fetch_id")
        )
    )
    priority_expr = "struct(good, -fetch_id, delivery IS NULL, delivery)"
    dedup_keys = (
        [*PAGE_KEY, F.expr("if(good, NULL, fetch_id)")] if keep_unreadable else PAGE_KEY
    )
    selected_df = candidates_df.groupBy(*dedup_keys).agg(
        F.expr(f"max({priority_expr}).delivery AS delivery")
    )
    duplicates = measured(
        markers_df.join(selected_df, "delivery", "left_anti").select("delivery")
    )
    accepted_df = lookup_staged(staged.rows, duplicates, "delivery", "left_anti").drop(
        "delivery"
    )

    def release() -> None:
        staged.release()
        duplicates.release()

    return Stage(accepted_df, staged.totals, release)


def parse_fetches(fetches_df: DataFrame, **totals: Column) -> Stage:
    """Stage the parsed elements of each page's accepted fetch, plus a marker row for every requested page."""
    return stage_accepted_elements(
        parse_responses(fetches_df).drop("body"), parse_elements, **totals
    )


def is_object(raw: Column) -> Column:
    return raw.isNotNull() & raw.startswith("{")


def with_element_id(elements: DataFrame) -> DataFrame:
    """Add each element's ``id`` if it is a JSON string, even if the rest of the element is invalid."""
    raw = F.col("raw")
    id_variant = F.when(is_object(raw), F.from_json(raw, "id variant")["id"])
    return elements.withColumn("id", evaluate_once(id_variant)).withColumn(
        "id", string_at("id", "$")
    )


def explode_page_elements(
    responses_df: DataFrame, with_receipts: bool = False
) -> DataFrame:
    """Explode ``parse_responses`` output into one row per element, with ``page_index`` and its JSON as ``raw``.

    ``with_receipts`` adds a marker row with index -1 for each page, so a job can detect
    empty and failed pages in the same pass over the bodies.
    """
    explode_expr = (
        "posexplode(concat(array('receipt'), coalesce(texts, array()))) AS (place, raw)"
    )
    elements_df = responses_df.selectExpr("*", explode_expr).selectExpr(
        "* EXCEPT (texts, place)", "place - 1 AS page_index"
    )
    return elements_df if with_receipts else elements_df.where("page_index >= 0")


def parse_elements(elements: DataFrame, schema: StructType = ITEM) -> DataFrame:
    """Parse the JSON in ``raw`` into the ``item`` struct, or set a rejection ``reason``.

    The reason is ``not_object``, or the first field in alphabetical order with a type
    mismatch. ``raw`` is retained only for rejected elements.
    """
    raw = F.col("raw")
    api_schema = to_api_type(schema)

    def parse_fields(fields: list[StructField]) -> Column:
        return F.from_json(
            raw, StructType([*fields, _CORRUPT_RECORD_FIELD]), _CORRUPT_RECORD_OPTIONS
        )

    mismatched_fields = [
        F.when(
            parse_fields([field])[_CORRUPT_RECORD_FIELD.name].isNotNull(), field.name
        )
        for field in sorted(api_schema, key=lambda field: field.name)
        if field.dataType != StringType()
    ]
    reason = F.when(~is_object(raw), "not_object").otherwise(
        F.coalesce(*mismatched_fields, F.lit("unreadable"))
    )
    parsed = parse_fields(api_schema.fields).cast(
        StructType([*schema, _CORRUPT_RECORD_FIELD])
    )
    is_valid = is_object(raw) & F.isnull(f"item.{_CORRUPT_RECORD_FIELD.name}")
    return elements.withColumn("item", evaluate_once(parsed)).withColumns(
        {
            "valid": is_valid,
            "item": F.col("item").dropFields(_CORRUPT_RECORD_FIELD.name),
            "reason": F.when(~is_valid, reason),
            "raw": F.when(~is_valid, F.coalesce(raw, F.lit("null"))),
        }
    )


def valid_items(parsed_df: DataFrame) -> DataFrame:
    """Return valid items with their element key, ``fetch_id`` and all item fields."""
    return parsed_df.where("valid").select(*ELEMENT_KEY, "fetch_id", "item.*")


def rejected_elements(parsed_df: DataFrame) -> DataFrame:
    """Return rejected elements with their element key, ``fetch_id``, ``reason``, ``id`` and raw JSON for repair."""
    rejected_df = with_element_id(parsed_df.where("NOT valid AND page_index >= 0"))
    return rejected_df.select(*ELEMENT_KEY, "fetch_id", "reason", "id", "raw")
