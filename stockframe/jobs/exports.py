"""One-off exports. Each writes new datasets, named by content and timestamp, and returns the exported rows.

Parquet and JSON outputs are machine-readable and include all columns. CSV reports are human-readable and
include only the sheet columns, with their display headers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockframe.functions.paths import split_path_segments
from stockframe.layout import (
    BARCODE_HEADERS,
    CATEGORY_HEADERS,
    apply_report_layout,
    with_headers,
)
from stockframe.operators import entities, placement
from stockframe.operators.catalog import build_catalog_report
from stockframe.operators.hierarchy import get_child_folders, build_folder_nodes
from stockframe.operators.relational import measured, split_rejects, dedupe_by_key
from stockframe.operators.runs import filter_runs
from stockframe.operators.stock import get_latest_item_details, build_stock_report
from stockframe.session import temporary_settings
from stockframe.sinks.exports import build_export_name, export_table
from stockframe.storage import Files, run_in_parallel, stage

# Wider tables are sparse and take Spark longer to plan than to write.
MAX_COLUMNS = 500


def export_catalog(
    items: DataFrame, output_dir: str, run_ts: datetime, label: str = "catalog"
) -> DataFrame:
    """Export a report of every item in a run as Parquet, JSON, and CSV with display headers."""
    export_name = build_export_name(label, run_ts)
    report_df = apply_report_layout(
        build_catalog_report(filter_runs(items, [run_ts]), include_simple=True)
    )
    exported_df = export_table(
        report_df.drop("run_ts"), output_dir, f"{export_name}.parquet"
    )
    run_in_parallel(
        items.sparkSession,
        [
            lambda: export_table(
                exported_df, output_dir, f"{export_name}.json", "json"
            ),
            lambda: export_table(
                with_headers(exported_df), output_dir, f"{export_name}.csv", "csv"
            ),
        ],
    )
    return exported_df


def export_stock_report(
    stock_rows: DataFrame,
    details: DataFrame,
    output_dir: str,
    run_ts: datetime,
    file_format: str = "parquet",
) -> DataFrame:
    """Export one run of the stock report with each row's leaf folder, category and prices."""
    name = build_export_name("products", run_ts)
    report_df, _ = split_rejects(
        build_stock_report(
            filter_runs(stock_rows, [run_ts]), get_latest_item_details(details), "leaf"
        )
    )
    sheet_df = apply_report_layout(
        report_df.drop("run_ts", "item").withColumn("label", F.lit(name))
    )
    return export_table(
        with_headers(sheet_df) if file_format == "csv" else sheet_df,
        output_dir,
        name,
        file_format,
    )


def export_barcodes(
    items: DataFrame,
    folders: DataFrame,
    requests: DataFrame,
    output_dir: str,
    with_stock: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Export a barcode or stocktaking list for each folder or subtree request."""
    subtrees = placement.resolve_requested_subtrees(
        requests, build_folder_nodes(folders)
    )
    barcodes_df = placement.build_barcode_lists(items, subtrees, with_stock)
    label = "stocktaking" if with_stock else "barcodes"
    return export_per_request(
        barcodes_df, subtrees.rows, output_dir, label, file_format, BARCODE_HEADERS
    )


def export_categories(
    items: DataFrame,
    folders: DataFrame,
    requests: DataFrame,
    details: DataFrame,
    output_dir: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Export each requested folder's in-stock items, grouped by path. Files and rows are sorted by ``line_no``."""
    resolved = measured(
        placement.resolve_requested_folders(requests, build_folder_nodes(folders))
    )
    categories_df = placement.build_category_lists(items, resolved, details)
    return export_per_request(
        categories_df,
        resolved.rows,
        output_dir,
        "categories",
        file_format,
        CATEGORY_HEADERS,
        "line_no",
    )


def export_per_request(
    df: DataFrame,
    requested_folders: DataFrame,
    output_dir: str,
    label: str,
    file_format: str,
    headers: Mapping[str, str],
    order: str | None = None,
) -> DataFrame:
    """Write one dataset per non-empty folder in ``requested_folders``, under its full ``file_name``.

    CSV sheets have no label column, so the exact labels are written to a ``_labels`` sidecar directory.
    """
    path_segments = split_path_segments(
        "file_name", _max_length(requested_folders, F.col("file_name"))
    )
    # Labels are not unique, so also partition by request id.
    df = df.withColumns(path_segments)
    partition_cols = ["request_id", *path_segments]
    if order:
        df = df.repartitionByRange("request_id", order).sortWithinPartitions(
            *partition_cols, order
        )
    if file_format == "csv":
        df = with_headers(df, headers, keep=partition_cols)
    export_name = build_export_name(label, datetime.now())
    files = Files(df.sparkSession, output_dir)
    exported_df = export_table(df, output_dir, export_name, file_format, partition_cols)
    if file_format == "csv" and files.exists(export_name):
        requested_folders.select("request_id", "label").distinct().write.json(
            files.path(f"{export_name}/_labels")
        )
    return exported_df.drop(*path_segments)


def _max_length(df: DataFrame, column: Column) -> int:
    return df.agg(F.max(F.length(column))).first()[0] or 0


def export_by_root(
    items: DataFrame, folders: DataFrame, output_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Export the catalog with one output directory per root folder, plus one named ``unplaced``.

    Rows are not repartitioned by root because the data is skewed: a few roots contain nearly all rows.
    """
    nodes = build_folder_nodes(folders)
    path_segments = split_path_segments(
        "file_name",
        _max_length(get_child_folders(nodes), placement.root_file_name("href")),
    )
    catalog_df = placement.with_root_folder(items, nodes).withColumns(path_segments)
    return export_table(
        catalog_df,
        output_dir,
        build_export_name("by_root", datetime.now()),
        file_format,
        [*path_segments],
    ).drop(*path_segments)


def export_entities(
    docs: DataFrame,
    output_dir: str,
    run_ts: datetime,
    entity_types: Sequence[str] = entities.ENTITY_TYPES,
    file_format: str = "parquet",
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Export one table per entity type, with a column for each of its top-level keys.

    If a type has more than ``max_columns`` keys, only the most frequent become columns. The remaining values
    are written to ``<type>_cells``, one per row, and ``<type>_keys`` lists every key and whether it has a column.

    Documents that are not JSON objects are written to a ``rejects`` dataset. Returns the populated cells of
    all keys in long format, with the same schema for every type.
    """
    entities.require_registered(entity_types)
    spark = docs.sparkSession
    deduped_df = dedupe_by_key(
        docs.where(F.col("entity_type").isin(list(entity_types))), "doc_id"
    )
    routing_exprs = {
        "target": "if(fields IS NULL, 'rejects', entity_type)",
        "doc": "if(fields IS NULL, doc, NULL)",
    }
    staged_docs = stage(
        entities.with_fields(deduped_df).withColumns(
            {name: F.expr(expr) for name, expr in routing_exprs.items()}
        ),
        split_by=["target"],
        targets=F.collect_set("target"),
    )
    valid_df = staged_docs.rows.where("target != 'rejects'")
    key_dictionary = stage(entities.build_key_dictionary(valid_df))
    top_keys = entities.get_most_common_keys(key_dictionary.rows, max_columns + 1)

    def export_target(target: str) -> None:
        target_df = staged_docs.rows.where(F.col("target") == target)
        keys = list(top_keys.get(target, {}).items())
        columns = dict(sorted(keys[:max_columns]))
        tables = {
            target: (
                target_df.select(*docs.columns)
                if target == "rejects"
                else entities.pivot_fields(target_df, columns)
            )
        }
        if len(keys) > max_columns:
            has_column = F.col("field").isin(*columns)
            keys_df = key_dictionary.rows.where(F.col("entity_type") == target)
            tables[f"{target}_keys"] = keys_df.withColumn(
                "has_column", has_column
            ).drop("entity_type")
            tables[f"{target}_cells"] = (
                entities.explode_raw_cells(target_df)
                .where(~has_column)
                .drop("entity_type")
            )
        for label, table_df in tables.items():
            export_table(
                table_df, output_dir, build_export_name(label, run_ts), file_format
            )

    # JSON keys may differ only in case, which Spark's writers would otherwise reject as duplicate columns.
    with temporary_settings(spark, {"spark.sql.caseSensitive": "true"}):
        run_in_parallel(
            spark,
            [
                partial(export_target, target)
                for target in staged_docs.totals["targets"]
            ],
        )
    key_dictionary.release()
    return entities.explode_entity_cells(valid_df)
