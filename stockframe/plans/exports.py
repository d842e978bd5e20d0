"""Ad hoc exports of the latest run: the catalog, the stock report, selected folders and raw entities."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stockframe.functions.prices import PRICE_COLUMNS
from stockframe.jobs import exports
from stockframe.operators import stock
from stockframe.operators.relational import split_rejects
from stockframe.operators.runs import RunIndex, get_latest_run
from stockframe.sources.tables import read_table
from stockframe.storage import new_scratch_path


def full_catalog_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalog report for all items, including simple products, as Parquet, JSON and CSV."""
    run_ts, items = RunIndex(read_table(spark, data_dir, "assortment")).newest()
    return exports.export_catalog(
        items, output_dir or new_scratch_path(spark, "export"), run_ts
    )


def stock_report_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the latest stock report with leaf folder, category and prices as a timestamped dataset."""
    run_ts, stock_rows = RunIndex(read_table(spark, data_dir, "stock_rows")).newest()
    details = read_table(spark, data_dir, "item_details")
    return exports.export_stock_report(
        stock_rows, details, output_dir or new_scratch_path(spark, "export"), run_ts
    )


def stock_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the first five rows of the latest stock report as a preview of the full export."""
    report, _ = split_rejects(
        stock.build_preview_report(
            get_latest_run(read_table(spark, data_dir, "stock_rows")),
            read_table(spark, data_dir, "item_details"),
        )
    )
    return report.select(
        "row_id",
        "path",
        "name",
        "category",
        "code",
        "stock_days",
        "stock",
        *PRICE_COLUMNS,
    )


def _read_folder_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        get_latest_run(read_table(spark, data_dir, "assortment")),
        read_table(spark, data_dir, "folders"),
        read_table(spark, data_dir, "export_requests"),
    )


def barcode_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export item codes, names and barcodes for each requested folder, optionally including subfolders."""
    output_dir = output_dir or new_scratch_path(spark, "export")
    return exports.export_barcodes(*_read_folder_inputs(spark, data_dir), output_dir)


def barcode_stock_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a stocktaking list of in-stock item barcodes for each requested folder or subtree."""
    output_dir = output_dir or new_scratch_path(spark, "export")
    return exports.export_barcodes(
        *_read_folder_inputs(spark, data_dir), output_dir, with_stock=True
    )


def category_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each requested folder's in-stock items, grouped by path, with first price and variant values."""
    details = read_table(spark, data_dir, "item_details")
    output_dir = output_dir or new_scratch_path(spark, "export")
    return exports.export_categories(
        *_read_folder_inputs(spark, data_dir), details, output_dir
    ).drop("label")


def root_folder_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full catalog partitioned by root folder in one job, writing unassigned items separately."""
    return exports.export_by_root(
        get_latest_run(read_table(spark, data_dir, "assortment")),
        read_table(spark, data_dir, "folders"),
        output_dir or new_scratch_path(spark, "export"),
    )


def entity_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each registered entity type to its own table and return the populated cells."""
    docs = read_table(spark, data_dir, "entity_docs")
    return exports.export_entities(
        docs, output_dir or new_scratch_path(spark, "export"), datetime.now()
    )
