"""Queries that train a model, save it with its held-out metrics, and score every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockframe.models import folder_suggestion as folder_model
from stockframe.models import price_estimate as price_model
from stockframe.models import stockout_risk as stockout_model
from stockframe.sources.tables import read_feed, read_table
from stockframe.storage import new_scratch_path


def folder_suggestion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each item's root folder from its name, to categorize unassigned items and flag miscategorized ones."""
    details = read_table(spark, data_dir, "item_details")
    return folder_model.run(
        details, output_dir or new_scratch_path(spark, "folder-model")
    )


def price_estimate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each item's retail price from its description, to impute missing prices and flag pricing errors."""
    details = read_table(spark, data_dir, "item_details")
    return price_model.run(
        details, output_dir or new_scratch_path(spark, "price-model")
    )


def stockout_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each in-stock item will be out of stock by the next run."""
    stock_rows, completed_runs = read_feed(spark, data_dir, "stock_rows")
    return stockout_model.run(
        stock_rows,
        completed_runs,
        output_dir or new_scratch_path(spark, "stockout-model"),
    )
