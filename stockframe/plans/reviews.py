"""Queries over the manually entered review fields in the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockframe.operators import reviews
from stockframe.operators.catalog import select_reported_stock
from stockframe.operators.runs import get_latest_run
from stockframe.sources.tables import read_table


def check_review_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each review cell as yes, no, unset or invalid, and add its display colour."""
    return reviews.check_review_flags(read_table(spark, data_dir, "review_rows"))


def review_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report with its review cells populated from earlier reviews."""
    report = select_reported_stock(
        get_latest_run(read_table(spark, data_dir, "assortment"))
    )
    review_rows = read_table(spark, data_dir, "review_rows")
    return reviews.carry_reviews_forward(
        report.select("row_id", "code", "name"), review_rows
    )


def review_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize placement and photo review progress per sheet and path."""
    return reviews.review_progress(read_table(spark, data_dir, "review_rows"))
