"""Manually entered report fields: placement plan, photo and sequence number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockframe.functions.columns import decode, or_default
from stockframe.layout import NO, REVIEW_FLAGS, UNANSWERED, YES
from stockframe.operators.relational import lookup

# Spreadsheet fill colours for yes and no answers.
ANSWER_COLOURS = {"yes": "C6E0B4", "no": "F4B084"}


def check_review_flags(
    reviews: DataFrame, flags: Sequence[str] = tuple(REVIEW_FLAGS)
) -> DataFrame:
    """Unpivot the flags to one row per cell, with its ``state`` (yes, no, unset or invalid) and ``colour``."""
    answer = F.col("answer")
    state = (
        F.when(answer == YES, "yes")
        .when(answer == NO, "no")
        .when(or_default(answer, "").isin("", UNANSWERED), "unset")
        .otherwise("invalid")
    )
    cells = reviews.unpivot(
        ["row_id", "run_ts", "code"], list(flags), "field", "answer"
    )
    return cells.withColumn("state", state).withColumn(
        "colour", decode("state", ANSWER_COLOURS)
    )


def carry_reviews_forward(report: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each report row to the latest valid answers for its code. Blanks never overwrite an answer."""
    order_key = F.struct("run_ts", "row_id")
    validity_checks = {"sequence_no": F.isnotnull("sequence_no")}
    validity_checks.update({flag: F.col(flag).isin(YES, NO) for flag in REVIEW_FLAGS})
    latest_aggs = [
        F.max_by(field, F.when(is_valid, order_key)).alias(field)
        for field, is_valid in validity_checks.items()
    ]
    latest_answers = reviews.where("code != ''").groupBy("code").agg(*latest_aggs)
    with_answers = lookup(report, latest_answers, "code", spread_by="row_id").fillna(
        UNANSWERED, REVIEW_FLAGS
    )
    return with_answers.select(*report.columns, *validity_checks)


def review_progress(reviews: DataFrame) -> DataFrame:
    """Count the rows that are answered, open, or planned without a photo, per sheet (``run_ts``) and path."""
    plan, photo = (or_default(flag, UNANSWERED) for flag in REVIEW_FLAGS)
    return reviews.groupBy("run_ts", or_default("path", "").alias("path")).agg(
        F.count("*").alias("row_count"),
        F.count_if(plan == YES).alias("plan_yes"),
        F.count_if(plan == NO).alias("plan_no"),
        F.count_if(photo == YES).alias("photo_yes"),
        F.count_if(photo == NO).alias("photo_no"),
        F.count_if(~plan.isin(YES, NO) | ~photo.isin(YES, NO)).alias("open_rows"),
        F.count_if((plan == YES) & (photo != YES)).alias("planned_without_photo"),
    )
