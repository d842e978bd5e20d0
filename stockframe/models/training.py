"""Shared training helpers: the train/test split and saving models and metrics."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockframe.storage import run_in_parallel, stage

HOLD_OUT_EVERY = 5
# Floating-point sums across partitions vary slightly between runs; rounding keeps outputs stable.
DECIMALS = 6


def assign_split(target_col: str, unlabelled_split: str) -> Column:
    """Assign every fifth row to ``test`` and the rest to ``train``. Null targets go to ``unlabelled_split``."""
    return (
        F.when(F.isnull(target_col), unlabelled_split)
        .when(F.col("row_id") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )


class Saveable(Protocol):
    def save(self, path: str) -> None: ...


def publish(
    model: Saveable,
    scored: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    output_dir: str,
) -> DataFrame:
    """Save the model and the metrics that ``evaluate`` computes on ``scored``, and return the scored rows."""

    def score_and_evaluate() -> DataFrame:
        staged_df = stage(scored).rows
        evaluate(staged_df).write.parquet(f"{output_dir}/metrics")
        return staged_df

    actions = [score_and_evaluate, lambda: model.save(f"{output_dir}/model")]
    return run_in_parallel(scored.sparkSession, actions)[0]
