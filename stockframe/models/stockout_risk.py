"""Predicts which in-stock items will be out of stock by the next run, with logistic regression.

Each example (case) is an in-stock item in one run. Its features come only from that run and earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockframe.models.training import DECIMALS, publish
from stockframe.operators.runs import filter_runs
from stockframe.operators.stock_history import item_history_window, get_in_stock_runs
from stockframe.storage import stage

HELD_OUT_RUNS = 2

# Rates are smoothed towards a small prior to avoid extreme values for items with a short history.
FEATURES = {
    "log_stock": "ln(1 + stock)",
    "last_unit": "double(stock <= 1)",
    "log_sale_rate": "ln((past_sales + 0.5D) / (past_cases + 1))",
    "log_outflow_rate": "ln((past_outflow + 0.5D) / (past_cases + 1))",
    "stockout_rate": "(past_stockouts + 0.1D) / (past_cases + 1)",
    "newness": "1 / (past_cases + 1)",
}


def cases(stock_df: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Build the examples for the completed ``runs``, with their features and ``ran_out`` label."""
    item_window = item_history_window()
    past_window = item_window.rowsBetween(Window.unboundedPreceding, -1)
    in_stock_next_run = (
        F.lead("run_ts").over(item_window).eqNullSafe(F.col("next_run_ts"))
    )
    next_stock = F.when(in_stock_next_run, F.lead("stock").over(item_window)).otherwise(
        0.0
    )
    outcomes = get_in_stock_runs(stock_df, runs).withColumns(
        {
            "ran_out": F.when(F.isnotnull("next_run_ts"), ~in_stock_next_run),
            "outflow": F.greatest(F.col("stock") - next_stock, F.lit(0.0)),
        }
    )
    with_history = outcomes.withColumns(
        {
            "past_cases": F.count("*").over(past_window),
            "past_sales": F.count_if(F.col("outflow") > 0).over(past_window),
            "past_outflow": F.coalesce(F.sum("outflow").over(past_window), F.lit(0.0)),
            "past_stockouts": F.count_if("ran_out").over(past_window),
        }
    )
    features = [f"{expression} AS {name}" for name, expression in FEATURES.items()]
    return with_history.selectExpr("item", "run_ts", "stock", "ran_out", *features)


def train(df: DataFrame) -> PipelineModel:
    """Train a model on examples whose outcome is known.

    One all-zero example per class is added as a prior, so that training succeeds even if the history
    is too short or contains no stockouts.
    """
    prior = df.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS label", *(f"0D AS {name}" for name in FEATURES)
    )
    labelled = df.selectExpr("double(ran_out) AS label", *FEATURES).unionByName(prior)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-5)
    return PipelineModel([assembler, regression.fit(assembler.transform(labelled))])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Compute each example's ``risk`` as a column expression built from the model's coefficients.

    ``model.transform`` would ship the training summary and with it the session, which Spark 4.1
    cannot serialize once it has observed a metric.
    """
    assembler, regression = model.stages
    weights = zip(
        assembler.getInputCols(),
        regression.coefficients.toArray().round(DECIMALS).tolist(),
    )
    log_odds = sum(F.col(name) * weight for name, weight in weights) + round(
        regression.intercept, DECIMALS
    )
    risk = (1 / (1 + F.exp(-log_odds))).alias("risk")
    return df.select("item", "run_ts", "stock", "ran_out", risk)


def run(stock_df: DataFrame, runs: Sequence[datetime], output_dir: str) -> DataFrame:
    """Score stockout risk for the two latest completed ``runs``, with a model trained on the earlier ones."""
    runs = sorted(runs)
    examples = stage(cases(stock_df, runs)).rows
    model = train(filter_runs(examples, runs[:-HELD_OUT_RUNS]))
    return publish(
        model,
        score(model, filter_runs(examples, runs[-HELD_OUT_RUNS:])),
        _evaluate_auc,
        output_dir,
    )


def _evaluate_auc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC over examples with a known outcome. It is null unless both classes are present."""
    labelled = scored.where("ran_out IS NOT NULL").withColumn(
        "label", F.expr("double(ran_out)")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
    return labelled.agg(
        F.expr("count(*) AS test_cases"),
        F.expr("count_if(ran_out) AS stockouts"),
        F.when(F.expr("any(ran_out) AND NOT every(ran_out)"), auc).alias("auc"),
    )
