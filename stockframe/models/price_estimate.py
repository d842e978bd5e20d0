"""Estimates an item's retail price from its description.

Product type, brand, line and grade affect price multiplicatively, so this is a ridge regression
on log price. Feature hashing lets the model use every term without building a vocabulary.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockframe.functions.paths import first_segment
from stockframe.functions.prices import retail_price
from stockframe.functions.words import extract_terms
from stockframe.models.training import DECIMALS, publish, assign_split
from stockframe.operators.catalog import get_latest_per_href
from stockframe.storage import stage

# Hash buckets per distinct term, enough to make collisions rare.
FEATURES_PER_TERM = 16
MAX_FEATURES = 1 << 22
# Bound on the log price, so that its exponential is a finite, positive double.
_MAX_ABS_LOG_PRICE = 700

_COLUMNS = ["href", "price_retail", "split"]


def build_examples(details: DataFrame) -> DataFrame:
    """Return the latest record of each item, with its ``price_retail``, ``split`` and descriptive ``terms``."""
    folder = F.array(F.concat(F.lit("/"), first_segment("path_name")))
    characteristics = F.expr(
        "coalesce(transform(characteristics, c -> concat(c.name, '=', c.value)), array())"
    )
    terms = F.array_distinct(
        F.array_compact(F.concat(extract_terms("name"), folder, characteristics))
    )
    latest_items = get_latest_per_href(
        details, retail_price().alias("price_retail"), terms.alias("terms")
    )
    return latest_items.withColumn("split", assign_split("price_retail", "unpriced"))


def train(df: DataFrame, max_features: int = MAX_FEATURES) -> PipelineModel | None:
    """Train a model on the given examples, or return ``None`` if there are none.

    The solver holds about twenty dense feature vectors, so ``max_features`` bounds its memory. Once that cap is
    reached, hash collisions become more frequent, but no terms are dropped.
    """
    row_count = df.count()
    if not row_count:
        return None
    vocab_size = (
        df.select(F.explode("terms")).agg(F.approx_count_distinct("col")).first()[0]
    )
    num_features = min(1 << (FEATURES_PER_TERM * vocab_size).bit_length(), max_features)
    encoder = HashingTF(
        numFeatures=num_features, binary=True, inputCol="terms", outputCol="features"
    )
    ridge = LinearRegression(
        solver="l-bfgs",
        regParam=1 / row_count,
        standardization=False,
        maxIter=60,
        tol=1e-7,
    )
    labelled = encoder.transform(df).withColumn("label", F.ln("price_retail"))
    return PipelineModel([encoder, ridge.fit(labelled)])


def estimate(model: PipelineModel, df: DataFrame) -> DataFrame:
    clamped_log_price = f"greatest(-{_MAX_ABS_LOG_PRICE}, least({_MAX_ABS_LOG_PRICE}, round(prediction, {DECIMALS})))"
    return model.transform(df).selectExpr(
        *_COLUMNS, f"exp({clamped_log_price}) AS estimate"
    )


def run(
    details: DataFrame, output_dir: str, max_features: int = MAX_FEATURES
) -> DataFrame:
    """Estimate a price for every item, to impute missing prices and detect outliers."""
    examples = stage(build_examples(details)).rows
    model = train(examples.where("split = 'train'"), max_features)
    if model is None:
        return examples.selectExpr(*_COLUMNS, "double(NULL) AS estimate")
    return publish(model, estimate(model, examples), _evaluate_error, output_dir)


def _evaluate_error(scored: DataFrame) -> DataFrame:
    return scored.where("split = 'test'").selectExpr(
        "count(*) AS test_rows",
        "percentile_approx(abs(ln(estimate / price_retail)), 0.5) AS median_log_error",
    )
