"""Suggests an item's top-level folder from its name, with naive Bayes over the name's terms.

The model is stored as two tables, so the number of terms and folders is unbounded. Every folder is a
candidate for every name, but names are never cross joined with folders. If a folder contains none of a
name's terms, the score depends only on the term count, so this baseline is computed once per count. Folders
that do contain them are then adjusted: once per shared pattern for common terms, and per name for rare terms.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockframe.functions.links import is_variant
from stockframe.functions.paths import first_segment
from stockframe.functions.words import extract_terms
from stockframe.models.training import DECIMALS, publish, assign_split
from stockframe.operators.catalog import get_latest_per_href
from stockframe.operators.relational import lookup
from stockframe.storage import stage

SMOOTHING = 0.5
# A term that occurs in at most this many folders is rare. This affects performance only, not results.
RARE_FOLDERS = 16

_COLUMNS = ["href", "name", "top_folder", "split"]
# Append an empty sentinel term to every name, so that it occurs in every folder.
_EXPLODE_TERMS_EXPR = "explode(array_append(terms, '')) AS term"


@dataclass(frozen=True)
class FolderModel:
    """``evidence`` holds the log-likelihood ``gain`` of each ``term`` for each ``folder`` it occurs in.
    ``folders`` holds each folder's log ``prior`` and its baseline ``cost`` per in-vocabulary term.
    """

    evidence: DataFrame
    folders: DataFrame

    def save(self, path: str) -> None:
        self.evidence.write.parquet(f"{path}/evidence")
        self.folders.write.parquet(f"{path}/folders")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FolderModel:
        return cls(
            spark.read.parquet(f"{path}/evidence"),
            spark.read.parquet(f"{path}/folders"),
        )


def build_examples(details: DataFrame) -> DataFrame:
    """Return the latest record of each non-variant item, with its ``top_folder``, ``split`` and ``terms``."""
    top_folder = F.nullif(first_segment("path_name"), F.lit("")).alias("top_folder")
    latest_items = get_latest_per_href(
        details, "name", top_folder, is_variant().alias("is_variant")
    )
    return latest_items.where("NOT is_variant").withColumns(
        {"split": assign_split("top_folder", "unfiled"), "terms": extract_terms("name")}
    )


def train(df: DataFrame) -> FolderModel | None:
    """Train a model on the given examples, or return ``None`` if there are none."""
    counts = stage(
        df.selectExpr("top_folder AS folder", _EXPLODE_TERMS_EXPR)
        .groupBy("term", "folder")
        .count()
    ).rows
    vocab_size = counts.select("term").distinct().count()
    if not vocab_size:
        return None
    return FolderModel(
        counts.select(
            "term", "folder", _decimal_log(1 + F.col("count") / SMOOTHING).alias("gain")
        ),
        counts.groupBy("folder").agg(
            _decimal_log(F.max("count")).alias("prior"),
            _decimal_log(vocab_size + F.sum("count") / SMOOTHING).alias("cost"),
        ),
    )


def suggest_folders(model: FolderModel, df: DataFrame) -> DataFrame:
    """Predict each row's folder, with its posterior as ``confidence``. Ties go to the folder that sorts first."""
    term_rarity = model.evidence.groupBy("term").agg(
        F.expr(f"term != '' AND count(*) <= {RARE_FOLDERS} AS is_rare")
    )
    names = stage(
        lookup(df.selectExpr("href", _EXPLODE_TERMS_EXPR), term_rarity, "term", "inner")
        .groupBy("href")
        .agg(
            F.expr(
                "sort_array(collect_list(term) FILTER (WHERE term != '' AND NOT is_rare)) AS common"
            ),
            F.expr("collect_list(term) FILTER (WHERE is_rare) AS rare"),
            F.expr("count(*) AS terms"),
        )
        .withColumn(
            "pattern", F.expr("unhex(sha2(to_json(struct(terms, common)), 256))")
        )
    ).rows
    patterns = names.select("pattern", "terms", "common").distinct()
    term_counts = names.select("terms").distinct()
    baseline = lookup(
        _sum_term_gains(model, term_counts, "array('')", "terms"),
        model.folders,
        "folder",
        "inner",
    )
    baseline = stage(
        baseline.selectExpr("terms", "folder", "terms * cost - gain - prior AS loss")
    ).rows
    common = stage(_sum_term_gains(model, patterns, "common", "pattern", "terms")).rows
    rare = _sum_term_gains(model, names, "rare", "href", "pattern", "terms")
    rare = lookup(
        rare,
        common.selectExpr("pattern", "folder", "gain AS gained"),
        ["pattern", "folder"],
    )

    def apply_gains(gains: DataFrame, key: str, previous_gain: str) -> DataFrame:
        """Subtract the gains from each folder's loss. Emits only the incremental odds, to avoid double counting."""
        joined = lookup(gains, baseline, ["terms", "folder"], "inner")
        return joined.selectExpr(
            key,
            f"loss - {previous_gain} - gain AS loss",
            "folder",
            "-expm1(-gain) AS odds",
        )

    by_count = _merge_scores_by_key(baseline.withColumn("odds", F.lit(1.0)), "terms")
    inherited = lookup(
        patterns.select("pattern", "terms"), by_count, "terms", "inner"
    ).drop("terms")
    by_pattern = _merge_scores_by_key(
        inherited.unionByName(apply_gains(common, "pattern", "0")), "pattern"
    )
    inherited = lookup(
        names.select("href", "pattern"), by_pattern, "pattern", "inner"
    ).drop("pattern")
    by_name = _merge_scores_by_key(
        inherited.unionByName(apply_gains(rare, "href", "coalesce(gained, 0)")), "href"
    )
    predictions = by_name.selectExpr(
        "href",
        "folder AS suggested_folder",
        f"round(1 / odds, {DECIMALS}) AS confidence",
    )
    return df.select(*_COLUMNS).join(predictions, "href")


def _sum_term_gains(
    model: FolderModel, df: DataFrame, terms_expr: str, *keys: str
) -> DataFrame:
    """Sum the ``gain`` of each row's terms for every ``folder`` that contains at least one of them."""
    term_gains = lookup(
        df.selectExpr(*keys, f"explode({terms_expr}) AS term"),
        model.evidence,
        "term",
        "inner",
    )
    return term_gains.groupBy(*keys, "folder").agg(F.expr("sum(gain) AS gain"))


def _merge_scores_by_key(scored: DataFrame, key: str) -> DataFrame:
    """Return the lowest-loss row per ``key``, with the group's total ``odds * exp(-loss)`` relative to that loss."""
    return (
        scored.withColumn("least", F.min("loss").over(Window.partitionBy(key)))
        .groupBy(key)
        .agg(
            F.expr("min(struct(loss, folder)) AS best"),
            F.expr("sum(odds * exp(least - loss)) AS odds"),
        )
        .select(key, "best.*", "odds")
    )


def _decimal_log(value: Column) -> Column:
    """Return the natural log as a decimal. Decimal sums are order-independent, so equal names get equal scores."""
    return F.ln(value).cast(f"decimal(8, {DECIMALS})")


def run(details: DataFrame, output_dir: str) -> DataFrame:
    """Suggest a folder for every item, to fill in missing folders and cross-check existing ones."""
    examples = stage(build_examples(details)).rows
    model = train(examples.where("split = 'train'"))
    if model is None:
        return examples.selectExpr(
            *_COLUMNS, "string(NULL) AS suggested_folder", "double(NULL) AS confidence"
        )
    return publish(
        model, suggest_folders(model, examples), _evaluate_accuracy, output_dir
    )


def _evaluate_accuracy(scored: DataFrame) -> DataFrame:
    return scored.where("split = 'test'").selectExpr(
        "count(*) AS test_rows", "avg(int(suggested_folder = top_folder)) AS accuracy"
    )
