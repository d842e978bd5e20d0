"""Corpus pipeline: filter by language and toxicity, deduplicate, sample to mixture weights, and tokenize.

Each stage takes the session, the previous stage's output, and the data directory containing the labelled
training documents. Every stage except the last preserves its input columns, including extra ones. All
stages accept an empty DataFrame, and text is never truncated. Both classifiers depend only on a row's
text, so duplicate rows are either all kept or all dropped.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from dataclasses import replace
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe.llm import corpus
from stockframe.llm.jaccard_join import JaccardJoin
from stockframe.llm.language_id import identify_language
from stockframe.llm.mixing import MixtureConfig, sample_mixture, word_count
from stockframe.llm.text import sanitize_text
from stockframe.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from stockframe.session import build_session, trim_driver_memory
from stockframe.storage import stage_result

# Limit to one epoch so that sampling does not reintroduce duplicates after deduplication.
MIXTURE_CONFIG = MixtureConfig(corpus.MIX_LEVELS, share=0.8, max_epochs=1)


def _with_memory_cleanup(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Free driver memory left over from earlier stages before running ``step``."""

    @wraps(step)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        trim_driver_memory(spark)
        return step(spark, *args, **kwargs)

    return wrapper


@_with_memory_cleanup
def keep_clear_language(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with close or tied language scores, and those whose text is null or has no letters."""
    classified_df = identify_language(
        _nest_document(docs, "text"), corpus.fit_language_dictionaries(spark, data_dir)
    )
    return classified_df.where("NOT lang_rejected").select("document.*")


@_with_memory_cleanup
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents at or above the toxicity threshold. Null text is scored as an empty string."""
    scored_df = score_toxicity(
        _nest_document(docs, "text"), corpus.train_toxicity_model(spark, data_dir)
    )
    return scored_df.where(F.col("toxicity") < TOXICITY_THRESHOLD).select("document.*")


@_with_memory_cleanup
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping the lowest id in each group.

    Null and empty texts never match other documents, so they are deduplicated by id only.
    """
    return JaccardJoin().deduplicate(docs)


@_with_memory_cleanup
def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    recipe: MixtureConfig = MIXTURE_CONFIG,
) -> DataFrame:
    """Downsample domains, languages and sources that exceed their mixture weights.

    Null keys form their own group, null or empty text has zero weight, and duplicate rows all count.
    """
    with_domain_df = corpus.with_domain(
        _nest_document(docs, "doc_id", "text", "lang", "source")
    )
    return sample_mixture(with_domain_df, recipe, word_count("text")).rows.select(
        "document.*"
    )


@_with_memory_cleanup
def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

    Null or empty text has no tokens. Duplicate rows are kept, and existing columns with these names are overwritten.
    """
    bpe = corpus.load_multilingual_bpe()
    checks = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trip": bpe.decode("token_ids", spark)
        == sanitize_text("text").cast("binary"),
    }
    return bpe.encode(docs).withColumns(checks).drop("text")


STAGES = [
    ("language_id", keep_clear_language),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(
    spark: SparkSession, data_dir: str, recipe: MixtureConfig = MIXTURE_CONFIG
) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = corpus.read(spark, data_dir, "documents")
    staged = None
    for _, step in STAGES:
        kwargs = {"recipe": recipe} if step is mix_sources else {}
        previous = staged
        staged = stage_result(partial(step, spark, docs, data_dir, **kwargs))
        docs = staged.rows
        if previous:
            previous.release()
    return docs


def _nest_document(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``document`` struct, so operators cannot overwrite input columns."""
    return docs.select(*columns, F.struct("*").alias("document"))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the encoded documents")
    parser.add_argument(
        "--share",
        type=float,
        default=MIXTURE_CONFIG.share,
        help="part of the tokens that mixing keeps",
    )
    options = parser.parse_args()
    encoded = run(
        build_session("corpus-pipeline"),
        options.data,
        replace(MIXTURE_CONFIG, share=options.share),
    )
    encoded.write.parquet(options.output)
