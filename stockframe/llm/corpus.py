"""Corpus table access, plus the models and data mixture configuration used by the built-in jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe.functions.columns import decode, or_default
from stockframe.llm.byte_bpe import ByteBpe
from stockframe.llm.language_id import fit_dictionaries
from stockframe.llm.mixing import MixtureLevel
from stockframe.llm.text import tokenizer_file
from stockframe.llm.toxicity import ToxicityModel, fit_toxicity

# Curated sources by domain. All other sources are treated as web text.
DOMAINS = {
    "books": ("src1", "src2", "src3", "src4", "src5", "src6"),
    "science": ("src7", "src8", "src9", "src10"),
}

MIX_LEVELS = (
    MixtureLevel("domain", {"web": 0.55, "books": 0.25, "science": 0.2}),
    MixtureLevel(
        "lang", {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}, default=0.05
    ),
    MixtureLevel("source"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out() -> Column:
    """Return a predicate for the 25% holdout split, which is excluded from all model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def with_domain(docs: DataFrame) -> DataFrame:
    domain_by_source = {
        source: domain for domain, sources in DOMAINS.items() for source in sources
    }
    return docs.withColumn(
        "domain", or_default(decode("source", domain_by_source), "web")
    )


def fit_language_dictionaries(spark: SparkSession, data_dir: str) -> dict[str, bytes]:
    return fit_dictionaries(read(spark, data_dir, "documents").where(~held_out()))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return fit_toxicity(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").where(~held_out()),
    )


def load_multilingual_bpe(tokenizer_dir: str | None = None) -> ByteBpe:
    return ByteBpe.from_rank_file(
        tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
