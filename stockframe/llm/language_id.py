"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from sample text. A text is assigned to the
language whose dictionary compresses it best, and the prediction is rejected if the runner-up is too close.
Texts are normalized to lowercase letters, so markup, digits and casing do not affect the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockframe.functions.columns import unique_column_name, quoted_col
from stockframe.llm import ragged
from stockframe.llm.expressions import let, collection_literal
from stockframe.llm.text import (
    LETTER,
    character_classes,
    lowercase_code_points,
    map_texts,
    runs,
    sanitize_text,
)
from stockframe.operators.relational import union_all
from stockframe.storage import stage

UNDETERMINED = "und"
MIN_MARGIN = 0.01

# Texts are split into excerpts of this length, and each excerpt is sampled independently.
_EXCERPT_CHARS = 1000
_SNIPPET_PATTERN = r"(?s).{1,120}\S{0,30}"
# Compress long texts in chunks. Otherwise a text acts as its own dictionary and the margins shrink.
_PIECE_BYTES = 4096

_FAST_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 4,
    "search_log": 3,
    "chain_log": 17,
}
_THOROUGH_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_BTULTRA,
    "min_match": 3,
    "search_log": 6,
    "chain_log": 19,
}
_CONFIDENT_MARGIN = 0.06
# zstandard stores input raw when the savings are small, so short texts tie. This padding forces compression.
_PADDING = bytes(64)


def fit_dictionaries(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    dictionary_bytes: int = 256 << 10,
    model_bytes: int = 64 << 20,
) -> dict[str, bytes]:
    """Build a compression dictionary for each language, most frequent language first.

    Each dictionary is capped at both ``dictionary_bytes`` and an equal share of ``model_bytes``. The cap also
    bounds the sample: excerpts are hash-sampled from anywhere in the texts, totalling about twice that size.
    Rows with no language label or no letters are ignored, and duplicates count once.

    Labelled texts can quote other languages and share boilerplate, which would cause false matches. To filter
    this label noise, the sample is split into two folds, and each fold classifies the other's snippets.
    """
    labelled_df = _labelled(docs, text_col, lang_col)
    excerpts_by_lang = labelled_df.select(
        "lang", F.explode("draws").alias("draw")
    ).groupBy("lang")
    count_rows = excerpts_by_lang.agg(F.approx_count_distinct("draw")).collect()
    lang_counts = dict(sorted(count_rows, key=lambda row: (-row[1], row[0])))
    dictionary_bytes = min(dictionary_bytes, model_bytes // max(len(lang_counts), 1))
    snippets_df = _sample_snippets(labelled_df, lang_counts, dictionary_bytes)

    def build_dictionaries(df: DataFrame) -> dict[str, bytes]:
        sampled = defaultdict(list)
        filtered = defaultdict(list)
        for batch in (
            df.toArrow()
            .sort_by([("draw", "ascending"), ("pos", "ascending")])
            .to_batches(5000)
        ):
            normalized = _normalize_texts(batch["text"], character_classes())
            for lang, is_foreign, text in zip(
                batch["lang"].to_pylist(), batch["foreign"].to_pylist(), normalized
            ):
                sampled[lang].append(text)
                filtered[lang] += [] if is_foreign else [text]
        # If half or more of a language's snippets are flagged as foreign, assume an undertrained model and keep all.
        selected = {
            lang: texts if 2 * len(texts) > len(sampled[lang]) else sampled[lang]
            for lang, texts in filtered.items()
        }
        return {
            lang: b"".join(selected[lang])[:dictionary_bytes]
            for lang in lang_counts
            if any(selected.get(lang, ()))
        }

    folds = [
        snippets_df.where(F.pmod(F.xxhash64("draw"), 2) == fold) for fold in range(2)
    ]
    fold_models = [
        build_dictionaries(fold.withColumn("foreign", F.lit(False)))
        for fold in reversed(folds)
    ]
    predictions_df = union_all(*map(identify_language, folds, fold_models))
    return build_dictionaries(
        predictions_df.withColumn(
            "foreign", F.expr("lang_pred != lang AND NOT lang_rejected")
        )
    )


def _labelled(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """Return ``lang`` and ``text`` of usable training rows, plus ``draws``: a sampling key in [0, 1] per excerpt."""

    def build_sampling_keys(text_hash: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(_EXCERPT_CHARS)
        )
        return F.transform(
            starts, lambda start: F.xxhash64(text_hash, start) / 2.0**64 + 0.5
        )

    return (
        docs.select(
            quoted_col(lang_col).cast("string").alias("lang"),
            sanitize_text(quoted_col(text_col)).alias("text"),
        )
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("draws", let(F.xxhash64("text"), build_sampling_keys))
    )


def _sample_snippets(
    labelled_df: DataFrame, excerpt_counts: Mapping[str, int], dictionary_bytes: int
) -> DataFrame:
    """Sample excerpts and split them into snippets, each with ``lang``, the excerpt's ``draw`` and a ``pos`` in it."""
    fractions = {
        lang: max(16, 2 * dictionary_bytes / _EXCERPT_CHARS) / count
        for lang, count in excerpt_counts.items()
    }
    snippets_df = (
        labelled_df.select(
            "lang", "text", F.posexplode("draws").alias("number", "draw")
        )
        .where(
            F.col("draw")
            <= collection_literal(fractions, "map<string, double>")[F.col("lang")]
        )
        .selectExpr(
            "lang",
            "draw",
            f"substring(text, 1 + number * {_EXCERPT_CHARS}, {_EXCERPT_CHARS}) AS text",
        )
        .distinct()
        .select(
            "lang",
            "draw",
            F.posexplode(
                F.regexp_extract_all("text", F.lit(_SNIPPET_PATTERN), 0)
            ).alias("pos", "text"),
        )
    )
    return stage(snippets_df).rows


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    text_col: str = "text",
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Classify each full text and add ``lang_pred``, ``lang_margin`` and ``lang_rejected`` to ``docs``.

    The margin, from 0 to 1, is the best language's reduction in compressed size relative to the runner-up.
    Predictions below ``min_margin`` are rejected. Ties go to the earlier dictionary, and a single-language
    model is compared against compression without a dictionary. A null text, a text with no letters or an
    empty model yields a rejected ``und`` prediction with margin 0. All rows are preserved, including
    duplicates, and existing columns with these names are overwritten.
    """
    prediction_col = unique_column_name("_verdict", docs)
    classifier = _LanguageClassifier(dictionaries, character_classes())
    predictions_df = docs.withColumn(
        prediction_col,
        map_texts(
            quoted_col(text_col), classifier, "struct<lang: string, margin: double>"
        ),
    )
    lang = F.col(prediction_col)["lang"]
    margin = F.col(prediction_col)["margin"]
    return predictions_df.withColumns(
        {
            "lang_pred": F.coalesce(lang, F.lit(UNDETERMINED)),
            "lang_margin": margin,
            "lang_rejected": lang.isNull() | (margin < min_margin),
        }
    ).drop(prediction_col)


def _normalize_texts(texts: pa.Array, classes: np.ndarray) -> list[bytes]:
    """Normalize each text to lowercase, letter-only words, each followed by a space, encoded as UTF-8."""
    code_points, offsets = lowercase_code_points(texts)
    is_letter = classes.take(code_points) == LETTER
    starts, ends = runs(is_letter, offsets)
    letter_offsets = ragged.lengths_to_offsets(ends - starts)
    normalized = str(
        np.insert(code_points[is_letter], letter_offsets[1:], ord(" ")), "utf-32-le"
    )
    word_offsets = np.searchsorted(starts, offsets)
    bounds = (letter_offsets[word_offsets] + word_offsets).tolist()
    return [normalized[start:end].encode() for start, end in zip(bounds, bounds[1:])]


class _LanguageClassifier:
    """Classify texts with fast compression, falling back to a thorough search when the margin is low."""

    def __init__(self, dictionaries: Mapping[str, bytes], classes: np.ndarray):
        self.dictionaries = dict(dictionaries)
        self.classes = classes
        self.compressors: dict[int, list[zstandard.ZstdCompressor]] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        predictions = []
        for text in _normalize_texts(texts, self.classes):
            lang, margin = None, 0.0
            if text and self.dictionaries:
                lang, margin = self._best(text, _FAST_ZSTD_PARAMS)
                if margin < _CONFIDENT_MARGIN:
                    lang, margin = self._best(
                        b" " + text + _PADDING, _THOROUGH_ZSTD_PARAMS
                    )
            predictions.append((lang, margin))
        return pa.array(
            predictions, pa.struct({"lang": pa.string(), "margin": pa.float64()})
        )

    def _best(self, text: bytes, params: dict[str, int]) -> tuple[str, float]:
        if params["strategy"] not in self.compressors:
            contents = [*self.dictionaries.values(), b""][
                : max(2, len(self.dictionaries))
            ]
            self.compressors[params["strategy"]] = [
                _build_compressor(content, params) for content in contents
            ]
        chunks = [
            text[start : start + _PIECE_BYTES]
            for start in range(0, len(text), _PIECE_BYTES)
        ]
        sizes = [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in self.compressors[params["strategy"]]
        ]
        best_idx = min(range(len(self.dictionaries)), key=sizes.__getitem__)
        best_size = sizes.pop(best_idx)
        return list(self.dictionaries)[best_idx], max(0.0, 1 - best_size / min(sizes))


def _build_compressor(
    content: bytes, params: dict[str, int]
) -> zstandard.ZstdCompressor:
    """Build a compressor with minimal frame overhead and a window that covers the dictionary."""
    compression_params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0,
        window_log=(len(content) + _PIECE_BYTES).bit_length(),
        hash_log=17,
        **params,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=compression_params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=compression_params
    )
