"""Detect and mask personal data (PII) with weak supervision, using only built-in Spark functions.

Regex patterns extract candidate spans, and regex, gazetteer and context labelers vote on them. ``weak_labels``
estimates each labeler's reliability over the whole corpus and trains a classifier on the spans' context
words. A span's final log odds are the sum of the vote and classifier log odds. Text is scanned map-side and
never shuffled; training shuffles one narrow row per distinct candidate.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe.functions.columns import ColumnOrName, column, quoted_col
from stockframe.llm import weak_labels
from stockframe.llm.expressions import let, collection_literal, prefix_scan
from stockframe.llm.span_labelers import ENTITY_TYPES, EntityType, extract_words
from stockframe.llm.text import sanitize_text
from stockframe.storage import Files, stage

# A single unopposed vote from a labeler of typical reliability just meets this threshold.
MIN_PROBABILITY = 0.75
_CONTEXT_CHARACTERS = 48
_MODEL_FILENAME = "span_model.json"


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities keyed by entity type and labeler name, plus classifier weights for hashed features."""

    kinds: Sequence[EntityType]
    reliabilities: dict[str, dict[str, float]]
    weights: list[float]

    def vote_odds(self, candidate: Column) -> Column:
        labeler_log_odds = [
            list(
                map(weak_labels.log_odds, self.reliabilities[entity_type.name].values())
            )
            for entity_type in self.kinds
        ]
        return weak_labels.vote_odds(
            candidate["votes"],
            collection_literal(labeler_log_odds, "array<array<double>>")[
                candidate["kind"]
            ],
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model so later documents are masked consistently. Never overwrites a model in ``folder``."""
        params = {"reliabilities": self.reliabilities, "weights": self.weights}
        Files(spark, folder).write_text(_MODEL_FILENAME, json.dumps(params))

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        entity_types: Sequence[EntityType] = ENTITY_TYPES,
    ) -> SpanModel:
        """Load a model. Labelers are not serialized, so ``entity_types`` must list the same ones in the same order."""
        model = cls(
            entity_types, **json.loads(Files(spark, folder).read_text(_MODEL_FILENAME))
        )
        fitted_names = [
            (name, *labelers) for name, labelers in model.reliabilities.items()
        ]
        if fitted_names != [
            (entity_type.name, *entity_type.labelers) for entity_type in entity_types
        ]:
            raise ValueError(
                f"The model in {folder} was fitted for other kinds or labelers."
            )
        return model


def fit_span_model(
    docs: DataFrame,
    text_col: str = "text",
    entity_types: Sequence[EntityType] = ENTITY_TYPES,
    num_features: int = 1 << 15,
    passes: int = 4,
) -> SpanModel:
    """Fit a model on all candidates in ``docs`` that receive at least one vote. Requires no labeled data.

    Candidates are deduplicated by value, votes and context, so boilerplate and duplicate documents do not bias
    the model. ``num_features`` bounds the model size. With no candidates, all labelers keep their prior.
    """
    candidates_df = docs.select(
        F.inline(_extract_candidates(quoted_col(text_col), entity_types, num_features))
    )
    labeled_df = candidates_df.where(F.exists("votes", lambda vote: vote != 0))
    examples = stage(
        labeled_df.select("kind", "digest", "votes", "features")
        .distinct()
        .drop("digest")
    )
    vote_counts = sorted(examples.rows.groupBy("kind", "votes").count().collect())
    reliabilities = {}
    for type_index, entity_type in enumerate(entity_types):
        pattern_counts = {
            tuple(votes): count
            for row_type_index, votes, count in vote_counts
            if row_type_index == type_index
        }
        estimates = weak_labels.estimate_reliabilities(
            pattern_counts, len(entity_type.labelers)
        )
        reliabilities[entity_type.name] = dict(zip(entity_type.labelers, estimates))
    soft_label = weak_labels.sigmoid(
        SpanModel(entity_types, reliabilities, []).vote_odds(F.struct("kind", "votes"))
    )
    weights = weak_labels.fit_weights(
        examples.rows.withColumn("soft_label", soft_label), num_features, passes
    )
    examples.release()
    return SpanModel(entity_types, reliabilities, weights)


def find_personal_data(
    docs: DataFrame,
    model: SpanModel,
    text_col: str = "text",
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Add a ``spans`` column with the PII in each full text, sorted by the model's entity type order, then start.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``probability``. Spans that
    pass their entity type's rule are flagged ``by_rule`` and always kept. The model adds candidates that reach
    ``min_probability`` unless they are nested in another span; for identical ranges, the earlier type is kept.
    Repeated occurrences of a candidate in a text all get their maximum probability, so masking misses none of them.

    Null or empty text yields no spans. There is no limit on text length or span count. All rows are
    preserved, including duplicates, and an existing ``spans`` column is overwritten.
    """
    has_rule = collection_literal(
        [entity_type.rule is not None for entity_type in model.kinds], "array<boolean>"
    )
    type_names = collection_literal(
        [entity_type.name for entity_type in model.kinds], "array<string>"
    )

    def score_candidate(candidate: Column) -> Column:
        log_odds = model.vote_odds(candidate) + weak_labels.feature_log_odds(
            candidate["features"], model.weights
        )
        # This field order makes a span sort after every span that contains it.
        return _struct(
            start=candidate["start"],
            negated_end=-candidate["end"],
            added=~has_rule[candidate["kind"]],
            kind=candidate["kind"],
            probability=weak_labels.sigmoid(log_odds),
            digest=candidate["digest"],
        )

    def drop_nested_spans(spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: ~span["added"] | (-span["negated_end"] > max_ends[i]),
            )

        return let(
            _running_max_end(F.transform(spans, lambda span: -span["negated_end"])),
            filter_by_max_end,
        )

    def to_output_span(span: Column) -> Column:
        base_fields = {
            "kind": span["kind"],
            "start": span["start"],
            "end": -span["negated_end"],
        }
        return _struct(
            **base_fields, probability=span["probability"], by_rule=~span["added"]
        )

    candidates = _propagate_max_probability(
        F.transform(
            _extract_candidates(quoted_col(text_col), model.kinds, len(model.weights)),
            score_candidate,
        )
    )
    accepted = F.filter(
        candidates,
        lambda span: ~span["added"] | (span["probability"] >= min_probability),
    )
    spans = F.sort_array(
        F.transform(let(F.sort_array(accepted), drop_nested_spans), to_output_span)
    )
    return docs.withColumn(
        "spans",
        F.transform(
            spans, lambda span: span.withField("kind", type_names[span["kind"]])
        ),
    )


def mask_spans(text: ColumnOrName = "text", spans: ColumnOrName = "spans") -> Column:
    """Replace each span with a tag such as ``[EMAIL]``. Null text and text without spans are returned unchanged."""
    sorted_spans = F.sort_array(
        F.transform(
            spans, lambda span: F.struct(span["start"], span["end"], span["kind"])
        )
    )

    # Slicing a string by code point rescans it from the start, so slice a character array instead.
    def build_masked_text(inputs: Column) -> Column:
        def build_segment(start: Column, i: Column) -> Column:
            span = F.get(inputs["spans"], i)
            length = F.greatest(
                F.coalesce(span["start"], F.size(inputs["characters"])) - start,
                F.lit(0),
            )
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.concat_ws(
                "", F.slice(inputs["characters"], start + 1, length), tag
            )

        return F.array_join(
            F.transform(_running_max_end(inputs["spans"]["end"]), build_segment), ""
        )

    inputs = _struct(spans=sorted_spans, characters=F.split(sanitize_text(text), ""))
    return F.when(F.size(spans) > 0, let(inputs, build_masked_text)).otherwise(
        column(text)
    )


def labeler_report(
    docs: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Summarize votes on ``docs`` per ``kind`` and ``labeler`` to identify inactive or inaccurate labelers.

    Reports the learned ``reliability``, the type's ``candidates``, ``votes_for``, ``votes_against``, and how many
    votes another labeler ``contradicted``. Duplicates are counted; entity types with no candidates are omitted.
    """
    labeler_metadata = [
        [
            {"kind": type_name, "labeler": name, "reliability": reliability}
            for name, reliability in labelers.items()
        ]
        for type_name, labelers in model.reliabilities.items()
    ]
    metadata_lookup = collection_literal(
        labeler_metadata,
        "array<array<struct<kind: string, labeler: string, reliability: double>>>",
    )
    count_conditions = {
        "candidates": "true",
        "votes_for": "vote > 0",
        "votes_against": "vote < 0",
        "contradicted": "vote != 0 AND array_contains(votes, -vote)",
    }
    return (
        docs.select(
            F.inline(
                _extract_candidates(
                    quoted_col(text_col), model.kinds, len(model.weights)
                )
            )
        )
        .groupBy("kind", "votes")
        .count()
        .select("*", F.posexplode("votes").alias("labeler", "vote"))
        .groupBy(metadata_lookup[F.col("kind")][F.col("labeler")].alias("about"))
        .agg(
            *(
                F.expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
        .select("about.*", *count_conditions)
    )


def _propagate_max_probability(spans: Column) -> Column:
    """Give each span the maximum probability for its kind and digest. Sorts to avoid pairwise comparisons."""

    def add_sort_key(span: Column) -> Column:
        return _struct(
            value=F.xxhash64(span["kind"], span["digest"]),
            doubt=-span["probability"],
            span=span,
        )

    def propagate(mentions: Column) -> Column:
        def mark_group_start(mention: Column, i: Column) -> Column:
            return F.when(
                F.get(mentions, i - 1)["value"] == mention["value"], 0
            ).otherwise(i)

        def with_max_probability(mention: Column, best_index: Column) -> Column:
            return mention["span"].withField(
                "probability", -mentions[best_index]["doubt"]
            )

        return F.zip_with(
            mentions,
            prefix_scan(F.transform(mentions, mark_group_start), F.greatest),
            with_max_probability,
        )

    return let(F.sort_array(F.transform(spans, add_sort_key)), propagate)


def _running_max_end(ends: Column) -> Column:
    """Return the running maximum end offset before each span and after the last one."""
    return prefix_scan(F.array_prepend(ends, 0), F.greatest)


def _extract_candidates(
    text: Column, entity_types: Sequence[EntityType], num_features: int
) -> Column:
    """Extract all candidates with their ``kind`` index, offsets, ``votes``, ``features`` and value ``digest``."""

    def extract_all_types(clean_text: Column, has_digit: Column) -> Column:
        candidates_by_type = []
        for type_index, entity_type in enumerate(entity_types):
            may_match = (
                has_digit if entity_type.numeric else F.lit(True)
            ) & clean_text.contains(entity_type.needs)
            candidates_by_type.append(
                F.when(
                    may_match,
                    _label_candidates(
                        clean_text, entity_type, type_index, num_features
                    ),
                )
            )
        return F.flatten(F.array_compact(F.array(*candidates_by_type)))

    return let(
        sanitize_text(text),
        lambda clean_text: let(
            clean_text.rlike("[0-9]"),
            lambda has_digit: extract_all_types(clean_text, has_digit),
        ),
    )


def _label_candidates(
    text: Column, entity_type: EntityType, type_index: int, num_features: int
) -> Column:
    def label_span(span: Column) -> Column:
        hashes = (
            F.xxhash64(F.lit(f"{entity_type.name} {name}"), value)
            for name, value in _span_features(span).items()
        )
        return _struct(
            kind=F.lit(type_index),
            start=span["end"] - F.length(span["value"]),
            end=span["end"],
            votes=F.array(
                *(labeler(span) for labeler in entity_type.labelers.values())
            ),
            features=F.array(
                *(
                    F.pmod(feature_hash, num_features).cast("int")
                    for feature_hash in hashes
                )
            ),
            digest=F.xxhash64(span["value"]),
        )

    spans = _find_matches(text, entity_type.pattern)
    return F.transform(
        (
            F.filter(spans, lambda span: entity_type.rule(span["value"]))
            if entity_type.rule
            else spans
        ),
        label_span,
    )


def _span_features(span: Column) -> dict[str, Column]:
    """Return the classifier's input features for a span."""
    return {
        "word before": F.try_element_at(extract_words(span["before"]), F.lit(-1)),
        "word after": F.get(extract_words(span["after"]), 0),
        "opening": F.regexp_extract(span["value"], r"\p{L}+|[0-9]{1,3}", 0),
        "ending": F.translate(F.right(span["value"], F.lit(5)), "123456789", "0" * 9),
    }


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``end`` and ``before``/``after`` context, or null if nothing matches.

    Context stops at adjacent matches. Spark does not expose match offsets, so they are computed as a
    cumulative sum of match and gap lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        context_length = F.lit(_CONTEXT_CHARACTERS)
        return F.transform(
            prefix_scan(segment_lengths, lambda a, b: a + b),
            lambda end, i: _struct(
                value=values[i],
                end=end,
                before=F.right(gaps[i], context_length),
                after=F.left(gaps[i + 1], context_length),
            ),
        )

    def locate_matches(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: build_matches(values, gaps)),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
