"""A self-join on the Jaccard similarity of word sets.

Catalog names are short and drawn from a small vocabulary, so even a name's rarest word appears in
a constant fraction of the catalog, and joining on words would be quadratic. Instead:

* Identical sets are deduplicated before comparison.
* Two short sets are similar only if dropping up to two words from each leaves the same subset. They
  are joined on a hash of that subset, which generates only similar pairs.
* Long sets have too many such subsets. They are joined on both a seeded MinHash band, which filters out
  unrelated sets, and one of their rarest words (prefix filtering), which filters out sets that only share
  a template (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).

Similarity scores are exact. Only pairs with a long set can be missed, with probability ``FALSE_NEGATIVE_RATE``.
``exact`` uses prefix filtering alone for long sets: it has no false negatives but generates more candidates.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockframe.operators.components import connected_components
from stockframe.operators.relational import Keys, lookup, union_all
from stockframe.storage import stage

FALSE_NEGATIVE_RATE = 1e-4

_MAX_DROPPED_WORDS = 2
# Each band uses as many hashes as possible while a pair at the threshold still matches with this probability.
_BAND_MATCH_PROBABILITY = 0.15


def find_similar_sets(
    rows: DataFrame, threshold: float, exact: bool = False
) -> DataFrame:
    """Return all pairs ``id_a < id_b`` in ``rows`` with a Jaccard ``similarity`` of at least ``threshold``.

    ``rows`` must have a unique ``id`` and an array of distinct ``words``. Empty sets never match.
    """
    members, similar_pairs = _find_similar_classes(rows, threshold, exact)
    with_id_a = lookup(members.toDF("a", "words_a"), similar_pairs, "words_a", "inner")
    pairs = lookup(with_id_a, members.toDF("b", "words_b"), "words_b", "inner")
    return pairs.where("similarity < 1 OR a < b").selectExpr(
        "least(a, b) AS id_a", "greatest(a, b) AS id_b", "similarity"
    )


def group_similar_sets(
    rows: DataFrame, threshold: float, exact: bool = False
) -> DataFrame:
    """Cluster similar sets, returning one row per ``id`` that ``find_similar_sets`` would match.

    Identical sets are counted rather than expanded into pairs. ``class_id`` is the smallest id with the same
    set, ``n_links`` is the number of pairs containing the id, and ``group_id`` is the smallest id in its
    connected component.
    """
    members, similar_pairs = _find_similar_classes(rows, threshold, exact)
    classes = stage(
        members.groupBy("words").agg(
            F.expr("min(id) AS class_id"), F.expr("count(*) AS copies")
        )
    ).rows
    edges = similar_pairs.where("similarity < 1")
    for side in "ab":
        edges = lookup(
            edges,
            classes.toDF(f"words_{side}", side, f"copies_{side}"),
            f"words_{side}",
            "inner",
        )
    edges = stage(edges.select("a", "b", "copies_a", "copies_b")).rows
    symmetric_edges = edges.selectExpr(
        "stack(2, a, copies_b, b, copies_a) AS (class_id, others)"
    )
    neighbour_counts = symmetric_edges.groupBy("class_id").agg(
        F.expr("sum(others) AS others")
    )
    components = connected_components(edges.select("a", "b")).toDF(
        "class_id", "least_id"
    )
    matched_classes = (
        classes.join(neighbour_counts.join(components, "class_id"), "class_id", "left")
        .withColumn("n_links", F.expr("copies - 1 + coalesce(others, 0)"))
        .where("n_links > 0")
    )
    output_columns = [
        "id",
        "class_id",
        "n_links",
        "coalesce(least_id, class_id) AS group_id",
    ]
    return lookup(members, matched_classes, "words", "inner").selectExpr(
        *output_columns
    )


def _find_similar_classes(
    rows: DataFrame, threshold: float, exact: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each ``id`` with its sorted ``words``, and the similar set pairs. A duplicated set pairs with itself."""
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    min_similarity = Fraction(str(threshold))
    min_long_size = ceil((_MAX_DROPPED_WORDS + 1) / (1 - min_similarity))
    members = stage(
        rows.where("size(words) > 0").selectExpr("id", "sort_array(words) AS words"),
        long_sets=F.count_if(F.size("words") >= min_long_size),
    )
    sets = members.rows.groupBy("words").count()
    candidates = [
        sets.where("count > 1").selectExpr("words AS words_a", "words AS words_b"),
        _find_short_set_candidates(
            sets.where(F.size("words") < min_long_size), min_similarity
        ),
    ]
    if members.totals["long_sets"]:
        length_filtered_sets = sets.where(
            F.size("words") >= ceil(min_long_size * min_similarity)
        )
        candidates.append(
            _find_long_set_candidates(
                length_filtered_sets, min_similarity, min_long_size, exact
            )
        )
    similar_pairs = (
        union_all(*candidates)
        .withColumn(
            "shared", F.size(F.array_intersect("words_a", "words_b")).cast("long")
        )
        .withColumn("either", F.expr("size(words_a) + size(words_b) - shared"))
        .where(
            f"shared * {min_similarity.denominator} >= either * {min_similarity.numerator}"
        )
        .selectExpr("words_a", "words_b", "shared / either AS similarity")
    )
    return members.rows, similar_pairs


def _join_exploded(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Force a sort-merge join. Spark's size estimates ignore ``explode``, so an automatic broadcast is unsafe."""
    return lookup(left, right.hint("merge"), on, "inner")


def _filter_ordered_pairs(pairs: DataFrame) -> DataFrame:
    is_ordered = "if(size(words_a) = size(words_b), words_a < words_b, size(words_a) < size(words_b))"
    return pairs.where(is_ordered).select("words_a", "words_b").distinct()


def _find_short_set_candidates(sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Find pairs of sets that share a subset large enough to meet ``min_similarity``.

    A subset's hash is the XOR of its word hashes, so dropping a word takes one operation.
    """
    subsets = (
        sets.withColumn("hashes", F.expr("transform(words, word -> xxhash64(word))"))
        .withColumn(
            "whole", F.expr("aggregate(hashes, 0L, (rest, word) -> rest ^ word)")
        )
        .selectExpr(
            "words",
            """posexplode(array(
                   array(whole),
                   transform(hashes, a -> whole ^ a),
                   flatten(transform(hashes, (a, i) -> transform(slice(hashes, 1, i), b -> whole ^ a ^ b)))
               )) AS (dropped, rests)""",
        )
        # Maximum number of words the other set may drop, given the number dropped from this one.
        .withColumn(
            "spare",
            F.expr(
                f"{_floor_fraction_sql('size(words) - dropped', 1 / min_similarity - 1)} - dropped"
            ),
        )
        .where("spare >= 0")
        .selectExpr("words", "dropped", "int(spare) AS spare", "explode(rests) AS rest")
    )
    smaller_sets = subsets.where("spare >= dropped").selectExpr(
        "words AS words_a",
        "rest",
        f"explode(sequence(dropped, least(spare, {_MAX_DROPPED_WORDS}))) AS dropped_b",
    )
    larger_sets = subsets.selectExpr("words AS words_b", "rest", "dropped AS dropped_b")
    return _filter_ordered_pairs(
        _join_exploded(smaller_sets, larger_sets, ["rest", "dropped_b"])
    )


def _find_long_set_candidates(
    sets: DataFrame, min_similarity: Fraction, min_long_size: int, exact: bool = False
) -> DataFrame:
    """Find candidate pairs involving a long set, using prefix filtering and, unless ``exact``, MinHash bands."""
    sets_with_id = sets.selectExpr("words", "unhex(md5(to_json(words))) AS set_id")
    words = sets_with_id.selectExpr("set_id", "explode(words) AS word")
    hashes_per_band = max(1, int(log(_BAND_MATCH_PROBABILITY) / log(min_similarity)))
    bands_sql = f"""transform(sequence(1, {ceil(log(FALSE_NEGATIVE_RATE) / log(1 - min_similarity**hashes_per_band))}), band -> xxhash64(
        transform(sequence(1, {hashes_per_band}), n -> array_min(transform(words, word -> xxhash64(band, n, word))))))"""
    frequency_sorted_sets = stage(
        lookup(words, words.groupBy("word").count(), "word", "inner")
        .groupBy("set_id")
        .agg(F.expr("sort_array(collect_list(struct(count, word))).word AS words"))
        .withColumn("bands", F.expr("array(0L)" if exact else bands_sql))
    ).rows

    def explode_prefixes(side: str, prefix_fraction: Fraction) -> DataFrame:
        return frequency_sorted_sets.withColumn("band", F.explode("bands")).selectExpr(
            f"set_id AS set_{side}",
            f"size(words) AS size_{side}",
            "band",
            f"explode(slice(words, 1, int({_floor_fraction_sql('size(words)', prefix_fraction)}) + 1)) AS word",
        )

    smaller_sets = explode_prefixes("a", (1 - min_similarity) / (1 + min_similarity))
    larger_sets = explode_prefixes("b", 1 - min_similarity).where(
        f"size_b >= {min_long_size}"
    )
    pairs = (
        _join_exploded(smaller_sets, larger_sets, ["band", "word"])
        .where(
            f"set_a != set_b AND size_b BETWEEN size_a AND {_floor_fraction_sql('size_a', 1 / min_similarity)}"
        )
        .select("set_a", "set_b")
        .distinct()
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            sets_with_id.toDF(f"words_{side}", f"set_{side}"),
            f"set_{side}",
            "inner",
        )
    return _filter_ordered_pairs(pairs)


def _floor_fraction_sql(count_sql: str, fraction: Fraction) -> str:
    """Return SQL for ``floor(count_sql * fraction)``, using integer arithmetic so rounding errors drop no pairs."""
    return f"(bigint({count_sql}) * {fraction.numerator} DIV {fraction.denominator})"
