"""Exact Jaccard similarity self-join of documents on their word shingles.

Matching pairs (edges) come from ``signature_tree``. A single tree over the whole corpus would have
saturated bitmaps near its root, so three lossless steps first split the work into many small trees:

1. Prune documents with too many unique shingles to match anything, and deduplicate identical sets.
   Counting a fixed fraction of the hashes is enough to rule out most documents.
2. Count all shingles of the remaining documents for prefix filtering: two matching sets must share
   a shingle that is among the rarest few of each.
3. Map each prefix shingle to an anchor, the minimum id of the similarly sized documents containing it,
   and add each set to its anchors' trees. Banding by size keeps a long document that quotes thousands
   of short texts out of all their trees.

Shingles are compared as 64-bit hashes. Counts are aggregated before the shuffle and large trees are
split into tiles, so neither a common passage nor a large cluster of duplicates causes task skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockframe.functions.columns import unique_column_name, quoted_col
from stockframe.llm.expressions import num_blocks
from stockframe.llm.linking import components
from stockframe.llm.ragged import from_lists
from stockframe.llm.shingles import shingle_set
from stockframe.llm.signature_tree import find_tile_edges, find_candidate_tile_pairs
from stockframe.operators.relational import (
    lookup,
    number_rows,
    lookup_by_size,
    union_all,
)
from stockframe.storage import stage

_BYTES_PER_ID = 64


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose sets of ``words``-word shingles have Jaccard similarity of at least ``threshold``.

    Ids are integers. Text that is null or has no words yields an empty set and never matches, nor does
    a row with a null id. Text is never truncated. Rows with the same id are treated as one document,
    represented by the set with the minimum digest. Other columns are ignored, and empty input returns
    no rows. A tile holds ``tile_sets`` sets, or fewer if they would exceed ``tile_shingles``; these two
    settings bound task memory and do not affect the result.
    """

    id_col: str = "doc_id"
    text_col: str = "text"
    words: int = 5
    threshold: float = 0.8
    tile_sets: int = 512
    tile_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and self.words > 0):
            raise ValueError("threshold must be in (0, 1], and words positive.")

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct shingle sets, and the mapping from documents to sets.

        The first DataFrame has the representatives ``a`` < ``b`` and their ``similarity``. The second maps
        each id to its ``representative``: the minimum id with an identical set.
        """
        _, members, edges = self._join(docs, every_link=True)
        return edges.distinct(), members.select(
            F.col("id").alias(self.id_col), "representative"
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``component_id`` (the minimum id in its connected component)."""
        set_sizes, members, edges = self._join(docs, every_link=False)
        return lookup(set_sizes, _with_component(members, edges), "id").select(
            F.col("id").alias(self.id_col),
            F.col("size").alias("n_shingles"),
            F.col("component").alias("component_id"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping one row with the minimum id from each connected component."""
        _, members, edges = self._join(docs, every_link=False)
        join_key = unique_column_name("_id", docs)
        duplicate_ids = stage(
            _with_component(members, edges)
            .where("id != component OR copies > 1")
            .select(F.col("id").alias(join_key), F.expr("id = component AS stays")),
            ids=F.count("*"),
            repeated=F.count_if("stays"),
        )
        keyed_docs = docs.withColumn(join_key, self._id)
        size_bytes = duplicate_ids.totals["ids"] * _BYTES_PER_ID
        deduplicated = lookup_by_size(
            keyed_docs,
            duplicate_ids.rows.select(join_key),
            join_key,
            "left_anti",
            size_bytes,
        )
        if duplicate_ids.totals["repeated"]:
            repeated_id_rows = lookup_by_size(
                keyed_docs,
                duplicate_ids.rows.where("stays").select(join_key),
                join_key,
                "left_semi",
                size_bytes,
            )
            deduplicated = deduplicated.union(
                repeated_id_rows.dropDuplicates([join_key])
            )
        return deduplicated.drop(join_key)

    @property
    def _id(self) -> Column:
        return quoted_col(self.id_col).cast("long")

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _least_overlap(self) -> Column:
        """Return the minimum overlap that a set of ``size`` shingles must have with any matching set."""
        numerator, denominator = self._fraction.as_integer_ratio()
        return F.expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")

    def _join(
        self, docs: DataFrame, every_link: bool
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each row's set ``size``, each id's ``representative`` and ``copies``, and the edges."""
        texts = docs.select(
            self._id.alias("id"), quoted_col(self.text_col).alias("text")
        )
        set_sizes, members = self._screen(texts)
        sets = self._shared_shingles(texts, members)
        return (
            set_sizes,
            members.select("id", "representative", "copies"),
            self._links(sets, every_link),
        )

    def _screen(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's set ``size``, and each id's ``representative`` and ``may_link`` candidate flag."""
        # Sample 1.5x the unique-shingle fraction a matching set can have, so unrelated texts clearly exceed the limit.
        sample_fraction = 1.5 * (1 - self.threshold)
        sampled = stage(
            texts.select(
                "id", shingle_set("text", self.words, sample_fraction).alias("set")
            ).select("id", "set.*")
        )
        valid_rows = sampled.rows.where("id IS NOT NULL")
        unique_counts = (
            valid_rows.select("id", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("id").alias("id"), F.count("*").alias("holders"))
            .where("holders = 1")
            .groupBy("id")
            .agg(F.count("*").alias("private"))
        )
        is_candidate = (F.col("size") > 0) & (
            F.expr("all_sizes - coalesce(private, 0)") >= self._least_overlap()
        )
        documents = (
            valid_rows.groupBy("id")
            .agg(
                F.expr("min(struct(digest, size)) AS set"),
                F.expr("count(*) AS copies"),
                F.expr("sum(size) AS all_sizes"),
            )
            .select("id", "set.*", "copies", "all_sizes")
        )
        representatives = (
            documents.where("size > 0")
            .groupBy("digest")
            .agg(F.min("id").alias("representative"))
        )
        members = lookup(
            documents.join(unique_counts, "id", "left"), representatives, "digest"
        ).select(
            "id",
            "digest",
            "copies",
            F.expr("coalesce(representative, id) representative"),
            is_candidate.alias("may_link"),
        )
        set_sizes = stage(sampled.rows.select("id", "size")).rows
        members = stage(members).rows
        sampled.release()
        return set_sizes, members

    def _shared_shingles(self, texts: DataFrame, members: DataFrame) -> DataFrame:
        """Return each candidate set's ``id``, ``size`` and shared ``shingles``, sorted by ascending frequency."""
        candidates = members.where("may_link AND id = representative").select(
            "id", "digest"
        )
        full_sets = stage(
            lookup_by_size(
                texts, candidates, "id", "inner", candidates.count() * _BYTES_PER_ID
            )
            .select("id", "digest", shingle_set("text", self.words).alias("set"))
            .where("set.digest = digest")
            .select("id", "set.size", "set.shingles")
        )
        postings = full_sets.rows.select(
            "id", "size", F.explode("shingles").alias("shingle")
        )
        # Staging the counts gives them their own shuffle before the join, which lets Spark split skewed shingles.
        shared_counts = stage(postings.groupBy("shingle").count().where("count > 1"))
        sets = stage(
            postings.join(shared_counts.rows, "shingle")
            .groupBy("id", "size")
            .agg(
                F.sort_array(F.collect_list(F.struct("count", "shingle")))[
                    "shingle"
                ].alias("shingles")
            )
            .withColumn("shingles", F.array_distinct("shingles"))
            .where(F.size("shingles") >= self._least_overlap())
        )
        full_sets.release()
        shared_counts.release()
        return sets.rows

    def _plant_trees(self, sets: DataFrame) -> tuple[DataFrame, int]:
        """Return a row per (``tree``, set) with the tree's ``tiles`` and sets ``per_tile``, and the max tile count."""
        prefix = F.slice(
            "shingles", 1, (F.size("shingles") - self._least_overlap() + 1).cast("int")
        )
        # Two matching sets share the size band of the smaller set, whose size is at least their overlap.
        bands = F.sequence(
            *(
                F.floor(F.log2(size) / 3)
                for size in (self._least_overlap(), F.col("size"))
            )
        )
        prefixes = sets.select(
            "id",
            "size",
            F.explode(bands).alias("band"),
            F.explode(prefix).alias("shingle"),
        )
        anchors = prefixes.groupBy("shingle", "band").agg(
            F.min("id").alias("tree"), F.count("*").alias("holders")
        )
        leaves = lookup(
            prefixes, anchors.where("holders > 1"), ["shingle", "band"], "inner"
        )
        leaves = stage(leaves.select("tree", "id", "size").distinct()).rows
        sets_per_tile = F.expr(
            f"greatest(1, least({self.tile_sets}, {self.tile_shingles} DIV max(size)))"
        )
        trees = stage(
            leaves.groupBy("tree").agg(
                sets_per_tile.alias("per_tile"),
                num_blocks(F.count("*"), sets_per_tile).alias("tiles"),
            ),
            most_tiles=F.max("tiles"),
        )
        return (
            lookup(leaves, trees.rows, "tree", "inner"),
            trees.totals["most_tiles"] or 0,
        )

    def _links(self, sets: DataFrame, every_link: bool) -> DataFrame:
        leaves, max_tiles = self._plant_trees(sets)
        assignments = leaves.where("tiles = 1").selectExpr(
            "tree", "0L AS left", "0L AS right", "id", "id AS group"
        )
        if max_tiles <= 1:
            return self._walk(assignments, sets, every_link)

        multi_tile_leaves = leaves.where("tiles > 1")
        initial_edges = []
        tiled = _assign_tiles(
            multi_tile_leaves.withColumn("component", F.lit(None).cast("long"))
        )
        if not every_link:
            # Compare adjacent tiles to find dense clusters. Sorting by cluster then lets whole subtrees be pruned.
            adjacent_tiles = tiled.withColumn(
                "left", F.explode(F.expr("array(tile - 1, tile)"))
            )
            adjacent_tiles = adjacent_tiles.withColumn(
                "right", F.col("left") + 1
            ).where("left >= 0 AND right < tiles")
            initial_edges.append(
                self._walk(adjacent_tiles.select(assignments.columns), sets, every_link)
            )
            tiled = _assign_tiles(
                lookup(multi_tile_leaves, components(initial_edges[0]), "id")
            )
        tiled = stage(tiled.select("tree", "tile", "id", "group")).rows
        tile_pairs = find_candidate_tile_pairs(
            tiled.join(sets, "id"), max_tiles, self._fraction
        )
        exploded_pairs = tile_pairs.withColumn(
            "tile", F.explode(F.array_distinct(F.array("left", "right")))
        )
        assignments = assignments.unionByName(
            lookup(exploded_pairs, tiled, ["tree", "tile"], "inner").drop("tile")
        )
        return union_all(*initial_edges, self._walk(assignments, sets, every_link))

    def _walk(
        self, assignments: DataFrame, sets: DataFrame, every_link: bool
    ) -> DataFrame:
        """Find and stage the edges among the sets assigned to each tile pair."""
        threshold = self._fraction

        def find_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("size", "ascending"), ("id", "ascending")])
            ids = tile["id"].to_numpy()
            sizes = tile["size"].to_numpy()
            groups = None if every_link else tile["group"].to_numpy()
            a, b, overlap = find_tile_edges(
                *from_lists(tile["shingles"].combine_chunks()), sizes, threshold, groups
            )
            return pa.table(
                {
                    "a": ids[a],
                    "b": ids[b],
                    "similarity": overlap / (sizes[a] + sizes[b] - overlap),
                }
            )

        return stage(
            assignments.join(sets, "id")
            .groupBy("tree", "left", "right")
            .applyInArrow(find_edges, "a long, b long, similarity double")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "similarity")
        ).rows


def _assign_tiles(leaves: DataFrame) -> DataFrame:
    """Add ``tile`` and ``group`` columns, ordering each tree's sets by known ``component`` and then by size."""
    numbered = number_rows(leaves, "place", ["component", "size", "id"], within="tree")
    return numbered.withColumns(
        {
            "tile": F.expr("(place - 1) DIV per_tile"),
            "group": F.coalesce("component", "id"),
        }
    )


def _with_component(members: DataFrame, edges: DataFrame) -> DataFrame:
    set_components = components(edges).withColumnRenamed("id", "representative")
    return lookup(members, set_components, "representative").withColumn(
        "component", F.coalesce("component", "representative")
    )
