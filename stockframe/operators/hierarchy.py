"""Folder hierarchy operators: children, descendants, paths, display order and integrity checks.

Folders reference only their parent, and real data has deleted parents and cycles. Traversals use pointer
jumping: each pass multiplies the distance covered, so the number of passes is logarithmic in the
depth and no depth limit is needed. Operators take the output of ``build_folder_nodes``.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockframe.functions.links import FOLDER_LINK
from stockframe.operators.catalog import get_latest_per_href
from stockframe.operators.relational import lookup, number_rows
from stockframe.storage import stage

# Factor by which the traversal distance grows on each pass.
GROWTH = 5


class _TraversalField(NamedTuple):
    """A state column tracked during traversal, defined by two SQL expressions.

    ``start`` is the initial value for a single-folder path. ``extend`` is the value after appending
    ``up``, the path that starts at the next folder. The combined path covers at most ``reach`` folders.
    """

    start: str
    extend: str


# A path ends at a root (``top``) or at a link to a ``missing`` folder, which counts towards its length.
_TERMINAL_FIELDS = {
    "top": _TraversalField("href", "coalesce(up.top, top)"),
    "missing": _TraversalField(
        "string(NULL)", "coalesce(missing, if(up IS NULL, next, up.missing))"
    ),
    "length": _TraversalField(
        "1L", "length + coalesce(up.length, if(next IS NULL, 0, 1))"
    ),
}
_PATH_FIELDS = {
    "trail": _TraversalField(
        "array(struct(row_id, name))", "if(up IS NULL, trail, concat(up.trail, trail))"
    ),
}
# Cycle detection: a path that visits its minimum href twice has completed a cycle.
_CYCLE_FIELDS = {
    "lowest": _TraversalField("href", "least(lowest, up.lowest)"),
    "met_twice": _TraversalField(
        "false", "lowest = up.lowest OR if(lowest < up.lowest, met_twice, up.met_twice)"
    ),
    "circling": _TraversalField("false", "up.met_twice"),
}
_ANCESTOR_FIELDS = {
    "above": _TraversalField(
        "if(chosen, array(href), array())",
        "array_union(above, coalesce(up.above, array()))",
    ),
    "grew_at": _TraversalField(
        "0L", "if(array_size(array_except(up.above, above)) > 0, reach, grew_at)"
    ),
}


def build_folder_nodes(folders: DataFrame) -> DataFrame:
    """Return the latest record for each folder as ``href``, ``row_id``, ``name`` and ``parent_href``."""
    return stage(
        get_latest_per_href(folders, "name", F.col(FOLDER_LINK).alias("parent_href"))
    ).rows


def _traverse_ancestors(
    nodes: DataFrame, fields: Mapping[str, _TraversalField], go_on_if: str
) -> DataFrame:
    """Follow parent links from all folders in parallel while any path satisfies ``go_on_if``.

    Each path starts at ``href``. ``next`` is the next folder to visit, or null once the path has ended.
    """
    initial_exprs = [f"{field.start} AS {name}" for name, field in fields.items()]
    update_exprs = [f"{field.extend} AS {name}" for name, field in fields.items()]
    paths = nodes.selectExpr("href", "parent_href AS next", *initial_exprs)
    reach = 1
    previous_stage = None
    while True:
        jump_table = paths.selectExpr(
            "href AS next", f"struct(next, {', '.join(fields)}) AS up"
        )
        active_paths = paths.where("next IS NOT NULL")
        for factor in range(2, GROWTH + 1):
            joined = lookup(active_paths, jump_table, "next", spread_by="href")
            joined = joined.withColumn("reach", F.lit(reach * factor))
            active_paths = joined.selectExpr("href", "up.next AS next", *update_exprs)
        reach *= GROWTH
        current_stage = stage(
            active_paths.union(paths.where("next IS NULL")),
            unfinished=F.count_if(F.expr(go_on_if.format(reach=reach))),
        )
        if previous_stage:
            previous_stage.release()
        if not current_stage.totals["unfinished"]:
            return current_stage.rows
        paths = current_stage.rows
        previous_stage = current_stage


def get_child_folders(nodes: DataFrame, parent: str | None = None) -> DataFrame:
    """Return the direct children of ``parent``, or the root folders if it is None."""
    return nodes.where(F.col("parent_href").eqNullSafe(parent))


def summarize_folder_children(nodes: DataFrame) -> DataFrame:
    """Return each folder with its position among its siblings and its child count."""
    counts = nodes.groupBy(F.col("parent_href").alias("href")).agg(
        F.expr("count(*) AS child_count")
    )
    numbered = number_rows(nodes, "sibling_no", order="row_id", within="parent_href")
    return lookup(numbered, counts, "href").selectExpr(
        "href",
        "name",
        "parent_href",
        "sibling_no",
        "coalesce(child_count, 0) AS child_count",
    )


def _collect_ancestors(
    nodes: DataFrame, selected: DataFrame | None = None
) -> DataFrame:
    """List each ``folder_href``'s ancestors from itself upwards, optionally limited to ``selected`` folders."""
    if selected is None:
        flagged = nodes.withColumn("chosen", F.lit(True))
    else:
        flagged = lookup(
            nodes,
            selected.toDF("href").distinct().withColumn("chosen", F.lit(True)),
            "href",
        )
    # If any path had yet to reach a selected folder, one starting closer would have found it on the last jump.
    paths = _traverse_ancestors(flagged, _ANCESTOR_FIELDS, go_on_if="grew_at = {reach}")
    return paths.selectExpr("href AS folder_href", "above")


def get_subtree_members(nodes: DataFrame, subtree_roots: DataFrame) -> DataFrame:
    """Pair each href in ``subtree_roots`` (``ancestor_href``) with itself and its descendants (``folder_href``)."""
    return _collect_ancestors(nodes, subtree_roots).selectExpr(
        "explode(above) AS ancestor_href", "folder_href"
    )


def get_folder_descendants(nodes: DataFrame) -> DataFrame:
    """Return the transitive closure without self-pairs, with each pair's shortest distance as ``depth``."""
    pairs = _collect_ancestors(nodes).selectExpr(
        "folder_href", "posexplode(above) AS (depth, ancestor_href)"
    )
    return pairs.where("depth > 0").selectExpr(
        "ancestor_href", "folder_href AS descendant_href", "depth"
    )


def sum_from_root(forest: DataFrame, value_expr: str) -> DataFrame:
    """Sum ``value_expr`` over each ``href`` and its ancestors as ``total``. ``forest`` must be acyclic."""
    fields = {"total": _TraversalField(value_expr, "total + coalesce(up.total, 0)")}
    return _traverse_ancestors(forest, fields, go_on_if="next IS NOT NULL").select(
        "href", "total"
    )


def resolve_folder_roots(nodes: DataFrame, with_paths: bool = False) -> DataFrame:
    """Return the folders reachable from a root, with their ``root_href`` and ``depth``.

    ``with_paths`` adds ``name``, the full ``path`` and a ``sort_key`` that orders the forest.
    """
    fields = _TERMINAL_FIELDS
    columns = ["href", "top AS root_href", "int(length - 1) AS depth"]
    if with_paths:
        fields = _TERMINAL_FIELDS | _PATH_FIELDS
        columns += [
            "element_at(trail, -1).name AS name",
            "array_join(trail.name, '/', '') AS path",
            "trail.row_id AS sort_key",
        ]
    # Any unfinished acyclic path has an ancestor whose own path ended at exactly the current reach.
    paths = _traverse_ancestors(
        nodes, fields, go_on_if="next IS NULL AND length = {reach}"
    )
    return paths.where("next IS NULL AND missing IS NULL").selectExpr(*columns)


def build_folder_tree(nodes: DataFrame) -> DataFrame:
    """Build the tree for a folder picker. ``position`` is the pre-order index, with siblings in source order."""
    numbered = number_rows(
        resolve_folder_roots(nodes, with_paths=True), "position", order="sort_key"
    )
    return numbered.select("href", "name", "root_href", "depth", "path", "position")


def find_unreachable_folders(nodes: DataFrame) -> DataFrame:
    """Return the folders unreachable from any root, with the missing parent or cycle responsible.

    Once every non-terminating path has detected its cycle, their ``next`` pointers are exactly the
    cycle members, and the path from each member has visited the minimum href of its cycle.
    """
    fields = {
        "name": _TraversalField("name", "name"),
        **_TERMINAL_FIELDS,
        **_CYCLE_FIELDS,
    }
    paths = _traverse_ancestors(
        nodes, fields, go_on_if="next IS NOT NULL AND NOT circling"
    )
    orphans = paths.where("missing IS NOT NULL").selectExpr(
        "href",
        "name",
        "if(href = top, 'missing_parent', 'below_missing') AS fault",
        "missing AS cause_href",
    )
    non_terminating = paths.where("next IS NOT NULL")
    cycle_ids = non_terminating.selectExpr("href AS next", "lowest AS cause_href")
    cycle_members = non_terminating.selectExpr(
        "next AS href", "'in_cycle' AS fault"
    ).distinct()
    cyclic = lookup(
        lookup(non_terminating, cycle_ids, "next"), cycle_members, "href"
    ).selectExpr(
        "href", "name", "coalesce(fault, 'below_cycle') AS fault", "cause_href"
    )
    return orphans.unionByName(cyclic)
