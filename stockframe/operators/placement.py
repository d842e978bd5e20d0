"""Item placement in the folder hierarchy: folder assignment, folder exports and subtree rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockframe.functions import links
from stockframe.functions.barcodes import barcode_digits
from stockframe.functions.columns import ColumnOrName, or_default
from stockframe.functions.paths import safe_file_name
from stockframe.functions.prices import first_price
from stockframe.functions.times import export_label
from stockframe.operators.catalog import (
    in_stock,
    get_latest_per_href,
    with_variant_values,
)
from stockframe.operators.hierarchy import resolve_folder_roots, get_subtree_members
from stockframe.operators.relational import (
    Keys,
    to_key_list,
    last_per_key,
    lookup,
    measured,
    lookup_staged,
    number_rows,
)
from stockframe.operators.subtrees import (
    find_lowest_common_ancestors,
    count_covering_selections,
    build_folder_intervals,
    sum_subtrees,
)
from stockframe.storage import Stage, stage

_PARENT_JOIN_KEYS = ["run_ts", "parent"]


def _placement_columns() -> list[Column]:
    """Return columns for an item's own ``folder_href`` and the ``parent`` whose folder a variant inherits."""
    own_folder = F.when(~links.is_variant(), F.col(links.FOLDER_LINK))
    return [own_folder.alias("folder_href"), links.parent_href().alias("parent")]


def _inherit_parent_folder(
    rows: DataFrame, items: DataFrame, spread_by: str
) -> DataFrame:
    """Fill a null ``folder_href`` in ``rows`` from the ``parent`` item in the same run."""
    placements = items.selectExpr(
        "run_ts",
        f"{links.HREF} AS parent",
        "row_id",
        f"{links.FOLDER_LINK} AS parent_folder",
    )
    parents = (
        last_per_key(placements, _PARENT_JOIN_KEYS)
        .where("parent_folder IS NOT NULL")
        .drop("row_id")
    )
    return (
        lookup(rows, parents, _PARENT_JOIN_KEYS, spread_by=spread_by)
        .withColumn("folder_href", F.coalesce("folder_href", "parent_folder"))
        .drop("parent", "parent_folder")
    )


def with_folder(items: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return ``run_ts``, ``row_id``, ``columns`` and the resolved ``folder_href`` for every item."""
    rows = items.select("run_ts", "row_id", *columns, *_placement_columns())
    return _inherit_parent_folder(rows, items, spread_by="row_id")


def resolve_requested_folders(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the requests that reference an existing folder, each with an export ``label`` and ``file_name``."""
    matched = lookup(
        requests,
        nodes.selectExpr("href AS folder_href", "name"),
        "folder_href",
        "inner",
    )
    label = export_label(or_default("name", ""), "requested_at")
    labelled = matched.withColumns({"label": label, "file_name": safe_file_name(label)})
    return labelled.select(
        "request_id", "label", "file_name", "folder_href", "include_subfolders"
    )


def resolve_requested_subtrees(requests: DataFrame, nodes: DataFrame) -> Stage:
    """Expand each request to one row per covered ``folder_href``, and stage the result with size statistics."""
    resolved = resolve_requested_folders(requests, nodes)
    members = get_subtree_members(
        nodes, requests.where("include_subfolders").select("folder_href")
    )
    subtree_roots = resolved.where("include_subfolders").withColumnRenamed(
        "folder_href", "ancestor_href"
    )
    subtree_folders = lookup(members, subtree_roots, "ancestor_href", "inner").drop(
        "ancestor_href"
    )
    return measured(
        resolved.where("NOT include_subfolders").unionByName(subtree_folders)
    )


def join_covered_folders(
    items: DataFrame, folders: Stage, *columns: ColumnOrName
) -> DataFrame:
    """Join item ``columns`` to ``folders``, returning one row per item and matching folder row.

    Items are filtered by folder first, so the cost scales with the selection rather than the catalog.
    Variants inherit the folder of their product's latest row, so only products with at least one row
    in these folders are candidate parents.
    """
    placements = items.selectExpr(
        "run_ts",
        f"{links.HREF} AS parent",
        "row_id",
        f"{links.FOLDER_LINK} AS folder_href",
    )
    candidates = measured(
        lookup_staged(placements, folders, "folder_href", "left_semi").select(
            *_PARENT_JOIN_KEYS
        )
    )
    latest_placements = last_per_key(
        lookup_staged(placements, candidates, _PARENT_JOIN_KEYS, "left_semi"),
        _PARENT_JOIN_KEYS,
    )
    parents = measured(
        lookup_staged(latest_placements, folders, "folder_href", "left_semi").drop(
            "row_id"
        )
    )
    rows = items.select("run_ts", "row_id", *columns, *_placement_columns())
    variants = lookup_staged(
        rows.drop("folder_href"), parents, _PARENT_JOIN_KEYS, "inner"
    )
    return lookup_staged(
        rows.unionByName(variants).drop("parent"), folders, "folder_href", "inner"
    )


def get_items_in_folders(
    items: DataFrame, nodes: DataFrame, requests: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Return ``columns`` for the items in each requested folder or subtree, one row per item and request."""
    return join_covered_folders(
        items, resolve_requested_subtrees(requests, nodes), *columns
    )


def compute_request_coverage(
    items: DataFrame, nodes: DataFrame, requests: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Return ``with_folder`` output plus the number of ``requests`` covering each item.

    A count of 0 means a stocktake would miss the item. Each item appears once, so unlike
    ``get_items_in_folders`` the cost does not grow with request overlap.
    """
    counts = stage(
        count_covering_selections(build_folder_intervals(nodes), requests).where(
            "covered_by > 0"
        )
    )
    coverage = lookup(
        with_folder(items, *columns), counts.rows, "folder_href", spread_by="row_id"
    )
    return coverage.withColumn("requests", F.expr("coalesce(covered_by, 0)")).drop(
        "covered_by"
    )


def barcode_columns() -> list[Column]:
    """Return the ``code``, ``name`` and ``barcode`` columns of a barcode list."""
    return [
        *(or_default(name, "").alias(name) for name in ("code", "name")),
        barcode_digits().alias("barcode"),
    ]


def build_barcode_lists(
    items: DataFrame, folders: Stage, with_stock: bool = False
) -> DataFrame:
    """List item codes, names and barcodes for the ``folders`` from ``resolve_requested_subtrees``.

    ``with_stock`` keeps only in-stock items and adds ``stock``, for stocktaking.
    """
    folder_items = join_covered_folders(items, folders, *barcode_columns(), "stock")
    columns = ["request_id", "label", "file_name", "row_id", "code", "name", "barcode"]
    return (
        in_stock(folder_items).select(*columns, "stock")
        if with_stock
        else folder_items.select(*columns)
    )


def cluster_by_category(
    rows: DataFrame, key: str = "category", within: Keys = ()
) -> DataFrame:
    """Add a ``line_no`` that groups rows by ``key``, ordering groups by first occurrence and rows by ``row_id``."""
    group_key = F.struct(*to_key_list(within), key).alias("_group")
    group_starts = rows.groupBy(group_key).agg(F.expr("min(row_id) AS _start"))
    joined = lookup(rows.select("*", group_key), group_starts, "_group", "inner").drop(
        "_group"
    )
    return number_rows(
        joined, "line_no", order=["_start", "row_id"], within=within
    ).drop("_start")


def build_category_lists(
    items: DataFrame, folders: Stage, details: DataFrame
) -> DataFrame:
    """List the in-stock items directly in each requested folder, grouped by the item's own path.

    ``folders`` is the output of ``resolve_requested_folders``, staged with ``measured``.
    """
    folder_items = join_covered_folders(
        items,
        folders,
        "id",
        "stock",
        or_default("path_name", "Unknown").alias("category"),
        or_default("name", "No Name").alias("name"),
        or_default("code", "No Code").alias("code"),
        first_price().alias("price"),
    )
    in_stock_items = stage(in_stock(folder_items)).rows
    numbered = cluster_by_category(in_stock_items, within="request_id")
    return with_variant_values(numbered, details, only=in_stock_items).select(
        "request_id",
        "label",
        "file_name",
        "line_no",
        "row_id",
        "category",
        "name",
        "variant_values",
        "code",
        "price",
        "stock",
    )


def root_file_name(href: ColumnOrName) -> Column:
    """Return a sanitized file name that is unique to each root folder."""
    return F.concat_ws("_", safe_file_name(links.href_id(href)), F.md5(href))


def with_root_folder(items: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return every item with its root folder and depth, both null for unplaced items.

    ``file_name`` is the ``root_file_name``, or ``unplaced`` if the item has no root.
    """
    roots = resolve_folder_roots(nodes).withColumn(
        "file_name", root_file_name("root_href")
    )
    placements = with_folder(items, "code", "name")
    return (
        lookup(
            placements,
            roots.withColumnRenamed("href", "folder_href"),
            "folder_href",
            spread_by="row_id",
        )
        .fillna({"code": "", "name": "", "file_name": "unplaced"})
        .select(
            "row_id", "code", "name", "folder_href", "root_href", "depth", "file_name"
        )
    )


def folder_stock_rollup(items: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each folder's direct item count and its subtree's item and stock totals for one run.

    Items are pre-aggregated by folder, and variants by product, before any join.
    """
    partial_totals = (
        get_latest_per_href(items, "run_ts", "stock", *_placement_columns())
        .groupBy("run_ts", "folder_href", "parent")
        .agg(
            F.expr("count(*) AS item_count"),
            F.expr("count_if(stock > 0) AS in_stock"),
            F.expr("sum(stock) AS stock"),
        )
    )
    folder_totals = stage(
        _inherit_parent_folder(partial_totals, items, spread_by="folder_href")
        .groupBy("folder_href")
        .agg(
            F.expr("sum(item_count) AS subtree_items"),
            F.expr("sum(in_stock) AS subtree_in_stock"),
            F.expr("sum(stock) AS subtree_stock"),
        )
    ).rows
    folders = nodes.selectExpr("href AS folder_href")
    direct_counts = folder_totals.selectExpr(
        "folder_href", "subtree_items AS own_items"
    )
    return (
        folders.join(direct_counts, "folder_href", "left")
        .join(
            sum_subtrees(build_folder_intervals(nodes), folder_totals),
            "folder_href",
            "left",
        )
        .fillna(0)
    )


def folder_change_rollup(two_runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Roll up new, disappeared and changed items per subtree, from ``runs.filter_last_two_runs`` output."""
    changes = (
        two_runs.select(
            links.HREF, "run_ts", "row_id", "is_newest", "stock", *_placement_columns()
        )
        .where("href IS NOT NULL")
        .groupBy("href")
        .agg(
            F.expr(
                "max_by(struct(run_ts, folder_href, parent), struct(run_ts, row_id)) AS last"
            ),
            F.expr(
                "max_by(coalesce(stock, 0), if(is_newest, NULL, row_id)) AS old_stock"
            ),
            F.expr(
                "max_by(coalesce(stock, 0), if(is_newest, row_id, NULL)) AS new_stock"
            ),
        )
        .where("old_stock IS DISTINCT FROM new_stock")
        .select("href", "last.*", "old_stock", "new_stock")
    )
    changes_with_folder = _inherit_parent_folder(changes, two_runs, spread_by="href")
    folder_totals = changes_with_folder.groupBy("folder_href").agg(
        F.expr("count_if(old_stock IS NULL) AS new_items"),
        F.expr("count_if(new_stock IS NULL) AS disappeared_items"),
        F.expr("count_if(old_stock != new_stock) AS changed_items"),
        F.expr("sum(coalesce(new_stock, 0) - coalesce(old_stock, 0)) AS stock_delta"),
    )
    return sum_subtrees(build_folder_intervals(nodes), folder_totals)


def compute_folder_transfers(two_runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Aggregate item moves into, out of and within each subtree, from ``runs.filter_last_two_runs`` output.

    Only items present in both runs count, using their latest stock; variants move with their product. Each move is
    added at its source and destination and subtracted at their lowest common ancestor, so its cost is independent
    of folder depth. Subtrees with no moves are omitted.
    """
    transfers = stage(
        with_folder(two_runs, links.HREF, "is_newest", "stock")
        .where("href IS NOT NULL")
        .groupBy("href")
        .agg(
            F.expr("max_by(struct(folder_href), if(is_newest, NULL, row_id)) AS old"),
            F.expr(
                "max_by(struct(folder_href, stock), if(is_newest, row_id, NULL)) AS new"
            ),
        )
        .where(
            "old IS NOT NULL AND new IS NOT NULL AND old.folder_href IS DISTINCT FROM new.folder_href"
        )
        .groupBy(
            F.expr("old.folder_href AS href_a"), F.expr("new.folder_href AS href_b")
        )
        .agg(
            F.expr("count(*) AS moves"), F.expr("sum(coalesce(new.stock, 0)) AS stock")
        )
    ).rows
    intervals = build_folder_intervals(nodes)
    metrics = ["moved_in", "moved_out", "moved_within", "stock_in", "stock_out"]
    deltas = transfers.join(
        find_lowest_common_ancestors(intervals, nodes, transfers),
        ["href_a", "href_b"],
        "left",
    ).selectExpr(
        f"""stack(3, href_b, moves, 0L, 0L, stock, 0D,
                     href_a, 0L, moves, 0L, 0D, stock,
                     common_href, -moves, -moves, moves, -stock, -stock) AS (folder_href, {', '.join(metrics)})"""
    )
    folder_totals = deltas.groupBy("folder_href").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    # Reset stock to zero where no item crossed the subtree boundary: offsetting deltas can leave floating-point error.
    corrected_stock = {
        f"stock_{direction}": F.expr(f"if(moved_{direction} = 0, 0, stock_{direction})")
        for direction in ("in", "out")
    }
    return sum_subtrees(intervals, folder_totals).withColumns(corrected_stock)


def stale_paths(items: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the items in one run whose stored path does not match the folder tree."""
    placements = get_latest_per_href(
        items, "code", "path_name", *_placement_columns()
    ).where("folder_href IS NOT NULL")
    paths = resolve_folder_roots(nodes, with_paths=True).select("href", "path")
    folders = nodes.join(paths, "href", "left").selectExpr(
        "href AS folder_href", "path AS tree_path", "true AS known"
    )
    problem = """CASE WHEN known IS NULL THEN 'unknown_folder'
                      WHEN tree_path IS NULL THEN 'unreachable_folder'
                      WHEN path_name IS NULL THEN 'no_path'
                      WHEN path_name != tree_path THEN 'differs' END AS problem"""
    return (
        lookup(placements, folders, "folder_href")
        .selectExpr("href", "code", "path_name", "tree_path", problem)
        .where("problem IS NOT NULL")
    )
