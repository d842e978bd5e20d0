"""Near-duplicate detection for embeddings using random-hyperplane LSH and a sorted sliding window.

Each pass sorts the vectors by a 64-bit signature (their signs on 64 random hyperplanes) and computes
the exact cosine similarity between each vector and the next ``window`` vectors. Similar vectors share
long signature prefixes, so each pass compares them with a known probability, and the edges from all
passes are unioned. That probability drops when unrelated vectors are also similar, as in most learned
embeddings, so the background similarity distribution is measured first to set the number of passes.

A window cannot hold all neighbours of a vector in a dense cluster (a group of near-duplicates larger
than the window), and at the cluster boundary it fills up with members that the vector does not match.
The passes therefore only locate dense clusters. A dense cluster and every vector close enough to match
one of its members form a region. Within a region, edge counts and connectivity for the cluster's
component are computed exactly, without materializing the edges. All other edges come from the passes,
including those between two bystanders: vectors in a region whose component has no dense cluster.

Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002).
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockframe.functions.columns import quoted_col
from stockframe.llm.expressions import num_blocks
from stockframe.llm.linking import components, union_components
from stockframe.llm.ragged import to_lists
from stockframe.llm.vectors import as_matrix, finite_vectors
from stockframe.operators.relational import lookup, number_rows, union_all
from stockframe.storage import stage, stage_result

WINDOW = 256
WINDOWS_PER_TASK = 16
# Every pass shuffles all vectors. Passes run in batches of this size, and only edges are kept between batches.
PASSES_AT_ONCE = 16
TILE_ROWS = 2048

_SIGNATURE_BITS = 64
_SAMPLE_BUCKET_ROWS = 256
_BYSTANDERS, _RIM = -1, 0


def estimate_num_passes(
    vectors: int,
    threshold: float,
    window: int,
    recall: float,
    background_histogram: Mapping[float, int] | None = None,
) -> int:
    """Estimate the passes needed to compare a pair exactly at ``threshold`` with probability ``recall``.

    A pair is compared if its common signature prefix is shared by only about ``window`` other vectors.
    ``background_histogram`` counts non-matching pairs by cosine similarity; by default they are assumed
    orthogonal. Anisotropic or tightly clustered vectors share more signature bits and need more passes.
    """
    cosines, pair_counts = zip(*sorted((background_histogram or {0.0: 1}).items()))
    prefix_lengths = np.linspace(0, _SIGNATURE_BITS, 16 * _SIGNATURE_BITS + 1)
    collisions = vectors * np.average(
        _collision_probability(np.array(cosines)) ** prefix_lengths[:, None],
        axis=1,
        weights=pair_counts,
    )
    pass_recall = _collision_probability(threshold) ** np.interp(
        -window, -collisions, prefix_lengths
    )
    return (
        1
        if pass_recall >= recall
        else math.ceil(math.log1p(-recall) / math.log1p(-pass_recall))
    )


def cluster_embeddings(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    *,
    window: int = WINDOW,
    recall: float = 0.99,
    passes: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the minimum id in its component) and ``kept``.

    Two vectors match if their double-precision cosine similarity is at least ``threshold``. ``passes``
    defaults to ``estimate_num_passes`` for the target ``recall``. Rows with a null id, a null or zero
    vector, or a null or non-finite element match nothing and are kept. Identical vectors match like any
    others. Rows with the same id are represented by their maximum vector and get the same result. Shorter
    vectors are zero-padded. Other columns are dropped, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "threshold must be in (0, 1], recall in (0, 1) and window positive."
        )
    is_nonzero = F.exists("vector", lambda x: x != 0)
    vectors = stage(
        finite_vectors(rows, id_col, vector_col).where(is_nonzero), vectors=F.count("*")
    )
    count = vectors.totals["vectors"]
    passes = passes or estimate_num_passes(
        count,
        threshold,
        window,
        recall,
        _background_cosine_histogram(vectors.rows, count, threshold),
    )
    batches = [
        range(passes)[start : start + PASSES_AT_ONCE]
        for start in range(0, passes, PASSES_AT_ONCE)
    ]
    batch_results = [
        stage_result(
            partial(_find_window_edges, vectors.rows, batch, threshold, window, seed)
        )
        for batch in batches
    ]
    edges = union_all(*(result.rows for result in batch_results))
    vertex_components = components(edges)

    sparse_edges = edges.where("NOT in_crowd").select("a", "b").distinct()
    cluster_vectors = vectors.rows.join(
        edges.where("in_crowd").selectExpr("a AS id"), "id", "left_semi"
    )
    dense_clusters = stage(
        cluster_vectors.join(vertex_components, "id"), members=F.count("*")
    )
    region_degrees = []
    if dense_clusters.totals["members"]:
        regions = _assign_cluster_regions(
            vectors.rows, count, dense_clusters.rows, vertex_components, threshold
        )
        region_links = stage(_links_in_regions(regions, threshold)).rows
        vertex_components = components(
            union_all(
                vertex_components.toDF("a", "b"),
                region_links.selectExpr("id AS a", "leader AS b"),
            )
        )
        for endpoint in ("a", "b"):
            assignments = regions.select("id", "region", "bystander").toDF(
                endpoint, f"{endpoint}_region", f"{endpoint}_bystander"
            )
            sparse_edges = lookup(sparse_edges, assignments, endpoint)
        sparse_edges = sparse_edges.where(
            "coalesce(a_region != b_region OR a_bystander AND b_bystander, true)"
        )
        region_degrees.append(region_links.select("id", "n_links"))
    degrees = (
        union_all(
            sparse_edges.selectExpr("explode(array(a, b)) AS id", "1L AS n_links"),
            *region_degrees,
        )
        .groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    clustered = lookup(
        rows.select(quoted_col(id_col).cast("long").alias("id")),
        vertex_components.join(degrees, "id"),
        "id",
    )
    return clustered.select(
        F.col("id").alias(id_col),
        F.expr("coalesce(n_links, 0) AS n_links"),
        F.expr("coalesce(component, id) AS component_id"),
        F.expr("coalesce(component = id, true) AS kept"),
    )


def _collision_probability(cosine: float | np.ndarray) -> np.ndarray:
    """Return the probability that two vectors fall on the same side of a random hyperplane."""
    return 1 - np.arccos(cosine) / np.pi


def _background_cosine_histogram(
    vectors: DataFrame, count: int, threshold: float
) -> dict[float, int]:
    """Hash the vectors into small buckets and count in-bucket pairs by cosine, rounded to two decimals.

    A vector with a match in such a small bucket usually belongs to a dense cluster, which needs no extra
    passes. It is counted only as a neighbour of unmatched vectors, because it still fills their windows.
    """

    def compute_histogram(bucket: pa.Table) -> pa.Table:
        normalized = _normalize_rows(bucket["vector"])
        cosines = normalized @ normalized.T
        np.fill_diagonal(cosines, -1)
        is_unmatched = cosines.max(axis=1) < threshold
        bins = np.rint(
            100 * cosines[is_unmatched[:, None] & ~np.eye(len(normalized), dtype=bool)]
        ).astype(np.int64)
        pair_counts = np.bincount(bins + 100)
        nonempty_bins = np.flatnonzero(pair_counts)
        return pa.table(
            {"cosine": (nonempty_bins - 100) / 100, "pairs": pair_counts[nonempty_bins]}
        )

    bucket_id = F.pmod(
        F.xxhash64("id"), max(1, math.ceil(count / _SAMPLE_BUCKET_ROWS))
    ).alias("lot")
    histograms = (
        vectors.select("vector", bucket_id)
        .groupBy("lot")
        .applyInArrow(compute_histogram, "cosine double, pairs long")
    )
    return dict(histograms.groupBy("cosine").sum("pairs").collect())


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = as_matrix(vectors, np.float64)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _find_window_edges(
    vectors: DataFrame, passes: range, threshold: float, window: int, seed: int
) -> DataFrame:
    """Return verified edges ``a`` < ``b``, or, if ``in_crowd``, a dense cluster member ``a`` and its root ``b``."""
    chunk_rows = window * WINDOWS_PER_TASK

    @F.arrow_udf("array<long>")
    def compute_signatures(batch: pa.Array) -> pa.Array:
        normalized = _normalize_rows(batch)
        hyperplanes = [
            np.random.default_rng([seed, pass_id]).standard_normal(
                (normalized.shape[1], _SIGNATURE_BITS)
            )
            for pass_id in passes
        ]
        signatures = np.hstack(
            [np.packbits(normalized @ normals > 0, axis=1) for normals in hyperplanes]
        )
        return _to_list_array(signatures.view(">i8").astype(np.int64))

    def find_chunk_edges(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("place")
        ids = chunk["id"].to_numpy()
        normalized = _normalize_rows(chunk["vector"])
        matches = []
        for start in range(0, min(len(ids), chunk_rows), window):
            adjacency = (
                normalized[start : start + window]
                @ normalized[start : start + 2 * window].T
                >= threshold
            )
            matches.append(np.argwhere(np.tril(np.triu(adjacency, 1), window)) + start)
        left, right = np.concatenate(matches).T
        is_high_degree = (
            np.bincount(np.append(left, right), minlength=len(ids)) > window // 16
        )
        is_internal = is_high_degree[left] & is_high_degree[right]
        labels = union_components(
            np.arange(len(ids)), left[is_internal], right[is_internal]
        )
        in_dense_cluster = np.bincount(labels)[labels] > window
        is_internal = is_internal & in_dense_cluster[left]
        cluster_members = np.flatnonzero(in_dense_cluster)
        min_ids, max_ids = np.sort(
            [ids[left[~is_internal]], ids[right[~is_internal]]], axis=0
        )
        return pa.table(
            {
                "a": np.append(min_ids, ids[cluster_members]),
                "b": np.append(max_ids, ids[labels[cluster_members]]),
                "in_crowd": np.repeat(
                    [False, True], [len(min_ids), len(cluster_members)]
                ),
            }
        )

    # Sort only the keys. Ties from duplicate vectors are broken differently in each pass and split across tasks.
    sort_keys = vectors.select(
        "id", F.posexplode(compute_signatures("vector")).alias("pass", "key")
    )
    sort_keys = sort_keys.withColumn(
        "tie", F.xxhash64("id", "pass", F.lit(passes.start))
    )
    positions = (
        number_rows(stage(sort_keys).rows, "place", ["key", "tie", "id"], within="pass")
        .groupBy("id")
        .agg(
            F.collect_list(F.struct("pass", F.expr("place - 1 AS place"))).alias(
                "places"
            )
        )
    )
    # Chunks overlap: the first window of each chunk is also appended to the previous chunk.
    chunk_ids_sql = f"array_distinct(array(place DIV {chunk_rows}, greatest(place - {window}, 0) DIV {chunk_rows}))"
    return (
        vectors.join(positions, "id")
        .select("id", "vector", F.inline("places"))
        .withColumn("stretch", F.explode(F.expr(chunk_ids_sql)))
        .groupBy("pass", "stretch")
        .applyInArrow(find_chunk_edges, "a long, b long, in_crowd boolean")
        .distinct()
    )


def _component_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Return the minimum index in each vertex's component, given a ``left`` by ``right`` adjacency matrix."""
    # One edge per row and column connects nearly all of a dense tile, so few pairs need to be materialized.
    rows = np.flatnonzero(adjacency.any(axis=1))
    columns = np.flatnonzero(adjacency.any(axis=0))
    labels = union_components(
        np.arange(num_vertices), left[rows], right[adjacency.argmax(axis=1)[rows]]
    )
    labels = union_components(
        labels, left[adjacency.argmax(axis=0)[columns]], right[columns]
    )
    rows, columns = np.nonzero(adjacency & (labels[left, None] != labels[right]))
    return union_components(labels, left[rows], right[columns])


def _assign_cluster_regions(
    vectors: DataFrame,
    count: int,
    crowds: DataFrame,
    vertex_components: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return the vectors in and around the dense clusters, each with its ``region`` and its ``core``, if any.

    By the triangle inequality, any vector that matches a cluster member is within the cluster radius plus
    the threshold angle of the centroid. Clusters with the same vector in range share a region, so no pair
    is in two regions. A cluster's core is its members within half the threshold angle of the centroid. A
    ``bystander`` is in range of a cluster, but its own component contains no dense cluster.
    """

    def dot(left: str, right: str) -> Column:
        return F.aggregate(
            F.zip_with(left, right, lambda x, y: F.coalesce(x * y, F.lit(0))),
            F.lit(0.0),
            F.try_add,
        )

    threshold_angle = math.acos(threshold)
    normalize_udf = F.arrow_udf(
        lambda batch: _to_list_array(_normalize_rows(batch)), "array<double>"
    )
    members = stage(
        crowds.select("component", "id", normalize_udf("vector").alias("unit"))
    ).rows
    # If the members sum to zero, the centroid stays zero. It is then orthogonal to every vector, so all are in range.
    centroids = stage(
        members.select("component", F.posexplode("unit"))
        .groupBy("component", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("component")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "totals"
            ),
            F.expr("sqrt(sum(total * total)) AS norm"),
        )
        .selectExpr(
            "component",
            "transform(totals, total -> coalesce(try_divide(total, norm), 0D)) AS centre",
        )
    ).rows
    members = lookup(members, centroids, "component").select(
        "component", "id", dot("unit", "centre").alias("cosine")
    )
    members = stage(members).rows
    # The tolerances prevent rounding errors from excluding a vector.
    radius = F.acos(F.greatest(F.min("cosine") - 1e-9, F.lit(-1.0)))
    min_cosine = F.cos(F.least(radius + threshold_angle, F.lit(math.pi))) - 1e-9
    search_bounds = members.groupBy("component").agg(
        F.min("id").alias("id"), min_cosine.alias("reach")
    )
    search_bounds = stage(
        search_bounds.join(centroids, "component"), crowds=F.count("*")
    )
    neighbour_edges = stage(
        _find_centre_neighbours(
            vectors, count, search_bounds.rows, search_bounds.totals["crowds"]
        )
    ).rows
    cores = members.where(
        F.col("cosine") > math.cos(threshold_angle / 2) + 1e-9
    ).selectExpr("id", "component AS core")
    connected_ids = lookup(
        vertex_components, centroids, "component", "left_semi"
    ).selectExpr("id", "false AS bystander")
    region_vectors = vectors.join(
        components(neighbour_edges).toDF("id", "region"), "id"
    ).join(cores, "id", "left")
    return stage(
        region_vectors.join(connected_ids, "id", "left").fillna({"bystander": True})
    ).rows


def _find_centre_neighbours(
    vectors: DataFrame, count: int, centroids: DataFrame, crowds: int
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting each centroid's ``id`` to vectors with cosine at least its ``reach``."""

    def compare_tiles(vector_tile: pa.Table, centroid_tile: pa.Table) -> pa.Table:
        if not (vector_tile.num_rows and centroid_tile.num_rows):
            return pa.table(dict.fromkeys("ab", np.empty(0, np.int64)))
        normalized = _normalize_rows(vector_tile["vector"])
        centroid_matrix = as_matrix(centroid_tile["centre"], np.float64)
        dim = min(normalized.shape[1], centroid_matrix.shape[1])
        adjacency = (
            normalized[:, :dim] @ centroid_matrix[:, :dim].T
            >= centroid_tile["reach"].to_numpy()
        )
        ids = np.append(vector_tile["id"].to_numpy(), centroid_tile["id"].to_numpy())
        roots = _component_roots(
            adjacency, *np.split(np.arange(len(ids)), [len(normalized)]), len(ids)
        )
        has_edge = np.append(adjacency.any(axis=1), adjacency.any(axis=0))
        return pa.table({"a": ids[has_edge], "b": ids[roots[has_edge]]})

    def hash_to_tile(rows: int) -> Column:
        return F.pmod(F.xxhash64("id"), math.ceil(rows / TILE_ROWS)).cast("int")

    def explode_tiles(rows: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(math.ceil(rows / TILE_ROWS) - 1)))

    left = vectors.withColumn("left", hash_to_tile(count)).withColumn(
        "right", explode_tiles(crowds)
    )
    right = centroids.withColumn("left", explode_tiles(count)).withColumn(
        "right", hash_to_tile(crowds)
    )
    return (
        left.groupBy("left", "right")
        .cogroup(right.groupBy("left", "right"))
        .applyInArrow(compare_tiles, "a long, b long")
    )


def _links_in_regions(regions: DataFrame, threshold: float) -> DataFrame:
    """Return partial ``n_links`` counts that sum to each id's in-region degree, each with a connected ``leader``.

    All pairs in a core are known to match without comparison, and it is already one component. The rest of
    that component is the rim. Tiled matrix multiplication compares the rim with itself, and each core and
    the bystanders with every other part. The cost therefore scales with the size of the dense clusters,
    even when their regions cover the whole table.
    """

    def count_edges(key: tuple, tile_pair: pa.Table) -> pa.Table:
        ids = tile_pair["id"].to_numpy()
        normalized = _normalize_rows(tile_pair["vector"])
        tile_ids = tile_pair["tile"].to_numpy()
        left, right = (
            np.flatnonzero(tile_ids == tile_id.as_py()) for tile_id in key[1:]
        )
        adjacency = (normalized[left] @ normalized[right].T >= threshold) & (
            left[:, None] != right
        )
        degrees = np.zeros(len(normalized), np.int64)
        degrees[left], degrees[right] = adjacency.sum(axis=1), adjacency.sum(axis=0)
        root_ids = (
            ids[_component_roots(adjacency, left, right, len(ids))]
            if adjacency.any()
            else ids
        )
        return pa.table({"id": ids, "leader": root_ids, "n_links": degrees}).filter(
            degrees > 0
        )

    # Small cores other than the region's largest are treated as rim, so they can share tiles.
    largest_first = Window.partitionBy("region").orderBy(F.desc("count"), "core")
    cores = regions.where("core IS NOT NULL").groupBy("region", "core").count()
    cores = cores.withColumn("part", F.row_number().over(largest_first)).where(
        f"part = 1 OR count >= {TILE_ROWS}"
    )
    members = lookup(regions, cores.select("core", "part"), "core", spread_by="id")
    members = members.withColumn(
        "part", F.expr(f"coalesce(part, if(bystander, {_BYSTANDERS}, {_RIM}))")
    )
    parts = (
        members.groupBy("region", "part")
        .count()
        .withColumn("tiles", num_blocks(F.col("count"), TILE_ROWS))
    )
    region_window = Window.partitionBy("region")
    parts = parts.withColumns(
        {
            "first_tile": F.sum("tiles").over(region_window.orderBy("part"))
            - F.col("tiles"),
            "all_tiles": F.sum("tiles").over(region_window),
            "skipped": F.when(F.col("part") == _RIM, 0).otherwise(F.col("tiles")),
        }
    )
    members = lookup(members, stage(parts).rows, ["region", "part"])
    tile_degrees = (
        members.where("all_tiles > skipped")
        .withColumn("tile", F.expr("first_tile + pmod(xxhash64(id), tiles)"))
        .withColumn("other", F.explode(F.expr("sequence(0, all_tiles - skipped - 1)")))
        .withColumn("other", F.expr("if(other < first_tile, other, other + skipped)"))
        .selectExpr(
            "region",
            "least(tile, other) AS low",
            "greatest(tile, other) AS high",
            "id",
            "vector",
            "tile",
        )
        .groupBy("region", "low", "high")
        .applyInArrow(count_edges, "id long, leader long, n_links long")
        .groupBy("id", "leader")
        .agg(F.sum("n_links").alias("n_links"))
    )
    core_degrees = members.where(F.col("part") > _RIM).selectExpr(
        "id", "core AS leader", "count - 1 AS n_links"
    )
    return core_degrees.unionByName(tile_degrees)
