"""Detect likely duplicate items by name similarity or by shared codes and barcodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockframe.functions.barcodes import ean13_values, is_ean13_shaped
from stockframe.functions.words import distinct_words
from stockframe.operators.catalog import get_latest_per_id
from stockframe.operators.components import connected_components
from stockframe.operators.relational import lookup
from stockframe.operators.similarity import group_similar_sets, find_similar_sets


def find_similar_product_names(
    items: DataFrame, threshold: float = 0.8, exact: bool = False
) -> DataFrame:
    """Return all pairs of products in one run whose names share at least ``threshold`` of their words.

    Unless ``exact`` is set, a pair of very long names may be missed in rare cases.
    """
    return find_similar_sets(_tokenize_names(items), threshold, exact)


def group_similar_names(
    items: DataFrame, threshold: float = 0.8, exact: bool = True
) -> DataFrame:
    """Like ``find_similar_product_names``, but one row per product, which stays small if thousands share a name."""
    return group_similar_sets(_tokenize_names(items), threshold, exact)


def _tokenize_names(items: DataFrame) -> DataFrame:
    products = get_latest_per_id(items, "meta.type", "name").where("type = 'product'")
    return products.select("id", distinct_words("name").alias("words"))


def cluster_duplicate_items(items: DataFrame) -> DataFrame:
    """Cluster one run's items that are linked, directly or transitively, by shared codes or EAN-13 values.

    Each item is linked only to the minimum id with the same value. This gives the same connected
    components as linking all pairs, with one edge per item and value.
    """
    latest_items = get_latest_per_id(
        items, "code", F.filter(ean13_values(), is_ean13_shaped).alias("eans")
    )
    match_keys = latest_items.selectExpr(
        "id",
        "posexplode(array_prepend(coalesce(eans, array()), code)) AS (place, value)",
    )
    match_keys = match_keys.where("value != ''").selectExpr(
        "id", "place = 0 AS is_code", "value"
    )
    shared_keys = (
        match_keys.groupBy("is_code", "value")
        .agg(F.expr("min(id) AS hub"), F.expr("max(id) AS other"))
        .where("hub != other")
    )
    edges = lookup(match_keys, shared_keys, ["is_code", "value"], "inner").select(
        "id", "hub"
    )
    members = connected_components(edges).toDF("id", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.expr("count(*) AS cluster_size")
    )
    clustered = lookup(members, cluster_sizes, "cluster_id", "inner")
    return latest_items.join(clustered, "id").select(
        "id", "code", "cluster_id", "cluster_size"
    )
