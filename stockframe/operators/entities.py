"""Operators for raw JSON documents of any entity type, with no predefined schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from stockframe.functions.json import (
    is_json_object,
    json_type,
    evaluate_once,
    parse_object,
    string_at,
    typed_value,
    parse_strict_map,
)
from stockframe.operators.relational import last_per_key, lookup
from stockframe.storage import stage

# Entity types exposed by the API, spelled as in its URLs.
ENTITY_TYPES = (
    "product",
    "productfolder",
    "assortment",
    "variant",
    "customerorder",
    "demand",
    "salesreturn",
    "invoiceout",
    "paymentin",
    "purchaseorder",
    "supply",
    "purchasereturn",
    "invoicein",
    "paymentout",
    "organization",
    "counterparty",
    "store",
    "project",
    "employee",
)

_FILTER_TYPES = {
    bool: BooleanType(),
    int: LongType(),
    float: DoubleType(),
    str: StringType(),
}

_VALUES = "from_json(doc, 'map<string, variant>')"


def require_registered(entity_types: Iterable[str]) -> None:
    unknown = sorted(set(entity_types) - set(ENTITY_TYPES))
    if unknown:
        raise ValueError(f"Unregistered entity types: {', '.join(unknown)}")


def get_valid_documents(docs: DataFrame) -> DataFrame:
    """Return the documents that are well-formed JSON objects, deduplicated by ``doc_id``."""
    return docs.where(is_json_object("doc")).dropDuplicates(["doc_id"])


def scan_entity(
    docs: DataFrame,
    entity_type: str,
    schema: StructType | str,
    filters: Mapping[str, Any] | None = None,
    paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return ``doc_id`` and the ``schema`` fields for documents of one type that match the equality ``filters``.

    Each field is read from the key of the same name, or from its dotted path in ``paths``.
    Values that do not match the field's type become null.
    """
    require_registered([entity_type])
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    entity_docs = docs.where(F.col("entity_type") == entity_type)
    matching = entity_docs.withColumn(
        "parsed", evaluate_once(parse_object("doc"))
    ).where("parsed IS NOT NULL")
    for path, expected in (filters or {}).items():
        actual = typed_value("parsed", f"$.{path}", _FILTER_TYPES[type(expected)])
        matching = matching.where(actual == expected)
    paths = {**{name: name for name in fields.names}, **(paths or {})}
    columns = [
        typed_value("parsed", f"$.{paths[field.name]}", field.dataType).alias(
            field.name
        )
        for field in fields
    ]
    return matching.select("doc_id", *columns).dropDuplicates(["doc_id"])


def with_fields(documents: DataFrame) -> DataFrame:
    """Add each document's top-level ``fields``, ``texts`` and ``json_types`` as parallel arrays.

    All three are null if the document is not a well-formed JSON object. ``texts`` holds strings unquoted and
    other values as JSON. It comes from a second parse, which is faster than serializing variants and preserves
    nested key order. That parse would round fractional numbers, so those are serialized from the variant.
    """
    values = F.map_values("members")
    texts = F.map_values(
        F.when(F.isnotnull("members"), F.from_json("doc", "map<string, string>"))
    )
    parsed = documents.withColumn("members", evaluate_once(parse_strict_map("doc")))
    typed = parsed.withColumn(
        "json_types", evaluate_once(F.transform(values, json_type))
    )

    def restore_precision(text: Column, index: Column) -> Column:
        is_fraction = (F.col("json_types")[index] == "number") & text.contains(".")
        return F.when(is_fraction, F.to_json(values[index])).otherwise(text)

    return typed.withColumns(
        {
            "fields": F.map_keys("members"),
            "texts": F.transform(texts, restore_precision),
        }
    ).drop("members")


def explode_entity_cells(documents: DataFrame) -> DataFrame:
    """Explode ``with_fields`` output to one row per document and non-null field. Nested values stay JSON text."""
    return (
        explode_raw_cells(documents)
        .where("text IS NOT NULL")
        .selectExpr(
            "entity_type",
            "doc_id",
            "field",
            "if(json_type IN ('string', 'boolean'), text, NULL) AS text_value",
            "if(json_type = 'number', double(text), NULL) AS number_value",
            "if(json_type IN ('object', 'array'), text, NULL) AS json_value",
        )
    )


def profile_keys(documents: DataFrame) -> DataFrame:
    """Return the count, share and fetch time range of valid documents per entity type, key and JSON type."""
    key_stats = stage(
        documents.selectExpr(
            "entity_type",
            "fetched_at",
            f"posexplode_outer({_VALUES}) AS (key_no, field, value)",
        )
        .withColumn("json_type", json_type("value"))
        .groupBy("entity_type", "field", "json_type")
        .agg(
            F.expr("count(*) AS docs"),
            F.expr("count_if(coalesce(key_no, 0) = 0) AS docs_opened"),
            F.expr("min(fetched_at) AS first_fetched"),
            F.expr("max(fetched_at) AS last_fetched"),
        )
    ).rows
    totals = key_stats.groupBy("entity_type").agg(
        F.expr("sum(docs_opened) AS all_docs")
    )
    return lookup(
        key_stats.where("field IS NOT NULL"), totals, "entity_type"
    ).selectExpr(
        "entity_type",
        "field",
        "json_type",
        "docs",
        "docs / all_docs AS share",
        "first_fetched",
        "last_fetched",
    )


def explode_raw_cells(documents: DataFrame) -> DataFrame:
    """Explode ``with_fields`` output to one row per document and key, with the value's ``text`` and ``json_type``."""
    entries = (
        "inline(arrays_zip(fields, texts, json_types)) AS (field, text, json_type)"
    )
    return documents.selectExpr("entity_type", "doc_id", entries)


def build_key_dictionary(documents: DataFrame) -> DataFrame:
    """Count ``docs`` and infer a lossless ``column_type`` for each entity type and ``field``."""
    number_text = "if(json_type = 'number', text, NULL)"
    per_key = explode_raw_cells(documents).groupBy("entity_type", "field")
    key_stats = per_key.agg(
        F.expr("count(*) AS docs"),
        F.expr("collect_set(nullif(json_type, 'null')) AS kinds"),
        F.expr(f"any(contains({number_text}, 'E')) AS has_exponent"),
        F.expr(f"max(length(substring_index({number_text}, '.', 1))) AS digits"),
        F.expr(
            f"max(if(contains({number_text}, '.'), length(substring_index(text, '.', -1)), 0)) AS decimals"
        ),
    )
    column_type = """CASE WHEN kinds = array('boolean') THEN 'boolean'
                          WHEN kinds = array('string') THEN 'string'
                          WHEN kinds != array('number') OR has_exponent OR digits + decimals > 38 THEN 'json'
                          WHEN decimals = 0 AND digits <= 18 THEN 'bigint'
                          ELSE concat('decimal(38, ', decimals, ')') END AS column_type"""
    return key_stats.selectExpr("entity_type", "field", "docs", column_type)


def get_most_common_keys(
    key_dictionary: DataFrame, top_n: int
) -> dict[str, dict[str, str]]:
    """Return the column types of each entity type's ``top_n`` keys in ``key_dictionary``, most frequent first."""
    rank = F.row_number().over(
        Window.partitionBy("entity_type").orderBy(F.desc("docs"), "field")
    )
    column_types: dict[str, dict[str, str]] = {}
    for row in sorted(
        key_dictionary.select(rank.alias("rank"), "*")
        .where(F.col("rank") <= top_n)
        .collect()
    ):
        column_types.setdefault(row.entity_type, {})[row.field] = row.column_type
    return column_types


def pivot_fields(documents: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot ``with_fields`` output to one row per document, with a column for each key in ``columns``.

    ``columns`` maps keys to their types from ``build_key_dictionary``. Numbers, booleans and strings keep
    their type and full precision. Other keys are returned as JSON text.

    Map lookups would scan the map once per column, whereas Spark's JSON parser fills every column in one
    pass. Values are therefore round-tripped through JSON, each prefixed with a one-letter type tag.
    """

    def build_cell_expr(position: int, column_type: str) -> str:
        text = f"substr(cells.c{position}, 2)"
        if column_type == "json":
            return f"if(startswith(cells.c{position}, 's'), to_json(cast({text} AS variant)), {text})"
        return f"cast({text} AS {column_type})"

    id_column = "doc_id"
    while id_column in columns:
        id_column = f"_{id_column}"
    tagged = F.expr(
        "map_from_arrays(fields, zip_with(json_types, texts, (kind, text) -> left(kind, 1) || text))"
    )
    named_schema = StructType([StructField(key, StringType()) for key in columns])
    positional_schema = StructType(
        [StructField(f"c{position}", StringType()) for position in range(len(columns))]
    )
    parsed = documents.select(
        "doc_id",
        evaluate_once(
            F.from_json(F.to_json(tagged), named_schema).cast(positional_schema)
        ).alias("cells"),
    )
    cell_exprs = (
        f"{build_cell_expr(position, dtype)} AS c{position}"
        for position, dtype in enumerate(columns.values())
    )
    return parsed.selectExpr("doc_id", *cell_exprs).toDF(id_column, *columns)


def audit_links(documents: DataFrame) -> DataFrame:
    """Count total and dangling links among valid documents, per entity type and key."""
    link = F.struct("field", string_at("value", "$.meta.href").alias("href"))
    self_href = F.when(F.col("field") == "meta", string_at("value", "$.href"))
    self_link = F.struct(F.expr("string(NULL) AS field"), self_href.alias("href"))
    # Pre-aggregate by target to avoid join skew: a few counterparties receive most of the links.
    link_counts = stage(
        documents.selectExpr("entity_type", f"explode({_VALUES}) AS (field, value)")
        .select("entity_type", F.inline(F.array(link, self_link)))
        .where("href IS NOT NULL")
        .groupBy("entity_type", "field", "href")
        .agg(F.expr("count(*) AS links"))
    ).rows
    known_hrefs = (
        link_counts.where("field IS NULL")
        .selectExpr("href", "true AS known")
        .distinct()
    )
    return (
        lookup(link_counts.where("field IS NOT NULL"), known_hrefs, "href")
        .groupBy("entity_type", "field")
        .agg(
            F.expr("sum(links) AS links"),
            F.expr("count(*) AS targets"),
            F.expr("sum(if(known, 0, links)) AS dangling_links"),
            F.expr("count_if(known IS NULL) AS dangling_targets"),
        )
    )


def identify_documents(docs: DataFrame) -> DataFrame:
    """Add ``id``, ``updated`` and ``name``, plus a ``reject_reason`` for documents without an id."""
    fields = {
        name: string_at("parsed", f"$.{name}") for name in ("id", "updated", "name")
    }
    reason = (
        "CASE WHEN parsed IS NULL THEN 'not_object' WHEN id IS NULL THEN 'no_id' END"
    )
    identified = docs.withColumn(
        "parsed", evaluate_once(parse_object("doc"))
    ).withColumns(fields)
    return identified.withColumn("reject_reason", F.expr(reason)).drop("parsed")


def latest_versions(identified: DataFrame) -> DataFrame:
    """Return the most recently updated version of each entity, regardless of fetch time."""
    return last_per_key(
        identified, ["entity_type", "id"], order=F.struct("updated", "doc_id")
    )
