"""Queries over the raw documents of all entity types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockframe.operators import entities, trade
from stockframe.operators.relational import split_rejects
from stockframe.sinks.parts import ManifestTable
from stockframe.sources.tables import read_table
from stockframe.storage import new_scratch_path


def scan_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read confirmed customer orders by scanning one entity type with a filter and a schema."""
    return entities.scan_entity(
        read_table(spark, data_dir, "entity_docs"),
        "customerorder",
        "id string, name string, moment timestamp_ntz, amount double, agent_href string",
        filters={"applicable": True},
        paths={"amount": "sum", "agent_href": "agent.meta.href"},
    )


def entity_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each entity type's schema and schema drift: its keys, their types and when they were first seen."""
    docs = read_table(spark, data_dir, "entity_docs")
    return entities.profile_keys(entities.get_valid_documents(docs))


def entity_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the dump's referential integrity, reporting dangling links by entity type and key."""
    docs = read_table(spark, data_dir, "entity_docs")
    return entities.audit_links(entities.get_valid_documents(docs))


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered, returned, invoiced and paid amounts for each confirmed customer or purchase order."""
    return trade.order_fulfilment(read_table(spark, data_dir, "entity_docs"))


def counterparty_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a daily ledger with a running balance per counterparty. Rejected postings are quarantined."""
    docs = read_table(spark, data_dir, "entity_docs")
    postings, rejects = split_rejects(trade.build_postings(docs))
    ManifestTable(spark, output_dir or new_scratch_path(spark, "ledger")).put(
        "unposted", rejects
    )
    return trade.counterparty_ledger(postings, docs)
