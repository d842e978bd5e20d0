"""Order fulfilment and counterparty balances, derived from the trade documents in the raw dump."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, TimestampNTZType

from stockframe.functions.columns import decode
from stockframe.functions.json import (
    evaluate_once,
    parse_object,
    string_at,
    typed_value,
)
from stockframe.functions.links import href_id
from stockframe.operators.entities import latest_versions
from stockframe.operators.relational import lookup
from stockframe.storage import stage

ORDER_TYPES = ("customerorder", "purchaseorder")

# Maps each document type downstream of an order to (total it contributes to, link key, linked entity type).
DOWNSTREAM_DOCUMENTS = {
    "demand": ("delivered", "customerOrder", "customerorder"),
    "salesreturn": ("returned", "demand", "demand"),
    "invoiceout": ("invoiced", "customerOrder", "customerorder"),
    "paymentin": ("paid", "invoiceOut", "invoiceout"),
    "supply": ("delivered", "purchaseOrder", "purchaseorder"),
    "purchasereturn": ("returned", "supply", "supply"),
    "invoicein": ("invoiced", "purchaseOrder", "purchaseorder"),
    "paymentout": ("paid", "invoiceIn", "invoicein"),
}
_TOTALS = ("delivered", "returned", "invoiced", "paid")

# Debits increase a counterparty's outstanding balance; credits decrease it.
DEBIT_TYPES = ("demand", "purchasereturn", "paymentout")
CREDIT_TYPES = ("supply", "salesreturn", "paymentin")


def _get_latest_entities(
    docs: DataFrame, entity_types: tuple[str, ...], **fields: Column
) -> DataFrame:
    """Return the latest version of each entity of the given types, with ``confirmed``, ``amount`` and ``fields``.

    The values are extracted from ``parsed`` before deduplication to avoid shuffling whole documents.
    """
    columns = {
        "id": string_at("parsed", "$.id"),
        "updated": string_at("parsed", "$.updated"),
        "confirmed": typed_value("parsed", "$.applicable", BooleanType()),
        "amount": typed_value("parsed", "$.sum", DoubleType()),
        **fields,
    }
    parsed = docs.where(F.col("entity_type").isin(*entity_types)).withColumn(
        "parsed", evaluate_once(parse_object("doc"))
    )
    projected = parsed.withColumns(columns).select("entity_type", "doc_id", *columns)
    return stage(latest_versions(projected)).rows


def order_fulfilment(docs: DataFrame) -> DataFrame:
    """Return the delivered, returned, invoiced and paid amounts for each confirmed order.

    Returns link to an order through their delivery, and payments through their invoice. Unconfirmed
    documents and broken link chains are excluded. Amounts are pre-aggregated before each join, so an order
    with many documents does not cause skew.
    """
    target_href = F.coalesce(
        *(
            F.when(
                F.col("entity_type") == name, string_at("parsed", f"$.{key}.meta.href")
            )
            for name, (_, key, _) in DOWNSTREAM_DOCUMENTS.items()
        )
    )
    confirmed = (
        _get_latest_entities(
            docs, (*ORDER_TYPES, *DOWNSTREAM_DOCUMENTS), target=href_id(target_href)
        )
        .where("confirmed")
        .fillna({"amount": 0.0})
    )
    total_name = decode(
        "entity_type",
        {name: total for name, (total, _, _) in DOWNSTREAM_DOCUMENTS.items()},
    )
    target_type = decode(
        "entity_type",
        {
            name: linked_type
            for name, (_, _, linked_type) in DOWNSTREAM_DOCUMENTS.items()
        },
    )
    amount_cols = {
        total: F.when(total_name == total, F.col("amount")).otherwise(0.0)
        for total in _TOTALS
    }
    sums = [F.sum(name).alias(name) for name in (*_TOTALS, "documents")]

    def aggregate_by_target(df: DataFrame) -> DataFrame:
        return df.groupBy(
            target_type.alias("entity_type"), F.col("target").alias("id")
        ).agg(*sums)

    downstream_docs = confirmed.where("target IS NOT NULL")
    direct = aggregate_by_target(
        downstream_docs.withColumns({**amount_cols, "documents": F.lit(1)})
    )
    indirect = aggregate_by_target(direct.join(downstream_docs, ["entity_type", "id"]))
    order_totals = direct.unionByName(indirect).groupBy("entity_type", "id").agg(*sums)
    orders = confirmed.where(F.col("entity_type").isin(*ORDER_TYPES)).select(
        "entity_type", "id", "amount"
    )
    return orders.join(order_totals, ["entity_type", "id"], "left").fillna(0)


def build_postings(docs: DataFrame) -> DataFrame:
    """Return confirmed shipments, supplies, returns and payments, with a ``reject_reason`` for invalid postings."""
    moment = typed_value("parsed", "$.moment", TimestampNTZType())
    agent = string_at("parsed", "$.agent.meta.href")
    reason = """CASE WHEN amount IS NULL THEN 'no_sum'
                     WHEN agent_href IS NULL THEN 'no_agent'
                     WHEN posting_date IS NULL THEN 'no_moment' END"""
    confirmed = _get_latest_entities(
        docs,
        DEBIT_TYPES + CREDIT_TYPES,
        agent_href=agent,
        posting_date=moment.cast("date"),
    ).where("confirmed")
    return confirmed.withColumn("reject_reason", F.expr(reason)).drop(
        "confirmed", "updated"
    )


def counterparty_ledger(postings: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each counterparty's daily debits and credits, and the closing ``balance`` it owes.

    Postings are aggregated by day first, so the window sees one row per day even for the busiest counterparty.
    """
    is_debit = F.col("entity_type").isin(*DEBIT_TYPES)
    daily_totals = postings.groupBy("agent_href", "posting_date").agg(
        F.count("*").alias("postings"),
        F.sum(F.when(is_debit, F.col("amount")).otherwise(0.0)).alias("debit"),
        F.sum(F.when(~is_debit, F.col("amount")).otherwise(0.0)).alias("credit"),
    )
    balance = F.expr("sum(debit - credit)").over(
        Window.partitionBy("agent_href").orderBy("posting_date")
    )
    names = _get_latest_entities(
        docs, ("counterparty",), agent_name=string_at("parsed", "$.name")
    ).select("id", "agent_name")
    ledger = lookup(
        daily_totals.withColumns({"balance": balance, "id": href_id("agent_href")}),
        names,
        "id",
    )
    return ledger.select(
        "agent_href",
        "posting_date",
        "agent_name",
        "postings",
        "debit",
        "credit",
        "balance",
    )
