"""Test data builders that match the input table schemas."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stockframe.functions.prices import PRICE_TYPES
from stockframe.schemas import TABLES


def day(number: int) -> datetime:
    return datetime(2025, 1, number, 9, 5)


def _build_numbered_table(name: str, rows: list[dict]) -> pa.Table:
    schema = TABLES[name]
    rows_with_ids = [
        {schema.names[0]: number, **row} for number, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(rows_with_ids, to_arrow_schema(schema))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema. The ID (first column) defaults to the row index."""
    return spark.createDataFrame(_build_numbered_table(name, rows), TABLES[name])


def write_input_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to a Parquet file in ``data_dir``, assigning IDs as ``table`` does."""
    for name, rows in tables.items():
        pq.write_table(_build_numbered_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = df.select(*columns or df.columns).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def href(entity_type: str, key: str) -> str:
    return f"https://erp.example/entity/{entity_type}/{key}"


def link(url: str | None) -> dict | None:
    return None if url is None else {"meta": {"href": url}}


def prices(*entries: tuple[str, float | None]) -> list[dict]:
    return [
        {
            "price_type": {"name": PRICE_TYPES.get(price_type, price_type)},
            "value": value,
        }
        for price_type, value in entries
    ]


def traits(*entries: tuple[str, str | None]) -> list[dict]:
    return [{"name": name, "value": value} for name, value in entries]


def product(key: str, run: int = 1, **fields) -> dict:
    meta = {"href": href("product", key), "type": "product"}
    return {"meta": meta, "id": key, "code": key, "run_ts": day(run), **fields}


def variant(key: str, parent: str = "p", run: int = 1, **fields) -> dict:
    meta = {"href": href("variant", key), "type": "variant"}
    return {
        **product(key, run),
        "meta": meta,
        "product": link(href("product", parent)),
        **fields,
    }


def folder(key: str, parent: str | None = None, **fields) -> dict:
    return {
        "meta": {"href": key},
        "name": key,
        "product_folder": link(parent),
        **fields,
    }


def stock_row(key: str | None, run: int, stock: float | None, **fields) -> dict:
    meta = key and {"href": href("product", key) + "?expand=owner"}
    return {
        "meta": meta,
        "code": key,
        "run_ts": day(run),
        "landed_at": day(run),
        "stock": stock,
        **fields,
    }


def sent_variant(code: str, stock: object = 1) -> dict:
    return {
        "meta": {"type": "variant"},
        "id": f"id-{code}",
        "code": code,
        "stock": stock,
    }


def fetch(
    elements: list | None,
    run: int = 1,
    offset: int = 0,
    size: int | None = None,
    **fields,
) -> dict:
    """Build a fetch record for an API page of up to ten elements."""
    page = {
        "meta": {"size": len(elements or []) if size is None else size},
        "rows": elements,
    }
    return {
        "run_ts": day(run),
        "scan_id": 1,
        "page_offset": offset,
        "page_limit": 10,
        "attempt": 1,
        "requested_at": day(run),
        "elapsed_ms": 100,
        "status": 200,
        "body": json.dumps(page),
        **fields,
    }
