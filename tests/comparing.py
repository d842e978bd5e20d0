"""Helpers for comparing a DataFrame with a DuckDB query over the same tables, ignoring row order."""

from __future__ import annotations

import json
import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stockframe.schemas import TABLES

# JSON formatting in these columns is unspecified, so they are compared by parsed value.
JSON_COLUMNS = {"raw", "json_value"}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "**/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def assert_matches_sql(
    df: DataFrame, statement: str, data_dir: str, json_columns: set[str] = JSON_COLUMNS
) -> None:
    assert_same_rows(df.toArrow(), run_sql(statement, data_dir), json_columns)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, json_columns: set[str] = JSON_COLUMNS
) -> None:
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    actual_counts = _count_rows(actual, json_columns)
    expected_counts = _count_rows(expected, json_columns)
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(extra) == len(missing) and all(map(_nearly_equal, extra, missing)), (
        f"columns {sorted(actual.column_names)}\n"
        f"{len(extra)} unexpected: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
    )


def _count_rows(table: pa.Table, json_columns: set[str]) -> Counter:
    columns = []
    for name in sorted(table.column_names):
        values = table[name].to_pylist()
        columns.append(map(_canonical_json, values) if name in json_columns else values)
    return Counter(zip(*columns))


def _canonical_json(text: str | None) -> str | None:
    return text and json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def _sort_key(row: tuple) -> str:
    return repr(
        [round(value, 3) + 0.0 if isinstance(value, float) else value for value in row]
    )


def _nearly_equal(left: tuple, right: tuple) -> bool:
    """Compare rows with a float tolerance, since rounding error depends on summation order."""
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
