"""Synthetic test data and shared helpers for the text and embedding tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_TEXT_FRAGMENTS = [
    *"aesStdm'.,!-1 \n\t",
    "  ",
    "re",
    "ll",
    "ve",
    "the",
    "é",
    "ß",
    "Ж",
    "漢",
    "😀",
    "٣",
    "▁",
    "\xa0",
    "　",
    "\x1c",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "Hello, world! It's 2025; we'll've won't 'tis ''s.",
    "same",
    "same",
    "a\x00b\r\n\x85\x0b end  ",
    "before <|endoftext|> after <s> </s> <unk> <0x41>",
    "Привет, мир! 你好，世界。 👩‍👩‍👧 \U000e0001 \U00010940 é",
    "a" * 255,
    " " + "ab" * 128,
    "a" * 30_000,
    " " * 5_000 + "x",
    "".join(random.Random(1).choices("etaoinshr", k=20_000)),
    "a very long text, line after line\n" * 40_000,
]


def generate_random_texts(count: int, seed: int = 0) -> list[str]:
    """Generate short random strings from fragments that exercise token boundaries."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randint(0, 25)))
        for _ in range(count)
    ]


def create_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema_ddl: str,
    num_partitions: int = 3,
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).repartition(num_partitions)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's internal or output columns."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in ("id", "size", "_digest", "dotted.name", *names)
        }
    )


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
