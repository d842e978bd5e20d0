"""Small randomized input tables covering the edge cases their schemas allow.

Keys have low cardinality to force frequent collisions, and every nullable field is often null.
All data, including the malformed JSON and CSV, is synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stockframe.functions.prices import PRICE_TYPES
from stockframe.schemas import TABLES

# Two runs fall on the same day, and one falls in a New York daylight-saving gap.
RUNS = [
    datetime(2025, 3, 1, 6, 0, 5),
    datetime(2025, 3, 2, 6, 1, 0, 250000),
    datetime(2025, 3, 2, 18, 0, 0),
    datetime(2025, 3, 5, 0, 0, 0),
    datetime(2025, 3, 8, 23, 59, 59),
    datetime(2025, 3, 9, 2, 30, 0),
]
CODES = [
    "",
    " ",
    "7",
    "007",
    "7 ",
    "a,b",
    'q"q',
    '"',
    "#1",
    "x\ny",
    "x\r\ny",
    "\\",
    "АРТ-1",
    "None",
]
CODES += ["😀", "\uffff", "\ufeff7", *(f"{number:05d}" for number in range(25))]
WORDS = [
    "Болт",
    "болт",
    "ГАЙКА",
    "м8",
    "про",
    "10",
    "мм",
    "a",
    "b",
    '"x"',
    "😀",
    "back\\slash",
    "\u2028",
]
STOCKS = [None, 0.0, 0.0, -2.0, 0.25, 1.0, 1.0, 2.0, 3.0, 50.0]
TIMES = [
    "2025-01-31 09:05:00.123",
    "2025-02-30 09:05:00.123",
    "2025-01-31 09:05:00",
    "",
    None,
]
TIMES += [
    "2025-03-09 02:30:00.000",
    "2025-01-31 24:00:00.000",
    " 2025-01-31 09:05:00.123",
]
TRADE_TYPES = ["customerorder", "demand", "salesreturn", "counterparty"]
JSON_VALUES = [
    None,
    True,
    "",
    "x",
    "5",
    "NaN",
    5,
    2.5,
    [],
    [1],
    [None],
    [{}],
    {},
    {"meta": 1},
]


def write_tables(data_dir: Path, seed: int = 0, runs: int = len(RUNS)) -> str:
    """Write all input tables for the last ``runs`` runs. With ``runs=0``, all tables are empty."""
    generator = _TableGenerator(random.Random(seed), RUNS[len(RUNS) - runs :])
    for name, schema in TABLES.items():
        rows = getattr(generator, name)() if runs else []
        generator.random.shuffle(rows)
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _to_camel_case(value):
    if isinstance(value, list):
        return [_to_camel_case(element) for element in value]
    if isinstance(value, dict):
        return {
            key[:1] + key.title().replace("_", "")[1:]: _to_camel_case(field)
            for key, field in value.items()
        }
    return value


class _TableGenerator:
    def __init__(self, rng: random.Random, runs: list[datetime]):
        self.random = rng
        self.runs = runs
        self.last_id = -50_000
        self.pick = rng.choice

    def next_id(self) -> int:
        self.last_id += self.pick([1, 1, 2, 40_000])
        return self.last_id

    def maybe(self, value, null_probability: float = 0.1):
        return None if self.random.random() < null_probability else value

    def some(self, factory, most: int = 3):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.random.randint(0, most))]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def link(self, href: str):
        return self.maybe(
            {"meta": self.maybe({"href": self.maybe(href, 0.04)}, 0.04)}, 0.04
        )

    def item_id(self) -> str:
        return self.pick(
            ["", "i0", "i0", "i1", *(f"i{number}" for number in range(40))]
        )

    def folder_href(self) -> str:
        return f"https://erp.example/folder/f{self.random.randrange(26)}"

    def name(self):
        return self.maybe(
            self.pick([" ", "  ", "\t", "\n"]).join(
                self.random.sample(WORDS, self.random.randint(0, 9))
            )
        )

    def path(self):
        return self.maybe(self.pick(["", "A", "A/B", "/B", "Б/в", "Unknown"]), 0.2)

    def card(self) -> dict:
        item_id = self.item_id()
        item_type = self.pick(
            ["product", "product", "variant", "variant", "service", None]
        )
        price_type_names = [*PRICE_TYPES.values(), "цена розница", None]
        barcodes = [
            "4006381333931",
            "4006381333932",
            "20-01",
            "",
            "１２３",
            None,
            f"{self.random.randrange(30):013d}",
        ]
        return {
            "meta": self.maybe(
                {
                    "href": self.maybe(f"https://erp.example/item/{item_id}"),
                    "type": item_type,
                }
            ),
            "id": self.maybe(self.pick([item_id] * 9 + [self.item_id()])),
            "name": self.name(),
            "code": self.maybe(self.pick(CODES)),
            "updated": self.pick(TIMES),
            "archived": self.pick([None, False, False, True]),
            "path_name": self.path(),
            "variants_count": self.pick([None, -1, 0, 1, 2]),
            "product_folder": self.link(self.folder_href()),
            "product": self.link(f"https://erp.example/item/{self.item_id()}"),
            "characteristics": self.some(
                lambda: {
                    "name": self.pick(["Категория", "Цвет", None]),
                    "value": self.pick(["A", "B", "", " ", None]),
                }
            ),
            "sale_prices": self.some(
                lambda: {
                    "value": self.pick([None, 0.0, -100.0, 150050.0, 999.0, 70000.0]),
                    "price_type": self.maybe({"name": self.pick(price_type_names)}),
                },
                most=8,
            ),
            "barcodes": self.some(
                lambda: {
                    barcode_type: self.pick(barcodes)
                    for barcode_type in self.random.sample(
                        ["upc", "ean13", "code128"], self.random.randint(0, 2)
                    )
                }
            ),
        }

    def item(self) -> dict:
        return {
            **self.card(),
            "things": self.some(
                lambda: self.pick(["", "sn", f"SN{self.random.randrange(60)}"]), most=4
            ),
            **{
                name: self.pick(STOCKS)
                for name in ("stock", "stock_days", "reserve", "in_transit")
            },
        }

    def assortment(self) -> list[dict]:
        stable_items = [self.item() for _ in range(50)]
        return [
            {"row_id": self.next_id(), "run_ts": run_ts, **item}
            for run_ts in self.random.sample(self.runs, len(self.runs))
            for item in [
                *self.random.sample(stable_items, 40),
                *(self.item() for _ in range(25)),
            ]
        ]

    def item_details(self) -> list[dict]:
        return [{"row_id": self.next_id(), **self.card()} for _ in range(90)]

    def stock_rows(self) -> list[dict]:
        def make_row(run_ts: datetime) -> dict:
            href = f"https://erp.example/item/{self.item_id()}{self.pick(['', '?a=1', '?a?b/c'])}"
            return {
                "row_id": self.next_id(),
                "run_ts": run_ts,
                "landed_at": run_ts + timedelta(hours=self.pick([0, 1, 300])),
                "meta": self.maybe({"href": self.maybe(href)}),
                "name": self.name(),
                "code": self.maybe(self.pick(CODES), 0.02),
                "folder": self.maybe(
                    {
                        "path_name": self.path(),
                        "name": self.pick(["", "N", "M/1", None]),
                    }
                ),
                "stock": self.pick(STOCKS),
                "stock_days": self.pick([None, -1.0, 29.9, 30.0, 90.0, 180.0]),
            }

        return self.with_copies(
            [make_row(run_ts) for _ in range(45) for run_ts in self.runs]
        )

    def folders(self) -> list[dict]:
        return [
            {
                "row_id": self.next_id(),
                "meta": self.maybe({"href": self.maybe(self.folder_href())}),
                "name": self.pick(["A", "B", "Б/в", "../..", "", None, "long " * 80]),
                "product_folder": self.link(self.folder_href()),
            }
            for _ in range(70)
        ]

    def export_requests(self) -> list[dict]:
        return [
            {
                "request_id": self.next_id(),
                "folder_href": self.folder_href(),
                "include_subfolders": self.pick([True, False]),
                "requested_at": self.pick(RUNS[-2:]),
            }
            for _ in range(20)
        ]

    def run_markers(self) -> list[dict]:
        marked_runs = [*RUNS[:3], *RUNS[4:], datetime(2025, 3, 7)]
        return self.with_copies(
            [
                {
                    "run_ts": run_ts,
                    "feed": feed,
                    "marked_at": run_ts + timedelta(days=self.random.randrange(12)),
                }
                for feed in ("assortment", "stock_rows", "other")
                for run_ts in marked_runs
            ]
        )

    def as_json(self, value) -> str:
        return json.dumps(
            value, ensure_ascii=self.pick([True, False]), indent=self.pick([None, 1])
        )

    def sometimes_damaged(self, text: str):
        malformed_variants = [
            None,
            "",
            text[:-1],
            f"{text}<html>",
            text * 2,
            f"[{text}]",
            "{'rows': []}",
            "null",
        ]
        return (
            self.pick(malformed_variants)
            if self.random.random() < 0.2
            else self.pick([text, f" {text}\n"])
        )

    def element(self):
        if self.random.random() < 0.08:
            return self.pick(
                [
                    None,
                    "gone",
                    "12 left",
                    "123",
                    "true",
                    "[1]",
                    5,
                    True,
                    [],
                    [{"id": "x"}],
                    '{"id": "x"}',
                ]
            )
        item = {
            key: value
            for key, value in _to_camel_case(self.item()).items()
            if self.random.random() < 0.9
        }
        while self.random.random() < 0.25:
            item[self.pick([*item, "unknown", "STOCK"])] = self.pick(JSON_VALUES)
        if self.random.random() < 0.05:
            item["salePrices"] = [
                {self.pick(["value", "priceType"]): self.pick(JSON_VALUES)}
            ]
        return item

    def page_fetches(self) -> list[dict]:
        def make_fetch(run_ts: datetime) -> dict:
            rows = [self.element() for _ in range(self.random.randint(0, 14))]
            page = {
                "meta": self.pick(
                    [{"size": self.pick([0, 9, 9, 9, 2.5, "9", None])}] * 9 + [7]
                ),
                "rows": self.pick([rows] * 9 + [None, "none", {"id": "x"}]),
            }
            return {
                "fetch_id": self.next_id(),
                "scan_id": self.random.randrange(4),
                "run_ts": run_ts,
                "page_offset": self.pick([0, 0, 14, 28]),
                "page_limit": 14,
                "attempt": self.random.randint(1, 4),
                "requested_at": run_ts + timedelta(seconds=self.random.uniform(0, 200)),
                "elapsed_ms": self.random.randrange(5000),
                "status": self.pick([200] * 6 + [429] * 4 + [None, None, 401, 500]),
                "retry_after": self.pick([None, 0, 7]),
                "body": self.sometimes_damaged(self.as_json(page)),
            }

        return self.with_copies(
            [make_fetch(run_ts) for _ in range(50) for run_ts in self.runs[-2:]]
        )

    def baseline_lines(self) -> list[dict]:
        codes = [*CODES, '"a,b"', '"q""q"', '""', '"7"x']
        stocks = [
            "",
            '""',
            "1",
            "1.0",
            '"2.0"',
            "-0.25",
            "0",
            "1.",
            "1e3",
            " 1",
            "1,5",
            "н/д",
            "1\n",
            "٣",
        ]
        lines = [f"{self.pick(codes)},{self.pick(stocks)}" for _ in range(90)]
        lines += ["", "Код товара,Остаток", "Код товара,Остаток ", "7;1"]
        return [{"line_id": self.next_id(), "line": line} for line in lines]

    def review_rows(self) -> list[dict]:
        answers = ["Да", "Да", "Нет", "-", "", None, "да", " ", "Дa"]
        return [
            {
                "row_id": self.next_id(),
                "run_ts": self.pick(self.runs),
                "code": self.maybe(self.pick(CODES)),
                "path": self.path(),
                "sequence_no": self.pick([None, None, 0, 1, 2]),
                "in_placement_plan": self.pick(answers),
                "photo_on_server": self.pick(answers),
            }
            for _ in range(120)
        ]

    def entity_docs(self) -> list[dict]:
        def make_meta():
            return {
                "href": self.pick(
                    [f"https://erp.example/doc/{self.random.randrange(90)}"] * 9
                    + [5, None]
                )
            }

        def make_doc() -> dict:
            fields = {
                "meta": make_meta(),
                "id": self.pick(["", "007", "a", "b", "c"]),
                "name": self.name(),
                "updated": self.pick(TIMES),
                "moment": self.pick(TIMES),
                "applicable": self.pick([True, True, False, "true", 1]),
                "sum": self.pick([0, 12.5, 1e21, 0.1, -3]),
                "agent": {"meta": make_meta()},
                **{
                    key: {"meta": {"href": f"doc/{self.pick('abcd')}"}}
                    for key in ("customerOrder", "demand")
                },
                "positions": [{"meta": make_meta()}],
            }
            for key in self.random.sample(
                [*fields, "Name", "a.b", "doc_id", "a `b`", "ключ", ""], 3
            ):
                fields[key] = self.pick(JSON_VALUES)
            return self.pick(
                [
                    {
                        key: value
                        for key, value in fields.items()
                        if self.random.random() < 0.9
                    }
                ]
                * 19
                + [{}]
            )

        return self.with_copies(
            [
                {
                    "doc_id": self.next_id(),
                    "entity_type": self.pick(
                        [*TRADE_TYPES, "customerorder", "store", "unregistered"]
                    ),
                    "fetched_at": self.pick(RUNS),
                    "doc": self.sometimes_damaged(self.as_json(make_doc())),
                }
                for _ in range(240)
            ]
        )
