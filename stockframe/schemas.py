"""Explicit schemas for the input tables and the API's JSON payloads.

Schema inference is avoided because it requires an extra pass over the data and parses codes such
as ``007`` as numbers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_FLAG = BooleanType()
_TIME = TimestampNTZType()
_INT = IntegerType()
_LONG = LongType()
_NUMBER = DoubleType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def to_api_type(data_type: DataType) -> DataType:
    """Recursively convert field names to the API's camelCase. The two types can be cast to each other."""
    if isinstance(data_type, ArrayType):
        return ArrayType(to_api_type(data_type.elementType))
    if isinstance(data_type, StructType):
        return _struct(
            **{
                _to_camel_case(field.name): to_api_type(field.dataType)
                for field in data_type
            }
        )
    return data_type


def _to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


_ADDRESS = _struct(href=_TEXT)
_LINK = _struct(meta=_ADDRESS)

_CARD_FIELDS = dict(
    meta=_struct(href=_TEXT, type=_TEXT),
    id=_TEXT,
    name=_TEXT,
    code=_TEXT,
    external_code=_TEXT,
    updated=_TEXT,
    archived=_FLAG,
    path_name=_TEXT,
    variants_count=_INT,
    product_folder=_LINK,
    product=_LINK,
    characteristics=ArrayType(_struct(name=_TEXT, value=_TEXT)),
    sale_prices=ArrayType(_struct(value=_NUMBER, price_type=_struct(name=_TEXT))),
    barcodes=ArrayType(MapType(_TEXT, _TEXT)),
)
_STOCK_FIELDS = dict(
    things=ArrayType(_TEXT),
    stock=_NUMBER,
    stock_days=_NUMBER,
    reserve=_NUMBER,
    in_transit=_NUMBER,
    quantity=_NUMBER,
)

ITEM = _struct(**_CARD_FIELDS, **_STOCK_FIELDS)

TABLES = {
    "assortment": _struct(row_id=_LONG, run_ts=_TIME, **_CARD_FIELDS, **_STOCK_FIELDS),
    "item_details": _struct(row_id=_LONG, **_CARD_FIELDS),
    "stock_rows": _struct(
        row_id=_LONG,
        run_ts=_TIME,
        landed_at=_TIME,
        meta=_ADDRESS,
        name=_TEXT,
        code=_TEXT,
        folder=_struct(path_name=_TEXT, name=_TEXT),
        stock=_NUMBER,
        stock_days=_NUMBER,
    ),
    "folders": _struct(row_id=_LONG, meta=_ADDRESS, name=_TEXT, product_folder=_LINK),
    "page_fetches": _struct(
        fetch_id=_LONG,
        scan_id=_LONG,
        run_ts=_TIME,
        page_offset=_LONG,
        page_limit=_INT,
        attempt=_INT,
        requested_at=_TIME,
        elapsed_ms=_INT,
        status=_INT,
        retry_after=_INT,
        body=_TEXT,
    ),
    "baseline_lines": _struct(line_id=_LONG, line=_TEXT),
    "review_rows": _struct(
        row_id=_LONG,
        run_ts=_TIME,
        code=_TEXT,
        path=_TEXT,
        sequence_no=_INT,
        in_placement_plan=_TEXT,
        photo_on_server=_TEXT,
    ),
    "entity_docs": _struct(
        doc_id=_LONG, entity_type=_TEXT, fetched_at=_TIME, doc=_TEXT
    ),
    "export_requests": _struct(
        request_id=_LONG,
        folder_href=_TEXT,
        include_subfolders=_FLAG,
        requested_at=_TIME,
    ),
    "run_markers": _struct(run_ts=_TIME, feed=_TEXT, marked_at=_TIME),
}
