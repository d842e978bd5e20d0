"""Fixed report layouts: columns, column order and display headers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockframe.functions.prices import PRICE_TYPES

# Report columns in sheet order. Header spelling matches existing sheets.
HEADERS = {
    "path": "Путь",
    "name": "Наименование",
    "category": "Категория",
    "code": "Код товара",
    "sequence_no": "Порядковый номер",
    "in_placement_plan": "Включено в план размещения",
    "photo_on_server": "Фото на серевере",
    "stock_days": "Дней на складе",
    "stock": "Остаток",
    "id": "ID",
    "ean13": "EAN13",
    **{f"price_{short_name}": name for short_name, name in PRICE_TYPES.items()},
}
SYNC_HEADERS = {**HEADERS, "change": "Change"}

# Columns and headers for the two folder export types.
BARCODE_HEADERS = {
    "code": "Code",
    "name": "Name",
    "barcode": "Barcode",
    "stock": "Stock",
}
CATEGORY_HEADERS = {
    "category": "Category",
    "name": "Product Name",
    "variant_values": "Categories",
    "code": "Code",
    "price": "Price",
    "stock": "Stock",
}

# Manually edited review columns and their allowed values.
REVIEW_FLAGS = ["in_placement_plan", "photo_on_server"]
YES, NO, UNANSWERED = "Да", "Нет", "-"

_METADATA_COLUMNS = ["label", "sheet", "run_ts", "row_id"]


def apply_report_layout(report: DataFrame) -> DataFrame:
    """Add blank review columns and order the result: metadata columns, sheet columns, then the rest."""
    review_defaults = {flag: F.lit(UNANSWERED) for flag in REVIEW_FLAGS}
    report = report.withColumns(
        {"sequence_no": F.lit(None).cast("int"), **review_defaults}
    )
    ordered_cols = [
        name for name in (*_METADATA_COLUMNS, *HEADERS) if name in report.columns
    ]
    return report.select(
        *ordered_cols, *(name for name in report.columns if name not in ordered_cols)
    )


def with_headers(
    report: DataFrame, headers: Mapping[str, str] = HEADERS, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the sheet columns, aliased to their display headers, followed by the ``keep`` columns unchanged."""
    display_cols = [
        F.col(name).alias(header)
        for name, header in headers.items()
        if name in report.columns
    ]
    return report.select(*display_cols, *keep)
