"""Barcode expressions. Each item has an array of maps from barcode type to value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockframe.functions.columns import ColumnOrName, column, or_default

EAN13 = "ean13"


def ean13_values(barcodes: ColumnOrName = "barcodes") -> Column:
    return F.array_compact(F.transform(barcodes, lambda entry: entry[EAN13]))


def format_ean13_list(barcodes: ColumnOrName = "barcodes") -> Column:
    """Join the raw EAN-13 values for the report, falling back to the first barcode's type keys."""
    values = ean13_values(barcodes)
    display_values = F.when(F.size(values) > 0, values).otherwise(
        F.map_keys(F.get(barcodes, 0))
    )
    return or_default(F.array_join(display_values, ","), "")


def barcode_digits(barcodes: ColumnOrName = "barcodes") -> Column:
    """Join the EAN-13 values, stripped to ASCII digits for scanners. Other types become empty entries."""
    digit_strings = F.transform(
        barcodes, lambda entry: F.regexp_replace(entry[EAN13], "[^0-9]", "")
    )
    return or_default(F.array_join(digit_strings, ", ", null_replacement=""), "")


def barcode_entries(barcodes: ColumnOrName = "barcodes") -> Column:
    """Return the item's distinct ``(key, value)`` pairs of type and barcode, excluding null values."""
    pairs = F.flatten(F.transform(F.array_compact(barcodes), F.map_entries))
    return F.array_distinct(F.filter(pairs, lambda pair: pair["value"].isNotNull()))


def is_ean13_shaped(value: ColumnOrName) -> Column:
    return column(value).rlike(r"\A[0-9]{13}\z")


def ean13_status(value: ColumnOrName) -> Column:
    """Validate an EAN-13 and return ``ok``, ``bad_format`` or ``bad_check_digit``."""
    checksum = sum(
        F.substring(value, i + 1, 1).cast("int") * (3 if i % 2 else 1)
        for i in range(13)
    )
    return (
        F.when(~is_ean13_shaped(value), "bad_format")
        .when(checksum % 10 == 0, "ok")
        .otherwise("bad_check_digit")
    )
