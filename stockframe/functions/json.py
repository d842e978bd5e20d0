"""Strict JSON parsing for cases where Spark's defaults are too permissive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from stockframe.functions.columns import ColumnOrName
from stockframe.functions.times import parse_time

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_END_SENTINEL = "_end_of_text"


def parse_strict_struct(text: ColumnOrName, *fields: str) -> Column:
    """Parse ``text`` into a struct of ``fields``, or return null unless it is exactly one complete JSON object.

    Spark stops parsing after the first value, so it would accept a response with an error page appended.
    To detect trailing content, the text is parsed as the first element of an array ending in a sentinel.
    """
    fields_ddl = ", ".join([*fields, f"{_END_SENTINEL} string"])
    return _parse_with_sentinel(
        text,
        f"struct<{fields_ddl}>",
        lambda parsed: parsed[_END_SENTINEL] == F.lit([None, "yes"]),
    )


def parse_strict_map(text: ColumnOrName) -> Column:
    """Like ``parse_strict_struct``, but return a map of top-level keys to variant values."""

    def has_sentinel(parsed: Column) -> Column:
        return (F.size(parsed) == 2) & F.map_contains_key(
            F.get(parsed, 1), _END_SENTINEL
        )

    return _parse_with_sentinel(text, "map<string, variant>", has_sentinel)


def _parse_with_sentinel(
    text: ColumnOrName, element_type: str, has_sentinel: Callable[[Column], Column]
) -> Column:
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":"yes"}}]'))
    values = F.from_json(wrapped, f"array<{element_type}>", STANDARD_JSON)
    return F.get(F.get(F.filter(F.array(values), has_sentinel), 0), 0)


def is_json_object(text: ColumnOrName) -> Column:
    return parse_strict_struct(text).isNotNull()


def parse_object(text: ColumnOrName) -> Column:
    """Parse a complete JSON object into a variant, returning null for any other input."""
    return F.when(is_json_object(text), F.try_parse_json(text))


def json_type(value: ColumnOrName) -> Column:
    """Return a variant's JSON type: ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``."""
    types_by_prefix = F.expr(
        "map('STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',"
        " 'BOO', 'boolean', 'OBJ', 'object', 'ARR', 'array', 'VOI', 'null')"
    )
    return types_by_prefix[F.substring(F.schema_of_variant(value), 1, 3)]


def typed_value(document: ColumnOrName, path: str, data_type: DataType) -> Column:
    """Extract the value at a JSON path of a variant, or null if its JSON type does not match ``data_type``.

    Values are not coerced: ``"5"`` is not a number, ``5`` is not a string and ``5.5`` is not an integer.
    """
    value = F.try_variant_get(document, path, "variant")
    source_type = json_type(value)
    if isinstance(data_type, TimestampNTZType):
        return parse_time(value.try_cast("string"))
    if isinstance(data_type, StringType):
        type_matches = source_type == "string"
    elif isinstance(data_type, BooleanType):
        type_matches = source_type == "boolean"
    elif isinstance(data_type, IntegralType):
        type_matches = (source_type == "number") & (value.try_cast("double") % 1 == 0)
    elif isinstance(data_type, NumericType):
        type_matches = source_type == "number"
    else:
        return value.try_cast(data_type)
    return F.when(type_matches, value.try_cast(data_type))


def string_at(document: ColumnOrName, path: str) -> Column:
    return typed_value(document, path, StringType())


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    Spark inlines a plain projection into every downstream filter that references it. A generator
    acts as an optimization barrier, so downstream steps share a single JSON parse.
    """
    return F.explode_outer(F.array(expression))
