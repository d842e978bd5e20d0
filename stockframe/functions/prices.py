"""Price expressions. The API returns an array of entries, each with a price type and a value in minor units."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockframe.functions.columns import ColumnOrName, column, or_default

# Price types shown in reports, mapping our short name to the ERP's name.
PRICE_TYPES = {
    "retail": "Цена розница",
    "marketplace": "Цена маркетплейс",
    "small_wholesale": "Цена мелкий опт",
    "medium_wholesale": "Цена средний опт",
}
PRICE_COLUMNS = [f"price_{short_name}" for short_name in PRICE_TYPES]
MINOR_UNITS = 100


def price_of(type_name: str, prices: ColumnOrName = "sale_prices") -> Column:
    """Return the last price of the given type: null if there is no entry, 0 if the entry's value is null.

    Searching the array of names instead of filtering with a lambda keeps the projection within
    whole-stage code generation.
    """
    entries = column(prices)
    position_from_end = F.array_position(
        F.reverse(entries["price_type"]["name"]), type_name
    ).cast("int")
    entry = F.get(entries, F.array_size(entries) - position_from_end)
    return F.when(entry.isNotNull(), or_default(entry["value"], 0.0) / MINOR_UNITS)


def retail_price(prices: ColumnOrName = "sale_prices") -> Column:
    """Return the retail price if positive, otherwise null. The ERP stores unset prices as 0."""
    price = price_of(PRICE_TYPES["retail"], prices)
    return F.when(price > 0, price)


def pivot_prices(
    prices: ColumnOrName = "sale_prices", price_types: Mapping[str, str] = PRICE_TYPES
) -> list[Column]:
    """Pivot prices into one ``price_<short name>`` column per type without a shuffle."""
    return [
        price_of(name, prices).alias(f"price_{short_name}")
        for short_name, name in price_types.items()
    ]


def price_map(
    prices: ColumnOrName = "sale_prices", price_types: Mapping[str, str] = PRICE_TYPES
) -> Column:
    """Map every price type's short name to its price, or to null if it has no entry."""
    amounts = [price_of(name, prices) for name in price_types.values()]
    return F.map_from_arrays(F.lit(list(price_types)), F.array(*amounts))


def first_price(prices: ColumnOrName = "sale_prices") -> Column:
    """Return the first price regardless of type, defaulting to 0."""
    return or_default(F.get(column(prices)["value"], 0), 0.0) / MINOR_UNITS
