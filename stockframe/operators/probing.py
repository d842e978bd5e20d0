"""Repeated lookups of small key sets in a large table, without a full scan or shuffle.

The table is staged once, sorted by key hash and partitioned into hash ranges (zones). Each lookup prunes to the
zones containing its keys, and a Bloom filter on those keys drops nearly all other rows during the scan.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockframe.storage import stage

ROWS_PER_ZONE = 20_000
MAX_ZONES = 16_384
FILTER_WORDS = 1 << 19
_BITS_PER_KEY = 5


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str, num_words: int = FILTER_WORDS
) -> DataFrame:
    """Return all ``rows`` whose ``key`` is in ``keys``, plus a few false positives, without shuffling ``rows``.

    Each key sets its bits within one 64-bit word, so the filter has at most ``num_words`` rows regardless
    of the number of keys. At four keys per word, the false positive rate is below 1%.
    """
    if rows.schema[key].dataType != keys.schema[key].dataType:
        raise TypeError(
            f"The key {key} must have the same type on both sides, or its digests differ."
        )
    key_hash = F.xxhash64(F.lit("filter"), key)
    one = F.lit(1).cast("long")
    word_index = F.pmod(
        F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY), num_words
    ).alias("_word")
    bit_positions = (
        F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom = (
        keys.where(F.isnotnull(key))
        .groupBy(word_index)
        .agg(F.bit_or(mask).alias("_bits"))
    )
    joined = rows.select("*", word_index).join(F.broadcast(bloom), "_word")
    return joined.where(F.col("_bits").bitwiseAND(mask) == mask).drop("_word", "_bits")


class ZonedLookupTable:
    """A staged copy of ``rows``, partitioned into zones for lookups by ``key``.

    The zone count is capped at ``MAX_ZONES``, after which zones grow beyond ``rows_per_zone``.
    """

    def __init__(self, rows: DataFrame, key: str, rows_per_zone: int = ROWS_PER_ZONE):
        staged_input = stage(rows, count=F.count("*"))
        self.key = key
        self.zones = min(
            max(math.ceil(staged_input.totals["count"] / rows_per_zone), 1), MAX_ZONES
        )
        partitioned = staged_input.rows.withColumn("_zone", self._zone()).repartition(
            "_zone"
        )
        self.rows = stage(
            partitioned.sortWithinPartitions("_zone", F.xxhash64(key)),
            split_by=["_zone"],
        ).rows
        staged_input.release()

    def candidates(self, keys: DataFrame) -> DataFrame:
        """Return all rows matching ``keys``, with few enough false positives that join cost scales with ``keys``."""
        zones = (
            keys.where(F.isnotnull(self.key))
            .agg(F.collect_set(self._zone()))
            .first()[0]
        )
        pruned = self.rows.where(f"_zone IN ({', '.join(map(str, zones)) or 'NULL'})")
        return apply_bloom_filter(pruned.drop("_zone"), keys, self.key)

    def _zone(self) -> Column:
        return F.shiftright(
            (F.shiftright(F.xxhash64(self.key), 32) + (1 << 31)) * self.zones, 32
        )
