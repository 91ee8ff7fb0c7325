"""Join helpers that keep the broadcast decision explicit and bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension side is broadcast only when it holds at most this many rows. The token dimension
# has a few hundred bytes per row, so the bound keeps a broadcast under roughly 100 MB.
DEFAULT_BROADCAST_ROWS = 250_000
# Size of the bit field that ``may_match`` broadcasts: 2^24 bits are at most 262,144 rows of 64 bits.
FILTER_BITS = 24


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, by a count that stops there."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(small)`` when it has at most ``max_rows`` rows, else ``small`` unchanged.

    The check is a bounded count (``limit(max_rows + 1)``), so it stops early on a large side.
    Above the bound the caller's join stays a shuffle join, where adaptive execution splits
    skewed keys.
    """
    return F.broadcast(small) if is_small(small, max_rows) else small


def may_match(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows whose key ``on`` may be among ``keys``: all that are, and a few others.

    Each key sets one bit, chosen by its hash. Only these bits are broadcast, so what passes through the driver
    stays small however many keys there are. The columns ``on`` must have the same types on both sides.
    """
    place = F.pmod(F.xxhash64(*on), F.lit(1 << FILTER_BITS))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    marks = keys.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_marks"))
    marked = rows.withColumn("_place", place).join(F.broadcast(marks), F.shiftright("_place", 6) == F.col("_word"))
    return marked.filter(F.getbit("_marks", F.col("_place") % 64) == 1).select(*rows.columns)


def with_key_among(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows whose key is among ``keys``, without sending the keys through the driver."""
    # Not a semi join, as Spark would run that one first, on all rows.
    return may_match(rows, keys, on).join(keys.select(*on).distinct().hint("merge"), on).select(*rows.columns)
