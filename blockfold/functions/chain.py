"""Column expressions specific to chain data: event topics, addresses, JSON text, time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# keccak256("Transfer(address,address,uint256)"): the event signature shared by fungible and
# non-fungible token transfers.
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"

# How a transfer log's topics text begins when it is written by the indexer (used by the
# relational model, which prefix-matches the text instead of parsing it).
TRANSFER_TOPICS_PREFIX = '["' + TRANSFER_TOPIC + '"'

WEI_DECIMALS = 18
# Possessive repetition never goes back, so that texts of any length match without recursion.
_JSON_TEXT = r'(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|null)'
STRING_ARRAY = rf"^\s*+\[\s*+(?:{_JSON_TEXT}\s*+(?:,\s*+{_JSON_TEXT}\s*+)*+)?+\]\s*+$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def topics_array(topics: Column | str) -> Column:
    """Topics JSON text as ``array<string>``; NULL when the whole text is not a JSON array of strings."""
    return F.when(col(topics).rlike(STRING_ARRAY), F.from_json(col(topics), "array<string>"))


def topic(topics_arr: Column, i: int) -> Column:
    """Element ``i`` (0-based) of a topics array; NULL when missing."""
    return F.get(topics_arr, i)


def is_transfer_topics(topics_arr: Column) -> Column:
    return F.coalesce(topic(topics_arr, 0) == F.lit(TRANSFER_TOPIC), F.lit(False))


def topic_address(t: Column) -> Column:
    """``0x`` plus characters 27 to 66 of a 32-byte topic, lower-cased (the low 20 bytes)."""
    return F.lower(F.concat(F.lit("0x"), F.substring(t, 27, 40)))


def topic_address_keep_case(t: Column) -> Column:
    """``0x`` plus the last 40 characters of a topic, case kept."""
    return F.concat(F.lit("0x"), F.right(t, F.lit(40)))


def json_string_array_text(arr: Column) -> Column:
    """JSON text of a string array with ``", "`` between items; ``[]`` when absent."""
    items = F.transform(arr, lambda x: F.coalesce(F.regexp_extract(F.to_json(F.array(x)), r"^\[(.*)\]$", 1), F.lit("null")))
    return F.when(arr.isNull(), F.lit("[]")).otherwise(
        F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))
    )


def json_int_array_text(arr: Column) -> Column:
    """JSON text of an int array with ``", "`` between items; ``[]`` when absent."""
    items = F.transform(arr, lambda x: F.coalesce(x.cast("string"), F.lit("null")))
    return F.when(arr.isNull(), F.lit("[]")).otherwise(
        F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))
    )


def utc_day(ts: Column) -> Column:
    """Day bucket of a timestamp, as a timestamp at midnight UTC (session zone must be UTC)."""
    return F.date_trunc("DAY", ts)


def block_time(epoch_seconds: Column) -> Column:
    return F.timestamp_seconds(epoch_seconds)


def block_bucket(block_number: Column, bucket_size: int) -> Column:
    """Storage bucket of a block number: ``block_number div bucket_size``."""
    return F.floor(block_number / F.lit(bucket_size)).cast("long")
