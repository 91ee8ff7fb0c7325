"""Typed relational landing tables with unique keys and stable ids.

The relational flow lands five tables. Their keys follow the landing rules:

- blocks by number (the least row per number wins, so a header with a hash beats one without);
- transactions by hash (rows without a hash are rejected): the cleaned transactions;
- traces by (transaction hash, call path) and logs by (transaction hash, log index); rows with a
  NULL hash never conflict, so only rows identical in every column collapse.

Traces and logs get ``trace_id`` / ``log_id`` = ``block_number * 2^24 + rank within block``.
Text is kept exactly as given (address case, data, topics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfold.functions import duck
from blockfold.functions.chain import block_time
from blockfold.functions.numbers import with_parsed
from blockfold.operators.dedupe import least_row_per_key
from blockfold.operators.ids import ID_BLOCK_SHIFT, hash_prefix_slices, with_block_ids

LANDING_BLOCK_COLUMNS = ["block_number", "block_timestamp", "block_hash", "gas_used", "gas_limit"]
TRACE_COLUMNS = [
    "transaction_hash",
    "block_number",
    "trace_address",
    "call_type",
    "trace_error",
    "from_address",
    "to_address",
    "eth_value",
]
TRACE_ID_ORDER = ["transaction_hash", "trace_address", "block_number", "call_type", "trace_error", "from_address", "to_address", "eth_value"]
LOG_COLUMNS = ["transaction_hash", "block_number", "log_index", "contract_address", "data", "topics"]
LOG_ID_ORDER = ["transaction_hash", "log_index", "block_number", "contract_address", "data", "topics"]


def type_landing_blocks(raw_blocks: DataFrame) -> DataFrame:
    """Raw headers in landing form (typed, renamed), before choosing one row per number."""
    renamed = raw_blocks.filter(F.col("number").isNotNull()).select(
        F.col("number").alias("block_number"),
        F.col("timestamp"),
        F.col("hash").alias("block_hash"),
        "gas_used",
        "gas_limit",
    )
    typed = with_parsed(renamed, [("gas_used", "long", "gas_used"), ("gas_limit", "long", "gas_limit")])
    return typed.select("block_number", "timestamp", "block_hash", "gas_used", "gas_limit")


def least_landing_blocks(typed: DataFrame) -> DataFrame:
    """One row per number: least by hash, timestamp, gas_used, gas_limit (NULLs last)."""
    least = least_row_per_key(
        typed, ["block_number"], order=["block_hash", "timestamp", "gas_used", "gas_limit"]
    )
    return least.select(
        "block_number",
        block_time(F.col("timestamp")).alias("block_timestamp"),
        "block_hash",
        "gas_used",
        "gas_limit",
    )


def conform_landing_blocks(raw_blocks: DataFrame) -> DataFrame:
    """The block landing table: one typed header per number, block time as UTC timestamp."""
    return least_landing_blocks(type_landing_blocks(raw_blocks))


def type_landing_traces(raw_traces: DataFrame) -> DataFrame:
    renamed = raw_traces.select(
        "transaction_hash",
        "block_number",
        "trace_address",
        "call_type",
        F.col("error").alias("trace_error"),
        "from_address",
        "to_address",
        F.col("value").alias("eth_value"),
    )
    return with_parsed(renamed, [("eth_value", "amount", "eth_value")]).select(*TRACE_COLUMNS)


def dedupe_landing_traces(typed: DataFrame) -> DataFrame:
    return least_row_per_key(
        typed, ["transaction_hash", "trace_address"], distinct_when_null="transaction_hash"
    )


def trace_slices():
    return hash_prefix_slices("transaction_hash", F.substring("trace_address", 1, 3), "")


def assign_trace_ids(raw_traces: DataFrame) -> DataFrame:
    """The trace landing table: one row per call with value as exact amount and a ``trace_id``."""
    unique = dedupe_landing_traces(type_landing_traces(raw_traces))
    with_ids = with_block_ids(unique, "trace_id", TRACE_ID_ORDER, trace_slices())
    return with_ids.select("trace_id", *TRACE_COLUMNS)


def type_landing_logs(raw_logs: DataFrame) -> DataFrame:
    return raw_logs.select(
        "transaction_hash",
        "block_number",
        "log_index",
        F.col("address").alias("contract_address"),
        "data",
        "topics",
    )


def dedupe_landing_logs(typed: DataFrame) -> DataFrame:
    return least_row_per_key(
        typed, ["transaction_hash", "log_index"], distinct_when_null="transaction_hash"
    )


def log_slices():
    return hash_prefix_slices(
        "transaction_hash", F.floor(F.col("log_index") / F.lit(256)).cast("long"), -1
    )


def assign_log_ids(raw_logs: DataFrame) -> DataFrame:
    """The log landing table: one row per log with text kept as given and a ``log_id``."""
    unique = dedupe_landing_logs(type_landing_logs(raw_logs))
    with_ids = with_block_ids(unique, "log_id", LOG_ID_ORDER, log_slices())
    return with_ids.select("log_id", *LOG_COLUMNS)


# DuckDB SQL stating the same results over the raw tables (used by tests).
CONFORM_LANDING_BLOCKS_SQL = f"""
WITH typed AS (
  SELECT number AS block_number, timestamp, hash AS block_hash,
         {duck.parse_long('gas_used')} AS gas_used, {duck.parse_long('gas_limit')} AS gas_limit
  FROM raw_blocks WHERE number IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY block_number
      ORDER BY {duck.nulls_last(['block_hash', 'timestamp', 'gas_used', 'gas_limit'])}) AS rn
  FROM typed
)
SELECT block_number, {duck.block_time('timestamp')} AS block_timestamp, block_hash, gas_used, gas_limit
FROM ranked WHERE rn = 1
"""


def _landing_with_ids_sql(select_typed: str, key: list[str], columns: list[str], order: list[str], id_col: str) -> str:
    cols = ", ".join(columns)
    return f"""
WITH typed AS ({select_typed}),
unique_rows AS (
  SELECT DISTINCT * FROM typed WHERE transaction_hash IS NULL
  UNION ALL
  SELECT {cols} FROM (
    SELECT *, row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {duck.nulls_last(columns)}) AS rn
    FROM typed WHERE transaction_hash IS NOT NULL
  ) WHERE rn = 1
)
SELECT block_number * {ID_BLOCK_SHIFT} + row_number() OVER (PARTITION BY block_number ORDER BY {duck.nulls_last(order)}) AS {id_col},
       {cols}
FROM unique_rows
"""


ASSIGN_TRACE_IDS_SQL = _landing_with_ids_sql(
    f"""SELECT transaction_hash, block_number, trace_address, call_type, error AS trace_error,
           from_address, to_address, {duck.parse_amount('value')} AS eth_value FROM raw_traces""",
    ["transaction_hash", "trace_address"],
    TRACE_COLUMNS,
    TRACE_ID_ORDER,
    "trace_id",
)

ASSIGN_LOG_IDS_SQL = _landing_with_ids_sql(
    """SELECT transaction_hash, block_number, log_index, address AS contract_address, data, topics
       FROM raw_logs""",
    ["transaction_hash", "log_index"],
    LOG_COLUMNS,
    LOG_ID_ORDER,
    "log_id",
)
