"""Stage-one cleaning of the raw tables: type the text columns and keep one row per key.

- Blocks are keyed by hash: rows without a hash are dropped, and two hashes at one height both
  stay (an orphaned block is a different block).
- Transactions are keyed by hash; rows without a hash are dropped.
- Traces are keyed by (transaction hash, call path); NULL hashes compare equal and are kept.

The survivor of each key is the least row by all output columns, NULLs last (see ``dedupe``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfold.functions import duck
from blockfold.functions.numbers import AMOUNT_TYPE, with_parsed
from blockfold.operators.dedupe import least_row_per_key

CLEAN_BLOCK_COLUMNS = ["number", "timestamp", "hash", "gas_used", "gas_limit"]
CLEAN_TRANSACTION_COLUMNS = [
    "hash",
    "block_number",
    "transaction_index",
    "from_address",
    "to_address",
    "value",
    "gas",
    "gas_price",
]
CLEAN_TRACE_COLUMNS = [
    "transaction_hash",
    "block_number",
    "trace_address",
    "call_type",
    "error",
    "from_address",
    "to_address",
    "value",
]


def type_blocks(raw_blocks: DataFrame) -> DataFrame:
    typed = with_parsed(
        raw_blocks.select("number", "timestamp", "hash", "gas_used", "gas_limit"),
        [("gas_used", "long", "gas_used"), ("gas_limit", "long", "gas_limit")],
    )
    return typed.select(*CLEAN_BLOCK_COLUMNS)


def type_transactions(raw_transactions: DataFrame) -> DataFrame:
    typed = with_parsed(
        raw_transactions.select(*CLEAN_TRANSACTION_COLUMNS),
        [("value", "amount", "value"), ("gas", "long", "gas"), ("gas_price", "long", "gas_price")],
    )
    return typed.select(*CLEAN_TRANSACTION_COLUMNS)


def clean_blocks(raw_blocks: DataFrame) -> DataFrame:
    """Headers with a hash, gas fields typed, one row per block hash."""
    typed = type_blocks(raw_blocks.filter(F.col("hash").isNotNull()))
    return least_row_per_key(typed, ["hash"])


def clean_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Transactions with a hash, value as exact amount, gas fields typed, one row per hash."""
    typed = type_transactions(raw_transactions.filter(F.col("hash").isNotNull()))
    return least_row_per_key(typed, ["hash"])


def clean_traces(raw_traces: DataFrame) -> DataFrame:
    """Traces with value parsed (0 when unreadable), call type lower-cased, one row per call."""
    parsed = with_parsed(raw_traces.select(*CLEAN_TRACE_COLUMNS), [("value", "amount", "value")])
    typed = parsed.select(
        "transaction_hash",
        "block_number",
        "trace_address",
        F.lower("call_type").alias("call_type"),
        "error",
        "from_address",
        "to_address",
        F.coalesce(F.col("value"), F.lit(0).cast(AMOUNT_TYPE)).alias("value"),
    )
    return least_row_per_key(typed, ["transaction_hash", "trace_address"])


def blocks_one_per_height(clean: DataFrame) -> DataFrame:
    """Cleaned blocks reduced to one row per height: the least hash wins.

    Joining facts to blocks by height must not multiply rows when a height has an orphaned
    second block.
    """
    return least_row_per_key(clean, ["number"], order=["hash", "timestamp", "gas_used", "gas_limit"])


# DuckDB SQL stating the same results, over the raw tables registered as views (used by tests).
CLEAN_TRANSACTIONS_SQL = f"""
WITH typed AS (
  SELECT hash, block_number, transaction_index, from_address, to_address,
         {duck.parse_amount('value')} AS value,
         {duck.parse_long('gas')} AS gas,
         {duck.parse_long('gas_price')} AS gas_price
  FROM raw_transactions WHERE hash IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hash ORDER BY {duck.nulls_last(CLEAN_TRANSACTION_COLUMNS)}) AS rn
  FROM typed
)
SELECT {', '.join(CLEAN_TRANSACTION_COLUMNS)} FROM ranked WHERE rn = 1
"""

CLEAN_BLOCKS_SQL = f"""
WITH typed AS (
  SELECT number, timestamp, hash,
         {duck.parse_long('gas_used')} AS gas_used,
         {duck.parse_long('gas_limit')} AS gas_limit
  FROM raw_blocks WHERE hash IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hash ORDER BY {duck.nulls_last(CLEAN_BLOCK_COLUMNS)}) AS rn
  FROM typed
)
SELECT {', '.join(CLEAN_BLOCK_COLUMNS)} FROM ranked WHERE rn = 1
"""

CLEAN_TRACES_SQL = f"""
WITH typed AS (
  SELECT transaction_hash, block_number, trace_address, lower(call_type) AS call_type, error,
         from_address, to_address,
         coalesce({duck.parse_amount('value')}, CAST(0 AS DECIMAL(38,0))) AS value
  FROM raw_traces
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_hash, trace_address
                               ORDER BY {duck.nulls_last(CLEAN_TRACE_COLUMNS)}) AS rn
  FROM typed
)
SELECT {', '.join(CLEAN_TRACE_COLUMNS)} FROM ranked WHERE rn = 1
"""

# Cleaned blocks reduced to one row per height (least hash), as a reusable DuckDB subquery.
BLOCKS_ONE_PER_HEIGHT_SQL = f"""
SELECT number, timestamp, hash, gas_used, gas_limit FROM (
  SELECT *, row_number() OVER (PARTITION BY number ORDER BY {duck.nulls_last(['hash', 'timestamp', 'gas_used', 'gas_limit'])}) AS rn
  FROM ({CLEAN_BLOCKS_SQL}) cb
) WHERE rn = 1
"""
