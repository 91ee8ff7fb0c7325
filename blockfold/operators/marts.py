"""Published facts, dimensions and daily marts, plus reporting queries over them.

Relational flow (landing tables -> facts -> marts):

- ``elt_token_transfers`` / ``elt_native_transfers``: relational transfers with block time.
- ``elt_daily_network_activity``: per UTC day, blocks, transactions, distinct senders, gas offered.
- ``elt_daily_token_activity``: per UTC day, token and symbol, distinct transactions, senders and
  receivers.
- ``elt_dim_tokens``: the token cache as a table.

Transfer pipeline (cleaned tables -> fact and dimension):

- ``etl_fact_transfers``: unified transfers with block time.
- ``etl_dim_transactions``: cleaned transactions with block time, block gas used and the ratio of
  the block's gas used to the transaction's gas limit (it can far exceed 1 by definition).

Blocks are never broadcast by hint: they grow with the chain. Joins to blocks are shuffle joins
that adaptive execution may turn into broadcasts when the runtime size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockfold.functions import duck
from blockfold.functions.chain import block_time, utc_day
from blockfold.operators.clean import (
    BLOCKS_ONE_PER_HEIGHT_SQL,
    CLEAN_TRANSACTIONS_SQL,
    blocks_one_per_height,
)
from blockfold.operators.landing import CONFORM_LANDING_BLOCKS_SQL
from blockfold.operators.transfers import (
    DECODE_TOKEN_TRANSFERS_SQL,
    ENRICH_TOKEN_TRANSFERS_SQL,
    INT_NATIVE_TRANSFERS_SQL,
    INT_TOKEN_TRANSFERS_SQL,
    UNIFIED_COLUMNS,
    UNIFIED_TRANSFERS_SQL,
)

ELT_TOKEN_TRANSFER_COLUMNS = [
    "log_id",
    "transaction_hash",
    "block_number",
    "block_timestamp",
    "from_address",
    "to_address",
    "token_address",
    "raw_amount",
    "symbol",
    "decimals",
]
ELT_NATIVE_TRANSFER_COLUMNS = [
    "trace_id",
    "transaction_hash",
    "block_number",
    "block_timestamp",
    "from_address",
    "to_address",
    "eth_value",
]
TOKEN_DIM_COLUMNS = ["token_address", "token_name", "symbol", "decimals", "total_supply", "supply_source"]
DIM_TRANSACTION_COLUMNS = [
    "hash",
    "block_number",
    "transaction_index",
    "from_address",
    "to_address",
    "value",
    "gas",
    "gas_price",
    "gas_used",
    "block_timestamp",
    "gas_efficiency",
]
TOP_TOKENS_PER_DAY = 10
# Distinct-count sketches: 2^14 registers give about 0.8% relative standard error while a group
# never holds more than a fixed-size sketch (small groups stay in exact list mode).
SKETCH_LG_K = 14


def _block_times(landing_blocks: DataFrame) -> DataFrame:
    return landing_blocks.select("block_number", "block_timestamp")


def elt_token_transfers(int_token: DataFrame, landing_blocks: DataFrame) -> DataFrame:
    """Relational token transfers with block time (NULL when the block is not landed)."""
    return int_token.join(_block_times(landing_blocks), "block_number", "left").select(
        *ELT_TOKEN_TRANSFER_COLUMNS
    )


def elt_native_transfers(int_native: DataFrame, landing_blocks: DataFrame) -> DataFrame:
    """Relational native transfers with block time (NULL when the block is not landed)."""
    return int_native.join(_block_times(landing_blocks), "block_number", "left").select(
        *ELT_NATIVE_TRANSFER_COLUMNS
    )


def elt_dim_tokens(token_metadata: DataFrame) -> DataFrame:
    return token_metadata.select(*TOKEN_DIM_COLUMNS)


def block_days(landing_blocks: DataFrame) -> DataFrame:
    return landing_blocks.select(
        "block_number", utc_day(F.col("block_timestamp")).alias("activity_date")
    )


def elt_daily_network_activity(landing_blocks: DataFrame, landing_transactions: DataFrame) -> DataFrame:
    """Per UTC day: blocks, transactions, distinct senders and total gas offered.

    Days with only empty blocks have 0 counts and NULL gas. Transactions whose block is not
    landed are left out. Blocks are counted from the block table alone, and transactions are
    aggregated per day before meeting the (small) per-day block counts, so the only large join
    is transactions to their block's day.
    """
    days = block_days(landing_blocks)
    blocks_per_day = days.groupBy("activity_date").agg(
        F.count_distinct("block_number").alias("total_blocks")
    )
    tx = landing_transactions.select("block_number", "hash", "from_address", "gas").join(
        days, "block_number"
    )
    # Landed transactions are unique by hash, so counting hashes needs no distinct step; only
    # the sender count is distinct, which Spark plans without an Expand.
    tx_per_day = tx.groupBy("activity_date").agg(
        F.count("hash").alias("total_transactions"),
        F.count_distinct("from_address").alias("unique_active_users"),
        F.try_sum("gas").alias("total_gas_provided"),
    )
    return blocks_per_day.join(tx_per_day, "activity_date", "left").select(
        "activity_date",
        "total_blocks",
        F.coalesce("total_transactions", F.lit(0)).cast("long").alias("total_transactions"),
        F.coalesce("unique_active_users", F.lit(0)).cast("long").alias("unique_active_users"),
        F.col("total_gas_provided").cast("long").alias("total_gas_provided"),
    )


def elt_daily_token_activity(token_transfers: DataFrame) -> DataFrame:
    """Per UTC day, token and symbol: distinct transactions, senders and receivers.

    NULL day and NULL symbol form their own groups; NULL values are not counted.
    """
    return token_transfers.groupBy(
        utc_day(F.col("block_timestamp")).alias("activity_date"), "token_address", "symbol"
    ).agg(
        F.count_distinct("transaction_hash").alias("total_transfers"),
        F.count_distinct("from_address").alias("unique_senders"),
        F.count_distinct("to_address").alias("unique_receivers"),
    )


def etl_fact_transfers(unified: DataFrame, clean_blocks: DataFrame) -> DataFrame:
    """Unified transfers with block time; a height with two hashes adds no rows."""
    blocks = blocks_one_per_height(clean_blocks).select(
        F.col("number").alias("block_number"), block_time(F.col("timestamp")).alias("block_timestamp")
    )
    return unified.join(blocks, "block_number", "left").select(*UNIFIED_COLUMNS, "block_timestamp")


def etl_dim_transactions(clean_transactions: DataFrame, clean_blocks: DataFrame) -> DataFrame:
    """Cleaned transactions with block time, block gas used and block gas used / gas limit."""
    blocks = blocks_one_per_height(clean_blocks).select(
        F.col("number").alias("block_number"),
        F.col("gas_used"),
        block_time(F.col("timestamp")).alias("block_timestamp"),
    )
    joined = clean_transactions.join(blocks, "block_number", "left")
    ratio = F.when(
        F.col("gas") != 0, F.col("gas_used").cast("double") / F.col("gas").cast("double")
    )
    return joined.withColumn("gas_efficiency", ratio).select(*DIM_TRANSACTION_COLUMNS)


def daily_token_volume(enriched: DataFrame, clean_blocks: DataFrame) -> DataFrame:
    """Per UTC date and token: transfer count and total amount in token units."""
    blocks = blocks_one_per_height(clean_blocks).select(
        F.col("number").alias("block_number"), block_time(F.col("timestamp")).alias("block_timestamp")
    )
    rows = enriched.select("block_number", "token_address", "transfer_value_normalized").join(
        blocks, "block_number", "left"
    )
    return rows.groupBy(F.to_date("block_timestamp").alias("activity_date"), "token_address").agg(
        F.count(F.lit(1)).alias("n_transfers"), F.sum("transfer_value_normalized").alias("volume")
    )


def daily_native_volume(native_transfers: DataFrame) -> DataFrame:
    """Per UTC day: positive-value trace count, total wei (NULL past 38 digits), distinct senders."""
    return native_transfers.groupBy(utc_day(F.col("block_timestamp")).alias("activity_date")).agg(
        F.count(F.lit(1)).alias("n_transfers"),
        F.try_sum("eth_value").alias("total_wei"),
        F.count_distinct("from_address").alias("distinct_senders"),
    )


def address_token_net_flow(decoded: DataFrame) -> DataFrame:
    """Per holder address and token: amount received, sent and net, over the whole history.

    Each transfer becomes two legs (receiver and sender) with one ``explode``, so the input is
    scanned once; the per-address sums aggregate partially before the shuffle, which keeps a
    very active address from landing in one task.
    """
    zero = F.lit(0).cast("decimal(38,0)")
    legs = decoded.filter(F.col("value").isNotNull()).select(
        "token_address",
        F.explode(
            F.array(
                F.struct(F.col("to_address").alias("address"), F.col("value").alias("received"), zero.alias("sent")),
                F.struct(F.col("from_address").alias("address"), zero.alias("received"), F.col("value").alias("sent")),
            )
        ).alias("leg"),
    ).select("token_address", "leg.*")
    sums = legs.filter(F.col("address").isNotNull()).groupBy("address", "token_address").agg(
        F.try_sum("received").alias("received"), F.try_sum("sent").alias("sent")
    )
    return sums.select(
        "address",
        "token_address",
        F.col("received").cast("decimal(38,0)").alias("received"),
        F.col("sent").cast("decimal(38,0)").alias("sent"),
        F.try_subtract("received", "sent").cast("decimal(38,0)").alias("net"),
    )


def top_tokens_daily(daily_token_activity: DataFrame, k: int = TOP_TOKENS_PER_DAY, salt_buckets: int = 64) -> DataFrame:
    """For each UTC day, the ``k`` busiest tokens by transactions (ties by address ascending).

    Ranked in two steps so one day with very many tokens never sits in one task: first the top
    ``k`` inside each (day, hash bucket of token), then the top ``k`` of those candidates per day.
    """
    per_token = (
        daily_token_activity.filter(F.col("activity_date").isNotNull())
        .groupBy("activity_date", "token_address")
        .agg(F.sum("total_transfers").cast("long").alias("n_transactions"))
    )
    order = [F.col("n_transactions").desc(), F.col("token_address").asc_nulls_last()]
    bucket = F.pmod(F.hash("token_address"), F.lit(salt_buckets))
    first = per_token.withColumn("_bucket", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("activity_date", "_bucket").orderBy(*order))
    ).filter(F.col("_r") <= k)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("activity_date").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select(
        "activity_date", F.col("rank").cast("int").alias("rank"), "token_address", "n_transactions"
    )


def unknown_token_transfers(decoded: DataFrame, token_metadata: DataFrame) -> DataFrame:
    """Per token without metadata: transfers, distinct transactions, first and last block."""
    unknown = decoded.join(token_metadata.select("token_address"), "token_address", "left_anti")
    return unknown.groupBy("token_address").agg(
        F.count(F.lit(1)).alias("n_transfers"),
        F.count_distinct("transaction_hash").alias("n_transactions"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )


def token_symbol_collisions(token_metadata: DataFrame) -> DataFrame:
    """Symbols (exact text) held by at least two token addresses in the cache."""
    return (
        token_metadata.filter(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count_distinct("token_address").alias("n_tokens"))
        .filter(F.col("n_tokens") >= 2)
    )


def block_gas_utilisation(landing_blocks: DataFrame) -> DataFrame:
    """Per UTC day: landed blocks, total gas used, total gas limit and their ratio.

    Blocks whose gas fields did not parse add to the block count but not to the sums; the ratio
    is NULL for a day without any parsed limit.
    """
    per_day = landing_blocks.groupBy(utc_day(F.col("block_timestamp")).alias("activity_date")).agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.try_sum("gas_used").alias("total_gas_used"),
        F.try_sum("gas_limit").alias("total_gas_limit"),
    )
    ratio = F.try_divide(F.col("total_gas_used").cast("double"), F.col("total_gas_limit").cast("double"))
    return per_day.select("activity_date", "n_blocks", "total_gas_used", "total_gas_limit", ratio.alias("utilisation"))


def reorg_affected_transfers(fact: DataFrame, raw_blocks: DataFrame) -> DataFrame:
    """Transfers of the fact at heights that carry more than one block hash (reload these first).

    Heights with two or more distinct non-NULL hashes are found per height (a small table) and
    the fact rows at those heights are kept with ``n_hashes`` attached.
    """
    heights = (
        raw_blocks.filter(F.col("hash").isNotNull())
        .groupBy(F.col("number").alias("block_number"))
        .agg(F.count_distinct("hash").alias("n_hashes"))
        .filter(F.col("n_hashes") >= 2)
    )
    return fact.join(heights, "block_number").select(*UNIFIED_COLUMNS, "block_timestamp", "n_hashes")


def _estimate(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K)).cast("double")


def approx_daily_token_activity(token_transfers: DataFrame) -> DataFrame:
    """The daily token mart with distinct counts estimated by HLL sketches.

    Each group keeps a bounded sketch instead of every distinct value, and sketches merge across
    partitions, so no distinct values are shuffled.
    """
    return token_transfers.groupBy(
        utc_day(F.col("block_timestamp")).alias("activity_date"), "token_address", "symbol"
    ).agg(
        _estimate("transaction_hash").alias("est_transfers"),
        _estimate("from_address").alias("est_senders"),
        _estimate("to_address").alias("est_receivers"),
    )


def approx_daily_active_senders(landing_blocks: DataFrame, landing_transactions: DataFrame) -> DataFrame:
    """Estimated distinct senders per UTC day of the network mart; days without transactions give 0."""
    days = block_days(landing_blocks)
    all_days = days.select("activity_date").distinct()
    tx = landing_transactions.select("block_number", "from_address").join(days, "block_number")
    est = tx.groupBy("activity_date").agg(_estimate("from_address").alias("est_active_users"))
    return all_days.join(est, "activity_date", "left").select(
        "activity_date", F.coalesce("est_active_users", F.lit(0.0)).alias("est_active_users")
    )


def approx_gas_price_quantiles(clean_transactions: DataFrame, landing_blocks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day: transaction count and approximate median and 90th percentile gas price."""
    tx = clean_transactions.filter(F.col("gas_price").isNotNull()).select("block_number", "gas_price")
    rows = tx.join(block_days(landing_blocks), "block_number")
    q = F.percentile_approx("gas_price", [0.5, 0.9], accuracy)
    return rows.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("n_transactions"), q.alias("_q")
    ).select(
        "activity_date",
        "n_transactions",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
    )


# DuckDB SQL stating the same results over the raw tables (used by tests).
ELT_TOKEN_TRANSFERS_SQL = f"""
SELECT t.log_id, t.transaction_hash, t.block_number, b.block_timestamp, t.from_address, t.to_address,
       t.token_address, t.raw_amount, t.symbol, t.decimals
FROM ({INT_TOKEN_TRANSFERS_SQL}) t LEFT JOIN ({CONFORM_LANDING_BLOCKS_SQL}) b ON t.block_number = b.block_number
"""

ELT_NATIVE_TRANSFERS_SQL = f"""
SELECT t.trace_id, t.transaction_hash, t.block_number, b.block_timestamp, t.from_address, t.to_address, t.eth_value
FROM ({INT_NATIVE_TRANSFERS_SQL}) t LEFT JOIN ({CONFORM_LANDING_BLOCKS_SQL}) b ON t.block_number = b.block_number
"""

ELT_DIM_TOKENS_SQL = "SELECT token_address, token_name, symbol, decimals, total_supply, supply_source FROM token_metadata"

ELT_DAILY_NETWORK_ACTIVITY_SQL = f"""
SELECT {duck.utc_day('b.block_timestamp')} AS activity_date,
       count(DISTINCT b.block_number) AS total_blocks,
       count(DISTINCT t.hash) AS total_transactions,
       count(DISTINCT t.from_address) AS unique_active_users,
       CAST(sum(t.gas) AS BIGINT) AS total_gas_provided
FROM ({CONFORM_LANDING_BLOCKS_SQL}) b LEFT JOIN ({CLEAN_TRANSACTIONS_SQL}) t ON b.block_number = t.block_number
GROUP BY 1
"""

ELT_DAILY_TOKEN_ACTIVITY_SQL = f"""
SELECT {duck.utc_day('block_timestamp')} AS activity_date, token_address, symbol,
       count(DISTINCT transaction_hash) AS total_transfers,
       count(DISTINCT from_address) AS unique_senders,
       count(DISTINCT to_address) AS unique_receivers
FROM ({ELT_TOKEN_TRANSFERS_SQL}) f
GROUP BY 1, 2, 3
"""

ETL_FACT_TRANSFERS_SQL = f"""
SELECT u.*, {duck.block_time('b.timestamp')} AS block_timestamp
FROM ({UNIFIED_TRANSFERS_SQL}) u LEFT JOIN ({BLOCKS_ONE_PER_HEIGHT_SQL}) b ON u.block_number = b.number
"""

ETL_DIM_TRANSACTIONS_SQL = f"""
SELECT t.hash, t.block_number, t.transaction_index, t.from_address, t.to_address, t.value, t.gas,
       t.gas_price, b.gas_used, {duck.block_time('b.timestamp')} AS block_timestamp,
       CAST(b.gas_used AS DOUBLE) / CAST(nullif(t.gas, 0) AS DOUBLE) AS gas_efficiency
FROM ({CLEAN_TRANSACTIONS_SQL}) t LEFT JOIN ({BLOCKS_ONE_PER_HEIGHT_SQL}) b ON t.block_number = b.number
"""

DAILY_TOKEN_VOLUME_SQL = f"""
SELECT CAST({duck.block_time('b.timestamp')} AS DATE) AS activity_date, e.token_address,
       count(*) AS n_transfers, sum(e.transfer_value_normalized) AS volume
FROM ({ENRICH_TOKEN_TRANSFERS_SQL}) e LEFT JOIN ({BLOCKS_ONE_PER_HEIGHT_SQL}) b ON e.block_number = b.number
GROUP BY 1, 2
"""

DAILY_NATIVE_VOLUME_SQL = f"""
SELECT {duck.utc_day('block_timestamp')} AS activity_date, count(*) AS n_transfers,
       sum(eth_value) AS total_wei, count(DISTINCT from_address) AS distinct_senders
FROM ({ELT_NATIVE_TRANSFERS_SQL}) n GROUP BY 1
"""

ADDRESS_TOKEN_NET_FLOW_SQL = f"""
WITH legs AS (
  SELECT to_address AS address, token_address, value AS received, CAST(0 AS DECIMAL(38,0)) AS sent
  FROM ({DECODE_TOKEN_TRANSFERS_SQL}) d WHERE value IS NOT NULL AND to_address IS NOT NULL
  UNION ALL
  SELECT from_address, token_address, CAST(0 AS DECIMAL(38,0)), value
  FROM ({DECODE_TOKEN_TRANSFERS_SQL}) d WHERE value IS NOT NULL AND from_address IS NOT NULL
)
SELECT address, token_address, sum(received) AS received, sum(sent) AS sent,
       sum(received) - sum(sent) AS net
FROM legs GROUP BY 1, 2
"""

TOP_TOKENS_DAILY_SQL = f"""
WITH per_token AS (
  SELECT activity_date, token_address, CAST(sum(total_transfers) AS BIGINT) AS n_transactions
  FROM ({ELT_DAILY_TOKEN_ACTIVITY_SQL}) m WHERE activity_date IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY activity_date ORDER BY n_transactions DESC, token_address ASC NULLS LAST) AS rank
  FROM per_token
)
SELECT activity_date, CAST(rank AS INTEGER) AS rank, token_address, n_transactions FROM ranked WHERE rank <= {TOP_TOKENS_PER_DAY}
"""

UNKNOWN_TOKEN_TRANSFERS_SQL = f"""
SELECT d.token_address, count(*) AS n_transfers, count(DISTINCT d.transaction_hash) AS n_transactions,
       min(d.block_number) AS first_block, max(d.block_number) AS last_block
FROM ({DECODE_TOKEN_TRANSFERS_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM token_metadata m WHERE m.token_address = d.token_address)
GROUP BY 1
"""

TOKEN_SYMBOL_COLLISIONS_SQL = """
SELECT symbol, count(DISTINCT token_address) AS n_tokens FROM token_metadata
WHERE symbol IS NOT NULL GROUP BY 1 HAVING count(DISTINCT token_address) >= 2
"""

BLOCK_GAS_UTILISATION_SQL = f"""
SELECT {duck.utc_day('block_timestamp')} AS activity_date, count(*) AS n_blocks,
       CAST(sum(gas_used) AS BIGINT) AS total_gas_used, CAST(sum(gas_limit) AS BIGINT) AS total_gas_limit,
       CAST(sum(gas_used) AS DOUBLE) / nullif(CAST(sum(gas_limit) AS DOUBLE), 0) AS utilisation
FROM ({CONFORM_LANDING_BLOCKS_SQL}) b GROUP BY 1
"""

REORG_AFFECTED_TRANSFERS_SQL = f"""
SELECT f.*, h.n_hashes FROM ({ETL_FACT_TRANSFERS_SQL}) f
JOIN (SELECT number, count(DISTINCT hash) AS n_hashes FROM raw_blocks WHERE hash IS NOT NULL
      GROUP BY number HAVING count(DISTINCT hash) >= 2) h ON f.block_number = h.number
"""
