"""The address dimension: activity, partners and tokens of every address that takes part in a transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfold.operators.clean import BLOCKS_ONE_PER_HEIGHT_SQL
from blockfold.operators.transfers import DECODE_TOKEN_TRANSFERS_SQL, INTERNAL_ETH_TRANSFERS_SQL


def dim_addresses(native: DataFrame, tokens: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per address (lower case) that sent or received a native or token transfer.

    ``blocks`` are cleaned headers, one per height. Transfers in blocks that are missing count, but don't move
    ``first_seen`` and ``last_seen``. A transfer to oneself is both sent and received, and makes no counterparty.

    Distinct partners and tokens are counted in two steps, the first by address and partner, so that an address
    with a large share of all transfers is spread over tasks.
    """
    parties = [F.lower("from_address").alias("sender"), F.lower("to_address").alias("receiver")]
    moved = native.select("block_number", "token_address", *parties).unionByName(tokens.select("block_number", "token_address", *parties))
    times = blocks.select(F.col("number").alias("block_number"), F.timestamp_seconds("timestamp").alias("time"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    ends = F.array(
        F.struct(F.col("sender").alias("address"), F.col("receiver").alias("other"), one.alias("sent"), none.alias("received")),
        F.struct(F.col("receiver").alias("address"), F.col("sender").alias("other"), none.alias("sent"), one.alias("received")),
    )
    each = moved.join(times, "block_number", "left").select("time", "token_address", F.explode(ends).alias("end")).select("time", "token_address", "end.*")
    return (
        each.filter(F.col("address").isNotNull())
        .groupBy("address")
        .agg(
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
            F.sum("sent").alias("n_sent"),
            F.sum("received").alias("n_received"),
            F.count_distinct(F.when(F.col("other") != F.col("address"), F.col("other"))).alias("n_counterparties"),
            F.count_distinct("token_address").alias("n_tokens"),
        )
    )


# DuckDB SQL stating the same result over the raw tables (used by tests).
DIM_ADDRESSES_SQL = f"""
WITH moved AS (
  SELECT block_number, token_address, lower(from_address) AS s, lower(to_address) AS r FROM ({INTERNAL_ETH_TRANSFERS_SQL}) n
  UNION ALL
  SELECT block_number, token_address, lower(from_address), lower(to_address) FROM ({DECODE_TOKEN_TRANSFERS_SQL}) t
), people AS (SELECT s AS address FROM moved WHERE s IS NOT NULL UNION SELECT r FROM moved WHERE r IS NOT NULL)
SELECT p.address, to_timestamp(min(b.timestamp)) AS first_seen, to_timestamp(max(b.timestamp)) AS last_seen,
       count(*) FILTER (s = p.address) AS n_sent, count(*) FILTER (r = p.address) AS n_received,
       count(DISTINCT CASE WHEN s = p.address THEN r ELSE s END) FILTER (s IS DISTINCT FROM r) AS n_counterparties,
       count(DISTINCT m.token_address) AS n_tokens
FROM people p JOIN moved m ON p.address = m.s OR p.address = m.r
LEFT JOIN ({BLOCKS_ONE_PER_HEIGHT_SQL}) b ON m.block_number = b.number
GROUP BY p.address
"""
