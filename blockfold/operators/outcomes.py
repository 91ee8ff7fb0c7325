"""Transaction outcomes: what became of each transaction, and how much it caused."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfold.operators.clean import CLEAN_TRACES_SQL, CLEAN_TRANSACTIONS_SQL
from blockfold.operators.landing import ASSIGN_LOG_IDS_SQL
from blockfold.operators.transfers import DECODE_TOKEN_TRANSFERS_SQL

TOP_FRAME = "[]"


def transaction_outcomes(transactions: DataFrame, traces: DataFrame, logs: DataFrame, token_transfers: DataFrame) -> DataFrame:
    """One receipt-like row per cleaned transaction.

    The top call frame says whether the transaction succeeded (NULL when it was not landed) and which contract it
    created. Frames, logs and token transfers are counted by hash in one pass over all three, before they meet
    the transactions.
    """
    hashed = F.col("transaction_hash").isNotNull()
    top = F.when(F.col("trace_address") == TOP_FRAME, F.struct("error", F.col("to_address").alias("created")))
    parts = [
        traces.filter(hashed).select("transaction_hash", F.lit("traces").alias("part"), top.alias("top")),
        *[t.filter(hashed).select("transaction_hash", F.lit(name).alias("part")) for name, t in (("logs", logs), ("token_transfers", token_transfers))],
    ]
    counts = [F.count_if(F.col("part") == name).alias(f"n_{name}") for name in ("traces", "logs", "token_transfers")]
    caused = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(F.col("transaction_hash").alias("hash")).agg(F.max("top").alias("top"), *counts)
    failed = F.coalesce(F.col("top.error") != "", F.lit(False))
    return transactions.join(caused, "hash", "left").select(
        "hash",
        "block_number",
        "from_address",
        "to_address",
        F.when(failed, "failed").when(F.col("top").isNotNull(), "succeeded").alias("status"),
        F.when(failed, F.col("top.error")).alias("error"),
        F.when(F.col("to_address").isNull(), F.col("top.created")).alias("created_contract"),
        *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_traces", "n_logs", "n_token_transfers")],
        (F.col("gas").cast("decimal(19,0)") * F.col("gas_price").cast("decimal(19,0)")).cast("decimal(38,0)").alias("max_fee"),
    )


# DuckDB SQL stating the same result over the raw tables (used by tests).
TRANSACTION_OUTCOMES_SQL = f"""
WITH ct AS ({CLEAN_TRACES_SQL}),
frames AS (SELECT transaction_hash AS hash, count(*) AS n FROM ct GROUP BY 1),
logs AS (SELECT transaction_hash AS hash, count(*) AS n FROM ({ASSIGN_LOG_IDS_SQL}) l GROUP BY 1),
moves AS (SELECT transaction_hash AS hash, count(*) AS n FROM ({DECODE_TOKEN_TRANSFERS_SQL}) d GROUP BY 1)
SELECT t.hash, t.block_number, t.from_address, t.to_address,
       CASE WHEN top.transaction_hash IS NULL THEN NULL WHEN coalesce(top.error, '') = '' THEN 'succeeded' ELSE 'failed' END AS status,
       nullif(top.error, '') AS error, CASE WHEN t.to_address IS NULL THEN top.to_address END AS created_contract,
       coalesce(frames.n, 0) AS n_traces, coalesce(logs.n, 0) AS n_logs, coalesce(moves.n, 0) AS n_token_transfers,
       CAST(CAST(t.gas AS HUGEINT) * t.gas_price AS DECIMAL(38, 0)) AS max_fee
FROM ({CLEAN_TRANSACTIONS_SQL}) t LEFT JOIN ct top ON top.transaction_hash = t.hash AND top.trace_address = '[]'
LEFT JOIN frames ON frames.hash = t.hash LEFT JOIN logs ON logs.hash = t.hash LEFT JOIN moves ON moves.hash = t.hash
"""
