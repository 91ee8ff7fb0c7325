"""Landed blocks of which parts never arrived, found from gaps in what did."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockfold.operators.clean import CLEAN_TRANSACTIONS_SQL
from blockfold.operators.landing import ASSIGN_LOG_IDS_SQL, ASSIGN_TRACE_IDS_SQL, CONFORM_LANDING_BLOCKS_SQL
from blockfold.operators.outcomes import TOP_FRAME

COUNTS = ["missing_transactions", "missing_logs", "untraced_transactions", "unknown_hashes"]


def _unused_numbers(index: str) -> Column:
    """How many whole numbers from 0 to the group's highest ``index`` no row of the group has."""
    used = F.when(F.col(index) >= 0, F.col(index))
    return F.coalesce(F.max(used) + 1 - F.count_distinct(used), F.lit(0))


def incomplete_blocks(blocks: DataFrame, transactions: DataFrame, traces: DataFrame, logs: DataFrame) -> DataFrame:
    """Heights of the landing tables with missing parts, and what is missing there.

    Transactions and logs are numbered within their block, so numbers that are not in use show lost rows. Every
    transaction has a top call frame, and every frame and log a transaction. ``lost_all`` marks blocks that used
    gas but have no transaction. Each check gives rows by height, which are then added up.
    """
    hashes = traces.select("block_number", "transaction_hash").unionByName(logs.select("block_number", "transaction_hash"))
    hashes = hashes.filter(F.col("transaction_hash").isNotNull()).distinct()
    known = transactions.select(F.col("hash").alias("transaction_hash"))
    traced = traces.filter(F.col("trace_address") == TOP_FRAME).select(F.col("transaction_hash").alias("hash"))
    one = F.count(F.lit(1))
    parts = [
        blocks.filter(F.col("gas_used") > 0).select("block_number", F.lit(True).alias("used_gas")),
        transactions.groupBy("block_number").agg(_unused_numbers("transaction_index").alias("missing_transactions"), F.lit(True).alias("has_transactions")),
        logs.groupBy("block_number").agg(_unused_numbers("log_index").alias("missing_logs")),
        transactions.join(traced, "hash", "left_anti").groupBy("block_number").agg(one.alias("untraced_transactions")),
        hashes.join(known, "transaction_hash", "left_anti").groupBy("block_number").agg(one.alias("unknown_hashes")),
    ]
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("block_number")
    lost_all = F.coalesce(F.bool_or("used_gas"), F.lit(False)) & F.bool_or("has_transactions").isNull()
    report = found.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS], lost_all.alias("lost_all"))
    return report.filter(reduce(Column.__or__, [F.col(c) > 0 for c in COUNTS], F.col("lost_all")))


# DuckDB SQL stating the same result over the raw tables (used by tests).
INCOMPLETE_BLOCKS_SQL = f"""
WITH b AS ({CONFORM_LANDING_BLOCKS_SQL}), t AS ({CLEAN_TRANSACTIONS_SQL}), c AS ({ASSIGN_TRACE_IDS_SQL}), l AS ({ASSIGN_LOG_IDS_SQL}),
h AS (SELECT block_number FROM b UNION SELECT block_number FROM t UNION SELECT block_number FROM c UNION SELECT block_number FROM l),
mt AS (SELECT block_number, max(transaction_index) + 1 - count(DISTINCT transaction_index) AS n FROM t GROUP BY 1),
ml AS (SELECT block_number, max(log_index) + 1 - count(DISTINCT log_index) AS n FROM l GROUP BY 1),
ut AS (SELECT block_number, count(*) AS n FROM t WHERE hash NOT IN
       (SELECT transaction_hash FROM c WHERE trace_address = '[]' AND transaction_hash IS NOT NULL) GROUP BY 1),
uh AS (SELECT block_number, count(DISTINCT transaction_hash) AS n
       FROM (SELECT block_number, transaction_hash FROM c UNION ALL SELECT block_number, transaction_hash FROM l) x
       WHERE transaction_hash NOT IN (SELECT hash FROM t) GROUP BY 1),
r AS (
  SELECT h.block_number, coalesce(mt.n, 0) AS missing_transactions, coalesce(ml.n, 0) AS missing_logs,
         coalesce(ut.n, 0) AS untraced_transactions, coalesce(uh.n, 0) AS unknown_hashes,
         coalesce(b.gas_used > 0, false) AND mt.n IS NULL AS lost_all
  FROM h LEFT JOIN b USING (block_number) LEFT JOIN mt USING (block_number) LEFT JOIN ml USING (block_number)
  LEFT JOIN ut USING (block_number) LEFT JOIN uh USING (block_number)
)
SELECT * FROM r WHERE missing_transactions + missing_logs + untraced_transactions + unknown_hashes > 0 OR lost_all
"""
