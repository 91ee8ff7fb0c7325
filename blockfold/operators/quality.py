"""Data-quality checks and reports over raw and published tables.

- ``validate``: evaluates every rule in one aggregation pass and reports failing rows per rule;
  publication is refused when any rule fails (``ValidationFailed``).
- Reports: reorganised heights, blocks referenced but not landed, gaps in landed heights,
  duplicate and conflicting keys, transfer logs without a resolved hash, unreadable amounts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockfold.functions import duck
from blockfold.functions.numbers import parse_amount
from blockfold.operators.dedupe import least_row_per_key
from blockfold.operators.marts import ETL_FACT_TRANSFERS_SQL
from blockfold.operators.transfers import transfer_logs

def fact_transfer_checks() -> list[tuple[str, Column]]:
    """Rules the transfer fact must pass before it is published: (name, failing-row predicate)."""
    return [
        ("no negative transfer values", F.col("transfer_value_normalized") < 0),
        ("no null transaction hashes", F.col("transaction_hash").isNull()),
    ]


# Height gaps are found inside buckets of this many heights, so no window holds more rows.
GAP_BUCKET = 10_000


class ValidationFailed(RuntimeError):
    """Raised when a rule has failing rows; nothing has been written."""

    def __init__(self, report: list[tuple[str, int]]):
        self.report = report
        failed = ", ".join(f"{name}: {n}" for name, n in report if n)
        super().__init__(f"validation failed ({failed})")


def check_counts(df: DataFrame, checks: Sequence[tuple[str, Column]], with_total: bool = False) -> dict[str, int]:
    """Failing-row counts of every rule in one aggregation pass (a NULL predicate passes)."""
    aggs = [F.count_if(F.coalesce(pred, F.lit(False))).alias(f"c{i}") for i, (_, pred) in enumerate(checks)]
    if with_total:
        aggs.append(F.count(F.lit(1)).alias("total"))
    row = df.agg(*aggs).collect()[0]
    out = {name: int(row[f"c{i}"]) for i, (name, _) in enumerate(checks)}
    if with_total:
        out["__rows__"] = int(row["total"])
    return out


def check_report(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """The validation report as a table: check_name, failing_rows, passed (one pass, no action)."""
    counts = df.agg(
        *[F.count_if(F.coalesce(pred, F.lit(False))).alias(f"c{i}") for i, (_, pred) in enumerate(checks)]
    )
    rows = F.array(
        *[F.struct(F.lit(name).alias("check_name"), F.col(f"c{i}").alias("failing_rows")) for i, (name, _) in enumerate(checks)]
    )
    return counts.select(F.explode(rows).alias("r")).select(
        "r.check_name", F.col("r.failing_rows").cast("long").alias("failing_rows"), (F.col("r.failing_rows") == 0).alias("passed")
    )


def validate(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> dict[str, int]:
    """Raise ``ValidationFailed`` when any rule fails; return the counts otherwise."""
    counts = check_counts(df, checks)
    if any(counts.values()):
        raise ValidationFailed(list(counts.items()))
    return counts


def orphan_blocks(raw_blocks: DataFrame) -> DataFrame:
    """Heights landed with at least two distinct non-NULL hashes, hashes sorted ascending."""
    pairs = raw_blocks.filter(F.col("hash").isNotNull()).select("number", "hash").distinct()
    return (
        pairs.groupBy("number")
        .agg(F.count(F.lit(1)).alias("n_hashes"), F.sort_array(F.collect_list("hash")).alias("hashes"))
        .filter(F.col("n_hashes") >= 2)
        .select("number", "n_hashes", "hashes")
    )


def missing_blocks(raw_blocks: DataFrame, raw_transactions: DataFrame, raw_traces: DataFrame, raw_logs: DataFrame) -> DataFrame:
    """Heights referenced by transactions, traces or logs without a landed header, with row counts.

    Each child table is first counted per height (partial aggregation), so only small per-height
    counts are shuffled and joined.
    """
    def per_height(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("block_number").agg(F.count(F.lit(1)).alias(name))

    counts = (
        per_height(raw_transactions, "n_transactions")
        .join(per_height(raw_traces, "n_traces"), "block_number", "full")
        .join(per_height(raw_logs, "n_logs"), "block_number", "full")
    )
    landed = raw_blocks.select(F.col("number").alias("block_number")).filter(F.col("block_number").isNotNull())
    missing = counts.filter(F.col("block_number").isNotNull()).join(landed, "block_number", "left_anti")
    return missing.select(
        "block_number",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_transactions", "n_traces", "n_logs")],
    )


def block_height_gaps(raw_blocks: DataFrame, bucket: int = GAP_BUCKET) -> DataFrame:
    """Maximal runs of heights with no header, between the lowest and highest landed height.

    Each height's successor is found with a window inside its bucket of ``bucket`` heights (a
    bounded group); the last height of a bucket takes the first height of the next non-empty
    bucket from a per-bucket summary, which has one row per bucket.
    """
    heights = raw_blocks.select(F.col("number").alias("n")).filter(F.col("n").isNotNull()).distinct()
    heights = heights.withColumn("b", F.floor(F.col("n") / F.lit(bucket)).cast("long"))
    next_in_bucket = F.lead("n").over(Window.partitionBy("b").orderBy("n"))
    inner = heights.withColumn("next_n", next_in_bucket)
    summary = heights.groupBy("b").agg(F.min("n").alias("first_n"))
    following = summary.select(
        "b", F.lead("first_n").over(Window.orderBy("b")).alias("next_bucket_first")
    )
    linked = inner.join(following, "b", "left").select(
        "n", F.coalesce("next_n", "next_bucket_first").alias("next_n")
    )
    gaps = linked.filter(F.col("next_n") > F.col("n") + 1)
    return gaps.select(
        (F.col("n") + 1).alias("gap_start"),
        (F.col("next_n") - 1).alias("gap_end"),
        (F.col("next_n") - F.col("n") - 1).alias("n_missing"),
    )


# Natural keys of the raw tables, for the duplicate-key report.
RAW_KEYS = {
    "raw_blocks": ["number"],
    "raw_transactions": ["hash"],
    "raw_traces": ["transaction_hash", "trace_address"],
    "raw_logs": ["transaction_hash", "log_index"],
}


def duplicate_key_conflicts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: keys landed more than once, and keys whose rows differ in content."""
    reports = []
    for name, key in RAW_KEYS.items():
        df = tables[name]
        keyed = df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
        per_key = keyed.groupBy(*key).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("n_variants"),
        )
        reports.append(
            per_key.agg(
                F.count_if(F.col("n_rows") >= 2).alias("duplicate_keys"),
                F.count_if(F.col("n_variants") >= 2).alias("conflicting_keys"),
            ).select(F.lit(name).alias("table_name"), "duplicate_keys", "conflicting_keys")
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select(
        "table_name",
        F.col("duplicate_keys").cast("long").alias("duplicate_keys"),
        F.col("conflicting_keys").cast("long").alias("conflicting_keys"),
    )


def unresolved_transfer_hashes(raw_logs: DataFrame) -> DataFrame:
    """Transfer logs whose transaction hash is NULL, one row per (block, log index)."""
    quarantined = transfer_logs(raw_logs).filter(F.col("transaction_hash").isNull()).drop("_topics")
    least = least_row_per_key(quarantined, ["block_number", "log_index"])
    return least.select("block_number", "log_index", F.lower("address").alias("token_address"))


def unparseable_amounts(raw_transactions: DataFrame, raw_traces: DataFrame) -> DataFrame:
    """Raw transactions and traces whose value text is present but not a readable amount."""
    def bad(df: DataFrame, name: str, hash_col: str) -> DataFrame:
        return df.filter(F.col("value").isNotNull() & parse_amount("value").isNull()).select(
            F.lit(name).alias("table_name"),
            F.col(hash_col).alias("transaction_hash"),
            "block_number",
            F.col("value").alias("raw_value"),
        )

    return bad(raw_transactions, "transactions", "hash").unionByName(bad(raw_traces, "traces", "transaction_hash"))


# DuckDB SQL stating the same results over the raw tables (used by tests).
ORPHAN_BLOCKS_SQL = """
SELECT number, count(*) AS n_hashes, list_sort(list(hash)) AS hashes
FROM (SELECT DISTINCT number, hash FROM raw_blocks WHERE hash IS NOT NULL)
GROUP BY number HAVING count(*) >= 2
"""

MISSING_BLOCKS_SQL = """
WITH refs AS (
  SELECT block_number, 1 AS t, 0 AS r, 0 AS l FROM raw_transactions
  UNION ALL SELECT block_number, 0, 1, 0 FROM raw_traces
  UNION ALL SELECT block_number, 0, 0, 1 FROM raw_logs
)
SELECT block_number, CAST(sum(t) AS BIGINT) AS n_transactions, CAST(sum(r) AS BIGINT) AS n_traces,
       CAST(sum(l) AS BIGINT) AS n_logs
FROM refs WHERE block_number IS NOT NULL
  AND block_number NOT IN (SELECT number FROM raw_blocks WHERE number IS NOT NULL)
GROUP BY 1
"""

BLOCK_HEIGHT_GAPS_SQL = """
WITH h AS (SELECT DISTINCT number AS n FROM raw_blocks WHERE number IS NOT NULL),
nxt AS (SELECT n, lead(n) OVER (ORDER BY n) AS next_n FROM h)
SELECT n + 1 AS gap_start, next_n - 1 AS gap_end, next_n - n - 1 AS n_missing
FROM nxt WHERE next_n > n + 1
"""

DUPLICATE_KEY_CONFLICTS_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, count(*) FILTER (WHERE n_rows >= 2) AS duplicate_keys,
       count(*) FILTER (WHERE n_variants >= 2) AS conflicting_keys
FROM (
  SELECT {', '.join(key)}, count(*) AS n_rows, count(DISTINCT ({cols})) AS n_variants
  FROM {name} WHERE {' AND '.join(f'{k} IS NOT NULL' for k in key)}
  GROUP BY {', '.join(key)}
)"""
    for name, key, cols in [
        ("raw_blocks", ["number"], "number, timestamp, hash, gas_used, gas_limit"),
        ("raw_transactions", ["hash"], "hash, block_number, transaction_index, from_address, to_address, value, gas, gas_price"),
        ("raw_traces", ["transaction_hash", "trace_address"], "transaction_hash, block_number, trace_address, call_type, error, from_address, to_address, value"),
        ("raw_logs", ["transaction_hash", "log_index"], "transaction_hash, block_number, log_index, address, data, topics"),
    ]
)

UNRESOLVED_TRANSFER_HASHES_SQL = f"""
SELECT block_number, log_index, lower(address) AS token_address FROM (
  SELECT *, row_number() OVER (PARTITION BY block_number, log_index
      ORDER BY {duck.nulls_last(['transaction_hash', 'block_number', 'log_index', 'address', 'data', 'topics'])}) AS rn
  FROM raw_logs WHERE transaction_hash IS NULL AND {duck.is_transfer('topics')}
) WHERE rn = 1
"""

UNPARSEABLE_AMOUNTS_SQL = f"""
SELECT 'transactions' AS table_name, hash AS transaction_hash, block_number, value AS raw_value
FROM raw_transactions WHERE value IS NOT NULL AND {duck.parse_amount('value')} IS NULL
UNION ALL
SELECT 'traces', transaction_hash, block_number, value
FROM raw_traces WHERE value IS NOT NULL AND {duck.parse_amount('value')} IS NULL
"""

_CHECKS_OVER_FACT_SQL = """
SELECT 'no negative transfer values' AS check_name, count(*) FILTER (WHERE transfer_value_normalized < 0) AS failing_rows
FROM ({fact}) f1
UNION ALL
SELECT 'no null transaction hashes', count(*) FILTER (WHERE transaction_hash IS NULL) FROM ({fact}) f2
"""
VALIDATE_FACT_TRANSFERS_SQL = f"""
SELECT check_name, failing_rows, failing_rows = 0 AS passed
FROM ({_CHECKS_OVER_FACT_SQL.format(fact=ETL_FACT_TRANSFERS_SQL)}) c
"""
