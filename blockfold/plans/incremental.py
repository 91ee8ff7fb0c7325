"""Incremental refresh of the daily token mart after new rows are landed.

The stored mart is partitioned by day (text key ``yyyy-MM-dd``; ``none`` for the NULL-day group
of transfers whose block is not landed). Landing only inserts, so a day's groups change only
when a new log falls on that day, or a new block moves logs out of the NULL-day group. The
refresh therefore:

1. computes, before landing, which block numbers the batch adds (new logs, new headers) with the
   same anti-joins the landing uses, and materialises them (a small table);
2. lands the batch;
3. maps those blocks to days through the landed headers (NULL when still missing) and always
   re-derives the NULL-day group when anything was added;
4. recomputes the mart for exactly those days from the landing tables and swaps those day
   partitions in (a day left without groups loses its partition).

The result equals a full rebuild; only the touched days are read and rewritten. Touched blocks are
recorded before landing and marked as refreshed after the swap. A run that dies in between leaves its
blocks open, and the next run with the same ``scratch`` folder refreshes their days too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfold.functions.chain import utc_day
from blockfold.operators import marts, transfers
from blockfold.plans.relational import LandingStore, batch_from_lines
from blockfold.sinks.bucketed import new_rows, replace_partitions

DAY_KEY = "day_key"
NULL_DAY = "none"
MART_COLUMNS = ["activity_date", "token_address", "symbol", "total_transfers", "unique_senders", "unique_receivers"]


def day_key(ts_col: str = "activity_date") -> F.Column:
    return F.coalesce(F.date_format(F.col(ts_col), "yyyy-MM-dd"), F.lit(NULL_DAY))


def token_facts(store: LandingStore, token_cache: DataFrame, logs: DataFrame | None = None) -> DataFrame:
    blocks = store.read("blocks")
    logs = store.read("logs") if logs is None else logs
    return marts.elt_token_transfers(transfers.int_token_transfers(logs, token_cache), blocks)


def write_full_mart(spark: SparkSession, store: LandingStore, token_cache: DataFrame, path: str) -> DataFrame:
    mart = marts.elt_daily_token_activity(token_facts(store, token_cache)).withColumn(DAY_KEY, day_key())
    mart.write.mode("overwrite").partitionBy(DAY_KEY).parquet(path)
    return read_mart(spark, path)


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*MART_COLUMNS)


def _touched_blocks(store: LandingStore, batch, scratch: str) -> DataFrame:
    """Block numbers that landing ``batch`` would add logs or headers to (materialised)."""
    stored_logs = store.key_index("logs").rows_near(batch.logs).drop("log_id")
    new_logs = new_rows(batch.logs, stored_logs, ["transaction_hash", "log_index"], null_key="transaction_hash")
    new_blocks = batch.blocks.join(store.blocks_near(batch.blocks).select("block_number"), "block_number", "left_anti")
    touched = new_logs.select("block_number").unionByName(new_blocks.select("block_number")).distinct()
    run = uuid.uuid4().hex
    touched.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{scratch}/touched_blocks")
    return _open_blocks(touched.sparkSession, scratch)


def _open_blocks(spark: SparkSession, scratch: str) -> DataFrame:
    """Touched blocks (block_number, run) of all runs whose days have not been refreshed."""
    done = spark.createDataFrame([], "run string")
    _mark_refreshed(done, scratch)
    refreshed = spark.read.schema("run string").parquet(f"{scratch}/refreshed_runs")
    touched = spark.read.schema("block_number bigint, run string").parquet(f"{scratch}/touched_blocks")
    return touched.join(refreshed, "run", "left_anti")


def _mark_refreshed(runs: DataFrame, scratch: str) -> None:
    runs.coalesce(1).write.mode("append").parquet(f"{scratch}/refreshed_runs")  # a row for each run


def refresh_after_landing(
    spark: SparkSession, store: LandingStore, lines: DataFrame, token_cache: DataFrame, mart_path: str, scratch: str
) -> DataFrame:
    """Land ``lines`` and bring the stored daily token mart up to date; returns the stored mart."""
    batch = store.stage(batch_from_lines(lines))
    touched = _touched_blocks(store, batch, scratch)
    runs = [r[0] for r in touched.select("run").distinct().collect()]
    store.land(batch, staged=True)

    blocks = store.read("blocks")
    days = touched.join(blocks, "block_number", "left").select(utc_day(F.col("block_timestamp")).alias("activity_date"))
    keys = [r[0] for r in days.select(day_key()).distinct().collect()]
    if not keys:
        return read_mart(spark, mart_path)
    if NULL_DAY not in keys:
        keys.append(NULL_DAY)
    real_days = [k for k in keys if k != NULL_DAY]

    day_blocks = blocks.filter(F.date_format(utc_day(F.col("block_timestamp")), "yyyy-MM-dd").isin(real_days)).select("block_number")
    logs = store.read("logs")
    dated_logs = logs.join(day_blocks, "block_number", "left_semi")
    undated_logs = logs.join(blocks.select("block_number"), "block_number", "left_anti")
    facts = token_facts(store, token_cache, dated_logs.unionByName(undated_logs))
    fresh = marts.elt_daily_token_activity(facts).withColumn(DAY_KEY, day_key())
    schema = read_mart(spark, mart_path).schema
    replace_partitions(spark, mart_path, schema, DAY_KEY, fresh, keys)
    _mark_refreshed(spark.createDataFrame([(r,) for r in runs], "run string"), scratch)
    return read_mart(spark, mart_path)
