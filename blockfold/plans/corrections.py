"""Correcting the landed history after a chain reorganisation.

Blocks that the indexer sends again replace everything stored at their heights. A transaction may have moved to
another block meanwhile, so what is stored under its hash elsewhere goes too. Only the buckets that hold such rows
or take new ones are rewritten, and running a correction again leaves the tables as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfold.functions.chain import block_bucket
from blockfold.operators import clean, landing
from blockfold.plans.relational import LANDING_TABLES, LandingStore
from blockfold.session import run_dir
from blockfold.sinks.bucketed import BUCKET_COL
from blockfold.sources import documents

HASH_COLUMNS = {"transactions": "hash", "traces": "transaction_hash", "logs": "transaction_hash"}


def latest_documents(lines: DataFrame) -> DataFrame:
    """For each height the document (``doc``) that was received last; the later line and place decide ties."""
    height = F.col("doc.header.number")
    docs = documents.documents(lines).filter(height.isNotNull())
    return docs.groupBy(height.alias("height")).agg(F.max_by("doc", F.struct("received_at", "line_id", "position")).alias("doc")).select("doc")


def correct_landed_blocks(store: LandingStore, lines: DataFrame) -> DataFrame:
    """Replace what is stored for the blocks in ``lines``; unusable lines change nothing.

    Returns one row per landing table: rows removed, rows added and rows afterwards. A row that comes back
    unchanged counts as removed and added.
    """
    spark, work = store.spark, run_dir(store.spark, "correction")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    docs = saved(latest_documents(lines), "documents")
    received = {
        "blocks": landing.conform_landing_blocks(documents.flatten_blocks(docs)),
        "transactions": clean.clean_transactions(documents.flatten_transactions(docs)),
        "traces": landing.assign_trace_ids(documents.flatten_traces(docs)),
        "logs": landing.assign_log_ids(documents.flatten_logs(docs)),
    }
    received = {name: saved(rows, name) for name, rows in received.items()}
    heights = received["blocks"].select("block_number", F.lit(True).alias("at_height"))
    hashes = received["transactions"].select(F.col("hash").alias("moved_hash"))

    def marked(rows: DataFrame, name: str) -> DataFrame:
        """Rows with ``stale``: whether the received blocks replace them."""
        met, stale = rows.join(heights, "block_number", "left"), F.col("at_height").isNotNull()
        if name in HASH_COLUMNS:
            met, stale = met.join(hashes, F.col(HASH_COLUMNS[name]) == F.col("moved_hash"), "left"), stale | F.col("moved_hash").isNotNull()
        return met.withColumn("stale", stale)

    report = []
    for name in LANDING_TABLES:
        table, fresh = store.table(name), received[name]
        removed = {r[0]: r[1] for r in marked(table.read_all(), name).filter("stale").groupBy(BUCKET_COL).count().collect()}
        added = {r[0]: r[1] for r in fresh.groupBy(block_bucket(F.col("block_number"), store.bucket_size)).count().collect()}
        if name in HASH_COLUMNS:
            store.key_index(name).record(fresh)
        columns = table.schema.names
        table.update_buckets(
            sorted(removed.keys() | added.keys()),
            lambda rows: marked(rows, name).filter("NOT stale").select(columns).unionByName(fresh.select(columns)),
            work,
        )
        report.append((name, sum(removed.values()), sum(added.values()), table.read().count()))
    return spark.createDataFrame(report, "table_name string, rows_removed long, rows_added long, row_count long")
