"""The relational flow: land indexer data with insert-if-absent, then rebuild facts and marts.

Landing tables (block-bucketed Parquet): blocks, transactions, traces, logs, plus an append-only
offset log. A batch is typed by the landing rules and deduplicated (the least row per key wins
inside the batch); a row is inserted only when its key is not stored yet, so stored rows are
never changed and replaying a batch adds nothing. New traces and logs get ids that continue
after the largest id already stored in their block. An index of the stored keys (``sinks.key_index``)
tells which few buckets a batch must be compared with.

After landing, the offset of the pipeline advances to the last block received, never backwards,
and only after the writes succeeded. The published tables are rebuilt in full from the landing
tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blockfold import schemas
from blockfold.operators import clean, landing, marts, tokens, transfers
from blockfold.operators.ids import ID_BLOCK_SHIFT, rank_within_group
from blockfold.functions.chain import block_bucket
from blockfold.sinks.bucketed import COMPRESSION, DEFAULT_BUCKET_SIZE, BucketedTable, new_rows
from blockfold.sinks.key_index import KeyIndex
from blockfold.sources import documents
from blockfold.sources.tables import RawTables

LANDING_TABLES = ("blocks", "transactions", "traces", "logs")
ELT_PIPELINE = "marts_elt"


@dataclass
class Batch:
    """A typed batch for the four landing tables (before insert-if-absent)."""

    blocks: DataFrame
    transactions: DataFrame
    traces: DataFrame
    logs: DataFrame
    last_block: DataFrame | None = None


def typed_batch_from_flat(
    flat_blocks: DataFrame, flat_transactions: DataFrame, flat_traces: DataFrame, flat_logs: DataFrame
) -> Batch:
    """Type flattened rows by the landing rules and keep the least row per key of the batch."""
    return Batch(
        blocks=landing.least_landing_blocks(landing.type_landing_blocks(flat_blocks)),
        transactions=clean.clean_transactions(flat_transactions),
        traces=landing.dedupe_landing_traces(landing.type_landing_traces(flat_traces)),
        logs=landing.dedupe_landing_logs(landing.type_landing_logs(flat_logs)),
    )


def batch_from_lines(lines: DataFrame, docs: DataFrame | None = None) -> Batch:
    """Parse indexer lines and flatten them into a typed batch (``docs``: already parsed)."""
    docs = documents.documents(lines) if docs is None else docs
    batch = typed_batch_from_flat(
        documents.flatten_blocks(docs),
        documents.flatten_transactions(docs),
        documents.flatten_traces(docs),
        documents.flatten_logs(docs),
    )
    batch.last_block = docs.agg(F.max("doc.header.number").alias("last_block"))
    return batch


@dataclass
class LandingStore:
    """The landing tables and offset log of one deployment, below ``root``."""

    spark: SparkSession
    root: str
    bucket_size: int = DEFAULT_BUCKET_SIZE

    def table(self, name: str) -> BucketedTable:
        schema = {
            "blocks": schemas.LANDING_BLOCKS,
            "transactions": schemas.CLEAN_TRANSACTIONS,
            "traces": schemas.LANDING_TRACES,
            "logs": schemas.LANDING_LOGS,
        }[name]
        return BucketedTable(self.spark, f"{self.root}/{name}", schema, bucket_size=self.bucket_size)

    def create(self) -> "LandingStore":
        for name in LANDING_TABLES:
            self.table(name).create()
        offsets = self.spark.createDataFrame([], schemas.INGEST_OFFSETS)
        offsets.write.mode("append").parquet(self.offsets_path)
        return self

    @property
    def offsets_path(self) -> str:
        return f"{self.root}/ingest_offsets"

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def offsets(self) -> DataFrame:
        return self.spark.read.schema(schemas.INGEST_OFFSETS).parquet(self.offsets_path)

    def seed_offsets(self, offsets: DataFrame) -> None:
        offsets.select(*[f.name for f in schemas.INGEST_OFFSETS.fields]).write.mode("append").parquet(self.offsets_path)

    # Insert-if-absent per table; each returns the number of rows added.

    def key_index(self, name: str) -> KeyIndex:
        """Where the keys of a landing table are stored (blocks are found by their number alone)."""
        table = self.table(name)
        return {
            "transactions": lambda: KeyIndex(table, ("hash",)),
            "traces": lambda: KeyIndex(table, ("transaction_hash", "trace_address"), "transaction_hash", ("trace_id",)),
            "logs": lambda: KeyIndex(table, ("transaction_hash", "log_index"), "transaction_hash", ("log_id",)),
        }[name]()

    def blocks_near(self, batch: DataFrame) -> DataFrame:
        """Landed headers of the buckets that the batch's block numbers fall in."""
        bucket = block_bucket(F.col("block_number"), self.bucket_size)
        return self.table("blocks").read_buckets([r[0] for r in batch.select(bucket).distinct().collect()])

    def insert_blocks(self, batch: DataFrame) -> int:
        return self.table("blocks").append(new_rows(batch, self.blocks_near(batch), ["block_number"]))

    def insert_transactions(self, batch: DataFrame) -> int:
        stored = self.key_index("transactions").rows_near(batch, record=True)
        return self.table("transactions").append(new_rows(batch, stored, ["hash"]))

    def _insert_with_ids(self, name: str, batch: DataFrame, key: list[str], id_col: str, order: list[str], slices) -> int:
        stored = self.key_index(name).rows_near(batch, record=True)
        fresh = new_rows(batch, stored.drop(id_col), key, null_key="transaction_hash")
        lo, hi = batch.agg(F.min("block_number"), F.max("block_number")).collect()[0]
        in_range = self.table(name).read(lo, hi) if lo is not None else stored.limit(0)
        base = (
            in_range.join(fresh.select("block_number").distinct(), "block_number", "left_semi")
            .groupBy("block_number")
            .agg(F.max(F.col(id_col) - F.col("block_number") * F.lit(ID_BLOCK_SHIFT)).alias("_base"))
        )
        ranked = rank_within_group(fresh, "block_number", order, slices, rank_col="_rank")
        with_ids = ranked.join(base, "block_number", "left").withColumn(
            id_col,
            F.col("block_number") * F.lit(ID_BLOCK_SHIFT) + F.coalesce("_base", F.lit(0)) + F.col("_rank"),
        )
        return self.table(name).append(with_ids.drop("_rank", "_base"))

    def insert_traces(self, batch: DataFrame) -> int:
        return self._insert_with_ids(
            "traces", batch, ["transaction_hash", "trace_address"], "trace_id", landing.TRACE_ID_ORDER, landing.trace_slices()
        )

    def insert_logs(self, batch: DataFrame) -> int:
        return self._insert_with_ids(
            "logs", batch, ["transaction_hash", "log_index"], "log_id", landing.LOG_ID_ORDER, landing.log_slices()
        )

    def stage(self, batch: Batch) -> Batch:
        """Write the typed batch once below the store, so landing reads it instead of recomputing.

        Landing uses the batch several times (key checks, anti-joins, id ranking); reading the
        written batch keeps its parsing and deduplication to one pass and cuts its lineage.
        """
        folder = f"{self.root}/_incoming/{uuid.uuid4().hex[:12]}"
        staged = {}
        for name in LANDING_TABLES:
            df = getattr(batch, name)
            df.write.mode("overwrite").parquet(f"{folder}/{name}", compression=COMPRESSION)
            staged[name] = self.spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        return Batch(last_block=batch.last_block, **staged)

    def land(self, batch: Batch, staged: bool = False) -> dict[str, int]:
        """Insert-if-absent of a typed batch into all four tables; rows added per table.

        ``staged`` says the batch already comes from ``stage`` (it is then not written again).
        """
        batch = batch if staged else self.stage(batch)
        return {
            "blocks": self.insert_blocks(batch.blocks),
            "transactions": self.insert_transactions(batch.transactions),
            "traces": self.insert_traces(batch.traces),
            "logs": self.insert_logs(batch.logs),
        }

    def last_committed(self, pipeline: str) -> int | None:
        row = self.offsets().filter(F.col("pipeline_name") == pipeline).agg(F.max("last_block")).collect()[0]
        return row[0]

    def commit_offset(self, pipeline: str, last_block: int | None) -> int | None:
        """Append an offset commit up to ``last_block``; the offset never moves backwards."""
        previous = self.last_committed(pipeline)
        if last_block is None:
            return previous
        value = last_block if previous is None else max(previous, last_block)
        now = dt.datetime.now(dt.timezone.utc)
        self.spark.createDataFrame([(pipeline, int(value), now)], schemas.INGEST_OFFSETS).write.mode("append").parquet(
            self.offsets_path
        )
        return value


def load_landing_from_raw(store: LandingStore, raw: RawTables) -> dict[str, int]:
    """Initial landing of the raw tables (typed, deduplicated, with ids) into a new, empty store.

    The store holds nothing yet, so rows are appended without the insert-if-absent anti-joins.
    """
    return {
        "blocks": store.table("blocks").append(landing.conform_landing_blocks(raw.blocks)),
        "transactions": store.table("transactions").append(clean.clean_transactions(raw.transactions)),
        "traces": store.table("traces").append(landing.assign_trace_ids(raw.traces)),
        "logs": store.table("logs").append(landing.assign_log_ids(raw.logs)),
    }


def ingest_lines(store: LandingStore, lines: DataFrame, pipeline: str = ELT_PIPELINE) -> dict[str, int]:
    """Parse, flatten and land indexer lines; then commit the offset to the last block received.

    The lines are parsed once: the parsed documents are kept for the four landings and the
    offset, then released.
    """
    docs = documents.documents(lines).persist()
    try:
        batch = batch_from_lines(lines, docs)
        added = store.land(batch)
        last = batch.last_block.collect()[0][0]
    finally:
        docs.unpersist()
    store.commit_offset(pipeline, last)
    return added


def rows_added_frame(spark: SparkSession, added: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(t, int(added[t])) for t in LANDING_TABLES], "table_name string, rows_added bigint")


def landing_logs_as_raw(logs: DataFrame) -> DataFrame:
    """Landing logs in raw column names (for token discovery)."""
    return logs.select("transaction_hash", "block_number", "log_index", F.col("contract_address").alias("address"), "data", "topics")


def build_published(store: LandingStore, token_cache: DataFrame) -> dict[str, DataFrame]:
    """The five published tables, rebuilt in full from the landing tables and the token cache."""
    blocks = store.read("blocks")
    token_facts = marts.elt_token_transfers(transfers.int_token_transfers(store.read("logs"), token_cache), blocks)
    return {
        "tokens": marts.elt_dim_tokens(token_cache),
        "token_transfers": token_facts,
        "native_transfers": marts.elt_native_transfers(transfers.int_native_transfers(store.read("traces")), blocks),
        "daily_token_activity": marts.elt_daily_token_activity(token_facts),
        "daily_network_activity": marts.elt_daily_network_activity(blocks, store.read("transactions")),
    }


def publish_overwrite(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Overwrite a published table in full and return it as stored."""
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


def publish_counted(spark: SparkSession, df: DataFrame, path: str) -> int:
    obs = Observation(f"publish-{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return int(obs.get["n"])


def publish_all(store: LandingStore, token_cache: DataFrame, warehouse: str) -> DataFrame:
    """Rebuild the published tables below ``warehouse``; one row per table with its row count."""
    built = build_published(store, token_cache).items()
    counts = [(name, publish_counted(store.spark, df, f"{warehouse}/{name}")) for name, df in built]
    return store.spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_cache(spark: SparkSession, store: LandingStore, cache_path: str, calls: DataFrame) -> int:
    """Add decoded rows of unseen tokens (discovered in the landing logs) to the cache table.

    Stored rows win: only tokens missing from the cache are added.
    """
    cache = spark.read.schema(schemas.TOKEN_METADATA).parquet(cache_path)
    fresh = tokens.refresh_token_metadata(landing_logs_as_raw(store.read("logs")), cache, calls)
    obs = Observation(f"tokens-{uuid.uuid4().hex[:8]}")
    fresh.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(cache_path)
    return int(obs.get["n"])


def run_relational(
    spark: SparkSession,
    store: LandingStore,
    lines: DataFrame,
    cache_path: str,
    calls: DataFrame,
    warehouse: str,
) -> DataFrame:
    """One relational run: land new lines, refresh the token cache, rebuild the published tables.

    Returns one row per published table with its row count.
    """
    ingest_lines(store, lines)
    refresh_cache(spark, store, cache_path, calls)
    return publish_all(store, spark.read.schema(schemas.TOKEN_METADATA).parquet(cache_path), warehouse)


def replace_range_from_lines(
    spark: SparkSession, table: BucketedTable, lines: DataFrame, staging_root: str
) -> DataFrame:
    """Reload the transaction table for the block range the lines cover: the batch wins inside it.

    The range is the smallest to largest block number among the parsed documents; the batch is
    one row per hash (least row). An empty batch empties the range.
    """
    docs = documents.documents(lines)
    bounds = docs.agg(F.min("doc.header.number"), F.max("doc.header.number")).collect()[0]
    batch = clean.clean_transactions(documents.flatten_transactions(docs))
    if bounds[0] is not None:
        table.replace_range(batch, int(bounds[0]), int(bounds[1]), staging_root)
    return table.read()
