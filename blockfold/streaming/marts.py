"""Facts and daily marts kept current by a stream of raw rows, equal to a batch rebuild at the end.

Raw logs, block headers and transactions arrive as files, in any order: a log may come before
its block. One streaming query reads every source (a tagged union, each source advancing its own
file offsets) and each micro-batch, in ``foreachBatch``:

1. finds what the new rows can change: their blocks, plus blocks of stored rows that share a key
   with a new row (a key's surviving row can sit in another block);
2. appends the new raw rows to block-bucketed state tables;
3. recomputes the token transfer fact for exactly those blocks from the state (surviving row per
   key, per-block ids, block time) and swaps those blocks in;
4. recomputes the daily marts for the days those blocks fell on before and after the batch
   (plus the NULL-day group of transfers whose block is missing) and swaps those days in.

Distinct counts stay exact because affected days are recomputed from rows rather than summed
across batches (Spark has no exact streaming distinct). The days before a batch are written down
under its id before anything changes, so a replay after a crash still refreshes the days that rows
have left. It appends raw rows a second time; every derived table is a function of the distinct raw
rows, so it comes out the same.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from blockfold import schemas
from blockfold.functions.chain import utc_day
from blockfold.operators import clean, landing, marts, transfers
from blockfold.operators.joins import bounded_broadcast, may_match, with_key_among
from blockfold.sinks.bucketed import DEFAULT_BUCKET_SIZE, BucketedTable, replace_partitions

DAY_KEY = "day_key"
NULL_DAY = "none"
DAYS_BEFORE = "mart string, day string"
SOURCE_SCHEMAS = {
    "logs": schemas.RAW_LOGS,
    "blocks": schemas.RAW_BLOCKS,
    "transactions": schemas.RAW_TRANSACTIONS,
}

# Block numbers broadcast to filter stored rows (8 bytes each).
MAX_BROADCAST_BLOCKS = 2_000_000


def _small(blocks: DataFrame) -> DataFrame:
    """Broadcast block numbers when a bounded count shows they are few."""
    return bounded_broadcast(blocks, MAX_BROADCAST_BLOCKS)


def _day_key(ts: F.Column) -> F.Column:
    return F.coalesce(F.date_format(utc_day(ts), "yyyy-MM-dd"), F.lit(NULL_DAY))


@dataclass
class ChainMartStream:
    """Stream-maintained token transfer fact, daily token mart and daily network mart.

    A micro-batch takes up to ``max_files_per_trigger`` files of each source, given as one number or for each
    source. Every batch recomputes what it touches, so many small files are better taken together.
    """

    spark: SparkSession
    root: str
    token_cache: DataFrame
    sources: dict[str, str]
    max_files_per_trigger: int | dict[str, int] = 1
    bucket_size: int = DEFAULT_BUCKET_SIZE
    _state: dict[str, BucketedTable] = field(default_factory=dict)
    _schemas: dict[str, object] = field(default_factory=dict)

    # Storage.
    def state(self, kind: str) -> BucketedTable:
        if kind not in self._state:
            col = "number" if kind == "blocks" else "block_number"
            self._state[kind] = BucketedTable(
                self.spark, f"{self.root}/state_{kind}", SOURCE_SCHEMAS[kind], block_col=col, bucket_size=self.bucket_size
            ).create()
        return self._state[kind]

    @property
    def fact_path(self) -> str:
        return f"{self.root}/token_transfers"

    def fact_table(self) -> BucketedTable:
        schema = self._fact_schema()
        return BucketedTable(self.spark, self.fact_path, schema, bucket_size=self.bucket_size)

    def _fact_schema(self):
        if "fact" in self._schemas:
            return self._schemas["fact"]
        empty_logs = self.spark.createDataFrame([], schemas.LANDING_LOGS)
        empty_blocks = self.spark.createDataFrame([], schemas.LANDING_BLOCKS)
        schema = marts.elt_token_transfers(transfers.int_token_transfers(empty_logs, self.token_cache), empty_blocks).schema
        self._schemas["fact"] = schema
        return schema

    def _mart_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _mart_schema(self, name: str) -> StructType:
        if name not in self._schemas:
            if name == "daily_token_activity":
                df = marts.elt_daily_token_activity(self._empty_facts())
            else:
                df = marts.elt_daily_network_activity(
                    self.spark.createDataFrame([], schemas.LANDING_BLOCKS),
                    self.spark.createDataFrame([], schemas.CLEAN_TRANSACTIONS),
                )
            self._schemas[name] = df.schema
        return self._schemas[name]

    def _read_mart(self, name: str) -> DataFrame:
        stored = StructType(list(self._mart_schema(name).fields) + [StructField(DAY_KEY, StringType(), True)])
        return self.spark.read.schema(stored).parquet(self._mart_path(name)).drop(DAY_KEY)

    def _create(self) -> None:
        for kind in self.sources:
            self.state(kind)
        self.fact_table().create()
        for name in ("daily_token_activity", "daily_network_activity"):
            empty = self.spark.createDataFrame([], self._mart_schema(name)).withColumn(DAY_KEY, F.lit(NULL_DAY))
            empty.write.mode("append").partitionBy(DAY_KEY).parquet(self._mart_path(name))

    def _empty_facts(self) -> DataFrame:
        return self.spark.createDataFrame([], self._fact_schema())

    # Reading results.
    def token_transfers(self) -> DataFrame:
        return self.fact_table().read()

    def daily_token_activity(self) -> DataFrame:
        return self._read_mart("daily_token_activity")

    def daily_network_activity(self) -> DataFrame:
        return self._read_mart("daily_network_activity")

    # Derivations over the state.
    def _conformed_blocks(self, numbers: DataFrame | None = None) -> DataFrame:
        raw = self.state("blocks").read()
        if numbers is not None:
            raw = raw.join(numbers.select(F.col("block_number").alias("number")), "number", "left_semi")
        return landing.conform_landing_blocks(raw)

    def _facts_for_blocks(self, affected: DataFrame) -> DataFrame:
        logs = self.state("logs").read()
        in_blocks = logs.join(_small(affected), "block_number", "left_semi")
        # A key's surviving row depends on its rows in all blocks. Rows of other keys may come along: they can only
        # lie in other blocks, which are left out below.
        hashed = F.col("transaction_hash").isNotNull()
        rivals = may_match(logs.filter(hashed), in_blocks.filter(hashed), ["transaction_hash", "log_index"])
        candidates = rivals.unionByName(in_blocks.filter(~hashed))
        landed = landing.assign_log_ids(candidates).join(affected, "block_number", "left_semi")
        blocks = self._conformed_blocks(affected) if "blocks" in self.sources else self.spark.createDataFrame([], schemas.LANDING_BLOCKS)
        return marts.elt_token_transfers(transfers.int_token_transfers(landed, self.token_cache), blocks)

    def _fact_days(self, affected: DataFrame) -> DataFrame:
        return self.fact_table().read().join(affected, "block_number", "left_semi").select(
            _day_key(F.col("block_timestamp")).alias(DAY_KEY)
        )

    def _refresh_token_mart(self, day_keys: list[str]) -> None:
        if not day_keys:
            return
        table = self.fact_table()
        real = [k for k in day_keys if k != NULL_DAY]
        blocks = self._conformed_blocks() if "blocks" in self.sources else None
        parts = [self.spark.createDataFrame([], self._fact_schema())]
        if real and blocks is not None:
            day_blocks = blocks.filter(_day_key(F.col("block_timestamp")).isin(real)).select("block_number")
            lo, hi = day_blocks.agg(F.min("block_number"), F.max("block_number")).collect()[0]
            if lo is not None:
                # The days' blocks span a block range, so only its buckets are read.
                parts.append(table.read(int(lo), int(hi)).join(day_blocks, "block_number", "left_semi"))
        if NULL_DAY in day_keys:
            parts.append(table.read().filter(F.col("block_timestamp").isNull()))
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        mart = marts.elt_daily_token_activity(rows).withColumn(DAY_KEY, _day_key(F.col("activity_date")))
        path = self._mart_path("daily_token_activity")
        replace_partitions(self.spark, path, self._mart_schema("daily_token_activity"), DAY_KEY, mart, day_keys)

    def _clean_transactions_for_blocks(self, numbers: DataFrame) -> DataFrame:
        tx = self.state("transactions").read()
        numbers = _small(numbers)
        hashes = tx.join(numbers, "block_number", "left_semi").select("hash").filter(F.col("hash").isNotNull())
        # Rows of other hashes that come along lie in other blocks.
        winners = clean.clean_transactions(may_match(tx, hashes, ["hash"]))
        return winners.join(numbers, "block_number", "left_semi")

    def _refresh_network_mart(self, day_keys: list[str]) -> None:
        real = [k for k in day_keys if k != NULL_DAY]
        if not real:
            return
        blocks = self._conformed_blocks()
        day_blocks = blocks.filter(_day_key(F.col("block_timestamp")).isin(real))
        tx = self._clean_transactions_for_blocks(day_blocks.select("block_number"))
        mart = marts.elt_daily_network_activity(day_blocks, tx).withColumn(DAY_KEY, _day_key(F.col("activity_date")))
        path = self._mart_path("daily_network_activity")
        replace_partitions(self.spark, path, self._mart_schema("daily_network_activity"), DAY_KEY, mart, real)

    # The micro-batch.
    def _each_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            self._apply(batch, batch_id)
        finally:
            batch.unpersist()

    def _days_before(self, batch_id: int, days: dict[str, set[str]]) -> dict[str, set[str]]:
        """Record the days that each mart's affected blocks fall on, and return those of all attempts at this batch."""
        path = f"{self.root}/_days_before/{batch_id}"
        rows = [(mart, day) for mart, found in days.items() for day in sorted(found)]
        self.spark.createDataFrame(rows, DAYS_BEFORE).coalesce(1).write.mode("append").parquet(path)
        recorded = self.spark.read.schema(DAYS_BEFORE).parquet(path).distinct().collect()
        return {mart: {r.day for r in recorded if r.mart == mart} for mart in days}

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        new = {kind: batch.filter(F.col("kind") == kind).select(f"{kind}.*") for kind in self.sources}
        affected_parts = []
        if "logs" in new:
            logs = new["logs"]
            stored = self.state("logs").read()
            keys = logs.filter(F.col("transaction_hash").isNotNull()).select("transaction_hash", "log_index")
            sharing = with_key_among(stored, keys, ["transaction_hash", "log_index"]).select("block_number")
            affected_parts += [logs.select("block_number"), sharing]
        if "blocks" in new:
            affected_parts.append(new["blocks"].select(F.col("number").alias("block_number")))
        tx_blocks = None
        if "transactions" in new:
            tx = new["transactions"]
            stored_tx = self.state("transactions").read()
            tx_keys = tx.select("hash").filter(F.col("hash").isNotNull())
            sharing_tx = with_key_among(stored_tx, tx_keys, ["hash"]).select("block_number")
            tx_blocks = tx.select("block_number").unionByName(sharing_tx)

        scratch = f"{self.root}/_scratch"
        affected = None
        if affected_parts:
            union = affected_parts[0]
            for p in affected_parts[1:]:
                union = union.unionByName(p)
            union.filter(F.col("block_number").isNotNull()).distinct().write.mode("overwrite").parquet(f"{scratch}/affected")
            affected = self.spark.read.parquet(f"{scratch}/affected")
        if tx_blocks is not None:
            tx_blocks.filter(F.col("block_number").isNotNull()).distinct().write.mode("overwrite").parquet(f"{scratch}/tx_blocks")
            tx_blocks = self.spark.read.parquet(f"{scratch}/tx_blocks")

        # Days the affected blocks fell on before this batch.
        old_token_days: set[str] = set()
        old_block_days: set[str] = set()
        if affected is not None and "logs" in self.sources:
            old_token_days = {r[0] for r in self._fact_days(affected).distinct().collect()}
        if affected is not None and "blocks" in self.sources and "transactions" in self.sources:
            old_block_days = {
                r[0] for r in self._conformed_blocks(affected).select(_day_key(F.col("block_timestamp"))).distinct().collect()
            }

        before = self._days_before(batch_id, {"token": old_token_days, "network": old_block_days})

        for kind, rows in new.items():
            self.state(kind).append(rows)

        if affected is not None and "logs" in self.sources:
            facts = self._facts_for_blocks(affected)
            facts.write.mode("overwrite").parquet(f"{scratch}/facts")
            staged = self.spark.read.schema(facts.schema).parquet(f"{scratch}/facts")
            self.fact_table().replace_blocks(staged, affected, f"{scratch}/staging")
            new_days = {r[0] for r in self._fact_days(affected).distinct().collect()}
            self._refresh_token_mart(sorted(before["token"] | new_days))

        if "transactions" in self.sources and "blocks" in self.sources:
            numbers = None
            if affected is not None:
                numbers = affected
            if tx_blocks is not None:
                numbers = tx_blocks if numbers is None else numbers.unionByName(tx_blocks).distinct()
            if numbers is not None:
                new_days = {
                    r[0] for r in self._conformed_blocks(numbers).select(_day_key(F.col("block_timestamp"))).distinct().collect()
                }
                self._refresh_network_mart(sorted(before["network"] | new_days))

    def start(self, available_now: bool = True, checkpoint: str | None = None) -> StreamingQuery:
        self._create()
        streams = []
        files = self.max_files_per_trigger
        for kind, path in self.sources.items():
            s = (
                self.spark.readStream.schema(SOURCE_SCHEMAS[kind])
                .option("maxFilesPerTrigger", files[kind] if isinstance(files, dict) else files)
                .parquet(path)
            )
            cols = [F.lit(kind).alias("kind")]
            for other in self.sources:
                if other == kind:
                    cols.append(F.struct(*[F.col(c) for c in s.columns]).alias(other))
                else:
                    cols.append(F.lit(None).cast(SOURCE_SCHEMAS[other]).alias(other))
            streams.append(s.select(*cols))
        union = streams[0]
        for s in streams[1:]:
            union = union.unionByName(s)
        writer = union.writeStream.foreachBatch(self._each_batch).option(
            "checkpointLocation", checkpoint or f"{self.root}/_checkpoint"
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()
