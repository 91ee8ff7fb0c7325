"""Streaming extract-and-land: indexer lines arrive as files and are landed continuously.

The source is a folder of Parquet files with the indexer's response lines (``line_id``,
``request_from``, ``request_to``, ``received_at``, ``line``). Each micro-batch is parsed,
flattened and landed with insert-if-absent (``plans.relational``), then the pipeline's offset is
committed up to the last block received, never backwards.

Exactly-once end state with an at-least-once sink: ``foreachBatch`` may replay a micro-batch
after a failure, and insert-if-absent makes the replay add nothing. Rows added per micro-batch
are recorded in a log partitioned by batch id and overwritten per batch, so a replayed batch
replaces its own record instead of adding a second one. The checkpoint keeps which files were
processed, so a restarted query resumes after the last committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blockfold.plans.relational import ELT_PIPELINE, LANDING_TABLES, LandingStore, ingest_lines
from blockfold.schemas import BLOCK_DOCUMENT_LINES


@dataclass
class DocumentIngestStream:
    """A restartable stream landing indexer lines from ``source_dir`` into ``store``."""

    spark: SparkSession
    source_dir: str
    store: LandingStore
    checkpoint_dir: str
    max_files_per_trigger: int = 1
    pipeline: str = ELT_PIPELINE

    @property
    def batch_log_path(self) -> str:
        return f"{self.checkpoint_dir}_batches"

    def _each_batch(self, lines: DataFrame, batch_id: int) -> None:
        lines.persist()
        try:
            added = ingest_lines(self.store, lines, self.pipeline)
        finally:
            lines.unpersist()
        record = self.spark.createDataFrame(
            [(int(batch_id), t, int(added[t])) for t in LANDING_TABLES],
            "batch_id long, table_name string, rows_added long",
        )
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = self.spark.conf.get(key, None)
        self.spark.conf.set(key, "dynamic")
        try:
            record.write.mode("overwrite").partitionBy("batch_id").parquet(self.batch_log_path)
        finally:
            self.spark.conf.set(key, previous if previous is not None else "static")

    def _create_batch_log(self) -> None:
        empty = self.spark.createDataFrame([], "table_name string, rows_added long, batch_id long")
        empty.write.mode("append").partitionBy("batch_id").parquet(self.batch_log_path)

    def start(self, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        self._create_batch_log()
        lines = (
            self.spark.readStream.schema(BLOCK_DOCUMENT_LINES)
            .option("maxFilesPerTrigger", self.max_files_per_trigger)
            .parquet(self.source_dir)
        )
        writer = lines.writeStream.foreachBatch(self._each_batch).option("checkpointLocation", self.checkpoint_dir)
        if processing_time is not None:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def rows_added(self) -> DataFrame:
        """Rows added per landing table over all recorded micro-batches."""
        tables = self.spark.createDataFrame([(t,) for t in LANDING_TABLES], "table_name string")
        log = self.spark.read.schema("table_name string, rows_added long, batch_id long").parquet(self.batch_log_path)
        sums = log.groupBy("table_name").agg(F.sum("rows_added").alias("rows_added"))
        return tables.join(sums, "table_name", "left").select(
            "table_name", F.coalesce("rows_added", F.lit(0)).cast("long").alias("rows_added")
        )

    def row_counts(self) -> DataFrame:
        rows = [(t, self.store.read(t).count()) for t in LANDING_TABLES]
        return self.spark.createDataFrame(rows, "table_name string, row_count long")


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; surface its failure if it had one."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
