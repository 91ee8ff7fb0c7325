"""Tables that are published together: several tables and an offset change in one step.

Each publication writes the block buckets that it changes into a folder of its own and leaves all earlier files
as they are. It takes effect when one small file is added to the log: for each changed bucket the folder that
now holds it, and the last block finished. Readers take the newest entry of each bucket. So a run that stops
at any point leaves the old state or the new one, never a mix, and running it again is safe.

Folders that no bucket refers to any more may be deleted by whoever operates the tables.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blockfold.sinks.bucketed import BUCKET_COL, DEFAULT_BUCKET_SIZE, BucketedTable

LOG = "version bigint, table_name string, block_bucket bigint, folder string, last_block bigint"


@dataclass(frozen=True)
class PublishedTables:
    """Block-bucketed tables below ``root`` that change together. One run publishes at a time."""

    spark: SparkSession
    root: str
    schemas: dict[str, StructType]
    bucket_size: int = DEFAULT_BUCKET_SIZE

    def create(self) -> PublishedTables:
        self.spark.createDataFrame([], LOG).write.mode("append").parquet(f"{self.root}/log")
        return self

    def _log(self) -> DataFrame:
        return self.spark.read.schema(LOG).parquet(f"{self.root}/log")

    def last_block(self) -> int | None:
        """The last block up to which the tables are finished."""
        return self._log().agg(F.max("last_block")).first()[0]

    def _buckets(self, name: str) -> dict[int, str]:
        """The folder that holds each bucket of a table. There is one entry for each bucket, so they are few."""
        newest = self._log().filter(F.col("table_name") == name).groupBy(BUCKET_COL).agg(F.max_by("folder", "version").alias("folder"))
        return {r[BUCKET_COL]: r["folder"] for r in newest.collect() if r["folder"]}

    def _read(self, name: str, buckets: dict[int, str]) -> DataFrame:
        paths = [f"{self.root}/{folder}/{name}/{BUCKET_COL}={bucket}" for bucket, folder in sorted(buckets.items())]
        schema = self.schemas[name]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, name: str, start: int | None = None, end: int | None = None) -> DataFrame:
        """A table's rows in an inclusive block range (``None`` leaves a side open), as last published."""
        buckets = self._buckets(name)
        kept, inside = {}, F.lit(True)
        for bucket, folder in buckets.items():
            if (start is None or bucket >= start // self.bucket_size) and (end is None or bucket <= end // self.bucket_size):
                kept[bucket] = folder
        if start is not None:
            inside = inside & (F.col("block_number") >= start)
        if end is not None:
            inside = inside & (F.col("block_number") <= end)
        return self._read(name, kept).filter(inside)

    def publish(self, tables: dict[str, DataFrame], start: int, end: int) -> dict[str, int]:
        """Make the rows of all ``tables`` in ``[start, end]`` exactly the given ones, and count ``end`` as finished.

        Other blocks stay as they are. The last finished block never moves backwards. Returns the rows in
        the range for each table.
        """
        folder = f"data-{uuid.uuid4().hex[:12]}"
        low, high = start // self.bucket_size, end // self.bucket_size
        version = (self._log().agg(F.max("version")).first()[0] or 0) + 1
        within = F.col("block_number").between(start, end)
        entries, counts = [(version, None, None, None, end)], {}
        for name, rows in tables.items():
            before = {b: f for b, f in self._buckets(name).items() if low <= b <= high}
            edges = {b: f for b, f in before.items() if b in (low, high)}  # buckets between them are replaced whole
            table = BucketedTable(self.spark, f"{self.root}/{folder}/{name}", self.schemas[name], bucket_size=self.bucket_size)
            written = table.append(rows.filter(within).unionByName(self._read(name, edges).filter(~within)))
            after = {r[BUCKET_COL]: r["n"] for r in table.read_all().groupBy(BUCKET_COL).agg(F.count_if(within).alias("n")).collect()} if written else {}
            entries += [(version, name, bucket, folder if bucket in after else None, None) for bucket in sorted(before | after)]
            counts[name] = sum(after.values())
        self.spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return counts
