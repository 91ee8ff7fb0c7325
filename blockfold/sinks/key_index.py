"""An index of the keys that a bucketed table holds, so that a landing batch needn't scan the table.

The index lists the hash of each key with the block bucket of its row, partitioned by a part of the hash. A
batch reads only the parts that its keys fall in, and then only those buckets of the table in which a key may
be stored. Rows there are compared by their real keys, so an index entry without a row does no harm.

That allows a safe order of writes: the entries of a batch are added before its rows. A run that stops in
between leaves entries too many, never too few. An index that is missing or was lost is built again from the
table, and counts as there only when it is complete.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockfold.functions.chain import block_bucket
from blockfold.sinks.bucketed import BUCKET_COL, BucketedTable

ENTRIES = "key_hash bigint, block_bucket bigint, part int"
COMPLETE = "folder string, made_at timestamp"
# Key hashes of a batch (8 bytes each) that may be broadcast to filter the index.
MAX_BROADCAST_HASHES = 2_000_000


@dataclass(frozen=True)
class KeyIndex:
    """The index of ``table`` by the columns ``key``, kept beside it.

    Rows whose ``null_key`` column is NULL have no key: they are found by all columns but ``ignored``.
    ``parts`` is how finely the index is cut; it must stay the same for one index.
    """

    table: BucketedTable
    key: tuple[str, ...]
    null_key: str | None = None
    ignored: tuple[str, ...] = ()
    parts: int = 32

    @property
    def path(self) -> str:
        return f"{self.table.path}_keys"

    def _entries(self, rows: DataFrame) -> DataFrame:
        """The distinct entries of rows, typed as stored so that equal keys hash alike."""
        typed = {f.name: F.col(f.name).cast(f.dataType) for f in self.table.schema.fields if f.name not in self.ignored}
        found: Column = F.xxhash64(*[typed[k] for k in self.key])
        if self.null_key is not None:
            found = F.when(F.col(self.null_key).isNull(), F.xxhash64(*typed.values())).otherwise(found)
        bucket = block_bucket(F.col(self.table.block_col), self.table.bucket_size)
        entries = rows.select(found.alias("key_hash"), bucket.alias(BUCKET_COL)).distinct()
        return entries.withColumn("part", F.pmod("key_hash", F.lit(self.parts)).cast("int"))

    def _add(self, entries: DataFrame, folder: str) -> None:
        entries.hint("rebalance", "part").write.mode("append").partitionBy("part").parquet(f"{self.path}/{folder}")

    def _read(self, folder: str) -> DataFrame:
        return self.table.spark.read.schema(ENTRIES).parquet(f"{self.path}/{folder}")

    def _current(self) -> str:
        """The folder of the newest complete index; one is built when there is none."""
        spark = self.table.spark
        try:
            made = spark.read.schema(COMPLETE).parquet(f"{self.path}/complete").orderBy(F.desc("made_at")).first()
            if made is not None and self._read(made["folder"]) is not None:
                return made["folder"]
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        return self.rebuild()

    def rebuild(self) -> str:
        """Build the index from the table, in a new folder. Many small additions become few files."""
        folder = f"entries-{uuid.uuid4().hex[:12]}"
        self._add(self._entries(self.table.read()), folder)
        made = self.table.spark.range(1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("made_at"))
        made.write.mode("append").parquet(f"{self.path}/complete")
        return folder

    def record(self, rows: DataFrame) -> None:
        """Add the keys of rows that are about to be stored without a look at the stored keys."""
        self._add(self._entries(rows).select("key_hash", BUCKET_COL, "part"), self._current())

    def matches(self, batch: DataFrame, folder: str | None = None) -> DataFrame:
        """Entries of the index whose key hash occurs in the batch; only the parts it touches are read."""
        entries = self._entries(batch)
        touched = entries.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()
        hashes = entries.select("key_hash")
        if sum(r["n"] for r in touched) <= MAX_BROADCAST_HASHES:
            hashes = F.broadcast(hashes)
        index = self._read(folder or self._current())
        return index.filter(F.col("part").isin([r["part"] for r in touched])).join(hashes, "key_hash", "left_semi")

    def rows_near(self, batch: DataFrame, record: bool = False) -> DataFrame:
        """The table's rows of all buckets that may hold a key of the batch.

        With ``record`` the batch's keys are added to the index, which must happen before its rows are stored.
        """
        folder = self._current()
        found = self.matches(batch, folder).select("key_hash", BUCKET_COL).distinct().persist()
        try:
            buckets = [r[0] for r in found.select(BUCKET_COL).distinct().collect()]
            if record:
                self._add(self._entries(batch).join(found, ["key_hash", BUCKET_COL], "left_anti").select("key_hash", BUCKET_COL, "part"), folder)
        finally:
            found.unpersist()
        return self.table.read_buckets(buckets)
