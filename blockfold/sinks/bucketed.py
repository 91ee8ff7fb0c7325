"""Block-bucketed Parquet tables: append, read a block range, insert-if-absent, replace a range.

Every stored table is Parquet partitioned by ``block_bucket = block_number div bucket_size``.
Any inclusive block range maps to a contiguous set of buckets, so a range read prunes partitions
(``PartitionFilters`` in the scan) and a range rewrite touches only the buckets it overlaps.

Writes go through Spark only:

- appends are ``mode("append")``;
- a range replacement where nothing is stored yet is an append. Any other first writes the new
  content of the touched buckets to a staging folder (cutting lineage, because a table cannot be
  overwritten while it is being read), then swaps it in with a dynamic partition overwrite; a
  touched bucket left with no rows is overwritten with an empty static partition insert, which
  removes its storage.

The swap is not atomic across buckets. It assumes one writer per table; rerunning the same
replacement gives the same table, so a failed run is retried rather than repaired.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from blockfold.functions.chain import block_bucket

BUCKET_COL = "block_bucket"
DEFAULT_BUCKET_SIZE = 1000
#: Hashes and addresses are hexadecimal text. Parquet's default codec, snappy, hardly shrinks it; zstd halves it.
COMPRESSION = "zstd"


@contextmanager
def _dynamic_overwrite(spark: SparkSession):
    """Overwrite only the partitions that receive rows, for the duration of one write."""
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, previous if previous is not None else "static")


def bucket_range(start: int, end: int, bucket_size: int) -> tuple[int, int]:
    return start // bucket_size, end // bucket_size


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table at ``path`` partitioned by block bucket, with a declared schema."""

    spark: SparkSession
    path: str
    schema: StructType
    block_col: str = "block_number"
    bucket_size: int = DEFAULT_BUCKET_SIZE

    @property
    def stored_schema(self) -> StructType:
        return StructType(list(self.schema.fields) + [StructField(BUCKET_COL, LongType(), True)])

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(f.name).cast(f.dataType) for f in self.schema.fields],
            block_bucket(F.col(self.block_col), self.bucket_size).alias(BUCKET_COL),
        )

    def create(self) -> "BucketedTable":
        """Create the table folder with no rows (idempotent for an existing table)."""
        empty = self.spark.createDataFrame([], self.stored_schema)
        empty.write.mode("append").partitionBy(BUCKET_COL).parquet(self.path)
        return self

    def read_all(self) -> DataFrame:
        return self.spark.read.schema(self.stored_schema).parquet(self.path)

    def read(self, start: int | None = None, end: int | None = None) -> DataFrame:
        """Rows of the inclusive block range (``None`` leaves a side open), without the bucket."""
        df = self.read_all()
        cond: Column = F.lit(True)
        if start is not None:
            cond = cond & (F.col(BUCKET_COL) >= F.lit(start // self.bucket_size)) & (
                F.col(self.block_col) >= F.lit(start)
            )
        if end is not None:
            cond = cond & (F.col(BUCKET_COL) <= F.lit(end // self.bucket_size)) & (
                F.col(self.block_col) <= F.lit(end)
            )
        return df.filter(cond).drop(BUCKET_COL)

    def read_buckets(self, buckets: list[int]) -> DataFrame:
        """Rows of whole buckets, without the bucket."""
        return self.read_all().filter(F.col(BUCKET_COL).isin(buckets)).drop(BUCKET_COL)

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rows with their bucket, each bucket in one task or, if it is large, in a few.

        So a write gives few files for each bucket, however many tasks the rows come from.
        """
        return self._with_bucket(df).hint("rebalance", BUCKET_COL)

    def append(self, df: DataFrame, clustered: bool = False) -> int:
        """Add rows; returns how many. ``clustered`` is as in ``replace_range``."""
        return self._write(df, "append", self.path, F.lit(True), clustered)

    def _write(self, df: DataFrame, mode: str, path: str, counted: Column, clustered: bool) -> int:
        """Write rows by bucket and return how many of them meet ``counted``."""
        rows = self._with_bucket(df) if clustered else self._clustered(df)
        # Counted above the exchange: what lies below it is skipped, count and all, when it gives no row.
        seen = Observation(f"rows-{uuid.uuid4().hex[:12]}")
        rows.observe(seen, F.count_if(counted).alias("n")).write.mode(mode).partitionBy(BUCKET_COL).parquet(path, compression=COMPRESSION)
        return int(seen.get["n"])

    def replace_range(self, batch: DataFrame, start: int, end: int, staging_root: str, clustered: bool = False) -> int:
        """Make the rows of ``[start, end]`` exactly ``batch``; rows outside the range stay.

        An empty batch empties the range. Buckets left without rows lose their storage. Returns the
        number of rows in the range.

        ``clustered`` says that the batch was read from bucketed tables and not shuffled since. Each of its
        buckets then lies in few tasks already, and the rows are written where they are.
        """
        lo, hi = bucket_range(start, end, self.bucket_size)
        inside = batch.filter(F.col(self.block_col).between(start, end))
        if self.read_all().filter(F.col(BUCKET_COL).between(lo, hi)).isEmpty():
            return self.append(inside, clustered)  # nothing to replace, so the rows needn't be staged first
        touched = self.read_all().filter(F.col(BUCKET_COL).between(lo, hi)).drop(BUCKET_COL)
        outside = touched.filter(~F.col(self.block_col).between(start, end))
        staging = f"{staging_root.rstrip('/')}/stage-{uuid.uuid4().hex[:12]}"
        count = self._write(outside.unionByName(inside), "overwrite", staging, F.col(self.block_col).between(start, end), clustered)
        staged = self.spark.read.schema(self.stored_schema).parquet(staging)
        # Only buckets that hold rows before or after take part, however wide the range is.
        stored = self.read_all().filter(F.col(BUCKET_COL).between(lo, hi))
        before, after = ({r[0] for r in t.select(BUCKET_COL).distinct().collect()} for t in (stored, staged))
        if before | after:
            self._swap(staged, sorted(before | after), sorted(before - after))
        return count

    def update_buckets(self, buckets: list[int], change: Callable[[DataFrame], DataFrame], staging_root: str) -> None:
        """Rewrite the rows of whole buckets by ``change``, whose rows must belong to these buckets."""
        if buckets:
            staging = f"{staging_root.rstrip('/')}/stage-{uuid.uuid4().hex[:12]}"
            self._clustered(change(self.read_buckets(buckets))).write.partitionBy(BUCKET_COL).parquet(staging, compression=COMPRESSION)
            staged = self.spark.read.schema(self.stored_schema).parquet(staging)
            filled = {r[0] for r in staged.select(BUCKET_COL).distinct().collect()}
            self._swap(staged, buckets, [b for b in buckets if b not in filled])

    def replace_blocks(self, rows: DataFrame, blocks: DataFrame, staging_root: str) -> None:
        """Make the rows of the block numbers in ``blocks`` (column ``block_number``) exactly ``rows``.

        Only the buckets holding those blocks are rewritten; other blocks in them stay.
        """
        keys = blocks.select(F.col("block_number").alias(self.block_col)).distinct()
        buckets = sorted(
            r[0] for r in keys.select(block_bucket(F.col(self.block_col), self.bucket_size)).distinct().collect()
        )
        if not buckets:
            return
        touched = self.read_buckets(buckets)
        kept = touched.join(keys, self.block_col, "left_anti")
        fresh = rows.join(keys, self.block_col, "left_semi")
        staging = f"{staging_root.rstrip('/')}/stage-{uuid.uuid4().hex[:12]}"
        self._clustered(kept.unionByName(fresh)).write.mode("overwrite").partitionBy(BUCKET_COL).parquet(staging, compression=COMPRESSION)
        staged = self.spark.read.schema(self.stored_schema).parquet(staging)
        kept_buckets = {r[0] for r in staged.select(BUCKET_COL).distinct().collect()}
        self._swap(staged, buckets, [b for b in buckets if b not in kept_buckets])

    def _swap(self, staged: DataFrame, touched: list[int], emptied: list[int]) -> None:
        name = f"blockfold_swap_{uuid.uuid4().hex[:12]}"
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        self.spark.sql(
            f"CREATE TABLE {name} ({cols}, {BUCKET_COL} bigint) USING parquet OPTIONS (compression '{COMPRESSION}') "
            f"PARTITIONED BY ({BUCKET_COL}) LOCATION '{self.path}'"
        )
        try:
            # Only the touched buckets are registered, so a table with many buckets is not listed.
            specs = " ".join(f"PARTITION ({BUCKET_COL} = {b})" for b in touched)
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
            with _dynamic_overwrite(self.spark):
                staged.write.mode("overwrite").insertInto(name)
            nulls = ", ".join(
                f"CAST(NULL AS {f.dataType.simpleString()})" for f in self.schema.fields
            )
            for b in emptied:
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {name} PARTITION ({BUCKET_COL} = {b}) "
                    f"SELECT {nulls} WHERE false"
                )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def null_safe_key_match(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return F.expr("true") if not cols else _and([left[c].eqNullSafe(right[c]) for c in cols])


def _and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def new_rows(batch: DataFrame, stored: DataFrame, key: list[str], null_key: str | None = None) -> DataFrame:
    """Rows of ``batch`` whose key is not among the stored rows (``left_anti``).

    ``stored`` should be cut to the buckets that may hold the batch's keys (``sinks.key_index``).

    When ``null_key`` is given, batch rows where that column is NULL are compared with stored
    rows on every column, NULL-safely: such rows never conflict unless identical.
    """
    if null_key is None:
        return batch.join(stored.select(*key), key, "left_anti")
    keyed = batch.filter(F.col(null_key).isNotNull())
    unkeyed = batch.filter(F.col(null_key).isNull())
    stored_keyed = stored.filter(F.col(null_key).isNotNull()).select(*key)
    stored_unkeyed = stored.filter(F.col(null_key).isNull()).select(*batch.columns)
    fresh_keyed = keyed.join(stored_keyed, key, "left_anti")
    cond = null_safe_key_match(unkeyed, stored_unkeyed, batch.columns)
    fresh_unkeyed = unkeyed.join(stored_unkeyed, cond, "left_anti")
    return fresh_keyed.unionByName(fresh_unkeyed)


def replace_partitions(
    spark: SparkSession, path: str, schema: StructType, part_col: str, rows: DataFrame, keys: list[str]
) -> None:
    """Make partitions ``keys`` of the table at ``path`` hold exactly ``rows`` (other partitions stay).

    ``rows`` must carry ``part_col`` (text) and only values from ``keys``; keys left without rows
    lose their storage. Writes through a temporary catalog table: dynamic overwrite for keys with
    rows, an empty static overwrite for keys without.
    """
    name = f"blockfold_parts_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}, `{part_col}` string) USING parquet PARTITIONED BY (`{part_col}`) LOCATION '{path}'")
    try:
        specs = " ".join(f"PARTITION (`{part_col}` = '{k.replace(chr(39), chr(39) * 2)}')" for k in keys)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
        ordered = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], F.col(part_col).cast("string"))
        staged_keys = {r[0] for r in ordered.select(part_col).distinct().collect()}
        with _dynamic_overwrite(spark):
            ordered.write.mode("overwrite").insertInto(name)
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema.fields)
        for k in keys:
            if k not in staged_keys:
                literal = k.replace("'", "''")
                spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{part_col}` = '{literal}') SELECT {nulls} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
