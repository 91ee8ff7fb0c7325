"""Typed readers for the landed raw tables.

Every table is read with its declared schema (no inference), so a missing column is an error
at read time rather than a silent NULL, and Spark prunes columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfold import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the declared schema of ``name``."""
    return spark.read.schema(schemas.RAW_SCHEMAS[name]).parquet(table_path(root, name))


def in_block_range(df: DataFrame, start: int | None, end: int | None, col: str = "block_number") -> DataFrame:
    """Keep rows whose block number lies in the inclusive range; ``None`` leaves a side open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end))
    return df.filter(cond)


@dataclass(frozen=True)
class RawTables:
    """The raw input tables of one folder, read lazily with declared schemas."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def blocks(self) -> DataFrame:
        return self.table("raw_blocks")

    @property
    def transactions(self) -> DataFrame:
        return self.table("raw_transactions")

    @property
    def traces(self) -> DataFrame:
        return self.table("raw_traces")

    @property
    def logs(self) -> DataFrame:
        return self.table("raw_logs")

    @property
    def documents(self) -> DataFrame:
        return self.table("block_documents")

    @property
    def token_metadata(self) -> DataFrame:
        return self.table("token_metadata")

    @property
    def token_calls(self) -> DataFrame:
        return self.table("token_calls")

    @property
    def ingest_offsets(self) -> DataFrame:
        return self.table("ingest_offsets")
