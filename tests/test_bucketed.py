"""How bucketed tables are stored."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import LongType, StringType, StructField, StructType

from blockfold.sinks.bucketed import BucketedTable

SCHEMA = StructType([StructField("block_number", LongType()), StructField("hash", StringType())])


def _codecs(path: Path) -> set[str]:
    metadata = [pq.ParquetFile(f).metadata for f in path.rglob("*.parquet")]
    return {m.row_group(0).column(0).compression for m in metadata if m.num_row_groups}


def test_appended_and_replaced_rows_are_stored_with_zstd(spark, tmp_path):
    table = BucketedTable(spark, f"{tmp_path}/rows", SCHEMA, bucket_size=10).create()
    table.append(spark.createDataFrame([(1, "0xa"), (11, "0xb")], SCHEMA))
    assert _codecs(tmp_path / "rows") == {"ZSTD"}
    table.replace_range(spark.createDataFrame([(2, "0xc"), (12, "0xd")], SCHEMA), 0, 19, f"{tmp_path}/staging")
    assert {tuple(r) for r in table.read().collect()} == {(2, "0xc"), (12, "0xd")}
    assert _codecs(tmp_path / "rows") == {"ZSTD"} and _codecs(tmp_path / "staging") == {"ZSTD"}
