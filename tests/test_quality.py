import pytest

from blockfold.operators import  offsets, quality
from blockfold.sources.tables import RawTables
from tests.sqlcheck import assert_same, duck_for


def test_orphan_blocks(spark, table_dir):
    raw = RawTables(spark, table_dir)
    assert_same(quality.orphan_blocks(raw.blocks), duck_for(table_dir), quality.ORPHAN_BLOCKS_SQL)


def test_missing_blocks(spark, table_dir):
    raw = RawTables(spark, table_dir)
    df = quality.missing_blocks(raw.blocks, raw.transactions, raw.traces, raw.logs)
    assert_same(df, duck_for(table_dir), quality.MISSING_BLOCKS_SQL)


def test_block_height_gaps(spark, table_dir):
    raw = RawTables(spark, table_dir)
    assert_same(quality.block_height_gaps(raw.blocks), duck_for(table_dir), quality.BLOCK_HEIGHT_GAPS_SQL)


def test_block_height_gaps_across_buckets(spark):
    blocks = spark.createDataFrame([(n, 0, "h", None, None) for n in [3, 4, 9, 10, 11, 25, 26, 40]], "number long, timestamp long, hash string, gas_used string, gas_limit string")
    got = sorted(tuple(r) for r in quality.block_height_gaps(blocks, bucket=10).collect())
    assert got == [(5, 8, 4), (12, 24, 13), (27, 39, 13)]


def test_duplicate_key_conflicts(spark, table_dir):
    raw = RawTables(spark, table_dir)
    tables = {"raw_blocks": raw.blocks, "raw_transactions": raw.transactions, "raw_traces": raw.traces, "raw_logs": raw.logs}
    assert_same(quality.duplicate_key_conflicts(tables), duck_for(table_dir), quality.DUPLICATE_KEY_CONFLICTS_SQL)


def test_unresolved_transfer_hashes(spark, table_dir):
    raw = RawTables(spark, table_dir)
    assert_same(quality.unresolved_transfer_hashes(raw.logs), duck_for(table_dir), quality.UNRESOLVED_TRANSFER_HASHES_SQL)


def test_unparseable_amounts(spark, table_dir):
    raw = RawTables(spark, table_dir)
    assert_same(quality.unparseable_amounts(raw.transactions, raw.traces), duck_for(table_dir), quality.UNPARSEABLE_AMOUNTS_SQL)


def test_next_block_range(spark, table_dir):
    raw = RawTables(spark, table_dir)
    assert_same(offsets.next_block_range(raw.ingest_offsets), duck_for(table_dir), offsets.NEXT_BLOCK_RANGE_SQL)


def test_block_chunks(spark, table_dir):
    raw = RawTables(spark, table_dir)
    assert_same(offsets.block_chunks(raw.blocks), duck_for(table_dir), offsets.BLOCK_CHUNKS_SQL)


def test_block_chunks_example(spark):
    bounds = spark.createDataFrame([(1, 1201)], "range_start long, range_end long")
    assert [tuple(r) for r in offsets.chunks_of(bounds).orderBy("chunk_start").collect()] == [(1, 500), (501, 1000), (1001, 1201)]
