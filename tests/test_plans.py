"""Jobs with writes: idempotent reruns, range replacement, landing and incremental refresh."""

import os
import tempfile

import pytest

from blockfold import schemas
from blockfold.operators import clean, landing, marts, quality
from blockfold.plans import incremental
from blockfold.plans import relational as rel
from blockfold.sinks.bucketed import BucketedTable
from blockfold.sources import documents
from blockfold.sources.tables import RawTables
from tests.sqlcheck import spark_rows


def _tmp():
    return tempfile.mkdtemp(prefix="run-")


def test_replace_range_keeps_neighbours_and_empties(spark):
    t = BucketedTable(spark, _tmp() + "/t", schemas.RAW_BLOCKS, block_col="number", bucket_size=10).create()
    rows = [(n, n, f"h{n}", None, None) for n in (1, 5, 12, 15, 19, 25, 31)]
    t.append(spark.createDataFrame(rows, schemas.RAW_BLOCKS))
    batch = spark.createDataFrame([(13, 0, "new13", None, None)], schemas.RAW_BLOCKS)
    t.replace_range(batch, 12, 29, _tmp())
    assert sorted(r.number for r in t.read().collect()) == [1, 5, 13, 31]
    t.replace_range(batch, 12, 29, _tmp())
    assert sorted(r.number for r in t.read().collect()) == [1, 5, 13, 31]
    t.replace_range(batch.limit(0), 0, 100, _tmp())
    assert t.read().count() == 0
    assert sorted(r.number for r in t.read(0, 100).collect()) == []


def test_replacing_an_empty_range_writes_the_rows_once(spark):
    t = BucketedTable(spark, _tmp() + "/t", schemas.RAW_BLOCKS, block_col="number", bucket_size=10).create()
    t.append(spark.createDataFrame([(1, 1, "h1", None, None)], schemas.RAW_BLOCKS))
    batch = spark.createDataFrame([(n, 0, f"h{n}", None, None) for n in (9, 13, 25)], schemas.RAW_BLOCKS)
    staging = _tmp()
    assert t.replace_range(batch, 10, 29, staging) == 2
    assert os.listdir(staging) == []
    assert sorted(r.number for r in t.read().collect()) == [1, 13, 25]


def test_bucketed_range_read_prunes_partitions(spark):
    t = BucketedTable(spark, _tmp() + "/t", schemas.RAW_BLOCKS, block_col="number", bucket_size=10).create()
    t.append(spark.createDataFrame([(n, n, "h", None, None) for n in range(0, 50)], schemas.RAW_BLOCKS))
    df = t.read(12, 27)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "block_bucket" in plan
    assert sorted(r.number for r in df.collect()) == list(range(12, 28))


def test_insert_if_absent_rerun_adds_nothing(spark, table_dir):
    raw = RawTables(spark, table_dir)
    store = rel.LandingStore(spark, _tmp()).create()
    rel.load_landing_from_raw(store, raw)
    before = {t: store.read(t).count() for t in rel.LANDING_TABLES}
    added = rel.ingest_lines(store, raw.documents)
    after = {t: store.read(t).count() for t in rel.LANDING_TABLES}
    assert all(after[t] == before[t] + added[t] for t in rel.LANDING_TABLES)
    again = rel.ingest_lines(store, raw.documents)
    assert all(v == 0 for v in again.values())
    ids = store.read("logs").groupBy("log_id").count().filter("count > 1").count()
    assert ids == 0
    assert store.read("traces").groupBy("trace_id").count().filter("count > 1").count() == 0


def test_offset_never_moves_backwards(spark):
    store = rel.LandingStore(spark, _tmp()).create()
    assert store.commit_offset("p", 100) == 100
    assert store.commit_offset("p", 50) == 100
    assert store.commit_offset("p", None) == 100
    assert store.commit_offset("p", 150) == 150


def test_incremental_refresh_equals_full_rebuild(spark, table_dir):
    raw = RawTables(spark, table_dir)
    base = _tmp()
    store = rel.LandingStore(spark, f"{base}/landing").create()
    rel.load_landing_from_raw(store, raw)
    mart_path = f"{base}/mart"
    incremental.write_full_mart(spark, store, raw.token_metadata, mart_path)
    got = incremental.refresh_after_landing(spark, store, raw.documents, raw.token_metadata, mart_path, f"{base}/scratch")
    full = marts.elt_daily_token_activity(incremental.token_facts(store, raw.token_metadata))
    assert spark_rows(got) == spark_rows(full)


def test_incremental_refresh_moves_null_day_group(spark):
    # Made-up chain rows: two transfer logs whose block header arrives only in the second batch.
    sig = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
    word = "0x" + "0" * 24
    topics = f'["{sig}", "{word}{"a" * 40}", "{word}{"b" * 40}"]'
    logs = spark.createDataFrame(
        [("0x01", 7, 0, "0xtok", "0x01", topics), ("0x02", 7, 1, "0xtok", "0x01", topics)], schemas.RAW_LOGS
    )
    base = _tmp()
    store = rel.LandingStore(spark, f"{base}/landing").create()
    store.table("logs").append(landing.assign_log_ids(logs))
    tokens = spark.createDataFrame([], schemas.TOKEN_METADATA)
    mart_path = f"{base}/mart"
    before = incremental.write_full_mart(spark, store, tokens, mart_path).collect()
    assert [r.activity_date for r in before] == [None]
    doc = '{"header":{"number":7,"timestamp":86400,"hash":"0xb7","gasUsed":"0x1","gasLimit":"0x2"},"transactions":[],"traces":[],"logs":[]}'
    lines = spark.createDataFrame([(1, 1, 500, None, doc)], schemas.BLOCK_DOCUMENT_LINES)
    after = incremental.refresh_after_landing(spark, store, lines, tokens, mart_path, f"{base}/scratch").collect()
    assert len(after) == 1 and after[0].activity_date is not None and after[0].total_transfers == 2


def test_refresh_after_a_crash_between_landing_and_swap(spark, table_dir, monkeypatch):
    raw = RawTables(spark, table_dir)
    base = _tmp()
    store = rel.LandingStore(spark, f"{base}/landing").create()
    rel.load_landing_from_raw(store, raw)
    incremental.write_full_mart(spark, store, raw.token_metadata, f"{base}/mart")
    refresh = (spark, store, raw.documents, raw.token_metadata, f"{base}/mart", f"{base}/scratch")
    with monkeypatch.context() as broken:
        def lost(*args):
            raise RuntimeError("lost before the swap")

        broken.setattr(incremental, "replace_partitions", lost)
        with pytest.raises(RuntimeError):
            incremental.refresh_after_landing(*refresh)
    got = spark_rows(incremental.refresh_after_landing(*refresh))
    full = incremental.write_full_mart(spark, store, raw.token_metadata, f"{base}/rebuilt")
    assert got == spark_rows(full)
