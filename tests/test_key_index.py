"""The key index: what it reads, and that no crash or loss lets a row land twice. All rows are made up."""

import os

import pytest

from blockfold import schemas
from blockfold.plans import relational as rel
from blockfold.sinks.bucketed import BucketedTable
from blockfold.sinks.key_index import KeyIndex
from tests.test_physical_plans import plan


def _transactions(spark, rows):
    return spark.createDataFrame([(h, b, 0, "0xa", "0xb", None, 1, 1) for h, b in rows], schemas.CLEAN_TRANSACTIONS)


def test_an_insert_reads_only_what_its_keys_touch(spark, tmp_path):
    store = rel.LandingStore(spark, str(tmp_path), bucket_size=10).create()
    assert store.insert_transactions(_transactions(spark, [(f"0x{n}", n) for n in range(200)])) == 200
    index = store.key_index("transactions")
    batch = _transactions(spark, [("0x7", 3), ("0x7", 900), ("0xnew", 901)])
    lookup = plan(index.matches(batch))
    assert "PartitionFilters: [part" in lookup and "ReadSchema: struct<key_hash:bigint,block_bucket:bigint>" in lookup
    near = index.rows_near(batch)
    assert "PartitionFilters: [isnotnull(block_bucket" in plan(near)
    assert {r.block_number for r in near.collect()} == set(range(10))


def test_a_run_that_stops_between_index_and_table(spark, tmp_path, monkeypatch):
    store = rel.LandingStore(spark, str(tmp_path), bucket_size=10).create()
    store.insert_transactions(_transactions(spark, [("0x1", 1)]))
    batch = _transactions(spark, [("0x1", 5), ("0x2", 5), ("0x3", 77)])
    with monkeypatch.context() as broken:

        def lost(*args):
            raise RuntimeError("lost before the rows were stored")

        broken.setattr(BucketedTable, "append", lost)
        with pytest.raises(RuntimeError):
            store.insert_transactions(batch)
    assert store.insert_transactions(batch) == 2
    assert store.insert_transactions(batch) == 0
    assert sorted(r.hash for r in store.read("transactions").collect()) == ["0x1", "0x2", "0x3"]


def test_a_lost_index_is_built_again(spark, tmp_path):
    store = rel.LandingStore(spark, str(tmp_path), bucket_size=10).create()
    rows = _transactions(spark, [(f"0x{n}", n) for n in range(50)])
    store.insert_transactions(rows)
    os.rename(store.key_index("transactions").path, tmp_path / "elsewhere")
    assert store.insert_transactions(rows) == 0
    index = store.key_index("transactions")
    (entries,) = (f for f in os.listdir(index.path) if f.startswith("entries-"))
    os.rename(f"{index.path}/{entries}", tmp_path / "gone")
    assert store.insert_transactions(rows) == 0
    assert store.read("transactions").count() == 50


def test_rows_without_a_key_are_found_by_all_columns(spark, tmp_path):
    table = BucketedTable(spark, f"{tmp_path}/logs", schemas.LANDING_LOGS, bucket_size=10).create()
    log = {"log_id": 1, "transaction_hash": None, "block_number": 5, "log_index": 0, "contract_address": "0xa", "data": "0x", "topics": "[]"}
    index = KeyIndex(table, ("transaction_hash", "log_index"), "transaction_hash", ("log_id",))
    table.append(spark.createDataFrame([log], schemas.LANDING_LOGS))
    columns = [f.name for f in schemas.LANDING_LOGS.fields if f.name != "log_id"]
    again, other = ([{**log, "data": data}] for data in ("0x", "0x1"))
    assert index.rows_near(spark.createDataFrame(again, schemas.LANDING_LOGS).select(columns)).count() == 1
    assert index.rows_near(spark.createDataFrame(other, schemas.LANDING_LOGS).select(columns)).count() == 0


def test_a_write_gives_few_files_for_each_bucket(spark, tmp_path):
    table = BucketedTable(spark, f"{tmp_path}/t", schemas.CLEAN_TRANSACTIONS, bucket_size=100).create()
    table.append(_transactions(spark, [(f"0x{n}", n) for n in range(400)]).repartition(64))
    for bucket in range(4):
        files = [f for f in os.listdir(f"{table.path}/block_bucket={bucket}") if f.endswith(".parquet")]
        assert len(files) <= 2
