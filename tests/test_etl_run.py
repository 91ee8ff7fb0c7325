"""The run from indexer lines to published tables, on made-up lines, stopped at each of its steps."""

import json

import pytest
from pyspark.sql import DataFrame

from blockfold import schemas
from blockfold.functions.chain import TRANSFER_TOPIC
from blockfold.plans import etl_run
from blockfold.sinks.snapshots import PublishedTables
from tests.sqlcheck import spark_rows


def _block(number: int, token: str, amount: int) -> str:
    hash_, word = f"0x{number:064x}", "0x" + "0" * 24
    return json.dumps(
        {
            "header": {"number": number, "timestamp": 86400 * number, "hash": f"0xb{number}", "gasUsed": "0x5", "gasLimit": "0x9"},
            "transactions": [{"transactionIndex": 0, "hash": hash_, "from": "0xa", "to": "0xb", "value": "0x1", "gas": "0xa", "gasPrice": "0x1"}],
            "traces": [{"transactionIndex": 0, "traceAddress": [], "type": "call", "callType": "call", "callFrom": "0xa", "callTo": "0xb", "callValue": "0x7"}],
            "logs": [{"transactionIndex": 0, "logIndex": 0, "address": token, "data": hex(amount), "topics": [TRANSFER_TOPIC, word + "a" * 40, word + "b" * 40]}],
        }
    )


def _lines(spark, *lines: str) -> DataFrame:
    return spark.createDataFrame([(i, 1, 500, None, line) for i, line in enumerate(lines)], schemas.BLOCK_DOCUMENT_LINES)


class Node:
    """Answers calls for one token only and remembers what it was asked."""

    def __init__(self, spark) -> None:
        self.spark, self.asked = spark, []

    def __call__(self, wanted: DataFrame) -> DataFrame:
        self.asked += sorted(r.token_address for r in wanted.collect())
        two = bytes(31) + b"\x02"
        rows = [("0xnew", m, True, b"NEW" if m in ("name", "symbol") else two) for m in ("name", "symbol", "decimals", "totalSupply")]
        return self.spark.createDataFrame(rows, schemas.TOKEN_CALLS)


@pytest.fixture
def store(spark, tmp_path):
    known = spark.createDataFrame([("0xold", "Old", "OLD", 1, "5", "onchain")], schemas.TOKEN_METADATA)
    return etl_run.EtlStore(spark, str(tmp_path), bucket_size=10).create(known)


def _state(store) -> tuple:
    tables = store.published()
    return spark_rows(tables.read("fact_transfers")), spark_rows(tables.read("dim_transactions")), tables.last_block()


def test_a_run_fetches_enriches_and_publishes(spark, store):
    node = Node(spark)
    lines = _lines(spark, _block(7, "0xNew", 150), _block(12, "0xold", 30), _block(7, "0xNew", 150), "", "<html>", _block(13, "0xmute", 1)[:-3], _block(11, "0xmute", 9))
    first = etl_run.run_etl(store, lines, node)
    assert first.published and node.asked == ["0xmute", "0xnew"]
    assert (first.rows["lines"], first.rows["skipped_lines"], first.rows["fetched_tokens"], first.rows["fact_transfers"]) == (7, 3, 2, 6)
    got = sorted((r.block_number, r.symbol, r.decimals, r.value, r.transfer_value_normalized) for r in first.fact.collect() if r.transfer_type == "erc20" and r.symbol)
    assert got == [(7, "NEW", 2, 150, 1.5), (12, "OLD", 1, 30, 3.0)]
    state = _state(store)
    assert state[0] == spark_rows(first.fact) and len(state[1]) == 3 and state[2] == 12
    again = etl_run.run_etl(store, lines, node)
    assert spark_rows(again.fact) == spark_rows(first.fact) and again.rows["fetched_tokens"] == 0
    assert len(node.asked) == 2 and _state(store) == state


def test_only_the_range_changes_and_the_offset_stays_ahead(spark, store):
    node = Node(spark)
    etl_run.run_etl(store, _lines(spark, *[_block(n, "0xold", n) for n in (3, 8, 14, 25, 31)]), node)
    etl_run.run_etl(store, _lines(spark, _block(8, "0xold", 800), _block(26, "0xold", 260)), node)
    tables = store.published()
    assert sorted((r.block_number, int(r.value)) for r in tables.read("fact_transfers").collect() if r.symbol == "OLD") == [(3, 3), (8, 800), (26, 260), (31, 31)]
    assert sorted(r.block_number for r in tables.read("dim_transactions", 8, 30).collect()) == [8, 26]
    assert tables.last_block() == 31


def test_broken_rules_publish_nothing(spark, store):
    etl_run.run_etl(store, _lines(spark, _block(3, "0xold", 3)), Node(spark))
    before = _state(store)
    lost = _block(4, "0xold", 4).replace('"transactions": [{"transactionIndex": 0', '"transactions": [{"transactionIndex": 5')
    run = etl_run.run_etl(store, _lines(spark, lost), Node(spark))
    assert not run.published and any(run.broken_rules.values()) and run.fact.count() == 2
    assert _state(store) == before
    assert etl_run.run_etl(store, _lines(spark, "", "[]"), Node(spark)).fact.count() == 0


@pytest.mark.parametrize("step", ["fetch", "build", "publish", "log"])
def test_a_stopped_run_leaves_the_old_state(spark, store, monkeypatch, step):
    node = Node(spark)
    etl_run.run_etl(store, _lines(spark, _block(3, "0xold", 3)), node)
    before, lines = _state(store), _lines(spark, _block(3, "0xnew", 5), _block(14, "0xold", 6))

    def lost(*args, **kwargs):
        raise RuntimeError("stopped here")

    with monkeypatch.context() as broken:
        if step == "build":
            broken.setattr(etl_run.quality, "fact_transfer_checks", lost)
        if step == "publish":
            broken.setattr(PublishedTables, "publish", lost)
        if step == "log":
            # Both tables are written by now; only the entry in the log is missing.
            broken.setattr(type(lines), "coalesce", lost)
        with pytest.raises(RuntimeError):
            etl_run.run_etl(store, lines, lost if step == "fetch" else node)
    assert _state(store) == before
    run = etl_run.run_etl(store, lines, node)
    assert run.published and node.asked == ["0xnew"]
    facts, _, last = _state(store)
    assert facts == spark_rows(run.fact) and len(facts) == 4 and last == 14
