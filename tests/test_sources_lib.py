import json
import os
import tempfile

import pytest
from blockfold.sources import contract_calls, indexer


def test_indexer_source_one_partition_per_chunk(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # Made-up recorded responses; the second chunk returned no lines.
    open(os.path.join(folder, "501-1000.jsonl"), "w").close()
    with open(os.path.join(folder, "1-500.jsonl"), "w") as f:
        f.write('{"header":{"number":1}}\n\n{"header":{"number":2}}\n')
    with open(os.path.join(folder, "1001-1201.jsonl"), "w") as f:
        f.write('{"header":{"number":1100}}\n')
    df = indexer.read_block_range(spark, 1, 1201, transport="files", folder=folder)
    assert df.rdd.getNumPartitions() == 3
    rows = sorted((r.request_from, r.request_to, r.line_number, r.line) for r in df.collect())
    assert rows == [
        (1, 500, 0, '{"header":{"number":1}}'),
        (1, 500, 1, ""),
        (1, 500, 2, '{"header":{"number":2}}'),
        (1001, 1201, 0, '{"header":{"number":1100}}'),
    ]


def test_missing_recording_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(Exception, match="no recorded response for blocks 1-500"):
        indexer.read_block_range(spark, 1, 500, transport="files", folder=folder).collect()


def test_request_body_keeps_the_callers_template():
    template = {"type": "evm", "includeAllBlocks": True, "fields": {"block": {"number": True}}}
    assert json.loads(indexer.request_body(5, 9, template)) == {**template, "fromBlock": 5, "toBlock": 9}


def test_a_failed_request_is_no_failed_call():
    caller = contract_calls.JsonRpcCaller("http://127.0.0.1:1/", timeout=1, attempts=2, pause=0)
    with pytest.raises(RuntimeError, match="2 attempts"):
        caller.call([("0xaa", "313ce567")])


class _FakeNode:
    """Made-up node: answers decimals() with 6 for every token, fails every other call."""

    def call(self, batch):
        return [(True, (6).to_bytes(32, "big")) if sel == "313ce567" else (False, b"") for _, sel in batch]
