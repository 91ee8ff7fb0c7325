"""Blocks received again replace what is stored, on made-up blocks with results worked out by hand."""

import datetime as dt
import json

from blockfold import schemas
from blockfold.plans import relational as rel
from blockfold.plans.corrections import correct_landed_blocks


def _document(number, block_hash, *hashes):
    transactions = [{"transactionIndex": i, "hash": h, "from": "0xf", "value": "0x1"} for i, h in enumerate(hashes)]
    logs = [{"transactionIndex": i, "logIndex": i, "address": "0xt", "data": "0x", "topics": []} for i in range(len(hashes))]
    traces = [{"transactionIndex": i, "traceAddress": [], "type": "call"} for i in range(len(hashes))]
    return {"header": {"number": number, "timestamp": 9, "hash": block_hash}, "transactions": transactions, "traces": traces, "logs": logs}


def test_received_blocks_replace_stored_ones(spark, tmp_path):
    def lines(*received):
        hours = [(i, 1, 9, dt.datetime(2024, 5, 1, hour), text if isinstance(text, str) else json.dumps(text)) for i, (hour, text) in enumerate(received)]
        return spark.createDataFrame(hours, schemas.BLOCK_DOCUMENT_LINES)

    store = rel.LandingStore(spark, f"{tmp_path}/landing", bucket_size=10).create()
    rel.ingest_lines(store, lines((1, [_document(1, "old", "0xa", "0xb"), _document(2, "two", "0xc")]), (1, _document(35, "far", "0xd")), (1, _document(36, "own"))))

    # Height 1 came twice: the later one counts, and has a transaction that was stored at height 35 before.
    again = lines((5, _document(1, "new", "0xa", "0xd")), (4, _document(1, "older", "0xz")), (5, _document(3, "three")), (6, '{"header": {"number": 2'))

    def stored():
        blocks = {(r.block_number, r.block_hash) for r in store.read("blocks").collect()}
        parts = [sorted((r.block_number, r[key]) for r in store.read(name).collect()) for name, key in (("transactions", "hash"), ("traces", "transaction_hash"), ("logs", "transaction_hash"))]
        return blocks, *parts

    children = [(1, "0xa"), (1, "0xd"), (2, "0xc")]
    want = ({(1, "new"), (2, "two"), (3, "three"), (35, "far"), (36, "own")}, children, children, children)
    report = {r.table_name: tuple(r)[1:] for r in correct_landed_blocks(store, again).collect()}
    assert report == {"blocks": (1, 2, 5), "transactions": (3, 2, 3), "traces": (3, 2, 3), "logs": (3, 2, 3)}
    assert stored() == want
    report = {r.table_name: tuple(r)[1:] for r in correct_landed_blocks(store, again).collect()}
    assert report == {"blocks": (2, 2, 5), "transactions": (2, 2, 3), "traces": (2, 2, 3), "logs": (2, 2, 3)}
    assert stored() == want
    # Keys that came with a correction are known to later landings.
    assert rel.ingest_lines(store, lines((9, _document(40, "late", "0xa")))) == {"blocks": 1, "transactions": 0, "traces": 0, "logs": 0}
