"""Reports that put several landed tables together, compared with SQL or brute force."""

import random

import pytest

from blockfold.functions.chain import TRANSFER_TOPIC
from blockfold.operators import clean, completeness, landing, nfts, rings
from blockfold.sources.tables import RawTables
from tests.sqlcheck import assert_same, duck_for


@pytest.fixture(scope="module")
def raw(spark, table_dir):
    return RawTables(spark, table_dir)


def test_incomplete_blocks(raw, table_dir):
    traces = landing.dedupe_landing_traces(landing.type_landing_traces(raw.traces))
    logs = landing.dedupe_landing_logs(landing.type_landing_logs(raw.logs))
    got = completeness.incomplete_blocks(landing.conform_landing_blocks(raw.blocks), clean.clean_transactions(raw.transactions), traces, logs)
    assert_same(got, duck_for(table_dir), completeness.INCOMPLETE_BLOCKS_SQL)


def test_nft_ownership(spark):
    # Made-up logs: token ids spelled in several ways, and events that are no such transfer.
    rng = random.Random(2)
    word = "0x" + "0" * 24

    def event(n, token, spelled, *more):
        parts = [TRANSFER_TOPIC, word + "a" * 40, word + f"{n:040x}", spelled, *more]
        return (n, f"0x{n}", rng.randrange(40), rng.randrange(5), token, "0x", "[" + ", ".join(f'"{p}"' for p in parts) + "]")

    ids = {"0x7": 7, "0x0007": 7, "0x" + "F" * 64: 2**256 - 1, "0x" + "f" * 64: 2**256 - 1, "0x0": 0}
    spelled = [(n, rng.choice(["0xAB", "0xab", "0xcd"]), rng.choice(list(ids))) for n in range(80)]
    rows = [event(*s) for s in spelled]
    odd = [event(100, "0xab", "7"), event(101, "0xab", "0x"), event(102, "0xab", "0x" + "1" * 65), event(103, "0xab", "0x7", "0x1"), event(104, "0xab", "0x7\\n")]
    table = spark.createDataFrame([*rows, *odd], "log_id long, transaction_hash string, block_number long, log_index long, contract_address string, data string, topics string")
    want = {}
    for (n, token, text), row in zip(spelled, rows, strict=True):
        later = [(r[2], r[3], r[0]) for s, r in zip(spelled, rows, strict=True) if s[1].lower() == token.lower() and ids[s[2]] == ids[text] and (r[2], r[3], r[0]) > (row[2], row[3], n)]
        want[n] = (n, token.lower(), str(ids[text]), "0x" + "a" * 40, f"0x{n:040x}", row[2], min(later)[0] if later else None)
    for stretch in (7, 1000):
        got = nfts.nft_ownership(table, stretch).collect()
        assert len(got) == len(want) and {r.log_id: tuple(r) for r in got} == want


def test_rings_equal_addresses_that_reach_each_other(spark):
    # Made-up transfers: random graphs, a long circle, a long way without one, mints and transfers to oneself.
    rng = random.Random(6)
    moves = [(f"0xt{t}", f"0x{rng.randrange(14):02}", f"0x{rng.randrange(14):02}") for t in range(3) for _ in range(18)]
    moves += [("0xc", f"0x{i:02}", f"0x{(i * 7 + 7) % 210 // 7:02}") for i in range(30)] + [("0xw", f"0x{i:02}", f"0x{i + 1:02}") for i in range(20)]
    moves += [("0xw", "0x05", rings.ZERO_ADDRESS), ("0xw", rings.ZERO_ADDRESS, "0x01"), ("0xw", "0x05", None), ("0xc", "0x01", "0x02")]
    rows = [("0x1", 1, i, token, a, b, None) for i, (token, a, b) in enumerate(moves)]
    real = [(t, a, b) for t, a, b in moves if b and a != b and rings.ZERO_ADDRESS not in (a, b)]
    reach = {}
    for token in {t for t, *_ in real}:
        for start in {a for t, a, _ in real if t == token}:
            seen, todo = set(), [start]
            while todo:
                at = todo.pop()
                new = {b for t, a, b in real if t == token and a == at} - seen
                seen |= new
                todo += new
            reach[token, start] = seen
    want = {}
    for (token, a), seen in reach.items():
        ring = {b for b in seen if a in reach.get((token, b), ())}
        if len(ring) > 1:
            sent = sum(t == token and x == a and y in ring for t, x, y in real)
            want[token, a] = (token, a, min(ring), len(ring), sent, sum(t == token and y == a and x in ring for t, x, y in real))
    schema = "transaction_hash string, block_number long, log_index long, token_address string, from_address string, to_address string, value decimal(38,0)"
    got = rings.circular_token_transfers(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == len(want) > 30 and {(r.token_address, r.address): tuple(r) for r in got} == want


def test_rings_are_searched_by_numbers_and_named_at_the_end(spark, monkeypatch):
    seen = []
    search = rings._least_sources
    monkeypatch.setattr(rings, "_least_sources", lambda edges, save: seen.append(edges.schema) or search(edges, save))
    edges = spark.createDataFrame([("c", "b"), ("b", "a"), ("a", "c"), ("c", "z"), ("y", "x"), ("x", "y")], "src string, dst string")
    got = {tuple(r) for r in rings.strong_components(edges).select("node", "ring").collect()}
    assert got == {("a", "a"), ("b", "a"), ("c", "a"), ("x", "x"), ("y", "x")}
    assert seen and {f.dataType.typeName() for schema in seen for f in schema} == {"long"}
