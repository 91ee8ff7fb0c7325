"""Reports over call trees, balances, users and gaps, on made-up rows with results worked out by hand or brute force."""

import datetime as dt
import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from blockfold import schemas
from blockfold.operators import call_trees, repairs, users

DAY = 86400


def test_reverted_transfers_equal_all_pairs_compared(spark):
    rng = random.Random(3)
    frames = {}
    for tx in ("0x1", "0x2", "0x3", None):
        for _ in range(60):
            path = [rng.randrange(3) for _ in range(rng.randrange(5))]
            text = rng.choice([", ", ",", " , "]).join(map(str, path))
            frames[tx, rng.choice(["[%s]", " [%s ]"]) % text] = (path, rng.choice([None, "", "", "Reverted", "out of gas"]), rng.choice(["call", "call", "create"]))
        frames |= {(tx, "[0, x]"): (None, "bad", "call"), (tx, "[1,]"): (None, None, "call"), (tx, "[00, +1]"): ([0, 1], None, "call")}
    frames["0x3", None] = (None, "bad", "call")
    rows = [(tx, 5, text, kind, error, "0xa", "0xb", Decimal(7)) for (tx, text), (_, error, kind) in frames.items()]
    want = set()
    for (tx, text), (path, error, kind) in frames.items():
        if tx and path is not None and not error and kind == "call":
            above = [(len(p), t, e) for (x, t), (p, e, _) in frames.items() if x == tx and p is not None and e and len(p) < len(path) and path[: len(p)] == p]
            if above:
                want.add((tx, text, 5, "0xa", "0xb", 7, *min(above)[1:]))
    got = [tuple(r) for r in call_trees.reverted_native_transfers(spark.createDataFrame(rows, schemas.CLEAN_TRACES)).collect()]
    assert len(got) == len(want) > 20 and set(got) == want


def test_retention_and_rolling_users_equal_sets_of_users(spark):
    rng = random.Random(5)
    sent = {(rng.choice("abcdefgh"), rng.choice([*range(20), 45, 80])) for _ in range(50)} - {("a", 7)}
    rows = [(f"0x{i}", day, 0, rng.choice([user, user.upper()]), None, None, None, None) for i, (user, day) in enumerate([*sent, *sent, ("x", 999)])]
    transactions = spark.createDataFrame(rows, schemas.CLEAN_TRANSACTIONS)
    landed = [*range(20), 45, 60, 80]
    blocks = spark.createDataFrame([(d, d * DAY + 9) for d in landed], "block_number bigint, s bigint").withColumn("block_timestamp", F.timestamp_seconds("s"))

    def date(n):
        return dt.date(1970, 1, 1) + dt.timedelta(days=n)

    first = {user: min(d for u, d in sent if u == user) for user, _ in sent}
    cohorts = {}
    for user, day in sent:
        cohorts.setdefault((date(first[user]), day - first[user]), set()).add(user)
    got = users.active_user_retention(transactions, blocks).collect()
    assert {(r.cohort_date, r.days_since): r.n_users for r in got} == {k: len(v) for k, v in cohorts.items()}
    assert sum(r.n_users for r in got if r.days_since == 0) == len(first)
    rolling = {tuple(r) for r in users.rolling_active_users(transactions, blocks).collect()}
    assert rolling == {(date(d), *[len({u for u, at in sent if d - span < at <= d}) for span in (1, 7, 30)]) for d in landed}


def test_repair_requests(spark):
    def plan(headers, strays):
        blocks = spark.createDataFrame([(n, 0, h, None, None) for n, h in headers], schemas.RAW_BLOCKS)
        children = [spark.createDataFrame([(n,) for n in part], "block_number bigint") for part in (strays[::2], strays[1::2], strays)]
        rows = repairs.landing_repair_requests(blocks, *children, chunk_size=5).collect()
        for r in rows:
            body = json.loads(r.request)
            assert (body["fromBlock"], body["toBlock"], body["type"], body["logs"]) == (r.from_block, r.to_block, "evm", [{}])
        return sorted(tuple(r)[:4] for r in rows)

    headers = [(10, None), (11, "a"), (12, "a"), (12, "b"), (13, "a"), (13, "a"), (21, "a"), (22, "a"), (22, "b"), (23, None)]
    strays = [9, 24, 25, 12, 15, 10**12, 7, 10**12 + 1, 27]
    assert plan(headers, strays) == [
        (7, 7, 1, 0), (9, 10, 2, 0), (12, 12, 0, 1), (14, 18, 5, 0), (19, 20, 2, 0), (22, 25, 3, 1), (27, 27, 1, 0), (10**12, 10**12 + 1, 2, 0),
    ]
    assert plan([], [4, 5, 9]) == [(4, 5, 2, 0), (9, 9, 1, 0)]
    assert plan([(3, "a"), (4, "a")], []) == []
