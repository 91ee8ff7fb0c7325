"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from blockfold.llm.periodic_runs import collapse_runs, run_report, runs_of


def _runs(words: list, shortest: int = 12) -> list[tuple]:
    found: dict = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(shortest, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _texts(rng: random.Random) -> list[list[bytes]]:
    """Made-up words, many of them in stretches that repeat."""
    texts = []
    for _ in range(rng.randint(1, 10)):
        kinds, n = rng.choice([1, 2, 3, 5, 50]), rng.choice([0, 1, 11, 12, 13, 40, 150])
        words = [b"%d" % rng.randrange(kinds) for _ in range(n)]
        if n and rng.random() < 0.6:
            at = rng.randrange(n)
            period = 1 + (n - at) // rng.randint(2, 9)
            words[at:] = [words[at + (i - at) % period] for i in range(at, n)]
        texts.append(words)
    return texts


@pytest.mark.parametrize("shortest", [2, 4, 12])
def test_runs_equal_every_period_tried(shortest):
    rng = random.Random(shortest)
    for _ in range(60):
        texts = _texts(rng)
        assert [[tuple(r) for r in found.tolist()] for found in runs_of(texts, shortest)] == [_runs(words, shortest) for words in texts]


def test_long_texts():
    assert runs_of([[b"a"] * 300_000])[0].tolist() == [[0, 300_000, 1]]
    assert runs_of([[b"%d" % (i % 70_000) for i in range(150_000)]])[0].tolist() == [[0, 150_000, 70_000]]


def test_report(spark):
    rng = random.Random(9)
    texts = [b"\t ".join(words).decode() for _ in range(12) for words in _texts(rng)]
    rows = [*enumerate([*texts, None, "", " \n", "la " * 20 + "é\x0bé é " * 13]), (None, "x " * 12), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"runs": F.lit(1), "start": F.lit("s")}).repartition(4)
    got = run_report(collapse_runs(docs)).collect()
    want = []
    for doc, text in rows:
        words = (text or "").encode().split()
        runs = _runs(words)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        longest = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        want.append((doc, len(runs), *longest, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert collapse_runs(docs.limit(0)).collect() == []
