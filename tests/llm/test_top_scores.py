"""Best partners against all scores by brute force, on small made-up vectors with odd rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from blockfold.llm import top_scores


def _expected(vectors: dict, every: int, k: int) -> set:
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    out = set()
    for q in whole:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize(("slices", "block"), [(1, 1000), (2, 60), (3, 90)])
def test_best_partners_equal_all_scores(spark, slices, block):
    rng = random.Random(4)
    vectors = {i: [rng.gauss(0, 1) for _ in range(12)] for i in range(260)}
    same = vectors[10]
    vectors |= {i: same for i in range(300, 380)}  # more ties than places
    vectors |= {400: [0.0] * 12, 401: [-x for x in same], 402: same[:5], 403: [5e6 * x for x in same], 410: [1e7] * 12, 412: []}
    odd = [(500, None), (505, [1.0, None]), (510, [float("nan")] * 12), (515, [float("inf")] * 12), (520, [1e300] * 12), (None, same), (300, same)]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    rows = rows.withColumns({"query_id": F.lit("x"), "score": F.lit(1), "v": F.lit(2)}).repartition(6)
    got = top_scores.best_partners(rows, F.col("vec_id") % 5 == 0, 20, slices=slices, block=block).collect()
    assert {tuple(r) for r in got} == _expected(vectors, 5, 20)
    assert len(got) == len({(r.query_id, r.rank) for r in got})


def test_best_partners_of_few_vectors(spark):
    few = {0: [1.0, 2.0], 1: [0.5, 0.5], 2: [1.0, 1.0]}
    rows = spark.createDataFrame(list(few.items()), "vec_id long, embedding array<double>")
    assert {tuple(r) for r in top_scores.best_partners(rows, F.col("vec_id") % 1 == 0).collect()} == _expected(few, 1, 20)
    assert top_scores.best_partners(rows.filter("vec_id = 0"), F.col("vec_id") == 0).collect() == []
    assert top_scores.best_partners(rows.filter("vec_id < 0"), F.col("vec_id") == 0).collect() == []
