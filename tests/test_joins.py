"""Joins that filter large tables by many keys."""

import re

from pyspark.sql import functions as F

from blockfold.llm.toxicity import labelled_texts
from blockfold.operators.joins import may_match, with_key_among


def test_rows_with_a_key_among_many_keys(spark):
    rows = spark.range(200_000).select(F.concat(F.lit("k"), "id").alias("k"), (F.col("id") % 7).alias("i"), F.col("id").alias("n"))
    rows = rows.unionByName(spark.createDataFrame([(None, 1, -1)], "k string, i long, n long"))
    keys = rows.filter("n % 3 = 0").select("k", "i").unionByName(spark.createDataFrame([(None, 1), ("k0", 0)], "k string, i long"))
    may = may_match(rows, keys, ["k", "i"])
    assert may.columns == rows.columns
    assert may.filter("n % 3 = 0").count() == 66_667
    assert may.count() < 70_000
    found = with_key_among(rows, keys, ["k", "i"])
    assert found.agg(F.count("n"), F.sum("n")).first()[:] == (66_667, sum(range(0, 200_000, 3)))


def test_keys_are_not_broadcast(spark):
    rows = spark.createDataFrame([("a", 1)], "k string, n long")
    plan = with_key_among(rows, rows.select("k"), ["k"])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[k#\d+\], \[k#\d+\], Inner", plan)
    assert plan.index("SortMergeJoin") < plan.index("getbit")  # most rows are gone before the join
    assert all("bigint" in line for line in re.findall(r"BroadcastExchange HashedRelation.*", plan))


def test_texts_without_a_label_are_not_shuffled(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("made up").alias("text"), F.lit("en").alias("lang"))
    labels = spark.createDataFrame([(n, n % 2) for n in range(0, 50, 5)], "doc_id long, toxic int")
    found = labelled_texts(docs, labels.hint("merge"))
    assert {r.doc_id for r in found.collect()} <= set(range(0, 50, 5))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "getbit" in plan
