"""Which texts count as JSON: made-up lines, most of them damaged on purpose."""

import pytest
from pyspark.sql import functions as F

from blockfold.functions.chain import topics_array
from blockfold.sources import documents

GOOD = '{"header":{"number":7,"hash":"0xab"},"transactions":[],"traces":[],"logs":[]}'


@pytest.mark.parametrize(
    ("line", "numbers"),
    [
        (GOOD, [7]),
        (f"[{GOOD},{GOOD}]", [7, 7]),
        (f"  {GOOD}  ", [7]),
        (f"{GOOD}] junk", []),
        (f"[{GOOD}]] <html>", []),
        (f"{GOOD} {GOOD}", []),
        (GOOD[:-5], []),
        (GOOD.replace('"', "'"), []),
        ("<html>", []),
        (GOOD.replace('"logs":[]', '"logs":[],"logs":[]'), [7]),
        (GOOD + ',"end":0} junk', []),
        (GOOD + "] junk [", []),
        (GOOD.replace("[]", "[NaN]", 1), []),
        ("", []),
        ("12", []),
    ],
)
def test_lines(spark, line, numbers):
    lines = spark.createDataFrame([(1, line)], "line_id bigint, line string")
    assert [r.doc.header.number for r in documents.documents(lines).collect()] == numbers
    assert documents.with_line_status(lines).collect()[0].usable == bool(numbers)


def test_a_line_of_130_megabytes(spark):
    line = F.concat(F.lit(GOOD[:-1]), F.repeat(F.lit(" "), F.lit(130_000_000)), F.lit("}"))
    rows = documents.parse_block_documents(spark.range(1).select(F.col("id").alias("line_id"), line.alias("line"))).collect()
    assert [r.block_number for r in rows] == [7]


def test_many_and_long_topics(spark):
    many = '"' + "a" * 66 + '", '
    texts = spark.range(1).select(
        F.concat(F.lit("["), F.repeat(F.lit(many), F.lit(20_000)), F.lit('"b"]')).alias("many"),
        F.concat(F.lit('["'), F.repeat(F.lit('\\"x'), F.lit(300_000)), F.lit('"]')).alias("long"),
        F.concat(F.lit('["'), F.repeat(F.lit('\\"x'), F.lit(300_000)), F.lit("]")).alias("open"),
    )
    row = texts.select(F.size(topics_array("many")).alias("n"), F.length(topics_array("long")[0]).alias("length"), topics_array("open").alias("none")).first()
    assert (row.n, row.length, row.none) == (20_001, 600_000, None)


def test_topics(spark):
    texts = {'["a","b"]': ["a", "b"], " [ ] ": [], '["a"] junk': None, "['a']": None, '{"a":1}': None, '["a': None, '["\\"x"]': ['"x']}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", topics_array("t").alias("a")).collect()
    assert {r.t: r.a for r in rows} == texts
