"""Native parsers against a plain Python model of the rules."""

import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blockfold.functions.numbers import DECIMAL_LITERAL, hex_quantity_text, parse_amount, parse_long, with_parsed

LIMIT = 10**38


def model_long(s):
    if s is None:
        return None
    t = s.strip()
    if t.startswith("0x"):
        h = t[2:]
        if not re.fullmatch(r"[0-9a-fA-F]+", h):
            return None
        v = int(h, 16)
        return v if v < 2**63 else None
    if not re.fullmatch(DECIMAL_LITERAL, t):
        return None
    v = int(Decimal(t))
    return v if -(2**63) <= v < 2**63 else None


def model_amount(s):
    if s is None:
        return None
    t = s.strip()
    if t.startswith("0x"):
        h = t[2:66]
        if not re.fullmatch(r"[0-9a-fA-F]+", h):
            return None
        v = int(h, 16)
        return v if v < LIMIT else None
    if not re.fullmatch(DECIMAL_LITERAL, t):
        return None
    v = int(Decimal(t))
    return v if abs(v) < LIMIT else None


pad = st.sampled_from(["", " ", "  ", "\t", "\n "])
big = st.integers(min_value=0, max_value=2**300)
texts = st.one_of(
    big.map(str),
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    big.map(lambda n: "0x" + format(n, "x")),
    big.map(lambda n: "0x" + format(n, "064x") + "00ff"),
    st.floats(allow_nan=False, allow_infinity=False, min_value=-1e40, max_value=1e40).map(repr),
    st.tuples(st.integers(0, 10**20), st.integers(0, 10**6), st.integers(-30, 40)).map(lambda t: f"{t[0]}.{t[1]}e{t[2]:+d}"),
    st.sampled_from(["", "0x", "0X10", "abc", "0x1g", "1e", ".", "-", "+.5", "5.", "1_000", "nan", "inf", "--1", "0x-1", "١٢"]),
)
values = st.tuples(pad, texts, pad).map(lambda t: t[0] + t[1] + t[2])


@settings(max_examples=4, deadline=None)
@given(st.lists(values, min_size=50, max_size=150))
def test_parsers_match_model(spark, batch):
    df = spark.createDataFrame([(v,) for v in batch] + [(None,)], "s string")
    rows = df.select("s", parse_long("s").alias("l"), parse_amount("s").alias("a")).collect()
    for r in rows:
        assert r.l == model_long(r.s), r.s
        want = model_amount(r.s)
        assert (None if r.a is None else int(r.a)) == want, r.s
    staged = with_parsed(df, [("l", "long", "s"), ("a", "amount", "s")]).collect()
    assert [(r.s, r.l, r.a) for r in staged] == [(r.s, r.l, r.a) for r in rows]


@settings(max_examples=3, deadline=None)
@given(st.lists(big, min_size=20, max_size=60))
def test_hex_text_is_exact_at_any_width(spark, numbers):
    df = spark.createDataFrame([("0x" + format(n, "x"),) for n in numbers] + [("",), (None,), ("0xzz",)], "s string")
    got = [r.t for r in df.select(hex_quantity_text(F.col("s")).alias("t")).collect()]
    assert got[: len(numbers)] == [str(n) for n in numbers]
    assert got[len(numbers):] == ["0", "0", None]


def test_edge_vectors(spark):
    cases = {
        " 0x10 ": (16, 16), "1.9": (1, 1), "1e3": (1000, 1000), "-5": (-5, -5),
        "1234567890123456789": (1234567890123456789, 1234567890123456789),
        "0x10000000000000000": (None, 2**64), hex(10**38 - 1): (None, 10**38 - 1),
        hex(10**38): (None, None), "0x" + "f" * 64: (None, None),
        "0x" + format(5, "064x") + format(7, "064x"): (None, 5), "0x": (None, None), "0X10": (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    for r in df.select("s", parse_long("s").alias("l"), parse_amount("s").alias("a")).collect():
        assert (r.l, None if r.a is None else int(r.a)) == cases[r.s], r.s
