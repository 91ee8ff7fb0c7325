"""Whole-column number parsing for chain quantities, as native Spark expressions.

Raw quantities arrive as text in several spellings: ``0x``-prefixed hex, base-10 integers of any
length, float notation (``1.5e+18``), padded with white space, empty or junk. Two readings are used
throughout:

- ``parse_long``: a signed 64-bit integer, NULL when the text is missing, invalid or out of range.
- ``parse_amount``: an exact ``decimal(38,0)``; hex reads at most the first 64 digits, and values
  from 10^38 up are NULL.

Both truncate fractions toward zero and read integers exactly, without passing through a float.
Everything stays inside JVM expressions (no Python UDF), so the parsing runs inside whole-stage
code generation next to the scan.

``hex_to_decimal_text`` writes a hex quantity of any width as exact base-10 text. Values that fit
38 digits are converted natively; wider ones (rare: 2^128 and up) go through a vectorised pandas
UDF on otherwise-NULL input, since Spark has no integer type beyond 38 digits.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

AMOUNT_TYPE = DecimalType(38, 0)
TWO_POW_64 = Decimal(2**64)

# A base-10 literal: digits with an optional fraction and exponent ("12", "-1.9", "1.5e+18", ".5").
DECIMAL_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
HEX_DIGITS = r"^[0-9a-fA-F]+$"
# Outer white space as Python's str.strip() sees it: ASCII spaces and separators plus the Unicode
# space characters.
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
OTHER_SPACE_AT_EDGE = r"(?U)^[\s\x1c-\x1f]|[\s\x1c-\x1f]$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
# How a trimmed value is spelled: the branch of the parse it takes.
HEX, PLAIN, LITERAL = 1, 2, 3


def strip_outer_space(c: Column) -> Column:
    """Trim outer white space (as ``str.strip()``); the common no-op case costs one ``trim``.

    ``trim`` removes spaces cheaply; the full character-set trim runs only when a remaining edge
    character is other white space (tab, newline, Unicode space).
    """
    spaced = F.trim(c)
    return F.when(spaced.rlike(OTHER_SPACE_AT_EDGE), F.btrim(spaced, F.lit(WHITESPACE))).otherwise(spaced)


def _strip_zeros(c: Column) -> Column:
    return F.ltrim(c, F.lit("0"))


def _plain_integer(s: Column) -> Column:
    """True for an optionally signed run of decimal digits (the common spelling)."""
    return s.rlike(PLAIN_INTEGER)


def _integer_text(s: Column, max_digits: int) -> Column:
    """Integer part of a validated base-10 literal, truncated toward zero, as signed digit text.

    Works on the digits themselves so no precision is lost: the significant digits are shifted by
    the exponent and cut at the decimal point. NULL when the integer part has more than
    ``max_digits`` digits (out of range for the caller's type). Only fractions and exponents
    reach this path; plain integers are cast directly.
    """
    int_part = F.regexp_extract(s, r"^[+-]?([0-9]*)", 1)
    frac_part = F.regexp_extract(s, r"^[+-]?[0-9]*\.([0-9]*)", 1)
    exp_text = F.regexp_extract(s, r"[eE]([+-]?[0-9]+)$", 1)
    exp_digits = F.regexp_replace(exp_text, r"^[+-]?0*", "")
    exponent = (
        F.when(exp_text == "", F.lit(0))
        .when(
            F.length(exp_digits) > 4,
            F.when(exp_text.startswith("-"), F.lit(-100000)).otherwise(F.lit(100000)),
        )
        .otherwise(exp_text.try_cast("int"))
    )
    digits = F.concat(int_part, frac_part)
    significant = _strip_zeros(digits)
    point = F.length(int_part) + exponent - (F.length(digits) - F.length(significant))
    magnitude = (
        F.when((significant == "") | (point <= 0), F.lit("0"))
        .when(point > max_digits, F.lit(None).cast("string"))
        .otherwise(F.rpad(significant, point, "0"))
    )
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, magnitude)


def _unsigned_hex_to_decimal(hz: Column) -> Column:
    """Exact decimal(38,0) of up to 32 hex digits without leading zeros; NULL from 10^38 up."""
    n = F.length(hz)
    low_value = F.conv(F.right(hz, F.lit(16)), 16, 10).cast(AMOUNT_TYPE)
    high_value = F.conv(F.left(hz, n - 16), 16, 10).cast(AMOUNT_TYPE)
    combined = F.try_add(F.try_multiply(high_value, F.lit(TWO_POW_64)), low_value)
    return (
        F.when(n == 0, F.lit(Decimal(0)).cast(AMOUNT_TYPE))
        .when(n <= 16, F.conv(hz, 16, 10).cast(AMOUNT_TYPE))
        .when(n <= 32, combined.cast(AMOUNT_TYPE))
        .otherwise(F.lit(None).cast(AMOUNT_TYPE))
    )


def _hex_digits(t: Column, kind: str) -> Column:
    return F.when(t.startswith("0x"), F.substring(t, 3, 64 if kind == "amount" else 1 << 30))


def _spelling(t: Column, digits: Column) -> Column:
    """Which parse applies: hex (valid digits after ``0x``), plain integer, other literal, or none."""
    return (
        F.when(t.startswith("0x"), F.when(digits.rlike(HEX_DIGITS), F.lit(HEX)))
        .when(t.rlike(PLAIN_INTEGER), F.lit(PLAIN))
        .when(t.rlike(DECIMAL_LITERAL), F.lit(LITERAL))
    )


def _long_from_parts(t: Column, hz: Column, spelling: Column) -> Column:
    n = F.length(hz)
    fits_bigint = (n < 16) | ((n == 16) & (F.substring(hz, 1, 1) <= F.lit("7")))
    hex_value = F.when(n == 0, F.lit(0).cast("long")).when(fits_bigint, F.conv(hz, 16, 10).try_cast("long"))
    return (
        F.when(spelling == HEX, hex_value)
        .when(spelling == PLAIN, t.try_cast("long"))
        .when(spelling == LITERAL, _integer_text(t, 19).try_cast("long"))
        .otherwise(F.lit(None).cast("long"))
    )


def _amount_from_parts(t: Column, hz: Column, spelling: Column) -> Column:
    return (
        F.when(spelling == HEX, _unsigned_hex_to_decimal(hz))
        .when(spelling == PLAIN, t.try_cast(AMOUNT_TYPE))
        .when(spelling == LITERAL, _integer_text(t, 38).try_cast(AMOUNT_TYPE))
        .otherwise(F.lit(None).cast(AMOUNT_TYPE))
    )


def parse_long(c: Column | str) -> Column:
    """LONG: trimmed text; lower-case ``0x`` means hex; else a base-10 literal truncated to zero.

    NULL for missing, empty, invalid, ``0X``-prefixed or out-of-range (beyond bigint) text.
    """
    t = strip_outer_space(F.col(c) if isinstance(c, str) else c)
    digits = _hex_digits(t, "long")
    return _long_from_parts(t, _strip_zeros(digits), _spelling(t, digits))


def parse_amount(c: Column | str) -> Column:
    """AMOUNT: like LONG but exact to 38 digits; hex reads the first 64 digits after ``0x``.

    ``0x`` alone is NULL, and results with absolute value from 10^38 up are NULL.
    """
    t = strip_outer_space(F.col(c) if isinstance(c, str) else c)
    digits = _hex_digits(t, "amount")
    return _amount_from_parts(t, _strip_zeros(digits), _spelling(t, digits))


@F.pandas_udf(StringType())
def _wide_hex_to_text(hex_digits: pd.Series) -> pd.Series:
    """Base-10 text of hex digit strings wider than 38 decimal digits (NULL passes through)."""
    out = pd.Series([None] * len(hex_digits), index=hex_digits.index, dtype=object)
    present = hex_digits.notna()
    out[present] = [str(int(h, 16)) for h in hex_digits[present]]
    return out


def hex_digits_to_text(digits: Column) -> Column:
    """Exact base-10 text of validated hex digits (no prefix) of any width; '' gives NULL."""
    hz = _strip_zeros(digits)
    native = F.when(F.length(hz) <= 32, _unsigned_hex_to_decimal(hz).cast("string"))
    valid = F.coalesce(digits.rlike(HEX_DIGITS), F.lit(False))
    wide = _wide_hex_to_text(F.when(valid & native.isNull(), hz))
    return F.when(~valid, F.lit(None).cast("string")).when(F.length(hz) == 0, F.lit("0")).otherwise(
        F.coalesce(native, wide)
    )


def hex_quantity_text(c: Column | str) -> Column:
    """A hex quantity (``0x`` optional) as exact base-10 text of any width.

    Missing, NULL or empty gives ``'0'``; text that is not hex gives NULL.
    """
    s = F.col(c) if isinstance(c, str) else c
    digits = F.when(s.startswith("0x"), F.substring(s, 3, 1 << 30)).otherwise(s)
    return F.when(s.isNull() | (s == ""), F.lit("0")).otherwise(hex_digits_to_text(digits))


def binary_to_decimal_text(b: Column) -> Column:
    """Big-endian unsigned value of a binary column as exact base-10 text; empty gives NULL."""
    return F.when(F.length(b) == 0, F.lit(None).cast("string")).otherwise(
        hex_digits_to_text(F.hex(b))
    )


def scale_by_decimals(value: Column, decimals: Column) -> Column:
    """``value / 10^decimals`` as double; NULL when either side is NULL."""
    return F.try_divide(value.cast("double"), F.pow(F.lit(10.0), decimals.cast("double")))


def with_parsed(df: DataFrame, specs: list[tuple[str, str, Column | str]]) -> DataFrame:
    """Add parsed columns: ``specs`` are ``(output name, "long" | "amount", source)``.

    Same results as ``parse_long`` / ``parse_amount``, but the trimmed text, its hex digits and
    its spelling are computed once per row in projections of their own. Spark keeps those
    projections separate because their expressions are referenced several times and are not
    cheap, so the branches of the parse read plain columns instead of re-running string
    functions.
    """
    trimmed = [strip_outer_space(F.col(src) if isinstance(src, str) else src).alias(f"__t_{out}") for out, _, src in specs]
    staged = df.select("*", *trimmed)
    parts = []
    for out, kind, _ in specs:
        t = F.col(f"__t_{out}")
        digits = _hex_digits(t, kind)
        parts += [_strip_zeros(digits).alias(f"__z_{out}"), _spelling(t, digits).alias(f"__k_{out}")]
    staged = staged.select("*", *parts)
    finals = []
    for out, kind, _ in specs:
        t, z, k = F.col(f"__t_{out}"), F.col(f"__z_{out}"), F.col(f"__k_{out}")
        expr = _amount_from_parts(t, z, k) if kind == "amount" else _long_from_parts(t, z, k)
        finals.append(expr.alias(out))
    outs = {out for out, _, _ in specs}
    keep = [c for c in df.columns if c not in outs]
    return staged.select(*keep, *finals)
