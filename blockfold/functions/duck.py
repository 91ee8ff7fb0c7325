"""DuckDB spellings of the parsing rules, for the SQL that tests compare jobs with.

Each builder takes a SQL expression (usually a column name) and returns a DuckDB expression with
the same meaning as the Spark column function of the same name in ``numbers`` and ``chain``.
They are only used to write the SQL constants that sit beside each job.
"""

from __future__ import annotations

from blockfold.functions.chain import TRANSFER_TOPIC, TRANSFER_TOPICS_PREFIX

DECIMAL_LITERAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def integer_text(s: str, max_digits: int) -> str:
    ip = f"regexp_extract({s}, '^[+-]?([0-9]*)', 1)"
    fp = rf"regexp_extract({s}, '^[+-]?[0-9]*\.([0-9]*)', 1)"
    ex = f"regexp_extract({s}, '[eE]([+-]?[0-9]+)$', 1)"
    exd = f"regexp_replace({ex}, '^[+-]?0*', '')"
    expo = (
        f"(CASE WHEN {ex} = '' THEN 0 WHEN length({exd}) > 4 THEN "
        f"(CASE WHEN starts_with({ex}, '-') THEN -100000 ELSE 100000 END) "
        f"ELSE CAST({ex} AS INTEGER) END)"
    )
    digits = f"({ip} || {fp})"
    sig = f"regexp_replace({digits}, '^0+', '')"
    point = f"(length({ip}) + {expo} - (length({digits}) - length({sig})))"
    mag = (
        f"(CASE WHEN {sig} = '' OR {point} <= 0 THEN '0' WHEN {point} > {max_digits} THEN NULL "
        f"ELSE rpad({sig}, CAST({point} AS INTEGER), '0') END)"
    )
    return f"((CASE WHEN starts_with({s}, '-') THEN '-' ELSE '' END) || {mag})"


def parse_long(x: str) -> str:
    s = trim(x)
    return (
        f"(CASE WHEN starts_with({s}, '0x') AND regexp_full_match(substr({s}, 3), '[0-9a-fA-F]+') "
        f"THEN TRY_CAST('0x' || substr({s}, 3) AS BIGINT) "
        f"WHEN regexp_full_match({s}, '{DECIMAL_LITERAL}') "
        f"THEN TRY_CAST({integer_text(s, 19)} AS BIGINT) END)"
    )


def hex_digits_to_decimal(h: str) -> str:
    """Up to 32 significant hex digits as DECIMAL(38,0); NULL from 10^38 up."""
    hz = f"ltrim({h}, '0')"
    return (
        f"(CASE WHEN length({hz}) > 32 THEN NULL ELSE TRY_CAST(TRY_CAST('0x' || "
        f"(CASE WHEN {hz} = '' THEN '0' ELSE {hz} END) AS UHUGEINT) AS DECIMAL(38,0)) END)"
    )


def parse_amount(x: str) -> str:
    s = trim(x)
    h = f"substr({s}, 3, 64)"
    return (
        f"(CASE WHEN starts_with({s}, '0x') AND regexp_full_match({h}, '[0-9a-fA-F]+') "
        f"THEN {hex_digits_to_decimal(h)} "
        f"WHEN regexp_full_match({s}, '{DECIMAL_LITERAL}') "
        f"THEN TRY_CAST({integer_text(s, 38)} AS DECIMAL(38,0)) END)"
    )


def topic(topics: str, i: int) -> str:
    return f"json_extract_string(TRY_CAST({topics} AS JSON), '$[{i}]')"


def topics_are_array(topics: str) -> str:
    return f"(json_valid({topics}) AND json_type(TRY_CAST({topics} AS JSON)) = 'ARRAY')"


def is_transfer(topics: str) -> str:
    return f"({topics_are_array(topics)} AND {topic(topics, 0)} = '{TRANSFER_TOPIC}')"


def topic_address(t: str) -> str:
    return f"lower('0x' || substr({t}, 27, 40))"


def starts_like_transfer(topics: str) -> str:
    return f"starts_with({topics}, '{TRANSFER_TOPICS_PREFIX}')"


def utc_day(ts: str) -> str:
    return f"date_trunc('day', {ts})"


def block_time(epoch: str) -> str:
    return f"make_timestamp(CAST({epoch} AS BIGINT) * 1000000)"


def nulls_last(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)
