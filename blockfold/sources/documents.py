"""The indexer's JSON-lines responses: parse lines into block documents and flatten them.

A response line holds one block document or a JSON array of them. A line counts only if the
whole line is one valid JSON object or array: blank lines, lines cut off mid-document, lines
followed by junk and HTML error pages are skipped whole, never partly. The guard wraps the line
twice: it must be the one value of an array, and a value of an object that goes on after it. A line
that closes the bracket around it itself and goes on with junk passes one of the two at most. The
second also parses strictly, which rules out single quotes, and the line must open with ``{`` or
``[``. Neither limits the length of a line.

Flattening turns documents into the four raw tables. Inside a document, a trace or log finds
its transaction hash by transaction index among the document's own transactions (the last
match in array order wins; none gives NULL), with no shuffle: the lookup is a filter over the
document's array. Quantities are written as exact base-10 text of any width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from blockfold.functions import duck
from blockfold.functions.chain import json_int_array_text, json_string_array_text
from blockfold.functions.numbers import hex_quantity_text
from blockfold.schemas import BLOCK_DOCUMENT

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def line_is_document(line: Column) -> Column:
    """True when the whole line is exactly one JSON object or array."""
    single_value = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    within = F.from_json(F.concat(F.lit('{"line":'), line, F.lit(',"end":0}')), "end int", STRICT_JSON)
    opener = F.regexp_extract(line, r"^\s*(.)", 1)
    return F.coalesce(single_value & (within["end"] == 0) & opener.isin("{", "["), F.lit(False))


def with_line_status(lines: DataFrame) -> DataFrame:
    """Add ``usable``: whether the line will be parsed (False lines are counted as skipped)."""
    return lines.withColumn("usable", line_is_document(F.col("line")))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Each line with ``usable`` and its block documents ``docs`` in place of the text."""
    is_array = F.regexp_extract(F.col("line"), r"^\s*(.)", 1) == "["
    docs = F.when(is_array, F.from_json("line", ArrayType(BLOCK_DOCUMENT))).otherwise(
        F.array(F.from_json("line", BLOCK_DOCUMENT))
    )
    return with_line_status(lines).withColumn("docs", F.when(F.col("usable"), docs)).drop("line")


def line_documents(parsed: DataFrame) -> DataFrame:
    """One row per block document of parsed lines: the line's columns, ``position`` in the line and ``doc``."""
    kept = parsed.filter("usable").drop("usable")
    exploded = kept.select(*[c for c in kept.columns if c != "docs"], F.posexplode("docs").alias("position", "doc"))
    return exploded.filter(F.col("doc").isNotNull()).withColumn("position", F.col("position").cast("int"))


def documents(lines: DataFrame) -> DataFrame:
    """One row per block document of raw lines (see ``line_documents``)."""
    return line_documents(parsed_lines(lines))


def _size(c: Column) -> Column:
    return F.coalesce(F.size(c), F.lit(0)).cast("int")


def parse_block_documents(lines: DataFrame) -> DataFrame:
    """Parsed documents: line, position, block number and hash, and the size of each array."""
    docs = documents(lines)
    return docs.select(
        "line_id",
        "position",
        F.col("doc.header.number").alias("block_number"),
        F.col("doc.header.hash").alias("block_hash"),
        _size(F.col("doc.transactions")).alias("n_transactions"),
        _size(F.col("doc.traces")).alias("n_traces"),
        _size(F.col("doc.logs")).alias("n_logs"),
    )


def document_line_quality(lines: DataFrame) -> DataFrame:
    """Per requested block range: lines, lines skipped as blank or malformed, documents parsed."""
    status = with_line_status(lines)
    per_range = status.groupBy("request_from", "request_to").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("usable")).alias("n_skipped"),
    )
    docs = documents(lines).groupBy("request_from", "request_to").agg(
        F.count(F.lit(1)).alias("n_documents")
    )
    return per_range.join(docs, ["request_from", "request_to"], "left").select(
        "request_from",
        "request_to",
        "n_lines",
        "n_skipped",
        F.coalesce("n_documents", F.lit(0)).cast("long").alias("n_documents"),
    )


def flatten_blocks(docs: DataFrame) -> DataFrame:
    """One header row per document, including blocks without transactions."""
    return docs.select(
        F.col("doc.header.number").alias("number"),
        F.col("doc.header.timestamp").alias("timestamp"),
        F.col("doc.header.hash").alias("hash"),
        F.col("doc.header.gasUsed").alias("gas_used"),
        F.col("doc.header.gasLimit").alias("gas_limit"),
    )


def _exploded(docs: DataFrame, items: Column, name: str) -> DataFrame:
    """Each item of a document's array ``items`` as column ``name``, with its ``block_number``.

    Both are taken out of the document first. Otherwise every row would carry its whole document along,
    and documents with many items would fill memory and disk with copies of themselves.
    """
    parts = docs.select(F.col("doc.header.number").alias("block_number"), items.alias("items"))
    return parts.select("block_number", F.explode("items").alias(name))


def flatten_transactions(docs: DataFrame) -> DataFrame:
    """One row per transaction; hex quantities become exact base-10 text (missing gives '0')."""
    tx = _exploded(docs, F.col("doc.transactions"), "t")
    return tx.select(
        F.col("t.hash").alias("hash"),
        "block_number",
        F.col("t.transactionIndex").alias("transaction_index"),
        F.col("t.from").alias("from_address"),
        F.col("t.to").alias("to_address"),
        hex_quantity_text(F.col("t.value")).alias("value"),
        hex_quantity_text(F.col("t.gas")).alias("gas"),
        hex_quantity_text(F.col("t.gasPrice")).alias("gas_price"),
    )


def _hash_of_index(index: Column) -> Column:
    """Hash of the document's transaction with this index; the last match wins, none is NULL."""
    matches = F.filter(F.col("doc.transactions"), lambda t: t["transactionIndex"] == index)
    return F.try_element_at(matches, F.lit(-1))["hash"]


def flatten_traces(docs: DataFrame) -> DataFrame:
    """One row per trace with its transaction hash resolved inside the document."""
    items = F.transform(
        "doc.traces",
        lambda tr: F.struct(tr.alias("tr"), _hash_of_index(tr["transactionIndex"]).alias("tx_hash")),
    )
    resolved = _exploded(docs, items, "x")
    return resolved.select(
        F.col("x.tx_hash").alias("transaction_hash"),
        "block_number",
        json_int_array_text(F.col("x.tr.traceAddress")).alias("trace_address"),
        F.col("x.tr.callType").alias("call_type"),
        F.col("x.tr.error").alias("error"),
        F.col("x.tr.callFrom").alias("from_address"),
        F.col("x.tr.callTo").alias("to_address"),
        hex_quantity_text(F.col("x.tr.callValue")).alias("value"),
    )


def flatten_logs(docs: DataFrame) -> DataFrame:
    """One row per log with its transaction hash resolved and topics written as JSON text."""
    items = F.transform(
        "doc.logs",
        lambda lg: F.struct(lg.alias("lg"), _hash_of_index(lg["transactionIndex"]).alias("tx_hash")),
    )
    resolved = _exploded(docs, items, "x")
    return resolved.select(
        F.col("x.tx_hash").alias("transaction_hash"),
        "block_number",
        F.col("x.lg.logIndex").alias("log_index"),
        F.col("x.lg.address").alias("address"),
        F.col("x.lg.data").alias("data"),
        json_string_array_text(F.col("x.lg.topics")).alias("topics"),
    )


def document_receipts(lines: DataFrame) -> DataFrame:
    """Parsed documents with the line's receipt time and the block's header time."""
    docs = documents(lines)
    return docs.select(
        "line_id",
        "position",
        "received_at",
        F.col("doc.header.number").alias("block_number"),
        F.col("doc.header.hash").alias("block_hash"),
        F.col("doc.header.timestamp").alias("block_epoch"),
    )


def late_document_lines(lines: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Documents received more than ``max_lag_seconds`` after their block time."""
    rec = document_receipts(lines)
    lag = (F.unix_seconds(F.col("received_at")) - F.col("block_epoch")).alias("lag_seconds")
    return rec.select("line_id", "position", "block_number", lag).filter(
        F.col("lag_seconds") > max_lag_seconds
    )


def replayed_documents(lines: DataFrame) -> DataFrame:
    """Blocks (number, hash) delivered in at least two documents, with first and last receipt."""
    rec = document_receipts(lines)
    return (
        rec.groupBy("block_number", "block_hash")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("deliveries") >= 2)
    )


# DuckDB SQL stating the same results over block_documents (used by tests).
_DOCS_SQL = """
WITH lines AS (
  SELECT line_id, request_from, request_to, received_at, line,
         coalesce(json_valid(line) AND regexp_matches(line, '^\\s*[\\[{]'), false) AS usable
  FROM block_documents
), docs AS (
  SELECT line_id, request_from, request_to, received_at, 0 AS position, CAST(line AS JSON) AS doc
  FROM lines WHERE usable AND json_type(CAST(line AS JSON)) = 'OBJECT'
  UNION ALL
  SELECT line_id, request_from, request_to, received_at, CAST(i AS INTEGER) AS position,
         json_extract(CAST(line AS JSON), '$[' || i || ']') AS doc
  FROM lines, range(CAST(json_array_length(CAST(line AS JSON)) AS BIGINT)) r(i)
  WHERE usable AND json_type(CAST(line AS JSON)) = 'ARRAY'
)
"""

PARSE_BLOCK_DOCUMENTS_SQL = _DOCS_SQL + """
SELECT line_id, CAST(position AS INTEGER) AS position,
       CAST(json_extract(doc, '$.header.number') AS BIGINT) AS block_number,
       json_extract_string(doc, '$.header.hash') AS block_hash,
       CAST(coalesce(json_array_length(doc, '$.transactions'), 0) AS INTEGER) AS n_transactions,
       CAST(coalesce(json_array_length(doc, '$.traces'), 0) AS INTEGER) AS n_traces,
       CAST(coalesce(json_array_length(doc, '$.logs'), 0) AS INTEGER) AS n_logs
FROM docs WHERE json_type(doc) = 'OBJECT'
"""

DOCUMENT_LINE_QUALITY_SQL = _DOCS_SQL + """
SELECT l.request_from, l.request_to, count(*) AS n_lines,
       count(*) FILTER (WHERE NOT l.usable) AS n_skipped,
       coalesce(max(d.n), 0) AS n_documents
FROM lines l LEFT JOIN (
  SELECT request_from, request_to, count(*) AS n FROM docs WHERE json_type(doc) = 'OBJECT' GROUP BY 1, 2
) d ON l.request_from = d.request_from AND l.request_to = d.request_to
GROUP BY 1, 2
"""

FLATTEN_BLOCKS_SQL = _DOCS_SQL + """
SELECT CAST(json_extract(doc, '$.header.number') AS BIGINT) AS number,
       CAST(json_extract(doc, '$.header.timestamp') AS BIGINT) AS timestamp,
       json_extract_string(doc, '$.header.hash') AS hash,
       json_extract_string(doc, '$.header.gasUsed') AS gas_used,
       json_extract_string(doc, '$.header.gasLimit') AS gas_limit
FROM docs WHERE json_type(doc) = 'OBJECT'
"""

LATE_DOCUMENT_LINES_SQL = _DOCS_SQL + """
SELECT line_id, CAST(position AS INTEGER) AS position,
       CAST(json_extract(doc, '$.header.number') AS BIGINT) AS block_number,
       (epoch_us(received_at) // 1000000) - CAST(json_extract(doc, '$.header.timestamp') AS BIGINT) AS lag_seconds
FROM docs WHERE json_type(doc) = 'OBJECT'
  AND (epoch_us(received_at) // 1000000) - CAST(json_extract(doc, '$.header.timestamp') AS BIGINT) > 3600
"""

REPLAYED_DOCUMENTS_SQL = _DOCS_SQL + """
SELECT CAST(json_extract(doc, '$.header.number') AS BIGINT) AS block_number,
       json_extract_string(doc, '$.header.hash') AS block_hash,
       count(*) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received
FROM docs WHERE json_type(doc) = 'OBJECT'
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def _duck_hex_text(v: str) -> str:
    # DuckDB has no integer beyond 128 bits, so this SQL spelling covers quantities below
    # 2^128; the Spark job itself is exact at any width.
    return (
        f"(CASE WHEN {v} IS NULL OR {v} = '' THEN '0' ELSE CAST(TRY_CAST('0x' || "
        f"(CASE WHEN starts_with({v}, '0x') THEN substr({v}, 3) ELSE {v} END) AS UHUGEINT) AS VARCHAR) END)"
    )


_TX_SHAPE = """'[{"transactionIndex": "BIGINT", "hash": "VARCHAR"}]'"""


def _duck_hash_of_index(index: str) -> str:
    return (
        f"list_filter(json_transform(json_extract(doc, '$.transactions'), {_TX_SHAPE}), "
        f"lambda t: t.transactionIndex = {index})[-1].hash"
    )


FLATTEN_TRANSACTIONS_SQL = _DOCS_SQL + f"""
SELECT json_extract_string(t, '$.hash') AS hash,
       CAST(json_extract(doc, '$.header.number') AS BIGINT) AS block_number,
       CAST(json_extract(t, '$.transactionIndex') AS BIGINT) AS transaction_index,
       json_extract_string(t, '$.from') AS from_address,
       json_extract_string(t, '$.to') AS to_address,
       {_duck_hex_text("json_extract_string(t, '$.value')")} AS value,
       {_duck_hex_text("json_extract_string(t, '$.gas')")} AS gas,
       {_duck_hex_text("json_extract_string(t, '$.gasPrice')")} AS gas_price
FROM docs, unnest(json_extract(doc, '$.transactions[*]')) AS u(t)
WHERE json_type(doc) = 'OBJECT'
"""

FLATTEN_TRACES_SQL = _DOCS_SQL + f"""
SELECT {_duck_hash_of_index("CAST(json_extract(tr, '$.transactionIndex') AS BIGINT)")} AS transaction_hash,
       CAST(json_extract(doc, '$.header.number') AS BIGINT) AS block_number,
       '[' || coalesce(array_to_string(CAST(json_extract(tr, '$.traceAddress') AS INTEGER[]), ', '), '') || ']' AS trace_address,
       json_extract_string(tr, '$.callType') AS call_type,
       json_extract_string(tr, '$.error') AS error,
       json_extract_string(tr, '$.callFrom') AS from_address,
       json_extract_string(tr, '$.callTo') AS to_address,
       {_duck_hex_text("json_extract_string(tr, '$.callValue')")} AS value
FROM docs, unnest(json_extract(doc, '$.traces[*]')) AS u(tr)
WHERE json_type(doc) = 'OBJECT'
"""

FLATTEN_LOGS_SQL = _DOCS_SQL + f"""
SELECT {_duck_hash_of_index("CAST(json_extract(lg, '$.transactionIndex') AS BIGINT)")} AS transaction_hash,
       CAST(json_extract(doc, '$.header.number') AS BIGINT) AS block_number,
       CAST(json_extract(lg, '$.logIndex') AS BIGINT) AS log_index,
       json_extract_string(lg, '$.address') AS address,
       json_extract_string(lg, '$.data') AS data,
       '[' || coalesce(array_to_string(list_transform(CAST(json_extract(lg, '$.topics') AS VARCHAR[]),
             lambda x: '"' || x || '"'), ', '), '') || ']' AS topics
FROM docs, unnest(json_extract(doc, '$.logs[*]')) AS u(lg)
WHERE json_type(doc) = 'OBJECT'
"""
