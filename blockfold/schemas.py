"""Declared schemas of every stored table. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(38, 0)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw tables as landed from the indexer: values are text, as extracted.
RAW_BLOCKS = _schema(
    ("number", LongType()),
    ("timestamp", LongType()),
    ("hash", StringType()),
    ("gas_used", StringType()),
    ("gas_limit", StringType()),
)
RAW_TRANSACTIONS = _schema(
    ("hash", StringType()),
    ("block_number", LongType()),
    ("transaction_index", LongType()),
    ("from_address", StringType()),
    ("to_address", StringType()),
    ("value", StringType()),
    ("gas", StringType()),
    ("gas_price", StringType()),
)
RAW_TRACES = _schema(
    ("transaction_hash", StringType()),
    ("block_number", LongType()),
    ("trace_address", StringType()),
    ("call_type", StringType()),
    ("error", StringType()),
    ("from_address", StringType()),
    ("to_address", StringType()),
    ("value", StringType()),
)
RAW_LOGS = _schema(
    ("transaction_hash", StringType()),
    ("block_number", LongType()),
    ("log_index", LongType()),
    ("address", StringType()),
    ("data", StringType()),
    ("topics", StringType()),
)
BLOCK_DOCUMENT_LINES = _schema(
    ("line_id", LongType()),
    ("request_from", LongType()),
    ("request_to", LongType()),
    ("received_at", TimestampType()),
    ("line", StringType()),
)
TOKEN_METADATA = _schema(
    ("token_address", StringType()),
    ("token_name", StringType()),
    ("symbol", StringType()),
    ("decimals", IntegerType()),
    ("total_supply", StringType()),
    ("supply_source", StringType()),
)
TOKEN_CALLS = _schema(
    ("token_address", StringType()),
    ("method", StringType()),
    ("success", BooleanType()),
    ("return_data", BinaryType()),
)
INGEST_OFFSETS = _schema(
    ("pipeline_name", StringType()),
    ("last_block", LongType()),
    ("updated_at", TimestampType()),
)

RAW_SCHEMAS = {
    "raw_blocks": RAW_BLOCKS,
    "raw_transactions": RAW_TRANSACTIONS,
    "raw_traces": RAW_TRACES,
    "raw_logs": RAW_LOGS,
    "block_documents": BLOCK_DOCUMENT_LINES,
    "token_metadata": TOKEN_METADATA,
    "token_calls": TOKEN_CALLS,
    "ingest_offsets": INGEST_OFFSETS,
}

# One indexer block document: a header plus arrays of transactions, traces and logs.
# Quantities are 0x-hex text; gas fields are read as text so numbers and hex both pass.
BLOCK_DOCUMENT = _schema(
    (
        "header",
        _schema(
            ("number", LongType()),
            ("timestamp", LongType()),
            ("hash", StringType()),
            ("gasUsed", StringType()),
            ("gasLimit", StringType()),
        ),
    ),
    (
        "transactions",
        ArrayType(
            _schema(
                ("transactionIndex", LongType()),
                ("hash", StringType()),
                ("from", StringType()),
                ("to", StringType()),
                ("value", StringType()),
                ("gas", StringType()),
                ("gasPrice", StringType()),
            )
        ),
    ),
    (
        "traces",
        ArrayType(
            _schema(
                ("transactionIndex", LongType()),
                ("traceAddress", ArrayType(IntegerType())),
                ("type", StringType()),
                ("error", StringType()),
                ("callType", StringType()),
                ("callFrom", StringType()),
                ("callTo", StringType()),
                ("callValue", StringType()),
            )
        ),
    ),
    (
        "logs",
        ArrayType(
            _schema(
                ("transactionIndex", LongType()),
                ("logIndex", LongType()),
                ("address", StringType()),
                ("data", StringType()),
                ("topics", ArrayType(StringType())),
            )
        ),
    ),
)

# Typed tables produced by the jobs.
CLEAN_BLOCKS = _schema(
    ("number", LongType()),
    ("timestamp", LongType()),
    ("hash", StringType()),
    ("gas_used", LongType()),
    ("gas_limit", LongType()),
)
CLEAN_TRANSACTIONS = _schema(
    ("hash", StringType()),
    ("block_number", LongType()),
    ("transaction_index", LongType()),
    ("from_address", StringType()),
    ("to_address", StringType()),
    ("value", AMOUNT),
    ("gas", LongType()),
    ("gas_price", LongType()),
)
CLEAN_TRACES = _schema(
    ("transaction_hash", StringType()),
    ("block_number", LongType()),
    ("trace_address", StringType()),
    ("call_type", StringType()),
    ("error", StringType()),
    ("from_address", StringType()),
    ("to_address", StringType()),
    ("value", AMOUNT),
)
LANDING_BLOCKS = _schema(
    ("block_number", LongType()),
    ("block_timestamp", TimestampType()),
    ("block_hash", StringType()),
    ("gas_used", LongType()),
    ("gas_limit", LongType()),
)
LANDING_TRACES = _schema(
    ("trace_id", LongType()),
    ("transaction_hash", StringType()),
    ("block_number", LongType()),
    ("trace_address", StringType()),
    ("call_type", StringType()),
    ("trace_error", StringType()),
    ("from_address", StringType()),
    ("to_address", StringType()),
    ("eth_value", AMOUNT),
)
LANDING_LOGS = _schema(
    ("log_id", LongType()),
    ("transaction_hash", StringType()),
    ("block_number", LongType()),
    ("log_index", LongType()),
    ("contract_address", StringType()),
    ("data", StringType()),
    ("topics", StringType()),
)
