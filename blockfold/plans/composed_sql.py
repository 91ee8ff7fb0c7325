"""DuckDB SQL for jobs whose results are stated by composing the operators' SQL (used by tests).

Each constant computes, over the raw tables registered as views, what the job of the same name
returns. Tests compare the jobs with them.
"""

from __future__ import annotations

from blockfold.operators import clean, marts, transfers
from blockfold.sources import documents

STAGE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(*) AS row_count FROM ({sql}) s{i}"
    for i, (stage, sql) in enumerate(
        [
            ("blocks", clean.CLEAN_BLOCKS_SQL),
            ("transactions", clean.CLEAN_TRANSACTIONS_SQL),
            ("traces", clean.CLEAN_TRACES_SQL),
            ("token_transfers", transfers.DECODE_TOKEN_TRANSFERS_SQL),
            ("enriched_transfers", transfers.ENRICH_TOKEN_TRANSFERS_SQL),
            ("unified_transfers", transfers.UNIFIED_TRANSFERS_SQL),
            ("fact_transfers", marts.ETL_FACT_TRANSFERS_SQL),
            ("dim_transactions", marts.ETL_DIM_TRANSACTIONS_SQL),
        ]
    )
)

# The indexer's transactions typed by the cleaning rules (one row per hash, least row).
_BATCH_TRANSACTIONS_SQL = clean.CLEAN_TRANSACTIONS_SQL.replace(
    "FROM raw_transactions", f"FROM ({documents.FLATTEN_TRANSACTIONS_SQL}) flat"
)

LAND_TRANSACTIONS_IF_ABSENT_SQL = f"""
SELECT * FROM ({clean.CLEAN_TRANSACTIONS_SQL}) stored
UNION ALL
SELECT * FROM ({_BATCH_TRANSACTIONS_SQL}) batch
WHERE hash NOT IN (SELECT hash FROM ({clean.CLEAN_TRANSACTIONS_SQL}) s2)
"""

_DOC_RANGE_SQL = f"SELECT min(block_number) AS lo, max(block_number) AS hi FROM ({documents.PARSE_BLOCK_DOCUMENTS_SQL}) p"

REPLACE_BLOCK_RANGE_SQL = f"""
SELECT s.* FROM ({clean.CLEAN_TRANSACTIONS_SQL}) s, ({_DOC_RANGE_SQL}) r
WHERE r.lo IS NULL OR s.block_number < r.lo OR s.block_number > r.hi
UNION ALL
SELECT b.* FROM ({_BATCH_TRANSACTIONS_SQL}) b, ({_DOC_RANGE_SQL}) r
WHERE b.block_number BETWEEN r.lo AND r.hi
"""
