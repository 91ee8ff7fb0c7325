"""Comparing the token transfers of the transfer pipeline with those of the relational model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfold.functions import duck
from blockfold.functions.numbers import with_parsed
from blockfold.operators.transfers import ENRICH_TOKEN_TRANSFERS_SQL, INT_TOKEN_TRANSFERS_SQL

KEY = ["transaction_hash", "log_index"]
COMPARED = ["token_address", "from_address", "to_address", "amount", "symbol", "decimals"]


def _side(transfers: DataFrame, name: str) -> DataFrame:
    fields = [(F.lower(c) if c.endswith("_address") else F.col(c)).alias(c) for c in COMPARED]
    return transfers.filter(F.col("transaction_hash").isNotNull()).select(*KEY, F.struct(*fields).alias(name))


def reconcile_token_transfers(enriched: DataFrame, modelled: DataFrame) -> DataFrame:
    """Token transfers that only one flow has, or on which the two disagree.

    ``enriched`` comes from the transfer pipeline, ``modelled`` from the relational model, which keeps amounts
    as hex text. ``differences`` lists the columns that differ. Letter case of addresses does not matter; that
    of symbols does. Transfers without a transaction hash can't be matched and are left out.
    """
    etl = _side(enriched.withColumn("amount", F.col("value")), "etl")
    elt = _side(with_parsed(modelled, [("amount", "amount", "raw_amount")]), "elt")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"etl.{c}").eqNullSafe(F.col(f"elt.{c}")), c) for c in COMPARED]))
    both = F.col("in_etl") & F.col("in_elt")
    found = etl.join(elt, KEY, "full").withColumns({"in_etl": F.col("etl").isNotNull(), "in_elt": F.col("elt").isNotNull()})
    listed = found.select(*KEY, "in_etl", "in_elt", F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("differences"))
    return listed.filter(~both | (F.size("differences") > 0))


# DuckDB SQL stating the same result over the raw tables (used by tests).
RECONCILE_TOKEN_TRANSFERS_SQL = f"""
WITH e AS (SELECT * FROM ({ENRICH_TOKEN_TRANSFERS_SQL}) x WHERE transaction_hash IS NOT NULL),
i AS (SELECT *, {duck.parse_amount('raw_amount')} AS amount FROM ({INT_TOKEN_TRANSFERS_SQL}) x WHERE transaction_hash IS NOT NULL),
j AS (
  SELECT coalesce(e.transaction_hash, i.transaction_hash) AS transaction_hash, coalesce(e.log_index, i.log_index) AS log_index,
         e.log_index IS NOT NULL AS in_etl, i.log_index IS NOT NULL AS in_elt,
         CASE WHEN e.log_index IS NULL OR i.log_index IS NULL THEN [] ELSE list_filter([
           CASE WHEN lower(e.token_address) IS DISTINCT FROM lower(i.token_address) THEN 'token_address' END,
           CASE WHEN lower(e.from_address) IS DISTINCT FROM lower(i.from_address) THEN 'from_address' END,
           CASE WHEN lower(e.to_address) IS DISTINCT FROM lower(i.to_address) THEN 'to_address' END,
           CASE WHEN e.value IS DISTINCT FROM i.amount THEN 'amount' END,
           CASE WHEN e.symbol IS DISTINCT FROM i.symbol THEN 'symbol' END,
           CASE WHEN e.decimals IS DISTINCT FROM i.decimals THEN 'decimals' END], lambda x: x IS NOT NULL) END AS differences
  FROM e FULL JOIN i ON e.transaction_hash = i.transaction_hash AND e.log_index = i.log_index
)
SELECT * FROM j WHERE NOT in_etl OR NOT in_elt OR len(differences) > 0
"""
