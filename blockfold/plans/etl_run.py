"""One whole run from new indexer lines to the published transfer fact and transaction dimension.

1. Parse the lines once and count those skipped.
2. Store the flattened blocks, transactions, traces and logs of the lines' block range.
3. Fetch metadata of tokens that the cache lacks, and store it before anything is enriched.
4. Build the fact and the dimension, and count the rows that break a rule while the fact is written.
5. If none does, replace the range in both published tables and move the offset, in one step.

Each step can be run again: stored ranges are replaced, tokens that were asked for are not asked for again, and
the published tables change at the very end or not at all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blockfold import schemas
from blockfold.operators import clean, marts, quality, tokens, transfers
from blockfold.session import run_dir
from blockfold.sinks.bucketed import DEFAULT_BUCKET_SIZE, BucketedTable
from blockfold.sinks.snapshots import PublishedTables
from blockfold.sources import documents

FLATTENED = {
    "blocks": (documents.flatten_blocks, schemas.RAW_BLOCKS, "number"),
    "transactions": (documents.flatten_transactions, schemas.RAW_TRANSACTIONS, "block_number"),
    "traces": (documents.flatten_traces, schemas.RAW_TRACES, "block_number"),
    "logs": (documents.flatten_logs, schemas.RAW_LOGS, "block_number"),
}


@dataclass
class EtlStore:
    """What runs share, below ``root``: flattened data, the token cache and the published tables."""

    spark: SparkSession
    root: str
    bucket_size: int = DEFAULT_BUCKET_SIZE

    def create(self, token_metadata: DataFrame | None = None) -> EtlStore:
        """Make the folders, and start the cache with ``token_metadata``."""
        for name in FLATTENED:
            self.flattened(name).create()
        empty = self.spark.createDataFrame([], schemas.TOKEN_METADATA)
        (empty if token_metadata is None else token_metadata).write.mode("append").parquet(f"{self.root}/tokens")
        empty.select("token_address").write.mode("append").parquet(f"{self.root}/asked_tokens")
        self.published().create()
        return self

    def flattened(self, name: str) -> BucketedTable:
        _, schema, block_col = FLATTENED[name]
        return BucketedTable(self.spark, f"{self.root}/{name}", schema, block_col, self.bucket_size)

    def token_cache(self) -> DataFrame:
        return self.spark.read.schema(schemas.TOKEN_METADATA).parquet(f"{self.root}/tokens")

    def published(self) -> PublishedTables:
        empty = {name: self.spark.createDataFrame([], schema) for name, (_, schema, _) in FLATTENED.items()}
        blocks, cache = clean.clean_blocks(empty["blocks"]), self.spark.createDataFrame([], schemas.TOKEN_METADATA)
        fact = build_fact(empty["traces"], empty["logs"], blocks, cache)
        dim = marts.etl_dim_transactions(clean.clean_transactions(empty["transactions"]), blocks)
        return PublishedTables(self.spark, f"{self.root}/published", {"fact_transfers": fact.schema, "dim_transactions": dim.schema}, self.bucket_size)

    def fetch_unseen_tokens(self, logs: DataFrame, fetch: Callable[[DataFrame], DataFrame], work: str) -> int:
        """Ask for the tokens of ``logs`` that are neither cached nor were asked for before; store the answers.

        ``fetch`` turns ``token_address`` rows into call results. Returns how many tokens it was given.
        """
        spark = self.spark
        asked = spark.read.schema("token_address string").parquet(f"{self.root}/asked_tokens")
        unseen = tokens.missing_tokens(tokens.missing_tokens(tokens.discover_tokens(logs), self.token_cache()), asked)
        unseen.write.parquet(f"{work}/unseen")
        unseen = spark.read.schema("token_address string").parquet(f"{work}/unseen")
        count = unseen.count()
        if count:
            # Answers are stored first, so that a stop in between loses none.
            tokens.decode_token_metadata(fetch(unseen)).write.mode("append").parquet(f"{self.root}/tokens")
            unseen.write.mode("append").parquet(f"{self.root}/asked_tokens")
        return count


def build_fact(traces: DataFrame, logs: DataFrame, blocks: DataFrame, cache: DataFrame) -> DataFrame:
    """The transfer fact of flattened traces and logs, with cleaned blocks and the token cache."""
    native = transfers.internal_eth_transfers(clean.clean_traces(traces))
    enriched = transfers.enrich_token_transfers(transfers.decode_token_transfers(logs), cache)
    return marts.etl_fact_transfers(transfers.unified_transfers(native, transfers.erc20_transfers(enriched)), blocks)


@dataclass
class EtlRun:
    """What a run did: the fact as built, rows by stage, rows breaking each rule, and whether it was published."""

    fact: DataFrame
    rows: dict[str, int] = field(default_factory=dict)
    broken_rules: dict[str, int] = field(default_factory=dict)
    published: bool = False


def run_etl(store: EtlStore, lines: DataFrame, fetch: Callable[[DataFrame], DataFrame]) -> EtlRun:
    """Run all steps for new indexer lines (see module docstring).

    ``fetch`` turns ``token_address`` rows into call results, for example with ``contract_calls``. The range is
    that from the lowest to the highest block number among the lines. Lines without any block publish nothing.
    """
    spark, work = store.spark, run_dir(store.spark, "etl-run")
    documents.parsed_lines(lines).write.parquet(f"{work}/parsed")
    parsed = spark.read.parquet(f"{work}/parsed")
    n_lines, n_skipped = parsed.agg(F.count(F.lit(1)), F.count_if(~F.col("usable"))).first()
    docs = documents.line_documents(parsed)
    start, end = docs.agg(F.min("doc.header.number"), F.max("doc.header.number")).first()
    rows = {"lines": n_lines, "skipped_lines": n_skipped}
    if start is None:
        return EtlRun(spark.createDataFrame([], store.published().schemas["fact_transfers"]), rows)

    raw = {}
    for name, (flatten, _, _) in FLATTENED.items():
        table = store.flattened(name)
        rows[name] = table.replace_range(flatten(docs), start, end, f"{work}/staging")
        raw[name] = table.read(start, end)

    rows["fetched_tokens"] = store.fetch_unseen_tokens(raw["logs"], fetch, work)
    blocks = clean.clean_blocks(raw["blocks"])
    built = build_fact(raw["traces"], raw["logs"], blocks, store.token_cache())
    checks = quality.fact_transfer_checks()
    seen = Observation("fact")
    broken = [F.count_if(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in checks]
    built.observe(seen, F.count(F.lit(1)).alias("rows"), *broken).write.parquet(f"{work}/fact")
    fact = spark.read.schema(built.schema).parquet(f"{work}/fact")
    rows["fact_transfers"] = int(seen.get["rows"])
    run = EtlRun(fact, rows, {name: int(seen.get[name]) for name, _ in checks})
    if not any(run.broken_rules.values()):
        dim = marts.etl_dim_transactions(clean.clean_transactions(raw["transactions"]), blocks)
        rows |= store.published().publish({"fact_transfers": fact, "dim_transactions": dim}, start, end)
        run.published = True
    return run
