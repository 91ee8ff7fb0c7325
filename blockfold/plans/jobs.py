"""Runnable jobs: each takes a Spark session and the folder holding the raw tables.

A job reads ``<root>/<table>.parquet`` with declared schemas, runs its work on Spark, performs
its writes below a fresh folder in the session's shared checkpoint folder
(``spark.checkpoint.dir``), and returns its result as a DataFrame (read back from storage where
the job writes one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfold import schemas
from blockfold.operators import (
    addresses,
    balances,
    call_trees,
    clean,
    completeness,
    landing,
    marts,
    nfts,
    offsets,
    outcomes,
    quality,
    reconcile,
    repairs,
    rings,
    tokens,
    transfers,
    users,
)
from blockfold.plans import corrections, etl_run
from blockfold.plans import relational as rel
from blockfold.plans import transfer_pipeline as tp
from blockfold.session import ensure_utc, run_dir
from blockfold.sinks.bucketed import BucketedTable
from blockfold.sources import documents
from blockfold.sources.tables import RawTables
from blockfold.sources.token_cache import read_token_cache, write_token_cache


def _raw(spark: SparkSession, root: str) -> RawTables:
    ensure_utc(spark)
    return RawTables(spark, root)


def _run(spark: SparkSession, root: str, name: str) -> tp.PipelineRun:
    ensure_utc(spark)
    return tp.new_run(spark, root, run_dir(spark, name))


# Transfer pipeline, stage by stage.
def clean_blocks_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage one for blocks: written for the landed range, returned as stored."""
    return tp.stage_clean(_run(spark, root, "clean-blocks"), ("blocks",))["blocks"]


def clean_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage one for transactions: written for the landed range (rows counted), returned as stored."""
    return tp.stage_clean(_run(spark, root, "clean-transactions"), ("transactions",))["transactions"]


def clean_traces_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage one for traces: written for the landed range, returned as stored."""
    return tp.stage_clean(_run(spark, root, "clean-traces"), ("traces",))["traces"]


def decode_token_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage one for token transfers decoded from logs: written for the range, returned as stored."""
    return tp.stage_clean(_run(spark, root, "token-transfers"), ("token_transfers",))["token_transfers"]


def enrich_token_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage two: token transfers with metadata from the CSV token cache, written for the range."""
    run = _run(spark, root, "enrich")
    s1 = tp.stage_clean(run, ("token_transfers",))
    cache = tp.refresh_token_cache(run, s1["token_transfers"])
    return tp.stage_enrich(run, s1["token_transfers"], cache)


def internal_eth_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    """Native transfers under the pipeline's rule: error-free plain calls carrying value."""
    raw = _raw(spark, root)
    return transfers.internal_eth_transfers(clean.clean_traces(raw.traces))


def unified_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage three: native and token transfers in one column set, written for the range."""
    run = _run(spark, root, "unify")
    s1 = tp.stage_clean(run, ("traces", "token_transfers"))
    cache = tp.refresh_token_cache(run, s1["token_transfers"])
    enriched = tp.stage_enrich(run, s1["token_transfers"], cache)
    return tp.stage_unify(run, s1["traces"], enriched)


def etl_fact_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole transfer pipeline over the landed range; returns the fact as built.

    The fact is published (its range replaced in the stored table) only when validation passes.
    """
    return tp.run_transfer_pipeline(_run(spark, root, "transfer-pipeline"), strict=False).fact


def etl_dim_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """The transaction dimension, published for the landed range and returned as stored."""
    run = _run(spark, root, "dim-transactions")
    s1 = tp.stage_clean(run, ("blocks", "transactions"))
    return tp.publish_dim(run, s1["transactions"], s1["blocks"])


def validate_fact_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    """Validation report of the transfer fact in one pass; nothing is written."""
    raw = _raw(spark, root)
    native = transfers.internal_eth_transfers(clean.clean_traces(raw.traces))
    enriched = transfers.enrich_token_transfers(transfers.decode_token_transfers(raw.logs), raw.token_metadata)
    unified = transfers.unified_transfers(native, transfers.erc20_transfers(enriched))
    fact = tp.build_fact(unified, clean.clean_blocks(raw.blocks))
    return quality.check_report(fact, quality.fact_transfer_checks())


def stage_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows produced by each stage output of one pipeline run, counted while writing."""
    return tp.run_transfer_pipeline(_run(spark, root, "row-counts"), strict=False).row_counts()


# Relational landing and published tables.
def conform_landing_blocks_job(spark: SparkSession, root: str) -> DataFrame:
    """Land block headers with insert-if-absent (a rerun adds nothing); returns the landing table."""
    raw = _raw(spark, root)
    store = rel.LandingStore(spark, run_dir(spark, "landing")).create()
    store.insert_blocks(landing.conform_landing_blocks(raw.blocks))
    return store.read("blocks")


def assign_trace_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """The trace landing table with stable ids."""
    return landing.assign_trace_ids(_raw(spark, root).traces)


def assign_log_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """The log landing table with stable ids."""
    return landing.assign_log_ids(_raw(spark, root).logs)


def int_token_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return transfers.int_token_transfers(landing.assign_log_ids(raw.logs), raw.token_metadata)


def int_native_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    return transfers.int_native_transfers(landing.assign_trace_ids(_raw(spark, root).traces))


def _elt_token_facts(raw: RawTables) -> DataFrame:
    blocks = landing.conform_landing_blocks(raw.blocks)
    return marts.elt_token_transfers(transfers.int_token_transfers(landing.assign_log_ids(raw.logs), raw.token_metadata), blocks)


def _elt_native_facts(raw: RawTables) -> DataFrame:
    blocks = landing.conform_landing_blocks(raw.blocks)
    return marts.elt_native_transfers(transfers.int_native_transfers(landing.assign_trace_ids(raw.traces)), blocks)


def elt_token_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    """Published token transfer fact (overwritten in full), returned as stored."""
    raw = _raw(spark, root)
    return rel.publish_overwrite(spark, _elt_token_facts(raw), run_dir(spark, "token_transfers"))


def elt_native_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    """Published native transfer fact (overwritten in full), returned as stored."""
    raw = _raw(spark, root)
    return rel.publish_overwrite(spark, _elt_native_facts(raw), run_dir(spark, "native_transfers"))


def elt_daily_network_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Published daily network mart (overwritten in full), returned as stored."""
    raw = _raw(spark, root)
    mart = marts.elt_daily_network_activity(landing.conform_landing_blocks(raw.blocks), clean.clean_transactions(raw.transactions))
    return rel.publish_overwrite(spark, mart, run_dir(spark, "daily_network_activity"))


def elt_daily_token_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Published daily token mart (overwritten in full), returned as stored."""
    raw = _raw(spark, root)
    return rel.publish_overwrite(spark, marts.elt_daily_token_activity(_elt_token_facts(raw)), run_dir(spark, "daily_token_activity"))


def elt_dim_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """Published token dimension (overwritten in full), returned as stored."""
    raw = _raw(spark, root)
    return rel.publish_overwrite(spark, marts.elt_dim_tokens(raw.token_metadata), run_dir(spark, "tokens"))


# Ingest of indexer lines.
def parse_block_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.parse_block_documents(_raw(spark, root).documents)


def document_line_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.document_line_quality(_raw(spark, root).documents)


def flatten_blocks_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.flatten_blocks(documents.documents(_raw(spark, root).documents))


def flatten_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.flatten_transactions(documents.documents(_raw(spark, root).documents))


def flatten_traces_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.flatten_traces(documents.documents(_raw(spark, root).documents))


def flatten_logs_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.flatten_logs(documents.documents(_raw(spark, root).documents))


def late_document_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.late_document_lines(_raw(spark, root).documents)


def replayed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.replayed_documents(_raw(spark, root).documents)


def _seeded_store(spark: SparkSession, raw: RawTables, name: str) -> rel.LandingStore:
    store = rel.LandingStore(spark, run_dir(spark, name)).create()
    rel.load_landing_from_raw(store, raw)
    return store


def ingest_block_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw tables, then land the indexer lines with insert-if-absent; rows added per table."""
    raw = _raw(spark, root)
    store = _seeded_store(spark, raw, "ingest")
    store.seed_offsets(raw.ingest_offsets)
    added = rel.ingest_lines(store, raw.documents)
    return rel.rows_added_frame(spark, added)


def land_transactions_if_absent_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the indexer's transactions into the stored ones: new hashes added, stored rows win."""
    raw = _raw(spark, root)
    store = rel.LandingStore(spark, run_dir(spark, "land-transactions")).create()
    store.insert_transactions(clean.clean_transactions(raw.transactions))
    batch = clean.clean_transactions(documents.flatten_transactions(documents.documents(raw.documents)))
    store.insert_transactions(batch)
    return store.read("transactions")


def replace_block_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Reload stored transactions for the block range of the indexer lines; the batch wins inside."""
    raw = _raw(spark, root)
    base = run_dir(spark, "replace-range")
    table = BucketedTable(spark, f"{base}/transactions", schemas.CLEAN_TRANSACTIONS).create()
    table.append(clean.clean_transactions(raw.transactions))
    return rel.replace_range_from_lines(spark, table, raw.documents, f"{base}/_staging")


def write_raw_partitions_job(spark: SparkSession, root: str) -> DataFrame:
    """Land flattened logs as block-bucketed Parquet and read every bucket back."""
    raw = _raw(spark, root)
    table = BucketedTable(spark, f"{run_dir(spark, 'raw-logs')}/logs", schemas.RAW_LOGS).create()
    table.append(documents.flatten_logs(documents.documents(raw.documents)))
    return table.read()


def next_block_range_job(spark: SparkSession, root: str) -> DataFrame:
    return offsets.next_block_range(_raw(spark, root).ingest_offsets)


def block_chunks_job(spark: SparkSession, root: str) -> DataFrame:
    return offsets.block_chunks(_raw(spark, root).blocks)


# Token dimension.
def discover_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    return tokens.discover_tokens(_raw(spark, root).logs)


def missing_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return tokens.missing_tokens(tokens.discover_tokens(raw.logs), raw.token_metadata)


def decode_token_metadata_job(spark: SparkSession, root: str) -> DataFrame:
    return tokens.decode_token_metadata(_raw(spark, root).token_calls)


def refresh_token_metadata_job(spark: SparkSession, root: str) -> DataFrame:
    """Add unseen tokens to a copy of the cache (stored rows win); returns the rows added."""
    raw = _raw(spark, root)
    cache_path = f"{run_dir(spark, 'token-cache')}/tokens"
    raw.token_metadata.write.mode("overwrite").parquet(cache_path)
    cache = spark.read.schema(schemas.TOKEN_METADATA).parquet(cache_path)
    fresh = tokens.refresh_token_metadata(raw.logs, cache, raw.token_calls)
    added_path = f"{cache_path}_added"
    fresh.write.mode("overwrite").parquet(added_path)
    added = spark.read.schema(schemas.TOKEN_METADATA).parquet(added_path)
    added.write.mode("append").parquet(cache_path)
    return added


def merge_token_metadata_job(spark: SparkSession, root: str) -> DataFrame:
    """The refreshed cache rewritten whole as CSV and read back."""
    raw = _raw(spark, root)
    fresh = tokens.refresh_token_metadata(raw.logs, raw.token_metadata, raw.token_calls)
    path = f"{run_dir(spark, 'token-cache-csv')}/tokens_csv"
    write_token_cache(raw.token_metadata.unionByName(fresh), path)
    return read_token_cache(spark, path)


def token_symbol_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.token_symbol_collisions(_raw(spark, root).token_metadata)


def unknown_token_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return marts.unknown_token_transfers(transfers.decode_token_transfers(raw.logs), raw.token_metadata)


# Reports.
def exact_token_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    return transfers.exact_token_amounts(_raw(spark, root).logs)


def daily_token_volume_job(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    enriched = transfers.enrich_token_transfers(transfers.decode_token_transfers(raw.logs), raw.token_metadata)
    return marts.daily_token_volume(enriched, clean.clean_blocks(raw.blocks))


def daily_native_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_native_volume(_elt_native_facts(_raw(spark, root)))


def address_token_net_flow_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.address_token_net_flow(transfers.decode_token_transfers(_raw(spark, root).logs))


def top_tokens_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.top_tokens_daily(marts.elt_daily_token_activity(_elt_token_facts(_raw(spark, root))))


def approx_daily_token_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.approx_daily_token_activity(_elt_token_facts(_raw(spark, root)))


def approx_daily_active_senders_job(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return marts.approx_daily_active_senders(landing.conform_landing_blocks(raw.blocks), clean.clean_transactions(raw.transactions))


def approx_gas_price_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return marts.approx_gas_price_quantiles(clean.clean_transactions(raw.transactions), landing.conform_landing_blocks(raw.blocks))


def orphan_blocks_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_blocks(_raw(spark, root).blocks)


def missing_blocks_job(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return quality.missing_blocks(raw.blocks, raw.transactions, raw.traces, raw.logs)


def block_height_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.block_height_gaps(_raw(spark, root).blocks)


def duplicate_key_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    tables = {"raw_blocks": raw.blocks, "raw_transactions": raw.transactions, "raw_traces": raw.traces, "raw_logs": raw.logs}
    return quality.duplicate_key_conflicts(tables)


def unresolved_transfer_hashes_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.unresolved_transfer_hashes(_raw(spark, root).logs)


def unparseable_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return quality.unparseable_amounts(raw.transactions, raw.traces)


def elt_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole relational run: land lines, refresh the token cache, rebuild the published tables."""
    raw = _raw(spark, root)
    base = run_dir(spark, "elt-run")
    store = rel.LandingStore(spark, f"{base}/landing").create()
    rel.load_landing_from_raw(store, raw)
    store.seed_offsets(raw.ingest_offsets)
    cache_path = f"{base}/token_cache"
    raw.token_metadata.write.mode("overwrite").parquet(cache_path)
    return rel.run_relational(spark, store, raw.documents, cache_path, raw.token_calls, f"{base}/warehouse")


def transfer_graph_components_job(spark: SparkSession, root: str) -> DataFrame:
    """Addresses clustered into connected components of the undirected transfer graph."""
    from blockfold.operators import graph

    ensure_utc(spark)
    return graph.transfer_graph_components(transfers.decode_token_transfers(_raw(spark, root).logs))


def incremental_refresh_marts_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the indexer lines and refresh only the touched days of the stored daily token mart."""
    from blockfold.plans import incremental

    raw = _raw(spark, root)
    base = run_dir(spark, "incremental")
    store = rel.LandingStore(spark, f"{base}/landing").create()
    rel.load_landing_from_raw(store, raw)
    mart_path = f"{base}/daily_token_activity"
    incremental.write_full_mart(spark, store, raw.token_metadata, mart_path)
    return incremental.refresh_after_landing(spark, store, raw.documents, raw.token_metadata, mart_path, f"{base}/scratch")


def block_gas_utilisation_job(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: landed blocks, gas used, gas limit and utilisation."""
    return marts.block_gas_utilisation(landing.conform_landing_blocks(_raw(spark, root).blocks))


def reorg_affected_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    """Transfers at heights landed with more than one block hash, to reload those ranges first."""
    raw = _raw(spark, root)
    native = transfers.internal_eth_transfers(clean.clean_traces(raw.traces))
    enriched = transfers.enrich_token_transfers(transfers.decode_token_transfers(raw.logs), raw.token_metadata)
    fact = marts.etl_fact_transfers(transfers.unified_transfers(native, transfers.erc20_transfers(enriched)), clean.clean_blocks(raw.blocks))
    return marts.reorg_affected_transfers(fact, raw.blocks)


def etl_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole run from new indexer lines to the published fact and dimension; returns the fact as built."""
    raw = _raw(spark, root)
    store = etl_run.EtlStore(spark, f"{run_dir(spark, 'etl')}/store").create(raw.token_metadata)

    def recorded(wanted: DataFrame) -> DataFrame:
        calls = raw.token_calls
        return calls.join(wanted, F.lower(calls["token_address"]) == wanted["token_address"], "left_semi")

    return etl_run.run_etl(store, raw.documents, recorded).fact


def backfill_transfer_metadata_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the fact with the old token cache, refresh the cache, and complete the stored transfers."""
    raw = _raw(spark, root)
    base = run_dir(spark, "backfill")
    built = etl_run.build_fact(raw.traces, raw.logs, clean.clean_blocks(raw.blocks), raw.token_metadata)
    fact = BucketedTable(spark, f"{base}/fact_transfers", built.schema).create()
    fact.append(built)
    tokens.refresh_token_metadata(raw.logs, raw.token_metadata, raw.token_calls).write.parquet(f"{base}/added")
    added = spark.read.schema(schemas.TOKEN_METADATA).parquet(f"{base}/added")
    return tp.backfill_transfer_metadata(fact, added, f"{base}/staging")


def reverted_native_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    """Native transfers that a failed call above them undid."""
    return call_trees.reverted_native_transfers(clean.clean_traces(_raw(spark, root).traces))


def token_holder_balances_job(spark: SparkSession, root: str) -> DataFrame:
    """Running balance of every holder and token by UTC day."""
    raw = _raw(spark, root)
    blocks = clean.blocks_one_per_height(clean.clean_blocks(raw.blocks))
    return balances.token_holder_balances(transfers.decode_token_transfers(raw.logs), blocks)


def active_user_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """How many users of each day's newcomers come back later."""
    raw = _raw(spark, root)
    return users.active_user_retention(clean.clean_transactions(raw.transactions), landing.conform_landing_blocks(raw.blocks))


def rolling_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users of the last 1, 7 and 30 days."""
    raw = _raw(spark, root)
    return users.rolling_active_users(clean.clean_transactions(raw.transactions), landing.conform_landing_blocks(raw.blocks))


def landing_repair_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Requests for all heights that are missing or have several headers."""
    raw = _raw(spark, root)
    return repairs.landing_repair_requests(raw.blocks, raw.transactions, raw.traces, raw.logs)


def dim_addresses_job(spark: SparkSession, root: str) -> DataFrame:
    """Activity, partners and tokens of every address in a transfer."""
    raw = _raw(spark, root)
    native = transfers.internal_eth_transfers(clean.clean_traces(raw.traces))
    return addresses.dim_addresses(native, transfers.decode_token_transfers(raw.logs), clean.blocks_one_per_height(clean.clean_blocks(raw.blocks)))


def transaction_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    """What became of each transaction, and how many calls, logs and token transfers it caused."""
    raw = _raw(spark, root)
    logs = landing.dedupe_landing_logs(landing.type_landing_logs(raw.logs))
    return outcomes.transaction_outcomes(
        clean.clean_transactions(raw.transactions), clean.clean_traces(raw.traces), logs, transfers.decode_token_transfers(raw.logs)
    )


def reconcile_token_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    """Token transfers on which the transfer pipeline and the relational model disagree."""
    raw = _raw(spark, root)
    enriched = transfers.enrich_token_transfers(transfers.decode_token_transfers(raw.logs), raw.token_metadata)
    return reconcile.reconcile_token_transfers(enriched, transfers.int_token_transfers(landing.assign_log_ids(raw.logs), raw.token_metadata))


def incomplete_blocks_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed blocks of which transactions, traces or logs never arrived."""
    raw = _raw(spark, root)
    return completeness.incomplete_blocks(
        landing.conform_landing_blocks(raw.blocks),
        clean.clean_transactions(raw.transactions),
        landing.dedupe_landing_traces(landing.type_landing_traces(raw.traces)),
        landing.dedupe_landing_logs(landing.type_landing_logs(raw.logs)),
    )


def nft_ownership_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the logs, then list who held each non-fungible token from which block to which."""
    store = rel.LandingStore(spark, f"{run_dir(spark, 'nft-ownership')}/landing")
    store.table("logs").create().append(landing.assign_log_ids(_raw(spark, root).logs))
    return nfts.nft_ownership(store.read("logs"))


def circular_token_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    """Addresses among which a token can travel in a circle."""
    return rings.circular_token_transfers(transfers.decode_token_transfers(_raw(spark, root).logs))


def correct_landed_blocks_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the landed blocks that the indexer sent again, and rebuild the published tables from the result."""
    raw = _raw(spark, root)
    base = run_dir(spark, "corrected")
    store = rel.LandingStore(spark, f"{base}/landing").create()
    rel.load_landing_from_raw(store, raw)
    report = corrections.correct_landed_blocks(store, raw.documents)
    rel.publish_all(store, raw.token_metadata, f"{base}/warehouse")
    return report
