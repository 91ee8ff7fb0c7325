import pytest
from pyspark.sql import functions as F

from blockfold.operators import clean, landing, marts
from blockfold.sources.tables import RawTables
from tests.sqlcheck import assert_same, duck_for


def test_elt_daily_network_activity(spark, table_dir):
    raw = RawTables(spark, table_dir)
    df = marts.elt_daily_network_activity(landing.conform_landing_blocks(raw.blocks), clean.clean_transactions(raw.transactions))
    assert_same(df, duck_for(table_dir), marts.ELT_DAILY_NETWORK_ACTIVITY_SQL)


def test_etl_dim_transactions(spark, table_dir):
    raw = RawTables(spark, table_dir)
    df = marts.etl_dim_transactions(clean.clean_transactions(raw.transactions), clean.clean_blocks(raw.blocks))
    assert_same(df, duck_for(table_dir), marts.ETL_DIM_TRANSACTIONS_SQL)


def test_token_symbol_collisions(spark, table_dir):
    raw = RawTables(spark, table_dir)
    assert_same(marts.token_symbol_collisions(raw.token_metadata), duck_for(table_dir), marts.TOKEN_SYMBOL_COLLISIONS_SQL)


def _within(est, exact, tol=0.05):
    return abs(est - exact) <= tol * exact if exact else est == 0


def test_approx_daily_active_senders_within_five_percent(spark, table_dir):
    raw = RawTables(spark, table_dir)
    blocks = landing.conform_landing_blocks(raw.blocks)
    tx = clean.clean_transactions(raw.transactions)
    exact = {r.activity_date: r.unique_active_users for r in marts.elt_daily_network_activity(blocks, tx).collect()}
    approx = {r.activity_date: r.est_active_users for r in marts.approx_daily_active_senders(blocks, tx).collect()}
    assert exact.keys() == approx.keys()
    for day, n in exact.items():
        assert _within(approx[day], n)


def test_approx_gas_price_quantiles_rank_within_one_percent(spark, table_dir):
    import math
    raw = RawTables(spark, table_dir)
    blocks = landing.conform_landing_blocks(raw.blocks)
    tx = clean.clean_transactions(raw.transactions)
    got = marts.approx_gas_price_quantiles(tx, blocks).collect()
    rows = tx.filter(F.col("gas_price").isNotNull()).join(marts.block_days(blocks), "block_number").select("activity_date", "gas_price").collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.activity_date, []).append(r.gas_price)
    assert {r.activity_date for r in got} == set(by_day)
    for r in got:
        values = sorted(by_day[r.activity_date])
        n = len(values)
        assert r.n_transactions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_block_gas_utilisation(spark, table_dir):
    raw = RawTables(spark, table_dir)
    df = marts.block_gas_utilisation(landing.conform_landing_blocks(raw.blocks))
    assert_same(df, duck_for(table_dir), marts.BLOCK_GAS_UTILISATION_SQL)
