from blockfold.operators import clean
from blockfold.sources.tables import RawTables
from tests.sqlcheck import assert_same, duck_for


def test_clean_transactions(spark, table_dir):
    raw = RawTables(spark, table_dir)
    assert_same(clean.clean_transactions(raw.transactions), duck_for(table_dir), clean.CLEAN_TRANSACTIONS_SQL)


def test_clean_blocks(spark, table_dir):
    raw = RawTables(spark, table_dir)
    assert_same(clean.clean_blocks(raw.blocks), duck_for(table_dir), clean.CLEAN_BLOCKS_SQL)


def test_clean_traces(spark, table_dir):
    raw = RawTables(spark, table_dir)
    assert_same(clean.clean_traces(raw.traces), duck_for(table_dir), clean.CLEAN_TRACES_SQL)
