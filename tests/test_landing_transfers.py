from blockfold.operators import landing
from blockfold.sources.tables import RawTables
from tests.sqlcheck import assert_same, duck_for


def test_conform_landing_blocks(spark, table_dir):
    raw = RawTables(spark, table_dir)
    assert_same(landing.conform_landing_blocks(raw.blocks), duck_for(table_dir), landing.CONFORM_LANDING_BLOCKS_SQL)


def test_assign_trace_ids(spark, table_dir):
    raw = RawTables(spark, table_dir)
    assert_same(landing.assign_trace_ids(raw.traces), duck_for(table_dir), landing.ASSIGN_TRACE_IDS_SQL)


def test_assign_log_ids(spark, table_dir):
    raw = RawTables(spark, table_dir)
    assert_same(landing.assign_log_ids(raw.logs), duck_for(table_dir), landing.ASSIGN_LOG_IDS_SQL)
