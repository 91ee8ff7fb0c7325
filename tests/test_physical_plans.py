"""The physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import re
import tempfile

from blockfold import schemas
from blockfold.operators import clean, landing, marts
from blockfold.sinks.bucketed import BucketedTable
from blockfold.sources import documents
from blockfold.sources.tables import RawTables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_dedupe_aggregates_partially_before_the_shuffle(spark, data_dir):
    raw = RawTables(spark, f"{data_dir}/sf0.01")
    p = plan(clean.clean_transactions(raw.transactions))
    assert p.index("partial_min") > p.index("Exchange")  # listed bottom-up: partial runs first


def test_block_range_read_prunes_buckets_and_pushes_the_range(spark):
    t = BucketedTable(spark, tempfile.mkdtemp(prefix="run-") + "/t", schemas.RAW_LOGS, bucket_size=100).create()
    rows = [(None, 20_000_000 + n, 0, "0xa", "0x", "[]") for n in range(0, 1000, 7)]
    t.append(spark.createDataFrame(rows, schemas.RAW_LOGS))
    p = plan(t.read(20_000_050, 20_000_250))
    assert "PartitionFilters" in p and "block_bucket" in p
    assert "PushedFilters" in p and "block_number" in p


def test_daily_network_mart_has_no_expand(spark, data_dir):
    raw = RawTables(spark, f"{data_dir}/sf0.01")
    p = plan(marts.elt_daily_network_activity(landing.conform_landing_blocks(raw.blocks), clean.clean_transactions(raw.transactions)))
    assert "Expand" not in p


def test_flattened_rows_do_not_carry_their_document(spark, data_dir):
    docs = documents.documents(RawTables(spark, f"{data_dir}/sf0.01").documents)
    for df in (
        clean.clean_transactions(documents.flatten_transactions(docs)),
        documents.flatten_traces(docs).filter("transaction_hash IS NOT NULL"),
        documents.flatten_logs(docs).filter("transaction_hash IS NOT NULL"),
    ):
        p = plan(df)
        assert re.search(r"explode\(.*\), \[block_number#", p)
        assert not re.search(r"explode\(.*\), \[doc#", p)
