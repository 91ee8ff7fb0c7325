"""Following the indexer over a made-up history that grows, fails and lags behind."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from blockfold import schemas
from blockfold.sources import documents, indexer
from blockfold.streaming.follow import IndexerFollower, resume_height


def test_each_block_is_read_once_over_stops_and_failures(spark, tmp_path):
    service = tmp_path / "service"

    def serve(heights, name):
        rows = [(n, json.dumps({"header": {"number": n, "hash": f"0x{n}"}, "transactions": [{}] * (n % 3)})) for n in heights]
        spark.createDataFrame(rows, "block_number long, line string").coalesce(1).write.parquet(f"{service}/{name}")

    def follow(**options):
        options = {"transport": "history", "folder": str(service), "chunk_size": "10", **options}
        follower = IndexerFollower(spark, f"{tmp_path}/lines", f"{tmp_path}/checkpoint", 95, options)
        follower.start().awaitTermination()
        docs = documents.parse_block_documents(follower.lines()).collect()
        assert len({r.line_id for r in docs}) == len(docs)
        return sorted((r.block_number, r.n_transactions) for r in docs)

    # Heights that the service lacks give no row.
    held = [n for n in range(80, 130) if n not in (97, 110, 111)]
    serve(held, "a")
    want = [(n, n % 3) for n in held if n >= 95]
    assert follow() == want
    assert follow() == want
    serve([150, 151], "b")
    with pytest.raises(StreamingQueryException):
        follow(transport="http", url="http://127.0.0.1:1/", head_url=(tmp_path / "head").as_uri())
    (tmp_path / "head").write_text('{"number": 151}')
    with pytest.raises(StreamingQueryException):
        follow(transport="http", url="http://127.0.0.1:1/", head_url=(tmp_path / "head").as_uri())
    want += [(150, 0), (151, 1)]
    assert follow() == want
    # A replica that knows fewer blocks than were read already adds nothing, nor do they come twice after it.
    serve(range(80, 100), "lagging/a")
    assert follow(folder=f"{service}/lagging") == want
    serve([152], "c")
    assert follow() == [*want, (152, 2)]


def test_resume_height(spark):
    rows = [("a", 7, None), ("a", 5, None), ("b", 9, None)]
    offsets = spark.createDataFrame(rows, schemas.INGEST_OFFSETS)
    assert [resume_height(offsets, name) for name in "abc"] == [8, 10, 19_000_001]


def test_reading_a_few_blocks_does_not_hold_the_whole_history(tmp_path):
    # Made-up lines of 100,000 characters in eight files, each with heights from the whole history.
    before = pa.default_memory_pool()
    for k in range(8):
        heights = range(k, 2000, 8)
        lines = pa.array([f"{n:06d}" * 16_667 for n in heights])
        pq.write_table(pa.table({"block_number": heights, "line": lines}), tmp_path / f"{k}.parquet", use_dictionary=False)
    size = 8 * lines.nbytes
    pool = pa.proxy_memory_pool(before)
    pa.set_memory_pool(pool)
    try:
        found = list(indexer._fetch_history(str(tmp_path), 1000, 1004))
    finally:
        pa.set_memory_pool(before)
    assert [line[:6] for line in found] == [f"{n:06d}" for n in range(1000, 1005)]
    assert pool.max_memory() < size / 2
