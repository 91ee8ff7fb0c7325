"""A micro-batch that fails between the fact and the mart leaves no stale day after its replay."""

import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from blockfold import schemas
from blockfold.streaming.marts import ChainMartStream


def test_replay_moves_the_null_day_group(spark, monkeypatch):
    # Made-up chain rows: two transfer logs whose block header arrives later.
    base = tempfile.mkdtemp(prefix="run-")
    word = "0x" + "0" * 24
    topics = f'["0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef", "{word}{"a" * 40}", "{word}{"b" * 40}"]'
    logs = [("0x01", 7, 0, "0xtok", "0x01", topics), ("0x02", 7, 1, "0xtok", "0x01", topics)]
    spark.createDataFrame(logs, schemas.RAW_LOGS).coalesce(1).write.parquet(f"{base}/logs")
    spark.createDataFrame([], schemas.RAW_BLOCKS).write.parquet(f"{base}/blocks")
    tokens = spark.createDataFrame([], schemas.TOKEN_METADATA)
    stream = ChainMartStream(spark, f"{base}/marts", tokens, {"logs": f"{base}/logs", "blocks": f"{base}/blocks"})
    stream.start().awaitTermination()
    assert [(r.activity_date, r.total_transfers) for r in stream.daily_token_activity().collect()] == [(None, 2)]

    block = spark.createDataFrame([(7, 86400, "0xb7", "0x1", "0x2")], schemas.RAW_BLOCKS)
    block.coalesce(1).write.mode("append").parquet(f"{base}/blocks")
    with monkeypatch.context() as broken:
        def lost(*args):
            raise RuntimeError("lost between the fact and the mart")

        broken.setattr(ChainMartStream, "_refresh_token_mart", lost)
        with pytest.raises(StreamingQueryException):
            stream.start().awaitTermination()
    stream.start().awaitTermination()
    got = [(r.activity_date, r.total_transfers) for r in stream.daily_token_activity().collect()]
    assert len(got) == 1 and got[0][1] == 2
    assert str(got[0][0])[:10] == "1970-01-02"
