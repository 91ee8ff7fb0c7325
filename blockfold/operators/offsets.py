"""Ingest progress: where each pipeline resumes, and how a block range is cut into requests.

The offset log is append-only: each commit records the last block a pipeline finished. The
resume point is the largest committed block, so a backfill commit that moves backwards, or a
repeated commit, never lowers it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Blocks fetched per scheduled run: the transfer pipeline takes 1,000, the relational flow 500.
RANGE_SIZES = {"transfer_etl": 1000}
DEFAULT_RANGE_SIZE = 500
# Blocks per indexer request.
CHUNK_SIZE = 500
DEFAULT_START_BLOCK = 19_000_001


def _range_size() -> F.Column:
    size = F.lit(DEFAULT_RANGE_SIZE)
    for name, n in RANGE_SIZES.items():
        size = F.when(F.col("pipeline_name") == name, F.lit(n)).otherwise(size)
    return size


def next_block_range(offsets: DataFrame) -> DataFrame:
    """Per pipeline: the last committed block and the next range to fetch."""
    last = offsets.groupBy("pipeline_name").agg(F.max("last_block").alias("last_block"))
    return last.select(
        "pipeline_name",
        "last_block",
        (F.col("last_block") + 1).alias("next_start"),
        (F.col("last_block") + _range_size()).alias("next_end"),
    )


def chunks_of(bounds: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Cut each inclusive ``(range_start, range_end)`` row into chunks counted from its start."""
    starts = bounds.select(
        F.explode(F.sequence("range_start", "range_end", F.lit(chunk_size).cast("long"))).alias("chunk_start"),
        "range_end",
    )
    return starts.select(
        "chunk_start", F.least(F.col("chunk_start") + (chunk_size - 1), F.col("range_end")).alias("chunk_end")
    )


def block_chunks(raw_blocks: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """The landed block range (lowest to highest number) cut into request chunks."""
    bounds = raw_blocks.agg(F.min("number").alias("range_start"), F.max("number").alias("range_end")).filter(
        F.col("range_start").isNotNull()
    )
    return chunks_of(bounds, chunk_size)


NEXT_BLOCK_RANGE_SQL = """
SELECT pipeline_name, max(last_block) AS last_block, max(last_block) + 1 AS next_start,
       max(last_block) + CASE WHEN pipeline_name = 'transfer_etl' THEN 1000 ELSE 500 END AS next_end
FROM ingest_offsets GROUP BY pipeline_name
"""

BLOCK_CHUNKS_SQL = """
WITH b AS (SELECT min(number) AS s, max(number) AS e FROM raw_blocks)
SELECT s + 500 * k AS chunk_start, least(s + 500 * k + 499, e) AS chunk_end
FROM b, range(0, CAST((e - s) // 500 + 1 AS BIGINT)) r(k) WHERE s IS NOT NULL
"""
