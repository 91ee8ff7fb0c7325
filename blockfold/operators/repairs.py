"""Planning requests that repair the landed history: missing headers and reorganised heights."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfold.operators.offsets import CHUNK_SIZE, chunks_of
from blockfold.operators.quality import block_height_gaps, orphan_blocks
from blockfold.sources.indexer import request_text


def landing_repair_requests(blocks: DataFrame, *children: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """One request per chunk of consecutive heights that must be fetched again.

    A height is missing when it has no header with a hash, but lies within the range of ``blocks`` or occurs in a
    table of ``children`` (transactions, traces, logs). Reorganised heights have several headers.

    Runs of such heights are what lies between heights that need no repair, so missing heights are never listed
    one by one, and a stray height far off costs one row.
    """
    low, high = blocks.agg(F.min("number"), F.max("number")).first()
    outside = F.lit(True) if low is None else ~F.col("number").between(low, high)
    heights = [t.select(F.col("block_number").alias("number")).filter(F.col("number").isNotNull() & outside).distinct() for t in children]
    strays = reduce(DataFrame.unionByName, heights).distinct() if heights else blocks.select("number").limit(0)
    reorganised = orphan_blocks(blocks).select("number")
    sound = blocks.filter(F.col("hash").isNotNull()).select("number").join(reorganised, "number", "left_anti")
    edges = strays.select(F.explode(F.array(F.col("number") - 1, F.col("number") + 1)).alias("number")).filter(outside)
    if low is not None:
        edges = edges.unionByName(blocks.sparkSession.createDataFrame([(low - 1,), (high + 1,)], "number bigint"))
    between = block_height_gaps(sound.unionByName(edges.join(strays, "number", "left_anti")))
    # Between two strays lie heights that nobody needs.
    first = between.withColumn("number", F.col("gap_start"))
    runs = first.filter(outside).join(strays, "number", "left_semi")
    if low is not None:
        runs = runs.unionByName(first.filter(~outside))
    chunks = chunks_of(runs.select(F.col("gap_start").alias("range_start"), F.col("gap_end").alias("range_end")), chunk_size)

    # A chunk touches at most two aligned stretches of its size, by which it meets the reorganised heights.
    chunks = chunks.withColumn("stretch", F.explode(F.array_distinct(F.array(*[F.floor(F.col(c) / chunk_size) for c in ("chunk_start", "chunk_end")]))))
    keyed = reorganised.withColumn("stretch", F.floor(F.col("number") / chunk_size))
    met = chunks.join(keyed, "stretch", "left").groupBy("chunk_start", "chunk_end")
    counted = met.agg(F.count_if(F.col("number").between(F.col("chunk_start"), F.col("chunk_end"))).alias("n_reorganised"))
    return counted.select(
        F.col("chunk_start").alias("from_block"),
        F.col("chunk_end").alias("to_block"),
        (F.col("chunk_end") - F.col("chunk_start") + 1 - F.col("n_reorganised")).alias("n_missing"),
        "n_reorganised",
        request_text(F.col("chunk_start"), F.col("chunk_end")).alias("request"),
    )
