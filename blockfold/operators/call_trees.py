"""Call trees of transactions: what a failed call undid below it.

A frame's place in its transaction's tree is the path of child numbers that leads to it. The calls above a frame
have the proper prefixes of its path. They are found by equal (transaction, prefix), so that no frame is compared
with all others; of all prefixes only those are looked up whose length some failed frame of the transaction has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockfold.operators.transfers import is_internal_transfer

PATH = r"^\s*+\[\s*+(?:[+-]?[0-9]++\s*+(?:,\s*+[+-]?[0-9]++\s*+)*+)?+\]\s*+$"


def call_path(text: Column) -> Column:
    """A call path as an array of numbers; NULL when the text is not a list of whole numbers."""
    items = F.filter(F.split(F.regexp_replace(text, r"[\s\[\]]", ""), ","), lambda item: item != "")
    numbers = F.transform(items, lambda item: item.try_cast("bigint"))
    return F.when(text.rlike(PATH) & F.forall(numbers, lambda number: number.isNotNull()), numbers)


def reverted_native_transfers(clean_traces: DataFrame) -> DataFrame:
    """Native transfers that never took effect, with the failed call highest above them.

    ``clean_traces`` has one row per transaction hash and call path text; frames without a hash are left
    out. Frames between a transfer and the failed call may be missing. When failed frames spell one path
    differently, the one with the least text counts.
    """
    frames = clean_traces.filter(F.col("transaction_hash").isNotNull()).withColumn("path", call_path(F.col("trace_address")))
    frames = frames.filter(F.col("path").isNotNull())
    failed = (
        frames.filter(F.col("error") != "")
        .groupBy("transaction_hash", F.col("path").alias("above"))
        .agg(F.min(F.struct(F.col("trace_address").alias("address"), "error")).alias("failed"))
    )
    lengths = failed.groupBy("transaction_hash").agg(F.collect_set(F.size("above")).alias("lengths"))
    sent = frames.filter(is_internal_transfer()).join(lengths, "transaction_hash")
    looked_up = sent.withColumn("length", F.explode(F.filter("lengths", lambda length: length < F.size("path"))))
    looked_up = looked_up.withColumn("above", F.slice("path", F.lit(1), F.col("length"))).drop("path", "lengths")
    carried = ["block_number", "from_address", "to_address", "value"]
    highest = (
        looked_up.join(failed, ["transaction_hash", "above"])
        .groupBy("transaction_hash", "trace_address")
        .agg(F.min(F.struct("length", "failed", *carried)).alias("found"))
    )
    return highest.select(
        "transaction_hash",
        "trace_address",
        *[f"found.{c}" for c in carried],
        F.col("found.failed.address").alias("failed_trace_address"),
        F.col("found.failed.error").alias("failed_error"),
    )
