"""Exact deduplication by distributed most-significant-digit radix partitioning.

A document's key is its normalised text as bytes, preceded by its length. Documents are split by
the length and the first bytes, then groups that still hold several documents are split by the next
bytes, and so on. A document alone in its group leaves; a group whose bytes have ended holds equal
texts. Bytes are compared as they are, so no digest decides equality.

Digits grow by a constant factor, which keeps the number of rounds logarithmic in the longest text.
Each round is a grouped count, combined before the shuffle, and a join back to the documents that
are left. The counts are written first, so that adaptive execution can split the join on the key of
a very large group. The join that carries texts is always a shuffled one, so that its cost follows the
texts and not the number of shared digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfold.llm.tables import SPACES, Stage, read_table

FIRST_DIGIT = 32
DIGIT_GROWTH = 8


def normalised(text: Column) -> Column:
    """The text without white space, as bytes; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, "").cast("binary")


def equal_groups(stage: Stage, keyed: DataFrame) -> DataFrame:
    """Groups of equal bodies among ``keyed`` (doc_id, n_points, body), as (doc_id, n_points, group).

    ``group`` is the smallest doc_id of the group; documents without an equal are left out.
    """
    width, done = FIRST_DIGIT, 0
    left = keyed.select(
        "doc_id", "n_points", F.lit(0).cast("long").alias("group"), F.length("body").alias("n_bytes"), F.col("body").alias("rest")
    )
    ended: list[DataFrame] = []
    while True:
        digits = left.withColumn("digit", F.substring("rest", 1, width))
        key = ["group", "n_bytes", "digit"]
        shared = stage.save(
            digits.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("next")).filter("n > 1").drop("n")
        )
        done += width
        split = stage.save(
            digits.join(shared.hint("merge"), key).select(
                "doc_id", "n_points", F.col("next").alias("group"), "n_bytes", F.expr(f"substring(rest, {width + 1})").alias("rest")
            )
        )
        ended.append(split.filter(F.col("n_bytes") <= done).select("doc_id", "n_points", "group"))
        left = split.filter(F.col("n_bytes") > done)
        if left.isEmpty():
            break
        width *= DIGIT_GROWTH
    groups = ended[0]
    for more in ended[1:]:
        groups = groups.unionByName(more)
    return groups


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they agree after white space is removed. Of equal texts the one with the
    most characters stays, then the one with the smallest id. Null and empty texts are equal to each
    other and to texts of white space only. An empty table gives an empty result. Other columns are
    ignored. Ids must be distinct and not null.
    """
    stage = Stage(docs.sparkSession, "exact-dedup")
    keyed = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.char_length(F.col(text_col)), F.lit(0)).alias("n_points"),
        normalised(F.col(text_col)).alias("body"),
    )
    members = equal_groups(stage, keyed)
    best = stage.save(
        members.groupBy("group")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min(F.struct(-F.col("n_points"), F.col("doc_id"))).alias("best"))
        .select("group", "group_size", F.col("best.doc_id").alias("keep_id"))
    )
    copies = stage.save(members.join(best, "group").select("doc_id", "keep_id", "group_size"))
    return (
        keyed.select("doc_id", F.sha2("body", 256).alias("text_sha256"))
        .join(copies, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
            "text_sha256",
        )
    )


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Mark the exact copies among all documents below ``root``."""
    return exact_duplicates(read_table(spark, root, "documents"))
