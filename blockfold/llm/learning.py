"""Bounded samples of labelled documents for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def fold(id_col: str = "doc_id") -> Column:
    """crc32 of the id's decimal text, modulo 4; documents of fold 2 are held out of all learning."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4


HELD_OUT = 2


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int) -> list[Row]:
    """Rows (doc_id, text, label) for about ``per_label`` documents of each label, never over twice that.

    ``docs`` has doc_id and text, ``labels`` has doc_id and label. Documents are picked by a hash of
    their id, so the sample is the same each time. Only texts of up to ``max_chars`` characters are
    used, which bounds the driver's memory.
    """
    labels = labels.filter(F.col("label").isNotNull() & (fold() != HELD_OUT))
    counts = {r["label"]: r["n"] for r in labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    draw = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1_000_000))
    wanted = F.lit(False)
    for label, n in counts.items():
        wanted = wanted | ((F.col("label") == F.lit(label)) & (draw < int(1_000_000 * per_label / n)))
    picked = labels.filter(wanted).select("doc_id", "label").limit(2 * per_label * max(1, len(counts)))
    texts = docs.filter(F.char_length("text") <= max_chars).select("doc_id", "text")
    return sorted(texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label").collect())
