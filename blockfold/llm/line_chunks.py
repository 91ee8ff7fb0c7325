"""Removing runs of lines that occur earlier in the corpus.

Each line with text forms a chunk with the next such line and the blank lines between. Chunks overlap, so any
run of two or more lines with text is made up of whole chunks, whatever stands around it, and goes completely
when it occurs again. Single lines and blank lines around them stay. A hash finds chunks
that occur more than once in the corpus; their texts are then grouped as they are, which compares bytes.
The first occurrence of a chunk (by document, then place) stays and all later ones are removed.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfold.llm.tables import Stage, read_table


def spans(lines: list[str]) -> list[tuple[int, int]]:
    """Where each chunk begins and ends: a line with text up to the next one, itself included."""
    with_text = [at for at, line in enumerate(lines) if line.strip()]
    return [(start, last + 1) for start, last in itertools.pairwise(with_text)]


def chunks(text: str | None) -> list[list[str]]:
    """The lines of each chunk. A text with one line of text has none."""
    lines = (text or "").split("\n")
    return [lines[start:end] for start, end in spans(lines)]


def _listed(with_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (doc_id, at, end, hash or body) for the chunks; of those in ``wanted`` if the text is asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500).to_pylist()
                ids, places, ends, values = [], [], [], []
                for row in part:
                    wanted = set(row["wanted"]) if with_text else None
                    lines = (row["text"] or "").split("\n")
                    for at, end in spans(lines):
                        if wanted is None or at in wanted:
                            body = "\n".join(lines[at:end])
                            ids.append(row["doc_id"])
                            places.append(at)
                            ends.append(end)
                            values.append(body if with_text else xxhash.xxh64_intdigest(body.encode("utf-8", "surrogatepass")) - (1 << 63))
                kind = pa.string() if with_text else pa.int64()
                yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "at": pa.array(places, pa.int32()), "end": pa.array(ends, pa.int32()), "value": pa.array(values, kind)})

    return run


def without(lines: list[str], removed: list[int]) -> list[str]:
    """The lines that stay when the chunks that start at ``removed`` go."""
    ends = dict(spans(lines))
    gone = {line for at in removed for line in range(at, ends[at])}
    return [line for at, line in enumerate(lines) if at not in gone]


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            out = []
            for row in batch.slice(start, 500).to_pylist():
                lines = row["text"].split("\n") if row["text"] else []
                kept = without(lines, row["removed"] or [])
                text = "\n".join(kept) if lines else row["text"]
                out.append({"doc_id": row["doc_id"], "n_lines": len(lines), "n_removed": len(lines) - len(kept), "text": text})
            schema = pa.schema([("doc_id", pa.int64()), ("n_lines", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])
            yield pa.RecordBatch.from_pylist(out, schema)


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_lines, n_removed, text without the repeated runs of lines.

    Runs of two or more lines with text are compared, also within one document, where a repeat that overlaps the
    first occurrence stays. Null and empty texts have no line and stay as they are; a text all of whose
    chunks repeat becomes empty. An empty table gives an empty result. Ids must be distinct and not null; other columns are ignored.
    """
    stage = Stage(docs.sparkSession, "line-chunks")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    listed = stage.save(texts.mapInArrow(_listed(False), "doc_id long, at int, end int, value long"))
    repeated = stage.save(listed.groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("value"))
    found = stage.save(listed.join(repeated, "value").select("doc_id", "at"))
    wanted = found.groupBy("doc_id").agg(F.collect_list("at").alias("wanted"))
    bodies = stage.save(texts.join(wanted.hint("merge"), "doc_id").mapInArrow(_listed(True), "doc_id long, at int, end int, value string"))
    first = stage.save(
        bodies.groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "at", "end")).alias("first")).filter("n > 1").drop("n")
    )
    apart = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("at") >= F.col("first.end"))
    later = stage.save(bodies.join(first.hint("merge"), "value").filter(apart).select("doc_id", "at"))
    removed = later.groupBy("doc_id").agg(F.collect_list("at").alias("removed"))
    return texts.join(removed.hint("merge"), "doc_id", "left").mapInArrow(_cleaned, "doc_id long, n_lines long, n_removed long, text string")


def remove_repeated_chunks_job(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated runs of lines from all documents below ``root``."""
    return remove_repeated_chunks(read_table(spark, root, "documents"))
