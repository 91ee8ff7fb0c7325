"""Finding and collapsing stretches of text that repeat themselves back to back.

A run is a stretch of consecutive words with a smallest period q (words q apart are identical) that covers at
least two periods and twelve words, and that no neighbouring word extends. Each run of period q holds a place
of a grid with steps of about q, so the places to try for all periods add up to n log n. From each place at
which the word q further on is the same, the grammar of the text (see ``word_grammar``) tells how far the
agreement goes both ways.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfold.llm.word_grammar import WordGrammar

SHORTEST = 12
#: Words of the texts that share a grammar; a longer text has one to itself.
GRAMMAR_WORDS = 200_000
#: Places of the grids tried at once.
TRIED = 4_000_000

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def runs_of(texts: list[list[bytes]], shortest: int = SHORTEST) -> list[np.ndarray]:
    """Per text the rows (start, length, period) of its runs, by start, then period."""
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in texts], np.int64)
    places = np.cumsum(sizes + 1) - sizes  # where each text begins, after its mark
    symbols = np.empty(int(sizes.sum()) + len(texts) + 1, np.int64)
    symbols[np.append(places - 1, len(symbols) - 1)] = -1 - np.arange(len(texts) + 1)
    for words, at in zip(texts, places, strict=True):
        symbols[at : at + len(words)] = [numbers.setdefault(word, len(numbers)) for word in words]

    grammar = None
    found = []
    for text, period, start in _grid(sizes, shortest):
        x = places[text] + start
        same = symbols[x] == symbols[x + period]
        text, period, x = text[same], period[same], x[same]
        grammar = grammar or WordGrammar(symbols)
        ahead = grammar.agree(x, x + period, 1)
        before = grammar.agree(x - 1, x + period - 1, -1)
        length = ahead + before + period
        run = length >= np.maximum(shortest, 2 * period)
        found.append(_smallest_periods(np.stack([text, x - before - places[text], length, period], axis=1)[run]))
    rows = _smallest_periods(np.concatenate(found)) if found else np.empty((0, 4), np.int64)
    rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
    return np.split(rows[:, 1:], np.searchsorted(rows[:, 0], np.arange(1, len(texts))))


def _grid(sizes: np.ndarray, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places to try, as (text, period, start). Words one period apart agree over all of a run but its last
    period, which is at least a grid step, so that each run holds a place of its period's grid."""
    halves = np.where(sizes >= shortest, sizes // 2, 0)
    texts = np.repeat(np.arange(len(sizes)), halves)
    periods = np.arange(len(texts)) - np.repeat(np.cumsum(halves) - halves, halves) + 1
    steps = np.maximum(periods, shortest - periods)
    counts = (sizes[texts] - 1 - periods) // steps + 1
    ends = np.cumsum(counts)
    at = 0
    while at < len(texts):
        done = int(ends[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + TRIED, "right")))
        part = np.repeat(np.arange(at, to), counts[at:to])
        turn = np.arange(len(part)) - (ends[part] - counts[part] - done)
        yield texts[part], periods[part], turn * steps[part]
        at = to


def _smallest_periods(rows: np.ndarray) -> np.ndarray:
    """One row (text, start, length, period) for each stretch, which is found for multiples of its period too."""
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[np.append(True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1))[: len(rows)]]


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not len(runs):
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[at] for at in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def _collapsed(shortest: int):
    def collapse(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = runs_of(texts, shortest)
        columns = np.concatenate(runs)
        listed = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()),
            pa.StructArray.from_arrays([pa.array(columns[:, at]) for at in range(3)], ["start", "length", "period"]),
        )
        kept = [b" ".join(without_repeats(words, found)) for words, found in zip(texts, runs, strict=True)]
        return pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "runs": listed, "text": pa.array(kept, pa.binary()).cast(pa.string())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                # bytes.split parts at exactly the white space of the corpus rules.
                words = (text.as_py() or b"").split()
                if texts and size + len(words) > GRAMMAR_WORDS:
                    yield collapse(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(doc.as_py())
                texts.append(words)
                size += len(words)
            if texts:
                yield collapse(ids, texts)

    return run


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, runs, text.

    ``runs`` lists all runs by start, then period; starts count words from 0. ``text`` holds the words that
    remain when each run keeps its first period only, parted by single spaces. Null and empty texts have no
    run and an empty text. Ids are handed on as they are, also null and repeated ones, each row giving one
    row. An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(_collapsed(shortest), f"doc_id long, runs {RUNS}, text string")


def run_report(collapsed: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    runs = F.col("runs")
    # Of equally long runs the first counts, then the one with the smaller period.
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform(runs, lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return collapsed.withColumn("longest", longest).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("text"), 256).alias("collapsed_sha256"),
    )
