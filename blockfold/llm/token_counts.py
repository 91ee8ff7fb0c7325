"""Exact token counts without the tokens: a count-only best path.

An Aho-Corasick automaton lists every vocabulary match in a batch of distinct units. Dynamic
programming then carries, to each place, the best way to reach it and its number of tokens: for a unigram
model the best score with the tokenizer's tie rule (the earliest start wins), for a byte-pair model the one
piece that the merges leave there. Characters without a piece count one token for each of their bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfold.llm.piece_matching import default_model, text_slices
from blockfold.llm.tables import read_table
from blockfold.llm.vocabulary import BPE, UNITS_AT_ONCE, Kept, Lattice, grouped, units, vocabulary


class TokenCounter:
    """Counts a text's tokens; a unit is counted once as long as it is kept."""

    def __init__(self, path: str) -> None:
        self.vocab = vocabulary(path)
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.vocab.usable.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.kept = Kept()

    def _in_place(self, unit: str) -> int:
        return sum(1 if p in self.vocab.pieces else len(p.encode("utf-8", "surrogatepass")) for p in self.vocab.merged(unit)[0])

    def _count_units(self, new: list[str]) -> None:
        if self.vocab.kind == BPE:
            # Runs of spaces have pieces of equal score, which only merging in place gets right.
            for unit in [u for u in new if u.startswith("  ")]:
                self.kept.keep(unit, self._in_place(unit))
            new = [u for u in new if not u.startswith("  ")]
        if not new:
            return
        text = "\0".join(new) + "\0"
        lengths = np.array([len(u) for u in new])
        begins = np.cumsum(lengths + 1) - lengths - 1
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        pieces = found[:, 1]
        starts = found[:, 0] + 1 - self.vocab.lengths[pieces]
        alone = np.ones(len(text), bool)
        alone[starts[self.vocab.lengths[pieces] == 1]] = False
        alone[begins + lengths] = False
        lattice = Lattice(self.vocab, begins, lengths)
        unknown = np.flatnonzero(alone)
        spelled = np.array([len(text[at].encode("utf-8", "surrogatepass")) for at in unknown.tolist()], np.int64)
        lattice.relax(starts, pieces, unknown, spelled)
        for unit, count in zip(new, lattice.counts[begins + lengths].tolist(), strict=True):
            self.kept.keep(unit, count)

    def __call__(self, texts: list[str | None]) -> list[int]:
        parts = [units(t) if t else [] for t in texts]
        self.kept.trim()
        for new in grouped(set().union(*parts).difference(self.kept), len, UNITS_AT_ONCE):
            self._count_units(new)
        return [sum(map(self.kept.__getitem__, p)) for p in parts]


def _counted(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(path)
        for batch in batches:
            for part in text_slices(batch):
                yield pa.record_batch({"doc_id": part["doc_id"], "n_tokens": pa.array(counter(part["text"].to_pylist()), pa.int64())})

    return run


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, the length of the tokenizer's encoding of the whole text.

    Null and empty texts have no tokens. ``model_path`` must be readable on every executor. An empty
    table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_counted(model_path), "doc_id long, n_tokens long")


def count_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """Count the tokens of all documents below ``root``."""
    return count_tokens(read_table(spark, root, "documents"), default_model())
