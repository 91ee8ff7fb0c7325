"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the mean of the embeddings of its letter 2-, 3- and 4-grams (over UTF-8 bytes, hashed to a
fixed number of rows), followed by a softmax layer. Both are trained by stochastic gradient descent
in numpy on a bounded sample of labelled rows. As the layer is linear, embeddings and weights fold
into one small table of scores for each hashed n-gram, which tasks sum over whole texts.

A temperature fitted on rows kept out of the training calibrates the probabilities. A document is
rejected when it has no letter, or when its probability is both below one half and below what nearly
all of those rows reach.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfold.llm.learning import HELD_OUT, fold, labelled_sample
from blockfold.llm.tables import read_table

UNKNOWN = "und"
BITS = 16
DIMENSIONS = 12
#: The classifier is fitted on about this many rows of each language, of up to so many characters.
ROWS_PER_LANGUAGE = 1200
MAX_SAMPLE_CHARS = 16_000
#: The share of the calibration rows that the rejection threshold lets go, at most.
REJECTED_SHARE = 0.001
PART = 1 << 20
_GAP = b"\0\0\0"
# ASCII letters in lower case, other ASCII as a space, bytes of longer characters as they are.
_LETTERS = bytes(b | 32 if 65 <= (b & 223) <= 90 and b < 128 else b if b >= 128 else 32 for b in range(256))
_LETTER = regex.compile(r"\p{L}")


def _hashed(body: bytes) -> Iterator[np.ndarray]:
    """For each byte of ``body`` but the last three, the rows of the 2-, 3- and 4-gram that begin there."""
    b = np.frombuffer(body, np.uint8).astype(np.uint32)
    gram = b[:-3] << np.uint32(8) | b[1:-2]
    for k in (2, 3, 4):
        yield (gram * np.uint32(0x9E3779B1) + np.uint32(k * 0x05EBCA6B)) * np.uint32(0xC2B2AE35) >> np.uint32(32 - BITS)
        if k < 4:
            gram = gram << np.uint32(8) | b[k : len(b) - 3 + k]


def letters(text: str | None) -> bytes:
    return b" " + (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS) + b" "


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # score of each hashed n-gram for each language
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, texts: Sequence[bytes]) -> np.ndarray:
        """Mean scores of whole texts, summed part by part so that memory stays bounded."""
        sums, group, size = np.zeros((len(texts), len(self.languages))), [], 0
        for i, text in enumerate(texts):
            for at in range(0, len(text), PART):
                group.append((i, text[at : at + PART + 3], min(PART, len(text) - at)))
                size += len(group[-1][1])
                if size >= PART:
                    self._add(group, sums)
                    group, size = [], 0
        self._add(group, sums)
        return sums / np.array([3.0 * max(1, len(t)) for t in texts])[:, None] + self.bias

    def _add(self, group: list[tuple[int, bytes, int]], sums: np.ndarray) -> None:
        if not group:
            return
        body = b"".join(x for _, part, _ in group for x in (part, _GAP)) + _GAP
        lengths = np.array([len(part) + 3 for _, part, _ in group])
        begins = np.cumsum(lengths) - lengths
        bounds = np.stack([begins, begins + np.array([n for _, _, n in group])], axis=1).ravel()
        scores = sum(self.table[rows] for rows in _hashed(body))
        np.add.at(sums, [i for i, _, _ in group], np.add.reduceat(scores, bounds, axis=0, dtype=np.float64)[::2])

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        return _softmax(self.logits(texts) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 6, rate: float = 30.0, seed: int = 3) -> LanguageModel | None:
    """Fit on four fifths of the rows, calibrate on the rest. No rows give no model."""
    if not texts:
        return None
    languages = sorted(set(labels))
    y = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(seed)
    held = np.arange(len(texts)) % 5 == 4
    rows = 1 << BITS
    counts = []
    for text, kept in zip(map(letters, texts), held, strict=True):
        if not kept:
            # A short piece of each text teaches the model to judge short documents too.
            at = int(rng.integers(0, max(1, len(text) - 60)))
            for piece in (text, text[at : at + 60]):
                ids, n = np.unique(np.concatenate([h[: len(piece)] for h in _hashed(piece + _GAP)]), return_counts=True)
                counts.append((ids, (n / n.sum()).astype(np.float32)))
    y_train = np.repeat(y[~held], 2)
    embeddings = rng.normal(0, 0.1, (rows, DIMENSIONS)).astype(np.float32)
    weights, bias = rng.normal(0, 0.3, (DIMENSIONS, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(len(counts)), max(1, len(counts) // 32)):
            used = np.unique(np.concatenate([counts[i][0] for i in batch]))
            x = np.zeros((len(batch), len(used)), np.float32)
            for r, i in enumerate(batch):
                x[r, np.searchsorted(used, counts[i][0])] = counts[i][1]
            mean = x @ embeddings[used]
            wrong = _softmax(mean @ weights + bias)
            wrong[np.arange(len(batch)), y_train[batch]] -= 1
            wrong /= len(batch)
            embeddings[used] -= step * (x.T @ (wrong @ weights.T))
            weights -= 0.05 * step * (mean.T @ wrong)
            bias -= 0.01 * step * wrong.sum(axis=0)
    model = LanguageModel(languages, (embeddings @ weights).astype(np.float32), bias.astype(np.float64))
    if held.any():
        logits, own = model.logits([letters(t) for t, k in zip(texts, held, strict=True) if k]), y[held]
        grid = np.geomspace(0.02, 5, 40)
        loss = [-np.log(_softmax(logits / t)[np.arange(len(own)), own] + 1e-12).mean() for t in grid]
        model.temperature = float(grid[int(np.argmin(loss))])
        best = np.sort(_softmax(logits / model.temperature).max(axis=1))
        model.threshold = min(0.5, float(best[int(REJECTED_SHARE * len(best))]))
    return model


def _judged(model: LanguageModel | None, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The language, its probability and whether the text is rejected."""
    named = np.array([bool(model and t and _LETTER.search(t)) for t in texts], bool)
    best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    if model and named.any():
        p = model.probabilities([letters(t) for t, k in zip(texts, named, strict=True) if k])
        best[named], score[named] = p.argmax(axis=1), p.max(axis=1)
    languages = [model.languages[i] if model and k else UNKNOWN for i, k in zip(best, named, strict=True)]
    return languages, score, ~named | (score < (model.threshold if model else 0.0))


def _scorer(model: LanguageModel | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                languages, score, rejected = _judged(model, part["text"].to_pylist())
                yield pa.record_batch(
                    {"doc_id": part["doc_id"], "lang_pred": pa.array(languages, pa.string()), "score": pa.array(score), "rejected": pa.array(rejected)}
                )

    return run


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Train on a bounded sample of the rows that have a language and are not held out."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("label"))
    sample = [r for r in labelled_sample(rows, rows.drop("text"), ROWS_PER_LANGUAGE, MAX_SAMPLE_CHARS) if _LETTER.search(r["text"])]
    return train([r["text"] for r in sample], [r["label"] for r in sample])


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score, rejected.

    Only the text is read. Null texts and texts without a letter get ``und``, score 0 and are
    rejected; so is every text when there was nothing to learn from. ``score`` is the calibrated
    probability of ``lang_pred``. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    scored = texts.mapInArrow(_scorer(model), "doc_id long, lang_pred string, score double, rejected boolean")
    return scored.select("doc_id", (fold() == HELD_OUT).alias("held_out"), "lang_pred", "score", "rejected")


def accepted(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``identify`` does not reject, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield part.filter(pa.array(~_judged(model, part[text_col].to_pylist())[2]))

    return docs.mapInArrow(run, docs.schema)


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """Identify the language of all documents below ``root``."""
    docs = read_table(spark, root, "documents")
    return identify(docs, fit(docs))
