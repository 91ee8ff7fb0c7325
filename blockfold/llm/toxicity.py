"""Toxicity scores from a convolutional text classifier.

Words are hashed to rows of one embedding table, once whole and once by their first letters, so forms
of one stem share what was learned. Filters over one, two and three words in a row slide over the
text, each keeps its highest value (max pooling), and a logistic layer turns these into a
probability. The first embedding column starts as the log odds of the row among toxic and other
texts; everything is then trained by stochastic gradient descent on all labelled documents.

The documents are dealt to learners. In each round every learner goes through its own documents from the
same model, and Spark averages what they changed. Only the model, whose size is fixed, reaches the driver.

A fifth of the labelled documents is kept out of the training. They fit a logistic scale and one threshold for
each language. Thresholds only add the column ``flagged``: the score itself depends on nothing but the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfold.llm.learning import HELD_OUT, fold
from blockfold.llm.tables import Stage, read_table
from blockfold.llm.words import WordHasher
from blockfold.operators.joins import may_match

BITS = 18
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
STEM = 5
EPOCHS = 4
RATE = 0.05
#: There is a learner for each so many labelled documents, up to a limit.
ROWS_PER_LEARNER = 5000
MAX_LEARNERS = 256
#: For the scale and the thresholds, logits are counted in steps of this width.
LOGIT_STEP = 0.02
CUT = 0.3
PART = 200_000
# Letters and digits in lower case, bytes of longer characters as they are, all else as spaces.
_WORDS = bytes(b if b >= 128 or 48 <= b <= 57 else b | 32 if 65 <= (b & 223) <= 90 else 32 for b in range(256))


def _rows(hasher: WordHasher, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = hasher(texts)
    return (hashes >> np.uint64(64 - BITS)).astype(np.int32), counts


def word_hasher() -> WordHasher:
    return WordHasher(_WORDS, STEM)


@dataclass
class ToxicityModel:
    embeddings: np.ndarray
    filters: list[np.ndarray]  # for each width: width x dimensions x filters
    weights: np.ndarray
    bias: float
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str, float] = field(default_factory=dict)

    def convolved(self, words: np.ndarray, width: int) -> np.ndarray:
        """The filters' values at each word but the last two, which are only looked at."""
        n = len(words) - 2
        return sum(words[k : k + n] @ self.filters[width - 1][k] for k in range(width))

    def pooled(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Highest value of each filter in each text; 0 for texts without words."""
        out = np.full((len(counts), len(WIDTHS) * FILTERS), -np.inf)
        begins = np.cumsum(counts) - counts
        group: list[tuple[int, int, int, int]] = []
        size = 0
        for i, (begin, count) in enumerate(zip(begins.tolist(), counts.tolist(), strict=True)):
            for at in range(0, count, PART):
                end = min(at + PART, count)
                group.append((i, begin + at, begin + end, begin + min(end + 2, count)))
                size += end - at
                if size >= PART:
                    self._pool(rows, group, out)
                    group, size = [], 0
        self._pool(rows, group, out)
        out[counts == 0] = 0
        return out

    def _pool(self, rows: np.ndarray, group: list[tuple[int, int, int, int]], out: np.ndarray) -> None:
        if not group:
            return
        lengths = np.array([end - begin + 2 for _, begin, end, _ in group])
        starts = np.cumsum(lengths) - lengths
        words = np.zeros((int(lengths.sum()) + 2, DIMENSIONS), np.float32)
        for (_, begin, _, seen), at in zip(group, starts.tolist(), strict=True):
            own = rows[begin:seen]
            words[at : at + len(own)] = self.embeddings[own[:, 0]] + self.embeddings[own[:, 1]]
        bounds = np.stack([starts, starts + lengths - 2], axis=1).ravel()
        highest = np.concatenate([np.maximum.reduceat(self.convolved(words, w), bounds, axis=0)[::2] for w in WIDTHS], axis=1)
        np.maximum.at(out, [i for i, *_ in group], highest)

    def scores(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        logits = self.pooled(rows, counts) @ self.weights + self.bias
        return _sigmoid(self.scale[0] * logits + self.scale[1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _new_model(seen: np.ndarray, n: np.ndarray, seed: int = 11) -> ToxicityModel:
    """The model before training: ``seen`` counts the documents with each row by label, ``n`` all documents by label."""
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.02, (1 << BITS, DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = 0.25 * (np.log((seen[1] + 0.5) / (n[1] + 1)) - np.log((seen[0] + 0.5) / (n[0] + 1)))
    filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0, 0] = 1 / len(f)
    return ToxicityModel(embeddings, filters, np.full(len(WIDTHS) * FILTERS, 0.3), -1.0)


def _calibrate(model: ToxicityModel, logits: np.ndarray, y: np.ndarray, weight: np.ndarray, languages: np.ndarray) -> None:
    """Fit the scale and thresholds; each logit stands for ``weight`` documents with label ``y``."""
    if len(set(y.tolist())) < 2:
        return
    model.scale = _fitted_scale(logits, y, weight)
    scores = _sigmoid(model.scale[0] * logits + model.scale[1])
    for language in {x for x in languages.tolist() if x}:
        of = languages == language
        if weight[of].sum() >= 50 and len(set(y[of].tolist())) == 2:
            grid = np.linspace(0.05, 0.95, 19)
            model.thresholds[language] = float(max(grid, key=lambda t: (_f1(scores[of] >= t, y[of], weight[of]), -abs(t - CUT))))


def train(texts: Sequence[str], toxic: Sequence[int], languages: Sequence[str | None], epochs: int = EPOCHS, rate: float = RATE, seed: int = 11) -> ToxicityModel | None:
    """Fit on a few texts in memory, as one learner: on four fifths of them, with the rest for the scale (see ``fit``).

    There is no model without rows of both kinds.
    """
    y = np.array(toxic, np.float64)
    if len(set(y.tolist())) < 2:
        return None
    rows, counts = _rows(word_hasher(), texts)
    docs = np.split(rows, np.cumsum(counts)[:-1])
    held = np.arange(len(texts)) % 5 == 4
    seen = np.zeros((2, 1 << BITS))
    for i in np.flatnonzero(~held):
        seen[int(y[i]), np.unique(docs[i])] += 1
    model = _new_model(seen, np.bincount(y[~held].astype(int), minlength=2), seed)
    rng = np.random.default_rng(seed)
    for epoch in range(epochs):
        for i in rng.permutation(np.flatnonzero(~held & (counts > 0))):
            _step(model, docs[i], y[i], rate * (1 - epoch / epochs))
    logits = model.pooled(rows, counts) @ model.weights + model.bias
    _calibrate(model, logits[held], y[held], np.ones(int(held.sum())), np.array(languages, object)[held])
    return model


def _step(model: ToxicityModel, rows: np.ndarray, y: float, step: float) -> None:
    words = np.concatenate([model.embeddings[rows[:, 0]] + model.embeddings[rows[:, 1]], np.zeros((2, DIMENSIONS), np.float32)])
    values = [model.convolved(words, w) for w in WIDTHS]
    at = [v.argmax(axis=0) for v in values]
    highest = np.concatenate([v[a, np.arange(FILTERS)] for v, a in zip(values, at, strict=True)])
    wrong = float(_sigmoid(highest @ model.weights + model.bias) - y)
    if abs(wrong) < 1e-3:
        return
    back = wrong * model.weights
    model.weights = model.weights - step * wrong * highest
    model.bias -= step * wrong
    for w, a in zip(WIDTHS, at, strict=True):
        own = back[(w - 1) * FILTERS : w * FILTERS].astype(np.float32)
        for k in range(w):
            kernel = model.filters[w - 1][k].copy()
            model.filters[w - 1][k] -= step * words[a + k].T * own
            inside = a + k < len(rows)
            for column in (0, 1):
                np.add.at(model.embeddings, rows[a[inside] + k, column], -step * (kernel * own).T[inside])


def _fitted_scale(logits: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a weighted logistic fit, by Newton steps with a small penalty."""
    x = np.stack([logits, np.ones_like(logits)], axis=1)
    fit = np.array([1.0, 0.0])
    for _ in range(30):
        p = _sigmoid(x @ fit)
        slope = x.T @ (weight * (p - y)) + 0.01 * (fit - [1.0, 0.0])
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        fit = fit - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(max(fit[0], 0.01)), float(fit[1])


def _f1(said: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
    right = float(weight[said & (y == 1)].sum())
    return 2 * right / max(1.0, weight[said].sum() + weight[y == 1].sum())


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled texts with their words as rows of the embedding table."""
    hasher = word_hasher()
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            rows, counts = _rows(hasher, part["text"].to_pylist())
            words = pa.array([x.tobytes() for x in np.split(rows, np.cumsum(counts)[:-1])], pa.binary())
            yield pa.record_batch({"draw": part["draw"], "lang": part["lang"], "label": part["label"], "words": words})


def _words(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.int32).reshape(-1, 2) for x in batch["words"]]


def _seen_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the task's documents hold each row, by label."""
    seen = np.zeros((2, 1 << BITS), np.int64)
    for batch in batches:
        for words, y in zip(_words(batch), batch["label"].to_pylist(), strict=True):
            seen[y, np.unique(words)] += 1
    at = np.flatnonzero(seen.any(axis=0))
    yield pa.record_batch({"at": pa.array(at), "clean": pa.array(seen[0, at]), "toxic": pa.array(seen[1, at])})


VALUES = [f"v{i}" for i in range(DIMENSIONS)]


def _dense(model: ToxicityModel) -> np.ndarray:
    """Filters, weights and bias in one table as wide as the embeddings."""
    flat = np.concatenate([*(f.ravel() for f in model.filters), model.weights, [model.bias]])
    return np.pad(flat, (0, -len(flat) % DIMENSIONS)).reshape(-1, DIMENSIONS)


def _with_changes(model: ToxicityModel, at: np.ndarray, change: np.ndarray) -> ToxicityModel:
    """The model with changes added to rows of the embeddings and, behind them, of ``_dense``."""
    table = np.concatenate([model.embeddings, _dense(model)])
    table[at] += change
    flat, filters = table[1 << BITS :].ravel(), []
    for f in model.filters:
        filters.append(flat[: f.size].reshape(f.shape).astype(np.float32))
        flat = flat[f.size :]
    n = len(model.weights)
    return ToxicityModel(table[: 1 << BITS].astype(np.float32), filters, flat[:n].copy(), float(flat[n]))


def _learner(model: ToxicityModel, step: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Train a copy of the model on the task's documents; gives the rows that changed, and by how much."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, met = _with_changes(model, np.zeros(0, np.int64), np.zeros((0, DIMENSIONS))), False
        for batch in batches:
            for words, y in zip(_words(batch), batch["label"].to_pylist(), strict=True):
                if len(words):
                    _step(own, words, y, step)
                    met = True
        if met:
            change = np.concatenate([own.embeddings - model.embeddings, _dense(own) - _dense(model)])
            at = np.flatnonzero(change.any(axis=1))
            yield pa.record_batch({"at": pa.array(at), **{v: pa.array(change[at, i].astype(np.float64)) for i, v in enumerate(VALUES)}})

    return run


def _logits(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _words(batch)
            rows, counts = np.concatenate([np.zeros((0, 2), np.int32), *words]), np.array([len(x) for x in words], np.int64)
            logits = np.clip(model.pooled(rows, counts) @ model.weights + model.bias, -40, 40)
            yield pa.record_batch({"lang": batch["lang"], "label": batch["label"], "place": pa.array(np.rint(logits / LOGIT_STEP).astype(np.int64))})

    return run


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents to learn from: doc_id, text, lang, label."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("label")).filter("label in (0, 1)").filter(fold() != HELD_OUT)
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", lang.alias("lang"))
    # Texts without a label go first, so that the join needn't move them.
    return may_match(texts, known, ["doc_id"]).join(known, "doc_id")


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Train on all documents that ``labels`` (doc_id, toxic) marks and that are not held out.

    There is no model without documents of both kinds.
    """
    drawn = labelled_texts(docs, labels).select(F.xxhash64(F.lit(5), "doc_id").alias("draw"), "text", "lang", "label")
    stage = Stage(docs.sparkSession, "toxicity")
    rows = stage.save(drawn.mapInArrow(_hashed, "draw long, lang string, label int, words binary"))
    held = F.pmod("draw", F.lit(5)) == 4
    learned = rows.filter(~held)
    n = np.zeros(2, np.int64)
    for r in learned.groupBy("label").count().collect():
        n[r["label"]] = r["count"]
    if not n.all():
        return None
    counts = learned.mapInArrow(_seen_by_label, "at long, clean long, toxic long").groupBy("at").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counted = stage.save(counts).toPandas()
    seen = np.zeros((2, 1 << BITS))
    seen[:, counted["at"]] = counted["clean"], counted["toxic"]
    model = _new_model(seen, n)
    learners = int(min(MAX_LEARNERS, -(-n.sum() // ROWS_PER_LEARNER)))
    for epoch in range(EPOCHS):
        # Learners and their order of documents follow from the ids, so that the model is the same each time.
        dealt = learned.repartition(learners, "draw").sortWithinPartitions(F.xxhash64(F.lit(epoch), "draw"))
        changes = dealt.mapInArrow(_learner(model, RATE * (1 - epoch / EPOCHS)), ", ".join(["at long", *(f"{v} double" for v in VALUES)]))
        # A row moves by the mean over the learners that met it. Saving it first frees the round's shuffle files.
        mean = stage.save(changes.groupBy("at").agg(*(F.avg(v).alias(v) for v in VALUES))).toPandas()
        model = _with_changes(model, mean["at"].to_numpy(), mean[VALUES].to_numpy())
    places = rows.filter(held).mapInArrow(_logits(model), "lang string, label int, place long").groupBy("lang", "label", "place").count().toPandas()
    _calibrate(model, places["place"].to_numpy() * LOGIT_STEP, places["label"].to_numpy(float), places["count"].to_numpy(float), places["lang"].to_numpy(object))
    return model


def _scorer(model: ToxicityModel | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = word_hasher()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                score = model.scores(*_rows(hasher, part["text"].to_pylist())) if model else np.zeros(part.num_rows)
                cuts = [(model.thresholds if model else {}).get(x, CUT) for x in part["lang"].to_pylist()]
                yield pa.record_batch({"doc_id": part["doc_id"], "score": pa.array(score), "flagged": pa.array(score >= np.array(cuts, float))})

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = "lang") -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted, flagged.

    ``score`` is the calibrated probability that the text is toxic, and ``predicted`` is 1 from
    ``CUT`` on. ``flagged`` uses the threshold of the document's language instead, where there is one.
    Null texts and texts without words get the score of a text in which no filter finds anything.
    Without a model (no labels of both kinds) every score is 0. An empty table gives an empty result.
    """
    lang = F.col(lang_col).cast("string") if lang_col else F.lit(None).cast("string")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), lang.alias("lang"))
    scored = texts.mapInArrow(_scorer(model), "doc_id long, score double, flagged boolean")
    return scored.select("doc_id", (fold() == HELD_OUT).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"), "flagged")


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents below ``root`` for toxicity."""
    docs = read_table(spark, root, "documents")
    return score_toxicity(docs, fit(docs, read_table(spark, root, "labels")))
