"""Sentencepiece encoding by suffix-array matching, and decoding.

The distinct new units of a batch are joined to one text. Its suffixes are sorted by as many
characters as the longest piece has, and every piece is found by binary search as a range of
suffixes. The ranges give all edges of the lattice, which are sorted by position and relaxed
(``vocabulary.Lattice``). Encoded units are kept for later batches, up to a bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfold.llm.tables import read_table
from blockfold.llm.vocabulary import BPE, TEXT_AT_ONCE, UNITS_AT_ONCE, Kept, Lattice, Vocabulary, grouped, units, vocabulary

_PACKED = 4  # characters in one 64-bit key


class SuffixMatcher:
    """Finds all pieces of a vocabulary in a text of units, each followed by a zero character."""

    def __init__(self, vocab: Vocabulary) -> None:
        self.pieces = sorted(vocab.usable)
        self.ids = np.array([vocab.usable[p] for p in self.pieces])
        alphabet = sorted({c for p in self.pieces for c in p})
        if len(alphabet) >= 65535:
            raise ValueError("too many characters")
        self.codes = np.zeros(0x110000, np.uint16)  # 0: in no piece
        self.codes[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        self.width = -(-max(map(len, self.pieces)) // _PACKED)
        self.low, self.high = (self._piece_keys(fill) for fill in (0, 65535))

    def _piece_keys(self, fill: int) -> np.ndarray:
        padded = np.full((len(self.pieces), self.width * _PACKED), fill, np.uint64)
        for row, piece in zip(padded, self.pieces, strict=True):
            row[: len(piece)] = self.codes[[ord(c) for c in piece]]
        return self._packed(padded.reshape(len(self.pieces), self.width, _PACKED).transpose(2, 1, 0))

    @staticmethod
    def _packed(c: np.ndarray) -> np.ndarray:
        return c[0] << np.uint64(48) | c[1] << np.uint64(32) | c[2] << np.uint64(16) | c[3]

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and pieces of all matches, and the text's character codes."""
        codes = self.codes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        n = len(codes)
        long = np.concatenate([codes.astype(np.uint64), np.zeros(self.width * _PACKED + 4, np.uint64)])
        packed = self._packed(np.stack([long[k : len(long) - 3 + k] for k in range(4)]))
        keys = np.stack([packed[k * _PACKED : k * _PACKED + n] for k in range(self.width)])
        places = np.flatnonzero(codes)
        suffixes = places[np.lexsort(keys[::-1, places])]
        sorted_keys = keys[:, suffixes]
        begin, end = self._search(sorted_keys, self.low, False), self._search(sorted_keys, self.high, True)
        counts = end - begin
        offsets = np.repeat(begin - np.cumsum(counts) + counts, counts)
        return suffixes[offsets + np.arange(len(offsets))], np.repeat(self.ids, counts), codes

    def _search(self, keys: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
        """For each wanted key, how many suffixes are below it (or not above it)."""
        low, high = np.zeros(wanted.shape[1], np.int64), np.full(wanted.shape[1], keys.shape[1])
        while (active := low < high).any():
            middle = np.minimum((low + high) // 2, keys.shape[1] - 1)
            below, same = np.zeros(len(low), bool), np.ones(len(low), bool)
            for k, w in zip(keys, wanted, strict=True):
                own = k[middle]
                below |= same & (own < w)
                same &= own == w
            below = (below | same if after else below) & active
            low, high = np.where(below, middle + 1, low), np.where(active & ~below, middle, high)
        return low


class Encoder:
    """Encodes texts to packed ids; a unit is encoded once as long as it is kept."""

    def __init__(self, path: str) -> None:
        self.vocab = vocabulary(path)
        self.match = SuffixMatcher(self.vocab)
        self.dtype = np.uint16 if self.vocab.size < 65536 else np.uint32
        self.kept = Kept()

    def _bytes_of(self, char: str) -> np.ndarray:
        return self.vocab.bytes[np.frombuffer(char.encode("utf-8", "surrogatepass"), np.uint8)]

    def _encode_units(self, new: list[str]) -> None:
        if self.vocab.kind == BPE:
            # Runs of spaces have pieces of equal score, which only merging in place gets right.
            for unit in [u for u in new if u.startswith("  ")]:
                flat = [[i] if (i := self.vocab.pieces.get(p)) is not None else self._bytes_of(p) for p in self.vocab.merged(unit)[0]]
                self.kept.keep(unit, np.concatenate(flat).astype(self.dtype).tobytes())
            new = [u for u in new if not u.startswith("  ")]
        if not new:
            return
        text = "\0".join(new) + "\0"
        lengths = np.array([len(u) for u in new])
        begins = np.cumsum(lengths + 1) - lengths - 1
        starts, pieces, codes = self.match(text)
        unknown = codes == 0
        unknown[begins + lengths] = False
        lattice = Lattice(self.vocab, begins, lengths)
        single = np.zeros(len(codes), bool)
        single[starts[self.vocab.lengths[pieces] == 1]] = True
        last = lattice.relax(starts, pieces, np.flatnonzero(~single & ((codes > 0) | unknown)))
        ends = lattice.path(last)
        ids = last[ends]
        owner = lattice.unit[ends - 1]
        if (lost := ids == self.vocab.unknown).any():
            spelled = [self._bytes_of(text[e - 1]) for e in ends[lost].tolist()]
            counts = np.ones(len(ids), np.int64)
            counts[lost] = [len(x) for x in spelled]
            owner, ids, lost = np.repeat(owner, counts), np.repeat(ids, counts), np.repeat(lost, counts)
            ids[lost] = np.concatenate(spelled)
        packed = ids.astype(self.dtype).tobytes()
        width = np.dtype(self.dtype).itemsize
        cuts = (np.searchsorted(owner, np.arange(len(new) + 1)) * width).tolist()
        for unit, a, b in zip(new, cuts[:-1], cuts[1:], strict=True):
            self.kept.keep(unit, packed[a:b])

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        parts = [units(t) if t else [] for t in texts]
        self.kept.trim()
        for new in grouped(set().union(*parts).difference(self.kept), len, UNITS_AT_ONCE):
            self._encode_units(new)
        return [np.frombuffer(b"".join(map(self.kept.__getitem__, p)), self.dtype) for p in parts]


def decode(vocab: Vocabulary, ids: np.ndarray) -> str:
    """The text of a sequence of ids, without the leading space that encoding adds."""
    return b"".join(map(vocab.content.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of a bounded size of text; a longer text is alone."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist()
    for rows in grouped(range(batch.num_rows), sizes.__getitem__, TEXT_AT_ONCE):
        yield batch.slice(rows[0], len(rows))


def _encoded(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path)
        for batch in batches:
            for part in text_slices(batch):
                texts = part["text"].to_pylist()
                ids = encoder(texts)
                flat = np.concatenate(ids).astype(np.int32)
                tokens = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)]).astype(np.int32), flat)
                same = [decode(encoder.vocab, i) == (t or "") for i, t in zip(ids, texts, strict=True)]
                yield pa.record_batch({"doc_id": part["doc_id"], "n_tokens": pa.array([len(i) for i in ids], pa.int64()), "tokens": tokens, "restored": pa.array(same)})

    return run


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, tokens (ids), restored.

    ``restored`` says whether decoding the ids gives the text again, character for character; only
    texts that hold U+2581, which the model writes for a space, do not. Null and empty texts have no
    tokens. ``model_path`` must be readable on every executor. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_encoded(model_path), "doc_id long, n_tokens long, tokens array<int>, restored boolean")


def default_model() -> str:
    """The byte-pair model in the folder that the environment variable TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Tokenize all documents below ``root``."""
    return encode_documents(read_table(spark, root, "documents"), default_model())
