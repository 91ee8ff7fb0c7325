"""Removing passages that an earlier document has already, found with suffix arrays.

A byte goes when it lies in a string of ``LENGTH`` bytes (a window) that also starts in a document with
a smaller id. Only text that may repeat reaches a suffix array:

1. Each window has an anchor, the short gram in it with the smallest hash, so equal windows have equal
   anchors. Anchors that a single document holds are dropped.
2. Where an anchor's whole surroundings stand in an earlier document too, all its windows go.
3. For the rest, the windows of an anchor fall into classes of ``STEP`` neighbours that share a core of
   bytes. Different surroundings of one core are joined into a text in which the core is one symbol, and
   neighbours in its suffix array that agree on a whole window give the first document of each window.

Anchors and surroundings are counted by grouped aggregates, combined before the shuffle, so a passage in
a third of all documents makes no large group. What step 3 gathers for one core are its distinct
surroundings of up to eight bytes on each side, however many documents hold them. Gram and core equality
is decided by hashes, of 128 bits together for surroundings and of 128 bits for cores.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfold.llm.suffix_order import suffix_array
from blockfold.llm.tables import Stage, read_table

LENGTH = 50
GRAM = 24
#: Grams in a window, which is also the most windows that an anchor can have.
REACH = LENGTH - GRAM + 1
STEP = 9
CORE = LENGTH - STEP + 1
#: Bytes of text that are hashed at once, but for longer documents.
BLOCK = 1 << 18
_ODD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]
_LOW = np.uint64(0xFFFFFFFF)
#: A number for each byte, for the hashes of text.
_BYTES = np.array([xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], np.uint64)

#: A span of text is packed as its start times this, plus its length.
_PACK = 128

Batches = Iterator[pa.RecordBatch]


def _spread(values: np.ndarray, width: int, last: int, join) -> np.ndarray:
    """``join`` over every run of ``last`` values, where each value covers ``width`` already."""
    while width < last:
        step = min(width, last - width)
        values = join(values[:-step], values[step:])
        width += step
    return values


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _ODD[1] + right
    mixed ^= mixed >> np.uint64(29)
    mixed *= _ODD[2]
    return mixed


@functools.lru_cache(maxsize=1)
def _powers(blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base, and of its inverse modulo 2**64, for so many blocks of text."""
    both = []
    for base in (int(_ODD[0]), pow(int(_ODD[0]), -1, 1 << 64)):
        steps = np.full(blocks * BLOCK, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows in ``texts``: index of the text, hash of the gram, hash of its surroundings, and place.

    An anchor's windows start next to each other. Its surroundings are all that they cover; its place packs
    where the first window starts, how far on the gram is, and how many more windows follow.
    """
    ends = np.cumsum([len(t) for t in texts])
    starts = np.concatenate([[0], ends[:-1]])
    data = np.frombuffer(b"".join(texts), np.uint8)
    powers, inverse = _powers(len(data) // BLOCK + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers[: len(data)], out=sums[1:])
    grams = _mix((sums[GRAM:] - sums[:-GRAM]) * inverse[: len(data) - GRAM + 1], _ODD[0])
    # Of grams that tie in their upper half, the leftmost is the anchor.
    keys = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    at = (_spread(keys, 1, REACH, np.minimum) & _LOW).astype(np.int64)
    turns = np.flatnonzero(at[1:] != at[:-1]) + 1
    first, last = np.concatenate([[0], turns]), np.concatenate([turns, [len(at)]]) - 1
    at = at[first]
    which = np.searchsorted(ends, at, "right")
    first, last = np.maximum(first, starts[which]), np.minimum(last, ends[which] - LENGTH)
    inside = first <= last
    at, which, first, last = at[inside], which[inside], first[inside], last[inside]
    head, tail = ((sums[s + LENGTH] - sums[s]) * inverse[s] for s in (first, last))
    shape = (at - first) * 32 + (last - first)
    return which, grams[at], _mix(_mix(head, tail), shape.astype(np.uint64) * _ODD[0]), (first - starts[which]) * 1024 + shape


def _blocks(batches: Batches) -> Iterator[tuple[list[int], list[bytes]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("body")):
            if len(body := text.as_py()) >= LENGTH:
                ids.append(doc_id)
                texts.append(body)
                size += len(body)
                if size >= BLOCK:
                    yield ids, texts
                    ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _anchor_rows(batches: Batches) -> Batches:
    for ids, texts in _blocks(batches):
        which, gram, around, place = anchors(texts)
        columns = {"gram": gram.view(np.int64), "around": around.view(np.int64), "doc_id": np.array(ids, np.int64)[which], "place": place}
        yield pa.record_batch({name: pa.array(values) for name, values in columns.items()})


_PIECES = pa.schema([("core", pa.binary()), ("left", pa.binary()), ("right", pa.binary()), ("doc_id", pa.int64()), ("start", pa.int32())])


def _piece_rows(batches: Batches) -> Batches:
    """For each class of windows around the anchors at ``places``: the shared core and the bytes beside it."""
    for batch in batches:
        rows = []
        for doc_id, body, places in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "body", "places"))):
            for place in places:
                first, ahead, more = place >> 10, place >> 5 & 31, place & 31
                for near in range((ahead - more) // STEP * STEP, ahead + 1, STEP):
                    core = first + ahead - near
                    start, last = max(first, core - STEP + 1), min(first + more, core)
                    digest = xxhash.xxh3_128_digest(body[core : core + CORE])
                    rows.append((digest, body[start:core], body[core + CORE : last + LENGTH], doc_id, start))
            if len(rows) > 20_000:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)


def first_holders(groups: list[list[dict]]) -> list[list[list[int]]]:
    """For each piece (left, right, first) of each core, the smallest document id that holds each of its windows.

    A core's only piece holds all its windows itself and needs no suffix array.
    """
    # Symbol 0 ends a piece, then come the bytes, then one symbol for each core.
    text, firsts, places = [], [], []
    for number, pieces in enumerate(groups):
        for piece in pieces if len(pieces) > 1 else ():
            places.append(len(text))
            text += [b + 1 for b in piece["left"]]
            text.append(257 + number)
            text += [b + 1 for b in piece["right"]]
            firsts += [piece["first"]] * (len(text) - places[-1] + 1)
            text.append(0)
    holder: dict[int, int] = {}
    equal: list[int] = []
    last = None
    for s in [*suffix_array(text, 257 + len(groups)), len(text)]:
        window = text[s : s + STEP]
        if window != last:
            if equal:
                least = min(firsts[e] for e in equal)
                holder.update((e, least) for e in equal)
            equal, last = [], window
        if len(window) == STEP and 0 not in window:
            equal.append(s)
    found, at = [], iter(places)
    for pieces in groups:
        found.append([])
        for piece in pieces:
            windows = range(len(piece["left"]) + len(piece["right"]) + 2 - STEP)
            start = next(at) if len(pieces) > 1 else 0
            found[-1].append([holder[start + i] if len(pieces) > 1 else piece["first"] for i in windows])
    return found


_HOLDERS = pa.schema([("core", pa.binary()), ("left", pa.binary()), ("right", pa.binary()), ("holders", pa.list_(pa.int64()))])


def _holder_rows(batches: Batches) -> Batches:
    for batch in batches:
        for begin in range(0, batch.num_rows, 1000):
            rows, out = batch.slice(begin, 1000).to_pylist(), []
            for row, found in zip(rows, first_holders([row["pieces"] for row in rows])):
                out += [{"core": row["core"], "left": p["left"], "right": p["right"], "holders": h} for p, h in zip(row["pieces"], found)]
            yield pa.RecordBatch.from_pylist(out, _HOLDERS)


_RESULT = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
)


def _cut(batches: Batches) -> Batches:
    for batch in batches:
        out = []
        for doc_id, body, spans in zip(*(batch.column(c) for c in ("doc_id", "body", "spans"))):
            body, kept, done, removed, runs = body.as_py(), [], 0, 0, 0
            if spans.is_valid:
                packed = np.sort(spans.values.to_numpy())
                starts, ends = packed // _PACK, np.minimum(packed // _PACK + packed % _PACK, len(body))
                ends = np.maximum.accumulate(ends)
                cuts = np.flatnonzero(starts[1:] > ends[:-1])
                for start, end in zip(starts[[0, *(cuts + 1)]].tolist(), ends[[*cuts, -1]].tolist()):
                    kept.append(body[done:start])
                    removed += end - start
                    runs += 1
                    done = end
            kept.append(body[done:])
            out.append({"doc_id": doc_id.as_py(), "n_bytes": len(body), "n_removed": removed, "n_spans": runs, "kept": b"".join(kept)})
            if len(out) == 500:
                yield pa.RecordBatch.from_pylist(out, _RESULT)
                out = []
        yield pa.RecordBatch.from_pylist(out, _RESULT)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (runs removed), kept (the bytes that stay).

    Null counts as empty. Texts shorter than a window stay whole, and so does the first document of each
    group of copies; the others become empty. An empty table gives an empty result. Ids must be distinct
    and not null; other columns are ignored.
    """
    stage = Stage(docs.sparkSession, "repeated-passages")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("body"))
    found = texts.mapInArrow(_anchor_rows, "gram long, around long, doc_id long, place long")
    shared = stage.save(
        found.groupBy("gram")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), (F.min("around") != F.max("around")).alias("mixed"))
        .filter("first < last")
        .drop("last")
    )
    hits = stage.save(found.join(shared.hint("merge"), "gram").filter("mixed or doc_id > first"))
    mixed = hits.filter("mixed").drop("first")
    holders = stage.save(mixed.groupBy("gram", "around").agg(F.min("doc_id").alias("first")))
    seen = stage.save(mixed.join(holders.hint("merge"), ["gram", "around"]).select("doc_id", "place", (F.col("doc_id") > F.col("first")).alias("copied")))
    copied = hits.filter("not mixed").select("doc_id", "place").unionByName(seen.filter("copied").select("doc_id", "place"))

    asked = seen.filter("not copied").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    pieces = stage.save(texts.join(asked.hint("merge"), "doc_id").mapInArrow(_piece_rows, "core binary, left binary, right binary, doc_id long, start int"))
    distinct = pieces.groupBy("core", "left", "right").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    cores = distinct.groupBy("core").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.collect_list(F.struct("left", "right", "first")).alias("pieces")
    )
    held = stage.save(
        cores.filter("first < last").select("core", "pieces").mapInArrow(_holder_rows, "core binary, left binary, right binary, holders array<long>")
    )
    early = F.filter(F.transform("holders", lambda h, i: F.when(h < F.col("doc_id"), (F.col("start") + i).cast("long") * _PACK + LENGTH)), F.isnotnull)
    windows = pieces.join(held.hint("merge"), ["core", "left", "right"]).select("doc_id", early.alias("spans")).filter("size(spans) > 0")
    whole = copied.select("doc_id", F.array(F.shiftright("place", 10) * _PACK + F.col("place").bitwiseAND(31) + LENGTH).alias("spans"))
    removed = windows.unionByName(whole).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return texts.join(removed.hint("merge"), "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def remove_repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 50 bytes or more that an earlier document holds, and give the digest of what stays."""
    result = remove_repeated_passages(read_table(spark, root, "documents"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
