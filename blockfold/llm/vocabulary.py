"""Sentencepiece vocabularies and the best path through their matches in many short texts at once.

Texts are cut into units that no piece crosses: a run of spaces with the characters that follow it.
Given every match of a piece in a batch of units (an edge from its start to its end), ``Lattice``
relaxes all units together, one end position after the other.

For a unigram model an edge wins by the best sum of scores, and on ties by the earliest start. For a
byte-pair model the merges decide: of all pieces that end at a place, exactly one is the last piece of
the prefix's encoding, and it is the one that would not have merged with the piece before it.
``Vocabulary.stays_apart`` tells this from the merges at the inner edges of both pieces.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np

SPACE = "▁"
NORMAL, BYTE, USER_DEFINED = 1, 6, 4
UNIGRAM, BPE = 1, 2
_NONE = np.iinfo(np.int64).max
_UNIT = re.compile(r" *[^ \n]+| +|\n")
_MEMO = 1 << 21


class Vocabulary:
    """Pieces, scores and merge order of a model file with byte fallback and no text normalisation."""

    def __init__(self, path: str) -> None:
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        norm = model.normalizer_spec
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.escape_whitespaces or not norm.add_dummy_prefix:
            raise ValueError("only models without text normalisation and with a leading space are supported")
        self.kind = model.trainer_spec.model_type
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and byte-pair models are supported")
        self.size = len(model.pieces)
        self.unknown = self.size  # stands for one character without a piece until it becomes bytes
        self.pieces = {p.piece.replace(SPACE, " "): i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        if any(p.type == USER_DEFINED for p in model.pieces) or any(re.search("[^ ] ", p) for p in self.pieces):
            raise ValueError("pieces that cross words aren't supported")
        self.bytes = np.array([i for i, p in enumerate(model.pieces) if p.type == BYTE])
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte fallback")
        self.scores = np.array([p.score for p in model.pieces] + [min(p.score for p in model.pieces) - 10], np.float32)
        self.ranks = self.scores.tolist()
        self.lengths = np.ones(self.size + 1, np.int64)
        self.content = [b""] * self.size
        for piece, i in self.pieces.items():
            self.lengths[i] = len(piece)
            self.content[i] = piece.encode()
        for value, i in enumerate(self.bytes):
            self.content[i] = bytes([value])
        self.usable = dict(self.pieces)
        if self.kind == BPE:
            self._learn_merges()
        self.memo_keys, self.memo = np.full(_MEMO, -1, np.int64), np.zeros(_MEMO, bool)

    def merged(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """Merge the best-scored adjacent pair, leftmost first, until none is left; and the last pair merged."""
        n = len(text)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))  # neighbours, by where parts begin
        waiting: list[tuple[float, int, int]] = []

        def offer(start: int) -> None:
            if start >= 0 and after[start] < n and (i := self.pieces.get(text[start : after[after[start]]])) is not None:
                heapq.heappush(waiting, (-self.ranks[i], start, after[after[start]]))

        for start in range(n - 1):
            offer(start)
        last = None
        while waiting:
            _, start, end = heapq.heappop(waiting)
            middle = after[start]
            if middle < 0 or middle >= n or after[middle] != end:
                continue  # one of both parts has merged with another since
            last = text[start:middle], text[middle:end]
            after[start], after[middle] = end, -1
            if end < n:
                before[end] = start
            offer(before[start])
            offer(start)
        return [text[start : after[start]] for start in range(n) if after[start] >= 0], last

    def _learn_merges(self) -> None:
        """For both edges of each piece, the pieces that stood there while it was built, innermost last."""
        left, right = {}, {}
        for piece, i in self.pieces.items():
            parts, last = self.merged(piece)
            if len(parts) > 1:
                del self.usable[piece]
            elif last:
                left[i], right[i] = self.pieces.get(last[0], -1), self.pieces.get(last[1], -1)
        # When a piece comes to be; single characters are there from the start.
        self.order = np.where(self.lengths > 1, -self.scores.astype(np.int64), -1)

        def edge(inner: dict[int, int]) -> np.ndarray:
            levels = [np.append(np.arange(self.size), -1)]
            while (levels[-1] >= 0).any():
                levels.append(np.array([inner.get(int(i), -1) for i in levels[-1]]))
            return np.array(levels[:-1])

        self.last_parts, self.first_parts = edge(right), edge(left)
        joins = {
            self.pieces[p[:k]] * (self.size + 1) + self.pieces[p[k:]]: -int(self.scores[i])
            for p, i in self.pieces.items()
            for k in range(1, len(p))
            if p[:k] in self.pieces and p[k:] in self.pieces
        }
        self.join_keys = np.array(sorted(joins), np.int64)
        self.join_order = np.array([joins[k] for k in self.join_keys.tolist()], np.int64)

    def stays_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of piece a followed by piece b ends with just these two pieces."""
        keys = a * (self.size + 1) + b
        slot = (keys * 0x9E3779B1 >> 7) & (_MEMO - 1)
        unknown = np.flatnonzero(self.memo_keys[slot] != keys)
        out = self.memo[slot]
        if len(unknown):
            new, back = np.unique(keys[unknown], return_inverse=True)
            apart = self._apart(new // (self.size + 1), new % (self.size + 1))
            out[unknown] = apart[back]
            at = (new * 0x9E3779B1 >> 7) & (_MEMO - 1)
            self.memo_keys[at] = -1
            self.memo[at], self.memo_keys[at] = apart, new
            lost = self.memo_keys[at] != new  # two new keys with one slot: the last write of both stands
            self.memo[at[lost]] = self._apart(self.memo_keys[at[lost]] // (self.size + 1), self.memo_keys[at[lost]] % (self.size + 1))
        return out

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        apart = np.ones(len(a), bool)
        a_used = np.full(len(a), _NONE)  # when the part of a at the border merges into the next larger one
        for xs in self.last_parts:
            x = xs[a]
            b_used = np.full(len(b), _NONE)
            for ys in self.first_parts:
                y = ys[b]
                both = np.flatnonzero(apart & (x >= 0) & (y >= 0))
                if not len(both):
                    break
                keys = x[both] * (self.size + 1) + y[both]
                at = np.minimum(np.searchsorted(self.join_keys, keys), len(self.join_keys) - 1)
                when = np.maximum(np.maximum(self.join_order[at], self.order[x[both]]), self.order[y[both]])
                crossed = (self.join_keys[at] == keys) & (when < a_used[both]) & (when <= b_used[both])
                apart[both[crossed]] = False
                b_used = np.where(y >= 0, self.order[y], b_used)
            a_used = np.where(x >= 0, self.order[x], a_used)
        return apart


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The model of a file, read once in each Python worker."""
    return Vocabulary(path)


def units(text: str) -> list[str]:
    """The text, with the leading space that encoding adds, as units that no piece crosses."""
    return _UNIT.findall(" " + text.replace(SPACE, " ")) if text else []


def grouped(items: Iterable, size: Callable, limit: int) -> Iterator[list]:
    """The items in order, in groups of at most ``limit`` in total size; a larger item is alone."""
    group, total = [], 0
    for item in items:
        if group and total + size(item) > limit:
            yield group
            group, total = [], 0
        group.append(item)
        total += size(item)
    if group:
        yield group


class Kept(dict):
    """Results for units, kept for later texts until they take too much memory."""

    #: Bytes of units and results; each entry counts some for the dictionary itself.
    LIMIT, ENTRY = 64_000_000, 200

    def __init__(self) -> None:
        self.size = 0

    def keep(self, unit: str, result: bytes | int) -> None:
        self[unit] = result
        self.size += self.ENTRY + len(unit) + (len(result) if isinstance(result, bytes) else 0)

    def trim(self) -> None:
        if self.size > self.LIMIT:
            self.clear()
            self.size = 0


#: Characters of texts, and of units new among them, that are encoded together.
TEXT_AT_ONCE, UNITS_AT_ONCE = 2_000_000, 200_000


class Lattice:
    """The best path through each of a batch of units. ``begins`` are their places in the batch's text."""

    def __init__(self, vocab: Vocabulary, begins: np.ndarray, lengths: np.ndarray) -> None:
        self.vocab, self.begins, self.ends = vocab, begins, begins + lengths
        self.total = int(self.ends[-1]) + 2
        self.inside = np.zeros(self.total, np.int64)
        np.add.at(self.inside, begins, 1)
        self.unit = np.cumsum(self.inside) - 1

    def relax(self, starts: np.ndarray, pieces: np.ndarray, unknown: np.ndarray, unknown_tokens: np.ndarray | None = None) -> np.ndarray:
        """The last piece of the path to each place, or -1. ``unknown`` are places of characters without a piece.

        Given how many tokens those take (``unknown_tokens``), ``counts`` holds the tokens of each path after.
        """
        vocab = self.vocab
        counting = unknown_tokens is not None
        if counting:
            tokens = np.concatenate([np.ones(len(starts), np.int64), unknown_tokens])
            self.counts = np.zeros(self.total, np.int64)
        starts, pieces = np.concatenate([starts, unknown]), np.concatenate([pieces, np.full(len(unknown), vocab.unknown)])
        ends = starts + vocab.lengths[pieces]
        reach = ends - self.begins[self.unit[starts]]
        # Ends in one step are relaxed together; a stable sort of small numbers takes linear time.
        reach = reach.astype(np.uint16 if reach.max(initial=0) < 65536 else np.int64)
        order = np.argsort(reach, kind="stable") if vocab.kind == BPE else np.lexsort((starts, ends, reach))
        starts, pieces, ends, reach = starts[order], pieces[order], ends[order], reach[order]
        tokens = tokens[order] if counting else None
        cuts = np.append(np.flatnonzero(np.diff(reach, prepend=-1)), len(reach))
        last = np.full(self.total, -1)
        if vocab.kind == UNIGRAM:
            best = np.full(self.total, -np.inf, np.float32)
            best[self.begins] = 0
        first = np.zeros(self.total, bool)
        first[self.begins] = True
        for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            s, p, e = starts[lo:hi], pieces[lo:hi], ends[lo:hi]
            if vocab.kind == BPE:
                good = first[s]
                rest = np.flatnonzero(~good & (last[s] >= 0))
                good[rest] = vocab.stays_apart(last[s[rest]], p[rest])
                chosen = np.flatnonzero(good)
            else:
                score = best[s] + vocab.scores[p]
                groups = np.flatnonzero(np.diff(e, prepend=-1))
                top = np.maximum.reduceat(score, groups)
                winners = np.flatnonzero(score == np.repeat(top, np.diff(np.append(groups, len(e)))))
                chosen = winners[np.unique(e[winners], return_index=True)[1]]
                best[e[chosen]] = score[chosen]
            last[e[chosen]] = p[chosen]
            if counting:
                self.counts[e[chosen]] = self.counts[s[chosen]] + tokens[lo:hi][chosen]
        return last

    def path(self, last: np.ndarray) -> np.ndarray:
        """The places where the pieces of all paths end, in order."""
        used, at, unit = np.zeros(self.total, bool), self.ends.copy(), self.begins
        while len(at):
            used[at] = True
            at = at - self.vocab.lengths[last[at]]
            more = at > unit
            at, unit = at[more], unit[more]
        return np.flatnonzero(used)
