"""Grammars of texts by recompression, which tell how far two places of a text agree.

Two steps alternate. Block compression replaces each stretch of one symbol by a symbol of its own. Pair
compression then deals the symbols to two sides and replaces each pair of a left and a right symbol. Equal
stretches of text are cut alike but for their edges, as each cut depends on neighbouring symbols only. So two
places are compared by climbing over equal symbols, one move a level, and by going down again at the first
difference. All comparisons of a call run side by side in numpy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

#: Compression stops once no text has more symbols than this; the last few are compared one by one.
FEW = 8
MIX = np.uint64(0x9E3779B97F4A7C15)


class Level:
    """One sequence of symbols: their widths in words, and how the next level groups them."""

    def __init__(self, symbols: np.ndarray, widths: np.ndarray) -> None:
        self.symbols, self.widths = symbols, widths
        self.first: np.ndarray | None = None  # where each symbol of the next level begins here, and the end
        self.parent: np.ndarray | None = None  # the symbol of the next level that holds each one
        self.blocks = False  # whether the next level joins equal neighbours

    def group(self, first: np.ndarray, symbols: np.ndarray, blocks: bool) -> Level:
        """The next level, in which a symbol begins at each place of ``first``."""
        n = len(self.symbols)
        starts = np.zeros(n, np.int64)
        starts[first[1:]] = 1
        self.parent = np.cumsum(starts)
        self.first = np.append(first, n)
        self.blocks = blocks
        return Level(symbols, np.add.reduceat(self.widths, first))

    def left(self, at: np.ndarray, step: int) -> np.ndarray:
        """Symbols from ``at`` to the edge of its group, itself included, in the direction of ``step``."""
        group = self.parent[at]
        return self.first[group + 1] - at if step > 0 else at - self.first[group] + 1


class WordGrammar:
    """The grammar of several texts, given as word numbers with a negative number of its own around each text."""

    def __init__(self, symbols: np.ndarray) -> None:
        level = Level(symbols, np.ones(len(symbols), np.int64))
        self.levels = [level]
        named = int(symbols.max(initial=0)) + 1
        turn = np.uint64(0)
        while np.diff(np.flatnonzero(level.symbols < 0)).max(initial=0) > FEW:
            for compress in (self._blocks, self._pairs):
                turn += np.uint64(1)
                found = compress(level, named, turn)
                if found is not None:
                    level, named = found
                    self.levels.append(level)

    @staticmethod
    def _blocks(level: Level, named: int, turn: np.uint64) -> tuple[Level, int] | None:
        symbols = level.symbols
        first = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        if len(first) == len(symbols):
            return None
        sizes = np.diff(np.append(first, len(symbols)))
        new = symbols[first]
        long = np.flatnonzero(sizes > 1)
        codes, names = pd.factorize(new[long] * (int(sizes.max()) + 1) + sizes[long])
        new[long] = named + codes
        return level.group(first, new, True), named + len(names)

    @staticmethod
    def _pairs(level: Level, named: int, turn: np.uint64) -> tuple[Level, int] | None:
        symbols = level.symbols
        side = ((symbols.astype(np.uint64) + turn) * MIX) >> np.uint64(63)
        words = (symbols[1:] >= 0) & (symbols[:-1] >= 0)
        rising, falling = (words & (side[:-1] == a) & (side[1:] == 1 - a) for a in (0, 1))
        joined = np.flatnonzero(rising if rising.sum() >= falling.sum() else falling)
        if not len(joined):
            return None
        codes, names = pd.factorize(symbols[joined] * named + symbols[joined + 1])
        starts = np.ones(len(symbols), bool)
        starts[joined + 1] = False
        new = symbols.copy()
        new[joined] = named + codes
        return level.group(np.flatnonzero(starts), new[starts], False), named + len(names)

    def agree(self, x: np.ndarray, y: np.ndarray, step: int) -> np.ndarray:
        """How many words agree from places ``x`` and ``y`` on (``step`` 1) or back (-1), themselves included.

        Each pair of places must differ and lie in one text or on the marks around it.
        """
        total = np.zeros(len(x), np.int64)
        pairs = np.arange(len(x))
        waiting = []  # for each level the pairs that differ there, to be taken down again
        for level in self.levels:
            same = level.symbols[x] == level.symbols[y]
            if level.parent is None:
                while same.any():
                    total[pairs[same]] += level.widths[x[same]]
                    x, y = x + step * same, y + step * same
                    same = level.symbols[x] == level.symbols[y]
                waiting.append([(pairs, x, y)])
                break
            waiting.append([(pairs[~same], x[~same], y[~same])])
            pairs, x, y = pairs[same], x[same], y[same]
            inside = ~self._at_edge(level, x, y, step)
            self._move(level, total, pairs, x, y, inside, step)
            up = ~inside | self._at_edge(level, x, y, step)
            waiting[-1].append((pairs[~up], x[~up], y[~up]))
            pairs, x, y = pairs[up], level.parent[x[up]], level.parent[y[up]]
            if not len(pairs):
                break
        return self._down(total, waiting, step)

    @staticmethod
    def _at_edge(level: Level, x: np.ndarray, y: np.ndarray, step: int) -> np.ndarray:
        """Whether both places are the first of their groups, seen in the direction of ``step``."""
        return (level.left(x, -step) == 1) & (level.left(y, -step) == 1)

    @staticmethod
    def _move(level: Level, total: np.ndarray, pairs: np.ndarray, x: np.ndarray, y: np.ndarray, which: np.ndarray, step: int) -> None:
        """Pass equal symbols: what both blocks have left of them, or one where pairs are joined."""
        a, b = x[which], y[which]
        count = np.minimum(level.left(a, step), level.left(b, step)) if level.blocks else 1
        total[pairs[which]] += count * level.widths[a]
        x[which] = a + step * count
        y[which] = b + step * count

    def _down(self, total: np.ndarray, waiting: list[list[tuple]], step: int) -> np.ndarray:
        """Follow differing symbols to the words at which they begin to differ."""
        pairs = x = y = np.empty(0, np.int64)
        for number in range(len(waiting) - 1, 0, -1):
            pairs, x, y = (np.concatenate(column) for column in zip((pairs, x, y), *waiting[number], strict=True))
            below = self.levels[number - 1]
            x, y = (below.first[at] if step > 0 else below.first[at + 1] - 1 for at in (x, y))
            self._move(below, total, pairs, x, y, below.symbols[x] == below.symbols[y], step)
        return total
