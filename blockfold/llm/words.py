"""Hashing the words of many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

PART = 1 << 20
_LOWER = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_ODD = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(_ODD)
    return h ^ (h >> np.uint64(32))


def _parts(text: bytes) -> Iterator[bytes]:
    """The text cut at white space into parts of about ``PART`` bytes; a longer word stays whole."""
    start = 0
    while len(text) - start > PART:
        cut = text.find(b" ", start + PART)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


class WordHasher:
    """64-bit hashes of words: runs of anything but space and tab to carriage return, A-Z lowered.

    Another ``table`` may map more bytes to spaces. With ``stem``, hashes have a second column for the
    word's first so many bytes.
    """

    def __init__(self, table: bytes = _LOWER, stem: int = 0) -> None:
        self.table, self.stem = table, stem
        self.up = self.down = np.ones(1, np.uint64)

    def _hash(self, body: bytes) -> tuple[np.ndarray, np.ndarray]:
        b = np.frombuffer(body, np.uint8)
        if len(b) >= len(self.up):
            self.up = _powers(_ODD, len(b) + 1)
            self.down = _powers(pow(_ODD, -1, 2**64), len(b) + 1)
        inside = np.zeros(len(b) + 2, np.int8)
        inside[1:-1] = b != 32
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(b) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[b] * self.up[: len(b)], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * self.down[starts])
        if self.stem:
            stems = mixed((sums[np.minimum(starts + self.stem, ends)] - sums[starts]) * self.down[starts] + np.uint64(1))
            hashes = np.stack([hashes, stems], axis=1)
        return hashes, starts

    def __call__(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All words' hashes in order, and how many words each text has."""
        counts, hashes = np.zeros(len(texts), np.int64), [np.zeros((0, 2) if self.stem else 0, np.uint64)]
        group: list[bytes] = []
        owners: list[int] = []
        size = 0

        def flush() -> None:
            nonlocal size
            if group:
                found, starts = self._hash(b" ".join(group))
                begins = np.cumsum([0, *(len(x) + 1 for x in group[:-1])])
                per_part = np.diff(np.append(np.searchsorted(starts, begins), len(starts)))
                np.add.at(counts, owners, per_part)
                hashes.append(found)
            group.clear()
            owners.clear()
            size = 0

        for i, text in enumerate(texts):
            if text:
                for part in _parts(text.encode("utf-8", "surrogatepass").translate(self.table)):
                    group.append(part)
                    owners.append(i)
                    size += len(part)
                    if size >= PART:
                        flush()
        flush()
        return np.concatenate(hashes), counts
