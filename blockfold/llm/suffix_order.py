"""Suffix arrays in linear time, by grouping suffixes on their Lyndon prefixes.

The Lyndon prefix of a suffix ends where the next smaller suffix starts. Groups of suffixes with equal
prefixes are taken from the greatest down. A member's previous smaller suffix has a prefix that goes on
with the member's own, so it moves up within its group; once a group's turn comes it is final. What
follows a suffix's Lyndon prefix is itself a suffix, so reading the finished order from the left gives
each group its members in order, with no renaming and no recursion.
"""

from __future__ import annotations

from collections.abc import Sequence

_OPEN = -2


def suffix_array(text: Sequence[int], symbols: int = 256) -> list[int]:
    """Start positions of all suffixes of ``text``, whose symbols are below ``symbols``, in ascending order."""
    n = len(text)
    before = [_OPEN] * n  # the previous smaller suffix, once known; -1 for none
    members: list[list[int]] = [[] for _ in range(symbols)]
    for at, symbol in enumerate(text):
        members[symbol].append(at)
    group = list(text)
    below, above = list(range(-1, symbols - 1)), [*range(1, symbols), -1]
    start = [0] * symbols
    top, g = n, symbols - 1
    while g >= 0:
        own = [s for s in members[g] if group[s] == g] if members[g] else ()
        if own:
            top -= len(own)
            start[g] = top
            # Positions to the left that are at least as great have their pointers already.
            last, count, moved = -1, 0, {}
            for s in own:
                p = s - 1
                while p >= 0 and before[p] != _OPEN:
                    p = before[p]
                before[s] = p
                if p == last:
                    count += 1
                else:
                    if last >= 0:
                        moved.setdefault((group[last], count), []).append(last)
                    last, count = p, 1
            if last >= 0:
                moved.setdefault((group[last], count), []).append(last)
            # Of one group, those followed by more copies of this prefix are greater.
            for old, copies in sorted(moved, reverse=True) if len(moved) > 1 else moved:
                new, up = len(members), above[old]
                members.append(moved[old, copies])
                for s in members[new]:
                    group[s] = new
                start.append(0)
                below.append(old)
                above.append(up)
                above[old] = new
                if up >= 0:
                    below[up] = new
        g = below[g]
    order, placed = [0] * n, bytearray(n)
    for i in range(-1, n):
        s = (order[i] if i >= 0 else n) - 1
        while s >= 0 and not placed[s]:
            placed[s] = 1
            order[start[group[s]]] = s
            start[group[s]] += 1
            s = before[s]
    return order
