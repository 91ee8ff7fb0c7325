"""Comparing the blocks of a long list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from blockfold.llm import ngram_join


def test_blocks_give_the_pairs_that_the_suffix_filter_keeps():
    random = np.random.default_rng(5)
    base = np.unique(random.integers(0, 2**64, 300, np.uint64))
    # Sets of very different sizes, so that their spreads differ in length.
    sets = [random.choice(base, int(size), replace=False) for size in random.integers(40, 300, 60)]
    spreads = [ngram_join.spread(np.sort(s)) for s in sets]
    component, block = random.integers(0, 4, 60), random.integers(0, 2, 60)
    for first, second in ((0, 0), (0, 1)):
        inside = [k for k in range(60) if block[k] in (first, second)]
        rows = pa.table(
            {
                "set_id": pa.array(inside, pa.int64()),
                "size": pa.array([len(sets[k]) for k in inside], pa.int32()),
                "component": component[inside],
                "outside": component[inside] != 0,
                "spread": [spreads[k] for k in inside],
                "block": pa.array(block[inside], pa.int32()),
                "first": pa.array([first] * len(inside), pa.int32()),
                "second": pa.array([second] * len(inside), pa.int32()),
            }
        )
        want = {
            (a, b)
            for a in inside
            for b in inside
            if a < b and component[a] != component[b] and {block[a], block[b]} == {first, second}
            and 175 * ngram_join.most_common(spreads[a], len(sets[a]), spreads[b], len(sets[b])) >= 75 * (len(sets[a]) + len(sets[b]))
        }
        got = ngram_join._compare_blocks(75)(rows)
        assert want and set(zip(got["a"].to_pylist(), got["b"].to_pylist(), strict=True)) == want
