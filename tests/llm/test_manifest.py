"""The manifest against trees built whole in memory, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools

from pyspark.sql import functions as F

from blockfold.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string"


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each node the siblings on its way there."""
    ways: list[list[str]] = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at in range(0, len(nodes) - 1, 2):
            for a, b in ((at, at + 1), (at + 1, at)):
                for i in under[a]:
                    ways[i].append(nodes[b])
        nodes = [_sha("".join(nodes[at : at + 2])) for at in range(0, len(nodes), 2)]
        under = [sum(under[at : at + 2], []) for at in range(0, len(under), 2)]
    return nodes[0], ways


def _expected(rows: list[tuple]) -> dict:
    groups = {lang: sorted(g) for lang, g in itertools.groupby(sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0])), lambda r: r[2])}
    trees = {lang: _tree([_leaf(r) for r in g]) for lang, g in groups.items()}
    root, tops = _tree([r for r, _ in trees.values()])
    return {
        row[0]: (_leaf(row), trees[lang][0], root, _sha("".join(way + top)))
        for (lang, g), top in zip(groups.items(), tops, strict=True)
        for row, way in zip(g, trees[lang][1], strict=True)
    }


def _rows(sizes: dict) -> list[tuple]:
    ids = itertools.count(5, 3)
    return [(next(ids), None if i % 5 == 0 else f"s{i % 3}", lang, None if i % 4 == 0 else i, [None, "", "é\U0001f600", "x\x00\n" * i][i % 4]) for lang, n in sizes.items() for i in range(n)]


def test_manifest_equals_whole_trees(spark):
    rows = _rows({None: 1, "": 3, "de": 64, "en": 4200, "fr": 65, "é": 129, "z": 2})
    # Extra columns may have the names that the manifest uses for its own.
    docs = spark.createDataFrame(rows, DOCS).withColumns({"tree": F.lit(1), "at": F.lit("x"), "node": F.lit(2)}).repartition(7)
    changed = F.when(F.col("doc_id") % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    shown = manifest.leaf_digest(*[changed if c == "n_chars" else F.col(c) for c in manifest.COLUMNS])
    got = manifest.audit_report(manifest.audit(docs, shown=shown)).collect()
    want = _expected(rows)
    assert len(got) == len(rows)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == want
    altered = {r[0] for r in rows if r[0] % 7 == 0 and r[3] is not None}
    assert {r.doc_id for r in got if not r.verified} == altered
    assert all(r.verified == (r.folded_root == r.root) for r in got)


def test_manifest_of_many_small_trees_and_repeated_rows(spark):
    rows = _rows({f"l{i:03d}": 1 for i in range(70)})
    got = manifest.audit_report(manifest.audit(spark.createDataFrame(rows, DOCS))).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == _expected(rows)
    odd = [(1, "a", "en", 1, "x"), (1, "a", "en", 1, "x"), (None, None, None, None, None)]
    got = manifest.audit(spark.createDataFrame(odd, DOCS)).collect()
    assert len(got) == 3 and all(r.verified for r in got)


def test_manifest_of_an_empty_table(spark):
    assert manifest.audit(spark.createDataFrame([], DOCS)).collect() == []
