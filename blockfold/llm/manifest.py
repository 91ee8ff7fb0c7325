"""A hash tree over a document table, which proves that a row is part of it unchanged.

Each row is a leaf; the leaves of each tree value (such as a language) form one tree, and the roots of these
trees another one on top. Only every few levels of nodes are stored. To list a leaf's proof, the nodes between
two stored levels are made again from the stored ones below, a small aligned subtree at a time, and dropped
once the siblings on each way up are listed. So storage stays near that of the leaves, and no task holds more
than one small subtree.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from blockfold.llm.tables import Stage

#: Levels of nodes from one stored level to the next.
STRIDE = 6
WIDTH = 2**STRIDE

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode("ascii")).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as text after its length in bytes, or ``-`` for a null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def levels_above(nodes: Sequence[str], single: bool) -> Iterator[list[str]]:
    """The given nodes and the levels above them: up to one node, or as far as the next stored level."""
    level = list(nodes)
    yield level
    for _ in range(STRIDE):
        if single and len(level) == 1:
            break
        level = [digest("".join(level[at : at + 2])) for at in range(0, len(level), 2)]
        yield level


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """What stands beside the way up from node ``at``: ``L`` or ``R`` and the sibling's digest, or nothing."""
    way = []
    for level in levels[:-1]:
        beside = at ^ 1
        way.append(("LR"[beside > at] + level[beside]) if beside < len(level) else "")
        at //= 2
    return way


def fold(leaf: str, proof: Sequence[str]) -> str:
    """The root that a leaf and its proof lead to."""
    node = leaf
    for step in proof:
        node = digest(step[1:] + node if step[:1] == "L" else node + step[1:])
    return node


def _numbered(stage: Stage, rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at`` (the row's place in its tree by ``order``) and ``size`` (the tree's rows).

    Rows are sorted over all tasks, so that a tree may hold any share of them.
    """
    spread = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    sorted_rows = stage.save(spread.withColumn("part", F.spark_partition_id()).withColumn("turn", F.monotonically_increasing_id()))
    parts = sorted_rows.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("turn").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("tree", "part", (earlier - F.col("first")).alias("offset"), F.sum("n").over(tree).alias("size"))
    placed = sorted_rows.join(offsets, ["tree", "part"]).withColumn("at", F.col("turn") + F.col("offset"))
    return stage.save(placed.drop("part", "turn", "offset"))


def _blocks(nodes: DataFrame, *extra: str) -> DataFrame:
    """The nodes below each node of the next stored level, in order."""
    block = F.expr(f"at div {WIDTH}").alias("block")
    return nodes.groupBy("tree", block, "size").agg(F.sort_array(F.collect_list(F.struct("at", "node", *extra))).alias("nodes"))


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[list[str]]]]:
    """Each block of nodes with all levels of its subtree."""
    for batch in batches:
        for start in range(0, batch.num_rows, 50):
            for row in batch.slice(start, 50).to_pylist():
                yield row, list(levels_above([n["node"] for n in row["nodes"]], row["size"] <= WIDTH))


def _written(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(itertools.islice(rows, 3000)):
        yield pa.RecordBatch.from_pylist(part, schema)


NODES = pa.schema([("tree", pa.string()), ("at", pa.int64()), ("size", pa.int64()), ("node", pa.string())])
WAYS = pa.schema([("tree", pa.string()), ("at", pa.int64()), ("above", pa.list_(pa.string())), ("subroot", pa.string()), ("root", pa.string())])
PROOFS = pa.schema(
    [("doc_id", pa.int64()), ("leaf", pa.string()), ("subroot", pa.string()), ("root", pa.string()), ("proof", pa.list_(pa.string())), ("folded_root", pa.string())]
)


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node on top of each block."""
    return _written(
        ({"tree": row["tree"], "at": row["block"], "size": -(-row["size"] // WIDTH), "node": levels[-1][0]} for row, levels in _subtrees(batches)), NODES
    )


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node of a block what stands beside its way to the root."""
    return _written(
        (
            {"tree": row["tree"], "at": n["at"], "above": siblings(levels, place) + row["above"], "subroot": row["subroot"], "root": row["root"]}
            for row, levels in _subtrees(batches)
            for place, n in enumerate(row["nodes"])
        ),
        WAYS,
    )


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each leaf of a block its proof, and the root to which that leads from the shown digest."""

    def rows() -> Iterator[dict]:
        for row, levels in _subtrees(batches):
            for place, n in enumerate(row["nodes"]):
                proof = siblings(levels, place) + row["above"]
                found = {"doc_id": n["doc_id"], "leaf": n["node"], "subroot": row["subroot"], "root": row["root"]}
                yield found | {"proof": proof, "folded_root": fold(n["shown"], proof)}

    return _written(rows(), PROOFS)


def _stored_levels(stage: Stage, leaves: DataFrame) -> list[DataFrame]:
    """The leaves and the stored levels above them, up to the one that holds each tree's root alone."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels = [leaves]
    while len(levels) == 1 or largest > 1:
        levels.append(stage.save(_blocks(levels[-1]).mapInArrow(_tops, from_arrow_schema(NODES))))
        largest = -(-largest // WIDTH)
    return levels


def _opened(nodes: DataFrame, ways: DataFrame, *extra: str) -> DataFrame:
    """Blocks of nodes with the way to the root of the stored node above each block."""
    return _blocks(nodes, *extra).join(ways.withColumnRenamed("at", "block"), ["tree", "block"])


def _descended(stage: Stage, levels: list[DataFrame], ways: DataFrame) -> DataFrame:
    """The ways of the lowest of these levels' nodes, given those of the stored nodes above the highest."""
    for nodes in reversed(levels):
        ways = stage.save(_opened(nodes, ways).mapInArrow(_ways, from_arrow_schema(WAYS)))
    return ways


def audit(docs: DataFrame, columns: Sequence[str] = COLUMNS, tree_col: str = "lang", id_col: str = "doc_id", shown: Column | None = None) -> DataFrame:
    """One row per document: doc_id, leaf, subroot, root, proof, folded_root, verified.

    The leaf is the digest of ``columns``. Leaves with the same ``tree_col`` form a tree by id, whose root is
    ``subroot``; the subroots by tree value, nulls first, form the tree of ``root``. ``proof`` lists what stands
    beside the way from leaf to root: ``L`` or ``R`` for its side and its digest, or an empty text where a node
    has no sibling. ``shown`` is the digest of the row as someone shows it, by default the leaf itself;
    ``folded_root`` is what it leads to, and ``verified`` says whether that is the root.

    Rows without an id come first; rows that share one are ordered by digest, each staying a leaf of its own. An
    empty table gives an empty result. Columns that are not named take no part.
    """
    stage = Stage(docs.sparkSession, "manifest")
    leaf = leaf_digest(*[F.col(c) for c in columns])
    # The prefix keeps an empty tree value apart from a null, which comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    rows = docs.select(tree.alias("tree"), F.col(id_col).cast("long").alias("doc_id"), leaf.alias("node"), (leaf if shown is None else shown).alias("shown"))
    levels = _stored_levels(stage, _numbered(stage, stage.save(rows), ["doc_id", "node"]))

    # The roots of the trees are the leaves of the tree on top.
    subroots = _numbered(stage, levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), ["name"])
    top = _stored_levels(stage, subroots)
    start = top[-1].select("tree", "at", F.array().cast("array<string>").alias("above"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    ways = _descended(stage, top[:-1], start).select("at", "above", "root").join(subroots.select("at", "name", "node"), "at")
    ways = ways.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "above", F.col("node").alias("subroot"), "root")

    proofs = _opened(levels[0], _descended(stage, levels[1:-1], ways), "doc_id", "shown").mapInArrow(_proofs, from_arrow_schema(PROOFS))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def audit_report(audited: DataFrame) -> DataFrame:
    """The audit with one digest for each proof in place of its siblings."""
    beside = F.array_join(F.transform("proof", lambda step: F.substring(step, 2, 64)), "")
    return audited.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root", "verified")
