"""Rings of token transfers: addresses among which a token can travel in a circle.

Rings are the strongly connected components of each token's transfer graph. Every node learns the least node that
a path leads from to it, which splits the graph into parts that no component crosses. Within a part, the nodes
that also reach its least node are that node's component. They leave, and the rest goes another round.

Labels move along one edge a step, and a node also takes over the label of the node that its label names, so long
paths are covered in few steps. Steps are joins and grouped minimums, each written below the shared folder. They work
on numbers that stand for the nodes, as names are long and every step moves them several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from blockfold.operators.graph import Save, saver

ZERO_ADDRESS = "0x" + "0" * 40


def _least_sources(edges: DataFrame, save: Save) -> DataFrame:
    """Each ``node`` with ``least``, the least node from which a path leads to it, itself included."""
    labels = save(edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("least", F.col("node")))
    while True:
        arrived = edges.join(labels.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(F.min("least").alias("arrived"))
        stepped = save(labels.join(arrived, "node", "left").select("node", F.least("least", "arrived").alias("least"), F.col("least").alias("before")))
        sources = stepped.select(F.col("node").alias("source"), F.col("least").alias("further"))
        jumped = stepped.join(sources, stepped["least"] == sources["source"]).select("node", F.least("least", "further").alias("least"), "before")
        seen = Observation()
        labels = save(jumped.observe(seen, F.count_if(F.col("least") != F.col("before")).alias("changed"))).drop("before")
        if not seen.get["changed"]:
            return labels


def strong_components(edges: DataFrame) -> DataFrame:
    """Nodes on a circle of the directed ``edges`` (src, dst): ``node`` and ``ring``, its component's least node."""
    save = saver(edges)
    named = save(edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    # Written once, so each node keeps its number.
    names = save(named.select(F.explode(F.array("src", "dst")).alias("name")).distinct().withColumn("node", F.monotonically_increasing_id()))
    begins = names.select(F.col("name").alias("src"), F.col("node").alias("src_node"))
    ends = names.select(F.col("name").alias("dst"), F.col("node").alias("dst_node"))
    left = save(named.join(begins, "src").join(ends, "dst").select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst")))
    rings = left.select(F.col("src").alias("node"), F.col("src").alias("ring")).limit(0)
    while left.take(1):
        # Only edges between nodes with ways in and out can lie on a circle.
        out, into = left.select("src").distinct(), left.select("dst").distinct()
        left = save(left.join(into.withColumnRenamed("dst", "src"), "src", "left_semi").join(out.withColumnRenamed("src", "dst"), "dst", "left_semi"))
        part = _least_sources(left, save)
        begins = part.select(F.col("node").alias("src"), F.col("least").alias("part"))
        ends = part.select(F.col("node").alias("dst"), F.col("least").alias("dst_part"))
        inner = save(left.join(begins, "src").join(ends, "dst").filter(F.col("part") == F.col("dst_part")).select("src", "dst", "part"))
        # Against the edges' direction, the least source is the least node that a node reaches.
        reached = _least_sources(inner.select(F.col("dst").alias("src"), F.col("src").alias("dst")), save)
        closed = save(reached.join(part.withColumnRenamed("least", "part"), "node").filter(F.col("least") == F.col("part")).select("node", F.col("part").alias("ring")))
        rings = rings.unionByName(closed)
        left = save(inner.join(closed.select(F.col("node").alias("src")), "src", "left_anti").join(closed.select(F.col("node").alias("dst")), "dst", "left_anti").select("src", "dst"))
    members = save(rings.join(names, "node").select("name", "ring"))
    least = members.groupBy("ring").agg(F.min("name").alias("least"))
    return members.join(least, "ring").select(F.col("name").alias("node"), F.col("least").alias("ring"))


def circular_token_transfers(transfers: DataFrame) -> DataFrame:
    """One row per token and address in a ring of two or more: the ring's least address and size, and the
    address's transfers to and from others in the ring.

    Transfers to oneself, and those from or to the zero address, which create or destroy tokens, don't count.
    """
    sender, receiver = F.col("from_address"), F.col("to_address")
    apart = (sender != receiver) & (sender != ZERO_ADDRESS) & (receiver != ZERO_ADDRESS)
    nodes = [F.concat_ws("/", "token_address", end).alias(name) for end, name in ((sender, "src"), (receiver, "dst"))]
    pairs = transfers.filter(apart).groupBy(*nodes).agg(F.count(F.lit(1)).alias("n"))
    rings = strong_components(pairs)
    begins = rings.select(F.col("node").alias("src"), "ring")
    ends = rings.select(F.col("node").alias("dst"), F.col("ring").alias("dst_ring"))
    within = pairs.join(begins, "src").join(ends, "dst").filter(F.col("ring") == F.col("dst_ring"))
    none = F.lit(0).cast("long")
    both = F.array(
        F.struct(F.col("src").alias("node"), F.col("n").alias("sent"), none.alias("received")),
        F.struct(F.col("dst").alias("node"), none.alias("sent"), F.col("n").alias("received")),
    )
    members = within.select("ring", F.explode(both).alias("end")).groupBy("ring", "end.node").agg(F.sum("end.sent").alias("n_sent"), F.sum("end.received").alias("n_received"))
    sizes = rings.groupBy("ring").agg(F.count(F.lit(1)).alias("ring_size"))
    return members.join(sizes, "ring").select(
        F.substring_index("node", "/", 1).alias("token_address"),
        F.substring_index("node", "/", -1).alias("address"),
        F.substring_index("ring", "/", -1).alias("ring"),
        "ring_size",
        "n_sent",
        "n_received",
    )
