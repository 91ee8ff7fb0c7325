"""Connected components of the undirected token-transfer graph.

Addresses are vertices and each transfer with both ends known is an undirected edge. Every
vertex is labelled with the smallest address (string order) of its component.

The algorithm is the alternating large-star / small-star iteration of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Edges are kept canonical as
``(a, b)`` with ``a < b``:

- large-star: each edge ``(a, b)`` becomes ``(m(a), b)``, where ``m(a)`` is the smallest of ``a``
  and all its neighbours;
- small-star: with ``s(b)`` the smallest neighbour of ``b`` below it, each edge ``(a, b)`` becomes
  ``(s(b), a)`` (unless equal) and ``(s(b), b)``.

Both steps are a grouped minimum (partially aggregated, so a hub address with a large share of
all edges does not land in one task) and a join back to the edges. As components converge, nearly
all edges share one centre. The minimum is therefore written before the join: both sides are then
plain shuffles, and adaptive execution splits the centre's partition. The iteration converges to
stars centred on each component's smallest vertex in O(log^2 n) rounds. Each step's edges are
written below the shared checkpoint folder, which bounds lineage and lets a lost executor recompute
only the current step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from blockfold.session import run_dir

MAX_ROUNDS = 200

Save = Callable[[DataFrame], DataFrame]


def saver(df: DataFrame) -> Save:
    """Writes each table it is given below a new folder of the shared one, and reads it back."""
    spark = df.sparkSession
    folder, count = run_dir(spark, "components"), iter(range(1_000_000))

    def save(table: DataFrame) -> DataFrame:
        path = f"{folder}/{next(count):04d}"
        table.write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    return save


def _canonical(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )


def _large_star(e: DataFrame, save: Save) -> DataFrame:
    both = e.select(F.col("a").alias("x"), F.col("b").alias("y")).unionByName(
        e.select(F.col("b").alias("x"), F.col("a").alias("y"))
    )
    smallest = save(both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m")))
    # The join's result is written before duplicates go, as an aggregate above it would keep its skew.
    return save(e.join(smallest, e["a"] == smallest["x"]).select(F.col("m").alias("a"), "b")).distinct()


def _small_star(e: DataFrame, save: Save) -> DataFrame:
    smallest_below = save(e.groupBy("b").agg(F.min("a").alias("s")))
    moved = save(
        e.join(smallest_below, "b").filter(F.col("a") != F.col("s")).select(F.col("s").alias("a"), F.col("a").alias("b"))
    )
    return moved.unionByName(smallest_below.select(F.col("s").alias("a"), "b")).distinct()


def _signed(e: DataFrame, save: Save) -> tuple[DataFrame, tuple]:
    """The edges, written, and their order-free fingerprint: size, XOR and bounded sum of row hashes."""
    seen = Observation()
    saved = save(
        e.observe(
            seen,
            F.count(F.lit(1)).alias("n"),
            F.bit_xor(F.xxhash64("a", "b")).alias("x"),
            F.sum(F.pmod(F.xxhash64("b", "a"), F.lit(2147483647))).alias("s"),
        )
    )
    return saved, tuple(seen.get[k] for k in ("n", "x", "s"))


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Label each vertex (column ``id``) with the smallest vertex of its component.

    ``edges`` has columns ``src`` and ``dst``; direction, repeats and self-loops do not matter.
    """
    save = saver(edges)
    e, signature = _signed(_canonical(edges), save)
    for _ in range(max_rounds):
        if not signature[0]:
            break
        before = signature
        e, signature = _signed(_small_star(save(_large_star(e, save)), save), save)
        if signature == before:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    centers = e.groupBy("b").agg(F.min("a").alias("component"))
    ids = vertices.select("id").filter(F.col("id").isNotNull()).distinct()
    return ids.join(centers, ids["id"] == centers["b"], "left").select(
        F.col("id"), F.coalesce("component", "id").alias("component")
    )


def transfer_graph_components(decoded: DataFrame) -> DataFrame:
    """Components of addresses connected through token transfers: (address, component)."""
    ends = decoded.select("from_address", "to_address")
    vertices = ends.select(F.col("from_address").alias("id")).unionByName(ends.select(F.col("to_address").alias("id")))
    edges = ends.select(F.col("from_address").alias("src"), F.col("to_address").alias("dst"))
    return connected_components(vertices, edges).select(F.col("id").alias("address"), "component")
