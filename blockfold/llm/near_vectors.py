"""Near-duplicate vectors: random-hyperplane signs in several tables, exact cosine, components.

Equal vectors form one class, so a vector repeated by a third of all rows counts as one. In each table
a class falls into the bucket of its signs against random hyperplanes. Pairs within a bucket are
compared by exact cosine in blocks of bounded size: a bucket of any size is dealt over as many tasks
as it has pairs of blocks. A pair that shares buckets in several tables is counted in the first one.
A block gives for each vector how many others it links with and one link of each local component, so
the output stays linear in the rows.

The number of bits follows the number of classes, which keeps buckets near ``BUCKET`` rows, and the
number of tables follows from it: a pair at the threshold shares a bucket in some table with
probability ``RECALL`` or more, and a closer pair is found more surely.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfold.llm.tables import Stage, read_table
from blockfold.operators.graph import connected_components

THRESHOLD = 0.9
RECALL = 0.9999
BUCKET = 256
BLOCK = 2048


def plan_tables(n: int, threshold: float = THRESHOLD, recall: float = RECALL) -> tuple[int, int]:
    """Bits of a signature and number of tables for ``n`` vectors."""
    bits = max(4, round(math.log2(max(n, 1) / BUCKET))) if n > BUCKET else 1
    same_side = 1 - math.acos(threshold) / math.pi
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same_side**bits))


def _signer(planes: np.ndarray, bits: int) -> Callable:
    """Bucket numbers of unit vectors in all tables."""
    weights = 1 << np.arange(bits)

    def signs(vectors: np.ndarray) -> np.ndarray:
        sides = vectors @ planes.T > 0
        return sides.reshape(len(vectors), -1, bits) @ weights

    return signs


def _compare(threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links between the rows of one pair of blocks: for each class its links, and a link of each local component."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        table, first, second = (int(rows[c].iloc[0]) for c in ("table", "first", "second"))
        a = rows[rows["block"] == first]
        b = a if first == second else rows[rows["block"] == second]
        out = []
        if len(a) and len(b):
            x, y = (np.stack([np.frombuffer(v) for v in part["unit"]]) for part in (a, b))
            buckets_a, buckets_b = (np.stack([np.frombuffer(v, np.int64) for v in part["buckets"]]) for part in (a, b))
            i, j = np.nonzero(x @ y.T >= threshold)
            keep = i < j if first == second else np.ones(len(i), bool)
            i, j = i[keep], j[keep]
            new = ~(buckets_a[i, :table] == buckets_b[j, :table]).any(axis=1)
            i, j = i[new], j[new]
            ids_a, ids_b = a["class"].to_numpy(), b["class"].to_numpy()
            ends = np.concatenate([ids_a[i], ids_b[j]])
            counts = np.concatenate([b["copies"].to_numpy()[j], a["copies"].to_numpy()[i]])
            ids, at = np.unique(ends, return_inverse=True)
            if len(ids):
                links = np.bincount(at, counts, len(ids)).astype(np.int64)
                out = [(int(c), int(n), int(r)) for c, n, r in zip(ids, links, ids[_roots(at[: len(i)], at[len(i) :], len(ids))], strict=True)]
        return pd.DataFrame(out, columns=["class", "links", "root"]).astype("int64")

    return run


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest vertex of each vertex's component, for links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_duplicate_vectors(
    rows: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL, seed: int = 29, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors link when their cosine in double precision is at least ``threshold``. n_links counts the
    other vectors linked directly, component_id is the smallest id reachable by links, and a vector
    is kept when that is its own. Vectors that are null, empty, zero or hold a null or non-finite
    component link with nothing; nor do vectors of different lengths. An empty table gives an empty
    result. Ids must be distinct and not null; other columns are ignored.
    """
    spark = rows.sparkSession
    stage = Stage(spark, "near-vectors")
    vectors = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists("v", lambda x: x != 0)
    usable = vectors.filter(finite).withColumn("v", F.transform("v", lambda x: x + F.lit(0.0)))  # -0.0 becomes 0.0
    classes = stage.save(usable.groupBy("v").agg(F.min("vec_id").alias("class"), F.count(F.lit(1)).alias("copies")))
    links = spark.createDataFrame([], "class long, links long, root long")
    for length, n in sorted((r["n"], r["rows"]) for r in classes.groupBy(F.size("v").alias("n")).agg(F.count(F.lit(1)).alias("rows")).collect()):
        links = links.unionByName(_linked(stage, classes.filter(F.size("v") == length), length, n, threshold, recall, seed))
    edges = stage.save(links)
    components = stage.save(
        connected_components(classes.select(F.col("class").alias("id")), edges.select(F.col("class").alias("src"), F.col("root").alias("dst")))
    )
    totals = edges.groupBy("class").agg(F.sum("links").alias("links"))
    found = stage.save(
        classes.join(components, classes["class"] == components["id"]).join(totals, "class", "left")
        .select("v", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    placed = usable.join(found, "v").select("vec_id", "component", "n_links")
    return (
        vectors.select("vec_id").join(placed, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _linked(stage: Stage, classes: DataFrame, length: int, n: int, threshold: float, recall: float, seed: int) -> DataFrame:
    """Links among classes of vectors of one length: class, number of vectors linked, a linked class."""
    bits, tables = plan_tables(n, threshold, recall)
    signs = _signer(np.random.default_rng(seed).normal(size=(bits * tables, length)), bits)

    def sign(batches):
        for batch in batches:
            v = np.stack(batch["v"].to_list()).astype(np.float64)
            v /= np.abs(v).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
            unit = v / np.sqrt((v * v).sum(axis=1, keepdims=True))
            yield pd.DataFrame(
                {"class": batch["class"], "copies": batch["copies"], "unit": [u.tobytes() for u in unit], "buckets": [b.astype(np.int64).tobytes() for b in signs(unit)], "numbers": list(signs(unit))}
            )

    signed = stage.save(classes.mapInPandas(sign, "class long, copies long, unit binary, buckets binary, numbers array<long>"))
    placed = signed.select("class", F.posexplode("numbers").alias("table", "bucket"))
    sizes = stage.save(placed.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    # A bucket of n rows has ceil(n / BLOCK) blocks; each pair of blocks is one task's work.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (
        signed.select("class", "copies", "unit", "buckets", F.posexplode("numbers").alias("table", "bucket"))
        .join(sizes, ["table", "bucket"])
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
    )
    return dealt.groupBy("table", "bucket", "first", "second").applyInPandas(_compare(threshold), "class long, links long, root long")


def near_duplicate_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Group near copies among all vectors below ``root``."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
