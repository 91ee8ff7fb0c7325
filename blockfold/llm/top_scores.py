"""The best partners of query vectors by inner product, exactly, with a threshold that holds for all tasks.

A vector's components are dealt to a few slices, and a score is the sum of the slices' scores. Three phases
find the best k of each query among all vectors:

1. Each block of vectors lists the best of each slice and adds up their full scores. The k-th best over all
   blocks is a safe cutoff: no worse score can be among the best k.
2. The cutoff goes to all blocks with the query. A vector that reaches it must reach an even share of it in
   one slice at least, so each block collects the entries that do.
3. The remaining slices are added for these entries alone, and those at or above the cutoff are ranked.

Each task compares one block of queries with one block of vectors, and hands on at most k rows a query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockfold.llm.tables import Stage, read_table

SLICES = 2
#: Vectors and queries of a block. Scores of a few hundred queries with a block are held at a time.
BLOCK = 8192
AT_ONCE = 512
SCORE_LIMIT = 2.0**63


def slice_scores(queries: np.ndarray, vectors: np.ndarray, slices: int) -> np.ndarray:
    """Scores by slice, query and vector, for whole numbers, exactly.

    Sums below 2^53 are exact in doubles, which multiply faster than whole numbers.
    """
    width = vectors.shape[1]
    top = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * width
    if top >= 2.0**53:
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
    return np.stack([queries[:, at::slices] @ vectors[:, at::slices].T for at in range(slices)])


def listed_scores(ids: np.ndarray, scores: np.ndarray, own: np.ndarray, k: int) -> pd.DataFrame:
    """Phase 1: for each query the full scores of the best vectors of each slice, k at most."""
    total = scores.sum(axis=0)
    listed = np.zeros(total.shape, bool)
    others = np.where(own, -np.inf, scores) if len(ids) > k + 1 else None
    for part in others if others is not None else ():
        np.put_along_axis(listed, np.argpartition(part, len(ids) - k, axis=1)[:, len(ids) - k :], True, axis=1)
    query, vector = np.nonzero((listed if others is not None else True) & ~own)
    return _best(query, ids[vector], total[query, vector], k)


def entries_above(ids: np.ndarray, scores: np.ndarray, own: np.ndarray, cutoffs: np.ndarray, k: int) -> pd.DataFrame:
    """Phases 2 and 3: entries with a slice at or above an even share of the cutoff, resolved and ranked."""
    share = cutoffs[:, None] // len(scores)
    query, vector = np.nonzero((scores >= share).any(axis=0) & ~own)
    total = scores[:, query, vector].sum(axis=0)
    enough = total >= cutoffs[query]
    return _best(query[enough], ids[vector[enough]], total[enough], k)


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> pd.DataFrame:
    """The k best entries of each query; of equal scores the smaller ids."""
    scores = scores.astype(np.int64)
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return pd.DataFrame({"query": query, "vec_id": ids, "score": scores})[rank < k]


def _matrix(packed: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(packed), width))
    for row, data in zip(out, packed, strict=True):
        found = np.frombuffer(data)
        row[: len(found)] = found
    return out


def _compared(k: int, slices: int, with_cutoff: bool) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(vectors):
            width = max(len(data) for column in (queries["q"], vectors["v"]) for data in column) // 8
            ids, theirs = vectors["vec_id"].to_numpy(), _matrix(vectors["v"], width)
            for at in range(0, len(queries), AT_ONCE):
                part = queries.iloc[at : at + AT_ONCE]
                own = part["query_id"].to_numpy()[:, None] == ids
                scores = slice_scores(_matrix(part["q"], width), theirs, slices)
                best = entries_above(ids, scores, own, part["cutoff"].to_numpy(), k) if with_cutoff else listed_scores(ids, scores, own, k)
                found.append(best.assign(query_id=part["query_id"].to_numpy()[best["query"]]).drop(columns="query"))
        return pd.concat(found)[["query_id", "vec_id", "score"]]

    return run


def _packed(scale: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Vectors of whole numbers as bytes. Those whose scores might not fit in 64 bits are left out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            with np.errstate(over="ignore"):
                whole = [np.floor(np.asarray(v, np.float64) * scale) for v in batch["v"]]
                fits = np.array([v @ v < SCORE_LIMIT for v in whole], bool)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "v": [v.tobytes() for v in whole]})[fits]

    return run


def best_partners(
    rows: DataFrame, is_query: Column, k: int = 20, scale: float = 64, slices: int = SLICES, block: int = BLOCK, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` best scores of each query with all other vectors: query_id, rank (from 1), vec_id, score.

    Each component counts as ``floor(scale * x)``; the score is the inner product of these whole numbers. Of
    equal scores the smaller id comes first. ``is_query`` is a condition on ``vec_id``. A query with fewer
    than ``k`` partners has all of them.

    Vectors that are null or hold a null or non-finite component take no part, nor do rows without an id and
    vectors so long that a score might exceed 64 bits. Rows that share an id count as one vector, the least.
    A shorter vector counts as one that ends in zeros. An empty table gives an empty result; other columns
    are ignored.
    """
    stage = Stage(rows.sparkSession, "best-partners")
    vectors = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    packed = stage.save(usable.groupBy("vec_id").agg(F.min("v").alias("v")).mapInPandas(_packed(scale), "vec_id long, v binary"))
    n, n_queries = packed.agg(F.count(F.lit(1)), F.count_if(is_query)).first()

    def blocks(size: int) -> int:
        return max(1, -(-size // block))

    def of(name: str, count: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    # Each block of queries meets each block of vectors once.
    theirs, ours = blocks(n), blocks(n_queries)
    dealt = packed.withColumn("vectors", of("vec_id", theirs)).withColumn("queries", every(ours)).groupBy("vectors", "queries")

    def compared(queries: DataFrame, with_cutoff: bool) -> DataFrame:
        spread = queries.withColumn("queries", of("query_id", ours)).withColumn("vectors", every(theirs)).groupBy("vectors", "queries")
        return stage.save(spread.cogroup(dealt).applyInPandas(_compared(k, slices, with_cutoff), "query_id long, vec_id long, score long"))

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    queries = packed.filter(is_query).select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    listed = compared(queries, False).withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
    cutoffs = listed.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("cutoff"))
    found = compared(queries.join(cutoffs, "query_id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(-(2**63)))), True)
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_partners_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best partners of every twentieth vector below ``root``."""
    return best_partners(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
