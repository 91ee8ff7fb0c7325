"""Stable row ids: ``block_number * 2^24 + rank of the row within its block``.

Landing tables give traces and logs a numeric id. It must not depend on load order, so it is the
row's 1-based rank within its block under a fixed column order (NULLs last). Reruns give the same
ids as long as blocks load whole.

A plain ``row_number() over (partition by block_number ...)`` sends a whole block to one task.
To keep any single block from becoming one huge task, each block is cut into ordered slices by a
prefix of the leading sort column (a prefix is monotone in string order, so the slices are
consecutive runs of the sort). Rows are ranked inside their slice; the slice sizes form a small
table whose running sum gives each slice's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID_BLOCK_SHIFT = 2**24


def rank_within_group(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    slice_by: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col``: 1-based rank of each row within ``group`` ordered by ``order``, NULLs last.

    ``slice_by`` are expressions that are non-decreasing along ``order`` inside a group (for
    example a prefix of the first order column, with NULL mapped last). They split large groups
    into consecutive slices ranked in parallel.
    """
    slice_key = F.struct(*slice_by)
    sliced = df.withColumn("_slice", slice_key)
    within = Window.partitionBy(group, "_slice").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    ranked = sliced.withColumn("_local", F.row_number().over(within))

    sizes = sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = (
        Window.partitionBy(group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.select(
        group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        ranked.join(offsets, [group, "_slice"])
        .withColumn(rank_col, (F.col("_local") + F.col("_offset")).cast("long"))
        .drop("_slice", "_local", "_offset")
    )


def hash_prefix_slices(
    hash_col: str, then: Column | None = None, then_default: object = ""
) -> list[Column]:
    """Slice keys for an order led by a hash: its first three characters, NULL hashes last.

    Rows with a NULL hash share one prefix; ``then`` (a non-decreasing function of the next order
    column, such as ``log_index div 256`` or a prefix of a text column) cuts them further, with
    NULL ``then`` last. Slice fields are never NULL (``then_default`` fills them, typed like
    ``then``), so the slice struct joins by plain equality.
    """
    h = F.col(hash_col)
    keys: list[Column] = [h.isNull(), F.coalesce(F.substring(h, 1, 3), F.lit(""))]
    if then is not None:
        keys.append(F.coalesce(h.isNull() & then.isNull(), F.lit(False)))
        keys.append(F.coalesce(F.when(h.isNull(), then), F.lit(then_default)))
    return keys


def with_block_ids(
    df: DataFrame, id_col: str, order: Sequence[str], slice_by: Sequence[Column]
) -> DataFrame:
    """Add ``id_col = block_number * 2^24 + rank within block`` (see module docstring)."""
    ranked = rank_within_group(df, "block_number", order, slice_by, rank_col="_rank")
    return ranked.withColumn(
        id_col, F.col("block_number") * F.lit(ID_BLOCK_SHIFT) + F.col("_rank")
    ).drop("_rank")
