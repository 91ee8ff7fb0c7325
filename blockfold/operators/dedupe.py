"""Deterministic deduplication: keep the least row of each key.

Replayed chunks land rows more than once, and the same key can arrive with different content.
The survivor is always the least row by a given column order with NULLs last, so reruns and
any partitioning of the input give the same table.

The survivor is computed with ``groupBy(key).agg(min(struct(...)))``. ``min`` is associative, so
Spark aggregates partially before the shuffle: a key holding a large share of the rows (for
example the NULL-hash group of traces) is reduced to one row per map task instead of being
collected into one reducer, which a window ``row_number()`` would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last_struct(cols: Sequence[str]) -> Column:
    """A struct whose natural ordering is the columns in order, ascending, NULLs last."""
    fields = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return F.struct(*fields)


def least_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] | None = None,
    distinct_when_null: str | None = None,
) -> DataFrame:
    """One row per ``key``: the least row ordered by ``order`` (default: all columns), NULLs last.

    NULL key parts compare equal (they form one group). When ``distinct_when_null`` names a key
    column, rows where that column is NULL never conflict with each other: only rows identical in
    every column collapse.
    """
    columns = df.columns
    order = list(order) if order is not None else columns
    rest = [c for c in columns if c not in order]
    ranked = order + rest
    packed = nulls_last_struct(ranked).alias("_least")
    group_cols = [F.col(k) for k in key]
    if distinct_when_null is not None:
        others = [c for c in columns if c not in key]
        group_cols.append(
            F.when(F.col(distinct_when_null).isNull(), F.struct(*[F.col(c) for c in others])).alias(
                "_null_key_row"
            )
        )
    reduced = df.groupBy(*group_cols).agg(F.min(packed).alias("_least"))
    return reduced.select(
        *[F.col(f"_least._v{i}").alias(c) for i, c in enumerate(ranked)]
    ).select(*columns)
