"""Mixing sources to target weights by min-cost flow.

Documents may belong to several sources. They are aggregated by membership pattern (the set of
sources), which leaves a small transport problem: route each pattern's words to the quotas of its
sources. Using a pattern's words once costs nothing and each further pass costs more (convex
repetition costs), so words repeat only where a quota can't be met otherwise. Documents are then
selected by a seeded order, in strata of similar size from long to short; each stratum makes up for
what the one before took too much or too little, so a pattern ends near its flow.

Only sums per pattern reach the driver, at most ``MAX_PATTERNS``. Of more patterns it gets those whose
sources have documents in common with others. A source that shares no document needs no flow: its words
go to its own quota, so tables may have any number of such sources.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from blockfold.llm.tables import WORD, Stage, read_table

MAX_PATTERNS = 20_000
SLOTS = 1024
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2


def source_targets(sizes: dict, weights: dict, total: float, limit: float) -> dict:
    """Share ``total`` among sources by weight; none gets over ``limit`` times its own size.

    What a full source can't take is shared again among the others by weight.
    """
    targets = dict.fromkeys(sizes, 0.0)
    open_sources, left = {s for s in sizes if sizes[s] > 0}, float(total)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit > limit * sizes[s]}
        if not full:
            targets |= {s: weights[s] * unit for s in open_sources}
            break
        for s in full:
            targets[s] = float(limit * sizes[s])
            left -= targets[s]
        open_sources -= full
    return targets


def route(capacities: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], passes: int) -> list[int]:
    """Words to take of each pattern, by successive cheapest paths.

    ``members[p]`` lists the quotas that pattern ``p`` may serve. Pass ``k`` over a pattern's words
    costs ``k`` a word. Paths start at a quota with room and may move flow from one quota to another.
    """
    flow = [dict.fromkeys(m, 0) for m in members]
    users: list[list[int]] = [[] for _ in quotas]
    for p, sources in enumerate(members):
        for s in sources:
            users[s].append(p)
    used, room = [0] * len(capacities), list(quotas)
    cheap = [(0, s) for s in range(len(quotas)) if room[s] > 0]
    heapq.heapify(cheap)
    while cheap:
        cost, start = heapq.heappop(cheap)
        if cost >= passes or room[start] <= 0:
            continue
        # Search the quotas that can hand their patterns' words on to the start at this pass.
        came: dict[int, tuple[int, int] | None] = {start: None}
        queue, end = [start], None
        for s in queue:
            for p in users[s]:
                if used[p] < capacities[p] * (cost + 1):
                    end = (p, s)
                    break
                for other, amount in flow[p].items():
                    if amount > 0 and other not in came:
                        came[other] = (p, s)
                        queue.append(other)
            if end:
                break
        if end is None:
            heapq.heappush(cheap, (cost + 1, start))
            continue
        p, s = end
        amount, at = min(room[start], capacities[p] * (cost + 1) - used[p]), s
        while came[at]:
            via, before = came[at]
            amount, at = min(amount, flow[via][at]), before
        used[p] += amount
        flow[p][s] += amount
        at = s
        while came[at]:
            via, before = came[at]
            flow[via][at] -= amount
            flow[via][before] += amount
            at = before
        room[start] -= amount
        heapq.heappush(cheap, (cost, start))
    return used


def _by_name(source: str | None) -> tuple[bool, str]:
    return source is None, source or ""


def _routed(sums: list[Row], targets: dict, passes: int) -> list[int]:
    """Words to take of each pattern in ``sums``, which is put in order of its sources."""
    sums.sort(key=lambda r: [_by_name(s) for s in r["sources"]])
    index = {s: i for i, s in enumerate(sorted(targets, key=_by_name))}
    return route([r["words"] for r in sums], [[index[s] for s in r["sources"]] for r in sums], [round(targets[s]) for s in index], passes)


def _plan_of_many(stage: Stage, sums: DataFrame, weights: Sequence[float], share: float, passes: int) -> DataFrame:
    """The plan of ``mix`` for more patterns than the driver may hold, with targets as in ``source_targets``."""
    spark = stage.spark
    sums = stage.save(sums.withColumn("pattern", F.monotonically_increasing_id()))
    each = sums.select("words", (F.size("sources") > 1).alias("shares"), F.explode("sources").alias("source"))
    sizes = each.groupBy("source").agg(F.sum("words").alias("source_size"), F.max("shares").alias("shares"))
    # The generated ids hold the partition above bit 33 and count from 0 in each.
    ordered = stage.save(sizes.orderBy(F.asc_nulls_last("source")).withColumn("at", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("part", F.shiftright("at", 33)).withColumn("at", F.col("at").bitwiseAND((1 << 33) - 1))
    parts = sorted(ordered.groupBy("part").count().collect())
    begins = itertools.accumulate((r["count"] for r in parts), initial=0)
    starts = spark.createDataFrame([(r["part"], n) for r, n in zip(parts, begins)], "part long, begin long")
    turn = F.pmod(F.col("begin") + F.col("at"), F.lit(len(weights))).cast("int")
    weighted = stage.save(
        ordered.join(F.broadcast(starts), "part").select(
            "source", "source_size", "shares", F.get(F.array(*(F.lit(float(w)) for w in weights)), turn).alias("weight")
        )
    )
    total = share * sums.agg(F.sum("words")).collect()[0][0]
    limit, unit, n_full = passes * F.col("source_size"), 0.0, -1
    while True:
        full = F.col("weight") * F.lit(unit) > limit
        row = weighted.filter("source_size > 0").agg(
            F.count_if(full).alias("n"), F.sum(F.when(full, limit)).alias("words"), F.sum(F.when(~full, F.col("weight"))).alias("open")
        ).collect()[0]
        if row["n"] == n_full:
            break
        n_full, unit = row["n"], (total - (row["words"] or 0)) / row["open"] if row["open"] else math.inf
    target = F.when(F.col("source_size") > 0, F.least(limit.cast("double"), F.col("weight") * F.lit(unit))).otherwise(F.lit(0.0))
    targets = stage.save(weighted.select("source", "source_size", "shares", target.alias("target")))

    first = sums.join(targets.hint("merge"), F.get("sources", F.lit(0)).eqNullSafe(F.col("source")))
    linked = first.filter("shares").select("sources", "words", "pattern").limit(MAX_PATTERNS + 1).collect()
    if len(linked) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} combinations of sources that share documents")
    taken = _routed(linked, {r["source"]: r["target"] for r in targets.filter("shares").collect()}, passes)
    routed = spark.createDataFrame([(r["pattern"], t) for r, t in zip(linked, taken, strict=True)], "pattern long, routed long")
    own = F.least(F.bround("target").cast("long"), passes * F.col("words"))
    return stage.save(
        first.join(F.broadcast(routed), "pattern", "left")
        .withColumns({"taken": F.coalesce("routed", own), "most": F.greatest("words", F.lit(1))})
        .selectExpr("pattern", "sources AS p_sources", "source_size", "target", "taken div most AS passes", "taken % most AS extra")
    )


def _slots_to_take(strata: pd.DataFrame) -> pd.DataFrame:
    """How many slots of each stratum of one pattern get one more pass, long documents first."""
    carry, rows = 0.0, []
    wanted = float(strata["extra"].iloc[0])
    share = wanted / max(1, strata["words"].sum())
    for stratum, part in strata.sort_values(["stratum", "slot"], ascending=[False, True]).groupby("stratum", sort=False):
        sums = part["words"].cumsum().to_numpy()
        aim = share * sums[-1] + carry
        best = int(abs(sums - aim).argmin())
        taken, until = (0, -1) if abs(sums[best] - aim) >= abs(aim) else (int(sums[best]), int(part["slot"].iloc[best]))
        carry = aim - taken
        rows.append((int(part["pattern"].iloc[0]), int(stratum), until))
    return pd.DataFrame(rows, columns=["pattern", "stratum", "until"])


def mix(
    docs: DataFrame,
    sources: Column,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: int = MAX_REPEATS,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: doc_id, size, sources, source_size, target, taken, passes.

    ``sources`` is an array of the names a document belongs to; a null name is a source of its own.
    Sources in code-point order, null last, get ``weights`` in turn. ``passes`` says how often the
    mix takes the document and ``taken`` its words in all. Null and empty texts have size 0 and are
    never taken. source_size and target are those of the document's first source. The same rows give
    the same mix whatever their order. An empty table gives an empty result.
    """
    stage = Stage(docs.sparkSession, "mixing")
    # A document without any source counts as one of the null source.
    named = F.array_sort(F.array_distinct(sources))
    sized = stage.save(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.when(F.size(named) > 0, named).otherwise(F.array(F.lit(None).cast("string"))).alias("sources"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    by_pattern = sized.groupBy("sources").agg(F.sum("size").alias("words"))
    sums = by_pattern.limit(MAX_PATTERNS + 1).collect()
    if len(sums) > MAX_PATTERNS:
        patterns = _plan_of_many(stage, by_pattern, weights, share, max_repeats).hint("merge")
    else:
        names = sorted({s for r in sums for s in r["sources"]}, key=_by_name)
        sizes = {s: 0 for s in names}
        for r in sums:
            for s in r["sources"]:
                sizes[s] += r["words"]
        total = share * sum(r["words"] for r in sums)
        targets = source_targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(names)}, total, max_repeats)
        taken = _routed(sums, targets, max_repeats)
        plan = [
            (p, r["sources"], sizes[r["sources"][0]], targets[r["sources"][0]], t // max(1, r["words"]), t % max(1, r["words"]))
            for p, (r, t) in enumerate(zip(sums, taken, strict=True))
        ]
        patterns = F.broadcast(  # at most MAX_PATTERNS rows
            docs.sparkSession.createDataFrame(
                plan, "pattern long, p_sources array<string>, source_size long, target double, passes long, extra long"
            )
        )
    placed = (
        sized.join(patterns, sized["sources"].eqNullSafe(patterns["p_sources"]))
        .drop("p_sources")
        .withColumn("stratum", F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int"))
        .withColumn("slot", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SLOTS)).cast("int"))
    )
    slots = placed.filter("size > 0 and extra > 0").groupBy("pattern", "extra", "stratum", "slot").agg(F.sum("size").alias("words"))
    if len(sums) > MAX_PATTERNS:
        # Many patterns are few bytes but much work, so adaptive execution must not join their partitions.
        slots = slots.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "pattern")
    cuts = slots.groupBy("pattern").applyInPandas(_slots_to_take, "pattern long, stratum int, until int")
    cuts = stage.save(cuts)  # one row per pattern and power of two
    passes = F.when(F.col("size") > 0, F.col("passes") + (F.col("slot") <= F.coalesce("until", F.lit(-1))).cast("long")).otherwise(F.lit(0))
    return (
        placed.join(cuts, ["pattern", "stratum"], "left")
        .withColumn("passes", passes.cast("long"))
        .select("doc_id", "size", "sources", "source_size", "target", (F.col("passes") * F.col("size")).alias("taken"), "passes")
    )


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents below ``root`` by source."""
    return mix(read_table(spark, root, "documents"), F.array("source"))
