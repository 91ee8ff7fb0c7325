"""Jaccard similarity join on word n-grams with rare-first prefix filtering.

Each document is the set of its distinct n-grams of words. For a similarity of t, two sets can only
link when they share an n-gram among the first ``n - ceil(t n) + 1`` of each, in one global order
(the prefix). The order puts rare n-grams first: those found often come last, so a passage that
many documents share hardly ever joins them.

1. Profile all documents: set size, set digest, and the n-grams that are frequent somewhere.
   Documents with equal sets form one class from here on.
2. Join the prefixes: n-grams that only one set has drop out. Each set is a candidate partner of its
   list's first set (its pivot), unless sizes or positions rule the pair out. Lists start with
   different sets, so a large group gets a few pivots and not just one.
3. Compare how the n-grams of both sets spread over small ranges (the suffix filter), then verify the
   pairs that are left against the whole sets, once. Links give first components.
4. In lists that still hold several components, compare the most central set with the sets of other
   components, again and again until no components join any more.
5. In lists that hold several components even then, pair the sets outside the largest component with all
   sets of other components. Short lists are joined: the n-grams that two prefixes share there, their last
   places and the number of each set's long lists bound the whole intersection. Long lists are dealt in
   pairs of blocks, which apply the suffix filter inside their tasks and give only the pairs that pass.
   What passes is verified as before. Pairs within one component can't change any component, so a large
   group of near copies costs a few pairs for each copy and not all its pairs.

Steps 2 to 5 find every link that joins two components, whatever the sizes of lists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfold.llm.tables import Stage, read_table
from blockfold.llm.words import WordHasher, mixed
from blockfold.operators.graph import connected_components

N = 5
PERCENT = 75
#: Bound of the table of frequent n-grams that every task holds; it only steers the order.
MAX_FREQUENT = 100_000
LOCALLY_FREQUENT = 8
PIVOTS = 4
#: Lists of more sets than this are compared in blocks; in a join, each set would meet all others of its list.
LONG_LIST = 32
BLOCK = 2048


def shingle_sets(hasher: WordHasher, texts: list[str | None], n: int = N) -> Iterator[np.ndarray]:
    """Each text's distinct n-gram hashes, sorted. Fewer than n words count as one n-gram."""
    words, counts = hasher(texts)
    grams = np.zeros(len(words), np.uint64)
    whole = max(0, len(words) - n + 1)
    for k in range(n):
        grams[:whole] = grams[:whole] * np.uint64(0x9DDFEA08EB382D69) + words[k : k + whole]
    grams = mixed(grams)
    start = 0
    for count in counts.tolist():
        if count >= n:
            yield np.unique(grams[start : start + count - n + 1])
        elif count:
            short = np.uint64(count)
            with np.errstate(over="ignore"):
                for w in words[start : start + count]:
                    short = short * np.uint64(0xC2B2AE3D27D4EB4F) + w
            yield mixed(np.array([short]))
        else:
            yield np.zeros(0, np.uint64)
        start += count


def set_id(grams: np.ndarray) -> int:
    """A 64-bit digest of a set."""
    return int(mixed(mixed(grams ^ np.uint64(0xA0761D6478BD642F)).sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def spread(grams: np.ndarray) -> bytes:
    """One bit for each small range of hashes that holds an n-gram; four to eight ranges for each n-gram."""
    ranges = max(3, int(4 * len(grams) - 1).bit_length())
    bits = np.zeros(1 << ranges, np.uint8)
    bits[(grams >> np.uint64(64 - ranges)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


def most_common(a: bytes, a_size: int, b: bytes, b_size: int) -> int:
    """The most n-grams two sets can share: each range that only one of them uses holds one that isn't shared."""
    x, y = (np.unpackbits(np.frombuffer(v, np.uint8)) for v in (a, b))
    while len(x) > len(y):
        x = x[::2] | x[1::2]
    while len(y) > len(x):
        y = y[::2] | y[1::2]
    both = int((x & y).sum())
    return min(a_size - int(x.sum()) + both, b_size - int(y.sum()) + both)


def _profiles(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (doc_id, n_shingles, set_id, spread) for documents, and (null, count, n-gram) for frequent n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                sets = {}
                sizes, ids, spreads = [], [], []
                for grams in shingle_sets(hasher, part["text"].to_pylist(), n):
                    sizes.append(len(grams))
                    ids.append(set_id(grams))
                    spreads.append(spread(grams))
                    sets[ids[-1]] = grams
                grams, seen = np.unique(np.concatenate(list(sets.values())), return_counts=True)
                often = seen >= LOCALLY_FREQUENT
                yield pa.record_batch(
                    {
                        "doc_id": pa.concat_arrays([part["doc_id"], pa.nulls(int(often.sum()), pa.int64())]),
                        "n_shingles": pa.array(np.append(np.array(sizes, np.int64), seen[often])),
                        "set_id": pa.array(np.append(np.array(ids, np.int64), grams[often].view(np.int64))),
                        "spread": pa.array(spreads + [None] * int(often.sum()), pa.binary()),
                    }
                )

    return run


def _prefixes(n: int, percent: int, frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (gram, set_id, size, at) for the prefix of each set that this task meets first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, met = WordHasher(), set()
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = []
                for grams in shingle_sets(hasher, batch["text"].slice(start, 1000).to_pylist(), n):
                    if not len(grams) or (own := set_id(grams)) in met:
                        continue
                    if len(met) >= 1_000_000:
                        met.clear()
                    met.add(own)
                    size = len(grams)
                    keep = size - -(-percent * size // 100) + 1
                    if len(frequent):
                        place = np.minimum(np.searchsorted(frequent["gram"], grams), len(frequent) - 1)
                        rank = np.where(frequent["gram"][place] == grams, frequent["rank"][place], 0)
                        grams = grams[np.argsort(rank, kind="stable")]
                    rows.append((grams[:keep], np.full(keep, own), np.full(keep, size, np.int32), np.arange(keep, dtype=np.int32)))
                if rows:
                    gram, own, size, at = map(np.concatenate, zip(*rows, strict=True))
                    yield pa.record_batch({"gram": gram.view(np.int64), "set_id": own.astype(np.int64), "size": size, "at": at})

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by gram and set_id: each distinct row but the first of its n-gram, with that first row (the pivot).

    Only the current pivot and the last row are kept between batches, however long a list is.
    """
    pivot = last = np.full(4, -1, np.int64)
    begun = False
    for batch in batches:
        rows = np.stack([batch[c].to_numpy().astype(np.int64) for c in ("gram", "set_id", "size", "at")], axis=1)
        if not len(rows):
            continue
        before = np.concatenate([last[None], rows[:-1]])
        first = rows[:, 0] != before[:, 0]
        repeated = ~first & (rows[:, 1] == before[:, 1])
        if not begun:
            first[0], repeated[0], begun = True, False, True
        pivots = np.concatenate([pivot[None], rows[first]])[np.cumsum(first)]
        keep = (rows[:, 1] != pivots[:, 1]) & ~repeated
        pivot, last = pivots[-1], rows[-1]
        if keep.any():
            columns = np.concatenate([rows[keep], pivots[keep, 1:]], axis=1).T
            yield pa.record_batch([pa.array(c) for c in columns], names=LIST_COLUMNS)


LIST_COLUMNS = ["gram", "set_id", "size", "at", "pivot", "p_size", "p_at"]


def _packed_sets(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                sets = list(shingle_sets(hasher, batch["text"].slice(at, 1000).to_pylist(), n))
                yield pa.record_batch(
                    {"set_id": pa.array([set_id(g) for g in sets], pa.int64()), "grams": pa.array([g.tobytes() for g in sets], pa.binary())}
                )

    return run


def _links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Verify pairs (a, b, a_grams, b_grams): rows (a, b, linked)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["a_grams"], batch["b_grams"], strict=True):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                # intersection >= percent / 100 * union, for integers
                need = -(-percent * (len(a) + len(b)) // (100 + percent))
                both = np.sort(np.concatenate([a, b]))
                linked.append(int((both[1:] == both[:-1]).sum()) >= need)
            yield pa.record_batch({"a": batch["a"], "b": batch["b"], "linked": pa.array(linked, pa.bool_())})

    return run


def _possible(percent: int, size: str, at: str, other_size: str, other_at: str) -> str:
    """SQL of the length and positional filters for two sets that share an n-gram at these places."""
    most = f"least({at}, {other_at}) + least({size} - {at}, {other_size} - {other_at})"
    return (
        f"100 * least({size}, {other_size}) >= {percent} * greatest({size}, {other_size})"
        f" and {100 + percent} * ({most}) >= {percent} * ({size} + {other_size})"
    )


def _can_link(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The suffix filter: of pairs (a, b) with sizes and spreads, those that can share enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("a_spread", "a_size", "b_spread", "b_size"))
            keep = [(100 + percent) * most_common(*row) >= percent * (row[1] + row[3]) for row in zip(*columns, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _side(table: DataFrame, name: str) -> DataFrame:
    """``table`` with set_id renamed to ``name`` and its other columns prefixed by it, for a shuffled join."""
    return table.select(F.col("set_id").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in table.columns if c != "set_id")).hint("merge")


class _Verifier:
    """Finds which candidate pairs link."""

    def __init__(self, stage: Stage, texts: DataFrame, classes: DataFrame, n: int, percent: int) -> None:
        self.stage, self.texts, self.classes, self.n, self.percent = stage, texts, classes, n, percent

    def __call__(self, pairs: DataFrame) -> DataFrame:
        """The pairs (src, dst) of ``pairs`` (a, b) that link."""
        spreads = self.classes.select("set_id", "size", "spread")
        able = self.stage.save(
            pairs.join(_side(spreads, "a"), "a").join(_side(spreads, "b"), "b").mapInArrow(_can_link(self.percent), "a long, b long")
        )
        ids = able.select(F.col("a").alias("set_id")).union(able.select("b")).distinct()
        wanted = self.classes.join(ids, "set_id").select(F.col("first").alias("doc_id"))
        sets = self.stage.save(
            self.texts.join(wanted.hint("merge"), "doc_id").select("text").mapInArrow(_packed_sets(self.n), "set_id long, grams binary")
        )
        both = able.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b")
        linked = self.stage.save(both.mapInArrow(_links(self.percent), "a long, b long, linked boolean"))
        return linked.filter("linked").select(F.col("a").alias("src"), F.col("b").alias("dst"))


def _with_central_sets(members: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of each list's most central set with the list's sets of other components.

    A central set shares most of its prefix with others. In a group of near copies that is the text nearest
    to the original, which links with copies that are too far from each other.
    """
    shared = members.groupBy("set_id").agg(F.count(F.lit(1)).alias("shared"))
    placed = members.join(shared, "set_id").join(components, F.col("set_id") == F.col("id")).drop("id")
    parts = placed.groupBy("gram").agg(
        F.max(F.struct("shared", F.col("set_id").alias("id"), "size", "at", "component")).alias("central"),
        (F.min("component") != F.max("component")).alias("several"),
    )
    met = placed.join(parts.filter("several"), "gram").filter("component != central.component")
    near = met.filter(_possible(percent, "size", "at", "central.size", "central.at"))
    return near.select(F.least("set_id", "central.id").alias("a"), F.greatest("set_id", "central.id").alias("b")).distinct()


def _common_ranges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows of packed spreads: the ranges that each two share, and how many each row of ``a`` and of ``b`` uses."""
    x, y = np.unpackbits(a, axis=1), np.unpackbits(b, axis=1)
    while x.shape[1] > y.shape[1]:
        x = x[:, ::2] | x[:, 1::2]
    while y.shape[1] > x.shape[1]:
        y = y[:, ::2] | y[:, 1::2]
    width = x.shape[1]
    both = np.zeros((len(x), len(y)), np.float32)
    for at in range(0, width, 4096):
        both += x[:, at : at + 4096].astype(np.float32) @ y[:, at : at + 4096].astype(np.float32).T
    return both.astype(np.int64), x.sum(axis=1, dtype=np.int64), y.sum(axis=1, dtype=np.int64)


def _compare_blocks(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Of one pair of blocks of a list: pairs (a, b) in different components that can share enough (the suffix filter)."""

    def run(rows: pa.Table) -> pa.Table:
        # Most lists are short and there are many of them, so a group must cost little besides its comparisons.
        first, second = rows["first"][0].as_py(), rows["second"][0].as_py()
        own, size, component, block, outside = (rows[c].to_numpy() for c in ("set_id", "size", "component", "block", "outside"))
        spreads = [np.frombuffer(v, np.uint8) for v in rows["spread"].to_pylist()]
        width = np.array([len(v) for v in spreads])
        a, b = block == first, block == second
        # Sets of the largest component are not compared with each other.
        sides = [(a & outside, b)] if first == second else [(a & outside, b), (a & ~outside, b & outside)]
        found = [np.zeros((0, 2), np.int64)]
        for left, right in sides:
            for x_width in np.unique(width[left]):
                x = np.flatnonzero(left & (width == x_width))
                for y_width in np.unique(width[right]):
                    y = np.flatnonzero(right & (width == y_width))
                    both, x_used, y_used = _common_ranges(np.stack([spreads[k] for k in x]), np.stack([spreads[k] for k in y]))
                    x_size, y_size = size[x].astype(np.int64)[:, None], size[y].astype(np.int64)[None]
                    most = np.minimum(x_size - x_used[:, None], y_size - y_used[None]) + both
                    apart = component[x][:, None] != component[y][None]
                    i, j = np.nonzero(apart & ((100 + percent) * most >= percent * (x_size + y_size)))
                    found.append(np.stack([own[x[i]], own[y[j]]], axis=1))
        pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def _in_long_lists(rows: DataFrame, spreads: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that meet in a long list and can share enough."""
    # A list of n sets has ceil(n / BLOCK) blocks; each pair of blocks is one group's work.
    dealt = (
        rows.join(spreads.hint("merge"), "set_id")
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "gram", "set_id", "size", "component", (F.col("component") != F.col("main")).alias("outside"), "spread", "block",
            F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
        )
    )
    return dealt.groupBy("gram", "first", "second").applyInArrow(_compare_blocks(percent), "a long, b long")


def _between_components(stage: Stage, members: DataFrame, components: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different components whose prefixes share enough for a link."""
    placed = members.join(components, members["set_id"] == components["id"]).drop("id")
    parts = placed.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("k"))
    largest = parts.groupBy("gram").agg(
        F.count(F.lit(1)).alias("parts"), F.sum("k").alias("n"), F.max(F.struct("k", "component")).alias("main")
    )
    several = stage.save(largest.filter("parts > 1").select("gram", "n", F.col("main.component").alias("main")))
    listed = stage.save(placed.join(several, "gram"))
    long = listed.filter(F.col("n") > LONG_LIST)
    in_long = long.groupBy("set_id").agg(F.count(F.lit(1)).alias("long_lists"))
    rows = stage.save(listed.filter(F.col("n") <= LONG_LIST).join(in_long, "set_id", "left").fillna(0, ["long_lists"]))
    outside = rows.filter("component != main").alias("x")
    # Each n-gram of a short list that two prefixes share gives one row, whichever component is the largest there.
    met = outside.join(
        rows.alias("y"),
        F.expr(
            "x.gram = y.gram and x.component != y.component and (y.component = y.main or x.set_id < y.set_id)"
            f" and 100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)"
        ),
    )
    swap = F.col("x.set_id") > F.col("y.set_id")
    ordered = met.select(
        F.least("x.set_id", "y.set_id").alias("a"),
        F.greatest("x.set_id", "y.set_id").alias("b"),
        (F.col("x.size") + F.col("y.size")).alias("sizes"),
        F.greatest("x.size", "y.size").alias("larger"),
        F.least("x.long_lists", "y.long_lists").alias("unseen"),
        F.when(swap, F.col("y.size") - F.col("y.at")).otherwise(F.col("x.size") - F.col("x.at")).alias("a_rest"),
        F.when(swap, F.col("x.size") - F.col("x.at")).otherwise(F.col("y.size") - F.col("y.at")).alias("b_rest"),
    )
    shared = ordered.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.max(c).alias(c) for c in ("sizes", "larger", "unseen")),
        *(F.min(c).alias(c) for c in ("a_rest", "b_rest")),
    )
    # What they share besides lies wholly behind the prefix that ends first, so the longer of both suffixes bounds it.
    behind = f"ceil({percent} * larger / 100)"
    near = shared.filter(f"{100 + percent} * (n + unseen - 1 + least(a_rest, b_rest, {behind})) >= {percent} * sizes").select("a", "b")
    return near.unionByName(_in_long_lists(long, classes.select("set_id", "spread"), percent)).distinct()


def similar_documents(docs: DataFrame, n: int = N, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents link when their sets of ``n``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100; component_id is the smallest id reachable by links. A document of fewer than
    ``n`` words is one shingle, its whole sequence of words. Null texts and texts without words have
    no shingle and link with nothing. Equal texts always link. Other columns are ignored; an empty
    table gives an empty result. Ids must be distinct and not null.
    """
    stage = Stage(docs.sparkSession, "ngram-join")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    profiles = stage.save(texts.mapInArrow(_profiles(n), "doc_id long, n_shingles long, set_id long, spread binary"))
    owned = profiles.filter("doc_id is not null")
    top = (
        profiles.filter("doc_id is null").groupBy("set_id").agg(F.sum("n_shingles").alias("seen"))
        .orderBy(F.desc("seen"), "set_id").limit(MAX_FREQUENT).toPandas()
    )
    frequent = np.zeros(len(top), [("gram", np.uint64), ("rank", np.int64)])
    frequent["gram"], frequent["rank"] = top["set_id"].to_numpy(np.int64).view(np.uint64), top["seen"].to_numpy(np.int64)
    frequent.sort(order="gram")

    lists = stage.save(
        texts.mapInArrow(_prefixes(n, percent, frequent), "gram long, set_id long, size int, at int")
        .repartition("gram")
        .sortWithinPartitions("gram", F.xxhash64("set_id", F.pmod("gram", F.lit(PIVOTS))), "set_id")
        .mapInArrow(_shared, ", ".join(f"{c} long" for c in LIST_COLUMNS))
    )
    classes = stage.save(
        owned.filter("n_shingles > 0").groupBy("set_id")
        .agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("size"), F.max("spread").alias("spread"))
    )
    linked = _Verifier(stage, texts, classes, n, percent)
    near = lists.filter(_possible(percent, "size", "at", "p_size", "p_at"))
    links = linked(stage.save(near.select(F.least("pivot", "set_id").alias("a"), F.greatest("pivot", "set_id").alias("b")).distinct()))
    members = lists.select("gram", "set_id", "size", "at").unionByName(
        lists.select("gram", F.col("pivot").alias("set_id"), F.col("p_size").alias("size"), F.col("p_at").alias("at")).distinct()
    )
    ids = classes.select(F.col("set_id").alias("id"))
    components = stage.save(connected_components(ids, links))
    # Each round joins what central sets reach, until that joins no components any more.
    while not (found := linked(stage.save(_with_central_sets(members, components, percent)))).isEmpty():
        links = links.unionByName(found)
        components = stage.save(connected_components(ids, links))
    more = linked(stage.save(_between_components(stage, members, components, classes, percent)))
    if not more.isEmpty():
        components = stage.save(connected_components(ids, links.unionByName(more)))
    # Name each component by its smallest document.
    named = stage.save(classes.join(components, classes["set_id"] == components["id"]).select("set_id", "first", "component"))
    names = stage.save(named.groupBy("component").agg(F.min("first").alias("component_id")))
    labels = stage.save(named.join(names, "component").select("set_id", "component_id"))
    return owned.join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Group near copies among all documents below ``root``."""
    return similar_documents(read_table(spark, root, "documents"))
