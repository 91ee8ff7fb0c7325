"""Corpus operators against brute force, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blockfold.llm import exact_dedup, language, line_chunks, mixing, near_vectors, ngram_join, piece_matching, repeated_passages, suffix_order, token_counts, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _texts(seed: int = 1) -> list[str | None]:
    """Made-up prose with exact and near copies, nulls, empty, short and one very long text."""
    rng = random.Random(seed)
    words = [a + b for a in "ba de ki lo mu".split() for b in ("n", "r", "st", "x", "")]
    base = [" ".join(rng.choice(words) for _ in range(rng.randint(30, 80))) for _ in range(25)]
    near = []
    for text in base[:8]:
        parts = text.split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        near += [" ".join(parts), text.upper(), text.replace(" ", "\n\t "), text]
    return [*base, *near, None, "", " \t\n", "one", "ONE", "one two three", "one two\x0bthree", base[0] + " " + " ".join(base * 20), None]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(_texts())]
    # Extra columns may have the names that the operators use for their own.
    return spark.createDataFrame(rows, DOCS).withColumns({"component_id": F.lit("x"), "group": F.lit(1), "size": F.lit(2), "score": F.lit(0)}).repartition(5)


def _rows(df) -> dict:
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r for r in rows}


def _components(ids, links) -> dict:
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_exact_duplicates(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    groups: dict[str, list[int]] = {}
    for i, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append(i)
    got = _rows(exact_dedup.exact_duplicates(docs))
    assert got.keys() == texts.keys()
    for body, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i]), i))
        for i in ids:
            assert tuple(got[i]) == (i, keep, len(ids), i == keep, hashlib.sha256(body.encode()).hexdigest())


def test_similar_documents(docs):
    sets = {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = _components(sets, links)
    got = _rows(ngram_join.similar_documents(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), want[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("long_list", "block"), [(32, 2048), (8, 16), (1, 50)])
def test_near_copies_that_do_not_all_link(spark, monkeypatch, long_list, block):
    monkeypatch.setattr(ngram_join, "LONG_LIST", long_list)
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    # Made-up copies of one text, each changed in places of its own: most link with the text, few with each other.
    rng = random.Random(11)
    base = [f"w{i}" for i in range(120)]
    texts = {0: " ".join(base)}
    for i in range(1, 150):
        words = list(base)
        for _ in range(rng.choice([1, 3, 5])):
            words[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
        texts[i] = " ".join(words)
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(116)} for i, t in texts.items()}
    links = [(a, b) for a, b in itertools.combinations(texts, 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    got = _rows(ngram_join.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)))
    want = _components(texts, links)
    assert {i: r.component_id for i, r in got.items()} == want and 1 < len(set(want.values())) < 100


def test_mix(docs):
    got = _rows(mixing.mix(docs, F.array("source")))
    again = _rows(mixing.mix(docs.repartition(2), F.array("source")))
    assert got == again
    sizes = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    assert {i: r["size"] for i, r in got.items()} == sizes
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in got.values())
    for name in {r.sources[0] for r in got.values()}:
        own = [r for r in got.values() if r.sources[0] == name]
        assert own[0].source_size == sum(r["size"] for r in own) and own[0].target <= 2 * own[0].source_size
        # Documents are taken whole, so one that makes up most of its source leaves up to half its size.
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own) / 2


def test_mix_of_many_patterns(docs, monkeypatch):
    # Of the sources, s1 and s2 share documents; s0 and the null source stand alone.
    named = F.when(F.col("source").isin("s1", "s2") & (F.col("doc_id") % 5 == 0), F.array(F.lit("s1"), F.lit("s2"))).otherwise(F.array("source"))
    for sources, routed in ((F.array("source"), 0), (named, 3)):
        want = _rows(mixing.mix(docs, sources))
        with monkeypatch.context() as patch:
            patch.setattr(mixing, "MAX_PATTERNS", routed)
            got = _rows(mixing.mix(docs, sources))
        assert got.keys() == want.keys()
        for i, row in want.items():
            assert got[i].asDict() == row.asDict() | {"target": pytest.approx(row.target)}


def test_route_prefers_first_passes_and_hands_words_on():
    # The first pattern may serve both quotas, the second only the latter.
    assert mixing.route([10, 10], [[0, 1], [1]], [10, 10], 2) == [10, 10]
    taken = mixing.route([10, 5], [[0, 1], [1]], [10, 10], 2)
    assert sum(taken) == 20 and taken[0] >= 10 and 5 <= taken[1] <= 10


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 8))
    vectors = [*base.tolist(), *(base[:30] + rng.normal(scale=0.2, size=(30, 8))).tolist(), *[base[0].tolist()] * 12]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, links int")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(a, b) for a, b in itertools.combinations(range(len(unit)), 2) if unit[a] @ unit[b] >= 0.9]
    want = _components(range(len(vectors + odd)), links)
    got = _rows(near_vectors.near_duplicate_vectors(rows))
    for i, component in want.items():
        assert tuple(got[i]) == (i, sum(i in pair for pair in links), component, i == component)


def test_suffix_array():
    rng = random.Random(3)
    for size in [0, 1, 2, *range(3, 400)]:
        text = bytes(rng.randrange(rng.choice([1, 2, 4, 256])) for _ in range(size))
        assert suffix_order.suffix_array(text) == sorted(range(size), key=lambda s: text[s:])


def _without_repeats(texts: dict[int, str | None]) -> dict:
    """Every window of every text, held against those of all earlier ones."""
    seen, want = set(), {}
    for i in sorted(texts):
        body = (texts[i] or "").encode()
        own = [body[s : s + 50] for s in range(len(body) - 49)]
        gone = bytearray(len(body))
        for s, window in enumerate(own):
            if window in seen:
                gone[s : s + 50] = b"\1" * 50
        seen.update(own)
        want[i] = (i, len(body), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(body, gone) if not g))
    return want


def test_remove_repeated_passages(spark, docs):
    rng = random.Random(5)
    passage = "".join(rng.choice("abcdefgh é") for _ in range(400))
    texts = {r.doc_id: r.text for r in docs.collect()}
    # Parts of one passage, from just too short to whole, between other text or at the ends, and periodic texts.
    for i in range(120):
        start, size = rng.randrange(300), rng.choice([45, 49, 50, 51, 52, 58, 70, 100])
        parts = ["".join(rng.choice("xyz") for _ in range(rng.choice([0, 1, 3, 60]))) for _ in range(2)]
        texts[1000 + i] = parts[0] + passage[start : start + size] + parts[1]
    texts |= {2000: "ab" * 60, 2001: "ab" * 40, 2002: "\0" * 70, 2003: "q" + "\0" * 55, 2004: passage[:60], 2005: passage[:60] + "\0"}
    rows = spark.createDataFrame([(i, t, "made up") for i, t in texts.items()], "doc_id long, text string, first string").repartition(4)
    got = _rows(repeated_passages.remove_repeated_passages(rows))
    assert {i: (*r[:4], bytes(r.kept)) for i, r in got.items()} == _without_repeats(texts)


def test_line_chunks():
    # Inserting a line changes only the chunks around it.
    lines = [f"line {i} of the made-up text" for i in range(200)]
    before = {"\n".join(c) for c in line_chunks.chunks("\n".join(lines))}
    after = {"\n".join(c) for c in line_chunks.chunks("\n".join([*lines[:90], "new", *lines[90:]]))}
    assert len(before - after) <= 3


def test_remove_repeated_chunks(spark):
    passage = [f"shared line {i}" for i in range(40)]
    texts = ["\n".join([f"own {i}", *passage, f"end {i}"]) for i in range(4)] + [None, "", "single", "single", "\n".join(passage)]
    got = _rows(line_chunks.remove_repeated_chunks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert got[0].text == texts[0] and got[0].n_removed == 0
    for i in (1, 2, 3):
        assert f"own {i}" in got[i].text and f"end {i}" in got[i].text and got[i].n_removed >= 30
    assert [got[i].text for i in (4, 5, 6, 7)] == [None, "", "single", "single"]


def test_short_runs_of_lines_go_whole(spark):
    # Made-up texts: each run stands between other lines in the first document, and between new ones later.
    runs = [[f"run {n} {k} line {i}" for i in range(n)] for n in (2, 3, 4, 5, 6) for k in range(8)]
    texts = ["\n".join(line for k, run in enumerate(runs) for line in (f"own {doc} {k}", *run)) for doc in range(3)]
    own = ["\n".join(f"own {doc} {k}" for k in range(len(runs))) for doc in range(3)]
    # Blank lines between paragraphs stay, and so does a repeat that overlaps the first occurrence.
    odd = ["one\n\n\ntwo", "three\n\n\nfour", "same\nsame\nsame", "twice\ntwice\ntwice\ntwice", "Thanks!\n\nfirst", "Thanks!\n\nlast\n", "\n a\n\nb\n\n c", "\n a\n\nb\n\n d"]
    rows = spark.createDataFrame([*enumerate(texts + odd)], "doc_id long, text string").repartition(3)
    got = _rows(line_chunks.remove_repeated_chunks(rows))
    assert [got[i].text for i in range(11)] == [texts[0], *own[1:], *odd[:3], "twice\ntwice", *odd[4:7], "\n\n d"]
    assert got[1].n_removed == sum(map(len, runs))


ODD_TEXTS = ["", " ", "a  b\n c ", "\n\n", "aaaaaaa banana", "日本語 😀 x\ty", "x\0y", "   lead   trail   ", "Ünïcödé — “quotes”", "x" * 3000, "the end. " * 500]


def test_texts_that_merge_as_one_unit():
    encoder, counter = piece_matching.Encoder(piece_matching.default_model()), token_counts.TokenCounter(piece_matching.default_model())
    for text in (" " * 100_000, "  " + "abcde" * 20_000):
        (ids,) = encoder([text])
        assert piece_matching.decode(encoder.vocab, ids) == text and counter([text]) == [len(ids)]


def test_encoding_equals_the_tokenizer(spark):
    import sentencepiece

    path = piece_matching.default_model()
    texts = [*ODD_TEXTS, *(t for t in _texts(4) if t)]
    want = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    got = _rows(piece_matching.encode_documents(docs, path))
    assert [got[i].tokens for i in range(len(texts))] == want
    assert all(r.restored for r in got.values()) and got[-1].tokens == []
    counts = _rows(token_counts.count_tokens(docs, path))
    assert {i: r.n_tokens for i, r in counts.items()} == {i: len(r.tokens) for i, r in got.items()}


def test_language_and_toxicity_on_held_out_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = language.identify(docs, language.fit(docs)).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).collect()[0][0] > 0.97
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).join(labels.select("doc_id", "toxic"), "doc_id").filter("held_out")
    hits, said, toxic = scored.agg(F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"), F.sum("toxic")).collect()[0]
    assert hits > 0.8 * said and hits > 0.8 * toxic


def test_pipeline_keeps_rows_without_an_id_and_repeats_none(spark, tmp_path):
    # Made-up texts of one source, which the mix takes once or twice each.
    rng = random.Random(7)
    texts = [" ".join(f"word{rng.randrange(1000)}" for _ in range(40 + i)) for i in range(20)]
    rows = [(None if i < 3 else i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    # Documents may have columns with the names of the stages' own.
    odd_names = {name: F.lit("own") for name in ("pass", "passes", "row_key", "document", "kept")}
    spark.createDataFrame([*rows, rows[10], rows[10]], DOCS).withColumns(odd_names).write.parquet(f"{tmp_path}/documents.parquet")
    got = Counter((r.doc_id, tuple(r.tokens)) for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert Counter(i for i, _ in got) == Counter(r[0] for r in rows)
    assert set(got.values()) <= {1, 2}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    path = piece_matching.default_model()
    results = [
        repeated_passages.remove_repeated_passages(docs), exact_dedup.exact_duplicates(docs), ngram_join.similar_documents(docs), mixing.mix(docs, F.array("source")),
        line_chunks.remove_repeated_chunks(docs), language.identify(docs, language.fit(docs)), language.accepted(docs, None),
        toxicity.score_toxicity(docs, toxicity.fit(docs, labels)), piece_matching.encode_documents(docs, path), token_counts.count_tokens(docs, path),
        near_vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_classifiers_on_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "123 !!", "en"), (4, "word", None)], "doc_id long, text string, lang string")
    assert {i: (r.lang_pred, r.score) for i, r in _rows(language.identify(docs, language.train(["word play"] * 10, ["en"] * 10))).items()} == {
        1: ("und", 0.0), 2: ("und", 0.0), 3: ("und", 0.0), 4: ("en", 1.0),
    }
    model = toxicity.train(["nice day", "you badword"] * 20, [0, 1] * 20, ["en"] * 40)
    got = _rows(toxicity.score_toxicity(docs, model))
    assert all(0 <= r.score <= 1 for r in got.values()) and got[1].score == got[2].score
