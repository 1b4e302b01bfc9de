"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from nightledger.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, rank string", "item_id long, text string, score string"


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def scored_in_full(docs, items, k):
    """(item, rank, document, score) by the plain formula over all documents."""
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, counts in held:
            m = 75 + 25 * sum(counts.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                for t in terms(text) if t in counts
            )
            if score > 0:
                scores.append((-score, -1 if doc_id is None else doc_id))
        out += [(item, i + 1, None if d < 0 else d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


def made_up_text(rng, n):
    return " ".join(f"{'W' if rng.random() < 0.1 else 'w'}{int(rng.paretovariate(0.6)) % 4000}" for _ in range(n))


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", 400)
    rng = random.Random(5)
    docs = [(i, made_up_text(rng, rng.choice([3, 20, 200]))) for i in range(1500)]
    docs += [(2000 + i, docs[7][1]) for i in range(60)]  # ties beyond the last rank
    docs += [(None, "w1 éß中文 x"), (3000, None), (3001, ""), (3002, "--- ..."), (3003, "ÉSS w1_w2\x7fw3 éß中文")]
    docs += [(3004, "w9 " * 30_000), (3005, "same id"), (3005, "same id twice")]
    items = [(i, made_up_text(rng, 25)) for i in range(30)]
    items += [(100, docs[7][1]), (101, None), (102, ""), (103, "unheardof"), (104, "w1 w1 éß中文 same ID")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], DOCS).repartition(5)
    queries = spark.createDataFrame([(*i, "y") for i in [*items, items[0]]], ITEMS)
    got = ranked_search.search(frame, queries, k=20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == scored_in_full(docs, items, 20)


def test_queries_in_several_blocks_change_nothing(spark, monkeypatch):
    rng = random.Random(6)
    docs = [(i, made_up_text(rng, 30)) for i in range(300)]
    items = [(i, made_up_text(rng, 10)) for i in range(9)]
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 100)
    got = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string"), k=3)
    assert sorted(map(tuple, got.collect()), key=str) == scored_in_full(docs, items, 3)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0


def test_late_lists_are_not_decompressed_in_full(monkeypatch):
    """A frequent term's blocks are read only where a candidate can still reach the best."""
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    found = [np.array([0] + [1] * (i % 50 == 0), np.int32) for i in range(1000)]
    totals = (1000, sum(map(len, found)))
    rows = ranked_search._shard_rows("s", list(range(1000)), found, {b"often": 0, b"rare": 1}, totals).to_pylist()
    lists = {r["term"]: ranked_search.PostingList(r) for r in rows if r["term"]}
    read = []
    blocks = ranked_search.PostingList.blocks
    monkeypatch.setattr(ranked_search.PostingList, "blocks", lambda self, which: read.append(len(which)) or blocks(self, which))
    best, _ = ranked_search.best_of_shard(
        lists, {b"often": 1, b"rare": 3000}, np.arange(1000), np.array([len(f) for f in found]), totals, k=5
    )
    assert best.tolist() == [0, 50, 100, 150, 200] and sum(read) < 5 + 50


def test_packed_integers_come_back():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**31, 5])
    assert ranked_search.unpack(ranked_search.pack(values)[0]).tolist() == values.tolist()
