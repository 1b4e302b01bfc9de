"""SimHash groups and connected components against brute force."""

from __future__ import annotations

import random

import numpy as np

from nightledger.llm import components, simhash


def groups_by_hand(bits, most):
    root = list(range(len(bits)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(bits)):
        for j in range(i):
            if bin(bits[i] ^ bits[j]).count("1") <= most:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(bits))]


def test_trees_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_SIZE", 8)  # many levels and several blocks on few rows
    monkeypatch.setattr(simhash, "BLOCK_SIZE", 20)
    random.seed(5)
    bits = [random.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        flipped = random.choice(bits)
        for _ in range(random.randint(1, 5)):
            flipped ^= 1 << random.randrange(64)
        bits.append(flipped)
    bits = sorted(set(bits))
    signed = np.array(bits, np.uint64).view(np.int64).tolist()
    found = simhash.links(spark.createDataFrame([(b,) for b in signed], "bits long"), 3)
    roots = {r.node: r.root for r in components.components(found).collect()}
    got = [roots.get(b, b) for b in signed]
    want = groups_by_hand(bits, 3)
    assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_odd_texts_have_defined_groups(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(5, text), (3, text.upper()), (9, None), (8, ""), (7, " \t"), (5, text), (None, text), (4, "alone")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert {r.component_id for r in got if r.doc_id in (3, 5, None)} == {3}
    assert {(r.fingerprint, r.component_id) for r in got if r.doc_id in (7, 8, 9)} == {("0" * 16, 7)}
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)], "x long, y long")
    assert {r.root for r in components.components(edges).collect()} == {0}
