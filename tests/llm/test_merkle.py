"""The manifest against a plain recursive one, and the fewest nodes of a multiproof."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest

from nightledger.llm import merkle

ROWS = "group string, id long, hash string, received string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_proofs(leaves):
    """The root of the leaves, and the siblings of each leaf from the lowest level up."""
    proofs, holds, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for node in run:
                for leaf in holds[node]:
                    proofs[leaf] += [nodes[s] for s in run if s != node]
        holds = [[leaf for node in run for leaf in holds[node]] for run in runs]
        nodes = [h(*(nodes[s] for s in run)) for run in runs]
    return nodes[0], proofs


def plainly_verified(rows):
    order = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2]))
    trees = [list(members) for _, members in groupby(order, key=lambda r: r[0])]
    found = [plain_proofs([r[2] for r in members]) for members in trees]
    root, tops = plain_proofs([subroot for subroot, _ in found])
    return [(r[1], r[2], subroot, root, h(*proof, *top), r[2] == r[3])
            for members, (subroot, proofs), top in zip(trees, found, tops) for r, proof in zip(members, proofs)]


def test_manifest_equals_a_plain_one(spark):
    rows = [("en", i, h(str(i)), h(str(i) + "changed" * (i % 3 == 0))) for i in range(4700)]
    rows += [(None, i, h("none", str(i)), h("none", str(i))) for i in range(65)] + [("Éa", 5, h("a"), h("a")), ("ü", 1, h("b"), h("c"))]
    rows += [("de", i, h("de", str(i)), h("de", str(i))) for i in range(8)] + [("de", None, h("x"), h("x"))]
    rows += [("fr", 1, h("same id", str(i)), h("y")) for i in range(9)] + [("fr", 1, h("same row"), h("same row"))] * 2
    rows += [(f"l{i}", i, h("l", str(i)), h("l", str(i))) for i in range(70)]
    got = merkle.verified(spark.createDataFrame(rows, ROWS).repartition(7), keep_proofs=True).collect()
    assert sorted((str(r.id), r.hash, r.subroot, r.root, r.proof_hash, r.verified) for r in got) == sorted(
        (str(row[0]), *row[1:]) for row in plainly_verified(rows)
    )
    assert all(r.proof_hash == h(*r.proof) for r in got)


def test_a_few_rows_are_proven_with_nodes_of_the_others(spark):
    asked = {3, 4, 4100, 4699}
    rows = [("en", i, h(str(i)), h(str(i)) if i in asked else None) for i in range(4700)]
    got = merkle.verified(spark.createDataFrame(rows, ROWS)).collect()
    want = [row for row in plainly_verified(rows) if row[0] in asked]
    assert sorted((r.id, r.hash, r.subroot, r.root, r.proof_hash, r.verified) for r in got) == want


@pytest.mark.parametrize("places, n", [({0}, 1), ({0}, 9), ({3, 4}, 70), ({8}, 9), (set(range(8, 16)), 600), (set(range(50)), 50)])
def test_fetched_nodes_are_the_fewest(places, n):
    """Every sibling in the rows' proofs that no asked row lies below, each once."""
    want, below = set(), set(places)
    for level, size in enumerate(merkle.sizes(n)[:-1]):
        want |= {(level, s) for p in below for s in merkle.siblings(p, size)} - {(level, p) for p in below}
        below = {p // 8 for p in below}
    got = merkle.missing_nodes(places, n)
    assert len(got) == len(set(got)) and set(got) == want


def test_an_empty_table_has_no_rows(spark):
    assert merkle.verified(spark.createDataFrame([], ROWS)).count() == 0


def test_leaf_hashes_keep_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("a", None, 12), ("-", "é", None), ("", "a", 1)], "a string, b string, c long")
    assert [r[0] for r in rows.select(merkle.leaf_hash("c", "a", "b")).collect()] == [
        h("2:12", "1:a", "-"), h("-", "1:-", "2:é"), h("1:1", "0:", "1:a")]
