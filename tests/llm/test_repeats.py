"""Removal of long repeats against a dictionary of all 50-byte strings."""

from __future__ import annotations

import random

from nightledger.llm import repeats


def cut_by_hand(rows):
    first, out = {}, []
    for doc, text in sorted(rows):
        for p in range(len(text) - 49):
            first.setdefault(text[p : p + 50], doc)
    for doc, text in rows:
        gone = bytearray(len(text))
        for p in range(len(text) - 49):
            if first[text[p : p + 50]] < doc:
                gone[p : p + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(text, gone) if not g)
        out.append((doc, len(text), sum(gone), len([run for run in bytes(gone).split(b"\0") if run]), kept))
    return sorted(out)


def test_removes_exactly_what_earlier_documents_hold(spark):
    random.seed(3)
    sources = ["".join(random.choice("abcd ") for _ in range(300)) for _ in range(4)]
    rows = [(0, ""), (1, "short")]
    for _ in range(120):  # made-up documents of overlapping cuts, some with repeated ids and zero bytes
        parts = [(s := random.choice(sources))[(a := random.randrange(290)) : a + random.randrange(150)] for _ in range(3)]
        rows.append((random.randrange(100), "é\0".join(parts)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = sorted((*r[:4], bytes(r.kept)) for r in repeats.without_repeats(docs).collect())
    assert got == cut_by_hand([(doc, text.encode()) for doc, text in rows])


def test_passages_repeated_within_one_document(spark):
    random.seed(4)
    passage, *others = ("".join(random.choice("abcdefgh ") for _ in range(90)) for _ in range(6))
    rows = [  # made-up texts; each document lies in a partition of its own
        (1, others[0] + passage + others[1] + passage[20:80] + "-" * 200),
        (2, passage + others[2] + passage + "+" + passage[10:85] + "-" * 150 + others[3] + "-" * 170),
        (3, passage[20:80] + others[1][:40] + others[4] + passage[20:80] + others[1][:40]),
    ]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "doc_id long, text string")
    got = sorted((*r[:4], bytes(r.kept)) for r in repeats.without_repeats(docs).collect())
    assert got == cut_by_hand([(doc, text.encode()) for doc, text in rows])


def test_null_texts_and_empty_tables(spark):
    row = repeats.without_repeats(spark.createDataFrame([(None, None)], "doc_id long, text string")).first()
    assert (row.doc_id, row.n_bytes, row.n_removed, row.n_spans) == (None, 0, 0, 0)
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
