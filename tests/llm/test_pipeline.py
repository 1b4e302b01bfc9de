"""The corpus pipeline as a whole, on documents with shared, missing and ordinary ids (all made up)."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "sha", "lo", "ven") for b in ("lan", "dor", "rit", "mas", "nel", "pok", "sur", "tem")]


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "a", "en", "is"]) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCS)


def test_one_document_of_each_group_stays(spark, tmp_path):
    near = prose(1)
    rows = [(5, near), (5, near.upper()), (None, near.title()), (None, prose(2)), (7, prose(3)), (7, prose(4)), (8, prose(5)), (8, prose(5))]
    kept = corpus_pipeline.keep_one_of_each(spark, frame(spark, rows), str(tmp_path)).collect()
    texts = [r.text for r in kept]
    assert len([t for t in texts if t.lower() == near]) == 1
    assert sorted(t for t in texts if t.lower() != near) == sorted(prose(i) for i in (2, 3, 4, 5))


def test_all_stages_run_on_odd_rows_and_keep_ordinary_texts(spark, tmp_path):
    item = prose(900, 40)
    boilerplate = "all rights to this page are reserved by its owners"
    rows = [(i, f"{prose(i)}\n{boilerplate}") for i in range(100, 160)]
    rows += [(300, prose(110)), (None, prose(301)), (302, None), (303, ""), (304, f"{prose(304)} {item}"), (305, "a b"), (140, prose(305))]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in out]
    assert 304 not in ids and 302 not in ids and 303 not in ids and 305 not in ids
    # The copy of a whole text loses its line; what is left of it is empty.
    assert sorted(r.n_tokens > 0 for r in out if r.doc_id in (110, 300)) in ([True], [False, True])
    assert ids.count(140) == 2 and None in ids and len(set(range(100, 160)) & set(ids)) >= 55
