"""Ranked lexical search: the best documents for each query, by Block-Max MaxScore.

The corpus is cut into shards of bounded size.  A shard keeps one posting list for
each of its terms, compressed in blocks, with the greatest impact of every block and
of the whole list.  A query looks at a shard's lists from the greatest bound to the
smallest.  As soon as the bounds of the remaining lists together can't reach the k-th
best score so far, those lists are non-essential: no new document can enter through
them.  They only complete the scores of documents already seen, and a document whose
block maximum shows that it can't reach the k-th score is dropped before that block is
decompressed.  The shards' best documents are then merged.

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
Its weight falls with the number of documents that hold it; its impact grows with its
occurrences in a document and shrinks with the document's length.  Scores are integers,
so equal texts score equally wherever they lie; ties go to the smaller document id.

Defined results for odd rows: null and empty texts hold no term, are never found and
find nothing; rows that share a document id are documents of their own; a missing id
sorts first; repeated query rows count once, and different texts under one query id are
ranked separately; empty tables give an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.tables import saved

NO_ID = np.iinfo(np.int64).min
#: Postings in a block, the part of a list that is decompressed at once.
BLOCK = 128
#: Occurrences of terms, and documents, at which a shard is closed.
SHARD_TERMS, SHARD_DOCS = 2_000_000, 60_000
#: Bytes of query text that are searched for in one pass over the index.
QUERY_BYTES = 4_000_000

_SEPARATORS = [b for b in range(128) if not chr(b).isalnum()]
_FOLD = bytes(32 if b in _SEPARATORS else b + 32 if 65 <= b <= 90 else b for b in range(256))

INDEX = "shard string, term binary, n_docs long, top long, ends binary, tops binary, widths binary, postings binary"
INDEX_COLUMNS = [column.split()[0] for column in INDEX.split(", ")]


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in their order, as UTF-8."""
    return (text or "").encode().translate(_FOLD).split()


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """How many documents hold a term, and how many terms they hold together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = (len(terms_of(text.as_py())) for batch in batches for text in batch.column(0))
        n_docs = n_terms = 0
        for size in sizes:
            n_docs += size > 0
            n_terms += size
        yield pa.RecordBatch.from_pylist([{"n_docs": n_docs, "n_terms": n_terms}])

    counts = docs.select("text").mapInArrow(run, "n_docs long, n_terms long")
    row = counts.agg(F.sum("n_docs").alias("n_docs"), F.sum("n_terms").alias("n_terms")).first()
    return row.n_docs or 0, row.n_terms or 0


def impact(occurrences: np.ndarray, sizes: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term adds to a document's score, for a weight of one."""
    length = 75 + 25 * sizes * n_docs // n_terms
    return 1_000_000_000 * occurrences // (1000 * occurrences + 12 * length)


# ---------------------------------------------------------------- posting lists

def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative integers in seven-bit groups, and the number of bytes of each."""
    width = np.ones(len(values), np.int64)
    for bits in range(7, 64, 7):
        longer = values >> bits > 0
        if not longer.any():
            break
        width += longer
    at = np.cumsum(width) - width
    out = np.zeros(int(width.sum()), np.uint8)
    for i in range(int(width.max(initial=0))):
        some = width > i
        out[at[some] + i] = (values[some] >> 7 * i & 127) | np.where(width[some] > i + 1, 128, 0)
    return out, width


def unpack(data: np.ndarray) -> np.ndarray:
    """The integers that ``pack`` wrote."""
    last = np.flatnonzero(data < 128)
    first = np.concatenate([[0], last[:-1] + 1]) if len(last) else last
    values = data[first].astype(np.int64) & 127
    for i in range(1, int((last - first).max(initial=0)) + 1):
        some = last - first >= i
        values[some] |= (data[first[some] + i].astype(np.int64) & 127) << 7 * i
    return values


class PostingList:
    """One term's documents in a shard, decompressed block by block when asked for."""

    def __init__(self, row: dict):
        self.top = row["top"]
        self.ends = np.frombuffer(row["ends"], "<i8")  # last document of each block
        self.tops = np.frombuffer(row["tops"], "<i8")
        self.starts = np.concatenate([[0], np.cumsum(np.frombuffer(row["widths"], "<i8"))])  # of each block's bytes
        self.data = np.frombuffer(row["postings"], np.uint8)
        self.everything = None

    def blocks(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and occurrences in the given blocks, which ascend."""
        parts = [self.data[self.starts[b] : self.starts[b + 1]] for b in which]
        steps, occurrences = unpack(np.concatenate(parts)).reshape(-1, 2).T
        sizes = np.full(len(which), BLOCK)
        sizes[-1] = len(steps) - BLOCK * (len(which) - 1)
        heads = np.cumsum(sizes) - sizes
        total = np.cumsum(steps)
        before = np.where(which > 0, self.ends[which - 1], 0) - (total[heads] - steps[heads])
        return total + np.repeat(before, sizes), occurrences

    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        """All documents and occurrences; kept, as many queries share their frequent terms."""
        if self.everything is None:
            self.everything = self.blocks(np.arange(len(self.ends)))
        return self.everything


def _shard_rows(name: str, doc_ids: list, found: list, vocabulary: dict, totals: tuple) -> pa.RecordBatch:
    """The index rows of one shard: a posting list for each term, and one row with its documents."""
    sizes = np.array([len(f) for f in found], np.int64)
    terms = np.concatenate(found).astype(np.int64)
    keys, counts = np.unique(terms << 32 | np.repeat(np.arange(len(sizes)), sizes), return_counts=True)
    term, doc = keys >> 32, keys & 0xFFFFFFFF
    new_term = np.flatnonzero(np.diff(term, prepend=-1))
    length = np.diff(new_term, append=len(term))
    place = np.arange(len(term)) - np.repeat(new_term, length)
    step = np.diff(doc, prepend=0)
    step[new_term] = doc[new_term]
    data, width = pack(np.column_stack([step, counts]).ravel())
    byte = np.concatenate([[0], np.cumsum(width.reshape(-1, 2).sum(axis=1))])
    head = np.flatnonzero(place % BLOCK == 0)
    last = np.append(head[1:], len(term)) - 1
    impacts = impact(counts, sizes[doc], *totals)
    tops = np.maximum.reduceat(impacts, head)
    blocks = np.concatenate([[0], np.cumsum(-(-length // BLOCK))])  # where each term's blocks begin, and the end
    names = pa.array(sorted(vocabulary, key=vocabulary.get), pa.binary())
    lists = [
        names, pa.array(length), pa.array(np.maximum.reduceat(tops, blocks[:-1])), _cut(doc[last], blocks),
        _cut(tops, blocks), _cut(np.diff(byte[np.append(head, len(term))]), blocks),
        _cut(data, byte[np.append(new_term, len(term))]),
    ]
    documents = np.array([NO_ID if d is None else d for d in doc_ids], np.int64)
    own = [None, len(sizes), 0, documents.tobytes(), sizes.tobytes(), b"", b""]
    columns = [pa.concat_arrays([column, pa.array([value], column.type)]) for column, value in zip(lists, own)]
    return pa.RecordBatch.from_arrays([pa.array([name] * (len(names) + 1)), *columns], INDEX_COLUMNS)


def _cut(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of the values between each two bounds."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def build_index(docs: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """Posting lists of all shards, written to the shared folder.

    ``n_docs`` and ``n_terms`` are the ``corpus_size``.  A row without a term holds a
    shard's documents: their ids in ``ends`` and their sizes in ``tops``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, found, vocabulary, held = [], [], defaultdict(), 0
        vocabulary.default_factory = vocabulary.__len__
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                terms = terms_of(text.as_py())
                if not terms:
                    continue
                doc_ids.append(doc_id)
                found.append(np.fromiter(map(vocabulary.__getitem__, terms), np.int32, len(terms)))
                held += len(terms)
                if held >= SHARD_TERMS or len(found) >= SHARD_DOCS:
                    yield _shard_rows(f"{part}-{number}", doc_ids, found, vocabulary, (n_docs, n_terms))
                    doc_ids, found, held, number = [], [], 0, number + 1
                    vocabulary.clear()
        if found:
            yield _shard_rows(f"{part}-{number}", doc_ids, found, vocabulary, (n_docs, n_terms))

    return saved(docs.select("doc_id", "text").mapInArrow(run, INDEX), "search-index")


# ---------------------------------------------------------------- queries

def best_of_shard(
    lists: dict[bytes, PostingList], weights: dict[bytes, int], doc_ids: np.ndarray, sizes: np.ndarray,
    totals: tuple[int, int], k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """The k best documents of a shard for one query, and their scores.

    ``weights`` has the weight of each query term, times its repeats in the query.
    """
    present = sorted((lists[t].top * w, t, w) for t, w in weights.items() if w > 0 and t in lists)[::-1]
    rest = sum(bound for bound, _, _ in present)
    scores = np.zeros(len(sizes), np.int64)
    candidates = np.zeros(0, np.int64)
    least, essential = 1, True

    def kth(some: np.ndarray) -> int:
        return max(least, int(np.partition(some, len(some) - k)[len(some) - k])) if len(some) >= k else least

    for bound, term, weight in present:
        postings = lists[term]
        if essential and rest < least:
            essential = False
            candidates = np.flatnonzero(scores)
        rest -= bound
        if essential:
            docs, occurrences = postings.whole()
            scores[docs] += weight * impact(occurrences, sizes[docs], *totals)
            least = kth(scores)
            continue
        # What is left can complete the candidates' scores, but bring no new document.
        candidates = candidates[scores[candidates] + bound + rest >= least]
        block = np.searchsorted(postings.ends, candidates)
        inside = block < len(postings.ends)
        most = np.zeros(len(candidates), np.int64)
        most[inside] = weight * postings.tops[block[inside]]
        able = scores[candidates] + most + rest >= least
        candidates, needed = candidates[able], np.unique(block[able & inside])
        if len(needed):
            docs, occurrences = postings.blocks(needed)
            wanted = np.isin(docs, candidates, assume_unique=True)
            docs, occurrences = docs[wanted], occurrences[wanted]
            scores[docs] += weight * impact(occurrences, sizes[docs], *totals)
        least = kth(scores[candidates])
    if essential:
        candidates = np.flatnonzero(scores)
    candidates = candidates[scores[candidates] >= least]
    best = candidates[np.lexsort((doc_ids[candidates], -scores[candidates]))[:k]]
    return best, scores[best]


def _query_blocks(queries: DataFrame) -> Iterator[list]:
    """Distinct query rows, a bounded number of bytes at a time."""
    block, held = [], 0
    for row in queries.select("item_id", "text").where("text <> ''").distinct().toLocalIterator():
        block.append((row.item_id, Counter(terms_of(row.text))))
        held += len(row.text.encode())
        if held >= QUERY_BYTES:
            yield block
            block, held = [], 0
    if block:
        yield block


def _search_block(index: DataFrame, block: list, totals: tuple[int, int], k: int) -> DataFrame:
    spark = index.sparkSession
    n_docs = totals[0]
    terms = spark.createDataFrame([(bytearray(t),) for t in sorted({t for _, q in block for t in q})], "term binary")
    lists = index.join(F.broadcast(terms), "term", "left_semi")  # at most QUERY_BYTES
    holding = {bytes(r.term): r.df for r in lists.groupBy("term").agg(F.sum("n_docs").alias("df")).collect()}
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in holding.items()}
    weighted = [{t: n * weight[t] for t, n in query.items() if t in weight} for _, query in block]
    shared = spark.sparkContext.broadcast(weighted)  # at most QUERY_BYTES of text

    def search(shard: pa.Table) -> pa.Table:
        found = {}
        for row in shard.select(INDEX_COLUMNS[1:]).to_pylist():
            if row["term"] is None:
                doc_ids, sizes = np.frombuffer(row["ends"], "<i8"), np.frombuffer(row["tops"], "<i8")
            else:
                found[row["term"]] = PostingList(row)
        parts = [best_of_shard(found, w, doc_ids, sizes, totals, k) for w in shared.value]
        which = np.concatenate([best for best, _ in parts])
        ids = doc_ids[which]
        return pa.table({
            "query": np.repeat(np.arange(len(parts)), [len(best) for best, _ in parts]),
            "doc_id": pa.array(ids, mask=ids == NO_ID), "score": np.concatenate([s for _, s in parts]),
        })

    parts = lists.unionByName(index.where("term is null"))
    heaps = parts.groupBy("shard").applyInArrow(search, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    items = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], "query long, item_id long")
    return saved(best.join(items, "query").select("item_id", "rank", "doc_id", "score"), "search-results")


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores above zero for each row of ``queries``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.
    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.  The queries pass
    through Spark's driver in blocks of bounded size, each of them one pass over the index.
    """
    totals = corpus_size(docs)
    results = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    if totals[0]:
        index = build_index(docs, *totals)
        for block in _query_blocks(queries):
            results = results.unionByName(_search_block(index, block, totals, k))
    return results
