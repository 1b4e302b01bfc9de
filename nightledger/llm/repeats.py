"""Exact removal of long repeats: strings of 50 bytes that an earlier document holds.

Texts that can share a 50-byte string are brought together by anchors.  Every 50-byte
window names one of its 24-byte substrings, the one with the least hash; equal windows
name equal anchors.  Anchors that only one document has are dropped after one pass.
Around the others, 76 bytes hold all windows that can name them.  Per anchor bucket,
those surroundings go into a run-length compressed Burrows-Wheeler index, which is
small because copies repeat each other, and matching them against it tells for every
window the first document that holds it.

Anchors and surroundings that many documents of a batch have are reduced to one before they
move, so a text or passage that a third of all documents share is no hot key.

Defined results for odd rows: a null text is an empty one; texts of fewer than 50 bytes
keep everything; rows without an id count as the last documents; rows that share an id do
not remove from one another; an empty table gives an empty result; columns other than the
id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.run_length_index import RunLengthIndex
from nightledger.llm.tables import saved

WIDTH = 50
ANCHOR = 24
#: Windows that can name one anchor, and bytes that hold them all.
REACH = WIDTH - ANCHOR
SPAN = WIDTH + REACH
#: Bytes of text whose anchors, or surroundings, one bucket holds on average.
BUCKET_BYTES = 16_000_000
#: Surroundings in one index.
INDEX_ROWS = 20_000


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors that the text's windows name."""
    if len(text) < WIDTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    n = len(text) - ANCHOR + 1
    hashes = _mixed(_mixed(_mixed(words[:n].copy()) ^ words[8 : 8 + n]) ^ words[16 : 16 + n])
    # The low bits hold the place, so the least value tells where it is; ties go to the left.
    bits = np.uint64(int(n).bit_length())
    least = (hashes >> bits << bits) | np.arange(n, dtype=np.uint64)
    reach, step = REACH + 1, 1
    while 2 * step <= reach:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if step < reach:
        least = np.minimum(least[: -(reach - step)], least[reach - step :])
    places = np.unique(least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return places, hashes[places]


def _grouped(order: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where a new value begins among the ordered values."""
    ordered = values[order]
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def _shared(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether another text has the hash too, and one place for each hash."""
    order = np.lexsort([keys, hashes])
    starts = _grouped(order, hashes)
    sizes = np.diff(np.append(starts, len(order)))
    ordered = keys[order]
    several = ordered[starts] != ordered[starts + sizes - 1]
    shared = np.empty(len(order), bool)
    shared[order] = np.repeat(several, sizes)
    return shared, order[starts]


def _packed(bucket: int, shared: bool, hashes: np.ndarray, keys: np.ndarray, places: np.ndarray) -> dict:
    short = hashes.view(np.uint8).reshape(-1, 8)[:, :6]
    return {
        "bucket": bucket, "shared": shared, "hashes": short.tobytes(), "keys": keys.tobytes(),
        "places": places.astype("<u4").tobytes(),
    }


def _shared_anchors(texts: DataFrame, n_buckets: int) -> DataFrame:
    """For each text (``key``), places of anchors that other texts have too."""
    schema = pa.schema([("bucket", pa.int64()), ("shared", pa.bool_())] + [(c, pa.binary()) for c in ("hashes", "keys", "places")])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            found = [anchors(text.as_py()) for text in batch.column(2)]
            if not sum(len(places) for places, _ in found):
                continue
            places, hashes = (np.concatenate(part) for part in zip(*found))
            keys = np.repeat(batch.column(0).to_numpy(), [len(p) for p, _ in found])
            shared, one_each = _shared(hashes, keys)
            rows = [_packed(number % n_buckets, True, hashes[shared], keys[shared], places[shared])]
            # What one text holds several times is asked about at every place, as its copies differ around it.
            asked = np.union1d(np.flatnonzero(~shared), one_each)
            bucket = (hashes[asked] >> np.uint64(40)) % np.uint64(n_buckets)
            order = np.argsort(bucket, kind="stable")
            for part in np.split(order, _grouped(order, bucket)[1:]):
                chosen = asked[part]
                rows.append(_packed(int(bucket[part[0]]), False, hashes[chosen], keys[chosen], places[chosen]))
            yield pa.RecordBatch.from_pylist(rows, schema)

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        known, asked = group[group["shared"]], group[~group["shared"]]
        keys = np.frombuffer(b"".join(asked["keys"]), np.int64)
        places = np.frombuffer(b"".join(asked["places"]), "<u4")
        if len(keys):
            hashes = np.zeros((len(keys), 8), np.uint8)
            hashes[:, :6] = np.frombuffer(b"".join(asked["hashes"]), np.uint8).reshape(-1, 6)
            shared, _ = _shared(hashes.view(np.uint64).ravel(), keys)
            keys, places = keys[shared], places[shared]
        keys = np.concatenate([keys, np.frombuffer(b"".join(known["keys"]), np.int64)])
        places = np.concatenate([places, np.frombuffer(b"".join(known["places"]), "<u4")])
        if not len(keys):
            return pd.DataFrame({"key": [], "places": []})
        order = np.argsort(keys, kind="stable")
        starts = _grouped(order, keys)
        return pd.DataFrame(
            {"key": keys[order][starts], "places": [part.tobytes() for part in np.split(places[order], starts[1:])]}
        )

    packed = texts.mapInArrow(scan, "bucket long, shared boolean, hashes binary, keys binary, places binary")
    return packed.groupBy("bucket").applyInPandas(meet, "key long, places binary")


def _surroundings(text: bytes, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor, where the bytes around it begin, how many there are, and those bytes."""
    begins = np.maximum(places - REACH, 0)
    lengths = np.minimum(places + WIDTH, len(text)) - begins
    at = np.minimum(begins[:, None] + np.arange(SPAN), len(text) - 1)
    return begins, lengths, np.frombuffer(text, np.uint8)[at] * (np.arange(SPAN) < lengths[:, None])


def _later(rows: np.ndarray, lengths: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether an earlier document has the same surroundings."""
    padded = np.zeros((len(rows), 80), np.uint8)
    padded[:, :SPAN] = rows
    hashes = lengths.astype(np.uint64)
    for column in padded.view(np.uint64).T:
        hashes = _mixed(hashes) ^ column
    _, same = np.unique(_mixed(hashes), return_inverse=True)
    first = np.full(same.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, same, docs)
    return docs > first[same]


def _with_common_windows(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places of the surroundings that may share a window with others, by the windows' hashes.

    The rest has an anchor in common with other documents but nothing longer, so it neither
    loses bytes nor takes any from others.
    """
    begins = np.arange(SPAN - WIDTH + 1)
    words = np.ndarray((len(rows), SPAN - 7), "<u8", np.ascontiguousarray(rows), strides=(SPAN, 1))
    hashes = np.zeros((len(rows), len(begins)), np.uint64)
    for word in (*range(0, WIDTH - 7, 8), WIDTH - 8):
        hashes = _mixed(hashes ^ words[:, word : word + len(begins)])
    row, begin = np.nonzero(begins + WIDTH <= lengths[:, None])
    found = hashes[row, begin]
    order = np.argsort(found)
    same = found[order[1:]] == found[order[:-1]]
    common = np.append(same, False) | np.append(False, same)
    return np.unique(row[order[common]])


def _in_earlier(rows: np.ndarray, lengths: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes, as (row, begin, end), whose windows an earlier document holds."""
    index = RunLengthIndex(rows, lengths, docs, WIDTH)
    removed = index.first_documents(WIDTH) < docs[:, None]
    removed &= np.arange(removed.shape[1]) + WIDTH <= lengths[:, None]
    edges = np.diff(np.pad(removed, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, begin = np.nonzero(edges == 1)
    return row, begin, np.nonzero(edges == -1)[1] + WIDTH - 1


def _merged(keys: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same bytes of each text in runs that neither overlap nor touch."""
    if not len(keys):
        return keys, begins, ends
    order = np.lexsort([begins, keys])
    keys, begins, ends = keys[order], begins[order], ends[order]
    # Each text has a range of places of its own, so one running maximum serves them all.
    base = np.cumsum(np.append(0, keys[1:] != keys[:-1])) * (int(ends.max()) + 1)
    reached = np.maximum.accumulate(ends + base)
    first = np.flatnonzero(np.append(True, (begins + base)[1:] > reached[:-1]))
    last = np.append(first[1:], len(keys)) - 1
    return keys[first], begins[first], (reached - base)[last]


#: Columns of packed surroundings and the type of their numbers.
PACKED = {"anchors": "<u8", "keys": "<i8", "docs": "<i8", "begins": "<u4", "lengths": "<u4", "content": "u1"}


def _unpacked(rows: pd.DataFrame) -> list[np.ndarray]:
    columns = [np.frombuffer(b"".join(rows[name]), kind) for name, kind in PACKED.items()]
    return [c.astype(np.int64) if kind == "<u4" else c for c, kind in zip(columns, PACKED.values())]


def _removed_runs(marked: DataFrame, n_buckets: int) -> DataFrame:
    """Runs of bytes to remove: ``key``, ``begin``, ``end``; those of different buckets may overlap."""

    def packed(bucket: int, *columns: np.ndarray) -> dict:
        """Many surroundings in one row, which takes less room on its way than a row for each."""
        values = {name: c.astype(kind).tobytes() for (name, kind), c in zip(PACKED.items(), columns)}
        return {"bucket": bucket, **values}

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int64()), *[(name, pa.binary()) for name in PACKED]])
        for number, batch in enumerate(batches):
            parts = []
            for key, doc, text, lists in zip(*(column.to_pylist() for column in batch.columns)):
                places = np.unique(np.frombuffer(b"".join(lists), "<u4").astype(np.int64))
                begins, lengths, rows = _surroundings(text, places)
                hashes = _anchor_hashes(text, places)
                parts.append((hashes, np.full(len(places), key), np.full(len(places), doc), begins, lengths, rows))
            if not parts:
                continue
            hashes, keys, docs, begins, lengths, rows = (np.concatenate(part) for part in zip(*parts))
            later = _later(rows, lengths, docs)  # these are settled: only the runs they make go on
            none = np.zeros(0, np.int64)
            texts, starts, ends = _merged(keys[later], begins[later], (begins + lengths)[later])
            out = [packed(number % n_buckets, none, texts, none, starts, ends - starts, none)]
            open_ = np.flatnonzero(~later)
            bucket = (hashes[open_] % np.uint64(n_buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            for part in np.split(order, _grouped(order, bucket)[1:]) if len(order) else []:
                some = open_[part]
                out.append(packed(int(bucket[part[0]]), hashes[some], keys[some], docs[some], begins[some], lengths[some], rows[some]))
            yield pa.RecordBatch.from_pylist(out, schema)

    def match(group: pd.DataFrame) -> pd.DataFrame:
        settled = group["anchors"].str.len() == 0
        _, keys, _, begins, lengths, _ = _unpacked(group[settled])
        out = [(keys, begins, begins + lengths)]
        hashes, keys, docs, begins, lengths, rows = _unpacked(group[~settled])
        if len(hashes):
            order = np.argsort(hashes, kind="stable")
            hashes, keys, docs, begins, lengths = (c[order] for c in (hashes, keys, docs, begins, lengths))
            rows = rows.reshape(-1, SPAN)[order]
            later = _later(rows, lengths, docs)
            out.append((keys[later], begins[later], (begins + lengths)[later]))
            open_ = np.flatnonzero(~later)
            sizes = np.diff(np.append(_grouped(open_, hashes), len(open_)))
            open_ = open_[np.repeat(sizes > 1, sizes)]
            while len(open_):
                cut = min(INDEX_ROWS, len(open_))
                cut = int(np.searchsorted(hashes[open_], hashes[open_[cut - 1]], "right"))
                part, open_ = open_[:cut], open_[cut:]
                part = part[_with_common_windows(rows[part], lengths[part])]
                if not len(part):
                    continue
                row, begin, end = _in_earlier(rows[part], lengths[part], docs[part])
                at = begins[part][row]
                out.append((keys[part][row], at + begin, at + end))
        return pd.DataFrame(dict(zip(("key", "begin", "end"), _merged(*map(np.concatenate, zip(*out))))))

    schema = "bucket long, " + ", ".join(f"{name} binary" for name in PACKED)
    return marked.mapInArrow(collect, schema).groupBy("bucket").applyInPandas(match, "key long, begin long, end long")


def _anchor_hashes(text: bytes, places: np.ndarray) -> np.ndarray:
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    return _mixed(_mixed(_mixed(words[places]) ^ words[places + 8]) ^ words[places + 16])


def _cut(text: bytes, runs: list) -> tuple[bytes, int, int]:
    """The text without the runs, the number of removed bytes, and of maximal removed runs."""
    kept, at, spans = [], 0, 0
    end = -1
    for begin, stop in sorted((run["begin"], run["end"]) for run in runs or []):
        if begin > end:
            spans += 1
            kept.append(text[at:begin])
        end = max(end, stop)
        at = end
    kept.append(text[at:])
    left = b"".join(kept)
    return left, len(text) - len(left), spans


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that an earlier one holds in 50-byte strings.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the
    remaining bytes.
    """
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select(
        F.xxhash64("doc_id", "text").alias("key"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), content.alias("text"), "doc_id"
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(docs.sparkSession.sparkContext.defaultParallelism * 4, size // BUCKET_BYTES)
    shared = saved(_shared_anchors(texts.select("key", "doc", "text"), n_buckets), "shared-anchors")
    places = shared.groupBy("key").agg(F.collect_list("places").alias("places"))
    marked = texts.join(places, "key").select("key", "doc", "text", "places")
    runs = saved(_removed_runs(marked, n_buckets), "repeated-runs")
    by_text = runs.groupBy("key").agg(F.collect_set(F.struct("begin", "end")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [_cut(text, runs) for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            kept, removed, spans = zip(*results) if results else ([], [], [])
            sizes = [len(k) + r for k, r in zip(kept, removed)]
            columns = [pa.array(list(c), pa.int64()) for c in (sizes, removed, spans)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(list(kept), pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(by_text, "key", "left").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
