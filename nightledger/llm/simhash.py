"""SimHash near-dedup: 64-bit fingerprints, linked exactly within a few bits.

All pairs of fingerprints that differ in at most three bits are found with
vantage-point trees.  Two such fingerprints differ in at most one bit in one of
their 32-bit halves, so there is one tree for each half, searched with radius one.
At every level a half goes to one side or the other by its Hamming distance to
the level's vantage point.  By the triangle inequality, two halves one bit apart
have distances at most one apart, so only those one step beyond the boundary
belong to both sides.  Fingerprints that share a leaf are compared in full.

Equal fingerprints are first reduced to one, so a text copied many times costs no
more than once.  Leaves with very many members are compared in blocks of bounded
size.  From each comparison come only the links of a spanning forest, not all
pairs.

Defined results for odd rows: null, empty and wordless texts have fingerprint
zero and link like any other; repeated rows stay; rows without an id join a group
but never name it unless no member has one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.components import components
from nightledger.llm.tables import saved

HALF = 32
#: Members that a leaf should have on average, and the most that one block compares.
LEAF_SIZE = 1500
BLOCK_SIZE = 20_000
#: Shingles whose bits are counted at a time.
SHINGLES_AT_ONCE = 50_000


def fingerprint(text: bytes | None, n_words: int) -> int:
    """The SimHash of a text's ``n_words``-word shingles, as an unsigned integer."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(n_words))) if len(words) >= n_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], "<u8")
    ones = np.zeros(64, np.uint64)
    for i in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[i : i + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, n_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits``, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), n_words) for text in batch.column(2)]
            bits = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(bits)], ["doc_id", "text_hash", "bits"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, bits long")


def vantage_points(n: int) -> np.ndarray:
    """``n`` points of 32 bits, any two of them 16 bits apart (rows of a Walsh matrix)."""
    bits = np.arange(HALF, dtype=np.uint32)
    return np.array(
        [np.sum((np.bitwise_count(bits & row) & 1).astype(np.uint64) << bits.astype(np.uint64)) for row in range(1, n + 1)],
        np.uint32,
    )


def _halves(bits: np.ndarray) -> list[np.ndarray]:
    unsigned = bits.view(np.uint64)
    return [(unsigned & 0xFFFFFFFF).astype(np.uint32), (unsigned >> np.uint64(HALF)).astype(np.uint32)]


def _boundaries(distinct: DataFrame, points: np.ndarray) -> np.ndarray:
    """For each half and level, the largest distance of the inner side.

    Distances are counted over all fingerprints; the boundary makes the inner
    side, with the step beyond it, about as large as the outer one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, len(points), HALF + 1), np.int64)
        for batch in batches:
            for tree, half in enumerate(_halves(batch.column(0).to_numpy())):
                for level, point in enumerate(points):
                    seen[tree, level] += np.bincount(np.bitwise_count(half ^ point), minlength=HALF + 1)
        place = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(seen.ravel()[place])], ["place", "n"])

    counts = np.zeros(2 * len(points) * (HALF + 1), np.int64)
    for place, n in distinct.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        counts[place] = n
    upto = counts.reshape(2, len(points), HALF + 1).cumsum(axis=2)
    inner, outer = upto[:, :, 1:], upto[:, :, -1:] - upto[:, :, :-1]
    return np.argmin(np.maximum(inner, outer), axis=2)


def _route(distinct: DataFrame, points: np.ndarray, boundaries: np.ndarray) -> DataFrame:
    """Each fingerprint with the leaves it belongs to, as ``leaf`` and ``bits``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy()
            for tree, half in enumerate(_halves(bits)):
                row, leaf = np.arange(len(bits)), np.full(len(bits), tree, np.int64)
                for point, boundary in zip(points, boundaries[tree]):
                    distance = np.bitwise_count(half ^ point)[row]
                    both = distance == boundary + 1
                    leaf = np.concatenate([2 * leaf + (distance > boundary), 2 * leaf[both]])
                    row = np.concatenate([row, row[both]])
                yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(bits[row])], ["leaf", "bits"])

    return distinct.mapInArrow(run, "leaf long, bits long")


def spanning_links(bits: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever lies within ``most_bits`` of one another, directly or in steps."""
    left = np.unique(bits.view(np.uint64))
    ends: list[np.ndarray] = []
    roots: list[np.ndarray] = []
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count(left ^ reached.pop()) <= most_bits
            if near.any():
                found, left = left[near], left[~near]
                reached.extend(found)
                ends.append(found)
                roots.append(np.full(len(found), root))
    none = [np.zeros(0, np.uint64)]
    return np.concatenate(ends or none).view(np.int64), np.concatenate(roots or none).view(np.int64)


def links(distinct: DataFrame, most_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``most_bits`` (up to 3) apart."""
    if not 0 <= most_bits <= 3:
        raise ValueError("the trees search each half with radius one, which finds up to 3 bits")
    levels = int(np.clip(np.ceil(np.log(max(distinct.count(), 1) / LEAF_SIZE) / -np.log(0.57)), 0, HALF - 1))
    points = vantage_points(levels)
    members = _route(distinct, points, _boundaries(distinct, points)) if levels else distinct.select(F.lit(0).cast("long").alias("leaf"), "bits")
    blocks = members.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_SIZE).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    paired = (
        members.join(blocks, "leaf")
        .select("leaf", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("leaf", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        a, b = spanning_links(group["bits"].to_numpy(), most_bits)
        return pd.DataFrame({"a": a, "b": b})

    return paired.groupBy("leaf", "i", "j").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, n_words: int = 3, most_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``fingerprint`` (16 hex digits), ``component_id``, ``is_first``.

    Documents whose fingerprints differ in at most ``most_bits`` bits are linked;
    ``component_id`` is the smallest document id reachable over such links.  ``is_first``
    is true for one id and text of each group, also where ids are shared or missing.
    """
    marked = saved(fingerprints(docs, n_words), "fingerprints")
    document = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = saved(marked.groupBy("bits").agg(F.min(document).alias("first")), "distinct-fingerprints")
    roots = components(links(distinct.select("bits"), most_bits)).withColumnRenamed("node", "bits")
    rooted = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("group"))
    members = rooted.join(groups, "root").select("bits", "group")
    return marked.join(members, "bits").select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("group.doc_id").alias("component_id"), (document == F.col("group")).alias("is_first"),
    )
