"""Benchmark decontamination: rare seeds join texts to test items, then alignment scores them.

Seeds are pairs of neighbouring words.  An edit breaks an aligned passage in two at most,
and costs one.  So an alignment that scores ``n`` has at least ``n - 1`` of its item's pairs.
Leaving out the item's most common pairs, half of ``n - 1``, a copy still holds half of
``n - 1`` of the rest: those rare pairs are the item's seeds.  How rare a pair is, is counted
over all texts.  Texts join the items with which they share enough seeds, and where an item's pairs
lie close together, that passage is aligned with it word by word (Smith-Waterman), which
also scores paraphrased and edited copies.  No copy that reaches the least score is passed
over, however common its words are.

The texts are read once for their pairs and once more, where they join an item, to be
aligned.  Pairs that no item has are left out at once by a bit table of fixed size, which
is all that is sent to every task.

Defined results for odd rows: null and empty texts hold nothing; items of fewer
than three words match nothing; repeated rows, documents or
items, are reported alike; rows without an id are reported with a null id; an empty
table on either side gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.tables import saved

WORDS = re.compile(r"\w+")
#: Fewer aligned words are no copy.
LEAST_WORDS = 3
#: So many aligned words are a copy, whatever share of the item they are.
LONG_PASSAGE = 30
#: Words, or alignments of shared passages, that a task remembers.
REMEMBERED = 500_000
#: The bit table has a bit for each value of a pair's first 24 bits: 2 MB.
TABLE_BITS = 24


class Codes(dict):
    """A 64-bit number for every word, the same in all tasks."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = code = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return code

    def of(self, text: str) -> np.ndarray:
        words = WORDS.findall(text.lower())
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def word_pairs(words: np.ndarray) -> np.ndarray:
    """A number for each two neighbouring words."""
    return words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]


def alignment_score(item: np.ndarray, passage: np.ndarray) -> int:
    """The best local alignment (Smith-Waterman) of two word sequences.

    A shared word counts one; a changed, added or missing word costs one.
    """
    steps = np.arange(len(passage) + 1)
    above, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        row = np.maximum(above - 1, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(row + steps) - steps  # words that only the passage has
        best = max(best, int(row.max()))
        above = row
    return best


def _passages(places: np.ndarray, least: int, size: int) -> list[tuple[int, int]]:
    """Where enough shared pairs lie as close together as in a copy of an item of ``size`` words."""
    begins, ends = places[: len(places) - least + 2], places[least - 2 :]
    near = ends - begins <= 2 * size - least
    begins, ends = begins[near], ends[near] + 2
    if not len(begins):
        return []
    first = np.flatnonzero(np.concatenate([[True], begins[1:] > ends[:-1]]))
    return list(zip(begins[first].tolist(), ends[np.append(first[1:], len(ends)) - 1].tolist()))


def _item_pairs(items: DataFrame, least: float) -> DataFrame:
    """Each item's pairs, repeats included, with the score that its copies must reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes()
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = codes.of(text.as_py())
                if len(words) >= LEAST_WORDS:
                    pairs = word_pairs(words).view(np.int64)
                    score = min(max(int(np.ceil(len(words) * least - 1e-9)), LEAST_WORDS), LONG_PASSAGE)
                    columns = [np.full(len(pairs), item), pairs, np.full(len(pairs), score)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "pair", "least"])

    return items.select("item", "item_text").dropDuplicates(["item"]).mapInArrow(run, "item long, pair long, least long")


def _bit_table(pairs: DataFrame) -> np.ndarray:
    """One bit for each start of a pair that items have."""
    start = F.shiftrightunsigned("pair", 64 - TABLE_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(pair, {64 - TABLE_BITS}) & 63 as int))")
    table = np.zeros(2 ** (TABLE_BITS - 6), np.int64)
    for place, bits in pairs.groupBy(F.shiftrightunsigned(start, 6)).agg(F.bit_or(bit)).collect():
        table[place] = bits
    return table.view(np.uint64)


def _shared_pairs(texts: DataFrame, table: np.ndarray) -> DataFrame:
    """The different pairs of each text that items may have, once for equal texts."""
    sent = texts.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, bits = Codes(), sent.value
        for batch in batches:
            found = []
            for text in batch.column(1):
                pairs = word_pairs(codes.of(text.as_py()))
                start = pairs >> np.uint64(64 - TABLE_BITS)
                held = bits[start >> np.uint64(6)] >> (start & np.uint64(63)) & np.uint64(1)
                found.append(np.unique(pairs[held.astype(bool)]).view(np.int64))
            ends = np.cumsum([0, *map(len, found)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["text_hash", "pairs"])

    found = texts.select("text_hash", "text").mapInArrow(run, "text_hash long, pairs array<long>")
    return found.where(F.size("pairs") > 1).dropDuplicates(["text_hash"])


def _seeds(item_pairs: DataFrame, shared: DataFrame) -> DataFrame:
    """Each item's rare pairs, how often it has them, and how many of them a copy must hold."""
    texts_with = shared.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts"))
    rarest = Window.partitionBy("item").orderBy(F.coalesce("texts", F.lit(0)), "pair")
    ranked = item_pairs.join(texts_with, "pair", "left").withColumns(
        {"rank": F.row_number().over(rarest), "size": F.count("*").over(Window.partitionBy("item"))}
    )
    left_out = F.floor((F.col("least") - 1) / 2)
    rare = ranked.where(F.col("rank") <= F.col("size") - left_out)
    return rare.groupBy("item", "pair", (F.col("least") - 1 - left_out).alias("enough")).agg(F.count("*").alias("times"))


def _aligned(pairs: DataFrame) -> DataFrame:
    """The scores of texts and the items they may hold, where these are high enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, known, last, words = Codes(), {}, None, None
        for batch in batches:
            doc_ids, hashes, item_ids, items, needed = (batch.column(i).to_pylist() for i in (0, 1, 3, 5, 6))
            rows = []
            for i, text_hash in enumerate(hashes):
                if text_hash != last:
                    last, words = text_hash, codes.of(batch.column(2)[i].as_py())
                item = codes.of(items[i])
                shared = np.flatnonzero(np.isin(word_pairs(words), word_pairs(item)))
                best = 0
                for begin, end in _passages(shared, needed[i], len(item)) if len(shared) >= needed[i] - 1 else []:
                    key = (items[i], words[begin:end].tobytes())
                    if key not in known:
                        if len(known) >= REMEMBERED // 10:
                            known.clear()
                        known[key] = alignment_score(item, words[begin:end])
                    best = max(best, known[key])
                if best >= needed[i]:
                    rows.append((doc_ids[i], text_hash, item_ids[i], best / len(item)))
            columns = zip(*rows) if rows else ([], [], [], [])
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), kind) for c, kind in zip(columns, kinds)], ["doc_id", "text_hash", "item_id", "score"]
            )

    return pairs.mapInArrow(run, "doc_id long, text_hash long, item_id long, score double")


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of documents and the test items they hold: ``doc_id``, ``text_hash``, ``item_id``, ``score``.

    ``score`` is the alignment score as a share of the item's length: one for an
    exact copy.  Pairs from ``least`` on are reported, and those with a long passage.
    """
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    items = benchmark.where(F.col("text").isNotNull()).select(
        "item_id", F.xxhash64("text").alias("item"), F.col("text").alias("item_text")
    )
    item_pairs = saved(_item_pairs(items, least), "item-pairs")
    shared = saved(_shared_pairs(texts, _bit_table(item_pairs)), "shared-pairs")
    joined = shared.select("text_hash", F.explode("pairs").alias("pair")).join(_seeds(item_pairs, shared), "pair")
    likely = joined.groupBy("text_hash", "item", "enough").agg(F.sum("times").alias("times")).where("times >= enough")
    stated = items.join(item_pairs.select("item", "least").distinct(), "item")
    likely = saved(likely.select("text_hash", "item"), "likely-items").join(stated, "item")
    return _aligned(
        texts.join(likely, "text_hash").select("doc_id", "text_hash", "text", "item_id", "item", "item_text", "least")
    )
