"""Byte-level BPE encoding and decoding of texts of any length.

A long text is cut into chunks that overlap.  Each chunk is pre-tokenised on its
own, in parallel.  Where two neighbours find a pre-token boundary at the same
place of their overlap, they have resynchronised: the text is cut there, and the
pieces are encoded separately.  Their ids, joined in order, are those of the whole
text.  Decoding joins the raw bytes of the tokens.

Defined results for odd rows: a null text is an empty one and has no tokens;
repeated rows and rows without an id stay; an empty table gives an empty result;
columns other than the id and text are ignored.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.tables import saved

#: The split pattern that the vocabulary was made with.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def read_ranks(ranks_file: str) -> bytes:
    """The content of a rank file, to be sent to the tasks; such files hold a few megabytes."""
    with open(ranks_file, "rb") as file:
        return file.read()


def cut_points(text: str) -> list[int]:
    """Ends of pre-tokens at which the text can be cut without changing its tokens.

    A cut after white space could change how the white space before it is split,
    so only ends after another character count.  The last pre-token may go on
    beyond the text and is left out.
    """
    ends = [match.end() for match in regex.finditer(PATTERN, text)]
    return [end for end in ends[:-1] if not text[end - 1].isspace()]


def _with_binary(df: DataFrame, column: str, name: str, change: Callable) -> DataFrame:
    """``df`` with ``change(value)`` of one column, as the binary column ``name``, in its place."""
    at = df.columns.index(column)
    others = [field for i, field in enumerate(df.schema.fields) if i != at]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + [f"{name} binary"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([change(value.as_py()) for value in batch.column(at)], pa.binary())
            rest = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays([*rest, values], [*(f.name for f in others), name])

    return df.mapInArrow(run, schema)


def _encoded(df: DataFrame, ranks: bytes) -> DataFrame:
    def ids(text: str) -> bytes:
        return np.array(_encoding(ranks).encode_ordinary(text), "<u4").tobytes()

    return _with_binary(df, "text", "ids", ids)


def _cuts(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """For each text (``row``), the places where neighbouring chunks resynchronise."""
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk))
    part = F.substring("text", F.col("start") + 1, F.lit(chunk + overlap))
    chunks = texts.select("row", "text", F.explode(starts).alias("start")).select("row", "start", part.alias("part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cut_points(value.as_py()) for value in batch.column(2)]
            head = [[p for p in points if p <= overlap] for points in found]
            tail = [[p - chunk for p in points if p >= chunk] for points in found]
            lists = [pa.array(each, pa.list_(pa.int64())) for each in (head, tail)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], ["row", "start", "head", "tail"])

    tokenised = chunks.repartition("row", "start").mapInArrow(
        run, "row long, start int, head array<long>, tail array<long>"
    )
    text = Window.partitionBy("row")
    agreed = F.array_min(F.array_intersect("tail", F.lead("head").over(text.orderBy("start"))))
    met = tokenised.select("row", "start", (F.col("start") + chunk + agreed).alias("cut"))
    # A chunk is only known to be in step while all chunks before it met their neighbours.
    apart = F.min(F.when(F.col("cut").isNull(), F.col("start"))).over(text)
    return met.withColumn("apart", apart).where("start < apart").select("row", "cut")


def encode(docs: DataFrame, ranks: bytes, chunk: int = 50_000, overlap: int = 1_000) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every text.

    ``chunk`` and ``overlap`` count characters; texts of up to one chunk need no
    cutting.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    whole = _encoded(texts.where(F.length("text") <= chunk), ranks)
    long = saved(
        texts.where(F.length("text") > chunk).select(F.monotonically_increasing_id().alias("row"), "*"), "long-texts"
    )
    cuts = _cuts(long, chunk, overlap).groupBy("row").agg(F.sort_array(F.collect_list("cut")).alias("cuts"))
    begins = F.concat(F.array(F.lit(0).cast("long")), F.coalesce("cuts", F.array().cast("array<long>")))
    pieces = (
        long.join(cuts, "row", "left")
        .select("row", "doc_id", "text", begins.alias("begins"))
        .select("row", "doc_id", "text", "begins", F.posexplode("begins").alias("piece", "begin"))
        .select(
            "row",
            "doc_id",
            "piece",
            F.substring(
                "text",
                (F.col("begin") + 1).cast("int"),
                (F.coalesce(F.get("begins", F.col("piece") + 1), F.length("text")) - F.col("begin")).cast("int"),
            ).alias("text"),
        )
        .repartition("row", "piece")
    )
    joined = _encoded(pieces, ranks).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("parts")
    )
    ids = F.aggregate("parts", F.lit(b""), lambda before, part: F.concat(before, part["ids"]))
    return whole.unionByName(joined.select("doc_id", ids.alias("ids")))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The table with the ids' raw bytes, as the binary column ``decoded``, added."""

    def text(ids: bytes) -> bytes:
        return _encoding(ranks).decode_bytes(np.frombuffer(ids, "<u4").tolist())

    return _with_binary(encoded.withColumn("coded", F.col("ids")), "coded", "decoded", text)
