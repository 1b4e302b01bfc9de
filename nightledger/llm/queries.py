"""The corpus operators applied to whole tables, with their production parameters.

Each function takes a session and the folder of the tables and returns one small
row per document, page or conversation: digests and counts in place of texts.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger import storage
from nightledger.llm import (
    byte_bpe,
    chat_templates,
    decontamination,
    line_templates,
    outliers,
    pseudonyms,
    ranked_search,
    repeats,
    simhash,
    token_files,
    url_filter,
    warc,
)
from nightledger.llm.tables import read_table


def _tokenizer(name: str) -> str:
    """A public vocabulary file, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    judged = outliers.quality_rules(read_table(spark, folder, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in freshly written token files."""
    target = storage.job_dir(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), target, end_id=2
    )
    stored = token_files.read_token_files(spark, target)
    n_tokens = (F.length("ids") / 4).cast("long")
    return stored.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), n_words=3, most_bits=3)
    return groups.select("doc_id", "fingerprint", "component_id")


def line_templates_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its recurring lines."""
    return line_templates.without_recurring_lines(read_table(spark, folder, "documents"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by linked pseudonyms.

    Without a ``PSEUDONYM_KEY`` the key is random, so pseudonyms are linked within this run only.
    """
    key = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)
    return pseudonyms.pseudonymised(read_table(spark, folder, "documents"), key).select("doc_id", "text", "n_replaced")


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of its decoded bytes."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    coded = byte_bpe.decode(byte_bpe.encode(read_table(spark, folder, "documents"), ranks), ranks)
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its alignment score."""
    found = decontamination.contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return found.select("doc_id", "item_id", "score")


#: Words that mark a host as unwanted; URLs with and without them train the filter.
UNWANTED = ["casino", "bets", "pills", "adult", "spam", "porn", "viagra"]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict for every page's URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    bad = url_filter.host_of(F.col("url")).rlike("|".join(UNWANTED))
    labelled = pages.where(F.col("url").isNotNull()).select("url", bad.cast("int").alias("bad"))
    judged = url_filter.judge(
        pages, labelled, block=["net/", "example.com/de/"], allow=["example.net/en/", "org/fr/"]
    )
    return judged.select("page_id", "host", "path", "rule", "verdict")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of every conversation, read back from its formatted text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            turns, learnt, sizes, spans = sha256(), sha256(), [0, 0], 0

            def texts() -> Iterator[str]:
                for part in parts:
                    sizes[0] += len(part["text"])
                    for begin, end in part["learnt"]:
                        text = chat_templates.unescape(part["text"][begin:end])
                        learnt.update(text.encode())
                        sizes[1] += len(text)
                    yield part["text"]

            for role, text in chat_templates.read_turns(texts()):
                turns.update(f"{role}\n{text}\n".encode())
                spans += 1
            row = (conv_id, spans, turns.hexdigest(), sizes[1], learnt.hexdigest(), sizes[0])
            yield pa.RecordBatch.from_pylist([dict(zip(names, row))], pa.schema(list(zip(names, kinds))))

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    schema = ", ".join(f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in zip(names, kinds))
    return chat_templates.formatted(conversations).mapInArrow(run, schema)


def long_repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier ones hold in 50-byte strings, and what remains."""
    cut = repeats.without_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, with their scores."""
    return ranked_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=20)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Length, digest and kind of every page's record in freshly written WARC archives."""
    target = storage.job_dir(spark, "archives")
    pages = read_table(spark, folder, "pages").select(
        F.col("page_id").alias("id"), F.col("url").alias("target"), F.encode("html", "UTF-8").alias("payload")
    )
    warc.write_archives(warc.with_revisits(pages), target)
    return warc.read_archives(spark, target).select(
        F.col("id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), "refers_to",
    )
