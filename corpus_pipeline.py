"""From raw documents to token ids: the corpus stages in their order.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the other tables,
and returns a DataFrame.  ``run`` writes every stage's result to the shared folder and
starts the next one from it, so a lost executor never reaches back further than one
stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm import byte_bpe, decontamination, line_templates, outliers, simhash
from nightledger.llm.tables import read_table, saved


def _texts_of(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """The documents whose id and text are among the found ones, or are not (``left_anti``)."""
    keys = found.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct()
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["id"]) & (F.xxhash64(docs["text"]) == keys["hash"]), how)


def keep_ordinary(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _texts_of(docs, outliers.quality_rules(docs).where("kept"), "left_semi")


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without boilerplate lines; ``n_chars`` counts what is left."""
    cut = line_templates.without_recurring_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    first = simhash.near_duplicates(docs, n_words=3, most_bits=3).where("is_first")
    return _texts_of(docs, first, "left_semi").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.contaminated(docs, read_table(spark, folder, "benchmark"))
    return _texts_of(docs, found, "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and the digest of the text they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    n_tokens = (F.length("ids") / 4).cast("long")
    return coded.select("doc_id", n_tokens.alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", keep_ordinary),
    ("line dedup", drop_recurring_lines),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table ``documents`` of the folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
