"""Line dedup: a log-template tree over the lines of all documents.

Lines are parsed to a fixed depth, as log parsers do: by their number of tokens,
then by their leading tokens, with tokens that hold a digit taken as variable.
Within such a leaf, a token that few lines have at its place is a variable field
too.  How few does not depend on the size of the leaf, so a template that recurs in a small
corpus also does in a larger one that holds it.  What remains constant is the line's template.  The leading tokens are equal in
all lines of a leaf, so nearly all words after them must be constant as well.  Templates that recur
in many documents are boilerplate; each stays in the first document that has it
and is dropped from all others.

A line that another document has word for word is its own template, the most specific
one, and recurs from two documents on.

Everything is DataFrame expressions.  Counts are aggregated before they move, so a
line that a third of all documents share is no hot key.  Only lines of leaves that
many documents reach are looked at token by token.

Defined results for odd rows: null and empty texts stay as they are; blank lines
are never dropped; of repeated rows, all but one lose their recurring lines, or
none if they share an id; different texts with one id, or without any, are documents
of their own; rows without an id count as the last documents; an empty table gives an
empty result; all other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.tables import saved

VARIABLE = "<*>"
LEADING = 3
#: Share of the words after the leading tokens that must be constant.
LEAST_EQUAL = 0.8


def _document() -> Column:
    """A number for each pair of id and text, in the order of the ids."""
    place = F.coalesce("doc_id", F.lit(2**63 - 1)).cast("decimal(19,0)")
    return (place * F.lit(2**60) + F.shiftrightunsigned(F.xxhash64("text"), 4)).cast("decimal(38,0)")


def _masked(tokens: Column) -> Column:
    return F.transform(tokens, lambda t: F.when(t.rlike(r"\d"), F.lit(VARIABLE)).otherwise(t))


def _parsed(docs: DataFrame) -> DataFrame:
    """One row per line with a token: the document, place, content, hash and tree leaf."""
    lines = docs.where(F.col("text").isNotNull()).select(
        _document().alias("doc"), F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    tokens = F.array_remove(F.split("content", r"\s+"), "")
    leaf = F.xxhash64(F.size(tokens), _masked(F.slice(tokens, 1, LEADING)))
    return lines.where(F.col("content").rlike(r"\S")).select("doc", "line", "content", F.xxhash64(tokens).alias("whole"), leaf.alias("leaf"))


def recurring_lines(docs: DataFrame, least_documents: int = 10, least_constant: float = 0.5) -> DataFrame:
    """Lines whose template recurs: ``doc``, ``line`` and the template's ``first_doc``.

    A whole line recurs if two documents have it.  A template with variable fields recurs
    if at least ``least_documents`` documents have it, and at least the share
    ``least_constant`` of its tokens is constant.  A line that recurs in both ways is there twice.
    """
    lines = saved(_parsed(docs), "lines")
    places = lines.drop("content")
    copied = places.groupBy("whole").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc")).where("first_doc < last_doc")
    copies = places.join(copied, "whole").select("doc", "line", "first_doc")
    busy = (
        places.groupBy("leaf", "doc").agg(F.lit(1).alias("one"))
        .groupBy("leaf").agg(F.count("*").alias("documents"))
        .where(F.col("documents") >= least_documents)
    )
    busy = saved(busy.select("leaf"), "busy-leaves")
    words = F.size(F.filter("tokens", lambda token, place: (place >= LEADING) & (token != VARIABLE)))
    # Only these lines are split into tokens again.
    split = _masked(F.array_remove(F.split("content", r"\s+"), ""))
    tokens = lines.join(busy, "leaf").withColumn("tokens", split).select(
        "doc", "line", "leaf", F.size("tokens").alias("size"), words.alias("words"), F.posexplode("tokens").alias("place", "token")
    )
    tokens = saved(tokens.select("doc", "line", "leaf", "size", "words", "place", F.xxhash64("token").alias("token"), (F.col("token") == VARIABLE).alias("variable")), "line-tokens")
    constant = (
        tokens.where(~F.col("variable"))
        .groupBy("leaf", "place", "token").agg(F.count("*").alias("lines"))
        .where(F.col("lines") >= least_documents)
    )
    templates = (
        tokens.join(constant, ["leaf", "place", "token"])
        .groupBy("doc", "line", "leaf")
        .agg(
            F.sum(F.xxhash64("place", "token").cast("decimal(38,0)")).alias("template"),
            (F.count("*") / F.first("size")).alias("constant"),
            (F.count_if(F.col("place") >= LEADING) >= F.first("words") * LEAST_EQUAL).alias("equal"),
        )
        .where((F.col("constant") >= least_constant) & F.col("equal"))
    )
    templates = saved(templates.select("doc", "line", "leaf", "template"), "line-templates")
    recurring = (
        templates.groupBy("leaf", "template", "doc").agg(F.lit(1).alias("one"))
        .groupBy("leaf", "template").agg(F.count("*").alias("documents"), F.min("doc").alias("first_doc"))
        .where(F.col("documents") >= least_documents)
    )
    return templates.join(recurring, ["leaf", "template"]).select("doc", "line", "first_doc").unionByName(copies)


def without_recurring_lines(docs: DataFrame, least_documents: int = 10, least_constant: float = 0.5) -> DataFrame:
    """The table with recurring lines dropped from ``text``, and ``n_dropped`` added."""
    found = recurring_lines(docs, least_documents, least_constant)
    dropped = found.where("doc > first_doc").groupBy("doc").agg(F.collect_set("line").alias("_dropped"))
    # These lines grow with the corpus, so they are never broadcast.
    joined = docs.withColumn("_doc", _document()).join(dropped.withColumnRenamed("doc", "_doc").hint("merge"), "_doc", "left")
    kept = F.filter(F.split("text", "\n"), lambda content, line: ~F.array_contains(F.col("_dropped"), line))
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "n_dropped"]
    return joined.select(*columns, F.coalesce(F.size("_dropped"), F.lit(0)).alias("n_dropped"))
