"""Quality rules: fixed limits on each text, then robust multivariate outliers.

Every document gets a vector of transformed text statistics.  For each
language and source, the minimum covariance determinant (MCD) estimate gives
the centre and spread of the ordinary documents: starting from medians and
interquartile ranges, *concentration steps* repeatedly fit mean and covariance
to the closest three quarters of the group.  Documents at a large Mahalanobis
distance from their group's centre are rejected.

Everything is DataFrame expressions.  The text is read once; the steps work on
a saved table of a few numbers per document and only move sums and counts per
group, so a source that holds a third of all rows is reduced before any
shuffle.

Defined results for odd rows: a null or empty text has no words and fails the
fixed limits; null languages or sources form groups of their own; repeated
rows are judged alike; an empty table gives an empty result; columns other than
the id, text, language and source are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.tables import SPACES, saved

STATS = ["x0", "x1", "x2", "x3"]
PAIRS = list(combinations_with_replacement(range(len(STATS)), 2))
#: Least standard deviation of each statistic, so that a group of near-identical
#: documents does not reject every small difference.
LEAST_SPREAD = [0.5, 0.05, 0.06, 0.05]
#: Words of five letters that means and shares count on top of the text's own.
PRIOR_WORDS = 40
#: Median of the chi-squared distribution with four degrees of freedom.
MEDIAN_DISTANCE = 3.3567
#: Weight, in documents, of the language's moments in those of each source.
PRIOR_DOCUMENTS = 30.0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def window_hashes(words: Column, width: int = 5) -> Column:
    """A hash of every run of ``width`` words in the array."""

    def windows(hashes: Column) -> Column:
        runs = F.transform(
            hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, width)])
        )
        return F.slice(runs, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0)))

    return let(F.transform(words, lambda w: F.xxhash64(w)), windows)


def words_in_repeats(windows: Column, width: int = 5) -> Column:
    """How many words the windows cover that occur twice or more among them."""
    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = let(
        ranked,
        lambda all_: F.filter(
            all_, lambda x, i: (F.get(all_, i - 1)["h"] == x["h"]) | (F.get(all_, i + 1)["h"] == x["h"])
        ),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["i"])),
        F.struct(F.lit(0).alias("words"), F.lit(-width).alias("last")),
        lambda seen, i: F.struct(
            (seen["words"] + F.least(F.lit(width), i - seen["last"])).alias("words"), i.alias("last")
        ),
    )["words"]
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def text_statistics(docs: DataFrame) -> DataFrame:
    """One row per document: counts over its whole text and the fixed-limit verdict.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_capitals``, ``n_dup_lines`` (lines with a word, equal to an earlier
    line), ``n_repeat_words`` (words in repeated five-word windows) and
    ``base_failed``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("long")

    # The arrays are columns of their own because several expressions read them.
    parts = docs.select(
        "doc_id",
        "lang",
        "source",
        F.xxhash64("text").alias("text_hash"),
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        count("[#*$%&|<>]").alias("n_symbols"),
        count("[A-Z]").alias("n_capitals"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    ).withColumn("windows", window_hashes(F.col("words")))
    repeats = words_in_repeats(F.col("windows")).cast("long")
    counted = parts.select(
        "doc_id",
        "lang",
        "source",
        "text_hash",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_capitals",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeats.alias("n_repeat_words"),
    )
    n = F.col("n_words")
    return counted.withColumn("base_failed", (n < 10) | (100 * F.col("n_repeat_words") > 20 * n))


def _with_vector(stats: DataFrame) -> DataFrame:
    """Adds the transformed statistics ``x0..x3``, null where the fixed limits failed.

    Means and shares count ``PRIOR_WORDS`` plain words on top of the text's own,
    so that the chance variation of a short text is not taken for an outlier.
    """
    n, chars = F.col("n_words").cast("double"), F.col("word_chars").cast("double")
    vector = [
        F.log(n),
        F.log((chars + PRIOR_WORDS * 5) / (n + PRIOR_WORDS)),
        F.sqrt(F.col("n_symbols") / (n + PRIOR_WORDS)),
        F.sqrt(F.col("n_capitals") / (chars + PRIOR_WORDS * 5)),
    ]
    return stats.select("*", *[F.when(~F.col("base_failed"), x).alias(name) for name, x in zip(STATS, vector)])


def _binned_quantiles(rows: DataFrame, keys: list[str], value: Column, per_unit: float, shares: list[float]):
    """Per key, the lowest bin of ``value`` at which each share of the rows is reached.

    Rows are counted per bin first, so only the counts move and a rerun gives
    the same quantiles.
    """
    binned = rows.groupBy(*keys, F.floor(value * per_unit).alias("bin")).agg(F.count("*").alias("n"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    reached = binned.withColumn("share", F.sum("n").over(upto) / F.sum("n").over(group))
    return reached.groupBy(*keys).agg(
        *[
            (F.min(F.when(F.col("share") >= share, F.col("bin"))) / per_unit).alias(f"q{i}")
            for i, share in enumerate(shares)
        ]
    )


def _same_group(left: DataFrame, right: DataFrame) -> Column:
    return left["lang"].eqNullSafe(right["lang"]) & left["source"].eqNullSafe(right["source"])


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row with the columns of its language and source."""
    return rows.join(groups, _same_group(rows, groups), "left").drop(groups["lang"], groups["source"])


def _first_estimate(rows: DataFrame) -> DataFrame:
    """Per group, medians as centre and interquartile ranges as a diagonal spread."""
    one_each = rows.select(
        "lang", "source", F.posexplode(F.array(*STATS)).alias("stat", "value")
    )
    quartiles = _binned_quantiles(one_each, ["lang", "source", "stat"], F.col("value"), 200, [0.25, 0.5, 0.75])
    columns = []
    for i, least in enumerate(LEAST_SPREAD):
        here = F.col("stat") == i
        spread = F.greatest((F.col("q2") - F.col("q0")) / 1.349, F.lit(least))
        columns += [F.max(F.when(here, F.col("q1"))).alias(f"m{i}"), F.max(F.when(here, spread)).alias(f"l{i}{i}")]
    zero = [F.lit(0.0).alias(f"l{i}{j}") for j, i in PAIRS if i != j]
    return quartiles.groupBy("lang", "source").agg(*columns).select("*", *zero)


def _distances(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Rows with ``d2``, their squared Mahalanobis distance by the group's Cholesky factor."""
    out = _with_group(rows, estimate)
    for i, stat in enumerate(STATS):
        rest = F.col(stat) - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"y{j}")
        out = out.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
    return out.select(*rows.columns, sum(F.col(f"y{i}") ** 2 for i in range(len(STATS))).alias("d2"))


def _fit(rows: DataFrame) -> DataFrame:
    """Per group, mean and Cholesky factor of the covariance of the given rows.

    Each source's moments are blended with those of its language, at the weight
    of ``PRIOR_DOCUMENTS`` documents, so that small sources have an estimate.
    """
    moments = [F.count("*").cast("double").alias("n")]
    moments += [F.sum(stat).alias(f"s{i}") for i, stat in enumerate(STATS)]
    moments += [F.sum(F.col(STATS[i]) * F.col(STATS[j])).alias(f"p{i}{j}") for i, j in PAIRS]
    sources = rows.groupBy("lang", "source").agg(*moments)
    names = sources.columns[2:]
    language = Window.partitionBy("lang")
    blended = sources.select(
        "lang",
        "source",
        *[
            (F.col(c) + PRIOR_DOCUMENTS * F.sum(c).over(language) / F.sum("n").over(language)).alias(c)
            for c in names
        ],
    )
    out = blended.select("*", *[(F.col(f"s{i}") / F.col("n")).alias(f"m{i}") for i in range(len(STATS))])
    for j in range(len(STATS)):
        for i in range(j, len(STATS)):
            value = F.col(f"p{j}{i}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            if i == j:
                value = F.sqrt(F.greatest(value, F.lit(LEAST_SPREAD[i] ** 2)))
            else:
                value = value / F.col(f"l{j}{j}")
            out = out.withColumn(f"l{i}{j}", value)
    return out.drop(*names)


def robust_distances(rows: DataFrame, share: float = 0.75, steps: int = 4) -> DataFrame:
    """Rows with ``d2``, their squared robust distance from the centre of their group.

    ``rows`` has ``lang``, ``source`` and ``x0..x3``; rows without statistics
    take no part and get no distance.  Each concentration step keeps the closest
    ``share`` of every group and fits mean and covariance to it, which never
    raises the covariance determinant.  Distances are scaled down where the
    group's median exceeds that of a normal sample.
    """
    vectors = rows.where(F.col(STATS[0]).isNotNull()).select("lang", "source", *STATS)
    log_distance = F.log(F.col("d2") + 1e-6)
    estimate = _first_estimate(vectors)
    for _ in range(steps):
        measured = _distances(vectors, estimate)
        cut = _binned_quantiles(measured, ["lang", "source"], log_distance, 50, [share])
        closest = _with_group(measured, cut).where(F.floor(log_distance * 50) / 50 <= F.col("q0"))
        estimate = saved(_fit(closest), "mcd-estimate")
    median = _binned_quantiles(_distances(vectors, estimate), ["lang", "source"], log_distance, 50, [0.5])
    scale = F.greatest(F.exp(F.col("q0")) / MEDIAN_DISTANCE, F.lit(1.0))
    return _with_group(_distances(rows, estimate), median).withColumn("d2", F.col("d2") / scale).drop("q0")


def quality_rules(docs: DataFrame, most_distance: float = 50.0) -> DataFrame:
    """One row per document with its statistics, ``text_hash``, ``distance2`` and ``kept``.

    ``kept`` is false for documents that fail the fixed limits and for robust
    outliers: those whose squared distance exceeds ``most_distance``.  The
    default is far beyond what a normal sample reaches (23.5 holds all but one
    in ten thousand), because real statistics have longer tails.
    """
    stats = _with_vector(saved(text_statistics(docs), "text-statistics"))
    measured = robust_distances(stats)
    near = F.coalesce(F.col("d2") <= most_distance, F.lit(False))
    return measured.withColumn("kept", ~F.col("base_failed") & near).withColumnRenamed("d2", "distance2")
