"""URL filters: host and path rules first, gradient-boosted trees for the rest.

A rule names a host and the start of a path.  It fits that host and all its
subdomains; of the rules that fit, the longest decides.  URLs without a rule are
judged by gradient-boosted trees on lexical features: length, depth, digit ratio,
entropy, parameter counts, and how often labelled URLs of the same host suffix were
bad.  Features are expressions, and scoring runs where the rows are.

The trees are fitted to a bounded sample of the labelled URLs; suffix statistics
cover all of them.

Defined results for odd rows: a null URL or one without ``://`` has an empty host and
path and is judged by the trees; repeated rows are judged alike; without labelled URLs
of both kinds, what no rule blocks is allowed; an empty table gives an empty result;
other columns are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "url_length", "host_length", "host_depth", "path_depth", "digit_ratio", "hyphens",
    "host_entropy", "parameters", "has_fragment", "suffix_bad",
]
#: Weight of the overall share of bad URLs in the share of each host suffix.
PRIOR_URLS = 20.0


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path-start``) that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        rule_host, _, rest = rule.partition("/")
        same_host = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(same_host & path.startswith("/" + rest), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _entropy(text: Column) -> Column:
    chars = F.split(text, "")

    def bits(all_: Column) -> Column:
        share = lambda c: F.size(F.filter(all_, lambda x: x == c)) / F.size(all_)
        return F.aggregate(F.array_distinct(all_), F.lit(0.0), lambda a, c: a - share(c) * F.log2(share(c)))

    return F.transform(F.array(chars), bits)[0]


def _described(urls: DataFrame) -> DataFrame:
    """The rows with ``host``, ``path``, ``suffix`` and the lexical features."""
    url = F.coalesce("url", F.lit(""))
    digits = F.regexp_count(url, F.lit("[0-9]"))
    out = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    return out.withColumns(
        {
            "suffix": F.substring_index("host", ".", -2),
            "url_length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "host_depth": F.size(F.split("host", r"\.")).cast("double"),
            "path_depth": F.size(F.split("path", "/")).cast("double"),
            "digit_ratio": digits / F.greatest(F.length(url), F.lit(1)),
            "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
            "host_entropy": _entropy(F.col("host")),
            "parameters": F.regexp_count(url, F.lit("=")).cast("double"),
            "has_fragment": F.contains(url, F.lit("#")).cast("double"),
        }
    )


class UrlModel:
    """Trees and suffix statistics fitted to labelled URLs (``url``, ``bad`` 0 or 1)."""

    def __init__(self, labelled: DataFrame, most_rows: int = 20_000, trees: int = 10, depth: int = 3):
        """``most_rows`` bounds the sample that the trees are fitted to; it is taken by hash."""
        described = _described(labelled.select("url", F.col("bad").cast("double").alias("bad")))
        total = described.agg(F.avg("bad"), F.min("bad"), F.max("bad")).first()
        self.share, self.usable = total[0] or 0.0, total[1] != total[2]
        counted = described.groupBy("suffix").agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
        self.suffixes = counted.select(
            "suffix", ((F.col("bad") + PRIOR_URLS * self.share) / (F.col("n") + PRIOR_URLS)).alias("suffix_bad")
        )
        if self.usable:
            sample = described.orderBy(F.xxhash64("url"), "url").limit(most_rows)
            classifier = GBTClassifier(labelCol="bad", maxIter=trees, maxDepth=depth, seed=1)
            self.trees = classifier.fit(self._vectors(sample))

    def _vectors(self, described: DataFrame) -> DataFrame:
        joined = described.join(self.suffixes, "suffix", "left").fillna(self.share, ["suffix_bad"])
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(joined)

    def score(self, urls: DataFrame) -> DataFrame:
        """The rows with ``host``, ``path`` and ``bad_score``, the trees' probability."""
        described = _described(urls)
        columns = [F.col(f"`{c}`") for c in urls.columns] + [F.col("host"), F.col("path")]
        if not self.usable:
            return described.select(*columns, F.lit(0.0).alias("bad_score"))
        judged = self.trees.transform(self._vectors(described))
        return judged.select(*columns, vector_to_array("probability")[1].alias("bad_score"))


def judge(urls: DataFrame, labelled: DataFrame, block: list[str], allow: list[str], threshold: float = 0.5) -> DataFrame:
    """The rows with ``host``, ``path``, ``rule``, ``bad_score`` and ``verdict``."""
    verdicts = {rule: "block" for rule in block} | {rule: "allow" for rule in allow}
    scored = UrlModel(labelled).score(urls)
    ruled = scored.withColumn("rule", rule_for(F.col("host"), F.col("path"), verdicts))
    by_rule = reduce(lambda out, rule: out.when(F.col("rule") == rule, verdicts[rule]), verdicts, F)
    return ruled.withColumn("verdict", by_rule.otherwise(F.when(F.col("bad_score") > threshold, "block").otherwise("allow")))
