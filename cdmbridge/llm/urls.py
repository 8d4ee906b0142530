"""Judging URLs by rules, and where no rule fits by gradient-boosted trees.

The trees look at the URL alone: its length, depth, share of digits, entropy and number of
parameters, and how often labelled URLs on other hosts with the same suffix are blocked.  A suffix
that all labels know from one source (a single rule, say) tells only that source, so it counts as unknown.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmbridge.llm.arrays import bind

#: Verdict by host (and its subdomains) and path; the longest that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TRAINING_ROWS = 20_000  # different labelled URLs that the trees are fitted on, at most about
FOLDS = 5  # of hosts: a URL's suffix is described by the hosts of the other folds
PRIOR = 20  # labelled URLs that the overall share counts for, beside a suffix's own
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FEATURES = ["length", "host_length", "depth", "labels", "digit_ratio", "entropy", "parameters", "suffix_blocked"]


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z as a-z; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _UPPER.lower())


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, or null."""
    def fits(name: str) -> Column:
        own, slash, start = name.partition("/")
        return ((host == own) | host.endswith("." + own)) & path.startswith(slash + start)

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(name), F.lit(name)) for name in ordered], F.lit(None).cast("string"))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    def of(chars: Column) -> Column:
        n = F.greatest(F.length(text), F.lit(1)).cast("double")
        return F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda total, c: total - bind(
            (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / n, lambda p: F.when(p > 0, p * F.log2(p)).otherwise(0.0)))

    return bind(F.split(text, ""), of)


def lexical(url: Column) -> dict[str, Column]:
    """Features of a URL's text; a null URL is an empty one."""
    text = F.coalesce(url, F.lit(""))
    count = lambda pattern: F.size(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).cast("double")
    return {
        "length": F.length(text).cast("double"), "host_length": F.length(host(text)).cast("double"),
        "depth": F.size(F.filter(F.split(path(text), "/"), lambda x: x != "")).cast("double"),
        "labels": F.size(F.split(host(text), r"\.")).cast("double"),
        "digit_ratio": count("[0-9]") / F.greatest(F.length(text), F.lit(1)), "entropy": _entropy(text),
        "parameters": count("[?&][^=&#]+="),
    }


def _suffix(url: Column) -> Column:
    return F.substring_index(host(url), ".", -1)


def _fold(url: Column) -> Column:
    return F.pmod(F.xxhash64(host(url)), F.lit(FOLDS))


def training_sample(labelled: DataFrame, rows: int, different: int) -> DataFrame:
    """About ``rows`` of the ``different`` rows of ``labelled`` (url, blocked), each once, with their number as ``weight``."""
    share = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, rows / different))
    return labelled.filter(share).groupBy("url", "blocked").agg(F.count("*").cast("double").alias("weight"))


class UrlClassifier:
    """Gradient-boosted trees fitted on ``labelled`` (url, blocked).  Its column ``source``, if named,
    says where each label comes from; else each host is a source of its own."""

    def __init__(self, labelled: DataFrame, rows: int = TRAINING_ROWS, source: str | None = None):
        labelled = labelled.select("url", F.col("blocked").cast("double").alias("blocked"), _suffix(F.col("url")).alias("suffix"),
                                   _fold(F.col("url")).alias("fold"), (F.col(source) if source else host(F.col("url"))).alias("source"))
        total, blocked, different = labelled.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0.0)),
                                                 F.approx_count_distinct(F.xxhash64("url", "blocked"), 0.01)).first()
        self.always = None if 0 < blocked < total else blocked > 0
        if self.always is None:
            self.share = blocked / total
            self.suffixes, others = self._suffix_shares(labelled)
            stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
                      GBTClassifier(labelCol="blocked", weightCol="weight", maxIter=10, maxDepth=4, maxBins=32, seed=1)]
            sample = training_sample(labelled, rows, different).withColumn("fold", _fold(F.col("url")))
            sample = stages[0].transform(self._features(sample, others, "fold")).select("features", "blocked", "weight")
            self.model = PipelineModel([stages[0], stages[1].fit(sample.coalesce(4))])

    def _suffix_shares(self, labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The share of blocked URLs by suffix, of all hosts and of those outside each fold."""
        def share(blocked: Column, n: Column) -> Column:
            return ((blocked + PRIOR * self.share) / (n + PRIOR)).alias("suffix_blocked")

        folds = labelled.groupBy("suffix", "fold").agg(F.sum("blocked").alias("b"), F.count("*").alias("n"),
                                                       F.min("source").alias("first"), F.max("source").alias("last"))
        known = folds.groupBy("suffix").agg(F.sum("b").alias("all_b"), F.sum("n").alias("all_n"), F.min("first").alias("first"),
                                            F.max("last").alias("last")).filter("first < last").drop("first", "last")
        others = folds.join(known, "suffix").select("suffix", "fold", share(F.col("all_b") - F.col("b"), F.col("all_n") - F.col("n")))
        return known.select("suffix", share(F.col("all_b"), F.col("all_n"))), others

    def _features(self, urls: DataFrame, suffixes: DataFrame, *keys: str) -> DataFrame:
        own = urls.select("*", _suffix(F.col("url")).alias("suffix"), *[c.alias(n) for n, c in lexical(F.col("url")).items()])
        return own.join(suffixes, ["suffix", *keys], "left").fillna(self.share, ["suffix_blocked"])

    def judge(self, urls: DataFrame) -> DataFrame:
        """``urls`` (url and other columns) with a column ``blocked``."""
        if self.always is not None:
            return urls.withColumn("blocked", F.lit(self.always))
        return self.model.transform(self._features(urls, self.suffixes)).select(*urls.columns, (F.col("prediction") > 0.5).alias("blocked"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict.  The trees learn from the URLs that
    a rule decides, and judge the others.  Without such URLs, or if all have one verdict, the
    others get that verdict (none: allow)."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    parts = pages.select("*", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    ruled = parts.withColumn("rule", rule(F.col("host"), F.col("path")))
    by_rule = reduce(lambda rest, r: F.when(F.col("rule") == r[0], F.lit(r[1])).otherwise(rest), RULES.items(), F.lit(None).cast("string"))
    ruled = ruled.withColumn("verdict", by_rule)
    known = ruled.filter(F.col("rule").isNotNull())
    judged = UrlClassifier(known.select("url", (F.col("verdict") == "block").alias("blocked"), "rule"), source="rule").judge(ruled)
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce("verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))
