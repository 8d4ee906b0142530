"""Text quality by weak supervision.

Simple rules look at a text's statistics and vote good (1), bad (-1) or abstain (0).
How far each rule can be trusted is not set by hand: expectation-maximisation over the
vote patterns of the whole corpus estimates, for good and for bad texts, how often each
rule casts each vote.  A text is kept by its posterior probability of being good, so one
dissenting rule doesn't remove it.

Everything is a column expression.  The corpus is reduced to the counts of its vote
patterns (at most 3 to the number of rules, whatever the size of the corpus), and only
those reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmbridge.llm.arrays import bind
from cdmbridge.llm.storage import stored

BLANKS = " \t\n\x0b\f\r"
WINDOW = 8  # words of a repeated passage
VOTES = (-1, 0, 1)


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of WINDOW words found twice or more, the first included."""
    def covered(windows: Column) -> Column:
        in_order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bind(in_order, lambda s: F.filter(s, lambda e, k: (
            F.coalesce(F.get(s, k - 1)["h"] == e["h"], F.lit(False))
            | F.coalesce(F.get(s, k + 1)["h"] == e["h"], F.lit(False)))))
        return F.aggregate(
            F.sort_array(F.transform(starts, lambda e: e["i"])),
            F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
            lambda acc, i: F.struct((acc["words"] + WINDOW - F.greatest(F.lit(0), acc["end"] - i)).alias("words"),
                                    (i + WINDOW).alias("end")),
            lambda acc: acc["words"])

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = bind(hashes, lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - WINDOW + 1),
                                                 lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(
        bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))))


def statistics(text: Column) -> Column:
    """A struct of counts over the whole text (null: an empty text).

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``), n_marks (ASCII
    punctuation), n_capitals, n_lines (lines with a word), n_dup_lines (those equal to an
    earlier line), n_same_words (equal to the word before) and n_repeat_words (see ``_repeat_words``).
    """
    def of(text: Column) -> Column:
        trimmed = F.btrim(text, F.lit(BLANKS))
        words = F.when(F.length(trimmed) == 0, F.array().cast("array<string>")).otherwise(
            F.split(trimmed, "[\x20\x09-\x0D]+"))
        lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(BLANKS))) > 0)
        counts = bind(words, lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("bigint"), lambda n, x: n + F.length(x)).alias("word_chars"),
            _repeat_words(w).cast("bigint").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x, i: F.coalesce(F.get(w, i - 1) == x, F.lit(False)))).cast("bigint").alias("n_same_words")))
        by_line = bind(lines, lambda x: F.struct(
            F.size(x).cast("bigint").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines")))
        left = {"n_symbols": r"[^#*$%&|<>]+", "n_marks": r"[^!-/:-@\[-`{-~]+", "n_capitals": "[^A-Z]+"}
        return bind(F.struct(counts.alias("w"), by_line.alias("l")), lambda s: F.struct(
            s["w"]["n_words"].alias("n_words"), s["w"]["word_chars"].alias("word_chars"),
            s["w"]["n_repeat_words"].alias("n_repeat_words"), s["w"]["n_same_words"].alias("n_same_words"),
            s["l"]["n_lines"].alias("n_lines"), s["l"]["n_dup_lines"].alias("n_dup_lines"),
            *[F.length(F.regexp_replace(text, p, "")).cast("bigint").alias(n) for n, p in left.items()]))

    return bind(F.coalesce(text, F.lit("")), of)


def fails_outright(stats: Column) -> Column:
    """Under 20 words, or over 30 % of the words in repeated passages."""
    return (stats["n_words"] < 20) | (100 * stats["n_repeat_words"] > 30 * stats["n_words"])


def _vote(value: Column, bad: Column, good: Column | None = None) -> Column:
    return F.when(value.isNull(), 0).when(bad, -1).when(good if good is not None else F.lit(False), 1).otherwise(0)


def votes(stats: Column) -> dict[str, Column]:
    """Each rule's vote (1 good, -1 bad, 0 abstains) on a text with these statistics.  The
    lack of one fault doesn't speak for a text, so most rules only ever vote against."""
    words = F.nullif(stats["n_words"], F.lit(0))
    chars = F.nullif(stats["word_chars"], F.lit(0))
    length, mean = stats["n_words"], stats["word_chars"] / words
    symbols, marks = stats["n_symbols"] / words, stats["n_marks"] / chars
    capitals, repeats = stats["n_capitals"] / chars, stats["n_repeat_words"] / words
    same = stats["n_same_words"] / words
    lines = stats["n_dup_lines"] / F.nullif(stats["n_lines"], F.lit(0))
    return {
        "length": _vote(length, length < 5, length >= 50),
        "word_length": _vote(mean, ~mean.between(2.5, 14), mean.between(3.5, 9)),
        "symbols": _vote(symbols, symbols > 0.1),
        "marks": _vote(marks, marks > 0.15, marks < 0.05),
        "capitals": _vote(capitals, capitals > 0.3),
        "repeats": _vote(repeats, repeats > 0.2),
        "same_words": _vote(same, same > 0.3),
        "lines": _vote(lines, lines > 0.3),
    }


@dataclass(frozen=True)
class RuleModel:
    """The learned log-odds that a text is good: ``prior`` plus a weight for each rule's vote."""

    prior: float
    weights: dict[str, dict[int, float]]

    def posterior(self, stats: Column) -> Column:
        """The probability that a text with these statistics is good."""
        total = F.lit(self.prior)
        for rule, vote in votes(stats).items():
            weight = self.weights[rule]
            total = total + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
        return 1 / (1 + F.exp(-total))

    def keeps(self, stats: Column) -> Column:
        """Whether a text passes: it doesn't fail outright and is more likely good than bad."""
        return ~fails_outright(stats) & (self.posterior(stats) >= 0.5)


#: What is believed of a rule before any text is seen: how often it votes against a good and
#: against a bad text, and how many texts this belief is worth, as a share of the corpus.
AGAINST = {True: 0.01, False: 0.3}
BELIEF = 0.1


def learn(patterns: list[tuple[tuple[int, ...], int]], rules: list[str], rounds: int = 100) -> RuleModel:
    """Expectation-maximisation over (votes, number of texts) with two classes and votes
    that are independent within a class.  The belief above keeps the classes from trading
    places, and a vote may not come to mean its opposite (such a weight is 0)."""
    belief = 1 + BELIEF * sum(n for _, n in patterns)
    share = [0.1 if min(vote) < 0 else 0.9 for vote, _ in patterns]
    for _ in range(rounds):
        size = {True: 0.9 * belief, False: 0.1 * belief}
        seen = {(c, r, v): size[c] * (AGAINST[c] if v < 0 else (1 - AGAINST[c]) / 2)
                for c in size for r in rules for v in VOTES}
        for (vote, n), good in zip(patterns, share, strict=True):
            for c, part in ((True, n * good), (False, n * (1 - good))):
                size[c] += part
                for r, v in zip(rules, vote, strict=True):
                    seen[c, r, v] += part
        prior = math.log(size[True] / size[False])
        weights = {r: {v: math.log(seen[True, r, v] / size[True]) - math.log(seen[False, r, v] / size[False])
                       for v in VOTES} for r in rules}
        for w in weights.values():
            w[1], w[-1] = max(w[1], 0.0), min(w[-1], 0.0)
        new = [1 / (1 + math.exp(-prior - sum(weights[r][v] for r, v in zip(rules, vote, strict=True))))
               for vote, _ in patterns]
        moved = max((abs(a - b) for a, b in zip(share, new, strict=True)), default=0.0)
        share = new
        if moved < 1e-6:
            break
    return RuleModel(prior, weights)


def fit(stats: DataFrame) -> RuleModel:
    """The model for a corpus, from one row of statistics per text in column ``stats``."""
    by_rule = votes(F.col("stats"))
    counts = stats.select(*[v.alias(r) for r, v in by_rule.items()]).groupBy(*by_rule).count().collect()
    return learn(sorted((tuple(row)[:-1], row["count"]) for row in counts), list(by_rule))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes, with their columns unchanged.  The texts are
    read twice, once to learn and once to decide, and never shuffled."""
    model = fit(docs.select(statistics(F.col(text)).alias("stats")))
    return docs.filter(bind(statistics(F.col(text)), model.keeps))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document of an extract.

    A null or empty text has no words and fails.  Repeated rows give repeated results.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stats = stored(docs.select("doc_id", statistics(F.col("text")).alias("stats")), "text-statistics")
    model, s = fit(stats), F.col("stats")
    return stats.select(
        "doc_id", *[s[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        fails_outright(s).alias("base_failed"), model.keeps(s).alias("kept"), model.posterior(s).alias("good_probability"))
