"""Finding credentials in texts.

Three patterns find credentials that show themselves: an assignment to a telling name, an
access key id, a long run of hex digits.  Keys without such a mark are found by how random
they look.  Each longer run of key characters that isn't plainly a word is given the smallest
alphabet that holds it (decimal, hex, base32, base64), and a battery of tests compares it with
a random string over that alphabet: chi-squared for equal use of the symbols, the number of
runs of lower and upper symbols, and the serial correlation of neighbours.  A run that fails
one of them is no key.

Those that pass could still be ordinary text that looks random by chance, which is the likelier
the more text there is.  So each gets the probability that an identifier, path or word list of
its length changes between letter cases, digits and signs so often and repeats so few symbols.
False discoveries are then controlled over the whole corpus (Benjamini and Hochberg), within
bands of similar length, as short runs are many and prove little.

All of it is column expressions; the driver gets one threshold for each doubling of length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdmbridge.llm.arrays import bind, running_sum
from cdmbridge.llm.storage import stored

#: Kind, pattern, group holding the secret, its least length; in the order of the report.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]{16,}", 0, 16),
]
KEY = "[A-Za-z0-9+/_-]"
#: Whole runs of 20 or more key characters, but for words in one letter case.
RUN = f"(?<!{KEY})(?!(?:[A-Z]?[a-z]+|[A-Z]+)(?!{KEY})){KEY}{{20,}}={{0,2}}"
ALPHABETS = [
    ("^[0-9]+$", "0123456789"),
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
FALSE_SHARE = 0.01  # expected share of ordinary text among the runs reported
REJECTED = 4.0  # standard deviations from a random string
CHANGES = 0.12  # how often neighbours in ordinary text differ in kind (case, digit, sign)
COINCIDENCE = 0.065  # how often two characters of ordinary text are equal
TRIPLES = 0.0057  # how often three are


def _found(text: Column, pattern: str, group: int = 0) -> Column:
    """The matches, each with the text before it (since the last match): an array of
    (gap, match, value), and a last one with the text after them, whose match is null."""
    return F.zip_with(
        F.split(text, pattern, -1),
        F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                   F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                   lambda m, v: F.struct(m.alias("match"), v.alias("value"))),
        lambda gap, m: F.struct(gap.alias("gap"), m["match"].alias("match"), m["value"].alias("value")))


def _placed(found: Column) -> Column:
    """The matches with their start and end in code points."""
    ends = running_sum(F.transform(found, lambda x: (F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0))).cast("bigint")))
    return F.filter(
        F.zip_with(found, ends, lambda x, end: F.struct(
            (end - F.length(x["match"])).alias("start"), end.alias("end"), x["match"].alias("match"), x["value"].alias("value"))),
        lambda x: x["match"].isNotNull())


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    rank = F.lit([p[0] for p in PATTERNS].index(kind))
    spans = F.transform(
        F.filter(bind(_found(text, pattern, group), _placed), lambda x: F.length(x["value"]) >= least),
        lambda x: F.struct(x["start"], rank.alias("rank"), x["end"], F.lit(kind).alias("kind")))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>"))


def pattern_spans(text: Column) -> Column:
    """Matches of PATTERNS in reading order: an array of (start, rank, end, kind), in code
    points.  A null text has none."""
    return bind(F.coalesce(text, F.lit("")), lambda t: F.sort_array(F.concat(*[_spans(t, *p) for p in PATTERNS])))


def _battery(run: Column, alphabet: str) -> Column:
    """(random, evidence): whether ``run`` passes as a random string over ``alphabet``, and
    minus the decimal logarithm of the chance that ordinary text looks as random."""
    size, n = len(alphabet), F.length(run).cast("double")
    symbols = F.split(run, "")
    squares = F.aggregate(F.array_distinct(symbols), F.lit(0.0), lambda total, c: total + F.pow(
        (n - F.length(F.replace(run, c, F.lit("")))).cast("double"), F.lit(2.0)))
    high = alphabet[size // 2:]
    runs = F.size(F.regexp_extract_all(run, F.lit(f"[{high}]+|[^{high}]+"), F.lit(0)))
    codes = F.transform(symbols, lambda c: F.position(c, F.lit(alphabet)) - (size + 1) / 2)
    neighbours = bind(codes, lambda x: F.aggregate(
        F.transform(x, lambda c, i: F.struct((c * F.coalesce(F.get(x, i + 1), F.lit(0.0))).alias("next"), (c * c).alias("own"))),
        F.struct(F.lit(0.0).alias("next"), F.lit(0.0).alias("own")),
        lambda acc, y: F.struct((acc["next"] + y["next"]).alias("next"), (acc["own"] + y["own"]).alias("own")),
        lambda acc: acc["next"] / F.greatest(acc["own"], F.lit(1.0))))
    kinds = F.size(F.regexp_extract_all(run, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"), F.lit(0)))

    def judged(s: Column) -> Column:
        uniform = (size * s / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
        halves = (runs - 1 - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        serial = neighbours * F.sqrt(n)
        pairs = n * (n - 1) / 2
        spread = pairs * COINCIDENCE * (1 - COINCIDENCE) + n * (n - 1) * (n - 2) * (TRIPLES - COINCIDENCE**2)
        repeats = (pairs * COINCIDENCE - (s - n) / 2) / F.sqrt(spread)
        changes = (kinds - 1 - (n - 1) * CHANGES) / F.sqrt((n - 1) * CHANGES * (1 - CHANGES))
        z = F.greatest((repeats + changes) / 2**0.5, F.lit(0.0))
        # the upper tail of the normal distribution, in closed form
        evidence = z * z / 2 * 0.4343 + F.log10(1.64 * z + F.sqrt(0.76 * z * z + 4))
        passes = (uniform < REJECTED) & (F.abs(halves) < REJECTED) & (F.abs(serial) < REJECTED)
        return F.struct(passes.alias("random"), evidence.alias("evidence"))

    return bind(squares, judged)


def evidence(run: Column) -> Column:
    """How strongly a run of key characters speaks for a key (0: it doesn't), by the smallest
    alphabet that holds it."""
    by_alphabet = [(run.rlike(p) if p else F.lit(True), _battery(run, a)) for p, a in ALPHABETS]
    chosen = reduce(lambda rest, x: F.when(x[0], x[1]).otherwise(rest), reversed(by_alphabet[:-1]), by_alphabet[-1][1])
    return bind(chosen, lambda b: F.when(b["random"], b["evidence"]).otherwise(0.0))


def band(run: Column) -> Column:
    """The doubling of length that a run belongs to."""
    return F.floor(F.log2(F.length(run).cast("double"))).cast("int")


def random_runs(text: Column) -> Column:
    """Every run that may be a key: an array of (start, end, band, evidence)."""
    runs = lambda t: F.transform(bind(_found(t, RUN), _placed), lambda x: F.struct(
        x["start"], x["end"], band(x["match"]).alias("band"), bind(x["match"], evidence).alias("evidence")))
    return bind(F.coalesce(text, F.lit("")), lambda t: F.when(t.rlike(RUN), runs(t)).otherwise(
        F.array().cast("array<struct<start:bigint,end:bigint,band:int,evidence:double>>")))


@dataclass(frozen=True)
class Thresholds:
    """The least evidence that counts, for each band of lengths."""

    least: dict[int, float]

    def accepts(self, band: Column, evidence: Column) -> Column:
        out = F.lit(False)
        for b, least in self.least.items():
            out = out | ((band == b) & (evidence >= least))
        return out


def control(runs: DataFrame, false_share: float = FALSE_SHARE) -> Thresholds:
    """Benjamini and Hochberg's procedure within each band of ``runs`` (band, evidence).
    The evidence is counted in steps of a quarter, up to 100; there are at most 30 bands."""
    step = F.floor(F.least(F.col("evidence"), F.lit(100.0)) * 4) / 4
    counts = runs.groupBy("band", step.alias("least")).agg(F.count("*").alias("n"))
    in_band = Window.partitionBy("band")
    above = F.sum("n").over(in_band.orderBy(F.desc("least")))
    enough = (F.sum("n").over(in_band) * F.pow(F.lit(10.0), -F.col("least")) <= false_share * above) & (F.col("least") > 0)
    rows = (counts.select("band", "least", enough.alias("enough")).filter("enough")
            .groupBy("band").agg(F.min("least").alias("least")).collect())
    return Thresholds({r["band"]: r["least"] for r in sorted(rows)})


def redact(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``, other columns unchanged.
    Null texts stay null.  The texts are read twice and never shuffled."""
    runs = docs.select(F.explode(random_runs(F.col(text))).alias("r")).select("r.band", "r.evidence")
    limits = control(runs)

    def replaced(pattern: str, group: int, is_secret: Callable[[Column], Column]) -> Callable[[Column], Column]:
        def replace(value: Column) -> Column:
            parts = F.transform(_found(value, pattern, group), lambda x: F.concat(x["gap"], F.coalesce(
                F.when(is_secret(x["value"]), F.lit(mark)).otherwise(x["match"]), F.lit(""))))
            return F.when(value.rlike(pattern), F.array_join(parts, "")).otherwise(value)

        return replace

    def at_least(length: int) -> Callable[[Column], Column]:
        return lambda value: F.length(value) >= length

    value = F.col(text)
    for _, pattern, group, least in PATTERNS:
        value = bind(value, replaced(pattern, group, at_least(least)))
    value = bind(value, replaced(RUN, 0, lambda run: bind(run, lambda r: limits.accepts(band(r), evidence(r)))))
    return docs.withColumn(text, value)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: how many of each pattern, and all spans as
    kind:start:end, those of random runs included (kind ``random``).

    A null or empty text has none.  A run may be listed by a pattern and as random.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = stored(docs.select("doc_id", pattern_spans(F.col("text")).alias("base"), random_runs(F.col("text")).alias("runs")),
                   "secret-candidates")
    limits = control(found.select(F.explode("runs").alias("r")).select("r.band", "r.evidence"))
    base = F.col("base")
    random = F.transform(F.filter("runs", lambda r: limits.accepts(r["band"], r["evidence"])), lambda r: F.struct(
        r["start"], F.lit(len(PATTERNS)).alias("rank"), r["end"], F.lit("random").alias("kind")))
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k, *_ in PATTERNS], F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.sort_array(F.concat(base, random))).alias("spans"))
