"""URL parts and rules against plain Python, and the trees against URLs they haven't seen."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from cdmbridge.llm import urls

URLS = [None, "", "no scheme", "http://Example.NET/en/1", "https://a.example.net/EN/", "x://example.com/de/?q=1", "x://sub.example.com/de", "http://org/fr/",
        "http://w.org/fr/#a", "http://forg/fr/", "http://ÀB.net?x/y", "a://b://c/d", "\nhttp://net", "http://net/en/", "http://u@example.net:80/", "http://a.net\n/b\nc?d"]


def expected(url: str | None) -> tuple[str, str, str | None]:
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), m[1]) if m else ""
    path = m[2] if m else ""
    fits = [r for r in urls.RULES if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    return host, path, max(fits, key=len, default=None)


def test_parts_and_rules(spark):
    rows = spark.createDataFrame(list(enumerate(URLS)), "id int, url string").select("id", urls.host(F.col("url")).alias("h"), urls.path(F.col("url")).alias("p"))
    got = {r.id: tuple(r)[1:] for r in rows.select("id", "h", "p", urls.rule(F.col("h"), F.col("p"))).collect()}
    assert got == {i: expected(u) for i, u in enumerate(URLS)}


def test_trees_on_urls_they_have_not_seen(spark):
    """Blocked URLs are made up: long query strings on the host suffix 'biz'."""
    made = spark.range(3000).select("id", (F.col("id") % 3 == 0).alias("blocked"), F.xxhash64("id").cast("string").alias("h")).select(
        "id", "blocked", F.when(F.col("blocked"), F.concat(F.lit("http://x"), "h", F.lit(".biz/?a="), "h", F.lit("&b="), "h"))
        .otherwise(F.concat(F.lit("http://news.org/a/b/story-"), F.substring("h", 2, 4))).alias("url"))
    judge = urls.UrlClassifier(made.filter("id < 1500").select("url", "blocked"))
    rows = judge.judge(made.filter("id >= 1500").select("id", "url", F.col("blocked").alias("truth"))).collect()
    assert len(rows) == 1500 and sum(r.truth == r.blocked for r in rows) >= 1450


def test_hosts_of_a_suffix_known_from_one_rule(spark):
    """Made-up URLs: blocked ones have long query strings.  All labelled 'com' URLs are blocked by one
    rule, yet pages elsewhere under 'com' are judged by what they look like."""
    made = spark.range(4000).select("id", (F.col("id") % 2 == 0).alias("blocked"), F.abs(F.xxhash64("id")).cast("string").alias("h")).select(
        "*", F.when(F.col("id") % 8 == 0, "com").otherwise(F.element_at(F.array(F.lit("net"), F.lit("org")), (F.col("id") % 3 % 2 + 1).cast("int"))).alias("end"))
    url = F.concat(F.lit("http://w"), F.substring("h", 1, 2), F.lit("."), "end", F.lit("/a/"), F.substring("h", 3, 4),
                   F.when(F.col("blocked"), F.concat(F.lit("?a="), "h", F.lit("&b="), "h")).otherwise(""))
    labelled = made.select(url.alias("url"), "blocked", F.when(F.col("end") == "com", "one rule").otherwise((F.col("id") % 5).cast("string")).alias("rule"))
    judge = urls.UrlClassifier(labelled, source="rule")
    assert {r.suffix for r in judge.suffixes.collect()} == {"net", "org"}
    pages = made.select(F.regexp_replace(url, r"^http://(\w+)\.\w+/", "http://news-$1.com/").alias("url"), F.col("blocked").alias("truth"))
    rows = judge.judge(pages).collect()
    assert sum(r.truth == r.blocked for r in rows) >= 0.95 * len(rows)


def test_copies_of_a_url_are_one_training_row(spark, monkeypatch):
    """Each of ten made-up URLs has 300 copies among 3000 others."""
    made = spark.range(6000).select(F.concat(F.lit("http://a.b/"), F.when(F.col("id") < 3000, F.col("id") % 10).otherwise(F.col("id"))).alias("url"),
                                    (F.col("id") % 2 == 0).alias("blocked"))
    fitted, fit = [], urls.GBTClassifier.fit
    monkeypatch.setattr(urls.GBTClassifier, "fit", lambda self, rows: fitted.append(rows.collect()) or fit(self, rows))
    urls.UrlClassifier(made, 2000)
    weights = [r["weight"] if "weight" in r else 1 for r in fitted[0]]
    assert 1800 < len(weights) < 2200 and set(weights) == {1, 300}


def test_without_both_verdicts(spark):
    seen = spark.createDataFrame([("http://a.b/c", False), (None, False)], "url string, blocked boolean")
    assert {r.blocked for r in urls.UrlClassifier(seen).judge(seen.select("url")).collect()} == {False}
    assert {r.blocked for r in urls.UrlClassifier(seen.limit(0)).judge(seen.select("url")).collect()} == {False}


def test_every_page(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet").select("page_id", "url").collect()
    rows = urls.url_verdicts(spark, odd_dir).collect()
    assert sorted(str((r.page_id, r.host, r.path, r.rule)) for r in rows) == sorted(str((p.page_id, *expected(p.url))) for p in pages)
    assert all(r.verdict == urls.RULES[r.rule] if r.rule else r.verdict in ("allow", "block") for r in rows)
