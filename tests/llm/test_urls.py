import random

from pyspark.sql import functions as F

from yieldspark.llm.urls import judge_urls

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("example.com/en/x", "allow"), ("net/es/", "block"), ("a.net/", "block"), ("a.net/", "allow"), (None, "block")]
ADDED = ["host", "path", "rule", "verdict"]


def judged(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    best = (None, "allow")
    for rule, verdict in sorted(r for r in RULES if r[0]):
        name, _, start = rule.partition("/")
        if ("." + host).endswith("." + name) and path.startswith("/" + start) and len(rule) >= len(best[0] or ""):
            best = (rule, verdict)
    return (host, path, *best)


def test_every_url_gets_its_longest_rule(spark):
    draw = random.Random(1)
    hosts = ["com", "Example.com", "www.example.COM", "m.example.com", "badexample.com", "a.net", "b.a.net", "x.net", "net", "", "é.com", "example.com:80", "com.net"]
    paths = ["", "/", "/en", "/en/", "/en/x", "/en/xy?q=1", "/es/1#top", "?q=/en/", "#/en/", "/EN/", "/en/a://b"]
    urls = [f"http{draw.choice(['', 's'])}://{draw.choice(hosts)}{draw.choice(paths)}" for _ in range(300)]
    urls += ["http://m.example.com/en/hot"] * 300 + [None, "", "no scheme/en/", "://com/", "//com/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string"))
    assert got.columns == ["page_id", "url", *ADDED]
    assert {r["page_id"]: tuple(r[c] for c in ADDED) for r in got.collect()} == {i: judged(u) for i, u in enumerate(urls)}


def test_no_pages_and_no_rules(spark):
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    pages = spark.createDataFrame([(1, "http://com/")], "page_id long, url string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, rules.limit(0), default="block").select(F.col("rule"), "verdict").collect() == [(None, "block")]
