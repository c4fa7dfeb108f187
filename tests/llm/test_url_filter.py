"""Address rules against a plain comparison with every rule. All addresses are made up for the tests."""

from pyspark.sql import functions as F

from newslean.llm import url_filter

RULES = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("www.a.com", "/x/", "allow"), ("a.com", "/x/y", "allow"), ("Net", "", "block"), ("org", "/é/z", "block"),
         ("b.org", "/", "block"), ("b.org", "/", "allow"), (None, "/", "block"), ("c.org", None, "block"), ("c.org", "no-slash", "block")]
URLS = ["http://a.com/x/1", "http://WWW.a.com/x/1", "https://v.a.com/x/yes?q=/x/", "http://ba.com/x/", "http://a.com", "http://a.com/x#/x/", "http://a.net", "ftp://net?x", "x.net/a",
        None, "", "://", "http://org/é/z/1", "http://org/é/", "http://b.org/", "http://b.org", "http://c.org/no-slash", "a://b://com/", "http://com./", "http://a.com/" + "x/" * 3000,
        "http://" + "s." * 2000 + "com/", "http://a\n.com/\n", "http://a.com/x/1"]


def judged(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = rest[:min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))]
    path = rest[len(host):]
    path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    host = host.lower()
    fits = [(len(h + p), len(h), verdict, h.lower() + p) for h, p, verdict in RULES
            if h is not None and p is not None and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_verdicts_equal_a_comparison_with_every_rule(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "x", i) for i, u in enumerate(URLS)], "page_id long, url string, rule string, key long")
    got = url_filter.judged_urls(pages, rules).collect()
    assert sorted((r.page_id, r.key, r.host, r.path, r.rule, r.verdict) for r in got) == [(i, i, *judged(u)) for i, u in enumerate(URLS)]
    unlisted = url_filter.judged_urls(pages, rules.where("false"), unlisted="ask", keep=["page_id"])
    assert unlisted.columns == ["page_id", "host", "path", "rule", "verdict"] and {(r.rule, r.verdict) for r in unlisted.collect()} == {(None, "ask")}
    assert url_filter.judged_urls(pages.where("false"), rules).count() == 0


def test_the_filter_passes_all_listed_entries_and_few_others(spark):
    blocks = 40
    bloom = url_filter.bloom_filter(spark.range(600).select(F.concat(F.lit("site"), "id").alias("key")), blocks)
    keys = spark.range(20_000).select("id", F.concat(F.lit("site"), "id").alias("key"))
    passed = {r.id for r in url_filter._passed(keys, bloom, blocks).collect()}
    assert passed >= set(range(600)) and len(passed) < 600 + 0.05 * 20_000
