import random
import re

from starload.llm import url_filters

RULES = url_filters.RULES


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = []
    for verdict, rule in RULES:
        h, _, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fits.append((-len(rule), rule, verdict))
    best = min(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_verdicts_equal_those_of_trying_every_rule(spark):
    rng = random.Random(2)
    part = lambda xs: rng.choice(xs)
    urls = [part(["http", "HTTPS", ""]) + part(["://", "://", ":/"])
            + part(["", "a.", "B.c.", "x-"]) + part(["example.", "EXAMPLE.", "other.", ""])
            + part(["net", "com", "org", "NET", "net:80"]) + part(["", "/", "/en", "/en/", "/de/x", "/fr/1.html"])
            + part(["", "?q=http://a.net/en/", "#/fr/", "/net/"]) for _ in range(400)]
    urls += [None, "", "://", "no scheme", "http://net/", "http://a/\n/fr/", urls[0], urls[0]]
    pages = spark.createDataFrame([(i, u, "old", "old") for i, u in enumerate(urls)],
                                  "page_id int, url string, rule string, html string").repartition(3)
    rules = spark.createDataFrame(RULES, "verdict string, rule string")
    rows = url_filters.judge(pages, rules).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict, r.html) for r in rows) == [
        (i, *plain(u), "old") for i, u in enumerate(urls)]


def test_rule_that_ends_inside_a_token(spark):
    pages = spark.createDataFrame([("http://a.com/shopping/1",), ("http://a.com/sho",)], "url string")
    rules = spark.createDataFrame([("block", "a.com/shop")], "verdict string, rule string")
    assert {r.path: r.verdict for r in url_filters.judge(pages, rules).collect()} == {
        "/shopping/1": "block", "/sho": "allow"}


def test_unwanted_words_count_where_no_rule_fits(spark):
    expected = {"http://m.casino-win.example.com/en/1": (None, "block"),
                "http://free-bets.example.com:80": (None, "block"),
                "http://a.com/x/Free-Bets_today.html": (None, "block"),
                "http://a.com/free/bets": (None, "allow"), "http://a.com/casino-history": (None, "allow"),
                "http://casinova.com/": (None, "allow"), "http://adult-education.com/": (None, "allow"),
                "http://adult-x.example.net/en/1": ("example.net/en/", "allow"),
                "http://spam.example.com/de/1": ("example.com/de/", "block")}
    pages = spark.createDataFrame([(u,) for u in expected], "url string")
    rows = url_filters.judge(pages, spark.createDataFrame(RULES, "verdict string, rule string"),
                             unwanted=spark.createDataFrame(url_filters.UNWANTED, "part string, phrase string"))
    assert {r.url: (r.rule, r.verdict) for r in rows.collect()} == expected


def test_no_python_in_the_plan(spark, capsys):
    pages = spark.createDataFrame([("http://a.com/",)], "url string")
    url_filters.judge(pages, spark.createDataFrame(RULES, "verdict string, rule string")).explain()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "url string")
    rules = spark.createDataFrame(RULES, "verdict string, rule string")
    assert url_filters.judge(none, rules).count() == 0
    pages = spark.createDataFrame([("http://a.net/",)], "url string")
    assert url_filters.judge(pages, rules.limit(0)).first().verdict == "allow"


def test_columns_with_names_used_inside_stay(spark):
    pages = spark.createDataFrame([("http://a.org/x", 1, "t", 2)], "url string, best int, token string, urls int")
    rules = spark.createDataFrame([("block", "a.org/")], "verdict string, rule string")
    row = url_filters.judge(pages, rules).first()
    assert (row.best, row.token, row.urls, row.rule, row.verdict) == (1, "t", 2, "a.org/", "block")
