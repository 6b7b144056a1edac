"""Judges URLs by pattern rules, found through the rarest literal token of each rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict and rule: a host with all its subdomains, then the start of a path.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"),
         ("allow", "org/fr/")]
#: Words that mark unwanted pages, in a host or in a path.  In paths, where ordinary pages write
#: about such things, only plain ones count.
UNWANTED = [
    *(("host", w) for w in (
        "casino", "casinos", "bet", "bets", "betting", "gambling", "poker", "jackpot", "slots",
        "ad", "ads", "adserver", "adtrack", "tracker", "popups", "spam", "linkfarm", "pills", "viagra",
        "cialis", "payday-loans", "adult-x", "adult-videos", "adult-chat", "adult-dating", "adult-content",
        "porn", "porno", "xxx", "sex", "escorts", "warez")),
    *(("path", w) for w in (
        "online-casino", "casino-bonus", "free-bets", "free-spins", "cheap-pills", "buy-viagra",
        "buy-cialis", "payday-loans", "porn", "porno", "xxx"))]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    part = lambda n: F.regexp_extract(F.coalesce(url, F.lit("")),
                                      r"(?s)^.*?://([^/?#]*)([^?#]*)", n)
    return F.translate(part(1), UPPER, LOWER), part(2)


def tokens(text: F.Column) -> F.Column:
    """The distinct literal tokens of a URL or rule: what stands between dots and slashes."""
    return F.array_distinct(F.filter(F.split(text, r"[./]"), lambda t: t != ""))


def words(text: F.Column) -> F.Column:
    """The distinct words of a URL in lower case: as tokens, but hyphens and underscores part them too."""
    return F.array_distinct(F.filter(F.split(F.translate(text, UPPER, LOWER), r"[./_:-]"), lambda t: t != ""))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow",
          unwanted: DataFrame | None = None) -> DataFrame:
    """Adds host, path, rule and verdict to every row of ``pages`` by its ``url``.

    ``rules`` has columns verdict and rule (``host/path``).  A rule fits its host
    and all subdomains where the path starts with the rule's path; the longest
    rule wins, of equally long ones the first in text order.  Where none fits,
    ``rule`` is null and ``verdict`` is ``default``, or "block" where the URL holds
    one of ``unwanted``: columns part (host or path) and phrase, whole words in lower
    case joined by hyphens; letter case doesn't count.  Null and malformed URLs have
    an empty host and fit no rule.  Existing columns named host, path, rule or
    verdict are replaced; equal URLs are judged once, and every row stays.

    Every rule or phrase is filed under that of its tokens that fewest URLs hold.  A URL's
    tokens fetch the rules to try, and only those run their regular expression.
    The last token of a path that doesn't end in a slash isn't used for that, as a
    URL can hold a longer one.  A rule without a whole token fits nothing.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    seen = pages.select("host", "path").distinct().withColumn("address", F.concat("host", "path"))
    by_token = seen.select("*", F.explode(F.array_union(
        tokens(F.col("address")), words(F.col("address")))).alias("token"))

    whole = F.regexp_replace("rule", r"(?<=/)[^/]+$", "")
    pattern = F.concat(F.lit(r"^(?:[^/]*\.)?\Q"), "rule", F.lit(r"\E"))
    literal = rules.select("verdict", "rule", pattern.alias("pattern"), F.explode(tokens(whole)).alias("token"))
    if unwanted is not None:
        start = F.when(F.col("part") == "host", r"(?i)^(?:[^/]*[._-])?\Q").otherwise(r"(?is)^[^/]*/(?:.*[/._-])?\Q")
        pattern = F.concat(start, "phrase", F.lit(r"\E(?:[/._:-]|$)"))
        literal = literal.union(unwanted.select(F.lit("block"), F.lit(None).cast("string"), pattern,
                                                F.explode(words(F.col("phrase")))))
    known = literal.select("token").distinct()
    common = by_token.join(known, "token").groupBy("token").agg(F.count("*").alias("urls"))
    index = (literal.join(common, "token", "left")
             .groupBy("rule", "verdict", "pattern")
             .agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token")))

    fits = by_token.join(index, "token").where(F.expr("address rlike pattern"))
    best = fits.groupBy("host", "path").agg(F.min_by(
        F.struct("rule", "verdict"), F.struct(F.isnull("rule"), -F.length("rule"), "rule", "verdict")).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        *(pages[c] for c in pages.columns), best["best"]["rule"].alias("rule"),
        F.coalesce(best["best"]["verdict"], F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row of ``pages`` with its host and path, the rule that fits and the verdict."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    return judge(pages, spark.createDataFrame(RULES, "verdict string, rule string"),
                 unwanted=spark.createDataFrame(UNWANTED, "part string, phrase string")).drop("url")
