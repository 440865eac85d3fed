"""Judge urls by pattern rules that are found through their rarest word.

A rule file for the web has thousands of patterns, and trying each on each
url is a cross join.  Every pattern here holds some literal words; the rule
is filed under the one that the urls at hand use least.  A url's own words
then fetch the few rules filed under them, and only those run their regular
expression.  Only built-in Spark functions are used.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.storage import stored

WORD = "[a-z0-9]+"

#: (host, path start, verdict): the rule for a host and its subdomains; the longest one decides.
SITES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

#: Words that mark unwanted hosts by category; one blocks where it stands alone between dots and hyphens.
HOST_WORDS = {
    "pharmacy": "cialis drugstore levitra painkillers pharmacy pills steroids tramadol viagra xanax",
    "advertising": "adclick adnetwork ads adserver adservice advert advertising adverts affiliates banners clicktracking "
                   "popads popunder popups publicidad telemetry tracker trackers tracking werbung",
    "gambling": "apuestas baccarat bet bets betting blackjack casino casinos gambling jackpot kasino poker roulette slots "
                "sportsbook tragamonedas wetten",
    "adult": "adult camgirls erotic erotica erotik escort escorts hentai milf nudes porn porno pornos sex sexcam sexcams xxx",
    "spam": "clickbait keygen linkfarm payday replica replicas spam warez",
}


def site_rule(host: str, path: str, verdict: str) -> tuple[str, str, str, str, int]:
    """(name, words, pattern, verdict, priority) of a rule for a host and path start.

    Only the host's words are sure to be whole words of a url that fits.
    """
    words = " ".join(re.findall(WORD, host.lower()))
    return host + path, words, rf"^([^/]*\.)?{re.escape(host)}{re.escape(path)}", verdict, 1 + len(host + path)


def host_word_table(spark: SparkSession) -> DataFrame:
    """The built-in (category, word) rows."""
    return spark.createDataFrame([(c, w) for c, words in HOST_WORDS.items() for w in words.split()], "category string, word string")


def rule_table(spark: SparkSession, sites: Iterable[tuple[str, str, str]] = SITES, host_words: DataFrame | None = None) -> DataFrame:
    """Rules as rows; a longer site rule has a higher priority, host words have 0.

    ``host_words`` (category, word), such as a stored block list, replaces the
    built-in words.  A word is ASCII, as hosts are, and may have dots and
    hyphens inside.
    """
    named = spark.createDataFrame([site_rule(*s) for s in sites],
                                  "name string, words string, pattern string, verdict string, priority int")
    word = F.lower(F.trim("word"))
    blocked = (host_words or host_word_table(spark)).select("category", word.alias("word")).filter("word != ''").distinct().select(
        F.lit(None).cast("string").alias("name"), F.trim(F.regexp_replace("word", "[^a-z0-9]+", " ")).alias("words"),
        F.concat(F.lit(r"^([^/]*[.@-])?\Q"), "word", F.lit(r"\E([.:/-]|$)")).alias("pattern"),
        F.lit("block").alias("verdict"), F.lit(0).alias("priority"), "category")
    return named.withColumn("category", F.lit(None).cast("string")).unionByName(blocked)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has the columns of ``rule_table``.  The fitting rule with the
    highest priority decides; equal ones fall by name and pattern.  A url
    that no rule fits is allowed, also a null or malformed one, whose host
    and path are empty.  Repeated rows are judged alike and all returned.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", "url").select(
        "page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"),
        F.monotonically_increasing_id().alias("row"))
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(f"({WORD})"), F.lit(1)))
    seen = urls.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    named = rules.select("*", F.explode(F.split("words", " ")).alias("word"))
    filed = stored(named.join(seen, "word").groupBy("name", "pattern", "verdict", "priority")
                   .agg(F.min_by("word", F.struct("n", "word")).alias("word"), F.count("*").alias("found"),
                        F.first(F.size(F.split("words", " "))).alias("needed"))
                   .filter("found = needed").drop("found", "needed"), "url-rules")
    fits = F.expr("rlike(concat(host, path), pattern)")
    best = F.max_by(F.struct("name", "verdict"), F.when(F.col("verdict").isNotNull(), F.struct("priority", "name", "pattern")))
    tried = urls.select("*", F.explode_outer(words).alias("word")).join(filed, "word", "left").select(
        "row", "page_id", "host", "path", *(F.when(fits, F.col(c)).alias(c) for c in ("name", "pattern", "verdict", "priority")))
    return tried.groupBy("row", "page_id", "host", "path").agg(best.alias("best")).select(
        "page_id", "host", "path", F.col("best.name").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def judged_urls_job(spark: SparkSession, root: str, host_words: DataFrame | None = None) -> DataFrame:
    """Judge the urls of the ``pages`` table, with the built-in host words if none are given."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), rule_table(spark, host_words=host_words))
