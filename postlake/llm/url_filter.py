"""URL filter: host and path rules, and a classifier of character n-grams for all other URLs.

Everything runs as DataFrame operations: parsing and rules as expressions, the classifier as logistic
regression on hashed n-grams from Spark's own machine-learning library.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.samples import bounded_sample

FIT_URLS = 5_000
GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 14


#: Made-up site names of the kinds to block (gambling, adult, pills, spam, tracking, piracy) and to allow.
BLOCKED_NAMES = (
    "casino-royal casino-win best-casino poker-room online-poker slots-vegas free-bets sports-bets betting-tips "
    "adult-x adult-video xxx-tube porn-tube sexcams hot-singles cheap-pills pills-online viagra-shop spam-farm "
    "link-farm ads-track ads-server ad-clicks click-track payday-loans free-money warez-zone crack-keys torrent-hub").split()
ALLOWED_NAMES = (
    "news daily-post city-herald weather library museum university school science history physics biology garden "
    "recipes cooking travel maps hiking cycling football chess music theatre cinema books poetry painting design "
    "engineering code python-docs linux forum wiki encyclopedia dictionary translation law parliament health hospital "
    "family children farm fishing animals birds trains harbour market bakery coffee furniture clothes weblog notes "
    "therapy nation western thunder station").split()
LABELLED_PATHS = ("", "/", "/en/2041", "/de/77.html", "/fr/318/", "/es/4.html?page=2")


class UrlRule(NamedTuple):
    """``verdict`` for the host ``site`` names, its subdomains, and paths that begin as ``site`` does."""

    site: str
    verdict: str


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def with_rules(urls: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """Add ``host``, ``path`` and the longest fitting ``rule`` with its ``rule_verdict``, or nulls.

    The rules become one expression, so they should be some hundreds at most.
    """
    rows = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for site, outcome in sorted(rules, key=lambda r: (len(r.site), r.site)):
        host, slash, path = site.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))
        rule, verdict = F.when(fits, site).otherwise(rule), F.when(fits, outcome).otherwise(verdict)
    return rows.withColumns({"rule": rule, "rule_verdict": verdict})


def with_grams(urls: DataFrame) -> DataFrame:
    """Add ``grams``: character n-grams of host and path, digits made alike, and their hashed counts."""
    name = F.concat(F.lit("^"), "host", F.lit(" "), F.regexp_replace("path", "[0-9]+", "0"), F.lit("$"))
    urls = urls.withColumn("name", name)

    def grams_of(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length("name") - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substring(F.col("name"), i, F.lit(size)))

    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features").transform(
        urls.withColumn("grams", F.concat(*map(grams_of, GRAM_SIZES)))).drop("name", "grams")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small labelled table: each site name with several hosts and paths, ``url`` and ``verdict``."""
    rows = [(f"https://{prefix}{name}.{domain}{path}", verdict)
            for verdict, names in (("block", BLOCKED_NAMES), ("allow", ALLOWED_NAMES)) for name in names
            for prefix, domain in (("", "example.com"), ("www.", "example.org"), ("m.", "example.net"))
            for path in LABELLED_PATHS]
    return spark.createDataFrame(rows, "url string, verdict string")


def fit_urls(labelled: DataFrame, most: int = FIT_URLS) -> LogisticRegressionModel | None:
    """Learn from about ``most`` rows with ``url`` and ``verdict`` (allow or block); None without rows."""
    rows = bounded_sample(labelled.where("url is not null and verdict is not null"), "url", most)
    rows = rows.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rows = with_grams(rows).select("features", (F.col("verdict") == "block").cast("double").alias("label")).cache()
    try:
        if rows.isEmpty():
            return None
        return LogisticRegression(regParam=0.001, maxIter=40).fit(rows)
    finally:
        rows.unpersist()


def judge_urls(pages: DataFrame, rules: list[UrlRule], model: LogisticRegressionModel | None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` of every page.

    A rule decides where one fits; elsewhere a block score of 0.5 or more blocks. A null url, or one
    without ``://``, has an empty host and path and is judged like any other. Without a model, URLs
    that no rule fits are allowed. Repeated rows are judged each.
    """
    rows = with_grams(with_rules(pages.select("page_id", "url"), rules))
    if model is None:
        scored = rows.withColumn("block_score", F.lit(0.0))
    else:
        scored = model.transform(rows).withColumn("block_score", vector_to_array("probability")[1])
    guess = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", guess).alias("verdict"), "block_score")
