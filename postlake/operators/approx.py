"""Dashboard aggregates over the full history with sketch-sized state.

Distinct authors use HyperLogLog++ and quantiles use Spark's Greenwald-Khanna based
``percentile_approx``; both are partial aggregates, so a hot key never gathers its rows in one
task. Heavy hitters are found from exact partial-aggregated counts, which already meet any
approximation bound and cost one shuffle of distinct tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.operators.hashtags import tag_occurrences

# Relative standard deviation of the distinct-author sketch.
AUTHORS_RSD = 0.02
# percentile_approx accuracy: the rank error is at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000
# Tags holding at least this share of a platform's occurrences are heavy hitters.
HEAVY_HITTER_SHARE = 0.01


def daily_active_authors_approx(curated: DataFrame, rsd: float = AUTHORS_RSD) -> DataFrame:
    """(event_date, platform, posts, authors_approx): exact posts, estimated distinct authors."""
    return curated.groupBy("event_date", "platform").agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct("user_id", rsd).alias("authors_approx"),
    ).withColumn("authors_approx", F.greatest(F.col("authors_approx"), F.lit(1)).cast("long")).orderBy(
        "event_date", "platform")


def engagement_rate_quantiles(features: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(platform, rated_posts, p50, p90, p99) of the non-NULL engagement rates."""
    rated = features.where(F.col("engagement_rate").isNotNull())
    q = rated.groupBy("platform").agg(
        F.count(F.lit(1)).alias("rated_posts"),
        F.percentile_approx("engagement_rate", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("platform", "rated_posts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")).orderBy("platform")


def hashtag_heavy_hitters(curated: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """(platform, hashtag, frequency_approx) of tags holding at least ``share`` of a platform's occurrences."""
    occurrences = tag_occurrences(curated, "hashtags", "hashtag", ["platform"])
    counts = occurrences.groupBy("platform", "hashtag").agg(F.count(F.lit(1)).alias("frequency_approx"))
    # One row per platform: bounded by the platform set.
    totals = counts.groupBy("platform").agg(F.sum("frequency_approx").alias("_total"))
    return counts.join(F.broadcast(totals), "platform").where(
        F.col("frequency_approx") >= F.col("_total") * share).select(
        "platform", "hashtag", "frequency_approx").orderBy("platform", F.desc("frequency_approx"), "hashtag")


#: Sketches of 2**12 registers: a standard error of 1.6%.
SKETCH_BITS = 12


def daily_author_sketches(curated: DataFrame) -> DataFrame:
    """(event_date, platform, posts, authors): per day, the posts and a mergeable sketch of their authors.

    At most one row of some kilobytes per day and platform, so any later question about authors in a
    range of days reads these rows instead of the posts.
    """
    # The sketch skips empty strings, but '' is an author too.
    author = F.concat(F.lit("@"), F.coalesce("user_id", F.lit("")))
    return curated.groupBy("event_date", "platform").agg(
        F.count(F.lit(1)).alias("posts"), F.hll_sketch_agg(author, F.lit(SKETCH_BITS)).alias("authors"))


def calendar_ranges(sketches: DataFrame) -> DataFrame:
    """(start_date, end_date): each calendar month and year with posts, first to last day."""
    periods = [sketches.select(F.trunc("event_date", unit).alias("start_date")).distinct().select(
        "start_date", F.date_sub(F.add_months("start_date", months), 1).alias("end_date")) for unit, months in (("month", 1), ("year", 12))]
    return periods[0].union(periods[1])


def authors_in_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """(start_date, end_date, platform, posts, authors_approx) from ``daily_author_sketches`` alone.

    ``ranges`` has ``start_date`` and ``end_date``, both included. One row per platform with posts in a
    range, and one with a NULL platform for all of them; an author counts once per row. A range without
    posts, or with a NULL end, gives no row; a repeated range counts once.
    """
    days = ranges.select("start_date", "end_date").distinct().where("start_date <= end_date").select(
        "start_date", "end_date", F.explode(F.sequence("start_date", "end_date")).alias("event_date"))
    by_platform = days.join(sketches, "event_date").groupBy("start_date", "end_date", "platform").agg(
        F.sum("posts").alias("posts"), F.hll_union_agg("authors").alias("authors"))
    overall = by_platform.groupBy("start_date", "end_date").agg(F.sum("posts").alias("posts"), F.hll_union_agg("authors").alias("authors"))
    return by_platform.unionByName(overall.withColumn("platform", F.lit(None).cast("string"))).select(
        "start_date", "end_date", "platform", "posts", F.hll_sketch_estimate("authors").alias("authors_approx"))
