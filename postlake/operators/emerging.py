"""Hashtags that rise: occurrences of a week compared with those of the four weeks before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.operators.hashtags import competition_rank, tag_occurrences

WEEKS_BEFORE = 4


def emerging_hashtags(curated: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` fastest-rising tags per week (from Monday) and platform, ties at the boundary kept.

    ``rise`` is the week's occurrences less their mean over the four weeks before; only tags that
    rise are returned. A platform's first four weeks have no such history and give no rows. Posts
    without an event date belong to no week.
    """
    posts = curated.where(F.col("event_date").isNotNull()).select(
        "platform", "hashtags", F.trunc("event_date", "week").alias("week_start"))
    weekly = tag_occurrences(posts, "hashtags", "hashtag", ["week_start", "platform"]).groupBy(
        "week_start", "platform", "hashtag").agg(F.count(F.lit(1)).alias("n"))
    # Each weekly count stands for its own week and for the history of the four weeks after it.
    spread = weekly.select("week_start", "platform", "hashtag", "n",
                           F.explode(F.sequence(F.lit(0), F.lit(WEEKS_BEFORE))).alias("later"))
    counted = spread.groupBy(
        F.date_add("week_start", F.col("later") * 7).alias("week_start"), "platform", "hashtag",
    ).agg(
        F.sum(F.when(F.col("later") == 0, F.col("n"))).alias("occurrences"),
        (F.coalesce(F.sum(F.when(F.col("later") > 0, F.col("n"))), F.lit(0)) / WEEKS_BEFORE).alias("previous_mean"),
    ).where(F.col("occurrences").isNotNull())
    first = posts.groupBy(F.col("platform").alias("_platform")).agg(F.min("week_start").alias("_first"))
    risen = counted.join(first, F.col("platform").eqNullSafe(F.col("_platform"))).where(
        F.col("week_start") >= F.date_add("_first", 7 * WEEKS_BEFORE),
    ).withColumn("rise", F.col("occurrences") - F.col("previous_mean")).where("rise > 0")
    return competition_rank(risen, ["week_start", "platform"], "rise", "rise_rank").where(F.col("rise_rank") <= k).select(
        "week_start", "platform", "hashtag", "occurrences", "previous_mean", "rise", "rise_rank")
