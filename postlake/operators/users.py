"""Author activity across all platforms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.metrics import posting_frequency


def daily_activity(posts: DataFrame, rate_col: str = "engagement_rate", sum_type: str = "double") -> DataFrame:
    """(user_id, event_date, posts, rate_sum, rated): one row per author and day.

    These rows add up over disjoint sets of posts; with a decimal ``sum_type`` they do so exactly.
    """
    return posts.groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.col(rate_col).cast(sum_type)).alias("rate_sum"),
        F.count(rate_col).alias("rated"))


def activity_totals(daily: DataFrame, count_type: str = "int") -> DataFrame:
    """Author totals over all days of ``daily_activity``."""
    users = daily.groupBy("user_id").agg(
        F.sum("posts").alias("_total"), F.count("event_date").alias("_days"),
        F.sum("rate_sum").cast("double").alias("_rate_sum"), F.sum("rated").alias("_rated"))
    return users.select(
        "user_id",
        F.col("_total").cast(count_type).alias("total_posts_by_user"),
        F.col("_days").cast(count_type).alias("active_days"),
        posting_frequency(F.col("_total"), F.col("_days")).alias("posting_frequency"),
        F.when(F.col("_rated") > 0, F.col("_rate_sum") / F.col("_rated")).alias("avg_engagement_per_user"),
    )


def user_activity(posts: DataFrame, rate_col: str = "engagement_rate", count_type: str = "int") -> DataFrame:
    """(user_id, total_posts_by_user, active_days, posting_frequency, avg_engagement_per_user).

    Two partial aggregations, first per (user, day) and then per user, so the exact distinct
    day count needs no distinct aggregate and a hot author is combined on the map side. The
    mean engagement skips NULL rates and is NULL without any.
    """
    return activity_totals(daily_activity(posts, rate_col), count_type)


def cross_platform_authors(curated: DataFrame) -> DataFrame:
    """Authors other than '' with posts on two or more platforms: platforms, n_platforms, posts."""
    per_platform = curated.where(F.col("user_id") != "").groupBy("user_id", "platform").agg(
        F.count(F.lit(1)).alias("_posts"))
    # One entry per platform of an author: bounded by the platform set.
    users = per_platform.groupBy("user_id").agg(
        F.array_sort(F.collect_list("platform")).alias("platforms"), F.sum("_posts").alias("posts"))
    return users.where(F.size("platforms") >= 2).select(
        "user_id", "platforms", F.size("platforms").cast("int").alias("n_platforms"), "posts")
