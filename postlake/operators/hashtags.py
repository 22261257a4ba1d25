"""Hashtag and mention frequencies, platform-wide ranks and per-post rank features.

Ranks are competition ranks: 1 + the number of tags of the same group with a strictly higher
frequency, so ties share a rank and leave gaps (1, 1, 3). They are computed from a histogram of
frequencies rather than a window over all tags: a platform is one group, and a window would put
all its tags in one task. The histogram has at most sqrt(2 N) rows per group for N occurrences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def competition_rank(counts: DataFrame, group_cols: list[str], count_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows of the same group with a strictly larger ``count_col``."""
    histogram = counts.groupBy(*group_cols, count_col).agg(F.count(F.lit(1)).alias("_rows"))
    above = Window.partitionBy(*group_cols).orderBy(F.desc(count_col)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select(
        *group_cols, count_col, (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1).cast("int").alias(rank_col))
    return counts.join(ranks, [*group_cols, count_col])


def tag_occurrences(posts: DataFrame, array_col: str, out_col: str, keep: list[str]) -> DataFrame:
    """One row per non-NULL element of ``array_col`` with the ``keep`` columns; repeats kept."""
    return posts.select(*keep, F.explode(array_col).alias(out_col)).where(F.col(out_col).isNotNull())


def hashtag_ranking(curated: DataFrame) -> DataFrame:
    """(platform, hashtag, hashtag_frequency, hashtag_rank) over all posts of all dates.

    A tag repeated within one post counts each time; tags are compared exactly as stored.
    """
    occurrences = tag_occurrences(curated, "hashtags", "hashtag", ["platform"])
    counts = occurrences.groupBy("platform", "hashtag").agg(F.count(F.lit(1)).alias("hashtag_frequency"))
    return competition_rank(counts, ["platform"], "hashtag_frequency", "hashtag_rank").select(
        "platform", "hashtag", "hashtag_frequency", "hashtag_rank")


def post_hashtag_ranks(curated: DataFrame, ranking: DataFrame | None = None) -> DataFrame:
    """(post_id, avg_hashtag_rank, best_hashtag_rank) for posts with at least one tag, unrounded.

    A repeated element counts each time in the mean. Posts without tags have no row; join with
    a left join to give them NULLs.
    """
    ranking = hashtag_ranking(curated) if ranking is None else ranking
    occurrences = tag_occurrences(curated, "hashtags", "hashtag", ["post_id", "platform"])
    ranked = occurrences.join(ranking.select("platform", "hashtag", "hashtag_rank"), ["platform", "hashtag"], "left")
    return ranked.groupBy("post_id").agg(
        F.avg("hashtag_rank").alias("avg_hashtag_rank"), F.min("hashtag_rank").alias("best_hashtag_rank"))


def top_hashtags(ranking: DataFrame, k: int = 20) -> DataFrame:
    """Tags with rank at most ``k`` per platform; ties at the boundary are all kept."""
    return ranking.where(F.col("hashtag_rank") <= k).orderBy("platform", "hashtag_rank", "hashtag")


def daily_hashtag_counts(curated: DataFrame) -> DataFrame:
    """(event_date, platform, hashtag, hashtag_frequency, daily_rank): tag frequencies and ranks per day."""
    occurrences = tag_occurrences(curated, "hashtags", "hashtag", ["event_date", "platform"])
    counts = occurrences.groupBy("event_date", "platform", "hashtag").agg(
        F.count(F.lit(1)).alias("hashtag_frequency"))
    return competition_rank(counts, ["event_date", "platform"], "hashtag_frequency", "daily_rank").select(
        "event_date", "platform", "hashtag", "hashtag_frequency", "daily_rank")


def top_mentioned_accounts(curated: DataFrame, k: int = 20) -> DataFrame:
    """Most mentioned accounts per platform: (platform, mention, mention_count, mention_rank <= k)."""
    occurrences = tag_occurrences(curated, "mentions", "mention", ["platform"])
    counts = occurrences.groupBy("platform", "mention").agg(F.count(F.lit(1)).alias("mention_count"))
    ranked = competition_rank(counts, ["platform"], "mention_count", "mention_rank")
    return ranked.where(F.col("mention_rank") <= k).select(
        "platform", "mention", "mention_count", "mention_rank").orderBy("platform", "mention_rank", "mention")
