"""Reports over the features layer (and, for Instagram breakdowns, the curated layer).

Means skip NULLs, and a NULL flag counts as false. Rounding is half up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.operators.hashtags import top_hashtags as _top_hashtags
from postlake.operators.users import user_activity


def _pct(col: str) -> Column:
    return F.round(F.avg(col) * 100, 2)


def _flagged(col: str) -> Column:
    return F.count(F.when(F.col(col), F.lit(1)))


def platform_trends(features: DataFrame) -> DataFrame:
    """Per platform: posts, mean engagement %, mean virality, trending posts, mean toxicity."""
    return features.groupBy("platform").agg(
        F.count(F.lit(1)).alias("total_posts"),
        _pct("engagement_rate").alias("avg_engagement_pct"),
        F.round(F.avg("virality_score"), 4).alias("avg_virality"),
        _flagged("is_trending").alias("trending_posts"),
        F.round(F.avg("toxicity_score"), 4).alias("avg_toxicity"),
    ).orderBy(F.desc_nulls_last("avg_engagement_pct"), "platform")


def hashtag_rank_summary(features: DataFrame) -> DataFrame:
    """Per platform: the best post hashtag rank, number of distinct best ranks and mean posts per rank."""
    per_rank = features.where(F.col("best_hashtag_rank").isNotNull()).groupBy("platform", "best_hashtag_rank").agg(
        F.count(F.lit(1)).alias("_posts"))
    return per_rank.groupBy("platform").agg(
        F.min("best_hashtag_rank").alias("mejor_ranking_hashtag"),
        F.count(F.lit(1)).alias("frecuencia"),
        F.avg("_posts").alias("promedio_posts"),
    ).orderBy("mejor_ranking_hashtag", "platform").limit(20)


def daily_evolution(features: DataFrame) -> DataFrame:
    """Per day and platform with posts: posts, mean engagement %, trending posts, mean toxicity."""
    return features.groupBy("event_date", "platform").agg(
        F.count(F.lit(1)).alias("posts_del_dia"),
        _pct("engagement_rate").alias("engagement_promedio"),
        _flagged("is_trending").alias("posts_trending"),
        F.round(F.avg("toxicity_score"), 4).alias("toxicidad_promedio"),
    ).orderBy("event_date", "platform")


def active_users(features: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most active authors, once per platform and language they post in, with overall totals."""
    grain = features.select(
        "user_id", "platform", "total_posts_by_user", "active_days", "posting_frequency",
        "avg_engagement_per_user", "detected_language").distinct()
    return grain.select(
        "user_id", "platform", "total_posts_by_user", "active_days",
        F.round("posting_frequency", 2).cast("float").alias("posts_por_dia"),
        F.round(F.col("avg_engagement_per_user") * 100, 2).alias("engagement_promedio_pct"),
        "detected_language",
    ).orderBy(F.desc("total_posts_by_user"), "user_id", "platform", "detected_language").limit(k)


def active_users_of_posts(posts: DataFrame, k: int = 20) -> DataFrame:
    """``active_users`` from posts with their engagement rate, before features are built.

    Posts are reduced to their author, platform and language before the join with author totals,
    so an author with a tenth of all posts brings a few rows to it.
    """
    grain = posts.select("user_id", "platform", "detected_language").distinct()
    users = user_activity(posts.select("user_id", "event_date", "engagement_rate")).select(
        "user_id", "total_posts_by_user", "active_days",
        F.round("posting_frequency", 4).alias("posting_frequency"),
        F.round("avg_engagement_per_user", 6).alias("avg_engagement_per_user"))
    return active_users(grain.join(users, "user_id", "left"), k)


def language_breakdown(features: DataFrame) -> DataFrame:
    """Per detected language: posts, mean engagement %, mean toxicity, toxic posts."""
    return features.groupBy("detected_language").agg(
        F.count(F.lit(1)).alias("total_posts"),
        _pct("engagement_rate").alias("avg_engagement_pct"),
        F.round(F.avg("toxicity_score"), 4).alias("avg_toxicity"),
        _flagged("is_toxic").alias("posts_toxicos"),
    ).orderBy(F.desc("total_posts"), "detected_language")


def top_hashtags(ranking: DataFrame, k: int = 20) -> DataFrame:
    """The most frequent tags of each platform, rank at most ``k``, ties at the boundary kept."""
    return _top_hashtags(ranking, k)


def hourly_activity(features: DataFrame) -> DataFrame:
    """Per platform and UTC hour with posts: posts, mean engagement %, trending posts, mean toxicity."""
    return features.groupBy("platform", "hour_of_day").agg(
        F.count(F.lit(1)).alias("posts"),
        _pct("engagement_rate").alias("avg_engagement_pct"),
        _flagged("is_trending").alias("trending_posts"),
        F.round(F.avg("toxicity_score"), 4).alias("avg_toxicity"),
    ).orderBy("platform", "hour_of_day")


def toxic_authors(features: DataFrame) -> DataFrame:
    """Authors with at least one toxic post: posts, toxic posts, their share and mean toxicity."""
    users = features.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        _flagged("is_toxic").alias("toxic_posts"),
        F.avg("toxicity_score").alias("avg_toxicity"),
    )
    return users.where(F.col("toxic_posts") > 0).select(
        "user_id", "posts", "toxic_posts", (F.col("toxic_posts") / F.col("posts")).alias("toxic_share"),
        "avg_toxicity").orderBy(F.desc("toxic_posts"), "user_id")


def language_by_platform(features: DataFrame) -> DataFrame:
    """Per platform and language: posts, share of the platform's posts and mean engagement %."""
    # A platform without a name is no platform; the window sees one row per platform and language.
    per_lang = features.where(F.col("platform").isNotNull()).groupBy("platform", "detected_language").agg(
        F.count(F.lit(1)).alias("posts"), _pct("engagement_rate").alias("avg_engagement_pct"))
    platform_posts = F.sum("posts").over(Window.partitionBy("platform"))
    return per_lang.select(
        "platform", "detected_language", "posts", (F.col("posts") / platform_posts).alias("share"),
        "avg_engagement_pct").orderBy("platform", "detected_language")


def _instagram_breakdown(features: DataFrame, curated: DataFrame, keys: list[str]) -> DataFrame:
    insta = features.where(F.col("platform") == "instagram").select(
        "post_id", "engagement_rate", "virality_score", "is_trending")
    attrs = curated.where(F.col("platform") == "instagram").select("post_id", *keys)
    return insta.join(attrs, "post_id", "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("posts"),
        _pct("engagement_rate").alias("avg_engagement_pct"),
        F.round(F.avg("virality_score"), 4).alias("avg_virality"),
        _flagged("is_trending").alias("trending_posts"),
    ).orderBy(*keys)


def content_type_engagement(features: DataFrame, curated: DataFrame) -> DataFrame:
    """Instagram engagement and virality per content type (photo, carousel, reel, story; NULL its own group)."""
    return _instagram_breakdown(features, curated, ["tipo_contenido"])


def sponsored_verified_engagement(features: DataFrame, curated: DataFrame) -> DataFrame:
    """Instagram engagement and virality for sponsored vs organic posts and verified vs other accounts."""
    return _instagram_breakdown(features, curated, ["es_patrocinado", "cuenta_verificada"])


# Bands of cleaned-text length, in characters: (label, lower bound inclusive).
LENGTH_BANDS = [("3-49", 3), ("50-99", 50), ("100-279", 100), ("280-999", 280), ("1000+", 1000)]


def content_length_engagement(features: DataFrame, curated: DataFrame) -> DataFrame:
    """Per platform and band of cleaned-text length: posts, mean engagement %, trending posts, mean toxicity.

    Shows whether long posts engage differently from short ones on each platform.
    """
    band = F.lit(None).cast("string")
    for label, lower in LENGTH_BANDS:
        band = F.when(F.col("text_length") >= lower, F.lit(label)).otherwise(band)
    band_order = F.array_position(F.array(*[F.lit(label) for label, _ in sorted(LENGTH_BANDS, key=lambda b: b[1])]), F.col("length_band"))
    lengths = curated.select("post_id", band.alias("length_band"))
    return features.join(lengths, "post_id", "left").groupBy("platform", "length_band").agg(
        F.count(F.lit(1)).alias("posts"),
        _pct("engagement_rate").alias("avg_engagement_pct"),
        _flagged("is_trending").alias("trending_posts"),
        F.round(F.avg("toxicity_score"), 4).alias("avg_toxicity"),
    ).orderBy("platform", band_order)


def subreddit_activity(features: DataFrame, origins: DataFrame) -> DataFrame:
    """Posts, mean engagement % and mean toxicity per subreddit and post type; NULL is a value of its own.

    ``origins`` gives each post's ``subreddit`` and ``tipo_post``.
    """
    posts = features.where(F.col("platform") == "reddit").select("post_id", "engagement_rate", "toxicity_score")
    return posts.join(origins, "post_id", "left").groupBy("subreddit", "tipo_post").agg(
        F.count(F.lit(1)).alias("posts"),
        _pct("engagement_rate").alias("avg_engagement_pct"),
        F.round(F.avg("toxicity_score"), 4).alias("avg_toxicity"),
    )
