"""Per-post features from the curated layer, for both variants.

Features are global: one new post can change every tag rank of its platform and every earlier
row of its author, so they are always computed from all curated posts. The tag and author
aggregates are built from narrow projections and joined back on their keys; a hot key on the
large side is split by adaptive execution's skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions import metrics
from postlake.functions.times import hour_of_day
from postlake.operators.hashtags import post_hashtag_ranks
from postlake.operators.toxicity import score_toxicity
from postlake.operators.users import user_activity
from postlake.schemas import FEATURES_DDL, SIMPLE_FEATURES_DDL, struct_of


def post_engagement_metrics(curated: DataFrame, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Add engagement_rate, virality_score and is_trending under the main variant's platform rules."""
    rate = metrics.engagement_rate()
    return curated.withColumns({
        "engagement_rate": rate,
        "virality_score": metrics.virality_score(),
        "is_trending": metrics.is_trending(rate, thresholds),
    })


def simple_engagement_metrics(curated: DataFrame) -> DataFrame:
    """Add the direct variant's engagement_rate, virality_score (floats) and is_trending."""
    rate = metrics.simple_engagement_rate()
    return curated.withColumns({
        "engagement_rate": rate,
        "virality_score": metrics.simple_virality_score(),
        "is_trending": metrics.simple_is_trending(rate),
    })


def build_post_features(curated: DataFrame, lexicon: DataFrame,
                        thresholds: dict[str, float] | None = None) -> DataFrame:
    """Main variant's features: one row per curated post, 19 columns.

    Rates rounded half up to 6 places (trending judged before rounding), mean tag rank to 2,
    posting frequency to 4, author mean engagement to 6; toxicity of the cleaned content.
    """
    posts = post_engagement_metrics(curated, thresholds)
    users = user_activity(posts.select("user_id", "event_date", "engagement_rate"))
    return joined_features(score_toxicity(posts, lexicon, text_col="content"), post_hashtag_ranks(curated), users)


def joined_features(posts: DataFrame, ranks: DataFrame, users: DataFrame) -> DataFrame:
    """Posts with their metrics and toxicity, joined with tag ranks and author totals, in the features layout."""
    joined = posts.join(ranks, "post_id", "left").join(users, "user_id", "left")
    out = joined.select(
        "post_id", "platform", "detected_language", "event_date",
        hour_of_day("event_timestamp").alias("hour_of_day"), "user_id",
        F.round("engagement_rate", 6).alias("engagement_rate"),
        F.round("virality_score", 6).alias("virality_score"),
        "is_trending",
        F.coalesce(F.array_size("hashtags"), F.lit(0)).alias("hashtag_count"),
        F.round("avg_hashtag_rank", 2).alias("avg_hashtag_rank"),
        "best_hashtag_rank", "total_posts_by_user", "active_days",
        F.round("posting_frequency", 4).alias("posting_frequency"),
        F.round("avg_engagement_per_user", 6).alias("avg_engagement_per_user"),
        "toxicity_score", "is_toxic", "ingestion_timestamp",
    )
    return _typed(out, FEATURES_DDL)


def build_simple_features(curated: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Direct variant's features over curated canonical posts, unrounded except toxicity.

    Authors are taken exactly as given ('Ana' and 'ana' differ). Posts without an author belong to
    none: their author columns are NULL and their posting frequency is 0.
    """
    posts = simple_engagement_metrics(curated)
    ranks = post_hashtag_ranks(curated)
    users = user_activity(posts.select("user_id", "event_date", "engagement_rate"), count_type="bigint")
    scored = score_toxicity(posts, lexicon, text_col="content_clean")
    joined = scored.join(ranks, "post_id", "left").join(users, "user_id", "left")
    out = joined.select(
        "post_id", "platform", "detected_language", "event_date",
        hour_of_day("event_timestamp").alias("hour_of_day"), "user_id",
        "engagement_rate", "virality_score", "is_trending",
        F.coalesce(F.array_size("hashtags"), F.lit(0)).alias("hashtag_count"),
        "avg_hashtag_rank", "best_hashtag_rank", "total_posts_by_user", "active_days",
        F.when(F.col("user_id").isNull(), 0.0).otherwise(F.col("posting_frequency")).alias("posting_frequency"),
        "avg_engagement_per_user", "toxicity_score", "is_toxic", "ingestion_timestamp",
    )
    return _typed(out, SIMPLE_FEATURES_DDL)


def _typed(df: DataFrame, ddl: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct_of(ddl).fields])
