"""Per-post engagement, virality and trending rules of both variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trending thresholds of the main variant by platform; any other platform gets the default.
TRENDING_THRESHOLDS: dict[str, float] = {"instagram": 0.06, "x": 0.01, "reddit": 0.30}
DEFAULT_TRENDING_THRESHOLD = 0.06

# The legacy jobs matched thresholds against capitalized names after lower-casing the
# platform, so every post got the default. An empty mapping reproduces that.
LEGACY_TRENDING_THRESHOLDS: dict[str, float] = {}

# The direct variant's single threshold.
SIMPLE_TRENDING_THRESHOLD = 0.05


def _z(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def engagement_rate() -> Column:
    """Main variant's engagement rate over the columns platform and the six counters.

    I = likes + comments + saves, NULLs as 0. First rule that applies: followers > 0 gives
    I / followers; 'x' or 'twitter' with impressions > 0 gives I / impressions; 'reddit' with
    likes + comments > 0 gives comments / (likes + comments); otherwise NULL.
    """
    interactions = (_z("likes") + _z("comments") + _z("saves")).cast("double")
    platform = F.col("platform")
    likes_comments = _z("likes") + _z("comments")
    return (
        F.when(F.col("followers") > 0, interactions / F.col("followers"))
        .when(platform.isin("x", "twitter") & (F.col("impressions") > 0), interactions / F.col("impressions"))
        .when((platform == "reddit") & (likes_comments > 0), _z("comments").cast("double") / likes_comments)
    )


def virality_score() -> Column:
    """Main variant's virality: reach / impressions on instagram and x, comments / likes on reddit."""
    platform = F.col("platform")
    return (
        F.when(platform.isin("instagram", "x", "twitter") & (F.col("impressions") > 0) & F.col("reach").isNotNull(),
               F.col("reach").cast("double") / F.col("impressions"))
        .when((platform == "reddit") & (F.col("likes") > 0) & F.col("comments").isNotNull(),
              F.col("comments").cast("double") / F.col("likes"))
    )


def is_trending(rate: Column, thresholds: dict[str, float] | None = None,
                default: float = DEFAULT_TRENDING_THRESHOLD) -> Column:
    """Rate above its platform's threshold; NULL when the rate is NULL."""
    thresholds = TRENDING_THRESHOLDS if thresholds is None else thresholds
    limit = F.lit(default)
    for platform, value in thresholds.items():
        limit = F.when(F.col("platform") == platform, F.lit(value)).otherwise(limit)
    return rate > limit


def simple_engagement_rate() -> Column:
    """Direct variant: (likes + comments + saves) / followers when followers > 0 (NULL if a term is), else 0.0."""
    interactions = F.col("likes") + F.col("comments") + F.col("saves")
    return F.when(F.col("followers") > 0, interactions.cast("double") / F.col("followers")).otherwise(
        F.lit(0.0)).cast("float")


def simple_virality_score() -> Column:
    """Direct variant: reach / impressions when impressions > 0 (NULL if reach is), else 0.0."""
    return F.when(F.col("impressions") > 0, F.col("reach").cast("double") / F.col("impressions")).otherwise(
        F.lit(0.0)).cast("float")


def simple_is_trending(rate: Column) -> Column:
    """Direct variant: the float rate widened to double above 0.05, on every platform."""
    return rate.cast("double") > F.lit(SIMPLE_TRENDING_THRESHOLD)


def posting_frequency(total: Column, days: Column) -> Column:
    """Posts per active day as float; 0.0 unless days > 0."""
    return F.when(days > 0, total.cast("double") / days).otherwise(F.lit(0.0)).cast("float")
