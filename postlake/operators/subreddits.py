"""Where a Reddit post came from, which the staging and curated layers do not hold."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postlake.operators.curate import complete_staged, dedup_latest
from postlake.operators.staging import stage_posts


def post_origins(raw: DataFrame) -> DataFrame:
    """``post_id``, ``subreddit`` and ``tipo_post`` of every curated post, both from its latest copy."""
    staged = stage_posts(raw, keep=("subreddit", "tipo_post"))
    return dedup_latest(complete_staged(staged)).select("post_id", "subreddit", "tipo_post")
