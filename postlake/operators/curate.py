"""Curation: complete rows only, one row per post id, event date, ingestion time and language."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.normalize import normalize_platform
from postlake.functions.text import collapse_whitespace
from postlake.functions.times import event_date, parse_event_time
from postlake.operators.language import detect_language
from postlake.schemas import CANONICAL_CURATED_DDL, CANONICAL_POST_DDL, CURATED_DDL, conform


def dedup_latest(df: DataFrame, keys: list[str] | None = None, order_by: str = "timestamp",
                 copies: str | None = None, whole: bool = False) -> DataFrame:
    """One row per key: the copy with the latest ``order_by`` value, all columns from that one row.

    Among copies sharing the latest time a hash of the whole row decides, so the choice is
    deterministic. Each column is an aggregate of its own: columns that a query does not use are
    pruned before the shuffle. Partial aggregation combines copies on the map side, so a key
    holding a third of all rows never lands whole in one task. With ``copies`` the number of rows
    per key is added under that name.

    With ``whole`` each row is carried as one value instead. Readers that use different columns of the
    result then share one shuffle, and all that lies before it is computed once.
    """
    keys = keys or ["post_id"]
    order = F.struct(F.col(order_by), F.col("_row"))
    values = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*values), order).alias("_latest")] if whole else [F.max_by(c, order).alias(c) for c in values]
    if copies:
        aggs.append(F.count(F.lit(1)).alias(copies))
    out = df.withColumn("_row", F.xxhash64(*df.columns)).groupBy(*keys).agg(*aggs)
    if whole:
        out = out.select("*", "_latest.*")
    return out.select(*df.columns, *([copies] if copies else []))


def complete_staged(staging: DataFrame) -> DataFrame:
    """Staged rows with post_id, cleaned content and event time all present."""
    return staging.where(
        F.col("post_id").isNotNull() & F.col("content_clean").isNotNull() & F.col("timestamp").isNotNull())


def dedup_posts(staging: DataFrame) -> DataFrame:
    """Complete staged rows reduced to one per post id (the latest copy), with its number of copies."""
    return dedup_latest(complete_staged(staging), copies="copies")


def curate_posts(staging: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the curated layer from staging.

    Incomplete rows are dropped before deduplication, so they never win; then one row per
    post_id (latest event time), event date in UTC, one ingestion time for the run, and the
    language of the cleaned text, detected with ``profiles``.
    """
    # The text goes to language detection and the other columns past it, so rows are kept whole.
    return curate_latest(dedup_latest(complete_staged(staging), whole=True), profiles)


def curate_latest(latest: DataFrame, profiles: DataFrame) -> DataFrame:
    """``curate_posts`` for complete staged rows that are already one per post id."""
    curated = latest.select(
        *[c for c in latest.columns if c not in ("content_clean", "timestamp")],
        F.col("content_clean").alias("content"),
        F.col("timestamp").alias("event_timestamp"),
        event_date("timestamp").alias("event_date"),
        F.current_timestamp().alias("ingestion_timestamp"),
    )
    labelled = detect_language(curated, profiles, text_col="content", key_col="post_id")
    return conform(labelled, CURATED_DDL)


def curate_canonical_posts(canonical: DataFrame, profiles: DataFrame) -> DataFrame:
    """Direct variant: curate posts already in canonical shape.

    Event time parsed as in staging, platform trimmed and lower-cased, rows without post_id,
    content or event time dropped before choosing the latest copy per post_id. Author, counters
    and hashtags are copied unchanged; the language is detected on the unclean content.
    """
    canonical = conform(canonical, CANONICAL_POST_DDL)
    parsed = canonical.select(
        "post_id", normalize_platform("platform").alias("platform"), "user_id", "content",
        "likes", "comments", "saves", "followers", "impressions", "reach", "hashtags",
        parse_event_time("timestamp").alias("event_timestamp"),
    )
    valid = parsed.where(
        F.col("post_id").isNotNull() & F.col("content").isNotNull() & F.col("event_timestamp").isNotNull())
    latest = dedup_latest(valid, order_by="event_timestamp", whole=True)
    curated = latest.select(
        *latest.columns,
        event_date("event_timestamp").alias("event_date"),
        F.current_timestamp().alias("ingestion_timestamp"),
        collapse_whitespace("content").alias("content_clean"),
    )
    labelled = detect_language(curated, profiles, text_col="content", key_col="post_id")
    return conform(labelled, CANONICAL_CURATED_DDL)
