"""Staging: clean and normalize raw posts of all three platforms, one row per usable raw record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.normalize import COUNTERS, harmonize_counters, normalize_platform, normalize_user
from postlake.functions.text import clean_text, resolve_hashtags, resolve_mentions, unify_content
from postlake.functions.times import parse_event_time
from postlake.schemas import OPTIONAL_STAGING_COLUMNS, RAW_POST_DDL, STAGING_DDL, conform, struct_of


def with_raw_columns(raw: DataFrame) -> DataFrame:
    """Pad a raw batch to the full raw union schema; fields of absent platforms become typed NULLs.

    A batch may name the id ``post_id`` and the platform ``platform``. Columns outside the union
    (landing metadata, stream keys) are kept after it.
    """
    for name, other in (("id", "post_id"), ("red_social", "platform")):
        if name not in raw.columns and other in raw.columns:
            raw = raw.withColumnRenamed(other, name)
    return conform(raw, RAW_POST_DDL, keep_extra=True)


def is_usable(post_id: Column, content_clean: Column) -> Column:
    """A staged row needs an id and a cleaned text longer than 2 characters."""
    return post_id.isNotNull() & (F.coalesce(F.length(content_clean), F.lit(0)) > 2)


def stage_posts(raw: DataFrame, aliases: dict[str, list[str]] | None = None,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean and normalize raw posts into the staging layout, one row per usable raw record.

    Not deduplicated. Stateless row work only, so it applies to a stream as well as a batch.
    ``aliases`` maps each shared counter to its source fields; ``keep`` names input columns to
    carry in front of the staging columns (such as a stream's record keys).
    """
    raw = with_raw_columns(raw)
    content_raw = unify_content()
    # The filter on the cleaned text would copy the cleaner's expressions; a generated column is
    # computed once and the filter stays above it.
    cleaned = harmonize_counters(raw, aliases).select("*", F.explode(F.array(clean_text(content_raw))).alias("_clean"))
    staged = cleaned.select(
        *[F.col(k) for k in keep],
        F.col("id").alias("post_id"),
        normalize_platform("red_social").alias("platform"),
        normalize_user("usuario").alias("user_id"),
        F.col("nombre_completo").alias("display_name"),
        content_raw.alias("content_raw"),
        F.col("_clean").alias("content_clean"),
        *[F.col(c) for c in COUNTERS],
        resolve_hashtags("hashtags", content_raw).alias("hashtags"),
        resolve_mentions("menciones", content_raw).alias("mentions"),
        parse_event_time("timestamp").alias("timestamp"),
        *[F.col(c) for c in OPTIONAL_STAGING_COLUMNS],
    )
    schema = struct_of(STAGING_DDL)
    staged = staged.select(
        *[F.col(k) for k in keep],
        *[
            (F.length("content_clean") if f.name == "text_length"
             else F.size("hashtags") if f.name == "hashtag_count"
             else F.size("mentions") if f.name == "mention_count"
             else F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ],
    )
    return staged.where(is_usable(F.col("post_id"), F.col("content_clean")))
