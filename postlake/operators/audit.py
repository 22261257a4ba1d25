"""Data-quality audits of the raw zone: rule violations, quarantine, repeats and landing spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.normalize import normalize_platform
from postlake.functions.text import clean_text, unify_content
from postlake.functions.times import event_date, parse_event_time
from postlake.operators.staging import with_raw_columns

KNOWN_PLATFORMS = ["x", "twitter", "reddit", "instagram"]
# Raw counter fields the shared counters are built from.
SOURCE_COUNTERS = ["likes", "upvotes", "comentarios", "num_comentarios", "seguidores", "impresiones", "alcance",
                   "guardados"]


def _checked(raw: DataFrame) -> DataFrame:
    raw = with_raw_columns(raw)
    return raw.withColumns({
        "_platform": normalize_platform("red_social"),
        "_clean": clean_text(unify_content()),
        "_ts": parse_event_time("timestamp"),
    })


def _short(clean: Column) -> Column:
    return clean.isNull() | (F.length(clean) <= 2)


def validate_raw_posts(raw: DataFrame) -> DataFrame:
    """One row per rule the layers rely on: (rule, failed_rows, checked_rows); a row may break several."""
    df = _checked(raw)
    negative = F.lit(False)
    for c in SOURCE_COUNTERS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    counts = df.agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(F.col("id").isNull()).alias("missing_id"),
        F.count_if(F.col("usuario").isNull()).alias("missing_author"),
        F.count_if(_short(F.col("_clean"))).alias("short_content"),
        F.count_if(F.col("_ts").isNull()).alias("bad_timestamp"),
        F.count_if(negative).alias("negative_counter"),
        F.count_if(~F.coalesce(F.col("_platform").isin(*KNOWN_PLATFORMS), F.lit(False))).alias("unknown_platform"),
        (F.count("id") - F.count_distinct("id")).alias("repeated_id"),
    )
    rules = ["missing_id", "missing_author", "short_content", "bad_timestamp", "negative_counter",
             "unknown_platform", "repeated_id"]
    return counts.unpivot(["checked_rows"], rules, "rule", "failed_rows").select(
        "rule", F.col("failed_rows").cast("long"), F.col("checked_rows").cast("long"))


def quarantine_raw_posts(raw: DataFrame) -> DataFrame:
    """Raw rows the main layers drop as invalid, with the first failing reason, repeats kept."""
    df = _checked(raw)
    reason = (F.when(F.col("id").isNull(), "missing_id")
              .when(_short(F.col("_clean")), "short_content")
              .when(F.col("_ts").isNull(), "bad_timestamp"))
    return df.select("id", "landed_at", "source_file", F.col("_platform").alias("platform"),
                     reason.alias("reason")).where(F.col("reason").isNotNull())


def passes_layer_checks(df: DataFrame) -> Column:
    return F.col("id").isNotNull() & ~_short(F.col("_clean")) & F.col("_ts").isNotNull()


def duplicate_post_audit(raw: DataFrame) -> DataFrame:
    """Per platform: raw rows, NULL ids, distinct ids, repeated rows and exact copies.

    Exact copies ignore the landing columns, so a post collected again with changed counters is
    repeated but not an exact copy.
    """
    raw = with_raw_columns(raw)
    df = raw.withColumn("_platform", normalize_platform("red_social"))
    ids = df.groupBy("_platform").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("id").isNull()).alias("null_id_rows"),
        F.count("id").alias("_id_rows"),
        F.count_distinct("id").alias("distinct_ids"),
    )
    content_cols = [c for c in df.columns if c not in ("landed_at", "source_file")]
    # A 256-bit hash stands for a row's content, so the shuffle does not carry texts.
    content = F.sha2(F.to_json(F.struct(*content_cols), {"ignoreNullFields": "false"}), 256)
    distinct_rows = (df.where(F.col("id").isNotNull()).select("_platform", "id", content.alias("_content")).distinct()
                     .groupBy("_platform").agg(F.count(F.lit(1)).alias("_distinct_rows")))
    joined = ids.join(distinct_rows, ids["_platform"].eqNullSafe(distinct_rows["_platform"]), "left").drop(
        distinct_rows["_platform"])
    return joined.select(
        F.col("_platform").alias("platform"), "raw_rows", "null_id_rows", "distinct_ids",
        (F.col("_id_rows") - F.col("distinct_ids")).alias("repeated_rows"),
        (F.col("_id_rows") - F.coalesce(F.col("_distinct_rows"), F.lit(0))).alias("exact_copies"),
    ).orderBy("platform")


def partitions_touched_by_landing(raw: DataFrame) -> DataFrame:
    """Per landing day, the (event_date, platform) partitions its valid posts fall into, and how many."""
    df = _checked(raw)
    return df.where(passes_layer_checks(df)).groupBy(
        F.to_date("landed_at").alias("landed_date"), event_date("_ts").alias("event_date"),
        F.col("_platform").alias("platform"),
    ).agg(F.count(F.lit(1)).alias("posts")).orderBy("landed_date", "event_date", "platform")
