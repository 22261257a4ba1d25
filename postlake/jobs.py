"""Job entry points: each takes a session and the folder holding the input tables.

The tables are ``raw_posts`` (landed raw posts), ``post_stream`` (stream records),
``canonical_posts`` (posts an upstream feed already mapped to the canonical shape),
``language_samples`` (labelled texts) and ``offensive_terms`` (the abusive-word lexicon).
Every job returns a DataFrame; jobs that write layers keep them in a fresh folder under the
session's checkpoint root.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.normalize import LEGACY_COUNTER_ALIASES, harmonize_counters, normalize_platform
from postlake.functions.normalize import normalize_user
from postlake.functions.metrics import LEGACY_TRENDING_THRESHOLDS
from postlake.functions.text import clean_text, collapse_whitespace, resolve_hashtags, resolve_mentions
from postlake.functions.text import unify_content
from postlake.functions.times import event_date, hour_of_day, parse_event_time
from postlake.operators import features as feat
from postlake.operators.curate import curate_canonical_posts, curate_posts, dedup_posts
from postlake.operators.emerging import emerging_hashtags
from postlake.operators.hashtags import daily_hashtag_counts, hashtag_ranking, post_hashtag_ranks
from postlake.operators.hashtags import top_mentioned_accounts
from postlake.operators.language import fit_language_profiles, language_detector_accuracy
from postlake.operators.staging import stage_posts, with_raw_columns
from postlake.operators.subreddits import post_origins
from postlake.operators.toxicity import censor_profanity, score_toxicity
from postlake.operators.users import cross_platform_authors, user_activity
from postlake.plans import pipeline, reports
from postlake.operators import approx, audit
from postlake.plans.incremental import current_features, erase_authors, update_layers
from postlake.plans.pipeline import DATE_PLATFORM, FEATURES_VIEW
from postlake.plans.pipeline import LayerRun, features_for_dates, publish_reports, read_features
from postlake.plans.pipeline import read_simple_features, run_direct_layers, run_post_layers
from postlake.plans.stream_flow import stream_to_features
from postlake.schemas import CANONICAL_CURATED_DDL, CURATED_DDL, FEATURES_DDL, STAGING_DDL, struct_of
from postlake.session import run_folder, use_utc
from postlake.sources.layers import export_csv, publish_table, read_csv_report, read_partitioned
from postlake.sources.payloads import fragments, parse_posts, quarantined_fragments, split_payloads
from postlake.sources.tables import read_table
from postlake.streaming.landing import STAGED_RECORD_DDL, land_post_stream, read_landed, read_stream_table, stage_stream
from postlake.streaming.trends import count_arriving_hashtags, hashtag_trends


# ---------------------------------------------------------------- shared chain

def _raw(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "raw_posts")


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return fit_language_profiles(read_table(spark, folder, "language_samples"))


def _lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "offensive_terms")


def staged_posts(spark: SparkSession, folder: str) -> DataFrame:
    return stage_posts(_raw(spark, folder))


def curated_posts(spark: SparkSession, folder: str) -> DataFrame:
    return curate_posts(staged_posts(spark, folder), _profiles(spark, folder))


def post_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.build_post_features(curated_posts(spark, folder), _lexicon(spark, folder))


def canonical_curated(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return curate_canonical_posts(read_table(spark, folder, "canonical_posts"), _profiles(spark, folder))


def simple_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.build_simple_features(canonical_curated(spark, folder), _lexicon(spark, folder))


# ---------------------------------------------------------------- row functions over raw posts

def unify_post_content(spark: SparkSession, folder: str) -> DataFrame:
    """One text per raw post from caption, tweet text, or Reddit title and body."""
    raw = with_raw_columns(_raw(spark, folder))
    return raw.select("id", normalize_platform("red_social").alias("platform"), unify_content().alias("content_raw"))


def normalize_post_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw author handle (NULL included) with its user id and number of raw rows."""
    raw = _raw(spark, folder)
    return raw.groupBy("usuario").agg(F.count(F.lit(1)).alias("raw_rows")).select(
        "usuario", normalize_user("usuario").alias("user_id"), "raw_rows")


def clean_post_text(spark: SparkSession, folder: str) -> DataFrame:
    """Raw post text with its cleaned form."""
    raw = with_raw_columns(_raw(spark, folder))
    content = unify_content()
    return raw.select("id", content.alias("content_raw"), clean_text(content).alias("content_clean"))


def collapse_post_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical content with ASCII white-space runs collapsed and trimmed."""
    canonical = read_table(spark, folder, "canonical_posts")
    return canonical.select("post_id", "content", collapse_whitespace("content").alias("content_clean"))


def harmonize_post_counters(spark: SparkSession, folder: str) -> DataFrame:
    """The six shared counters of each raw post, negative values dropped."""
    raw = harmonize_counters(with_raw_columns(_raw(spark, folder)))
    return raw.select("id", normalize_platform("red_social").alias("platform"),
                      "likes", "comments", "followers", "impressions", "reach", "saves")


def resolve_post_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw post's hashtag list: supplied array normalized, or tags extracted from the raw text."""
    raw = with_raw_columns(_raw(spark, folder))
    tags = resolve_hashtags("hashtags", unify_content())
    return raw.select("id", tags.alias("hashtags")).withColumn("hashtag_count", F.size("hashtags"))


def resolve_post_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw post's mention list: supplied array normalized, or handles extracted from the raw text."""
    raw = with_raw_columns(_raw(spark, folder))
    mentions = resolve_mentions("menciones", unify_content())
    return raw.select("id", mentions.alias("mentions")).withColumn("mention_count", F.size("mentions"))


def parse_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw post's event time in UTC, with its date and hour."""
    raw = _raw(spark, folder)
    ts = parse_event_time("timestamp")
    return raw.select("id", "timestamp", ts.alias("event_timestamp")).withColumns({
        "event_date": event_date("event_timestamp"), "hour_of_day": hour_of_day("event_timestamp")})


# ---------------------------------------------------------------- layers

def stage_raw_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The staging layer as written: raw posts cleaned and normalized, one row per usable raw record.

    The rows read, kept and dropped are logged and saved beside the layer.
    """
    run = _run_layers(spark, folder, until="staging")
    counts = {"read": run.counts["raw"], "kept": run.counts["staged"], "dropped": run.counts["raw"] - run.counts["staged"]}
    logging.getLogger(__name__).info("staging rows: %s", counts)
    export_csv(spark.createDataFrame(list(counts.items()), "rows string, number long"), f"{run.root}/staging_rows")
    return read_partitioned(spark, run.paths["staging"], STAGING_DDL)


def dedup_staged_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One complete staged row per post id, the latest copy, with its number of copies."""
    return dedup_posts(staged_posts(spark, folder))


def curate_raw_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The curated layer as written: complete rows, one per post id, with event date and language."""
    run = _run_layers(spark, folder, until="curated")
    return read_partitioned(spark, run.paths["curated"], CURATED_DDL)


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """The main variant's features layer as written, registered as features_social_posts."""
    return read_features(spark, _run_layers(spark, folder).paths["features"])


def curate_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """The direct variant's curated layer over canonical posts, as written."""
    run = _run_direct(spark, folder, until="curated")
    return read_partitioned(spark, run.paths["curated"], CANONICAL_CURATED_DDL)


def build_simple(spark: SparkSession, folder: str) -> DataFrame:
    """The direct variant's features layer as written."""
    return read_simple_features(spark, _run_direct(spark, folder).paths["features"])


# ---------------------------------------------------------------- per-post metrics

def engagement_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement rate, virality and trending flag of each curated post (main variant)."""
    return feat.post_engagement_metrics(curated_posts(spark, folder)).select(
        "post_id", "platform", "engagement_rate", "virality_score", "is_trending")


def simple_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Simple engagement rate, virality and trending flag of each canonical curated post."""
    return feat.simple_engagement_metrics(canonical_curated(spark, folder)).select(
        "post_id", "platform", "engagement_rate", "virality_score", "is_trending")


def hashtag_ranks_per_post(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and best platform-wide hashtag rank of each curated post (NULL without tags)."""
    curated = curated_posts(spark, folder)
    ranks = post_hashtag_ranks(curated)
    return curated.select("post_id").join(ranks, "post_id", "left")


def rank_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Every hashtag ranked within its platform by occurrences over all curated posts."""
    return hashtag_ranking(curated_posts(spark, folder))


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per author across platforms: posts, active days, posts per day, mean engagement."""
    posts = feat.post_engagement_metrics(curated_posts(spark, folder))
    return user_activity(posts.select("user_id", "event_date", "engagement_rate"))


def toxicity_per_post(spark: SparkSession, folder: str) -> DataFrame:
    """Share of offensive tokens in each curated post and whether it is toxic."""
    scored = score_toxicity(curated_posts(spark, folder), _lexicon(spark, folder), "content")
    return scored.select("post_id", "toxicity_score", "is_toxic")


def censor_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Each curated post's profanity flag, offensive token count and masked text."""
    censored = censor_profanity(curated_posts(spark, folder), _lexicon(spark, folder), "content")
    return censored.select("post_id", "has_profanity", "offensive_tokens", "censored")


def language_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Character-trigram language profiles learned from all labelled samples."""
    return _profiles(spark, folder)


def post_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The detected language of each curated post."""
    return curated_posts(spark, folder).select("post_id", "detected_language")


def detector_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the language detector, per language and overall."""
    return language_detector_accuracy(read_table(spark, folder, "language_samples"))


# ---------------------------------------------------------------- reports

def _exported(report: DataFrame, name: str) -> DataFrame:
    """``report`` saved as a CSV file with a header line for dashboards, and read back from it."""
    path = f"{run_folder(report.sparkSession, name)}/csv"
    export_csv(report, path)
    return read_csv_report(report.sparkSession, path, report.schema)


def platform_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Which platform engages most."""
    return _exported(reports.platform_trends(post_features(spark, folder)), "platform_trends")


def platform_trends_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The platform report as the legacy jobs computed it on mixed input."""
    use_utc(spark)
    staged = stage_posts(_raw(spark, folder), aliases=LEGACY_COUNTER_ALIASES)
    curated = curate_posts(staged, _profiles(spark, folder))
    features = feat.build_post_features(curated, _lexicon(spark, folder), thresholds=LEGACY_TRENDING_THRESHOLDS)
    return reports.platform_trends(features)


def platform_trends_simple(spark: SparkSession, folder: str) -> DataFrame:
    """The platform report over the direct variant's simple features."""
    return reports.platform_trends(simple_features(spark, folder))


def hashtag_rank_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _exported(reports.hashtag_rank_summary(post_features(spark, folder)), "hashtag_rank_summary")


def daily_evolution(spark: SparkSession, folder: str) -> DataFrame:
    return _exported(reports.daily_evolution(post_features(spark, folder)), "daily_evolution")


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    posts = feat.post_engagement_metrics(curated_posts(spark, folder))
    return _exported(reports.active_users_of_posts(posts), "active_users")


def language_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return _exported(reports.language_breakdown(post_features(spark, folder)), "language_breakdown")


def top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_hashtags(hashtag_ranking(curated_posts(spark, folder)))


def hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_activity(post_features(spark, folder))


def toxic_authors(spark: SparkSession, folder: str) -> DataFrame:
    return reports.toxic_authors(post_features(spark, folder))


def language_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    return reports.language_by_platform(post_features(spark, folder))


def content_type_engagement(spark: SparkSession, folder: str) -> DataFrame:
    curated = curated_posts(spark, folder)
    return reports.content_type_engagement(feat.build_post_features(curated, _lexicon(spark, folder)), curated)


def sponsored_verified_engagement(spark: SparkSession, folder: str) -> DataFrame:
    curated = curated_posts(spark, folder)
    return reports.sponsored_verified_engagement(
        feat.build_post_features(curated, _lexicon(spark, folder)), curated)


def daily_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return daily_hashtag_counts(curated_posts(spark, folder))


def top_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return top_mentioned_accounts(curated_posts(spark, folder))


def cross_platform(spark: SparkSession, folder: str) -> DataFrame:
    return cross_platform_authors(curated_posts(spark, folder))


# ---------------------------------------------------------------- audits

def validate_raw(spark: SparkSession, folder: str) -> DataFrame:
    """How many raw rows break each rule the layers rely on."""
    return audit.validate_raw_posts(_raw(spark, folder))


def quarantine_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows the main layers drop as invalid, with their first failing reason, written beside the layers."""
    path = f"{run_folder(spark, 'quarantine_raw_posts')}/quarantine"
    audit.quarantine_raw_posts(_raw(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.schema("id string, landed_at timestamp, source_file string, platform string, "
                             "reason string").parquet(path)


def duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform, how much of the raw input is repeated."""
    return audit.duplicate_post_audit(_raw(spark, folder))


def partitions_touched(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day, the event-date and platform partitions its valid posts fall into."""
    return audit.partitions_touched_by_landing(_raw(spark, folder))


def row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each step of the main layers, observed while the layers are written."""
    run = _run_layers(spark, folder)
    stages = ["raw", "staged", "dropped_at_staging", "complete", "curated", "features"]
    return spark.createDataFrame([(s, int(run.counts[s])) for s in stages], "stage string, rows bigint")


# ---------------------------------------------------------------- approximate dashboards

def daily_active_authors(spark: SparkSession, folder: str) -> DataFrame:
    return approx.daily_active_authors_approx(curated_posts(spark, folder))


def engagement_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.engagement_rate_quantiles(post_features(spark, folder))


def hashtag_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    return approx.hashtag_heavy_hitters(curated_posts(spark, folder))


# ---------------------------------------------------------------- stream payloads

def _stream_records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "post_stream")


def split_stream_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Stream payloads cut into one fragment per back-to-back JSON value."""
    return fragments(_stream_records(spark, folder))


def parse_stream_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every post found in the stream payloads, typed to the raw union schema."""
    split = split_payloads(_stream_records(spark, folder))
    parsed = parse_posts(split, keep=("seq_no", "arrived_at"))
    return parsed.select("seq_no", "object_index", "arrived_at",
                         *[c for c in parsed.columns if c not in ("seq_no", "object_index", "arrived_at")])


def quarantine_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream fragments that yield no post, with the reason, written to their own table."""
    path = f"{run_folder(spark, 'quarantine_stream_records')}/quarantine"
    quarantined_fragments(split_payloads(_stream_records(spark, folder))).write.mode("overwrite").parquet(path)
    return spark.read.schema("seq_no bigint, fragment_index int, fragment string, reason string").parquet(path)


def land_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Land the post stream in the raw zone and read the zone back once the stream is consumed."""
    use_utc(spark)
    root = run_folder(spark, "land_post_stream")
    query = land_post_stream(read_stream_table(spark, folder, "post_stream"), f"{root}/raw",
                             f"{root}/_checkpoints/raw", trigger=None)
    query.awaitTermination()
    return read_landed(spark, f"{root}/raw").select("seq_no", "shard_key", "arrived_at", "arrival_date", "payload")


def stream_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Stage posts straight from the stream; the staging layer read back once the stream is consumed."""
    use_utc(spark)
    root = run_folder(spark, "stream_stage_posts")
    stage_stream(read_stream_table(spark, folder, "post_stream"), f"{root}/staging", f"{root}/quarantine",
                 f"{root}/_checkpoints", trigger=None).awaitTermination()
    return read_partitioned(spark, f"{root}/staging", STAGED_RECORD_DDL)


def stream_features(spark: SparkSession, folder: str) -> DataFrame:
    """The whole flow from the post stream to the features layer."""
    use_utc(spark)
    run = stream_to_features(spark, read_stream_table(spark, folder, "post_stream"),
                             read_table(spark, folder, "language_samples"), _lexicon(spark, folder),
                             run_folder(spark, "stream_to_features"))
    return read_features(spark, run.paths["features"])


# ---------------------------------------------------------------- pipelines

def _run_layers(spark: SparkSession, folder: str, until: str = "features") -> LayerRun:
    return run_post_layers(spark, _raw(spark, folder), read_table(spark, folder, "language_samples"),
                           _lexicon(spark, folder), run_folder(spark, "run_post_layers"), until=until)


def _run_direct(spark: SparkSession, folder: str, until: str = "features") -> LayerRun:
    use_utc(spark)
    return run_direct_layers(spark, read_table(spark, folder, "canonical_posts"),
                             read_table(spark, folder, "language_samples"), _lexicon(spark, folder),
                             run_folder(spark, "run_direct_layers"), until=until)


def post_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Main variant's layers written in order; the features layer as written."""
    return read_features(spark, _run_layers(spark, folder).paths["features"])


def direct_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Direct variant's layers written in order; the simple-features layer as written."""
    return read_simple_features(spark, _run_direct(spark, folder).paths["features"])


def publish(spark: SparkSession, folder: str) -> DataFrame:
    """Features registered for SQL and the five reports exported as CSV files."""
    run = _run_layers(spark, folder)
    return publish_reports(spark, run.paths["features"], f"{run.root}/reports")


def landing_cutoff(raw: DataFrame, fraction: float = 0.75) -> str:
    """A cutoff time (ISO text with offset) a given fraction of the way through the landing span of ``raw``."""
    micros_landed = F.unix_micros("landed_at")
    span = raw.agg(F.min(micros_landed).alias("lo"), F.max(micros_landed).alias("hi")).first()
    micros = span["lo"] + int((span["hi"] - span["lo"]) * fraction)
    return datetime.fromtimestamp(micros / 1_000_000, tz=timezone.utc).isoformat()


def features_as_of_landing(spark: SparkSession, folder: str, cutoff: str | None = None) -> DataFrame:
    """Features as they stand once every post landed up to ``cutoff`` is in.

    The default cutoff lies three quarters of the way through the landing span.
    """
    raw = _raw(spark, folder)
    return pipeline.features_as_of_landing(
        spark, raw, read_table(spark, folder, "language_samples"), _lexicon(spark, folder),
        cutoff or landing_cutoff(raw), f"{run_folder(spark, 'features_as_of_landing')}/features")


def features_in_range(spark: SparkSession, folder: str, first: str | None = None, last: str | None = None,
                      platforms: list[str] | None = None) -> DataFrame:
    """Feature rows of an event-date range (and optionally some platforms), reading only those partitions.

    By default the range is the first 90 days of event dates.
    """
    run = _run_layers(spark, folder)
    path = run.paths["features"]
    if first is None or last is None:
        lo = read_features(spark, path).agg(F.min("event_date")).first()[0]
        first, last = lo.isoformat(), (lo + timedelta(days=89)).isoformat()
    return features_for_dates(spark, path, first, last, platforms)


def content_length_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement and toxicity per platform by band of cleaned-text length."""
    curated = curated_posts(spark, folder)
    return reports.content_length_engagement(feat.build_post_features(curated, _lexicon(spark, folder)), curated)


def subreddit_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, engagement and toxicity per subreddit and post type."""
    return reports.subreddit_activity(post_features(spark, folder), post_origins(_raw(spark, folder)))


def rising_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's fastest-rising hashtags per platform, compared with the four weeks before."""
    return emerging_hashtags(curated_posts(spark, folder))


def update_layers_in_batches(spark: SparkSession, folder: str, cuts: list[str] | None = None) -> DataFrame:
    """The features layer after the raw posts have come in as batches, each read once, oldest first.

    ``cuts`` are landing times that end a batch each; by default three batches share the landing span.
    """
    raw, root = _raw(spark, folder), run_folder(spark, "update_layers")
    profiles, lexicon = _profiles(spark, folder), _lexicon(spark, folder)
    ends = [F.lit(cut).cast("timestamp") for cut in cuts or [landing_cutoff(raw, 1 / 3), landing_cutoff(raw, 2 / 3)]]
    number = sum(((F.col("landed_at") > end).cast("int") for end in ends), F.lit(0))
    for batch in range(len(ends) + 1):
        update_layers(spark, raw.where(number == batch), f"batch {batch}", profiles, lexicon, root)
    return current_features(spark, root)


def live_hashtag_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct posts per arrival hour, platform and hashtag, counted over the post stream as it arrives."""
    use_utc(spark)
    root = run_folder(spark, "live_hashtag_trends")
    count_arriving_hashtags(read_stream_table(spark, folder, "post_stream"), f"{root}/counts", f"{root}/_checkpoints",
                            trigger=None).awaitTermination()
    return hashtag_trends(spark, f"{root}/counts")


def publish_features(spark: SparkSession, folder: str) -> DataFrame:
    """The features layer as a catalog table, read by name from a session of its own."""
    name = f"{spark.catalog.currentDatabase()}.{FEATURES_VIEW}"
    publish_table(spark, _run_layers(spark, folder).paths["features"], name, FEATURES_DDL, DATE_PLATFORM)
    reader = spark.newSession()
    use_utc(reader)
    return reader.table(name).select(*struct_of(FEATURES_DDL).fieldNames())


def most_active_author(raw: DataFrame) -> list[str]:
    """The author with the most raw rows, as a list of one id; none without named authors. Ties: the smaller id."""
    counts = raw.groupBy(normalize_user("usuario").alias("user_id")).count().where("user_id <> ''")
    return [r["user_id"] for r in counts.orderBy(F.desc("count"), "user_id").limit(1).collect()]


def erase_author_posts(spark: SparkSession, folder: str, user_ids: list[str] | None = None) -> DataFrame:
    """The features layer after some authors, by default the most active one, were erased from every layer.

    The raw posts that are left are written beside the layers, with the number of rows removed per layer.
    """
    raw, root = _raw(spark, folder), run_folder(spark, "erase_author_posts")
    user_ids = most_active_author(raw) if user_ids is None else user_ids
    profiles, lexicon = _profiles(spark, folder), _lexicon(spark, folder)
    update_layers(spark, raw, "all posts", profiles, lexicon, root)
    theirs = normalize_user("usuario").isin(user_ids)
    raw.where(~theirs).write.parquet(f"{root}/raw")
    _, removed = erase_authors(spark, user_ids, "erasure", profiles, lexicon, root)
    rows = {"raw": raw.where(theirs).count()} | removed
    export_csv(spark.createDataFrame(list(rows.items()), "layer string, rows_removed long"), f"{root}/rows_removed")
    return current_features(spark, root)


def authors_in_date_ranges(spark: SparkSession, folder: str, ranges: DataFrame | None = None) -> DataFrame:
    """Distinct authors per date range and platform, by default per month and year, from stored daily sketches."""
    path = f"{run_folder(spark, 'authors_in_date_ranges')}/daily_authors"
    approx.daily_author_sketches(curated_posts(spark, folder)).write.parquet(path)
    sketches = spark.read.parquet(path)
    return approx.authors_in_ranges(sketches, approx.calendar_ranges(sketches) if ranges is None else ranges)
