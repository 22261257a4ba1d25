"""Keep the post layers current from newly landed posts alone.

A new post can change every tag rank of its platform and every earlier row of its author. So tag
frequencies and author days are stored beside the layers and changed by differences, and only the
feature partitions that hold a post with a changed rank or author are written anew. After any batch the
layers equal those built from all raw posts at once, wherever the batches were cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators.curate import complete_staged, curate_latest, dedup_latest
from postlake.operators.features import joined_features, post_engagement_metrics
from postlake.operators.hashtags import competition_rank, post_hashtag_ranks, tag_occurrences
from postlake.operators.staging import stage_posts
from postlake.operators.toxicity import score_toxicity
from postlake.operators.users import activity_totals, daily_activity
from postlake.schemas import CURATED_DDL, FEATURES_DDL, STAGING_DDL, struct_of
from postlake.session import use_utc
from postlake.sources.versions import PARTITIONS, Version, add_partitions, last_version, place, places_of, publish, read_live
from postlake.sources.versions import replace_partitions

#: Curated rows keep their toxicity, so texts are scored once.
SCORED_DDL = f"{CURATED_DDL}, toxicity_score float, is_toxic boolean"
TAG_COUNTS_DDL = "platform string, hashtag string, hashtag_frequency bigint"
#: Rates are summed as decimals, so that differences add up exactly.
RATE_SUM = "decimal(38,15)"
AUTHOR_DAYS_DDL = f"user_id string, event_date date, posts bigint, rate_sum {RATE_SUM}, rated bigint"


def _as_staged(curated: DataFrame) -> DataFrame:
    """Curated rows in the staging layout they came from."""
    return curated.withColumnsRenamed({"content": "content_clean", "event_timestamp": "timestamp"}).select(
        *struct_of(STAGING_DDL).fieldNames())


def _marked(staged: DataFrame) -> DataFrame:
    return staged.withColumn("_mark", F.xxhash64(*staged.columns))


def _stored(spark: SparkSession, root: str, name: str, ddl: str, run: int) -> DataFrame:
    return spark.read.schema(ddl).parquet(f"{root}/{name}/run={run}") if run else spark.createDataFrame([], ddl)


def _summed(spark: SparkSession, root: str, name: str, ddl: str, version: Version, added: DataFrame, removed: DataFrame) -> DataFrame:
    """The stored totals plus those of ``added`` less those of ``removed`` posts, stored for the next run."""
    fields = struct_of(ddl).fields
    values = [f for f in fields if f.dataType.typeName() in ("long", "decimal")]
    keys = [f.name for f in fields if f not in values]
    less = removed.withColumns({f.name: -F.col(f.name) for f in values})
    totals = _stored(spark, root, name, ddl, version.run).unionByName(added).unionByName(less).groupBy(*keys).agg(
        *[F.sum(f.name).cast(f.dataType).alias(f.name) for f in values]).where(F.col(values[0].name) > 0)
    totals.write.mode("overwrite").parquet(f"{root}/{name}/run={version.run + 1}")
    return _stored(spark, root, name, ddl, version.run + 1)


def _tag_counts(posts: DataFrame) -> DataFrame:
    return tag_occurrences(posts, "hashtags", "hashtag", ["platform"]).groupBy("platform", "hashtag").agg(
        F.count(F.lit(1)).alias("hashtag_frequency"))


def _author_days(posts: DataFrame) -> DataFrame:
    return daily_activity(post_engagement_metrics(posts), sum_type=RATE_SUM)


def _ranked(counts: DataFrame) -> DataFrame:
    return competition_rank(counts, ["platform"], "hashtag_frequency", "hashtag_rank")


def _curated(spark: SparkSession, root: str, chosen: DataFrame, profiles: DataFrame, lexicon: DataFrame, run: int) -> DataFrame:
    """Curated and scored rows of ``chosen``, one per post, stored, as a run reads them several times."""
    path = f"{root}/changes/run={run}"
    score_toxicity(curate_latest(chosen, profiles), lexicon, text_col="content").write.mode("overwrite").parquet(path)
    return spark.read.schema(SCORED_DDL).parquet(path)


def _apply(spark: SparkSession, root: str, name: str, version: Version, staging: list[str], added: DataFrame,
           removed: DataFrame) -> Version:
    """Replace the curated rows ``removed`` by ``added`` and renew every feature that this changes."""
    run = version.run + 1
    before = read_live(spark, root, "curated", SCORED_DDL, version)
    touched = places_of(added.select(*PARTITIONS).union(removed.select(*PARTITIONS)), *PARTITIONS)
    moved = added.select("post_id").union(removed.select("post_id"))
    kept = before.where(place(*PARTITIONS).isin(touched)).join(moved, "post_id", "left_anti")
    live = {"staging": staging,
            "curated": replace_partitions(kept.unionByName(added), root, "curated", SCORED_DDL, version, run, touched)}

    old_ranks = _ranked(_stored(spark, root, "tag_counts", TAG_COUNTS_DDL, version.run))
    ranks = _ranked(_summed(spark, root, "tag_counts", TAG_COUNTS_DDL, version, _tag_counts(added), _tag_counts(removed)))
    authors = activity_totals(_summed(spark, root, "author_days", AUTHOR_DAYS_DDL, version, _author_days(added), _author_days(removed)))

    posts = read_live(spark, root, "curated", SCORED_DDL, Version(run, live=live))
    # Partitions that get new rows are written anyway, so only the others are searched for posts that change.
    rest = posts.where(~place(*PARTITIONS).isin(touched))
    moved_tags = ranks.join(old_ranks, ["platform", "hashtag", "hashtag_rank"], "left_anti").select("platform", "hashtag")
    moved_authors = added.select("user_id").union(removed.select("user_id")).distinct()
    concerned = tag_occurrences(rest, "hashtags", "hashtag", PARTITIONS).join(moved_tags, ["platform", "hashtag"], "left_semi").select(
        *PARTITIONS).union(rest.join(moved_authors, "user_id", "left_semi").select(*PARTITIONS))
    untouched = {p.split("/", 1)[1] for p in live["curated"]} - set(touched)
    affected = sorted({*touched, *(places_of(concerned, *PARTITIONS) if untouched else [])})
    affected_posts = posts.where(place(*PARTITIONS).isin(affected))
    features = joined_features(post_engagement_metrics(affected_posts), post_hashtag_ranks(affected_posts, ranks), authors)
    live["features"] = replace_partitions(features, root, "features", FEATURES_DDL, version, run, affected)

    result = Version(run, version.batches | {name}, live)
    publish(spark, root, name, result)
    return result


def update_layers(spark: SparkSession, landed: DataFrame, batch: str, profiles: DataFrame, lexicon: DataFrame,
                  root: str) -> Version:
    """Bring staging, curated and features under ``root`` up to date with the newly landed raw posts.

    ``batch`` names the batch: one that is already in the log changes nothing. A run that stopped halfway
    can be repeated, as its files count only once the log names them. ``profiles`` and ``lexicon`` should
    stay the same between runs; posts keep the language and toxicity found when they last changed.

    The choice between copies of a post depends on the copies alone, so choosing between the stored row
    and the new copies gives the same row as choosing among all copies ever landed.
    """
    use_utc(spark)
    version = last_version(spark, root)
    if batch in version.batches:
        return version
    run = version.run + 1
    new = add_partitions(stage_posts(landed), root, "staging", STAGING_DDL, run)
    complete = complete_staged(read_live(spark, root, "staging", STAGING_DDL, Version(run, live={"staging": new})))
    known = read_live(spark, root, "curated", SCORED_DDL, version).join(complete.select("post_id").distinct(), "post_id", "left_semi")
    chosen = dedup_latest(complete.unionByName(_as_staged(known)) if version.run else complete, whole=True)
    stored = _marked(_as_staged(known)).select("post_id", F.col("_mark").alias("_stored"))
    # Joined on the id alone, by which the chosen rows are already spread.
    altered = _marked(chosen).join(stored, "post_id", "left").where(~F.col("_mark").eqNullSafe(F.col("_stored"))).drop(
        "_mark", "_stored") if version.run else chosen
    added = _curated(spark, root, altered, profiles, lexicon, run)
    removed = known.join(added.select("post_id"), "post_id", "left_semi")
    return _apply(spark, root, batch, version, version.live.get("staging", []) + new, added, removed)


def erase_authors(spark: SparkSession, user_ids: Sequence[str], request: str, profiles: DataFrame, lexicon: DataFrame,
                  root: str) -> tuple[Version, dict[str, int]]:
    """Forget authors: remove their posts from all layers under ``root`` and renew the features they influenced.

    Where another author's copy of a post is left, that copy takes its place. Returns the new state and
    the rows removed per layer. ``request`` names the erasure like a batch, so it can be repeated after a
    stop, and a repeated one changes nothing. The layers hold no row of the authors from then on; the
    files of earlier runs still do until a retention job deletes the folders that
    ``versions.superseded_folders`` lists, and the run folders of ``changes`` and ``author_days`` before this run.
    """
    use_utc(spark)
    version = last_version(spark, root)
    staged = read_live(spark, root, "staging", STAGING_DDL, version)
    theirs = staged.where(F.col("user_id").isin(list(user_ids)))
    platforms = places_of(theirs, "platform") if request not in version.batches else []
    if not platforms:
        return version, {"staging": 0, "curated": 0, "features": 0}
    run = version.run + 1
    others = staged.where(~F.coalesce(F.col("user_id").isin(list(user_ids)), F.lit(False)))
    staging = replace_partitions(others.where(place("platform").isin(platforms)), root, "staging", STAGING_DDL, version, run, platforms)
    concerned = theirs.select("post_id").distinct()
    removed = read_live(spark, root, "curated", SCORED_DDL, version).join(concerned, "post_id", "left_semi")
    left = complete_staged(others.join(concerned, "post_id", "left_semi"))
    added = _curated(spark, root, dedup_latest(left, whole=True), profiles, lexicon, run)
    posts = removed.where(F.col("user_id").isin(list(user_ids))).count()
    rows = {"staging": theirs.count(), "curated": posts, "features": posts}
    return _apply(spark, root, request, version, staging, added, removed), rows


def current_features(spark: SparkSession, root: str) -> DataFrame:
    """The features layer after the last finished batch."""
    return read_live(spark, root, "features", FEATURES_DDL, last_version(spark, root))


def current_curated(spark: SparkSession, root: str) -> DataFrame:
    """The curated layer after the last finished batch."""
    return read_live(spark, root, "curated", CURATED_DDL, last_version(spark, root))
