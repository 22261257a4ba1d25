"""Layers kept current batch by batch against layers built from all posts at once."""

import pytest
from pyspark.sql import functions as F

from postlake.functions.normalize import normalize_user
from postlake.operators.curate import curate_posts
from postlake.operators.features import build_post_features
from postlake.operators.language import fit_language_profiles
from postlake.operators.staging import stage_posts
from postlake.plans import incremental
from postlake.schemas import STAGING_DDL
from postlake.session import use_utc
from postlake.sources.tables import read_table
from postlake.sources.versions import last_version, read_live, superseded_folders


@pytest.fixture(scope="module")
def inputs(spark, tiny):
    use_utc(spark)
    return (read_table(spark, tiny, "raw_posts").where("landed_at < '2023-09-01' or landed_at > '2024-11-15'").cache(),
            fit_language_profiles(read_table(spark, tiny, "language_samples")), read_table(spark, tiny, "offensive_terms"))


def rows(features):
    return sorted(map(tuple, features.drop("ingestion_timestamp").collect()))


def rebuilt(raw, profiles, lexicon):
    return rows(build_post_features(curate_posts(stage_posts(raw), profiles), lexicon))


def test_each_batch_equals_a_rebuild(spark, inputs, scratch, monkeypatch):
    raw, profiles, lexicon = inputs
    # Copies made up for the test: a later one moves its post to another day and author, an older one loses.
    first = raw.where("id is not null and timestamp like '2023-0_-__T%'").orderBy("id").limit(6)
    moved = first.withColumns({"timestamp": F.lit("2024-11-20T10:00:00"), "usuario": F.lit("Someone")})
    older = first.withColumn("timestamp", F.lit("2019-01-01T00:00:00"))
    batches = [raw.where("landed_at < '2023-06-01'"), raw.where("landed_at between '2023-06-01' and '2024-01-01'").union(moved),
               raw.where("landed_at > '2024-01-01'").union(older)]
    landed = batches[0].limit(0)
    for number, batch in enumerate(batches):
        landed = landed.union(batch)
        if number == 1:
            with monkeypatch.context() as stopped:
                stopped.setattr(incremental, "publish", lambda *args: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    incremental.update_layers(spark, batch, "batch 1", profiles, lexicon, scratch)
        incremental.update_layers(spark, batch, f"batch {number}", profiles, lexicon, scratch)
        found = rows(incremental.current_features(spark, scratch))
        assert found == rebuilt(landed, profiles, lexicon)
    again = incremental.update_layers(spark, batches[1], "batch 1", profiles, lexicon, scratch)
    assert again.run == 3 and rows(incremental.current_features(spark, scratch)) == found
    assert incremental.current_curated(spark, scratch).count() == len(found)


def test_erased_authors_leave_no_trace(spark, inputs, scratch):
    raw, profiles, lexicon = inputs
    author, other = "oladigitalhub", "someone"
    # A copy made up for the test: another author's older copy takes the place of an erased one.
    copy = raw.where((normalize_user("usuario") == author) & F.col("id").isNotNull() & F.col("timestamp").like("202_-__-__T%")).orderBy(
        "id").limit(1).withColumns({"usuario": F.lit(other), "timestamp": F.lit("2020-02-02T02:02:02")})
    landed = raw.union(copy)
    incremental.update_layers(spark, landed, "all", profiles, lexicon, scratch)
    before = incremental.current_features(spark, scratch).count()
    version, removed = incremental.erase_authors(spark, [author, "nobody"], "request 1", profiles, lexicon, scratch)
    left = landed.where(normalize_user("usuario") != author)
    found = incremental.current_features(spark, scratch)
    assert rows(found) == rebuilt(left, profiles, lexicon)
    assert found.where(F.col("user_id") == other).count() == 1 and removed["features"] == before - found.count() + 1
    staged = read_live(spark, scratch, "staging", STAGING_DDL, version)
    assert sorted(map(str, staged.collect())) == sorted(map(str, stage_posts(left).collect()))
    assert len(version.live["features"]) == found.select("event_date", "platform").distinct().count()
    assert superseded_folders(spark, scratch, "staging", STAGING_DDL, version)
    for ids, request in (([author], "request 1"), ([author], "request 2"), (["nobody"], "request 3")):
        assert incremental.erase_authors(spark, ids, request, profiles, lexicon, scratch)[1]["staging"] == 0
    assert last_version(spark, scratch).run == 2
