"""Reports over hand-made feature rows: means, NULL groups, ties, order and the exported CSV."""

import pytest
from pyspark.sql import functions as F

from postlake.operators import approx
from postlake.operators.hashtags import hashtag_ranking, top_mentioned_accounts
from postlake.operators.users import cross_platform_authors
from postlake.plans import reports
from postlake.sources.layers import export_csv, read_csv_report

ROWS = [
    ("p1", "x", "es", "2024-01-01", 9, "ana", 0.1, 0.25, True, 0.2, True),
    ("p2", "x", "es", "2024-01-01", 9, "ana", 0.05, None, None, 0.0, False),
    ("p3", "x", "en", "2024-01-02", 10, "bo", None, None, False, 0.0, False),
    ("p4", "reddit", None, "2024-01-02", 9, "bo", 0.2, 0.25, False, 0.1, True),
]


@pytest.fixture()
def features(spark):
    return spark.createDataFrame(ROWS, "post_id string, platform string, detected_language string, d string, hour_of_day int, "
                                 "user_id string, engagement_rate double, virality_score double, is_trending boolean, "
                                 "toxicity_score double, is_toxic boolean").withColumn("event_date", F.to_date("d"))


def test_platform_trends_and_csv_round_trip(spark, features, scratch):
    report = reports.platform_trends(features)
    expected = [("reddit", 1, 20.0, 0.25, 0, 0.1), ("x", 3, 7.5, 0.25, 1, 0.0667)]
    assert [tuple(r) for r in report.collect()] == expected
    export_csv(report, f"{scratch}/report")
    assert [tuple(r) for r in read_csv_report(spark, f"{scratch}/report", report.schema).collect()] == expected


def test_daily_evolution(features):
    rows = [(str(r[0]), *r[1:]) for r in reports.daily_evolution(features).collect()]
    assert rows == [("2024-01-01", "x", 2, 7.5, 1, 0.1), ("2024-01-02", "reddit", 1, 20.0, 0, 0.1),
                    ("2024-01-02", "x", 1, None, 0, 0.0)]


def test_language_breakdown_keeps_the_null_group(features):
    rows = [tuple(r) for r in reports.language_breakdown(features).collect()]
    assert rows == [("es", 2, 7.5, 0.1, 1), (None, 1, 20.0, 0.1, 1), ("en", 1, None, 0.0, 0)]


def test_language_shares(features):
    rows = [(r["platform"], r["detected_language"], r["posts"], round(r["share"], 4)) for r in reports.language_by_platform(features).collect()]
    assert rows == [("reddit", None, 1, 1.0), ("x", "en", 1, 0.3333), ("x", "es", 2, 0.6667)]


def test_hourly_activity(features):
    assert [tuple(r) for r in reports.hourly_activity(features).collect()] == [
        ("reddit", 9, 1, 20.0, 0, 0.1), ("x", 9, 2, 7.5, 1, 0.1), ("x", 10, 1, None, 0, 0.0)]


def test_toxic_authors_count_all_their_posts(features):
    clean = features.where("post_id = 'p3'").withColumn("user_id", F.lit("cy"))
    assert [tuple(r) for r in reports.toxic_authors(features.union(clean)).collect()] == [
        ("ana", 2, 1, 0.5, 0.1), ("bo", 2, 1, 0.5, 0.05)]


def test_instagram_breakdowns(spark, features):
    posts = features.withColumn("platform", F.when(F.col("post_id") == "p4", "x").otherwise("instagram"))
    curated = spark.createDataFrame([("p1", "reel", True, None), ("p2", "reel", True, None), ("p3", None, False, True), ("p4", "reel", True, None)],
                                    "post_id string, tipo_contenido string, es_patrocinado boolean, cuenta_verificada boolean").join(
        posts.select("post_id", "platform"), "post_id")
    by_type = {tuple(r) for r in reports.content_type_engagement(posts, curated).collect()}
    assert by_type == {("reel", 2, 7.5, 0.25, 1), (None, 1, None, None, 0)}
    by_flags = {tuple(r) for r in reports.sponsored_verified_engagement(posts, curated).collect()}
    assert by_flags == {(True, None, 2, 7.5, 0.25, 1), (False, True, 1, None, None, 0)}


def test_active_users_order_and_reduction_before_the_join(features):
    posts = features.select("user_id", "platform", "detected_language", "event_date", "engagement_rate")
    rows = [(r["user_id"], r["platform"], r["detected_language"], r["total_posts_by_user"], r["active_days"],
             r["engagement_promedio_pct"]) for r in reports.active_users_of_posts(posts).collect()]
    assert rows == [("ana", "x", "es", 2, 1, 7.5), ("bo", "reddit", None, 2, 1, 20.0), ("bo", "x", "en", 2, 1, 20.0)]
    plan = reports.active_users_of_posts(posts)._jdf.queryExecution().optimizedPlan().toString()
    join = plan[plan.index("Join"):]
    assert join.index("Aggregate [user_id") < join.index("LogicalRDD")


def test_top_hashtags_keep_ties_at_the_boundary(spark):
    posts = spark.createDataFrame([("a", "x", ["#a", "#b"]), ("b", "x", ["#a", "#c"]), ("c", "x", None)],
                                  "post_id string, platform string, hashtags array<string>")
    rows = {tuple(r.asDict().values()) for r in reports.top_hashtags(hashtag_ranking(posts), k=2).collect()}
    assert {r[1] for r in rows} == {"#a", "#b", "#c"}
    assert len(reports.top_hashtags(hashtag_ranking(posts), k=1).collect()) == 1


def test_authors_and_mentions(spark):
    posts = spark.createDataFrame(
        [("a", "x", "ana", ["@bo", "@cy"]), ("b", "reddit", "ana", ["@bo"]), ("c", "x", "", ["@bo"]), ("d", "x", "bo", None)],
        "post_id string, platform string, user_id string, mentions array<string>")
    assert [(r["user_id"], r["posts"]) for r in cross_platform_authors(posts).collect()] == [("ana", 2)]
    assert [tuple(r) for r in top_mentioned_accounts(posts).collect()] == [("reddit", "@bo", 1, 1), ("x", "@bo", 2, 1), ("x", "@cy", 1, 2)]


def test_approximate_authors_are_close(spark):
    posts = spark.range(3000).select(F.concat(F.lit("u"), F.col("id") % 1000).alias("user_id"), F.lit("x").alias("platform"),
                                     F.to_date(F.lit("2024-01-01")).alias("event_date"))
    row = approx.daily_active_authors_approx(posts).first()
    assert row["posts"] == 3000 and abs(row["authors_approx"] - 1000) <= 60


def test_quantiles_and_heavy_hitters(spark):
    rates = spark.range(1, 1001).select(F.lit("x").alias("platform"), F.when(F.col("id") <= 900, F.col("id") / 900).alias("engagement_rate"))
    row = approx.engagement_rate_quantiles(rates).first()
    assert row["rated_posts"] == 900 and [row["p50"], row["p90"], row["p99"]] == pytest.approx([0.5, 0.9, 0.99], abs=0.01)
    posts = spark.range(300).select(F.lit("x").alias("platform"), F.array(
        F.when(F.col("id") < 4, "#often").otherwise(F.concat(F.lit("#rare"), "id"))).alias("hashtags"))
    assert [tuple(r) for r in approx.hashtag_heavy_hitters(posts).collect()] == [("x", "#often", 4)]
