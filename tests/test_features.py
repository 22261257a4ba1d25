"""Five hand-derived curated posts through metrics, ranks, author activity and reports."""


import pytest
from pyspark.sql import functions as F

from postlake.functions.metrics import LEGACY_TRENDING_THRESHOLDS
from postlake.operators import features as feat
from postlake.operators.hashtags import competition_rank, hashtag_ranking, post_hashtag_ranks
from postlake.operators.users import user_activity
from postlake.plans import reports

POSTS = [
    ("p1", "instagram", "ana", "2024-01-01", 80, 15, 5, 1000, 400, 100, ["#a", "#b"]),
    ("p2", "instagram", "ana", "2024-01-01", 55, None, None, 1000, 0, 10, ["#a", "#b", "#c"]),
    ("p3", "x", "ana", "2024-01-02", 15, 5, None, None, 1000, None, ["#a"]),
    ("p4", "reddit", "bo", "2024-01-02", 80, 20, None, None, None, None, []),
    ("p5", "instagram", "bo", "2024-01-03", 10, 0, 0, 0, None, None, None),
]
DDL = ("post_id string, platform string, user_id string, d string, likes bigint, comments bigint, saves bigint, "
       "followers bigint, impressions bigint, reach bigint, hashtags array<string>")


@pytest.fixture()
def curated(spark):
    df = spark.createDataFrame(POSTS, DDL)
    return df.select(
        "*", F.col("d").cast("date").alias("event_date"),
        F.col("d").cast("timestamp").alias("event_timestamp"),
        F.lit("hola que tal amigos idiot").alias("content"),
        F.lit("hola que tal amigos idiot").alias("content_clean"),
        F.lit("es").alias("detected_language"),
        F.current_timestamp().alias("ingestion_timestamp"),
    ).drop("d")


def by_id(df, cols):
    return {r["post_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_main_metrics(curated):
    got = by_id(feat.post_engagement_metrics(curated), ["engagement_rate", "virality_score", "is_trending"])
    assert got["p1"] == (pytest.approx(0.1), pytest.approx(0.25), True)
    assert got["p2"] == (pytest.approx(0.055), None, False)
    assert got["p3"] == (pytest.approx(0.02), None, True)
    assert got["p4"] == (pytest.approx(0.2), pytest.approx(0.25), False)
    assert got["p5"] == (None, None, None)


def test_legacy_thresholds_give_every_platform_the_default(curated):
    got = by_id(feat.post_engagement_metrics(curated, LEGACY_TRENDING_THRESHOLDS), ["is_trending"])
    assert [got[p][0] for p in ("p1", "p2", "p3", "p4", "p5")] == [True, False, False, True, None]


def test_simple_metrics(curated):
    got = by_id(feat.simple_engagement_metrics(curated), ["engagement_rate", "virality_score", "is_trending"])
    assert got["p1"] == (pytest.approx(0.1), pytest.approx(0.25), True)
    assert got["p2"] == (None, pytest.approx(0.0), None)
    assert got["p3"] == (pytest.approx(0.0), None, False)
    assert got["p4"] == (pytest.approx(0.0), pytest.approx(0.0), False)
    assert got["p5"] == (pytest.approx(0.0), pytest.approx(0.0), False)


def test_simple_trending_counts_exactly_one_twentieth(spark):
    df = spark.createDataFrame([("a", "x", 1, 0, 0, 20, 1, 1)],
                               "post_id string, platform string, likes bigint, comments bigint, saves bigint, "
                               "followers bigint, impressions bigint, reach bigint")
    assert feat.simple_engagement_metrics(df).first()["is_trending"] is True


def test_hashtag_ranking_ties_leave_gaps(curated):
    ranking = {(r["platform"], r["hashtag"]): (r["hashtag_frequency"], r["hashtag_rank"])
               for r in hashtag_ranking(curated).collect()}
    assert ranking[("instagram", "#a")] == (2, 1)
    assert ranking[("instagram", "#b")] == (2, 1)
    assert ranking[("instagram", "#c")] == (1, 3)
    assert ranking[("x", "#a")] == (1, 1)


def test_competition_rank_matches_brute_force(spark):
    rows = [("g", f"t{i}", c) for i, c in enumerate([5, 5, 3, 9, 1, 3, 3, 9, 2])] + [("h", "u", 4)]
    df = spark.createDataFrame(rows, "g string, tag string, n bigint")
    got = {r["tag"]: r["rank"] for r in competition_rank(df, ["g"], "n", "rank").collect()}
    for g, tag, n in rows:
        assert got[tag] == 1 + sum(1 for g2, _, n2 in rows if g2 == g and n2 > n)


def test_post_hashtag_ranks(curated):
    got = by_id(curated.select("post_id").join(post_hashtag_ranks(curated), "post_id", "left"),
                ["avg_hashtag_rank", "best_hashtag_rank"])
    assert got["p1"] == (pytest.approx(1.0), 1)
    assert got["p2"] == (pytest.approx(5 / 3), 1)
    assert got["p3"] == (pytest.approx(1.0), 1)
    assert got["p4"] == (None, None)
    assert got["p5"] == (None, None)


def test_user_activity(curated):
    posts = feat.post_engagement_metrics(curated)
    got = {r["user_id"]: r for r in user_activity(posts).collect()}
    assert (got["ana"]["total_posts_by_user"], got["ana"]["active_days"]) == (3, 2)
    assert got["ana"]["posting_frequency"] == pytest.approx(1.5)
    assert got["ana"]["avg_engagement_per_user"] == pytest.approx(0.175 / 3)
    assert (got["bo"]["total_posts_by_user"], got["bo"]["active_days"]) == (2, 2)
    assert got["bo"]["avg_engagement_per_user"] == pytest.approx(0.2)


def test_features_keep_row_count_and_round(spark, curated):
    lexicon = spark.createDataFrame([("idiot", "en")], "term string, lang string")
    f = feat.build_post_features(curated, lexicon)
    assert f.count() == 5
    got = by_id(f, ["avg_hashtag_rank", "toxicity_score", "is_toxic", "hashtag_count"])
    assert got["p2"][0] == pytest.approx(1.67)
    assert got["p1"][1] == pytest.approx(0.2)
    assert got["p1"][2] is True
    assert got["p5"][3] == 0


def test_platform_trends_and_rank_summary(spark, curated):
    lexicon = spark.createDataFrame([("zzz", "en")], "term string, lang string")
    f = feat.build_post_features(curated, lexicon)
    trends = [tuple(r)[:5] for r in reports.platform_trends(f).collect()]
    assert trends == [("reddit", 1, 20.0, 0.25, 0), ("instagram", 3, 7.75, 0.25, 1), ("x", 1, 2.0, None, 1)]
    summary = [tuple(r) for r in reports.hashtag_rank_summary(f).collect()]
    assert summary == [("instagram", 1, 1, 2.0), ("x", 1, 1, 1.0)]


def test_active_users_order_and_grain(spark, curated):
    lexicon = spark.createDataFrame([("zzz", "en")], "term string, lang string")
    rows = reports.active_users(feat.build_post_features(curated, lexicon)).collect()
    assert [(r["user_id"], r["platform"]) for r in rows] == [
        ("ana", "instagram"), ("ana", "x"), ("bo", "instagram"), ("bo", "reddit")]
    assert rows[0]["posts_por_dia"] == pytest.approx(1.5)
    assert rows[0]["engagement_promedio_pct"] == pytest.approx(5.83)


def test_simple_features_without_author(spark, curated):
    lexicon = spark.createDataFrame([("zzz", "en")], "term string, lang string")
    df = curated.withColumn("user_id", F.when(F.col("post_id").isin("p4", "p5"), F.lit(None)).otherwise("user_id"))
    got = by_id(feat.build_simple_features(df, lexicon),
                ["total_posts_by_user", "active_days", "avg_engagement_per_user", "posting_frequency"])
    assert got["p4"] == got["p5"] == (None, None, None, 0.0) and got["p1"][:2] == (3, 2)


def test_content_length_bands(spark, curated):
    lexicon = spark.createDataFrame([("zzz", "en")], "term string, lang string")
    lengths = curated.withColumn("text_length", F.when(F.col("post_id") == "p1", 1200).otherwise(F.lit(60)))
    rows = {(r["platform"], r["length_band"]): r["posts"] for r in reports.content_length_engagement(
        feat.build_post_features(curated, lexicon), lengths).collect()}
    assert rows == {("instagram", "1000+"): 1, ("instagram", "50-99"): 2, ("x", "50-99"): 1, ("reddit", "50-99"): 1}
