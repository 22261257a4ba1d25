"""Rising hashtags and subreddit activity over small posts made up for the test."""

import datetime

from pyspark.sql import functions as F

from postlake.operators.emerging import emerging_hashtags
from postlake.plans.reports import subreddit_activity

MONDAY = datetime.date(2024, 1, 1)


def weekly_posts(spark, counts):
    """One post per occurrence: ``counts`` maps a tag to its occurrences in successive weeks."""
    rows = [("x", MONDAY + datetime.timedelta(days=7 * week + n % 7), [tag])
            for tag, weeks in counts.items() for week, times in enumerate(weeks) for n in range(times)]
    return spark.createDataFrame(rows, "platform string, event_date date, hashtags array<string>")


def test_rise_compares_with_four_weeks_before(spark):
    posts = weekly_posts(spark, {"#a": [2, 0, 1, 1, 6], "#new": [0, 0, 0, 0, 5], "#falls": [4, 4, 4, 4, 1], "#b": [0, 0, 0, 0, 1]})
    rows = {r["hashtag"]: tuple(r)[3:] for r in emerging_hashtags(posts).collect()}
    assert rows == {"#a": (6, 1.0, 5.0, 1), "#new": (5, 0.0, 5.0, 1), "#b": (1, 0.0, 1.0, 3)}
    assert {r["hashtag"] for r in emerging_hashtags(posts, k=1).collect()} == {"#a", "#new"}
    assert {r["week_start"] for r in emerging_hashtags(posts).collect()} == {MONDAY + datetime.timedelta(days=28)}


def test_history_counts_from_the_platforms_first_post_even_without_tags(spark):
    posts = weekly_posts(spark, {"#a": [0, 0, 0, 0, 3]})
    assert emerging_hashtags(posts).count() == 0
    untagged = spark.createDataFrame([("x", MONDAY, None), ("x", None, ["#a"])], posts.schema)
    assert [r["rise"] for r in emerging_hashtags(posts.union(untagged)).collect()] == [3.0]


def test_subreddit_activity_keeps_null_pairs_and_other_platforms_out(spark):
    features = spark.createDataFrame(
        [("a", "reddit", 0.1, 0.2), ("b", "reddit", None, 0.0), ("c", "reddit", 0.3, 0.1), ("d", "x", 0.9, 0.9)],
        "post_id string, platform string, engagement_rate double, toxicity_score double")
    origins = spark.createDataFrame(
        [("a", "python", "text"), ("b", "python", "text"), ("c", None, None), ("d", "python", "text")],
        "post_id string, subreddit string, tipo_post string")
    rows = {tuple(r) for r in subreddit_activity(features, origins).collect()}
    assert rows == {("python", "text", 2, 10.0, 0.1), (None, None, 1, 30.0, 0.1)}


def test_subreddit_and_type_come_from_the_surviving_copy(spark):
    from postlake.operators.staging import stage_posts
    from postlake.operators.subreddits import post_origins
    raw = spark.createDataFrame(
        [("t3_a", "Reddit", "2024-01-01T00:00:00", "an old title", "python", "text"),
         ("t3_a", "Reddit", "2024-01-02T00:00:00", "a new title", "spark", "link"),
         ("t3_a", "Reddit", "2024-01-03T00:00:00", None, "lost", "image")],
        "id string, red_social string, timestamp string, titulo string, subreddit string, tipo_post string")
    assert [tuple(r) for r in post_origins(raw).collect()] == [("t3_a", "spark", "link")]
    assert stage_posts(raw).where(F.col("post_id") == "t3_a").count() == 2
