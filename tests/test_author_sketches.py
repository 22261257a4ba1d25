"""Distinct authors of date ranges, from daily sketches, against exact counts (authors are made up)."""

from datetime import date

from pyspark.sql import functions as F

from postlake.operators.approx import authors_in_ranges, calendar_ranges, daily_author_sketches


def test_any_range_is_close_to_exact(spark):
    posts = spark.range(60_000).select(
        F.date_add(F.lit("2023-11-20").cast("date"), (F.col("id") % 97).cast("int")).alias("event_date"),
        F.element_at(F.array(F.lit("x"), F.lit("reddit")), (F.col("id") % 2 + 1).cast("int")).alias("platform"),
        F.when(F.col("id") % 50 > 0, (F.xxhash64("id") % 9000).cast("string")).otherwise("").alias("user_id"))
    sketches = daily_author_sketches(posts).cache()
    odd = spark.createDataFrame([(date(2023, 12, 5), date(2024, 1, 17)), (date(2024, 2, 3), date(2024, 2, 3)),
                                 (date(2020, 1, 1), date(2020, 2, 1)), (date(2024, 2, 3), date(2024, 2, 3)), (date(2024, 2, 3), None)],
                                "start_date date, end_date date")
    ranges = calendar_ranges(sketches).union(odd)
    found = authors_in_ranges(sketches, ranges).collect()
    assert len(found) == 3 * (4 + 2 + 2)
    exact = posts.groupBy("event_date", "platform", "user_id").count().toPandas()
    for row in found:
        inside = exact[(exact.event_date >= row.start_date) & (exact.event_date <= row.end_date)]
        inside = inside[inside.platform == row.platform] if row.platform else inside
        assert row.posts == inside["count"].sum()
        assert abs(row.authors_approx - inside.user_id.nunique()) <= 0.05 * inside.user_id.nunique()


def test_an_author_without_name_counts_once(spark):
    posts = spark.createDataFrame([(date(2024, 1, d), "x", u) for d, u in ((1, ""), (2, ""), (3, "ana"), (3, None))],
                                  "event_date date, platform string, user_id string")
    sketches = daily_author_sketches(posts)
    assert {r.authors_approx for r in authors_in_ranges(sketches, calendar_ranges(sketches)).collect()} == {2}
    assert authors_in_ranges(sketches.limit(0), calendar_ranges(sketches)).count() == 0
