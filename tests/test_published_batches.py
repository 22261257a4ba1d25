"""JSON batches of every form, the published features table, and live hashtag counts."""

import json
import os

from pyspark.sql import functions as F

from postlake.operators.staging import stage_posts
from postlake.plans.json_batches import JsonBatch, stage_json_batches
from postlake.schemas import POST_STREAM_DDL
from postlake.session import use_utc
from postlake.sources.layers import publish_table, read_csv_report, write_layer
from postlake.sources.payloads import parse_posts, split_payloads
from postlake.sources.tables import read_table
from postlake.streaming.trends import count_arriving_hashtags, hashtag_trends

# Posts made up for the test.
POST = {"id": "i1", "red_social": "Instagram", "usuario": "Cy", "timestamp": "2024-01-04T12:00:00Z", "caption": "a\nnice }{ photo",
        "likes": 7, "cuenta_verificada": True}
RENAMED = {"post_id": "i2", "platform": "instagram", "usuario": "Cy", "caption": "another photo", "is_verified": True, "is_sponsored": False}
SHORT = {"id": "i3", "red_social": "X", "texto": "no"}


def test_all_file_forms_stage_alike(spark, scratch):
    posts = [POST, RENAMED, SHORT]
    texts = {"documents": json.dumps(posts, indent=2), "lines": "\n".join(map(json.dumps, posts)), "undelimited": "".join(map(json.dumps, posts))}
    found = {}
    for form, text in texts.items():
        folder = f"{scratch}/{form}/2024/01"
        os.makedirs(folder)
        with open(f"{folder}/part.json", "w") as file:
            file.write(text)
        staged = stage_json_batches(spark, [JsonBatch(f"{scratch}/{form}", form)], f"{scratch}/out_{form}")
        found[form] = sorted(map(tuple, staged.select("post_id", "platform", "content_clean", "cuenta_verificada", "is_verified", "is_sponsored").collect()))
        counts = read_csv_report(spark, f"{scratch}/out_{form}/staging_rows", spark.createDataFrame([], "rows string, number long").schema)
        assert {r.rows: r.number for r in counts.collect()} == {"read": 3, "kept": 2, "dropped": 1}
    assert found["documents"] == found["lines"] == found["undelimited"]
    assert [r[:2] + r[3:] for r in found["lines"]] == [("i1", "instagram", True, None, None), ("i2", "instagram", None, True, False)]


def test_published_table_follows_its_layer(spark, scratch):
    ddl, keys = "n int, day string, platform string", ["day", "platform"]
    path, name = f"{scratch}/layer", "published_numbers"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    for rows in ([(1, "a", "x"), (2, "b", "x")], [(3, "b", "x"), (4, "c", "y")], [(3, "b", "x"), (4, "c", "y")]):
        write_layer(spark.createDataFrame(rows, ddl), path, keys)
        publish_table(spark, path, name, ddl, keys)
        assert sorted(map(tuple, spark.newSession().table(name).collect())) == rows


def test_live_counts_survive_a_restart(spark, tiny, scratch):
    use_utc(spark)
    records = read_table(spark, tiny, "post_stream")
    halves = [records.where("seq_no % 2 = 0"), records.where("seq_no % 2 = 1").union(records.where("seq_no % 10 = 0"))]
    for half in halves:
        half.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(POST_STREAM_DDL).parquet(f"{scratch}/in")
        count_arriving_hashtags(stream, f"{scratch}/trends", f"{scratch}/checkpoint", trigger=None).awaitTermination()
    staged = stage_posts(parse_posts(split_payloads(records)), keep=("arrived_at",))
    expected = staged.select(F.date_trunc("hour", "arrived_at").alias("hour"), "platform", F.explode("hashtags").alias("tag"), "post_id").where(
        "tag is not null").groupBy("hour", "platform", "tag").agg(F.count_distinct("post_id"))
    assert sorted(map(str, hashtag_trends(spark, f"{scratch}/trends").collect())) == sorted(
        map(str, expected.toDF("arrival_hour", "platform", "hashtag", "posts").collect()))
