"""Payload cutting and parsing, staging and deduplication laws."""

import json

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from postlake.operators.curate import dedup_latest, dedup_posts
from postlake.operators.staging import stage_posts
from postlake.sources.payloads import parse_posts, split_payload, split_payloads

POST = StructType([StructField("id", StringType())])


def test_split_payload_cases():
    # Payload texts made up for the test, including deliberately broken JSON.
    assert [f[1] for f in split_payload('{"a":1}{"b":"}{"}', POST)] == ['{"a":1}', '{"b":"}{"}']
    cut = split_payload('{"a":1}\n{"b":2', POST)
    assert [(f[1], f[2], f[3]) for f in cut] == [('{"a":1}', True, None), ('{"b":2', False, "not_json")]
    assert split_payload("  \n ", POST) == [(0, "", False, "empty", [], 0)]
    assert split_payload("null", POST)[0][3] == "not_object"
    assert split_payload("[]", POST)[0][3] == "not_object"
    assert split_payload("{}", POST)[0][3] is None
    assert split_payload("ping", POST)[0][3] == "not_json"
    assert split_payload("\x00\x00", POST)[0][3] == "not_json"
    pretty = json.dumps({"id": "p1", "texto": "a\nb"}, indent=2)
    assert len(split_payload(pretty, POST)) == 1


def test_array_posts_are_numbered_in_text_order():
    frags = split_payload('{"id":"a"}[{"id":"b"}, 3, {"id":"c"}]', POST)
    assert [f[5] for f in frags] == [0, 1]
    assert [json.loads(p)["id"] for f in frags for p in f[4]] == ["a", "b", "c"]


def test_parse_counter_drift_and_escaping(spark):
    # Payloads made up for the test, with drifted field types and a deliberately cut-off object.
    payloads = [
        (1, '{"id":"p1","likes":"12","upvotes":12.7,"seguidores":-3.9,"alcance":"x","texto":"caf\\u00e9"}'),
        (2, '{\n  "id": "p1",\n  "likes": "12",\n  "upvotes": 12.7,\n  "seguidores": -3.9, "alcance": "x", '
            '"texto": "café", "schema_version": 2}'),
        (3, '{"id":"p2","likes":"+7","impresiones":"1e3"}{"id":"p3"'),
    ]
    records = spark.createDataFrame(payloads, "seq_no long, payload string").withColumn(
        "arrived_at", F.current_timestamp())
    rows = {r["seq_no"]: r for r in parse_posts(split_payloads(records)).collect()}
    for k in (1, 2):
        r = rows[k]
        assert (r["likes"], r["upvotes"], r["seguidores"], r["alcance"], r["texto"]) == (12, 12, -3, None, "café")
    assert (rows[3]["likes"], rows[3]["impresiones"]) == (7, None)


def test_staging_filter_and_single_platform_batches(spark, tiny):
    raw = spark.read.parquet(f"{tiny}/raw_posts.parquet")
    staged = stage_posts(raw)
    assert staged.where(F.col("post_id").isNull() | (F.length("content_clean") <= 2)).count() == 0
    for platform in ("X", "Reddit", "Instagram"):
        part = raw.where(F.col("red_social") == platform)
        filled = part.agg(*[F.count(c).alias(c) for c in part.columns]).first().asDict()
        narrow = part.select([c for c, n in filled.items() if n > 0])
        assert sorted(stage_posts(narrow).collect()) == sorted(stage_posts(part).collect())


def test_dedup_keeps_latest_complete_copy(spark):
    rows = [
        ("a", "2024-01-01 00:00:00", "old", 1), ("a", "2024-02-01 00:00:00", "new", 2),
        ("a", None, "broken", 9), ("b", "2024-01-01 00:00:00", None, 5), ("b", "2023-01-01 00:00:00", "ok", 1),
    ]
    df = spark.createDataFrame(rows, "post_id string, ts string, content_clean string, likes long").select(
        "post_id", F.col("ts").cast("timestamp").alias("timestamp"), "content_clean", "likes")
    got = {r["post_id"]: r for r in dedup_posts(df).collect()}
    assert (got["a"]["content_clean"], got["a"]["likes"], got["a"]["copies"]) == ("new", 2, 2)
    assert (got["b"]["content_clean"], got["b"]["copies"]) == ("ok", 1)


def test_dedup_laws_on_tables(spark, small):
    staged = stage_posts(spark.read.parquet(f"{small}/raw_posts.parquet"))
    deduped = dedup_posts(staged)
    assert deduped.count() == deduped.select("post_id").distinct().count()
    complete = staged.where(F.col("content_clean").isNotNull() & F.col("timestamp").isNotNull()).count()
    assert deduped.agg(F.sum("copies")).first()[0] == complete
    extra = deduped.drop("copies").exceptAll(staged)
    assert extra.count() == 0


def test_dedup_result_does_not_depend_on_partitioning(spark, small):
    staged = stage_posts(spark.read.parquet(f"{small}/raw_posts.parquet"))
    a = dedup_latest(staged.repartition(1))
    b = dedup_latest(staged.repartition(7, "user_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_parser_keeps_types_and_loses_no_record(spark):
    # Payloads made up for the test: wrong types, huge numbers and a lone surrogate escape.
    digits = "9" * 5000
    payloads = [
        (1, '{"id": 123, "usuario": true, "texto": {"a": 1}, "caption": "ok", "hashtags": ["a", 1], "menciones": ["b", null]}'),
        (2, '{"musica": {"duracion_seg": "30", "artista": 4}, "comentarios_top": [{"karma": "5", "texto": "t"}]}'),
        (3, '{"likes": 9007199254740993.5, "views": -3.9, "upvotes": 1e3, "score": 1e999999, "upvote_ratio": "0.5"}'),
        (4, '[{"texto": "x\\ud83d"}, 5, {"id": "b"}]'),
        (5, '{"id": "long", "likes": %s, "views": "%s"}' % (digits, digits)),
    ]
    records = spark.createDataFrame(payloads, "seq_no long, payload string").withColumn("arrived_at", F.current_timestamp())
    split = split_payloads(records)
    assert split.where("reason is not null").count() == 0
    rows = {(r["seq_no"], r["object_index"]): r for r in parse_posts(split).collect()}
    r = rows[1, 0]
    assert (r["id"], r["usuario"], r["texto"], r["caption"], r["hashtags"], r["menciones"]) == (
        None, None, None, "ok", None, ["b", None])
    r = rows[2, 0]
    assert (r["musica"]["duracion_seg"], r["musica"]["artista"], r["comentarios_top"][0]["karma"]) == (30, None, 5)
    r = rows[3, 0]
    assert (r["likes"], r["views"], r["upvotes"], r["score"], r["upvote_ratio"]) == (9007199254740993, -3, 1000, None, None)
    assert rows[4, 0]["texto"].startswith("x") and rows[4, 1]["id"] == "b"
    assert (rows[5, 0]["id"], rows[5, 0]["likes"], rows[5, 0]["views"]) == ("long", None, None)


def test_tied_copies_give_one_whole_row_and_unused_columns_are_not_shuffled(spark):
    rows = [("a", 1, f"t{i}", f"u{i}", i) for i in range(20)]
    df = spark.createDataFrame(rows, "post_id string, timestamp long, text string, note string, likes long")
    kept = dedup_latest(df).first()
    assert tuple(kept) in {tuple(r) for r in rows}
    plan = dedup_latest(df.repartition(2)).select("likes")._jdf.queryExecution().optimizedPlan().toString()
    assert "max_by(likes" in plan and "max_by(text" not in plan and "max_by(note" not in plan


def test_batches_may_name_id_and_platform_differently(spark, tiny):
    raw = spark.read.parquet(f"{tiny}/raw_posts.parquet")
    renamed = raw.withColumnsRenamed({"id": "post_id", "red_social": "platform"})
    assert sorted(map(str, stage_posts(renamed).collect())) == sorted(map(str, stage_posts(raw).collect()))


def test_numbers_of_any_length():
    post = StructType([StructField("likes", LongType())])
    for text, expected in (("5." + "0" * 9000, 5), ('"' + "0" * 9000 + '7"', 7), ('"-12"', -12), ("9" * 9000, None), ('"' + "9" * 9000 + '"', None)):
        [(*_, posts, _)] = split_payload('{"likes": %s}' % text, post)
        assert json.loads(posts[0]).get("likes") == expected


def test_a_long_payload_is_not_repeated_for_each_fragment(spark):
    records = spark.createDataFrame([(1, "x", '{"id": "a", "texto": "b"}' * 30_000), (2, "y", None)],
                                    "n int, key string, payload string")
    split = split_payloads(records)
    assert "payload" not in split.columns
    rows = split.groupBy("n", "key").agg(F.count_distinct("fragment_index").alias("fragments"), F.max("first_object_index").alias("last")).collect()
    assert sorted(map(tuple, rows)) == [(1, "x", 30_000, 29_999), (2, "y", 1, 0)]


def test_readers_of_different_columns_share_one_deduplication(spark):
    rows = [("a", 1, "old", None), ("a", 2, "new", "x"), ("b", 1, None, "y")]
    latest = dedup_latest(spark.createDataFrame(rows, "post_id string, timestamp int, text string, tag string"), whole=True)
    both = latest.select("post_id", "text").join(latest.select("post_id", "tag"), "post_id")
    assert sorted(tuple(r) for r in both.collect()) == [("a", "new", "x"), ("b", None, "y")]
    assert "ReusedExchange" in both._jdf.queryExecution().executedPlan().toString()
