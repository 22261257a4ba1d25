"""Layer pipelines, partition overwrite modes, streams and physical plans."""

import os

from pyspark.sql import functions as F

from postlake.operators.curate import curate_posts
from postlake.operators.features import build_post_features
from postlake.operators.language import fit_language_profiles
from postlake.operators.staging import stage_posts
from postlake.plans.pipeline import read_features, run_direct_layers, run_post_layers
from postlake.schemas import FEATURES_DDL
from postlake.sources.layers import overwrite_partitions, read_partitioned, write_layer
from postlake.sources.payloads import parse_posts, split_payloads
from postlake.streaming.landing import land_post_stream, read_landed, stage_stream

NOT_FIXED = ["ingestion_timestamp"]


def tables(spark, folder):
    return tuple(spark.read.parquet(f"{folder}/{name}.parquet")
                 for name in ("raw_posts", "language_samples", "offensive_terms"))


def test_post_layers_equal_direct_computation_and_rerun(spark, tiny, scratch):
    raw, samples, lexicon = tables(spark, tiny)
    run = run_post_layers(spark, raw, samples, lexicon, f"{scratch}/out")
    written = read_features(spark, run.paths["features"]).drop(*NOT_FIXED)
    direct = build_post_features(curate_posts(stage_posts(raw), fit_language_profiles(samples)), lexicon)
    assert written.exceptAll(direct.drop(*NOT_FIXED)).count() == 0
    assert run.counts["raw"] == raw.count()
    assert run.counts["raw"] == run.counts["staged"] + run.counts["dropped_at_staging"]
    assert run.counts["features"] == run.counts["curated"] == written.count()
    assert spark.table("features_social_posts").count() == written.count()
    before = sorted(written.collect())
    again = run_post_layers(spark, raw, samples, lexicon, f"{scratch}/out")
    assert sorted(read_features(spark, again.paths["features"]).drop(*NOT_FIXED).collect()) == before


def test_direct_layers_replace_whole_layer(spark, tiny, scratch):
    canonical = spark.read.parquet(f"{tiny}/canonical_posts.parquet")
    _, samples, lexicon = tables(spark, tiny)
    run_direct_layers(spark, canonical, samples, lexicon, f"{scratch}/d")
    first = spark.read.parquet(f"{scratch}/d/features").select("platform").distinct().count()
    run_direct_layers(spark, canonical.where(F.lower(F.trim("platform")) == "reddit"), samples, lexicon,
                      f"{scratch}/d")
    assert first > 1
    assert [r[0] for r in spark.read.parquet(f"{scratch}/d/features").select("platform").distinct().collect()] == [
        "reddit"]


def test_dynamic_overwrite_keeps_other_partitions(spark, scratch):
    base = spark.createDataFrame([("a", "2024-01-01", "x"), ("b", "2024-01-02", "x"), ("c", "2024-01-02", "reddit")],
                                 "post_id string, d string, platform string").withColumn(
        "event_date", F.col("d").cast("date")).drop("d")
    path = f"{scratch}/layer"
    write_layer(base, path, ["event_date", "platform"])
    kept = sorted(os.listdir(f"{path}/event_date=2024-01-01/platform=x"))
    batch = spark.createDataFrame([("z", "2024-01-02", "x")], "post_id string, d string, platform string").withColumn(
        "event_date", F.col("d").cast("date")).drop("d")
    overwrite_partitions(batch, path, ["event_date", "platform"])
    overwrite_partitions(batch, path, ["event_date", "platform"])
    rows = sorted(r["post_id"] for r in spark.read.parquet(path).collect())
    assert rows == ["a", "c", "z"]
    assert sorted(os.listdir(f"{path}/event_date=2024-01-01/platform=x")) == kept


def test_date_filter_prunes_partitions(spark, scratch):
    df = spark.range(30).select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias(
        "event_date"), F.lit("x").alias("platform"), F.col("id").cast("string").alias("post_id"))
    write_layer(df, f"{scratch}/f", ["event_date", "platform"])
    plan = spark.read.parquet(f"{scratch}/f").where(F.col("event_date") <= "2024-01-05")._jdf.queryExecution()\
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_row_work_runs_in_the_jvm(spark, tiny):
    raw, samples, lexicon = tables(spark, tiny)
    features = build_post_features(curate_posts(stage_posts(raw), fit_language_profiles(samples)), lexicon)
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def stream_source(spark, folder, target, parts):
    records = spark.read.parquet(f"{folder}/post_stream.parquet")
    ids = [r[0] for r in records.select("seq_no").orderBy("seq_no").collect()]
    cut = ids[len(ids) // 2]
    chunks = [records.where(F.col("seq_no") < cut), records.where(F.col("seq_no") >= cut)]
    for i in parts:
        chunks[i].write.mode("overwrite").parquet(f"{target}/batch={i}")
    return records


def test_landing_survives_restart(spark, tiny, scratch):
    src = f"{scratch}/src"
    schema = "seq_no bigint, shard_key string, arrived_at timestamp, payload string"
    records = stream_source(spark, tiny, src, [0])
    land_post_stream(spark.readStream.schema(schema).parquet(src), f"{scratch}/raw", f"{scratch}/ck", None)\
        .awaitTermination()
    stream_source(spark, tiny, src, [1])
    for _ in range(2):
        land_post_stream(spark.readStream.schema(schema).parquet(src), f"{scratch}/raw", f"{scratch}/ck", None)\
            .awaitTermination()
    landed = read_landed(spark, f"{scratch}/raw")
    assert landed.count() == records.count()
    assert landed.drop("arrival_date").exceptAll(records).count() == 0
    assert landed.where(F.col("arrival_date") != F.to_date("arrived_at")).count() == 0


def test_stream_staging_equals_batch(spark, tiny, scratch):
    schema = "seq_no bigint, shard_key string, arrived_at timestamp, payload string"
    src = f"{scratch}/src"
    records = stream_source(spark, tiny, src, [0, 1])
    stage_stream(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src),
                 f"{scratch}/staging", f"{scratch}/quarantine", f"{scratch}/ck", None).awaitTermination()
    streamed = spark.read.parquet(f"{scratch}/staging")
    batch = stage_posts(parse_posts(split_payloads(records), keep=("seq_no",)), keep=("seq_no", "object_index"))
    cols = batch.columns
    assert streamed.select(cols).exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed.select(cols)).count() == 0


def test_features_schema_is_declared(spark, tiny, scratch):
    raw, samples, lexicon = tables(spark, tiny)
    run = run_post_layers(spark, raw, samples, lexicon, f"{scratch}/out2")
    assert read_partitioned(spark, run.paths["features"], FEATURES_DDL).schema.simpleString() == \
        read_features(spark, run.paths["features"]).schema.simpleString()


def test_features_as_of_landing_absorbs_late_posts(spark, tiny, scratch):
    from postlake.jobs import landing_cutoff
    from postlake.plans.pipeline import features_as_of_landing

    raw, samples, lexicon = tables(spark, tiny)
    early, late = landing_cutoff(raw, 0.5), landing_cutoff(raw, 1.0)
    path = f"{scratch}/asof"
    first = features_as_of_landing(spark, raw, samples, lexicon, early, path).count()
    again = sorted(features_as_of_landing(spark, raw, samples, lexicon, late, path).drop(*NOT_FIXED).collect())
    fresh = features_as_of_landing(spark, raw, samples, lexicon, late, f"{scratch}/fresh").drop(*NOT_FIXED)
    assert first <= len(again)
    assert again == sorted(fresh.collect())
    full = build_post_features(curate_posts(stage_posts(raw), fit_language_profiles(samples)), lexicon)
    assert again == sorted(full.drop(*NOT_FIXED).collect())
