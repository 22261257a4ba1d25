"""Batch flows over the landed raw zone of the post stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.operators.staging import stage_posts
from postlake.plans.pipeline import LayerRun, run_post_layers
from postlake.sources.layers import read_partitioned, write_layer
from postlake.sources.payloads import cut_records, parse_posts, quarantined_fragments
from postlake.streaming.landing import STAGED_RECORD_DDL, land_post_stream, read_landed


def stage_landed_files(spark: SparkSession, raw_zone: str, out_root: str) -> DataFrame:
    """Batch-stage the raw zone: read the landed files recursively and stage every post they hold.

    Writes the fragments, the quarantine table (fragments that yield no post, with the reason)
    and the staging layer (by platform, replaced) under ``out_root``; returns the staged rows
    with seq_no and object_index.
    """
    split = cut_records(read_landed(spark, raw_zone, recursive=True), f"{out_root}/fragments")
    quarantined_fragments(split).write.mode("overwrite").parquet(f"{out_root}/quarantine")
    staged = stage_posts(parse_posts(split, keep=("seq_no",)), keep=("seq_no", "object_index"))
    write_layer(staged, f"{out_root}/staging", ["platform"])
    return read_partitioned(spark, f"{out_root}/staging", STAGED_RECORD_DDL)


def stream_to_features(spark: SparkSession, stream: DataFrame, samples: DataFrame, lexicon: DataFrame,
                       out_root: str) -> LayerRun:
    """The whole flow from the post stream: land, cut and parse, then the three main layers.

    The landing query runs until the available records are in; its checkpoint makes a restart
    resume without loss or repeats.
    Fragments yielding no post go to the quarantine table. Repeated posts collapse in curation.
    """
    landing = land_post_stream(stream, f"{out_root}/raw", f"{out_root}/_checkpoints/raw", trigger=None)
    landing.awaitTermination()
    split = cut_records(read_landed(spark, f"{out_root}/raw"), f"{out_root}/fragments")
    quarantined_fragments(split).write.mode("overwrite").parquet(f"{out_root}/quarantine")
    posts = parse_posts(split, keep=("seq_no",)).drop("seq_no", "object_index")
    run = run_post_layers(spark, posts, samples, lexicon, out_root)
    run.paths.update({"raw": f"{out_root}/raw", "quarantine": f"{out_root}/quarantine"})
    return run

