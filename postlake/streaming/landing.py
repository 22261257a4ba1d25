"""Structured Streaming jobs: land the post stream in the raw zone, and stage posts as they arrive.

Both are stateless (no event-time watermark: event times span years regardless of arrival, and
watermarked deduplication would silently drop old posts), and both land each micro-batch exactly once
across restarts: one through the file sink's log, the other in folders that a repeated micro-batch
replaces. Deduplication is left to the batch curation step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlake.operators.staging import stage_posts
from postlake.schemas import LANDED_RECORD_DDL, POST_STREAM_DDL, STAGING_DDL
from postlake.sources.layers import JSON_TIMESTAMP_FORMAT, write_layer
from postlake.sources.payloads import cut_records, parse_posts, quarantined_fragments

DEFAULT_TRIGGER = "60 seconds"
STAGED_RECORD_DDL = f"seq_no bigint, object_index int, {STAGING_DDL}"


def read_stream_table(spark: SparkSession, folder: str, name: str, schema: str = POST_STREAM_DDL) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet`` read as a stream (new files arrive as new batches)."""
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")


def _start(df: DataFrame, fmt: str, path: str, checkpoint: str, keys: list[str], trigger: str | None,
           options: dict[str, str] | None = None) -> StreamingQuery:
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if keys:
        writer = writer.partitionBy(*keys)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start(path)


def land_post_stream(stream: DataFrame, raw_path: str, checkpoint: str,
                     trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append every stream record unchanged to the raw zone, one JSON line each, by arrival date.

    Payloads are stored as JSON strings, so multi-line, multi-object, cut-off and non-JSON
    payloads all come back whole from a line-based reader. ``trigger=None`` processes what is
    available and stops.
    """
    records = stream.select("seq_no", "shard_key", "arrived_at",
                            F.to_date("arrived_at").alias("arrival_date"), "payload")
    return _start(records, "json", raw_path, checkpoint, ["arrival_date"], trigger,
                  {"timestampFormat": JSON_TIMESTAMP_FORMAT})


def read_landed(spark: SparkSession, raw_path: str, recursive: bool = False) -> DataFrame:
    """The records of a landed raw zone (only committed files when the sink's log is present).

    With ``recursive`` every JSON file under the path is read and the arrival date comes from the
    records themselves.
    """
    reader = spark.read.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    if recursive:
        df = reader.schema(LANDED_RECORD_DDL.rsplit(",", 1)[0]).option("recursiveFileLookup", True).json(raw_path)
        return df.withColumn("arrival_date", F.to_date("arrived_at"))
    return reader.schema(LANDED_RECORD_DDL).json(raw_path)


def stage_stream(stream: DataFrame, staging_path: str, quarantine_path: str, checkpoint_root: str,
                 trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Stage posts straight from the stream with the batch staging rules.

    Each micro-batch is cut once: its posts go to the staging layer by platform, keeping seq_no and
    object_index, and fragments that yield no post to the quarantine table with their reason. All its
    files lie in folders named by its number, which a repeated micro-batch replaces, so a restart
    neither loses nor repeats a record.
    """
    def stage(batch: DataFrame, number: int) -> None:
        split = cut_records(batch, f"{checkpoint_root}/fragments/batch={number}")
        staged = stage_posts(parse_posts(split, keep=("seq_no",)), keep=("seq_no", "object_index"))
        write_layer(staged, f"{staging_path}/batch={number}", ["platform"])
        quarantined_fragments(split).write.mode("overwrite").parquet(f"{quarantine_path}/batch={number}")

    writer = stream.writeStream.foreachBatch(stage).option("checkpointLocation", f"{checkpoint_root}/staging")
    return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()
