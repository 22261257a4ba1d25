"""Hashtags per hour of arrival, counted while posts stream in.

The state store remembers which post has been seen with which tag in which hour, so resent records and
repeated tags count once however far apart they are read. There is no watermark: a record that is read
late counts like any other, and the state therefore grows with the distinct posts and tags; on a large
stream, keep it in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlake.operators.staging import stage_posts
from postlake.sources.payloads import parse_posts, split_payloads
from postlake.streaming.landing import DEFAULT_TRIGGER

TREND_KEYS = ["arrival_hour", "platform", "hashtag"]
TRENDS_DDL = "arrival_hour timestamp, platform string, hashtag string, posts bigint"


def tagged_arrivals(records: DataFrame) -> DataFrame:
    """Each staged post of the stream records with its hour of arrival, once per hashtag."""
    staged = stage_posts(parse_posts(split_payloads(records), keep=("arrived_at",)), keep=("arrived_at",))
    tags = staged.select(F.date_trunc("hour", "arrived_at").alias("arrival_hour"), "platform", "post_id", F.explode("hashtags").alias("hashtag"))
    return tags.where("hashtag is not null").dropDuplicates([*TREND_KEYS, "post_id"])


def count_arriving_hashtags(stream: DataFrame, path: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Count distinct posts per arrival hour, platform and hashtag into ``path`` as the stream arrives.

    Each micro-batch writes the posts it saw first, to a folder named by its number. A micro-batch that
    is repeated after a stop meets the same state and replaces its own folder, so it counts once.
    ``trigger=None`` takes what is available and stops.
    """
    def add(batch: DataFrame, number: int) -> None:
        batch.groupBy(*TREND_KEYS).agg(F.count(F.lit(1)).alias("posts")).write.mode("overwrite").parquet(f"{path}/batch={number}")

    writer = tagged_arrivals(stream).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()


def hashtag_trends(spark: SparkSession, path: str) -> DataFrame:
    """The counts so far, also while the stream is running."""
    counts = spark.read.schema(f"{TRENDS_DDL}, batch bigint").parquet(path)
    return counts.groupBy(*TREND_KEYS).agg(F.sum("posts").alias("posts"))
