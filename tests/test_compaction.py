"""Compaction of the raw zone: same records, few files, repeatable, and open to later landings."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from postlake.schemas import POST_STREAM_DDL
from postlake.session import use_utc
from postlake.sources.tables import read_table
from postlake.streaming import compaction
from postlake.streaming.landing import land_post_stream


def test_compacted_zone_keeps_every_record(spark, tiny, scratch, monkeypatch):
    use_utc(spark)
    # Arrival times made up for the test, so that a few dates hold many records.
    records = read_table(spark, tiny, "post_stream").withColumn(
        "arrived_at", F.timestamp_seconds(F.lit(1_700_000_000) + F.pmod(F.xxhash64("seq_no"), F.lit(400_000))))
    raw, root = f"{scratch}/raw", f"{scratch}/zone"

    def land(part):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(POST_STREAM_DDL).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        land_post_stream(stream, raw, f"{scratch}/checkpoint", trigger=None).awaitTermination()

    def zone():
        rows = compaction.read_compacted_zone(spark, raw, root).select("seq_no", "shard_key", "arrived_at", "payload")
        return sorted(map(tuple, rows.collect()))

    def counts():
        return {str(r.arrival_date): r.files for r in compaction.files_per_date(spark, raw, root).collect()}

    for part in range(3):
        land(records.where(f"seq_no % 4 = {part}"))
    expected = sorted(map(tuple, records.where("seq_no % 4 < 3").collect()))
    before = counts()
    with monkeypatch.context() as stopped:
        stopped.setattr(compaction, "publish", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compaction.compact_raw_zone(spark, raw, root)
    assert zone() == expected and counts() == before
    assert compaction.compact_raw_zone(spark, raw, root) == sorted(d for d, n in before.items() if n > 1)
    assert zone() == expected and set(counts().values()) == {1}
    # The number in a file's name is that of the task that wrote it: none gathers the records of several files.
    files = [f.name for f in Path(root).glob("compacted/run=1/*/part-*.json")]
    assert len({name.split("-")[1] for name in files}) == len(files) > 1
    assert compaction.compact_raw_zone(spark, raw, root) == []

    land(records.where("seq_no % 4 = 3"))
    everything = sorted(map(tuple, records.collect()))
    assert zone() == everything
    assert compaction.compact_raw_zone(spark, raw, root)
    assert zone() == everything and set(counts().values()) == {1}
    assert compaction.compact_raw_zone(spark, raw, root, target_bytes=2000) == []
