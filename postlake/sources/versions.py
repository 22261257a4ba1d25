"""Layers that change partition by partition, and the log that says which files count.

Each run writes the partitions it changes to a folder of its own (``<layer>/run=<n>/event_date=.../
platform=...``; staging only by platform) and ends with one log row that lists every partition in force. Readers follow the last
row, so they see a run as a whole or not at all, and a stopped run leaves nothing behind that counts.
Partitions that a run empties are left out of its row. Folders that no row names any longer can be
removed at any time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.schemas import struct_of
from postlake.sources.layers import write_layer

PARTITIONS = ["event_date", "platform"]
#: Partition columns of layers that have others than these.
OTHER_PARTITIONS = {"staging": ["platform"]}
LOG_DDL = "run int, batch string, live map<string, array<string>>"


@dataclass
class Version:
    """The state after run ``run``: finished batches, and each layer's partitions in force."""

    run: int = 0
    batches: frozenset[str] = frozenset()
    live: dict[str, list[str]] = field(default_factory=dict)


def last_version(spark: SparkSession, root: str) -> Version:
    """The state that the log under ``root`` names last; the empty one before the first run."""
    try:
        log = spark.read.schema(LOG_DDL).parquet(f"{root}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return Version()
    # One short row per run; only the last one's lists are read.
    runs = log.select("run", "batch").collect()
    if not runs:
        return Version()
    last = max(r["run"] for r in runs)
    return Version(last, frozenset(r["batch"] for r in runs), log.where(F.col("run") == last).first()["live"])


def publish(spark: SparkSession, root: str, batch: str, version: Version) -> None:
    """Add ``version`` to the log as the outcome of ``batch``: one file, so all of it or nothing."""
    spark.createDataFrame([(version.run, batch, version.live)], LOG_DDL).coalesce(1).write.mode("append").parquet(f"{root}/log")


def place(*columns: str) -> Column:
    """Partition values as one text; a NULL platform is left out and so differs from an empty one."""
    return F.concat_ws("/", *[F.col(c).cast("string") for c in columns])


def places_of(df: DataFrame, *columns: str) -> list[str]:
    """The distinct partitions of ``df``: at most one per day and platform."""
    return sorted(r[0] for r in df.select(place(*columns).alias("place")).distinct().collect())


def _files(spark: SparkSession, root: str, layer: str, ddl: str) -> tuple[DataFrame, Column]:
    """All rows ever written to a layer, with ``run``, and the partition that each belongs to."""
    path = f"{root}/{layer}"
    return (spark.read.schema(f"{ddl}, run int").option("basePath", path).parquet(path),
            place("run", *OTHER_PARTITIONS.get(layer, PARTITIONS)))


def read_live(spark: SparkSession, root: str, layer: str, ddl: str, version: Version) -> DataFrame:
    """The layer as of ``version``; only its partitions in force are read."""
    live = version.live.get(layer)
    if not live:
        return spark.createDataFrame([], ddl)
    files, partition = _files(spark, root, layer, ddl)
    return files.where(partition.isin(live)).select(*struct_of(ddl).fieldNames())


def superseded_folders(spark: SparkSession, root: str, layer: str, ddl: str, version: Version) -> list[str]:
    """Folders of a layer that ``version`` no longer reads, for a retention job to delete."""
    files, partition = _files(spark, root, layer, ddl)
    folder = F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1)
    return sorted(r[0] for r in files.where(~partition.isin(version.live.get(layer, []))).select(folder).distinct().collect())


def replace_partitions(df: DataFrame, root: str, layer: str, ddl: str, version: Version, run: int, changed: list[str]) -> list[str]:
    """Write the new rows of the ``changed`` partitions for ``run``; returns the partitions then in force."""
    live = [p for p in version.live.get(layer, []) if p.split("/", 1)[1] not in set(changed)]
    return live + add_partitions(df, root, layer, ddl, run) if changed else live


def add_partitions(df: DataFrame, root: str, layer: str, ddl: str, run: int) -> list[str]:
    """Write rows of ``run`` beside those in force; returns their partitions."""
    path, keys = f"{root}/{layer}/run={run}", OTHER_PARTITIONS.get(layer, PARTITIONS)
    write_layer(df, path, keys)
    return [f"{run}/{p}" for p in places_of(df.sparkSession.read.schema(ddl).parquet(path), *keys)]
