"""Merge the many small files that minute-by-minute landing leaves in the raw zone into few large ones.

Compacted records go to a folder beside the raw zone, in the same JSON lines, by arrival date. A log row
written last names the dates in force, and a table lists the landed files that they replace; readers take
the compacted dates and every landed file not listed there. So a stopped run leaves no trace, later
landings are read along, and the stream's own log stays valid. Replaced files can be deleted at any time.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.schemas import LANDED_RECORD_DDL, struct_of
from postlake.sources.layers import JSON_TIMESTAMP_FORMAT, export_csv
from postlake.sources.versions import Version, last_version, place, publish

TARGET_BYTES = 256 << 20
FILES_DDL = "path string, bytes bigint, arrival_date date"


def _listed(spark: SparkSession, path: str) -> DataFrame:
    """Path, size and arrival date of the record files under ``path``; contents are not read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").option("recursiveFileLookup", True).load(path)
    day = F.regexp_extract("path", "/arrival_date=([0-9-]+)/", 1)
    return files.select("path", F.col("length").alias("bytes"), F.to_date(day).alias("arrival_date"))


def _compacted_files(spark: SparkSession, root: str, version: Version) -> DataFrame:
    if not version.run:
        return spark.createDataFrame([], FILES_DDL)
    run = F.regexp_extract("path", "/run=([0-9]+)/", 1)
    return _listed(spark, f"{root}/compacted").where(F.concat_ws("/", run, "arrival_date").isin(version.live["compacted"]))


def _small_files(spark: SparkSession, raw_path: str, root: str, version: Version) -> DataFrame:
    """Landed files that no compacted date replaces."""
    landed = _listed(spark, raw_path)
    if not version.run:
        return landed
    replaced = spark.read.schema("path string, run int").parquet(f"{root}/replaced").where(F.col("run") <= version.run)
    return landed.join(replaced, "path", "left_anti")


def _records(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The records of landed ``files``, whose paths are listed on the driver like those of any Spark read."""
    paths = [r["path"] for r in files.select("path").collect()]
    if not paths:
        return spark.createDataFrame([], LANDED_RECORD_DDL)
    fields = LANDED_RECORD_DDL.rsplit(",", 1)[0]
    return spark.read.schema(fields).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(paths).withColumn(
        "arrival_date", F.to_date("arrived_at"))


def _compacted(spark: SparkSession, root: str, version: Version) -> DataFrame:
    if not version.run:
        return spark.createDataFrame([], LANDED_RECORD_DDL)
    path = f"{root}/compacted"
    records = spark.read.schema(f"{LANDED_RECORD_DDL}, run int").option("basePath", path).option(
        "timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)
    return records.where(place("run", "arrival_date").isin(version.live["compacted"])).select(*struct_of(LANDED_RECORD_DDL).fieldNames())


def read_compacted_zone(spark: SparkSession, raw_path: str, root: str) -> DataFrame:
    """Every record of the raw zone once: compacted dates, and files landed since."""
    version = last_version(spark, root)
    return _compacted(spark, root, version).unionByName(_records(spark, _small_files(spark, raw_path, root, version)))


def files_per_date(spark: SparkSession, raw_path: str, root: str) -> DataFrame:
    """(arrival_date, files, bytes) of the files that a reader of the zone opens."""
    version = last_version(spark, root)
    return _compacted_files(spark, root, version).union(_small_files(spark, raw_path, root, version)).groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))


def compact_raw_zone(spark: SparkSession, raw_path: str, root: str, target_bytes: int = TARGET_BYTES) -> list[str]:
    """Rewrite each arrival date that has more files than its size asks for; returns those dates.

    ``root`` is the folder of the compacted zone. A date that is already compact is left untouched, so a
    second run changes nothing. A run stopped at any moment can be repeated. The files and bytes of each
    rewritten date, before and after, are saved as a CSV report under ``root``.
    """
    version = last_version(spark, root)
    run = version.run + 1
    wanted = F.ceil(F.col("bytes") / target_bytes).cast("int")
    crowded = {str(r["arrival_date"]): r["wanted"] for r in files_per_date(spark, raw_path, root).where(
        F.col("files") > F.greatest(wanted, F.lit(1))).select("arrival_date", F.greatest(wanted, F.lit(1)).alias("wanted")).collect()}
    if not crowded:
        return []
    dates = [F.lit(d).cast("date") for d in crowded]
    # One row per date, taken before the files in force change.
    before = spark.createDataFrame(files_per_date(spark, raw_path, root).where(F.col("arrival_date").isin(dates)).collect(),
                                   "arrival_date date, files long, bytes long")
    small = _small_files(spark, raw_path, root, version).where(F.col("arrival_date").isin(dates))
    records = _records(spark, small).unionByName(_compacted(spark, root, version).where(F.col("arrival_date").isin(dates)))
    # One row per date: a date's records are dealt to as many tasks, and so files, as it should have. The files are
    # numbered over all dates, so that no task gets the records of two.
    starts = accumulate(crowded.values(), initial=0)
    shares = spark.createDataFrame([(day, wanted, start) for (day, wanted), start in zip(crowded.items(), starts)],
                                   "day string, wanted int, start int").withColumn("arrival_date", F.to_date("day")).drop("day")
    dealt = records.join(F.broadcast(shares), "arrival_date").withColumn(
        "file", (F.col("start") + F.pmod(F.xxhash64("seq_no"), "wanted")).cast("int"))
    dealt.repartitionById(sum(crowded.values()), "file").drop("wanted", "start", "file").write.mode("overwrite").partitionBy("arrival_date").option(
        "timestampFormat", JSON_TIMESTAMP_FORMAT).json(f"{root}/compacted/run={run}")
    small.select("path").write.mode("overwrite").parquet(f"{root}/replaced/run={run}")
    kept = [p for p in version.live.get("compacted", []) if p.split("/", 1)[1] not in crowded]
    publish(spark, root, f"compaction {run}", Version(run, live={"compacted": kept + [f"{run}/{d}" for d in crowded]}))
    after = files_per_date(spark, raw_path, root).toDF("arrival_date", "files_after", "bytes_after")
    export_csv(before.join(after, "arrival_date"), f"{root}/reports/run={run}")
    return sorted(crowded)
