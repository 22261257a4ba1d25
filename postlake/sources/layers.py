"""Readers and writers of the raw zone and of the Parquet layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlake.schemas import RAW_POST_DDL, conform, struct_of

# Timestamps in JSON files keep microseconds and an explicit offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


def read_json_documents(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Raw posts where each file is one JSON document (or array of documents), found recursively."""
    return (spark.read.schema(schema or RAW_POST_DDL).option("multiLine", True)
            .option("recursiveFileLookup", True).json(path))


def read_json_lines(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Raw posts with one JSON object per line, in files found recursively."""
    return (spark.read.schema(schema or RAW_POST_DDL).option("timestampFormat", JSON_TIMESTAMP_FORMAT)
            .option("recursiveFileLookup", True).json(path))


def read_parquet_tree(spark: SparkSession, path: str, merge: bool = False, schema: str | None = None) -> DataFrame:
    """Every Parquet file under ``path``, however deeply nested.

    Recursive lookup turns partition discovery off, so partition columns that live only in the
    directory names are absent; see ``recover_partition_columns``. With ``merge`` the files'
    schemas are merged into the union of their columns.
    """
    reader = spark.read.option("recursiveFileLookup", True).option("mergeSchema", merge)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_partitioned(spark: SparkSession, base: str, schema: str, merge: bool = False) -> DataFrame:
    """A layer partitioned in ``key=value`` directories, with its partition columns and declared types.

    Columns come back in the declared order (Spark would put partition columns last).
    """
    df = spark.read.schema(schema).option("basePath", base).option("mergeSchema", merge).parquet(base)
    return df.select(*struct_of(schema).fieldNames())


def path_value(key: str) -> Column:
    """The value of a ``key=value`` segment of the row's file path, NULL when there is none."""
    raw = F.regexp_extract(F.col("_metadata.file_path"), f"/{key}=([^/]*)/", 1)
    decoded = F.url_decode(F.regexp_replace(raw, r"\+", "%2B"))
    return F.when((raw != "") & (raw != HIVE_NULL), decoded)


def recover_partition_columns(df: DataFrame, ddl: str, date_fallback: str | None = "event_timestamp") -> DataFrame:
    """Restore ``platform`` and ``event_date`` from the file paths, then project onto ``ddl``.

    A present column is kept. The platform comes from the 'platform=' segment; the event date
    from the 'event_date=' segment, or, without one, from the UTC date of ``date_fallback``.
    """
    names = struct_of(ddl).fieldNames()
    recovered = {}
    if "platform" in names and "platform" not in df.columns:
        recovered["platform"] = path_value("platform")
    if "event_date" in names and "event_date" not in df.columns:
        from_path = path_value("event_date").try_cast("date")
        recovered["event_date"] = F.coalesce(from_path, F.to_date(date_fallback)) if date_fallback else from_path
    return conform(df.withColumns(recovered) if recovered else df, ddl)


def read_merged_layer(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A layer whose files carry different optional columns, read as one table of schema ``ddl``.

    Files are found recursively and their schemas merged; a column missing from a file is NULL
    for its rows, and partition columns are recovered from the paths.
    """
    return recover_partition_columns(read_parquet_tree(spark, path, merge=True), ddl, date_fallback=None)


def write_layer(df: DataFrame, path: str, keys: list[str], fmt: str = "parquet") -> None:
    """Replace the whole layer at ``path``, partitioned by ``keys``.

    Rows are rebalanced on the keys first, so each task writes few partitions and adaptive
    execution splits a skewed partition across tasks instead of writing one huge file.
    """
    (df.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*keys).format(fmt).save(path))


def stored(df: DataFrame, path: str, ddl: str) -> DataFrame:
    """``df`` written at ``path`` and read back, so that steps that read it several times compute it once."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(ddl).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, keys: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; every other partition stays byte for byte."""
    (df.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).format(fmt).save(path))


def register_table(spark: SparkSession, path: str, name: str, schema: str | None = None) -> DataFrame:
    """Make a layer queryable in SQL under ``name`` (a session view over its files)."""
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(path)
    df.createOrReplaceTempView(name)
    return df


def publish_table(spark: SparkSession, path: str, name: str, ddl: str, keys: list[str]) -> None:
    """Make the layer at ``path`` the catalog table ``name``, which reads the layer's own files.

    Any session of the catalog then reads it by name. Publishing again after the layer has gained,
    changed or lost partitions brings the table in line. The table outlives the application where the
    session's catalog does, as with a shared Hive metastore.
    """
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet PARTITIONED BY ({', '.join(keys)}) LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


#: CSV that gives back what was written: NULL and '' differ, outer spaces, quotes and line breaks stay.
#: Only a text that is exactly ``\N`` comes back as NULL.
CSV_OPTIONS = {"header": True, "nullValue": "\\N", "escape": '"', "multiLine": True, "lineSep": "\n",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A report that ``export_csv`` saved, in its saved order."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def export_csv(report: DataFrame, path: str) -> None:
    """Save a report as one CSV file with a header line (reports are small by construction).

    Arrays are joined with '|', since CSV holds only scalars; NULL is written as ``\\N``.
    """
    cols = [F.array_join(F.col(f.name), "|").alias(f.name) if f.dataType.typeName() == "array" else F.col(f.name)
            for f in report.schema.fields]
    report.select(*cols).coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
