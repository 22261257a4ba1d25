"""Stage raw JSON batches, whatever form their files have and whichever names their fields carry."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postlake.operators.staging import stage_posts
from postlake.schemas import RAW_POST_DDL, STAGING_DDL, struct_of
from postlake.sources.layers import export_csv, read_json_documents, read_json_lines, read_partitioned, write_layer
from postlake.sources.payloads import read_concatenated_json

#: Other names of the id and the platform, and two flags that only some producers send.
FLAGS = ("is_verified", "is_sponsored")
BATCH_DDL = f"{RAW_POST_DDL}, post_id string, platform string, is_verified boolean, is_sponsored boolean"
STAGED_BATCH_DDL = f"{STAGING_DDL}, is_verified boolean, is_sponsored boolean"

#: How files hold their posts: a post or an array of posts each, one post per line, or posts back to back.
READERS: dict[str, Callable[[SparkSession, str, str], DataFrame]] = {
    "documents": read_json_documents, "lines": read_json_lines, "undelimited": read_concatenated_json}


class JsonBatch(NamedTuple):
    """A folder of JSON files, found however deeply nested, all in one of the forms of ``READERS``."""

    path: str
    form: str


def read_json_batch(spark: SparkSession, batch: JsonBatch) -> DataFrame:
    """The posts of one batch in the raw layout, with the two flags; fields it lacks are NULL."""
    posts = READERS[batch.form](spark, batch.path, BATCH_DDL)
    named = posts.withColumns({"id": F.coalesce("id", "post_id"), "red_social": F.coalesce("red_social", "platform")})
    return named.select(*struct_of(RAW_POST_DDL).fieldNames(), *FLAGS)


def stage_json_batches(spark: SparkSession, batches: Sequence[JsonBatch], out_root: str) -> DataFrame:
    """Stage the posts of all batches by platform under ``out_root``; returns the layer as written.

    Rows are those of ``stage_posts`` plus ``is_verified`` and ``is_sponsored``. The numbers of posts read,
    kept and dropped are saved beside the layer.
    """
    seen, kept = Observation("read"), Observation("kept")
    number = F.count(F.lit(1)).alias("rows")
    posts = reduce(DataFrame.unionByName, [read_json_batch(spark, b) for b in batches]).observe(seen, number)
    staged = stage_posts(posts, keep=FLAGS).select(*struct_of(STAGED_BATCH_DDL).fieldNames())
    write_layer(staged.observe(kept, number), f"{out_root}/staging", ["platform"])
    rows = {"read": seen.get["rows"], "kept": kept.get["rows"]}
    rows["dropped"] = rows["read"] - rows["kept"]
    export_csv(spark.createDataFrame(list(rows.items()), "rows string, number long"), f"{out_root}/staging_rows")
    return read_partitioned(spark, f"{out_root}/staging", STAGED_BATCH_DDL)
