"""Intermediate tables, written to the shared checkpoint folder so that lost executors cost no rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postlake.session import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under ``spark.checkpoint.dir`` and read back."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
