"""From raw documents to token files: language, near duplicates, benchmark leaks, mix, token ids.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables;
``run`` writes each result to the shared checkpoint folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.decontamination import benchmark_leaks
from postlake.llm.intermediate import written
from postlake.llm.languages import fit_languages, label_languages
from postlake.llm.mixing import mix_sources, repeated_by
from postlake.llm.near_duplicates import near_duplicates
from postlake.llm.queries import source_weight, table, token_digests


def without(docs: DataFrame, key: Column, rows: DataFrame) -> DataFrame:
    """``docs`` less every row whose ``key`` (of columns ``docs.…``) is a ``doc_id`` of ``rows``; a null key matches nothing."""
    dropped = rows.select("doc_id").distinct().alias("dropped")
    return docs.alias("docs").join(dropped, key == F.col("dropped.doc_id"), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language of each text, learned from the labels given; drop texts without any."""
    return label_languages(docs, fit_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id.

    Of rows that repeat an id and its text one stays.
    """
    kept = without(docs, F.col("docs.doc_id"), near_duplicates(docs, threshold=0.8).where("not kept"))
    return kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, by id and text, as ids may be null or repeat."""
    key = F.struct("docs.doc_id", F.xxhash64("docs.text"))
    keyed = docs.alias("docs").select(key.alias("doc_id"), "text")
    return without(docs, key, benchmark_leaks(keyed, table(spark, sf_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return repeated_by(docs, mix_sources(docs, source_weight()))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids; returns each document's place, number of ids and checksum."""
    return token_digests(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_to_weights),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
