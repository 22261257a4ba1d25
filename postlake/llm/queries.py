"""Queries over the corpus tables: each takes a session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.decontamination import benchmark_leaks
from postlake.llm.languages import fit_languages, identify_languages
from postlake.llm.license_scan import scan_licenses
from postlake.llm.mixing import mix_sources
from postlake.llm.near_duplicates import near_duplicates
from postlake.llm.quality_classifier import fit_quality, score_quality
from postlake.llm.quality_rules import apply_quality_rules
from postlake.llm.samples import remainder
from postlake.llm.secret_scan import find_secrets
from postlake.llm.source_divergence import source_divergences
from postlake.llm.token_output import read_token_ids, write_token_ids
from postlake.llm.toxicity import fit_toxicity, score_toxicity
from postlake.llm.url_filter import UrlRule, fit_urls, judge_urls, labelled_urls
from postlake.session import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a benchmark item in the documents."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = table(spark, folder, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, learned from the labels of three quarters of the documents."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = remainder("doc_id", 4) == 2
    weights = fit_quality(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, linked from a similarity of 0.85."""
    return near_duplicates(table(spark, folder, "documents"), threshold=0.85)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned from the labels of four fifths of the documents."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = remainder("doc_id", 5) == 0
    model = fit_toxicity(docs, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


#: Sites to judge alike with all their subdomains and pages.
URL_RULES = [UrlRule("com/", "allow"), UrlRule("example.com/en/", "block"), UrlRule("www.example.com/en/", "allow"),
             UrlRule("net/es/", "block"), UrlRule("net/fr/", "block")]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES, fit_urls(labelled_urls(spark)))


def ruled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts and whether the quality rules keep it."""
    return apply_quality_rules(table(spark, folder, "documents"))


#: Weights of the sources in order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)


def source_weight() -> Column:
    return F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), F.pmod("place", F.lit(len(SOURCE_WEIGHTS))))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = table(spark, folder, "documents")
    mix = mix_sources(docs, source_weight())
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


#: The tokenizer's file in the folder that TOKENIZER_DIR names, and the id that closes a document.
TOKENIZER, END_ID = "word_bpe_49k.json", 2


def token_digests(documents: DataFrame) -> DataFrame:
    """Write the documents' token ids, read the files back, and sum up each document's ids."""
    path = run_folder(documents.sparkSession, "token_ids")
    write_token_ids(documents, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return read_token_ids(documents.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of each document's token ids in the written files."""
    return token_digests(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts per kind, all spans, and a digest of the spans of the basic kinds."""
    basic = ("assign", "access", "hex")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(table(spark, folder, "documents")).select(
        "doc_id", *map(number_of, basic), F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    return scan_licenses(table(spark, folder, "documents"))


def source_word_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How each source's words differ from those of the other sources of its language."""
    return source_divergences(table(spark, folder, "documents"))
