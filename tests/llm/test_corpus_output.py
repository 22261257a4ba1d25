"""Mixing, token files and the whole pipeline, on documents made up for the test."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from postlake.llm.id_codec import decode_ids, encode_ids
from postlake.llm.mixing import mix_sources, reached_targets, repeated_by
from postlake.llm.token_output import read_token_ids, write_token_ids

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents(n=400):
    random.seed(21)
    rows = []
    for i in range(n):
        text = " ".join(random.choices(["the", "Cat's", "sat,", "on", "é5%", "mat.", "über"], k=random.randint(1, 300)))
        rows.append((i, text, "en", random.choice(["a", "a", "a", "b", "c", None]), len(text)))
    return rows + [(n, None, None, "b", None), (n + 1, "", None, "b", 0), (n + 1, "", None, "b", 0), (None, "one two", "en", "a", 7)]


def test_targets_stop_at_three_times_the_size():
    targets = reached_targets({"a": 5, "b": 2, "c": 1}, {"a": 10, "b": 500, "c": 290})
    assert targets["a"] == 30 and targets["b"] + targets["c"] == pytest.approx(770) and targets["b"] == pytest.approx(2 * targets["c"])
    assert reached_targets({}, {}) == {}


def test_mix_meets_its_targets_and_repeats(spark):
    docs = spark.createDataFrame(made_up_documents(), DOCS)
    weight = F.when(F.col("place") == 0, 1.0).otherwise(2.0)
    mix = mix_sources(docs, weight)
    for r in mix.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 0.05 * r.target
    assert mix.agg(F.max("copies")).first()[0] <= 3
    assert sorted(map(str, mix.collect())) == sorted(map(str, mix_sources(docs, weight).collect()))
    taken = repeated_by(docs, mix)
    assert taken.columns == docs.columns and taken.count() == mix.where("size > 0").agg(F.sum("copies")).first()[0]
    assert mix_sources(docs.limit(0), weight).count() == 0
    named = docs.withColumns({"copies": F.lit("a"), "copy": F.lit("b"), "of_id": F.lit("c"), "size": F.lit("d")})
    assert repeated_by(named, mix).columns == named.columns and repeated_by(named, mix).count() == taken.count()


def test_codec_round_trip_and_damage():
    rng = np.random.default_rng(2)
    for ids in (np.array([], int), np.array([0]), rng.integers(0, 131_071, 4097), np.full(5000, 131_070), rng.zipf(1.4, 7000) % 40_000):
        assert (decode_ids(encode_ids(ids)) == ids).all()
    for at in (20, 30):  # in the heads and in the frequencies
        coded = bytearray(encode_ids(rng.integers(0, 50_000, 3000)))
        coded[at] ^= 1
        with pytest.raises(ValueError):
            decode_ids(bytes(coded))
    coded = bytearray(encode_ids(rng.integers(0, 50_000, 3000)))
    coded[-5] ^= 1
    with pytest.raises(ValueError):
        decode_ids(bytes(coded))


def test_codec_needs_less_room_than_entropy_and_zlib():
    rng = np.random.default_rng(4)
    words = [rng.integers(0, 40_000, rng.integers(1, 4)) for _ in range(1500)]
    ids = np.concatenate([words[i] for i in rng.zipf(1.2, 60_000) % 1500])
    share = np.bincount(ids)[np.unique(ids)] / len(ids)
    bits = 8 * len(encode_ids(ids)) / len(ids)
    assert bits < -(share * np.log2(share)).sum() and bits < 8 * len(zlib.compress(ids.astype("<u2").tobytes())) / len(ids)


def test_token_files_hold_the_tokenizers_ids(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [r for r in made_up_documents(60) if r[0] is not None and r[0] != 61] + [
        (900, "It's <|endoftext|>x \u00a0 é\u0301,— 'tis don't\r\n12.5%", "en", "a", 1)]
    write_token_ids(spark.createDataFrame(rows, DOCS).repartition(3), str(tmp_path / "ids"), file, end_id=2)
    tokenizer, start = Tokenizer.from_file(file), 0
    found = read_token_ids(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    for row, r in zip(sorted(rows), found, strict=True):
        ids = tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (row[0], start, len(ids), ids)
        start += len(ids)


def test_pipeline_stages_keep_the_columns_of_documents(spark, tmp_path):
    spark.createDataFrame([(1, "a benchmark question made up of more than eight quite ordinary words")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame(made_up_documents(80), DOCS).withColumns({"copy": F.lit(1), "dropped_id": F.lit(2)})
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, str(tmp_path))
        result.write.parquet(str(tmp_path / f"stage{n}"))
        before, docs = docs, spark.read.parquet(str(tmp_path / f"stage{n}"))
        if n < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == before.columns
    assert docs.count() == before.count() > 0


def test_rows_without_an_id_are_judged_one_by_one(spark, tmp_path):
    question = "a benchmark question made up of more than eight quite ordinary words"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, question), (None, "a clean text"), (3, "b " * 9), (3, "b " * 9)], "doc_id long, text string")
    assert sorted(r.text[0] for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()) == ["a", "b", "b"]
    assert corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).count() == 3
