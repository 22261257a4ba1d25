"""Language detection as a Spark job: naive Bayes over character trigrams.

Profiles are learned from a labelled table (one row per language and trigram, with add-one
smoothed log-probabilities); a text is scored by exploding its trigrams, joining them to the
profiles and summing per language. The feature set follows Cavnar and Trenkle, *N-Gram-Based
Text Categorization* (1994).

Scores are summed as scaled integers, so a text's label never depends on summation order; ties
go to the smaller language code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import WHITE_SPACE, trim_white_space
from postlake.session import checkpoint_root

# Texts with this many characters or fewer, after trimming, are labelled unknown.
MIN_CHARS = 10
UNKNOWN = "unknown"
# Log-probabilities are summed as integers in units of 1e-9.
SCORE_SCALE = 1e9


def gram_text(text: Column) -> Column:
    """Lower-cased text with each white-space run as one space and one space added at each end."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(text), rf"[{WHITE_SPACE}]+", " "), F.lit(" "))


def code_points(t: Column) -> Column:
    """The code points of ``t`` as an array of one-character strings (astral characters whole)."""
    return F.regexp_extract_all(t, F.lit(r"(?s)."), 0)


def trigrams(chars: Column) -> Column:
    """All windows of 3 consecutive code points, from an array made by ``code_points``.

    ``chars`` must be a column reference to an array computed in an earlier projection: array
    indexing is constant time, so this is linear in the text length.
    """
    starts = F.slice(chars, 1, F.greatest(F.size(chars) - 2, F.lit(0)))
    return F.transform(starts, lambda c, i: F.concat(c, F.element_at(chars, i + 2), F.element_at(chars, i + 3)))


def wide_code_points(text: Column) -> Column:
    """``text`` with 4 bytes for each code point, so that any window of it is cut in constant time."""
    return F.encode(text, "UTF-32")


def fit_language_profiles(samples: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Learn trigram profiles: (lang, gram, gram_count, weight).

    gram_count counts occurrences over a language's texts; weight = ln((gram_count + 1) / (N + V))
    with N the language's trigram occurrences and V the distinct grams over all languages.
    """
    chars = samples.select(F.col(lang_col).alias("lang"), code_points(gram_text(F.col(text_col))).alias("_c"))
    grams = chars.select("lang", F.explode(trigrams(F.col("_c"))).alias("gram"))
    counts = grams.groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("gram_count"))
    vocabulary = counts.select(F.count_distinct("gram")).first()[0]
    # One row per language label: bounded by the label set, so it is broadcast.
    totals = counts.groupBy("lang").agg(F.sum("gram_count").alias("_n"))
    profiles = counts.join(F.broadcast(totals), "lang").select(
        "lang", "gram", "gram_count",
        F.log((F.col("gram_count") + 1) / (F.col("_n") + F.lit(vocabulary))).alias("weight"),
    )
    # The model is read several times (language table, vocabulary, scoring join); checkpointing
    # it to the shared checkpoint folder computes it once and cuts its lineage.
    checkpoint_root(samples.sparkSession)
    return profiles.checkpoint()


def _language_table(profiles: DataFrame) -> tuple[list[tuple[str, int, int]], int]:
    """Per language (code, trigram occurrences, profile rows), sorted by code, and the vocabulary size.

    The list has one entry per language label, so collecting it is bounded by the label set.
    """
    per_lang = profiles.groupBy("lang").agg(F.sum("gram_count").alias("n"), F.count(F.lit(1)).alias("rows"))
    # The vocabulary size rides along as a row without a language, so one action fetches both.
    vocabulary = profiles.agg(F.lit(None).cast("string").alias("lang"), F.count_distinct("gram").alias("n"),
                              F.lit(0).cast("long").alias("rows"))
    rows = per_lang.unionByName(vocabulary).collect()
    languages = sorted((r["lang"], int(r["n"]), int(r["rows"])) for r in rows if r["lang"] is not None)
    return languages, int(next(r["n"] for r in rows if r["lang"] is None))


def detect_language(df: DataFrame, profiles: DataFrame, text_col: str, key_col: str,
                    out_col: str = "detected_language") -> DataFrame:
    """Add ``out_col``: the best-scoring language of ``text_col``, or 'unknown' for short texts.

    ``key_col`` must identify rows of ``df`` uniquely; labels are joined back on it.
    A trigram absent from a language's profile scores ln(1 / (N + V)) there.
    """
    languages, vocabulary = _language_table(profiles)
    if not languages:
        return df.withColumn(out_col, F.lit(UNKNOWN))
    base = {lang: int(round(math.log(1.0 / (n + vocabulary)) * SCORE_SCALE)) for lang, n, _ in languages}
    base_col = F.lit(None).cast("long")
    for lang, value in base.items():
        base_col = F.when(F.col("lang") == lang, F.lit(value)).otherwise(base_col)
    gain = F.round(F.col("weight") * SCORE_SCALE).cast("long") - base_col
    # One row per gram with one gain column per language, so each trigram of a text joins one row. They meet
    # by a number, which is found several times faster than a text; the grams themselves are compared after.
    gains = profiles.groupBy(wide_code_points(F.col("gram")).alias("_known")).agg(
        *[F.sum(F.when(F.col("lang") == lang, gain)).alias(f"_w{i}") for i, (lang, _, _) in enumerate(languages)]
    ).withColumn("gram_hash", F.xxhash64("_known"))

    text = F.col(text_col)
    eligible = df.where(F.length(trim_white_space(text)) > MIN_CHARS).select(
        F.col(key_col).alias("_key"), wide_code_points(gram_text(text)).alias("_c"))
    # Only positions are exploded; each trigram is then cut from the text within the same generated code,
    # which is many times faster than building an array of trigrams.
    windows = eligible.select("_key", "_c", F.expr("cast(length(_c) / 4 as int) - 2").alias("_n"))
    starts = windows.select("_key", "_c", "_n", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_i"))
    grams = starts.select("_key", "_n", F.substring("_c", F.col("_i") * 4 + 1, F.lit(12)).alias("gram")).withColumn(
        "gram_hash", F.xxhash64("gram"))
    same = F.col("gram") == F.col("_known")
    # Broadcast, as trigrams are many times the posts: they must never be shuffled to meet the profiles.
    scored = grams.join(F.broadcast(gains), "gram_hash", "left").groupBy("_key").agg(
        F.max("_n").alias("_n"),
        *[F.sum(F.when(same, F.col(f"_w{i}"))).alias(f"_g{i}") for i in range(len(languages))],
    )
    candidates = [
        F.struct(
            (-(F.col("_n") * F.lit(base[lang]) + F.coalesce(F.col(f"_g{i}"), F.lit(0)))).alias("s"),
            F.lit(lang).alias("l"),
        )
        for i, (lang, _, _) in enumerate(languages)
    ]
    labels = scored.select(F.col("_key").alias(key_col), F.array_min(F.array(*candidates)).getField("l").alias("_lang"))
    return df.join(labels, key_col, "left").withColumn(out_col, F.coalesce(F.col("_lang"), F.lit(UNKNOWN))).drop(
        "_lang")


def language_detector_accuracy(samples: DataFrame) -> DataFrame:
    """Held-out accuracy: train on even sample ids, label the odd ones longer than 10 characters.

    One row per language of the test texts plus 'all': test_texts, correct, accuracy.
    """
    train = samples.where(F.col("sample_id") % 2 == 0)
    test = samples.where((F.col("sample_id") % 2 == 1) & (F.length(trim_white_space(F.col("text"))) > MIN_CHARS))
    profiles = fit_language_profiles(train)
    labelled = detect_language(test, profiles, text_col="text", key_col="sample_id", out_col="predicted")
    hit = (F.col("predicted") == F.col("lang")).cast("long")
    per_lang = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("test_texts"), F.sum(hit).alias("correct"))
    overall = labelled.agg(F.count(F.lit(1)).alias("test_texts"), F.sum(hit).alias("correct")).select(
        F.lit("all").alias("lang"), "test_texts", "correct")
    return per_lang.unionByName(overall).select(
        "lang", "test_texts", F.coalesce("correct", F.lit(0)).alias("correct"),
        (F.coalesce("correct", F.lit(0)) / F.col("test_texts")).alias("accuracy"))
