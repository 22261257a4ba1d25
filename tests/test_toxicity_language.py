"""Toxicity scoring, profanity masking and the language detector."""

import pytest
from pyspark.sql import functions as F

from postlake.operators import toxicity
from postlake.operators.language import detect_language, fit_language_profiles, language_detector_accuracy

LEXICON = [("idiot", "en"), ("tonto", "es"), ("estúpido", "es")]


@pytest.fixture()
def posts(spark):
    # Abusive posts made up for the test.
    rows = [
        ("a", "you idiot " + " ".join(["w"] * 8)),           # 1 of 10 tokens
        ("b", "you idiot " + " ".join(["w"] * 9)),           # 1 of 11 tokens
        ("c", "IDIOT!! and #idiot and i**** tonto"),
        ("d", None),
        ("e", "   "),
        ("f", "idiotic idiot-tonto estúpido"),
        ("g", "nothing here"),
    ]
    return spark.createDataFrame(rows, "post_id string, content string")


@pytest.fixture()
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "term string, lang string")


def scores(df):
    return {r["post_id"]: (r["toxicity_score"], r["is_toxic"]) for r in df.collect()}


def test_scores_and_threshold(posts, lexicon):
    got = scores(toxicity.score_toxicity(posts, lexicon, "content"))
    assert got["a"] == (pytest.approx(0.1), True)
    assert got["b"] == (pytest.approx(0.0909), False)
    assert got["c"][0] == pytest.approx(round(3 / 6, 4))
    assert got["d"] == (0.0, False) and got["e"] == (0.0, False) and got["g"] == (0.0, False)
    assert got["f"][0] == pytest.approx(round(2 / 3, 4))


def test_term_that_is_not_made_of_letters_matches_nothing(spark, lexicon):
    terms = lexicon.select("term").union(spark.createDataFrame([("!!",), ("1st",)], "term string"))
    post = spark.createDataFrame([("a", "well !! 1st")], "post_id string, content string")
    got = toxicity.censor_profanity(post, terms, "content").first()
    assert (got["censored"], got["offensive_tokens"]) == ("well !! 1st", 0)
    assert toxicity.score_toxicity(post, terms, "content").first()["toxicity_score"] == 0.0


def test_capitals_that_lower_by_context_still_match(spark):
    # Made up for the test: in these texts, lower-casing the whole gives other letters than lower-casing each run.
    terms = spark.createDataFrame([("i\u0307x",), ("ας",)], "term string")
    texts = spark.createDataFrame([(1, "a İX b c"), (2, "ΑΣ'Α b"), (3, "a b"), (4, None)], "k long, t string")
    scored = toxicity.score_toxicity(texts, terms, "t", with_counts=True)
    assert {r["k"]: (r["offensive_tokens"], r["n_tokens"]) for r in scored.collect()} == {1: (1, 4), 2: (1, 2), 3: (0, 2), 4: (0, 0)}


def test_censor_masks_letter_runs_only(posts, lexicon):
    got = {r["post_id"]: r for r in toxicity.censor_profanity(posts, lexicon, "content").collect()}
    assert got["c"]["censored"] == "*****!! and #***** and i**** *****"
    assert got["c"]["offensive_tokens"] == 3 and got["c"]["has_profanity"] is True
    assert got["f"]["censored"] == "idiotic *****-***** ********"
    assert got["d"]["censored"] is None and got["d"]["has_profanity"] is False


def test_censoring_twice_finds_nothing(posts, lexicon):
    once = toxicity.censor_profanity(posts, lexicon, "content").select(
        "post_id", F.col("censored").alias("content"))
    again = toxicity.censor_profanity(once, lexicon, "content")
    assert again.where(F.col("offensive_tokens") > 0).count() == 0


def test_detector_accuracy_on_held_out_samples(spark, small):
    samples = spark.read.parquet(f"{small}/language_samples.parquet")
    overall = {r["lang"]: r for r in language_detector_accuracy(samples).collect()}["all"]
    assert overall["accuracy"] >= 0.95


def test_short_texts_are_unknown_and_labels_deterministic(spark, small):
    samples = spark.read.parquet(f"{small}/language_samples.parquet")
    profiles = fit_language_profiles(samples)
    texts = spark.createDataFrame(
        [(1, "0123456789"), (2, None), (3, "   the quick brown fox jumps over the lazy dog   "),
         (4, "el rápido zorro marrón salta sobre el perro perezoso")], "k long, t string")
    first = {r["k"]: r["detected_language"] for r in detect_language(texts, profiles, "t", "k").collect()}
    second = {r["k"]: r["detected_language"] for r in detect_language(texts, profiles, "t", "k").collect()}
    assert first == second
    assert first[1] == "unknown" and first[2] == "unknown"
    assert first[3] == "en" and first[4] == "es"


def test_trigrams_are_not_shuffled_to_meet_the_profiles(spark, small):
    profiles = fit_language_profiles(spark.read.parquet(f"{small}/language_samples.parquet"))
    texts = spark.createDataFrame([(1, "the quick brown fox jumps over the lazy dog"),
                                   (2, "el rápido zorro marrón salta sobre el perro perezoso")], "k long, t string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        labelled = detect_language(texts, profiles, "t", "k")
        plan = labelled._jdf.queryExecution().executedPlan().toString()
        assert {r["k"]: r["detected_language"] for r in labelled.collect()} == {1: "en", 2: "es"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin [gram" in plan
    # Numbers are found several times faster than texts.
    assert "BroadcastHashJoin [gram_hash" in plan


def test_texts_are_scored_in_generated_code(spark):
    samples = spark.createDataFrame([(1, "en", "the fox 🦊🦊🦊"), (2, "es", "el zorro")], "sample_id long, lang string, text string")
    # Made up for the test: only the trigrams of whole astral characters tell the languages apart.
    texts = spark.createDataFrame([(1, "🦊🦊🦊🦊🦊🦊🦊🦊🦊🦊🦊🦊"), (2, "el zorro el zorro")], "k long, t string")
    labelled = detect_language(texts, fit_language_profiles(samples), "t", "k")
    assert {r["k"]: r["detected_language"] for r in labelled.collect()} == {1: "en", 2: "es"}
    # Functions with a lambda are interpreted, call by call, for each trigram.
    assert "lambda" not in labelled._jdf.queryExecution().executedPlan().toString()


def test_profiles_weights(spark):
    samples = spark.createDataFrame([(1, "en", "abc"), (2, "es", "abd")], "sample_id long, lang string, text string")
    rows = {(r["lang"], r["gram"]): r for r in fit_language_profiles(samples).collect()}
    # " abc " has trigrams " ab", "abc", "bc "; vocabulary over both languages has 5 grams
    assert rows[("en", "abc")]["gram_count"] == 1
    assert rows[("en", "abc")]["weight"] == pytest.approx(__import__("math").log(2 / (3 + 5)))
