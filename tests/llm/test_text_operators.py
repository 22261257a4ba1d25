"""Operators that judge or scan one text at a time, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from postlake.llm.languages import fit_languages, identify_languages, label_languages
from postlake.llm.quality_classifier import fit_quality, score_quality
from postlake.llm.quality_rules import apply_quality_rules
from postlake.llm.secret_scan import RULES, find_secrets
from postlake.llm.toxicity import ToxicityModel, fit_toxicity, fold, score_toxicity
from postlake.llm.url_filter import UrlRule, fit_urls, judge_urls, labelled_urls

DOCS = "doc_id long, text string, kind string"
ODD = [(None, None, "x"), (9001, "", "x"), (9001, "", "x"), (9002, " \t\n", "x"), (9003, "1 2 3 !", "x"), (9004, "word " * 60000, "x")]


def made_up_text(syllables, n=60):
    return " ".join("".join(random.choices(syllables, k=random.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def two_kinds():
    random.seed(11)
    return [(i, made_up_text(["ka", "lo", "mi", "ta"] if i % 2 else ["schü", "ber", "ung", "ge"]), "ab"[i % 2]) for i in range(240)]


def test_languages_on_held_out_texts(spark, two_kinds):
    train = spark.createDataFrame(two_kinds[:160] + ODD[:3], DOCS).withColumnRenamed("kind", "lang")
    model = fit_languages(train)
    rows = {r.doc_id: r for r in identify_languages(spark.createDataFrame(two_kinds[160:] + ODD, DOCS), model).collect()}
    assert all(rows[i].lang_pred == kind for i, _, kind in two_kinds[160:])
    assert [rows[i].lang_pred for i in (None, 9001, 9002, 9003)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in rows.values())
    nothing = fit_languages(train.limit(0))
    assert identify_languages(train, nothing).where("lang_pred <> 'und'").count() == 0


def test_language_words_end_at_typographic_marks(spark):
    train = spark.createDataFrame([(1, "l’eau—claire", "fr"), (2, "the water", "en")], "doc_id long, text string, lang string")
    model = fit_languages(train)
    assert set(model.words) == {"l", "eau", "claire", "the", "water"}
    texts = ["eau claire", "“eau”—claire…", "EAU, «claire»"]
    rows = identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert {r.lang_pred for r in rows} == {"fr"} and len({round(r.score, 9) for r in rows}) == 1


def test_labelled_documents_keep_their_other_columns(spark):
    rows = [(1, 7, "the water", None, "x"), (None, 8, "eau claire", "en", "y"), (None, 9, "123", "en", "z"), (1, 7, "the water", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, lang_pred int, text string, lang string, `a.score` string")
    model = fit_languages(spark.createDataFrame([(1, "l'eau claire", "fr"), (2, "the water", "en")], "doc_id long, text string, lang string"))
    found = label_languages(docs, model)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 7, "the water", "en", "x")] * 2 + [(None, 8, "eau claire", "fr", "y")]


def test_quality_classifier_on_held_out_texts(spark):
    random.seed(12)
    junk = lambda text: " ".join(w + random.choice(["%%%", "###", "$$$"]) for w in text.split())
    docs = [(i, made_up_text(["ka", "lo", "mi"]), "") for i in range(200)]
    docs = [(i, junk(t) if i % 2 else t, "") for i, t, _ in docs]
    table = spark.createDataFrame(docs + ODD, DOCS)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(120)] + [(None, 1), (5000, None)], "doc_id long, label int")
    rows = {r.doc_id: r.score for r in score_quality(table, fit_quality(table, labels)).collect()}
    assert sum((rows[i] >= 0.7) == (i % 2 == 0) for i in range(120, 200)) >= 78
    assert score_quality(table, fit_quality(table, labels.limit(0))).where("score <> 0.5").count() == 0


def test_toxicity_on_held_out_texts(spark):
    random.seed(13)
    docs = [(i, made_up_text(["ka", "lo", "mi"]) + (" you IDI0T" if i % 2 else ""), "") for i in range(200)]
    table = spark.createDataFrame(docs + ODD, DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(None, 1), (5000, None)], "doc_id long, label int")
    rows = {r.doc_id: r.score for r in score_toxicity(table, fit_toxicity(table, labels)).collect()}
    assert all((rows[i] >= 0.5) == (i % 2 == 1) for i in range(120, 200))
    assert rows[9001] < 0.5 and rows[None] < 0.5
    assert score_toxicity(table, fit_toxicity(table, labels.limit(0))).where("score >= 0.5").count() == 0


def test_folding_and_exception_phrases():
    assert fold("Іdi0т, 5cum") == " idiot  scum "
    model = ToxicityModel({" trash ": 3.0}, exceptions=("trash can",))
    assert model.density("what a trash can") == 0 < model.density("what TRA5H")


def counted_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_rule_counts_equal_brute_force(spark):
    random.seed(14)
    texts = ["".join(random.choices(["a", "b", "cc", "é", " ", " ", "\n", "\t", "|", "#", "\x0b", "😀"], k=random.randint(0, 90))) for _ in range(150)]
    rows = [(i, t, "") for i, t in enumerate(texts)] + ODD
    found = apply_quality_rules(spark.createDataFrame(rows, DOCS)).collect()
    by_hand = {i: counted_by_hand(t) for i, t, _ in rows}
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_hand[r.doc_id]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.base_failed and r.kept)
    assert len(found) == len(rows)


def test_secrets_equal_a_search_of_the_whole_text(spark):
    random.seed(15)  # pieces of credentials made up for the test
    parts = ["password", "Secret", "TOKEN", "api_key", "=", ":", " ", "\"", "AKIA", "ABCDEFGHIJ0123", "deadbeef00112233", "é",
             "\n", ",", "ghp_", "A1b2C3d4E5F6", "-----BEGIN ", "RSA ", "PRIVATE KEY-----"]
    rows = [(i, "".join(random.choices(parts, k=random.randint(0, 50))), "") for i in range(300)] + ODD
    found = find_secrets(spark.createDataFrame(rows, DOCS)).collect()
    texts = {i: t or "" for i, t, _ in rows}
    for r in found:
        by_hand = sorted((m.start(), n, rule.kind, m.end()) for n, rule in enumerate(RULES)
                         for m in re.finditer(rule.pattern, texts[r.doc_id]) if len(m[rule.group]) >= rule.least)
        assert [tuple(s) for s in r.secrets] == by_hand
    assert len(found) == len(rows)


def test_url_rules_and_classifier(spark):
    rules = [UrlRule("com/", "allow"), UrlRule("example.com/en/", "block"), UrlRule("www.example.com/en/", "allow")]
    urls = ["https://WWW.Example.com/en/a?b", "http://m.example.com/en/", "http://example.com", "x://notexample.com/en/", None,
            "no scheme", "http://casino-bets.example.org/fr/1#x", "http://gardening-news.example.org/fr/1"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, fit_urls(labelled_urls(spark))).orderBy("page_id").collect()]
    assert rows[:4] == [("www.example.com", "/en/a", "www.example.com/en/", "allow"), ("m.example.com", "/en/", "example.com/en/", "block"),
                        ("example.com", "", None, "allow"), ("notexample.com", "/en/", "com/", "allow")]
    assert [r[:3] for r in rows[4:6]] == [("", "", None)] * 2
    assert [r[3] for r in rows[6:]] == ["block", "allow"]
    assert judge_urls(pages, [], None).where("verdict <> 'allow'").count() == 0
