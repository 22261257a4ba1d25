"""Quality rules for documents: one table of thresholds, compiled into one Spark projection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.expressions import WHITE_SPACE, count_characters_of, let, word_array

SYMBOLS = "#*$%&|<>"
PUNCTUATION = "!?" + SYMBOLS
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with is in it for der die das und den von zu mit ist nicht ein auf "
    "le la les de un une et des est que dans pour el los las y en por con del se").split()


class Rule(NamedTuple):
    """A document fails when ``measure`` lies outside ``least`` to ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Documents that fail any of these are dropped whatever else holds.
BASE_RULES = (Rule("n_words", least=50), Rule("repeated_share", most=0.5))
RULES = (
    Rule("mean_word_length", least=2, most=14),
    Rule("symbols_per_word", most=0.1),
    Rule("marks_per_word", most=0.5),
    Rule("stop_word_share", least=0.02),
    Rule("repeated_line_share", most=0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words in windows of three that occur twice or more, each word counted once.

    Windows are sorted by hash, so equal ones become neighbours; this takes n log n steps for any text.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        made = F.transform(h, lambda x, i: F.struct(F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)).alias("key"), i.alias("at")))
        return F.sort_array(F.slice(made, F.lit(1), F.greatest(F.size(h) - 2, F.lit(0))))

    def repeated(rows: Column) -> Column:
        key = lambda i: F.get(rows, i)["key"]
        marked = F.transform(rows, lambda x, i: F.when((x["key"] == key(i - 1)) | (x["key"] == key(i + 1)), x["at"]))
        places = F.filter(marked, lambda at: at.isNotNull())
        return F.size(F.array_distinct(F.flatten(F.transform(places, lambda at: F.array(at, at + 1, at + 2)))))

    return let(let(hashes, windows), repeated)


def measures(text: Column) -> Column:
    """A struct of all counts that the rules use; a null text has no words."""
    text = F.coalesce(text, F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"))

    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, WHITE_SPACE, "")) > 0)
    return F.struct(
        let(word_array(text), of_words).alias("words"),
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        count_characters_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        count_characters_of(text, PUNCTUATION).alias("n_marks"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))).alias("lines"))


def failed(rules: Sequence[Rule], values: dict[str, Column]) -> Column:
    """Whether any of ``rules`` fails."""
    checks = [F.lit(False)]
    for rule in rules:
        if rule.least is not None:
            checks.append(values[rule.measure] < rule.least)
        if rule.most is not None:
            checks.append(values[rule.measure] > rule.most)
    return reduce(lambda a, b: a | b, checks)


def apply_quality_rules(documents: DataFrame, base: Sequence[Rule] = BASE_RULES, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per document its id, counts, ``base_failed`` and ``kept``.

    Counts: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line) and ``n_repeat_words`` (words in three-word windows found
    twice or more). Null and empty texts have zero counts and fail. Repeated rows are judged each.
    """
    m = documents.select("doc_id", measures(F.col("text")).alias("m")).select(
        "doc_id", "m.words.n_words", "m.word_chars", "m.n_symbols", F.col("m.lines.repeated").cast("long").alias("n_dup_lines"),
        "m.words.n_repeat_words", "m.words.n_stop_words", "m.n_marks", F.col("m.lines.n").alias("n_lines"))
    words = F.greatest(F.col("n_words"), F.lit(1))
    values = {
        "n_words": F.col("n_words"), "repeated_share": F.col("n_repeat_words") / words,
        "mean_word_length": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_word": F.col("n_marks") / words, "stop_word_share": F.col("n_stop_words") / words,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }
    return m.withColumn("base_failed", failed(base, values)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~failed(rules, values)).alias("kept"))
