"""Toxicity scoring and profanity masking against a lexicon table.

A token is a maximal run of non-white-space characters; it is offensive when one of its maximal
runs of Unicode letters, lower-cased, equals a term. The terms become a hash set inside the
expressions, so scoring is a projection with no shuffle. The lexicon is a curated word list: it
travels with every task, so it should stay below some ten thousand terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import letter_runs, tokens

# Scores at or above this flag the post as toxic, so exactly one offensive token in ten counts.
TOXIC_THRESHOLD = 0.1


def _terms(lexicon: DataFrame, term_col: str) -> list[str]:
    terms = lexicon.select(term_col).where(F.col(term_col).isNotNull()).distinct()
    return sorted(r[0] for r in terms.collect())


def _is_term(run: Column, terms: list[str]) -> Column:
    """Whether a lower-cased run of letters is in the lexicon."""
    return run.isin(*terms) if terms else F.lit(False)


def _score(offensive: Column, n_tokens: Column) -> Column:
    ratio = F.when(offensive > 0, F.round(offensive / n_tokens, 4)).otherwise(F.lit(0.0))
    return ratio.cast("float")


def _may_offend(text: Column, terms: list[str]) -> Column:
    """False only for texts without any term: one pass over the text, where counting looks into every token.

    Lower-casing a whole text gives the same letters as doing so run by run, save for these two capitals.
    """
    found = F.arrays_overlap(F.split(F.lower(text), r"\P{L}+"), F.array(*[F.lit(t) for t in terms]))
    return found | text.contains("\u0130") | text.contains("\u03a3")


def _offensive_tokens(text: Column, terms: list[str]) -> Column:
    if not terms:
        return F.lit(0)
    hit = F.filter(tokens(text), lambda t: F.exists(letter_runs(t), lambda run: _is_term(run, terms)))
    return F.when(_may_offend(text, terms), F.size(hit)).otherwise(F.lit(0))


def score_toxicity(df: DataFrame, lexicon: DataFrame, text_col: str, term_col: str = "term",
                   with_counts: bool = False) -> DataFrame:
    """Add toxicity_score (float, offensive tokens / tokens to 4 places) and is_toxic (score >= 0.1).

    NULL or blank text, or text without an offensive token, scores 0.0. With ``with_counts`` the
    columns offensive_tokens and n_tokens are kept.
    """
    text = F.col(text_col)
    n_tokens = F.coalesce(F.size(tokens(text)), F.lit(0))
    out = df.withColumn("offensive_tokens", _offensive_tokens(text, _terms(lexicon, term_col)))
    if with_counts:
        out = out.withColumn("n_tokens", n_tokens)
    out = out.withColumn("toxicity_score", _score(F.col("offensive_tokens"), n_tokens))
    out = out.withColumn("is_toxic", F.col("toxicity_score").cast("double") >= F.lit(TOXIC_THRESHOLD))
    return out if with_counts else out.drop("offensive_tokens")


def _pieces(text: Column) -> Column:
    """Text split into alternating maximal runs of letters and of non-letters."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)


def censor_profanity(df: DataFrame, lexicon: DataFrame, text_col: str, term_col: str = "term") -> DataFrame:
    """Add has_profanity, offensive_tokens and censored (each offensive letter run masked with '*').

    Every other character is unchanged; NULL text gives NULL censored text and no profanity.
    """
    terms, text = _terms(lexicon, term_col), F.col(text_col)

    def masked(piece: Column) -> Column:
        offensive = piece.rlike(r"\A\p{L}") & _is_term(F.lower(piece), terms)
        return F.when(offensive, F.repeat(F.lit("*"), F.length(piece))).otherwise(piece)

    return df.withColumns({
        "offensive_tokens": _offensive_tokens(text, terms).cast("int"),
        "censored": F.when(text.isNotNull(), F.array_join(F.transform(_pieces(text), masked), "")),
    }).withColumn("has_profanity", F.col("offensive_tokens") > 0)
