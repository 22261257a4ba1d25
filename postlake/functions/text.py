"""Text functions on post content, all as JVM-side Spark expressions.

Spark's regular expressions are Java's; ``\\w`` and ``\\s`` are ASCII-only there, so letters,
numbers and white space are spelled out as Unicode classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the cleaner understands it: U+0009-U+000D, U+001C-U+001F, U+0085 and every
# Unicode separator (spaces, line and paragraph separators).
WHITE_SPACE = r"\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}"
# The same characters one by one, for trimming without a scan of the whole text.
WHITE_SPACE_CHARACTERS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
                          "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

# Characters the cleaner deletes outright: everything above U+FFFF (emoji and other astral
# symbols), the Miscellaneous Symbols and Dingbats blocks, and variation selectors.
EMOJI_AND_SYMBOLS = r"[\x{10000}-\x{10FFFF}\x{2600}-\x{27BF}\x{FE00}-\x{FE0F}]+"

# Characters the cleaner keeps besides letters, numbers, '_' and white space.
KEPT_PUNCTUATION = r""".,;:\-'"?!#@"""

# A word, for hashtags and mentions: a maximal run of Unicode letters, numbers and '_'.
WORD = r"[\p{L}\p{N}_]+"

# ASCII white space, for the direct variant's cleaner: space, tab, LF, VT, FF, CR.
ASCII_WHITE_SPACE = r"[ \t\n\x{0B}\f\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unify_content(caption: Column | str = "caption", texto: Column | str = "texto",
                  titulo: Column | str = "titulo", body: Column | str = "body") -> Column:
    """One text per post: the caption, else the tweet text, else Reddit's title and body.

    Title and body are joined by one space with a NULL part counting as empty, so the result is
    never NULL.
    """
    reddit = F.concat(F.coalesce(_col(titulo), F.lit("")), F.lit(" "), F.coalesce(_col(body), F.lit("")))
    return F.coalesce(_col(caption), _col(texto), reddit)


def clean_text(text: Column | str) -> Column:
    """Drop emoji and symbols, collapse repeated punctuation and white space, trim; keep case.

    Steps, in order: delete astral characters, symbols and variation selectors; replace every
    character that is not a letter, number, '_', white space or kept punctuation by a space;
    reduce each run of '!', '?' and '.' to its first character; reduce each white-space run of
    two or more to one space; trim white space. Empty text becomes NULL.
    """
    t = F.regexp_replace(_col(text), EMOJI_AND_SYMBOLS, "")
    t = F.regexp_replace(t, rf"[^\p{{L}}\p{{N}}_{WHITE_SPACE}{KEPT_PUNCTUATION}]", " ")
    t = F.regexp_replace(t, r"([!?.])[!?.]+", "$1")
    t = F.regexp_replace(t, rf"[{WHITE_SPACE}]{{2,}}", " ")
    return F.nullif(trim_white_space(t), F.lit(""))


def collapse_whitespace(text: Column | str) -> Column:
    """Direct variant's cleaner: each ASCII white-space run becomes one space, then trim spaces."""
    return F.trim(F.regexp_replace(_col(text), ASCII_WHITE_SPACE, " "))


def trim_white_space(text: Column | str) -> Column:
    """Remove Unicode white space at both ends (Spark's ``trim`` only removes spaces)."""
    return F.btrim(_col(text), F.lit(WHITE_SPACE_CHARACTERS))


def _extract_words_after(sign: str, text: Column | str) -> Column:
    words = F.regexp_extract_all(_col(text), F.lit(sign + "(" + WORD + ")"), 1)
    words = F.array_sort(F.array_distinct(F.transform(words, F.lower)))
    return F.coalesce(words, F.array().cast("array<string>"))


def extract_hashtags(text: Column | str) -> Column:
    """Distinct lower-cased words that follow '#', without the sign, in code-point order; NULL gives []."""
    return _extract_words_after("#", text)


def extract_mentions(text: Column | str) -> Column:
    """Distinct lower-cased words that follow '@' anywhere (an e-mail yields its domain's first label)."""
    return _extract_words_after("@", text)


def normalize_supplied(tags: Column | str) -> Column:
    """A supplied tag or mention array with each element trimmed and lower-cased; sign, order and repeats kept."""
    return F.transform(_col(tags), lambda x: F.lower(F.trim(x)))


def resolve_hashtags(supplied: Column | str, text: Column | str) -> Column:
    """The supplied hashtag array normalized when not NULL (even when empty), else tags from the raw text."""
    return F.when(_col(supplied).isNotNull(), normalize_supplied(supplied)).otherwise(extract_hashtags(text))


def resolve_mentions(supplied: Column | str, text: Column | str) -> Column:
    """The supplied mention array normalized when not NULL (even when empty), else handles from the raw text."""
    return F.when(_col(supplied).isNotNull(), normalize_supplied(supplied)).otherwise(extract_mentions(text))


def tokens(text: Column | str) -> Column:
    """Maximal runs of non-white-space characters; NULL text gives NULL."""
    return F.regexp_extract_all(_col(text), F.lit(rf"[^{WHITE_SPACE}]+"), 0)


def letter_runs(text: Column | str) -> Column:
    """Maximal runs of Unicode letters, lower-cased."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(r"\p{L}+"), 0), F.lower)
