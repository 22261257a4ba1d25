"""Spark expressions on words: longest runs of anything but ASCII white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\f\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    Spark may copy an expression to each place that names it, also into the body of a function that
    runs per array element; a lambda variable is evaluated once.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_array(text: Column) -> Column:
    """The words of ``text`` in order; no word for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def count_characters_of(text: Column, characters: str) -> Column:
    """How many of the characters of ``text`` are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))
