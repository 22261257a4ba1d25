"""Normalization of authors, platform names and interaction counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Source fields of each shared counter, in order of preference. A row takes the first field
# holding a non-negative value. X's replies, views and seguidores_cuenta are not mapped by
# default; callers may add them.
COUNTER_ALIASES: dict[str, list[str]] = {
    "likes": ["likes", "upvotes"],
    "comments": ["comentarios", "num_comentarios"],
    "followers": ["seguidores"],
    "impressions": ["impresiones"],
    "reach": ["alcance"],
    "saves": ["guardados"],
}

# The legacy jobs' mapping on mixed input: the first alias present in the input's columns
# claims a counter for every row, which on the full raw union is always the first alias.
LEGACY_COUNTER_ALIASES: dict[str, list[str]] = {name: aliases[:1] for name, aliases in COUNTER_ALIASES.items()}

COUNTERS = list(COUNTER_ALIASES)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_user(handle: Column | str) -> Column:
    """The user id of an author handle.

    In order: NULL becomes ''; one leading 'u/' or '@' is removed (that exact case, at the very
    start); spaces are trimmed at both ends; the result is lower-cased. So 'U/Ana' keeps its
    prefix as 'u/ana', and all NULL authors share the user ''.
    """
    h = F.coalesce(_col(handle), F.lit(""))
    return F.lower(F.trim(F.regexp_replace(h, r"\A(u/|@)", "")))


def normalize_platform(name: Column | str) -> Column:
    """Platform name trimmed and lower-cased ('Twitter' stays distinct as 'twitter')."""
    return F.lower(F.trim(_col(name)))


def sanitize_counter(value: Column | str) -> Column:
    """A counter as a long; negative or unparseable values become NULL, 0 stays 0."""
    v = _col(value).try_cast("long")
    return F.when(v >= 0, v)


def harmonize_counters(df: DataFrame, aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """Add the six shared counters, each the first non-negative value among its source fields.

    The choice is made per row, so Reddit rows of a mixed batch get their upvotes and comment
    counts. Source fields missing from ``df`` count as NULL.
    """
    aliases = COUNTER_ALIASES if aliases is None else aliases
    present = set(df.columns)
    counters = {}
    for name in COUNTERS:
        sources = [sanitize_counter(a) for a in aliases.get(name, []) if a in present]
        counters[name] = F.coalesce(*sources, F.lit(None).cast("long")) if sources else F.lit(None).cast("long")
    return df.withColumns(counters)
