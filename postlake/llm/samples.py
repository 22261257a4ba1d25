"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(column: str, divisor: int) -> Column:
    """CRC-32 of a column's text modulo ``divisor``: a stable way to hold out a share of the rows."""
    return F.pmod(F.crc32(F.col(column).cast("string")), F.lit(divisor))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows chosen by a hash of ``key``, the same on each run; all rows if fewer."""
    share = most / max(1, rows.count())
    if share >= 1:
        return rows
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000))


def labelled_texts(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Columns ``doc_id``, ``text`` and ``label`` of about ``most`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. The sample of
    labels is broadcast, as ``most`` bounds its size, so texts of other documents are not shuffled.
    """
    chosen = bounded_sample(labels.where("doc_id is not null and label is not null"), "doc_id", most)
    return documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")
