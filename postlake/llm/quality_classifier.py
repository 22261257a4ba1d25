"""Text quality by logistic regression on hashed word n-grams, trained with FTRL-proximal updates.

Features are single words and pairs of neighbours. Symbols between letters form words of their own,
and a word that repeats one of the two before it counts as "repeated", so runs of symbols or of one
word are seen in any vocabulary. The updates depend on one another, so one task makes them, over a
sample of bounded size; all documents are then scored in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from postlake.llm.samples import labelled_texts
from postlake.llm.wordstream import WORDS_AND_SYMBOLS, constants, find_words, mix, pieces, text_bytes

BUCKETS = 1 << 18
FIT_DOCUMENTS = 12_000
UPDATES = 48_000
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
_REPEATED = np.uint64(0x5EA7)
_PAIR = constants(7, 2)


def sparse_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text the buckets of its n-grams and their values, scaled to length 1; bucket 0 is always 1."""
    words = find_words(text_bytes(texts), kinds=WORDS_AND_SYMBOLS)
    for low, high in zip(words.bounds[:-1], words.bounds[1:]):
        own = words.hashes[low:high]
        tokens = own.copy()
        tokens[1:][own[1:] == own[:-1]] = _REPEATED
        tokens[2:][own[2:] == own[:-2]] = _REPEATED
        pairs = mix(tokens[:-1] * _PAIR[0] + tokens[1:] * _PAIR[1])
        grams = (np.concatenate([tokens, pairs]) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
        buckets, counts = np.unique(grams, return_counts=True)
        values = np.log1p(counts)
        yield np.append(buckets, 0), np.append(values / max(1e-9, np.sqrt((values ** 2).sum())), 1.0)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, float]], updates: int = UPDATES) -> np.ndarray:
    """Weights after about ``updates`` FTRL-proximal updates (McMahan et al., 2013), row after row, over and over."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(-(-updates // len(rows))):
        for buckets, values, label in rows:
            w = weights(buckets)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            squares = gradient ** 2
            z[buckets] += gradient - (np.sqrt(n[buckets] + squares) - np.sqrt(n[buckets])) / ALPHA * w
            n[buckets] += squares
    return weights(slice(None))


def fit_quality(documents: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS) -> np.ndarray:
    """Weights learned from about ``most`` documents with a ``label`` of 0 or 1; all 0 without labels."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for piece in pieces(batches):
            keys = piece.column("key").to_pylist()
            rows += zip(keys, sparse_features(piece.column("text")), piece.column("label").to_pylist())
        rows.sort(key=lambda r: r[0])
        if rows:
            w = follow_the_leader([(*features, float(label)) for _, features, label in rows])
            used = np.flatnonzero(w)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(w[used])], names=["bucket", "weight"])

    sample = labelled_texts(documents, labels, most).select(
        F.xxhash64("doc_id", "text").alias("key"), "text", F.col("label").cast("int").alias("label"))
    learned = sample.repartition(1).mapInArrow(train, "bucket long, weight double").toArrow()
    weights = np.zeros(BUCKETS)
    weights[learned["bucket"].to_numpy()] = learned["weight"].to_numpy()
    return weights


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Columns ``doc_id`` and ``score`` (0 to 1, higher for better text) for every document.

    Null and empty texts get the score of the constant alone. Rows that repeat an id are scored each.
    """
    schema = StructType([StructField("doc_id", documents.schema["doc_id"].dataType), StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            sums = np.array([weights[b] @ v for b, v in sparse_features(piece.column("text"))])
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(sums, -500, 500))))], names=schema.names)

    return documents.select("doc_id", "text").mapInArrow(run, schema)
