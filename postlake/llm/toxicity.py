"""Toxicity by a weighted lexicon that one Aho-Corasick pass matches on folded text.

Folding lower-cases letters, turns look-alike letters of other alphabets and digits written for
letters into the letters they stand for, and every other character into a space. Lexicon terms are
words and beginnings of words, learned with their log odds from labelled documents. A term inside an
exception phrase does not count. The sum of weights is normalised by the text's length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from postlake.llm.samples import labelled_texts
from postlake.llm.wordstream import pieces

FIT_DOCUMENTS = 12_000
MOST_TERMS = 5_000
LEAST_DOCUMENTS = 4
LEAST_WEIGHT = 2.5
PREFIX = range(4, 11)

#: Cyrillic and Greek letters that look like Latin ones, and digits and signs written for letters.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁткмһνοαικτυ", "aeopcyxijsdtkmhvoaiktu")) | dict(zip("013457@$", "oieastas"))
#: Harmless phrases that hold a word of the kind that lexicons list.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "class clown", "clown fish", "pond scum")


class _Folding(dict):
    def __missing__(self, code: int) -> str:
        low = chr(code).lower()
        self[code] = folded = "".join(LOOK_ALIKES.get(c, c if c.isalpha() else " ") for c in low)
        return folded


_FOLDING = _Folding()


def fold(text: str) -> str:
    """``text`` with look-alikes resolved and a space around each word."""
    return f" {text.translate(_FOLDING)} "


@dataclass
class ToxicityModel:
    """Term weights, and the logistic curve from normalised weight to probability."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = -2.0
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def density(self, text: str | None) -> float:
        """Log of one plus the terms' weight per root of the thousands of characters of ``text``."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._automaton.add_word(term, (len(term), weight))
            for phrase in self.exceptions:
                self._automaton.add_word(fold(phrase), (len(fold(phrase)), None))
            self._automaton.make_automaton()
        if not text or not len(self._automaton):
            return 0.0
        found: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (size, weight) in self._automaton.iter(fold(text)):
            start = end - size + 1
            if weight is None:
                excused.append((start, end))
            else:
                found[start] = max(weight, found.get(start, 0.0))
        covered = {at for start, end in excused for at in range(start, end)}
        total = sum(w for at, w in found.items() if at not in covered)
        return float(np.log1p(total / max(1.0, len(text) / 1000) ** 0.5))

    def score(self, density: float | np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.asarray(density) + self.offset, -30, 30)))


def candidate_terms(text: str) -> set[str]:
    """Each word of folded ``text``, and its beginnings of four to ten letters."""
    words = set(fold(text).split())
    return {f" {w} " for w in words} | {f" {w[:k]}" for w in words for k in PREFIX if k <= len(w)}


def _lexicon(counts: list, toxic: int, clean: int) -> dict[str, float]:
    """Log odds of terms; a longer term stays only where it says clearly more than its beginnings."""
    weights: dict[str, float] = {}
    for term, bad, good in sorted(counts, key=lambda r: (len(r[0]), r[0])):
        weight = float(np.log((bad + 0.5) / (toxic + 1)) - np.log((good + 0.5) / (clean + 1)))
        shorter = max((weights.get(term[:k], 0.0) for k in range(5, len(term))), default=0.0)
        if weight >= LEAST_WEIGHT and weight > shorter + 0.7:
            weights[term] = weight
    return weights


def _logistic_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-dimensional logistic regression, by damped Newton steps with a weak prior."""
    rows, at = np.column_stack([x, np.ones(len(x))]), np.zeros(2)

    def loss(at: np.ndarray) -> float:
        return float(np.logaddexp(0, np.where(y > 0, -1, 1) * (rows @ at)).sum() + 0.05 * at @ at)

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        step = np.linalg.solve(rows.T * (p * (1 - p)) @ rows + 0.1 * np.eye(2), rows.T @ (p - y) + 0.1 * at)
        while loss(at - step) > loss(at) and np.abs(step).max() > 1e-9:
            step /= 2
        at = at - step
    return float(at[0]), float(at[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS,
                 exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn from about ``most`` documents with a ``label`` of 0 or 1; without labels nothing is toxic."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            bad, good = Counter(), Counter()
            for text, label in zip(piece.column("text").to_pylist(), piece.column("label").to_pylist()):
                (bad if label else good).update(candidate_terms(text or ""))
            terms = sorted(bad.keys() | good.keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), pa.array([bad[t] for t in terms], pa.int64()),
                 pa.array([good[t] for t in terms], pa.int64())], names=["term", "bad", "good"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([model.density(t) for t in piece.column("text").to_pylist()], pa.float64()),
                 piece.column("label")], names=["density", "label"])

    sample = labelled_texts(documents, labels, most).select("text", F.col("label").cast("int").alias("label"))
    sizes = dict(sample.groupBy("label").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = (sample.mapInArrow(count, "term string, bad long, good long").groupBy("term")
              .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
              .where((F.col("bad") >= LEAST_DOCUMENTS)
                     & (F.col("bad") * (clean + 1) > (F.col("good") + 0.5) * (toxic + 1) * float(np.exp(LEAST_WEIGHT) * 0.9)))
              .orderBy(F.desc("bad"), "term").limit(MOST_TERMS).collect())
    model = ToxicityModel(_lexicon(counts, toxic, clean), exceptions)
    if model.weights:
        points = sample.mapInArrow(measure, "density double, label int").collect()
        model.slope, model.offset = _logistic_curve(*np.array(points, float).T)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Columns ``doc_id`` and ``score`` (0 to 1, higher for more toxic) for every document.

    Null and empty texts hold no term. Rows that repeat an id are scored each.
    """
    schema = StructType([StructField("doc_id", documents.schema["doc_id"].dataType), StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            densities = np.array([model.density(t) for t in piece.column("text").to_pylist()], float)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(model.score(densities))], names=schema.names)

    return documents.select("doc_id", "text").mapInArrow(run, schema)
