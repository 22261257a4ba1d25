"""Language identification that scores known words first and backs off to character n-grams.

Words are the longest runs of letters of any script, in lower case, in training and in scoring alike.
A word known from training adds its log frequency in each language. An unseen word is read from left
to right: at each of its characters the longest known n-gram that starts there (five characters down
to one) gives the log frequencies, and the word adds their mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from postlake.llm.samples import bounded_sample
from postlake.llm.wordstream import find_words, pieces, text_bytes

UNDETERMINED = "und"
FIT_DOCUMENTS = 6_000
LONGEST_GRAM = 5
PIECE_BYTES = 1 << 18  # of text at once: a worker's arrays take many times that
KEPT_WORDS = 150_000  # scores of unseen words that a task remembers
_LETTERS = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)], np.uint8)


@dataclass
class LanguageModel:
    """Rows of ``levels`` (log frequencies per language) of words and n-grams (``_`` bounds a word)."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    levels: np.ndarray

    def score_words(self, words: list[str]) -> np.ndarray:
        """One row per word; a word without any known n-gram gives zeros."""
        rows, ends = [], []
        for word in words:
            if word in self.words:
                rows.append(self.words[word])
            else:
                padded = f"_{word}_"
                for start in range(len(padded)):
                    for end in range(min(start + LONGEST_GRAM, len(padded)), start, -1):
                        if (gram := self.grams.get(padded[start:end])) is not None:
                            rows.append(gram)
                            break
            ends.append(len(rows))
        sums = np.zeros((len(rows) + 1, len(self.languages)))
        np.cumsum(self.levels[rows], axis=0, out=sums[1:])
        bounds = np.array([0, *ends])
        return np.diff(sums[bounds], axis=0) / np.maximum(np.diff(bounds), 1)[:, None]


def _log_frequencies(counts: DataFrame, term: str, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """All terms, and the log frequency of each in each language less their mean."""
    found = counts.groupBy(term).pivot("lang", languages).agg(F.sum("n")).toArrow()
    table = np.column_stack([pc.fill_null(found.column(1 + i), 0).to_numpy() for i in range(len(languages))]).astype(float)
    logs = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table)))
    return found.column(0).to_pylist(), logs - logs.mean(axis=1, keepdims=True)


def fit_languages(labelled: DataFrame, most: int = FIT_DOCUMENTS) -> LanguageModel:
    """Learn from about ``most`` rows with ``doc_id``, ``text`` and ``lang``; null languages are ignored.

    The model keeps every word and n-gram of those rows, so their number bounds its size.
    """
    rows = bounded_sample(labelled.where("lang is not null and text is not null"), "doc_id", most)
    words = (rows.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
             .where("word <> ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))).cache()
    try:
        languages = sorted(r[0] for r in words.select("lang").distinct().collect())
        padded = F.concat(F.lit("_"), F.col("word"), F.lit("_"))
        sizes = F.sequence(F.lit(1), F.lit(LONGEST_GRAM))
        grams = F.flatten(F.transform(sizes, lambda k: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(padded) - k + 1, F.lit(1))), lambda i: F.substring(padded, i, k))))
        counted = words.select("lang", "n", F.explode(grams).alias("gram"))
        if not languages:
            return LanguageModel([], {}, {}, np.zeros((0, 0)))
        known, of_words = _log_frequencies(words, "word", languages)
        short, of_grams = _log_frequencies(counted, "gram", languages)
        return LanguageModel(languages, {w: i for i, w in enumerate(known)},
                             {g: i + len(known) for i, g in enumerate(short)}, np.concatenate([of_words, of_grams]))
    finally:
        words.unpersist()


def _letter_runs(word: str) -> list[str]:
    return [word] if word.isalpha() else "".join(c if c.isalpha() else " " for c in word).split()


def _judged(documents: DataFrame, model: LanguageModel, carried: list[str]) -> DataFrame:
    """The columns ``carried`` of every document, with ``lang_pred`` and ``score``."""
    read = ["text", *(c for c in carried if c != "text")]
    passed = read if "text" in carried else read[1:]
    schema = StructType([*(documents.schema[c] for c in passed),
                         StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for piece in pieces(batches, most=PIECE_BYTES):
            texts = text_bytes(pc.utf8_lower(piece.column("text")))
            words = find_words(texts, kinds=_LETTERS)
            names, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
            if len(seen) > KEPT_WORDS:
                seen.clear()
            new = [(name, at) for name, at in zip(names.tolist(), first.tolist()) if name not in seen]
            spelled = [texts.data[words.starts[at]:words.ends[at]].tobytes().decode() for _, at in new]
            # Runs of ASCII letters and other characters can hold quotes or dashes: cut there too.
            runs = [_letter_runs(w) for w in spelled]
            count = np.array([len(r) for r in runs], int)
            sums = np.zeros((count.sum() + 1, len(model.languages)))
            np.cumsum(model.score_words([w for r in runs for w in r]), axis=0, out=sums[1:])
            ends = np.cumsum(count)
            levels = np.column_stack([sums[ends] - sums[ends - count], count])
            seen.update((name, level) for (name, _), level in zip(new, levels))
            table = np.array([seen[name] for name in names.tolist()]).reshape(-1, levels.shape[1])
            sums = np.zeros((len(words.hashes) + 1, len(model.languages) + 1))
            np.cumsum(table[place], axis=0, out=sums[1:])
            totals = sums[words.bounds[1:]] - sums[words.bounds[:-1]]
            count = np.rint(totals[:, -1])
            level = totals[:, :-1] / np.sqrt(np.maximum(count, 1))[:, None]
            if level.shape[1]:
                share = np.exp(level - level.max(axis=1, keepdims=True))
                best, score = level.argmax(axis=1), 1 / share.sum(axis=1)
            else:
                count = np.zeros(len(level))
            judged = [(model.languages[best[i]], score[i]) if n else (UNDETERMINED, 0.0) for i, n in enumerate(count)]
            yield pa.RecordBatch.from_arrays(
                [*piece.columns[-len(passed):], pa.array([x for x, _ in judged], pa.string()),
                 pa.array([float(x) for _, x in judged], pa.float64())], names=schema.names)

    return documents.select(*read).mapInArrow(run, schema)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Columns ``doc_id``, ``lang_pred`` and ``score`` for every document.

    ``score`` is the share of the language's likelihood among all, per root of the number of words.
    A null text, one without letters, or any text when nothing was learned gives ``und`` and 0.
    Ties go to the first language in order. Rows that repeat an id are judged each.
    """
    return _judged(documents, model, ["doc_id"])


def label_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language can be told, with ``lang`` set to that language.

    Rows are judged and dropped where they are read, whatever their ids; all other columns stay as
    they are. See ``identify_languages`` for texts without a language.
    """
    others = [c for c in documents.columns if c != "lang"]
    plain = documents.select(*(F.col(f"`{c}`").alias("text" if c == "text" else f"column_{i}") for i, c in enumerate(others)))
    judged = _judged(plain, model, plain.columns).where(F.col("lang_pred") != UNDETERMINED)
    named = {c: judged[p].alias(c) for c, p in zip(others, plain.columns)} | {"lang": judged["lang_pred"].alias("lang")}
    return judged.select(*(named[c] for c in documents.columns))
