"""Spelling variants: each rare word with the common word it is one character away from.

Words are arranged in a trie by how often they hold the letters of one group after another. One edit
adds at most one letter to one group and takes at most one from another, so a depth-first search
with a budget of one surplus and one deficit letter reaches every word one edit away, and the
words at the leaves are then compared letter by letter. Words that are looked for form a trie of
their own, so those with equal counts descend together. The first levels of the trie are the shards
that Spark deals out; each word is looked for in the shards that its budget reaches.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.intermediate import written

RUN = re.compile(r"[A-Za-zÀ-ÿ]+")
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A form is at least this many times as frequent as its variant.
TIMES = 5
MERGE_WORDS = 200_000

#: Letters counted together, the most telling first; all others form a last group.
LETTER_GROUPS = ("e", "a", "n", "t", "i", "o", "s", "r", "h", "d", "l", "u", "cm", "gb", "pfw")
GROUP_OF = {letter: i for i, group in enumerate(LETTER_GROUPS) for letter in group}
#: Words that one shard should hold on average, and the shards that one more level makes of one.
SHARD_WORDS, BRANCHES = 30_000, 3
#: Words in one trie at most.
TRIE_WORDS = 60_000
#: An edit leaves this many letters of a word alike at its beginning or at its end.
HALF = LEAST_LETTERS // 2


def _as_batch(words: Counter[str]) -> pa.RecordBatch:
    kept = {w: n for w, n in words.items() if len(w) >= LEAST_LETTERS}
    return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0):
            # On bytes, lower() changes ASCII letters alone.
            words.update(RUN.findall((text.as_py() or "").encode().lower().decode()))
            if len(words) > MERGE_WORDS:
                yield _as_batch(words)
                words.clear()
    yield _as_batch(words)


def letter_counts(word: str) -> list[int]:
    """How often ``word`` holds the letters of each group, and other letters."""
    counts = [0] * (len(LETTER_GROUPS) + 1)
    for letter in word:
        counts[GROUP_OF.get(letter, -1)] += 1
    return counts


def reachable(counts: list[int]) -> Iterator[tuple[int, ...]]:
    """``counts`` with at most one letter more in one place and at most one less in another."""
    places = range(len(counts))
    for more in (None, *places):
        for less in (None, *(i for i in places if counts[i])):
            if more is None or more != less:
                yield tuple(c + (i == more) - (i == less) for i, c in enumerate(counts))


def _routes(levels: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each word once as a word of its own shard, and as a search of every shard within the budget."""
    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, shards, searches = [], [], []
            for row, word in enumerate(batch.column("word").to_pylist()):
                top = letter_counts(word)[:levels]
                keys = [bytes(min(c, 255) for c in top), *(bytes(min(c, 255) for c in near) for near in reachable(top))]
                rows += [row] * len(keys)
                shards += keys
                searches += [False] + [True] * (len(keys) - 1)
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(shards, pa.binary()), pa.array(searches, pa.bool_())],
                                             names=["word", "n", "shard", "search"])
    return routed


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) < len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return len(a) - len(b) < 2 and a != b and a[same + 1:] == b[same + (len(a) == len(b)):]


def planted(words: Iterable[tuple[str, int]]) -> dict:
    """A trie of ``words`` by letter counts, with lists of words and occurrences as leaves."""
    trie: dict = {}
    for word, n in words:
        node, (*inner, last) = trie, letter_counts(word)
        for count in inner:
            node = node.setdefault(count, {})
        node.setdefault(last, []).append((word[:HALF], word[-HALF:], word, n))
    return trie


def near_pairs(searches: dict, words: dict) -> Iterator[tuple[str, str, int]]:
    """Every word of trie ``searches`` with each word of trie ``words`` one edit away, and its occurrences."""
    stack = [(searches, words, 0, 1, 1)]
    while stack:
        wanted, known, level, surplus, deficit = stack.pop()
        if level > len(LETTER_GROUPS):
            for head, tail, word, _ in wanted:
                yield from ((word, other, n) for start, end, other, n in known
                            if (start == head or end == tail) and one_edit_apart(word, other))
            continue
        for count, below in wanted.items():
            if count in known:
                stack.append((below, known[count], level + 1, surplus, deficit))
            if surplus and count + 1 in known:
                stack.append((below, known[count + 1], level + 1, 0, deficit))
            if deficit and count - 1 in known:
                stack.append((below, known[count - 1], level + 1, surplus, 0))


def _searches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by shard and block, its words before those looked for."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "block", "search", "word", "n"))))
    place, words = None, {}
    for (*at, search), group in groupby(rows, key=itemgetter(0, 1, 2)):
        pairs = (row[3:] for row in group)
        if not search:
            place, words = at, planted(pairs)
        while search and at == place and (some := list(islice(pairs, TRIE_WORDS))):
            best: dict[str, tuple[int, int, str]] = {}
            for word, other, n in near_pairs(planted(some), words):
                seen, most, form = best.get(word, (0, 0, ""))
                best[word] = (seen + 1, n, other) if (-n, other) < (-most, form) else (seen + 1, most, form)
            columns = [best, *zip(*best.values())] if best else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                                             names=["word", "n_near", "form_n", "form"])


def near_word_summary(words: DataFrame) -> DataFrame:
    """For each of ``words`` with a near one: ``word``, ``n_near`` and the most frequent, ``form`` with ``form_n``.

    ``words`` has distinct ``word`` and ``n``, and is read several times.
    """
    levels = min(len(LETTER_GROUPS), max(1, math.ceil(math.log(max(1, words.count()) / SHARD_WORDS, BRANCHES))))
    routed = written(words.mapInArrow(_routes(levels), "word string, n long, shard binary, search boolean"), "routes")
    shards = routed.where("not search").groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / TRIE_WORDS).cast("int").alias("blocks"))
    own = F.array(F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    dealt = routed.join(shards, "shard").select("shard", "search", "word", "n", F.explode(
        F.when(F.col("search"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(own)).alias("block"))
    answers = dealt.repartition("shard", "block").sortWithinPartitions("shard", "block", "search").mapInArrow(
        _searches, "word string, n_near long, form_n long, form string")
    return answers.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.order")).alias("form_n"))


def _rooted(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for each word with a form.

    A form is far more frequent than its variant, so chains are short and have no circle; each round
    doubles the steps taken.
    """
    roots, moved = written(forms.select("word", F.col("form").alias("root")), "roots"), 1
    while moved:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = written(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots, moved = longer.select("word", "root"), longer.where("moved").count()
    return roots


def spelling_variants(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Every frequent word of the documents with the form that it is a variant of.

    Words are runs of Latin letters, only A-Z lower-cased, of at least ``LEAST_LETTERS`` letters and
    ``LEAST_COUNT`` occurrences ``n``. Two words are near if one inserted, deleted or replaced letter
    turns one into the other. ``form`` is the most frequent near word (ties: the first in code-point
    order) if it is ``TIMES`` times as frequent, else null, and ``form_n`` its occurrences; ``root``
    is the end of the chain of forms, or the word itself; ``n_near`` counts near words.

    Null and empty texts hold no words, repeated rows each count, other columns are not read, and an
    empty table gives no rows.
    """
    runs = documents.select(F.col(text_column).alias("text")).mapInArrow(_runs, "word string, n long")
    words = written(runs.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT), "words")
    near = words.join(near_word_summary(words), "word", "left")
    is_form = F.col("form_n") >= TIMES * F.col("n")
    formed = written(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                 F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")), "forms")
    return formed.join(_rooted(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
