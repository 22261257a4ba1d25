"""Passages of benchmark items in documents, found by embedding and confirmed by edit distance.

The CGK random walk (Chakraborty, Goldenberg and Koucky, 2016) reads a sequence of words and, after
each step, moves on or stays by a random bit that the step and the word decide. Sequences a few
edits apart soon walk in step again, so their outputs agree in most places. Some random places of
the output, hashed, therefore make a locality-sensitive key for edit distance. Keys of the items,
taken from several starting words and with several random walks, are looked up at every word of
every text; the walk covers a window as long as the rest of the item. Each hit is then aligned with
the whole item, and counts only within the allowed number of word edits. Items too short for a walk
are looked up as whole word sequences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from postlake.llm.intermediate import written
from postlake.llm.wordstream import ALPHANUMERIC, characters_before, constants, find_words, mix, pieces, text_bytes

LEAST_WORDS = 8  # shorter items are matched word for word
BLOCK_ITEMS = 20_000
STARTS = 6  # words of an item from which a walk begins
WALKS = 5  # random walks from each of them
SAMPLES = 3  # places compared besides the first word
WINDOWS = (8, 16, 32)  # steps of a walk: the largest that fits the rest of the item
_FLAGS = 1 << 20

_WALK_SEEDS = constants(5, WALKS)
_PLACE_FACTORS = constants(6, SAMPLES + 1)
_WORD_FACTORS = constants(7, LEAST_WORDS)
_PLACES = {size: np.sort(np.random.default_rng(size).permuted(
    np.tile(np.arange(1, size), (WALKS, 1)), axis=1)[:, :SAMPLES], axis=1) for size in WINDOWS}


def walk_keys(words: np.ndarray, starts: np.ndarray, size: int, walk: int, moves: np.ndarray) -> np.ndarray:
    """Keys of the random walk number ``walk`` over ``size`` steps from each of ``starts``.

    ``moves`` holds the walk's random bits of every word (see ``walk_moves``). Every start needs
    ``size`` words to its right: the walk moves at most one word a step.
    """
    at = starts.copy()
    keys = words[at] * _PLACE_FACTORS[0]
    sampled = {int(step): k + 1 for k, step in enumerate(_PLACES[size][walk])}
    for step in range(max(sampled) + 1):
        if step in sampled:
            keys += words[at] * _PLACE_FACTORS[sampled[step]]
        at += (moves[at] >> np.uint64(step)).astype(np.int64) & 1
    return mix(keys + np.uint64(walk))


def walk_moves(words: np.ndarray, walk: int) -> np.ndarray:
    """64 random bits per word: bit ``t`` tells whether the walk moves on at step ``t``."""
    return mix(words ^ _WALK_SEEDS[walk])


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits that turn ``item`` into a run of ``text``, and that run's start and end."""

    def least(item: np.ndarray, text: np.ndarray, free_start: bool) -> tuple[int, int]:
        places = np.arange(len(text) + 1)
        row = np.zeros_like(places) if free_start else places
        for n, word in enumerate(item, 1):
            new = np.concatenate([[n], np.minimum(row[:-1] + (text != word), row[1:] + 1)])
            row = np.minimum.accumulate(new - places) + places
        return int(row.min()), int(row.argmin())

    edits, end = least(item, text, True)
    return edits, end - least(item[::-1], text[:end][::-1], False)[1], end


def sequence_keys(words: np.ndarray, size: int) -> np.ndarray:
    """A key of every run of ``size`` words."""
    runs = max(0, len(words) - size + 1)
    return mix(sum((words[k:k + runs] * _WORD_FACTORS[k] for k in range(size)), np.zeros(runs, np.uint64)))


class ItemIndex:
    """Keys of a block of benchmark items; sent to the tasks whole, so a block is bounded."""

    def __init__(self, texts: list[str | None], similarity: float):
        data = text_bytes(pa.array(texts, pa.string()))
        found = find_words(data, fold_case=True, kinds=ALPHANUMERIC)
        self.items = [found.hashes[a:b] for a, b in zip(found.bounds[:-1], found.bounds[1:])]
        self.allowed = [int((1 - similarity) * len(words) + 1e-9) for words in self.items]
        self.keys: dict[tuple[int, int, int], list[tuple[int, int]]] = defaultdict(list)
        self.first = {size: np.zeros(_FLAGS, bool) for size in WINDOWS}
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item, words in enumerate(self.items):
            if len(words) < LEAST_WORDS:
                if len(words):
                    self.short[len(words)][int(sequence_keys(words, len(words))[0])].append(item)
                continue
            lengths = (found.ends - found.starts)[found.bounds[item]:found.bounds[item + 1]]
            # Long words are rare ones, so few places of a text begin with them.
            moves = [walk_moves(words, walk) for walk in range(WALKS)]
            for start in np.argsort(-lengths[:len(words) - WINDOWS[0] + 1], kind="stable")[:STARTS].tolist():
                size = max(s for s in WINDOWS if s <= len(words) - start)
                self.first[size][int(words[start]) % _FLAGS] = True
                for walk in range(WALKS):
                    key = int(walk_keys(words, np.array([start]), size, walk, moves[walk])[0])
                    self.keys[size, walk, key].append((item, start))
        self.sorted = {(size, walk): np.sort(np.array([k for s, w, k in self.keys if (s, w) == (size, walk)], np.uint64))
                       for size in WINDOWS for walk in range(WALKS)}
        self.short = {size: dict(keys) for size, keys in self.short.items()}

    def places(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """(word where an item would start, item) for each key found in ``words``; may repeat."""
        low = (words % np.uint64(_FLAGS)).astype(np.int64)
        begins = {size: np.flatnonzero(self.first[size][low[:max(0, len(words) - size + 1)]]) for size in WINDOWS}
        for walk in range(WALKS):
            moves = walk_moves(words, walk)
            for size, starts in begins.items():
                known = self.sorted[size, walk]
                if not len(known) or not len(starts):
                    continue
                keys = walk_keys(words, starts, size, walk, moves)
                hit = known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
                for at, key in zip(starts[hit].tolist(), keys[hit].tolist()):
                    for item, start in self.keys[size, walk, key]:
                        yield at - start, item

    def short_leaks(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """As ``leaks``, for items too short for a walk: places that hold all their words in order."""
        for size, known in self.short.items():
            keys, free = sequence_keys(words, size), dict.fromkeys((i for items in known.values() for i in items), 0)
            for start in np.flatnonzero(np.isin(keys, np.array(list(known), np.uint64))).tolist():
                text = int(np.searchsorted(bounds, start, side="right")) - 1
                if start + size <= bounds[text + 1]:
                    for item in known[int(keys[start])]:
                        if start >= free[item]:
                            free[item] = start + size
                            yield text, item, start, start + size, 0

    def leaks(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, first word, end word, edits) of each passage within the allowed edits."""
        tried: dict[tuple[int, int], list[int]] = defaultdict(list)
        for begin, item in self.places(words):
            # A start before the text's first word is possible when the passage lost words there.
            text = int(np.searchsorted(bounds, max(begin, 0) + self.allowed[item], side="right")) - 1
            tried[min(text, len(bounds) - 2), item].append(begin)
            if begin < bounds[min(text, len(bounds) - 2)]:
                tried[max(0, text - 1), item].append(begin)
        for (text, item), begins in sorted(tried.items()):
            slack, size = self.allowed[item], len(self.items[item])
            spans, last = [], None
            for begin in sorted(set(begins)):
                if last is not None and begin <= last + slack // 2:
                    continue
                last = begin
                low = max(int(bounds[text]), begin - slack)
                high = min(int(bounds[text + 1]), begin + size + 2 * slack)
                if high - low < size - slack:
                    continue
                known = set(words[low:high].tolist())
                if sum(word not in known for word in self.items[item].tolist()) > slack:
                    continue  # each missing word is an edit
                edits, start, end = align(self.items[item], words[low:high])
                if edits <= slack:
                    spans.append((edits, low + start, low + end))
            taken: list[tuple[int, int]] = []
            for edits, start, end in sorted(spans):
                if all(end <= a or start >= b for a, b in taken):
                    taken.append((start, end))
                    yield text, item, start, end, edits


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Passages of benchmark items in documents, one row per place.

    Columns: ``doc_id``, ``item_id``, ``start`` and ``end`` (code points of the text, end exclusive)
    and ``edits``, the words inserted, deleted or replaced. A passage counts when its edits are at
    most ``1 - similarity`` of the item's words. Words are runs of letters and digits with ASCII
    letters lower-cased, so case, punctuation and line breaks don't hide a passage.

    Items of fewer than eight words count only where all their words stand in order; ordinary text
    can hold the shortest of them by chance. Null and empty texts hold nothing, and items without
    words are in no text. Repeated documents and items are reported each. Items are searched in
    blocks of 20,000 with one pass over the documents each; a block's passages are written before the
    next is read, so the tasks and Spark's driver hold one block at a time.
    """
    docs = documents.select(F.col("doc_id").alias("id"), "text")
    item_type = benchmark.schema["item_id"].dataType
    schema = StructType([StructField("doc_id", docs.schema["id"].dataType), StructField("item_id", item_type),
                         *(StructField(c, LongType()) for c in ("start", "end", "edits"))])

    def search(index: ItemIndex, ids: list) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches):
                texts = text_bytes(piece.column("text"))
                found = find_words(texts, fold_case=True, kinds=ALPHANUMERIC)
                rows = []
                for text, item, start, end, edits in (*index.leaks(found.hashes, found.bounds),
                                                      *index.short_leaks(found.hashes, found.bounds)):
                    low, high = texts.offsets[text], texts.offsets[text + 1]
                    span = [characters_before(texts.data[low:high], x - low)
                            for x in (found.starts[start], found.ends[end - 1])]
                    rows.append((text, ids[item], *span, edits))
                if rows:
                    columns = list(zip(*rows))
                    yield pa.RecordBatch.from_arrays(
                        [piece.column("id").take(pa.array(columns[0])), pa.array(columns[1], item_arrow),
                         *(pa.array(c, pa.int64()) for c in columns[2:])], names=schema.names)

        return docs.mapInArrow(run, schema)

    blocks = max(1, -(-benchmark.count() // BLOCK_ITEMS))
    item_arrow = benchmark.select("item_id").limit(0).toArrow().schema.field(0).type
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = []
    for n in range(blocks):
        items = benchmark.where(block == n).select("item_id", "text").collect()
        found.append(written(search(ItemIndex([r.text for r in items], similarity), [r.item_id for r in items]), "leaks"))
    return reduce(DataFrame.union, found)
