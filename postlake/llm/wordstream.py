"""Words of Arrow text columns as numpy arrays, without making a Python string per word.

Texts are cut at ASCII white space (space and tab to carriage return). A word is identified by a
64-bit hash of its bytes: equal words always agree, and two different words of one comparison
disagree except with a probability of about 2**-64. Hashes do not depend on batch or position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so its powers can be inverted modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Kinds of bytes. A word is a longest run of one kind; kind 0 separates words.
BETWEEN_SPACES = np.ones(256, np.uint8)
BETWEEN_SPACES[[0x20, *range(0x09, 0x0E)]] = 0
#: Letters and digits only. Bytes of non-ASCII characters count as letters.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)], np.uint8)
#: Letters and digits in words of one kind, other visible characters in words of another.
WORDS_AND_SYMBOLS = np.where(BETWEEN_SPACES == 1, 2 - ALPHANUMERIC, 0).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(seed: int, n: int) -> np.ndarray:
    """``n`` fixed odd 64-bit constants."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed * 1_000_003)) | np.uint64(1)


_EXACT_BYTES = constants(1, 256)
_FOLDED_BYTES = _EXACT_BYTES.copy()
_FOLDED_BYTES[ord("A"):ord("Z") + 1] = _EXACT_BYTES[ord("a"):ord("z") + 1]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]))
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


@dataclass
class TextBytes:
    """UTF-8 bytes of a column's texts end to end; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Words of several texts; those of text ``i`` are ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def text_bytes(texts: pa.Array) -> TextBytes:
    """The bytes of ``texts``; a null text counts as an empty one."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return TextBytes(np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64))
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return TextBytes(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def find_words(texts: TextBytes, fold_case: bool = False, kinds: np.ndarray = BETWEEN_SPACES) -> Words:
    """Runs of bytes of one kind; ``fold_case`` treats A-Z as a-z."""
    data, offsets = texts.data, texts.offsets
    n = len(data)
    kind = np.zeros(n + 2, np.uint8)
    kind[1:n + 1] = kinds[data]
    edge = kind[1:] != kind[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge & (kind[1:] != 0))
    ends = np.flatnonzero(edge & (kind[:-1] != 0))
    powers, inverse = _base_powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED_BYTES if fold_case else _EXACT_BYTES)[data] * powers[:n], out=sums[1:])
    return Words(starts, ends, np.searchsorted(starts, offsets), mix((sums[ends] - sums[starts]) * inverse[starts]))


def characters_before(data: np.ndarray, position: int) -> int:
    """Code points in the first ``position`` bytes of UTF-8 ``data``."""
    return int(np.count_nonzero((data[:position] & 0xC0) != 0x80))


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that the texts of a piece hold about ``most`` bytes.

    Rows stay whole: a longer text makes a piece of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(sizes, dtype=np.int64) - sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            if high > low:
                yield batch.slice(low, high - low)


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and the bounds of each text's runs.

    A text with fewer words gives its whole sequence as one run; a text without words gives none.
    """
    count = np.diff(words.bounds)
    n = len(words.hashes)
    place = np.arange(n) - np.repeat(words.bounds[:-1], count)
    left = np.repeat(count, count) - place
    runs = np.zeros(n, np.uint64)
    for k, constant in enumerate(constants(2, width)[:n]):
        runs[:n - k] += np.where(left[:n - k] > k, words.hashes[k:], np.uint64(0)) * constant
    keep = (left >= width) | (place == 0)
    runs = mix(runs + np.minimum(left, width).astype(np.uint64))
    kept = np.concatenate([[0], np.cumsum(keep)])
    return runs[keep], kept[words.bounds]
