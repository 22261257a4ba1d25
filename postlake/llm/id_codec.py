"""Lossless coding of token ids: adaptive context mixing drives a range coder.

Ids are coded in blocks, each on its own, from the same first state and with a checksum. Three
predictions compete for an id: the one that last followed the same two ids (order 2), the one that
last followed the same single id (order 1), and the frequencies of all ids (order 0). Two experts
state how likely each of the three is to be right: one looks at which were right for the last two ids, the
other at the last id itself. Their statements are mixed by weights that follow the better expert.

The frequencies, and each id's most common follower, are counted over all ids of a call and stored
once before the blocks, so that short blocks start well informed. All blocks of a call advance
together, one id of each at a time, so the work is done on arrays; everything is integer arithmetic.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2_048
MOST_ID = (1 << 17) - 2
_SLOTS = 1 << 12
_LAST_IDS = 1 << 8  # groups of last ids that the second expert tells apart
_CASE_BITS, _ID_BITS, _WEIGHT_BITS = 12, 18, 10
_CASES, _WEIGHTS = 1 << _CASE_BITS, 1 << _WEIGHT_BITS
_SHARE_BITS = np.uint64(_CASE_BITS + _ID_BITS)
_DIGIT = np.uint64(32)
_LEAST = 8  # share of the least likely case
_HEAD = np.dtype([("bytes", "<u4"), ("crc32", "<u4")])

#: Where the shares of order 2 and order 1 end: at first, and (by column) after the case just seen.
_FIRST_ENDS = np.array([_CASES // 16, _CASES // 5], np.int64)
_SEEN_ENDS = np.array([[_CASES - 2 * _LEAST, _CASES - _LEAST], [_LEAST, _CASES - _LEAST], [_LEAST, 2 * _LEAST]], np.int64).T.copy()


class _Frequencies:
    """Order 0: the ids of a call by falling frequency (their places are symbols), and their shares."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, followers: np.ndarray):
        self.ids, self.followers = ids.astype(np.int64), followers.astype(np.int64)
        spare = (1 << _ID_BITS) - len(ids)
        self.share = 1 + counts.astype(np.int64) * spare // max(1, int(counts.sum(dtype=np.int64)))
        self.share[0] += (1 << _ID_BITS) - self.share.sum()
        self.start = np.cumsum(self.share) - self.share
        self.counts = counts

    @staticmethod
    def of(ids: np.ndarray) -> tuple[_Frequencies, np.ndarray]:
        """The frequencies of ``ids``, and their symbols."""
        distinct, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        symbols = rank[place]
        pairs, times = np.unique(symbols[:-1] * len(order) + symbols[1:], return_counts=True)
        rising = pairs[np.argsort(times, kind="stable")]
        followers = np.zeros(len(order), np.int64)
        followers[rising // len(order)] = rising % len(order)
        return _Frequencies(distinct[order], counts[order], followers), symbols

    def to_bytes(self) -> bytes:
        return zlib.compress(np.concatenate([self.ids, self.counts, self.followers]).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())

    @staticmethod
    def from_bytes(coded: bytes) -> _Frequencies:
        planes = np.frombuffer(zlib.decompress(coded), np.uint8).reshape(4, -1)
        return _Frequencies(*np.ascontiguousarray(planes.T).view("<u4").reshape(3, -1))


class _Model:
    """What every block has seen so far."""

    def __init__(self, blocks: int, frequencies: _Frequencies):
        first = np.zeros(_SLOTS, np.int64)
        common = frequencies.followers[:_SLOTS]
        first[:len(common)] = common
        self.after_one = np.tile(first, blocks)
        self.after_two = np.full(blocks * _SLOTS, -1, np.int64)
        self.first_slot = np.arange(blocks) * _SLOTS
        self.slot_one = self.slot_two = self.first_slot
        self.last = np.zeros(blocks, np.int64)
        # Each expert's ends of the first two shares, for all its contexts of all blocks.
        self.by_outcomes = np.repeat(_FIRST_ENDS[:, None], blocks * 9, axis=1)
        self.by_last = np.repeat(_FIRST_ENDS[:, None], blocks * _LAST_IDS, axis=1)
        self.first_row, self.first_last = np.arange(blocks) * 9, np.arange(blocks) * _LAST_IDS
        self.row, self.last_row = self.first_row, self.first_last
        self.outcome = np.zeros(blocks, np.int64)
        self.weight = np.full(blocks, _WEIGHTS // 2, np.int64)
        self.each = np.arange(blocks)
        # Bounds of the three cases' shares: as each expert states them, and mixed.
        self.one, self.other, self.mixed = np.zeros((3, 4, blocks), np.int64)
        self.one[3] = self.other[3] = self.mixed[3] = _CASES

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each block: the symbols of order 2 and 1, and the bounds of the three cases' shares."""
        one, other = self.one[1:3], self.other[1:3]
        for k in (0, 1):
            self.by_outcomes[k].take(self.row, out=one[k], mode="clip")
            self.by_last[k].take(self.last_row, out=other[k], mode="clip")
        self.mixed[1:3] = other + (((one - other) * self.weight) >> _WEIGHT_BITS)
        return self.after_two.take(self.slot_two), self.after_one.take(self.slot_one), self.mixed

    def chosen(self, bounds: np.ndarray, case: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each block's share of ``case``."""
        at = case * len(self.each) + self.each
        start = bounds.take(at)
        return start, bounds.take(at + len(self.each)) - start

    def learn(self, case: np.ndarray, symbols: np.ndarray) -> None:
        one = self.weight * self.chosen(self.one, case)[1]
        other = (_WEIGHTS - self.weight) * self.chosen(self.other, case)[1]
        self.weight += ((one << _WEIGHT_BITS) // (one + other) - self.weight) >> 4
        self.weight = np.minimum(np.maximum(self.weight, 16), _WEIGHTS - 16)
        for k in (0, 1):
            seen = _SEEN_ENDS[k].take(case)
            self.by_outcomes[k][self.row] = self.one[1 + k] + ((seen - self.one[1 + k]) >> 5)
            self.by_last[k][self.last_row] = self.other[1 + k] + ((seen - self.other[1 + k]) >> 4)
        self.row = self.first_row + 3 * self.outcome + case
        self.last_row = self.first_last + (symbols & (_LAST_IDS - 1))
        self.outcome = case
        self.after_two[self.slot_two] = symbols
        self.after_one[self.slot_one] = symbols
        self.slot_one = self.first_slot + (symbols & (_SLOTS - 1))
        self.slot_two = self.first_slot + (((symbols * 40503 + self.last * 9973) >> 3) & (_SLOTS - 1))
        self.last = symbols


def encode_ids(ids: np.ndarray) -> bytes:
    """``ids`` (0 to 131,070) as frequencies and a run of blocks of at most 2,048 ids."""
    if not len(ids):
        return b""
    if ids.min() < 0 or ids.max() > MOST_ID:
        raise ValueError(f"ids must lie between 0 and {MOST_ID:,}")
    frequencies, symbols = _Frequencies.of(ids)
    blocks = -(-len(ids) // BLOCK_IDS)
    steps = -(-len(ids) // blocks)
    columns = np.zeros(blocks * steps, np.int64)  # zeros fill the last block
    columns[:len(ids)] = symbols
    columns = np.ascontiguousarray(columns.reshape(blocks, steps).T)
    model = _Model(blocks, frequencies)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    digits, at = np.zeros((blocks, steps + 2), np.uint64), np.zeros(blocks, np.int64)

    for now in columns:
        second, first, bounds = model.predict()
        case = np.where(now == second, 0, np.where(now == first, 1, 2))
        start, share = model.chosen(bounds, case)
        plain = case == 2
        begin = (start << _ID_BITS) + np.where(plain, share * frequencies.start.take(now), 0)
        share *= np.where(plain, frequencies.share.take(now), 1 << _ID_BITS)
        unit = width >> _SHARE_BITS
        before = low
        low = low + unit * begin.astype(np.uint64)
        width = unit * share.astype(np.uint64)
        carried = np.flatnonzero(low < before)
        digits[carried, at[carried] - 1] += np.uint64(1)
        settled = np.flatnonzero(width >> _DIGIT == 0)
        digits[settled, at[settled]] = low[settled] >> _DIGIT
        at[settled] += 1
        low[settled] <<= _DIGIT
        width[settled] <<= _DIGIT
        model.learn(case, now)
    digits[model.each, at] = low >> _DIGIT
    digits[model.each, at + 1] = low & np.uint64(2**32 - 1)
    while (carries := digits >> _DIGIT).any():
        digits &= np.uint64(2**32 - 1)
        digits[:, :-1] += carries[:, 1:]
    coded = [frequencies.to_bytes(), *(block[:size].tobytes() for block, size in zip(digits.astype("<u4"), at + 2))]
    heads = np.array([(len(c), zlib.crc32(c)) for c in coded], _HEAD)
    return np.array([len(ids), blocks], "<u4").tobytes() + heads.tobytes() + b"".join(coded)


def decode_ids(coded: bytes) -> np.ndarray:
    """The ids that ``encode_ids`` was given; ValueError if a checksum does not agree."""
    if not coded:
        return np.zeros(0, np.int64)
    total, blocks = np.frombuffer(coded, "<u4", 2).tolist()
    heads = np.frombuffer(coded, _HEAD, blocks + 1, 8)
    ends = 8 + heads.nbytes + np.cumsum(heads["bytes"], dtype=np.int64)
    parts = [coded[end - size:end] for end, size in zip(ends.tolist(), heads["bytes"].tolist())]
    for part, (size, checksum) in enumerate(heads.tolist()):
        if len(parts[part]) != size or zlib.crc32(parts[part]) != checksum:
            raise ValueError(f"block {part - 1} is damaged" if part else "the frequencies are damaged")
    frequencies = _Frequencies.from_bytes(parts[0])
    symbol_at = np.repeat(np.arange(len(frequencies.ids)), frequencies.share)
    digits = np.zeros((blocks, int(heads["bytes"][1:].max()) // 4 + 1), np.uint64)
    for block, part in enumerate(parts[1:]):
        digits[block, :len(part) // 4] = np.frombuffer(part, "<u4")
    model = _Model(blocks, frequencies)
    above_low, width = (digits[:, 0] << _DIGIT) | digits[:, 1], np.full(blocks, 2**64 - 1, np.uint64)
    at = np.full(blocks, 2)
    symbols = np.zeros((-(-total // blocks), blocks), np.int64)

    for step in range(len(symbols)):
        second, first, bounds = model.predict()
        unit = width >> _SHARE_BITS
        value = (above_low // unit).astype(np.int64)
        case = (value >= bounds[1] << _ID_BITS).astype(np.int64) + (value >= bounds[2] << _ID_BITS)
        start, share = model.chosen(bounds, case)
        plain = case == 2
        drawn = symbol_at.take(np.where(plain, (value - (start << _ID_BITS)) // share, 0))
        now = np.where(plain, drawn, np.where(case == 0, second, first))
        begin = (start << _ID_BITS) + np.where(plain, share * frequencies.start.take(now), 0)
        share *= np.where(plain, frequencies.share.take(now), 1 << _ID_BITS)
        above_low -= unit * begin.astype(np.uint64)
        width = unit * share.astype(np.uint64)
        settled = np.flatnonzero(width >> _DIGIT == 0)
        above_low[settled] = (above_low[settled] << _DIGIT) | digits[settled, at[settled]]
        at[settled] += 1
        width[settled] <<= _DIGIT
        symbols[step] = now
        model.learn(case, now)
    return frequencies.ids[symbols.T.ravel()[:total]]
