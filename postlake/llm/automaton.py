"""One deterministic automaton for several byte patterns, and a vectorised scan with it.

The patterns' syntax trees become one nondeterministic automaton, subset construction makes it
deterministic, and merging equivalent states minimises it. The result is a plain transition array
over classes of bytes that no pattern tells apart.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np

LANE_BYTES = 1_024


class _Nfa:
    """States with epsilon edges and edges on a set of bytes; ``final`` maps a state to its pattern."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.step: list[tuple[frozenset[int], int] | None] = []
        self.final: dict[int, int] = {}
        self.count: dict[int, tuple[int, int]] = {}  # states within a closing repetition: pattern, times so far

    def state(self) -> int:
        self.free.append([])
        self.step.append(None)
        return len(self.free) - 1

    def add_pattern(self, pattern: str, start: int, number: int) -> None:
        tree = list(_parser.parse(pattern))
        if tree[-1][0] is op.MAX_REPEAT:
            (_, (times, _, body)), tree = tree[-1], tree[:-1]
            start = self.add(tree, start, False)
            for n in range(times):
                self.count[start] = number, n
                start = self.add(body, start, False)
        else:
            start = self.add(tree, start, False)
        self.final[start] = number

    def add(self, tree, start: int, fold: bool) -> int:
        """Add a parsed pattern behind ``start``; returns the state after it."""
        for kind, value in tree:
            if kind in (op.LITERAL, op.IN):
                end = self.state()
                self.step[start] = (_bytes_of(kind, value, fold), end)
                start = end
            elif kind is op.SUBPATTERN:
                start = self.add(value[3], start, fold or bool(value[1] & 2))
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    begin = self.state()
                    self.free[start].append(begin)
                    self.free[self.add(branch, begin, fold)].append(end)
                start = end
            elif kind is op.MAX_REPEAT:
                least, most, body = value
                for _ in range(least):
                    start = self.add(body, start, fold)
                if most is op.MAXREPEAT:
                    loop, begin, end = self.state(), self.state(), self.state()
                    self.free[start].append(loop)
                    self.free[loop] += [begin, end]
                    self.free[self.add(body, begin, fold)].append(loop)
                    start = end
                else:
                    end = self.state()
                    for _ in range(most - least):
                        begin = self.state()
                        self.free[start] += [begin, end]
                        start = self.add(body, begin, fold)
                    self.free[start].append(end)
                    start = end
            else:
                raise ValueError(f"patterns can't hold {kind}")
        return start

    def closure(self, states: set[int]) -> frozenset[int]:
        found, open_ = set(states), list(states)
        while open_:
            for following in self.free[open_.pop()]:
                if following not in found:
                    found.add(following)
                    open_.append(following)
        furthest: dict[int, int] = {}
        for s in found & self.count.keys():
            pattern, times = self.count[s]
            furthest[pattern] = max(times, furthest.get(pattern, 0))
        return frozenset(s for s in found if s in self.final or self.step[s]
                         and (s not in self.count or self.count[s][1] == furthest[self.count[s][0]]))


def _bytes_of(kind, value, fold: bool) -> frozenset[int]:
    parts = [(kind, value)] if kind is op.LITERAL else value
    found: set[int] = set()
    for kind, value in parts:
        if kind is op.LITERAL:
            found.add(value)
        elif kind is op.RANGE:
            found.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"byte sets can't hold {kind}")
    if fold:
        found |= {ord(c) for b in found if b < 0x80 for c in (chr(b).lower(), chr(b).upper())}
    return frozenset(found)


class Hits(NamedTuple):
    """Positions just behind the shortest matches, and a bit per pattern that ends there."""

    ends: np.ndarray
    patterns: np.ndarray


class CombinedAutomaton:
    """Finds where matches of any of ``patterns`` end, reading each byte once.

    A match ends as early as it can. Where matches of one pattern overlap in its closing repetition
    (``[0-9a-f]{16}``), only the one that ends first is sure to be reported; this keeps the states few.

    Patterns are regular expressions of literals, byte sets, groups, alternatives and greedy
    repetitions; ``(?i:...)`` ignores the case of ASCII letters.
    """

    def __init__(self, patterns: list[str]):
        nfa = _Nfa()
        root = nfa.state()
        for n, pattern in enumerate(patterns):
            begin = nfa.state()
            nfa.free[root].append(begin)
            nfa.add_pattern(pattern, begin, n)
        bytes_alike: dict[tuple[int, ...], int] = {}
        edges = sorted({e[0] for e in nfa.step if e}, key=sorted)
        self.kinds = np.array([bytes_alike.setdefault(tuple(b in e for e in edges), len(bytes_alike)) for b in range(256)], np.int32)
        width = len(bytes_alike)
        one_of = [int(np.argmax(self.kinds == k)) for k in range(width)]

        # Subset construction. A search can begin at every byte, so each state also holds the root's.
        start = nfa.closure({root})
        number, rows, marks, order = {start: 0}, [], [0], [start]
        for subset in order:
            moves = [nfa.step[s] for s in subset if nfa.step[s]]
            row = []
            for byte in one_of:
                reached = nfa.closure({end for accepted, end in moves if byte in accepted})
                ended = sum({1 << nfa.final[s] for s in reached if s in nfa.final})
                # A pattern that has ended needs no longer match.
                target = nfa.closure({s for s in reached if s not in nfa.final} | start)
                key = (target, ended) if ended else target
                if key not in number:
                    number[key] = len(order)
                    order.append(target)
                    marks.append(ended)
                row.append(number[key])
            rows.append(row)
        table, marks_ = np.array(rows, np.int64), np.array(marks, np.int64)

        # Minimisation: split groups of states until all of a group lead to the same groups.
        group = np.unique(marks_, return_inverse=True)[1]
        while True:
            finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == group.max():
                break
            group = finer
        # The start state is 0 and states where a pattern ends come last.
        one = np.unique(group, return_index=True)[1]
        rank = np.argsort(np.argsort(np.where(one == one[group[0]], -1, marks_[one]), kind="stable"))
        group = rank[group]
        one = np.unique(group, return_index=True)[1]
        self.marks = marks_[one]
        self.first_end = int(np.argmax(self.marks > 0)) if self.marks.any() else len(self.marks)
        # The second half of a row is for the first byte of a text, which is read from the start state.
        moves_ = group[table[one]]
        self.width = 2 * width
        self.moves = np.concatenate([moves_, np.broadcast_to(moves_[0], moves_.shape)], axis=1).astype(np.int32).ravel()

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> Hits:
        """Ends of matches in texts ``data[offsets[i]:offsets[i + 1]]``.

        The bytes are cut into lanes that advance together. A lane first begins in the start state;
        where its predecessor ended in another one, it runs again until both runs agree.
        """
        size = -(-max(1, len(data)) // LANE_BYTES)
        kinds = np.zeros(size * LANE_BYTES, np.int32)
        kinds[:len(data)] = self.kinds[data]
        firsts = offsets[:-1][np.diff(offsets) > 0]
        kinds[firsts] += self.width // 2
        columns = np.ascontiguousarray(kinds.reshape(size, LANE_BYTES).T)
        states = np.zeros((LANE_BYTES + 1, size), np.int32)
        for i in range(LANE_BYTES):
            states[i + 1] = self.moves[states[i] * self.width + columns[i]]
        lanes = np.flatnonzero(states[0, 1:] != states[-1, :-1]) + 1
        while len(lanes):
            states[0, lanes] = states[-1, lanes - 1]
            active = lanes
            for i in range(LANE_BYTES):
                new = self.moves[states[i, active] * self.width + columns[i, active]]
                changed = new != states[i + 1, active]
                active = active[changed]
                if not len(active):
                    break
                states[i + 1, active] = new[changed]
            lanes = np.flatnonzero(states[0, 1:] != states[-1, :-1]) + 1
        step, lane = np.nonzero(states[1:] >= self.first_end)
        ends = lane * LANE_BYTES + step + 1
        inside = ends <= len(data)
        order = np.argsort(ends[inside])
        return Hits(ends[inside][order], self.marks[states[step + 1, lane][inside][order]])
