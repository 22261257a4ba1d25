"""Credentials in documents: one automaton pass for all rules, then exact spans where it reports.

The automaton knows the shortest text that each rule accepts. Around a reported place, the rule's own
expression gives the spans, so they are those of a search of the whole text from the left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from postlake.llm.automaton import CombinedAutomaton
from postlake.llm.wordstream import pieces, text_bytes


class SecretRule(NamedTuple):
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` bytes.

    ``shortest`` is a pattern that some part of every such match fulfils. ``outside`` is a byte set
    that no match can contain: matches on both sides of such a byte do not influence each other.
    """

    kind: str
    pattern: str
    group: int
    least: int
    shortest: str
    outside: str


_NAMES = r"(?i:password|passwd|secret|token|api_?key)"
_QUOTE = "[\"']?"
RULES = (
    SecretRule("assign", rf"{_NAMES}{_QUOTE}\x20*[:=]\x20*{_QUOTE}([A-Za-z0-9+/_.=-]+)", 1, 12,
               rf"{_NAMES}{_QUOTE}\x20*[:=]\x20*{_QUOTE}[A-Za-z0-9+/_.=-]{{12}}", r"[^A-Za-z0-9+/_.=:\"'\x20-]"),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 18, r"AKIA[A-Z0-9]{14}", r"[^A-Z0-9]"),
    SecretRule("hex", r"[0-9a-f]+", 0, 16, r"[0-9a-f]{16}", r"[^0-9a-f]"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40, r"gh[pousr]_[A-Za-z0-9]{12}", r"[^A-Za-z0-9_]"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", r"[^A-Z -]"),
)


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        self.automaton = CombinedAutomaton([r.shortest for r in rules])
        self.patterns = [re.compile(r.pattern.encode()) for r in rules]
        self.outside = [np.array([bool(re.match(r.outside.encode(), bytes([b]), re.DOTALL)) for b in range(256)]) for r in rules]

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, start, rule, end) of every secret, in bytes of ``data``."""
        hits = self.automaton.scan(data, offsets)
        edges = np.zeros(len(data) + 1, bool)
        edges[offsets] = True
        for n, rule in enumerate(self.rules):
            ends = hits.ends[(hits.patterns >> n) & 1 == 1]
            if not len(ends):
                continue
            # Search each stretch between bytes that no match holds, or between texts, once.
            cuts = np.flatnonzero(edges[:-1] | self.outside[n][data])
            after = np.searchsorted(cuts, ends - 1, side="right")
            for k in np.unique(after).tolist():
                low, high = int(cuts[k - 1]), int(cuts[k]) if k < len(cuts) else len(data)
                for found in self.patterns[n].finditer(data[low:high].tobytes()):
                    if len(found[rule.group]) >= rule.least:
                        yield int(np.searchsorted(offsets, low, side="right")) - 1, low + found.start(), n, low + found.end()


def find_secrets(documents: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Columns ``doc_id`` and ``secrets``, an array of ``start``, ``rule``, ``kind`` and ``end``.

    Spans count code points, end exclusive, sorted by start and then by the rules' order (``rule``).
    Each document has a row; null and empty texts have an empty array. Repeated rows are searched each.
    """
    schema = StructType([StructField("doc_id", documents.schema["doc_id"].dataType),
                         *StructType.fromDDL("secrets array<struct<start: long, rule: int, kind: string, end: long>>").fields])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("rule", pa.int32()), ("kind", pa.string()), ("end", pa.int64())]))

    scanner = _Scanner(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = text_bytes(piece.column("text"))
            found: list[list[dict]] = [[] for _ in range(piece.num_rows)]
            for text, start, rule, end in sorted(scanner.spans(texts.data, texts.offsets)):
                own = texts.data[texts.offsets[text]:end]
                before = int(np.count_nonzero((own[:start - texts.offsets[text]] & 0xC0) != 0x80))
                size = int(np.count_nonzero((own[start - texts.offsets[text]:] & 0xC0) != 0x80))
                found[text].append({"start": before, "rule": rule, "kind": rules[rule].kind, "end": before + size})
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(found, kind)], names=schema.names)

    return documents.select("doc_id", "text").mapInArrow(run, schema)
