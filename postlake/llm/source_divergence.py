"""How the sources of each language differ in their words: exact divergences, by Arrow compute.

Tasks count terms with Arrow's own kernels and hand on partial counts, which Spark merges into one row
per language and term. Blocks of those rows then become integer matrices, terms by sources, from which
all divergences are summed. Memory depends on the size of a block, never on the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.intermediate import written
from postlake.llm.wordstream import pieces

BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SCALE_STEPS, SCALE_STEP = 3, 1000  # probabilities are in units of 1 / SCALE_STEP ** SCALE_STEPS
MERGE_ROWS = 300_000
CELLS = 1_000_000

KEYS = ["lang", "source", "term"]


def _piece_counts(piece: pa.RecordBatch) -> pa.Table:
    """Per language, source and term of a few texts: occurrences ``n`` and documents ``docs``.

    A row with a null term stands for each language and source, so groups without terms stay known.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(piece.column("text"), "")), pattern=BETWEEN_TERMS)
    terms = pc.dictionary_encode(pc.list_flatten(lists))
    found = pa.table({"row": pc.list_parent_indices(lists), "code": terms.indices}).filter(
        pc.not_equal(pc.list_flatten(lists), ""))
    per_text = found.group_by(["row", "code"], use_threads=False).aggregate([([], "count_all")])
    groups = pa.table({"lang": piece.column("lang"), "source": piece.column("source")})
    counted = groups.take(per_text["row"]).append_column("code", per_text["code"]).append_column("n", per_text["count_all"])
    merged = counted.group_by(["lang", "source", "code"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    known = groups.group_by(["lang", "source"], use_threads=False).aggregate([])
    zero = pa.array(np.zeros(known.num_rows, np.int64))
    return pa.concat_tables([
        pa.table([merged["lang"], merged["source"], pc.take(terms.dictionary, merged["code"]), merged["n_sum"], merged["n_count"]],
                 names=[*KEYS, "n", "docs"]),
        pa.table([known["lang"], known["source"], pa.nulls(known.num_rows, pa.string()), zero, zero], names=[*KEYS, "n", "docs"])])


def _merged(tables: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(tables).group_by(KEYS, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.select([*KEYS, "n_sum", "docs_sum"]).rename_columns([*KEYS, "n", "docs"])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for piece in pieces(batches):
        held.append(_piece_counts(piece))
        if sum(t.num_rows for t in held) > MERGE_ROWS:
            held = [_merged(held)]
            if held[0].num_rows > MERGE_ROWS // 2:
                yield from held.pop().to_batches()
    if held:
        yield from _merged(held).to_batches()


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / total), by long division so that no product overflows."""
    rest, share = counts + 1, np.zeros_like(counts)
    for _ in range(SCALE_STEPS):
        digits, rest = np.divmod(rest * SCALE_STEP, totals)
        share = share * SCALE_STEP + digits
    return share + 1


def _surprise(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _divergences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of terms to rows ``lang``, ``source``, ``part``, ``item``, ``value``; pairs are partial sums."""
    pairs: dict[str, tuple[pa.Array, np.ndarray]] = {}
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])

    def rows(lang: str, sources: pa.Array, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
        n = len(values)
        return pa.RecordBatch.from_arrays([pa.repeat(lang, n), sources, pa.repeat(part, n), items, pa.array(values)], schema=schema)

    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            of_lang = batch.filter(pc.equal(batch.column("lang"), lang))
            names = of_lang.column("names")[0].values
            totals, n_terms = of_lang.column("totals")[0].values.to_numpy(), of_lang.column("n_terms")[0].as_py()
            sums = pairs.setdefault(lang, (names, np.zeros((len(names), len(names)), np.int64)))[1]
            kept = of_lang.filter(pc.is_valid(of_lang.column("term")))
            step = max(1, CELLS // len(names))
            for block in (kept.slice(at, step) for at in range(0, kept.num_rows, step)):
                cells = block.column("cells")
                counts = np.zeros((block.num_rows, len(names)), np.int64)
                flat = pc.list_flatten(cells)
                counts[pc.list_parent_indices(cells).to_numpy(), pc.index_in(flat.field("source"), names).to_numpy()] = flat.field("n").to_numpy()
                p, q = _shares(counts, totals + n_terms), _shares(counts.sum(axis=1), totals.sum() + n_terms)
                for i in range(len(names)):
                    sums[i] += _surprise(p[:, i:i + 1], p).sum(axis=0)
                at, source = np.nonzero((counts > 0) & (p > q[:, None]))
                yield rows(lang, names.take(pa.array(source)), "term", block.column("term").take(pa.array(at)), _surprise(p[at, source], q[at]))
    for lang, (names, sums) in pairs.items():
        i, j = np.nonzero(~np.eye(len(names), dtype=bool))
        yield rows(lang, names.take(pa.array(i)), "pair", names.take(pa.array(j)), sums[i, j])


def source_divergences(documents: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """Per language and source: how far its words are from each other source's, and its own words.

    Terms are runs of ASCII letters and non-ASCII characters, A-Z lower-cased; those in at least
    ``LEAST_DOCUMENTS`` documents of a language count. With p the source's smoothed probability of a
    term in billionths, the divergence from q is floor((p - q)**2 / q). Columns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``:

    - part ``pair``: ``item`` is another source of the language, q its probability, ``value`` the sum
      over all terms of the language, 0 without any;
    - part ``term``: ``item`` is a term of the source that is likelier there than in the whole
      language, whose probability is q; the ``top`` largest.

    Ranks run from 1, by falling value and then by item. A null text, language or source counts as
    empty. Repeated rows each count, ids and other columns are not read, and an empty table gives no
    rows. A source alone in its language has no pair.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(_term_counts, "lang string, source string, term string, n long, docs long")
    by_source = counts.groupBy(*KEYS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # One cell per source of a language: the result has a row for each pair of them, so they are few.
    terms = written(by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("cells")).where(
        F.col("term").isNull() | (F.col("docs") >= LEAST_DOCUMENTS)), "terms")
    sums = terms.select("lang", F.inline("cells")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    listed = sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("sources")).select(
        "lang", F.col("sources.source").alias("names"), F.col("sources.n").alias("totals"))
    languages = written(listed.join(terms.groupBy("lang").agg(F.count("term").alias("n_terms")), "lang"), "languages")
    scores = written(terms.join(languages, "lang").select("lang", "term", "cells", "names", "totals", "n_terms").mapInArrow(
        _divergences, "lang string, source string, part string, item string, value long"), "divergences")
    pairs = scores.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    best = scores.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).union(best)
