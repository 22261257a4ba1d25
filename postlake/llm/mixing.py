"""Mixing sources to target weights by pivotal rounding of copy counts.

Each source has a target number of words, so each of its documents should be taken a fractional
number of times. Whole copies are fixed first. The fractions are then settled in pairs: words move at
random from one document's fraction to the other's until one fraction becomes 0 or 1, which keeps the
source's words exactly and each document's expected share (Deville and Tille's pivotal method, with
documents weighted by their words). Buckets of documents settle in parallel and leave one open
fraction each; those meet in fewer buckets, up to one per source: a reduction tree.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.expressions import count_words
from postlake.llm.intermediate import written

BUCKET_ROWS = 4_096
MOST_COPIES = 3
_DONE = 1e-9


def reached_targets(weights: dict[str | None, float], sizes: dict[str | None, int], most: float = MOST_COPIES) -> dict[str | None, float]:
    """Share the total of ``sizes`` by weight; a source stops at ``most`` times its size.

    What a stopped source leaves is shared again among the others by weight.
    """
    targets, left, open_ = {}, float(sum(sizes.values())), set(sizes)
    while open_:
        each = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if each * weights[s] > most * sizes[s]}
        for s in full or open_:
            targets[s] = most * sizes[s] if full else each * weights[s]
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    return targets


def settle(sizes: np.ndarray, fractions: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Move words between fractions until at most one is neither 0 nor 1; largest documents first.

    Small documents thus come last, and the open fraction stands for few words.
    """
    fractions = fractions.copy()
    carried = -1
    for at in np.argsort(-sizes, kind="stable"):
        if not _DONE < fractions[at] < 1 - _DONE:
            continue
        if carried < 0:
            carried = at
            continue
        up = min((1 - fractions[carried]) * sizes[carried], fractions[at] * sizes[at])
        down = min(fractions[carried] * sizes[carried], (1 - fractions[at]) * sizes[at])
        moved = up if draws[at] * (up + down) < down else -down
        fractions[carried] += moved / sizes[carried]
        fractions[at] -= moved / sizes[at]
        for one in (carried, at):
            if not _DONE < fractions[one] < 1 - _DONE:
                fractions[one] = round(fractions[one])
        still = [one for one in (carried, at) if 0 < fractions[one] < 1]
        carried = still[0] if still else -1
    return fractions


def _settle_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["words", "draw", "key"], ascending=[False, True, True])
    return rows.assign(fraction=settle(rows["words"].to_numpy(float), rows["fraction"].to_numpy(), rows["draw"].to_numpy()))


def mix_sources(documents: DataFrame, weights: Column, seed: int = 17) -> DataFrame:
    """Per distinct (``doc_id``, ``source``, ``size``): the number of ``copies`` that the mix takes.

    ``weights`` is the weight of a row's source, an expression of ``source`` and ``place``, the
    source's place in code-point order (from 0, null last). More columns: ``source_size`` and
    ``target``, in words. All sources together keep their size; none is taken more than three times.

    Null and empty texts have no words and are never taken. Rows that agree in id, source and size
    count as one document of their joint size, so each is taken as often. The same input gives the
    same mix.
    """
    sizes = written(documents.select("doc_id", "source", count_words(F.col("text")).alias("size"))
                    .groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count(F.lit(1)).alias("n"))
    placed = totals.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    sources = placed.withColumn("weight", weights.cast("double")).collect()
    targets = reached_targets({r.source: r.weight for r in sources}, {r.source: r.source_size for r in sources})
    plan = documents.sparkSession.createDataFrame(
        [(r.source, r.source_size, targets[r.source], max(1, math.ceil(r.n / BUCKET_ROWS))) for r in sources],
        "of string, source_size long, target double, buckets long")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    share = F.least(rate, F.lit(float(MOST_COPIES)))
    key = F.xxhash64("doc_id", "source", "size", F.lit(seed))
    rows = (sizes.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumns({"key": key, "whole": F.floor(share), "words": F.col("size") * F.col("rows")})
            .withColumns({"fraction": F.when(F.col("words") > 0, share - F.col("whole")).otherwise(0.0),
                          "draw": F.pmod(F.xxhash64("key"), F.lit(1 << 53)) / float(1 << 53),
                          "bucket": F.pmod("key", "buckets")}))
    settled, buckets = [], max([r.n for r in sources], default=1)
    while True:
        buckets = math.ceil(buckets / BUCKET_ROWS)
        rows = written(rows.groupBy("source", "bucket").applyInPandas(_settle_bucket, rows.schema), "settled")
        if buckets <= 1:
            break
        settled.append(rows.where("fraction in (0, 1)"))
        rows = rows.where("fraction not in (0, 1)").withColumn("buckets", F.ceil(F.col("buckets") / BUCKET_ROWS))
        rows = rows.withColumn("bucket", F.pmod("bucket", "buckets"))
    for done in settled:
        rows = rows.union(done)
    # The last open fraction of a source goes to the nearer whole number.
    copies = F.when(F.col("words") > 0, F.col("whole") + F.round("fraction")).otherwise(0)
    return rows.select("doc_id", "source", "size", copies.cast("long").alias("copies"), "source_size", "target")


def repeated_by(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents as often as ``mix`` takes them, with their own columns, whatever these are called.

    Documents without words are never taken. Rows of ``mix`` find theirs by id, source and size.
    """
    chosen = mix.where("copies > 0").select(
        F.col("doc_id").alias("of_id"), F.col("source").alias("of_source"), F.col("size").alias("of_size"), "copies")
    taken = F.col("document.doc_id").eqNullSafe(F.col("mix.of_id")) & F.col("document.source").eqNullSafe(F.col("mix.of_source"))
    joined = documents.alias("document").join(
        chosen.alias("mix"), taken & (count_words(F.col("document.text")) == F.col("mix.of_size")))
    row = F.struct(*(F.col(f"document.`{c}`") for c in documents.columns))
    return joined.select(F.inline(F.array_repeat(row, F.col("mix.copies").cast("int"))))
