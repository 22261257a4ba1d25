"""Near-duplicate documents by b-bit MinHash, with every link confirmed on the full shingle sets.

Each text becomes the set of its distinct five-word shingles. Equal sets collapse into one class
before any comparison, so thousands of copies cost one row. Classes that agree in a band of MinHash
minima are candidates; the low bits of all minima, packed into 64-bit words, give an estimate of
their similarity (Li and Koenig, 2010) that drops most false candidates; what is left is compared on
the full sets. Classes of a band are compared with one centre first, and with one another only
where that has not linked them, so a large family of copies does not produce all its pairs. That second
comparison happens inside the join on the band: texts just below the threshold still have to be compared
with each other, but only pairs that link become rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from postlake.llm.components import connected_components
from postlake.llm.intermediate import written
from postlake.llm.wordstream import constants, find_words, mix, pieces, shingle_hashes, text_bytes

SHINGLE_WORDS = 5
MINIMA = 128
BANDS, BAND_ROWS = 25, 5  # a pair of similarity 0.8 misses every band once in 20,000 times, of 0.85 in 2.5 million
BITS = 4
PER_LONG = 64 // BITS
PIECE_BYTES = 1 << 18  # of text at once: a worker's arrays take many times that
MARGIN = 3.3  # standard deviations that the estimate may lie below the threshold

_MULTIPLIERS = constants(3, MINIMA)
_BAND_FACTORS = constants(4, BAND_ROWS)
_SHIFTS = (np.arange(PER_LONG) * BITS).astype(np.uint64)


def _minima(shingles: np.ndarray) -> np.ndarray:
    if len(shingles) > 2000:
        return np.array([(shingles * m).min() for m in _MULTIPLIERS])
    return (shingles[:, None] * _MULTIPLIERS).min(axis=0)


def _lists(rows: np.ndarray, type_: pa.DataType = pa.int64()) -> pa.ListArray:
    """A two-dimensional array as a column of equally long lists."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel().view(np.int64), type_))


def _distinct_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for piece in pieces(batches, most=PIECE_BYTES):
        words = find_words(text_bytes(piece.column("text")), fold_case=True)
        hashes, bounds = shingle_hashes(words, SHINGLE_WORDS)
        yield piece.column("id"), [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _signature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in _distinct_shingles(batches):
        minima = np.zeros((len(sets), MINIMA), np.uint64)
        prints = np.zeros((len(sets), 2), np.uint64)
        for i, shingles in enumerate(sets):
            if len(shingles):
                minima[i] = _minima(shingles)
                prints[i] = mix(shingles).sum(), mix(shingles ^ np.uint64(_MULTIPLIERS[0])).sum()
        low = mix(minima).reshape(len(sets), -1, PER_LONG) & np.uint64((1 << BITS) - 1)
        packed = np.bitwise_or.reduce(low << _SHIFTS, axis=2)
        rows = minima[:, :BANDS * BAND_ROWS].reshape(len(sets), BANDS, BAND_ROWS)
        bands = mix((rows * _BAND_FACTORS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        yield pa.RecordBatch.from_arrays([
            ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0].view(np.int64)),
            pa.array(prints[:, 1].view(np.int64)), _lists(packed), _lists(bands),
        ], names=["id", "n_shingles", "print_a", "print_b", "bits", "bands"])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in _distinct_shingles(batches):
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        flat = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [ids, pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], names=["id", "shingles"])


def _schema(docs: DataFrame, columns: str) -> StructType:
    """The documents' own id type, followed by ``columns``."""
    return StructType([StructField("id", docs.schema["id"].dataType), *StructType.fromDDL(columns).fields])


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity estimated from two packed signatures, corrected for chance agreement."""
    differing = F.lit(0)
    ones = sum(1 << (i * BITS) for i in range(PER_LONG))
    for i in range(MINIMA // PER_LONG):
        x = a[i].bitwiseXOR(b[i])
        for step in range(BITS.bit_length() - 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, 1 << step))
        differing += F.bit_count(x.bitwiseAND(F.lit(ones)))
    chance = 2.0 ** -BITS
    return (1 - differing / F.lit(float(MINIMA)) - chance) / (1 - chance)


def least_estimate(threshold: float) -> float:
    """The estimate from which a pair is compared: the threshold less ``MARGIN`` standard deviations."""
    chance = 2.0 ** -BITS
    agree = threshold + (1 - threshold) * chance
    return threshold - MARGIN * math.sqrt(agree * (1 - agree) / MINIMA) / (1 - chance)


def _shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The full shingle sets (``id``, ``shingles``) of the documents whose ``id`` is among ``ids``."""
    # Stored first, so that Spark knows how few they are and need not shuffle the texts to find them.
    texts = docs.join(written(ids.select("id").distinct(), "compared"), "id", "left_semi")
    return written(texts.mapInArrow(_set_batches, _schema(docs, "shingles array<long>")), "shingles")


def _similar(a: Column, b: Column, threshold: float) -> Column:
    """Whether two shingle sets have a Jaccard similarity of at least ``threshold``."""
    least_shared = F.lit(threshold / (1 + threshold)) * (F.size(a) + F.size(b)) - 1e-9
    return (F.least(F.size(a), F.size(b)) >= least_shared) & (F.size(F.array_intersect(a, b)) >= least_shared)


def _confirmed(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets reach ``threshold``."""
    sets = _shingle_sets(docs, pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id"))))
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")).alias("right")
    sized = pairs.join(left, "a").alias("left")
    return sized.join(right, (F.col("left.b") == F.col("right.b")) & _similar(F.col("of_a"), F.col("of_b"), threshold)).select(
        "a", "left.b")


def near_duplicates(documents: DataFrame, threshold: float = 0.8, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents link when their sets of distinct five-word shingles (ASCII letters lower-cased, words
    between ASCII white space) have a Jaccard similarity of at least ``threshold``. ``component_id``
    is the smallest id reachable over links, and ``kept`` marks the document that has it.

    A text of one to four words counts as one shingle. A null or empty text has no shingle and links
    with nothing, as does a row with a null id, which stays (null component, kept). Rows that repeat
    an id each get a row; they link when their texts do. Other columns are not read.
    """
    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    marks = written(docs.mapInArrow(_signature_batches, _schema(
        docs, "n_shingles long, print_a long, print_b long, bits array<long>, bands array<long>")), "signatures")
    filled = marks.where("id is not null and n_shingles > 0")
    classes = filled.groupBy("print_a", "print_b", "n_shingles").agg(F.min("id").alias("member"))
    heads = written(filled.join(classes.select(F.col("member").alias("id"), "print_a", "print_b"),
                                ["id", "print_a", "print_b"]).dropDuplicates(["id", "print_a", "print_b"])
                    .select("id", "bits", "bands"), "classes")
    least = F.lit(least_estimate(threshold))

    in_band = heads.select("id", F.posexplode("bands").alias("k", "band"))
    centres = in_band.groupBy("band").agg(F.min("id").alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = written(in_band.join(centres, "band"), "shared_bands")
    spokes = shared.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    bits = heads.select("id", "bits")
    near = (spokes.join(bits.select(F.col("id").alias("a"), F.col("bits").alias("of_a")), "a")
            .join(bits.select(F.col("id").alias("b"), F.col("bits").alias("of_b")), "b")
            .where(estimated_similarity(F.col("of_a"), F.col("of_b")) >= least).select("a", "b"))
    links = written(_confirmed(written(near, "pairs"), docs, threshold), "links")

    # The centre can miss links between two others of its band: compare those that it has not joined.
    joined = connected_components(links)
    parted = shared.where("n > 2").join(joined, F.col("id") == F.col("node"), "left").select(
        "id", "k", "band", F.coalesce("component", "id").alias("part"))
    open_bands = parted.groupBy("band").agg(F.min("part").alias("first"), F.max("part").alias("last")).where("first < last")
    grouped = written(parted.join(open_bands.select("band"), "band"), "open_bands")
    grouped = grouped.join(heads, "id").join(_shingle_sets(docs, grouped).dropDuplicates(["id", "shingles"]), "id")
    a, b = grouped.alias("x"), grouped.alias("y")
    first_shared = ~F.exists(F.sequence(F.lit(0), F.col("x.k")),
                             lambda i: (i < F.col("x.k")) & (F.get("x.bands", i) == F.get("y.bands", i)))
    # A band implies its ``k``; naming it makes both sides read the same columns, so Spark shuffles them once.
    more = a.join(b, (F.col("x.band") == F.col("y.band")) & (F.col("x.k") == F.col("y.k")) & (F.col("x.id") < F.col("y.id"))
                  & (F.col("x.part") != F.col("y.part"))
                  & (estimated_similarity(F.col("x.bits"), F.col("y.bits")) >= least) & first_shared
                  & _similar(F.col("x.shingles"), F.col("y.shingles"), threshold)).select(
                      F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    found = connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    named = classes.join(found, classes["member"] == found["node"], "left").select(
        "print_a", "print_b", "n_shingles", F.coalesce("component", "member").alias("component"))
    component = F.when(F.col("n_shingles") == 0, F.col("id")).when(F.col("id").isNotNull(), F.col("component"))
    return (marks.select("id", "n_shingles", "print_a", "print_b")
            .join(named, ["print_a", "print_b", "n_shingles"], "left")
            .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
