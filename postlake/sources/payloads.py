"""Stream payloads: cut back-to-back JSON values into fragments and parse the posts they hold.

The producer sends records without a delimiter, so one payload can hold several JSON values,
an array of posts, a value cut off in transit, or junk. Finding where a JSON value ends needs a
scanner that tracks strings and nesting, which regular expressions cannot express; it runs as a
small Python helper in ``mapInArrow`` (one pass per payload). Everything else
is Spark expressions.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.schemas import RAW_POST_DDL, struct_of

FRAGMENT_DDL = ("fragment_index int, fragment string, is_object boolean, reason string, "
                "posts array<string>, first_object_index int")
FRAGMENT_TYPES = {"fragment_index": pa.int32(), "fragment": pa.string(), "is_object": pa.bool_(), "reason": pa.string(),
                  "posts": pa.list_(pa.string()), "first_object_index": pa.int32()}
#: Length of the fragments that a task holds before it passes them on.
CHARS_AT_ONCE = 1 << 20
# JSON's own white space, which may precede a value.
JSON_WHITE_SPACE = " \t\n\r"


class _Number(str):
    """The text of a JSON number; kept as text, so no number is too long to read."""


def _reject_constant(name: str) -> None:
    raise ValueError(f"not a JSON value: {name}")


_DECODER = json.JSONDecoder(parse_constant=_reject_constant, parse_int=_Number, parse_float=_Number)
_LONG_RANGE = range(-2**63, 2**63)


def _skip_white_space(text: str, pos: int) -> int:
    while pos < len(text) and text[pos] in JSON_WHITE_SPACE:
        pos += 1
    return pos


def _as_long(value: object) -> int | None:
    if not isinstance(value, str):
        return None
    if not isinstance(value, _Number):
        if not re.fullmatch(r"[+-]?[0-9]+", value):
            return None
        digits = value.lstrip("+-").lstrip("0")
        if len(digits) > 19:
            return None
        number = int(digits or "0") * (-1 if value.startswith("-") else 1)
    else:
        exact = Decimal(value)
        if exact.adjusted() > 18:
            return None
        number = int(exact)
    return number if number in _LONG_RANGE else None


def _typed(value: object, kind: T.DataType) -> object:
    """``value`` as ``kind``, or None where it has another JSON type."""
    if isinstance(kind, T.StructType):
        if not isinstance(value, dict):
            return None
        fields = {f.name: _typed(value.get(f.name), f.dataType) for f in kind.fields}
        return {name: v for name, v in fields.items() if v is not None}
    if isinstance(kind, T.ArrayType):
        if not isinstance(value, list):
            return None
        items = [_typed(v, kind.elementType) for v in value]
        return None if any(new is None and old is not None for new, old in zip(items, value)) else items
    if isinstance(kind, T.LongType):
        return _as_long(value)
    if isinstance(kind, T.DoubleType):
        number = float(value) if isinstance(value, _Number) else math.inf
        return number if math.isfinite(number) else None
    if isinstance(kind, T.BooleanType):
        return value if isinstance(value, bool) else None
    return value if isinstance(value, str) and not isinstance(value, _Number) else None


def _cut_payload(text: str | None, post: T.StructType) -> Iterator[tuple]:
    text = "" if text is None else text
    if not text.strip():
        yield 0, "", False, "empty", [], 0
        return
    index, pos, posts_before = 0, 0, 0
    while (pos := _skip_white_space(text, pos)) < len(text):
        try:
            value, end = _DECODER.raw_decode(text, pos)
        except (ValueError, RecursionError):
            if rest := text[pos:].strip():
                yield index, rest, False, "not_json", [], posts_before
            return
        found = value if isinstance(value, list) else [value]
        posts = [json.dumps(_typed(v, post)) for v in found if isinstance(v, dict)]
        yield index, text[pos:end], isinstance(value, dict), None if posts else "not_object", posts, posts_before
        index, pos, posts_before = index + 1, end, posts_before + len(posts)


def split_payload(text: str | None, post: T.StructType) -> list[tuple]:
    """Fragments of one payload: (index, text, is_object, reason, posts, first post index).

    Every complete JSON value becomes a fragment; trailing text that does not begin a complete
    value becomes one last fragment. A blank payload gives one empty fragment. ``reason`` is
    None when the fragment yields posts, else 'empty', 'not_json' or 'not_object'. An object
    yields itself as a post, an array each of its objects. A post is JSON text with the fields of
    the schema ``post`` that hold a value of the right type.
    """
    return list(_cut_payload(text, post))


def split_payloads(records: DataFrame, payload_col: str = "payload", ddl: str = RAW_POST_DDL) -> DataFrame:
    """One row per fragment of each record, with the record's other columns (works on streams too).

    Posts keep the fields of the schema ``ddl``. The payload itself is left out: repeated for each of its
    fragments, a long one would grow with the square of its length.
    """
    kept = [f for f in records.schema.fields if f.name != payload_col]
    names = [f.name for f in kept]
    out_schema = T.StructType(kept + struct_of(FRAGMENT_DDL).fields)
    post = struct_of(ddl)

    def rows(batch: pa.RecordBatch, origins: list[int], pieces: list[tuple]) -> pa.RecordBatch:
        columns = [batch.column(name).take(pa.array(origins)) for name in names]
        columns += [pa.array(values, kind) for values, kind in zip(zip(*pieces), FRAGMENT_TYPES.values())]
        return pa.RecordBatch.from_arrays(columns, [*names, *FRAGMENT_TYPES])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            origins, pieces, size = [], [], 0
            for origin, text in enumerate(batch.column(payload_col)):
                for piece in _cut_payload(text.as_py(), post):
                    origins.append(origin)
                    pieces.append(piece)
                    size += len(piece[1])
                    if size >= CHARS_AT_ONCE:
                        yield rows(batch, origins, pieces)
                        origins, pieces, size = [], [], 0
            if pieces:
                yield rows(batch, origins, pieces)

    return records.mapInArrow(cut, out_schema)


def cut_records(records: DataFrame, path: str) -> DataFrame:
    """Cut every record's payload into fragments and store them at ``path``.

    Staging and quarantine both read the stored fragments, so the Python scanner runs once per
    record and the lineage to the raw zone is cut.
    """
    cols = ["seq_no", "arrived_at", *struct_of(FRAGMENT_DDL).fieldNames()]
    split_payloads(records.select("seq_no", "arrived_at", "payload")).select(*cols).write.mode("overwrite").parquet(path)
    return records.sparkSession.read.parquet(path)


def fragments(records: DataFrame, key_col: str = "seq_no") -> DataFrame:
    """(key, fragment_index, fragment, is_object) for every fragment of every payload."""
    return split_payloads(records).select(key_col, "fragment_index", "fragment", "is_object")


def quarantined_fragments(split: DataFrame, key_col: str = "seq_no") -> DataFrame:
    """Fragments that yield no post, with the reason."""
    return split.where(F.col("reason").isNotNull()).select(key_col, "fragment_index", "fragment", "reason")


def parse_posts(split: DataFrame, keep: tuple[str, ...] = ("seq_no", "arrived_at"), ddl: str = RAW_POST_DDL) -> DataFrame:
    """One row per post of the fragments, typed to the schema ``ddl``, numbered by object_index.

    A bigint field given as a string of digits takes that integer, a number with a fraction its
    integer part (truncated toward zero); any other wrong-typed value nulls only that field.
    Unknown fields are dropped.
    """
    return split.select(*keep, "first_object_index", F.posexplode("posts").alias("_pos", "_json")).select(
        *keep, (F.col("first_object_index") + F.col("_pos")).cast("int").alias("object_index"),
        F.from_json("_json", ddl).alias("_post")).select(*keep, "object_index", "_post.*")


def read_concatenated_json(spark: SparkSession, path: str, ddl: str = RAW_POST_DDL) -> DataFrame:
    """Raw posts from files holding JSON objects back to back with no delimiter, found recursively.

    Each file is read whole (a landed buffer of a minute or so), cut into values like a stream
    payload and parsed; ``source_file`` and ``object_index`` say where each post came from.
    Fragments that hold no post are dropped here; ``split_payloads`` keeps them for quarantine.
    """
    files = (spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(path)
             .select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("payload")))
    return parse_posts(split_payloads(files, ddl=ddl), keep=("source_file",), ddl=ddl)
