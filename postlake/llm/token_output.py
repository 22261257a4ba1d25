"""Token ids of documents as compressed files, in the order of the documents' ids.

A table of Parquet files holds the ids in chunks: whole documents of about a million ids together,
coded by ``id_codec``. A chunk can be read without any other one. Spark writes the files, so a lost
executor costs only its own tasks, and any storage that Spark reaches will do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType
from tokenizers import Tokenizer

from postlake.llm.id_codec import decode_ids, encode_ids
from postlake.llm.wordstream import pieces

CHUNK_IDS = 1 << 20
PIECE_BYTES = 1 << 18


def encode_texts(tokenizer: Tokenizer, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``texts``, each text's closed by ``end_id``, and the number of each text's ids."""
    coded = tokenizer.encode_batch_fast(pc.fill_null(texts, "").to_pylist(), add_special_tokens=False)
    ids = [np.array([*text.ids, end_id], np.int32) for text in coded]
    return np.concatenate(ids), np.array([len(i) for i in ids], np.int32)


def write_token_ids(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text and write the ids to ``path``, ordered by ``doc_id``; null ids come first.

    ``end_id`` closes each document. A null text counts as empty. Repeated rows are written each.
    ``tokenizer_file`` is read here and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    docs = documents.select("doc_id", "text")
    schema = StructType([*StructType.fromDDL("part int, before long, n_ids long, n_tokens array<int>, coded binary").fields,
                         StructField("doc_ids", ArrayType(documents.schema["doc_id"].dataType))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer, part = Tokenizer.from_str(definition), TaskContext.get().partitionId()
        waiting: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        before = 0

        def coded() -> pa.RecordBatch:
            owners = pa.concat_arrays([w[0] for w in waiting])
            ids, sizes = (np.concatenate([w[k] for w in waiting]) for k in (1, 2))
            one_list = pa.array([0, len(owners)], pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([len(ids)], pa.int64()),
                 pa.ListArray.from_arrays(one_list, pa.array(sizes, pa.int32())), pa.array([encode_ids(ids)], pa.binary()),
                 pa.ListArray.from_arrays(one_list, owners)], names=schema.names)

        for piece in pieces(batches, most=PIECE_BYTES):
            waiting.append((piece.column("doc_id"), *encode_texts(tokenizer, piece.column("text"), end_id)))
            if sum(len(w[1]) for w in waiting) >= CHUNK_IDS:
                yield coded()
                before, waiting = before + sum(len(w[1]) for w in waiting), []
        if waiting:
            yield coded()

    docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, schema).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every document of ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian unsigned 32-bit
    integers, the end id included.
    """
    chunks = spark.read.parquet(path)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    schema = StructType([StructField("doc_id", chunks.schema["doc_ids"].dataType.elementType),
                         *StructType.fromDDL("part int, at long, n_tokens long, ids binary").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, before, owners, sizes, coded = (batch.column(c)[row] for c in ("part", "before", "doc_ids", "n_tokens", "coded"))
                ids = decode_ids(coded.as_py()).astype("<u4")
                ends = np.cumsum(sizes.values.to_numpy(), dtype=np.int64)
                starts = np.append(0, ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [owners.values, pa.array(np.full(len(ends), part.as_py(), np.int32)),
                     pa.array(before.as_py() + starts), pa.array(ends - starts),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], names=schema.names)

    texts = chunks.select("part", "before", "doc_ids", "n_tokens", "coded").mapInArrow(run, schema)
    return texts.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before_part") + F.col("at")).alias("start"), "n_tokens", "ids")
