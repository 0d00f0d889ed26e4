"""Files of token ids in document order, in Simple-8b words, and reading them back."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veiled_orders.llm import simple8b
from veiled_orders.llm.byte_tokens import word_ids
from veiled_orders.llm.batches import texts

#: Documents whose ids are coded together, so that numpy works on long arrays.
TOGETHER = 64

_STORED = "part int, first long, n_tokens long, words binary, block_starts array<int>, escapes binary"


def write_ids(documents: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Write each whole text's ids and ``end_id`` to ``path``, in ascending ``doc_id`` order.

    ``path`` becomes a Parquet folder with one row per document: ``part`` (ascending over the
    whole order), ``first`` (ids of the part before the document), ``n_tokens``, ``words`` (the
    Simple-8b words, little-endian), ``block_starts`` (ids before each block of words) and
    ``escapes`` (64-bit values too wide for a word). Spark's writer commits whole tasks only, so
    a lost executor leaves no partial rows. NULL texts count as empty; NULL ids come first, and
    rows with equal ids are kept in any order.
    """
    ordered = texts(documents).select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = T.StructType([documents.schema["doc_id"], *T._parse_datatype_string(_STORED).fields])
    end = struct.pack("<I", end_id)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, first = word_ids(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for some in (batch.slice(i, TOGETHER) for i in range(0, batch.num_rows, TOGETHER)):
                packed = [table.of_text(text) + end for text in some.column(1).to_pylist()]
                lengths = np.array([len(x) // 4 for x in packed], np.int64)
                words, n_words, escapes = simple8b.encode(np.frombuffer(b"".join(packed), "<u4"), lengths)
                own = np.split(words, np.cumsum(n_words)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(0),
                        pa.array([part] * len(own), pa.int32()),
                        pa.array(first + np.cumsum(lengths) - lengths, pa.int64()),
                        pa.array(lengths),
                        pa.array([x.astype("<u8").tobytes() for x in own], pa.binary()),
                        pa.array([simple8b.block_starts(x) for x in own], pa.list_(pa.int32())),
                        pa.array([escapes.astype("<u8").tobytes()] * len(own), pa.binary()),
                    ],
                    names=schema.names,
                )
                first += int(lengths.sum())

    ordered.mapInArrow(coded, schema).write.parquet(path)


def _decoded(words: bytes, starts: np.ndarray, escapes: bytes, n_words: np.ndarray | None = None) -> bytes:
    """Packed 32-bit ids of the blocks of one document, or of several with ``n_words`` words each."""
    lengths = simple8b.block_lengths(np.array([len(words) // 8]) if n_words is None else n_words)
    return simple8b.decode(np.frombuffer(words, "<u8"), lengths, starts, np.frombuffer(escapes, "<u8")).astype("<u4").tobytes()


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of :func:`write_ids`: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (packed little-endian unsigned 32-bit integers)."""
    stored = spark.read.parquet(path)
    schema = T.StructType([*stored.select("doc_id", "part", "first", "n_tokens").schema.fields, T.StructField("ids", T.BinaryType())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, TOGETHER) for i in range(0, batch.num_rows, TOGETHER)):
                words, starts, escapes = (some.column(i).to_pylist() for i in (4, 5, 6))
                n_tokens = some.column(3).to_numpy()
                if any(escapes):  # places of escaped values count from each row's own list
                    ids = [_decoded(w, np.array(s), e) for w, s, e in zip(words, starts, escapes)]
                else:
                    blocks = np.concatenate([np.array(s) + first for s, first in zip(starts, np.cumsum(n_tokens) - n_tokens)])
                    every = _decoded(b"".join(words), blocks, b"", np.array([len(w) // 8 for w in words]))
                    ends = (np.cumsum(n_tokens) * 4).tolist()
                    ids = [every[end - 4 * n : end] for end, n in zip(ends, n_tokens.tolist())]
                yield pa.RecordBatch.from_arrays([*some.columns[:4], pa.array(ids, pa.binary())], names=schema.names)

    columns = ["doc_id", "part", "first", "n_tokens", "words", "block_starts", "escapes"]
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("ids_in_part"))  # a row per written partition
    before = F.sum("ids_in_part").over(Window.orderBy("part")) - F.col("ids_in_part")
    return (
        stored.select(*columns)
        .mapInArrow(decoded, schema)
        .join(F.broadcast(parts.select("part", before.alias("before"))), "part")
        .select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")
    )
