"""Packing of tokenised documents into training sequences: first-fit decreasing in random groups."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiled_orders.storage import checkpoint_root

#: Pieces packed together; large enough that the last, part-filled sequences don't matter.
GROUP_PIECES = 20_000


def cut_into_pieces(encoded: DataFrame, capacity: int, width: int = 4) -> DataFrame:
    """Every document's packed ``ids`` of ``width`` bytes each, cut into pieces of ``capacity`` ids and a remainder.

    Input: ``doc_id`` and ``ids``. Output, a row per piece: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``ids`` and ``doc_tokens`` (ids of the document). A
    document without ids has no piece.
    """
    total = F.octet_length("ids") / width
    pieces = encoded.select("doc_id", "ids", total.cast("long").alias("doc_tokens")).where("doc_tokens > 0")
    pieces = pieces.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(capacity).cast("long"))))
    return pieces.select(
        "doc_id",
        "start",
        F.least(F.lit(capacity), F.col("doc_tokens") - F.col("start")).cast("long").alias("length"),
        F.substring("ids", (F.col("start") * width + 1).cast("int"), F.lit(capacity * width)).alias("ids"),
        "doc_tokens",
    )


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there.

    The longest come first, and each goes to the first bin with room. A tournament tree holds in
    every node the most room of any bin below it, so the first bin with room is found, and the
    tree brought up to date, in as many steps as the tree is high.
    """
    leaves = 1 << max(0, int(len(lengths)) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[item]), 1
        if length > room[1]:
            raise ValueError(f"a piece of {length} is longer than a sequence of {capacity}")
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the sequence each lies in and its offset there.

    Adds ``sequence_id`` (gapless from 0) and ``offset`` to rows that have a ``length`` of at
    most ``capacity``. Rows are dealt at random, by a hash of their number and not of any
    content, to groups of about ``group_pieces``; each group is packed on its own, so no task
    grows with the input and copies don't meet in one. The rows are stored in the shared folder
    first: a task that runs again sees the same groups. Other columns, NULL or not, are joined back to the
    packed lengths, so a group takes little memory whatever they hold; an input without rows
    gives none.
    """
    spark = pieces.sparkSession
    base = f"{checkpoint_root(spark)}/packing-{uuid.uuid4().hex}"
    pieces.withColumn("__row", F.monotonically_increasing_id()).write.parquet(f"{base}/pieces")
    numbered = spark.read.parquet(f"{base}/pieces")
    groups = max(1, round(numbered.count() / group_pieces))
    schema = "__row long, __group long, __bin long, offset long"

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by("__row")
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), capacity)
        return table.select(["__row", "__group"]).append_column("__bin", pa.array(bins)).append_column("offset", pa.array(offsets))

    by_group = numbered.withColumn("__group", F.pmod(F.xxhash64("__row"), F.lit(groups)))
    by_group.select("length", "__group", "__row").groupBy("__group").applyInArrow(packed, schema).write.parquet(f"{base}/placed")
    placed = spark.read.parquet(f"{base}/placed")
    used = placed.groupBy("__group").agg((F.max("__bin") + 1).alias("__used")).collect()  # a row per group
    first, starts = 0, []
    for group, count in sorted(used):
        starts.append((group, first))
        first += count
    starts = spark.createDataFrame(starts, "__group long, __first long")
    return (
        numbered.join(placed.join(F.broadcast(starts), "__group"), "__row")
        .withColumn("sequence_id", F.col("__first") + F.col("__bin"))
        .select(*pieces.columns, "sequence_id", "offset")
    )
