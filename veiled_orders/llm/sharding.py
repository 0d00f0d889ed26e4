"""Shards of near-equal bytes that keep equal texts together, by longest-processing-time scheduling."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veiled_orders.storage import ensure_checkpoint_dir

#: Bundles that small groups are gathered in before scheduling; a shard misses the mean by about
#: one bundle, total / BUNDLES.
BUNDLES = 4096


def least_loaded(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size: the largest first, each to the shard with the least so far."""
    heap = [(0, shard) for shard in range(shards)]
    chosen = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = heap[0]
        chosen[item] = shard
        heapq.heapreplace(heap, (load + sizes[item], shard))
    return chosen


def shard_documents(documents: DataFrame, shards: int, bundles: int = BUNDLES) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one; documents with equal texts share a shard (NULL
    counts as empty). Groups are scheduled longest first, each to the least-loaded shard. A
    group smaller than ``total / bundles`` is scheduled in a bundle with others of its hash, so
    the scheduler sees at most ``2 * bundles`` entries at any input size, and the tables that
    carry its choice back are as small. ``slot`` numbers a shard's rows from 0 without gaps.
    Rows may repeat and ``doc_id`` may be NULL.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("group"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()  # fixes the row numbers

    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    bundle = F.pmod(F.xxhash64("group"), F.lit(bundles)).cast("int")
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    large = F.col("size") * bundles > total  # fewer than ``bundles`` groups can be
    entries = (
        groups.select(F.when(large, F.col("group")).alias("group"), F.when(~large, bundle).alias("bundle"), "size")
        .groupBy("group", "bundle")
        .agg(F.sum("size").alias("size"))
        .collect()
    )
    entries.sort(key=lambda e: (e["bundle"] is None, e["bundle"] or 0, bytes(e["group"] or b"")))
    chosen = list(zip(entries, least_loaded([e["size"] for e in entries], shards)))
    of_group = spark.createDataFrame([(e["group"], s) for e, s in chosen if e["group"] is not None], "group binary, own int")
    of_bundle = spark.createDataFrame([(e["bundle"], s) for e, s in chosen if e["group"] is None], "bundle int, shared int")
    placed = (
        rows.withColumn("bundle", bundle)
        .join(F.broadcast(of_group), "group", "left")
        .join(F.broadcast(of_bundle), "bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"), "row")
        .withColumn("part", F.shiftright("row", 33))  # the partition that numbered the row
    )
    # Slots count on from part to part, so no task holds a whole shard.
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return (
        placed.withColumn("within", within)
        .join(counts.select("shard", "part", before.alias("before")), ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within")).alias("slot"))
    )
