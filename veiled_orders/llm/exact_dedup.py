"""Exact deduplication of documents as a stream with keyed state that never expires.

Documents are landed as files in the cluster's shared folder. A stream over these files keeps,
for each digest of a text, the stable id of the copy to keep, where its content lies, and how
many copies there are. The state lives on disk in RocksDB and is backed up to the shared folder.
A digest seen more than once is a hit, and on hits the full texts are compared.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veiled_orders.storage import checkpoint_root

#: Places of the table that picks texts to compare; more groups than places cost time only.
FILTER_PLACES = 1 << 20

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Else each partition of the state holds some megabytes of disk in advance, however small it is.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def mark_copies(documents: DataFrame, digest: Callable[[Column], Column] = sha256, files_per_batch: int = 1000) -> DataFrame:
    """Every document beside the copy of its text that stays.

    Output, one row per input row: ``document`` (the row as a struct, so no column name can
    clash), ``digest`` of its text, ``keep_id`` (the largest ``doc_id`` with this text),
    ``group_size`` and ``kept``, true for one row of each group. Texts are equal when all their
    bytes are; NULL counts as empty. A NULL id ranks below any other; of rows that share text
    and largest id, one stays. A digest shared by different texts is resolved by grouping its
    rows by the texts themselves. An empty table gives no rows.
    """
    spark = documents.sparkSession
    base = f"{checkpoint_root(spark)}/exact-dedup-{uuid.uuid4().hex}"
    text = F.coalesce(F.col("text"), F.lit(""))
    documents.select(F.struct("*").alias("document"), digest(text).alias("digest")).write.parquet(f"{base}/landed")
    landed = spark.read.parquet(f"{base}/landed")
    locator = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    entry = F.struct(F.col("document.doc_id").alias("doc_id"), locator.alias("content"))

    before = {name: spark.conf.get(name, None) for name in _STATE_SETTINGS}
    for name, value in _STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        arriving = spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{base}/landed")
        seen = arriving.select("digest", entry.alias("entry")).groupBy("digest").agg(F.max("entry"), F.count("*"))
        stream = seen.writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{base}/progress")
        stream.trigger(availableNow=True).start().awaitTermination()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    if not landed.take(1):
        state = spark.createDataFrame([], "digest string, keep struct<doc_id:bigint,content:struct<file:string,row:bigint>>, group_size bigint")
    else:
        stored = spark.read.format("statestore").load(f"{base}/progress")
        keep, size = stored.schema["value"].dataType.names[:2]
        found = stored.select("key.digest", F.col("value")[keep].alias("keep"), F.col("value")[size].alias("group_size"))
        found.write.parquet(f"{base}/state")  # reading the state store itself copies it to the executors each time
        state = spark.read.parquet(f"{base}/state")
    text = F.coalesce(F.col("document.text"), F.lit(""))
    rows = landed.select("document", "digest", locator.alias("content"))
    marked = rows.join(state, "digest")

    # Full bytes of every hit against the copy that stays. Only texts that may be hits are shuffled:
    # a small table of hashed digests, of a fixed size at most, picks them as they are read.
    hit = state.where("group_size > 1")
    place = F.pmod(F.xxhash64("digest"), F.lit(FILTER_PLACES)).alias("place")
    may_hit = landed.select("digest", text.alias("text"), locator.alias("content"), place)
    may_hit = may_hit.join(F.broadcast(hit.select(place).distinct()), "place", "left_semi").select("digest", "text", "content")
    hits = may_hit.join(hit, "digest").select("digest", "text", (F.col("content") == F.col("keep.content")).alias("kept"))
    staying = hits.where("kept").select("digest", F.col("text").alias("staying"))
    differing = hits.where("NOT kept").join(staying, "digest").where("text != staying").select("digest").distinct()
    result = marked.select(
        "document",
        "digest",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("content") == F.col("keep.content")).alias("kept"),
    )
    if not differing.take(1):
        return result
    shared = rows.join(differing, "digest", "left_semi").withColumn("text", text)
    exact = shared.groupBy("digest", "text").agg(
        F.max(F.struct(F.col("document.doc_id").alias("doc_id"), "content")).alias("keep"), F.count("*").alias("group_size")
    )
    regrouped = shared.join(exact, ["digest", "text"]).select(
        "document",
        "digest",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("content") == F.col("keep.content")).alias("kept"),
    )
    return result.join(differing, "digest", "left_anti").select(*result.columns).unionByName(regrouped)
