"""From raw documents to packed training sequences.

Toxic documents go, then exact copies, then near copies, and what is left is packed. Each stage
takes ``(spark, docs, sf_dir)``, where ``docs`` is a stored table with the columns of
``documents`` and ``sf_dir`` the folder that also has ``labels``. A stage's result is written as
Parquet to the cluster's shared folder and read again as the next one's ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veiled_orders.llm import exact_dedup, queries, shingle_join, toxicity
from veiled_orders.storage import checkpoint_root


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without those that score as toxic. NULL and empty texts stay."""
    model = queries.toxicity_model(spark, docs, sf_dir)
    whole = docs.select(F.struct("*").alias("document"), "text")
    scored = toxicity.score(whole, model, keep=("document",))
    return scored.where(F.col("score") < queries.TOXIC_SCORE).select("document.*")


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the largest ``doc_id``."""
    return exact_dedup.mark_copies(docs).where("kept").select("document.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the first in ``docs``; texts without words all stay.

    Rows are told apart by their place in the stored table, so ids may repeat or be NULL.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("document"))
    groups = shingle_join.near_duplicates(rows.select("doc_id", F.col("document.text").alias("text")))
    staying = groups.where("doc_id = component_id").select("doc_id")
    return rows.join(staying, "doc_id", "left_semi").select("document.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` tokenised, cut and packed: a row for each piece with its token ids, sequence and offset."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; returns the packed pieces."""
    base = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
