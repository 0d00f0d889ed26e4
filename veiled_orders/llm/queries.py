"""Each corpus operator applied to the tables of a folder, one function of (spark, folder) each.

The tables are Parquet: ``documents`` (doc_id, text, lang, source, n_chars) and ``labels``
(doc_id, quality, toxic). Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names on every machine. Intermediate files go to the shared folder in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veiled_orders.llm import (
    byte_tokens, credentials, exact_dedup, middle_spans, packing, pieces, sharding, shingle_join,
    token_counts, token_files, toxicity, word_runs,
)
from veiled_orders.storage import checkpoint_root

SEQUENCE_TOKENS = 2048


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of this run's own in the shared folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near-equal bytes, equal texts together."""
    placed = sharding.shard_documents(documents(spark, folder), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, with a checksum of each piece's ids."""
    packed = pack_documents(documents(spark, folder))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_documents(corpus: DataFrame) -> DataFrame:
    """``corpus`` cut and packed into sequences of at most 2,048 tokens: a row for each piece, with its packed 32-bit ``ids``."""
    encoded = byte_tokens.encode(corpus, tokenizer("byte_bpe_50k.json"), end_id=1, width=2)
    return byte_tokens.widened(packing.pack(packing.cut_into_pieces(encoded, SEQUENCE_TOKENS, width=2), SEQUENCE_TOKENS))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Texts encoded to SentencePiece ids and decoded again, with digests of both."""
    model = tokenizer("piece_bpe_32k.model")
    decoded = pieces.decode(pieces.encode(documents(spark, folder), model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of all documents written as Simple-8b files and read back, with a checksum of each document's ids."""
    path = new_folder(spark, "token-ids")
    token_files.write_ids(documents(spark, folder), tokenizer("byte_bpe_50k.json"), end_id=0, path=path)
    return token_files.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence."""
    counts = token_counts.count_tokens(documents(spark, folder), tokenizer("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays: the one with the largest id."""
    marked = exact_dedup.mark_copies(documents(spark, folder))
    return marked.select("document.doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


#: Documents that score at least this much count as toxic.
TOXIC_SCORE = 0.3


def toxicity_model(spark: SparkSession, corpus: DataFrame, folder: str) -> toxicity.Model:
    """A model of ``corpus``, fitted on the labels that aren't held out for testing."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.fit(corpus, labels.where(~toxicity.held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was held out."""
    corpus = documents(spark, folder)
    scored = toxicity.score(corpus, toxicity_model(spark, corpus, folder))
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate class by five-word shingles at 3/4 similarity."""
    return shingle_join.near_duplicates(documents(spark, folder))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document by kind, with the parts of credentials that stand together."""
    found = credentials.find_secrets(documents(spark, folder))
    strong = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(span_list(strong), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans")
    )


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with digests of it and of the text rebuilt from it."""
    moved = middle_spans.move_middles(documents(spark, folder))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(middle_spans.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def repeated_runs(corpus: DataFrame) -> DataFrame:
    """The longest run of repeated words in each document of ``corpus``, with digests of all runs and of the text without repeats."""
    found = word_runs.collapse_runs(corpus)
    # Of runs equally long, the one that starts first, then the one with the shorter period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    found = found.withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
