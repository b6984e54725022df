"""The operators of this subpackage applied to the tables of a folder.

Every function takes ``(spark, folder)``, where ``folder`` holds
``documents``, ``labels``, ``embeddings``, ``pages`` and ``conversations`` as Parquet, and
reads the whole table it is about.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.llm import (
    chat,
    exact_dedup,
    licenses,
    near_dedup,
    nearest,
    packing,
    pages,
    phrases,
    pieces,
    quality,
    sharding,
    toxicity,
)
from civicframe.llm.labelled import held_out


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def known_license_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are a known licence or state one in a line."""
    return licenses.license_scan(table(spark, folder, "documents"), licenses.known_licenses(spark))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; ``predicted`` is 1 from a score of 0.5."""
    documents = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(documents, table(spark, folder, "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector."""
    embeddings = table(spark, folder, "embeddings")
    return nearest.nearest(embeddings, embeddings.where("vec_id % 20 = 0"), 20)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The row that stays for every document when equal texts are merged."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; ``predicted`` is 1 from a score of 0.3."""
    documents = table(spark, folder, "documents")
    model = quality.fit_quality(documents, table(spark, folder, "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD_FROM).cast("int"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every text, and whether decoding them gives the text back."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = table(spark, folder, "documents").withColumn("ids", pieces.encoded(F.col("text"), model_file))
    restored = pieces.decoded(F.col("ids"), model_file).eqNullSafe(F.col("text"))
    return documents.select("doc_id", "ids", restored.alias("restored"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty-four shards of nearly equal bytes. Shards follow sizes, so one more shard would move any row."""
    placed = sharding.balanced_shards(table(spark, folder, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"))


def chat_training_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Chat texts of the conversations that are no snapshot of a longer one."""
    return chat.chat_texts(table(spark, folder, "conversations"))


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words that hold together best, in every language."""
    return phrases.collocations(table(spark, folder, "documents"), 2000)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return pages.main_texts(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
