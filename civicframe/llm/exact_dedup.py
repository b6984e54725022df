"""Exact duplicates by content, with groups of any size.

Copies are combined in three steps, and every step compares whole normalised
texts, not only their digests: within each input partition, within salted
parts of a digest's rows, and over the salts' winners. A text that fills a
third of the table therefore reaches the last step as a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicframe.session import materialize

#: White space that does not count when texts are compared: space, tab, line breaks, vertical tab and form feed.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SALTS = 16


def normalised(text: Column) -> Column:
    """The text without white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def text_digest(text: Column) -> Column:
    """Digest that equal texts share."""
    return F.sha2(normalised(text), 256)


def exact_duplicates(documents: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they agree after all white space is deleted; NULL
    counts as empty. Of equal texts the one with the most characters stays,
    then the smallest ``doc_id`` (a NULL id loses). If rows repeat that id, one
    of them stays. ``text_sha256`` is the digest of the normalised text.
    """
    chars = F.coalesce(F.char_length("text"), F.lit(0))
    rows = documents.select("doc_id", chars.alias("chars"), normalised(F.col("text")).alias("content"))
    rows = rows.withColumn("text_sha256", F.sha2("content", 256))
    better = F.struct((-F.col("chars")).alias("shorter"), F.isnull("doc_id").alias("no_id"), F.col("doc_id").alias("keep_id"))
    by_salt = (
        rows.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("text_sha256", "salt", "content")
        .agg(F.min(better).alias("best"), F.count("*").alias("copies"))
    )
    winners = by_salt.groupBy("text_sha256", "content").agg(F.min("best").alias("best"), F.sum("copies").alias("group_size"))
    winners = winners.select("text_sha256", (-F.col("best.shorter")).alias("chars"), "best.keep_id", "group_size")

    # Rows without their text; the number tells apart rows that repeat an id.
    members = materialize(
        rows.select("doc_id", "chars", "text_sha256", F.monotonically_increasing_id().alias("row")), "dedup-members"
    )
    first = members.groupBy("text_sha256", "chars", "doc_id").agg(F.min("row").alias("keep_row"))
    winners = winners.join(
        first.withColumnRenamed("text_sha256", "sha").withColumnRenamed("chars", "long"),
        (F.col("sha") == F.col("text_sha256")) & (F.col("long") == F.col("chars")) & F.col("doc_id").eqNullSafe(F.col("keep_id")),
    ).select("text_sha256", "keep_id", "group_size", "keep_row")
    return members.join(winners, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )
