"""Labelled training rows for the text classifiers, and their held-out fold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all ids that no classifier may learn from; False for a NULL id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Up to ``max_rows`` labelled texts outside the held-out fold: ``pick``, ``text``, ``label``.

    The rows with the smallest hash of ``doc_id`` are taken, so the sample is
    the same on every run. Labels that are NULL or contradict each other are
    left out. Only ids and labels of the bounded sample are broadcast.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("most"))
        .where(F.col("label") == F.col("most"))
        .select("doc_id", F.col("label").cast("int").alias("label"), F.xxhash64("doc_id").alias("pick"))
        .orderBy("pick", "doc_id")
        .limit(max_rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("pick", "text", "label")
