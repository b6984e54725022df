"""Shards of nearly equal size whose equal texts stay together.

Groups are dealt by the longest-processing-time rule: the largest first, each
to the shard that has the least so far, found through a heap. To deal any
number of groups on one machine, groups are first gathered by the hash of
their text into a fixed number of bundles; a bundle is dealt as a whole.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.session import materialize

#: Bundles in all. Each has about 0.04 % of a shard of 24, which bounds how far shards can differ.
BUNDLES = 1 << 16
#: Rows of a bundle that one task numbers.
PART_ROWS = 10_000


def deal(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of every bundle. Equal sizes go by bundle number, equal loads by shard number."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for bundle, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed[bundle] = shard
    return placed


def balanced_shards(documents: DataFrame, shards: int = 24, bundles: int = BUNDLES) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row, repeated rows included.

    ``size`` is the text's UTF-8 bytes plus 8, and NULL counts as empty.
    ``slot`` numbers a shard's rows from 0 without gaps.
    """
    spark: SparkSession = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        documents.select(
            "doc_id",
            (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(bundles)).cast("int").alias("bundle"),
        ),
        "shard-rows",
    )
    # At most one row per bundle comes to the driver, whatever the table's size.
    loads = rows.groupBy("bundle").agg(F.sum("size"), F.count("*")).collect()
    placed = deal({bundle: size for bundle, size, _ in loads}, shards)
    plan = spark.createDataFrame(
        [(bundle, placed[bundle], 1 + count // PART_ROWS) for bundle, _, count in loads], "bundle int, shard int, parts int"
    )
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    rows = rows.join(F.broadcast(plan), "bundle").withColumn("part", part).drop("parts")
    before = Window.partitionBy("shard").orderBy("bundle", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "bundle", "part").agg(F.count("*").alias("count"))
    offsets = offsets.select("bundle", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("bundle", "part").orderBy("doc_id", "size"))
    return (
        rows.withColumn("within", within)
        .join(offsets, ["bundle", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("within") - 1).alias("slot"))
    )
