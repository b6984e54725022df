"""Training texts from logged conversations, without the log's repeated snapshots.

A chat log often stores a conversation again after every turn, so most entries
are the beginning of a longer one. Each turn gets a hash of all turns up to it.
A conversation whose whole hash occurs as a shorter prefix elsewhere is a
snapshot and goes; the rest is rendered with a chat template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, turns, h1, h2`` per turn: a 128-bit hash of the turns up to ``place`` of ``turns``.

    Every turn is hashed with its place, and a running exclusive-or joins the
    hashes. Texts are hashed before rows are shuffled. A turn that repeats
    exactly counts once; a NULL role or text counts as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"))
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    key = F.struct("turn", "a", "b")
    turns = turns.withColumn("repeated", F.coalesce(key.eqNullSafe(F.lag(key).over(order)), F.lit(False)))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.where(~F.col("repeated")).withColumn("place", F.row_number().over(order))
    return turns.select(
        "conv_id",
        "place",
        F.max("place").over(Window.partitionBy("conv_id")).alias("turns"),
        F.bit_xor(F.xxhash64("place", "a", "b")).over(running).alias("h1"),
        F.bit_xor(F.xxhash64("b", "a", "place")).over(running).alias("h2"),
    )


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns`` of conversations that no longer one begins with; of equal ones the smallest id."""
    hashes = prefix_hashes(conversations)
    whole = hashes.where("place = turns").groupBy("place", "h1", "h2").agg(F.min(F.struct(F.isnull("conv_id"), "conv_id")).alias("best"))
    shorter = hashes.where("place < turns").select("place", "h1", "h2").distinct()
    return whole.join(shorter, ["place", "h1", "h2"], "left_anti").select("best.conv_id", F.col("place").alias("turns"))


def rendered(turns: Column) -> Column:
    """Chat text of an array of turns; a marker inside a text is broken up so that it can't end the turn."""
    plain = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |"))
    line = lambda t: F.concat(F.lit(TURN_START), plain(t["role"]), F.lit("\n"), plain(t["text"]), F.lit(TURN_END + "\n"))
    return F.array_join(F.transform(turns, line), "")


def chat_texts(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns, text`` of every maximal conversation, its turns in order.

    Turns with equal numbers are ordered by their hashes. Rows without a
    ``conv_id`` form one conversation.
    """
    kept = maximal_conversations(conversations).withColumnRenamed("conv_id", "kept_id")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"), "role", "text")
    return (
        conversations.select("conv_id", "turn", "role", "text")
        .join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
        .groupBy("conv_id", "turns")
        .agg(F.array_sort(F.collect_set(turn)).alias("all"))
        .select("conv_id", "turns", rendered(F.col("all")).alias("text"))
    )
