"""Sorting, top-k and running sums in a global order.

A window with no partition key moves every row into one task. Running sums
and positions over a whole table therefore range-partition the rows on their
full order, sum within each partition, and add the totals of the partitions
before it. Since the tie-breakers take part in the ranges, a heavily repeated
value is split like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicframe.functions.recode import category_position
from civicframe.session import materialize


def sort_by_category_order(
    df: DataFrame,
    column: str,
    order: Sequence[str],
    ascending: bool = True,
    position: str | None = "position",
) -> DataFrame:
    """Sort by place in a fixed category list; unlisted values and NULL are dropped.

    ``position`` names the 1-based place column kept in the output (``None``
    drops it). A repeated list entry keeps its first place.
    """
    pos = category_position(column, order)
    out = df.withColumn("__pos", pos).where(F.col("__pos") > 0)
    out = out.orderBy(F.col("__pos").asc() if ascending else F.col("__pos").desc())
    if position:
        return out.withColumnRenamed("__pos", position)
    return out.drop("__pos")


def sort_rows(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sort on one or more keys (use ``F.desc`` for descending)."""
    return df.orderBy(*keys)


def top_k_rows(df: DataFrame, order: Sequence[Column], k: int, rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in a total order, planned as a distributed top-k.

    Each task keeps its own best ``k`` rows and only those meet in the final
    merge, so the work never gathers the table. ``rank`` adds the 1-based place.
    """
    top = df.orderBy(*order).limit(k)
    if rank:
        w = Window.orderBy(*order)
        top = top.withColumn(rank, F.row_number().over(w).cast("int"))
    return top


def running_sum(
    df: DataFrame,
    lead: str,
    tiebreak: Sequence[str],
    value: str | None = None,
    descending: bool = False,
    position: str = "position",
    running: str = "running_total",
    total: str = "grand_total",
    partitions: int | None = None,
) -> DataFrame:
    """Add 1-based position, running sum and grand total in a global order.

    The order is ``lead`` (descending if asked) and then the ``tiebreak``
    columns ascending, which should make the order total. NULL comes first in
    ascending and last in descending order. With ``value=None`` only positions
    are computed (the running sum counts rows). A NULL value adds nothing.

    Rows are cut into ``partitions`` ranges, by default as many as Spark's
    shuffles have; only one row per range is brought together.
    """
    order = [F.col(lead).desc() if descending else F.col(lead).asc()] + [F.col(t).asc() for t in tiebreak]
    ranges = [partitions, *order] if partitions else order
    val = F.col(value) if value else F.lit(1).cast("bigint")
    rows = df.withColumn("__val", val).repartitionByRange(*ranges).withColumn("__part", F.spark_partition_id())
    # Stored, because a second run could draw the ranges differently.
    rows = materialize(rows, "ordered")
    parts = Window.orderBy("__part")
    before, every = parts.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    offsets = (
        rows.groupBy("__part")
        .agg(F.count(F.lit(1)).alias("__rows"), F.sum("__val").alias("__sum"))
        .select(
            "__part",
            F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__rows_before"),
            F.sum("__sum").over(before).alias("__sum_before"),
            F.sum("__sum").over(every).alias(total),
        )
    )
    within = Window.partitionBy("__part").orderBy(*order)
    local = rows.withColumn("__place", F.row_number().over(within)).withColumn(
        "__run", F.sum("__val").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    run = F.coalesce(F.col("__sum_before") + F.col("__run"), "__run", "__sum_before")
    return local.join(F.broadcast(offsets), "__part").select(
        *df.columns,
        (F.col("__rows_before") + F.col("__place")).cast("bigint").alias(position),
        run.alias(running),
        total,
    )


def cumulative_proportion(
    df: DataFrame, category: str, value: str, tiebreak: Sequence[str] | None = None, **kwargs
) -> DataFrame:
    """Pareto table: each row's share and the cumulative share, by descending value."""
    tb = list(tiebreak) if tiebreak is not None else [category]
    ranked = running_sum(df, value, tb, value, descending=True, **kwargs)
    total = F.col("grand_total").cast("double")
    return ranked.select(
        *df.columns,
        "position",
        F.when(total != 0, F.col(value).cast("double") / total).alias("proportion"),
        F.when(total != 0, F.col("running_total").cast("double") / total).alias("cumulative_proportion"),
    )


def cumulative_total(
    df: DataFrame,
    category: str,
    value: str,
    tiebreak: Sequence[str] | None = None,
    percent: bool = False,
    **kwargs,
) -> DataFrame:
    """Running total by ascending value, or a running percentage from 0 to 100."""
    tb = list(tiebreak) if tiebreak is not None else [category]
    ranked = running_sum(df, value, tb, value, descending=False, **kwargs)
    if not percent:
        return ranked.drop("grand_total")
    total = F.col("grand_total").cast("double")
    return ranked.withColumn(
        "running_percent",
        F.when(total != 0, F.lit(100.0) * (F.col("running_total").cast("double") / total)),
    ).drop("grand_total")
