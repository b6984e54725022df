"""Helpers for grouping keys that may hold NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONST_KEY = "__all"


def group_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Return the frame and key list to group by; no keys means one whole-table group."""
    if keys:
        return df, list(keys)
    return df.withColumn(CONST_KEY, F.lit(0)), [CONST_KEY]


def drop_const_key(df: DataFrame) -> DataFrame:
    return df.drop(CONST_KEY) if CONST_KEY in df.columns else df


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key.

    Grouped results keep NULL as a group value, so joining two of them back
    together must treat NULL keys as equal. The condition stays an equi-join,
    so Spark still hash-partitions (or broadcasts) it.
    """
    keys = [k for k in keys if k != CONST_KEY]
    if not keys:
        # Without keys the right side is a whole-table aggregate of one row.
        return left.join(F.broadcast(right.drop(CONST_KEY)), F.lit(True), how)
    right = right.drop(CONST_KEY)
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys],
        *[F.col(c) for c in right.columns if c not in keys],
    )
    cond: Column | None = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])
