"""Distribution tables behind charts (histograms, density, scatter, bars), computed on Spark.

Histograms bin values into equal-width bins closed on the left, the last bin
also closed on the right; empty bins are returned, and a constant column
uses the range ``value ± 0.5``. Bins come from ``sequence`` over the small
per-group statistics table, counts from one aggregation over the values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicframe.operators.keys import drop_const_key, group_keys, join_on_keys
from civicframe.operators.quantiles import exact_quantiles
from civicframe.session import materialize

STATS = ("count", "probability", "percent", "frequency", "density")


def _vals(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    v = F.col(value).cast("double")
    return df.select(*keys, v.alias("__v")).where(F.col("__v").isNotNull() & ~F.isnan("__v"))


def _range_stats(vals: DataFrame, gk: list[str]) -> DataFrame:
    st = vals.groupBy(*gk).agg(
        F.min("__v").alias("__min"), F.max("__v").alias("__max"), F.count(F.lit(1)).alias("__m")
    )
    same = F.col("__min") == F.col("__max")
    return st.select(
        *gk,
        "__m",
        "__min",
        "__max",
        F.when(same, F.col("__min") - 0.5).otherwise(F.col("__min")).alias("__lo"),
        F.when(same, F.col("__max") + 0.5).otherwise(F.col("__max")).alias("__hi"),
    )


def _bar_height(stat: str, count: Column, width: Column) -> Column:
    """A bin's count in another unit, given the group's size ``__m``."""
    share = count / F.col("__m")
    heights = {"probability": share, "percent": share * 100, "frequency": count / width, "density": share / width}
    if stat not in heights:
        raise ValueError(f"stat must be one of {STATS}")
    return heights[stat].cast("double").alias(stat)


def _equal_bins(vals: DataFrame, gk: list[str], stats: DataFrame, stat: str) -> DataFrame:
    """Histogram of ``vals`` given per-group ``__lo``, ``__hi`` and ``__nb`` (bin count)."""
    # Stored, so that Spark knows how small the ranges are and sends them to the values.
    stats = materialize(stats, "bin_ranges")
    lo, hi, nb = F.col("__lo"), F.col("__hi"), F.col("__nb")
    binned = join_on_keys(vals, stats.select(*gk, "__lo", "__hi", "__nb"), gk)
    b = F.least(nb - 1, F.floor((F.col("__v") - lo) * nb / (hi - lo))).cast("int")
    counts = binned.groupBy(*gk, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = stats.select(
        *gk, "__lo", "__hi", "__nb", "__m", F.explode(F.sequence(F.lit(0), nb - 1)).alias("bin")
    )
    width = (hi - lo) / nb
    out = join_on_keys(all_bins, counts, gk + ["bin"], "left")
    lower = lo + F.col("bin") * width
    upper = F.when(F.col("bin") == nb - 1, hi).otherwise(lo + (F.col("bin") + 1) * width)
    count = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    cols = [*gk, F.col("bin").cast("int").alias("bin"), lower.alias("lower"), upper.alias("upper"), count.alias("count")]
    if stat != "count":
        cols.append(_bar_height(stat, count, width))
    return out.select(*cols)


def histogram_fixed_bins(
    df: DataFrame, value: str, bins: int, keys: Sequence[str] = (), stat: str = "count"
) -> DataFrame:
    """Counts in ``bins`` equal bins from each group's minimum to maximum."""
    df, gk = group_keys(df, keys)
    vals = _vals(df, gk, value)
    stats = _range_stats(vals, gk).withColumn("__nb", F.lit(int(bins)))
    return drop_const_key(_equal_bins(vals, gk, stats, stat))


def histogram_by_cohort(
    df: DataFrame, value: str, cohort: str, bins: int, stat: str = "probability"
) -> DataFrame:
    """One histogram per cohort over the cohort's own range; probabilities sum to 1 per cohort."""
    return histogram_fixed_bins(df.where(F.col(cohort).isNotNull()), value, bins, [cohort], stat)


def histogram_fixed_width(
    df: DataFrame, value: str, width: float, keys: Sequence[str] = (), stat: str = "count"
) -> DataFrame:
    """Bins of a fixed width starting at the minimum: ``max(1, ceil(range / width))`` bins."""
    df, gk = group_keys(df, keys)
    vals = _vals(df, gk, value)
    st = vals.groupBy(*gk).agg(
        F.min("__v").alias("__lo"), F.max("__v").alias("__max"), F.count(F.lit(1)).alias("__m")
    )
    nb = F.greatest(F.lit(1), F.ceil((F.col("__max") - F.col("__lo")) / F.lit(float(width)))).cast("int")
    st = st.withColumn("__nb", nb).withColumn("__hi", F.col("__lo") + F.col("__nb") * F.lit(float(width)))
    st = materialize(st, "bin_ranges")
    w = float(width)
    lo, nbc = F.col("__lo"), F.col("__nb")
    binned = join_on_keys(vals, st.select(*gk, "__lo", "__nb"), gk)
    b = F.least(nbc - 1, F.floor((F.col("__v") - lo) / F.lit(w))).cast("int")
    counts = binned.groupBy(*gk, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = st.select(*gk, "__lo", "__nb", "__m", F.explode(F.sequence(F.lit(0), nbc - 1)).alias("bin"))
    out = join_on_keys(all_bins, counts, gk + ["bin"], "left")
    count = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    cols = [
        *gk,
        F.col("bin").cast("int").alias("bin"),
        (lo + F.col("bin") * F.lit(w)).alias("lower"),
        (lo + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
        count.alias("count"),
    ]
    if stat != "count":
        cols.append(_bar_height(stat, count, F.lit(w)))
    return drop_const_key(out.select(*cols))


def auto_bin_count(m: Column, r: Column, iqr: Column) -> Column:
    """Bin count from the data: width is the smaller of Sturges' width and the
    larger of the Freedman–Diaconis width and ``range / (2 sqrt(m))``."""
    sturges = r / (F.log2(m) + 1)
    fd = 2 * iqr / F.pow(m, F.lit(1.0 / 3.0))
    width = F.least(sturges, F.greatest(fd, r / (2 * F.sqrt(m))))
    return F.when(r == 0, F.lit(1)).otherwise(F.ceil(r / width)).cast("int")


def histogram_auto(df: DataFrame, value: str, keys: Sequence[str] = (), stat: str = "count") -> DataFrame:
    """Histogram whose bin count is chosen from the data (see ``auto_bin_count``)."""
    df, gk = group_keys(df, keys)
    vals = _vals(df, gk, value)
    q = exact_quantiles(vals, gk, "__v", [0.25, 0.75], ["__q1", "__q3"])
    stats = join_on_keys(_range_stats(vals, gk), q, gk)
    r = F.col("__max") - F.col("__min")
    stats = stats.withColumn("__nb", auto_bin_count(F.col("__m").cast("double"), r, F.col("__q3") - F.col("__q1")))
    return drop_const_key(_equal_bins(vals, gk, stats, stat))


def density_curve(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from minimum to maximum.

    Bandwidth is Scott's rule, ``stddev_samp * m^(-1/5)``; the curve has unit
    area. Equal values are counted once. Every task sums the kernel terms per
    grid point, so it sends one row per point. Fewer than two values or no
    spread gives no rows.
    """
    vals = _vals(df, [], value)
    stats = vals.agg(
        F.count(F.lit(1)).alias("__m"),
        F.stddev_samp("__v").alias("__sd"),
        F.min("__v").alias("__min"),
        F.max("__v").alias("__max"),
    ).where((F.col("__m") >= 2) & (F.col("__sd") > 0))
    step = (F.col("__max") - F.col("__min")) / F.lit(points - 1)
    grid = stats.select(
        (F.col("__sd") * F.pow(F.col("__m").cast("double"), F.lit(-0.2))).alias("__h"),
        (F.col("__m") * F.col("__h") * F.lit(math.sqrt(2 * math.pi))).alias("__norm"),
        F.transform(F.sequence(F.lit(0), F.lit(points - 1)), lambda k: F.col("__min") + k * step).alias("__grid"),
    )
    counted = vals.groupBy("__v").agg(F.count(F.lit(1)).alias("__c"))
    terms = counted.crossJoin(F.broadcast(grid)).select("__v", "__c", "__h", "__norm", F.posexplode("__grid").alias("point", "x"))
    kernel = F.col("__c") * F.exp(-F.pow((F.col("x") - F.col("__v")) / F.col("__h"), 2) / 2)
    return terms.groupBy("point", "x").agg((F.sum(kernel) / F.first("__norm")).alias("density"))


def category_means(df: DataFrame, category: str, value: str, count: str | None = None) -> DataFrame:
    """One bar height per category: the mean of its values (NULL category is a bar)."""
    aggs = [F.avg(F.col(value).cast("double")).alias(f"mean_{value}")]
    if count:
        aggs.insert(0, F.count(F.lit(1)).alias(count))
    return df.groupBy(category).agg(*aggs)


def share_of_total(df: DataFrame, category: str, value: str, digits: int = 1) -> DataFrame:
    """Each row's percentage of the total, rounded half to even."""
    total = df.agg(F.sum(value).alias("__total"))
    return df.crossJoin(F.broadcast(total)).select(
        category, value, F.bround(F.lit(100.0) * F.col(value) / F.col("__total"), digits).alias("percent")
    )


def xy_points(df: DataFrame, x: str, y: str, cohort: str | None = None, name: str = "points") -> DataFrame:
    """Scatter points with equal points merged and counted (complete pairs only)."""
    keys = ([cohort] if cohort else []) + [x, y]
    return (
        df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(name))
    )
