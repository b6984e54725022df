"""Dispersion and outlier treatment per group, by Tukey's interquartile fences.

With ``iqr = q3 - q1`` the fences are ``q1 - k * iqr`` and ``q3 + k * iqr``
(``k = 1.5``). The lower fence can be floored (by default at 0, so
negative values always count as low outliers); ``lower_floor=None`` turns the
floor off. Statistics are one row per group and are attached to the rows by a
join on the group keys, which Spark broadcasts when the statistics are small.
Rows whose group key is NULL have no statistics and drop out of row-level
treatments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicframe.operators.keys import CONST_KEY, group_keys, drop_const_key, join_on_keys
from civicframe.operators.quantiles import DEFAULT_MAX_TASK_VALUES, exact_quantiles
from civicframe.session import materialize

QUARTILES = (0.25, 0.5, 0.75)
STAT_COLUMNS = ("q1", "median", "q3", "stddev", "iqr", "lower_bound", "upper_bound")


def group_dispersion(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    k: float = 1.5,
    lower_floor: float | None = 0.0,
    prefix: str | None = None,
    max_task_values: int = DEFAULT_MAX_TASK_VALUES,
    distinct_bound: int | None = None,
) -> DataFrame:
    """Quartiles, sample standard deviation, IQR and fences per group.

    One row per group with at least one non-NULL value. ``keys=[]`` describes
    the whole column. ``prefix`` names the statistics ``<prefix>_q1`` etc.
    """
    q = exact_quantiles(
        df,
        keys,
        value,
        QUARTILES,
        ["q1", "median", "q3"],
        max_task_values=max_task_values,
        stddev="stddev",
        distinct_bound=distinct_bound,
    )
    iqr = F.col("q3") - F.col("q1")
    lower = F.col("q1") - F.lit(k) * iqr
    if lower_floor is not None:
        lower = F.greatest(F.lit(float(lower_floor)), lower)
    out = q.select(
        *[F.col(c) for c in keys],
        "q1",
        "median",
        "q3",
        "stddev",
        iqr.alias("iqr"),
        lower.alias("lower_bound"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_bound"),
    )
    if prefix:
        out = out.select(
            *[F.col(c) for c in keys], *[F.col(c).alias(f"{prefix}_{c}") for c in STAT_COLUMNS]
        )
    return out


def global_dispersion(df: DataFrame, value: str, **kwargs) -> DataFrame:
    """Whole-column dispersion: ``group_dispersion`` with no keys."""
    return group_dispersion(df, [], value, **kwargs)


def attach_group_stats(df: DataFrame, stats: DataFrame, keys: Sequence[str], every_row: bool = False) -> DataFrame:
    """Put each group's statistics on its rows; rows with a NULL key drop.

    Rows of groups without statistics, whose values are all NULL, stay only if ``every_row``.
    """
    how = "left" if every_row else "inner"
    if not keys or list(keys) == [CONST_KEY]:
        return df.join(F.broadcast(stats.drop(CONST_KEY)), F.lit(True), how)
    # Stored first, so that Spark knows how small the statistics are and broadcasts them instead of
    # shuffling all rows by a few large groups.
    return df.dropna(subset=list(keys)).join(materialize(stats, "group_stats"), list(keys), how)


def _value(value: str) -> Column:
    return F.col(value).cast("double")


def group_outlier_counts(
    df: DataFrame, keys: Sequence[str], value: str, stats: DataFrame | None = None, **kwargs
) -> DataFrame:
    """Dispersion plus counts of values strictly below and above each group's own fences."""
    stats = stats if stats is not None else group_dispersion(df, keys, value, **kwargs)
    rows, gk = group_keys(df.select(*keys, value), keys)
    st, _ = group_keys(stats, keys)
    v = _value(value)
    counts = (
        attach_group_stats(rows, st.select(*gk, "lower_bound", "upper_bound"), gk)
        .groupBy(*gk)
        .agg(
            F.count_if(v < F.col("lower_bound")).alias("lower_outliers"),
            F.count_if(v > F.col("upper_bound")).alias("upper_outliers"),
        )
    )
    return drop_const_key(join_on_keys(st, counts, gk, "left")).fillna(
        0, ["lower_outliers", "upper_outliers"]
    )


def drop_group_outliers(
    df: DataFrame, keys: Sequence[str], value: str, stats: DataFrame | None = None, **kwargs
) -> DataFrame:
    """Keep rows within their group's fences, fences included; NULL values drop."""
    stats = stats if stats is not None else group_dispersion(df, keys, value, **kwargs)
    v = _value(value)
    kept = attach_group_stats(df, stats.select(*keys, "lower_bound", "upper_bound"), keys).where(
        (v >= F.col("lower_bound")) & (v <= F.col("upper_bound"))
    )
    return kept.select(*df.columns)


def cap_group_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    stats: DataFrame | None = None,
    replace_lower: bool = True,
    replace_upper: bool = True,
    **kwargs,
) -> DataFrame:
    """Replace values at or past a fence with that fence, keeping every row.

    The lower side is treated first and the upper test sees its result. The
    treated value is a double; NULL values stay NULL. Input columns and their
    order are kept.
    """
    stats = stats if stats is not None else group_dispersion(df, keys, value, **kwargs)
    v = _value(value)
    if replace_lower:
        v = F.when(v <= F.col("lower_bound"), F.col("lower_bound")).otherwise(v)
    if replace_upper:
        v = F.when(v >= F.col("upper_bound"), F.col("upper_bound")).otherwise(v)
    joined = attach_group_stats(df, stats.select(*keys, "lower_bound", "upper_bound"), keys, every_row=True)
    return joined.select(*[v.alias(c) if c == value else F.col(c) for c in df.columns])


def median_group_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    stats: DataFrame | None = None,
    replace_lower: bool = True,
    replace_upper: bool = True,
    **kwargs,
) -> DataFrame:
    """Replace values at or past a fence with the group median, keeping every row."""
    stats = stats if stats is not None else group_dispersion(df, keys, value, **kwargs)
    v = _value(value)
    hit = F.lit(False)
    if replace_lower:
        hit = hit | (v <= F.col("lower_bound"))
    if replace_upper:
        hit = hit | (v >= F.col("upper_bound"))
    treated = F.when(hit, F.col("median")).otherwise(v)
    joined = attach_group_stats(
        df, stats.select(*keys, "median", "lower_bound", "upper_bound"), keys, every_row=True
    )
    return joined.select(*[treated.alias(c) if c == value else F.col(c) for c in df.columns])


def replace_global_outliers(
    df: DataFrame,
    value: str,
    use_median: bool = False,
    replace_lower: bool = True,
    replace_upper: bool = True,
    **kwargs,
) -> DataFrame:
    """Cap (or median-replace) with one set of whole-column fences."""
    fn = median_group_outliers if use_median else cap_group_outliers
    return fn(df, [], value, replace_lower=replace_lower, replace_upper=replace_upper, **kwargs)


def box_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    k: float = 1.5,
    max_task_values: int = DEFAULT_MAX_TASK_VALUES,
    distinct_bound: int | None = None,
) -> DataFrame:
    """Box-plot figures per group: quartiles, unfloored fences, whiskers and outliers.

    Whiskers are the most extreme observed values inside the fences.
    """
    stats = group_dispersion(
        df, keys, value, k=k, lower_floor=None, max_task_values=max_task_values, distinct_bound=distinct_bound
    )
    rows, gk = group_keys(df.select(*keys, value), keys)
    st, _ = group_keys(stats, keys)
    v = _value(value)
    lo, hi = F.col("lower_bound"), F.col("upper_bound")
    figures = (
        attach_group_stats(rows, st.select(*gk, "lower_bound", "upper_bound"), gk)
        .groupBy(*gk)
        .agg(
            F.min(F.when(v >= lo, v)).alias("lower_whisker"),
            F.max(F.when(v <= hi, v)).alias("upper_whisker"),
            F.count_if((v < lo) | (v > hi)).alias("outliers"),
            F.count(v).alias("n"),
            F.max(v).alias("max_value"),
        )
    )
    return drop_const_key(join_on_keys(st, figures, gk))


def box_outlier_rows(
    df: DataFrame, keys: Sequence[str], value: str, stats: DataFrame | None = None, k: float = 1.5
) -> DataFrame:
    """The rows a box plot draws beyond its whiskers (strictly outside the unfloored fences)."""
    stats = stats if stats is not None else group_dispersion(df, keys, value, k=k, lower_floor=None)
    v = _value(value)
    out = attach_group_stats(df, stats.select(*keys, "lower_bound", "upper_bound"), keys).where(
        (v < F.col("lower_bound")) | (v > F.col("upper_bound"))
    )
    return out.select(*df.columns)
