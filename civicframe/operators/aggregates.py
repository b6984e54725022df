"""Frequency tables, numeric summaries and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicframe.operators.keys import join_on_keys


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """``(value, count)`` per distinct value; NULL is a value. Sort on request."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def value_proportions(df: DataFrame, column: str, name: str = "proportion") -> DataFrame:
    """Share of rows per distinct value; the denominator includes NULL rows.

    The total is summed from the small counts table and broadcast back as
    one row, so the input is aggregated once.
    """
    counts = value_counts(df, column, "__count")
    total = counts.agg(F.sum("__count").alias("__total"))
    return counts.crossJoin(F.broadcast(total)).select(
        column, (F.col("__count") / F.col("__total")).cast("double").alias(name)
    )


def describe_numeric(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum per column (and group), as numbers.

    One row per (group, column), from a single aggregation. Without keys an
    empty table still gives a row per column, with a count of 0.
    """

    def summary(column: str) -> Column:
        value = F.col(column).cast("double")
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count(value).alias("count"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("stddev"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )

    summaries = df.groupBy(*keys).agg(F.array(*[summary(c) for c in columns]).alias("__summaries"))
    return summaries.select(*keys, F.inline("__summaries"))


def describe_by_cohort(df: DataFrame, flag: str, columns: Sequence[str]) -> DataFrame:
    """``describe_numeric`` for the true and false cohorts of a flag; NULL is in neither."""
    return describe_numeric(df.where(F.col(flag).isNotNull()), columns, [flag])


def group_extremes(df: DataFrame, key: str, value: str) -> DataFrame:
    """Maximum and minimum of ``value`` per group."""
    return df.groupBy(key).agg(F.max(value).alias(f"max_{value}"), F.min(value).alias(f"min_{value}"))


def correlation_by_cohort(
    df: DataFrame, cohort: str, x: str, y: str, cohorts: Sequence[object] | None = None
) -> DataFrame:
    """Sample Pearson correlation of ``x`` and ``y`` per cohort over complete pairs.

    NULL when fewer than two pairs or either side has no variance. With
    ``cohorts`` given, every listed cohort gets a row even when empty.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull() & F.col(cohort).isNotNull())
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    stats = pairs.groupBy(cohort).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_samp(xs, ys).alias("__cov"),
        F.stddev_samp(xs).alias("__sx"),
        F.stddev_samp(ys).alias("__sy"),
    )
    corr = F.when(
        (F.col("pairs") >= 2) & (F.col("__sx") > 0) & (F.col("__sy") > 0),
        F.col("__cov") / (F.col("__sx") * F.col("__sy")),
    )
    out = stats.select(cohort, F.col("pairs").cast("bigint").alias("pairs"), corr.alias("correlation"))
    if cohorts is not None:
        spark = df.sparkSession
        listed = spark.createDataFrame([(c,) for c in cohorts], df.select(cohort).schema)
        out = join_on_keys(listed, out, [cohort], "left").select(
            cohort, F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"), "correlation"
        )
    return out
