"""Asset-value reports: dispersion per asset type, outlier treatments and extremes.

All start from the priced assets, the rows the cleaning keeps just before its
fence step (ordinary election, parsed value above zero, repeats collapsed).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.functions import trimmed_int
from civicframe.operators.aggregates import describe_numeric
from civicframe.operators.keys import join_on_keys
from civicframe.operators.ordering import running_sum, top_k_rows
from civicframe.operators.outliers import (
    box_outlier_rows,
    box_stats,
    cap_group_outliers,
    drop_group_outliers,
    group_dispersion,
    group_outlier_counts,
    median_group_outliers,
)
from civicframe.operators.quantiles import approx_quantiles
from civicframe.plans.election import ASSET_COLUMNS, PRICED_ASSETS_SQL, priced_assets_df
from civicframe.session import materialize
from civicframe.sources.tables import read_assets

TYPE = ["asset_type"]
DISPERSION_COLUMNS = ("q1", "median", "q3", "stddev", "iqr", "lower_bound", "upper_bound")


def _priced(spark: SparkSession, folder: str) -> DataFrame:
    return priced_assets_df(read_assets(spark, folder))


def _stored_priced(spark: SparkSession, folder: str, columns: tuple[str, ...]) -> DataFrame:
    """The priced assets' needed columns written once, for reports that read them
    several times (group measurement, ranking, the row pass)."""
    return materialize(_priced(spark, folder).select(*columns), "priced_assets")


def asset_type_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset type: quartiles, sample deviation, IQR and zero-floored fences."""
    return group_dispersion(_stored_priced(spark, folder, ("asset_type", "asset_value")), TYPE, "asset_value").select(
        "asset_type", *DISPERSION_COLUMNS
    )


def asset_type_outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset type: the fences and values strictly outside each, by the type's own fences."""
    return group_outlier_counts(_stored_priced(spark, folder, ("asset_type", "asset_value")), TYPE, "asset_value").select(
        "asset_type", *DISPERSION_COLUMNS, "lower_outliers", "upper_outliers"
    )


def asset_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot figures per asset type, with unfloored fences."""
    return box_stats(_stored_priced(spark, folder, ("asset_type", "asset_value")), TYPE, "asset_value").select(
        "asset_type", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def asset_box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Asset rows a box plot draws beyond its whiskers, per asset type."""
    rows = _stored_priced(spark, folder, ("candidate_id", "unit_id", "asset_type", "asset_value"))
    return box_outlier_rows(rows, TYPE, "asset_value")


def outlier_treatment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset type: rows, means and fences before and after outlier removal."""
    priced = _stored_priced(spark, folder, ASSET_COLUMNS)
    stats = group_dispersion(priced, TYPE, "asset_value")
    after = drop_group_outliers(priced, TYPE, "asset_value", stats=stats)
    before_agg = priced.groupBy("asset_type").agg(
        F.count(F.lit(1)).alias("rows_before"), F.avg(F.col("asset_value").cast("double")).alias("mean_before")
    )
    after_agg = after.groupBy("asset_type").agg(
        F.count(F.lit(1)).alias("rows_after"), F.avg(F.col("asset_value").cast("double")).alias("mean_after")
    )
    out = join_on_keys(before_agg, after_agg, TYPE, "left")
    out = join_on_keys(out, stats.select("asset_type", "lower_bound", "upper_bound"), TYPE, "left")
    rows_after = F.coalesce(F.col("rows_after"), F.lit(0)).cast("bigint")
    return out.select(
        "asset_type",
        F.col("rows_before").cast("bigint").alias("rows_before"),
        rows_after.alias("rows_after"),
        (F.col("rows_before") - rows_after).cast("bigint").alias("removed"),
        "lower_bound",
        "upper_bound",
        "mean_before",
        "mean_after",
    )


def _treated(df: DataFrame) -> DataFrame:
    return df.select(
        "candidate_id", "unit_id", "election_id", "asset_type", F.col("asset_value").cast("double")
    )


def asset_value_capping(spark: SparkSession, folder: str) -> DataFrame:
    """Cap asset values at their type's fences instead of dropping them; every row kept."""
    rows = _stored_priced(spark, folder, ("candidate_id", "unit_id", "election_id", "asset_type", "asset_value"))
    return _treated(cap_group_outliers(rows, TYPE, "asset_value"))


def asset_value_median_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replace values at or beyond their type's fences with the type's median."""
    rows = _stored_priced(spark, folder, ("candidate_id", "unit_id", "election_id", "asset_type", "asset_value"))
    return _treated(median_group_outliers(rows, TYPE, "asset_value"))


def _quartile(p: float) -> Column:
    """The value at position ``p * (rows - 1)`` of the present rows, interpolated as Spark's ``percentile`` does."""
    position = p * (F.col("rows") - 1)
    low, high = F.floor(position), F.ceil(position)
    # Ranks go on through all types; the first of the present rows has the rank ``before + 1``.
    at_low, at_high = (F.min(F.when(F.col("rank") > F.col("before") + k, F.col("value"))) for k in (low, high))
    between = F.first(high - position) * at_low + F.first(position - low) * at_high
    return F.when(F.first(low == high), at_low).otherwise(between)


def stable_fences(priced: DataFrame) -> tuple[DataFrame, int]:
    """``asset_type, lowest, highest``: the values that repeated fence removal leaves, and the passes it takes.

    Removal only cuts off both ends of a type's values. So the passes run over
    the distinct values with their running row counts, stored once, and each
    one is two aggregations per type. Types without a change are done. NULL
    types have no fences.
    """
    counts = priced.where("asset_type IS NOT NULL AND asset_value IS NOT NULL").groupBy("asset_type", "asset_value").agg(
        F.count("*").alias("times")
    )
    ranked = running_sum(counts, "asset_type", ["asset_value"], "times", running="rank")
    values = materialize(
        ranked.select("asset_type", F.col("asset_value").cast("double").alias("value"), "times", F.col("rank").cast("long").alias("rank")),
        "ranked_values",
    )

    def present(rows: DataFrame) -> DataFrame:
        return rows.groupBy("asset_type").agg(
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            F.min(F.col("rank") - F.col("times")).alias("before"),
            F.sum("times").alias("rows"),
        )

    active, settled, passes = materialize(present(values), "present_values"), [], 0
    while active.count():  # every pass but the last removes rows
        passes += 1
        rows = values.join(active, "asset_type").where("value BETWEEN lowest AND highest")
        q = rows.groupBy("asset_type").agg(_quartile(0.25).alias("q1"), _quartile(0.75).alias("q3"), F.first("rows").alias("rows_before"))
        iqr = F.col("q3") - F.col("q1")
        fences = q.select(
            "asset_type", "rows_before", F.greatest(F.lit(0.0), F.col("q1") - 1.5 * iqr).alias("lower"), (F.col("q3") + 1.5 * iqr).alias("upper")
        )
        fences = materialize(fences, "fences")
        left = present(rows.drop("lowest", "highest", "before", "rows").join(fences, "asset_type").where("value BETWEEN lower AND upper"))
        left = materialize(left.join(fences.select("asset_type", "rows_before"), "asset_type"), "present_values")
        settled.append(left.where("rows = rows_before").select("asset_type", "lowest", "highest"))
        active = left.where("rows < rows_before").drop("rows_before")
    return reduce(DataFrame.unionByName, settled, active.select("asset_type", "lowest", "highest")), max(passes, 1)


def iterative_outlier_removal_df(priced: DataFrame) -> DataFrame:
    """Repeat per-type fence removal until a pass removes nothing; ``passes`` counts that last pass too.

    The rows are read twice, to count their values and to keep those between the final fences.
    """
    priced = materialize(priced, "priced_assets")
    fences, passes = stable_fences(priced)
    value = F.col("asset_value").cast("double")
    kept = priced.join(materialize(fences, "final_fences"), "asset_type").where(value.between(F.col("lowest"), F.col("highest")))
    return kept.select(*priced.columns, F.lit(passes).cast("int").alias("passes"))


def iterative_outlier_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per-asset-type fence removal repeated to a fixed point, with the pass count."""
    rows = _priced(spark, folder).select("candidate_id", "unit_id", "asset_type", "asset_value")
    return iterative_outlier_removal_df(rows)


def approx_asset_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset type: approximate quartiles with bounded memory, and the exact count."""
    return approx_quantiles(
        _priced(spark, folder), TYPE, "asset_value", [0.25, 0.5, 0.75], ["q1", "median", "q3"]
    ).select("asset_type", F.col("n").cast("bigint").alias("n"), "q1", "median", "q3")


def asset_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, minimum and maximum of priced asset values, as numbers."""
    return describe_numeric(_priced(spark, folder), ["asset_value"]).select(
        "column_name", F.col("count").cast("bigint").alias("count"), "mean", "stddev", "min", "max"
    )


def largest_assets(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` largest priced asset declarations, ranked."""
    rows = _priced(spark, folder).withColumn("asset_order", trimmed_int("asset_order_text"))
    order = [
        F.col("asset_value").desc(),
        F.col("candidate_id").asc(),
        F.col("asset_order").asc(),
        F.col("updated_date").asc(),
        F.col("updated_time").asc(),
    ]
    top = top_k_rows(rows, order, k)
    return top.select(
        "rank", "candidate_id", "unit_id", F.col("asset_order").cast("int"), "asset_type", "asset_value"
    )


# Reference SQL (DuckDB) for the exactly defined reports.

ASSET_TYPE_DISPERSION_SQL = f"""
WITH s AS (
  SELECT asset_type,
         quantile_cont(CAST(asset_value AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(asset_value AS DOUBLE), 0.5) AS median,
         quantile_cont(CAST(asset_value AS DOUBLE), 0.75) AS q3,
         stddev_samp(CAST(asset_value AS DOUBLE)) AS stddev
  FROM ({PRICED_ASSETS_SQL}) p GROUP BY asset_type)
SELECT asset_type, q1, median, q3, stddev, q3 - q1 AS iqr,
       greatest(0, q1 - 1.5 * (q3 - q1)) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM s
"""

ASSET_TYPE_OUTLIER_COUNTS_SQL = f"""
WITH d AS ({ASSET_TYPE_DISPERSION_SQL})
SELECT d.*,
       (SELECT count(*) FROM ({PRICED_ASSETS_SQL}) p
        WHERE p.asset_type = d.asset_type AND CAST(p.asset_value AS DOUBLE) < d.lower_bound) AS lower_outliers,
       (SELECT count(*) FROM ({PRICED_ASSETS_SQL}) p
        WHERE p.asset_type = d.asset_type AND CAST(p.asset_value AS DOUBLE) > d.upper_bound) AS upper_outliers
FROM d
"""

ASSET_BOX_STATS_SQL = f"""
WITH p AS ({PRICED_ASSETS_SQL}),
s AS (SELECT asset_type,
             quantile_cont(CAST(asset_value AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(asset_value AS DOUBLE), 0.5) AS median,
             quantile_cont(CAST(asset_value AS DOUBLE), 0.75) AS q3
      FROM p GROUP BY asset_type),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM s)
SELECT f.asset_type, f.q1, f.median, f.q3,
       min(CAST(p.asset_value AS DOUBLE)) FILTER (WHERE CAST(p.asset_value AS DOUBLE) >= f.lo) AS lower_whisker,
       max(CAST(p.asset_value AS DOUBLE)) FILTER (WHERE CAST(p.asset_value AS DOUBLE) <= f.hi) AS upper_whisker,
       count(*) FILTER (WHERE CAST(p.asset_value AS DOUBLE) < f.lo OR CAST(p.asset_value AS DOUBLE) > f.hi) AS outliers
FROM f JOIN p USING (asset_type)
GROUP BY f.asset_type, f.q1, f.median, f.q3
"""

ASSET_BOX_OUTLIERS_SQL = f"""
WITH p AS ({PRICED_ASSETS_SQL}),
s AS (SELECT asset_type,
             quantile_cont(CAST(asset_value AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(asset_value AS DOUBLE), 0.75) AS q3
      FROM p GROUP BY asset_type)
SELECT p.candidate_id, p.unit_id, p.asset_type, p.asset_value
FROM p JOIN s USING (asset_type)
WHERE CAST(p.asset_value AS DOUBLE) < s.q1 - 1.5 * (s.q3 - s.q1)
   OR CAST(p.asset_value AS DOUBLE) > s.q3 + 1.5 * (s.q3 - s.q1)
"""

OUTLIER_TREATMENT_REPORT_SQL = f"""
WITH p AS ({PRICED_ASSETS_SQL}),
d AS ({ASSET_TYPE_DISPERSION_SQL}),
a AS (SELECT p.* FROM p JOIN d USING (asset_type)
      WHERE CAST(p.asset_value AS DOUBLE) BETWEEN d.lower_bound AND d.upper_bound),
b AS (SELECT asset_type, count(*) AS rows_before, avg(CAST(asset_value AS DOUBLE)) AS mean_before FROM p GROUP BY 1),
c AS (SELECT asset_type, count(*) AS rows_after, avg(CAST(asset_value AS DOUBLE)) AS mean_after FROM a GROUP BY 1)
SELECT b.asset_type, b.rows_before, coalesce(c.rows_after, 0) AS rows_after,
       b.rows_before - coalesce(c.rows_after, 0) AS removed, d.lower_bound, d.upper_bound,
       b.mean_before, c.mean_after
FROM b LEFT JOIN c USING (asset_type) LEFT JOIN d USING (asset_type)
"""

ASSET_VALUE_CAPPING_SQL = f"""
WITH p AS ({PRICED_ASSETS_SQL}),
d AS ({ASSET_TYPE_DISPERSION_SQL}),
l AS (SELECT p.*, d.lower_bound, d.upper_bound,
             CASE WHEN CAST(asset_value AS DOUBLE) <= d.lower_bound THEN d.lower_bound
                  ELSE CAST(asset_value AS DOUBLE) END AS v1
      FROM p JOIN d USING (asset_type))
SELECT candidate_id, unit_id, election_id, asset_type,
       CASE WHEN v1 >= upper_bound THEN upper_bound ELSE v1 END AS asset_value
FROM l
"""

ASSET_VALUE_MEDIAN_REPLACE_SQL = f"""
WITH p AS ({PRICED_ASSETS_SQL}),
d AS ({ASSET_TYPE_DISPERSION_SQL})
SELECT candidate_id, unit_id, election_id, asset_type,
       CASE WHEN CAST(asset_value AS DOUBLE) <= d.lower_bound OR CAST(asset_value AS DOUBLE) >= d.upper_bound
            THEN d.median ELSE CAST(asset_value AS DOUBLE) END AS asset_value
FROM p JOIN d USING (asset_type)
"""

ASSET_VALUE_SUMMARY_SQL = f"""
SELECT 'asset_value' AS column_name, count(asset_value) AS count, avg(CAST(asset_value AS DOUBLE)) AS mean,
       stddev_samp(CAST(asset_value AS DOUBLE)) AS stddev, min(CAST(asset_value AS DOUBLE)) AS min,
       max(CAST(asset_value AS DOUBLE)) AS max
FROM ({PRICED_ASSETS_SQL}) p
"""

LARGEST_ASSETS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY asset_value DESC, candidate_id, TRY_CAST(trim(asset_order_text) AS INTEGER),
                               updated_date, updated_time) AS INTEGER) AS rank,
       candidate_id, unit_id, TRY_CAST(trim(asset_order_text) AS INTEGER) AS asset_order, asset_type, asset_value
FROM ({PRICED_ASSETS_SQL}) p
ORDER BY rank
LIMIT 20
"""
