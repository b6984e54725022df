"""Wealth reports: municipality extremes, top municipalities, Pareto and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.operators.keys import join_on_keys
from civicframe.operators.ordering import cumulative_proportion, cumulative_total, running_sum, top_k_rows
from civicframe.operators.outliers import box_stats
from civicframe.session import materialize
from civicframe.operators.quantiles import DEFAULT_MAX_TASK_VALUES, numeric_values, value_at_rank
from civicframe.plans.election import (
    CANDIDACY_TABLE_SQL,
    WEALTH_PER_CANDIDATE_SQL,
    materialized_candidacies,
    materialized_wealth,
)

TOP_UNITS = 10


def unit_wealth_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank municipalities by their largest and by their smallest candidate wealth."""
    w = materialized_wealth(spark, folder)
    ext = w.groupBy("unit_id").agg(F.max("wealth").alias("max_wealth"), F.min("wealth").alias("min_wealth"))
    by_max = running_sum(ext.select("unit_id", "max_wealth"), "max_wealth", ["unit_id"], descending=True)
    by_min = running_sum(ext.select("unit_id", "min_wealth"), "min_wealth", ["unit_id"])
    out = join_on_keys(
        ext,
        by_max.select("unit_id", F.col("position").cast("int").alias("max_rank")),
        ["unit_id"],
    )
    out = join_on_keys(out, by_min.select("unit_id", F.col("position").cast("int").alias("min_rank")), ["unit_id"])
    return out.select("unit_id", "max_wealth", "min_wealth", "max_rank", "min_rank")


def top_wealth_units(wealth: DataFrame, k: int = TOP_UNITS) -> DataFrame:
    """The ``k`` municipalities with the richest candidates, ranked (ties by unit_id)."""
    ext = wealth.groupBy("unit_id").agg(F.max("wealth").alias("__max"))
    return top_k_rows(ext, [F.col("__max").desc(), F.col("unit_id").asc()], k, rank="unit_rank").select(
        "unit_id", "unit_rank"
    )


def top_wealth_unit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate wealth row of the ten municipalities whose richest candidate is richest."""
    w = materialized_wealth(spark, folder)
    top = top_wealth_units(w)
    return w.join(F.broadcast(top), "unit_id").select("unit_id", "candidate_id", "wealth", "unit_rank")


def top_units_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot figures of candidate wealth within each of the ten top municipalities."""
    rows = materialize(top_wealth_unit_rows(spark, folder), "top_unit_rows")
    stats = box_stats(rows, ["unit_id"], "wealth")
    ranks = rows.select("unit_id", "unit_rank").distinct()
    return join_on_keys(stats, ranks, ["unit_id"]).select(
        "unit_id", "unit_rank", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def poorest_units_box(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate wealth in the ten municipalities whose poorest candidate is poorest, with box-plot figures."""
    wealth = materialized_wealth(spark, folder)
    poorest = wealth.groupBy("unit_id").agg(F.min("wealth").alias("__min"))
    poorest = top_k_rows(poorest, [F.col("__min").asc(), F.col("unit_id").asc()], TOP_UNITS, rank="unit_rank")
    rows = materialize(join_on_keys(wealth, F.broadcast(poorest.drop("__min")), ["unit_id"]), "poorest_unit_rows")
    figures = ("q1", "median", "q3", "lower_whisker", "upper_whisker")
    out = join_on_keys(rows, box_stats(rows, ["unit_id"], "wealth").select("unit_id", *figures), ["unit_id"])
    value = F.col("wealth").cast("double")
    outlier = (value < F.col("lower_whisker")) | (value > F.col("upper_whisker"))
    return out.select("unit_rank", "unit_id", "candidate_id", "wealth", *figures, outlier.alias("outlier"))


def wealth_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Pareto table of candidate wealth: share and cumulative share by descending wealth."""
    w = materialized_wealth(spark, folder)
    out = cumulative_proportion(w, "candidate_id", "wealth", tiebreak=["candidate_id", "unit_id"])
    return out.select("position", "candidate_id", "unit_id", "wealth", "proportion", "cumulative_proportion")


def wealth_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of candidate wealth by ascending wealth, also as a percentage."""
    w = materialized_wealth(spark, folder)
    out = cumulative_total(w, "candidate_id", "wealth", tiebreak=["candidate_id", "unit_id"], percent=True)
    return out.select(
        "position",
        "candidate_id",
        "unit_id",
        F.col("running_total").cast("decimal(38,2)").alias("running_total"),
        "running_percent",
    )


def unit_wealth_concentration_df(
    candidacies: DataFrame, share: float = 0.1, max_task_values: int = DEFAULT_MAX_TASK_VALUES
) -> DataFrame:
    """Per municipality: total wealth and the share held by its richest ``share`` of rows.

    The sum of the ``t`` largest values equals the sum of values above the
    ``t``-th largest value plus that value times the remaining count, so the
    only ordered step is finding one value per municipality (an exact order
    statistic, bounded per task like the quantiles).
    """
    per_unit = candidacies.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("candidacies"), F.sum("wealth").cast("decimal(38,2)").alias("total_wealth")
    )
    # The t-th largest value is the value at ascending 0-based rank n - t.
    sized = candidacies.join(per_unit.select("unit_id", "candidacies"), "unit_id")
    top_count = F.ceil(F.lit(share) * F.col("candidacies"))
    threshold = _value_at_rank(sized, top_count, max_task_values)
    joined = sized.join(threshold, "unit_id")
    above = joined.groupBy("unit_id").agg(
        F.sum(F.when(F.col("wealth") > F.col("__thr"), F.col("wealth"))).alias("__above"),
        F.count_if(F.col("wealth") > F.col("__thr")).alias("__n_above"),
        F.first("__thr").alias("__thr"),
        F.first("__t").alias("__t"),
    )
    top_sum = F.coalesce(F.col("__above"), F.lit(0)) + (F.col("__t") - F.col("__n_above")) * F.col("__thr")
    out = per_unit.join(above, "unit_id")
    return out.select(
        "unit_id",
        F.col("candidacies").cast("bigint"),
        "total_wealth",
        F.col("__t").cast("bigint").alias("top_count"),
        F.when(F.col("total_wealth") != 0, top_sum.cast("double") / F.col("total_wealth").cast("double")).alias(
            "top_share"
        ),
    )


def _value_at_rank(sized: DataFrame, top_count, max_task_values: int) -> DataFrame:
    """Per unit, the ``top_count``-th largest wealth (exact), as ``__thr`` with ``__t``."""
    vals = numeric_values(sized, ["unit_id"], F.col("wealth"))
    targets = sized.groupBy("unit_id").agg(F.first(top_count).cast("long").alias("__t"), F.first("candidacies").alias("__n"))
    targets = targets.select("unit_id", "__t", (F.col("__n") - F.col("__t")).alias("__r"))
    picks = value_at_rank(vals, ["unit_id"], targets, max_task_values)
    return picks.select("unit_id", F.col("__x").alias("__thr"), "__t")


def unit_wealth_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Per municipality: total candidate wealth and the share of its richest tenth."""
    return unit_wealth_concentration_df(materialized_candidacies(spark, folder))


# Reference SQL (DuckDB).

UNIT_WEALTH_EXTREMES_SQL = f"""
WITH e AS (SELECT unit_id, max(wealth) AS max_wealth, min(wealth) AS min_wealth
           FROM ({WEALTH_PER_CANDIDATE_SQL}) w GROUP BY unit_id)
SELECT unit_id, max_wealth, min_wealth,
       CAST(row_number() OVER (ORDER BY max_wealth DESC, unit_id) AS INTEGER) AS max_rank,
       CAST(row_number() OVER (ORDER BY min_wealth ASC, unit_id) AS INTEGER) AS min_rank
FROM e
"""

TOP_WEALTH_UNIT_ROWS_SQL = f"""
WITH w AS ({WEALTH_PER_CANDIDATE_SQL}),
t AS (SELECT unit_id, CAST(row_number() OVER (ORDER BY max(wealth) DESC, unit_id) AS INTEGER) AS unit_rank
      FROM w GROUP BY unit_id QUALIFY unit_rank <= 10)
SELECT w.unit_id, w.candidate_id, w.wealth, t.unit_rank FROM w JOIN t USING (unit_id)
"""

TOP_UNITS_BOX_STATS_SQL = f"""
WITH r AS ({TOP_WEALTH_UNIT_ROWS_SQL}),
s AS (SELECT unit_id, unit_rank, quantile_cont(CAST(wealth AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(wealth AS DOUBLE), 0.5) AS median,
             quantile_cont(CAST(wealth AS DOUBLE), 0.75) AS q3
      FROM r GROUP BY unit_id, unit_rank),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM s)
SELECT f.unit_id, f.unit_rank, f.q1, f.median, f.q3,
       min(CAST(r.wealth AS DOUBLE)) FILTER (WHERE CAST(r.wealth AS DOUBLE) >= f.lo) AS lower_whisker,
       max(CAST(r.wealth AS DOUBLE)) FILTER (WHERE CAST(r.wealth AS DOUBLE) <= f.hi) AS upper_whisker,
       count(*) FILTER (WHERE CAST(r.wealth AS DOUBLE) < f.lo OR CAST(r.wealth AS DOUBLE) > f.hi) AS outliers
FROM f JOIN r USING (unit_id)
GROUP BY f.unit_id, f.unit_rank, f.q1, f.median, f.q3
"""

POOREST_UNITS_BOX_SQL = f"""
WITH w AS ({WEALTH_PER_CANDIDATE_SQL}),
t AS (SELECT unit_id, CAST(row_number() OVER (ORDER BY min(wealth), unit_id) AS INTEGER) AS unit_rank
      FROM w GROUP BY unit_id QUALIFY unit_rank <= 10),
r AS (SELECT t.unit_rank, w.*, CAST(w.wealth AS DOUBLE) AS v FROM w JOIN t USING (unit_id)),
s AS (SELECT unit_id, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM r GROUP BY unit_id),
b AS (SELECT s.*, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM s JOIN r USING (unit_id) GROUP BY ALL)
SELECT unit_rank, unit_id, candidate_id, wealth, q1, median, q3, lower_whisker, upper_whisker,
       v < lower_whisker OR v > upper_whisker AS outlier
FROM r JOIN b USING (unit_id)
"""

WEALTH_PARETO_SQL = f"""
WITH w AS ({WEALTH_PER_CANDIDATE_SQL}), t AS (SELECT CAST(sum(wealth) AS DOUBLE) AS total FROM w)
SELECT row_number() OVER o AS position, candidate_id, unit_id, wealth,
       CASE WHEN total <> 0 THEN CAST(wealth AS DOUBLE) / total END AS proportion,
       CASE WHEN total <> 0 THEN CAST(sum(wealth) OVER (o ROWS UNBOUNDED PRECEDING) AS DOUBLE) / total END
         AS cumulative_proportion
FROM w, t
WINDOW o AS (ORDER BY wealth DESC, candidate_id, unit_id)
"""

WEALTH_RUNNING_TOTAL_SQL = f"""
WITH w AS ({WEALTH_PER_CANDIDATE_SQL}), t AS (SELECT CAST(sum(wealth) AS DOUBLE) AS total FROM w)
SELECT row_number() OVER o AS position, candidate_id, unit_id,
       CAST(sum(wealth) OVER (o ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS running_total,
       CASE WHEN total <> 0 THEN 100.0 * (CAST(sum(wealth) OVER (o ROWS UNBOUNDED PRECEDING) AS DOUBLE) / total) END
         AS running_percent
FROM w, t
WINDOW o AS (ORDER BY wealth ASC, candidate_id, unit_id)
"""

UNIT_WEALTH_CONCENTRATION_SQL = f"""
WITH c AS ({CANDIDACY_TABLE_SQL}),
r AS (SELECT unit_id, wealth, row_number() OVER (PARTITION BY unit_id ORDER BY wealth DESC) AS rk,
             count(*) OVER (PARTITION BY unit_id) AS n FROM c)
SELECT unit_id, count(*) AS candidacies, CAST(sum(wealth) AS DECIMAL(38,2)) AS total_wealth,
       CAST(ceil(0.1 * count(*)) AS BIGINT) AS top_count,
       CASE WHEN sum(wealth) <> 0 THEN CAST(sum(wealth) FILTER (WHERE rk <= ceil(0.1 * n)) AS DOUBLE)
                                       / CAST(sum(wealth) AS DOUBLE) END AS top_share
FROM r GROUP BY unit_id
"""
