"""Candidate reports: age dispersion, frequencies, recode checks and outcome rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.functions import EDUCATION_ORDER, category_position, merge_marital_status
from civicframe.operators.aggregates import value_counts, value_proportions
from civicframe.operators.distributions import histogram_fixed_width
from civicframe.operators.keys import join_on_keys
from civicframe.operators.outliers import box_stats, group_dispersion, group_outlier_counts
from civicframe.plans.election import (
    AGE_DISTINCT_BOUND,
    CLEAN_CANDIDATES_BEFORE_CAP_SQL,
    CLEAN_CANDIDATES_SQL,
    WEALTH_PER_CANDIDATE_SQL,
    CANDIDATES_WITH_AGE_SQL,
    candidates_before_age_cap,
    candidates_with_age,
    clean_candidates_df,
    councillor_scope,
    wealth_per_candidate,
)
from civicframe.session import materialize
from civicframe.sources.tables import CANDIDATES, collapse_copies, read_candidates


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_candidates_df(read_candidates(spark, folder))


def _one_row(figures: DataFrame, *counts: str) -> DataFrame:
    """Whole-column figures; a table without values gives a row of NULL figures and zero ``counts``."""
    one = figures.sparkSession.range(1)
    return one.join(F.broadcast(figures), F.lit(True), "left").drop("id").fillna(0, list(counts))


def age_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-column age quartiles, fences and outlier counts behind the age cap."""
    ages = candidates_before_age_cap(read_candidates(spark, folder))
    stats = group_dispersion(ages, [], "age", distinct_bound=AGE_DISTINCT_BOUND)
    figures = group_outlier_counts(ages, [], "age", stats=stats).select(
        "q1", "median", "q3", "stddev", "iqr", "lower_bound", "upper_bound", "lower_outliers", "upper_outliers"
    )
    return _one_row(figures, "lower_outliers", "upper_outliers")


def age_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot figures of parsed ages before the plausibility filter and the cap."""
    ages = candidates_with_age(read_candidates(spark, folder)).where(F.col("age").isNotNull())
    figures = box_stats(ages, [], "age", distinct_bound=AGE_DISTINCT_BOUND).select(
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        "outliers",
        F.col("max_value").alias("max_age"),
    )
    return _one_row(figures, "n", "outliers")


def age_histogram(spark: SparkSession, folder: str, width: float = 10.0) -> DataFrame:
    """Histogram of capped ages in ten-year bins starting at the minimum age."""
    return histogram_fixed_width(_clean(spark, folder), "age", width)


def age_distribution_by_outcome(spark: SparkSession, folder: str, width: float = 10.0) -> DataFrame:
    """Age histograms of elected and other candidates on shared bins, in every unit a chart may show.

    ``count``, the outcome's ``probability`` and ``percent``, ``frequency``
    (count per year of age) and ``density`` (probability per year of age).
    """
    known = _clean(spark, folder).where(F.col("age").isNotNull() & F.col("elected").isNotNull())
    # A few hundred rows: one per outcome and age.
    ages = materialize(known.groupBy("elected", "age").agg(F.count(F.lit(1)).alias("rows")), "ages_by_outcome")
    bins = F.greatest(F.lit(1), F.ceil((F.max("age") - F.min("age")) / width)).cast("int")
    span = F.broadcast(ages.agg(F.min("age").alias("lo"), bins.alias("bins")))
    place = F.least(F.col("bins") - 1, F.floor((F.col("age") - F.col("lo")) / width)).cast("int")
    counts = ages.crossJoin(span).groupBy("elected", place.alias("bin")).agg(F.sum("rows").alias("rows"))
    every = ages.groupBy("elected").agg(F.sum("rows").alias("total")).crossJoin(span)
    every = every.select("elected", "total", "lo", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    lower = F.col("lo") + F.col("bin") * width
    count = F.coalesce("rows", F.lit(0))
    probability = count / F.col("total")
    return every.join(counts, ["elected", "bin"], "left").select(
        "elected",
        "bin",
        lower.alias("lower"),
        (lower + width).alias("upper"),
        count.alias("count"),
        probability.alias("probability"),
        (100 * probability).alias("percent"),
        (count / width).alias("frequency"),
        (probability / width).alias("density"),
    )


def race_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each declared race over all raw filing rows (NULL is a value)."""
    raw = read_candidates(spark, folder).select(F.col("DS_COR_RACA").alias("race"))
    return value_counts(raw, "race").select("race", F.col("count").cast("bigint"))


def gender_proportions(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each declared gender among scoped councillor filings (NULL counts)."""
    scoped = collapse_copies(councillor_scope(read_candidates(spark, folder)), CANDIDATES, ["DS_GENERO"])
    return value_proportions(scoped.select(F.col("DS_GENERO").alias("gender")), "gender")


def marital_recode_check(spark: SparkSession, folder: str) -> DataFrame:
    """Marital-status frequencies of cleaned candidates before and after the merge."""
    cleaned = clean_candidates_df(read_candidates(spark, folder), extra_columns=["marital_raw"])
    raw_counts = cleaned.groupBy(F.col("marital_raw").alias("raw_label")).agg(
        F.count(F.lit(1)).alias("raw_count")
    )
    merged_counts = cleaned.groupBy(F.col("marital_status").alias("merged_label")).agg(
        F.count(F.lit(1)).alias("merged_count")
    )
    labelled = raw_counts.withColumn("merged_label", merge_marital_status("raw_label"))
    return join_on_keys(labelled, merged_counts, ["merged_label"], "left").select(
        "raw_label", "merged_label", F.col("raw_count").cast("bigint"), F.col("merged_count").cast("bigint")
    )


def incumbent_advantage(spark: SparkSession, folder: str) -> DataFrame:
    """Per municipality: success rates of sitting councillors versus other candidates."""
    c = _clean(spark, folder)
    inc, el = F.col("incumbent"), F.col("elected")
    agg = c.groupBy("unit_id").agg(
        F.count_if(inc).alias("incumbents"),
        F.count_if(inc & el).alias("incumbents_elected"),
        F.count_if(~inc).alias("challengers"),
        F.count_if(~inc & el).alias("challengers_elected"),
    )
    rate = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).cast("double")
    return agg.select(
        "unit_id",
        *[F.col(x).cast("bigint").alias(x) for x in ["incumbents", "incumbents_elected", "challengers", "challengers_elected"]],
        rate("incumbents_elected", "incumbents").alias("incumbent_rate"),
        rate("challengers_elected", "challengers").alias("challenger_rate"),
    )


def gender_representation(spark: SparkSession, folder: str) -> DataFrame:
    """Per municipality: share of women among candidates and among the elected."""
    c = _clean(spark, folder)
    woman, el = F.col("gender") == "FEMININO", F.col("elected")
    agg = c.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(woman).alias("women"),
        F.count_if(el).alias("elected"),
        F.count_if(woman & el).alias("women_elected"),
    )
    return agg.select(
        "unit_id",
        *[F.col(x).cast("bigint").alias(x) for x in ["candidates", "women", "elected", "women_elected"]],
        (F.col("women") / F.col("candidates")).cast("double").alias("women_share"),
        F.when(F.col("elected") > 0, F.col("women_elected") / F.col("elected")).cast("double").alias("women_elected_share"),
    )


def education_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed education level, in the fixed order: candidates, winners, success rate."""
    c = _clean(spark, folder).withColumn("position", category_position("education", EDUCATION_ORDER))
    agg = c.where(F.col("position") > 0).groupBy("position", "education").agg(
        F.count(F.lit(1)).alias("candidates"), F.count_if(F.col("elected")).alias("elected")
    )
    return agg.select(
        F.col("position").cast("int"),
        "education",
        F.col("candidates").cast("bigint"),
        F.col("elected").cast("bigint"),
        (F.col("elected") / F.col("candidates")).cast("double").alias("elected_share"),
    )


def education_ordered_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Education frequencies of cleaned candidates, by the fixed level order."""
    c = _clean(spark, folder).withColumn("position", category_position("education", EDUCATION_ORDER))
    agg = c.where(F.col("position") > 0).groupBy("position", "education").agg(F.count(F.lit(1)).alias("count"))
    return agg.select(F.col("position").cast("int"), "education", F.col("count").cast("bigint"))


def age_band_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per age band: candidates, mean capped age, winners and success rate."""
    c = _clean(spark, folder)
    agg = c.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.avg("age").alias("mean_age"),
        F.count_if(F.col("elected")).alias("elected"),
    )
    return agg.select(
        "age_band",
        F.col("candidates").cast("bigint"),
        F.col("mean_age").cast("double"),
        F.col("elected").cast("bigint"),
        (F.col("elected") / F.col("candidates")).cast("double").alias("elected_share"),
    )


def race_share(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage share of each race among cleaned candidates, one decimal, half to even."""
    counts = value_counts(_clean(spark, folder), "race")
    total = counts.agg(F.sum("count").alias("__t"))
    return counts.crossJoin(F.broadcast(total)).select(
        "race",
        F.col("count").cast("bigint"),
        F.bround(F.lit(100.0) * F.col("count") / F.col("__t"), 1).cast("double").alias("percent"),
    )


def candidates_without_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Per municipality: cleaned candidates the wealth join drops for lack of surviving assets."""
    c = _clean(spark, folder)
    w = wealth_per_candidate(spark, folder).select("unit_id", "candidate_id", F.lit(True).alias("__has"))
    joined = c.join(w, ["unit_id", "candidate_id"], "left")
    agg = joined.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("__has").isNull()).alias("dropped")
    )
    return agg.select(
        "unit_id",
        F.col("total").cast("bigint"),
        F.col("dropped").cast("bigint"),
        (F.col("dropped") / F.col("total")).cast("double").alias("dropped_share"),
    )


# Reference SQL (DuckDB) for the candidate reports.

CLEAN = f"({CLEAN_CANDIDATES_SQL})"

AGE_DISPERSION_SQL = f"""
WITH a AS ({CLEAN_CANDIDATES_BEFORE_CAP_SQL}),
s AS (SELECT quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
             quantile_cont(age, 0.75) AS q3, stddev_samp(age) AS stddev FROM a),
f AS (SELECT *, q3 - q1 AS iqr, greatest(0, q1 - 1.5 * (q3 - q1)) AS lower_bound,
             q3 + 1.5 * (q3 - q1) AS upper_bound FROM s)
SELECT f.*, (SELECT count(*) FROM a WHERE age < f.lower_bound) AS lower_outliers,
       (SELECT count(*) FROM a WHERE age > f.upper_bound) AS upper_outliers
FROM f
"""

AGE_BOX_STATS_SQL = f"""
WITH a AS (SELECT age FROM ({CANDIDATES_WITH_AGE_SQL}) x WHERE age IS NOT NULL),
s AS (SELECT count(*) AS n, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
             quantile_cont(age, 0.75) AS q3, max(age) AS max_age FROM a),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM s)
SELECT n, q1, median, q3,
       (SELECT min(age) FROM a WHERE age >= f.lo) AS lower_whisker,
       (SELECT max(age) FROM a WHERE age <= f.hi) AS upper_whisker,
       (SELECT count(*) FROM a WHERE age < f.lo OR age > f.hi) AS outliers,
       max_age
FROM f
"""

AGE_HISTOGRAM_SQL = f"""
WITH a AS (SELECT age FROM {CLEAN} c WHERE age IS NOT NULL),
s AS (SELECT min(age) AS lo, greatest(1, CAST(ceil((max(age) - min(age)) / 10.0) AS INTEGER)) AS nb FROM a),
b AS (SELECT CAST(least(nb - 1, floor((age - lo) / 10.0)) AS INTEGER) AS bin, count(*) AS cnt FROM a, s GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin, lo FROM s, range(0, (SELECT nb FROM s)))
SELECT g.bin, g.lo + g.bin * 10.0 AS lower, g.lo + (g.bin + 1) * 10.0 AS upper, coalesce(b.cnt, 0) AS count
FROM g LEFT JOIN b USING (bin)
"""

AGE_DISTRIBUTION_BY_OUTCOME_SQL = f"""
WITH a AS (SELECT age, elected FROM {CLEAN} c WHERE age IS NOT NULL AND elected IS NOT NULL),
s AS (SELECT min(age) AS lo, greatest(1, CAST(ceil((max(age) - min(age)) / 10.0) AS INTEGER)) AS nb FROM a),
t AS (SELECT elected, count(*) AS total FROM a GROUP BY elected),
b AS (SELECT elected, CAST(least(nb - 1, floor((age - lo) / 10.0)) AS INTEGER) AS bin, count(*) AS cnt
      FROM a, s GROUP BY 1, 2),
g AS (SELECT t.elected, t.total, CAST(range AS INTEGER) AS bin, lo FROM t, s, range(0, (SELECT nb FROM s))),
h AS (SELECT g.elected, g.bin, lo + g.bin * 10.0 AS lower, coalesce(cnt, 0) AS count, coalesce(cnt, 0) / total AS p
      FROM g LEFT JOIN b ON g.elected = b.elected AND g.bin = b.bin)
SELECT elected, bin, lower, lower + 10.0 AS upper, count, p AS probability, 100 * p AS percent,
       count / 10.0 AS frequency, p / 10.0 AS density
FROM h
"""

RACE_VALUE_COUNTS_SQL = """
SELECT DS_COR_RACA AS race, count(*) AS count FROM candidate_filings GROUP BY 1
"""

GENDER_PROPORTIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM candidate_filings
           WHERE TRY_CAST(trim(NR_TURNO) AS INTEGER) = 1
             AND DS_ELEICAO = 'Eleições Municipais 2024' AND DS_CARGO = 'VEREADOR')
SELECT DS_GENERO AS gender, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM s) AS proportion
FROM s GROUP BY 1
"""

MARITAL_RECODE_CHECK_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_CANDIDATES_BEFORE_CAP_SQL}) b WHERE outcome IS NOT NULL AND outcome <> '#NULO'),
r AS (SELECT marital_raw AS raw_label, count(*) AS raw_count FROM c GROUP BY 1),
m AS (SELECT marital_status AS merged_label, count(*) AS merged_count FROM c GROUP BY 1)
SELECT r.raw_label,
       CASE WHEN r.raw_label IN ('SEPARADO(A) JUDICIALMENTE', 'DIVORCIADO(A)') THEN 'SEPARADO'
            ELSE r.raw_label END AS merged_label,
       r.raw_count, m.merged_count
FROM r LEFT JOIN m ON m.merged_label IS NOT DISTINCT FROM
     (CASE WHEN r.raw_label IN ('SEPARADO(A) JUDICIALMENTE', 'DIVORCIADO(A)') THEN 'SEPARADO' ELSE r.raw_label END)
"""

INCUMBENT_ADVANTAGE_SQL = f"""
SELECT unit_id,
       count(*) FILTER (WHERE incumbent) AS incumbents,
       count(*) FILTER (WHERE incumbent AND elected) AS incumbents_elected,
       count(*) FILTER (WHERE NOT incumbent) AS challengers,
       count(*) FILTER (WHERE NOT incumbent AND elected) AS challengers_elected,
       CAST(count(*) FILTER (WHERE incumbent AND elected) AS DOUBLE) / nullif(count(*) FILTER (WHERE incumbent), 0) AS incumbent_rate,
       CAST(count(*) FILTER (WHERE NOT incumbent AND elected) AS DOUBLE) / nullif(count(*) FILTER (WHERE NOT incumbent), 0) AS challenger_rate
FROM {CLEAN} c GROUP BY unit_id
"""

GENDER_REPRESENTATION_SQL = f"""
SELECT unit_id, count(*) AS candidates,
       count(*) FILTER (WHERE gender = 'FEMININO') AS women,
       count(*) FILTER (WHERE elected) AS elected,
       count(*) FILTER (WHERE elected AND gender = 'FEMININO') AS women_elected,
       CAST(count(*) FILTER (WHERE gender = 'FEMININO') AS DOUBLE) / count(*) AS women_share,
       CAST(count(*) FILTER (WHERE elected AND gender = 'FEMININO') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE elected), 0) AS women_elected_share
FROM {CLEAN} c GROUP BY unit_id
"""

EDUCATION_LEVELS_SQL = """
SELECT * FROM (VALUES (1, 'ANALFABETO'), (2, 'LÊ E ESCREVE'), (3, 'ENSINO FUNDAMENTAL INCOMPLETO'),
  (4, 'ENSINO FUNDAMENTAL COMPLETO'), (5, 'ENSINO MÉDIO INCOMPLETO'), (6, 'ENSINO MÉDIO COMPLETO'),
  (7, 'SUPERIOR INCOMPLETO'), (8, 'SUPERIOR COMPLETO')) t(position, education)
"""

EDUCATION_OUTCOMES_SQL = f"""
SELECT CAST(l.position AS INTEGER) AS position, c.education, count(*) AS candidates,
       count(*) FILTER (WHERE c.elected) AS elected,
       CAST(count(*) FILTER (WHERE c.elected) AS DOUBLE) / count(*) AS elected_share
FROM {CLEAN} c JOIN ({EDUCATION_LEVELS_SQL}) l USING (education)
GROUP BY l.position, c.education
"""

EDUCATION_ORDERED_COUNTS_SQL = f"""
SELECT CAST(l.position AS INTEGER) AS position, c.education, count(*) AS count
FROM {CLEAN} c JOIN ({EDUCATION_LEVELS_SQL}) l USING (education)
GROUP BY l.position, c.education
"""

AGE_BAND_OUTCOMES_SQL = f"""
SELECT age_band, count(*) AS candidates, avg(age) AS mean_age,
       count(*) FILTER (WHERE elected) AS elected,
       CAST(count(*) FILTER (WHERE elected) AS DOUBLE) / count(*) AS elected_share
FROM {CLEAN} c GROUP BY age_band
"""

RACE_SHARE_SQL = f"""
SELECT race, count(*) AS count,
       CAST(round_even(100.0 * count(*) / (SELECT count(*) FROM {CLEAN} x), 1) AS DOUBLE) AS percent
FROM {CLEAN} c GROUP BY race
"""

CANDIDATES_WITHOUT_ASSETS_SQL = f"""
SELECT c.unit_id, count(*) AS total, count(*) FILTER (WHERE w.candidate_id IS NULL) AS dropped,
       CAST(count(*) FILTER (WHERE w.candidate_id IS NULL) AS DOUBLE) / count(*) AS dropped_share
FROM {CLEAN} c LEFT JOIN ({WEALTH_PER_CANDIDATE_SQL}) w
  ON c.unit_id = w.unit_id AND c.candidate_id = w.candidate_id
GROUP BY c.unit_id
"""
