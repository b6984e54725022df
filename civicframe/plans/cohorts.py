"""Cohort-level reports: outcome summaries, correlations, distributions and
approximate cohort rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.operators.aggregates import correlation_by_cohort, describe_by_cohort
from civicframe.operators.distributions import (
    category_means,
    density_curve,
    histogram_auto,
    histogram_by_cohort,
    histogram_fixed_bins,
    xy_points,
)
from civicframe.operators.keys import join_on_keys
from civicframe.operators.quantiles import (
    DEFAULT_MAX_TASK_VALUES,
    exact_quantiles,
    exact_quantiles_and_totals,
    numeric_values,
    value_at_rank,
)
from civicframe.session import materialize
from civicframe.plans.election import (
    materialized_cohorts,
    CANDIDACY_TABLE_SQL,
    CLEAN_ASSETS_SQL,
    CLEAN_CANDIDATES_SQL,
    CLEAN_CANDIDATES_WITH_PARTY_SQL,
    CLEAN_SEATS_SQL,
    COHORT_KEYS,
    COHORT_RATES_SQL,
    WEALTH_PER_CANDIDATE_SQL,
    candidacy_table,
    candidacy_table_df,
    clean_assets,
    clean_candidates,
    clean_candidates_df,
    clean_seats,
    materialized_candidacies,
    wealth_per_candidate,
)
from civicframe.sources.tables import read_candidates


def outcome_cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Age, wealth and seats of elected versus non-elected candidacies."""
    out = describe_by_cohort(candidacy_table(spark, folder), "elected", ["age", "wealth", "seats"])
    return out.select("elected", "column_name", F.col("count").cast("bigint"), "mean", "stddev", "min", "max")


def rate_wealth_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of elected rate and median wealth for incumbent and other cohorts."""
    return correlation_by_cohort(
        materialized_cohorts(spark, folder), "incumbent", "elected_rate", "median_wealth", cohorts=[True, False]
    )


def group_outcomes(candidacies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: candidacies, exact median wealth, winners and share elected.

    NULL is a group value. Only a true outcome counts as elected.
    """
    totals = {"candidacies": F.lit(1), "elected": F.coalesce("elected", F.lit(False))}
    return exact_quantiles_and_totals(candidacies, keys, "wealth", [0.5], ["median_wealth"], totals).select(
        *keys,
        "candidacies",
        "median_wealth",
        "elected",
        (F.col("elected") / F.col("candidacies")).alias("elected_share"),
    )


def race_wealth_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per race: candidacies, exact median wealth, winners and share elected."""
    return group_outcomes(materialized_candidacies(spark, folder), ["race"])


def incumbency_wealth_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per incumbency: candidacies, exact median wealth, winners and share elected.

    Sitting councillors and challengers side by side, the comparison at the
    heart of the question whether incumbency and wealth go with winning.
    """
    return group_outcomes(materialized_candidacies(spark, folder), ["incumbent"])


def party_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per party: candidacies, exact median wealth, winners and share elected."""
    candidates = clean_candidates_df(read_candidates(spark, folder), extra_columns=["party"])
    rows = candidacy_table_df(candidates, clean_seats(spark, folder), wealth_per_candidate(spark, folder), ["party"])
    return group_outcomes(materialize(rows, "party_candidacies"), ["party"])


def with_wealth_decile(candidacies: DataFrame, max_task_values: int = DEFAULT_MAX_TASK_VALUES) -> DataFrame:
    """Add ``decile``, 1 (poorest) to 10, a candidate's wealth position in the municipality.

    With ``p`` of ``n`` rows strictly poorer the decile is
    ``floor(10 p / n) + 1``, so equal wealth shares a decile. A row is above
    decile ``d`` when at least ``d n / 10`` rows are poorer, that is, when the
    value at that rank is smaller than its own. Nine exact order statistics per
    municipality therefore decide all rows, and no municipality is sorted in one task.
    """
    sizes = candidacies.groupBy("unit_id").agg(F.count(F.lit(1)).alias("n"))
    steps = sizes.select("unit_id", F.explode(F.expr("transform(sequence(1, 9), d -> (d * n + 9) div 10 - 1)")).alias("__r"))
    values = numeric_values(candidacies, ["unit_id"], F.col("wealth"))
    limits = value_at_rank(values, ["unit_id"], steps.distinct(), max_task_values).select("unit_id", "__r", "__x")
    limits = steps.join(limits, ["unit_id", "__r"]).groupBy("unit_id").agg(F.collect_list("__x").alias("__limits"))
    wealth = F.col("wealth").cast("double")
    decile = F.size(F.filter("__limits", lambda limit: limit < wealth)) + 1
    return candidacies.join(materialize(limits, "decile_limits"), "unit_id").withColumn("decile", decile).drop("__limits")


def wealth_decile_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Share elected by wealth position within the municipality, for sitting councillors and for others."""
    rows = materialize(with_wealth_decile(materialized_candidacies(spark, folder)), "candidacy_deciles")
    return group_outcomes(rows, ["incumbent", "decile"]).select(
        "incumbent", "decile", "candidacies", "elected", "elected_share", "median_wealth"
    )


def education_mean_wealth(spark: SparkSession, folder: str) -> DataFrame:
    """Mean candidate wealth per education level (bar heights of the category chart)."""
    out = category_means(candidacy_table(spark, folder), "education", "wealth", count="candidates")
    return out.select("education", F.col("candidates").cast("bigint"), F.col("mean_wealth").alias("mean_wealth"))


def state_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: municipalities, candidacies, winners and exact median wealth."""
    c = candidacy_table_df(
        clean_candidates(spark, folder), clean_seats(spark, folder), wealth_per_candidate(spark, folder), ["state"]
    )
    c = materialize(c, "candidacies_by_state")
    # Municipalities come from distinct (state, unit) pairs, combined map-side,
    # rather than a distinct count beside the other aggregates, which would
    # duplicate every row.
    units = c.select("state", "unit_id").distinct().groupBy("state").agg(F.count(F.lit(1)).alias("units"))
    counts = join_on_keys(
        c.groupBy("state").agg(
            F.count(F.lit(1)).alias("candidacies"), F.count_if(F.col("elected")).alias("elected")
        ),
        units,
        ["state"],
    )
    med = exact_quantiles(c, ["state"], "wealth", [0.5], ["median_wealth"])
    out = join_on_keys(counts, med, ["state"], "left")
    return out.select(
        "state",
        F.col("units").cast("bigint"),
        F.col("candidacies").cast("bigint"),
        F.col("elected").cast("bigint"),
        "median_wealth",
    )


def competition(candidates: DataFrame, seats: DataFrame) -> DataFrame:
    """Per municipality and election: council seats, candidates and candidates per seat.

    Pairs whose seat rows disagree (more than one distinct seat count, NULL
    being a value) are left out.
    """
    cands = candidates.groupBy("unit_id", "election_id").agg(F.count(F.lit(1)).alias("candidates"))
    seats = seats.groupBy("unit_id", "election_id").agg(
        (F.count_distinct("seats") + F.max(F.col("seats").isNull().cast("int"))).alias("__values"),
        F.max("seats").alias("seats"),
    )
    seats = seats.where(F.col("__values") == 1)
    out = cands.join(seats, ["unit_id", "election_id"])
    per_seat = F.when(F.col("seats").isNull() | (F.col("seats") == 0), F.lit(None).cast("double")).otherwise(
        F.col("candidates") / F.col("seats")
    )
    return out.select(
        "unit_id",
        "election_id",
        F.col("seats").cast("int"),
        F.col("candidates").cast("bigint"),
        per_seat.cast("double").alias("candidates_per_seat"),
    )


def unit_competition(spark: SparkSession, folder: str) -> DataFrame:
    """``competition`` of the cleaned candidates for the council seats."""
    return competition(clean_candidates(spark, folder), clean_seats(spark, folder))


def rate_wealth_points(spark: SparkSession, folder: str) -> DataFrame:
    """Scatter points of median wealth against elected rate per incumbency, merged and counted."""
    out = xy_points(materialized_cohorts(spark, folder), "median_wealth", "elected_rate", "incumbent", "cohorts")
    return out.select("incumbent", "median_wealth", "elected_rate", F.col("cohorts").cast("bigint"))


def rate_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of cohort elected rate."""
    return histogram_fixed_bins(materialized_cohorts(spark, folder), "elected_rate", bins)


def wealth_histogram_auto(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of cohort median wealth with the bin count chosen from the data."""
    return histogram_auto(materialized_cohorts(spark, folder), "median_wealth")


def wealth_histogram_by_race(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Per race, a probability histogram of cohort median wealth over the race's own range."""
    return histogram_by_cohort(materialized_cohorts(spark, folder), "median_wealth", "race", bins, "probability")


def elected_rate_histograms(spark: SparkSession, folder: str, bins: int = 100) -> DataFrame:
    """Probability histograms of cohort elected rate: one per race, one per incumbency.

    ``grouping`` names the column compared and ``group_value`` its value; each
    histogram spans its own group's rates.
    """
    cohorts = materialized_cohorts(spark, folder).where(F.col("elected_rate").isNotNull())
    parts = [
        histogram_by_cohort(cohorts, "elected_rate", group, bins).select(
            F.lit(group).alias("grouping"), F.col(group).cast("string").alias("group_value"), "bin", "lower", "upper", "count", "probability"
        )
        for group in ("race", "incumbent")
    ]
    return parts[0].unionByName(parts[1])


def wealth_density(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of cohort median wealth on a 200-point grid."""
    return density_curve(materialized_cohorts(spark, folder), "median_wealth", points)


def approx_cohort_rates(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Cohort rates with an approximate median wealth (bounded memory per cohort)."""
    c = materialized_candidacies(spark, folder)
    keys = list(COHORT_KEYS)
    out = c.groupBy(*keys).agg(
        F.count("candidate_id").alias("candidates"),
        F.count_if(F.col("elected")).alias("elected_count"),
        F.percentile_approx(F.col("wealth").cast("double"), 0.5, accuracy).alias("median_wealth"),
    )
    rate = F.when(F.col("seats").isNull() | (F.col("seats") == 0), F.lit(None).cast("double")).otherwise(
        F.col("elected_count") / F.col("seats")
    )
    return out.select(
        *keys,
        F.col("median_wealth").cast("double"),
        F.col("candidates").cast("bigint"),
        F.col("elected_count").cast("bigint"),
        rate.cast("double").alias("elected_rate"),
    )


def asset_type_mix_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """How elected and non-elected candidates' declared wealth splits across asset types."""
    assets = clean_assets(spark, folder)
    cands = clean_candidates(spark, folder).where(F.col("elected").isNotNull()).select(
        "unit_id", "candidate_id", "elected"
    )
    joined = assets.join(cands, ["unit_id", "candidate_id"])
    mix = joined.groupBy("elected", "asset_type").agg(
        F.count(F.lit(1)).alias("assets"), F.sum("asset_value").cast("decimal(38,2)").alias("value")
    )
    sides = mix.groupBy("elected").agg(F.sum("value").alias("__side"))
    out = mix.join(sides, "elected")
    return out.select(
        "elected",
        "asset_type",
        F.col("assets").cast("bigint"),
        "value",
        F.when(F.col("__side") != 0, F.col("value").cast("double") / F.col("__side").cast("double")).alias(
            "value_share"
        ),
    )


# Reference SQL (DuckDB).

COHORTS = f"({COHORT_RATES_SQL})"
CANDIDACIES = f"({CANDIDACY_TABLE_SQL})"

OUTCOME_COHORT_SUMMARY_SQL = f"""
WITH c AS (SELECT * FROM {CANDIDACIES} x WHERE elected IS NOT NULL),
l AS (SELECT elected, 'age' AS column_name, CAST(age AS DOUBLE) AS v FROM c
      UNION ALL SELECT elected, 'wealth', CAST(wealth AS DOUBLE) FROM c
      UNION ALL SELECT elected, 'seats', CAST(seats AS DOUBLE) FROM c)
SELECT elected, column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max
FROM l GROUP BY elected, column_name
"""

RATE_WEALTH_CORRELATION_SQL = f"""
WITH s AS (SELECT * FROM (VALUES (true), (false)) t(incumbent)),
c AS (SELECT incumbent, count(*) AS pairs,
             CASE WHEN count(*) >= 2 AND stddev_samp(elected_rate) > 0 AND stddev_samp(median_wealth) > 0
                  THEN covar_samp(elected_rate, median_wealth)
                       / (stddev_samp(elected_rate) * stddev_samp(median_wealth)) END AS correlation
      FROM {COHORTS} x WHERE elected_rate IS NOT NULL AND median_wealth IS NOT NULL AND incumbent IS NOT NULL
      GROUP BY incumbent)
SELECT s.incumbent, coalesce(c.pairs, 0) AS pairs, c.correlation FROM s LEFT JOIN c USING (incumbent)
"""

RACE_WEALTH_GAP_SQL = f"""
SELECT race, count(*) AS candidacies, quantile_cont(CAST(wealth AS DOUBLE), 0.5) AS median_wealth,
       count(*) FILTER (WHERE elected) AS elected,
       CAST(count(*) FILTER (WHERE elected) AS DOUBLE) / count(*) AS elected_share
FROM {CANDIDACIES} c GROUP BY race
"""

INCUMBENCY_WEALTH_GAP_SQL = f"""
SELECT incumbent, count(*) AS candidacies, quantile_cont(CAST(wealth AS DOUBLE), 0.5) AS median_wealth,
       count(*) FILTER (WHERE elected) AS elected,
       CAST(count(*) FILTER (WHERE elected) AS DOUBLE) / count(*) AS elected_share
FROM {CANDIDACIES} c GROUP BY incumbent
"""

PARTY_OUTCOMES_SQL = f"""
SELECT c.party, count(*) AS candidacies, quantile_cont(CAST(w.wealth AS DOUBLE), 0.5) AS median_wealth,
       count(*) FILTER (WHERE c.elected) AS elected,
       CAST(count(*) FILTER (WHERE c.elected) AS DOUBLE) / count(*) AS elected_share
FROM ({CLEAN_CANDIDATES_WITH_PARTY_SQL}) c
JOIN ({CLEAN_SEATS_SQL}) s ON c.unit_id = s.unit_id AND c.election_id = s.election_id
JOIN ({WEALTH_PER_CANDIDATE_SQL}) w ON c.unit_id = w.unit_id AND c.candidate_id = w.candidate_id
GROUP BY c.party
"""

WEALTH_DECILE_OUTCOMES_SQL = f"""
WITH r AS (SELECT *, rank() OVER (PARTITION BY unit_id ORDER BY wealth) - 1 AS poorer,
                  count(*) OVER (PARTITION BY unit_id) AS n FROM {CANDIDACIES} c)
SELECT incumbent, CAST(10 * poorer // n + 1 AS INTEGER) AS decile, count(*) AS candidacies,
       count(*) FILTER (WHERE elected) AS elected,
       CAST(count(*) FILTER (WHERE elected) AS DOUBLE) / count(*) AS elected_share,
       quantile_cont(CAST(wealth AS DOUBLE), 0.5) AS median_wealth
FROM r GROUP BY 1, 2
"""

EDUCATION_MEAN_WEALTH_SQL = f"""
SELECT education, count(*) AS candidates, avg(CAST(wealth AS DOUBLE)) AS mean_wealth
FROM {CANDIDACIES} c GROUP BY education
"""

STATE_SUMMARY_SQL = f"""
WITH c AS (
  SELECT c.state, c.unit_id, c.elected, w.wealth
  FROM ({CLEAN_CANDIDATES_SQL}) c
  JOIN ({CLEAN_SEATS_SQL}) s ON c.unit_id = s.unit_id AND c.election_id = s.election_id
  JOIN (SELECT candidate_id, unit_id, sum(asset_value) AS wealth FROM ({CLEAN_ASSETS_SQL}) a GROUP BY 1, 2) w
    ON c.unit_id = w.unit_id AND c.candidate_id = w.candidate_id)
SELECT state, count(DISTINCT unit_id) AS units, count(*) AS candidacies,
       count(*) FILTER (WHERE elected) AS elected, quantile_cont(CAST(wealth AS DOUBLE), 0.5) AS median_wealth
FROM c GROUP BY state
"""

UNIT_COMPETITION_SQL = f"""
WITH c AS (SELECT unit_id, election_id, count(*) AS candidates FROM ({CLEAN_CANDIDATES_SQL}) x GROUP BY 1, 2),
s AS (SELECT unit_id, election_id, max(seats) AS seats FROM ({CLEAN_SEATS_SQL}) y GROUP BY 1, 2
      HAVING count(DISTINCT seats) + max(CASE WHEN seats IS NULL THEN 1 ELSE 0 END) = 1)
SELECT c.unit_id, c.election_id, s.seats, c.candidates,
       CASE WHEN s.seats IS NULL OR s.seats = 0 THEN NULL ELSE CAST(c.candidates AS DOUBLE) / s.seats END
         AS candidates_per_seat
FROM c JOIN s USING (unit_id, election_id)
"""

RATE_WEALTH_POINTS_SQL = f"""
SELECT incumbent, median_wealth, elected_rate, count(*) AS cohorts
FROM {COHORTS} c WHERE median_wealth IS NOT NULL AND elected_rate IS NOT NULL
GROUP BY incumbent, median_wealth, elected_rate
"""


def _equal_bins_sql(source: str, value: str, bins: str, group: str | None = None) -> str:
    g = f"{group}, " if group else ""
    on = f"USING ({group})" if group else "ON true"
    return f"""
WITH v AS (SELECT {g}CAST({value} AS DOUBLE) AS v FROM {source} x WHERE {value} IS NOT NULL),
s0 AS (SELECT {g}min(v) AS mn, max(v) AS mx, count(*) AS m FROM v {"GROUP BY " + group if group else ""}),
s AS (SELECT *, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
                CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi, {bins} AS nb FROM s0),
b AS (SELECT {g}CAST(least(nb - 1, floor((v - lo) * nb / (hi - lo))) AS INTEGER) AS bin, count(*) AS cnt
      FROM v JOIN s {on} GROUP BY ALL),
g AS (SELECT {g}lo, hi, nb, m, CAST(unnest(range(0, nb)) AS INTEGER) AS bin FROM s)
SELECT {g}g.bin, lo + g.bin * ((hi - lo) / nb) AS lower,
       CASE WHEN g.bin = nb - 1 THEN hi ELSE lo + (g.bin + 1) * ((hi - lo) / nb) END AS upper,
       coalesce(b.cnt, 0) AS count{", CAST(coalesce(b.cnt, 0) AS DOUBLE) / m AS probability" if group else ""}
FROM g LEFT JOIN b USING ({g}bin)
"""


RATE_HISTOGRAM_SQL = _equal_bins_sql(COHORTS, "elected_rate", "10")
WEALTH_HISTOGRAM_BY_RACE_SQL = _equal_bins_sql(
    f"(SELECT * FROM {COHORTS} y WHERE race IS NOT NULL)", "median_wealth", "50", "race"
)
WEALTH_HISTOGRAM_AUTO_SQL = _equal_bins_sql(
    COHORTS,
    "median_wealth",
    f"""(SELECT CASE WHEN max(w) = min(w) THEN 1 ELSE CAST(ceil((max(w) - min(w)) / least(
            (max(w) - min(w)) / (log2(count(*)) + 1),
            greatest(2 * (quantile_cont(w, 0.75) - quantile_cont(w, 0.25)) / pow(count(*), 1.0 / 3),
                     (max(w) - min(w)) / (2 * sqrt(count(*)))))) AS INTEGER) END
         FROM (SELECT median_wealth AS w FROM {COHORTS} z WHERE median_wealth IS NOT NULL) q)""",
)

WEALTH_DENSITY_SQL = f"""
WITH v AS (SELECT median_wealth AS v FROM {COHORTS} x WHERE median_wealth IS NOT NULL),
s AS (SELECT count(*) AS m, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx,
             stddev_samp(v) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT CAST(unnest(range(0, 200)) AS INTEGER) AS point, mn + unnest(range(0, 200)) * ((mx - mn) / 199) AS x,
             m, h FROM s WHERE m >= 2 AND sd > 0)
SELECT point, x, sum(exp(-((x - v) / h) * ((x - v) / h) / 2)) / (m * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point, x, m, h
"""

ASSET_TYPE_MIX_BY_OUTCOME_SQL = f"""
WITH j AS (SELECT c.elected, a.asset_type, a.asset_value
           FROM ({CLEAN_ASSETS_SQL}) a JOIN ({CLEAN_CANDIDATES_SQL}) c
             ON a.unit_id = c.unit_id AND a.candidate_id = c.candidate_id
           WHERE c.elected IS NOT NULL),
m AS (SELECT elected, asset_type, count(*) AS assets, CAST(sum(asset_value) AS DECIMAL(38,2)) AS value
      FROM j GROUP BY 1, 2)
SELECT elected, asset_type, assets, value,
       CAST(value AS DOUBLE) / CAST(sum(value) OVER (PARTITION BY elected) AS DOUBLE) AS value_share
FROM m
"""
