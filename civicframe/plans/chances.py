"""Chances of winning a seat: against an even chance for everyone, and by a model of all traits together."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.operators.ordering import running_sum
from civicframe.plans.cohorts import competition
from civicframe.plans.election import CANDIDACY_TABLE_SQL, clean_candidates, clean_seats, materialized_candidacies
from civicframe.session import materialize

TRAITS = ("gender", "education", "marital_status", "race", "age_band", "incumbent")
#: Weight of the sum of squared coefficients in the odds model.
PENALTY = 0.005


def _by_trait(df: DataFrame, *others: str) -> DataFrame:
    """One row per trait of every row: ``trait``, its ``value`` as text, and ``others``."""
    pairs = [F.struct(F.lit(t).alias("trait"), F.col(t).cast("string").alias("value")) for t in TRAITS]
    return df.select(*others, F.inline(F.array(*pairs)))


def chance_lift_by_trait(spark: SparkSession, folder: str) -> DataFrame:
    """Winners of every demographic group, and the number expected if all candidates of a council had the same chance.

    All traits are grouped in one aggregation. Councils without known seats are left out.
    """
    candidates = materialize(clean_candidates(spark, folder).select("unit_id", "election_id", "elected", *TRAITS), "candidates")
    councils = competition(candidates, clean_seats(spark, folder)).where("seats > 0")
    even = councils.select("unit_id", "election_id", (F.col("seats") / F.col("candidates")).alias("chance"))
    rows = _by_trait(candidates.join(even, ["unit_id", "election_id"]), "elected", "chance")
    groups = rows.groupBy("trait", "value").agg(
        F.count("*").alias("candidates"), F.count_if("elected").alias("elected"), F.sum("chance").alias("expected")
    )
    return groups.withColumn("lift", F.col("elected") / F.col("expected"))


def richer_winners(candidacies: DataFrame) -> DataFrame:
    """Per municipality and incumbency, in how many pairs of a winner and a loser the winner is richer.

    Pairs are counted, not built: a running count of losers in order of wealth
    tells how many are poorer than each winner. It runs over the whole table, so a
    municipality of any size is spread over many tasks, and every group
    subtracts the losers that were counted before it. Candidacies without an
    outcome take no part, and groups without a pair have no row.
    """
    levels = candidacies.where("elected IS NOT NULL").groupBy("unit_id", "incumbent", "wealth").agg(
        F.count_if("elected").alias("winners"), F.count_if(~F.col("elected")).alias("losers")
    )
    ranked = running_sum(levels, "unit_id", ["incumbent", "wealth"], "losers")
    ranked = ranked.withColumn("before", F.col("running_total") - F.col("losers"))
    groups = ranked.groupBy("unit_id", "incumbent").agg(
        (F.sum("winners") * F.sum("losers")).alias("pairs"),
        (F.sum(F.col("winners") * F.col("before")) - F.sum("winners") * F.min("before")).alias("richer"),
        F.sum(F.col("winners") * F.col("losers")).alias("equal"),
    )
    return groups.where("pairs > 0").withColumn("richer_share", (F.col("richer") + F.col("equal") / 2) / F.col("pairs"))


def richer_winner_share(spark: SparkSession, folder: str) -> DataFrame:
    """How often a winner declared more wealth than a loser of the same municipality.

    Sitting councillors and others are compared among themselves. A share of one
    half means that wealth makes no difference.
    """
    return richer_winners(materialized_candidacies(spark, folder))


def election_odds(candidacies: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Factor on the odds of winning for every label, one more seat and tenfold wealth.

    A logistic regression over all rows with a known outcome and seats. It
    minimises the mean log loss plus ``penalty`` times the squared weights; the
    intercept isn't penalised and nothing is standardised. Without rows, the
    odds ratios of seats and wealth are NULL.
    """
    known = materialize(candidacies.where("elected IS NOT NULL AND seats IS NOT NULL").select(*TRAITS, "seats", "wealth", "elected"), "known_outcomes")
    labels = _by_trait(known).where("value IS NOT NULL").groupBy("trait", "value").count().orderBy("trait", "value").collect()
    rows = known.count()
    counted = [*map(tuple, labels), ("seats", None, rows), ("wealth", None, rows)]
    ratios: list[float | None] = [None] * len(counted)
    if rows:
        has = [F.coalesce(F.col(t).cast("string") == v, F.lit(False)).cast("double") for t, v, _ in labels]
        numbers = [F.col("seats").cast("double"), F.log10(F.col("wealth").cast("double"))]
        data = known.select(array_to_vector(F.array(*has, *numbers)).alias("features"), F.col("elected").cast("double").alias("label"))
        # Spark halves the penalty.
        model = LogisticRegression(regParam=2 * penalty, standardization=False, tol=1e-12, maxIter=1000).fit(data)
        ratios = [math.exp(w) for w in model.coefficients]
    out = [(*row, ratio) for row, ratio in zip(counted, ratios, strict=True)]
    return candidacies.sparkSession.createDataFrame(out, "factor string, label string, candidacies long, odds_ratio double")


def election_odds_model(spark: SparkSession, folder: str) -> DataFrame:
    """``election_odds`` of the candidacy table."""
    return election_odds(materialized_candidacies(spark, folder))


# Reference SQL (DuckDB).

RICHER_WINNER_SHARE_SQL = f"""
WITH c AS ({CANDIDACY_TABLE_SQL})
SELECT w.unit_id, w.incumbent, count(*) AS pairs,
       count(*) FILTER (w.wealth > l.wealth) AS richer,
       count(*) FILTER (w.wealth = l.wealth) AS equal,
       (count(*) FILTER (w.wealth > l.wealth) + count(*) FILTER (w.wealth = l.wealth) / 2) / count(*) AS richer_share
FROM c w JOIN c l ON w.unit_id = l.unit_id AND w.incumbent = l.incumbent
WHERE w.elected AND NOT l.elected
GROUP BY ALL
"""
