"""What cleaning costs: unreadable texts, and the filings that each step removes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.functions import age_in_year, outcome_flag, trimmed_int
from civicframe.functions.parsing import is_money
from civicframe.plans.election import (
    AGE_YEAR,
    CLEAN_CANDIDATES_SQL,
    CLEAN_SEATS_SQL,
    COUNCILLOR_OFFICE,
    EXCLUDED_EDUCATION,
    EXCLUDED_RACES,
    FIRST_ROUND,
    KEPT_GENDERS,
    MAX_PLAUSIBLE_AGE,
    NULL_OUTCOME,
    ORDINARY_ELECTION_NAME,
    WEALTH_PER_CANDIDATE_SQL,
    candidates_with_age,
    clean_seats,
    councillor_scope,
    valued_assets_df,
    wealth_per_candidate,
)
from civicframe.session import materialize
from civicframe.sources.tables import CANDIDATES, COPY_KEYS, read_assets, read_candidates


def strict_parse_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether strict cleaning would pass: texts tested, unreadable ones and the smallest of them, for money and dates."""
    money = valued_assets_df(read_assets(spark, folder)).select(
        F.lit("asset_value").alias("field"), F.col("VR_BEM_CANDIDATO").alias("text"), is_money("VR_BEM_CANDIDATO").alias("readable")
    )
    dates = candidates_with_age(read_candidates(spark, folder)).select(
        F.lit("birth_date"), "birth_date", F.col("age").isNotNull()
    )
    tested = money.union(dates).groupBy("field").agg(
        F.count("*").alias("values"),
        F.count_if(~F.col("readable")).alias("unreadable"),
        F.min(F.when(~F.col("readable"), F.col("text"))).alias("example"),
    )
    fields = spark.createDataFrame([("asset_value",), ("birth_date",)], "field string")
    return fields.join(tested, "field", "left").select(
        "field",
        F.coalesce("values", F.lit(0)).alias("values"),
        F.coalesce("unreadable", F.lit(0)).alias("unreadable"),
        "example",
        (F.coalesce("unreadable", F.lit(0)) == 0).alias("passes"),
    )


def candidate_filters() -> dict[str, Column]:
    """The filters of ``clean_candidates`` over the raw filings, by name and in order."""
    birth = F.col("DT_NASCIMENTO")
    return {
        "round": trimmed_int("NR_TURNO") == FIRST_ROUND,
        "election": F.col("DS_ELEICAO") == ORDINARY_ELECTION_NAME,
        "office": F.col("DS_CARGO") == COUNCILLOR_OFFICE,
        "gender": F.col("DS_GENERO").isin(*KEPT_GENDERS),
        "education": ~F.col("DS_GRAU_INSTRUCAO").isin(*EXCLUDED_EDUCATION),
        "race": ~F.col("DS_COR_RACA").isin(*EXCLUDED_RACES),
        "birth_date": birth.isNotNull() & (birth != ""),
        "age": age_in_year("DT_NASCIMENTO", AGE_YEAR) < MAX_PLAUSIBLE_AGE,
        "outcome": F.col("DS_SIT_TOT_TURNO") != NULL_OUTCOME,
    }


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How many filings remain after each of the thirteen steps from the raw export to the candidacy table.

    One pass over the filings marks the first filter that each row fails.
    Only rows that pass them all meet the seats and the wealth.
    """
    filters = candidate_filters()
    failed = F.coalesce(*[F.when(~F.coalesce(passes, F.lit(False)), F.lit(name)) for name, passes in filters.items()])
    keys = list(COPY_KEYS[CANDIDATES])
    rows = read_candidates(spark, folder).select(*keys, "SG_UE", "CD_ELEICAO", failed.alias("failed"))
    once = rows.groupBy(*keys, "SG_UE", "CD_ELEICAO", "failed").agg(F.count("*").alias("copies"))
    once = materialize(once, "filtered_filings")

    passed = once.where("failed IS NULL").select(
        F.col("SG_UE").alias("unit_id"), F.col("CD_ELEICAO").alias("election_id"), F.col("SQ_CANDIDATO").cast("bigint").alias("candidate_id")
    )
    seats = clean_seats(spark, folder).groupBy("unit_id", "election_id").agg(F.count("*").alias("seat_rows"))
    wealthy = wealth_per_candidate(spark, folder).select("unit_id", "candidate_id", F.lit(1).alias("wealthy"))
    joined = passed.join(seats, ["unit_id", "election_id"]).join(wealthy, ["unit_id", "candidate_id"], "left")
    joined = joined.agg(F.sum("seat_rows").alias("seats"), F.sum(F.col("seat_rows") * F.col("wealthy")).alias("wealth"))

    lost = [F.count_if(F.col("failed") == name).alias(name) for name in filters]
    counts = once.agg(F.sum("copies").alias("raw"), F.count("*").alias("repeats"), *lost).crossJoin(F.broadcast(joined))
    remaining, left = [F.col("raw"), F.col("repeats")], F.col("repeats")
    for name in filters:
        left = left - F.col(name)
        remaining.append(left)
    remaining += [F.col("seats"), F.col("wealth")]
    names = ["raw", "repeats", *filters, "seats", "wealth"]
    steps = [
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("name"), F.coalesce(n, F.lit(0)).alias("remaining"), F.coalesce(b, F.lit(0)).alias("before"))
        for i, (name, n, b) in enumerate(zip(names, remaining, remaining[:1] + remaining[:-1], strict=True), 1)
    ]
    return counts.select("raw", F.inline(F.array(*steps))).select(
        "step",
        "name",
        "remaining",
        (F.col("before") - F.col("remaining")).alias("removed"),
        F.when(F.col("raw") > 0, F.col("remaining") / F.col("raw")).alias("kept_share"),
    )


def council_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per municipality and election, how many elected councillors are left after cleaning and after the wealth join.

    ``study_share`` relates those left to the council's seats. A candidate counts
    once, however many filings they have. Councils with contradicting seat
    numbers are left out; one without winners has its row.
    """
    clean = reduce(Column.__and__, [F.coalesce(passes, F.lit(False)) for passes in candidate_filters().values()])
    won = F.coalesce(outcome_flag("DS_SIT_TOT_TURNO"), F.lit(False))
    filings = councillor_scope(read_candidates(spark, folder)).select(
        F.col("SG_UE").alias("unit_id"),
        F.col("CD_ELEICAO").alias("election_id"),
        F.col("SQ_CANDIDATO").cast("bigint").alias("candidate_id"),
        won.alias("won"),
        (won & clean).alias("cleaned"),
    )
    candidates = filings.groupBy("unit_id", "election_id", "candidate_id").agg(F.max("won").alias("won"), F.max("cleaned").alias("cleaned"))
    wealthy = wealth_per_candidate(spark, folder).select("unit_id", "candidate_id", F.lit(True).alias("wealthy"))
    known = F.col("candidate_id").isNotNull()
    winners = candidates.join(wealthy, ["unit_id", "candidate_id"], "left").groupBy("unit_id", "election_id").agg(
        F.count_if(known & F.col("won")).alias("winners"),
        F.count_if(known & F.col("cleaned")).alias("cleaned_winners"),
        F.count_if(F.col("cleaned") & F.col("wealthy")).alias("study_winners"),
    )
    seats = clean_seats(spark, folder).groupBy("unit_id", "election_id").agg(
        F.min("seats").alias("seats"), F.max("seats").alias("most"), F.count("seats").alias("known"), F.count("*").alias("rows")
    )
    agreed = seats.where("seats <=> most AND known IN (0, rows)").select("unit_id", "election_id", "seats")
    return agreed.join(winners, ["unit_id", "election_id"]).withColumn(
        "study_share", F.when(F.col("seats") != 0, F.col("study_winners") / F.col("seats"))
    )


# Reference SQL (DuckDB).

COUNCIL_COVERAGE_SQL = f"""
WITH f AS (SELECT SG_UE AS unit_id, CD_ELEICAO AS election_id,
                  CASE WHEN DS_SIT_TOT_TURNO IN ('ELEITO POR QP', 'ELEITO POR MÉDIA') THEN CAST(SQ_CANDIDATO AS BIGINT) END AS winner
           FROM candidate_filings
           WHERE TRY_CAST(trim(NR_TURNO) AS INTEGER) = 1
             AND DS_ELEICAO = 'Eleições Municipais 2024' AND DS_CARGO = 'VEREADOR'),
w AS (SELECT unit_id, election_id, count(DISTINCT winner) AS winners FROM f GROUP BY ALL),
c AS (SELECT unit_id, election_id, candidate_id FROM ({CLEAN_CANDIDATES_SQL}) k WHERE elected),
wealth AS (SELECT unit_id, candidate_id FROM ({WEALTH_PER_CANDIDATE_SQL}) v),
n AS (SELECT unit_id, election_id, count(DISTINCT candidate_id) AS cleaned_winners,
             count(DISTINCT candidate_id) FILTER ((unit_id, candidate_id) IN (SELECT (unit_id, candidate_id) FROM wealth)) AS study_winners
      FROM c GROUP BY ALL),
s AS (SELECT unit_id, election_id, any_value(seats) AS seats
      FROM (SELECT DISTINCT unit_id, election_id, seats FROM ({CLEAN_SEATS_SQL}) d) e
      GROUP BY ALL HAVING count(*) = 1)
SELECT unit_id, election_id, seats, winners, coalesce(cleaned_winners, 0) AS cleaned_winners,
       coalesce(study_winners, 0) AS study_winners,
       CASE WHEN seats <> 0 THEN coalesce(study_winners, 0) / seats END AS study_share
FROM s JOIN w USING (unit_id, election_id) LEFT JOIN n USING (unit_id, election_id)
"""
