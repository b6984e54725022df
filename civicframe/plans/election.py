"""Core election jobs: clean the three exports, sum wealth, build the
candidacy table and aggregate it to demographic cohort rates.

Step order matters, because fences depend on which rows are still present
when they are computed: the age fence sees rows whose outcome is later
dropped, and asset fences see priced assets of every office.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.functions import (
    age_band,
    age_in_year,
    decimal_comma,
    incumbent_flag,
    merge_marital_status,
    outcome_flag,
    trimmed_int,
)
from civicframe.operators.outliers import drop_group_outliers, group_dispersion
from civicframe.operators.quantiles import exact_quantiles_and_totals
from civicframe.session import materialize
from civicframe.sources.tables import (
    ASSETS,
    CANDIDATES,
    SEATS,
    collapse_copies,
    read_assets,
    read_candidates,
    read_seats,
)

# Scope of the cohort analysis: first round of the ordinary 2024 municipal election,
# city-councillor races.
ORDINARY_ELECTION_NAME = "Eleições Municipais 2024"
COUNCILLOR_OFFICE = "VEREADOR"
COUNCILLOR_SEAT_OFFICE = "Vereador"
ORDINARY_ELECTION_TYPE = 2
FIRST_ROUND = 1
# Year of the age computation (one year is added, see age_in_year).
AGE_YEAR = 2024
# Plausibility limit for ages: typing errors put birth years centuries back.
MAX_PLAUSIBLE_AGE = 232
# Ages come from four-digit years, so a column of ages holds at most this
# many distinct values and always fits one task.
AGE_DISTINCT_BOUND = 10_000

# Small groups left out of the cohorts by default; overridable per run.
KEPT_GENDERS = ("MASCULINO", "FEMININO")
EXCLUDED_EDUCATION = ("ANALFABETO",)
EXCLUDED_RACES = ("INDÍGENA", "AMARELA", "NÃO INFORMADO")
NULL_OUTCOME = "#NULO"

COHORT_KEYS = (
    "unit_id",
    "gender",
    "education",
    "marital_status",
    "race",
    "age_band",
    "incumbent",
    "seats",
)

CANDIDATE_COLUMNS = {
    "NM_TIPO_ELEICAO": "election_type",
    "CD_ELEICAO": "election_id",
    "SG_UF": "state",
    "SG_UE": "unit_id",
    "NM_UE": "unit_name",
    "SQ_CANDIDATO": "candidate_id",
    "DS_GENERO": "gender",
    "DS_GRAU_INSTRUCAO": "education",
    "DS_ESTADO_CIVIL": "marital_status",
    "DS_COR_RACA": "race",
    "DS_OCUPACAO": "occupation",
    "DT_NASCIMENTO": "birth_date",
    "DS_SIT_TOT_TURNO": "outcome",
    "SG_PARTIDO": "party",
}


def councillor_scope(filings: DataFrame) -> DataFrame:
    """First-round councillor filings of the ordinary election, exact repeats collapsed."""
    scoped = filings.where(
        (trimmed_int("NR_TURNO") == FIRST_ROUND)
        & (F.col("DS_ELEICAO") == ORDINARY_ELECTION_NAME)
        & (F.col("DS_CARGO") == COUNCILLOR_OFFICE)
    )
    return scoped


def candidate_ages(filings: DataFrame) -> DataFrame:
    """Scoped filings renamed, with the age parsed from a present birth date.

    Returns the rows before the plausibility filter: ``age`` is NULL when the
    date does not parse.
    """
    scoped = collapse_copies(councillor_scope(filings), CANDIDATES, list(CANDIDATE_COLUMNS))
    renamed = scoped.select(*[F.col(src).alias(dst) for src, dst in CANDIDATE_COLUMNS.items()])
    present = renamed.where(F.col("birth_date").isNotNull() & (F.col("birth_date") != ""))
    return present.withColumn("age", age_in_year("birth_date", AGE_YEAR).cast("double"))


def candidates_with_age(
    filings: DataFrame,
    genders: Sequence[str] = KEPT_GENDERS,
    excluded_education: Sequence[str] = EXCLUDED_EDUCATION,
    excluded_races: Sequence[str] = EXCLUDED_RACES,
    strict: bool = False,
) -> DataFrame:
    """Scoped filings after the small-group filters and recodes, with the parsed age.

    Rows without a birth date are gone; ``age`` is NULL when the date does not
    parse, or an error if ``strict``. No plausibility filter has been applied yet.
    """
    df = candidate_ages(filings).where(
        F.col("gender").isin(list(genders))
        & ~F.col("education").isin(list(excluded_education))
        & ~F.col("race").isin(list(excluded_races))
    )
    if strict:
        df = df.withColumn("age", age_in_year("birth_date", AGE_YEAR, strict=True).cast("double"))
    df = df.withColumn("marital_raw", F.col("marital_status"))
    df = df.withColumn("marital_status", merge_marital_status("marital_status"))
    return df.withColumn("incumbent", incumbent_flag("occupation"))


def candidates_before_age_cap(filings: DataFrame, *args, **kwargs) -> DataFrame:
    """Cleaned candidate rows up to the plausibility filter (age < 232), before the age cap."""
    return candidates_with_age(filings, *args, **kwargs).where(F.col("age") < MAX_PLAUSIBLE_AGE)


def age_fence(df: DataFrame) -> DataFrame:
    """Whole-column age dispersion (one row) that sets the age cap."""
    return group_dispersion(df, [], "age", distinct_bound=AGE_DISTINCT_BOUND)


def clean_candidates_df(
    filings: DataFrame,
    genders: Sequence[str] = KEPT_GENDERS,
    excluded_education: Sequence[str] = EXCLUDED_EDUCATION,
    excluded_races: Sequence[str] = EXCLUDED_RACES,
    extra_columns: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Raw filings → one cleaned row per first-round councillor candidacy.

    Filters scope and small groups, recodes marital status and incumbency,
    computes the age, caps it at the whole-column upper fence (upper side
    only, fence computed before outcome filtering), bands the capped age and
    turns the outcome into an elected flag. ``extra_columns`` appends working
    columns such as ``marital_raw`` (the label before the merge) or ``outcome``.
    ``strict`` stops at unreadable birth dates instead of dropping their rows.
    """
    df = candidates_before_age_cap(filings, genders, excluded_education, excluded_races, strict=strict)
    # Read twice, for the fence and for the rows; stored, the filings are scanned and de-duplicated once.
    df = materialize(df, "candidates_before_cap")
    fence = age_fence(df).select(F.col("upper_bound").alias("__age_cap"))
    capped = df.crossJoin(F.broadcast(fence)).withColumn(
        "age",
        F.when(F.col("age") >= F.col("__age_cap"), F.col("__age_cap")).otherwise(F.col("age")),
    )
    banded = capped.withColumn("age_band", age_band("age"))
    final = banded.where(F.col("outcome").isNotNull() & (F.col("outcome") != NULL_OUTCOME))
    return final.select(
        "election_type",
        "election_id",
        "state",
        "unit_id",
        "unit_name",
        F.col("candidate_id").cast("bigint").alias("candidate_id"),
        "gender",
        "education",
        "marital_status",
        "race",
        "incumbent",
        F.col("age").cast("double").alias("age"),
        "age_band",
        outcome_flag("outcome").alias("elected"),
        *extra_columns,
    )


def valued_assets_df(assets: DataFrame) -> DataFrame:
    """Ordinary-election assets with a value text, exact repeats collapsed, in the export's own columns."""
    scoped = assets.where(
        (trimmed_int("CD_TIPO_ELEICAO") == ORDINARY_ELECTION_TYPE)
        & F.col("VR_BEM_CANDIDATO").isNotNull()
        & (F.col("VR_BEM_CANDIDATO") != "")
    )
    cols = ["CD_ELEICAO", "SG_UE", "DS_TIPO_BEM_CANDIDATO", "VR_BEM_CANDIDATO"]
    return collapse_copies(scoped, ASSETS, cols)


def priced_assets_df(assets: DataFrame, strict: bool = False) -> DataFrame:
    """Ordinary-election assets with a parsed value above zero, exact repeats collapsed.

    These are the rows the asset fences are computed over. ``strict`` stops at
    unreadable values instead of dropping their rows.
    """
    parsed = valued_assets_df(assets).select(
        F.col("CD_ELEICAO").alias("election_id"),
        F.col("SG_UE").alias("unit_id"),
        F.col("SQ_CANDIDATO").cast("bigint").alias("candidate_id"),
        F.col("DS_TIPO_BEM_CANDIDATO").alias("asset_type"),
        decimal_comma("VR_BEM_CANDIDATO", strict=strict).alias("asset_value"),
        F.col("NR_ORDEM_BEM_CANDIDATO").alias("asset_order_text"),
        F.col("DT_ULT_ATUAL_BEM_CANDIDATO").alias("updated_date"),
        F.col("HH_ULT_ATUAL_BEM_CANDIDATO").alias("updated_time"),
    )
    return parsed.where(F.col("asset_value") > 0)


ASSET_COLUMNS = ("election_id", "unit_id", "candidate_id", "asset_type", "asset_value")


def clean_assets_df(assets: DataFrame, stored: bool = True, strict: bool = False) -> DataFrame:
    """Priced assets without per-type outliers (zero-floored fences, fences kept).

    The fence step reads the priced assets three times (measuring the
    groups, ranking values, filtering rows); with ``stored`` the narrow
    priced table is written once so the raw scan and the repeat-collapsing
    shuffle run once. ``strict`` stops at unreadable values.
    """
    priced = priced_assets_df(assets, strict).select(*ASSET_COLUMNS)
    if stored:
        priced = materialize(priced, "priced_assets")
    return drop_group_outliers(priced, ["asset_type"], "asset_value")


def clean_seats_df(seats: DataFrame) -> DataFrame:
    """Council seat count per municipality and election (office written ``Vereador``)."""
    scoped = seats.where(F.col("DS_CARGO") == COUNCILLOR_SEAT_OFFICE)
    deduped = collapse_copies(scoped, SEATS, ["QT_VAGA"])
    return deduped.select(
        trimmed_int("QT_VAGA").alias("seats"),
        F.col("SG_UE").alias("unit_id"),
        F.col("CD_ELEICAO").alias("election_id"),
    )


def wealth_total(
    assets: DataFrame,
    keys: Sequence[str] = ("candidate_id", "unit_id"),
    value: str = "asset_value",
    precision: int = 28,
) -> DataFrame:
    """Exact decimal sum of asset values per candidate and second key."""
    return assets.groupBy(*keys).agg(
        F.sum(value).cast(f"decimal({precision},2)").alias("wealth")
    )


def candidacy_table_df(
    candidates: DataFrame, seats: DataFrame, wealth: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Join candidates to seats (unit, election) and wealth (unit, candidate).

    Candidates without a seat row or without surviving assets drop out.
    Seats and wealth tables are one row per municipality or candidate, so
    Spark's adaptive planner broadcasts them when small and otherwise
    splits skewed join partitions.
    """
    joined = candidates.join(seats, ["unit_id", "election_id"], "inner").join(
        wealth, ["unit_id", "candidate_id"], "inner"
    )
    return joined.select(
        "unit_id",
        "candidate_id",
        "gender",
        "education",
        "marital_status",
        "race",
        "age",
        "age_band",
        "wealth",
        "incumbent",
        "seats",
        "elected",
        *extra_columns,
    )


def cohort_rates_df(candidacies: DataFrame, keys: Sequence[str] = COHORT_KEYS) -> DataFrame:
    """Per cohort: exact median wealth, candidates, winners and winners per seat.

    NULL is a group value. A NULL outcome counts as not elected. The rate is
    winners divided by the municipality's seats (not by candidates), NULL for
    zero or unknown seats.
    """
    keys = list(keys)
    totals = {
        "candidates": F.col("candidate_id").isNotNull(),
        "elected_count": F.coalesce("elected", F.lit(False)),
    }
    cohorts = exact_quantiles_and_totals(candidacies, keys, "wealth", [0.5], ["median_wealth"], totals)
    rate = F.when(
        F.col("seats").isNull() | (F.col("seats") == 0), F.lit(None).cast("double")
    ).otherwise(F.col("elected_count").cast("double") / F.col("seats").cast("double"))
    return cohorts.select(
        *keys,
        "median_wealth",
        "candidates",
        "elected_count",
        rate.alias("elected_rate"),
    )


# Jobs over a folder of raw exports -------------------------------------------------------


def clean_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned first-round councillor candidacies of the ordinary election."""
    return clean_candidates_df(read_candidates(spark, folder))


def priced_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinary-election assets with a parsed positive value (before outlier removal)."""
    return priced_assets_df(read_assets(spark, folder))


def clean_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Priced assets after per-asset-type outlier removal."""
    return clean_assets_df(read_assets(spark, folder))


def clean_seats(spark: SparkSession, folder: str) -> DataFrame:
    """Council seat counts per municipality and election."""
    return clean_seats_df(read_seats(spark, folder))


def wealth_per_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Total declared wealth per candidate and municipality from the cleaned assets."""
    return wealth_total(clean_assets(spark, folder))


def materialized_wealth(spark: SparkSession, folder: str) -> DataFrame:
    """Wealth per candidate written once to the shared work folder, for reports
    that rank and then revisit it."""
    return materialize(wealth_per_candidate(spark, folder), "wealth")


def candidacy_table(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve-column candidacy table: candidates with seats and wealth."""
    return candidacy_table_df(
        clean_candidates(spark, folder), clean_seats(spark, folder), wealth_per_candidate(spark, folder)
    )


def materialized_candidacies(spark: SparkSession, folder: str) -> DataFrame:
    """The candidacy table written once to the shared work folder.

    Cohort jobs read the candidacy table more than once (group measurement,
    then the aggregation itself); writing it once keeps the asset and filing
    pipelines from running again and cuts the lineage.
    """
    return materialize(candidacy_table(spark, folder), "candidacies")


def cohort_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: per municipality and demographic cohort, median wealth and seat share won."""
    return cohort_rates_df(materialized_candidacies(spark, folder))


def materialized_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort rates written once to the shared work folder, for jobs that
    read them more than once (distributions, feature fitting)."""
    return materialize(cohort_rates(spark, folder), "cohorts")


# Reference SQL (DuckDB dialect, raw exports registered as views under their
# table names). Tests compare the jobs above with these statements.

CANDIDATES_WITH_AGE_SQL = """
SELECT NM_TIPO_ELEICAO AS election_type, CD_ELEICAO AS election_id, SG_UF AS state,
       SG_UE AS unit_id, NM_UE AS unit_name, SQ_CANDIDATO AS candidate_id,
       DS_GENERO AS gender, DS_GRAU_INSTRUCAO AS education,
       CASE WHEN DS_ESTADO_CIVIL IN ('SEPARADO(A) JUDICIALMENTE', 'DIVORCIADO(A)') THEN 'SEPARADO'
            ELSE DS_ESTADO_CIVIL END AS marital_status,
       DS_COR_RACA AS race,
       coalesce(DS_OCUPACAO = 'VEREADOR', false) AS incumbent,
       CAST(2025 - year(CASE WHEN regexp_full_match(DT_NASCIMENTO, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                             THEN try_strptime(DT_NASCIMENTO, '%d/%m/%Y') END) AS DOUBLE) AS age,
       DS_SIT_TOT_TURNO AS outcome, DS_ESTADO_CIVIL AS marital_raw, SG_PARTIDO AS party
FROM (SELECT DISTINCT * FROM candidate_filings
      WHERE TRY_CAST(trim(NR_TURNO) AS INTEGER) = 1
        AND DS_ELEICAO = 'Eleições Municipais 2024' AND DS_CARGO = 'VEREADOR') s
WHERE DT_NASCIMENTO IS NOT NULL AND DT_NASCIMENTO <> ''
  AND DS_GENERO IN ('MASCULINO', 'FEMININO')
  AND DS_GRAU_INSTRUCAO <> 'ANALFABETO'
  AND DS_COR_RACA NOT IN ('INDÍGENA', 'AMARELA', 'NÃO INFORMADO')
"""

CLEAN_CANDIDATES_BEFORE_CAP_SQL = f"""
SELECT * FROM ({CANDIDATES_WITH_AGE_SQL}) a WHERE age < 232
"""

CLEAN_CANDIDATES_WITH_PARTY_SQL = f"""
WITH b AS ({CLEAN_CANDIDATES_BEFORE_CAP_SQL}),
f AS (SELECT quantile_cont(age, 0.75) + 1.5 * (quantile_cont(age, 0.75) - quantile_cont(age, 0.25)) AS cap FROM b),
c AS (SELECT b.*, CASE WHEN age >= cap THEN cap ELSE age END AS capped FROM b, f)
SELECT election_type, election_id, state, unit_id, unit_name, CAST(candidate_id AS BIGINT) AS candidate_id,
       gender, education, marital_status, race, incumbent, CAST(capped AS DOUBLE) AS age,
       CASE WHEN capped IS NULL OR capped < 18 THEN NULL
            WHEN capped < 20 THEN '18 a 20' WHEN capped < 30 THEN '20 a 30'
            WHEN capped < 40 THEN '30 a 40' WHEN capped < 50 THEN '40 a 50'
            WHEN capped < 60 THEN '50 a 60' WHEN capped < 70 THEN '60 a 70'
            WHEN capped < 80 THEN '70 a 80' WHEN capped < 90 THEN '80 a 90'
            ELSE 'acima de 90' END AS age_band,
       CASE WHEN outcome IN ('ELEITO POR QP', 'ELEITO POR MÉDIA') THEN true
            WHEN outcome IN ('SUPLENTE', 'NÃO ELEITO') THEN false END AS elected,
       party
FROM c
WHERE outcome IS NOT NULL AND outcome <> '#NULO'
"""

CLEAN_CANDIDATES_SQL = f"SELECT * EXCLUDE (party) FROM ({CLEAN_CANDIDATES_WITH_PARTY_SQL}) p"

PRICED_ASSETS_SQL = """
SELECT CD_ELEICAO AS election_id, SG_UE AS unit_id, CAST(SQ_CANDIDATO AS BIGINT) AS candidate_id,
       DS_TIPO_BEM_CANDIDATO AS asset_type,
       CASE WHEN regexp_full_match(VR_BEM_CANDIDATO, '[0-9]+(,[0-9]{1,2})?')
            THEN TRY_CAST(replace(VR_BEM_CANDIDATO, ',', '.') AS DECIMAL(18,2)) END AS asset_value,
       NR_ORDEM_BEM_CANDIDATO AS asset_order_text,
       DT_ULT_ATUAL_BEM_CANDIDATO AS updated_date, HH_ULT_ATUAL_BEM_CANDIDATO AS updated_time
FROM (SELECT DISTINCT * FROM asset_declarations
      WHERE TRY_CAST(trim(CD_TIPO_ELEICAO) AS INTEGER) = 2
        AND VR_BEM_CANDIDATO IS NOT NULL AND VR_BEM_CANDIDATO <> '') s
WHERE CASE WHEN regexp_full_match(VR_BEM_CANDIDATO, '[0-9]+(,[0-9]{1,2})?')
           THEN TRY_CAST(replace(VR_BEM_CANDIDATO, ',', '.') AS DECIMAL(18,2)) END > 0
"""

ASSET_TYPE_FENCES_SQL = f"""
SELECT asset_type,
       quantile_cont(CAST(asset_value AS DOUBLE), 0.25) AS q1,
       quantile_cont(CAST(asset_value AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(asset_value AS DOUBLE), 0.75) AS q3,
       stddev_samp(CAST(asset_value AS DOUBLE)) AS stddev
FROM ({PRICED_ASSETS_SQL}) p
GROUP BY asset_type
"""

CLEAN_ASSETS_SQL = f"""
WITH p AS ({PRICED_ASSETS_SQL}),
s AS ({ASSET_TYPE_FENCES_SQL})
SELECT p.election_id, p.unit_id, p.candidate_id, p.asset_type, p.asset_value
FROM p JOIN s USING (asset_type)
WHERE CAST(p.asset_value AS DOUBLE) >= greatest(0, s.q1 - 1.5 * (s.q3 - s.q1))
  AND CAST(p.asset_value AS DOUBLE) <= s.q3 + 1.5 * (s.q3 - s.q1)
"""

CLEAN_SEATS_SQL = """
SELECT TRY_CAST(trim(QT_VAGA) AS INTEGER) AS seats, SG_UE AS unit_id, CD_ELEICAO AS election_id
FROM (SELECT DISTINCT * FROM seat_counts WHERE DS_CARGO = 'Vereador') s
"""

WEALTH_PER_CANDIDATE_SQL = f"""
SELECT candidate_id, unit_id, CAST(sum(asset_value) AS DECIMAL(28,2)) AS wealth
FROM ({CLEAN_ASSETS_SQL}) a
GROUP BY candidate_id, unit_id
"""

CANDIDACY_TABLE_SQL = f"""
SELECT c.unit_id, c.candidate_id, c.gender, c.education, c.marital_status, c.race, c.age, c.age_band,
       w.wealth, c.incumbent, s.seats, c.elected
FROM ({CLEAN_CANDIDATES_SQL}) c
JOIN ({CLEAN_SEATS_SQL}) s ON c.unit_id = s.unit_id AND c.election_id = s.election_id
JOIN ({WEALTH_PER_CANDIDATE_SQL}) w ON c.unit_id = w.unit_id AND c.candidate_id = w.candidate_id
"""

COHORT_RATES_SQL = f"""
SELECT unit_id, gender, education, marital_status, race, age_band, incumbent, seats,
       quantile_cont(CAST(wealth AS DOUBLE), 0.5) AS median_wealth,
       count(candidate_id) AS candidates,
       count(*) FILTER (WHERE elected) AS elected_count,
       CASE WHEN seats IS NULL OR seats = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE elected) AS DOUBLE) / seats END AS elected_rate
FROM ({CANDIDACY_TABLE_SQL}) t
GROUP BY unit_id, gender, education, marital_status, race, age_band, incumbent, seats
"""
