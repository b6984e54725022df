"""Data-quality jobs over the raw exports: column profiles, repeated rows,
referential checks and validation with a quarantine for unusable rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from civicframe.functions import br_date, trimmed_int
from civicframe.functions.parsing import DECIMAL_COMMA_PATTERN, decimal_comma
from civicframe.plans.election import (
    COUNCILLOR_OFFICE,
    COUNCILLOR_SEAT_OFFICE,
    MAX_PLAUSIBLE_AGE,
    NULL_OUTCOME,
    ORDINARY_ELECTION_TYPE,
    councillor_scope,
)
from civicframe.session import fresh_run_id, materialize, work_dir
from civicframe.sources.tables import (
    ASSETS,
    CANDIDATES,
    COPY_KEYS,
    RAW_TABLES,
    SEATS,
    collapse_copies,
    read_assets,
    read_candidates,
    read_seats,
    read_table,
)

# Text that stands for a missing value in the exports.
MISSING_SENTINELS = ("#NULO", "#NE", "NÃO DIVULGÁVEL", "NÃO INFORMADO")
BLANK_PATTERN = r"^\s*$"
# White space trimmed before comparing: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def _strip_ws(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITE_SPACE))


def _short(value: Column) -> Column:
    """Values of up to 63 bytes as they are, longer ones as a 64-digit digest."""
    return F.when(F.octet_length(value) < 64, value).otherwise(F.sha2(value, 256))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, blanks, sentinels and exact distinct values for every column.

    Counts of NULLs, blanks and sentinels for all columns come from one
    aggregation; distinct values from one shuffle of (column, value) pairs,
    combined map-side so repeated values cost little. Long values take part as
    their digest, so no long text is shuffled.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        col = F.col(c)
        text = isinstance(df.schema[c].dataType, StringType)
        aggs.append(F.count_if(col.isNull()).alias(f"n{i}"))
        stripped = _strip_ws(col)
        aggs.append((F.count_if(stripped == "") if text else F.lit(0)).alias(f"b{i}"))
        aggs.append((F.count_if(stripped.isin(list(MISSING_SENTINELS))) if text else F.lit(0)).alias(f"s{i}"))
    counts = df.agg(*aggs)
    per_col = counts.select(
        "__rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(i).alias("position"),
                        F.col(f"n{i}").alias("nulls"),
                        F.col(f"b{i}").alias("blanks"),
                        F.col(f"s{i}").alias("sentinels"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("__c"),
    ).select("__rows", "__c.*")
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), _short(F.col(c).cast("string")).alias("value")) for c in cols])
        ).alias("__p")
    ).select("__p.*")
    distinct = (
        pairs.where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    out = per_col.join(distinct, "column_name", "left")
    return out.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("__rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint"),
        F.col("blanks").cast("bigint"),
        F.col("sentinels").cast("bigint"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def raw_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the three raw exports."""
    parts = [column_profile(read_table(spark, folder, t), t) for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct complete rows and exact repeats per raw export.

    Rows equal in an export's copy key are copies, so distinct complete rows
    equal distinct copy keys, which avoids shuffling whole wide rows.
    """
    parts = []
    for t in RAW_TABLES:
        df = read_table(spark, folder, t)
        keys = list(COPY_KEYS[t])
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        distinct = df.select(*keys).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(
            rows.crossJoin(distinct).select(
                F.lit(t).alias("table_name"),
                F.col("rows").cast("bigint"),
                F.col("distinct_rows").cast("bigint"),
                (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orphan_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates named in the asset export with no filing at all."""
    per_candidate = read_assets(spark, folder).groupBy("SQ_CANDIDATO").agg(
        F.min("SG_UE").alias("unit_id"), F.count(F.lit(1)).alias("asset_rows")
    )
    filed = read_candidates(spark, folder).select("SQ_CANDIDATO").distinct()
    orphans = per_candidate.join(filed, "SQ_CANDIDATO", "left_anti")
    return orphans.select(
        F.col("SQ_CANDIDATO").cast("bigint").alias("candidate_id"), "unit_id", F.col("asset_rows").cast("bigint")
    )


def missing_seat_units(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality and election pairs with councillor filings but no council seat row."""
    filings = (
        read_candidates(spark, folder)
        .where(F.col("DS_CARGO") == COUNCILLOR_OFFICE)
        .groupBy(F.col("SG_UE").alias("unit_id"), F.col("CD_ELEICAO").alias("election_id"))
        .agg(F.count(F.lit(1)).alias("filings"))
    )
    seats = (
        read_seats(spark, folder)
        .where(F.col("DS_CARGO") == COUNCILLOR_SEAT_OFFICE)
        .select(F.col("SG_UE").alias("unit_id"), F.col("CD_ELEICAO").alias("election_id"))
        .distinct()
    )
    return filings.join(seats, ["unit_id", "election_id"], "left_anti").select(
        "unit_id", "election_id", F.col("filings").cast("bigint")
    )


def asset_value_routes(assets: DataFrame) -> DataFrame:
    """Ordinary-election asset rows (repeats collapsed) with a parsed value and a reason.

    ``reason`` is NULL for accepted rows, else the first failing check:
    ``missing``, ``unparseable`` or ``not_positive``.
    """
    scoped = collapse_copies(assets.where(trimmed_int("CD_TIPO_ELEICAO") == ORDINARY_ELECTION_TYPE), ASSETS)
    raw = F.col("VR_BEM_CANDIDATO")
    value = decimal_comma(raw)
    reason = (
        F.when(raw.isNull() | raw.rlike(BLANK_PATTERN), F.lit("missing"))
        .when(~raw.rlike(DECIMAL_COMMA_PATTERN) | value.isNull(), F.lit("unparseable"))
        .when(value <= 0, F.lit("not_positive"))
    )
    return scoped.withColumn("asset_value", value).withColumn("reason", reason)


def asset_value_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Route ordinary-election asset rows: accepted rows with parsed values to a clean
    table, unusable rows with a reason to a quarantine table; returns the quarantine.

    The tables are ``accepted`` and ``quarantined`` in ``out_dir``. Without
    ``out_dir`` every call gets a folder of its own, so earlier results stay.
    """
    out_dir = out_dir or work_dir(spark, "asset_value_quarantine", fresh_run_id())
    routed = materialize(asset_value_routes(read_assets(spark, folder)), "asset_routes")
    routed.where("reason is null").drop("reason").write.mode("overwrite").parquet(f"{out_dir}/accepted")
    routed.where("reason is not null").write.mode("overwrite").parquet(f"{out_dir}/quarantined")
    return spark.read.parquet(f"{out_dir}/quarantined").select(
        F.col("SQ_CANDIDATO").cast("bigint").alias("candidate_id"),
        F.col("NR_ORDEM_BEM_CANDIDATO").alias("asset_order"),
        F.col("VR_BEM_CANDIDATO").alias("raw_value"),
        "reason",
    )


def candidate_reasons(filings: DataFrame) -> DataFrame:
    """Scoped councillor filings (repeats collapsed) with the first failing check as ``reason``."""
    scoped = collapse_copies(councillor_scope(filings), CANDIDATES)
    birth = F.col("DT_NASCIMENTO")
    date = br_date(birth)
    outcome = F.col("DS_SIT_TOT_TURNO")
    reason = (
        F.when(birth.isNull() | birth.rlike(BLANK_PATTERN), F.lit("no_birth_date"))
        .when(date.isNull(), F.lit("bad_birth_date"))
        .when(F.lit(2025) - F.year(date) >= MAX_PLAUSIBLE_AGE, F.lit("implausible_age"))
        .when(outcome.isNull() | (outcome == NULL_OUTCOME), F.lit("no_outcome"))
    )
    return scoped.withColumn("reason", reason)


def candidate_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine councillor filings the cohort analysis cannot use, with a reason, in their own table."""
    out_dir = out_dir or work_dir(spark, "candidate_quarantine", fresh_run_id())
    quarantined = candidate_reasons(read_candidates(spark, folder)).where(F.col("reason").isNotNull()).select(
        F.col("SQ_CANDIDATO").cast("bigint").alias("candidate_id"),
        F.col("DT_NASCIMENTO").alias("birth_date"),
        F.col("DS_SIT_TOT_TURNO").alias("outcome"),
        "reason",
    )
    quarantined.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


# Reference SQL (DuckDB).

DUPLICATE_ROW_REPORT_SQL = """
SELECT 'candidate_filings' AS table_name, (SELECT count(*) FROM candidate_filings) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM candidate_filings)) AS distinct_rows,
       (SELECT count(*) FROM candidate_filings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM candidate_filings)) AS repeated_rows
UNION ALL
SELECT 'asset_declarations', (SELECT count(*) FROM asset_declarations),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM asset_declarations)),
       (SELECT count(*) FROM asset_declarations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM asset_declarations))
UNION ALL
SELECT 'seat_counts', (SELECT count(*) FROM seat_counts),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM seat_counts)),
       (SELECT count(*) FROM seat_counts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM seat_counts))
"""

ORPHAN_ASSETS_SQL = """
SELECT CAST(SQ_CANDIDATO AS BIGINT) AS candidate_id, min(SG_UE) AS unit_id, count(*) AS asset_rows
FROM asset_declarations
WHERE SQ_CANDIDATO NOT IN (SELECT SQ_CANDIDATO FROM candidate_filings)
GROUP BY SQ_CANDIDATO
"""

MISSING_SEAT_UNITS_SQL = """
SELECT SG_UE AS unit_id, CD_ELEICAO AS election_id, count(*) AS filings
FROM candidate_filings c
WHERE DS_CARGO = 'VEREADOR'
  AND NOT EXISTS (SELECT 1 FROM seat_counts s
                  WHERE s.SG_UE = c.SG_UE AND s.CD_ELEICAO = c.CD_ELEICAO AND s.DS_CARGO = 'Vereador')
GROUP BY 1, 2
"""

ASSET_VALUE_QUARANTINE_SQL = """
WITH s AS (SELECT DISTINCT * FROM asset_declarations WHERE TRY_CAST(trim(CD_TIPO_ELEICAO) AS INTEGER) = 2),
r AS (SELECT *, CASE
        WHEN VR_BEM_CANDIDATO IS NULL OR regexp_full_match(VR_BEM_CANDIDATO, '\\s*') THEN 'missing'
        WHEN NOT regexp_full_match(VR_BEM_CANDIDATO, '[0-9]+(,[0-9]{1,2})?')
             OR TRY_CAST(replace(VR_BEM_CANDIDATO, ',', '.') AS DECIMAL(18,2)) IS NULL THEN 'unparseable'
        WHEN TRY_CAST(replace(VR_BEM_CANDIDATO, ',', '.') AS DECIMAL(18,2)) <= 0 THEN 'not_positive' END AS reason
      FROM s)
SELECT CAST(SQ_CANDIDATO AS BIGINT) AS candidate_id, NR_ORDEM_BEM_CANDIDATO AS asset_order,
       VR_BEM_CANDIDATO AS raw_value, reason
FROM r WHERE reason IS NOT NULL
"""

CANDIDATE_QUARANTINE_SQL = """
WITH s AS (SELECT DISTINCT * FROM candidate_filings
           WHERE TRY_CAST(trim(NR_TURNO) AS INTEGER) = 1
             AND DS_ELEICAO = 'Eleições Municipais 2024' AND DS_CARGO = 'VEREADOR'),
d AS (SELECT *, CASE WHEN regexp_full_match(DT_NASCIMENTO, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN try_strptime(DT_NASCIMENTO, '%d/%m/%Y') END AS bd FROM s),
r AS (SELECT *, CASE
        WHEN DT_NASCIMENTO IS NULL OR regexp_full_match(DT_NASCIMENTO, '\\s*') THEN 'no_birth_date'
        WHEN bd IS NULL THEN 'bad_birth_date'
        WHEN 2025 - year(bd) >= 232 THEN 'implausible_age'
        WHEN DS_SIT_TOT_TURNO IS NULL OR DS_SIT_TOT_TURNO = '#NULO' THEN 'no_outcome' END AS reason
      FROM d)
SELECT CAST(SQ_CANDIDATO AS BIGINT) AS candidate_id, DT_NASCIMENTO AS birth_date, DS_SIT_TOT_TURNO AS outcome, reason
FROM r WHERE reason IS NOT NULL
"""
