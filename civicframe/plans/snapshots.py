"""Current-state merges: the latest filing snapshot per candidate and round, and
the latest version of every declared asset.

"Latest" is decided by a total order on each row (newest stamp first, then a
fixed tie rule), so merging the same rows again, or in another order, gives
the same table. ``merge_into_table`` is the upsert used both here and by the
streaming jobs: the stored current table and new rows go in, the newest row per
key comes out as the table's next version, and an older row never replaces a
newer one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.functions import br_timestamp, decimal_comma, trimmed_int
from civicframe.session import fresh_run_id, work_dir
from civicframe.sources.tables import read_assets, read_candidates

CANDIDATE_KEY = ("candidate_id", "round")
ASSET_KEY = ("candidate_id", "asset_order")
VERSION = "version"


def _nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def latest_rank(stamp: str, tiebreak: Sequence[str]) -> Column:
    """A struct whose minimum is the newest row: negated timestamp, then tie columns NULL last."""
    parts = [(-F.unix_micros(F.col(stamp))).alias("__stamp")]
    for i, t in enumerate(tiebreak):
        parts += [F.col(t).isNull().alias(f"__n{i}"), F.col(t).alias(f"__t{i}")]
    return F.struct(*parts)


def merge_latest(df: DataFrame, keys: Sequence[str], stamp: str, tiebreak: Sequence[str]) -> DataFrame:
    """Keep the newest row per key (greatest stamp, then smallest tie columns, NULL last).

    One aggregation per key: each row's rank struct and payload are combined
    with ``min``, partially on the map side, so no key's rows are gathered.
    """
    payload = [c for c in df.columns if c not in keys]
    rank = latest_rank(stamp, tiebreak)
    best = F.min(F.struct(rank.alias("__rank"), *[F.col(c) for c in payload]))
    out = df.groupBy(*keys).agg(best.alias("__best"))
    return out.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload]).select(*df.columns)


def version_path(table: str, version: int) -> str:
    return f"{table}/{VERSION}={version}"


def newest_version(spark: SparkSession, table: str) -> int | None:
    """Number of a current table's newest version; None before the first rows."""
    try:
        versions = spark.read.parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return versions.agg(F.max(VERSION)).first()[0]


def merge_into_table(
    rows: DataFrame, table: str, merge: Callable[[DataFrame], DataFrame], version: int | None = None
) -> DataFrame:
    """Merge rows into the current table stored under ``table`` and return it.

    ``merge`` reduces old and new rows together to the current ones. The result
    is written beside the version it replaces, so readers keep what they have.
    Writing the same ``version`` again starts from the one before it.
    """
    spark = rows.sparkSession
    if version is None:
        last = newest_version(spark, table)
        version = 0 if last is None else last + 1
    if version:
        rows = rows.unionByName(spark.read.parquet(version_path(table, version - 1)))
    merge(rows).write.mode("overwrite").parquet(version_path(table, version))
    return spark.read.parquet(version_path(table, version))


def candidate_snapshot_rows(filings: DataFrame) -> DataFrame:
    """Filing rows with parsed stamp and round; rows where either fails are dropped."""
    rows = filings.select(
        F.col("SQ_CANDIDATO").cast("bigint").alias("candidate_id"),
        trimmed_int("NR_TURNO").alias("round"),
        br_timestamp("DT_GERACAO", "HH_GERACAO").alias("generated_at"),
        F.col("SG_UE").alias("unit_id"),
        F.col("DS_CARGO").alias("office"),
        F.col("DS_SITUACAO_CANDIDATURA").alias("status"),
        F.col("DS_SIT_TOT_TURNO").alias("outcome"),
    )
    return rows.where(F.col("round").isNotNull() & F.col("generated_at").isNotNull())


def latest_candidate_snapshot(rows: DataFrame) -> DataFrame:
    """Merge parsed snapshot rows into one current row per candidate and round."""
    return merge_latest(rows, CANDIDATE_KEY, "generated_at", ["outcome", "status", "unit_id", "office"])


def candidate_latest_snapshot(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Current filing state: one row per candidate and round from the latest snapshot.

    Filings are merged into the current table under ``table``; without one a new table begins.
    """
    table = table or work_dir(spark, "current_candidates", fresh_run_id())
    return merge_into_table(candidate_snapshot_rows(read_candidates(spark, folder)), table, latest_candidate_snapshot)


def asset_version_rows(assets: DataFrame) -> DataFrame:
    """Asset rows with parsed update stamp and order; rows where either fails are dropped.

    ``value_text`` keeps the raw value for the tie rule and is dropped later.
    """
    rows = assets.select(
        F.col("SQ_CANDIDATO").cast("bigint").alias("candidate_id"),
        trimmed_int("NR_ORDEM_BEM_CANDIDATO").alias("asset_order"),
        br_timestamp("DT_ULT_ATUAL_BEM_CANDIDATO", "HH_ULT_ATUAL_BEM_CANDIDATO").alias("updated_at"),
        F.col("SG_UE").alias("unit_id"),
        F.col("CD_ELEICAO").alias("election_id"),
        F.col("DS_TIPO_BEM_CANDIDATO").alias("asset_type"),
        F.col("VR_BEM_CANDIDATO").alias("value_text"),
    )
    return rows.where(F.col("asset_order").isNotNull() & F.col("updated_at").isNotNull())


def latest_asset_versions(rows: DataFrame) -> DataFrame:
    """Merge parsed asset rows into the current version per candidate and asset order."""
    return merge_latest(rows, ASSET_KEY, "updated_at", ["value_text", "unit_id", "election_id", "asset_type"])


def finish_asset_versions(merged: DataFrame) -> DataFrame:
    return merged.select(
        "candidate_id",
        "asset_order",
        "updated_at",
        "unit_id",
        "election_id",
        "asset_type",
        decimal_comma("value_text").alias("asset_value"),
    )


def asset_latest_version(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Latest version of every declared asset, whatever the arrival order.

    Versions are merged into the current table under ``table``; without one a new table begins.
    """
    table = table or work_dir(spark, "current_assets", fresh_run_id())
    return finish_asset_versions(merge_into_table(asset_version_rows(read_assets(spark, folder)), table, latest_asset_versions))


# Reference SQL (DuckDB).

CANDIDATE_LATEST_SNAPSHOT_SQL = """
WITH r AS (
  SELECT CAST(SQ_CANDIDATO AS BIGINT) AS candidate_id, TRY_CAST(trim(NR_TURNO) AS INTEGER) AS round,
         CASE WHEN regexp_full_match(DT_GERACAO, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
               AND regexp_full_match(HH_GERACAO, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(DT_GERACAO || ' ' || HH_GERACAO, '%d/%m/%Y %H:%M:%S') END AS generated_at,
         SG_UE AS unit_id, DS_CARGO AS office, DS_SITUACAO_CANDIDATURA AS status, DS_SIT_TOT_TURNO AS outcome
  FROM candidate_filings)
SELECT candidate_id, round, generated_at, unit_id, office, status, outcome
FROM r WHERE round IS NOT NULL AND generated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY candidate_id, round
                           ORDER BY generated_at DESC, outcome ASC NULLS LAST, status ASC NULLS LAST,
                                    unit_id ASC NULLS LAST, office ASC NULLS LAST) = 1
"""

ASSET_LATEST_VERSION_SQL = """
WITH r AS (
  SELECT CAST(SQ_CANDIDATO AS BIGINT) AS candidate_id, TRY_CAST(trim(NR_ORDEM_BEM_CANDIDATO) AS INTEGER) AS asset_order,
         CASE WHEN regexp_full_match(DT_ULT_ATUAL_BEM_CANDIDATO, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
               AND regexp_full_match(HH_ULT_ATUAL_BEM_CANDIDATO, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(DT_ULT_ATUAL_BEM_CANDIDATO || ' ' || HH_ULT_ATUAL_BEM_CANDIDATO, '%d/%m/%Y %H:%M:%S') END
           AS updated_at,
         SG_UE AS unit_id, CD_ELEICAO AS election_id, DS_TIPO_BEM_CANDIDATO AS asset_type,
         VR_BEM_CANDIDATO AS value_text
  FROM asset_declarations)
SELECT candidate_id, asset_order, updated_at, unit_id, election_id, asset_type,
       CASE WHEN regexp_full_match(value_text, '[0-9]+(,[0-9]{1,2})?')
            THEN TRY_CAST(replace(value_text, ',', '.') AS DECIMAL(18,2)) END AS asset_value
FROM r WHERE asset_order IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY candidate_id, asset_order
                           ORDER BY updated_at DESC, value_text ASC NULLS LAST, unit_id ASC NULLS LAST,
                                    election_id ASC NULLS LAST, asset_type ASC NULLS LAST) = 1
"""

