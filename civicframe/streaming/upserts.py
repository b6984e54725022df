"""Streaming upserts and running totals over arriving export rows.

Each job is one Structured Streaming query that reads new Parquet files of an
export as they appear and merges every micro-batch into a stored current table.
The table carries all state, so memory stays bounded however many keys there
are, and it is up to date after each batch. Source progress is kept in a
checkpoint folder. A batch that is replayed after a stop starts from the table
before it, so nothing counts twice.

Merging is order-independent, so late older versions never replace newer ones.
Every batch writes the whole current table; let a batch take many files.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.functions import trimmed_int
from civicframe.functions.parsing import decimal_comma
from civicframe.plans.election import ORDINARY_ELECTION_TYPE
from civicframe.plans.snapshots import (
    asset_version_rows,
    candidate_snapshot_rows,
    finish_asset_versions,
    latest_asset_versions,
    latest_candidate_snapshot,
    merge_into_table,
    newest_version,
    version_path,
)
from civicframe.session import work_dir
from civicframe.sources.tables import ASSETS, CANDIDATES, COPY_KEYS, table_path


def stream_path(folder: str, name: str) -> str:
    """Path a file stream can watch for an export: its folder, or a one-file glob."""
    path = table_path(folder, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isdir(local) or "://" in path and not path.startswith("file:"):
        return path
    # A file stream needs a folder or a glob; a one-character class turns the
    # file name into a glob that matches only that file.
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(
    spark: SparkSession, path: str, schema_from: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path`` (schema taken from a batch read)."""
    schema = spark.read.parquet(schema_from or path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def current_table(spark: SparkSession, out_dir: str, like: DataFrame) -> DataFrame:
    """The rows merged so far; empty, with the columns of ``like``, before the first batch."""
    version = newest_version(spark, f"{out_dir}/current")
    if version is None:
        return spark.createDataFrame([], like.schema)
    return spark.read.parquet(version_path(f"{out_dir}/current", version))


def merge_stream(rows: DataFrame, out_dir: str, name: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge all available input into the current table, batch by batch, and return the table.

    Progress lives under ``out_dir/checkpoint`` and the table under
    ``out_dir/current``. Versions that this run wrote and replaced twice are deleted.
    """
    table, written = f"{out_dir}/current", []

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_into_table(batch, table, merge, batch_id)
        written.append(batch_id)
        if batch_id - 2 in written:
            _delete(rows.sparkSession, version_path(table, batch_id - 2))

    query = (
        rows.writeStream.queryName(name)
        .foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_table(rows.sparkSession, out_dir, rows)


def _job_dir(spark: SparkSession, job: str, folder: str, name: str) -> str:
    """Where a job over one export keeps its progress.

    An export that is a single file can be replaced under the same name; its
    size and time then lead to another folder. New files in a folder are more input.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    version = f"{status.getLen()}-{status.getModificationTime()}" if status.isFile() else ""
    return work_dir(spark, job, hashlib.md5(f"{path.toString()} {version}".encode()).hexdigest()[:12])


def asset_upsert_stream(spark: SparkSession, source: str, out_dir: str, schema_from: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream asset rows into the current-asset table; the newest update per asset wins."""
    rows = asset_version_rows(read_stream(spark, source, schema_from, max_files_per_trigger))
    return finish_asset_versions(merge_stream(rows, out_dir, "asset_upsert", latest_asset_versions))


def candidate_upsert_stream(spark: SparkSession, source: str, out_dir: str, schema_from: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream filing snapshots into the current candidate table; the newest snapshot wins."""
    rows = candidate_snapshot_rows(read_stream(spark, source, schema_from, max_files_per_trigger))
    return merge_stream(rows, out_dir, "candidate_upsert", latest_candidate_snapshot)


def qualifying_asset_values(assets: DataFrame) -> DataFrame:
    """Ordinary-election asset rows with a positive parsed value, one per copy key."""
    keys = list(COPY_KEYS[ASSETS])
    value = decimal_comma("VR_BEM_CANDIDATO")
    rows = assets.where(trimmed_int("CD_TIPO_ELEICAO") == ORDINARY_ELECTION_TYPE).select(
        *keys, "SG_UE", value.alias("asset_value")
    )
    return rows.where(F.col("asset_value") > 0)


def wealth_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(
        F.col("SQ_CANDIDATO").cast("bigint").alias("candidate_id"), F.col("SG_UE").alias("unit_id")
    ).agg(
        F.sum("asset_value").cast("decimal(28,2)").alias("wealth"),
        F.count(F.lit(1)).cast("bigint").alias("assets"),
    )


def asset_wealth_stream(spark: SparkSession, source: str, out_dir: str, schema_from: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running declared wealth per candidate and municipality over streamed asset rows.

    The stored table holds each qualifying asset row once by the export's copy
    key, so a repeated row never counts twice, whichever batch brings it.
    """
    rows = qualifying_asset_values(read_stream(spark, source, schema_from, max_files_per_trigger))
    keys = list(COPY_KEYS[ASSETS])
    return wealth_totals(merge_stream(rows, out_dir, "asset_wealth", lambda seen: seen.dropDuplicates(keys)))


def asset_stream_wealth(spark: SparkSession, folder: str) -> DataFrame:
    """Running wealth per candidate and municipality from the asset export read as a stream."""
    source = stream_path(folder, ASSETS)
    return asset_wealth_stream(spark, source, _job_dir(spark, "asset_stream_wealth", folder, ASSETS))


def asset_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current-asset table maintained from the asset export read as a stream."""
    source = stream_path(folder, ASSETS)
    return asset_upsert_stream(spark, source, _job_dir(spark, "asset_stream_upsert", folder, ASSETS))


def candidate_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current candidate table maintained from the filing export read as a stream."""
    source = stream_path(folder, CANDIDATES)
    return candidate_upsert_stream(spark, source, _job_dir(spark, "candidate_stream_upsert", folder, CANDIDATES))


# Reference SQL (DuckDB): the final tables equal these batch statements.

ASSET_STREAM_WEALTH_SQL = """
WITH r AS (SELECT DISTINCT SQ_CANDIDATO, SG_UE, NR_ORDEM_BEM_CANDIDATO, DT_ULT_ATUAL_BEM_CANDIDATO,
                  HH_ULT_ATUAL_BEM_CANDIDATO, VR_BEM_CANDIDATO
           FROM asset_declarations
           WHERE TRY_CAST(trim(CD_TIPO_ELEICAO) AS INTEGER) = 2
             AND regexp_full_match(VR_BEM_CANDIDATO, '[0-9]+(,[0-9]{1,2})?')
             AND TRY_CAST(replace(VR_BEM_CANDIDATO, ',', '.') AS DECIMAL(18,2)) > 0)
SELECT CAST(SQ_CANDIDATO AS BIGINT) AS candidate_id, SG_UE AS unit_id,
       CAST(sum(TRY_CAST(replace(VR_BEM_CANDIDATO, ',', '.') AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS wealth,
       count(*) AS assets
FROM r GROUP BY 1, 2
"""
