import os
import shutil
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from civicframe.plans import snapshots as s
from civicframe.streaming import upserts as u
from tests.oracle import assert_same


def _split_source(spark, table_file, parts=3):
    """Write the table as several Parquet files, newest rows first and repeats spread out.

    Older versions and exact repeats then arrive in later files than newer ones.
    """
    src = tempfile.mkdtemp(prefix="civicframe-stream-src-")
    df = spark.read.parquet(table_file)
    cols = df.columns
    staged = tempfile.mkdtemp(prefix="civicframe-stream-stage-")
    ordered = df.orderBy(*[c for c in reversed(cols)])
    pdf = ordered.toPandas()
    n = len(pdf)
    files = []
    for i in range(parts):
        chunk = pdf.iloc[i * n // parts : (i + 1) * n // parts]
        # repeat a few rows of the first chunk in later chunks
        if i > 0:
            chunk = pd.concat([chunk, pdf.iloc[: min(5, n)]])
        path = os.path.join(staged, f"part-{i}.parquet")
        spark.createDataFrame(chunk, schema=df.schema).coalesce(1).write.parquet(path)
        files.append(path)
    return src, files


@pytest.mark.parametrize(
    "job,table,sql",
    [
        (u.asset_wealth_stream, "asset_declarations", u.ASSET_STREAM_WEALTH_SQL),
        (u.asset_upsert_stream, "asset_declarations", s.ASSET_LATEST_VERSION_SQL),
        (u.candidate_upsert_stream, "candidate_filings", s.CANDIDATE_LATEST_SNAPSHOT_SQL),
    ],
    ids=["wealth", "asset_upsert", "candidate_upsert"],
)
def test_stream_survives_restart(spark, odd, job, table, sql):
    src, staged = _split_source(spark, os.path.join(odd, f"{table}.parquet"))
    out = tempfile.mkdtemp(prefix="civicframe-stream-out-")
    schema_from = os.path.join(odd, f"{table}.parquet")

    def publish(i):
        for name in os.listdir(staged[i]):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(staged[i], name), os.path.join(src, f"{i}-{name}"))

    publish(2)
    first = job(spark, src, out, schema_from=schema_from, max_files_per_trigger=1)
    assert first.count() > 0
    publish(0)
    publish(1)
    final = job(spark, src, out, schema_from=schema_from, max_files_per_trigger=1)
    assert_same(final, odd, sql)
    # a rerun with no new files leaves the table unchanged
    again = job(spark, src, out, schema_from=schema_from, max_files_per_trigger=1)
    assert_same(again, odd, sql)


def test_registered_streams_read_given_table(spark, sf001):
    assert_same(u.asset_stream_wealth(spark, sf001), sf001, u.ASSET_STREAM_WEALTH_SQL)


def test_current_table_is_up_to_date_between_batches(spark, tmp_path):
    # Made-up stamps: each file updates key 1 and adds a key of its own.
    for i in range(4):
        rows = spark.createDataFrame([(1, i), (10 + i, i)], "k int, t int").select("k", F.timestamp_seconds("t").alias("at"))
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    source, out, merges = str(tmp_path / "in"), str(tmp_path / "out"), []

    def merge(rows):
        merges.append(1)
        if len(merges) == 3:
            raise RuntimeError("stopped for the test")
        return s.merge_latest(rows, ["k"], "at", [])

    def run():
        return u.merge_stream(u.read_stream(spark, source, max_files_per_trigger=1), out, "between", merge)

    with pytest.raises(Exception, match="stopped for the test"):
        run()
    assert u.current_table(spark, out, spark.read.parquet(source)).count() == 3
    final = run()
    assert {r.k: r.at.second for r in final.collect()} == {1: 3, 10: 0, 11: 1, 12: 2, 13: 3}


def test_batch_merges_continue_a_current_table(spark, odd, sf001, tmp_path):
    table = str(tmp_path / "current")
    first = s.candidate_latest_snapshot(spark, odd, table)
    before = first.count()
    again = s.candidate_latest_snapshot(spark, odd, table)
    assert_same(again, odd, s.CANDIDATE_LATEST_SNAPSHOT_SQL)
    both = s.candidate_latest_snapshot(spark, sf001, table)
    keys = [c for c in s.CANDIDATE_KEY]
    want = first.select(*keys).union(s.candidate_latest_snapshot(spark, sf001).select(*keys)).distinct()
    assert both.count() == want.count() and first.count() == before


def test_replaced_export_is_read_anew(spark, odd, tmp_path):
    source = os.path.join(odd, "asset_declarations.parquet")
    target = str(tmp_path / "asset_declarations.parquet")
    pd.read_parquet(source).head(300).to_parquet(target)
    first = u.asset_stream_upsert(spark, str(tmp_path))
    before = first.count()
    shutil.copy(source, target)
    spark.catalog.refreshByPath(target)
    again = u.asset_stream_upsert(spark, str(tmp_path))
    assert_same(again, odd, s.ASSET_LATEST_VERSION_SQL)
    assert 0 < first.count() == before < again.count()
