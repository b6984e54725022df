import pytest

from civicframe.plans import quality as q
from civicframe.plans import snapshots as s
from civicframe.sources.tables import read_assets
from tests.oracle import assert_same, duck

CASES = [
    (q.duplicate_row_report, q.DUPLICATE_ROW_REPORT_SQL),
    (q.orphan_assets, q.ORPHAN_ASSETS_SQL),
    (q.missing_seat_units, q.MISSING_SEAT_UNITS_SQL),
    (q.asset_value_quarantine, q.ASSET_VALUE_QUARANTINE_SQL),
    (q.candidate_quarantine, q.CANDIDATE_QUARANTINE_SQL),
    (s.candidate_latest_snapshot, s.CANDIDATE_LATEST_SNAPSHOT_SQL),
    (s.asset_latest_version, s.ASSET_LATEST_VERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_quality_job_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_raw_quality_report_matches_brute_force(spark, odd):
    import duckdb
    import os

    got = {(r["table_name"], r["column_name"]): r for r in q.raw_quality_report(spark, odd).collect()}
    sentinels = set(q.MISSING_SENTINELS)
    for t in ["candidate_filings", "asset_declarations", "seat_counts"]:
        rows = duckdb.connect().execute(f"SELECT * FROM read_parquet('{os.path.join(odd, t + '.parquet')}')")
        names = [d[0] for d in rows.description]
        data = rows.fetchall()
        for i, c in enumerate(names):
            vals = [r[i] for r in data]
            text = all(v is None or isinstance(v, str) for v in vals)
            r = got[(t, c)]
            assert r["rows"] == len(vals)
            assert r["nulls"] == sum(v is None for v in vals)
            assert r["distinct_values"] == len({v for v in vals if v is not None})
            if text:
                assert r["blanks"] == sum(v is not None and v.strip() == "" for v in vals)
                assert r["sentinels"] == sum(v is not None and v.strip() in sentinels for v in vals)
            else:
                assert r["blanks"] == 0 and r["sentinels"] == 0


def test_merge_latest_is_order_independent(spark):
    from datetime import datetime

    rows = [
        (1, 1, datetime(2024, 9, 1), "a", "x"),
        (1, 1, datetime(2024, 12, 2), "b", None),
        (1, 1, datetime(2024, 12, 2), "b", "z"),
        (1, 2, datetime(2024, 10, 1), "c", "y"),
        (2, 1, datetime(2024, 1, 1), None, "w"),
    ]
    schema = "candidate_id long, round int, generated_at timestamp, outcome string, status string"
    a = spark.createDataFrame(rows, schema)
    b = spark.createDataFrame(list(reversed(rows)) + rows[:2], schema)
    ka = sorted(tuple(r) for r in s.merge_latest(a, ["candidate_id", "round"], "generated_at", ["outcome", "status"]).collect())
    kb = sorted(tuple(r) for r in s.merge_latest(b, ["candidate_id", "round"], "generated_at", ["outcome", "status"]).collect())
    assert ka == kb
    assert ka[0] == (1, 1, datetime(2024, 12, 2), "b", "z")


def test_quarantines_of_earlier_calls_stay_readable(spark, sf001, odd):
    first = q.asset_value_quarantine(spark, sf001)
    rows = first.count()
    q.asset_value_quarantine(spark, odd)
    assert first.count() == rows


def test_quarantine_and_accepted_rows_are_separate_tables(spark, sf001, tmp_path):
    quarantined = q.asset_value_quarantine(spark, sf001, str(tmp_path))
    accepted = spark.read.parquet(f"{tmp_path}/accepted")
    assert accepted.where("asset_value is null or asset_value <= 0").count() == 0
    assert accepted.count() + quarantined.count() == q.asset_value_routes(read_assets(spark, sf001)).count()
