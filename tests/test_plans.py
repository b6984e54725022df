"""Plan checks: no Python evaluation in any job, and filters reach the scan."""

import pytest

from civicframe.operators.distributions import histogram_auto, histogram_by_cohort, histogram_fixed_bins, histogram_fixed_width
from civicframe.plans import assets, candidates, cohorts, election, quality, snapshots, wealth
from civicframe.sources.tables import read_candidates

JOBS = [
    election.clean_candidates,
    election.clean_assets,
    election.candidacy_table,
    election.cohort_rates,
    assets.asset_type_outlier_counts,
    candidates.incumbent_advantage,
    cohorts.wealth_density,
    quality.raw_quality_report,
    snapshots.asset_latest_version,
    wealth.wealth_pareto,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scope_filters_are_pushed_to_the_scan(spark, sf001):
    plan = _plan(election.candidates_before_age_cap(read_candidates(spark, sf001)))
    assert "PushedFilters: [IsNotNull(DS_ELEICAO), IsNotNull(DS_CARGO)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    import re

    plan = _plan(election.clean_seats(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    read = {f.split(":")[0] for f in schema.split(",")}
    assert read == {"CD_CARGO", "CD_ELEICAO", "SG_UE", "DS_CARGO", "QT_VAGA"}


def test_histograms_never_pair_up_all_rows(spark):
    # A limit that the values exceed and the bin ranges don't.
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2kb")
    try:
        values = spark.range(100_000).selectExpr("id * id AS value", "cast(id % 3 AS string) AS race")
        for histogram in (
            histogram_fixed_bins(values, "value", 10),
            histogram_fixed_width(values, "value", 1e9),
            histogram_auto(values, "value"),
            histogram_by_cohort(values, "value", "race", 10),
        ):
            assert "CartesianProduct" not in _plan(histogram)
            assert sum(r["count"] for r in histogram.collect()) == 100_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
