import pytest

from civicframe.plans import election as e
from tests.oracle import assert_same

CASES = [
    (e.clean_candidates, e.CLEAN_CANDIDATES_SQL),
    (e.clean_assets, e.CLEAN_ASSETS_SQL),
    (e.clean_seats, e.CLEAN_SEATS_SQL),
    (e.wealth_per_candidate, e.WEALTH_PER_CANDIDATE_SQL),
    (e.candidacy_table, e.CANDIDACY_TABLE_SQL),
    (e.cohort_rates, e.COHORT_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_core_job_matches_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), folder, sql)
