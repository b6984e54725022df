import pytest

from civicframe.plans import candidates as c
from tests.oracle import assert_same

CASES = [
    (c.age_dispersion, c.AGE_DISPERSION_SQL),
    (c.age_box_stats, c.AGE_BOX_STATS_SQL),
    (c.age_histogram, c.AGE_HISTOGRAM_SQL),
    (c.age_distribution_by_outcome, c.AGE_DISTRIBUTION_BY_OUTCOME_SQL),
    (c.race_value_counts, c.RACE_VALUE_COUNTS_SQL),
    (c.gender_proportions, c.GENDER_PROPORTIONS_SQL),
    (c.marital_recode_check, c.MARITAL_RECODE_CHECK_SQL),
    (c.incumbent_advantage, c.INCUMBENT_ADVANTAGE_SQL),
    (c.gender_representation, c.GENDER_REPRESENTATION_SQL),
    (c.education_outcomes, c.EDUCATION_OUTCOMES_SQL),
    (c.education_ordered_counts, c.EDUCATION_ORDERED_COUNTS_SQL),
    (c.age_band_outcomes, c.AGE_BAND_OUTCOMES_SQL),
    (c.race_share, c.RACE_SHARE_SQL),
    (c.candidates_without_assets, c.CANDIDATES_WITHOUT_ASSETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_candidate_report_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
