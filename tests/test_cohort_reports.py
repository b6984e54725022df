import math
from collections import Counter, defaultdict

import pytest

from civicframe.plans import cohorts as c
from civicframe.plans import election
from tests.oracle import assert_same

CASES = [
    (c.outcome_cohort_summary, c.OUTCOME_COHORT_SUMMARY_SQL),
    (c.rate_wealth_correlation, c.RATE_WEALTH_CORRELATION_SQL),
    (c.race_wealth_gap, c.RACE_WEALTH_GAP_SQL),
    (c.incumbency_wealth_gap, c.INCUMBENCY_WEALTH_GAP_SQL),
    (c.party_outcomes, c.PARTY_OUTCOMES_SQL),
    (c.wealth_decile_outcomes, c.WEALTH_DECILE_OUTCOMES_SQL),
    (c.education_mean_wealth, c.EDUCATION_MEAN_WEALTH_SQL),
    (c.state_summary, c.STATE_SUMMARY_SQL),
    (c.unit_competition, c.UNIT_COMPETITION_SQL),
    (c.rate_wealth_points, c.RATE_WEALTH_POINTS_SQL),
    (c.rate_histogram, c.RATE_HISTOGRAM_SQL),
    (c.wealth_histogram_by_race, c.WEALTH_HISTOGRAM_BY_RACE_SQL),
    (c.wealth_histogram_auto, c.WEALTH_HISTOGRAM_AUTO_SQL),
    (c.wealth_density, c.WEALTH_DENSITY_SQL),
    (c.asset_type_mix_by_outcome, c.ASSET_TYPE_MIX_BY_OUTCOME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_cohort_report_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_approx_cohort_rates_within_rank_bound(spark, sf001):
    from civicframe.plans.election import COHORT_KEYS, candidacy_table

    exact = {tuple(r[k] for k in COHORT_KEYS): r for r in c.approx_cohort_rates(spark, sf001).collect()}
    groups = {}
    for r in candidacy_table(spark, sf001).collect():
        groups.setdefault(tuple(r[k] for k in COHORT_KEYS), []).append(float(r["wealth"]))
    assert set(exact) == set(groups)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        got = exact[key]["median_wealth"]
        ranks = [i + 1 for i, v in enumerate(vals) if v == got]
        assert ranks and min(abs(k - math.ceil(n / 2)) for k in ranks) <= max(1, math.ceil(0.01 * n))


def test_elected_rate_histograms(spark, sf001):
    rates = defaultdict(list)
    for r in election.cohort_rates(spark, sf001).where("elected_rate is not null").collect():
        rates["race", r.race].append(r.elected_rate)
        rates["incumbent", str(r.incumbent).lower()].append(r.elected_rate)
    found = defaultdict(dict)
    for r in c.elected_rate_histograms(spark, sf001).collect():
        found[r.grouping, r.group_value][r.bin] = r
    assert set(found) == set(rates)
    for group, values in rates.items():
        lo, hi = min(values), max(values)
        lo, hi = (lo, hi) if hi > lo else (lo - 0.5, hi + 0.5)
        expected = Counter(min(99, math.floor((v - lo) * 100 / (hi - lo))) for v in values)
        assert {b: r["count"] for b, r in found[group].items()} == {b: expected[b] for b in range(100)}
        assert math.isclose(sum(r.probability for r in found[group].values()), 1)


@pytest.mark.parametrize("max_task_values", [4, 1000])
def test_wealth_decile_counts_poorer_rows(spark, max_task_values):
    wealth = {"a": [5, 5, 5, 5], "b": [7], "c": [(i * 37) % 23 for i in range(60)], "d": [1, 2, 2, 3, 9]}
    rows = [(unit, float(w)) for unit, values in wealth.items() for w in values]
    found = c.with_wealth_decile(spark.createDataFrame(rows, "unit_id string, wealth double"), max_task_values).collect()
    expected = Counter((u, w, 10 * sum(x < w for x in wealth[u]) // len(wealth[u]) + 1) for u, w in rows)
    assert Counter((r.unit_id, r.wealth, r.decile) for r in found) == expected
