import pytest

from civicframe.plans import wealth as w
from tests.oracle import assert_same

CASES = [
    (w.unit_wealth_extremes, w.UNIT_WEALTH_EXTREMES_SQL),
    (w.top_wealth_unit_rows, w.TOP_WEALTH_UNIT_ROWS_SQL),
    (w.top_units_box_stats, w.TOP_UNITS_BOX_STATS_SQL),
    (w.poorest_units_box, w.POOREST_UNITS_BOX_SQL),
    (w.wealth_pareto, w.WEALTH_PARETO_SQL),
    (w.wealth_running_total, w.WEALTH_RUNNING_TOTAL_SQL),
    (w.unit_wealth_concentration, w.UNIT_WEALTH_CONCENTRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_wealth_report_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
