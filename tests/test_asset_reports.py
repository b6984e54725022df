from decimal import Decimal

import numpy as np
import pytest

from civicframe.plans import assets as a
from tests.oracle import assert_same

CASES = [
    (a.asset_type_dispersion, a.ASSET_TYPE_DISPERSION_SQL),
    (a.asset_type_outlier_counts, a.ASSET_TYPE_OUTLIER_COUNTS_SQL),
    (a.asset_box_stats, a.ASSET_BOX_STATS_SQL),
    (a.asset_box_outliers, a.ASSET_BOX_OUTLIERS_SQL),
    (a.outlier_treatment_report, a.OUTLIER_TREATMENT_REPORT_SQL),
    (a.asset_value_capping, a.ASSET_VALUE_CAPPING_SQL),
    (a.asset_value_median_replace, a.ASSET_VALUE_MEDIAN_REPLACE_SQL),
    (a.asset_value_summary, a.ASSET_VALUE_SUMMARY_SQL),
    (a.largest_assets, a.LARGEST_ASSETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_asset_report_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def remove_until_stable(rows):
    """Surviving ``(type, value)`` rows and the number of passes, one pass after the other."""
    passes = 0
    while True:
        passes += 1
        kept = []
        for kind in {t for t, _ in rows}:
            values = sorted(float(v) for t, v in rows if t == kind)
            q1, q3 = np.quantile(values, [0.25, 0.75])
            low, high = max(0.0, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)
            kept += [(t, v) for t, v in rows if t == kind and low <= float(v) <= high]
        if len(kept) == len(rows):
            return sorted(kept), passes
        rows = kept


def test_iterative_removal_equals_repeated_passes(spark, sf001):
    priced = a._priced(spark, sf001).select("asset_type", "asset_value")
    skewed = [("a", Decimal(2) ** n) for n in range(30)] * 3 + [("b", Decimal(5))] * 9 + [("b", Decimal(6)), ("c", Decimal(1))]
    for table in (priced, spark.createDataFrame(skewed, priced.schema)):
        kept, passes = remove_until_stable([tuple(r) for r in table.collect()])
        out = a.iterative_outlier_removal_df(table).collect()
        assert sorted((r.asset_type, r.asset_value) for r in out) == kept
        assert {r.passes for r in out} == {passes}
    assert a.iterative_outlier_removal_df(priced.limit(0)).collect() == []


def test_approx_quartiles_within_rank_bound(spark, sf001):
    import math

    priced = a._priced(spark, sf001).select("asset_type", "asset_value").collect()
    groups = {}
    for t, v in priced:
        groups.setdefault(t, []).append(float(v))
    for r in a.approx_asset_quartiles(spark, sf001).collect():
        vals = sorted(groups[r["asset_type"]])
        n = len(vals)
        assert r["n"] == n
        for name, p in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
            ranks = [i + 1 for i, x in enumerate(vals) if x == r[name]]
            target = math.ceil(p * n)
            assert min(abs(k - target) for k in ranks) <= math.ceil(0.001 * n)
