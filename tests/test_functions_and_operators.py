from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from civicframe.functions import (
    age_band,
    age_in_year,
    decimal_comma,
    incumbent_flag,
    merge_marital_status,
    outcome_flag,
    parse_decimal_comma,
)
from civicframe.operators import outliers
from civicframe.operators.aggregates import correlation_by_cohort, describe_numeric, value_proportions
from civicframe.operators.distributions import (
    density_curve,
    histogram_auto,
    histogram_fixed_bins,
    histogram_fixed_width,
    share_of_total,
)
from civicframe.operators.ordering import running_sum, sort_by_category_order
from civicframe.operators.outliers import (
    box_stats,
    cap_group_outliers,
    drop_group_outliers,
    group_dispersion,
    group_outlier_counts,
    median_group_outliers,
)


def _col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_decimal_comma(spark):
    df = _col(spark, ["1,5", "1234567,89", "", None, "1.234,56", "12,", " 3,00", "7"])
    got = [r[0] for r in df.select(decimal_comma("x")).collect()]
    assert got == [Decimal("1.50"), Decimal("1234567.89"), None, None, None, None, None, Decimal("7.00")]
    blank = [r[0] for r in df.select(parse_decimal_comma("x")).collect()]
    assert blank[2] == Decimal("0.00") and blank[3] == Decimal("0.00") and blank[4] is None


def test_recodes(spark):
    m = [r[0] for r in _col(spark, ["DIVORCIADO(A)", "CASADO(A)", None]).select(merge_marital_status("x")).collect()]
    assert m == ["SEPARADO", "CASADO(A)", None]
    i = [r[0] for r in _col(spark, ["VEREADOR", "Vereador", None]).select(incumbent_flag("x")).collect()]
    assert i == [True, False, False]
    o = [r[0] for r in _col(spark, ["ELEITO POR QP", "SUPLENTE", "ELEITO", None]).select(outcome_flag("x")).collect()]
    assert o == [True, False, None, None]


def test_age_in_year_and_band(spark):
    ages = [r[0] for r in _col(spark, ["01/02/1980", "1/2/1980", "05/05/0975", "31/02/1980"]).select(age_in_year("x")).collect()]
    assert ages == [45, 45, 1050, None]
    bands = [r[0] for r in _col(spark, [17.0, 18.0, 20.0, 81.5, 90.0, None], "double").select(age_band("x")).collect()]
    assert bands == [None, "18 a 20", "20 a 30", "80 a 90", "acima de 90", None]


def test_dispersion_single_and_small(spark):
    r = group_dispersion(_col(spark, [1.0, 2.0, 3.0, 10.0], "double"), [], "x").first()
    assert (r.q1, r.median, r.q3) == (1.75, 2.5, 4.75)
    assert r.stddev == pytest.approx(4.082483, rel=1e-6)
    assert r.lower_bound == 0.0 and r.upper_bound == pytest.approx(9.25)
    one = group_dispersion(_col(spark, [7.0], "double"), [], "x").first()
    assert (one.q1, one.q3, one.lower_bound, one.upper_bound, one.stddev) == (7.0, 7.0, 7.0, 7.0, None)


def test_grouped_fences_are_each_groups_own(spark):
    rows = [("a", v) for v in [10.0, 11.0, 12.0, 13.0, 100.0]] + [("b", v) for v in [1.0, 100.0, 101.0, 102.0, 103.0]]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in group_outlier_counts(df, ["g"], "v").collect()}
    assert (got["a"].lower_bound, got["a"].upper_bound, got["a"].lower_outliers, got["a"].upper_outliers) == (8.0, 16.0, 0, 1)
    assert (got["b"].lower_bound, got["b"].upper_bound, got["b"].lower_outliers, got["b"].upper_outliers) == (97.0, 105.0, 1, 0)
    kept = sorted((r.g, r.v) for r in drop_group_outliers(df, ["g"], "v").collect())
    assert ("a", 100.0) not in kept and ("b", 1.0) not in kept and len(kept) == 8
    capped = {(r.g, r.v) for r in cap_group_outliers(df, ["g"], "v").collect()}
    assert ("a", 16.0) in capped and ("b", 97.0) in capped
    med = {(r.g, r.v) for r in median_group_outliers(df, ["g"], "v").collect()}
    assert ("a", 12.0) in med and ("b", 101.0) in med


def test_value_on_fence_is_kept_but_replaced(spark):
    df = spark.createDataFrame([("g", v) for v in [2.0, 4.0, 5.0, 6.0, 9.0]], "g string, v double")
    st = group_outlier_counts(df, ["g"], "v").first()
    assert st.upper_bound == 9.0 and st.upper_outliers == 0
    assert drop_group_outliers(df, ["g"], "v").count() == 5
    med = sorted(r.v for r in median_group_outliers(df, ["g"], "v").collect())
    assert med.count(5.0) == 2 and 9.0 not in med


def test_zero_floor_and_box_whiskers(spark):
    df = spark.createDataFrame([("g", v) for v in [-5.0, 1.0, 10.0, 20.0, 30.0]], "g string, v double")
    assert sorted(r.v for r in drop_group_outliers(df, ["g"], "v").collect()) == [1.0, 10.0, 20.0, 30.0]
    b = box_stats(df, ["g"], "v").first()
    assert (b.lower_whisker, b.upper_whisker, b.outliers) == (-5.0, 30.0, 0)


def test_proportions_count_null(spark):
    got = {r[0]: r[1] for r in value_proportions(_col(spark, ["a", "a", "b", None]), "x").collect()}
    assert got == {None: 0.25, "a": 0.5, "b": 0.25}


def test_share_rounds_half_even(spark):
    df = spark.createDataFrame([("a", 1), ("b", 15)], "c string, n int")
    got = {r.c: r.percent for r in share_of_total(df, "c", "n").collect()}
    assert got == {"a": 6.2, "b": 93.8}


def test_histograms_match_numpy(spark):
    import numpy as np

    vals = [0.0, 1.0, 2.0, 3.0, 4.0, 10.0]
    df = _col(spark, vals, "double")
    fixed = [r["count"] for r in histogram_fixed_bins(df, "x", 5).orderBy("bin").collect()]
    assert fixed == list(np.histogram(vals, bins=5)[0]) == [2, 2, 1, 0, 1]
    auto = [r["count"] for r in histogram_auto(df, "x").orderBy("bin").collect()]
    assert auto == [3, 2, 0, 1]
    const = histogram_fixed_bins(_col(spark, [3.0, 3.0], "double"), "x", 2).orderBy("bin").collect()
    assert [(r.lower, r.upper, r["count"]) for r in const] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_correlation_with_complete_pairs(spark):
    df = spark.createDataFrame([(True, 1.0, 1.0), (True, 2.0, 3.0), (True, 3.0, 2.0), (True, None, 9.0), (False, 1.0, 1.0)],
                               "c boolean, x double, y double")
    got = {r.c: (r.pairs, r.correlation) for r in correlation_by_cohort(df, "c", "x", "y", cohorts=[True, False]).collect()}
    assert got[True] == (3, pytest.approx(0.5))
    assert got[False] == (1, None)


def test_category_order_sort_drops_unlisted(spark):
    df = _col(spark, ["high", "other", "low", None])
    got = [r.x for r in sort_by_category_order(df, "x", ["low", "high", "low"]).collect()]
    assert got == ["low", "high"]


@pytest.mark.parametrize("partitions", [None, 1, 7])
def test_running_sum_matches_sorted_python(spark, partitions):
    import random

    random.seed(4)
    rows = [(i, f"u{i % 3}", float(random.choice([5, 5, 5, 7, 11]) if i % 4 else random.randint(1, 1000))) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, unit string, w double")
    for desc in (False, True):
        out = running_sum(df, "w", ["id", "unit"], "w", descending=desc, partitions=partitions).collect()
        got = {(r.id, r.unit): (r.position, r.running_total) for r in out}
        ordered = sorted(rows, key=lambda r: ((-r[2] if desc else r[2]), r[0], r[1]))
        run = 0.0
        for pos, r in enumerate(ordered, start=1):
            run += r[2]
            assert got[(r[0], r[1])][0] == pos
            assert got[(r[0], r[1])][1] == pytest.approx(run)


def test_money_with_a_line_break_is_unusable(spark):
    table = spark.createDataFrame([("12,50",), ("12,50\n",)], "v string")
    assert [r[0] is None for r in table.select(decimal_comma("v")).collect()] == [False, True]


def test_running_sum_orders_nulls_alike_over_any_number_of_partitions(spark):
    table = spark.createDataFrame([(i, None if i % 10 == 0 else float(i * 7 % 50)) for i in range(100)], "id long, v double")
    for descending in (False, True):
        places = [
            {r.id: r.position for r in running_sum(table, "v", ["id"], descending=descending, partitions=n).collect()}
            for n in (1, 6)
        ]
        assert places[0] == places[1]
        assert {places[0][i] for i in range(0, 100, 10)} == set(range(91, 101) if descending else range(1, 11))


def test_running_sum_splits_a_repeated_value(spark):
    table = spark.range(1000).withColumn("v", F.lit(2))
    got = running_sum(table, "v", ["id"], "v", partitions=5).collect()
    assert all((r.position, r.running_total, r.grand_total) == (r.id + 1, 2 * r.id + 2, 2000) for r in got)
    assert running_sum(table.limit(0), "v", ["id"], "v").count() == 0


def test_fixed_width_histogram_units(spark):
    table = _col(spark, [0.0, 1.0, 2.0, 5.0], "double")
    want = {"count": [3, 1], "probability": [0.75, 0.25], "percent": [75, 25], "frequency": [1, 1 / 3], "density": [0.25, 1 / 12]}
    for stat, values in want.items():
        got = [r[stat] for r in histogram_fixed_width(table, "x", 3.0, stat=stat).orderBy("bin").collect()]
        assert got == pytest.approx(values)


def test_density_curve_matches_a_direct_sum(spark):
    import numpy as np

    values = np.array([1.0, 2.0, 2.0, 4.0, 9.0])
    got = density_curve(_col(spark, values.tolist(), "double"), "x", 30).orderBy("point").collect()
    x, h = np.linspace(1, 9, 30), values.std(ddof=1) * 5**-0.2
    want = np.exp(-(((x[:, None] - values) / h) ** 2) / 2).sum(axis=1) / (5 * h * np.sqrt(2 * np.pi))
    assert [r.x for r in got] == pytest.approx(x) and [r.density for r in got] == pytest.approx(want)
    assert density_curve(_col(spark, [3.0, 3.0], "double"), "x").count() == 0
    assert density_curve(_col(spark, [], "double"), "x").count() == 0


def test_describe_numeric_of_no_rows(spark):
    empty = spark.createDataFrame([], "a int, b double")
    assert sorted(map(tuple, describe_numeric(empty, ["a", "b"]).collect())) == [(c, 0, None, None, None, None) for c in "ab"]


@pytest.mark.parametrize("treat", [outliers.cap_group_outliers, outliers.median_group_outliers])
def test_treatments_keep_groups_without_values(spark, treat):
    rows = [("a", 1.0), ("a", None), ("b", None), ("b", None), (None, 3.0)]
    table = spark.createDataFrame(rows, "g string, v double")
    assert sorted(map(str, treat(table, ["g"], "v").collect())) == sorted(map(str, table.where("g IS NOT NULL").collect()))


@pytest.mark.parametrize("median", [False, True])
def test_whole_column_treatment(spark, median):
    table = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]] + [(None,)], "v double")
    treated = [r.v for r in outliers.replace_global_outliers(table, "v", use_median=median).collect()]
    assert sorted(v for v in treated if v is not None) == sorted([1.0, 2.0, 3.0, 4.0, 3.0 if median else 7.0])
    assert treated.count(None) == 1
    empty = table.where("v IS NULL")
    assert outliers.replace_global_outliers(empty, "v", use_median=median).collect() == empty.collect()
