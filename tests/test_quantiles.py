import numpy as np
import pytest
from pyspark.sql import functions as F

from civicframe.operators.quantiles import approx_quantiles, exact_quantiles, exact_quantiles_and_totals

PROBS = [0.25, 0.5, 0.75]


def brute(values, p):
    xs = np.sort(np.asarray(values, dtype=float))
    return float(np.quantile(xs, p, method="linear"))


def _rows(seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    # one hot group with heavy ties and a long tail, plus small groups
    for i in range(4000):
        v = float(rng.integers(0, 50)) if i % 3 else float(rng.lognormal(8, 2))
        rows.append(("hot", round(v, 2)))
    for g in ["a", "b", None]:
        for _ in range(int(rng.integers(1, 40))):
            rows.append((g, round(float(rng.normal(100, 30)), 2)))
    rows.append(("b", None))
    rows.append(("lonely", 7.0))
    return rows


@pytest.mark.parametrize("max_task_values", [2_000_000, 60])
def test_exact_quantiles_match_numpy(spark, max_task_values):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {
        r["g"]: (r["q25"], r["q50"], r["q75"])
        for r in exact_quantiles(df, ["g"], "v", PROBS, max_task_values=max_task_values).collect()
    }
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        for got_q, p in zip(got[g], PROBS):
            assert got_q == pytest.approx(brute(vals, p), rel=1e-12, abs=1e-9), (g, p)


def test_exact_quantiles_small_cases(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    r = exact_quantiles(df, [], "v", PROBS).first()
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 4.75)
    one = spark.createDataFrame([(7.0,)], "v double")
    r = exact_quantiles(one, [], "v", PROBS).first()
    assert (r["q25"], r["q50"], r["q75"]) == (7.0, 7.0, 7.0)


def test_whole_column_refined(spark):
    rng = np.random.default_rng(3)
    vals = [float(x) for x in rng.normal(0, 1, 3000)]
    df = spark.createDataFrame([(x,) for x in vals], "v double")
    r = exact_quantiles(df, [], "v", [0.1, 0.5, 0.9], max_task_values=50).first()
    for name, p in [("q10", 0.1), ("q50", 0.5), ("q90", 0.9)]:
        assert r[name] == pytest.approx(brute(vals, p), rel=1e-12)


def test_approx_quantiles_rank_bound(spark):
    rng = np.random.default_rng(5)
    vals = sorted(float(x) for x in rng.lognormal(5, 1, 5000))
    df = spark.createDataFrame([(x,) for x in vals], "v double")
    r = approx_quantiles(df, [], "v", PROBS).first()
    n = len(vals)
    for name, p in zip(["q25", "q50", "q75"], PROBS):
        target = int(np.ceil(p * n))
        rank = vals.index(r[name]) + 1
        assert abs(rank - target) <= int(np.ceil(0.001 * n))


@pytest.mark.parametrize("max_task_values", [2_000_000, 60])
def test_stddev_on_both_paths(spark, max_task_values):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {
        r["g"]: r["sd"]
        for r in exact_quantiles(df, ["g"], "v", [0.5], max_task_values=max_task_values, stddev="sd").collect()
    }
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        if len(vals) < 2:
            assert got[g] is None
        else:
            assert got[g] == pytest.approx(float(np.std(vals, ddof=1)), rel=1e-9)


@pytest.mark.parametrize("max_task_values", [2_000_000, 50])
def test_value_at_rank_matches_sorted_values(spark, max_task_values):
    from pyspark.sql import functions as F

    from civicframe.operators.quantiles import numeric_values, value_at_rank

    rows = _rows(11)
    df = spark.createDataFrame(rows, "g string, v double")
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    targets = spark.createDataFrame(
        [(g, r) for g, vals in groups.items() for r in {0, len(vals) // 3, len(vals) - 1}],
        "g string, __r long",
    )
    vals = numeric_values(df, ["g"], F.col("v"))
    got = {(r["g"], r["__r"]): r["__x"] for r in value_at_rank(vals, ["g"], targets, max_task_values).collect()}
    for (g, r), x in got.items():
        assert x == sorted(groups[g])[r], (g, r)
    assert len(got) == targets.count()


@pytest.mark.parametrize("max_task_values", [2_000_000, 60])
def test_totals_cover_rows_without_a_value(spark, max_task_values):
    rows = [*_rows(), ("empty", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    totals = {"rows": F.lit(1), "large": F.coalesce(F.col("v") > 100, F.lit(False))}
    found = exact_quantiles_and_totals(df, ["g"], "v", [0.5], ["median"], totals, max_task_values).collect()
    got = {r.g: (r["median"], r.rows, r.large) for r in found}
    for g in {g for g, _ in rows}:
        own = [v for h, v in rows if h == g]
        values = [v for v in own if v is not None]
        assert got[g][1:] == (len(own), sum(v > 100 for v in values))
        assert got[g][0] == (pytest.approx(brute(values, 0.5)) if values else None)
