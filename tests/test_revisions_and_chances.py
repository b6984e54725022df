"""Revisions, the cleaning funnel, strict reading and winning chances, each against plain Python over the same rows."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from civicframe.functions import age_in_year, decimal_comma, parse_decimal_comma
from civicframe.plans import chances, election, funnel, revisions
from civicframe.plans.cohorts import unit_competition
from civicframe.sources.tables import read_assets, read_candidates
from tests.oracle import assert_same


def stamp(date, time):
    if not re.fullmatch(r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d", f"{date} {time}"):
        return None
    try:
        return datetime.strptime(f"{date} {time}", "%d/%m/%Y %H:%M:%S")
    except ValueError:
        return None


def shuffled_copy(spark, folder, tmp_path, names, change=lambda name, df: df):
    for name in names:
        rows = change(name, spark.read.parquet(f"{folder}/{name}.parquet"))
        rows.orderBy(F.rand(3)).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_filing_changes_equal_comparing_versions(spark, odd):
    versions = defaultdict(dict)
    for row in read_candidates(spark, odd).collect():
        at = stamp(row.DT_GERACAO, row.HH_GERACAO)
        if at:
            versions[row.SQ_CANDIDATO, row.NR_TURNO][at] = row.asDict()
    want = set()
    for (candidate, turn), found in versions.items():
        times = sorted(found)
        for old, new in zip(times, times[1:]):
            for name in set(found[new]) - {"DT_GERACAO", "HH_GERACAO", "SQ_CANDIDATO", "NR_TURNO"}:
                if found[old][name] != found[new][name]:
                    want.add((candidate, turn, new, name, found[old][name], found[new][name]))
    found = [tuple(r) for r in revisions.filing_changes(spark, odd).collect()]
    assert want and len(found) == len(want) and set(found) == want


def test_restatements_equal_comparing_both_ends(spark, odd, tmp_path):
    def with_ties(name, assets):
        tied = assets.where("NR_ORDEM_BEM_CANDIDATO = '1'").withColumn("VR_BEM_CANDIDATO", F.lit("10,5"))
        return assets.unionByName(tied)

    folder = shuffled_copy(spark, odd, tmp_path, ["asset_declarations"], with_ties)
    versions = defaultdict(lambda: defaultdict(list))
    for row in read_assets(spark, folder).collect():
        at = stamp(row.DT_ULT_ATUAL_BEM_CANDIDATO, row.HH_ULT_ATUAL_BEM_CANDIDATO)
        if at and re.fullmatch(r"\d+(,\d\d?)?", row.VR_BEM_CANDIDATO or ""):
            versions[row.SQ_CANDIDATO, int(row.NR_ORDEM_BEM_CANDIDATO)][at].append(row.VR_BEM_CANDIDATO)
    want = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for (candidate, _), found in versions.items():
        first, latest = (Decimal(min(found[pick(found)]).replace(",", ".")) for pick in (min, max))
        if first != latest:
            want[candidate] = [a + b for a, b in zip(want[candidate], (1, first, latest))]
    found = {r[0]: tuple(r)[1:] for r in revisions.wealth_restatements(spark, folder).collect()}
    assert want and found == {c: (n, a, b, b - a) for c, (n, a, b) in want.items()}


def test_funnel_meets_the_cleaned_tables(spark, odd, tmp_path):
    rows = {r.name: r for r in funnel.cleaning_funnel(spark, odd).orderBy("step").collect()}
    assert [r.step for r in rows.values()] == list(range(1, 14))
    filings = read_candidates(spark, odd)
    assert rows["raw"].remaining == filings.count()
    assert rows["repeats"].remaining == filings.distinct().count()
    assert rows["outcome"].remaining == election.clean_candidates(spark, odd).count()
    assert rows["wealth"].remaining == election.candidacy_table(spark, odd).count()
    names = list(rows)
    for before, after in zip(names, names[1:]):
        assert rows[after].removed == rows[before].remaining - rows[after].remaining

    tables = ["candidate_filings", "asset_declarations", "seat_counts"]
    empty = shuffled_copy(spark, odd, tmp_path, tables, lambda name, df: df.limit(0))
    none = funnel.cleaning_funnel(spark, empty).collect()
    assert [(r.remaining, r.removed, r.kept_share) for r in none] == [(0, 0, None)] * 13
    check = {tuple(r) for r in funnel.strict_parse_check(spark, empty).collect()}
    assert check == {("asset_value", 0, 0, None, True), ("birth_date", 0, 0, None, True)}
    assert chances.chance_lift_by_trait(spark, empty).collect() == []
    assert {tuple(r) for r in chances.election_odds_model(spark, empty).collect()} == {("seats", None, 0, None), ("wealth", None, 0, None)}


def test_strict_reading_stops_at_unreadable_text(spark):
    texts = spark.createDataFrame([(t,) for t in ("1.234,50", "12,5", "", None, "31/02/1980", "1/2/1980", "12,5\n")], "t string")
    for readable, parse in (
        ("t IS NULL OR t IN ('', '12,5')", decimal_comma),
        ("t IS NULL OR t IN ('', '12,5')", parse_decimal_comma),
        ("t IS NULL OR t IN ('', '1/2/1980')", age_in_year),
    ):
        good = texts.where(readable)
        assert good.select(parse("t", strict=True)).collect() == good.select(parse("t")).collect()
        bad = texts.where(f"NOT ({readable})")
        assert all(r[0] is None for r in bad.select(parse("t")).collect())
        for row in bad.collect():
            with pytest.raises(PySparkException, match="unreadable"):
                bad.where(F.col("t") == row.t).select(parse("t", strict=True)).collect()


def test_strict_cleaning_agrees_with_its_check(spark, odd, tmp_path):
    money, dates = funnel.strict_parse_check(spark, odd).orderBy("field").collect()
    assert (money.passes, dates.passes) == (False, True) and "." in money.example
    with pytest.raises(PySparkException, match="unreadable money"):
        election.priced_assets_df(read_assets(spark, odd), strict=True).collect()
    filings = read_candidates(spark, odd)
    strict = election.clean_candidates_df(filings, strict=True)
    assert sorted(map(str, strict.collect())) == sorted(map(str, election.clean_candidates_df(filings).collect()))
    broken = filings.withColumn("DT_NASCIMENTO", F.lit("31/02/1980"))
    with pytest.raises(PySparkException, match="unreadable date: 31/02/1980"):
        election.clean_candidates_df(broken, strict=True).collect()


def test_chance_lift_adds_up(spark, odd):
    rows = chances.chance_lift_by_trait(spark, odd).collect()
    councils = {(r.unit_id, r.election_id): r for r in unit_competition(spark, odd).collect() if r.seats}
    want = defaultdict(lambda: [0, 0, 0.0])
    for c in election.clean_candidates(spark, odd).collect():
        council = councils.get((c.unit_id, c.election_id))
        for trait in chances.TRAITS if council else ():
            value = str(c[trait]).lower() if trait == "incumbent" else c[trait]
            group = want[trait, value]
            want[trait, value] = [group[0] + 1, group[1] + bool(c.elected), group[2] + council.seats / council.candidates]
    assert {(r.trait, r.value): (r.candidates, r.elected) for r in rows} == {k: tuple(v[:2]) for k, v in want.items()}
    for r in rows:
        assert r.expected == pytest.approx(want[r.trait, r.value][2]) and r.lift == pytest.approx(r.elected / r.expected)
    expected = Counter()
    for r in rows:
        expected[r.trait] += r.expected
    assert all(e == pytest.approx(sum(c.seats for c in councils.values())) for e in expected.values())


def newton_odds(x, y, penalty):
    """Minimise the mean log loss plus ``penalty`` times the squared weights by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge = np.diag([0.0, *[2 * penalty] * (x.shape[1] - 1)])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) / len(y) + ridge @ w
        curve = (x.T * (p * (1 - p))) @ x / len(y) + ridge
        w -= np.linalg.lstsq(curve, slope, rcond=None)[0]
    return np.exp(w[1:])


def test_odds_agree_with_newton_steps(spark):
    source = np.random.default_rng(4)
    rows = []
    for _ in range(400):
        race, incumbent = source.choice(["PARDA", "BRANCA"]), bool(source.random() < 0.2)
        wealth, seats = round(float(np.exp(source.normal(11, 2))), 2), int(source.integers(9, 30))
        elected = bool(source.random() < 1 / (1 + np.exp(2 - 2 * incumbent - 0.3 * (np.log10(wealth) - 5))))
        education = None if source.random() < 0.1 else "SUPERIOR"
        rows.append(("FEMININO", education, "SOLTEIRO(A)", race, "30 a 40", incumbent, seats, Decimal(str(wealth)), elected))
    names = "gender string, education string, marital_status string, race string, age_band string, incumbent boolean"
    unknown = [(*rows[0][:-1], None), (*rows[0][:6], None, *rows[0][7:])]
    table = spark.createDataFrame(rows + unknown, f"{names}, seats int, wealth decimal(28,2), elected boolean")
    found = chances.election_odds(table).collect()
    x = []
    for r in rows:
        traits = dict(zip(chances.TRAITS, r))
        has = [float(str(traits[f.factor]).lower() == f.label.lower()) for f in found if f.factor in traits]
        x.append([*has, r[6], np.log10(float(r[7]))])
    want = newton_odds(np.array(x), np.array([r[-1] for r in rows], float), chances.PENALTY)
    assert [f.odds_ratio for f in found] == pytest.approx(list(want), rel=1e-5)
    counts = {(f.factor, f.label): f.candidacies for f in found}
    assert counts["seats", None] == counts["wealth", None] == counts["gender", "FEMININO"] == 400
    assert counts["race", "PARDA"] == sum(r[3] == "PARDA" for r in rows)


def test_richer_winners_equal_comparing_all_pairs(spark, odd, sf001):
    for folder in (odd, sf001):
        assert_same(chances.richer_winner_share(spark, folder), folder, chances.RICHER_WINNER_SHARE_SQL)


def test_richer_winners_with_ties_and_one_sided_groups(spark):
    rows = [("a", True, 5, True), ("a", True, 5, False), ("a", True, 1, False), ("a", True, 9, False), ("a", True, 9, None)]
    rows += [("a", False, 2, False), ("b", False, 3, True), ("b", False, 3, True), ("b", False, 2, False), ("b", False, 3, False)]
    table = spark.createDataFrame(rows, "unit_id string, incumbent boolean, wealth long, elected boolean")
    found = {(r.unit_id, r.incumbent): (r.pairs, r.richer, r.equal, r.richer_share) for r in chances.richer_winners(table).collect()}
    assert found == {("a", True): (3, 1, 1, 0.5), ("b", False): (4, 2, 2, 0.75)}
    assert chances.richer_winners(table.where("false")).collect() == []


def test_council_coverage_equals_counting_winners(spark, odd, sf001):
    for folder in (odd, sf001):
        found = funnel.council_coverage(spark, folder)
        assert_same(found, folder, funnel.COUNCIL_COVERAGE_SQL)
    assert found.where("winners < cleaned_winners OR cleaned_winners < study_winners").count() == 0
