import pytest
from pyspark.sql import functions as F

from civicframe.operators.features import encoder_pipeline, label_indexes, one_hot_layout, split_tables, train_test_split
from civicframe.plans import features as f
from tests.oracle import assert_same

CASES = [
    (f.train_test_split, f.TRAIN_TEST_SPLIT_SQL),
    (f.category_index, f.CATEGORY_INDEX_SQL),
    (f.min_max_scaling, f.MIN_MAX_SCALING_SQL),
    (f.one_hot_layout, f.ONE_HOT_LAYOUT_SQL),
    (f.feature_encoding, f.FEATURE_ENCODING_SQL),
    (f.election_study_run, f.ELECTION_STUDY_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_feature_job_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_split_ignores_partitioning(spark):
    rows = [(i, f"k{i % 7}", None if i % 5 == 0 else i % 3 == 0) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, k string, flag boolean")
    a = {tuple(r) for r in train_test_split(df, ["id", "k", "flag"], 0.2, 42).collect()}
    b = {tuple(r) for r in train_test_split(df.repartition(7), ["id", "k", "flag"], 0.2, 42).collect()}
    assert a == b
    train, test = split_tables(df, ["id", "k", "flag"], 0.2, 42)
    tr = {r["id"] for r in train.collect()}
    te = {r["id"] for r in test.collect()}
    assert not tr & te and len(tr | te) == 400 and 40 < len(te) < 130


def test_one_hot_layout_small(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "x string")
    idx = {r["label"]: r["label_index"] for r in label_indexes(df, ["x"]).collect()}
    assert idx == {"c": 0, "a": 1, "b": 2}
    vec = {r["label"]: r["vector"] for r in one_hot_layout(label_indexes(df, ["x"])).collect()}
    assert vec == {"c": [1.0, 0.0], "a": [0.0, 1.0], "b": [0.0, 0.0]}


def _encoding_brute_force(spark, odd):
    """Brute-force encoding: indexes, one-hot blocks and min-max scaling in plain Python."""
    cohorts = [r.asDict() for r in f.materialized_cohorts(spark, odd).collect()]
    cols = list(f.CATEGORICAL) + list(f.NUMERIC)
    rows = [r for r in cohorts if all(r[c] is not None for c in cols)]

    def lab(r, c):
        v = r[c]
        return ("1" if v else "0") if c == "incumbent" else v

    blocks = {}
    for c in f.CATEGORICAL:
        freq = {}
        for r in rows:
            freq[lab(r, c)] = freq.get(lab(r, c), 0) + 1
        order = sorted(freq, key=lambda x: (-freq[x], x.encode("utf-8")))
        blocks[c] = {lbl: i for i, lbl in enumerate(order)}, len(order)
    vecs = []
    for r in rows:
        v = []
        for c in f.CATEGORICAL:
            idx, k = blocks[c]
            v += [1.0 if idx[lab(r, c)] == i else 0.0 for i in range(k - 1)]
        v += [float(r["seats"]), float(r["median_wealth"])]
        vecs.append((r, v))
    n = len(vecs[0][1])
    lo = [min(v[i] for _, v in vecs) for i in range(n)]
    hi = [max(v[i] for _, v in vecs) for i in range(n)]
    out = {}
    for r, v in vecs:
        key = tuple(r[k] for k in f.KEYS)
        for i in range(n):
            out[key + (i,)] = 0.5 if hi[i] == lo[i] else (v[i] - lo[i]) / (hi[i] - lo[i])
    return out


@pytest.mark.parametrize("job", [f.feature_encoding, f.feature_model_reuse])
def test_feature_encoding_matches_brute_force(spark, odd, job):
    expected = _encoding_brute_force(spark, odd)
    got = {tuple(r[k] for k in f.KEYS) + (r["slot"],): r["value"] for r in job(spark, odd).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_training_sets_and_regression(spark, sf001):
    ts = f.training_sets(spark, sf001)
    counts = {r["split"]: r["count"] for r in ts.groupBy("split").count().collect()}
    assert set(counts) <= {"train", "test"} and counts.get("train", 0) > 0
    widths = {r[0] for r in ts.select(F.size("features")).distinct().collect()}
    assert len(widths) == 1
    # The encoder saw training rows only: their numbers span exactly 0 to 1.
    number = F.element_at("features", -1)
    assert tuple(ts.where("split = 'train'").agg(F.min(number), F.max(number)).first()) == pytest.approx((0, 1))
    reg = f.elected_rate_regression(spark, sf001).first()
    assert reg["train_rows"] > 0 and reg["test_rmse"] >= 0


def test_train_and_test_hold_every_cohort_once(spark, odd):
    cohorts = f.materialized_cohorts(spark, odd)
    train, test = f.train_and_test_cohorts(spark, odd)
    assert train.unionByName(test).exceptAll(cohorts).isEmpty() and train.count() + test.count() == cohorts.count()
    encoded_train, encoded_test, _ = f.training_sets_df(cohorts)
    assert encoded_train.drop("features_scaled").exceptAll(train).isEmpty() and encoded_train.count() == train.count()
    assert encoded_test.drop("features_scaled").exceptAll(test).isEmpty() and encoded_test.count() == test.count()


def test_encoder_keeps_missing_and_unseen_values(spark):
    schema = "id int, x string, n double"
    train = spark.createDataFrame([(1, "a", 0.0), (2, "a", 4.0), (3, "b", None), (4, None, 2.0)], schema)
    model = encoder_pipeline(["x"], ["n"], handle_invalid="keep").fit(train)
    test = spark.createDataFrame([(5, "new", 1.0)], schema)
    found = model.transform(train.union(test)).select("id", f.vector_to_list("features_scaled").alias("v")).collect()
    assert {r.id: r.v for r in found} == {1: [1, 0, 0], 2: [1, 0, 1], 3: [0, 1, None], 4: [0, 0, 0.5], 5: [0, 0, 0.25]}


def test_encoder_fitted_on_all_cohorts_gives_the_same_vectors(spark, odd):
    train, test, _ = f.training_sets_df(f.materialized_cohorts(spark, odd), fit_on="all")
    both = train.unionByName(test).select(*f.KEYS, f.vector_to_list("features_scaled").alias("v"))
    data = f.encoder_input(f.complete_cohorts(f.materialized_cohorts(spark, odd)))
    whole = f.cohort_encoder().fit(data).transform(data).select(*f.KEYS, f.vector_to_list("features_scaled").alias("v"))
    assert sorted(map(str, both.collect())) == sorted(map(str, whole.collect()))
