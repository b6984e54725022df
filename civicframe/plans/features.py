"""Feature jobs over the cohort table: repeatable split, encoder fitting and
reuse, training sets, a baseline regression and the end-to-end election run."""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.operators.features import (
    as_label,
    encoder_pipeline,
    label_indexes,
    load_model,
    min_max_scale,
    one_hot_layout as one_hot_vectors,
    save_model,
    split_tables,
    train_test_split as label_split,
    vector_slots,
)
from civicframe.plans.election import COHORT_KEYS, COHORT_RATES_SQL, materialized_cohorts
from civicframe.session import fresh_run_id, materialize, work_dir

# Default split: a fifth of the cohorts for testing, with a fixed seed.
TEST_RATIO = 0.2
SPLIT_SEED = 12438978543
CATEGORICAL = ("gender", "education", "marital_status", "race", "age_band", "incumbent")
NUMERIC = ("seats", "median_wealth")
KEYS = list(COHORT_KEYS)


def split_cohorts(cohorts: DataFrame) -> DataFrame:
    """Cohort rows with their repeatable ``split`` label."""
    return label_split(cohorts, KEYS, TEST_RATIO, SPLIT_SEED)


def train_and_test_cohorts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The cohorts as two stored tables, train and test, that hold every cohort once."""
    train, test = split_tables(materialized_cohorts(spark, folder), KEYS, TEST_RATIO, SPLIT_SEED)
    return materialize(train, "train_cohorts"), materialize(test, "test_cohorts")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable train/test assignment of cohort rows (ratio 0.2, fixed seed), read from the two stored tables."""
    train, test = train_and_test_cohorts(spark, folder)
    both = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    return both.select(*KEYS, "split")


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Label indexes of the six categorical cohort columns, by descending frequency."""
    return label_indexes(materialized_cohorts(spark, folder), CATEGORICAL)


def one_hot_layout(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot vector of each label of the six categorical columns, last index dropped."""
    return one_hot_vectors(category_index(spark, folder))


def min_max_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort seats and median wealth scaled to 0..1 over all cohorts."""
    scaled = min_max_scale(materialized_cohorts(spark, folder), ["seats", "median_wealth"])
    return scaled.select(*KEYS, "seats_scaled", F.col("median_wealth_scaled").alias("wealth_scaled"))


def complete_cohorts(cohorts: DataFrame) -> DataFrame:
    """Cohorts without NULL in any encoded column."""
    return cohorts.dropna(subset=list(CATEGORICAL) + list(NUMERIC))


def encoder_input(cohorts: DataFrame) -> DataFrame:
    """The cohorts with the encoder's columns added: categories as text labels and numbers as doubles."""
    return cohorts.select(
        "*",
        *[as_label(cohorts, c).alias(f"{c}__label") for c in CATEGORICAL],
        *[F.col(c).cast("double").alias(f"{c}__num") for c in NUMERIC],
    )


def cohort_encoder(handle_invalid: str = "error"):
    return encoder_pipeline(
        [f"{c}__label" for c in CATEGORICAL], [f"{c}__num" for c in NUMERIC], handle_invalid
    )


def feature_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled feature vectors of the cohorts, encoder fitted on all eligible cohorts."""
    data = encoder_input(complete_cohorts(materialized_cohorts(spark, folder)))
    model = cohort_encoder().fit(data)
    return vector_slots(model.transform(data), KEYS, "features_scaled")


def feature_model_reuse(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Fit the cohort encoder, save it, load it in a new session and encode again.

    The cohort table and the fitted encoder are saved under ``model_dir``
    (replaced on rerun); a new session reads both back and encodes without
    refitting.
    """
    root = model_dir or work_dir(spark, "feature_model_reuse", fresh_run_id())
    cohorts = materialized_cohorts(spark, folder)
    cohorts.write.mode("overwrite").parquet(f"{root}/cohorts")
    save_model(cohort_encoder().fit(encoder_input(complete_cohorts(cohorts))), f"{root}/encoder")
    fresh = spark.newSession()
    reloaded = load_model(fresh, f"{root}/encoder")
    again = encoder_input(complete_cohorts(fresh.read.parquet(f"{root}/cohorts")))
    return vector_slots(reloaded.transform(again), KEYS, "features_scaled")


def training_sets_df(cohorts: DataFrame, fit_on: str = "train") -> tuple[DataFrame, DataFrame, object]:
    """Split, fit the encoder on training rows only, and add ``features_scaled`` to both sides.

    Every cohort is in one of the two. A missing label, or one unseen in
    training, gives a block of zeros, and a missing number gives NaN.

    ``fit_on="all"`` instead fits it on the test rows too and leaves out
    cohorts with a missing value; the vectors are those of ``feature_encoding``.
    """
    if fit_on not in ("train", "all"):
        raise ValueError("fit_on must be 'train' or 'all'")
    data = encoder_input(cohorts if fit_on == "train" else complete_cohorts(cohorts))
    train, test = split_tables(data, KEYS, TEST_RATIO, SPLIT_SEED)
    model = cohort_encoder(handle_invalid="keep").fit(train) if fit_on == "train" else cohort_encoder().fit(data)
    cols = [*cohorts.columns, "features_scaled"]
    return model.transform(train).select(*cols), model.transform(test).select(*cols), model


def training_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test feature vectors with the elected rate, encoder fitted on train."""
    train, test, _ = training_sets_df(materialized_cohorts(spark, folder))
    both = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    return both.select("split", *KEYS, vector_to_list("features_scaled").alias("features"), "elected_rate")


def elected_rate_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Linear regression of cohort elected rate on scaled features: test-set error.

    Fitted on the training split and scored on the test split, both without
    cohorts whose rate or numbers are unknown; returns one row of error
    measures and row counts.
    """
    train, test, _ = training_sets_df(materialized_cohorts(spark, folder))
    train, test = (side.dropna(subset=["elected_rate", *NUMERIC]) for side in (train, test))
    lr = LinearRegression(featuresCol="features_scaled", labelCol="elected_rate", regParam=0.01)
    model = lr.fit(train)
    scored = model.transform(test)
    ev = RegressionEvaluator(labelCol="elected_rate", predictionCol="prediction")
    row = (
        train.count(),
        test.count(),
        ev.evaluate(scored, {ev.metricName: "rmse"}),
        ev.evaluate(scored, {ev.metricName: "mae"}),
        ev.evaluate(scored, {ev.metricName: "r2"}),
        model.summary.rootMeanSquaredError,
    )
    return spark.createDataFrame(
        [row], "train_rows bigint, test_rows bigint, test_rmse double, test_mae double, test_r2 double, train_rmse double"
    )


def election_study_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """End to end: cohort table and split, persisted with the fitted encoder.

    Writes the full cohort table (with its split), the train and test feature
    sets and the encoder fitted on train, each to its own folder under
    ``out_dir`` and replaced on rerun, so a restart gives the same outputs.
    Returns the saved cohort table.
    """
    out_dir = out_dir or work_dir(spark, "election_study_run", fresh_run_id())
    full = split_cohorts(materialized_cohorts(spark, folder))
    full.write.mode("overwrite").parquet(f"{out_dir}/cohorts")
    saved = spark.read.parquet(f"{out_dir}/cohorts")
    train, test, model = training_sets_df(saved.drop("split"))
    for name, side in (("train", train), ("test", test)):
        features = vector_to_list("features_scaled").alias("features_scaled")
        side.withColumn("features_scaled", features).write.mode("overwrite").parquet(f"{out_dir}/{name}")
    save_model(model, f"{out_dir}/encoder")
    return saved


def vector_to_list(column: str) -> Column:
    """A vector column as an array, with NULL where a number was missing."""
    return F.transform(vector_to_array(F.col(column), "float64"), lambda x: F.when(~F.isnan(x), x))


# Reference SQL (DuckDB).

COHORTS = f"({COHORT_RATES_SQL})"

_SPLIT_TEXT = (
    "'12438978543' || '|' || coalesce(unit_id, '\\N') || '|' || coalesce(gender, '\\N') || '|' || "
    "coalesce(education, '\\N') || '|' || coalesce(marital_status, '\\N') || '|' || coalesce(race, '\\N') || '|' || "
    "coalesce(age_band, '\\N') || '|' || coalesce(CAST(incumbent AS VARCHAR), '\\N') || '|' || "
    "coalesce(CAST(seats AS VARCHAR), '\\N')"
)

TRAIN_TEST_SPLIT_SQL = f"""
SELECT unit_id, gender, education, marital_status, race, age_band, incumbent, seats,
       CASE WHEN CAST(('0x' || substr(md5({_SPLIT_TEXT}), 1, 8)) AS UBIGINT) / 4294967296.0 <= 0.2
            THEN 'test' ELSE 'train' END AS split
FROM {COHORTS} c
"""

ELECTION_STUDY_RUN_SQL = f"""
SELECT c.*,
       CASE WHEN CAST(('0x' || substr(md5({_SPLIT_TEXT}), 1, 8)) AS UBIGINT) / 4294967296.0 <= 0.2
            THEN 'test' ELSE 'train' END AS split
FROM {COHORTS} c
"""

CATEGORY_INDEX_SQL = f"""
WITH c AS {COHORTS},
l AS (SELECT 'gender' AS column_name, gender AS label FROM c
      UNION ALL SELECT 'education', education FROM c
      UNION ALL SELECT 'marital_status', marital_status FROM c
      UNION ALL SELECT 'race', race FROM c
      UNION ALL SELECT 'age_band', age_band FROM c
      UNION ALL SELECT 'incumbent', CASE WHEN incumbent THEN '1' WHEN NOT incumbent THEN '0' END FROM c),
f AS (SELECT column_name, label, count(*) AS frequency FROM l WHERE label IS NOT NULL GROUP BY 1, 2)
SELECT column_name, label, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, label COLLATE "binary" ASC) - 1 AS INTEGER)
         AS label_index
FROM f
"""

MIN_MAX_SCALING_SQL = f"""
WITH c AS {COHORTS},
s AS (SELECT min(seats) AS smin, max(seats) AS smax, min(median_wealth) AS wmin, max(median_wealth) AS wmax FROM c)
SELECT unit_id, gender, education, marital_status, race, age_band, incumbent, seats,
       CASE WHEN seats IS NULL THEN NULL WHEN smax = smin THEN 0.5
            ELSE (CAST(seats AS DOUBLE) - smin) / (smax - smin) END AS seats_scaled,
       CASE WHEN median_wealth IS NULL THEN NULL WHEN wmax = wmin THEN 0.5
            ELSE (median_wealth - wmin) / (wmax - wmin) END AS wealth_scaled
FROM c, s
"""

ONE_HOT_LAYOUT_SQL = f"""
WITH i AS ({CATEGORY_INDEX_SQL}),
k AS (SELECT column_name, max(label_index) + 1 AS k FROM i GROUP BY column_name)
SELECT i.column_name, i.label,
       list_transform(range(0, k.k - 1),
                      lambda s: CASE WHEN s = i.label_index THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END) AS vector
FROM i JOIN k USING (column_name)
"""

_KEYS_SQL = "unit_id, gender, education, marital_status, race, age_band, incumbent, seats"

FEATURE_ENCODING_SQL = f"""
WITH c AS (SELECT * FROM {COHORTS} x
           WHERE gender IS NOT NULL AND education IS NOT NULL AND marital_status IS NOT NULL
             AND race IS NOT NULL AND age_band IS NOT NULL AND incumbent IS NOT NULL
             AND seats IS NOT NULL AND median_wealth IS NOT NULL),
l AS (SELECT {_KEYS_SQL}, 0 AS col_pos, gender AS label FROM c
      UNION ALL SELECT {_KEYS_SQL}, 1, education FROM c
      UNION ALL SELECT {_KEYS_SQL}, 2, marital_status FROM c
      UNION ALL SELECT {_KEYS_SQL}, 3, race FROM c
      UNION ALL SELECT {_KEYS_SQL}, 4, age_band FROM c
      UNION ALL SELECT {_KEYS_SQL}, 5, CASE WHEN incumbent THEN '1' ELSE '0' END FROM c),
f AS (SELECT col_pos, label, count(*) AS freq FROM l GROUP BY 1, 2),
idx AS (SELECT col_pos, label,
               row_number() OVER (PARTITION BY col_pos ORDER BY freq DESC, label COLLATE "binary") - 1 AS label_index
        FROM f),
k AS (SELECT col_pos, max(label_index) + 1 AS k FROM idx GROUP BY col_pos),
o AS (SELECT col_pos, k, coalesce(sum(k - 1) OVER (ORDER BY col_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS offs FROM k),
t AS (SELECT sum(k - 1) AS total FROM k),
raw AS (
  SELECT {_KEYS_SQL}, CAST(offs + i AS INTEGER) AS slot, CASE WHEN label_index = i THEN 1.0 ELSE 0.0 END AS v
  FROM (SELECT l.*, idx.label_index, o.offs, unnest(range(0, o.k - 1)) AS i
        FROM l JOIN idx USING (col_pos, label) JOIN o USING (col_pos)) e
  UNION ALL SELECT {_KEYS_SQL}, CAST(t.total AS INTEGER), CAST(seats AS DOUBLE) FROM c, t
  UNION ALL SELECT {_KEYS_SQL}, CAST(t.total + 1 AS INTEGER), median_wealth FROM c, t),
m AS (SELECT slot, min(v) AS lo, max(v) AS hi FROM raw GROUP BY slot)
SELECT {_KEYS_SQL}, slot,
       CASE WHEN m.hi = m.lo THEN 0.5 ELSE (v - m.lo) / (m.hi - m.lo) END AS value
FROM raw JOIN m USING (slot)
"""
