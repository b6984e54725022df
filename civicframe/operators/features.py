"""Feature preparation: repeatable splits, label indexes, one-hot layout,
min-max scaling and the fitted encoder pipeline (Spark ML stages)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

NULL_TOKEN = "\\N"


def key_text(df: DataFrame, column: str) -> Column:
    """A column's value as text for hashing: NULL as ``\\N``, booleans true/false."""
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_TOKEN))


def split_draw(df: DataFrame, keys: Sequence[str], seed: int | str) -> Column:
    """A uniform draw in [0, 1) from the md5 of the seed and the row's key values.

    The draw depends only on the row's values, never on partitioning or row
    order: the first 8 hex digits of ``md5(seed|k1|k2|...)`` divided by 2^32.
    """
    parts: list[Column] = [F.lit(str(seed))]
    for k in keys:
        parts += [F.lit("|"), key_text(df, k)]
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def train_test_split(
    df: DataFrame, keys: Sequence[str], test_ratio: float, seed: int | str, column: str = "split"
) -> DataFrame:
    """Label each row ``test`` (draw ≤ ratio) or ``train``; no helper column remains."""
    u = split_draw(df, keys, seed)
    return df.withColumn(column, F.when(u <= F.lit(float(test_ratio)), F.lit("test")).otherwise(F.lit("train")))


def split_tables(df: DataFrame, keys: Sequence[str], test_ratio: float, seed: int | str) -> tuple[DataFrame, DataFrame]:
    """The train and test tables; together they partition the input."""
    labelled = train_test_split(df, keys, test_ratio, seed, "__split")
    train = labelled.where(F.col("__split") == "train").drop("__split")
    test = labelled.where(F.col("__split") == "test").drop("__split")
    return train, test


def as_label(df: DataFrame, column: str) -> Column:
    """Categorical text for a column: booleans become ``1``/``0``."""
    if isinstance(df.schema[column].dataType, BooleanType):
        return F.when(F.col(column), F.lit("1")).when(~F.col(column), F.lit("0"))
    return F.col(column).cast("string")


def label_indexes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, each distinct non-NULL label's frequency and index.

    Indexes run from 0 by descending frequency, ties by label in code-point
    order, as a frequency-ordered string indexer assigns them. The columns are
    unpivoted so one aggregation counts all labels.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), as_label(df, c).alias("label")) for c in columns])
        ).alias("__l")
    ).select("__l.*")
    counts = long.where(F.col("label").isNotNull()).groupBy("column_name", "label").agg(
        F.count(F.lit(1)).alias("frequency")
    )
    w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("label").asc())
    return counts.select(
        "column_name",
        "label",
        F.col("frequency").cast("bigint"),
        (F.row_number().over(w) - 1).cast("int").alias("label_index"),
    )


def one_hot_layout(indexes: DataFrame) -> DataFrame:
    """One-hot vectors with the last index dropped: k labels give k − 1 slots.

    A column with a single label has no slots and is an error.
    """
    w = Window.partitionBy("column_name")
    k = F.max("label_index").over(w) + 1
    with_k = indexes.withColumn("__k", k)
    vec = F.when(
        F.col("__k") < 2, F.raise_error(F.concat(F.lit("one label only in column "), F.col("column_name")))
    ).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.col("__k") - 2),
            lambda i: F.when(i == F.col("label_index"), F.lit(1.0)).otherwise(F.lit(0.0)),
        )
    )
    return with_k.select("column_name", "label", vec.cast("array<double>").alias("vector"))


def min_max_scale(df: DataFrame, columns: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """Scale columns to 0..1 over non-NULL values; a constant column gives 0.5.

    Values are not clipped and NULL stays NULL. Minimum and maximum come from
    one whole-table aggregate broadcast back as a single row.
    """
    stats = df.agg(
        *[F.min(F.col(c).cast("double")).alias(f"__min_{c}") for c in columns],
        *[F.max(F.col(c).cast("double")).alias(f"__max_{c}") for c in columns],
    )
    joined = df.crossJoin(F.broadcast(stats))
    out = []
    for c in columns:
        lo, hi, x = F.col(f"__min_{c}"), F.col(f"__max_{c}"), F.col(c).cast("double")
        out.append(F.when(hi == lo, F.when(x.isNotNull(), F.lit(0.5))).otherwise((x - lo) / (hi - lo)).alias(f"{c}{suffix}"))
    return joined.select(*df.columns, *out)


def encoder_pipeline(
    categorical: Sequence[str],
    numeric: Sequence[str],
    handle_invalid: str = "error",
    output: str = "features_scaled",
) -> Pipeline:
    """Index, one-hot encode (last index dropped), assemble and min-max scale.

    Categorical inputs must be text columns (see ``as_label``); assembled
    order is the categorical blocks, then the numeric columns. With
    ``handle_invalid="keep"`` no row is lost: a missing label, or one not seen
    in fitting, gets a block of zeros, and a missing number becomes NaN.
    """
    idx_out = [f"{c}__idx" for c in categorical]
    ohe_out = [f"{c}__ohe" for c in categorical]
    indexer = StringIndexer(
        inputCols=list(categorical),
        outputCols=idx_out,
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )
    encoder = OneHotEncoder(inputCols=idx_out, outputCols=ohe_out, dropLast=True)
    assembler = VectorAssembler(inputCols=ohe_out + list(numeric), outputCol="features", handleInvalid=handle_invalid)
    scaler = MinMaxScaler(inputCol="features", outputCol=output)
    return Pipeline(stages=[indexer, encoder, assembler, scaler])


def vector_slots(df: DataFrame, keys: Sequence[str], vector: str) -> DataFrame:
    """One row per key and vector slot: ``(keys..., slot, value)``."""
    arr = vector_to_array(F.col(vector), "float64")
    return df.select(*keys, F.posexplode(arr).alias("slot", "value")).select(
        *keys, F.col("slot").cast("int"), F.col("value").cast("double")
    )


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline, replacing whatever a previous run saved there."""
    model.write().overwrite().save(path)
    return path


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline into the given session."""
    return PipelineModel.read().session(spark).load(path)
