"""Delimited-text exports: read them as all-text tables and land them as Parquet.

The exports are Latin-1 (ISO-8859-1) text with a header line, ``;`` between
fields and ``"`` quotes, a quote inside a value being doubled. They usually
arrive gzip-compressed; gzip files cannot be split, so each file is one read
task and a many-file export reads in parallel. Quoted values may span lines,
which needs the multi-line reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

EXPORT_ENCODING = "ISO-8859-1"
EXPORT_DELIMITER = ";"


def text_schema(columns: Sequence[str]) -> StructType:
    """An explicit all-text schema: no inference pass, codes keep their leading zeros."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_export_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str] | None = None,
    encoding: str = EXPORT_ENCODING,
    delimiter: str = EXPORT_DELIMITER,
    multi_line: bool = True,
    empty_as_null: bool = True,
) -> DataFrame:
    """Read export files (plain or gzip) with every column as text.

    With ``columns`` the schema is explicit and fields map to those names in
    file order; without it the header names the columns. Empty text becomes
    NULL unless ``empty_as_null`` is off.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", delimiter)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
    )
    if columns is not None:
        reader = reader.schema(text_schema(columns)).option("enforceSchema", True)
    else:
        reader = reader.option("inferSchema", False)
    df = reader.csv(path if isinstance(path, str) else list(path))
    if empty_as_null:
        df = df.select(*[F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)).alias(c) for c in df.columns])
    return df


def land_export(
    spark: SparkSession,
    source: str | Sequence[str],
    dest: str,
    columns: Sequence[str],
    **read_options,
) -> DataFrame:
    """Land an export into a columnar table folder, replaced on rerun; returns the landed table."""
    read_export_csv(spark, source, columns, **read_options).write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def csv_folder_to_parquet(
    spark: SparkSession,
    folder: str,
    output: str,
    delimiter: str = ",",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Convert a folder of delimited text files with a header to Parquet, overwriting."""
    df = read_export_csv(spark, folder, None, encoding=encoding, delimiter=delimiter, empty_as_null=False)
    df.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def write_export_csv(
    df: DataFrame,
    path: str,
    encoding: str = EXPORT_ENCODING,
    delimiter: str = EXPORT_DELIMITER,
    compression: str = "gzip",
) -> str:
    """Write a table in the export format (header, ``;``, doubled quotes, gzip)."""
    (
        df.select(*[F.col(c).cast("string") for c in df.columns])
        .write.mode("overwrite")
        .option("header", True)
        .option("sep", delimiter)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("compression", compression)
        .csv(path)
    )
    return path
