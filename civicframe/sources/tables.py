"""Access to the three raw election exports stored as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CANDIDATES = "candidate_filings"
ASSETS = "asset_declarations"
SEATS = "seat_counts"
RAW_TABLES = (CANDIDATES, ASSETS, SEATS)

# Columns that identify a row of each export: two rows equal in these columns
# are copies of each other in every column, so collapsing exact repeats can
# shuffle only these keys instead of the whole (wide, text-heavy) row.
COPY_KEYS = {
    CANDIDATES: ("DT_GERACAO", "HH_GERACAO", "NR_TURNO", "SQ_CANDIDATO"),
    ASSETS: (
        "DT_ULT_ATUAL_BEM_CANDIDATO",
        "HH_ULT_ATUAL_BEM_CANDIDATO",
        "NR_ORDEM_BEM_CANDIDATO",
        "SQ_CANDIDATO",
    ),
    SEATS: ("CD_CARGO", "CD_ELEICAO", "SG_UE"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CANDIDATES)


def read_assets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ASSETS)


def read_seats(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SEATS)


def collapse_copies(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Collapse exactly repeated rows of a raw export.

    Rows equal in the export's copy key are copies, so de-duplicating on that
    key is exact. ``columns`` first narrows the row to the columns a job needs
    (the key is always kept), which keeps the shuffle narrow.
    """
    keys = list(COPY_KEYS[name])
    if columns is None:
        return df.dropDuplicates(keys)
    # Copies agree on every column, so a distinct over the key plus the kept
    # columns equals de-duplication on the key, and plans as a hash aggregate.
    keep = list(dict.fromkeys(keys + list(columns)))
    return df.select(*keep).distinct()
