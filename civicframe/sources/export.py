"""Parquet exports of result tables and saving of fitted models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def export_tables(
    tables: Mapping[str, DataFrame],
    root: str,
    mode: str = "overwrite",
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, str]:
    """Write each named table to its own Parquet folder under ``root``.

    One folder per table; ``mode`` is passed to the writer (``overwrite``
    makes a rerun replace its own outputs). Returns the folder of each table.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        writer = df.write.mode(mode)
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(path)
        paths[name] = path
    return paths
