"""Column selection and row filters over named columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop listed columns; unknown or repeated names are ignored."""
    return df.drop(*dict.fromkeys(names))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename in mapping order (so ``a→x, x→y`` chains); unknown names are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep and order the listed columns."""
    return df.select(*names)


def filter_equals(df: DataFrame, column: str, value: Any, as_int: bool = False) -> DataFrame:
    """Keep rows equal to a constant. ``as_int`` compares trimmed text as an integer."""
    c = F.col(column)
    if as_int:
        c = F.trim(c).try_cast("int")
    return df.where(c == F.lit(value))


def filter_allowed_values(df: DataFrame, column: str, values: Sequence[Any]) -> DataFrame:
    """Keep rows whose value is one of ``values`` (NULL never matches)."""
    return df.where(F.col(column).isin(list(values)))


def filter_excluded_values(df: DataFrame, column: str, values: Sequence[Any]) -> DataFrame:
    """Remove rows whose value is listed; NULL rows are removed too."""
    return df.where(~F.col(column).isin(list(values)))


def filter_present(df: DataFrame, column: str) -> DataFrame:
    """Remove NULL and empty text, without trimming."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != ""))


def filter_range(
    df: DataFrame, column: str, lower: float | None = None, upper: float | None = None
) -> DataFrame:
    """Strict plausibility limits: keep ``lower < value < upper``; each side optional."""
    cond: Column = F.lit(True)
    if lower is not None:
        cond = cond & (F.col(column) > lower)
    if upper is not None:
        cond = cond & (F.col(column) < upper)
    return df.where(cond)


def split_by_flag(df: DataFrame, flag: str) -> tuple[DataFrame, DataFrame]:
    """Rows where the flag is true, and rows where it is false; NULL is in neither."""
    return df.where(F.col(flag)), df.where(~F.col(flag))


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast named columns (text seats to ``int``, a flag to ``int``, ...).

    Values that do not convert become NULL; ``strict`` makes them fail instead.
    """
    out = []
    for c in df.columns:
        if c in types:
            col = F.col(c).cast(types[c]) if strict else F.col(c).try_cast(types[c])
            out.append(col.alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
