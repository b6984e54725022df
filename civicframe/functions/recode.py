"""Recodes of candidate attributes, written as native column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicframe.functions.parsing import br_date

ColumnOrName = Column | str

# Education levels of the filings, from lowest to highest.
EDUCATION_ORDER = (
    "ANALFABETO",
    "LÊ E ESCREVE",
    "ENSINO FUNDAMENTAL INCOMPLETO",
    "ENSINO FUNDAMENTAL COMPLETO",
    "ENSINO MÉDIO INCOMPLETO",
    "ENSINO MÉDIO COMPLETO",
    "SUPERIOR INCOMPLETO",
    "SUPERIOR COMPLETO",
)

# Marital statuses merged into one category, and the merged label.
SEPARATED_STATUSES = ("SEPARADO(A) JUDICIALMENTE", "DIVORCIADO(A)")
SEPARATED_LABEL = "SEPARADO"

# Occupation that marks a sitting councillor.
INCUMBENT_OCCUPATION = "VEREADOR"

# Round outcomes that mean elected, and those that mean not elected.
ELECTED_OUTCOMES = ("ELEITO POR QP", "ELEITO POR MÉDIA")
NOT_ELECTED_OUTCOMES = ("SUPLENTE", "NÃO ELEITO")

# Age bands: below the first edge there is no band; [18, 20) is "18 a 20",
# then ten-year bands "20 a 30" ... "80 a 90"; from 90 on "acima de 90".
AGE_BAND_EDGES = (18, 20, 30, 40, 50, 60, 70, 80, 90)
AGE_BAND_TOP_LABEL = "acima de 90"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def merge_categories(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace listed labels by their target label; other values and NULL pass through."""
    c = _col(c)
    out = c
    by_target: dict[str, list[str]] = {}
    for old, new in mapping.items():
        by_target.setdefault(new, []).append(old)
    expr = None
    for new, olds in by_target.items():
        cond = c.isin(olds)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return out if expr is None else expr.otherwise(c)


def merge_marital_status(c: ColumnOrName) -> Column:
    """Merge judicially separated and divorced into one ``SEPARADO`` category."""
    return merge_categories(c, {s: SEPARATED_LABEL for s in SEPARATED_STATUSES})


def incumbent_flag(c: ColumnOrName, occupation: str = INCUMBENT_OCCUPATION) -> Column:
    """True when the occupation equals the councillor label exactly; NULL gives false."""
    return _col(c).eqNullSafe(F.lit(occupation))


def outcome_flag(
    c: ColumnOrName,
    elected: Iterable[str] = ELECTED_OUTCOMES,
    not_elected: Iterable[str] = NOT_ELECTED_OUTCOMES,
) -> Column:
    """True for elected outcomes, false for not-elected ones, NULL for anything else."""
    c = _col(c)
    return F.when(c.isin(list(elected)), F.lit(True)).when(
        c.isin(list(not_elected)), F.lit(False)
    )


def age_in_year(c: ColumnOrName, year: int = 2024, offset: int = 1, strict: bool = False) -> Column:
    """Age in ``year`` from ``d/M/yyyy`` birth-date text: year − birth year + offset.

    The age is the highest age reachable in the election year plus one;
    ``offset`` keeps that convention explicit. Unparseable dates give NULL, or
    an error if ``strict``.
    """
    return (F.lit(year + offset) - F.year(br_date(c, strict))).cast("int")


def age_band(
    c: ColumnOrName,
    edges: Sequence[int] = AGE_BAND_EDGES,
    top_label: str = AGE_BAND_TOP_LABEL,
) -> Column:
    """Band an age (integer or fractional) into labelled ranges.

    Lower edges are inclusive. Ages below the first edge and NULL give NULL.
    """
    c = _col(c)
    expr = F.when(c.isNull() | (c < edges[0]), F.lit(None).cast("string"))
    for lo, hi in zip(edges[:-1], edges[1:]):
        expr = expr.when(c < hi, F.lit(f"{lo} a {hi}"))
    return expr.otherwise(F.lit(top_label))


def category_position(c: ColumnOrName, order: Sequence[str]) -> Column:
    """1-based position of a value in a fixed category order; 0 when unlisted or NULL.

    A repeated list entry keeps its first position.
    """
    arr = F.array(*[F.lit(v) for v in order])
    return F.coalesce(F.array_position(arr, _col(c)), F.lit(0)).cast("int")
