"""Column-level functions: text parsing and recodes, all native Spark expressions."""

from civicframe.functions.parsing import (
    br_date,
    br_timestamp,
    decimal_comma,
    parse_decimal_comma,
    trimmed_int,
)
from civicframe.functions.recode import (
    AGE_BAND_EDGES,
    EDUCATION_ORDER,
    age_band,
    age_in_year,
    category_position,
    incumbent_flag,
    merge_categories,
    merge_marital_status,
    outcome_flag,
)

__all__ = [
    "AGE_BAND_EDGES",
    "EDUCATION_ORDER",
    "age_band",
    "age_in_year",
    "br_date",
    "br_timestamp",
    "category_position",
    "decimal_comma",
    "incumbent_flag",
    "merge_categories",
    "merge_marital_status",
    "outcome_flag",
    "parse_decimal_comma",
    "trimmed_int",
]
