"""Parsers for the text encodings of the raw exports.

Every export column arrives as text. These helpers return typed columns and
give NULL for text that does not parse, so a dirty value never fails a job.
With ``strict`` they stop the job at such text instead and name it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Money written with a decimal comma: digits, then optionally a comma and one
# or two digits ("45210,07", "12,5", "300"). Thousands dots are not accepted.
DECIMAL_COMMA_PATTERN = r"^[0-9]+(,[0-9]{1,2})?\z"
# Day/month/year with optional zero padding of day and month, four-digit year.
BR_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
BR_DATE_FORMAT = "d/M/yyyy"
STAMP_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
STAMP_TIME_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_int(c: ColumnOrName) -> Column:
    """Text trimmed of white space and read as an integer; NULL when it is not one."""
    return F.trim(_col(c)).try_cast("int")


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _or_stop(c: Column, readable: Column, parsed: Column, what: str) -> Column:
    """``parsed``, but an error at text that is present and can't be read."""
    stop = F.raise_error(F.concat(F.lit(f"unreadable {what}: "), c))
    return F.when(_present(c) & ~readable, stop).otherwise(parsed)


def is_money(c: ColumnOrName) -> Column:
    """True for decimal-comma money text; NULL for NULL."""
    return _col(c).rlike(DECIMAL_COMMA_PATTERN)


def decimal_comma(c: ColumnOrName, precision: int = 18, scale: int = 2, strict: bool = False) -> Column:
    """Parse decimal-comma money text into ``decimal(precision, scale)``.

    Anything that is not digits with an optional comma and one or two decimals
    (thousands dots, letters, spaces, empty text) gives NULL, as does a value
    too large for the type. ``strict`` stops at text of another form.
    """
    c = _col(c)
    parsed = F.when(is_money(c), F.regexp_replace(c, ",", ".").try_cast(f"decimal({precision},{scale})"))
    return _or_stop(c, is_money(c), parsed, "money") if strict else parsed


def parse_decimal_comma(c: ColumnOrName, blank_as_zero: bool = True, strict: bool = False) -> Column:
    """Money parser with the convention that NULL or empty text means 0.

    Text that is present but malformed gives NULL, or an error if ``strict``.
    """
    c = _col(c)
    parsed = decimal_comma(c, strict=strict)
    if not blank_as_zero:
        return parsed
    return F.when(c.isNull() | (c == ""), F.lit(0).cast("decimal(18,2)")).otherwise(parsed)


def br_date(c: ColumnOrName, strict: bool = False) -> Column:
    """Read ``d/M/yyyy`` text as a date.

    Impossible dates and other shapes give NULL, or an error if ``strict``.
    """
    c = _col(c)
    parsed = F.when(c.rlike(BR_DATE_PATTERN), F.try_to_date(c, BR_DATE_FORMAT))
    return _or_stop(c, parsed.isNotNull(), parsed, "date") if strict else parsed


def br_timestamp(date_col: ColumnOrName, time_col: ColumnOrName) -> Column:
    """Combine ``dd/mm/yyyy`` and ``hh:mm:ss`` text into a timestamp, NULL if either fails."""
    d, t = _col(date_col), _col(time_col)
    return F.when(
        d.rlike(STAMP_DATE_PATTERN) & t.rlike(STAMP_TIME_PATTERN),
        F.try_to_timestamp(F.concat(d, F.lit(" "), t), F.lit("dd/MM/yyyy HH:mm:ss")),
    )
