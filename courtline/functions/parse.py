"""Column expressions that turn scraped text into typed values.

Every function maps Column -> Column with built-in Spark expressions only, so
the parsing stays inside whole-stage code generation. Anything that does not
parse becomes NULL; nothing throws under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.schemas import LEGACY_TEAM_CODES, MISSING_TOKENS, SEASON_EPOCH

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
FLOAT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c) -> Column:
    """Trimmed text, or NULL for the scraper's missing-value tokens."""
    t = F.trim(_col(c))
    return F.when(~t.isin(*MISSING_TOKENS), t)


def int_text(c) -> Column:
    """Optional sign and digits as an int; anything else is NULL."""
    t = missing_to_null(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def decimal_text(c, dtype: str) -> Column:
    """Plain decimal text (sign allowed, no exponent) as the given decimal type."""
    t = missing_to_null(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(dtype))


def double_text(c) -> Column:
    """Decimal text, optionally with an exponent, as a double. 'NaN' and junk are NULL."""
    t = missing_to_null(c)
    return F.when(t.rlike(FLOAT_PATTERN), t.try_cast("double"))


def iso_date(c) -> Column:
    """A yyyy-MM-dd date that exists in the calendar, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def pair_first(c) -> Column:
    """The integer before the dash of a made-attempted pair such as '3-5'."""
    t = _col(c)
    return int_text(F.split_part(t, F.lit("-"), F.lit(1)))


def flag(c, on: str) -> Column:
    """0 for empty or NULL, 1 for the marker text, NULL for anything else."""
    t = F.coalesce(F.trim(_col(c)), F.lit(""))
    return F.when(t == "", F.lit(0)).when(t == on, F.lit(1))


def win_flag(c) -> Column:
    """1 if the result text starts with W, 0 if with L, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.startswith("W"), F.lit(1)).when(t.startswith("L"), F.lit(0))


def strip_overtime(c) -> Column:
    """Remove ' (OT)', ' (2OT)', ... suffixes from a result text."""
    return F.regexp_replace(_col(c), r" \([0-9]*OT\)", "")


def total_score(c) -> Column:
    """Sum of the first 'n-n' score pair in the result text, else NULL."""
    pair = F.regexp_substr(strip_overtime(c), F.lit(r"[0-9]+-[0-9]+"))
    a = F.split_part(pair, F.lit("-"), F.lit(1)).try_cast("int")
    b = F.split_part(pair, F.lit("-"), F.lit(2)).try_cast("int")
    return F.try_add(a, b)


def age_years(c) -> Column:
    """Whole years from 'years-days' text: its first two characters as an int."""
    head = F.substring(F.trim(_col(c)), 1, 2)
    return F.when(head.rlike(r"^[0-9]+$"), head.try_cast("int"))


def fix_team_code(c, pairs=LEGACY_TEAM_CODES) -> Column:
    """Trimmed team code with every legacy code substring replaced by the current one."""
    out = F.trim(_col(c))
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def days_since(c, epoch: str = SEASON_EPOCH) -> Column:
    """Whole days from the season epoch to the date; larger is more recent."""
    return F.datediff(_col(c), F.lit(epoch).cast("date"))


def null_safe_sum(*cols) -> Column:
    """Sum of the columns; NULL if any part is NULL."""
    out = _col(cols[0])
    for c in cols[1:]:
        out = F.try_add(out, _col(c))
    return out


def utc_instant(c) -> Column:
    """A UTC wall-clock `timestamp_ntz` as a `timestamp` instant, whatever the session zone."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), _col(c)).cast("timestamp")
