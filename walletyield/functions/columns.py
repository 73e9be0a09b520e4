"""Column expressions: parsing of the feed's date text and rate arithmetic.

All are Spark built-ins, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The event date is the first 10 characters, exactly yyyy-MM-dd; the event
# time is the first 19 characters, exactly yyyy-MM-ddTHH:mm:ss.  The shape is
# checked by pattern and the calendar by a cast, which is cheaper per row
# than a formatter parse.
_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
_EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(c: str | Column = "transaction_date") -> Column:
    """Calendar date written in the first 10 characters of the timestamp text.

    Any time, fraction or zone suffix is ignored, so the day is the one the
    wallet saw locally.  Text that is not a valid ``yyyy-MM-dd`` date (``bad``,
    ``2024-02-30``, ``2024/03/05 ...``) gives NULL instead of an error.
    """
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(_DATE_PATTERN), head.try_cast("date"))


def event_time(c: str | Column = "transaction_date") -> Column:
    """Zone-less event time from the first 19 characters (``yyyy-MM-ddTHH:mm:ss``).

    Fractions and zone suffixes after the seconds are ignored; anything that is
    not a valid date-time in that shape gives NULL.
    """
    head = F.substring(_col(c), 1, 19)
    return F.when(head.rlike(_EVENT_TIME_PATTERN), head.try_cast("timestamp_ntz"))


def rate_date(c: str | Column = "cdi_date") -> Column:
    """The rate feed's date text as a date; invalid dates such as 2024-04-31 give NULL."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def compound_daily_rate(annual_pct: str | Column = "cdi_rate_annual", day_basis: int = 252) -> Column:
    """Daily fraction that compounds to the annual percentage over ``day_basis`` days.

    ``(1 + annual/100)^(1/day_basis) - 1``; NULL in, NULL out; 0 gives 0.
    """
    return F.pow(F.lit(1.0) + _col(annual_pct) / F.lit(100.0), F.lit(1.0) / F.lit(float(day_basis))) - F.lit(1.0)


def movement_type(c: str | Column = "transaction_type") -> Column:
    """Movement type with surrounding blanks and case removed (``'Transfer '`` -> ``transfer``)."""
    return F.lower(F.trim(_col(c)))


def month_start(c: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def null_safe_match(left: str, right: str, keys: list[str]) -> Column:
    """Join condition of two aliased tables: every key equal, NULL matching NULL."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])
