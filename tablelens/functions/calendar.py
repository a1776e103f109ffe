"""Calendar expressions for readings stored as separate year, month, day and hour parts.

Timestamps are zone-free (``timestamp_ntz``): readings are local clock times, and a
daylight-saving shift of the session zone must never move one. Invalid parts (day 30
in February, hour 24, month 13, NULL) give NULL instead of failing the job, also with
ANSI mode on, because the ``try_`` constructors never raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meteorological seasons by calendar month; every other month value is Fall.
WINTER_MONTHS = (12, 1, 2)
SPRING_MONTHS = (3, 4, 5)
SUMMER_MONTHS = (6, 7, 8)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_label(month: Column | str) -> Column:
    """Winter for Dec-Feb, Spring for Mar-May, Summer for Jun-Aug, Fall otherwise.

    Fall is the catch-all: NULL and impossible months (13) land there, as in the
    source report.
    """
    m = _col(month)
    return (
        F.when(m.isin(*WINTER_MONTHS), F.lit("Winter"))
        .when(m.isin(*SPRING_MONTHS), F.lit("Spring"))
        .when(m.isin(*SUMMER_MONTHS), F.lit("Summer"))
        .otherwise(F.lit("Fall"))
    )


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The calendar date, or NULL when a part is NULL or the date does not exist."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(_col(year), _col(month), _col(day), zero, zero, zero).cast("date")


def timestamp_from_parts(
    year: Column | str, month: Column | str, day: Column | str, hour: Column | str
) -> Column:
    """The on-the-hour ``timestamp_ntz``, or NULL when any part is invalid."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(_col(year), _col(month), _col(day), _col(hour), zero, zero)


def hour_index(date: Column, hour: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00 as BIGINT; zone-free arithmetic."""
    return F.datediff(date, F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + _col(hour).cast("bigint")


def invalid_time_reason(
    year: Column | str, month: Column | str, day: Column | str, hour: Column | str
) -> Column:
    """First reason a reading time is invalid, or NULL when it is valid.

    Checked in order: ``null_part``, ``bad_month``, ``bad_day``, ``bad_hour``.
    """
    y, m, d, h = _col(year), _col(month), _col(day), _col(hour)
    return (
        F.when(y.isNull() | m.isNull() | d.isNull() | h.isNull(), F.lit("null_part"))
        .when(~m.between(1, 12), F.lit("bad_month"))
        .when(date_from_parts(y, m, d).isNull(), F.lit("bad_day"))
        .when(~h.between(0, 23), F.lit("bad_hour"))
    )


def constant_columns(label: str, at=None) -> list[Column]:
    """A literal ``label`` column and the query's timestamp (``at`` when given)."""
    ts = F.current_timestamp() if at is None else F.lit(at)
    return [F.lit(label).alias("label"), ts.alias("at")]
