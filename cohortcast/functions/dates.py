"""Date rules: window cutoffs and the two ways of counting a client's age.

All timestamps are TIMESTAMP_NTZ, so none of these depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.config import as_date


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_createdate(value: Column | str, fmt: str | None = None) -> Column:
    """Registration time as TIMESTAMP_NTZ from text or a timestamp.

    Under ANSI mode (the default) malformed text fails the job instead of
    silently becoming NULL.
    """
    v = _col(value)
    return F.to_timestamp_ntz(v, F.lit(fmt)) if fmt else F.to_timestamp_ntz(v)


def run_day(as_of: dt.date | str) -> Column:
    """The run date as a DATE literal."""
    return F.lit(as_date(as_of))


def midnight_before(as_of: dt.date | str, days: int) -> Column:
    """Midnight at the start of as_of minus `days`, as a TIMESTAMP_NTZ literal.

    Catalyst folds it to a constant, so comparisons against a bare column reach
    the Parquet or JDBC scan as pushed filters.
    """
    return F.lit(as_date(as_of) - dt.timedelta(days=days)).cast("timestamp_ntz")


def registration_day(ts: Column | str) -> Column:
    """Date part of a registration timestamp."""
    return F.to_date(_col(ts))


def calendar_age(ts: Column | str, as_of: dt.date | str) -> Column:
    """Date boundaries crossed from the registration to as_of; time of day is ignored."""
    return F.datediff(run_day(as_of), registration_day(ts))


def elapsed_age(ts: Column | str, as_of: dt.date | str) -> Column:
    """Whole days from the registration to midnight of as_of, rounded down.

    For a registration at d + t (0 <= t < 1 day) the elapsed time is
    (as_of - d) - t days, whose floor is the calendar age minus one whenever t > 0.
    This is exact for future dates too, unlike a truncating timestamp difference.
    """
    ts = _col(ts)
    past_midnight = ts > registration_day(ts).cast("timestamp_ntz")
    return calendar_age(ts, as_of) - past_midnight.cast("int")


def age_by_rule(ts: Column | str, as_of: dt.date | str, rule: str) -> Column:
    """Age in days by a round's rule: "calendar" or "elapsed"."""
    if rule == "calendar":
        return calendar_age(ts, as_of)
    if rule == "elapsed":
        return elapsed_age(ts, as_of)
    raise ValueError(f"unknown age rule {rule!r}")
