"""Day parsing for tracker date text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(text: Column | str) -> Column:
    """The day of a tracker date text, as a date.

    Trackers write ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or
    ``yyyy-MM-ddTHH:mm:ss.SSSSSS``; only the first ten characters name the
    day.  A null text gives a null day.  Any other text fails the job with
    the offending value in the message, whatever the ANSI setting, because a
    silently dropped day would publish a wrong ranking.
    """
    c = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    failure = F.raise_error(F.concat(F.lit("date text is not a date: '"), c, F.lit("'")))
    return F.when(c.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(parsed, failure.cast("date")))


def as_date(value: str | dt.date) -> dt.date:
    """Accept a ``yyyy-MM-dd`` string or a date; return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
