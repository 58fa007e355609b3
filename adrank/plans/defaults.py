"""Run parameters the ready-made jobs use unless told otherwise.

They describe the shipped May 2024 log window: the daily run of
16 May 2024 (data day 15 May), lookups and statistics as of 1 May 2024 (the
day after the published history ends) and a backfill of the whole month.
"""

import datetime as dt

RUN_DATE = dt.date(2024, 5, 16)
STAGE_DAY = dt.date(2024, 5, 15)
SNAPSHOT_DAYS = (dt.date(2024, 5, 14), dt.date(2024, 5, 15))
AS_OF = dt.date(2024, 5, 1)
SERVE_DATE = dt.date(2024, 5, 2)  # publishes the day after the stored history ends
RANGE_FIRST = dt.date(2024, 5, 1)
RANGE_LAST = dt.date(2024, 5, 31)
FORECAST_FROM = dt.date(2024, 5, 24)  # the last day a forecast learns from
LOOKBACK_DAYS = 7
TOP_K = 20
TOP_N = 20


def data_day(run_date: dt.date) -> dt.date:
    """The day a run ranks: the day before its run date."""
    return run_date - dt.timedelta(days=1)
