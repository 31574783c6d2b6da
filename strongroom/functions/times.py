"""Date and time arithmetic on ``timestamp_ntz`` columns.

Several Spark datetime functions convert these timestamps through the session time zone, which shifts
values that fall in a daylight-saving gap. The functions here are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, hour, lit, make_dt_interval, weekday


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def date_of(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(timestamp_col).cast("date")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return date_of(timestamp_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp_col)
    )


def week_end_date(timestamp_col: str) -> Column:
    """Return the last date of the timestamp's Monday-to-Sunday week."""
    return date_add(date_of(timestamp_col), 6 - weekday(date_of(timestamp_col)))


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the microseconds from ``start_col`` to ``end_col``, negative if ``end_col`` is earlier."""
    return ((col(end_col) - col(start_col)).cast("decimal(18,6)") * 1_000_000).cast(
        "long"
    )


def is_late(
    event_time_col: str, arrival_time_col: str, allowed_lateness: timedelta
) -> Column:
    """Return true where a change arrived more than ``allowed_lateness`` after its event time."""
    return col(arrival_time_col) - col(event_time_col) > lit(allowed_lateness)
