"""Time helpers that do not depend on the session time zone.

Rating refreshes carry instants; their calendar day is the UTC day, computed from epoch
seconds so that a session in another time zone gets the same days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / SECONDS_PER_DAY).cast("int"))


def utc_day_start(ts: str | Column) -> Column:
    """The instant 00:00 UTC of the timestamp's UTC day."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / SECONDS_PER_DAY) * SECONDS_PER_DAY)


def lag_micros(earlier: str, later: str) -> Column:
    """Microseconds from ``earlier`` to ``later``."""
    return F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))


def arrived_late(max_hours: int = 48) -> Column:
    """A refresh that arrived more than ``max_hours`` after it was computed (exactly is on time)."""
    return F.col("updated_at").isNotNull() & (lag_micros("updated_at", "received_at") > max_hours * MICROS_PER_HOUR)
