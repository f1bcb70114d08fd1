"""Time-zone-free arithmetic on the wall-clock (TIMESTAMP_NTZ) times of the churn tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(text: str) -> Column:
    """A TIMESTAMP_NTZ literal such as '2025-07-01 00:00:00'."""
    return F.to_timestamp_ntz(F.lit(text))


def epoch_micros(col: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock time, with no time-zone shift."""
    return F.timestamp_diff("MICROSECOND", ntz_literal("1970-01-01 00:00:00"), col)


def micros_between(start: Column, end: Column) -> Column:
    """end - start in microseconds."""
    return F.timestamp_diff("MICROSECOND", start, end)


# Bands of lateness and the seconds that each ends before; the last one is open.
_LATENESS = {"early": 0, "under_1_minute": 60, "under_1_hour": 3600, "under_1_day": 86400, "under_7_days": 7 * 86400}


def lateness_band(late: Column) -> Column:
    """The band of a lateness in microseconds."""
    return F.coalesce(*[F.when(late < seconds * 1_000_000, F.lit(name)) for name, seconds in _LATENESS.items()],
                      F.lit("over_7_days"))
