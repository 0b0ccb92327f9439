"""Zone-free arithmetic on wall-clock timestamps (TIMESTAMP_NTZ)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock time as a column; ``lit`` alone makes it an instant, which the session zone then shifts."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def ntz_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock timestamp, whatever the session zone.

    Built from the wall-clock fields: casting to a zoned timestamp (and even
    zoned differences) would shift values inside a daylight-saving gap and
    break their order.
    """
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds with the fraction, decimal(8,6)
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * 86_400_000_000
        + F.hour(ts).cast("bigint") * 3_600_000_000
        + F.minute(ts).cast("bigint") * 60_000_000
        + (seconds * 1_000_000).cast("bigint")
    )


def ntz_as_instant(ts: Column) -> Column:
    """The wall-clock value as the instant it names in UTC, e.g. for a watermark column."""
    return F.timestamp_micros(ntz_micros(ts))
