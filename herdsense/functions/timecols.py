"""Time arithmetic on zoneless (TIMESTAMP_NTZ) reading times.

Readings carry local wall-clock times without a zone.  Spark's
``timestamp_diff``/``timestamp_add`` and ``unix_micros`` consult the session
time zone, which moves results by an hour around daylight-saving changes.
The helpers here only use field extraction and interval arithmetic, so they
give the same answer under every session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_EPOCH = _dt.datetime(1970, 1, 1)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zoneless timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(ts), F.lit(_EPOCH.date())).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)  # decimal(8,6), fraction included
    return (
        days * F.lit(MICROS_PER_DAY)
        + F.hour(ts).cast("long") * F.lit(3_600 * MICROS_PER_SECOND)
        + F.minute(ts).cast("long") * F.lit(60 * MICROS_PER_SECOND)
        + (seconds * F.lit(MICROS_PER_SECOND)).cast("long")
    )


def micros_to_ntz(us: Column | str) -> Column:
    """Zoneless timestamp for a count of microseconds since the epoch."""
    us = F.col(us) if isinstance(us, str) else us
    days = F.floor(us / F.lit(MICROS_PER_DAY)).cast("int")
    rest = F.pmod(us, F.lit(MICROS_PER_DAY))
    secs = (rest.cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(days, F.lit(0), F.lit(0), secs)


def bucket_micros(us: Column, width_us: Column | int) -> Column:
    """Start (in epoch microseconds) of the epoch-aligned bucket holding ``us``."""
    width = F.lit(width_us) if isinstance(width_us, int) else width_us
    return us - F.pmod(us, width)


def parse_ntz(text: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> Column:
    """Parse text into a zoneless timestamp; malformed text fails the job (ANSI)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.to_timestamp_ntz(text, F.lit(fmt))
