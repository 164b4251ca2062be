"""Fixed event-time windows and their archive labels (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_of(size: str | int) -> int:
    """'60 seconds', '5 minutes', '1 hour', '1 day' or a number of seconds."""
    if isinstance(size, int):
        return size
    n, unit = size.split()
    unit = unit.lower().rstrip("s")
    mult = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(n) * mult


def window_start(ts: Column, size: str | int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts``."""
    secs = seconds_of(size)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(secs * 1_000_000)))


def window_end(start: Column, size: str | int) -> Column:
    return start + F.make_dt_interval(secs=F.lit(seconds_of(size)))


def window_label(start: Column, end: Column, prefix: str | Column) -> Column:
    """``prefix-yyyyMMddHHmm-yyyyMMddHHmm.json`` with both bounds formatted in UTC."""
    p = prefix if isinstance(prefix, Column) else F.lit(prefix)
    return F.concat(p, F.lit("-"), F.date_format(start, "yyyyMMddHHmm"), F.lit("-"),
                    F.date_format(end, "yyyyMMddHHmm"), F.lit(".json"))
