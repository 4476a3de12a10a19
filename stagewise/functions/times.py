"""Arithmetic on zone-less timestamps that no session time zone affects.

Spark's ``date_trunc`` and ``timestamp_diff`` read a zone-less timestamp as
local time of the session, so hours and differences shift where that zone
changes its clocks.  These expressions work on the timestamp's own fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp."""
    hours = F.unix_date(ts.cast("date")).cast("bigint") * 24 + F.hour(ts)
    seconds = (hours * 60 + F.minute(ts)) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``."""
    return epoch_micros(end) - epoch_micros(start)


def start_of_hour(ts: Column) -> Column:
    """The timestamp with minutes and seconds set to zero."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), zero, zero)
