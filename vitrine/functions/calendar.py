"""Calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_MICROS_PER_DAY = 86_400_000_000
# 1970-01-01 was a Thursday; days since the epoch minus 4 is 0 on a Monday.
_MONDAY_OFFSET = 4


def utc_day(ts: Column) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC date."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_week_monday(ts: Column) -> Column:
    """The Monday (UTC) that starts the week of ``ts``, as a date."""
    day = utc_day(ts)
    return F.date_from_unix_date(day - F.pmod(day - F.lit(_MONDAY_OFFSET), F.lit(7)))
