"""Seeded, engine-independent hashing for repeatable draws and splits.

h(parts) = the first 8 hex digits of MD5 of the parts joined by '-', read as an
unsigned 32-bit integer. The same text gives the same h in any engine, so a
draw is repeatable across runs, clusters and SQL engines.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

HASH_RANGE = 2 ** 32


def seeded_hash(*parts: Column | str | int) -> Column:
    """Unsigned 32-bit hash of the '-'-joined text of ``parts`` (columns or literals)."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    text = F.concat_ws("-", *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def unit_interval(h: Column) -> Column:
    """Map a 32-bit hash to the open interval (0, 1): (h + 0.5) / 2^32."""
    return (h.cast("double") + F.lit(0.5)) / F.lit(float(HASH_RANGE))
