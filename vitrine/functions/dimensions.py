"""Size-checked broadcasting of dimension tables.

A dimension is broadcast only after counting at most ``max_rows + 1`` of its
rows; a larger one falls back to a shuffled join so a growing table can never
exhaust executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

DEFAULT_MAX_ROWS = 100_000


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(dim)`` if it holds at most ``max_rows`` rows, else ``dim`` unchanged."""
    rows = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if rows <= max_rows else dim
