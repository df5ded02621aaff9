"""Size checks that gate broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast without a shuffle.  Lexicons and small dimension
# tables stay far below it; anything larger falls back to a shuffled join.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, otherwise ``df`` unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap for large inputs.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
