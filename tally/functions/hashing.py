"""Reproducible pseudo-random ranks that do not depend on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_rank(key: Column | str, seed: int = 42) -> Column:
    """First 15 hex digits of ``md5('<seed>:<key>')`` read as a non-negative ``long``.

    Same value on every run, executor and retry, and reproducible outside Spark.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def seeded_rank_key(trade_id: Column | str, seed: int = 42) -> Column:
    """Total order ``(seeded_rank, trade_id)`` packed into one ``decimal(38,0)``.

    The rank takes 60 bits and the id is shifted into ``[0, 2^64)``, so the key fits in 124
    bits.  A single fixed-width key lets ``min_by`` stay in a hash aggregate instead of the
    sort aggregate a struct key would force.
    """
    t = F.col(trade_id) if isinstance(trade_id, str) else trade_id
    rank = seeded_rank(t, seed).cast("decimal(38,0)")
    shifted = t.cast("decimal(38,0)") + F.lit(str(2**63)).cast("decimal(38,0)")
    return (rank * F.lit(str(2**64)).cast("decimal(38,0)") + shifted).cast("decimal(38,0)")
