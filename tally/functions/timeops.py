"""Time bucketing and trade-side labelling on epoch-millisecond columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bar widths accepted by the candle and VWAP-bar builders, in milliseconds.
INTERVAL_MS = {
    "250ms": 250,
    "500ms": 500,
    "1s": 1_000,
    "1m": 60_000,
    "1h": 3_600_000,
    "1d": 86_400_000,
}

_UNIT_PER_MS = {"ms": 1, "us": 1_000, "ns": 1_000_000}

MS_PER_DAY = 86_400_000


def interval_ms(interval: str | int, time_unit: str = "ms") -> int:
    """Resolve an interval label (``"1m"``) or a width to a width in ``time_unit`` ticks."""
    if time_unit not in _UNIT_PER_MS:
        raise ValueError(f"time_unit must be one of {sorted(_UNIT_PER_MS)}, got {time_unit!r}")
    if isinstance(interval, int):
        width_ms = interval
    elif interval in INTERVAL_MS:
        width_ms = INTERVAL_MS[interval]
    else:
        raise ValueError(f"unknown interval {interval!r}; expected one of {sorted(INTERVAL_MS)}")
    if width_ms <= 0:
        raise ValueError("interval must be positive")
    return width_ms * _UNIT_PER_MS[time_unit]


def time_bucket(ts: Column | str, width: int) -> Column:
    """Start of the epoch-aligned half-open bucket ``[start, start + width)`` holding ``ts``.

    ``pmod`` keeps the remainder non-negative, so negative times floor correctly too.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts - F.pmod(ts, F.lit(width).cast("long"))


def trade_side(is_buyer_maker: Column | str) -> Column:
    """``'sell'`` when the buyer was the maker (the taker sold), otherwise ``'buy'`` (null too)."""
    c = F.col(is_buyer_maker) if isinstance(is_buyer_maker, str) else is_buyer_maker
    return F.when(c, F.lit("sell")).otherwise(F.lit("buy"))


def utc_day(ts_ms: Column | str) -> Column:
    """UTC calendar day of an epoch-millisecond time, independent of the session time zone."""
    c = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.date_from_unix_date(F.floor(c / F.lit(MS_PER_DAY)).cast("int"))
