"""OHLCV candles and per-side VWAP bars from trades.

Input: trades with at least ``symbol, trade_id, price, quantity, timestamp`` (plus
``quote_qty, is_buyer_maker`` for VWAP bars), already one row per trade (see
:func:`tally.operators.trades.dedup_trades`).  Times are integers in ``time_unit`` ticks.

Each builder is one ``groupBy`` on ``(by..., open_time[, side])`` whose aggregates all have
fixed-width buffers, so Spark plans a hash aggregate with a map-side partial step: a hot pair's
bucket is reduced to one row per map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.hashing import seeded_rank_key
from tally.functions.timeops import interval_ms, time_bucket, trade_side

CANDLE_COLUMNS = ["open", "high", "low", "close", "random", "volume", "num_trades"]
BAR_COLUMNS = ["vwap_price", "total_quantity", "total_quote_qty", "num_trades"]


def _order_key(order_by: str | Sequence[str]) -> Column:
    """A single orderable column for "first" and "last" trade in a bucket."""
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    if len(cols) == 1:
        return F.col(cols[0])
    # A struct key is exact for any number of columns, at the cost of a sort aggregate.
    return F.struct(*[F.col(c) for c in cols])


def random_pick(value: Column | str, trade_id: Column | str = "trade_id", seed: int = 42) -> Column:
    """Aggregate: ``value`` of the row with the smallest seeded rank of ``trade_id``.

    Ties in the 60-bit rank go to the smaller id.  Independent of row order and partitioning.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.min_by(v, seeded_rank_key(trade_id, seed))


def candles(
    trades: DataFrame,
    interval: str | int = "1m",
    *,
    by: Sequence[str] = ("symbol",),
    order_by: str | Sequence[str] = "trade_id",
    seed: int = 42,
    time_unit: str = "ms",
    with_random_id: bool = False,
) -> DataFrame:
    """OHLCV candles, one row per non-empty bucket.

    Returns ``by..., open_time, open, high, low, close, random, volume, num_trades``.  Open and
    close are the prices of the first and last trade by ``order_by`` (trade id by default, so
    late trades keep their place in id order); ``random`` is one reproducible pseudo-random
    trade price of the bucket.  ``with_random_id`` adds ``random_trade_id``.
    """
    width = interval_ms(interval, time_unit)
    key = _order_key(order_by)
    bucketed = trades.withColumn("open_time", time_bucket("timestamp", width))
    aggs = [
        F.min_by("price", key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", key).alias("close"),
        random_pick("price", "trade_id", seed).alias("random"),
        F.sum("quantity").alias("volume"),
        F.count(F.lit(1)).alias("num_trades"),
    ]
    if with_random_id:
        aggs.append(random_pick("trade_id", "trade_id", seed).alias("random_trade_id"))
    return bucketed.groupBy(*by, "open_time").agg(*aggs)


def random_prices(
    trades: DataFrame,
    interval: str | int = "1s",
    *,
    by: Sequence[str] = ("symbol",),
    seed: int = 42,
    time_unit: str = "ms",
) -> DataFrame:
    """One pseudo-random trade per bucket: ``by..., open_time, random_trade_id, random``."""
    width = interval_ms(interval, time_unit)
    return (
        trades.withColumn("open_time", time_bucket("timestamp", width))
        .groupBy(*by, "open_time")
        .agg(
            random_pick("trade_id", "trade_id", seed).alias("random_trade_id"),
            random_pick("price", "trade_id", seed).alias("random"),
        )
    )


def discrete_trades(
    trades: DataFrame,
    interval: str | int = "1h",
    *,
    by: Sequence[str] = ("symbol",),
    time_unit: str = "ms",
) -> DataFrame:
    """Per-side VWAP bars, one row per non-empty ``(by..., open_time, side)``.

    ``vwap_price = Σ(price·quantity) / Σ quantity`` (null when the quantity sum is 0; quote_qty is
    not used), ``total_quantity``, ``total_quote_qty`` (nulls skipped, null if all null) and
    ``num_trades``.  ``side`` is ``sell`` when the buyer was the maker, else ``buy``.
    """
    width = interval_ms(interval, time_unit)
    bucketed = trades.withColumn("open_time", time_bucket("timestamp", width)).withColumn(
        "side", trade_side("is_buyer_maker")
    )
    return (
        bucketed.groupBy(*by, "open_time", "side")
        .agg(
            F.sum(F.col("price") * F.col("quantity")).alias("_notional"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("quote_qty").alias("total_quote_qty"),
            F.count(F.lit(1)).alias("num_trades"),
        )
        .select(
            *by,
            "open_time",
            "side",
            F.try_divide(F.col("_notional"), F.col("total_quantity")).alias("vwap_price"),
            "total_quantity",
            "total_quote_qty",
            "num_trades",
        )
    )


def order_bars(bars: DataFrame, *, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Sort bars by ``by..., open_time`` (and ``side``, so ``buy`` precedes ``sell``).

    A range-partitioned global sort: partitions hold consecutive key ranges and each is sorted.
    """
    keys = [*by, "open_time"] + (["side"] if "side" in bars.columns else [])
    return bars.orderBy(*keys)
