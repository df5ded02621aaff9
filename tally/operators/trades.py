"""Trade table hygiene and daily reports.

``spot_trades`` rows may repeat (exact copies of one ``(symbol, trade_id)``) and some symbols are
stored in lower case.  :func:`canonical_trades` upper-cases the symbol and :func:`dedup_trades`
keeps one row per trade; every report here starts from those.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.timeops import time_bucket, trade_side, utc_day
from tally.operators.scan import DEFAULT_WIDTH, running_max
from tally.plans.sizing import bounded_broadcast

TRADE_COLUMNS = [
    "symbol",
    "trade_date",
    "trade_id",
    "price",
    "quantity",
    "quote_qty",
    "timestamp",
    "is_buyer_maker",
    "is_best_match",
]


def canonical_trades(trades: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Upper-case ``symbol`` and keep ``columns`` (all trade columns by default)."""
    cols = list(columns) if columns is not None else [c for c in TRADE_COLUMNS if c in trades.columns]
    return trades.select(*[F.upper("symbol").alias("symbol") if c == "symbol" else F.col(c) for c in cols])


def dedup_trades(trades: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``(upper(symbol), trade_id)``; copies are identical, so any one is kept.

    Plans as a hash aggregate on ``(symbol, trade_id)`` with a partial step; the shuffle key
    includes the trade id, so a hot pair spreads over all partitions.
    """
    return canonical_trades(trades, columns).dropDuplicates(["symbol", "trade_id"])


def tag_buckets(trades: DataFrame, width_ms: int = 60_000) -> DataFrame:
    """``symbol, trade_id, timestamp, open_time`` for every distinct trade."""
    return dedup_trades(trades, ["symbol", "trade_id", "timestamp"]).withColumn(
        "open_time", time_bucket("timestamp", width_ms)
    )


def tag_sides(trades: DataFrame) -> DataFrame:
    """``symbol, trade_id, side`` for every distinct trade."""
    return dedup_trades(trades, ["symbol", "trade_id", "is_buyer_maker"]).select(
        "symbol", "trade_id", trade_side("is_buyer_maker").alias("side")
    )


def daily_summary(trades: DataFrame) -> DataFrame:
    """Per pair and UTC day of the trade time: OHLC, count, volume, quote volume and VWAP."""
    deduped = dedup_trades(
        trades, ["symbol", "trade_id", "price", "quantity", "quote_qty", "timestamp"]
    )
    return (
        deduped.withColumn("day", utc_day("timestamp"))
        .groupBy("symbol", "day")
        .agg(
            F.min_by("price", "trade_id").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", "trade_id").alias("close"),
            F.count(F.lit(1)).alias("num_trades"),
            F.sum("quantity").alias("volume"),
            F.sum("quote_qty").alias("quote_volume"),
            F.sum(F.col("price") * F.col("quantity")).alias("_notional"),
        )
        .select(
            "symbol",
            "day",
            "open",
            "high",
            "low",
            "close",
            "num_trades",
            "volume",
            "quote_volume",
            F.try_divide(F.col("_notional"), F.col("volume")).alias("vwap"),
        )
    )


def buy_sell_imbalance(trades: DataFrame, width_ms: int = 60_000) -> DataFrame:
    """Per pair and bucket: taker buy and sell quantity and ``(buy - sell) / (buy + sell)``."""
    deduped = dedup_trades(trades, ["symbol", "trade_id", "quantity", "timestamp", "is_buyer_maker"])
    sell = F.coalesce(F.col("is_buyer_maker"), F.lit(False))
    grouped = (
        deduped.withColumn("open_time", time_bucket("timestamp", width_ms))
        .groupBy("symbol", "open_time")
        .agg(
            F.sum(F.when(~sell, F.col("quantity")).otherwise(F.lit(0.0))).alias("buy_quantity"),
            F.sum(F.when(sell, F.col("quantity")).otherwise(F.lit(0.0))).alias("sell_quantity"),
        )
    )
    return grouped.withColumn(
        "imbalance",
        F.try_divide(
            F.col("buy_quantity") - F.col("sell_quantity"),
            F.col("buy_quantity") + F.col("sell_quantity"),
        ),
    )


def quote_volume_by_asset(trades: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per quote asset and UTC day: trades, distinct pairs and ``Σ price·quantity``.

    Trades of symbols missing from ``pairs`` are left out.  The pair table is broadcast after a
    size check; the daily aggregate is computed per symbol first, so the join sees one row per
    (symbol, day) instead of one per trade.
    """
    deduped = dedup_trades(trades, ["symbol", "trade_id", "price", "quantity", "timestamp"])
    per_symbol = (
        deduped.withColumn("day", utc_day("timestamp"))
        .groupBy("symbol", "day")
        .agg(
            F.count(F.lit(1)).alias("num_trades"),
            F.sum(F.col("price") * F.col("quantity")).alias("quote_volume"),
        )
    )
    quote = bounded_broadcast(pairs.select(F.upper("symbol").alias("symbol"), "quote_asset").distinct())
    return (
        per_symbol.join(quote, "symbol")
        .groupBy("quote_asset", "day")
        .agg(
            F.sum("num_trades").alias("num_trades"),
            F.count(F.lit(1)).alias("num_pairs"),
            F.sum("quote_volume").alias("quote_volume"),
        )
    )


def out_of_order_trades(trades: DataFrame, *, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Late trades: time earlier than the latest time among smaller ids of the same pair.

    Returns ``symbol, trade_id, timestamp, lag_ms, crosses_day``, one row per late trade.  The
    running maximum is a chunked prefix scan over trade ids with chunk widths fitted to each
    pair's id density (:mod:`tally.operators.scan`), so a hot pair is not sorted in one task.

    The scan runs on the stored rows, without deduplicating first: copies of a trade share its id
    and time, and adding a trade's own time to its running maximum can neither make
    ``timestamp < prior_max`` true nor change ``prior_max`` when it is.  Only the late rows, a
    small set, are deduplicated, which saves a shuffle of the whole table.
    """
    rows = canonical_trades(trades, ["symbol", "trade_id", "timestamp", "trade_date"])
    scanned = running_max(
        rows,
        ["symbol"],
        "trade_id",
        F.col("timestamp"),
        "prior_max",
        inclusive=False,
        width=width,
        adaptive=True,
    )
    late = scanned.filter(F.col("timestamp") < F.col("prior_max")).select(
        "symbol",
        "trade_id",
        "timestamp",
        (F.col("prior_max") - F.col("timestamp")).alias("lag_ms"),
        (utc_day("timestamp") != F.col("trade_date")).alias("crosses_day"),
    )
    return late.dropDuplicates(["symbol", "trade_id"])


def missing_days(
    trades: DataFrame, pairs: DataFrame, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Calendar entries (every pair x every day in ``[start, end]``) with no stored trades.

    The calendar is generated per pair with ``sequence`` (no cross join); present days are the
    distinct ``(symbol, trade_date)`` of trades in range, found with a partial aggregate.
    """
    start_c = F.to_date(F.lit(str(start)))
    end_c = F.to_date(F.lit(str(end)))
    calendar = pairs.select(
        F.upper("symbol").alias("symbol"),
        F.explode(F.sequence(start_c, end_c)).alias("day"),
    ).distinct()
    present = (
        trades.filter((F.col("trade_date") >= start_c) & (F.col("trade_date") <= end_c))
        .select(F.upper("symbol").alias("symbol"), F.col("trade_date").alias("day"))
        .distinct()
    )
    return calendar.join(present, ["symbol", "day"], "left_anti")


def validate_trades(trades: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every distinct trade with a ``reasons`` array of failed checks (empty when clean).

    Checks: ``unknown_symbol`` (not in ``pairs``), ``bad_price`` (price <= 0), ``zero_quantity``
    (quantity <= 0), ``null_quote`` (quote_qty null), ``null_side`` (is_buyer_maker null) and
    ``day_mismatch`` (UTC day of the time differs from trade_date).
    """
    deduped = dedup_trades(trades)
    known = bounded_broadcast(
        pairs.select(F.upper("symbol").alias("symbol")).distinct().withColumn("_known", F.lit(True))
    )
    flagged = deduped.join(known, "symbol", "left")
    checks = [
        ("unknown_symbol", F.col("_known").isNull()),
        ("bad_price", F.col("price") <= 0),
        ("zero_quantity", F.col("quantity") <= 0),
        ("null_quote", F.col("quote_qty").isNull()),
        ("null_side", F.col("is_buyer_maker").isNull()),
        ("day_mismatch", utc_day("timestamp") != F.col("trade_date")),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]), lambda r: r.isNotNull()
    )
    return flagged.withColumn("reasons", reasons).drop("_known")


def price_quantiles(
    trades: DataFrame, *, quantiles: Sequence[float] = (0.5, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per pair and UTC day: ``num_trades`` and approximate price quantiles ``p50, p99, ...``.

    ``percentile_approx`` keeps a mergeable summary per group (rank error at most
    ``n / accuracy``), so a hot pair-day is summarised map-side rather than collected.
    """
    deduped = dedup_trades(trades, ["symbol", "trade_id", "price", "timestamp"])
    grouped = (
        deduped.withColumn("day", utc_day("timestamp"))
        .groupBy("symbol", "day")
        .agg(
            F.count(F.lit(1)).alias("num_trades"),
            F.percentile_approx("price", list(quantiles), accuracy).alias("_q"),
        )
    )
    names = [f"p{round(q * 100):d}" for q in quantiles]
    return grouped.select(
        "symbol",
        "day",
        "num_trades",
        *[F.col("_q").getItem(i).alias(n) for i, n in enumerate(names)],
    )


def trading_gaps(trades: DataFrame, *, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Per pair and UTC day, the longest stretch between consecutive distinct trade times.

    Returns ``symbol, day, num_times, max_gap_ms, gap_start, gap_end`` where a gap belongs to the
    day of its end.  The previous distinct time of each trade time comes from the chunked
    prefix scan (not a per-pair window), so a hot pair is still spread over many tasks.
    """
    times = canonical_trades(trades, ["symbol", "timestamp"]).distinct()
    scanned = running_max(
        times,
        ["symbol"],
        "timestamp",
        F.col("timestamp"),
        "previous",
        inclusive=False,
        width=width,
        adaptive=True,
        density=canonical_trades(trades, ["symbol", "timestamp"]),
    )
    gaps = scanned.withColumn("gap", F.col("timestamp") - F.col("previous")).withColumn(
        "day", utc_day("timestamp")
    )
    # Longest gap first, the earliest of equally long ones; a pair's first time has no gap.  The
    # order is packed into one decimal(38,0) (gap above 64 bits, 2^63 - 1 - time below) so the
    # aggregate stays hash-based; gaps up to 2^62 ms fit.
    packed = F.col("gap").cast("decimal(38,0)") * F.lit(str(2**64)).cast("decimal(38,0)") + (
        F.lit(str(2**63 - 1)).cast("decimal(38,0)") - F.col("timestamp").cast("decimal(38,0)")
    )
    order = F.when(F.col("gap").isNotNull(), packed.cast("decimal(38,0)"))
    return gaps.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("num_times"),
        F.max("gap").alias("max_gap_ms"),
        F.max_by(F.col("previous"), order).alias("gap_start"),
        F.max_by(F.col("timestamp"), order).alias("gap_end"),
    )
