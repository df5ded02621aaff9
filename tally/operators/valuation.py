"""Trades valued in one common asset at the rate of their moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.timeops import utc_day
from tally.operators.scan import DEFAULT_WIDTH, running_max
from tally.operators.trades import dedup_trades
from tally.plans.sizing import bounded_broadcast
from tally.plans.storage import cut_lineage, stored_copy


def rate_pairs(pairs: DataFrame, target: str) -> DataFrame:
    """Which pair prices the trades of each pair: ``symbol, quote_asset, rate_pair, inverse``.

    The pair named quote asset then ``target`` gives the rate; without it, the pair named the other
    way round gives its inverse.  ``rate_pair`` is null if neither exists or ``target`` is the quote asset.
    """
    listed = pairs.select(F.upper("symbol").alias("symbol"), "quote_asset").distinct()
    known = listed.select(F.col("symbol").alias("rate_pair")).distinct()
    quotes = listed.where(F.col("quote_asset") != target).select("quote_asset").distinct()
    names = [F.concat("quote_asset", F.lit(target)), F.concat(F.lit(target), "quote_asset")]
    options = F.array(*[F.struct(F.lit(bool(i)).alias("inverse"), name.alias("rate_pair")) for i, name in enumerate(names)])
    routes = quotes.select("quote_asset", F.inline(options)).join(known, "rate_pair", "left_semi")
    chosen = routes.groupBy("quote_asset").agg(F.min(F.struct("inverse", "rate_pair")).alias("route"))
    return listed.join(chosen, "quote_asset", "left").select("symbol", "quote_asset", "route.rate_pair", "route.inverse")


def daily_turnover(trades: DataFrame, pairs: DataFrame, target: str, *, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Per pair and UTC day, trades and their worth in ``target``: ``symbol, day, num_trades, num_unpriced, turnover``.

    A trade is worth price x quantity x the latest positive price of its rate pair (:func:`rate_pairs`)
    at or before its time.  Trades without such a rate are counted in ``num_unpriced``; ``turnover``
    is null when a day has no other.  Trades of pairs missing from ``pairs`` are left out.

    Trades of one pair and millisecond are summed first.  Each sum then meets its rate in a prefix
    scan over both, cut into chunks of time, so no busy pair or common quote asset is sorted in one task.
    """
    routes = cut_lineage(rate_pairs(pairs, target))
    used = routes.select(F.col("rate_pair").alias("symbol"), F.lit(True).alias("gives_rates")).where("symbol is not null")
    routes = bounded_broadcast(routes.join(used.distinct(), "symbol", "left"))
    positive = F.col("price") > 0
    moments = (
        dedup_trades(trades, ["symbol", "trade_id", "price", "quantity", "timestamp"])
        .groupBy("symbol", "timestamp")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("price") * F.col("quantity")).alias("amount"),
            F.max_by(F.when(positive, F.col("price")), F.when(positive, F.col("trade_id"))).alias("rate"),
        )
        .join(routes, "symbol")
    )
    # A rate takes its place just before the trades of the same millisecond that it prices.
    sides = F.array(
        F.struct(F.col("rate_pair").alias("via"), (2 * F.col("timestamp") + 1).alias("at"), F.lit(None).cast("double").alias("quote")),
        F.struct(F.col("symbol").alias("via"), (2 * F.col("timestamp")).alias("at"), F.col("rate").alias("quote")),
    )
    moments = stored_copy(moments.withColumn("side", F.explode(F.slice(sides, 1, F.when(F.col("gives_rates"), 2).otherwise(1)))), "rates")
    moments = moments.select("*", "side.*").drop("side")
    is_trade = F.col("at") % 2 == 1
    scanned = running_max(
        moments.where(F.col("via").isNotNull()),
        ["via"],
        "at",
        F.when(F.col("quote").isNotNull(), F.struct("at", "quote")),
        "latest",
        width=width,
        adaptive=True,
    ).where(is_trade)
    rate = F.when(F.col("inverse"), 1 / F.col("latest.quote")).otherwise(F.col("latest.quote"))
    without = moments.where(F.col("via").isNull())
    priced = scanned.select("symbol", "timestamp", "n", "amount", rate.alias("rate")).unionByName(
        without.select("symbol", "timestamp", "n", "amount", F.when(F.col("quote_asset") == target, 1.0).alias("rate"))
    )
    return priced.groupBy("symbol", utc_day("timestamp").alias("day")).agg(
        F.sum("n").alias("num_trades"),
        F.sum(F.when(F.col("rate").isNull(), F.col("n")).otherwise(0)).alias("num_unpriced"),
        F.sum(F.col("amount") * F.col("rate")).alias("turnover"),
    )
