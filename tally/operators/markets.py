"""How pairs move: correlations between their returns, and periods of steady volume."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.timeops import time_bucket
from tally.operators.trades import dedup_trades
from tally.plans.storage import cut_lineage

HOUR_MS = 3_600_000


def hourly_returns(trades: DataFrame) -> DataFrame:
    """Log return of each pair in each hour: ``symbol, hour, change``.

    An hour's price is that of its largest trade id; hours without trades keep the one before, up to
    the table's last hour.  Returns that need a missing or non-positive price are left out.
    """
    distinct = dedup_trades(trades, ["symbol", "trade_id", "price", "timestamp"])
    prices = distinct.groupBy("symbol", time_bucket("timestamp", HOUR_MS).alias("hour")).agg(F.max_by("price", "trade_id").alias("price"))
    prices = cut_lineage(prices)
    order = Window.partitionBy("symbol").orderBy("hour")
    end = prices.agg(F.max("hour") + HOUR_MS).scalar()
    steps = prices.select(
        "symbol",
        "hour",
        "price",
        F.lag("price").over(order).alias("before"),
        F.coalesce(F.lead("hour").over(order), end).alias("until"),
    )
    hours = F.explode(F.sequence("hour", F.col("until") - HOUR_MS, F.lit(HOUR_MS).cast("long")))
    filled = steps.select("symbol", "price", "before", F.col("hour").alias("traded"), hours.alias("hour"))
    moved = F.when(F.col("hour") > F.col("traded"), 0.0).when(F.col("before") > 0, F.log(F.col("price") / F.col("before")))
    return filled.where("price > 0").select("symbol", "hour", moved.alias("change")).where("change is not null")


def return_correlation(trades: DataFrame) -> DataFrame:
    """Pearson correlation of hourly returns of every two pairs: ``symbol_a, symbol_b, n_hours, correlation``.

    Over the hours in which both have a return, at least two; null when one's returns are all equal.
    Trades are first reduced to a price per hour.  The pairs of an hour are summed up where they arise,
    so a task sends one row per two pairs, however many hours it has.
    """
    each = F.struct("symbol", "change")
    hours = hourly_returns(trades).groupBy("hour").agg(F.array_sort(F.collect_list(each)).alias("all"))
    firsts = hours.select("all", F.posexplode("all").alias("at", "a"))
    both = firsts.select("a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("b"))
    both = both.select(F.col("a.symbol").alias("symbol_a"), F.col("b.symbol").alias("symbol_b"), F.col("a.change").alias("x"), F.col("b.change").alias("y"))
    found = both.groupBy("symbol_a", "symbol_b").agg(
        F.count("*").alias("n_hours"),
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("r"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varied"),
    )
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "r"))
    return found.where("n_hours >= 2").select("symbol_a", "symbol_b", "n_hours", F.when(F.col("varied"), bounded).alias("correlation"))


# Costs closer than this are equal; then fewer periods win, then earlier starts.
SAME_COST = 1e-9


def steady_periods(y: np.ndarray, penalty: float) -> list[int]:
    """Starts of the periods that minimise squared deviations from each period's mean, plus ``penalty`` each.

    Solves every suffix from the end.  A period end that can't win for one start can't for earlier ones
    and is dropped, which keeps long series near linear time.
    """
    n = len(y)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (y - y.mean(), (y - y.mean()) ** 2))
    cost, periods, following = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    ends = np.array([n])
    for start in range(n - 1, -1, -1):
        total = sums[ends] - sums[start]
        within = np.maximum(squares[ends] - squares[start] - total**2 / (ends - start), 0.0)
        through = within + cost[ends]
        near = np.flatnonzero(through + penalty < through.min() + penalty + SAME_COST)
        fewest = near[periods[ends[near]] == periods[ends[near]].min()]
        best = fewest[np.argmin(ends[fewest])]
        cost[start], periods[start], following[start] = through[best] + penalty, periods[ends[best]] + 1, ends[best]
        ends = np.append(ends[through <= cost[start] + 2 * SAME_COST * (n + 1)], start)
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def volume_regimes(trades: DataFrame) -> DataFrame:
    """Periods of steady hourly volume of each pair: ``symbol, start_time, n_hours, mean_volume``.

    Periods cover all hours from the table's first trade to its last; hours without trades count as 0.
    They are cut where the logarithm of 1 + volume / mean volume changes its level, at a price of ln(hours)
    times the mean squared step between neighbouring hours.  Trades are summed by hour before one task
    sees a pair, so a task holds a number per hour, not per trade.
    """
    usable = (F.col("quantity") > 0) & (F.col("quantity") < float("inf"))
    distinct = dedup_trades(trades.where(usable), ["symbol", "trade_id", "quantity", "timestamp"])
    volumes = distinct.groupBy("symbol", F.floor(F.col("timestamp") / HOUR_MS).alias("hour")).agg(F.sum("quantity").alias("volume"))
    volumes = cut_lineage(volumes)
    first, last = volumes.agg(F.min("hour"), F.max("hour")).first()

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        volume = np.zeros(last - first + 1)
        volume[rows["hour"] - first] = rows["volume"]
        level = np.log1p(volume / volume.mean())
        penalty = np.log(len(level)) * np.mean(np.diff(level) ** 2) if len(level) > 1 else 0.0
        starts = np.array(steady_periods(level, penalty))
        sizes = np.diff(np.append(starts, len(level)))
        found = {"start_time": (first + starts) * HOUR_MS, "n_hours": sizes, "mean_volume": np.add.reduceat(volume, starts) / sizes}
        return pd.DataFrame({"symbol": rows["symbol"].iloc[0], **found})

    return volumes.groupBy("symbol").applyInPandas(split, "symbol string, start_time bigint, n_hours bigint, mean_volume double")
