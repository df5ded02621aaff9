"""Volume periods and returns on made-up series, against an exhaustive search."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from helpers import assert_rows_close, rows_of, spark_rows
from tally.operators import markets, valuation

HOUR = 3_600_000
TRADES = "symbol string, trade_id long, price double, quantity double, timestamp long"


def plain_periods(y: np.ndarray, penalty: float) -> list[int]:
    """All ways to cut a short series, by cost, then number of periods, then starts."""
    best = []
    for k in range(len(y)):
        for cuts in itertools.combinations(range(1, len(y)), k):
            starts = [0, *cuts]
            cost = sum(((p - p.mean()) ** 2).sum() + penalty for p in np.split(y, cuts))
            best.append((cost, len(starts), starts))
    least = min(cost for cost, _, _ in best)
    return min((n, starts) for cost, n, starts in best if cost < least + 1e-9)[1]


def test_periods_equal_an_exhaustive_search():
    rng = np.random.default_rng(0)
    for _ in range(150):
        y = rng.choice([0.0, 1.0, 2.0], rng.integers(1, 11)) + rng.choice([0.0, 0.3]) * rng.random()
        penalty = float(rng.choice([0.0, 0.1, 0.5, 2.0]))
        assert markets.steady_periods(y, penalty) == plain_periods(y, penalty), (y, penalty)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_regimes_of_the_given_trades(spark, tables_root, which):
    """Against a table of every start and end, without dropping any."""
    rows = spark.read.parquet(f"{tables_root}/{which}/spot_trades.parquet")
    rows = {(r.symbol.upper(), r.trade_id): r for r in rows.collect() if 0 < r.quantity < math.inf}
    first, last = (f(r.timestamp // HOUR for r in rows.values()) for f in (min, max))
    want = []
    for symbol in {s for s, _ in rows}:
        volume = np.zeros(last - first + 1)
        for (s, _), r in rows.items():
            if s == symbol:
                volume[r.timestamp // HOUR - first] += r.quantity
        y, n = np.log1p(volume / volume.mean()), len(volume)
        penalty = math.log(n) * np.mean(np.diff(y) ** 2)
        cost, ends = np.zeros(n + 1), [n] * n
        for start in reversed(range(n)):
            part, sizes = y[start:], np.arange(1, n - start + 1)
            within = np.cumsum(part**2) - np.cumsum(part) ** 2 / sizes
            through = within + penalty + cost[start + 1 :]
            ends[start], cost[start] = start + 1 + int(through.argmin()), through.min()
        start = 0
        while start < n:
            want.append((symbol, (first + start) * HOUR, ends[start] - start, volume[start : ends[start]].mean()))
            start = ends[start]
    assert_rows_close(spark_rows(markets.volume_regimes(spark.read.parquet(f"{tables_root}/{which}/spot_trades.parquet"))), rows_of(want))


def test_gaps_keep_prices_and_flat_pairs_have_no_correlation(spark):
    prices = {"a": {0: 1, 1: 2, 3: 4, 4: 4}, "b": {0: 2, 1: 4, 3: 8, 4: 8}, "flat": {0: 3, 4: 3}, "late": {3: 5, 4: 7}, "bad": {0: 1, 1: -1, 2: 1}}
    rows = [(s, h, float(p), 1.0, h * HOUR + 5) for s, by_hour in prices.items() for h, p in by_hour.items()]
    got = {r[:2]: r[2:] for r in spark_rows(markets.return_correlation(spark.createDataFrame(rows + rows, TRADES)))}
    assert got["A", "B"] == (4, 1.0)
    assert got["A", "FLAT"] == (4, None)
    assert got["A", "BAD"] == (2, None), "a price below zero leaves two hours without a return"
    assert not any("LATE" in key for key in got), "one hour in common is too few"


def test_trades_meet_the_latest_rate_before_them(spark):
    """Q trades have a direct rate, R ones an inverse rate, X ones none; rates of 0 don't count."""
    pairs = [("AQ", "A", "Q"), ("AR", "A", "R"), ("AX", "A", "X"), ("AT", "A", "T"), ("QT", "Q", "T"), ("TR", "T", "R"), ("TQ", "T", "Q")]
    pairs = spark.createDataFrame(pairs, "symbol string, base_asset string, quote_asset string")
    rows = [
        *[("qt", i, p, 1.0, t) for i, p, t in ((1, 2.0, 100), (2, 3.0, 200), (3, 5.0, 200), (4, 0.0, 300))],
        ("TR", 1, 4.0, 1.0, 150),
        *[("aq", i, 10.0, 1.0, t) for i, t in enumerate((99, 100, 199, 200, 400))],
        *[("AR", i, 8.0, 2.0, t) for i, t in enumerate((149, 150))],
        ("AX", 1, 9.0, 9.0, 500),
        ("AT", 1, 6.0, 2.0, 1),
        ("unlisted", 1, 6.0, 2.0, 1),
    ]
    trades = spark.createDataFrame(rows + rows[:3], TRADES)
    for width in (1, 1 << 16):
        got = {r.symbol: tuple(r)[2:] for r in valuation.daily_turnover(trades, pairs, "T", width=width).collect()}
        assert got["AQ"] == (5, 1, 20.0 + 20.0 + 50.0 + 50.0)
        assert got["AR"] == (2, 1, 4.0)
        assert got["AX"] == (1, 1, None)
        assert got["AT"] == (1, 0, 12.0)
        assert got["QT"] == (4, 0, 10.0)
        assert "UNLISTED" not in got
