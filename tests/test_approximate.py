"""Approximate reports checked against brute-force answers computed from the same tables."""

from __future__ import annotations

import bisect

import pandas as pd

from tally.plans import text_reports, trade_reports


def test_price_quantiles_within_rank_bounds(spark, sf001):
    got = trade_reports.price_quantiles(spark, sf001).toPandas()
    raw = pd.read_parquet(f"{sf001}/spot_trades.parquet")
    raw["symbol"] = raw["symbol"].str.upper()
    raw = raw.drop_duplicates(["symbol", "trade_id"])
    raw["day"] = pd.to_datetime(raw["timestamp"], unit="ms", utc=True).dt.date
    groups = {k: sorted(g["price"]) for k, g in raw.groupby(["symbol", "day"])}
    assert len(got) == len(groups)
    for row in got.itertuples():
        prices = groups[(row.symbol, row.day)]
        n = len(prices)
        assert row.num_trades == n
        for value, lo_q, hi_q in ((row.p50, 0.49, 0.51), (row.p99, 0.98, 1.0)):
            first = bisect.bisect_left(prices, value) + 1
            last = bisect.bisect_right(prices, value)
            assert last >= first, "returned value is not a price of the group"
            # A value at 1-based ranks first..last covers the rank interval (first - 1, last].
            assert first - 1 < hi_q * n and last >= lo_q * n


def test_vocabulary_size_within_five_percent(spark, sf001):
    row = text_reports.vocabulary_approx_distinct(spark, sf001).first()
    exact = text_reports.russian_word_frequencies(spark, sf001)
    d = exact.count()
    assert row.n_words == exact.agg({"count": "sum"}).first()[0]
    assert abs(row.approx_distinct - d) <= 0.05 * d


def test_heavy_hitters_cover_one_percent(spark, sf001):
    got = {r.word: r.approx_count for r in text_reports.latin_heavy_hitters(spark, sf001).collect()}
    freq = {r.word: r["count"] for r in text_reports.latin_word_frequencies(spark, sf001).collect()}
    n = sum(freq.values())
    must = {w for w, c in freq.items() if c >= 0.01 * n}
    may = {w for w, c in freq.items() if c >= 0.009 * n}
    assert must <= set(got) <= may
    for w, c in got.items():
        assert abs(c - freq[w]) <= 0.001 * n
