"""Candles and VWAP bars on hand-made trades, invariants on the shared tables, and plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_rows_close, spark_rows
from tally.functions.timeops import interval_ms, time_bucket, trade_side
from tally.operators import bars, trades
from tally.plans import trade_reports

SCHEMA = (
    "symbol string, trade_id bigint, price double, quantity double, quote_qty double, "
    "timestamp bigint, is_buyer_maker boolean, is_best_match boolean"
)
# Made-up trades covering a bucket edge, equal times, an empty bucket and a zero quantity.
TRADES = [
    ("X", 1, 100.0, 1.0, 100.0, 1735689600000, False, True),
    ("X", 2, 104.0, 3.0, 312.0, 1735689600249, False, True),
    ("X", 3, 98.0, 2.0, 196.0, 1735689600250, True, True),
    ("X", 4, 101.0, 2.0, 202.0, 1735689600999, True, True),
    ("X", 5, 102.0, 1.0, 102.0, 1735689600999, False, True),
    ("X", 6, 110.0, 0.0, 0.0, 1735689603000, True, True),
]


@pytest.fixture()
def small(spark):
    return spark.createDataFrame(TRADES, SCHEMA)


def test_candles_1s(spark, small):
    got = bars.candles(small, "1s").select(
        "open_time", "open", "high", "low", "close", "volume", "num_trades"
    )
    assert spark_rows(got) == [
        (1735689600000, 100.0, 104.0, 98.0, 102.0, 9.0, 5),
        (1735689603000, 110.0, 110.0, 110.0, 110.0, 0.0, 1),
    ]


def test_random_price_is_a_bucket_price_and_stable(spark, small):
    first = {r.open_time: r.random for r in bars.candles(small, "1s").collect()}
    again = {r.open_time: r.random for r in bars.candles(small.repartition(3), "1s").collect()}
    assert first == again
    assert first[1735689600000] in {100.0, 104.0, 98.0, 101.0, 102.0}


def test_discrete_250ms(spark, small):
    got = bars.discrete_trades(small, "250ms").select(
        "open_time", "side", "vwap_price", "total_quantity", "total_quote_qty", "num_trades"
    )
    assert spark_rows(got) == [
        (1735689600000, "buy", 103.0, 4.0, 412.0, 2),
        (1735689600250, "sell", 98.0, 2.0, 196.0, 1),
        (1735689600750, "buy", 102.0, 1.0, 102.0, 1),
        (1735689600750, "sell", 101.0, 2.0, 202.0, 1),
        (1735689603000, "sell", None, 0.0, 0.0, 1),
    ]


def test_time_bucket_floors_negative_times(spark):
    df = spark.createDataFrame([(-1,), (0,), (59_999,), (60_000,), (-60_001,)], "t bigint")
    got = [r.b for r in df.select(time_bucket("t", 60_000).alias("b")).collect()]
    assert got == [-60_000, 0, 0, 60_000, -120_000]


def test_side_null_is_buy(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "m boolean")
    assert [r.s for r in df.select(trade_side("m").alias("s")).collect()] == ["sell", "buy", "buy"]


def test_interval_labels():
    assert interval_ms("250ms") == 250 and interval_ms("1h") == 3_600_000
    assert interval_ms("1s", "us") == 1_000_000
    with pytest.raises(ValueError):
        interval_ms("2m")


def test_invariants_on_shared_tables(spark, sf001):
    candles = trade_reports.candles_1s(spark, sf001)
    bad = candles.filter(
        (F.col("low") > F.least("open", "close", "random")) | (F.col("high") < F.greatest("open", "close", "random"))
    )
    assert bad.count() == 0
    sides = trade_reports.discrete_trades_1s(spark, sf001).groupBy("symbol", "open_time").agg(
        F.sum("num_trades").alias("n")
    )
    mismatch = candles.join(sides, ["symbol", "open_time"], "full").filter(
        F.col("n").isNull() | F.col("num_trades").isNull() | (F.col("n") != F.col("num_trades"))
    )
    assert mismatch.count() == 0


def test_candles_plan_uses_hash_aggregation(spark, sf001):
    plan = trade_reports.candles_1m(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
    assert "HashAggregate" in plan


def test_scans_prune_columns(spark, sf001):
    plan = trade_reports.candles_1m(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "quote_qty" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/spot_trades.parquet")
    a = bars.candles(trades.dedup_trades(raw), "1m")
    b = bars.candles(trades.dedup_trades(raw.repartition(13, "trade_id")), "1m")
    assert_rows_close(spark_rows(a), spark_rows(b))


def test_ordered_bars(spark, small):
    ordered = bars.order_bars(bars.discrete_trades(small, "250ms")).collect()
    keys = [(r.symbol, r.open_time, r.side) for r in ordered]
    assert keys == sorted(keys)
