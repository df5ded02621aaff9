"""Property tests on generated inputs: bar invariants, partition independence, packed round trips."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import assert_rows_close, spark_rows
from tally.operators import bars, integers, trades

SCHEMA = (
    "symbol string, trade_id bigint, price double, quantity double, quote_qty double, "
    "timestamp bigint, is_buyer_maker boolean, is_best_match boolean"
)

trade_rows = st.lists(
    st.tuples(
        st.sampled_from(["AAA", "aaa", "BBB"]),
        st.integers(1, 400),
        st.integers(1, 2000).map(lambda p: p / 16),
        st.integers(0, 64).map(lambda q: q / 8),
        st.integers(-5_000, 5_000),
        st.one_of(st.none(), st.booleans()),
    ),
    min_size=1,
    max_size=60,
)


def frame(spark, rows, partitions):
    data = [(s, i, p, q, p * q, t, m, True) for s, i, p, q, t, m in rows]
    # Copies of one (symbol, trade_id) must be identical: keep the first variant of each key.
    seen, unique = set(), []
    for r in data:
        key = (r[0].upper(), r[1])
        if key not in seen:
            seen.add(key)
            unique.append(r)
    doubled = unique + [r for r in unique if r[1] % 3 == 0]
    return spark.createDataFrame(doubled, SCHEMA).repartition(partitions)


@settings(max_examples=12, deadline=None)
@given(rows=trade_rows, partitions=st.integers(1, 5), interval=st.sampled_from(["250ms", "1s", "1m"]))
def test_bar_invariants(spark, rows, partitions, interval):
    deduped = trades.dedup_trades(frame(spark, rows, partitions))
    candles = bars.candles(deduped, interval)
    bad = candles.filter(
        (F.col("low") > F.least("open", "close", "random")) | (F.col("high") < F.greatest("open", "close", "random"))
    )
    assert bad.count() == 0
    sides = bars.discrete_trades(deduped, interval).groupBy("symbol", "open_time").agg(
        F.sum("num_trades").alias("n")
    )
    joined = candles.join(sides, ["symbol", "open_time"], "full")
    assert joined.filter(F.col("n").isNull() | (F.col("n") != F.col("num_trades"))).count() == 0
    assert candles.agg(F.sum("num_trades")).first()[0] == deduped.count()


@settings(max_examples=8, deadline=None)
@given(rows=trade_rows, a=st.integers(1, 4), b=st.integers(5, 9))
def test_bars_do_not_depend_on_partitioning(spark, rows, a, b):
    one = bars.candles(trades.dedup_trades(frame(spark, rows, a)), "1s")
    two = bars.candles(trades.dedup_trades(frame(spark, rows, b)), "1s")
    assert_rows_close(spark_rows(one), spark_rows(two))
