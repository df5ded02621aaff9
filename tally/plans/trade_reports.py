"""Trade reports over a tables directory holding ``spot_trades`` and ``symbol_pairs``.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame with the report's
columns; the ``*_SQL`` constants state the same results in portable SQL over tables registered
under their names, and the test suite compares the two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import bars, markets, trades, valuation
from tally.sources.tables import read_table, read_trades

CALENDAR_START = "2025-03-03"
CALENDAR_END = "2025-03-16"
RANDOM_SEED = 42


def _spot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "spot_trades")


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "symbol_pairs")


def stored_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade table as stored, read from its Parquet files only (all rows, all columns)."""
    return read_trades(spark, os.path.join(tables_dir, "spot_trades.parquet"))


def distinct_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trade with the symbol upper-cased."""
    return trades.dedup_trades(_spot(spark, tables_dir))


def trade_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``symbol, trade_id, side`` per distinct trade."""
    return trades.tag_sides(_spot(spark, tables_dir))


def minute_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``symbol, trade_id, timestamp, open_time`` with one-minute epoch-aligned buckets."""
    return trades.tag_buckets(_spot(spark, tables_dir), 60_000)


def turnover_in_zorv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily turnover of every pair in ZORV, each trade at the rate of its moment."""
    return valuation.daily_turnover(_spot(spark, tables_dir), _pairs(spark, tables_dir), "ZORV")


def return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the hourly returns of every two pairs move together."""
    return markets.return_correlation(_spot(spark, tables_dir))


def volume_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's periods of steady hourly volume."""
    return markets.volume_regimes(_spot(spark, tables_dir))


_CANDLE_INPUT = ["symbol", "trade_id", "price", "quantity", "timestamp"]
_BAR_INPUT = ["symbol", "trade_id", "price", "quantity", "quote_qty", "timestamp", "is_buyer_maker"]


def _candles(spark: SparkSession, tables_dir: str, interval: str) -> DataFrame:
    deduped = trades.dedup_trades(_spot(spark, tables_dir), _CANDLE_INPUT)
    return bars.candles(deduped, interval, seed=RANDOM_SEED).select(
        "symbol", "open_time", *bars.CANDLE_COLUMNS
    )


def candles_500ms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _candles(spark, tables_dir, "500ms")


def candles_1s(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _candles(spark, tables_dir, "1s")


def candles_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _candles(spark, tables_dir, "1m")


def candles_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _candles(spark, tables_dir, "1h")


def candle_random_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    deduped = trades.dedup_trades(_spot(spark, tables_dir), ["symbol", "trade_id", "price", "timestamp"])
    return bars.random_prices(deduped, "1s", seed=RANDOM_SEED)


def _discrete(spark: SparkSession, tables_dir: str, interval: str) -> DataFrame:
    deduped = trades.dedup_trades(_spot(spark, tables_dir), _BAR_INPUT)
    return bars.discrete_trades(deduped, interval)


def discrete_trades_250ms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _discrete(spark, tables_dir, "250ms")


def discrete_trades_500ms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _discrete(spark, tables_dir, "500ms")


def discrete_trades_1s(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _discrete(spark, tables_dir, "1s")


def discrete_trades_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _discrete(spark, tables_dir, "1h")


def daily_symbol_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trades.daily_summary(_spot(spark, tables_dir))


def buy_sell_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trades.buy_sell_imbalance(_spot(spark, tables_dir), 60_000)


def quote_volume_by_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trades.quote_volume_by_asset(_spot(spark, tables_dir), _pairs(spark, tables_dir))


def late_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trades.out_of_order_trades(_spot(spark, tables_dir))


def missing_trade_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trades.missing_days(
        _spot(spark, tables_dir), _pairs(spark, tables_dir), CALENDAR_START, CALENDAR_END
    )


def trade_check_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trade and failed check: ``symbol, trade_id, reason``."""
    checked = trades.validate_trades(_spot(spark, tables_dir), _pairs(spark, tables_dir))
    return checked.select("symbol", "trade_id", F.explode("reasons").alias("reason"))


def trading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trades.trading_gaps(_spot(spark, tables_dir))


def price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trades.price_quantiles(_spot(spark, tables_dir), quantiles=(0.5, 0.99))


# --- Result SQL ------------------------------------------------------------------------------

# UTC calendar day of an epoch-millisecond column.
UTC_DAY_SQL = "(DATE '1970-01-01' + CAST(floor({ts} / 86400000.0) AS INTEGER))"

DEDUP_CTE = """
trades AS (
  SELECT * FROM (
    SELECT upper(symbol) AS symbol, trade_date, trade_id, price, quantity, quote_qty,
           "timestamp", is_buyer_maker, is_best_match,
           row_number() OVER (PARTITION BY upper(symbol), trade_id ORDER BY price) AS _copy
    FROM spot_trades) WHERE _copy = 1
)"""

TRADE_SIDES_SQL = f"""
WITH {DEDUP_CTE}
SELECT symbol, trade_id, CASE WHEN is_buyer_maker THEN 'sell' ELSE 'buy' END AS side FROM trades
"""

MINUTE_BUCKETS_SQL = f"""
WITH {DEDUP_CTE}
SELECT symbol, trade_id, "timestamp", "timestamp" - (("timestamp" % 60000) + 60000) % 60000 AS open_time
FROM trades
"""

DISTINCT_TRADES_SQL = f"""
WITH {DEDUP_CTE}
SELECT symbol, trade_date, trade_id, price, quantity, quote_qty, "timestamp", is_buyer_maker,
       is_best_match
FROM trades
"""


def candles_sql(width_ms: int) -> str:
    """Candles per pair at ``width_ms``, with the seeded random price."""
    return f"""
WITH {DEDUP_CTE},
b AS (
  SELECT *, "timestamp" - (("timestamp" % {width_ms}) + {width_ms}) % {width_ms} AS open_time,
         CAST(('0x' || substr(md5('{RANDOM_SEED}:' || CAST(trade_id AS VARCHAR)), 1, 15)) AS BIGINT) AS h
  FROM trades
)
SELECT symbol, open_time,
       arg_min(price, trade_id) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, trade_id) AS close,
       arg_min(price, (h, trade_id)) AS random,
       sum(quantity) AS volume, count(*) AS num_trades
FROM b GROUP BY symbol, open_time
"""


CANDLE_RANDOM_PRICES_SQL = f"""
WITH {DEDUP_CTE},
b AS (
  SELECT *, "timestamp" - (("timestamp" % 1000) + 1000) % 1000 AS open_time,
         CAST(('0x' || substr(md5('{RANDOM_SEED}:' || CAST(trade_id AS VARCHAR)), 1, 15)) AS BIGINT) AS h
  FROM trades
)
SELECT symbol, open_time, arg_min(trade_id, (h, trade_id)) AS random_trade_id,
       arg_min(price, (h, trade_id)) AS random
FROM b GROUP BY symbol, open_time
"""


def discrete_trades_sql(width_ms: int) -> str:
    """Per-side VWAP bars per pair at ``width_ms``."""
    return f"""
WITH {DEDUP_CTE},
b AS (
  SELECT *, "timestamp" - (("timestamp" % {width_ms}) + {width_ms}) % {width_ms} AS open_time,
         CASE WHEN is_buyer_maker THEN 'sell' ELSE 'buy' END AS side
  FROM trades
)
SELECT symbol, open_time, side,
       sum(price * quantity) / nullif(sum(quantity), 0) AS vwap_price,
       sum(quantity) AS total_quantity, sum(quote_qty) AS total_quote_qty, count(*) AS num_trades
FROM b GROUP BY symbol, open_time, side
"""


DAILY_SYMBOL_SUMMARY_SQL = f"""
WITH {DEDUP_CTE},
d AS (SELECT *, {UTC_DAY_SQL.format(ts='"timestamp"')} AS day FROM trades)
SELECT symbol, day, arg_min(price, trade_id) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, trade_id) AS close, count(*) AS num_trades, sum(quantity) AS volume,
       sum(quote_qty) AS quote_volume,
       sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
FROM d GROUP BY symbol, day
"""

BUY_SELL_IMBALANCE_SQL = f"""
WITH {DEDUP_CTE},
b AS (
  SELECT *, "timestamp" - (("timestamp" % 60000) + 60000) % 60000 AS open_time,
         coalesce(is_buyer_maker, false) AS sell
  FROM trades
),
g AS (
  SELECT symbol, open_time,
         sum(CASE WHEN NOT sell THEN quantity ELSE 0.0 END) AS buy_quantity,
         sum(CASE WHEN sell THEN quantity ELSE 0.0 END) AS sell_quantity
  FROM b GROUP BY symbol, open_time
)
SELECT symbol, open_time, buy_quantity, sell_quantity,
       (buy_quantity - sell_quantity) / nullif(buy_quantity + sell_quantity, 0) AS imbalance
FROM g
"""

QUOTE_VOLUME_BY_ASSET_SQL = f"""
WITH {DEDUP_CTE}
SELECT p.quote_asset, {UTC_DAY_SQL.format(ts='t."timestamp"')} AS day,
       count(*) AS num_trades, count(DISTINCT t.symbol) AS num_pairs,
       sum(t.price * t.quantity) AS quote_volume
FROM trades t JOIN symbol_pairs p ON upper(p.symbol) = t.symbol
GROUP BY 1, 2
"""

LATE_TRADES_SQL = f"""
WITH {DEDUP_CTE},
s AS (
  SELECT *, max("timestamp") OVER (PARTITION BY symbol ORDER BY trade_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM trades
)
SELECT symbol, trade_id, "timestamp", prior_max - "timestamp" AS lag_ms,
       {UTC_DAY_SQL.format(ts='"timestamp"')} <> trade_date AS crosses_day
FROM s WHERE "timestamp" < prior_max
"""

MISSING_TRADE_DAYS_SQL = f"""
WITH cal AS (
  SELECT DISTINCT upper(p.symbol) AS symbol, CAST(d.day AS DATE) AS day
  FROM symbol_pairs p,
       (SELECT unnest(generate_series(DATE '{CALENDAR_START}', DATE '{CALENDAR_END}', INTERVAL 1 DAY)) AS day) d
),
present AS (SELECT DISTINCT upper(symbol) AS symbol, trade_date AS day FROM spot_trades)
SELECT c.symbol, c.day FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.symbol = c.symbol AND p.day = c.day)
"""

TRADE_CHECK_FAILURES_SQL = f"""
WITH {DEDUP_CTE},
k AS (SELECT DISTINCT upper(symbol) AS symbol FROM symbol_pairs),
c AS (
  SELECT t.*, k.symbol IS NULL AS unknown,
         {UTC_DAY_SQL.format(ts='t."timestamp"')} AS day
  FROM trades t LEFT JOIN k ON k.symbol = t.symbol
)
SELECT symbol, trade_id, 'unknown_symbol' AS reason FROM c WHERE unknown
UNION ALL SELECT symbol, trade_id, 'bad_price' FROM c WHERE price <= 0
UNION ALL SELECT symbol, trade_id, 'zero_quantity' FROM c WHERE quantity <= 0
UNION ALL SELECT symbol, trade_id, 'null_quote' FROM c WHERE quote_qty IS NULL
UNION ALL SELECT symbol, trade_id, 'null_side' FROM c WHERE is_buyer_maker IS NULL
UNION ALL SELECT symbol, trade_id, 'day_mismatch' FROM c WHERE day <> trade_date
"""

STORED_TRADES_SQL = """
SELECT upper(symbol) AS symbol, trade_date, trade_id, price, quantity, quote_qty, "timestamp",
       is_buyer_maker, is_best_match
FROM spot_trades
"""

# Streamed one-minute candles carry no random column.
STREAM_CANDLES_SQL = f"""
WITH {DEDUP_CTE},
b AS (SELECT *, "timestamp" - (("timestamp" % 60000) + 60000) % 60000 AS open_time FROM trades)
SELECT symbol, open_time, arg_min(price, trade_id) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, trade_id) AS close, sum(quantity) AS volume, count(*) AS num_trades
FROM b GROUP BY symbol, open_time
"""

TRADING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT upper(symbol) AS symbol, "timestamp" FROM spot_trades),
g AS (
  SELECT symbol, "timestamp",
         lag("timestamp") OVER (PARTITION BY symbol ORDER BY "timestamp") AS previous
  FROM t
),
d AS (
  SELECT *, "timestamp" - previous AS gap,
         (DATE '1970-01-01' + CAST(floor("timestamp" / 86400000.0) AS INTEGER)) AS day
  FROM g
)
SELECT symbol, day, count(*) AS num_times, max(gap) AS max_gap_ms,
       arg_max(previous, CASE WHEN gap IS NOT NULL THEN (gap, -"timestamp") END) AS gap_start,
       arg_max("timestamp", CASE WHEN gap IS NOT NULL THEN (gap, -"timestamp") END) AS gap_end
FROM d GROUP BY symbol, day
"""

PARQUET_READ_SQL = """
SELECT symbol, trade_date, trade_id, price, quantity, quote_qty, "timestamp", is_buyer_maker,
       is_best_match
FROM spot_trades
"""

TURNOVER_SQL = """
WITH t AS (SELECT DISTINCT upper(symbol) AS symbol, trade_id, price, quantity, timestamp FROM spot_trades),
quoted AS (
  SELECT t.*, p.quote_asset AS q,
         (SELECT count(*) FROM symbol_pairs s WHERE s.symbol = p.quote_asset || 'ZORV') AS direct
  FROM t JOIN symbol_pairs p ON p.symbol = t.symbol
),
rates AS (
  SELECT symbol, timestamp, max_by(price, trade_id) AS rate FROM t WHERE price > 0 GROUP BY ALL
),
priced AS (
  SELECT a.symbol, a.timestamp, a.price * a.quantity AS amount,
         CASE WHEN q = 'ZORV' THEN 1 WHEN direct > 0 THEN r.rate ELSE 1 / r.rate END AS rate
  FROM (SELECT *, CASE WHEN direct > 0 THEN q || 'ZORV' ELSE 'ZORV' || q END AS via FROM quoted) a
  ASOF LEFT JOIN rates r ON a.via = r.symbol AND a.timestamp >= r.timestamp
)
SELECT symbol, CAST(epoch_ms(timestamp) AS DATE) AS day, count(*) AS num_trades,
       count(*) FILTER (rate IS NULL) AS num_unpriced, sum(amount * rate) AS turnover
FROM priced GROUP BY ALL
"""

RETURN_CORRELATION_SQL = """
WITH p AS (
  SELECT upper(symbol) AS symbol, timestamp // 3600000 AS hour, max_by(price, trade_id) AS price
  FROM spot_trades GROUP BY ALL
),
grid AS (
  SELECT s.symbol, h.hour FROM (SELECT DISTINCT symbol FROM p) s,
    (SELECT unnest(range(min(hour), max(hour) + 1)) AS hour FROM p) h
),
filled AS (
  SELECT g.symbol, g.hour, p.price FROM grid g ASOF LEFT JOIN p ON g.symbol = p.symbol AND g.hour >= p.hour
),
r AS (
  SELECT a.symbol, a.hour, CASE WHEN a.price > 0 AND b.price > 0 THEN ln(a.price / b.price) END AS change
  FROM filled a JOIN filled b ON a.symbol = b.symbol AND a.hour = b.hour + 1
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_hours,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM r a JOIN r b ON a.hour = b.hour AND a.symbol < b.symbol
WHERE a.change IS NOT NULL AND b.change IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""
