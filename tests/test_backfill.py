"""Corrected trades and their candles: whole days replaced, versions that appear at once, reruns."""

from __future__ import annotations

import datetime as dt
import io
import math
import os
import zipfile
import zlib

import pytest

from helpers import assert_rows_close, rows_of, spark_rows
from tally.plans import backfill, jobs
from tally.plans.storage import current_version, list_names

TRADES = (
    "symbol string, trade_date date, trade_id long, price double, quantity double, quote_qty double, "
    "timestamp long, is_buyer_maker boolean, is_best_match boolean"
)
ARCHIVES = (
    "archive_id long, symbol string, archive_date date, url string, fetched_at timestamp, http_status int, payload binary"
)
DAY = dt.date(2025, 3, 3)
MS = 1_740_960_000_000  # the start of DAY


def trade(symbol: str, trade_id: int, price: float, minute: int, day: int = 0):
    when = MS + day * 86_400_000 + minute * 60_000
    return symbol, DAY + dt.timedelta(days=day), trade_id, price, 2.0, 2 * price, when, True, True


def archive(number: int, symbol: str, day: int, lines: list[str] | bytes | None, hour: int = 1, status: int = 200):
    payload = lines
    if isinstance(lines, list):
        held = io.BytesIO()
        with zipfile.ZipFile(held, "w") as zf:
            zf.writestr("trades.csv", "\n".join(lines))
        payload = held.getvalue()
    return number, symbol, DAY + dt.timedelta(days=day), "url", dt.datetime(2025, 3, 9, hour), status, payload


def line(trade_id: int, price: str, minute: int, day: int = 0) -> str:
    return f"{trade_id},{price},1.5,3.0,{MS + day * 86_400_000 + minute * 60_000},True,false"


def tables(spark, folder: str, trades: list, archives: list) -> str:
    spark.createDataFrame(trades, TRADES).write.mode("overwrite").parquet(os.path.join(folder, "spot_trades.parquet"))
    fetched = spark.createDataFrame(archives, ARCHIVES)
    fetched.write.mode("overwrite").parquet(os.path.join(folder, "trade_archives.parquet"))
    return folder


@pytest.fixture()
def made_up(spark, scratch):
    """Invented trades of three pairs, one of them named like a number, with good and bad archives."""
    stored = [
        trade("007", 1, 10.0, 0),
        trade("007", 1, 10.0, 0),
        trade("007", 2, 11.0, 1),
        trade("007", 3, 12.0, 0, day=1),
        trade("aab", 5, 7.0, 0),
        trade("AAB", 6, 8.0, 0),
        trade("AAB", 9, 9.0, 3, day=1),
        trade("gone", 1, 1.0, 0),
    ]
    archives = [
        archive(1, "AAB", 0, [line(5, "70", 0)], hour=1),
        archive(2, "AAB", 0, [line(6, "80", 0), line(9, "90", 0)], hour=2),  # the day's rows
        archive(3, "AAB", 0, [line(6, "1e400", 0)], hour=3),  # not a finite number
        archive(4, "AAB", 1, b"<html>busy</html>", hour=3),
        archive(5, "GONE", 0, [""], hour=3),  # a good archive of a day without trades
        archive(6, "007", 1, None, status=404),
        archive(7, "007", 0, ["trade_id,price,qty,quote_qty,time,maker,best", line(1, "5", 0)], hour=4),
    ]
    return tables(spark, os.path.join(scratch, "tables"), stored, archives)


def test_days_are_replaced_whole(spark, made_up, scratch):
    out = os.path.join(scratch, "out")
    candles = backfill.trade_backfill_job(spark, made_up, out)
    second = MS + 86_400_000
    want = [
        ("007", MS, 10.0, 10.0, 10.0, 10.0, 2.0, 1),
        ("007", MS + 60_000, 11.0, 11.0, 11.0, 11.0, 2.0, 1),
        ("007", second, 12.0, 12.0, 12.0, 12.0, 2.0, 1),
        ("AAB", MS, 80.0, 90.0, 80.0, 90.0, 3.0, 2),  # trade 9 moved here: an archive goes first
    ]
    assert spark_rows(candles) == rows_of(want)
    version = current_version(spark, out)
    failures = spark.read.parquet(os.path.join(version, "failures"))
    assert {(r.archive_id, r.error) for r in failures.collect()} == {
        (3, "bad_row"), (4, "bad_archive"), (6, "not_found"), (7, "bad_row"),
    }
    assert os.path.isdir(os.path.join(version, "trades", "symbol=AAB", "trade_date=2025-03-03"))
    assert not os.path.exists(os.path.join(version, "trades", "symbol=GONE"))


def test_reruns_change_nothing_until_the_input_does(spark, made_up, scratch):
    out = os.path.join(scratch, "out")
    first = spark_rows(backfill.trade_backfill_job(spark, made_up, out))
    versions = list_names(spark, out)
    assert spark_rows(backfill.trade_backfill_job(spark, made_up, out)) == first
    assert list_names(spark, out) == versions

    old = backfill.trade_backfill_job(spark, made_up, out)
    more = spark.createDataFrame([archive(8, "AAB", 1, [line(20, "3", 0, day=1)], hour=9)], ARCHIVES)
    more.write.mode("append").parquet(os.path.join(made_up, "trade_archives.parquet"))
    new = spark_rows(backfill.trade_backfill_job(spark, made_up, out))
    assert ("AAB", MS + 86_400_000, 3.0, 3.0, 3.0, 3.0, 1.5, 1) in new
    assert spark_rows(old) == first, "readers of the earlier version keep it"


def test_an_interrupted_run_stays_unseen(spark, made_up, scratch, monkeypatch):
    out = os.path.join(scratch, "out")
    first = spark_rows(backfill.trade_backfill_job(spark, made_up, out))
    spark.createDataFrame([trade("NEW", 1, 5.0, 0)], TRADES).write.mode("append").parquet(
        os.path.join(made_up, "spot_trades.parquet")
    )

    def stop(*_):
        raise RuntimeError("stopped before publishing")

    with monkeypatch.context() as patched:
        patched.setattr(backfill, "publish", stop)
        with pytest.raises(RuntimeError):
            backfill.trade_backfill_job(spark, made_up, out)
    current = os.path.join(current_version(spark, out), "candles")
    assert spark_rows(spark.read.parquet(current)) == first
    assert len(spark_rows(backfill.trade_backfill_job(spark, made_up, out))) == len(first) + 1


def test_trade_tables_keep_number_like_symbols_and_empty_tables(spark, scratch):
    named = tables(spark, os.path.join(scratch, "named"), [trade("007", 1, 1.0, 0)], [])
    empty = tables(spark, os.path.join(scratch, "empty"), [], [])
    for job in (jobs.trades_daily_write, jobs.trades_dedup_job):
        got = job(spark, named)
        assert [r.symbol for r in got.collect()] == ["007"]
        assert job(spark, empty).collect() == []
        assert job(spark, empty).schema == got.schema
    assert backfill.trade_backfill_job(spark, empty).collect() == []


def plain_rows(payload: bytes | None, status: int) -> list[tuple] | None:
    """The trades of an archive by plain Python rules; None if anything about it is wrong."""
    try:
        with zipfile.ZipFile(io.BytesIO(payload if status == 200 else None)) as zf:
            lines = zf.read(zf.namelist()[0]).decode().splitlines()
        rows = []
        for number, *prices, when, maker, match in (x.split(",") for x in lines if x):
            prices = [float(p) for p in prices]
            if len(prices) != 3 or not all(map(math.isfinite, prices)) or {maker.lower(), match.lower()} - {"true", "false"}:
                return None
            rows.append((int(number), prices[0], prices[1], int(when)))
        return rows
    except (ValueError, TypeError, AttributeError, IndexError, zipfile.BadZipFile, EOFError, zlib.error):
        return None


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_candles_equal_a_plain_version(spark, tables_root, which):
    read = lambda name: spark.read.parquet(os.path.join(tables_root, which, f"{name}.parquet")).collect()
    latest = {}
    for a in read("trade_archives"):
        rows = plain_rows(a.payload, a.http_status)
        key, order = (a.symbol, a.archive_date), (a.fetched_at, a.archive_id)
        if rows is not None and (key not in latest or latest[key][0] < order):
            latest[key] = order, rows
    found = {}
    stored = [(t.symbol.upper(), t.trade_date, 0, (t.trade_id, t.price, t.quantity, t.timestamp)) for t in read("spot_trades")]
    rows = [r for r in stored if r[:2] not in latest] + [(s, d, 1, r) for (s, d), (_, rs) in latest.items() for r in rs]
    for symbol, day, loaded, row in rows:
        found[symbol, row[0]] = max(found.get((symbol, row[0]), ((0, dt.date.min), row)), ((loaded, day), row))
    minutes = {}
    for (symbol, _), (_, (number, price, quantity, when)) in found.items():
        minutes.setdefault((symbol, when - when % 60_000), []).append((number, price, quantity))
    want = []
    for key, trades in minutes.items():
        prices = [p for _, p, _ in sorted(trades)]
        want.append((*key, prices[0], max(prices), min(prices), prices[-1], sum(q for *_, q in trades), len(trades)))
    assert latest and want
    assert_rows_close(spark_rows(backfill.trade_backfill_job(spark, os.path.join(tables_root, which))), rows_of(want))
