"""Write jobs: partition replacement, output order, side outputs and read-back equality."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import spark_rows
from tally.plans import jobs, trade_reports


def test_daily_write_replaces_only_present_days(spark, sf001, scratch):
    out = os.path.join(scratch, "daily")
    first = jobs.trades_daily_write(spark, sf001, out)
    raw = spark.read.parquet(f"{sf001}/spot_trades.parquet")
    assert first.count() == raw.count()
    # Rewrite one pair-day with a single made-up row: only that day changes.
    day = raw.filter(F.upper("symbol") == "ZORVUSDQ").select("trade_date").first()[0]
    one = raw.filter((F.upper("symbol") == "ZORVUSDQ") & (F.col("trade_date") == day)).limit(1)
    jobs.write_partitioned(one.withColumn("symbol", F.upper("symbol")), out)
    after = jobs.read_partitioned(first, out)
    same_day = (F.col("symbol") == "ZORVUSDQ") & (F.col("trade_date") == day)
    assert after.filter(same_day).count() == 1
    assert spark_rows(after.filter(~same_day)) == spark_rows(first.filter(~same_day))


def test_dedup_job_writes_partitioned_table(spark, sf001, scratch):
    out = os.path.join(scratch, "dedup")
    got = jobs.trades_dedup_job(spark, sf001, out)
    assert {d for d in os.listdir(out) if d.startswith("symbol=")}
    assert got.count() == got.select("symbol", "trade_id").distinct().count()


def test_candles_job_output_is_ordered(spark, sf001, scratch):
    out = os.path.join(scratch, "candles")
    got = jobs.candles_job(spark, sf001, out)
    keys = [(r.symbol, r.open_time) for r in got.select("symbol", "open_time").collect()]
    assert keys == sorted(keys)
    assert spark_rows(got) == spark_rows(trade_reports.candles_1s(spark, sf001))


def test_bars_job_output_is_ordered(spark, sf001, scratch):
    got = jobs.discrete_trades_job(spark, sf001, os.path.join(scratch, "bars"))
    keys = [(r.symbol, r.open_time, r.side) for r in got.select("symbol", "open_time", "side").collect()]
    assert keys == sorted(keys)


def test_validate_job_splits_clean_and_quarantine(spark, sf001, scratch):
    out = os.path.join(scratch, "validate")
    failures = jobs.trades_validate_job(spark, sf001, out)
    clean = spark.read.parquet(os.path.join(out, "trades", "status=clean"))
    quarantine = spark.read.parquet(os.path.join(out, "trades", "status=quarantine"))
    assert clean.filter(F.size("reasons") > 0).count() == 0
    distinct = spark.read.parquet(f"{sf001}/spot_trades.parquet").select(F.upper("symbol"), "trade_id").distinct()
    assert clean.count() + quarantine.count() == distinct.count()
    assert failures.select("symbol", "trade_id").distinct().count() == quarantine.count()


def test_stats_job_writes_side_outputs(spark, sf001, scratch):
    out = os.path.join(scratch, "stats")
    report = jobs.article_stats_job(spark, sf001, out).first()
    assert report.article_count > 0 and report.longest_word_length == len(report.longest_word)
    for side in ("capitalized_words", "abbreviations", "names"):
        assert spark.read.parquet(os.path.join(out, side)).count() > 0


def test_packed_stats_job_reports_rejected_files(spark, sf001, scratch):
    out = os.path.join(scratch, "packed")
    stats = jobs.packed_stats_job(spark, sf001, out)
    rejected = spark.read.parquet(os.path.join(out, "rejected"))
    assert rejected.count() == stats.filter(F.col("error").isNotNull()).count()


def test_stats_job_side_outputs_match_reports(spark, sf001, scratch):
    from tally.plans import text_reports

    out = os.path.join(scratch, "stats2")
    jobs.article_stats_job(spark, sf001, out)
    for side, report in (
        ("capitalized_words", text_reports.capitalized_words),
        ("abbreviations", text_reports.frequent_abbreviations),
        ("names", text_reports.frequent_names),
    ):
        assert spark_rows(spark.read.parquet(os.path.join(out, side))) == spark_rows(report(spark, sf001))


def test_write_bars_single_file_keeps_order(spark, sf001, scratch):
    out = os.path.join(scratch, "bars1")
    jobs.write_bars(trade_reports.discrete_trades_1s(spark, sf001), out, single_file=True)
    files = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert len(files) == 1
    got = spark.read.parquet(out).collect()
    keys = [(r.symbol, r.open_time, r.side) for r in got]
    assert keys == sorted(keys)


def test_partitioned_write_keeps_few_files_per_day(spark, sf001, scratch):
    out = os.path.join(scratch, "daily-files")
    jobs.trades_daily_write(spark, sf001, out)
    per_day = []
    for dirpath, _, files in os.walk(out):
        if "trade_date=" in os.path.basename(dirpath):
            per_day.append(len([f for f in files if f.endswith(".parquet")]))
    assert per_day and max(per_day) <= 2


def test_validation_follows_corrections(spark, scratch):
    """A corrected trade leaves quarantine on the next run, and clean trades give no rows."""
    fields = "symbol string, trade_date date, trade_id long, price double, quantity double, quote_qty double, timestamp long, is_buyer_maker boolean, is_best_match boolean"
    day = dt.date(2025, 3, 3)
    spark.createDataFrame([("AB", "A", "B", 0.1, day, "TRADING")], "symbol string, base_asset string, quote_asset string, price_tick double, listed_on date, status string").write.parquet(f"{scratch}/symbol_pairs.parquet")
    for price, reasons in ((-1.0, ["bad_price"]), (1.0, [])):
        row = ("AB", day, 1, price, 1.0, 1.0, 1740960000000, True, True)
        spark.createDataFrame([row], fields).write.mode("overwrite").parquet(f"{scratch}/spot_trades.parquet")
        spark.catalog.clearCache()
        got = jobs.trades_validate_job(spark, scratch, f"{scratch}/out")
        assert [r.reason for r in got.collect()] == reasons
