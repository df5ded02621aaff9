"""Corrections of stored trades from daily archives, published together with their candles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import bars, ingest, trades
from tally.plans.jobs import read_partitioned, write_partitioned
from tally.plans.storage import current_version, fresh_dir, new_version, publish
from tally.sources.tables import read_table

CANDLES = ["symbol", "open_time", "open", "high", "low", "close", "volume", "num_trades"]


def corrected_trades(stored: DataFrame, loaded: DataFrame, days: DataFrame) -> DataFrame:
    """``stored`` trades with whole ``days(symbol, trade_date)`` replaced by the rows of ``loaded``.

    A day without loaded rows ends up empty.  Then each trade counts once: an archive's row goes
    before a stored one, then the later ``trade_date``.  One hash aggregate on ``(symbol, trade_id)``
    picks the rows, so a busy pair spreads over all tasks.
    """
    kept = trades.canonical_trades(stored, trades.TRADE_COLUMNS).join(days, ["symbol", "trade_date"], "left_anti")
    rows = kept.withColumn("loaded", F.lit(0)).unionByName(loaded.withColumn("loaded", F.lit(1)))
    order = F.col("loaded") * F.lit(1 << 32) + F.unix_date("trade_date")
    values = [c for c in trades.TRADE_COLUMNS if c not in ("symbol", "trade_id")]
    picked = rows.withColumn("order", order).groupBy("symbol", "trade_id")
    return picked.agg(*[F.max_by(c, "order").alias(c) for c in values]).select(trades.TRADE_COLUMNS)


def input_state(*tables: DataFrame) -> DataFrame:
    """One row that changes whenever a file of ``tables`` is added, removed or rewritten: ``state``.

    Only file names, sizes and times are read, no column.
    """
    files = [t.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time") for t in tables]
    every = files[0]
    for more in files[1:]:
        every = every.unionAll(more)
    total = F.sum(F.xxhash64(*every.columns).cast("decimal(38,0)"))
    return every.distinct().agg(F.coalesce(total, F.lit(0)).cast("string").alias("state"))


def trade_backfill_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Correct ``spot_trades`` from each day's latest good archive and rebuild the one-minute candles.

    Every run writes a new version folder under ``out`` and publishes it with one marker file, so
    readers see all corrected days and their candles, or none of them.  A version holds

    * ``trades``, partitioned by symbol and trade date, and ``candles``,
    * ``failures``: every failed fetch with its error,
    * ``loaded_days``: the archive that each replaced day came from.

    A run that finds its input files unchanged writes nothing.  Returns the current candles.
    """
    base = out if out is not None else fresh_dir(spark, "trade-backfill")
    stored, archives = (read_table(spark, tables_dir, t) for t in ("spot_trades", "trade_archives"))
    state = input_state(stored, archives).first().state
    current = current_version(spark, base)
    if current is None or spark.read.parquet(os.path.join(current, "input")).first().state != state:
        current = new_version(spark, base)
        _write_version(stored, archives, current)
        spark.createDataFrame([(state,)], "state string").write.parquet(os.path.join(current, "input"))
        publish(spark, current)
    return spark.read.parquet(os.path.join(current, "candles"))


def _write_version(stored: DataFrame, archives: DataFrame, version: str) -> None:
    spark = stored.sparkSession

    def table(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(version, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    archives = archives.withColumn("symbol", F.upper("symbol"))
    parsed = table(ingest.parsed_members(archives), "parsed")
    outcomes = table(ingest.fetch_outcomes(archives, parsed), "outcomes")
    table(ingest.failures(outcomes), "failures")
    good = ingest.day_status(outcomes).where("loaded_archive_id is not null")
    days = table(good.select("symbol", F.col("archive_date").alias("trade_date"), "loaded_archive_id", "loaded_rows"), "loaded_days")

    loaded = ingest.loaded_rows(archives, outcomes, parsed)
    corrected = corrected_trades(stored, loaded, days.select("symbol", "trade_date"))
    path = os.path.join(version, "trades")
    write_partitioned(corrected, path, whole=True)
    table(bars.candles(read_partitioned(corrected, path), "1m").select(CANDLES), "candles")
