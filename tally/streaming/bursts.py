"""Bursts of rapid trading, kept up to date while trades arrive in any order.

A run is a series of trades of one pair, each less than ``gap_ms`` after the one before.  Each batch
stores the runs that its new trades make inside every hour.  Runs of several batches that overlap or lie
less than ``gap_ms`` apart are one run, so a late trade may extend a run or join two.  Runs that meet at
the turn of an hour are joined last: at most two runs of an hour reach its ends, so that step stays small.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.timeops import time_bucket
from tally.plans.storage import fresh_dir, new_version, publish
from tally.streaming.changelog import FILES_PER_TRIGGER, current_table, stream_table
from tally.streaming.trades import maintain

GAP_MS = 1000
LEAST_TRADES = 10
HOUR_MS = 3_600_000
RUNS_SCHEMA = (
    "symbol string, hour bigint, start_time bigint, end_time bigint, num_trades bigint, volume double, low double, high double"
)


def _joined(parts: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    """Runs made of ``parts`` (runs with ``keys``) that overlap or follow one another by less than ``gap_ms``."""
    order = Window.partitionBy(*keys).orderBy("start_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.col("start_time") - F.max("end_time").over(before) >= gap_ms
    numbered = parts.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("run", F.sum("apart").over(order))
    return numbered.groupBy(*keys, "run").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("num_trades").alias("num_trades"),
        F.sum("volume").alias("volume"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ).drop("run")


def hourly_runs(trades: DataFrame, *, gap_ms: int = GAP_MS) -> DataFrame:
    """The runs inside each hour of distinct ``trades``, one per row with its ``symbol`` and ``hour``.

    Trades of one millisecond are merged first, so an hour of the busiest pair is a few million rows.
    """
    moments = trades.groupBy("symbol", time_bucket("timestamp", HOUR_MS).alias("hour"), F.col("timestamp").alias("start_time")).agg(
        F.first("timestamp").alias("end_time"),
        F.count("*").alias("num_trades"),
        F.sum("quantity").alias("volume"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    return merged_runs(moments, gap_ms=gap_ms)


def merged_runs(parts: DataFrame, *, gap_ms: int = GAP_MS) -> DataFrame:
    """The runs inside each hour from runs of parts of its trades."""
    return _joined(parts, ["symbol", "hour"], gap_ms)


def bursts(runs: DataFrame, *, gap_ms: int = GAP_MS, least_trades: int = LEAST_TRADES) -> DataFrame:
    """Runs of at least ``least_trades`` trades, those across hours joined, from :func:`merged_runs`."""
    early = F.col("start_time") < F.col("hour") + gap_ms
    late = F.col("end_time") + gap_ms > F.col("hour") + HOUR_MS
    inner = runs.where(~(early | late)).drop("hour")
    across = _joined(runs.where(early | late).drop("hour"), ["symbol"], gap_ms)
    return inner.unionByName(across).where(F.col("num_trades") >= least_trades)


def trade_bursts_stream(
    spark: SparkSession, tables_dir: str, out: str | None = None, *, max_files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Keep the bursts of ``spot_trades`` up to date and return them all.

    A burst is a run of at least 10 trades with less than a second between them.  ``<out>/changes``
    holds the runs that each batch added, a new version in ``<out>/bursts`` the bursts after each run.
    Restarting with the same ``out`` goes on after the last finished batch.  Returns ``symbol,
    start_time, end_time, num_trades, volume, low, high``.
    """
    base = out or fresh_dir(spark, "bursts-stream")
    stream = stream_table(spark, tables_dir, "spot_trades", max_files_per_trigger=max_files_per_trigger)
    maintain(stream, base, ["symbol", "trade_id", "price", "quantity", "timestamp"], hourly_runs)
    changes = os.path.join(base, "changes")
    version = new_version(spark, os.path.join(base, "bursts"))
    bursts(current_table(spark, changes, RUNS_SCHEMA, merge=merged_runs)).write.parquet(version)
    publish(spark, version)
    return spark.read.parquet(version)
