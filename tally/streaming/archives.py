"""Trade archives loaded as fetches arrive.

Each micro-batch of fetched archives is read once (ZIP members parsed and validated), its
failed fetches are recorded, and for every pair and day the winning fetch so far is the latest
successful one by ``(fetched_at, archive_id)``, whatever the arrival order.  Days whose winner
changed in the batch are rewritten in the trade table with dynamic partition overwrite; a later
failed fetch changes nothing.  The winners are a snapshot table versioned by batch id, so a
replayed batch makes the same decisions and rewrites the same days with the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import ingest
from tally.operators.trades import TRADE_COLUMNS
from tally.plans.jobs import read_days, write_days
from tally.plans.storage import fresh_dir, path_exists
from tally.sources.archives import CSV_FIELDS
from tally.streaming.changelog import (
    FILES_PER_TRIGGER,
    latest_batch,
    run_until_caught_up,
    stream_table,
    write_batch,
)

WINNER_SCHEMA = "symbol string, trade_date date, archive_id bigint, fetched_at timestamp"


def archive_ingest_stream(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    *,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Keep ``<out>/trades`` holding each day's latest successful fetch; returns that table."""
    base = out or fresh_dir(spark, "archive-stream")
    winners_root = os.path.join(base, "winners")
    failures_root = os.path.join(base, "failures")
    trades_path = os.path.join(base, "trades")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        staged = os.path.join(base, "_staged", f"batch={batch_id}")
        batch.write.mode("overwrite").parquet(staged)
        fetched = spark_.read.parquet(staged)
        parsed = ingest.parsed_members(fetched)
        parsed.write.mode("overwrite").parquet(staged + "-parsed")
        parsed = spark_.read.parquet(staged + "-parsed")
        outcomes = ingest.fetch_outcomes(fetched, parsed)
        write_batch(ingest.failures(outcomes), failures_root, batch_id)

        candidates = outcomes.filter(F.col("error").isNull()).select(
            "symbol", F.col("archive_date").alias("trade_date"), "archive_id", "fetched_at"
        )
        previous = latest_batch(spark_, winners_root, WINNER_SCHEMA, before=batch_id)
        order = F.struct("fetched_at", "archive_id")
        merged = (
            previous.unionByName(candidates)
            .groupBy("symbol", "trade_date")
            .agg(F.max_by(F.struct("archive_id", "fetched_at"), order).alias("w"))
            .select("symbol", "trade_date", "w.archive_id", "w.fetched_at")
        )
        write_batch(merged, winners_root, batch_id)
        current = latest_batch(spark_, winners_root, WINNER_SCHEMA, before=batch_id + 1)
        changed = current.join(previous, ["symbol", "trade_date", "archive_id"], "left_anti")
        write_days(parsed, outcomes, changed.select("symbol", "trade_date", "archive_id"), trades_path)

    stream = stream_table(spark, tables_dir, "trade_archives", max_files_per_trigger=max_files_per_trigger)
    run_until_caught_up(stream, sink, os.path.join(base, "_checkpoint"), output_mode="append")
    if not path_exists(spark, trades_path):  # no archive has arrived yet
        fields = ", ".join(f"{name} {kind}" for name, kind in CSV_FIELDS)
        return spark.createDataFrame([], f"symbol string, trade_date date, {fields}").select(*TRADE_COLUMNS)
    return read_days(spark, trades_path)
