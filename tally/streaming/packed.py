"""Per-file sums, minima and maxima of packed files, kept up to date as blocks arrive.

Each block is reduced to one row (bytes, records, sum, min, max) by the same NumPy decoder as
the batch job, then a streaming aggregation per file merges blocks in any order and batch.  The
per-file state is one small row, checkpointed, so a restart neither loses nor double-counts
blocks.  Whether a file is torn is decided from its total length when the result is read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans.storage import fresh_dir
from tally.sources.packed import BLOCK_STATS_SCHEMA, _block_stats
from tally.streaming.changelog import (
    FILES_PER_TRIGGER,
    current_table,
    run_until_caught_up,
    stream_table,
    write_batch,
)

STATE_SCHEMA = (
    "file_name string, n_bytes bigint, n_values bigint, total decimal(30,0), "
    "min_value bigint, max_value bigint"
)


def file_stat_updates(blocks: DataFrame) -> DataFrame:
    """Streaming per-file totals over block rows ``file_name, block_offset, payload``."""
    per_block = blocks.select("file_name", "block_offset", "payload").mapInArrow(
        _block_stats, BLOCK_STATS_SCHEMA
    )
    return per_block.groupBy("file_name").agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("n_values").alias("n_values"),
        F.sum(F.col("total").cast("decimal(30,0)")).cast("decimal(30,0)").alias("total"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def finish(state: DataFrame) -> DataFrame:
    """Apply the torn-file rule to per-file totals."""
    torn = F.pmod(F.col("n_bytes"), F.lit(4)) != 0
    return state.select(
        "file_name",
        F.when(~torn, F.col("n_values")).alias("n_values"),
        F.when(~torn, F.col("total")).alias("total"),
        F.when(~torn, F.col("min_value")).alias("min_value"),
        F.when(~torn, F.col("max_value")).alias("max_value"),
        F.when(torn, F.lit("partial_record")).alias("error"),
    )


def packed_stats_stream(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    *,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Keep per-file stats of ``packed_blocks`` up to date; return the current table."""
    base = out or fresh_dir(spark, "packed-stream")
    changes = os.path.join(base, "changes")
    stream = stream_table(spark, tables_dir, "packed_blocks", max_files_per_trigger=max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)

    run_until_caught_up(file_stat_updates(stream), sink, os.path.join(base, "_checkpoint"))
    return finish(current_table(spark, changes, STATE_SCHEMA, ["file_name"]))
