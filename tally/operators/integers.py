"""Exact and approximate statistics of packed unsigned 32-bit values.

Sums, minima and maxima are reduced per block inside the decoder, so only one small row per
64 KiB block reaches Spark's aggregation.  Totals are ``decimal(30,0)``: a ``long`` sum can
overflow past 8 GiB of input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.plans.storage import cut_lineage
from tally.sources.packed import block_distinct_values, block_histogram, block_stats, whole_file_list

TOTAL_TYPE = "decimal(30,0)"


def file_stats(blocks: DataFrame) -> DataFrame:
    """Per file: ``file_name, n_values, total, min_value, max_value, error``.

    A torn file (length not a multiple of 4) gets ``error = 'partial_record'`` and nulls
    elsewhere; it fails alone.  An empty file gives 0, 0, null, null.
    """
    per_file = block_stats(blocks).groupBy("file_name").agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("n_values").alias("n_values"),
        F.sum(F.col("total").cast(TOTAL_TYPE)).cast(TOTAL_TYPE).alias("total"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    torn = F.pmod(F.col("n_bytes"), F.lit(4)) != 0
    return per_file.select(
        "file_name",
        F.when(~torn, F.col("n_values")).alias("n_values"),
        F.when(~torn, F.col("total")).alias("total"),
        F.when(~torn, F.col("min_value")).alias("min_value"),
        F.when(~torn, F.col("max_value")).alias("max_value"),
        F.when(torn, F.lit("partial_record")).alias("error"),
    )


def integer_stats(blocks: DataFrame) -> DataFrame:
    """One row over all whole files: ``n_values, total, min_value, max_value``.

    With no values: 0, 0, null, null.  The result does not depend on how bytes are split into
    blocks, files or partitions.
    """
    return (
        file_stats(blocks)
        .filter(F.col("error").isNull())
        .agg(
            F.coalesce(F.sum("n_values"), F.lit(0)).cast("long").alias("n_values"),
            F.coalesce(F.sum("total"), F.lit(0)).cast(TOTAL_TYPE).alias("total"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def values_stats(values: DataFrame, col: str = "value") -> DataFrame:
    """Exact ``n_values, total, min_value, max_value`` of an integer column of any DataFrame."""
    return values.agg(
        F.count(col).alias("n_values"),
        F.coalesce(F.sum(F.col(col).cast(TOTAL_TYPE)), F.lit(0)).cast(TOTAL_TYPE).alias("total"),
        F.min(col).alias("min_value"),
        F.max(col).alias("max_value"),
    )


def _whole_histogram(
    blocks: DataFrame, level: int, select_hi: tuple[int, ...] = (), keep: DataFrame | None = None
) -> DataFrame:
    keep = keep if keep is not None else whole_file_list(blocks)
    hist = block_histogram(blocks.join(keep, "file_name", "left_semi"), level=level, select_hi=select_hi)
    return hist.groupBy("hi", "bucket").agg(F.sum("n").alias("n"))


def _counts(hist: DataFrame) -> dict[int, np.ndarray]:
    """A bounded histogram (at most 65,536 buckets per high value) as arrays on the driver."""
    out: dict[int, np.ndarray] = {}
    for row in hist.collect():
        arr = out.setdefault(int(row["hi"]), np.zeros(1 << 16, dtype=np.int64))
        arr[int(row["bucket"])] = int(row["n"])
    return out


def _find(counts: np.ndarray, rank: int) -> tuple[int, int]:
    """Bucket holding the ``rank``-th value (1-based) and the rank inside that bucket."""
    upto = np.cumsum(counts)
    bucket = int(np.searchsorted(upto, rank, side="left"))
    before = int(upto[bucket - 1]) if bucket else 0
    return bucket, rank - before


def values_at_ranks(blocks: DataFrame, ranks_of) -> tuple[int, dict]:
    """Exact values at 1-based ranks over all whole files, by two 16-bit radix passes.

    ``ranks_of(n)`` maps the value count to the ranks wanted.  Pass one counts values per high
    16 bits, pass two per low 16 bits inside the (few) high buckets that hold a wanted rank;
    both are NumPy counts per block, and only the bounded histograms reach the driver.  Returns
    ``(n, {rank: value})``.
    """
    keep = whole_file_list(blocks)
    high = _counts(_whole_histogram(blocks, 0, keep=keep)).get(0, np.zeros(1 << 16, dtype=np.int64))
    n = int(high.sum())
    if not n:
        return 0, {}
    wanted = sorted(set(ranks_of(n)))
    located = {r: _find(high, r) for r in wanted}
    low = _counts(_whole_histogram(blocks, 1, tuple(sorted({hi for hi, _ in located.values()})), keep=keep))
    values = {}
    for r, (hi, within) in located.items():
        lo, _ = _find(low[hi], within)
        values[r] = (hi << 16) | lo
    return n, values


def exact_median(blocks: DataFrame) -> DataFrame:
    """One row: ``n_values`` and ``median``, the value at rank ``ceil(n / 2)`` (null if none).

    Exact selection with :func:`values_at_ranks`: no sort, and no task ever holds more than one
    block's values.
    """
    spark = blocks.sparkSession
    n, values = values_at_ranks(blocks, lambda n: [(n + 1) // 2])
    median = values[(n + 1) // 2] if n else None
    return spark.createDataFrame([(n, median)], "n_values bigint, median bigint")


def exact_quantiles(
    blocks: DataFrame, quantiles: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99)
) -> DataFrame:
    """One row per quantile, ``q, value``: the value at rank ``max(1, ceil(q * n))``.

    Exact, from the same two radix passes as the median, so the values' rank covers ``q * n``;
    no rows when there are no values.
    """
    spark = blocks.sparkSession
    qs = [float(q) for q in quantiles]

    def ranks(n: int) -> list[int]:
        return [max(1, math.ceil(q * n)) for q in qs]

    n, values = values_at_ranks(blocks, ranks)
    rows = [(q, values[r]) for q, r in zip(qs, ranks(n))] if n else []
    return spark.createDataFrame(rows, "q double, value bigint")


def approx_distinct_blocks(blocks: DataFrame, *, rsd: float = 0.01) -> DataFrame:
    """:func:`approx_distinct` over the whole files of a block table.

    Blocks are first reduced to their distinct values with counts, so the count stays exact and
    the HyperLogLog sees each value once per block instead of once per occurrence.
    """
    keep = whole_file_list(blocks)
    per_block = block_distinct_values(blocks.join(keep, "file_name", "left_semi"))
    return per_block.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_values"),
        F.approx_count_distinct("value", rsd).alias("_d"),
    ).select("n_values", F.least(F.col("_d"), F.col("n_values")).alias("approx_distinct"))


def approx_distinct(values: DataFrame, col: str = "value", *, rsd: float = 0.01) -> DataFrame:
    """One row: exact ``n_values`` and a HyperLogLog++ estimate ``approx_distinct``.

    The estimate's relative standard deviation is ``rsd``; it is capped at ``n_values``.
    """
    return values.agg(
        F.count(col).alias("n_values"),
        F.approx_count_distinct(col, rsd).alias("_d"),
    ).select("n_values", F.least(F.col("_d"), F.col("n_values")).alias("approx_distinct"))


def approx_quantiles(
    values: DataFrame,
    col: str = "value",
    *,
    quantiles: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """One row per quantile: ``q, value`` (no rows when there are no values).

    ``percentile_approx`` merges per-partition summaries; rank error is at most
    ``n / accuracy``.
    """
    qs = [float(q) for q in quantiles]
    summary = values.agg(
        F.count(col).alias("_n"), F.percentile_approx(col, qs, accuracy).alias("_v")
    ).filter(F.col("_n") > 0)
    return summary.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))).alias(
            "z"
        )
    ).select(F.col("z.q").alias("q"), F.col("z.value").cast("long").alias("value"))


def value_histogram(blocks: DataFrame) -> DataFrame:
    """Exact counts of values per 65,536-wide bucket over all whole files: ``bucket_start, n``.

    ``bucket_start`` is the smallest value of the bucket (its high 16 bits shifted back).  Each
    block is counted in NumPy; Spark only adds at most 65,536 rows per block.
    """
    return _whole_histogram(blocks, 0).select(
        (F.col("bucket") * F.lit(65_536)).alias("bucket_start"), F.col("n").cast("long").alias("n")
    )


def sorted_runs(blocks: DataFrame) -> DataFrame:
    """All values of the whole files in ascending order, as runs of equal values: ``start, value, n``.

    ``start`` is the 0-based position of a run's first value.  Each block is reduced to its distinct
    values first, and positions come from prefix sums: over the 65,536 possible high halves, then
    within each of them.  No step depends on how often a value occurs.
    """
    keep = whole_file_list(blocks)
    distinct = block_distinct_values(blocks.join(keep, "file_name", "left_semi"))
    counts = distinct.groupBy("value").agg(F.sum("n").alias("n")).withColumn("high", F.shiftright("value", 16))
    counts = cut_lineage(counts)
    before = Window.orderBy("high").rowsBetween(Window.unboundedPreceding, -1)
    highs = counts.groupBy("high").agg(F.sum("n").alias("total"))
    highs = highs.select("high", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("high").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.withColumn("earlier", F.coalesce(F.sum("n").over(within), F.lit(0))).join(F.broadcast(highs), "high")
    return placed.select((F.col("first") + F.col("earlier")).alias("start"), "value", "n")
