"""Packed u32 files: byte order, empty and torn files, splits, round trips and statistics."""

from __future__ import annotations

import os

import numpy as np
import pytest

from helpers import spark_rows
from tally.operators import integers
from tally.plans import jobs

BLOCK_SCHEMA = "file_name string, block_offset bigint, payload binary"


def blocks_of(spark, files: dict[str, bytes], block: int = 65_536):
    rows = []
    for name, data in files.items():
        if not data:
            rows.append((name, 0, b""))
        for off in range(0, len(data), block):
            rows.append((name, off, data[off : off + block]))
    return spark.createDataFrame(rows, BLOCK_SCHEMA)


SAMPLE = bytes.fromhex("00000001" "80000000" "FFFFFFFF" "00000100")


def test_hand_computed_stats(spark):
    got = spark_rows(integers.integer_stats(blocks_of(spark, {"a": SAMPLE})))
    assert got == [(4, 6442451200, 1, 4294967295)]


def test_empty_and_torn_files(spark):
    files = {"a": SAMPLE, "empty": b"", "torn": bytes.fromhex("00000001" "0000")}
    stats = {r.file_name: tuple(r)[1:] for r in integers.file_stats(blocks_of(spark, files)).collect()}
    assert stats["empty"] == (0, 0, None, None, None)
    assert stats["torn"] == (None, None, None, None, "partial_record")
    assert stats["a"][0] == 4
    overall = spark_rows(integers.integer_stats(blocks_of(spark, files)))
    assert overall == [(4, 6442451200, 1, 4294967295)]
    none = spark_rows(integers.integer_stats(blocks_of(spark, {"empty": b""})))
    assert none == [(0, 0, None, None)]


def test_exact_median_matches_numpy(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 2**32, size=777, dtype=np.uint64)
    b = np.full(100, 4294967295, dtype=np.uint64)
    data = {"a": a.astype(">u4").tobytes(), "b": b.astype(">u4").tobytes(), "t": b"\x00\x01"}
    allv = np.sort(np.concatenate([a, b]))
    want = int(allv[(allv.size + 1) // 2 - 1])
    got = spark_rows(integers.exact_median(blocks_of(spark, data, 64)))
    assert got == [(877, want)]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(21)
    a = rng.integers(0, 2**32, size=3001, dtype=np.uint64)
    b = rng.integers(0, 40, size=500, dtype=np.uint64)  # many repeats in one high bucket
    data = {"a": a.astype(">u4").tobytes(), "b": b.astype(">u4").tobytes(), "t": b"\x00\x00\x01"}
    got = {r.q: r.value for r in integers.exact_quantiles(blocks_of(spark, data, 256)).collect()}
    allv = np.sort(np.concatenate([a, b]))
    n = allv.size
    for q in (0.01, 0.25, 0.5, 0.75, 0.99):
        assert got[q] == int(allv[max(1, int(np.ceil(q * n))) - 1])
    assert integers.exact_quantiles(blocks_of(spark, {"e": b""})).count() == 0


def test_approx_distinct_from_blocks(spark):
    rng = np.random.default_rng(13)
    runs = np.repeat(rng.integers(0, 2**32, size=300, dtype=np.uint64), 40)
    small = rng.integers(0, 700, size=20_000, dtype=np.uint64)
    data = {"runs": runs.astype(">u4").tobytes(), "small": small.astype(">u4").tobytes(), "t": b"\x01"}
    row = integers.approx_distinct_blocks(blocks_of(spark, data, 4096)).first()
    d = np.unique(np.concatenate([runs, small])).size
    assert row.n_values == runs.size + small.size
    assert abs(row.approx_distinct - d) <= 0.05 * d
    empty = integers.approx_distinct_blocks(blocks_of(spark, {"e": b""})).first()
    assert (empty.n_values, empty.approx_distinct) == (0, 0)


def packed_table(spark, folder: str, files: dict[str, bytes]) -> str:
    blocks_of(spark, files).write.parquet(os.path.join(folder, "packed_blocks.parquet"))
    return folder


def test_sort_job_reports_torn_files(spark, scratch):
    tables = packed_table(spark, scratch, {"a": SAMPLE, "torn": b"\0\0\0\1\7"})
    out = os.path.join(scratch, "out")
    got = jobs.packed_sort_job(spark, tables, out)
    assert spark_rows(got) == [(0, 1), (1, 256), (2, 2147483648), (3, 4294967295)]
    assert [r.file_name for r in spark.read.parquet(os.path.join(out, "rejected")).collect()] == ["torn"]
