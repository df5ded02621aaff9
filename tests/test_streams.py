"""Streaming jobs: inputs split over files arriving in any order, and stops and restarts.

Each test writes a table as a folder of several Parquet files, runs the stream over part of
them, adds the rest and runs again with the same folder and checkpoint; the final result must
equal the batch result over all rows.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_rows_close, rows_of, spark_rows
from tally.operators import articles, integers, trades
from tally.plans import text_reports
from tally.streaming import articles as article_streams
from tally.streaming import bursts
from tally.streaming import packed as packed_streams


def write_parts(spark, folder: str, parts: list) -> None:
    """Write each DataFrame in ``parts`` as one more Parquet file of the table folder."""
    os.makedirs(folder, exist_ok=True)
    start = len([f for f in os.listdir(folder) if f.startswith("part")])
    for i, part in enumerate(parts):
        tmp = folder + f"_tmp{start + i}"
        part.coalesce(1).write.mode("overwrite").parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, name), os.path.join(folder, f"part-{start + i:04d}.parquet"))


def plain_bursts(rows, gap: int, least: int) -> list[tuple]:
    """Bursts of ``(symbol, trade_id, timestamp, price, quantity)`` rows, pair by pair in time order."""
    by_symbol = {}
    for symbol, trade_id, *rest in rows:
        by_symbol.setdefault(symbol.upper(), {})[trade_id] = rest
    found = []
    for symbol, trades_ in by_symbol.items():
        run = []
        for row in [*sorted(trades_.values()), [float("inf"), 0, 0]]:
            if run and row[0] - run[-1][0] >= gap:
                if len(run) >= least:
                    prices = [p for _, p, _ in run]
                    found.append((symbol, run[0][0], run[-1][0], len(run), sum(q for *_, q in run), min(prices), max(prices)))
                run = []
            run.append(row)
    return found


def test_bursts_equal_a_plain_version_in_any_order(spark, sf001, scratch):
    """Made-up trades around the turn of two hours, and real ones, arriving in random order with a restart."""
    raw = spark.read.parquet(f"{sf001}/spot_trades.parquet")
    first = raw.limit(1).drop("symbol", "trade_id", "timestamp").crossJoin(spark.range(1))
    hour = 1_740_963_600_000
    made = [(s, i, hour + t) for s, step in (("edge", 700), ("EDGE2", 999), ("gap", 1000), ("Calm", 60_000)) for i, t in enumerate(range(-8000, 9000, step))]
    made += [("day", i, hour + i * 900) for i in range(9000)]
    extra = spark.createDataFrame(made, "symbol string, trade_id long, timestamp long").withColumn("id", F.lit(0).cast("long"))
    rows = raw.unionByName(extra.join(first, "id").select(raw.columns)).withColumn("part", F.crc32(F.concat("trade_id", "symbol")) % 6)
    rows = rows.cache()
    table, out = os.path.join(scratch, "tables", "spot_trades.parquet"), os.path.join(scratch, "out")
    parts = [rows.where(F.col("part") == i).drop("part") for i in range(6)]
    write_parts(spark, table, parts[:3])
    bursts.trade_bursts_stream(spark, os.path.dirname(table), out, max_files_per_trigger=2)
    write_parts(spark, table, [*parts[3:], parts[1]])
    got = bursts.trade_bursts_stream(spark, os.path.dirname(table), out, max_files_per_trigger=2)
    want = plain_bursts([tuple(r) for r in rows.select("symbol", "trade_id", "timestamp", "price", "quantity").collect()], 1000, 10)
    assert len({w[0] for w in want}) > 3
    assert_rows_close(spark_rows(got), rows_of(want))


@pytest.mark.parametrize("run", [ bursts.trade_bursts_stream])
def test_trade_streams_work_on_each_trade_once(spark, scratch, run):
    """Made-up trades of one hour, dealt over three files, the last of which repeats one of the first."""
    rows = spark.range(300).selectExpr(
        "'AB' symbol", "id trade_id", "1.0D price", "2.0D quantity", "2.0D quote_qty", "id * 100 timestamp", "id % 2 = 0 is_buyer_maker"
    )
    table, out = os.path.join(scratch, "tables", "spot_trades.parquet"), os.path.join(scratch, "out")
    write_parts(spark, table, [rows.where(f"trade_id % 3 = {i}") for i in range(3)] + [rows.where("trade_id < 50")])
    got = run(spark, os.path.dirname(table), out, max_files_per_trigger=1)
    assert got.agg(F.sum("num_trades")).first()[0] == 300
    changes = spark.read.parquet(os.path.join(out, "changes"))
    assert changes.selectExpr("count(distinct batch)", "sum(num_trades)").first() == (3, 300)


def test_packed_stream(spark, sf001, scratch):
    blocks = spark.read.parquet(f"{sf001}/packed_blocks.parquet")
    table = os.path.join(scratch, "tables", "packed_blocks.parquet")
    ids = sorted(r.block_id for r in blocks.select("block_id").collect())
    write_parts(spark, table, [blocks.filter(F.col("block_id") == i) for i in reversed(ids[1:])])
    out = os.path.join(scratch, "p")
    packed_streams.packed_stats_stream(spark, os.path.dirname(table), out, max_files_per_trigger=1)
    write_parts(spark, table, [blocks.filter(F.col("block_id") == ids[0])])
    got = packed_streams.packed_stats_stream(spark, os.path.dirname(table), out, max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(integers.file_stats(blocks))


def test_article_streams(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/dump_lines.parquet")
    table = os.path.join(scratch, "tables", "dump_lines.parquet")
    # Lines arrive in five shuffled slices; the slice holding line 1 comes last.
    slices = [lines.filter(F.pmod(F.col("line_no") * 7, F.lit(5)) == k) for k in (4, 2, 0, 3, 1)]
    write_parts(spark, table, slices[:3])
    out_a, out_w = os.path.join(scratch, "a"), os.path.join(scratch, "w")
    article_streams.article_stream_load(spark, os.path.dirname(table), out_a, max_files_per_trigger=1)
    article_streams.article_stream_word_counts(spark, os.path.dirname(table), out_w, max_files_per_trigger=1)
    write_parts(spark, table, slices[3:])
    got_a = article_streams.article_stream_load(spark, os.path.dirname(table), out_a, max_files_per_trigger=1)
    got_w = article_streams.article_stream_word_counts(spark, os.path.dirname(table), out_w, max_files_per_trigger=1)

    want_a = articles.assemble_articles(lines.select("file_name", "line_no", "line"))
    assert spark_rows(got_a) == spark_rows(want_a)
    # Articles emitted while streaming (before the end-of-input flush) are complete and final.
    streamed = spark.read.parquet(os.path.join(out_a, "articles")).drop("batch")
    assert streamed.count() >= want_a.count() - 2
    assert spark_rows(streamed.join(want_a, list(want_a.columns), "left_anti")) == []
    assert got_a.count() == got_a.select("file_name", "line_no").distinct().count()
    want_w = text_reports.russian_word_frequencies(spark, sf001)
    assert spark_rows(got_w) == spark_rows(want_w)


def test_archive_stream_keeps_latest_success_whatever_the_order(spark, scratch):
    import datetime as dt

    from test_archives import ARCHIVE_SCHEMA, GOOD, fetch, zipped

    from tally.streaming import archives as archive_streams

    later = zipped(GOOD.replace("100.5", "100.75"))
    # Made-up fetches of one day: the later success arrives first, the earlier success after it,
    # then a failed fetch that is later than both.
    arrivals = [
        [fetch(8, 9, 5, 200, later)],
        [fetch(7, 9, 1, 200, zipped(GOOD)), fetch(1, 3, 1, 200, zipped(GOOD))],
        [fetch(9, 9, 9, 404, None), fetch(3, 5, 1, 200, b"<html>503</html>")],
    ]
    table = os.path.join(scratch, "tables", "trade_archives.parquet")
    out = os.path.join(scratch, "arch")
    write_parts(spark, table, [spark.createDataFrame(arrivals[0], ARCHIVE_SCHEMA)])
    archive_streams.archive_ingest_stream(spark, os.path.dirname(table), out, max_files_per_trigger=1)
    write_parts(spark, table, [spark.createDataFrame(rows, ARCHIVE_SCHEMA) for rows in arrivals[1:]])
    got = archive_streams.archive_ingest_stream(spark, os.path.dirname(table), out, max_files_per_trigger=1)

    day9 = sorted((r.trade_id, r.price) for r in got.filter(F.col("trade_date") == dt.date(2025, 3, 9)).collect())
    assert day9 == [(1, 100.75), (2, 101.0)]
    assert got.filter(F.col("trade_date") == dt.date(2025, 3, 3)).count() == 2
    assert got.count() == 4
    failures = spark.read.parquet(os.path.join(out, "failures")).select("archive_id", "error").collect()
    assert sorted((r.archive_id, r.error) for r in failures) == [(3, "bad_archive"), (9, "not_found")]


def test_changelog_snapshots_keep_the_current_table(spark, scratch):
    from tally.streaming.changelog import current_table, write_batch

    root = os.path.join(scratch, "log")
    schema = "k string, v bigint"
    for b in range(5):
        rows = [("a", b), (f"only{b}", b)] + ([("z", 100 + b)] if b % 2 == 0 else [])
        write_batch(spark.createDataFrame(rows, schema), root, b)
    want = {("a", 4), ("z", 104)} | {(f"only{b}", b) for b in range(5)}
    first = current_table(spark, root, schema, ["k"], snapshot_every=3)
    assert {tuple(r) for r in first.collect()} == want
    assert os.path.isdir(os.path.join(root, "snapshot=4"))
    write_batch(spark.createDataFrame([("a", 50)], schema), root, 5)
    again = current_table(spark, root, schema, ["k"], snapshot_every=3)
    assert {tuple(r) for r in again.collect()} == (want - {("a", 4)}) | {("a", 50)}
