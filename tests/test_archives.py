"""Trade archives: ZIP reading, CSV validation, fetch outcomes, day winners and ingest reruns.

All archive payloads here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from tally.operators import ingest
from tally.plans import archive_reports, jobs
from tally.sources import archives
from tally.streaming.archives import archive_ingest_stream

ARCHIVE_SCHEMA = (
    "archive_id bigint, symbol string, archive_date date, url string, fetched_at timestamp, "
    "http_status int, payload binary"
)

GOOD = "1,100.5,2.0,201.0,1741000000000,True,true\n2,101.0,1.0,101.0,1741000000100,False,FALSE\n"


def zipped(text: str, name: str = "X-trades.csv") -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(name, text)
    return buf.getvalue()


def fetch(aid, day, hour, status, payload, symbol="XUSD"):
    return (
        aid,
        symbol,
        dt.date(2025, 3, day),
        f"https://archive.exchange.example/{symbol}-{day}.zip",
        dt.datetime(2025, 3, day + 1, hour),
        status,
        payload,
    )


ROWS = [
    fetch(1, 3, 1, 200, zipped(GOOD)),  # good day
    fetch(2, 4, 1, 404, None),  # missing
    fetch(3, 5, 1, 200, b"<html><body>503</body></html>"),  # an error page, not a ZIP
    fetch(4, 6, 1, 200, zipped(GOOD)[:-30]),  # truncated ZIP
    fetch(5, 7, 1, 200, zipped(GOOD + "3,n/a,1.0,1.0,1741000000200,True,True\n")),  # bad price
    fetch(6, 8, 1, 200, zipped("trade_id,price,quantity,quote_qty,time,m,b\n" + GOOD)),  # header
    fetch(7, 9, 1, 200, zipped(GOOD)),  # day 9: first success
    fetch(8, 9, 5, 200, zipped(GOOD.replace("100.5", "100.75") + "\r\n\n")),  # later success wins
    fetch(9, 9, 9, 404, None),  # a later failure changes nothing
]


@pytest.fixture()
def fetched(spark):
    return spark.createDataFrame(ROWS, ARCHIVE_SCHEMA)


def test_outcomes(spark, fetched):
    got = {r.archive_id: (r.error, r.n_rows) for r in ingest.fetch_outcomes(fetched).collect()}
    assert got == {
        1: (None, 2),
        2: ("not_found", 0),
        3: ("bad_archive", 0),
        4: ("bad_archive", 0),
        5: ("bad_row", 0),
        6: ("bad_row", 0),
        7: (None, 2),
        8: (None, 2),
        9: ("not_found", 0),
    }


def test_csv_read_gives_nulls_for_bad_fields(spark, fetched):
    parsed = ingest.parsed_members(fetched).filter(F.col("line_no").isNotNull())
    rows = {(r.archive_id, r.line_no): r for r in parsed.collect()}
    assert 3 not in {k[0] for k in rows} and 4 not in {k[0] for k in rows}
    header = rows[(6, 1)]
    assert header.trade_id is None and header.price is None and not header.valid
    bad = rows[(5, 3)]
    assert bad.price is None and bad.trade_id == 3 and bad.quantity == 1.0 and not bad.valid
    good = rows[(1, 2)]
    assert (good.trade_id, good.price, good.is_buyer_maker, good.is_best_match) == (2, 101.0, False, False)
    assert rows[(8, 1)].price == 100.75 and (8, 3) not in rows


def test_day_status_and_report(spark, fetched):
    outcomes = ingest.fetch_outcomes(fetched)
    status = {r.archive_date.day: (r.n_fetches, r.loaded_archive_id, r.loaded_rows) for r in ingest.day_status(outcomes).collect()}
    assert status[3] == (1, 1, 2)
    assert status[4] == (1, None, 0)
    assert status[9] == (3, 8, 2)
    report = spark_rows(ingest.ingest_report(outcomes))
    assert report == [("XUSD", 7, 2)]


def test_manifest(spark, sf0001):
    m = archive_reports.manifest(spark, sf0001)
    assert m.count() == 40 * 14
    row = m.filter((F.col("symbol") == "ZORVUSDQ") & (F.col("archive_date") == "2025-03-05")).first()
    assert row.url.endswith("/ZORVUSDQ/ZORVUSDQ-trades-2025-03-05.zip")


def test_fetch_file_urls(spark, scratch):
    good = os.path.join(scratch, "good.zip")
    body = zipped(GOOD)
    with open(good, "wb") as fh:
        fh.write(body)
    manifest = spark.createDataFrame(
        [("XUSD", dt.date(2025, 3, 3), f"file://{good}"), ("XUSD", dt.date(2025, 3, 4), f"file://{scratch}/none.zip")],
        "symbol string, archive_date date, url string",
    )
    got = {r.archive_date.day: r for r in archives.fetch_archives(manifest, max_parallel=2).collect()}
    assert got[3].payload == body and got[3].error is None
    assert got[4].payload is None and got[4].error is not None


def test_ingest_job_rerun_and_late_success(spark, scratch, fetched):
    out = os.path.join(scratch, "ingest")
    first = jobs.archive_ingest_job(spark, "", out, archives=fetched)
    assert spark_rows(first.groupBy("trade_date").count()) == [("2025-03-03", 2), ("2025-03-09", 2)]
    assert first.filter(F.col("trade_date") == "2025-03-09").agg(F.max("price")).first()[0] == 101.0
    failures = spark.read.parquet(os.path.join(out, "failures"))
    assert failures.count() == 6
    again = jobs.archive_ingest_job(spark, "", out, archives=fetched)
    assert spark_rows(again) == spark_rows(first)
    assert spark.read.parquet(os.path.join(out, "_parsed")).count() == 0  # nothing was unzipped again
    assert spark.read.parquet(os.path.join(out, "failures")).count() == 6
    # A newer successful fetch of day 3 replaces that day only.
    newer = spark.createDataFrame(
        ROWS + [fetch(10, 3, 23, 200, zipped("9,50.0,1.0,50.0,1741000000000,True,True\n"))], ARCHIVE_SCHEMA
    )
    third = jobs.archive_ingest_job(spark, "", out, archives=newer)
    day3 = third.filter(F.col("trade_date") == "2025-03-03").collect()
    assert [r.trade_id for r in day3] == [9]
    assert third.filter(F.col("trade_date") == "2025-03-09").count() == 2
    assert {r.archive_id for r in spark.read.parquet(os.path.join(out, "_parsed")).collect()} == {10}


def test_ingest_job_reads_an_earlier_fetch_again_when_its_day_needs_it(spark, scratch, fetched):
    out = os.path.join(scratch, "ingest")
    first = spark_rows(jobs.archive_ingest_job(spark, "", out, archives=fetched))
    late = max(r.archive_id for r in spark.read.parquet(os.path.join(out, "_loaded_days")).collect() if r.trade_date.day == 9)
    got = jobs.archive_ingest_job(spark, "", out, archives=fetched.where(F.col("archive_id") != late))
    other = os.path.join(scratch, "other")
    want = jobs.archive_ingest_job(spark, "", other, archives=fetched.where(F.col("archive_id") != late))
    assert spark_rows(got) == spark_rows(want) != first


def test_newer_archive_without_lines_empties_its_day(spark, scratch, fetched):
    newer = spark.createDataFrame(ROWS + [fetch(10, 3, 23, 200, zipped(""))], ARCHIVE_SCHEMA)
    out = os.path.join(scratch, "ingest")
    assert jobs.archive_ingest_job(spark, "", out, archives=fetched).count() == 4
    for _ in range(2):
        got = jobs.archive_ingest_job(spark, "", out, archives=newer)
        assert spark_rows(got.groupBy("trade_date").count()) == [("2025-03-09", 2)]

    table = os.path.join(scratch, "trade_archives.parquet")
    out = os.path.join(scratch, "stream")
    fetched.coalesce(1).write.parquet(table)
    assert archive_ingest_stream(spark, scratch, out).count() == 4
    newer.where("archive_id = 10").coalesce(1).write.mode("append").parquet(table)
    got = archive_ingest_stream(spark, scratch, out)
    assert spark_rows(got.groupBy("trade_date").count()) == [("2025-03-09", 2)]


def test_member_lines_keep_numbering_and_strip_line_ends():
    payload = zipped("a,b\r\n\nc\rstill c\n\nlast")
    assert list(archives._member_lines(payload)) == [(1, "a,b"), (2, ""), (3, "c\rstill c"), (4, ""), (5, "last")]


def test_read_trades_csv(spark, scratch):
    path = os.path.join(scratch, "day.csv")
    with open(path, "w") as fh:
        fh.write(GOOD + "7,n/a,1.0,1.0,1741000000300,True,True\n")
    rows = {r.trade_id: r for r in archives.read_trades_csv(spark, path).collect()}
    assert rows[1].price == 100.5 and rows[1].valid
    assert rows[7].price is None and not rows[7].valid


def test_reconciliation(spark, fetched):
    outcomes = ingest.fetch_outcomes(fetched)
    parsed = ingest.parsed_members(fetched)
    loaded = ingest.loaded_rows(fetched, outcomes, parsed)
    # A made-up stored table: day 3 matches, day 9 has one changed price and one extra trade.
    stored = spark.createDataFrame(
        [
            ("xusd", dt.date(2025, 3, 3), 1, 100.5, 2.0),
            ("XUSD", dt.date(2025, 3, 3), 2, 101.0, 1.0),
            ("XUSD", dt.date(2025, 3, 9), 1, 100.5, 2.0),
            ("XUSD", dt.date(2025, 3, 9), 2, 101.0, 1.0),
            ("XUSD", dt.date(2025, 3, 9), 5, 1.0, 1.0),
            ("XUSD", dt.date(2025, 3, 20), 9, 1.0, 1.0),
        ],
        "symbol string, trade_date date, trade_id bigint, price double, quantity double",
    )
    got = {r.trade_date.day: tuple(r)[2:] for r in ingest.reconcile_days(loaded, stored).collect()}
    assert got == {3: (2, 2, 2, 0, 0, 0), 9: (2, 3, 2, 0, 1, 1)}


def test_ingest_without_a_good_archive_gives_an_empty_table(spark, sf0001, scratch):
    missing = spark.read.parquet(f"{sf0001}/trade_archives.parquet").where("http_status = 404")
    got = jobs.archive_ingest_job(spark, sf0001, os.path.join(scratch, "ingest"), archives=missing)
    assert got.count() == 0


def test_only_plain_numbers_are_prices(spark):
    lines = [(1, i, f"{i},{p},1,1,0,True,True") for i, p in enumerate(["1.5", "1e-3", "NaN", "Infinity", "1.5d", "n/a"])]
    rows = archives.parse_trades(spark.createDataFrame(lines, "archive_id long, line_no int, line string"))
    assert [r.valid for r in rows.orderBy("line_no").collect()] == [True, True, False, False, False, False]
