"""Daily zipped trade archives: manifest, HTTP fetch, ZIP reading and CSV parsing.

An archive is one ZIP per pair and day whose first member is a headerless CSV with the seven
trade fields ``trade_id,price,quantity,quote_qty,timestamp,is_buyer_maker,is_best_match``.

Fetches and ZIP reading run in Python on executors (``mapInArrow``); line parsing and
validation are built-in Spark expressions.  A ZIP cannot be split, so each one is read by one
task, but lines leave that task in bounded Arrow batches rather than as one value.
"""

from __future__ import annotations

import datetime as dt
import io
import urllib.error
import urllib.request
import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


DEFAULT_BASE_URL = "https://archive.exchange.example/data/spot/daily/trades/"

CSV_FIELDS = [
    ("trade_id", "bigint"),
    ("price", "double"),
    ("quantity", "double"),
    ("quote_qty", "double"),
    ("timestamp", "bigint"),
    ("is_buyer_maker", "boolean"),
    ("is_best_match", "boolean"),
]

# Lines per Arrow batch emitted while reading one archive member.
LINES_PER_BATCH = 65_536

MEMBER_SCHEMA = "archive_id bigint, line_no int, line string, archive_error string"
FETCH_SCHEMA = (
    "symbol string, archive_date date, url string, fetched_at timestamp, "
    "http_status int, payload binary, error string"
)


def archive_manifest(
    pairs: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """One archive URL per pair and day in ``[start, end]``: ``symbol, archive_date, url``.

    ``url = base + SYMBOL/SYMBOL-trades-YYYY-MM-DD.zip`` with the symbol upper-cased.  The days
    are generated per pair with ``sequence``, not a cross join.
    """
    base = base_url if base_url.endswith("/") else base_url + "/"
    days = F.sequence(F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end))))
    manifest = pairs.select(F.upper("symbol").alias("symbol"), F.explode(days).alias("archive_date"))
    return manifest.distinct().select(
        "symbol",
        "archive_date",
        F.concat(
            F.lit(base),
            F.col("symbol"),
            F.lit("/"),
            F.col("symbol"),
            F.lit("-trades-"),
            F.date_format("archive_date", "yyyy-MM-dd"),
            F.lit(".zip"),
        ).alias("url"),
    )


def _fetcher(timeout: float):
    names = ["symbol", "archive_date", "url", "fetched_at", "http_status", "payload", "error"]
    types = [pa.string(), pa.date32(), pa.string(), pa.timestamp("us", tz="UTC"), pa.int32(), pa.binary(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for symbol, day, url in zip(
                batch.column("symbol").to_pylist(),
                batch.column("archive_date").to_pylist(),
                batch.column("url").to_pylist(),
            ):
                status, body, error = None, None, None
                try:
                    with urllib.request.urlopen(url, timeout=timeout) as resp:
                        status = getattr(resp, "status", None) or 200
                        body = resp.read()
                except urllib.error.HTTPError as exc:
                    status, error = exc.code, f"http_{exc.code}"
                except Exception as exc:  # network, DNS, timeouts: recorded per fetch
                    error = f"{type(exc).__name__}: {exc}"
                row = [symbol, day, url, dt.datetime.now(dt.timezone.utc), status, body, error]
                # One fetch per batch, so at most one archive body is held at a time.
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip(row, types)], names=names
                )

    return run


def fetch_archives(manifest: DataFrame, *, max_parallel: int = 4, timeout: float = 30.0) -> DataFrame:
    """Fetch every manifest URL on executors, at most ``max_parallel`` at a time.

    Returns one row per fetch: ``symbol, archive_date, url, fetched_at, http_status, payload,
    error``.  Failures (HTTP errors, timeouts, unreachable hosts) are rows with an ``error``,
    and the other days continue.  ``file://`` URLs work too.
    """
    return (
        manifest.select("symbol", "archive_date", "url")
        .repartition(max_parallel)
        .mapInArrow(_fetcher(timeout), FETCH_SCHEMA)
    )


# Bytes read per step when checking an archive member.
_READ_CHUNK = 1 << 20


def _first_member(zf: zipfile.ZipFile) -> str:
    names = zf.namelist()
    if not names:
        raise zipfile.BadZipFile("archive has no members")
    return names[0]


def _check_member(payload: bytes) -> None:
    """Read the first member to its end, so a truncated or corrupt archive raises (CRC check)."""
    with zipfile.ZipFile(io.BytesIO(payload)) as zf:
        with zf.open(_first_member(zf)) as fh:
            while fh.read(_READ_CHUNK):
                pass


def _member_lines(payload: bytes) -> Iterator[tuple[int, str]]:
    """``(line_no, line)`` of the first member, streamed; a trailing CR is removed from a line."""
    with zipfile.ZipFile(io.BytesIO(payload)) as zf:
        with zf.open(_first_member(zf)) as fh:
            text = io.TextIOWrapper(fh, encoding="utf-8", errors="replace", newline="\n")
            for no, line in enumerate(text, start=1):
                if line.endswith("\n"):
                    line = line[:-1]
                if line.endswith("\r"):
                    line = line[:-1]
                yield no, line


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def emit(ids, nos, lines, errors):
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(nos, pa.int32()),
                pa.array(lines, pa.string()),
                pa.array(errors, pa.string()),
            ],
            names=["archive_id", "line_no", "line", "archive_error"],
        )

    for batch in batches:
        for archive_id, payload in zip(
            batch.column("archive_id").to_pylist(), batch.column("payload").to_pylist()
        ):
            # Check the whole member first, so that a bad archive yields no lines at all; then
            # stream its lines in bounded batches without holding the decompressed text.
            try:
                _check_member(payload)
            except Exception:
                yield emit([archive_id], [None], [None], ["bad_archive"])
                continue
            # One marker row per readable archive, so archives without lines are still seen.
            yield emit([archive_id], [None], [None], [None])
            ids, nos, texts = [], [], []
            for i, line in _member_lines(payload):
                if not line:
                    continue
                ids.append(archive_id)
                nos.append(i)
                texts.append(line)
                if len(ids) >= LINES_PER_BATCH:
                    yield emit(ids, nos, texts, [None] * len(ids))
                    ids, nos, texts = [], [], []
            if ids:
                yield emit(ids, nos, texts, [None] * len(ids))


def archive_members(archives: DataFrame) -> DataFrame:
    """Lines of the first member of every fetched archive with a body.

    Returns ``archive_id, line_no, line, archive_error``.  Per readable archive: one marker row
    (``line_no`` null, ``archive_error`` null) and one row per non-empty line (``line_no`` is
    the 1-based position in the member, empty lines counted).  An unreadable body (an HTML page,
    a truncated ZIP) gives a single row with ``archive_error = 'bad_archive'`` and no lines.
    Rows of failed HTTP fetches (status not 200 or no body) are not read.
    """
    fetched = archives.filter((F.col("http_status") == 200) & F.col("payload").isNotNull())
    return fetched.select("archive_id", "payload").mapInArrow(_members, MEMBER_SCHEMA)


# A decimal number as exchanges write it; casts alone also take "NaN", "Infinity" and "1.5d".
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _is_bool(field: Column) -> Column:
    return F.lower(field).isin("true", "false")


def parse_trade_line(line: Column | str) -> tuple[list[Column], Column]:
    """Typed trade fields of a CSV line by position, and whether the line is a valid row.

    A field that is missing or does not parse is null.  The row is valid when it has exactly
    seven fields and each parses: integers for ``trade_id`` and ``timestamp``, finite numbers for the
    prices and quantities, ``True``/``False`` in any case for the flags.  A header line is not
    valid.
    """
    c = F.col(line) if isinstance(line, str) else line
    parts = F.split(c, ",")
    fields = [F.get(parts, i) for i in range(len(CSV_FIELDS))]
    typed = []
    checks = [F.size(parts) == len(CSV_FIELDS)]
    for (name, kind), raw in zip(CSV_FIELDS, fields):
        if kind == "boolean":
            value = F.when(_is_bool(raw), F.lower(raw) == "true")
            checks.append(_is_bool(raw))
        else:
            number = raw.try_cast(kind)
            value = F.when(raw.rlike(PLAIN_NUMBER) & (F.abs(number) < float("inf")), number)
            checks.append(value.isNotNull())
        typed.append(value.alias(name))
    valid = checks[0]
    for chk in checks[1:]:
        valid = valid & F.coalesce(chk, F.lit(False))
    return typed, valid


def parse_trades(lines: DataFrame, keep: Sequence[str] = ("archive_id", "line_no")) -> DataFrame:
    """``keep..., <seven typed trade fields>, valid`` for each row of ``line``."""
    typed, valid = parse_trade_line("line")
    return lines.select(*keep, *typed, valid.alias("valid"))


def read_trades_csv(spark, path: str) -> DataFrame:
    """Headerless trade CSV files under ``path`` as the seven typed trade columns, by position.

    Lines are parsed with the same rules as archive members: a field that does not parse is
    null and ``valid`` tells whether the whole line is a proper trade row.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line")).filter(F.length("line") > 0)
    typed, valid = parse_trade_line("line")
    return lines.select(*typed, valid.alias("valid"))
