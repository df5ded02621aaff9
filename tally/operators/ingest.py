"""Outcome of trade-archive fetches and the rows each day loads.

Input: fetched archives ``archive_id, symbol, archive_date, fetched_at, http_status, payload``.
A fetch succeeds when the HTTP status is 200, the body is a complete readable ZIP and every
non-empty line of its first member is a valid seven-field trade row.  For each pair and day the
latest successful fetch (by ``fetched_at``, then ``archive_id``) is the one that counts; a later
failed fetch never removes an earlier success.

:func:`fetch_outcomes` reads every archive once; reuse its result (persist or checkpoint it)
when both outcomes and rows are needed, so the two can never disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.sources.archives import CSV_FIELDS, archive_members, parse_trades


def parsed_members(archives: DataFrame) -> DataFrame:
    """Every member line parsed: ``archive_id, line_no, archive_error, <trade fields>, valid``."""
    members = archive_members(archives)
    typed = parse_trades(members, keep=("archive_id", "line_no", "archive_error"))
    return typed


def fetch_outcomes(archives: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One row per fetch: ``archive_id, symbol, archive_date, fetched_at, n_rows, error``.

    ``error`` is null on success, else ``not_found`` (status not 200 or no body),
    ``bad_archive`` (not a complete readable ZIP) or ``bad_row`` (a line that is not a valid
    headerless trade row).  ``n_rows`` counts the data lines of a successful fetch.
    """
    parsed = parsed if parsed is not None else parsed_members(archives)
    per_archive = parsed.groupBy("archive_id").agg(
        F.count(F.lit(1)).alias("seen"),
        F.max(F.coalesce(F.col("archive_error") == "bad_archive", F.lit(False))).alias("bad_archive"),
        F.count_if(F.col("line_no").isNotNull() & ~F.col("valid")).alias("bad_lines"),
        F.count(F.col("line_no")).alias("n_lines"),
    )
    base = archives.select("archive_id", "symbol", "archive_date", "fetched_at", "http_status", "payload")
    joined = base.drop("payload").join(per_archive, "archive_id", "left")
    not_found = F.coalesce(F.col("http_status") != 200, F.lit(True)) | F.col("seen").isNull()
    error = (
        F.when(not_found, F.lit("not_found"))
        .when(F.col("bad_archive"), F.lit("bad_archive"))
        .when(F.col("bad_lines") > 0, F.lit("bad_row"))
    )
    return joined.select(
        "archive_id",
        "symbol",
        "archive_date",
        "fetched_at",
        F.when(error.isNull(), F.col("n_lines")).otherwise(F.lit(0)).cast("long").alias("n_rows"),
        error.alias("error"),
    )


def day_status(outcomes: DataFrame) -> DataFrame:
    """Per pair and day: ``n_fetches``, ``loaded_archive_id`` (latest success) and ``loaded_rows``."""
    ok = F.col("error").isNull()
    order = F.struct(F.col("fetched_at"), F.col("archive_id"))
    return (
        outcomes.groupBy("symbol", "archive_date")
        .agg(
            F.count(F.lit(1)).alias("n_fetches"),
            F.max_by(F.when(ok, F.col("archive_id")), F.when(ok, order)).alias("loaded_archive_id"),
            F.max_by(F.when(ok, F.col("n_rows")), F.when(ok, order)).alias("_rows"),
        )
        .select(
            "symbol",
            "archive_date",
            "n_fetches",
            "loaded_archive_id",
            F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("loaded_rows"),
        )
    )


def ingest_report(outcomes: DataFrame) -> DataFrame:
    """Per symbol: distinct days attempted and days with at least one successful fetch."""
    per_day = outcomes.groupBy("symbol", "archive_date").agg(
        F.max(F.col("error").isNull()).alias("loaded")
    )
    return per_day.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days_attempted"),
        F.count_if("loaded").alias("days_loaded"),
    )


def failures(outcomes: DataFrame) -> DataFrame:
    """Failed fetches: ``archive_id, symbol, archive_date, error``."""
    return outcomes.filter(F.col("error").isNotNull()).select(
        "archive_id", "symbol", "archive_date", "error"
    )


def loaded_rows(archives: DataFrame, outcomes: DataFrame, parsed: DataFrame) -> DataFrame:
    """Trade rows of each day's latest successful fetch, typed, with ``symbol, trade_date``.

    The winning fetches are one row per pair and day; they are joined to the parsed lines on
    ``archive_id``, so lines of losing fetches are dropped before any shuffle of trade rows.
    """
    winners = day_status(outcomes).filter(F.col("loaded_archive_id").isNotNull()).select(
        F.col("loaded_archive_id").alias("archive_id"),
        "symbol",
        F.col("archive_date").alias("trade_date"),
    )
    lines = parsed.filter(F.col("line_no").isNotNull())
    return lines.join(winners, "archive_id").select(
        "symbol", "trade_date", *[name for name, _ in CSV_FIELDS]
    )


def reconcile_days(loaded: DataFrame, stored: DataFrame) -> DataFrame:
    """Per pair and day loaded from archives, how the stored trade table agrees with it.

    ``loaded`` is :func:`loaded_rows` output; ``stored`` a trade table with ``symbol,
    trade_date, trade_id, price, quantity``.  Both sides are reduced to one row per
    ``(symbol, trade_date, trade_id)`` and matched with a full outer join on that key (hash
    partitioned on the trade id, so a busy day spreads over all tasks); only days present in
    ``loaded`` are reported.  Returns ``symbol, trade_date, archive_rows, table_rows, matched,
    only_in_archive, only_in_table, value_mismatches``.
    """
    keys = ["symbol", "trade_date", "trade_id"]
    a = loaded.select(*keys, F.col("price").alias("a_price"), F.col("quantity").alias("a_qty")).dropDuplicates(keys)
    days = a.select("symbol", "trade_date").distinct()
    s = (
        stored.select(F.upper("symbol").alias("symbol"), "trade_date", "trade_id", "price", "quantity")
        .join(days, ["symbol", "trade_date"], "left_semi")
        .dropDuplicates(keys)
        .select(*keys, F.col("price").alias("s_price"), F.col("quantity").alias("s_qty"))
    )
    both = a.join(s, keys, "full")
    in_a = F.col("a_price").isNotNull() | F.col("a_qty").isNotNull()
    in_s = F.col("s_price").isNotNull() | F.col("s_qty").isNotNull()
    differs = (F.col("a_price") != F.col("s_price")) | (F.col("a_qty") != F.col("s_qty"))
    return both.groupBy("symbol", "trade_date").agg(
        F.count_if(in_a).alias("archive_rows"),
        F.count_if(in_s).alias("table_rows"),
        F.count_if(in_a & in_s).alias("matched"),
        F.count_if(in_a & ~in_s).alias("only_in_archive"),
        F.count_if(in_s & ~in_a).alias("only_in_table"),
        F.count_if(in_a & in_s & differs).alias("value_mismatches"),
    )
