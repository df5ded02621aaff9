"""End-to-end jobs that write tables.

Every job takes ``(spark, tables_dir, out=None)``: it reads its input tables from
``tables_dir``, writes under ``out`` (a fresh folder under the session's shared checkpoint
folder when not given) and returns the main output read back from storage, so what a caller
sees is exactly what was written.

Writes are all-or-nothing per job (Spark's commit protocol), partitioned tables are rewritten
per partition with dynamic overwrite, and large intermediate results are materialised as
tables in the shared folder instead of being kept only in executor memory, so a lost executor
costs a recomputation of one stage, not a wrong result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import articles, bars, ingest, integers, trades, words
from tally.plans.sizing import bounded_broadcast
from tally.plans.storage import cut_lineage, fresh_dir, path_exists
from tally.sources import packed
from tally.sources.archives import CSV_FIELDS
from tally.sources.tables import read_table, read_trades

PARTITION_COLUMNS = ["symbol", "trade_date"]


def _out(spark: SparkSession, out: str | None, label: str) -> str:
    return out if out is not None else fresh_dir(spark, label)


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back (cuts the lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitioned(
    df: DataFrame, path: str, columns: list[str] = PARTITION_COLUMNS, *, whole: bool = False
) -> None:
    """Write ``df`` partitioned by ``columns``, replacing only the partitions present in ``df``.

    With ``whole``, ``df`` is the whole table: partitions that it lacks are removed as well.

    A ``rebalance`` on the partition columns clusters each day into few tasks (few files per
    day); adaptive execution splits a hot day over several tasks and merges small ones, with
    no sampling pass.
    """
    (
        df.hint("rebalance", *columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def read_partitioned(written: DataFrame, path: str) -> DataFrame:
    """The folder ``path`` read back with the columns and types of the table ``written`` to it.

    Folder names alone don't tell the symbol ``007`` from a number, and an empty table has no files
    to learn columns from.
    """
    return written.sparkSession.read.schema(written.schema).parquet(path).select(written.columns)


# --- Article dump ----------------------------------------------------------------------------


def article_load_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Reassemble the dump into one row per article and write it as a Parquet table."""
    path = _out(spark, out, "articles")
    lines = read_table(spark, tables_dir, "dump_lines").select("file_name", "line_no", "line")
    articles.assemble_articles(lines).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def article_stats_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One-row dump report, plus the capitalised-word, abbreviation and name lists as tables.

    One pass over the dump's article text builds its vocabulary (distinct tokens of the three
    tokenizers with counts), which is written to the shared folder; every statistic and side
    list is computed from that table, which grows with the vocabulary, not with the text.  Side
    outputs go to ``<out>/capitalized_words``, ``<out>/abbreviations`` and ``<out>/names``; the
    report to ``<out>/report``.
    """
    base = _out(spark, out, "article-stats")
    lines = read_table(spark, tables_dir, "dump_lines").select("file_name", "line_no", "line")
    lexicon = read_table(spark, tables_dir, "name_lexicon").select("term", "kind")
    vocab = _materialise(words.vocabulary(articles.dump_texts(lines)), os.path.join(base, "_vocabulary"))
    ws = words.vocabulary_words(vocab)

    words.capitalized_from_vocabulary(vocab).write.mode("overwrite").parquet(
        os.path.join(base, "capitalized_words")
    )
    vocab.filter((F.col("kind") == "abbrev") & (F.col("n") > 10)).select(
        F.col("token").alias("abbrev"), F.col("n").alias("count")
    ).write.mode("overwrite").parquet(os.path.join(base, "abbreviations"))
    allowed = words.lexicon_names(lexicon).withColumnRenamed("term", "token")
    vocab.filter(F.col("kind") == "name").join(allowed, "token", "left_semi").filter(F.col("n") > 5).select(
        F.col("token").alias("name"), F.col("n").alias("count")
    ).write.mode("overwrite").parquet(os.path.join(base, "names"))

    n_articles = articles.article_count(lines).select("n").scalar()
    russian = ws.filter("is_russian")
    longest = (
        words.top_k(
            russian.select(F.col("raw_word").alias("word"), F.length("raw_word").alias("length")),
            [F.col("length").desc(), F.col("word").asc()],
            1,
        )
        .select(F.struct("word", "length"))
        .scalar()
    )
    average = russian.select(
        F.try_divide(F.sum(F.length("raw_word") * F.col("n")).cast("double"), F.sum("n"))
    ).scalar()
    latin = ws.filter("is_latin").groupBy(F.lower("raw_word").alias("word")).agg(F.sum("n").alias("count"))
    top = (
        words.top_k(latin, [F.col("count").desc(), F.col("word").asc()], 1)
        .select(F.struct("word", "count"))
        .scalar()
    )
    report = spark.range(1).select(
        n_articles.cast("long").alias("article_count"),
        longest.getField("word").alias("longest_word"),
        longest.getField("length").cast("int").alias("longest_word_length"),
        average.alias("avg_word_length"),
        top.getField("word").alias("top_latin_word"),
        top.getField("count").cast("long").alias("top_latin_count"),
    )
    path = os.path.join(base, "report")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- Trades ----------------------------------------------------------------------------------


def trades_daily_write(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store ``spot_trades`` partitioned by upper-cased symbol and trade date, rows unchanged.

    Rewriting a day replaces that day only (dynamic partition overwrite).
    """
    path = _out(spark, out, "trades-daily")
    stored = trades.canonical_trades(read_table(spark, tables_dir, "spot_trades"))
    write_partitioned(stored, path)
    return read_partitioned(stored, path)


def trades_dedup_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One row per trade, upper-case symbols, written partitioned by symbol and trade date."""
    path = _out(spark, out, "trades-dedup")
    deduped = trades.dedup_trades(read_table(spark, tables_dir, "spot_trades"))
    write_partitioned(deduped, path, whole=True)
    return read_partitioned(deduped, path)


def trades_validate_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Split distinct trades into a clean table and a quarantine table with reasons.

    One write partitioned by ``status, symbol, trade_date`` produces both tables in a single pass:
    ``<out>/trades/status=clean`` and ``<out>/trades/status=quarantine``, both with the trade
    columns and ``reasons`` (empty for clean trades).  Returns the failures, one row per trade and failed check:
    ``symbol, trade_id, reason``.
    """
    base = _out(spark, out, "trades-validate")
    checked = trades.validate_trades(
        read_table(spark, tables_dir, "spot_trades"), read_table(spark, tables_dir, "symbol_pairs")
    ).withColumn("status", F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine")))
    path = os.path.join(base, "trades")
    write_partitioned(checked, path, ["status", *PARTITION_COLUMNS], whole=True)
    stored = spark.read.schema(checked.schema).parquet(path).where("status = 'quarantine'")
    return stored.select("symbol", "trade_id", F.explode("reasons").alias("reason"))


def write_bars(bars_df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write candles or VWAP bars as Parquet in time order, replacing earlier output.

    The sort is a range-partitioned global sort, so part files hold consecutive ranges.
    ``single_file`` merges the sorted partitions into one file in order (only for outputs small
    enough for one writer).
    """
    ordered = bars.order_bars(bars_df)
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode("overwrite").parquet(path)


def candles_job(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    *,
    interval: str = "1s",
    input_path: str | None = None,
) -> DataFrame:
    """One-second OHLCV candles per pair from the stored trades, written ordered by time.

    Reads only the Parquet files of the trade table (``input_path``, or ``spot_trades`` in
    ``tables_dir``) and replaces earlier output.
    """
    path = _out(spark, out, "candles")
    source = input_path or os.path.join(tables_dir, "spot_trades.parquet")
    deduped = trades.dedup_trades(
        read_trades(spark, source), ["symbol", "trade_id", "price", "quantity", "timestamp"]
    )
    built = bars.candles(deduped, interval).select("symbol", "open_time", *bars.CANDLE_COLUMNS)
    write_bars(built, path)
    return spark.read.parquet(path)


def discrete_trades_job(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    *,
    interval: str = "1h",
    input_path: str | None = None,
) -> DataFrame:
    """Hourly per-side VWAP bars per pair, written ordered by time, then buy before sell."""
    path = _out(spark, out, "discrete-trades")
    source = input_path or os.path.join(tables_dir, "spot_trades.parquet")
    deduped = trades.dedup_trades(
        read_trades(spark, source),
        ["symbol", "trade_id", "price", "quantity", "quote_qty", "timestamp", "is_buyer_maker"],
    )
    write_bars(bars.discrete_trades(deduped, interval), path)
    return spark.read.parquet(path)


# --- Packed integers -------------------------------------------------------------------------


def packed_stats_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per-file exact sum, min and max, written with the rejected (torn) files reported.

    Writes ``<out>/file_stats`` (one row per file, ``error`` set for torn files) and
    ``<out>/rejected`` (torn files only); returns the file stats.
    """
    base = _out(spark, out, "packed-stats")
    blocks = read_table(spark, tables_dir, "packed_blocks").select("file_name", "block_offset", "payload")
    stats = _materialise(integers.file_stats(blocks), os.path.join(base, "file_stats"))
    stats.filter(F.col("error").isNotNull()).select("file_name", "error").write.mode("overwrite").parquet(
        os.path.join(base, "rejected")
    )
    return stats


def packed_read_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Records of every whole packed file, with the rejected (torn) files written to ``<out>/rejected``.

    Returns ``file_name, idx, value`` (lazy; scanning happens when the result is used).
    """
    base = _out(spark, out, "packed-read")
    blocks = read_table(spark, tables_dir, "packed_blocks").select("file_name", "block_offset", "payload")
    lengths = cut_lineage(packed.file_lengths(blocks))
    packed.torn_files(lengths).write.mode("overwrite").parquet(os.path.join(base, "rejected"))
    return packed.read_u32_blocks(blocks, lengths)


def packed_sort_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """All values of the whole packed files as one ascending sequence, written as packed files.

    The files in ``<out>/sorted``, joined in order of their names, hold the whole sequence; files left
    out for a partial last record are listed in ``<out>/rejected``.  Returns the sequence read back:
    ``idx, value``.
    """
    base = _out(spark, out, "packed-sort")
    blocks = read_table(spark, tables_dir, "packed_blocks").select("file_name", "block_offset", "payload")
    packed.torn_files(packed.file_lengths(blocks)).write.mode("overwrite").parquet(os.path.join(base, "rejected"))
    path = os.path.join(base, "sorted")
    packed.write_sorted(integers.sorted_runs(blocks), path)
    return packed.read_sorted(spark, path)


# --- Trade archives --------------------------------------------------------------------------

LEDGER = "_loaded_days"
JUDGED = "_judged"


def write_days(parsed: DataFrame, outcomes: DataFrame, days: DataFrame, path: str) -> None:
    """Replace each day of ``days(symbol, trade_date, archive_id)`` by the rows of its archive.

    A day whose archive has no lines gets one row without values: an overwrite replaces only days
    that have rows, and this one takes the place of the day's old trades.
    """
    lines = parsed.filter(F.col("line_no").isNotNull()).join(days, "archive_id")
    without = outcomes.filter("error is null and n_rows = 0").select("archive_id")
    bare = days.join(without, "archive_id", "left_semi")
    rows = lines.unionByName(bare, allowMissingColumns=True)
    write_partitioned(rows.select("symbol", "trade_date", *[name for name, _ in CSV_FIELDS]), path)


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The trades that :func:`write_days` stored, without the rows that stand for empty days."""
    fields = ", ".join(f"{name} {kind}" for name, kind in CSV_FIELDS)
    stored = spark.read.schema(f"{fields}, symbol string, trade_date date").parquet(path)
    return stored.filter(F.col("trade_id").isNotNull()).select(*trades.TRADE_COLUMNS)


def archive_ingest_job(
    spark: SparkSession, tables_dir: str, out: str | None = None, *, archives: DataFrame | None = None
) -> DataFrame:
    """Load daily archives into ``<out>/trades`` partitioned by symbol and trade date.

    Each day takes the rows of its latest successful fetch, all or nothing.  Every failed fetch
    is written to ``<out>/failures`` with its error class.  A ledger ``<out>/_loaded_days``
    records which fetch each loaded day came from; a rerun skips days whose winning fetch is
    already loaded and rewrites only days that changed, so stopping and restarting neither
    duplicates nor loses days.  ``<out>/_judged`` keeps the outcome of every fetch, so a rerun
    unzips only archives that it has not seen.
    """
    base = _out(spark, out, "archive-ingest")
    source = archives if archives is not None else read_table(spark, tables_dir, "trade_archives")
    judged_path, fetch = os.path.join(base, JUDGED), ["archive_id", "fetched_at"]
    unseen = source
    if path_exists(spark, judged_path):
        judged = spark.read.parquet(judged_path)
        unseen = source.join(bounded_broadcast(judged.select(fetch)), fetch, "left_anti")
    parsed = _materialise(ingest.parsed_members(unseen), os.path.join(base, "_parsed"))
    fresh = _materialise(ingest.fetch_outcomes(unseen, parsed), os.path.join(base, "_outcomes"))
    outcomes = fresh
    if unseen is not source:
        outcomes = fresh.unionByName(judged.join(source.select(fetch), fetch, "left_semi").select(fresh.columns))
    ingest.failures(outcomes).write.mode("overwrite").parquet(os.path.join(base, "failures"))

    winners = ingest.day_status(outcomes).filter(F.col("loaded_archive_id").isNotNull()).select(
        "symbol", F.col("archive_date").alias("trade_date"), F.col("loaded_archive_id").alias("archive_id")
    )
    ledger_path = os.path.join(base, LEDGER)
    if path_exists(spark, ledger_path):
        done = spark.read.parquet(ledger_path)
        todo = winners.join(done, ["symbol", "trade_date", "archive_id"], "left_anti")
    else:
        todo = winners
    todo = _materialise(todo, os.path.join(base, "_todo"))

    # A day can fall back to a fetch of an earlier run when ``archives`` lacks the one it had.
    earlier = todo.join(fresh, "archive_id", "left_anti").select("archive_id")
    if not earlier.isEmpty():
        again = source.join(bounded_broadcast(earlier), "archive_id", "left_semi")
        parsed = parsed.unionByName(ingest.parsed_members(again))

    trades_path = os.path.join(base, "trades")
    write_days(parsed, outcomes, todo, trades_path)
    # Record days and fetches only after the days' partitions are committed.
    todo.write.mode("append").parquet(ledger_path)
    fresh.write.mode("append").parquet(judged_path)
    return read_days(spark, trades_path)
