"""Trade-archive reports over a tables directory holding ``trade_archives`` and ``symbol_pairs``.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import ingest
from tally.sources import archives as archive_source
from tally.sources.tables import read_table

MANIFEST_START = "2025-03-03"
MANIFEST_END = "2025-03-16"


def _archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trade_archives")


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = read_table(spark, tables_dir, "symbol_pairs")
    return archive_source.archive_manifest(pairs, MANIFEST_START, MANIFEST_END)


def fetched(spark: SparkSession, tables_dir: str, *, max_parallel: int = 4, timeout: float = 10.0) -> DataFrame:
    """Fetch every manifest URL over HTTP; one row per fetch with status, body and error."""
    return archive_source.fetch_archives(manifest(spark, tables_dir), max_parallel=max_parallel, timeout=timeout)


def csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed CSV lines of every readable archive: ``archive_id, line_no, <seven fields>``."""
    parsed = ingest.parsed_members(_archives(spark, tables_dir))
    return parsed.filter(F.col("line_no").isNotNull()).select(
        "archive_id", "line_no", *[name for name, _ in archive_source.CSV_FIELDS]
    )


def outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.fetch_outcomes(_archives(spark, tables_dir))


def failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.failures(outcomes(spark, tables_dir))


def day_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.day_status(outcomes(spark, tables_dir))


def report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_report(outcomes(spark, tables_dir))


def reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded pair-day: the winning archive's rows against ``spot_trades``, by trade id."""
    archives = _archives(spark, tables_dir)
    parsed = ingest.parsed_members(archives)
    outcomes = ingest.fetch_outcomes(archives, parsed)
    loaded = ingest.loaded_rows(archives, outcomes, parsed)
    return ingest.reconcile_days(loaded, read_table(spark, tables_dir, "spot_trades"))


MANIFEST_SQL = f"""
SELECT DISTINCT upper(p.symbol) AS symbol, CAST(d.day AS DATE) AS archive_date,
       '{archive_source.DEFAULT_BASE_URL}' || upper(p.symbol) || '/' || upper(p.symbol) || '-trades-'
         || strftime(CAST(d.day AS DATE), '%Y-%m-%d') || '.zip' AS url
FROM symbol_pairs p,
     (SELECT unnest(generate_series(DATE '{MANIFEST_START}', DATE '{MANIFEST_END}', INTERVAL 1 DAY)) AS day) d
"""
