"""Reading the input tables and trade folders.

A *tables directory* holds one Parquet dataset per table, named ``<table>.parquet``.  Only the
columns a query uses are read (Parquet column pruning) and its filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tally.operators.trades import TRADE_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_trades(spark: SparkSession, path: str) -> DataFrame:
    """Trades from a Parquet file, a folder of Parquet files, or a ``symbol=/trade_date=`` tree.

    Only ``*.parquet`` files are read, so marker and staging files beside them are ignored.
    A path without any Parquet file raises an error when the scan is planned.
    """
    df = spark.read.option("pathGlobFilter", "*.parquet").parquet(path)
    cols = [c for c in TRADE_COLUMNS if c in df.columns]
    return df.select(*cols)
