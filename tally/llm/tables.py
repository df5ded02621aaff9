"""Intermediate tables and small input helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.plans.storage import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the session's shared checkpoint folder and read back.

    Later steps read the files, so a lost executor costs neither the lineage nor the rows, and a
    table used by several steps is computed once.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(key: Column) -> Column:
    """True for the quarter of keys kept out of fitting: CRC-32 of the key as text, modulo 4, is 2."""
    return F.crc32(key.cast("string")) % 4 == 2
