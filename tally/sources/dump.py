"""Article dumps stored as plain UTF-8 text files.

:func:`read_dump_text` turns files into the line table the article operators take
(``file_name, line_no, line``).  Spark's text source splits big files across tasks but has no
line number, so the number is rebuilt from the split: lines are numbered within each split
(``_metadata.file_block_start`` identifies it), and each split's offset is the running count of
lines in earlier splits of the same file, computed on the small per-split table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_dump_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: ``file_name, line_no, line``.

    Lines end at LF; a CR before it stays in the line.  ``line_no`` is 1-based per file and does
    not depend on how the files are split.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .option("wholetext", "false")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq"),
            F.col("value").alias("line"),
        )
    )
    numbered = raw.withColumn(
        "in_block", F.row_number().over(Window.partitionBy("file_name", "block").orderBy("seq"))
    )
    per_block = numbered.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"))
    offsets = per_block.withColumn(
        "offset",
        F.coalesce(
            F.sum("n").over(
                Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("file_name", "block", "offset")
    return numbered.join(offsets, ["file_name", "block"]).select(
        "file_name", (F.col("offset") + F.col("in_block")).cast("long").alias("line_no"), "line"
    )
