"""Removal of repeated runs of lines, in DataFrame operations only.

Each document is a list of line hashes.  Winnowing picks the smallest hash of every window of
lines as a fingerprint, so two documents that share a run as long as a window share a fingerprint.
Only lines next to a fingerprint that occurs more than once are looked at again: the match is
extended both ways, window by window, and every window that also starts earlier is removed.
A telling line can be a run of its own, whatever stands around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.tables import stored


def _telling_lines(docs: DataFrame, letters: int) -> DataFrame:
    """``doc_id, start, k1, k2`` of every line with ``letters`` or more letters and digits."""
    lines = docs.where("doc_id is not null and text is not null").select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("start", "line"))
    telling = lines.where(F.col("line").rlike(rf"^(?:[^\p{{L}}\p{{N}}]*+[\p{{L}}\p{{N}}]){{{letters}}}"))
    return telling.select("doc_id", "start", F.xxhash64("line").alias("k1"), F.xxhash64(F.lit("b"), "line").alias("k2"))


def repeated_lines(docs: DataFrame, run_lines: int = 2, alone_letters: int | None = None) -> DataFrame:
    """``doc_id, dropped``: the positions, from 0, of each document's lines in later repeated runs.

    A run is ``run_lines`` or more consecutive lines, which must be equal byte for byte.  It is
    repeated if the same lines also start in a document with a smaller ``doc_id`` or further up in
    the same one.  With ``alone_letters``, a single line with so many letters and digits is a run
    too.  Documents without such lines are left out, as are null ids and texts.
    """
    hashes = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.transform(F.split("text", "\n", -1), lambda line: F.xxhash64(line)).alias("h")
    )
    window = f"slice(h, i + 1, {run_lines})"
    smallest = f"int(i + array_position({window}, array_min({window})) - 1)"
    picks = f"array_distinct(transform(sequence(0, size(h) - {run_lines}), i -> {smallest}))"
    marks = hashes.where(F.size("h") >= run_lines).select("doc_id", "h", F.explode(F.expr(picks)).alias("at"))
    # Beside each fingerprint, the windows that hold it: this is how far a match extends at a time.
    holding = f"sequence(greatest(at - {run_lines - 1}, 0), least(at, size(h) - {run_lines}))"
    windows = f"transform({holding}, i -> struct(i as start, xxhash64({window}) as k1, xxhash64('b', {window}) as k2))"
    marks = stored(marks.select("doc_id", F.expr("h[at]").alias("mark"), F.expr(windows).alias("windows")), "line-marks")

    repeated = marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark")
    near = marks.join(repeated, "mark", "left_semi").select("doc_id", F.inline("windows")).withColumn("n", F.lit(run_lines))
    if alone_letters is not None:
        near = near.unionByName(stored(_telling_lines(docs, alone_letters), "telling-lines").withColumn("n", F.lit(1)))
    place = F.struct("doc_id", "start")
    first = near.groupBy("k1", "k2").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    # Stored, so that adaptive execution can split the join of a very common line.
    first = stored(first, "first-places")
    later = near.join(first.select("k1", "k2", "first"), ["k1", "k2"]).where(place > F.col("first"))
    lines = F.flatten(F.collect_set(F.expr("sequence(start, start + n - 1)")))
    return later.groupBy("doc_id").agg(F.array_distinct(lines).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, run_lines: int = 2, alone_letters: int | None = None) -> DataFrame:
    """``docs`` with later repeated runs of lines cut from ``text``; see :func:`repeated_lines`.

    All rows and columns stay; a text whose lines are all repeated becomes empty, a null text stays
    null, and rows that share a ``doc_id`` count as one document.
    """
    rows = docs.select(F.col("doc_id").alias("id"), F.struct(*docs.columns).alias("row"))
    cuts = repeated_lines(docs, run_lines, alone_letters).select(F.col("doc_id").alias("id"), "dropped")
    joined = rows.join(cuts, "id", "left").withColumn("lines", F.split("row.text", "\n", -1))
    left = "array_except(sequence(0, size(lines) - 1), dropped)"
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(
        F.expr(f"array_join(transform({left}, i -> lines[i]), '\n')")
    )
    return joined.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
