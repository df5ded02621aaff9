"""Article dumps processed while their lines arrive, in any order and over many batches.

Both jobs use ``foreachBatch`` with small snapshot tables in the job folder, versioned by batch
id so that a replayed batch recomputes exactly what it wrote before:

* **word counts** – a line counts once some header at or before it in the same file has
  arrived (only a file's first header matters, so that is all that is kept per file).  Lines
  waiting for such a header are kept in a *pending* snapshot; each batch emits the word-count
  deltas of the lines that became countable.  The result is the sum of deltas per word.
* **article load** – lines are appended to a line store.  After each batch, the region of each
  touched file that the new lines can affect is checked: an article is complete when the next
  header of its file has arrived and every line between the two is present.  Complete articles not emitted before are written.
  When the stream has caught up, the remaining articles (each file's last one) are completed
  from the line store, so every article appears exactly once with its full content.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import is_header
from tally.operators import articles, words
from tally.plans.storage import fresh_dir
from tally.streaming.changelog import (
    FILES_PER_TRIGGER,
    batch_path,
    latest_batch,
    read_batches,
    run_until_caught_up,
    stream_table,
    write_batch,
)

LINE_SCHEMA = "file_name string, line_no bigint, line string"
FIRST_HEADER_SCHEMA = "file_name string, first_header bigint"
COUNT_SCHEMA = "word string, count bigint"
ARTICLE_SCHEMA = "file_name string, line_no bigint, url string, title string, content string"

# The line store is partitioned by a hash of the file name, so a batch reads only the parts
# holding the files it touched.
STORE_PARTS = 64


def _store_part(file_name: str = "file_name") -> F.Column:
    return F.pmod(F.xxhash64(F.col(file_name)), F.lit(STORE_PARTS)).cast("int")


def article_stream_word_counts(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    *,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Running counts of normalised Russian words of the dump; returns ``word, count``."""
    base = out or fresh_dir(spark, "word-count-stream")
    first_root = os.path.join(base, "first_header")
    pending_root = os.path.join(base, "pending")
    deltas_root = os.path.join(base, "deltas")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        lines = batch.select("file_name", "line_no", "line").persist()
        previous_first = latest_batch(spark_, first_root, FIRST_HEADER_SCHEMA, before=batch_id)
        new_first = lines.filter(is_header("line")).groupBy("file_name").agg(
            F.min("line_no").alias("first_header")
        )
        first = (
            previous_first.unionByName(new_first)
            .groupBy("file_name")
            .agg(F.min("first_header").alias("first_header"))
        )
        write_batch(first, first_root, batch_id)
        first = latest_batch(spark_, first_root, FIRST_HEADER_SCHEMA, before=batch_id + 1)

        candidates = latest_batch(spark_, pending_root, LINE_SCHEMA, before=batch_id).unionByName(lines)
        placed = candidates.join(first, "file_name", "left")
        ready = placed.filter(F.col("line_no") >= F.col("first_header")).select(*lines.columns)
        waiting = placed.filter(
            F.col("first_header").isNull() | (F.col("line_no") < F.col("first_header"))
        ).select(*lines.columns)
        write_batch(waiting, pending_root, batch_id)

        toks = words.word_tokens(articles.line_texts(ready))
        write_batch(words.russian_word_frequencies(toks), deltas_root, batch_id)
        lines.unpersist()

    stream = stream_table(spark, tables_dir, "dump_lines", max_files_per_trigger=max_files_per_trigger)
    run_until_caught_up(
        stream.select("file_name", "line_no", "line"),
        sink,
        os.path.join(base, "_checkpoint"),
        output_mode="append",
    )
    deltas = read_batches(spark, deltas_root, COUNT_SCHEMA)
    return deltas.groupBy("word").agg(F.sum("count").cast("long").alias("count"))


def _affected_lines(stored: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Stored lines of the region a batch can change, per touched file.

    New lines of a file span ``[new_lo, new_hi]``.  Only articles from the last header before
    ``new_lo`` (an article whose next header just arrived included) up to the first header after
    ``new_hi`` can change state; lines outside that window are not read.
    """
    span = new_lines.groupBy("file_name").agg(
        F.min("line_no").alias("new_lo"), F.max("line_no").alias("new_hi")
    )
    headers = stored.filter(is_header("line")).select("file_name", "line_no").join(span, "file_name")
    bounds = headers.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") < F.col("new_lo"), F.col("line_no"))).alias("lo"),
        F.min(F.when(F.col("line_no") > F.col("new_hi"), F.col("line_no"))).alias("hi"),
    )
    window = span.join(bounds, "file_name", "left").select("file_name", "lo", "hi")
    inside = (F.col("line_no") >= F.coalesce(F.col("lo"), F.lit(0))) & (
        F.col("hi").isNull() | (F.col("line_no") <= F.col("hi"))
    )
    return stored.join(window, "file_name").filter(inside).select("file_name", "line_no", "line")


def _complete_articles(lines: DataFrame) -> DataFrame:
    """Articles among ``lines`` whose next header has arrived and whose lines are all present.

    With the headers seen so far, an article's assigned lines run from its header to its last
    line ``last``.  It is complete when there is no gap (``count == last - header + 1``) and the
    line ``last + 1`` is a header: had a header in between not arrived yet, its own line would
    be a gap.  One equi-join, no pairs of headers.
    """
    assigned = articles.assign_lines(lines).filter(F.col("header_line_no").isNotNull())
    spans = assigned.groupBy("file_name", F.col("header_line_no").alias("line_no")).agg(
        F.count(F.lit(1)).alias("present"), F.max("line_no").alias("last")
    )
    gapless = spans.filter(F.col("present") == F.col("last") - F.col("line_no") + 1)
    next_headers = lines.filter(is_header("line")).select(
        "file_name", (F.col("line_no") - 1).alias("last")
    )
    complete = gapless.join(next_headers, ["file_name", "last"], "left_semi")
    return articles.assemble_articles(lines).join(
        complete.select("file_name", "line_no"), ["file_name", "line_no"], "left_semi"
    )


def article_stream_load(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    *,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Assemble dump articles as lines arrive; returns every article exactly once."""
    base = out or fresh_dir(spark, "article-stream")
    lines_root = os.path.join(base, "lines")
    emitted_root = os.path.join(base, "articles")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        staged = batch.select("file_name", "line_no", "line").withColumn("part", _store_part())
        write_batch(staged, lines_root, batch_id, partition_by=["part"])
        # Reuse the stored copy of this batch instead of reading the source again.
        lines = spark_.read.parquet(batch_path(lines_root, batch_id))
        parts = [r.part for r in lines.select("part").distinct().collect()]
        stored = (
            read_batches(spark_, lines_root, LINE_SCHEMA + ", part int", before=batch_id + 1)
            .filter(F.col("part").isin(parts))
            .select("file_name", "line_no", "line")
        )
        lines = lines.drop("part")
        done = read_batches(spark_, emitted_root, ARTICLE_SCHEMA, before=batch_id).select(
            "file_name", "line_no"
        )
        region = _affected_lines(stored, lines)
        fresh = _complete_articles(region).join(done, ["file_name", "line_no"], "left_anti")
        write_batch(fresh, emitted_root, batch_id)

    stream = stream_table(spark, tables_dir, "dump_lines", max_files_per_trigger=max_files_per_trigger)
    query = run_until_caught_up(
        stream.select("file_name", "line_no", "line"),
        sink,
        os.path.join(base, "_checkpoint"),
        output_mode="append",
    )
    # Caught up: each file's last article ends at the end of its file.  The final flush is
    # rebuilt on every run and excludes what the stream itself has emitted.
    query.awaitTermination()
    final_root = os.path.join(base, "final")
    stored = read_batches(spark, lines_root, LINE_SCHEMA + ", part int").select("file_name", "line_no", "line")
    done = read_batches(spark, emitted_root, ARTICLE_SCHEMA).select("file_name", "line_no")
    rest = articles.assemble_articles(stored).join(done, ["file_name", "line_no"], "left_anti")
    rest.write.mode("overwrite").parquet(final_root)
    emitted = read_batches(spark, emitted_root, ARTICLE_SCHEMA).drop("batch")
    return emitted.unionByName(spark.read.schema(ARTICLE_SCHEMA).parquet(final_root))
