"""Version history of articles that repeat a URL."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.text import split_pieces
from tally.operators.articles import assemble_articles, parse_headers
from tally.plans.storage import stored_copy


def common_length(a: list[str], b: list[str]) -> int:
    """Length of the longest sequence of words found in both lists in the same order, gaps allowed.

    All prefixes of ``a`` advance at once, one bit each, so a step costs ``len(a) / 64`` machine words.
    """
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(a)) - 1
    open_ = every
    for word in b:
        hit = open_ & places.get(word, 0)
        if hit:
            open_ = ((open_ + hit) | (open_ - hit)) & every
    return len(a) - open_.bit_count()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [common_length(a.as_py(), b.as_py()) for a, b in zip(batch.column(2), batch.column(3))]
        columns = [*batch.columns[:2], pa.array(kept, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["file_name", "line_no", "words_kept"])


def revisions(lines: DataFrame) -> DataFrame:
    """Each article compared with the one before it of the same URL, by file name, then line.

    Returns ``file_name, line_no, url, version, words_kept, words_added, words_removed``.
    ``words_kept`` is the length of the longest common word sequence.  Versions are numbered on header
    rows alone; only texts of repeated URLs meet, two at a time, so a URL with very many versions is
    compared by many tasks.
    """
    key = ["file_name", "line_no"]
    order = Window.partitionBy("url").orderBy(*key)
    numbered = parse_headers(lines).select(*key, "url", F.row_number().over(order).alias("version"), F.lag(F.struct(*key)).over(order).alias("before"))
    numbered = stored_copy(numbered, "versions")
    texts = assemble_articles(lines).select(*key, split_pieces("content").alias("words"))
    texts = stored_copy(texts, "article-words")
    later = numbered.where("before is not null").select(*key, F.col("before.file_name").alias("old_file"), F.col("before.line_no").alias("old_line"))
    old = texts.select(F.col("file_name").alias("old_file"), F.col("line_no").alias("old_line"), F.col("words").alias("old_words"))
    pairs = later.join(texts, key).join(old, ["old_file", "old_line"])
    kept = pairs.select(*key, "old_words", "words").mapInArrow(_compare, "file_name string, line_no bigint, words_kept bigint")
    sizes = texts.select(*key, F.size("words").cast("long").alias("n_words"))
    before = sizes.select(F.struct(*key).alias("before"), F.col("n_words").alias("n_before"))
    counted = numbered.join(sizes, key).join(before, "before", "left").join(kept, key, "left")
    kept_words = F.coalesce("words_kept", F.lit(0).cast("long"))
    return counted.select(
        *key,
        "url",
        "version",
        kept_words.alias("words_kept"),
        (F.col("n_words") - kept_words).alias("words_added"),
        (F.coalesce("n_before", F.lit(0)) - kept_words).alias("words_removed"),
    )
