"""Article reassembly from a multi-line text dump.

Input: one row per line, ``file_name string, line_no bigint, line string`` (see
:func:`tally.sources.dump.read_dump_text` for raw text files).  A header line
``url<TAB>title<TAB>text`` starts an article; the following non-header lines of the same file
continue it.  Lines before a file's first header belong to no article, and an article never
continues into another file.

Word statistics never need whole articles: LF is whitespace, so an article's tokens are the
tokens of its header text plus those of each body line.  Statistics of the whole dump read
:func:`dump_texts`, which leaves every line where it was read.  Statistics of single articles first
reduce each line to its tokens or counts (:func:`line_texts`) and then find its article
(:func:`by_article`), so the text itself is never shuffled.  Only :func:`assemble_articles` and
:func:`article_bodies` build article strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.text import header_parts, is_header
from tally.operators.scan import DEFAULT_WIDTH, running_max
from tally.plans.sizing import bounded_broadcast
from tally.plans.storage import cut_lineage


def parse_headers(lines: DataFrame) -> DataFrame:
    """Header lines split into ``url``, ``title`` and ``content_start``.

    Returns ``file_name, line_no, url, title, content_start``.
    """
    url, title, start = header_parts("line")
    return lines.filter(is_header("line")).select(
        "file_name",
        "line_no",
        url.alias("url"),
        title.alias("title"),
        start.alias("content_start"),
    )


def assign_lines(lines: DataFrame, *, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Every line with ``header_line_no``, the latest header at or before it in its file.

    Adds ``is_header boolean, header_line_no bigint`` (null before a file's first header).
    Scales with hot files: see :mod:`tally.operators.scan`.
    """
    flagged = lines.withColumn("is_header", is_header("line"))
    return running_max(
        flagged,
        ["file_name"],
        "line_no",
        F.when(F.col("is_header"), F.col("line_no")),
        "header_line_no",
        width=width,
    )


def line_texts(lines: DataFrame) -> DataFrame:
    """Each line's analysed text: ``file_name, line_no, is_header, url, text``.

    ``text`` is what follows the second tab of a header, or the whole of another line; ``url`` is
    null except for headers.
    """
    url, _, start = header_parts("line")
    header = is_header("line")
    return lines.select(
        "file_name",
        "line_no",
        header.alias("is_header"),
        F.when(header, url).alias("url"),
        F.when(header, start).otherwise(F.col("line")).alias("text"),
    )


def dump_texts(lines: DataFrame) -> DataFrame:
    """Analysed text of every line that belongs to some article: ``file_name, line_no, text``.

    ``line_no`` is the line's own number.  A line belongs to an article when it is at or after its
    file's first header, so one small row per file decides, and lines aren't shuffled or sorted
    while those rows can be broadcast.
    """
    headers = lines.filter(is_header("line")).groupBy("file_name").agg(F.min("line_no").alias("first_header"))
    placed = line_texts(lines).join(bounded_broadcast(cut_lineage(headers)), "file_name")
    return placed.filter("line_no >= first_header").select("file_name", "line_no", "text")


def by_article(reduced: DataFrame, *, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Per-line values with their article in ``line_no``: the number of its header line.

    ``reduced`` has one row per dump line with ``file_name, line_no, is_header`` and any values made
    from its text.  Lines before a file's first header are left out.
    """
    header = F.when(F.col("is_header"), F.col("line_no"))
    found = running_max(reduced, ["file_name"], "line_no", header, "header_line_no", width=width)
    found = found.filter(F.col("header_line_no").isNotNull())
    return found.withColumn("line_no", F.col("header_line_no")).drop("header_line_no")


def _ordered_join(parts_col: str) -> F.Column:
    """Join ``array<struct<pos, text>>`` into one string in position order, LF-separated."""
    ordered = F.array_sort(F.col(parts_col))
    return F.array_join(F.transform(ordered, lambda p: p["text"]), "\n")


def article_bodies(lines: DataFrame, *, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Each article's continuation lines joined with LF, blank lines and trailing CRs kept.

    Returns ``file_name, header_line_no, n_lines, body`` for articles with at least one body line.
    """
    assigned = assign_lines(lines, width=width).filter(
        F.col("header_line_no").isNotNull() & ~F.col("is_header")
    )
    return (
        assigned.groupBy("file_name", "header_line_no")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.collect_list(F.struct(F.col("line_no").alias("pos"), F.col("line").alias("text"))).alias(
                "parts"
            ),
        )
        .select("file_name", "header_line_no", "n_lines", _ordered_join("parts").alias("body"))
    )


def assemble_articles(lines: DataFrame, *, width: int = DEFAULT_WIDTH) -> DataFrame:
    """One row per header line: ``file_name, line_no, url, title, content``.

    ``content`` is the header's text after the second tab, then for each following line of the
    article a LF and the line.  Repeated URLs are not merged.  One aggregation over the assigned
    lines builds each article; no join and no single-partition exchange.
    """
    url, title, start = header_parts("line")
    texts = assign_lines(lines, width=width).filter(F.col("header_line_no").isNotNull()).select(
        "file_name",
        F.col("header_line_no").alias("line_no"),
        F.col("line_no").alias("text_line_no"),
        "is_header",
        "line",
        F.when(F.col("is_header"), start).otherwise(F.col("line")).alias("text"),
    )
    return (
        texts.groupBy("file_name", "line_no")
        .agg(
            F.max(F.when(F.col("is_header"), url)).alias("url"),
            F.max(F.when(F.col("is_header"), title)).alias("title"),
            F.collect_list(
                F.struct(F.col("text_line_no").alias("pos"), F.col("text").alias("text"))
            ).alias("parts"),
        )
        .select("file_name", "line_no", "url", "title", _ordered_join("parts").alias("content"))
    )


def article_count(lines: DataFrame) -> DataFrame:
    """One row, ``n``: the number of header lines.  Repeated URLs each count."""
    return lines.filter(is_header("line")).agg(F.count(F.lit(1)).alias("n"))


def duplicate_urls(lines: DataFrame) -> DataFrame:
    """URLs heading two or more articles: ``url, n_articles, n_titles``."""
    return (
        parse_headers(lines)
        .groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("n_articles"),
            F.countDistinct("title").alias("n_titles"),
        )
        .filter(F.col("n_articles") > 1)
    )


def article_lengths(lines: DataFrame, *, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Per article, ``file_name, line_no, n_lines, n_chars``: the length of its assembled content.

    Computed from line lengths (each body line adds one LF), without building the content.
    """
    lengths = line_texts(lines).select("file_name", "line_no", "is_header", F.length("text").alias("length"))
    return by_article(lengths, width=width).groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum("length") + F.count(F.lit(1)) - F.lit(1)).cast("long").alias("n_chars"),
    )


def length_distribution(lines: DataFrame, *, band_chars: int = 1_000, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Articles per file and content-length band: ``file_name, band_start, n_articles, n_chars``."""
    lengths = article_lengths(lines, width=width)
    band = (F.floor(F.col("n_chars") / F.lit(band_chars)) * F.lit(band_chars)).cast("long")
    return lengths.groupBy("file_name", band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("n_articles"), F.sum("n_chars").cast("long").alias("n_chars")
    )
