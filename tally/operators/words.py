"""Word statistics over article text.

The ``*_in`` functions list one kind of token in a text column.  The token operators apply them to
rows with ``file_name, line_no, text``, line by line, which gives exactly the tokens of the whole
article because LF separates lines.  :func:`full_name_pairs` takes the dump lines themselves, since
its pairs can cross a line break.  Counting is a ``groupBy`` with map-side partial aggregation, so a word that
makes up a third of all occurrences still shuffles one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.text import (
    ABBREVIATION_KEEP,
    ABBREVIATION_PATTERN,
    CAPITALISED,
    FULL_NAME_PART,
    LATIN_WORD,
    NAME_KEEP,
    RUSSIAN_WORD,
    WORD_KEEP,
    header_parts,
    is_header,
    normalize_word,
    split_pieces,
    tokens,
)
from tally.operators.scan import DEFAULT_WIDTH, running_maxes
from tally.plans.sizing import bounded_broadcast


def words_in(text: Column | str, *, min_length: int = 2) -> Column:
    """Words of ``text`` as written: runs of Cyrillic and Latin letters of at least ``min_length``.

    Every other character is deleted, so ``кто-то`` becomes ``ктото``.
    """
    return F.filter(tokens(text, WORD_KEEP), lambda t: F.length(t) >= min_length)


def abbreviations_in(text: Column | str, *, max_length: int = 4) -> Column:
    """Abbreviation-like tokens of ``text`` (``т.е.``, ``др.``, ``г.`` from ``1990г.``).

    Keeps Cyrillic letters, dots and whitespace, splits on whitespace, and keeps tokens of at
    most ``max_length`` characters in which 1-3 lower-case letters at the start or after a dot
    are followed by a dot.
    """
    return F.filter(
        tokens(text, ABBREVIATION_KEEP), lambda t: (F.length(t) <= max_length) & t.rlike(ABBREVIATION_PATTERN)
    )


def capitalised_in(text: Column | str, *, min_length: int = 3) -> Column:
    """Cyrillic tokens of ``text`` that start with a capital letter: the candidates for names."""
    return F.filter(tokens(text, NAME_KEEP), lambda t: (F.length(t) >= min_length) & t.rlike(CAPITALISED))


def describe_words(found: DataFrame) -> DataFrame:
    """``file_name, line_no, raw_word, word, is_russian, is_latin`` per word of the array ``raw_words``.

    ``word`` is lower-cased with ``ё`` folded into ``е``.
    """
    return found.select("file_name", "line_no", F.explode("raw_words").alias("raw_word")).select(
        "file_name",
        "line_no",
        "raw_word",
        normalize_word("raw_word").alias("word"),
        F.col("raw_word").rlike(RUSSIAN_WORD).alias("is_russian"),
        F.col("raw_word").rlike(LATIN_WORD).alias("is_latin"),
    )


def word_tokens(texts: DataFrame, *, min_length: int = 2) -> DataFrame:
    """One row per word occurrence (:func:`words_in`), described by :func:`describe_words`."""
    return describe_words(texts.select("file_name", "line_no", words_in("text", min_length=min_length).alias("raw_words")))


def lexicon_names(lexicon: DataFrame) -> DataFrame:
    """Terms of kind ``given`` or ``surname`` that are not also ``stop`` terms: one column ``term``."""
    names = lexicon.filter(F.col("kind").isin("given", "surname")).select("term")
    stops = lexicon.filter(F.col("kind") == "stop").select("term")
    return names.join(stops, "term", "left_anti").distinct()


def stop_terms(lexicon: DataFrame) -> DataFrame:
    return lexicon.filter(F.col("kind") == "stop").select("term").distinct()


def only_names(candidates: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Rows whose ``name`` equals a lexicon given name or surname exactly.

    Inflected forms and ``ё`` variants do not match.  The lexicon side is broadcast only after its
    size is checked.
    """
    allowed = bounded_broadcast(lexicon_names(lexicon).withColumnRenamed("term", "name"))
    return candidates.join(allowed, "name", "left_semi").select(candidates.columns)


def full_name_pairs(lines: DataFrame, lexicon: DataFrame, *, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Adjacent capitalised word pairs, one row per occurrence: ``file_name, line_no, full_name``.

    Takes dump lines (``file_name, line_no, line``); ``line_no`` in the result is the article's
    header line.  Article text is split on whitespace without deleting characters.  A pair is
    two consecutive pieces that each match ``[А-ЯЁ][а-яё]{1,20}`` entirely and are not stop
    terms; overlapping pairs count.  Pairs inside a line come from the line's piece array; a
    pair across a line break joins the first piece of a line with the last piece of the closest
    earlier line of the same article that has pieces.  One prefix scan over the lines gives each
    line both its article header and that earlier line, so no per-article window is needed.
    """
    stops = bounded_broadcast(stop_terms(lexicon).withColumnRenamed("term", "piece"))
    _, _, start = header_parts("line")
    header = is_header("line")
    pieces = lines.select(
        "file_name",
        "line_no",
        header.alias("is_header"),
        split_pieces(F.when(header, start).otherwise(F.col("line"))).alias("pieces"),
    )
    rest = F.greatest(F.size("pieces") - 1, F.lit(0))
    inner = F.zip_with(
        F.slice("pieces", 1, rest),
        F.slice("pieces", 2, rest),
        lambda a, b: F.struct(a.alias("first"), b.alias("second")),
    )
    # What the scan moves of a line: its pairs of names and the pieces at both ends.
    prepared = pieces.select(
        "file_name",
        "line_no",
        "is_header",
        F.filter(inner, lambda p: p["first"].rlike(FULL_NAME_PART) & p["second"].rlike(FULL_NAME_PART)).alias("inner"),
        F.get("pieces", F.lit(0)).alias("opening"),
        F.get("pieces", F.size("pieces") - 1).alias("closing"),
    )
    scanned = running_maxes(
        prepared,
        ["file_name"],
        "line_no",
        [
            ("header_line_no", F.when(F.col("is_header"), F.col("line_no")), True),
            (
                "prev",
                F.when(
                    F.col("closing").isNotNull(),
                    F.struct(F.col("line_no").alias("at"), F.col("closing").alias("piece")),
                ),
                False,
            ),
        ],
        width=width,
    ).filter(F.col("header_line_no").isNotNull())

    crosses = F.col("opening").isNotNull() & (F.col("prev.at") >= F.col("header_line_no"))
    across = F.when(
        crosses, F.array(F.struct(F.col("prev.piece").alias("first"), F.col("opening").alias("second")))
    ).otherwise(F.array().cast("array<struct<first:string,second:string>>"))
    pairs = scanned.select(
        "file_name",
        F.col("header_line_no").alias("line_no"),
        F.explode(F.concat("inner", across)).alias("pair"),
    ).select("file_name", "line_no", "pair.first", "pair.second")

    def ok(piece: Column) -> Column:
        return piece.rlike(FULL_NAME_PART)

    pairs = pairs.filter(ok(F.col("first")) & ok(F.col("second")))
    pairs = pairs.join(stops.withColumnRenamed("piece", "first"), "first", "left_anti")
    pairs = pairs.join(stops.withColumnRenamed("piece", "second"), "second", "left_anti")
    return pairs.select(
        "file_name", "line_no", F.concat_ws(" ", "first", "second").alias("full_name")
    )


def count_by(df: DataFrame, key: str, *, out: str = "count") -> DataFrame:
    """Exact occurrence count per distinct ``key``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def russian_word_frequencies(words: DataFrame) -> DataFrame:
    """``word, count`` over normalised Russian words."""
    return count_by(words.filter("is_russian"), "word")


def latin_word_frequencies(words: DataFrame) -> DataFrame:
    """``word, count`` over lower-cased Latin words (``word`` is lower-case for Latin tokens)."""
    return count_by(words.filter("is_latin"), "word")


def average_word_length(words: DataFrame) -> DataFrame:
    """One row: ``n_words`` Russian occurrences and ``avg_length`` of their lengths (null if none)."""
    russian = words.filter("is_russian")
    return russian.agg(
        F.count(F.lit(1)).alias("n_words"),
        F.avg(F.length("raw_word").cast("double")).alias("avg_length"),
    )


def top_k(df: DataFrame, order: list[Column], k: int, *, rank: str | None = None) -> DataFrame:
    """First ``k`` rows by ``order`` (a total order), optionally numbered 1..k in ``rank``.

    Plans as a take-ordered (per-partition top-k then merge); the numbering window runs on at
    most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    if rank is None:
        return top
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def longest_words(words: DataFrame, k: int = 1, *, distinct: bool = True) -> DataFrame:
    """The ``k`` longest Russian words as written, ties by code-point order: ``word, length``.

    Each distinct word is reduced map-side first, so the top-k merges at most one row per word
    per partition.
    """
    russian = words.filter("is_russian").select(F.col("raw_word").alias("word"))
    if distinct:
        russian = russian.distinct()
    ranked = russian.select("word", F.length("word").alias("length"))
    return top_k(ranked, [F.col("length").desc(), F.col("word").asc()], k)


def capitalized_words(
    words: DataFrame,
    *,
    count_above: int = 10,
    share_above: float = 0.5,
    count_on: str = "uppercase",
) -> DataFrame:
    """Russian words mostly written capitalised: ``word, uppercase_count, total_count``.

    Groups Russian words by their lower-cased form (no ``ё`` folding).  ``uppercase_count``
    counts occurrences starting with ``А-Я`` or ``Ё``.  With ``count_on="uppercase"`` a group
    needs ``uppercase_count > count_above``; with ``"total"``, ``total_count > count_above``.
    Both require ``uppercase_count / total_count > share_above``.
    """
    if count_on not in ("uppercase", "total"):
        raise ValueError("count_on must be 'uppercase' or 'total'")
    grouped = (
        words.filter("is_russian")
        .groupBy(F.lower("raw_word").alias("word"))
        .agg(
            F.count_if(F.col("raw_word").rlike(CAPITALISED)).alias("uppercase_count"),
            F.count(F.lit(1)).alias("total_count"),
        )
    )
    threshold = F.col("uppercase_count") if count_on == "uppercase" else F.col("total_count")
    return grouped.filter(
        (threshold > count_above)
        & (F.col("uppercase_count") > F.col("total_count") * F.lit(share_above))
    )


def heavy_hitters(words: DataFrame, *, share: float = 0.01) -> DataFrame:
    """Latin words making up at least ``share`` of Latin occurrences: ``word, approx_count``.

    Counts are exact (a partial-aggregated ``groupBy``), which meets any approximation bound.
    The total is a scalar subquery, evaluated once, not a join.
    """
    latin = latin_word_frequencies(words)
    total = latin.agg(F.sum("count")).scalar()
    return latin.filter(F.col("count") >= total * F.lit(share)).select(
        "word", F.col("count").alias("approx_count")
    )


def vocabulary(texts: DataFrame) -> DataFrame:
    """Distinct tokens of all three tokenizers with their occurrence counts: ``kind, token, n``.

    ``kind`` is ``word`` (tokens of 2+ letters), ``abbrev`` (abbreviation-like tokens) or
    ``name`` (capitalised Cyrillic tokens of 3+ letters, before the lexicon test).  One pass
    over the text and one partial-aggregated shuffle; every dump-wide statistic can then be read
    from this table, which grows with the vocabulary rather than with the text.
    """

    def tagged(kind: str, listed: Column) -> Column:
        return F.transform(listed, lambda t: F.struct(F.lit(kind).alias("kind"), t.alias("token")))

    found = F.concat(
        tagged("word", words_in("text")), tagged("abbrev", abbreviations_in("text")), tagged("name", capitalised_in("text"))
    )
    return texts.select(F.inline(found)).groupBy("kind", "token").agg(F.count(F.lit(1)).alias("n"))


def vocabulary_words(vocab: DataFrame) -> DataFrame:
    """The ``word`` part of a vocabulary as ``raw_word, n, is_russian, is_latin``."""
    return vocab.filter(F.col("kind") == "word").select(
        F.col("token").alias("raw_word"),
        "n",
        F.col("token").rlike(RUSSIAN_WORD).alias("is_russian"),
        F.col("token").rlike(LATIN_WORD).alias("is_latin"),
    )


def capitalized_from_vocabulary(
    vocab: DataFrame, *, count_above: int = 10, share_above: float = 0.5
) -> DataFrame:
    """:func:`capitalized_words` (uppercase rule) computed from a vocabulary table."""
    grouped = (
        vocabulary_words(vocab)
        .filter("is_russian")
        .groupBy(F.lower("raw_word").alias("word"))
        .agg(
            F.sum(F.when(F.col("raw_word").rlike(CAPITALISED), F.col("n")).otherwise(F.lit(0))).alias(
                "uppercase_count"
            ),
            F.sum("n").alias("total_count"),
        )
    )
    return grouped.filter(
        (F.col("uppercase_count") > count_above)
        & (F.col("uppercase_count") > F.col("total_count") * F.lit(share_above))
    )
