"""Text rules on small hand-made dumps, checked against hand-computed values and the SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck, spark_rows
from tally.operators import articles, words
from tally.plans import text_reports as text

# A made-up dump: an orphan line, a header with punctuation, numbers and ё, a blank line, a
# header-like line with an empty title (it continues the article), a header whose text holds a
# second tab, a name pair split over a line break, a CR line end, an upper-case scheme that is
# not a header, and a second file whose first line is not a header and whose header text joins
# two names with U+2028 (not whitespace, so it is deleted like punctuation).
DUMP = {
    "a.txt": [
        "orphan line",
        "https://example.org/1\tПервая\tИван Петров жил в 1990г. в Москве,",
        "т.е. кто-то видел ёлку. The the",
        "",
        "https://example.org/x\t\txyдом",
        "https://example.org/2\tВторая\tПр. Пётр\tи др.",
        "https://example.org/3\tТретья\tВстретил Ивана",
        "Петрова вчера\r",
        "HTTPS://example.org/4\tНет\tне заголовок",
    ],
    "b.txt": [
        "строка до заголовка Иван",
        "https://example.org/1\tПовтор\tИван\u2028Петров",
    ],
}

LEXICON = [
    ("Иван", "given"),
    ("Петр", "given"),
    ("Петров", "surname"),
    ("Ивана", "given"),
    ("Россия", "stop"),
    ("Встретил", "stop"),
]


@pytest.fixture(scope="module")
def dump_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("dump"))
    rows = [(f, i + 1, line) for f, lines in DUMP.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").coalesce(1).write.parquet(
        os.path.join(folder, "dump_lines.parquet")
    )
    spark.createDataFrame(LEXICON, "term string, kind string").coalesce(1).write.parquet(
        os.path.join(folder, "name_lexicon.parquet")
    )
    return folder


def test_articles(spark, dump_dir):
    got = {(r.file_name, r.line_no): r for r in text.articles_table(spark, dump_dir).collect()}
    assert sorted(got) == [("a.txt", 2), ("a.txt", 6), ("a.txt", 7), ("b.txt", 2)]
    first = got[("a.txt", 2)]
    assert first.url == "https://example.org/1" and first.title == "Первая"
    assert first.content == (
        "Иван Петров жил в 1990г. в Москве,\nт.е. кто-то видел ёлку. The the\n\n"
        "https://example.org/x\t\txyдом"
    )
    assert got[("a.txt", 6)].content == "Пр. Пётр\tи др."
    assert got[("a.txt", 7)].content.endswith("Петрова вчера\r\nHTTPS://example.org/4\tНет\tне заголовок")
    assert got[("b.txt", 2)].content == "Иван Петров"


def test_counts_and_duplicates(spark, dump_dir):
    assert text.article_count(spark, dump_dir).first().n == 4
    dup = text.duplicate_article_urls(spark, dump_dir).collect()
    assert [(r.url, r.n_articles, r.n_titles) for r in dup] == [("https://example.org/1", 2, 2)]


def test_word_rules(spark, dump_dir):
    toks = text.word_occurrences(spark, dump_dir).filter(F.col("file_name") == "a.txt").filter(
        F.col("line_no") <= 6
    )
    rows = toks.collect()
    russian = [r.raw_word for r in rows if r.is_russian]
    latin = sorted(r.raw_word for r in rows if r.is_latin)
    assert len(russian) == 11
    assert latin == ["The", "httpsexampleorgx", "the"]
    mixed = [r.raw_word for r in rows if not r.is_russian and not r.is_latin]
    assert mixed == ["xyдом"]
    assert sum(len(w) for w in russian) == 43
    assert {r.word for r in rows if r.raw_word == "ёлку"} == {"елку"}


def test_longest_and_top_latin(spark, dump_dir):
    assert spark_rows(text.longest_word(spark, dump_dir)) == [("ИванПетров", 10)]
    assert spark_rows(text.top_latin_word(spark, dump_dir)) == [("the", 2)]


def test_abbreviations(spark, dump_dir):
    got = sorted(r.abbrev for r in text.abbreviation_occurrences(spark, dump_dir).collect())
    assert got == ["г.", "др.", "т.е."]


def test_names_exact_match(spark, dump_dir):
    got = sorted(r.name for r in text.name_occurrences(spark, dump_dir).collect())
    # 'Пётр' is not 'Петр'; 'Ивана' is a lexicon entry here; the line before b.txt's header
    # does not count; 'Иван Петров' loses the separator and becomes one token.
    assert got == ["Иван", "Ивана", "Петров"]


def test_full_name_pairs_cross_lines(spark, dump_dir):
    pairs = sorted(
        r.full_name
        for r in words.full_name_pairs(text._lines(spark, dump_dir), text._lexicon(spark, dump_dir)).collect()
    )
    # 'Встретил' is a stop term; 'Ивана' ends one line and 'Петрова' starts the next.
    assert pairs == ["Иван Петров", "Ивана Петрова"]


def test_thresholds_are_strict(spark):
    rows = [("Слово",)] * 11 + [("слово",)] * 10 + [("Другое",)] * 11 + [("другое",)] * 11
    df = spark.createDataFrame(rows, "raw_word string").select(
        "raw_word",
        F.lit(True).alias("is_russian"),
        F.lit(False).alias("is_latin"),
        F.lower("raw_word").alias("word"),
    )
    got = spark_rows(words.capitalized_words(df))
    assert got == [("слово", 11, 21)]


SQL_CASES = [
    (text.article_headers, text.ARTICLE_HEADERS_SQL),
    (text.article_line_assign, text.ARTICLE_LINE_ASSIGN_SQL),
    (text.article_bodies, text.ARTICLE_BODIES_SQL),
    (text.articles_table, text.ARTICLES_SQL),
    (text.article_word_stats, text.ARTICLE_WORD_STATS_SQL),
    (text.word_occurrences, text.WORD_OCCURRENCES_SQL),
    (text.abbreviation_occurrences, text.ABBREVIATION_OCCURRENCES_SQL),
    (text.name_occurrences, text.NAME_OCCURRENCES_SQL),
    (text.longest_words_top10, text.LONGEST_WORDS_TOP10_SQL),
    (text.average_word_length, text.AVERAGE_WORD_LENGTH_SQL),
]


@pytest.mark.parametrize("report,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_small_dump_matches_sql(spark, dump_dir, report, sql):
    assert_same(report(spark, dump_dir), duck(dump_dir), sql)


def test_full_names_match_sql_with_low_threshold(spark, dump_dir):
    lines = text._lines(spark, dump_dir)
    counts = words.count_by(words.full_name_pairs(lines, text._lexicon(spark, dump_dir)), "full_name")
    sql = text.FREQUENT_FULL_NAMES_SQL.replace("HAVING count(*) > 5", "")
    assert_same(counts, duck(dump_dir), sql)


@pytest.mark.parametrize("width", [1, 2, 3, 7])
def test_assembly_does_not_depend_on_chunking(spark, sf001, width):
    lines = text._lines(spark, sf001)
    base = spark_rows(articles.assemble_articles(lines))
    assert spark_rows(articles.assemble_articles(lines, width=width)) == base


def test_assembly_has_no_single_partition_exchange(spark, sf001):
    plan = articles.assemble_articles(text._lines(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
