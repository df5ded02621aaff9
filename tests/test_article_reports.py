"""Keywords, names and versions of articles on small made-up dumps, against plain Python and by hand."""

from __future__ import annotations

import math
import random
import re

import pytest

from helpers import spark_rows
from tally.operators import article_terms, revisions

LINES = "file_name string, line_no long, line string"


def dump(spark, files: dict[str, list[str]]):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, LINES).repartition(3)


def head(url: str, text: str = "") -> str:
    return f"https://a.example/{url}\tTitle\t{text}"


def plain_common(a: list[str], b: list[str]) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_common_length_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(400):
        a, b = ([rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(0, 90))] for _ in range(2))
        assert revisions.common_length(a, b) == plain_common(a, b)


def test_versions_follow_file_and_line(spark):
    files = {
        "b": [head("x", "one two three"), "four", head("x", "one three"), head("only", "a b")],
        "a": ["stray words", head("x", "zero one"), "two", "", "three four", head("empty"), head("empty")],
    }
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in revisions.revisions(dump(spark, files)).collect()}
    url = "https://a.example/"
    assert got == {
        ("a", 2): (url + "x", 1, 0, 5, 0),
        ("b", 1): (url + "x", 2, 4, 0, 1),
        ("b", 3): (url + "x", 3, 2, 0, 2),
        ("b", 4): (url + "only", 1, 0, 2, 0),
        ("a", 6): (url + "empty", 1, 0, 0, 0),
        ("a", 7): (url + "empty", 2, 0, 0, 0),
    }


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_versions_of_the_given_dump(spark, tables_root, which):
    lines = spark.read.parquet(f"{tables_root}/{which}/dump_lines.parquet")
    articles, latest = {}, {}
    for r in sorted(lines.collect(), key=lambda r: (r.file_name, r.line_no)):
        if re.match(r"https?://[^ \t\n\v\f\r]+\t[^\t]+\t", r.line):
            url, _, text = r.line.split("\t", 2)
            latest[r.file_name] = [text]
            articles[r.file_name, r.line_no] = url, latest[r.file_name]
        elif r.file_name in latest:
            latest[r.file_name].append(r.line)
    want, before = {}, {}
    for key, (url, texts) in sorted(articles.items()):
        words = re.findall(r"[^ \t\n\v\f\r]+", "\n".join(texts))
        number, old = before.get(url, (0, []))
        kept = plain_common(old, words) if number else 0
        want[key] = url, number + 1, kept, len(words) - kept, len(old) - kept
        before[url] = number + 1, words
    assert which == "odd" or max(version for _, version, *_ in want.values()) > 1
    assert {(r.file_name, r.line_no): tuple(r)[2:] for r in revisions.revisions(lines).collect()} == want


def test_keywords_by_hand(spark):
    files = {"f": [head("1", "Ёлка ёлка лес"), "ёлка, лес и дом", head("2", "лес дом Лес word"), head("3", "123 ok")]}
    got = spark_rows(article_terms.keywords(dump(spark, files), 2))
    rare, common = math.log(3), math.log(3 / 2)
    want = [("f", 1, 1, "елка", 3, 1, 3 * rare), ("f", 1, 2, "лес", 2, 2, 2 * common)]
    want += [("f", 3, 1, "лес", 2, 2, 2 * common), ("f", 3, 2, "дом", 1, 2, common)]
    assert [r[:6] for r in got] == [r[:6] for r in want]
    assert [r[6] for r in got] == pytest.approx([r[6] for r in want])


def test_names_in_their_cases(spark):
    """Invented names: two share a stem, one has ё, one token is a stop word."""
    lexicon = [("Иван", "given"), ("Ивана", "given"), ("Семён", "given"), ("Андрей", "given"), ("Иванов", "surname"), ("Ивану", "stop")]
    lexicon = spark.createDataFrame(lexicon, "term string, kind string")
    lines = dump(spark, {"f": ["Иван", head("1", "Ивана Иваном Ивану Иванову Семена Семёну"), "Андрея Андреем андрея Андрейка Иваном"]})
    assert spark_rows(article_terms.inflected_names(lines, lexicon)) == [
        ("Андрей", "Андреем", 1),
        ("Андрей", "Андрея", 1),
        ("Иван", "Иваном", 2),
        ("Ивана", "Ивана", 1),
        ("Иванов", "Иванову", 1),
        ("Семён", "Семена", 1),
        ("Семён", "Семёну", 1),
    ]


def test_names_together_count_articles_once(spark):
    lexicon = spark.createDataFrame([("Анна", "given"), ("Борис", "given"), ("Вера", "given"), ("Вера", "stop")], "term string, kind string")
    files = {"f": [head("1", "Анна Борис Анна"), "Борис Вера", head("1", "Анна"), "и Борис", head("2", "Борис")]}
    assert spark_rows(article_terms.names_together(dump(spark, files), lexicon)) == [("Анна", "Борис", 2)]


def test_dumps_without_articles_give_no_rows(spark):
    lines, lexicon = dump(spark, {"f": ["no header"]}), spark.createDataFrame([], "term string, kind string")
    for found in (
        article_terms.keywords(lines),
        article_terms.names_together(lines, lexicon),
        article_terms.inflected_names(lines, lexicon),
        revisions.revisions(lines),
    ):
        assert found.collect() == []
