"""Article-dump reports over a tables directory holding ``dump_lines`` and ``name_lexicon``.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.  The ``*_SQL``
constants state the same results in portable SQL (tables registered under their names); they
assemble whole articles the direct way, while the Spark plans tokenize line by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import LATIN_WORD, RUSSIAN_WORD
from tally.operators import articles, words
from tally.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_lines").select("file_name", "line_no", "line")


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "name_lexicon").select("term", "kind")


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles.dump_texts(_lines(spark, tables_dir))


def _words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_tokens(_texts(spark, tables_dir))


def _by_article(spark: SparkSession, tables_dir: str, found: Column, name: str) -> DataFrame:
    """What ``found`` makes of each line's ``text``, as column ``name`` beside the line's article."""
    texts = articles.line_texts(_lines(spark, tables_dir))
    return articles.by_article(texts.select("file_name", "line_no", "is_header", found.alias(name)))


def article_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles.parse_headers(_lines(spark, tables_dir))


def article_line_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles.assign_lines(_lines(spark, tables_dir)).select(
        "file_name", "line_no", "header_line_no"
    )


def article_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles.article_bodies(_lines(spark, tables_dir))


def articles_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles.assemble_articles(_lines(spark, tables_dir))


def article_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles.length_distribution(_lines(spark, tables_dir))


def article_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles.article_count(_lines(spark, tables_dir))


def duplicate_article_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles.duplicate_urls(_lines(spark, tables_dir))


def article_word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article: Russian and Latin word occurrences and total Russian characters."""
    texts = articles.line_texts(_lines(spark, tables_dir))
    found = texts.select("file_name", "line_no", "is_header", "url", words.words_in("text").alias("found"))
    found = found.withColumn("russian", F.filter("found", lambda w: w.rlike(RUSSIAN_WORD)))
    counted = found.select(
        "file_name",
        "line_no",
        "is_header",
        "url",
        F.size("russian").alias("russian_words"),
        F.size(F.filter("found", lambda w: w.rlike(LATIN_WORD))).alias("latin_words"),
        F.length(F.array_join("russian", "")).alias("russian_chars"),
    )
    counts = ("russian_words", "latin_words", "russian_chars")
    return articles.by_article(counted).groupBy("file_name", "line_no").agg(
        F.max("url").alias("url"), *[F.sum(c).cast("long").alias(c) for c in counts]
    )


def word_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.describe_words(_by_article(spark, tables_dir, words.words_in("text"), "raw_words"))


def abbreviation_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = _by_article(spark, tables_dir, words.abbreviations_in("text"), "abbrevs")
    return found.select("file_name", "line_no", F.explode("abbrevs").alias("abbrev"))


def name_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = _by_article(spark, tables_dir, words.capitalised_in("text"), "names")
    found = found.select("file_name", "line_no", F.explode("names").alias("name"))
    return words.only_names(found, _lexicon(spark, tables_dir))


def average_word_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.average_word_length(_words(spark, tables_dir))


def longest_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.longest_words(_words(spark, tables_dir), 1, distinct=False).select(
        "word", F.col("length").cast("int").alias("length")
    )


def longest_words_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = words.longest_words(_words(spark, tables_dir), 10)
    ranked = words.top_k(top, [F.col("length").desc(), F.col("word").asc()], 10, rank="rank")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "word", F.col("length").cast("int").alias("length")
    )


def top_latin_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    freq = words.latin_word_frequencies(_words(spark, tables_dir))
    return words.top_k(freq, [F.col("count").desc(), F.col("word").asc()], 1)


def latin_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.latin_word_frequencies(_words(spark, tables_dir))


def russian_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.russian_word_frequencies(_words(spark, tables_dir))


def capitalized_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.capitalized_words(_words(spark, tables_dir))


def capitalized_words_total_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.capitalized_words(_words(spark, tables_dir), count_on="total")


def frequent_abbreviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = _texts(spark, tables_dir).select(F.explode(words.abbreviations_in("text")).alias("abbrev"))
    counts = words.count_by(found, "abbrev")
    return counts.filter(F.col("count") > 10)


def frequent_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = _texts(spark, tables_dir).select(F.explode(words.capitalised_in("text")).alias("name"))
    counts = words.count_by(found, "name").filter(F.col("count") > 5)
    return words.only_names(counts, _lexicon(spark, tables_dir))


def frequent_full_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = words.full_name_pairs(_lines(spark, tables_dir), _lexicon(spark, tables_dir))
    return words.count_by(pairs, "full_name").filter(F.col("count") > 5)


def _ranked(df: DataFrame, metric: str, key: str, n: int = 20) -> DataFrame:
    ranked = words.top_k(df, [F.col(metric).desc(), F.col(key).asc()], n, rank="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), *[c for c in df.columns])


def top_capitalized_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ranked(capitalized_words(spark, tables_dir), "total_count", "word")


def top_abbreviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ranked(frequent_abbreviations(spark, tables_dir), "count", "abbrev")


def top_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ranked(frequent_names(spark, tables_dir), "count", "name")


def vocabulary_approx_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    russian = _words(spark, tables_dir).filter("is_russian")
    return russian.agg(
        F.count(F.lit(1)).alias("n_words"),
        F.approx_count_distinct("word", 0.01).alias("approx_distinct"),
    )


def latin_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.heavy_hitters(_words(spark, tables_dir), share=0.01)


# --- Result SQL ------------------------------------------------------------------------------

# Java's \s spelled out; RE2 and Java agree on this class.
_WS = r"[ \t\n\x0B\f\r]"

HEADER_RE = r"^https?://[^ \t\n\x0B\f\r]+\t[^\t]+\t"

ASSIGN_CTE = f"""
lines AS (
  SELECT file_name, line_no, line, regexp_matches(line, '{HEADER_RE}') AS is_header FROM dump_lines
),
assigned AS (
  SELECT *, max(CASE WHEN is_header THEN line_no END)
              OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS header_line_no
  FROM lines
)"""

# Text after the second tab of a header line.
_AFTER_SECOND_TAB = (
    "substr(substr(line, strpos(line, chr(9)) + 1), "
    "strpos(substr(line, strpos(line, chr(9)) + 1), chr(9)) + 1)"
)

TEXTS_CTE = f"""{ASSIGN_CTE},
t2 AS (
  SELECT file_name, header_line_no AS line_no, line_no AS text_line_no, is_header, line,
         CASE WHEN is_header THEN {_AFTER_SECOND_TAB} ELSE line END AS text
  FROM assigned WHERE header_line_no IS NOT NULL
)"""

WORDS_CTE = f"""{TEXTS_CTE},
tok AS (
  SELECT file_name, line_no,
         unnest(string_split_regex(regexp_replace(text, '[^а-яёА-ЯЁA-Za-z \\t\\n\\x0B\\f\\r]', '', 'g'),
                                   '{_WS}+')) AS raw_word
  FROM t2
),
words AS (
  SELECT file_name, line_no, raw_word, replace(lower(raw_word), 'ё', 'е') AS word,
         regexp_matches(raw_word, '^[а-яёА-ЯЁ]+$') AS is_russian,
         regexp_matches(raw_word, '^[A-Za-z]+$') AS is_latin
  FROM tok WHERE length(raw_word) >= 2
)"""

ARTICLE_HEADERS_SQL = f"""
SELECT file_name, line_no, split_part(line, chr(9), 1) AS url, split_part(line, chr(9), 2) AS title,
       {_AFTER_SECOND_TAB} AS content_start
FROM dump_lines WHERE regexp_matches(line, '{HEADER_RE}')
"""

ARTICLE_LINE_ASSIGN_SQL = f"""
WITH {ASSIGN_CTE}
SELECT file_name, line_no, header_line_no FROM assigned
"""

ARTICLE_BODIES_SQL = f"""
WITH {ASSIGN_CTE}
SELECT file_name, header_line_no, count(*) AS n_lines,
       string_agg(line, chr(10) ORDER BY line_no) AS body
FROM assigned WHERE header_line_no IS NOT NULL AND NOT is_header
GROUP BY file_name, header_line_no
"""

ARTICLES_SQL = f"""
WITH {TEXTS_CTE}
SELECT file_name, line_no,
       max(CASE WHEN is_header THEN split_part(line, chr(9), 1) END) AS url,
       max(CASE WHEN is_header THEN split_part(line, chr(9), 2) END) AS title,
       string_agg(text, chr(10) ORDER BY text_line_no) AS content
FROM t2 GROUP BY file_name, line_no
"""

ARTICLE_COUNT_SQL = f"""
SELECT count(*) AS n FROM dump_lines WHERE regexp_matches(line, '{HEADER_RE}')
"""

DUPLICATE_ARTICLE_URLS_SQL = f"""
SELECT split_part(line, chr(9), 1) AS url, count(*) AS n_articles,
       count(DISTINCT split_part(line, chr(9), 2)) AS n_titles
FROM dump_lines WHERE regexp_matches(line, '{HEADER_RE}')
GROUP BY 1 HAVING count(*) > 1
"""

ARTICLE_WORD_STATS_SQL = f"""
WITH {WORDS_CTE},
per AS (
  SELECT file_name, line_no, count(*) FILTER (WHERE is_russian) AS russian_words,
         count(*) FILTER (WHERE is_latin) AS latin_words,
         CAST(coalesce(sum(length(raw_word)) FILTER (WHERE is_russian), 0) AS BIGINT) AS russian_chars
  FROM words GROUP BY file_name, line_no
)
SELECT l.file_name, l.line_no, split_part(l.line, chr(9), 1) AS url,
       coalesce(p.russian_words, 0) AS russian_words, coalesce(p.latin_words, 0) AS latin_words,
       coalesce(p.russian_chars, 0) AS russian_chars
FROM lines l LEFT JOIN per p ON p.file_name = l.file_name AND p.line_no = l.line_no
WHERE l.is_header
"""

WORD_OCCURRENCES_SQL = f"""
WITH {WORDS_CTE}
SELECT file_name, line_no, raw_word, word, is_russian, is_latin FROM words
"""

ABBREVIATION_OCCURRENCES_SQL = f"""
WITH {TEXTS_CTE},
tok AS (
  SELECT file_name, line_no,
         unnest(string_split_regex(regexp_replace(text, '[^а-яёА-ЯЁ. \\t\\n\\x0B\\f\\r]', '', 'g'),
                                   '{_WS}+')) AS abbrev
  FROM t2
)
SELECT file_name, line_no, abbrev FROM tok
WHERE regexp_matches(abbrev, '(^|[.])[а-яё]{{1,3}}[.]') AND length(abbrev) <= 4
"""

NAME_OCCURRENCES_SQL = f"""
WITH {TEXTS_CTE},
tok AS (
  SELECT file_name, line_no,
         unnest(string_split_regex(regexp_replace(text, '[^а-яёА-ЯЁ \\t\\n\\x0B\\f\\r]', '', 'g'),
                                   '{_WS}+')) AS name
  FROM t2
)
SELECT file_name, line_no, name FROM tok
WHERE length(name) >= 3 AND regexp_matches(name, '^[А-ЯЁ]')
  AND name IN (SELECT term FROM name_lexicon WHERE kind IN ('given', 'surname'))
  AND name NOT IN (SELECT term FROM name_lexicon WHERE kind = 'stop')
"""

AVERAGE_WORD_LENGTH_SQL = f"""
WITH {WORDS_CTE}
SELECT count(*) AS n_words, avg(length(raw_word)) AS avg_length FROM words WHERE is_russian
"""

LONGEST_WORD_SQL = f"""
WITH {WORDS_CTE}
SELECT raw_word AS word, CAST(length(raw_word) AS INTEGER) AS length FROM words WHERE is_russian
ORDER BY length(raw_word) DESC, raw_word LIMIT 1
"""

LONGEST_WORDS_TOP10_SQL = f"""
WITH {WORDS_CTE},
d AS (SELECT DISTINCT raw_word AS word FROM words WHERE is_russian)
SELECT CAST(row_number() OVER (ORDER BY length(word) DESC, word) AS INTEGER) AS rank, word,
       CAST(length(word) AS INTEGER) AS length
FROM d ORDER BY length(word) DESC, word LIMIT 10
"""

TOP_LATIN_WORD_SQL = f"""
WITH {WORDS_CTE}
SELECT word, count(*) AS count FROM words WHERE is_latin GROUP BY word
ORDER BY count(*) DESC, word LIMIT 1
"""

LATIN_WORD_FREQUENCIES_SQL = f"""
WITH {WORDS_CTE}
SELECT word, count(*) AS count FROM words WHERE is_latin GROUP BY word
"""

RUSSIAN_WORD_FREQUENCIES_SQL = f"""
WITH {WORDS_CTE}
SELECT word, count(*) AS count FROM words WHERE is_russian GROUP BY word
"""


def capitalized_words_sql(count_on: str = "uppercase_count") -> str:
    return f"""
WITH {WORDS_CTE},
g AS (
  SELECT lower(raw_word) AS word,
         count(*) FILTER (WHERE regexp_matches(raw_word, '^[А-ЯЁ]')) AS uppercase_count,
         count(*) AS total_count
  FROM words WHERE is_russian GROUP BY lower(raw_word)
)
SELECT word, uppercase_count, total_count FROM g
WHERE {count_on} > 10 AND uppercase_count > total_count * 0.5
"""


FREQUENT_ABBREVIATIONS_SQL = f"""
WITH a AS ({ABBREVIATION_OCCURRENCES_SQL})
SELECT abbrev, count(*) AS count FROM a GROUP BY abbrev HAVING count(*) > 10
"""

FREQUENT_NAMES_SQL = f"""
WITH a AS ({NAME_OCCURRENCES_SQL})
SELECT name, count(*) AS count FROM a GROUP BY name HAVING count(*) > 5
"""

FREQUENT_FULL_NAMES_SQL = f"""
WITH {TEXTS_CTE},
art AS (
  SELECT file_name, line_no, string_agg(text, chr(10) ORDER BY text_line_no) AS content
  FROM t2 GROUP BY file_name, line_no
),
pieces AS (
  SELECT file_name, line_no, list_filter(string_split_regex(content, '{_WS}+'), lambda x: length(x) > 0) AS p
  FROM art
),
pairs AS (
  SELECT p[i] AS a, p[i + 1] AS b
  FROM pieces, range(1, len(p)) r(i)
)
SELECT a || ' ' || b AS full_name, count(*) AS count
FROM pairs
WHERE regexp_matches(a, '^[А-ЯЁ][а-яё]{{1,20}}$') AND regexp_matches(b, '^[А-ЯЁ][а-яё]{{1,20}}$')
  AND a NOT IN (SELECT term FROM name_lexicon WHERE kind = 'stop')
  AND b NOT IN (SELECT term FROM name_lexicon WHERE kind = 'stop')
GROUP BY 1 HAVING count(*) > 5
"""


def ranked_sql(inner: str, metric: str, key: str, columns: str, n: int = 20) -> str:
    return f"""
WITH r AS ({inner})
SELECT CAST(row_number() OVER (ORDER BY {metric} DESC, {key}) AS INTEGER) AS rank, {columns}
FROM r ORDER BY {metric} DESC, {key} LIMIT {n}
"""


TOP_CAPITALIZED_WORDS_SQL = ranked_sql(
    capitalized_words_sql(), "total_count", "word", "word, uppercase_count, total_count"
)
TOP_ABBREVIATIONS_SQL = ranked_sql(FREQUENT_ABBREVIATIONS_SQL, "count", "abbrev", "abbrev, count")
TOP_NAMES_SQL = ranked_sql(FREQUENT_NAMES_SQL, "count", "name", "name, count")

ARTICLE_STATS_SQL = f"""
WITH {WORDS_CTE},
lw AS (SELECT raw_word AS word, length(raw_word) AS len FROM words WHERE is_russian
       ORDER BY length(raw_word) DESC, raw_word LIMIT 1),
tl AS (SELECT word, count(*) AS c FROM words WHERE is_latin GROUP BY word ORDER BY c DESC, word LIMIT 1)
SELECT (SELECT count(*) FROM lines WHERE is_header) AS article_count,
       (SELECT word FROM lw) AS longest_word,
       CAST((SELECT len FROM lw) AS INTEGER) AS longest_word_length,
       (SELECT avg(length(raw_word)) FROM words WHERE is_russian) AS avg_word_length,
       (SELECT word FROM tl) AS top_latin_word,
       (SELECT c FROM tl) AS top_latin_count
"""

ARTICLE_LENGTH_DISTRIBUTION_SQL = f"""
WITH a AS ({ARTICLES_SQL})
SELECT file_name, CAST(floor(length(content) / 1000) * 1000 AS BIGINT) AS band_start,
       count(*) AS n_articles, CAST(sum(length(content)) AS BIGINT) AS n_chars
FROM a GROUP BY 1, 2
"""
