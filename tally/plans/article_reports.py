"""Reports about single articles of a dump: keywords, people named together, versions.

Each function takes ``(spark, tables_dir)``; the ``*_SQL`` constants state the same results in portable
SQL over the tables registered under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import article_terms, revisions
from tally.plans.storage import fresh_dir
from tally.plans.text_reports import TEXTS_CTE, WORDS_CTE
from tally.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_lines").select("file_name", "line_no", "line")


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "name_lexicon").select("term", "kind")


def article_keywords_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The ten words that best set each article apart, written as a Parquet table at ``out`` and read back."""
    path = out if out is not None else fresh_dir(spark, "keywords")
    article_terms.keywords(_lines(spark, tables_dir), 10).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def name_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lexicon names that occur in the same articles, with the number of those articles."""
    return article_terms.names_together(_lines(spark, tables_dir), _lexicon(spark, tables_dir))


def inflected_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon names counted in every case form."""
    return article_terms.inflected_names(_lines(spark, tables_dir), _lexicon(spark, tables_dir))


def article_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each version of an article keeps, adds and removes."""
    return revisions.revisions(_lines(spark, tables_dir))


# --- Result SQL ------------------------------------------------------------------------------

ARTICLE_KEYWORDS_SQL = f"""
WITH {WORDS_CTE},
tf AS (SELECT file_name, line_no, word, count(*) AS tf FROM words WHERE is_russian GROUP BY ALL),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
scored AS (
  SELECT tf.*, df, tf * ln((SELECT count(*) FROM lines WHERE is_header) / df) AS score FROM tf JOIN df USING (word)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY round(score, 6) DESC, word) AS rank FROM scored
)
SELECT file_name, line_no, CAST(rank AS INT) AS rank, word, tf, df, score FROM ranked WHERE rank <= 10
"""

_CAPITALISED_CTE = f"""{TEXTS_CTE},
capitalised AS (
  SELECT file_name, line_no, token FROM (
    SELECT file_name, line_no,
           unnest(string_split_regex(regexp_replace(text, '[^а-яёА-ЯЁ \\t\\n\\x0B\\f\\r]', '', 'g'), '[ \\t\\n\\x0B\\f\\r]+')) AS token
    FROM t2
  ) WHERE length(token) >= 3 AND regexp_matches(token, '^[А-ЯЁ]')
    AND token NOT IN (SELECT term FROM name_lexicon WHERE kind = 'stop')
)"""

NAME_COOCCURRENCE_SQL = f"""
WITH {_CAPITALISED_CTE},
held AS (
  SELECT DISTINCT file_name, line_no, token AS name FROM capitalised
  WHERE token IN (SELECT term FROM name_lexicon WHERE kind IN ('given', 'surname'))
)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS n_articles
FROM held a JOIN held b ON a.file_name = b.file_name AND a.line_no = b.line_no AND a.name < b.name GROUP BY ALL
"""

INFLECTED_NAMES_SQL = f"""
WITH {_CAPITALISED_CTE},
stems AS (
  SELECT term AS name, regexp_replace(term, '[аеёиоуыэюяйь]$', '') AS stem FROM name_lexicon WHERE kind IN ('given', 'surname')
),
forms AS (
  SELECT name, stem, stem || unnest(['а', 'я', 'у', 'ю', 'ы', 'и', 'е', 'ой', 'ей', 'ом', 'ем', 'ым']) AS fitting FROM stems
  UNION SELECT name, stem, name FROM stems
),
counted AS (SELECT token AS form, count(*) AS count FROM capitalised GROUP BY token),
matched AS (
  SELECT name, form, count, row_number() OVER (
    PARTITION BY form ORDER BY form <> name, translate(form, 'ёЁ', 'еЕ') <> translate(name, 'ёЁ', 'еЕ'), length(stem) DESC, name
  ) AS place
  FROM counted JOIN forms ON translate(form, 'ёЁ', 'еЕ') = translate(fitting, 'ёЁ', 'еЕ')
)
SELECT name, form, count FROM matched WHERE place = 1
"""
