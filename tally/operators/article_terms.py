"""What single articles are about: keywords, and the people named in them.

All functions take dump lines (``file_name, line_no, line``).  Lines are reduced to the words that
count before their articles are looked up, so an article of any length is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.text import RUSSIAN_WORD, normalize_word
from tally.operators.articles import article_count, by_article, dump_texts, line_texts
from tally.operators.words import capitalised_in, lexicon_names, only_names, stop_terms, words_in
from tally.plans.sizing import bounded_broadcast
from tally.plans.storage import stored_copy

ARTICLE = ["file_name", "line_no"]
# Case endings of Russian names, added to the name without its final vowel, й or ь.
NAME_ENDINGS = ["а", "я", "у", "ю", "ы", "и", "е", "ой", "ей", "ом", "ем", "ым"]


def _article_words(lines: DataFrame, listed: Column, out: str) -> DataFrame:
    """``file_name, line_no, <out>``: a row per word that ``listed`` finds in ``text``, by article."""
    found = line_texts(lines).select(*ARTICLE, "is_header", listed.alias("found"))
    return by_article(found).select(*ARTICLE, F.explode("found").alias(out))


def keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` Russian words that best set each article apart: ``file_name, line_no, rank, word, tf, df, score``.

    ``score`` is the word's count ``tf`` in the article times ln(articles / articles with the word);
    scores are compared to six decimals, equal ones by word.  Each task keeps at most ``k`` words of an
    article before the final ranking.  Articles without Russian words have no rows.
    """
    russian = F.transform(F.filter(words_in("text"), lambda w: w.rlike(RUSSIAN_WORD)), normalize_word)
    counts = _article_words(lines, russian, "word").groupBy(*ARTICLE, "word").agg(F.count("*").alias("tf"))
    counts = stored_copy(counts, "article-words")
    holding = bounded_broadcast(stored_copy(counts.groupBy("word").agg(F.count("*").alias("df")), "word-articles"))
    total = article_count(lines).first().n
    scored = counts.join(holding, "word").withColumn("score", F.col("tf") * F.log(F.lit(float(total)) / F.col("df")))
    order = Window.partitionBy(*ARTICLE).orderBy(F.round("score", 6).desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(*ARTICLE, "rank", "word", "tf", "df", "score")


def names_together(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """In how many articles two lexicon names both occur: ``name_a, name_b, n_articles``, ``name_a < name_b``.

    An article's names are a set no larger than the lexicon.  Its pairs are counted where they arise,
    so what is shuffled is one row per pair and task.
    """
    found = only_names(_article_words(lines, F.array_distinct(capitalised_in("text")), "name"), lexicon)
    sets = found.groupBy(*ARTICLE).agg(F.array_sort(F.collect_set("name")).alias("names"))
    firsts = sets.where(F.size("names") > 1).select("names", F.posexplode("names").alias("at", "name_a"))
    later = F.slice("names", F.col("at") + 2, F.size("names"))
    return firsts.select("name_a", F.explode(later).alias("name_b")).groupBy("name_a", "name_b").agg(
        F.count("*").alias("n_articles")
    )


def _folded(word: str) -> Column:
    return F.translate(word, "ёЁ", "еЕ")


def name_forms(lexicon: DataFrame) -> DataFrame:
    """Every form that a lexicon name takes, with ``ё`` as ``е``: ``name, stem_length, folded``."""
    names = lexicon_names(lexicon).withColumnRenamed("term", "name")
    stem = F.regexp_replace("name", "[аеёиоуыэюяйь]$", "")
    endings = F.array(*[F.lit(e) for e in NAME_ENDINGS])
    forms = F.array_append(F.transform(endings, lambda e: F.concat("stem", e)), F.col("name"))
    listed = names.withColumn("stem", stem).select("name", F.length("stem").alias("stem_length"), F.explode(forms).alias("form"))
    return listed.select("name", "stem_length", _folded("form").alias("folded")).distinct()


def inflected_names(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Occurrences of lexicon names in every case: ``name, form, count`` with ``form`` as written.

    A form that fits several names counts for the one it equals, else for the one with the longest
    stem, else for the first by code point.  Forms are counted before they are matched, so the join has
    one row per distinct capitalised word of the dump.
    """
    forms = dump_texts(lines).select(F.explode(capitalised_in("text")).alias("form")).groupBy("form").agg(F.count("*").alias("count"))
    stops = bounded_broadcast(stop_terms(lexicon).withColumnRenamed("term", "form"))
    forms = forms.join(stops, "form", "left_anti").withColumn("folded", _folded("form"))
    fitting = forms.join(bounded_broadcast(name_forms(lexicon)), "folded")
    exact = (F.col("form") != F.col("name")).cast("int") + (F.col("folded") != _folded("name")).cast("int")
    best = F.min(F.struct(exact.alias("apart"), (-F.col("stem_length")).alias("shorter"), "name")).alias("best")
    return fitting.groupBy("form", "count").agg(best).select("best.name", "form", "count")
