"""Benchmark passages in a corpus, found through a positional index; DataFrame operations only.

The corpus is indexed by the words that matter: of every window of words in a benchmark item, the
one that is rarest in the corpus.  A posting keeps the word's position and the words around it.
Joining postings with the items' words lines both texts up at that word, and the words around it
are compared outwards, which gives the exact passage or tells that the words are only close by.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.tables import stored

# Everything in ASCII that isn't a digit or a small letter.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Bits of the fixed-size filter that spares the join words of no benchmark item.
FILTER_BITS = 1 << 20


def _words() -> Column:
    """Words of ``text`` with A-Z in lower case; a separator at either end leaves an empty word there."""
    ascii_only = F.octet_length("text") == F.length("text")
    lowered = F.when(ascii_only, F.lower("text")).otherwise(
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.split(lowered, SEPARATORS, -1)


def _bit() -> Column:
    return F.expr(f"xxhash64(term) & {FILTER_BITS - 1}")


def _may_be_in(terms: DataFrame) -> Column:
    """Whether ``hashed`` (see :func:`_bit`) may be that of a ``term``: a filter of 128 KiB at any size."""
    marks = terms.select(_bit().alias("bit")).groupBy(F.expr("int(bit div 64)").alias("place"))
    filled = dict(marks.agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))"))).collect())
    bits = F.from_json(F.lit(json.dumps([filled.get(i, 0) for i in range(FILTER_BITS // 64)])), "array<long>")
    return F.getbit(F.get(bits, F.expr("int(hashed div 64)")), F.expr("int(hashed % 64)")) == 1


def _anchors(items: DataFrame, docs: DataFrame, window_words: int) -> DataFrame:
    """``term, item_id, need, before, after, near``: the rarest word of each window of each item.

    ``before`` (nearest first) and ``after`` are the item's words around it, ``need`` the words that
    a passage must have, ``near`` the words of a window it stands for.
    """
    items = items.select("item_id", F.filter(_words(), lambda w: w != "").alias("words")).where(F.size("words") > 0)
    places = items.select("item_id", "words", F.posexplode("words").alias("at", "term"))
    terms = stored(places.select("term").distinct(), "benchmark-terms")
    corpus = docs.select(F.explode(_words()).alias("term"))
    corpus = corpus.withColumn("hashed", _bit()).where(_may_be_in(terms))
    counts = corpus.groupBy("term").agg(F.count("*").alias("n"))
    known = places.join(terms.join(counts, "term", "left"), "term")
    ranked = known.groupBy("item_id", "words").agg(
        F.array_sort(F.collect_set(F.struct("at", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("terms")
    )
    first = f"array_min(transform(slice(terms, i + 1, {window_words}), t -> struct(t.n as n, t.at as at, i as i))).at"
    picked = F.expr(f"array_distinct(transform(sequence(0, greatest(size(words) - {window_words}, 0)), i -> {first}))")
    around = window_words - 1
    return ranked.select("item_id", "words", "terms", F.explode(picked).alias("at")).select(
        F.expr("terms[at].term").alias("term"),
        "item_id",
        F.least(F.size("words"), F.lit(window_words)).alias("need"),
        F.expr(f"reverse(slice(words, greatest(at - {around}, 0) + 1, least(at, {around})))").alias("before"),
        F.expr(f"slice(words, at + 2, {around})").alias("after"),
        F.expr(f"slice(words, greatest(least(at - {window_words // 2}, size(words) - {window_words}), 0) + 1, {window_words})").alias("near"),
    )


def _same(ours: str, theirs: str) -> str:
    """How many words agree from the start of two lists."""
    return f"int(array_position(concat(zip_with({ours}, {theirs}, (a, b) -> coalesce(a = b, false)), array(false)), false) - 1)"


def benchmark_matches(docs: DataFrame, items: DataFrame, window_words: int = 10) -> tuple[DataFrame, DataFrame]:
    """Where texts of ``items(item_id, text)`` occur in ``docs(doc_id, text)``, and the documents' lengths.

    The first table has ``doc_id, item_id, kind, first, last``.  A ``phrase`` is a stretch of
    ``window_words`` or more consecutive item words (all words of a shorter item) at word positions
    ``first`` to ``last``; ``near`` means that all words of such a stretch stand around one rare word,
    in another order or with others between.  The second has ``doc_id, n_words`` for every document
    row.  Words are runs of digits, letters and characters beyond ASCII, compared with A-Z in lower
    case.  Null texts have no words, and items without words match nothing.
    """
    anchors = stored(_anchors(items.select("item_id", "text"), docs, window_words), "benchmark-anchors")
    around = window_words - 1
    words = docs.select("doc_id", _words().alias("words"))
    postings = words.select("doc_id", "words", F.posexplode_outer("words").alias("at", "term"))
    postings = postings.withColumn("hashed", _bit())
    postings = postings.withColumn("indexed", F.coalesce(_may_be_in(anchors) & (F.col("term") != ""), F.lit(False)))
    postings = postings.where("indexed or at is null or at = 0")
    whole = F.expr("size(words) - int(words[0] = '') - int(size(words) > 1 and words[size(words) - 1] = '')")
    before = F.expr(f"reverse(slice(words, greatest(at - {around}, 0) + 1, least(at, {around})))")
    index = postings.select(
        "doc_id",
        "at",
        F.when(F.expr("at is null or at = 0"), F.coalesce(whole, F.lit(0))).alias("n_words"),
        F.when(F.col("indexed"), F.col("term")).alias("term"),
        F.when(F.col("indexed"), before).alias("left"),
        F.when(F.col("indexed"), F.expr(f"slice(words, at + 2, {around})")).alias("right"),
    )
    index = stored(index, "benchmark-postings")

    lined_up = index.where("term is not null").drop("n_words").join(anchors, "term")
    lined_up = lined_up.withColumn("l", F.expr(_same("left", "before"))).withColumn("r", F.expr(_same("right", "after")))
    exact = F.expr("l + r + 1 >= need")
    close = F.expr("size(array_except(near, concat(left, array(term), right))) = 0")
    kind = F.when(exact, "phrase").when(close, "near")
    spans = lined_up.select(
        "doc_id",
        "item_id",
        kind.alias("kind"),
        F.when(exact, F.expr("at - l")).otherwise(F.expr("at - size(left)")).alias("first"),
        F.when(exact, F.expr("at + r")).otherwise(F.expr("at + size(right)")).alias("last"),
    )
    return spans.where("kind is not null"), index.where("n_words is not null").select("doc_id", "n_words")


def contamination(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` per document row: words inside exact passages, and their items.

    ``items`` holds the item ids as sorted strings, none for a clean document.
    """
    matches, lengths = benchmark_matches(docs, items, window_words)
    hits = matches.where("kind = 'phrase' and doc_id is not null").groupBy("doc_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))).alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    found = lengths.join(hits, "doc_id", "left")
    none = F.array().cast("array<string>")
    return found.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a passage of a benchmark item."""
    found = contamination(docs, items, window_words).where("n_hit > 0").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
