"""The operators applied to whole tables, with production parameters.

Every function takes ``(spark, tables_dir)`` and returns one row per input row of its table
unless its docstring says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import (
    decontamination,
    filter_audit,
    html_text,
    language,
    lexical_search,
    line_dedup,
    piece_sampling,
    simhash,
    substring_dedup,
    token_codes,
    token_counts,
    toxicity,
    vector_dedup,
)
from tally.llm.tables import held_out
from tally.plans.storage import fresh_dir
from tally.sources.tables import read_table


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    labels = labels.select(F.col("doc_id").alias("key"), F.col("toxic").alias("label"))
    scored = toxicity.score(docs, toxicity.fit(docs.select(F.col("doc_id").alias("key"), "text"), labels))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted, "evidence")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's predicted language, learned from the documents that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    examples = docs.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("key"), "lang", "text")
    found = language.predict(docs, language.fit(examples))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "coverage")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without the telling lines, and runs of two or more lines, that occur earlier."""
    docs = read_table(spark, tables_dir, "documents")
    return line_dedup.drop_repeated_lines(docs, run_lines=2, alone_letters=8).select("doc_id", "text")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint over four-word shingles and its group at four differing bits."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4, radius=4)
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place, length and checksum, read back from the written token table."""
    path = fresh_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_codes.write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer, end_id=2)
    return token_codes.read_documents(spark, path)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and in which items."""
    docs, items = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    found = decontamination.contamination(docs, items, window_words=10)
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of 50 words that an earlier one holds."""
    found = substring_dedup.drop_repeated_passages(read_table(spark, tables_dir, "documents"), window=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's links at a cosine of 0.98 or more with equal label, and whether it is kept."""
    found = vector_dedup.near_duplicates(read_table(spark, tables_dir, "embeddings"), least=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each page as plain text."""
    pages = read_table(spark, tables_dir, "pages")
    keyed = pages.withColumn("page", F.struct("page_id", "url"))
    texts = html_text.extract(keyed, html_text.fit(pages), id_col="page")
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of each document, and the text they decode to: a row for each."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_sampling.sample_segmentations(read_table(spark, tables_dir, "documents"), model, count=2)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's tokens under a byte-level tokenizer, and whether they exceed a context of 1,024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark item."""
    docs, items = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return lexical_search.search(docs, items, k=20)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in all 120 orders."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return filter_audit.audit(docs, labels, part_col="lang")
