"""A text corpus made ready for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which :func:`run` writes as
Parquet and reads again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import decontamination, language, line_dedup, piece_sampling, simhash
from tally.llm.tables import held_out, stored
from tally.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in none of the languages that ``docs`` itself is labelled with."""
    examples = docs.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("key"), "lang", "text")
    return language.keep_identified(docs, language.fit(examples))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts telling lines, and runs of two or more lines, that occur earlier in the corpus."""
    return line_dedup.drop_repeated_lines(docs, run_lines=2, alone_letters=8)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return simhash.keep_one_per_group(docs, shingle_words=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents with a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"), window_words=10)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Two sampled segmentations of each document into SentencePiece ids, with the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_sampling.sample_segmentations(docs, model, count=2)


STAGES = [
    ("language ID", identify_language),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
