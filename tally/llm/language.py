"""Language identification with bit-sliced Bloom filters of character n-grams.

One table answers for all languages: slot ``p`` holds a bitmask with one bit per language, in as
many words of up to 64 bits as the languages need, and an n-gram belongs to the languages whose bits are set in all of its slots.  A text's language is the
one that contains most of its n-grams, after taking off what the filter's false positives add.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.textbytes import pieces, row_sums

UNDETERMINED = "und"
GRAM_BYTES = 5
SLOTS_LOG2 = 20
PROBES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

# ASCII letters in lower case, other ASCII as a blank, bytes of longer characters as they are.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed n-gram starting at each byte, and whether it counts.

    N-grams that cross into the next text or hold more than one blank don't count.
    """
    folded = _FOLD[data]
    n = max(0, len(data) - GRAM_BYTES + 1)
    grams = np.zeros(len(data), np.uint64)
    blanks = np.zeros(len(data), np.uint8)
    for i in range(GRAM_BYTES):
        part = folded[i : i + n]
        grams[:n] |= part.astype(np.uint64) << np.uint64(8 * i)
        blanks[:n] += part == 32
    counts = blanks < 2
    counts[n:] = False
    for back in range(1, GRAM_BYTES):
        ends = offsets[1:] - back
        counts[ends[ends >= offsets[:-1]]] = False
    return grams, counts


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    for probe in PROBES:
        yield (grams * np.uint64(probe)) >> np.uint64(64 - SLOTS_LOG2)


@dataclass
class LanguageFilter:
    """Languages by bit position, the slots' bitmasks word by word, and each language's false-positive rate."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def build(cls, grams_by_language: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(grams_by_language)
        kind = next((t for t in (np.uint8, np.uint16, np.uint32) if len(languages) <= np.iinfo(t).bits), np.uint64)
        bits = np.iinfo(kind).bits
        slots = np.zeros((-(-len(languages) // bits), 1 << SLOTS_LOG2), kind)
        rates = []
        for number, language in enumerate(languages):
            word, mask = slots[number // bits], kind(1 << number % bits)
            for at in _slots(grams_by_language[language]):
                word[at] |= mask
            filled = np.count_nonzero(word & mask) / len(word)
            rates.append(filled ** len(PROBES))
        return cls(languages, slots, np.array(rates))

    def rates(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text and language, the corrected share of n-grams that the language contains; each text's n-grams."""
        grams, counts = _grams(data, offsets)
        first, second = _slots(grams)
        n_grams = row_sums(counts, offsets)
        n = np.maximum(n_grams, 1)
        shares = []
        for word in self.slots:
            found = word[first] & word[second]
            found[~counts] = 0
            bits = min(np.iinfo(word.dtype).bits, len(self.languages) - len(shares))
            shares += [row_sums((found >> word.dtype.type(bit)) & 1, offsets) / n for bit in range(bits)]
        shares = np.array(shares).reshape(len(self.languages), len(n)).T
        return np.clip((shares - self.false_rate) / (1 - self.false_rate), 0, 1), n_grams


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, gram, n``: n-gram counts of each batch by language."""
    for batch in batches:
        langs = batch.column(0).to_numpy(zero_copy_only=False)
        for language in sorted(set(langs)):
            texts = batch.column(1).filter(pa.array(langs == language))
            for _, _, data, offsets in pieces(texts):
                grams, counts = _grams(data, offsets)
                values, n = np.unique(grams[counts], return_counts=True)
                columns = [pa.array([language] * len(values)), pa.array(values.view(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "n"])


def fit(examples: DataFrame, docs_per_language: int = 400, grams_per_language: int = 20_000) -> LanguageFilter:
    """A filter learned from ``examples(key, lang, text)``.

    It uses at most ``docs_per_language`` rows of each language, picked by a hash of ``key``, and
    keeps each language's ``grams_per_language`` most frequent n-grams.  Rows without a language
    or text teach nothing.  Without any row, the filter knows no language.
    """
    usable = examples.where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    chosen = usable.select("key", "lang").withColumn("place", F.row_number().over(order))
    chosen = chosen.where(F.col("place") <= docs_per_language).select("key", "lang")
    texts = usable.join(F.broadcast(chosen), ["key", "lang"], "left_semi").select("lang", "text")
    counts = texts.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    kept = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= grams_per_language)
    rows = kept.select("lang", "gram").toPandas()
    return LanguageFilter.build({k: g.to_numpy(np.int64).view(np.uint64) for k, g in rows.groupby("lang")["gram"]})


def _judge(model: LanguageFilter, texts: pa.Array, lettered: pa.Array) -> Iterator[tuple[int, int, np.ndarray, ...]]:
    """``(first, last, language number, score, coverage, n_grams)`` for runs of rows; the number after all languages is ``und``."""
    here = lettered.fill_null(False).to_numpy(zero_copy_only=False)
    for first, last, data, offsets in pieces(texts):
        rates, n_grams = model.rates(data, offsets)
        rates = np.column_stack([rates, np.zeros(last - first)]) if not model.languages else rates
        cover = np.where(here[first:last], rates.max(axis=1), 0.0)
        best = np.where(here[first:last], rates.argmax(axis=1), len(model.languages))
        yield first, last, best, cover / np.maximum(rates.sum(axis=1), 1e-12), cover, n_grams


def _lettered(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def predict(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score, coverage, n_grams`` per row of ``docs``.

    ``score`` is the best language's share of all languages' corrected rates, and ``coverage`` its
    own rate: how much of the text's ``n_grams`` it explains.  A text that is null or has no letter gives
    ``und`` with score and coverage 0; one with letters that shares nothing with a learned language
    gives the first of them with score 0, and ``und`` if none was learned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for first, last, best, score, cover, n_grams in _judge(model, batch.column(1), batch.column(2)):
                found = [pa.array(names[best], pa.string()), pa.array(score), pa.array(cover), pa.array(n_grams, pa.int64())]
                columns = [batch.column(0).slice(first, last - first), *found]
                yield pa.RecordBatch.from_arrays(columns, names=[id_col, "lang_pred", "score", "coverage", "n_grams"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(id_col, text_col, _lettered(text_col))
    return rows.mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double, coverage double, n_grams long")


def keep_identified(
    docs: DataFrame, model: LanguageFilter, least_coverage: float = 0.2, least_grams: int = 10, text_col: str = "text"
) -> DataFrame:
    """``docs`` without those in no learned language: no letters, or too few known n-grams.

    A text with letters but fewer than ``least_grams`` n-grams is too short to judge and stays, and so
    does every text with letters if no language was learned.  Rows are judged where they are read, with
    all their columns, so nothing is shuffled.
    """
    names, at = docs.columns, docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lettered = batch.column(at), batch.column(len(names))
            rows = pa.RecordBatch.from_arrays(batch.columns[:-1], names=names)
            for first, last, _, _, cover, n_grams in _judge(model, texts, lettered):
                known = (cover >= least_coverage) | (n_grams < least_grams) | (not model.languages)
                known = pa.array(known) if last > first else pa.array([], pa.bool_())
                keep = pa.compute.and_(known, lettered.slice(first, last - first).fill_null(False))
                yield rows.slice(first, last - first).filter(keep)

    return docs.select("*", _lettered(text_col)).mapInArrow(run, docs.schema)
