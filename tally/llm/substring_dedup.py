"""Removal of long word passages that an earlier document already holds.

Texts are recompressed in rounds.  A round names every run of one symbol and every pair of a "left"
and a "right" symbol, sides being set by a hash of the name, and puts the names in their place.
Names are hashes too, so all tasks agree on them without sharing a dictionary, and equal passages
get equal symbols except near their ends.  Every window of words has a *mark*: the longest
symbol that the window's own words determine.  Equal windows have equal marks, so windows
are first compared in stretches of one mark, and one by one only where such stretches differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.tables import stored
from tally.llm.textbytes import pieces

ROUNDS = 3
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
# The filter of passages to compare grows with their number up to this many bits (32 MiB): a fuller
# filter lets more windows be compared, and loses none.
MAX_FILTER_BITS = 1 << 28
# 64-bit words of the filter that one task puts together.
PAGE_WORDS = 1 << 13


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _rounds(names: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Each round's symbols, their numbers of words, and the first and last word that each depends on.

    Symbols at either end depend on words beyond it and get a place outside.
    """
    n = len(names)
    low, high, words = np.arange(n), np.arange(n), np.ones(n, np.int64)
    yield names, words, low, high
    for number in range(1, ROUNDS + 1):
        # A run ends where the next symbol differs, so it depends on its neighbours.
        first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        size = np.diff(np.append(first, len(names)))
        low, high = np.append(-n, low)[first], np.append(high, 2 * n)[first + size]
        words = words[first] * size
        names = np.where(size > 1, _mixed(names[first] + size.astype(np.uint64)), names[first])
        left = _mixed(names + np.uint64(number)) >> np.uint64(63) == 1
        pair = np.append(left[:-1] & ~left[1:], False)
        after = np.roll(names, -1)
        joined = _mixed(names * np.uint64(3) + _mixed(after))
        single_right = ~left
        low = np.where(single_right, np.append(-n, low[:-1]), low)
        high = np.where(left, np.append(high[1:], 2 * n), high)
        kept = ~np.append(False, pair[:-1])
        words = np.where(pair, words + np.roll(words, -1), words)[kept]
        names, low, high = np.where(pair, joined, names)[kept], low[kept], high[kept]
        yield names, words, low, high


def window_marks(names: np.ndarray, window: int) -> np.ndarray:
    """The mark of the window that starts at each word; the last ``window - 1`` mean nothing."""
    n, steps = len(names), window.bit_length()
    best = np.zeros((steps, n), np.uint64)
    flat = best.reshape(-1)
    for symbols, words, low, high in _rounds(names):
        inside = (high - low < window) & (low >= 0) & (high < n)
        first, last = np.maximum(high[inside] - window + 1, 0), low[inside]
        rank = np.minimum(words[inside], 7).astype(np.uint64) << np.uint64(61) | symbols[inside] >> np.uint64(3)
        # Two overlapping stretches, as long as a power of two, cover the windows that hold a symbol.
        step = np.frexp(last - first + 1)[1].astype(np.int64) - 1
        np.maximum.at(flat, step * n + first, rank)
        np.maximum.at(flat, step * n + last - (1 << step) + 1, rank)
    for step in range(steps - 1, 0, -1):
        half = 1 << (step - 1)
        np.maximum(best[step - 1], best[step], out=best[step - 1])
        np.maximum(best[step - 1, half:], best[step, : n - half], out=best[step - 1, half:])
    return best[0]


class Keys:
    """128-bit hashes of any stretches of words, in two parts."""

    def __init__(self, names: np.ndarray):
        self.tables = []
        for base in BASES:
            powers = np.cumprod(np.append(np.uint64(1), np.full(len(names), base, np.uint64)))
            back = np.cumprod(np.append(np.uint64(1), np.full(len(names), pow(base, -1, 1 << 64), np.uint64)))
            self.tables.append((np.append(np.uint64(0), np.cumsum(names * powers[:-1])), back))

    def of(self, first: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
        size = _mixed((end - first).astype(np.uint64))
        return [_mixed((sums[end] - sums[first]) * back[first] + size) for sums, back in self.tables]


def _names(words: list[bytes]) -> list[int]:
    return list(map(xxhash.xxh3_64_intdigest, words))


class Stretches:
    """The texts of a batch as stretches of consecutive windows that have the same mark.

    ``first`` and ``last`` are a stretch's windows, counted in ``names``; ``row`` is its text and
    ``place`` its first window there.  Texts are set apart by names that occur nowhere else.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        content = data.tobytes()
        names, sizes = [], []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            words = content[a:b].split()
            names.extend(_names(words))
            names.append(len(names) + 1)
            sizes.append(len(words) + 1)
        self.names, ends = np.array(names, np.uint64), np.cumsum(sizes)
        row = np.repeat(np.arange(len(sizes)), sizes)
        starts = np.flatnonzero(np.arange(len(names)) + window < ends[row])
        marks, row = window_marks(self.names, window)[starts], row[starts]
        new = np.flatnonzero(np.append(True, (marks[1:] != marks[:-1]) | (row[1:] != row[:-1])))[: len(starts)]
        self.mark, self.row, self.first = marks[new], row[new], starts[new]
        self.last = starts[np.append(new[1:], len(starts)) - 1] if len(new) else starts
        self.place = self.first - (ends - sizes)[self.row]

    def tags(self, ids: np.ndarray) -> np.ndarray:
        """A hash of each stretch's document and place."""
        return _mixed(_mixed(ids[self.row].astype(np.int64).view(np.uint64)) + self.place.astype(np.uint64))


def _stretches(window: int):
    """A row for each stretch: its mark, key, document, first and last window, and tag."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, last, data, offsets in pieces(batch.column(1)):
                s = Stretches(data, offsets, window)
                keys = Keys(s.names).of(s.first, s.last + window)
                whole = [x.view(np.int64) for x in (s.mark, *keys, s.tags(ids[first:last]))]
                columns = [*whole, ids[first:last][s.row], s.place, s.place + s.last - s.first]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["mark", "k1", "k2", "tag", "doc_id", "first", "last"])

    return run


def _page(rows: pa.Table) -> pa.Table:
    """``page, words``: the filter words of one page as bytes."""
    places, words = rows["place"].to_numpy(), np.zeros(PAGE_WORDS, np.int64)
    words[places % PAGE_WORDS] = rows["bits"].to_numpy()
    return pa.table({"page": places[:1] // PAGE_WORDS, "words": [words.tobytes()]})


def _filter(tags: DataFrame) -> np.ndarray:
    """A bit for each tag: 32 bits per tag, so few others pass.

    Tasks put the bits together in pages, so the driver gets a few hundred rows that are as large as the filter.
    """
    bits = min(MAX_FILTER_BITS, max(1 << 16, 1 << (32 * tags.count()).bit_length()))
    places = tags.select(F.expr(f"tag & {bits - 1}").alias("bit")).groupBy(F.expr("bit div 64").alias("place"))
    rows = places.agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
    pages = rows.groupBy(F.expr(f"place div {PAGE_WORDS}")).applyInArrow(_page, "page long, words binary")
    words = np.zeros(max(bits // 64, PAGE_WORDS), np.int64)
    for page, content in pages.collect():
        words[page * PAGE_WORDS : (page + 1) * PAGE_WORDS] = np.frombuffer(content, np.int64)
    return words[: bits // 64].view(np.uint64)


def _windows(window: int, wanted: np.ndarray):
    """``k1, k2, doc_id, first`` for the different windows of stretches whose tag is wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, last, data, offsets in pieces(batch.column(1)):
                s = Stretches(data, offsets, window)
                bit = s.tags(ids[first:last]) & np.uint64(64 * len(wanted) - 1)
                hit = np.flatnonzero(wanted[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))
                sizes = s.last[hit] - s.first[hit] + 1
                inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                starts, rows = np.repeat(s.first[hit], sizes) + inside, np.repeat(s.row[hit], sizes)
                keys = Keys(s.names).of(starts, starts + window)
                _, once = np.unique(keys[0] + _mixed(rows.astype(np.uint64)), return_index=True)
                places = (np.repeat(s.place[hit], sizes) + inside)[once]
                columns = [keys[0][once].view(np.int64), keys[1][once].view(np.int64), ids[first:last][rows[once]], places]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["k1", "k2", "doc_id", "first"])

    return run


def repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, found``: windows that also start in a document with a smaller id, as ``first, last`` pairs.

    A pair with a null ``last`` stands for all windows of the document equal to the one at ``first``.

    Long repeats are settled stretch by stretch.  What is left are stretches that hold the same mark
    as a different one in another document: only their windows are compared one by one.  The first
    document with some window never has it in a settled stretch, so no comparison is missed.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    earliest = F.min("doc_id").over(Window.partitionBy("k1", "k2"))
    fields = "mark long, k1 long, k2 long, tag long, doc_id long, first long, last long"
    stretches = texts.mapInArrow(_stretches(window), fields).withColumn("settled", F.col("doc_id") > earliest)
    stretches = stored(stretches.drop("k1", "k2"), "passages")
    unsettled = stretches.where("not settled")
    shared = unsettled.groupBy("mark").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    wanted = _filter(stored(unsettled.join(shared, "mark", "left_semi").select("tag"), "open-passages"))
    windows = texts.mapInArrow(_windows(window, wanted), "k1 long, k2 long, doc_id long, first long")
    later = windows.withColumn("settled", F.col("doc_id") > earliest).where("settled")
    found = stretches.where("settled").select("doc_id", "first", "last")
    found = found.union(later.select("doc_id", "first", F.lit(None).cast("long")))
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("found"))


def _covered(words: list[bytes], found: pa.Scalar, window: int) -> np.ndarray:
    """Which words lie in a repeated window."""
    first = found.values.field("first").to_numpy()
    last = found.values.field("last").to_numpy(zero_copy_only=False)
    single = np.isnan(last) if last.dtype.kind == "f" else np.zeros(len(last), bool)
    if single.any():
        starts = np.arange(len(words) - window + 1)
        keys = Keys(np.array(_names(words), np.uint64)).of(starts, starts + window)[0]
        same = np.flatnonzero(np.isin(keys, keys[first[single]]))
        first, last = np.append(first[~single], same), np.append(last[~single], same)
    size = len(words) + 1
    edges = np.bincount(first, minlength=size) - np.bincount(last.astype(np.int64) + window, minlength=size)
    return np.cumsum(edges[:-1]) > 0


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` per row of ``docs(doc_id, text)``.

    Words are separated by ASCII white space and compared byte for byte.  A word is removed if any
    ``window`` consecutive words around it also stand in a document with a smaller ``doc_id``;
    ``kept`` joins the others with blanks.  A null text has no words, and rows that share an id
    count as one document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            sizes, removed, kept = [], [], []
            for text, found in zip(texts, batch.column(2), strict=True):
                words = (text.as_py() or b"").split()
                sizes.append(len(words))
                if found.is_valid:
                    words = [words[i] for i in np.flatnonzero(~_covered(words, found, window))]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept"])

    joined = docs.select("doc_id", "text").join(repeated_windows(docs, window), "doc_id", "left")
    return joined.select("doc_id", "text", "found").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")
