"""Token ids of a corpus in directly addressable codes, written and read with Spark.

The token table has one row per segment of whole documents, in ascending document order:

* ``part``, ``segment``: the segment's place; parts and then segments ascend,
* ``start``: ids before the segment within its part,
* ``docs``, ``doc_ends``: the segment's document ids, and after how many of its ids each one ends,
* ``codes``: the segment's ids.

``codes`` splits every id into bytes, lowest first.  Level 0 has the first byte of every id; a
bitmap marks the ids that go on, whose next bytes form level 1, and so on.  A rank directory
counts the marks before each block of the bitmap, so one id is found with one lookup per level:
nothing before it is decoded.  Layout, little-endian: ``u4`` number of levels; then per level
``u4`` length, the bytes, the bitmap (lowest bit first), ``u4`` marks before each 512 ids.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.textbytes import pieces

SEGMENT_IDS = 1 << 18
RANK_BLOCK = 512
# Distinct words whose ids a task remembers at a time, and text bytes encoded together.
REMEMBERED_WORDS = 2_000_000
PIECE_BYTES = 4_000_000


def _runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with these starts and sizes, one after another."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


def pack_ids(ids: np.ndarray) -> bytes:
    """``ids`` (unsigned 32-bit) in directly addressable codes."""
    levels, rest = [], np.asarray(ids, np.uint32)
    while not levels or len(rest):
        more = rest > 255
        marks = np.packbits(more, bitorder="little")
        ranks = np.concatenate([[0], np.cumsum(more)])[:-1:RANK_BLOCK].astype("<u4") if len(rest) else np.zeros(0, "<u4")
        levels += [np.array([len(rest)], "<u4").tobytes(), rest.astype(np.uint8).tobytes(), marks.tobytes(), ranks.tobytes()]
        rest = rest[more] >> 8
    return np.array([len(levels) // 4], "<u4").tobytes() + b"".join(levels)


def _levels(codes: bytes) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each level's bytes, bitmap and rank directory, without copying them."""
    at, levels = 4, []
    for _ in range(int(np.frombuffer(codes, "<u4", 1)[0])):
        n = int(np.frombuffer(codes, "<u4", 1, at)[0])
        parts, at = [], at + 4
        for kind, size in ((np.uint8, n), (np.uint8, -(-n // 8)), (np.dtype("<u4"), -(-n // RANK_BLOCK))):
            parts.append(np.frombuffer(codes, kind, size, at))
            at += parts[-1].nbytes
        levels.append(tuple(parts))
    return levels


def unpack_ids(codes: bytes) -> np.ndarray:
    """All ids of a segment."""
    values = np.zeros(0, np.uint32)
    for low, marks, _ in reversed(_levels(codes)):
        wider = low.astype(np.uint32)
        wider[np.unpackbits(marks, count=len(low), bitorder="little").astype(bool)] |= values << 8
        values = wider
    return values


def id_at(codes: bytes, i: int) -> int:
    """The ``i``-th id of a segment, read from its own bytes only."""
    value = shift = 0
    for low, marks, ranks in _levels(codes):
        value |= int(low[i]) << shift
        if not marks[i // 8] >> (i % 8) & 1:
            return value
        block = i // RANK_BLOCK
        before = np.unpackbits(marks[block * RANK_BLOCK // 8 : i // 8 + 1], bitorder="little")
        i = int(ranks[block]) + int(before[: i - block * RANK_BLOCK].sum())
        shift += 8
    return value


class TextEncoder:
    """Ids of whole texts, remembering the ids of words.

    A tokenizer that drops white space and encodes runs of letters on their own gives a text the ids
    of its words in a row.  For such a tokenizer, each distinct word is encoded once, apart from the
    punctuation after it; for others, and for texts that may hold special tokens, the tokenizer gets
    the whole text.
    """

    # Letters that stay letters, with no mark after them, when normalized and lower-cased.
    _LETTERS = "[A-Za-zªµºÀ-ÖØ-öø-įı-ɏ]+"
    _ENDED = rf"^(?P<word>{_LETTERS})(?P<end>[!-/:-@\[-`{{-~]+)$"

    _PROBE = "Straße d'été, THE  end...x1\n«naïve» co-op’s (a)b; Ünïcode!\t42nd"

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.model = self.tokenizer.model
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        # Byte-level models write each byte as a visible character; the others follow from 256 on.
        self.letters = {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}
        self.special = [t.content.encode().lower().decode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()
        probe = pc.ascii_lower(pa.array([self._PROBE], pa.large_string()))
        self.by_word = np.array_equal(self._from_words(probe)[0], self._whole(self._PROBE))

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.starts = array("I"), array("q", [0])

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _part(self, part: str) -> list[int]:
        """The ids of a word, or of the punctuation after it."""
        if part.isascii() and part.isalpha():
            return [t.id for t in self.model.tokenize(part)]
        if re.fullmatch(self._LETTERS, part):
            visible = part.lower().encode().decode("latin-1").translate(self.letters)
            return [t.id for t in self.model.tokenize(visible)]
        return self.tokenizer.encode(part, add_special_tokens=False).ids

    def _learn(self, parts: list[str]) -> np.ndarray:
        """Where the ids of each part are kept."""
        for part in parts:
            if part not in self.places:
                self.places[part] = len(self.places)
                self.ids.extend(self._part(part))
                self.starts.append(len(self.ids))
        return np.fromiter(map(self.places.__getitem__, parts), np.int64, len(parts))

    def _from_words(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each of ``texts``, whose A-Z are lower-cased."""
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        heads, ends = pc.extract_regex(words.dictionary, self._ENDED).flatten()
        parts = pa.concat_arrays([pc.coalesce(heads, words.dictionary), ends.fill_null("")]).dictionary_encode()
        places = self._learn(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        # Each distinct word's ids, then those of the texts.
        at = places[parts.indices.to_numpy()].reshape(2, -1).T
        starts = np.frombuffer(self.starts, np.int64)
        sizes = starts[at + 1] - starts[at]
        known = _runs(np.frombuffer(self.ids, np.uint32), starts[at].ravel(), sizes.ravel())
        sizes, at = sizes.sum(axis=1), words.indices.to_numpy()
        found = _runs(known, (np.cumsum(sizes) - sizes)[at], sizes[at])
        bounds = np.append(0, np.cumsum(sizes[at]))[lists.offsets.to_numpy()]
        return [found[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; none for null."""
        # A copy, not fill_null: lower-casing a slice of a longer array gives broken strings.
        texts = pc.if_else(texts.is_valid(), texts.cast(pa.large_string()), "")
        if not self.by_word:
            return [self._whole(t) for t in texts.to_pylist()]
        if len(self.places) > REMEMBERED_WORDS:
            self._forget()
        lower = pc.ascii_lower(texts)  # a special token in other letters must not become one as a word
        special = np.zeros(len(texts), bool)
        for token in self.special:
            special |= pc.match_substring(lower, token).to_numpy(zero_copy_only=False)
        found = self._from_words(pc.if_else(pa.array(special), "", lower))
        for i in np.flatnonzero(special):
            found[i] = self._whole(texts[int(i)].as_py())
        return found

    def encode(self, text: bytes | None) -> np.ndarray:
        """The ids of UTF-8 ``text``; none for null."""
        return self.encode_all(pa.array([text], pa.large_binary()))[0]


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Writes the token table of ``docs(doc_id, text)`` to ``path``, each text followed by ``end_id``.

    Documents are dealt out by ranges of ``doc_id``, so parts are written side by side and yet in
    order.  A null or empty text has its end id only; an empty table gives an empty token table.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = TextEncoder(tokenizer_path), TaskContext.get().partitionId()
        number = start = size = 0
        names, ends, held = [], [], []

        def segment() -> pa.RecordBatch:
            columns = [
                pa.array([part], pa.int32()),
                pa.array([number], pa.int32()),
                pa.array([start], pa.int64()),
                pa.array([names], pa.list_(pa.int64())),
                pa.array([ends], pa.list_(pa.int64())),
                pa.array([pack_ids(np.concatenate(held))], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["part", "segment", "start", "docs", "doc_ends", "codes"])

        for batch in batches:
            runs = (batch.column(1).slice(a, b - a) for a, b, *_ in pieces(batch.column(1), PIECE_BYTES))
            encoded = chain.from_iterable(map(encoder.encode_all, runs))
            for name, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                held.append(np.append(ids, np.uint32(end_id)))
                size += len(held[-1])
                names.append(name)
                ends.append(size)
                if size >= SEGMENT_IDS:
                    yield segment()
                    number, start, size = number + 1, start + size, 0
                    names, ends, held = [], [], []
        if held:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kinds = "part int, segment int, start long, docs array<long>, doc_ends array<long>, codes binary"
    ordered.mapInArrow(segments, kinds).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` per document, decoded from the token table at ``path``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the CRC-32 of its ids as
    little-endian 32-bit integers.
    """
    table = spark.read.parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["codes"]).astype("<u4")
                ends = np.array(row["doc_ends"], np.int64)
                begins = np.append(0, ends[:-1])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins, ends, strict=True)]
                columns = [np.full(len(ends), row["part"], np.int32), np.array(row["docs"]), begins + row["start"], ends - begins, np.array(sums)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "doc_id", "at", "n_tokens", "ids_crc32"])

    found = table.mapInArrow(documents, "part int, doc_id long, at long, n_tokens long, ids_crc32 long")
    sizes = table.groupBy("part").agg(F.sum(F.element_at("doc_ends", -1)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part only
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    placed = found.join(offsets, "part").withColumn("start", F.col("at") + F.col("before"))
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32")


def token_at(spark: SparkSession, path: str, position: int) -> int:
    """The id at ``position`` of the whole corpus, read from its segment without decoding the others."""
    table = spark.read.parquet(path)
    sizes = table.groupBy("part").agg(F.sum(F.element_at("doc_ends", -1)).alias("size")).orderBy("part")
    for part, size in sizes.toLocalIterator():
        if position < size:
            last = table.where((F.col("part") == part) & (F.col("start") <= position)).orderBy(F.desc("start"))
            row = last.select("start", "codes").first()
            return id_at(bytes(row.codes), position - row.start)
        position -= size
    raise IndexError("position beyond the last id")
