"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A fingerprint sums up a document's word shingles in 64 bits.  Documents link when their
fingerprints differ in few bits.  To find every such pair without comparing all of them, each
fingerprint is filed under several masked copies of itself.  The masks come from a vector space:
each bit position gets a non-zero vector of ``radius + 1`` bits, and each non-zero vector ``v``
gives one mask, keeping the positions whose vector has odd parity with ``v``.  The vectors of any
``radius`` differing positions leave at least one ``v`` with even parity to all of them, so in
that table the two fingerprints have the same key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.components import connected_components
from tally.llm.tables import stored

BITS = 64
# A bucket with more fingerprints than this is filed again under further masks.
BUCKET_ROWS = 2048


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The unsigned 64-bit fingerprint of UTF-8 ``text``; 0 when it has no word."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(joined)][min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends, strict=False)], dtype="<u8")
    set_bits = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first : first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fp``: the fingerprint of each row's whole text, as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            found = [text_fingerprint(t.as_py(), shingle_words) for t in texts]
            values = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], names=[id_col, "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, fp long")


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """``2**(radius + 1) - 1`` unsigned masks; two words within ``radius`` bits agree under one.

    ``level`` permutes the vectors given to the bit positions, so that a second level's masks
    halve what a first level's leave open.
    """
    size = (1 << (radius + 1)) - 1
    order = np.random.default_rng(level).permutation(BITS) if level else np.arange(BITS)
    vectors = [int(i) % size + 1 for i in order]
    return [sum(1 << bit for bit, x in enumerate(vectors) if (x & v).bit_count() & 1) for v in range(1, size + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _file_under(entries: DataFrame, radius: int, level: int) -> DataFrame:
    """``fp, mask, key`` rows: each entry filed again under its mask joined with each new one."""
    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(radius, level)])
    wider = entries.select("fp", "mask", F.explode(masks).alias("more")).withColumn("mask", F.expr("mask | more"))
    return wider.select("fp", "mask", F.expr("fp & mask").alias("key"))


def _bucket_links(radius: int):
    """Per bucket, links that join exactly the fingerprints reachable within it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column(0):
                rest = members.values.to_numpy(zero_copy_only=False).view(np.uint64)
                while len(rest):
                    root, frontier, rest = rest[0], [rest[0]], rest[1:]
                    while frontier and len(rest):
                        near = np.bitwise_count(rest ^ frontier.pop()) <= radius
                        found, rest = rest[near], rest[~near]
                        frontier.extend(found)
                        a.extend([root] * len(found))
                        b.extend(found)
            columns = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b"])

    return run


def fingerprint_links(prints: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a, b`` that connect exactly the distinct ``fp`` values within ``radius`` bits.

    Not every close pair is listed: inside a bucket a chain of close fingerprints becomes links
    to its first member.  Buckets of two are settled by the aggregate that counts them.  A bucket
    over ``bucket_rows`` is filed again under further masks, which keeps every close pair together
    somewhere and halves the open bits each time, until its buckets are small.
    """
    entries = prints.select("fp").where("fp is not null").distinct().withColumn("mask", F.lit(0).cast("long"))
    links, level = None, 0
    while True:
        filed = _file_under(entries, radius, level)
        sizes = filed.groupBy("mask", "key").agg(F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b"))
        sizes = stored(sizes.where("n > 1"), "buckets")
        pairs = sizes.where((F.col("n") == 2) & (F.bit_count(F.expr("a ^ b")) <= radius)).select("a", "b")
        small = filed.join(sizes.where(F.col("n").between(3, bucket_rows)).select("mask", "key"), ["mask", "key"])
        grouped = small.groupBy("mask", "key").agg(F.collect_list("fp").alias("members")).select("members")
        found = pairs.union(grouped.mapInArrow(_bucket_links(radius), "a long, b long"))
        links = found if links is None else links.union(found)
        large = sizes.where(F.col("n") > bucket_rows).select("mask", "key")
        if large.isEmpty():
            return links.distinct()
        entries = stored(filed.join(large, ["mask", "key"]).select("fp", "mask").distinct(), "dense-buckets")
        level += 1


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, fp, component_id`` per row of ``docs``: documents joined by close fingerprints.

    ``component_id`` is the smallest ``id_col`` reachable through links of at most ``radius``
    differing bits.  A null or empty text has fingerprint 0 and links like any other.  Rows that
    repeat an id are all returned.  Other columns of ``docs`` are not read.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    first = prints.groupBy("fp").agg(F.min(id_col).alias("first_id"))
    roots = connected_components(fingerprint_links(prints, radius)).withColumnRenamed("node", "fp")
    rooted = first.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    rooted = stored(rooted, "fingerprint-roots")
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(id_col, "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` without the documents that are near copies of one with a smaller ``doc_id``."""
    groups = near_duplicate_groups(docs, shingle_words, radius)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
