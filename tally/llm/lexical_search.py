"""Ranked lexical search: exact best documents for a set of queries, with ball trees over sparse vectors.

A document's score for a query is the inner product of the query's term counts times term weights with
the document's saturated term frequencies, all in integers.  Every task builds ball trees over its
documents and searches them for all queries.  A ball's centroid and radius bound the scores in it, and
so do the centroid and the radius along each term of the query, which is the closer bound for unrelated
texts.  The most promising balls are opened first and those that can't hold a better document never
are; documents in opened leaves are scored exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.tables import stored

# Bytes of query text searched at a time; bounds the vocabulary that each task holds.
QUERY_BYTES = 1 << 17
# Documents in a leaf, and postings in a tree (one document at least).
LEAF_DOCS = 64
TREE_POSTINGS = 4_000_000
# Share of a vector's length added to a radius, and of a bound added to it: far above rounding errors.
SLACK = 1e-6

# ASCII letters in lower case, digits and bytes of longer characters as they are, the rest blank.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of UTF-8 ``text``: runs of ASCII letters, digits and other characters, A-Z in lower case."""
    return text.translate(_FOLD).split()


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that start at ``first`` and have ``sizes`` positions each."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class Postings:
    """Documents with their term numbers and frequencies; row ``i`` is at ``starts[i]:starts[i + 1]``."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Postings:
        sizes = np.diff(self.starts)[rows]
        at = _ranges(self.starts[rows], sizes)
        return Postings(self.ids[rows], np.concatenate([[0], np.cumsum(sizes)]), self.terms[at], self.values[at])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of ``values``, one per posting, of each row; every row has a posting."""
        return np.add.reduceat(values, self.starts[:-1])


class BallTree:
    """A balanced tree over ``docs``, whose nodes halve their rows; node ``i`` has children ``2i + 1`` and ``2i + 2``.

    Distances are taken after scaling each term by the root of its weight, which keeps common terms
    from filling the balls.
    """

    def __init__(self, docs: Postings, weights: np.ndarray):
        n = len(docs.ids)
        self.levels = max(0, math.ceil(math.log2(n / LEAF_DOCS)))
        scale, width = np.sqrt(weights), len(weights)
        edges = np.array([0, n])
        centres, radii, reaches = [], [], []
        for level in range(self.levels + 1):
            nodes = len(edges) - 1
            node = np.repeat(np.arange(nodes), np.diff(edges))
            cell = np.repeat(node * width, np.diff(docs.starts)) + docs.terms
            scaled = docs.values * scale[docs.terms]
            centre = np.bincount(cell, scaled, nodes * width) / np.repeat(np.diff(edges), width)
            inside, lengths = docs.sums(scaled * centre[cell]), docs.sums(scaled**2)
            centre_lengths = (centre.reshape(nodes, width) ** 2).sum(axis=1)[node]
            squares = np.maximum(lengths - 2 * inside + centre_lengths, 0) + SLACK**2 * (lengths + centre_lengths)
            reach = np.zeros(nodes * width)
            np.maximum.at(reach, cell, scaled - centre[cell])
            centres.append(centre.reshape(nodes, width))
            reaches.append(reach.reshape(nodes, width))
            radii.append(np.sqrt(np.maximum.reduceat(squares, edges[:-1])) * (1 + SLACK))
            if level < self.levels:
                # Each node is split at the middle of its rows along the way to its farthest one.
                far = np.lexsort((-squares, node))[edges[:-1]]
                ways = np.zeros(nodes * width)
                at = _ranges(docs.starts[far], np.diff(docs.starts)[far])
                ways[cell[at]] = scaled[at]
                docs = docs.take(np.lexsort((docs.sums(scaled * ways[cell]) - inside, node)))
                edges = np.sort(np.concatenate([edges, (edges[:-1] + edges[1:]) // 2]))
        self.docs, self.leaves = docs, edges
        self.centres, self.reaches = (np.concatenate(x) * scale for x in (centres, reaches))
        self.radii = np.concatenate(radii)

    def bounds(self, queries: Queries) -> np.ndarray:
        """For each query and node, what no score in the node exceeds, rounding errors included."""
        middle = queries.counts @ self.centres.T
        around = np.minimum(queries.lengths[:, None] * self.radii, queries.counts @ self.reaches.T)
        return (middle + around) * (1 + SLACK)

    def search(self, queries: Queries, found: list[Best]) -> int:
        """Adds this tree's documents to the best ones of each query; returns the number of leaves opened."""
        first_leaf, opened = 2**self.levels - 1, 0
        for weights, top, best in zip(queries.weights, self.bounds(queries), found):
            waiting = [(-top[0], 0)]
            while waiting:
                bound, node = heapq.heappop(waiting)
                if -bound < best.least:
                    break
                if node < first_leaf:
                    for child in (2 * node + 1, 2 * node + 2):
                        heapq.heappush(waiting, (-top[child], child))
                    continue
                opened += 1
                a, b = self.leaves[node - first_leaf : node - first_leaf + 2]
                starts = self.docs.starts[a : b + 1]
                part = slice(starts[0], starts[-1])
                products = weights[self.docs.terms[part]] * self.docs.values[part]
                best.add(np.add.reduceat(products, starts[:-1] - starts[0]), self.docs.ids[a:b])
        return opened


@dataclass
class Queries:
    """Term counts of each query and their products with the term weights, one row per query."""

    counts: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(cls, queries: list[list[int]], term_weights: np.ndarray) -> Queries:
        counts = np.array([np.bincount(np.array(q, np.int64), minlength=len(term_weights)) for q in queries], np.int64)
        return cls(counts.astype(float), counts * term_weights, np.sqrt((counts**2 * term_weights).sum(axis=1)))


class Best:
    """The ``k`` documents of highest score above 0 so far, equal scores by ascending id."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        near = scores >= self.least
        if near.any():
            scores, ids = np.concatenate([self.scores, scores[near]]), np.concatenate([self.ids, ids[near]])
            first = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[first], ids[first]
            if len(first) == self.k:
                self.least = int(self.scores[-1])


def _postings(docs: DataFrame, id_col: str, text_col: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id, n, terms, counts``: each document's number of terms, and how often it has those of ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, counts = [], [0], [], []
            for text in batch.column(1).cast(pa.large_binary()):
                words = terms_of(text.as_py() or b"")
                known = np.array([vocabulary[w] for w in words if w in vocabulary], np.int64)
                found, often = np.unique(known, return_counts=True)
                sizes.append(len(words))
                ends.append(ends[-1] + len(found))
                terms.append(found)
                counts.append(often)
            lists = [
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(x), pa.int32()))
                for x in (terms, counts)
            ]
            columns = [batch.column(0), pa.array(sizes, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "terms", "counts"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_col)
    return rows.mapInArrow(run, "id long, n long, terms array<int>, counts array<int>")


def _holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``term, df``: in how many documents of the task each term occurs."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        here = np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(total))
        here[: len(total)] += total
        total = here
    columns = [pa.array(np.flatnonzero(total), pa.int32()), pa.array(total[total > 0])]
    yield pa.RecordBatch.from_arrays(columns, names=["term", "df"])


def _trees(batch: pa.RecordBatch, mean: tuple[int, int], weights: np.ndarray) -> Iterator[BallTree]:
    """Ball trees over a batch of postings, with term frequencies saturated by document length."""
    documents, all_terms = mean
    ids, n, terms, counts = batch.columns
    starts = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())]).astype(np.int64)
    terms, counts = (x.flatten().to_numpy().astype(np.int64) for x in (terms, counts))
    length = 100 - 25 + 25 * n.to_numpy() * documents // all_terms
    values = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(length, np.diff(starts)))
    docs = Postings(ids.to_numpy(), starts, terms, values)
    tree = starts[:-1] // TREE_POSTINGS
    for number in np.unique(tree):
        yield BallTree(docs.take(np.flatnonzero(tree == number)), weights)


def _search_block(docs: DataFrame, rows: list, id_col: str, text_col: str, k: int) -> DataFrame:
    """``query, id, score``: the best documents of each task for the queries ``rows(query, text)``."""
    words = [terms_of(r.text.encode()) for r in rows]
    vocabulary = {w: i for i, w in enumerate(sorted({w for ws in words for w in ws}))}
    postings = stored(_postings(docs, id_col, text_col, vocabulary), "postings")
    documents, all_terms = postings.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = postings.select("terms").mapInArrow(_holding, "term int, df long").groupBy("term").agg(F.sum("df").alias("df"))
    held = {r.term: r.df for r in holding.collect()}
    weights = np.array([term_weight(documents, held.get(t, 0)) for t in range(len(vocabulary))], np.int64)
    queries = Queries.build([[vocabulary[w] for w in ws] for ws in words], weights)
    names = [r.query for r in rows]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(k) for _ in names]
        for batch in batches:
            for tree in _trees(batch, (documents, all_terms), weights):
                tree.search(queries, found)
        columns = [np.repeat(names, [len(b.ids) for b in found]), *(np.concatenate([getattr(b, x) for b in found]) for x in ("ids", "scores"))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "id", "score"])

    return postings.where((F.size("terms") > 0) & F.col("id").isNotNull()).mapInArrow(run, "query long, id long, score long")


def search(
    docs: DataFrame, items: DataFrame, k: int = 20, *, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """``item_col, rank, id_col, score``: the ``k`` best rows of ``docs`` for the text of each row of ``items``.

    Terms are runs of letters, digits and non-ASCII characters.  A term of weight ``w`` that occurs
    ``tf`` times adds ``w * (10^9 tf div (1000 tf + 12 m))``, where ``m`` is 75 plus 25 times the
    document's length in terms over the mean length.  Scores above 0 count; equal ones go by
    ascending ``id_col``, which must be an integer.  Null texts, and texts without terms, match
    nothing, and rows of ``docs`` without an id are never found.  Rows of ``items`` that are equal count once; others with the same ``item_col`` are
    ranked side by side.  Items are searched in blocks of about ``QUERY_BYTES``, each against all documents.
    """
    items = items.select(item_col, F.col(text_col).alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // QUERY_BYTES)
    place = F.pmod(F.xxhash64(item_col, "text"), F.lit(max(blocks, 1)))
    numbered = stored(items.select(item_col, "text", place.alias("block"), F.monotonically_increasing_id().alias("query")), "queries")
    found = [
        _search_block(docs, numbered.where(F.col("block") == b).select("query", "text").collect(), id_col, text_col, k)
        for b in range(blocks)
    ]
    if not found:
        found = [docs.sparkSession.createDataFrame([], "query long, id long, score long")]
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(numbered, "query").select(item_col, "rank", F.col("id").alias(id_col), "score")
