"""Near-duplicate vectors through a pruned neighbour graph built on overlapping shards.

Vectors of one class (equal label and length) fall into shards by the axis of a random rotation
that they lie closest to; each vector also joins the shards of its next closest axes.  A shard that
is still large is split by another rotation, unless its vectors are so close that they would stay
together: then blocks of its rows are compared with each other, all pairs of them.  Every other shard builds neighbour lists, pruned so that a
neighbour reached through a closer one is left out; a vector's lists from all its shards are united.
Searches then run inside the shard of each vector's closest axes.  They walk greedily from the
shard's medoid, look at the vector's own neighbours, and spread from every vector within range to
its neighbours until no new one is in range.  Cosines are exact, so no link is false; a comparison
of some vectors with all others measures how many links are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.components import connected_components
from tally.llm.tables import stored

SHARD_ROWS = 4000
MAX_SPLITS = 6
# A shard compared whole has up to SPREAD blocks of rows, or more to keep a block's vectors within BLOCK_NUMBERS.
SPREAD = 8
BLOCK_NUMBERS = 1 << 21
CANDIDATES = 32
PRUNE_FACTOR = 1.2
BACK_LINKS = 8
# Cosines this far below the threshold still lead a search on.
MARGIN = 0.01
QUERIES_AT_ONCE = 256


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of huge and tiny numbers finite
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _axes(vectors: np.ndarray, level: int, overlap: int) -> np.ndarray:
    """For each vector, its ``overlap`` closest axes of the level's rotation; ``+i`` and ``-i`` differ."""
    width = vectors.shape[1]
    rotation = np.linalg.qr(np.random.default_rng([level, width]).standard_normal((width, width)))[0]
    along = vectors @ rotation
    both = np.concatenate([along, -along], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :overlap]


def _split(level: int, overlap: int):
    """Gives every row its shards one level further down."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["vector"].map(len)):
                axes = _axes(np.stack(rows["vector"]), level, overlap)
                for place in range(axes.shape[1]):
                    shards = rows["shard"] + "/" + pd.Series(axes[:, place], rows.index).astype(str)
                    yield rows.assign(shard=shards, home=rows["home"] & (place == 0))

    return run


def _neighbours(vectors: np.ndarray) -> np.ndarray:
    """Row numbers of each vector's pruned neighbours, closest first, -1 where there are fewer."""
    n = len(vectors)
    width = min(CANDIDATES, n - 1)
    lists = np.full((n, CANDIDATES), -1)
    for a in range(0, n if width else 0, QUERIES_AT_ONCE):
        rows = np.arange(a, min(a + QUERIES_AT_ONCE, n))
        cosines = vectors[rows] @ vectors.T
        cosines[np.arange(len(rows)), rows] = -2
        near = np.argpartition(-cosines, width - 1, axis=1)[:, :width]
        order = np.argsort(-np.take_along_axis(cosines, near, 1), axis=1, kind="stable")
        near = np.take_along_axis(near, order, 1)
        away = 1 - np.take_along_axis(cosines, near, 1)
        between = 1 - np.einsum("ncd,nkd->nck", vectors[near], vectors[near])
        kept = np.zeros(near.shape, bool)
        for c in range(width):
            kept[:, c] = ~(kept & (PRUNE_FACTOR * between[:, c] <= away[:, c : c + 1])).any(axis=1)
        lists[rows, :width] = np.where(kept, near, -1)
    return lists


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    ids = rows["id"].to_numpy()
    lists = _neighbours(np.stack(rows["vector"]))
    # The closest neighbours point back, or a vector that is in nobody's list could not be reached.
    back: list[list[int]] = [[] for _ in ids]
    for row, near in enumerate(lists[:, :BACK_LINKS]):
        for other in near[near >= 0]:
            back[other].append(row)
    near = [ids[np.append(x[x >= 0], b).astype(int)] for x, b in zip(lists, back, strict=True)]
    return pd.DataFrame({"id": ids, "near": near})


class Graph:
    """Neighbour lists by row number, and searches over them."""

    def __init__(self, vectors: np.ndarray, lists: list[np.ndarray]):
        self.vectors, self.sizes = vectors, np.array([len(x) for x in lists])
        self.starts, self.flat = np.cumsum(self.sizes) - self.sizes, np.concatenate(lists)
        self.medoid = int(np.argmax(vectors @ vectors.sum(axis=0)))

    def around(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The neighbours of all ``rows``, each with the place in ``rows`` that it belongs to."""
        sizes = self.sizes[rows]
        place = np.repeat(np.arange(len(rows)), sizes)
        return place, self.flat[np.arange(len(place)) + np.repeat(self.starts[rows] - np.cumsum(sizes) + sizes, sizes)]

    def nearest(self, queries: np.ndarray) -> np.ndarray:
        """Where greedy walks from the medoid towards each query end."""
        at = np.full(len(queries), self.medoid)
        best = self.vectors[queries] @ self.vectors[self.medoid]
        walking = np.arange(len(queries))
        while len(walking):
            place, near = self.around(at[walking])
            cosines = np.einsum("pd,pd->p", self.vectors[queries[walking][place]], self.vectors[near])
            order = np.lexsort((-cosines, place))
            first = order[np.append(True, place[order][1:] != place[order][:-1])] if len(order) else order
            closer = first[cosines[first] > best[walking[place[first]]]]
            walking = walking[place[closer]]
            at[walking], best[walking] = near[closer], cosines[closer]
        return at

    def in_range(self, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a place in ``queries`` and another row whose cosine is ``least`` or more."""
        n = len(self.vectors)
        place, near = self.around(queries)
        new = np.unique(np.append(np.arange(len(queries)) * n + self.nearest(queries), place * n + near))
        seen = found = np.zeros(0, np.int64)
        while len(new):
            seen = np.union1d(seen, new)
            query, row = np.divmod(new, n)
            cosines = np.einsum("pd,pd->p", self.vectors[queries[query]], self.vectors[row])
            found = np.append(found, new[cosines >= least])
            on = cosines >= least - MARGIN
            place, near = self.around(row[on])
            new = np.setdiff1d(query[on][place] * n + near, seen)
        query, row = np.divmod(found, n)
        other = row != queries[query]
        return query[other], row[other]


def _search(least: float):
    """Per shard: how many vectors each vector at home there links with, and links that join them."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids, vectors, copies = rows["id"].to_numpy(), np.stack(rows["vector"]), rows["copies"].to_numpy()
        order = np.argsort(ids)
        lists = []
        for near in rows["near"]:
            place = order[np.minimum(np.searchsorted(ids[order], near), len(ids) - 1)]
            lists.append(place[ids[place] == near])
        graph = Graph(vectors, lists)
        homes = np.flatnonzero(rows["home"])
        links, roots = np.zeros(len(ids), np.int64), ids.copy()
        for a in range(0, len(homes), QUERIES_AT_ONCE):
            queries = homes[a : a + QUERIES_AT_ONCE]
            query, row = graph.in_range(queries, least)
            np.add.at(links, queries[query], copies[row])
            for number in np.unique(query):
                joined = np.unique(roots[np.append(row[query == number], queries[number])])
                if len(joined) > 1:
                    roots[np.isin(roots, joined)] = joined[0]
        return pd.DataFrame({"id": ids, "root": roots, "links": np.where(rows["home"], links, 0)})

    return run


def _true_links(points: DataFrame, least: float, sample: int) -> DataFrame:
    """``id, truth``: the exact number of links of up to ``sample`` vectors, each compared with all."""
    chosen = points.orderBy(F.xxhash64("id"), "id").limit(sample).select("id", "class", "vector").toPandas()
    groups = {k: (g["id"].to_numpy(), np.stack(g["vector"])) for k, g in chosen.groupby("class")}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for kind, rows in batch.groupby("class"):
                if kind in groups:
                    ids, vectors = groups[kind]
                    close = np.stack(rows["vector"]) @ vectors.T >= least
                    close &= rows["id"].to_numpy()[:, None] != ids
                    yield pd.DataFrame({"id": ids, "truth": rows["copies"].to_numpy() @ close})

    return points.select("id", "class", "vector", "copies").mapInPandas(run, "id long, truth long").groupBy("id").agg(F.sum("truth").alias("truth"))


def _part_sizes(level: int, overlap: int):
    """How many rows of each batch the next split would put into each shard."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["vector"].map(len)):
                axes = _axes(np.stack(rows["vector"]), level, overlap)
                part = pd.DataFrame({"shard": np.repeat(rows["shard"].to_numpy(), axes.shape[1]), "axis": axes.ravel()})
                yield part.groupby(["shard", "axis"]).size().reset_index(name="n")

    return run


def _compare(least: float):
    """Per pair of blocks: how many vectors of the one each vector of the other links with, and links that join them."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids, place = np.unique(rows["id"].to_numpy(), return_inverse=True)
        vectors, copies, asks = np.stack(rows["vector"]), rows["copies"].to_numpy(), rows["asks"].to_numpy(bool)
        others, copies, across = place[~asks], copies[~asks], vectors[~asks].T
        asking, vectors = place[asks], vectors[asks]
        links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a in range(0, len(asking), QUERIES_AT_ONCE):
            queries = asking[a : a + QUERIES_AT_ONCE]
            close = vectors[a : a + QUERIES_AT_ONCE] @ across >= least
            close &= queries[:, None] != others
            links[queries] = close @ copies
            for number in np.flatnonzero(close.any(axis=1)):
                near = roots[others[close[number]]]
                if (near != roots[queries[number]]).any():
                    joined = np.unique(np.append(near, roots[queries[number]]))
                    roots[np.isin(roots, joined)] = joined[0]
        told = roots != np.arange(len(ids))
        told[asking] = True
        return pd.DataFrame({"id": ids, "root": ids[roots], "links": links})[told]

    return run


def _compared(shards: DataFrame, least: float) -> DataFrame:
    """``id, root, links`` of shards compared whole: a task for each pair of their row blocks."""
    sizes = shards.groupBy("shard").agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"), F.count_if("home").alias("homes"))
    blocks = F.expr(f"int(greatest(least({SPREAD}, ceil(n / {SHARD_ROWS})), ceil(n * width / {BLOCK_NUMBERS})))")
    rows = shards.join(F.broadcast(sizes.where("homes > 0").select("shard", blocks.alias("blocks"))), "shard")
    rows = rows.withColumns({"block": F.expr("int(pmod(xxhash64(id), blocks))"), "every": F.expr("sequence(0, blocks - 1)")})
    columns = ["shard", "id", "vector", "copies"]
    asking = rows.where("home").select(*columns, F.lit(True).alias("asks"), F.col("block").alias("own"), F.explode("every").alias("other"))
    asked = rows.select(*columns, F.lit(False).alias("asks"), F.explode("every").alias("own"), F.col("block").alias("other"))
    return asking.union(asked).groupBy("shard", "own", "other").applyInPandas(_compare(least), "id long, root long, links long")


def _links(points: DataFrame, least: float, overlap: int) -> DataFrame:
    """``id, root, links`` for each point and shard."""
    fields = "id long, class string, vector array<double>, copies long, shard string, home boolean"
    columns = ["id", "class", "vector", "copies", "shard", "home"]
    shards = points.withColumns({"shard": F.col("class"), "home": F.lit(True)})
    small, whole = [], []
    for level in range(MAX_SPLITS + 1):
        large = stored(shards.groupBy("shard").agg(F.count("*").alias("n")).where(F.col("n") > SHARD_ROWS), "large-shards")
        small.append(shards.join(F.broadcast(large), "shard", "left_anti").select(columns))
        if large.isEmpty():
            break
        rest = shards.join(F.broadcast(large), "shard").select(columns)
        if level == MAX_SPLITS:
            whole.append(rest)
            break
        # Close vectors share their axes: where the parts hold as many pairs as the shard, a split only copies.
        parts = rest.mapInPandas(_part_sizes(level, overlap), "shard string, axis long, n long")
        parts = parts.groupBy("shard", "axis").agg(F.sum("n").cast("double").alias("part"))
        pairs = parts.groupBy("shard").agg(F.sum(F.col("part") * F.col("part")).alias("pairs"))
        dense = stored(pairs.join(large, "shard").where("pairs >= double(n) * n").select("shard"), "dense-shards")
        whole.append(rest.join(F.broadcast(dense), "shard", "left_semi").select(columns))
        rest = rest.join(F.broadcast(dense), "shard", "left_anti").select(columns)
        shards = stored(rest.mapInPandas(_split(level, overlap), fields), "vector-shards")
    shards = stored(reduce(DataFrame.union, small), "vector-shards")
    lists = shards.groupBy("shard").applyInPandas(_build, "id long, near array<long>")
    united = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    found = shards.join(united, "id").groupBy("shard").applyInPandas(_search(least), "id long, root long, links long")
    return found.union(_compared(stored(reduce(DataFrame.union, whole), "whole-shards"), least)) if whole else found


def near_duplicates(vectors: DataFrame, least: float = 0.98, least_recall: float = 0.95, audited: int = 500) -> DataFrame:
    """``vec_id, n_links, component_id`` per row of ``vectors(vec_id, embedding, label)``.

    Two rows link when their labels are equal and their cosine, in double precision, is at least
    ``least``.  ``n_links`` counts the rows linked directly, and ``component_id`` is the smallest
    ``vec_id`` reachable.  Rows with a null label, or whose vector is null, empty, zero or has a null or
    non-finite component, link with nothing, as do vectors of different lengths.  Equal vectors are
    searched once.  The links of ``audited`` vectors are counted against all others; shards overlap more
    until at least ``least_recall`` of those links are found.
    """
    usable = "label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('Infinity'))"
    rows = vectors.select("vec_id", "embedding", F.concat_ws(":", "label", F.size("embedding")).alias("class"), F.expr(usable).alias("usable"))
    rows = rows.where(F.expr("usable and exists(embedding, x -> x <> 0)"))
    groups = rows.groupBy("class", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))

    def scale(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["embedding"].map(len)):
                units = _unit(np.stack(part["embedding"]).astype(float))
                yield part.assign(vector=list(units))[["id", "class", "vector", "copies"]]

    points = groups.mapInPandas(scale, "id long, class string, vector array<double>, copies long")
    points = stored(points, "vectors")
    truth = stored(_true_links(points, least, audited), "audited-vectors")
    overlap = 3
    while True:
        found = stored(_links(points, least, overlap), "vector-links")
        counts = found.groupBy("id").agg(F.sum("links").alias("links"))
        recall = truth.join(counts, "id").agg(F.try_divide(F.sum("links"), F.sum("truth"))).first()[0]
        if recall is None or recall >= least_recall or overlap >= 24:
            break
        overlap *= 2
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = points.select("id", "copies").join(counts, "id").join(roots.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("id", (F.col("links") + F.col("copies") - 1).alias("n"), F.coalesce("root", "id").alias("root"))
    members = rows.join(groups.select("class", "embedding", "id"), ["class", "embedding"]).select("vec_id", "id")
    linked = members.join(named, "id").select("vec_id", "n", "root").dropDuplicates(["vec_id"])
    joined = vectors.select("vec_id").join(linked, "vec_id", "left")
    return joined.select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
