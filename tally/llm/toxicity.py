"""Toxicity scores from the nearest labelled examples, with the examples as evidence.

Texts are TF-IDF vectors over telling terms: words and word beginnings whose presence depends on the label.
The labelled examples sit in an inverted index cut into blocks; a block's largest weight per term
bounds every cosine in it, so blocks that can't hold a nearer example are skipped and the result is
exact.  Neighbours vote with their cosine as weight, and a monotone curve fitted on the examples
(each judged by the others) turns votes into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.tables import stored
from tally.llm.textbytes import pieces

# A term is a whole lower-cased word, or its first bytes, the blank after it included.  Scripts without blanks
# have terms at every character: each one in a run of two or more non-ASCII characters starts a word.
TERM_BYTES = (4, 5, 6, 7)
HASH_BASE = 0x9E3779B97F4A7C15
# Marks the terms that are whole words: a hash of all bytes above the first four.
WHOLE = np.uint64(1 << 63)
BLOCK_EXAMPLES = 64
# Blocks read first; each further step reads four times as many of those that may hold a nearer one.
FIRST_BLOCKS = 4
# Cosine weight of an unseen clean neighbour: keeps votes low where all examples are far away.
DAMPING = 1.0
EVIDENCE = "array<struct<example:string,cosine:double,label:int>>"

# ASCII letters in lower case, digits and bytes of longer characters as they are, the rest blank.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[48:58] = np.arange(48, 58)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def _run_starts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where characters of longer non-ASCII runs begin, and where such a run ends."""
    wide = np.flatnonzero(data >= 128)
    if not len(wide):
        return wide
    first = np.append(True, np.diff(wide) > 1) | np.isin(wide, edges)
    run = np.cumsum(first) - 1
    leads = data[wide] >= 192
    long = np.bincount(run, leads) > 1
    ends = wide[np.append(first[1:], True)][long] + 1
    return np.concatenate([wide[leads & long[run]], ends[ends < len(data)]])


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 0 up to ``n``, modulo 2^64."""
    powers = np.full(n + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _word_hashes(folded: np.ndarray, letters: np.ndarray, starts: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A hash of the letters from each start up to the next blank or text edge, wherever the word stands."""
    n = len(letters)
    stops = np.flatnonzero(~letters)
    stops = np.unique(np.concatenate([stops, edges, [n]]))
    ends = stops[np.searchsorted(stops, starts, side="right")]
    sums = np.concatenate([[np.uint64(0)], np.cumsum((folded[:n].astype(np.uint64) + np.uint64(1)) * _powers(HASH_BASE, n)[:n])])
    # Dividing by the power at the start makes the hash independent of it.
    return (sums[ends] - sums[starts]) * _powers(pow(HASH_BASE, -1, 1 << 64), n)[starts]


def word_heads(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text number, the first eight bytes, packed, and the whole-word term of every word."""
    folded = np.concatenate([_FOLD[data], np.full(8, 32, np.uint8)])
    letters = folded[:-8] != 32
    starts = letters.copy()
    starts[1:] &= ~letters[:-1]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    starts[edges] = letters[edges]
    inside = _run_starts(data, edges)
    starts[inside] = letters[inside]
    at = np.flatnonzero(starts)
    rows = np.searchsorted(offsets, at, side="right") - 1
    ends = offsets[rows + 1]
    heads = np.zeros(len(at), np.uint64)
    alive = np.ones(len(at), bool)
    for i in range(8):
        byte = np.where(alive & (at + i < ends), folded[at + i], 32)
        heads |= np.where(alive, byte, 0).astype(np.uint64) << np.uint64(8 * i)
        alive &= byte != 32
    wholes = (_word_hashes(folded, letters, at, edges) & ~np.uint64(0xFFFFFFFF)) | (heads & np.uint64(0xFFFFFFFF)) | WHOLE
    return rows, heads, wholes


def _terms(heads: np.ndarray, wholes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For whole words and each length of beginnings, the words that are long enough and their terms."""
    yield np.arange(len(wholes)), wholes
    for size in TERM_BYTES:
        long_enough = np.flatnonzero(heads >> np.uint64(8 * (size - 1)))
        yield long_enough, heads[long_enough] & np.uint64((1 << (8 * size)) - 1)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``term, toxic, clean``: in how many texts of each label a term occurs."""
    for batch in batches:
        labels = batch.column(0).to_numpy()
        for first, last, data, offsets in pieces(batch.column(1)):
            rows, heads, wholes = word_heads(data, offsets)
            for which, terms in _terms(heads, wholes):
                values, at = np.unique(terms, return_inverse=True)
                at, row = np.divmod(np.unique(at * (last - first) + rows[which]), last - first)
                toxic = np.bincount(at, labels[first:last][row], len(values)).astype(np.int64)
                total = np.bincount(at, minlength=len(values))
                columns = [pa.array(x) for x in (values.view(np.int64), toxic, total - toxic)]
                yield pa.RecordBatch.from_arrays(columns, names=["term", "toxic", "clean"])


@dataclass
class Vectors:
    """Sparse unit vectors: ``terms`` and ``weights`` of row ``i`` are at ``starts[i]:starts[i + 1]``."""

    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def row(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[i], self.starts[i + 1])
        return self.terms[part], self.weights[part]


class Vocabulary:
    """The telling terms, in order, with their inverse document frequencies."""

    def __init__(self, terms: np.ndarray, idf: np.ndarray):
        self.terms, self.idf = terms, idf
        self.possible = np.zeros(1 << 16, bool)  # by a hash of a term's first four bytes: most words stop here
        self.possible[self._spot(terms)] = True

    @staticmethod
    def _spot(heads: np.ndarray) -> np.ndarray:
        return ((heads & np.uint64(0xFFFFFFFF)) * np.uint64(2654435761) >> np.uint64(16)) & np.uint64(0xFFFF)

    def vectors(self, data: np.ndarray, offsets: np.ndarray) -> Vectors:
        rows, heads, wholes = word_heads(data, offsets)
        maybe = self.possible[self._spot(heads)]
        rows, heads, wholes = rows[maybe], heads[maybe], wholes[maybe]
        found = [np.zeros(0, np.int64)]
        for which, terms in _terms(heads, wholes):
            at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
            hit = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
            found.append(rows[which][hit] * max(len(self.terms), 1) + at[hit])
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        rows, terms = np.divmod(keys, max(len(self.terms), 1))
        weights = (1 + np.log(counts)) * self.idf[terms] if len(keys) else np.zeros(0)
        norms = np.sqrt(np.bincount(rows, weights**2, len(offsets) - 1))
        return Vectors(np.searchsorted(rows, np.arange(len(offsets))), terms, weights / norms[rows])


class ExampleIndex:
    """Postings of the labelled examples by term, cut into blocks with their largest weights."""

    def __init__(self, names: list[str], labels: np.ndarray, vectors: Vectors, n_terms: int):
        self.names, self.labels = names, labels
        blocks = -(-len(names) // BLOCK_EXAMPLES)
        self.tops = np.zeros((n_terms, blocks))
        owner = np.repeat(np.arange(len(names)), np.diff(vectors.starts))
        np.maximum.at(self.tops, (vectors.terms, owner // BLOCK_EXAMPLES), vectors.weights)
        order = np.lexsort((owner, vectors.terms))
        self.owners, self.weights = owner[order], vectors.weights[order]
        # Where each term's postings of each block begin.
        cells = vectors.terms[order] * blocks + self.owners // BLOCK_EXAMPLES
        self.begins = np.searchsorted(cells, np.arange(n_terms * blocks + 1))
        self.blocks = blocks

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest positive cosine, ties to the earlier one, without ``skip``."""
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        bounds = weights @ self.tops[terms]
        order = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds > 0)]
        step = FIRST_BLOCKS
        while len(order):
            least = cosines[-1] - 1e-12 if len(best) == k else 0.0
            blocks, order = order[:step], order[step:]
            blocks = blocks[bounds[blocks] >= least]
            if not len(blocks):
                break
            sums = self._cosines(terms, weights, blocks)
            if skip >= 0:
                sums[skip] = 0
            near = np.flatnonzero(sums > 0)
            if len(near) > k:
                near = near[sums[near] >= np.partition(sums[near], -k)[-k] - 1e-11]
            best, cosines = np.concatenate([best, near]), np.concatenate([cosines, sums[near]])
            first = np.lexsort((best, -np.round(cosines, 12)))[:k]
            best, cosines = best[first], cosines[first]
            step *= 4
        return best, cosines

    def _cosines(self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Each example's cosine, from the postings of ``blocks`` only."""
        cells = terms[:, None] * self.blocks + blocks
        begins = self.begins[cells]
        sizes = self.begins[cells + 1] - begins
        per_term = sizes.sum(axis=1)
        begins, sizes = begins.ravel(), sizes.ravel()
        at = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.owners[at], self.weights[at] * np.repeat(weights, per_term), len(self.names))


def _rising(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing step curve nearest to the labels: its votes and values."""
    steps: list[list[float]] = []
    for x in np.argsort(votes, kind="stable"):
        if steps and steps[-1][0] == votes[x]:
            last = steps.pop()
            steps.append([votes[x], last[1] + weights[x] * labels[x], last[2] + weights[x]])
        else:
            steps.append([votes[x], weights[x] * labels[x], weights[x]])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [last[0], steps[-1][1] + last[1], steps[-1][2] + last[2]]
    return np.array([s[0] for s in steps]), np.array([s[1] / s[2] for s in steps])


@dataclass
class ToxicityModel:
    """The vocabulary, the indexed examples and the calibration curve."""

    vocabulary: Vocabulary
    index: ExampleIndex
    neighbours: int
    votes: np.ndarray
    chances: np.ndarray
    without_terms: float

    def vote(self, terms: np.ndarray, weights: np.ndarray, skip: int = -1) -> tuple[float, np.ndarray, np.ndarray]:
        near, cosines = self.index.nearest(terms, weights, self.neighbours, skip)
        vote = cosines @ self.index.labels[near] / (cosines.sum() + DAMPING) if len(near) else -1.0
        return vote, near, cosines

    def chance(self, vote: float) -> float:
        if vote < 0:
            return self.without_terms
        return float(np.interp(vote, self.votes, self.chances)) if len(self.votes) else self.without_terms


def fit(
    texts: DataFrame, labels: DataFrame, per_label: int = 3000, neighbours: int = 15, least_chi2: float = 40.0
) -> ToxicityModel:
    """A model learned from ``texts(key, text)`` and ``labels(key, label)``, 1 for toxic and 0 for not.

    At most ``per_label`` rows of each label are used, picked by a hash of ``key``; scores are
    corrected for each label's share of all usable rows.  A term is telling when the chi-squared
    statistic of its presence against the label reaches ``least_chi2``.  Rows with a null text or
    another label teach nothing.  Without any usable row, or without a telling term, every text gets
    the share of toxic examples (0 without examples).

    Keys are chosen before any text is read, and those few thousand are looked up in ``texts``.
    """
    labels = labels.where("label in (0, 1)").select("key", F.col("label").cast("int").alias("label"))
    usable = stored(texts.where("text is not null").select("key").join(labels, "key"), "labelled-keys")
    sizes = {r.label: r.n for r in usable.groupBy("label").agg(F.count("*").alias("n")).collect()}
    # Only keys with the smallest hashes are ranked: about twice as many as are used, at any size.
    place = F.xxhash64("key") / F.lit(2.0**64) + 0.5
    shares = [F.when(F.col("label") == k, 2 * per_label / n) for k, n in sizes.items()]
    order = Window.partitionBy("label").orderBy(F.xxhash64("key"), "key")
    chosen = usable.where(place <= F.coalesce(*shares, F.lit(0.0))).withColumn("place", F.row_number().over(order))
    chosen = stored(chosen.where(F.col("place") <= per_label).select("key", "label"), "example-keys")
    drawn = {k: min(n, per_label) for k, n in sizes.items()}
    sample = stored(texts.join(F.broadcast(chosen), "key").select("label", "text", "key"), "examples")

    toxic, clean = drawn.get(1, 0), drawn.get(0, 0)
    counts = sample.select("label", "text").mapInArrow(_count_terms, "term long, toxic long, clean long")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    total = toxic + clean
    chi2 = F.expr(
        f"{total}D * pow(t * {clean}D - c * {toxic}D, 2) / ({max(toxic, 1)}D * {max(clean, 1)}D * (t + c) * greatest({total} - t - c, 1))"
    )
    telling = counts.where("t + c >= 3").withColumn("chi2", chi2).where(F.col("chi2") >= least_chi2)
    kept = telling.toPandas()
    terms = kept["term"].to_numpy(np.int64).view(np.uint64)
    found_in = (kept["t"] + kept["c"]).to_numpy(float)
    order = np.argsort(terms)
    vocabulary = Vocabulary(terms[order], np.log((1 + total) / (1 + found_in[order])) + 1)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in pieces(batch.column(1)):
                v = vocabulary.vectors(data, offsets)
                starts = pa.array(v.starts, pa.int32())
                lists = [pa.ListArray.from_arrays(starts, pa.array(x)) for x in (v.terms.astype(np.int64), v.weights)]
                columns = [batch.column(i).slice(first, last - first) for i in (0, 2)]
                yield pa.RecordBatch.from_arrays([*columns, *lists], names=["label", "name", "terms", "weights"])

    rows = sample.select("label", "text", F.col("key").cast("string").alias("name"))
    rows = rows.mapInArrow(vectors, "label int, name string, terms array<long>, weights array<double>")
    rows = rows.toPandas().sort_values("name", ignore_index=True)
    lengths = rows["terms"].map(len).to_numpy(int) if len(rows) else np.zeros(0, int)
    join = lambda column, kind: np.concatenate([np.zeros(0, kind), *rows[column]]).astype(kind)
    examples_ = Vectors(np.concatenate([[0], np.cumsum(lengths)]), join("terms", np.int64), join("weights", float))
    labels = rows["label"].to_numpy(int)
    index = ExampleIndex(rows["name"].tolist(), labels, examples_, len(terms))

    model = ToxicityModel(vocabulary, index, neighbours, np.zeros(0), np.zeros(0), 0.0)
    votes = np.array([model.vote(*examples_.row(i), skip=i)[0] for i in range(len(labels))])
    weights = np.array([sizes[k] / drawn[k] for k in labels])
    with_terms = votes >= 0
    model.votes, model.chances = _rising(votes[with_terms], labels[with_terms], weights[with_terms])
    rest = weights[~with_terms].sum()
    model.without_terms = float((weights * labels)[~with_terms].sum() / rest) if rest else 0.0
    return model


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score, evidence`` per row of ``docs``, from its whole text.

    ``score`` is the chance of being toxic; ``evidence`` lists the nearest examples with cosine and
    label.  A null or empty text, or one without a telling term, has no evidence and gets the share
    of toxic examples among examples without telling terms.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, nobody = pa.array(model.index.names, pa.string()), np.zeros(0, np.int64)
        for batch in batches:
            for first, last, data, offsets in pieces(batch.column(1)):
                v = model.vocabulary.vectors(data, offsets)
                found = [
                    model.vote(*v.row(i)) if v.starts[i] < v.starts[i + 1] else (-1.0, nobody, np.zeros(0))
                    for i in range(last - first)
                ]
                scores = [model.chance(vote) for vote, _, _ in found]
                near = np.concatenate([nobody, *(near for _, near, _ in found)])
                cosines = np.concatenate([np.zeros(0), *(cosines for _, _, cosines in found)])
                starts = np.cumsum([0, *(len(near) for _, near, _ in found)])
                examples = [names.take(pa.array(near)), pa.array(cosines), pa.array(model.index.labels[near], pa.int32())]
                examples = pa.StructArray.from_arrays(examples, names=["example", "cosine", "label"])
                evidence = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), examples)
                columns = [batch.column(0).slice(first, last - first), pa.array(scores, pa.float64()), evidence]
                yield pa.RecordBatch.from_arrays(columns, names=[id_col, "score", "evidence"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, score double, evidence {EVIDENCE}")
