"""Sampled SentencePiece segmentations without repeats, and decoding of piece ids.

A text's segmentations are the paths of a lattice of vocabulary pieces.  Sampling without
replacement adds Gumbel noise to every path's log-probability and takes the largest: a best-first
search does so without listing the paths.  It starts from the set of all paths, whose largest value
is one Gumbel draw.  Following the best set down splits off, at each step, the paths that go another
way; these get their own largest value, drawn below that of the set they come from.  The next
segmentation is the best of the sets split off so far.  All texts of a batch are searched together.

Models of merge ranks have no probabilities, so a piece of rank ``r`` counts as one of frequency
``1 / (r + 2)``, as words of that rank would have.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from itertools import count as count_from

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

# Text bytes searched together.
PIECE_BYTES = 500_000
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# A blank or several, and the characters up to the next: no piece reaches over its end.
UNITS = re.compile("▁*[^▁]+|▁+")


def _uniform(seeds: np.ndarray, sample: int, place: np.ndarray | int) -> np.ndarray:
    """Numbers strictly between 0 and 1, fixed by their text's seed, the sample and their place."""
    x = seeds + (np.atleast_1d(place).astype(np.uint64) + np.uint64(sample << 40)) * HASH_BASE
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54


class Vocabulary:
    """A model's pieces by hash, with log-frequencies, and its byte pieces."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = m = SentencePieceProcessor(model_file=model_path)
        every = range(m.vocab_size())
        ids = [i for i in every if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))]
        pieces = [m.id_to_piece(i) for i in ids]
        self.longest = max(map(len, pieces))
        beginnings = [self._hashes(p) for p in pieces]
        hashes = np.array([b[-1] for b in beginnings], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(ids, np.int32)[order]
        # Pieces by the first bits of their hashes: where they stand, and the most that share these bits.
        shared = np.bincount((self.hashes >> np.uint64(44)).astype(np.int64), minlength=1 << 20)
        self.may_be, self.most, self.places = shared > 0, int(shared.max()), (np.cumsum(shared) - shared).astype(np.int32)
        # The same bits of what longer pieces begin with.
        self.goes_on = np.zeros(1 << 20, bool)
        self.goes_on[np.array([h >> 44 for b in beginnings for h in b[:-1]], np.int64)] = True
        self.logs = np.full(m.vocab_size(), -2 * np.log(m.vocab_size()))
        self.logs[ids] = -np.log(2 - np.array([m.get_score(i) for i in ids]))
        self.bytes = {m.id_to_piece(i): i for i in every if m.is_byte(i)}
        # What each piece stands for, as UTF-8: one after another, with their places.
        surfaces = [bytes([int(p[3:5], 16)]) if p in self.bytes else p.replace("▁", " ").encode() for p in map(m.id_to_piece, every)]
        self.surfaces = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_sizes = np.array([len(x) for x in surfaces])
        self.surface_starts = np.cumsum(self.surface_sizes) - self.surface_sizes
        # The pieces of single characters up to U+FFFF, or the byte pieces of ASCII ones; -2 for what takes several.
        self.single = np.full((1 << 16) + 1, -2, np.int32)
        self.single[:128] = [self.bytes.get(f"<0x{b:02X}>", -2) for b in range(128)]
        for i, p in zip(ids, pieces, strict=True):
            if len(p) == 1 and ord(p) < 1 << 16:
                self.single[ord(p)] = i

    @staticmethod
    def _hashes(piece: str) -> list[int]:
        """The hashes of the piece's first character, its first two, and so on up to the whole piece."""
        base, value, values = int(HASH_BASE), 0, []
        for c in piece:
            value = (value + ord(c) + 1) * base & 0xFFFFFFFFFFFFFFFF
            values.append(value)
        return values

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece ids, or -1."""
        found = np.full(len(hashes), -1, np.int32)
        bits = (hashes >> np.uint64(44)).view(np.int64)
        maybe = np.flatnonzero(self.may_be[bits])
        at = self.places[bits[maybe]]
        for _ in range(self.most):
            hit = self.hashes[at] == hashes[maybe]
            found[maybe[hit]] = self.ids[at[hit]]
            maybe, at = maybe[~hit], np.minimum(at[~hit] + 1, len(self.hashes) - 1)
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, as the model decodes them."""
        if not self.bytes or not len(ids) or self.surfaces[self.surface_starts[ids[0]]] != 32:
            return self.model.decode(ids.tolist())
        first, sizes = self.surface_starts[ids], self.surface_sizes[ids]
        before = np.cumsum(sizes) - sizes
        return self.surfaces[np.repeat(first - before, sizes) + np.arange(sizes.sum())][1:].tobytes().decode()

    def spell(self, character: str) -> list[int]:
        """The byte pieces of a character, or the unknown piece where the model has none."""
        if not self.bytes:
            return [self.model.unk_id()]
        return [self.bytes[f"<0x{b:02X}>"] for b in character.encode()]


@lru_cache(maxsize=1)
def _vocabulary(model_path: str) -> Vocabulary:
    """The model's vocabulary, which a worker keeps for its next tasks."""
    return Vocabulary(model_path)


class Lattice:
    """All paths through some distinct units: nodes are places in them, each unit ending in a last one.

    An edge is a piece that begins at a node (-2: one character in bytes).  A node's edges stand
    together, the nodes nearest to their units' ends first.
    """

    def __init__(self, units: list[str], vocabulary: Vocabulary):
        sizes = np.array([len(u) for u in units], np.int64)
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        self.text = "\0".join(units) + "\0"
        codes = np.frombuffer(self.text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        n = len(codes)
        self.left = np.repeat(self.starts + sizes, sizes + 1) - np.arange(n)
        # All nodes that have edges; the few bytes of a distance make this sort a quick one.
        distance = self.left.astype(np.min_scalar_type(self.left.max()))
        nodes = np.argsort(distance, kind="stable")[len(units) :]
        distance = distance[nodes]
        rows, found = np.arange(len(nodes)), []
        counts, hashes = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.uint64)
        for size in range(1, vocabulary.longest + 1):
            begins = nodes[rows]
            hashes = (hashes + codes[begins + size - 1]) * HASH_BASE
            if size == 1:
                characters = codes[begins] - np.uint64(1)
                ids = vocabulary.single[np.minimum(characters, np.uint64(1 << 16)).view(np.int64)]
                rare = np.flatnonzero(characters >> np.uint64(16))
                ids[rare] = np.where((known := vocabulary.find(hashes[rare])) == -1, -2, known)
            else:
                ids = vocabulary.find(hashes)
            hit = np.flatnonzero(ids != -1)
            found.append((rows[hit], ids[hit]))
            counts[rows[hit]] += 1
            # Nodes farther from their unit's end than this stand last.
            far = int(np.searchsorted(rows, np.searchsorted(distance, size, side="right")))
            longer = np.flatnonzero(vocabulary.goes_on[(hashes[far:] >> np.uint64(44)).view(np.int64)]) + far
            rows, hashes = rows[longer], hashes[longer]
        firsts = np.cumsum(counts) - counts
        self.begin, free = np.repeat(nodes, counts), firsts.copy()
        self.piece, self.end = np.zeros(len(self.begin), np.int32), self.begin.copy()
        for size, (rows, ids) in reversed([*enumerate(found, 1)]):  # a node's longest pieces first: the likely ones
            at = free[rows]
            self.piece[at] = ids
            self.end[at] += size
            free[rows] += 1
        self.first, self.count = np.zeros(n, np.int64), np.zeros(n, np.int64)
        self.first[nodes], self.count[nodes] = firsts, counts

        # From the units' ends backwards: the log of the summed frequencies of all ways to the end.
        rest = np.zeros(n)
        self.log = np.append(vocabulary.logs, [2 * vocabulary.logs.min(), 0.0])[self.piece]
        groups = np.flatnonzero(np.diff(distance, prepend=0))
        for i, j in zip(groups, [*groups[1:], len(nodes)], strict=True):
            a, b = firsts[i], firsts[j - 1] + counts[j - 1]
            values = self.log[a:b] + rest[self.end[a:b]]
            top = np.maximum.reduceat(values, firsts[i:j] - a)
            total = top + np.log(np.add.reduceat(np.exp(values - np.repeat(top, counts[i:j])), firsts[i:j] - a))
            rest[nodes[i:j]] = total
            self.log[a:b] = values - np.repeat(total, counts[i:j])
        # The chance of a node's edges up to each one.
        self.chance = np.exp(self.log)
        sums = np.cumsum(self.chance)
        self.upto = sums - np.repeat(np.append(0.0, sums)[firsts], counts)
        self.last = np.zeros(len(sums), bool)
        self.last[firsts + counts - 1] = True
        self.upto[self.last] = 1.0
        # The log of the chance of a node's other edges; only a node's single edge has none.
        self.other = np.log(np.maximum(-np.expm1(self.log), 1e-300))
        self.other[firsts[counts == 1]] = -np.inf

    def walk(self, nodes: np.ndarray, seeds: np.ndarray, places: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray]:
        """Random ways from each node to its unit's end: the walker and edge of each step, in order."""
        walkers = np.flatnonzero(self.left[nodes])
        nodes, steps, turn = nodes[walkers], [], 0
        lengths = np.zeros(len(seeds), np.int64)
        seeds = seeds + places.astype(np.uint64) * np.uint64(65_537)
        while len(walkers):
            if turn % 4 == 0:
                draws = _uniform(seeds[walkers], sample, turn)
            edges = self.first[nodes]
            later = np.flatnonzero(self.upto[edges] <= draws)
            while len(later):
                edges[later] += 1
                later = later[(self.upto[edges[later]] <= draws[later]) & ~self.last[edges[later]]]
            steps.append((walkers, edges))
            lengths[walkers] += 1
            # What a draw tells beyond the edge taken is as good as a new draw, for a few turns.
            draws = np.clip((draws - self.upto[edges]) / self.chance[edges] + 1, 0.0, 1 - 2.0**-53)
            nodes = self.end[edges]
            on = np.flatnonzero(self.left[nodes])
            walkers, nodes, draws, turn = walkers[on], nodes[on], draws[on], turn + 1
        taken = np.zeros(lengths.sum(), np.int64)
        begins = np.cumsum(lengths) - lengths
        for turn, (walkers, edges) in enumerate(steps):
            taken[begins[walkers] + turn] = edges
        return np.repeat(np.arange(len(lengths)), lengths), taken


class Search:
    """Best-first search for the segmentations of one text, given its units' first nodes."""

    def __init__(self, lattice: Lattice, units: np.ndarray, seed: int):
        self.lattice, self.units = lattice, units
        self.seed = np.array([seed], np.uint64)
        self.paths: list[dict] = []

    def draw(self, sample: int) -> float:
        return float(_uniform(self.seed, sample, 1 << 36)[0])

    def add(self, value: float, walkers: np.ndarray, edges: np.ndarray, kept: int) -> None:
        """A segmentation of perturbed value ``value``; what its first ``kept`` steps split off is known."""
        logs = self.lattice.log[edges]
        sums = np.cumsum(logs)
        before = sums - logs
        # The ways not taken, as sets: each one's share, and its largest value, which is below ``value``.
        other = self.lattice.other[edges]
        at = np.flatnonzero(other[kept:] > -np.inf) + kept
        draws = -np.log(_uniform(self.seed, 2 * len(self.paths) + 1, at))
        values = -np.logaddexp(-value, np.log(draws) - before[at] - other[at])
        log = float(sums[-1]) if len(sums) else 0.0
        self.paths.append({"log": log, "walkers": walkers, "edges": edges, "before": before, "at": at, "values": values, "tried": {}})

    def best(self) -> tuple[float, int, int]:
        """The best set split off so far: its value, path and number there."""
        tops = [float(p["values"].max(initial=-np.inf)) for p in self.paths]
        path = int(np.argmax(tops))
        return tops[path], path, int(self.paths[path]["values"].argmax()) if tops[path] > -np.inf else 0

    def branch(self, value: float, path: int, number: int) -> np.ndarray:
        """Picks the way to the best segmentation of a set, and puts back the set without that way.

        Returns the nodes from which it goes on at random; :meth:`join` takes the ways found from there.
        """
        lattice, source, sample = self.lattice, self.paths[path], 2 * len(self.paths)
        step = source["at"][number]
        walker, taken = source["walkers"][step], source["edges"][step]
        first = lattice.first[lattice.begin[taken]]
        tried = source["tried"].setdefault(step, {int(taken)})
        open_ = np.array([e for e in range(first, first + lattice.count[lattice.begin[taken]]) if e not in tried])
        chances = np.exp(lattice.log[open_] - lattice.log[open_].max())
        chosen = min(int(np.searchsorted(np.cumsum(chances), self.draw(sample) * chances.sum(), side="right")), len(open_) - 1)
        edge = int(open_[chosen])
        tried.add(edge)
        left = np.delete(lattice.log[open_], chosen)
        source["values"][number] = -np.inf
        if len(left):
            phi = source["before"][step] + np.logaddexp.reduce(left)
            source["values"][number] = -np.logaddexp(-value, np.log(-np.log(self.draw(sample + 1))) - phi)
        # On from there: the rest of this unit, then all later units afresh.
        self.pending = value, int(walker), np.append(source["walkers"][:step], walker), np.append(source["edges"][:step], edge)
        return np.append(lattice.end[edge], self.units[walker + 1 :])

    def join(self, walkers: np.ndarray, edges: np.ndarray) -> None:
        """Adds the segmentation begun by :meth:`branch`, with random ways from its nodes."""
        value, walker, known, taken = self.pending
        self.add(value, np.concatenate([known, walkers + walker]), np.concatenate([taken, edges]), kept=len(known))


def sample_texts(texts: list[str | None], seeds: list[int], count: int, vocabulary: Vocabulary) -> Iterator[tuple]:
    """``(text number, sample number, ids, log_prob, inclusion)`` for up to ``count`` segmentations each."""
    numbers: dict[str, int] = defaultdict(count_from(0).__next__)
    units = [[*map(numbers.__getitem__, UNITS.findall(vocabulary.model.normalize(t or "")))] for t in texts]
    if not numbers:
        yield from ((i, 0, np.zeros(0, np.int32), 0.0, 1.0) for i in range(len(texts)))
        return
    lattice = Lattice(list(numbers), vocabulary)
    lengths = np.array([len(u) for u in units])
    first_nodes = lattice.starts[np.fromiter(chain.from_iterable(units), np.int64, lengths.sum())]
    edges = np.append(0, np.cumsum(lengths))
    places = np.arange(len(first_nodes)) - np.repeat(edges[:-1], lengths)
    walkers, taken = lattice.walk(first_nodes, np.repeat(np.array(seeds, np.uint64), lengths), places, 0)
    bounds = np.searchsorted(walkers, edges)
    searches = [Search(lattice, first_nodes[edges[i] : edges[i + 1]], seed) for i, seed in enumerate(seeds)]
    for i, search in enumerate(searches):
        part = slice(bounds[i], bounds[i + 1])
        search.add(-np.log(-np.log(search.draw(0))), walkers[part] - edges[i], taken[part], kept=0)
    # Each round adds a segmentation to every text that has another one; all their random ways are found at once.
    for drawn in range(1, count):
        going = [(search, *best) for search in searches if (best := search.best())[0] > -np.inf and len(search.paths) == drawn]
        if not going:
            break
        starts = [search.branch(*best) for search, *best in going]
        sizes = np.array([len(s) for s in starts])
        firsts = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) - np.repeat(firsts - [search.pending[1] for search, *_ in going], sizes)
        own = np.repeat(np.concatenate([search.seed for search, *_ in going]), sizes)
        walkers, taken = lattice.walk(np.concatenate(starts), own, places, 2 * drawn)
        bounds = np.searchsorted(walkers, np.append(firsts, sizes.sum()))
        for (search, *_), first, a, b in zip(going, firsts, bounds[:-1], bounds[1:], strict=True):
            search.join(walkers[a:b] - first, taken[a:b])
    for i, search in enumerate(searches):
        value = search.best()[0]
        for sample, found in enumerate(search.paths):
            # The chance that a path of this probability beats the best one left out.
            inclusion = -np.expm1(-np.exp(min(found["log"] - value, 700.0)))
            yield i, sample, _ids(lattice, vocabulary, found["edges"]), found["log"], float(inclusion)


def _ids(lattice: Lattice, vocabulary: Vocabulary, edges: np.ndarray) -> np.ndarray:
    ids = lattice.piece[edges]
    spelled = np.flatnonzero(ids == -2)
    if len(spelled):
        bytes_ = [vocabulary.spell(lattice.text[lattice.begin[e]]) for e in edges[spelled]]
        ids = np.insert(ids, np.repeat(spelled, [len(x) for x in bytes_]), np.concatenate(bytes_))
        ids = ids[ids != -2]
    return ids


def sample_segmentations(docs: DataFrame, model_path: str, count: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, sample, ids, log_prob, inclusion, text``: up to ``count`` distinct segmentations of each text.

    Samples come in falling order of perturbed probability and depend on the row's id only, not on
    its place.  ``inclusion`` is the chance that a segmentation of this probability is among the
    samples, given the best one left out; it is 1 when none is left out.  A null or empty text has
    one segmentation, without pieces.  ``text`` is decoded from ``ids``: the model's normal form of the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model_path)
        for batch in batches:
            sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(1).cast(pa.large_binary())])
            cuts = np.flatnonzero(np.diff(sizes // PIECE_BYTES)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                part = batch.slice(a, b - a)
                seeds = [xxhash.xxh3_64_intdigest(str(k)) for k in part.column(0).to_pylist()]
                found = list(sample_texts(part.column(1).to_pylist(), seeds, count, vocabulary))
                if not found:
                    continue
                rows, samples, ids, logs, inclusions = zip(*found, strict=True)
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                columns = [
                    part.column(0).take(pa.array(rows)),
                    pa.array(samples, pa.int32()),
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids).astype(np.int32))),
                    pa.array(logs, pa.float64()),
                    pa.array(inclusions, pa.float64()),
                    pa.array(map(vocabulary.decode, ids), pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[id_col, "sample", "ids", "log_prob", "inclusion", "text"])

    kind = docs.schema[id_col].dataType.simpleString()
    fields = f"`{id_col}` {kind}, sample int, ids array<int>, log_prob double, inclusion double, text string"
    return docs.select(id_col, text_col).mapInArrow(run, fields)


def decode(encoded: DataFrame, model_path: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col, sample, text`` from ``id_col, sample, ids``; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        for batch in batches:
            texts = pa.array([model.decode(ids or []) for ids in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=[id_col, "sample", "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "sample", "ids").mapInArrow(run, f"`{id_col}` {kind}, sample int, text string")
