"""Main text of web pages, chosen block by block with gradient-boosted trees.

A page becomes a tree of block elements.  Every block is described by its text, links, tags,
attribute words, depth and siblings.  Boosted trees turn that into a chance of belonging to the
article.  The choice is then made for the whole page at once: the likeliest one in which nothing
inside a rejected block is kept.

There are no hand-made labels.  The trees learn from blocks whose own or surrounding tags and
attributes name their part of the page.  Each of these is shown again with such names hidden, so
that pages without them are judged by their text, and with the names of the article and of other
parts, so that a named part counts as what it is called whatever its text looks like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = set(
    "html body address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose text is never shown as part of a page's body.
HIDDEN = set("head title script style template noscript textarea select option button svg annotation iframe object canvas audio video".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An element that begins closes an open one of these kinds before it.
CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Names of page parts, as tags or as words of class, id and role.
ASIDE = set(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs footer header masthead banner aside sidebar widget complementary contentinfo "
    "ad ads advert advertisement adsense sponsor sponsored promo promotion notice cookie cookies consent gdpr popup modal alert newsletter "
    "subscribe subscription signup login form search share sharing social related recommended comment comments reply replies respond "
    "disqus discussion pagination pager toolbar copyright legal disclaimer".split()
)
MAIN = set("article main content post entry story articlebody text".split())
# Class words such as "has-sidebar" tell what is elsewhere on the page, or isn't there.
ELSEWHERE = re.compile(r"\b(?:has|with|without|no|hide)[-_][\w-]+|\b[\w-]+[-_](?:open|closed|enabled|disabled)\b", re.I)
FEATURES = 16
NAMED = (0, 1, 2, 3)
DEPTH, TREES, RATE, CUTS = 3, 40, 0.3, 16
# Pages whose blocks are judged in one go.
PAGES_TOGETHER = 64


@dataclass
class Block:
    tag: str
    parent: int
    aside: bool  # named as another part than the article
    main: bool  # named as the article
    in_aside: bool  # itself or a surrounding block
    in_main: bool
    depth: int
    place: int
    children: list[int] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    marks: int = 0
    tags: int = 1


class Page(HTMLParser):
    """The block tree of a page, and its text in pieces ``[block, text]`` in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("", -1, False, False, False, False, 0, 0)]
        self.open, self.hidden, self.links = [0], [], 0
        self.pieces: list[tuple[int, list[str]]] = []
        self.feed(html)
        self.close()
        for i in range(len(self.blocks) - 1, 0, -1):
            block, parent = self.blocks[i], self.blocks[self.blocks[i].parent]
            for name in ("chars", "linked", "marks", "tags"):
                setattr(parent, name, getattr(parent, name) + getattr(block, name))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skips ``<![...>`` as browsers do, whatever it holds."""
        return self.parse_bogus_comment(i)

    def _named_parts(self, tag: str, attrs: list[tuple[str, str | None]], parent: Block) -> tuple[bool, bool]:
        """Whether tag and attributes name a part beside the article, or the article."""
        words = {tag}
        if tag not in ("html", "body"):  # their attributes describe the whole page
            for name, value in attrs:
                if name in ("class", "id", "role", "itemprop") and value:
                    value = ELSEWHERE.sub(" ", value)
                    words.update(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value).lower()))
        if parent.in_main:
            words.discard("header")  # an article's own header holds its title
        aside = tag != "main" and bool(words & ASIDE)
        return aside, bool(words & MAIN) and not aside

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if tag in HIDDEN:
                self.hidden.append(tag)
            elif tag == "body":  # a page whose head was never closed
                self.hidden.clear()
        if self.hidden:
            return
        if tag in HIDDEN:
            self.hidden.append(tag)
        elif tag in BLOCKS:
            closed = CLOSES.get(tag, set()) | {"p"}
            while self.blocks[self.open[-1]].tag in closed:
                self.open.pop()
            parent = self.open[-1]
            around = self.blocks[parent]
            around.children.append(len(self.blocks))
            aside, main = self._named_parts(tag, attrs, around)
            in_aside = aside or (around.in_aside and tag != "main")
            in_main = (main or around.in_main) and not in_aside
            self.blocks.append(Block(tag, parent, aside, main, in_aside, in_main, len(self.open), len(around.children)))
            if tag not in VOID:
                self.open.append(len(self.blocks) - 1)
        else:
            self.links += tag == "a"
            self.blocks[self.open[-1]].tags += 1
            if tag == "br":
                self.handle_data(" ")

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[len(self.hidden) - 1 - self.hidden[::-1].index(tag) :]
        elif tag == "a":
            self.links = max(self.links - 1, 0)
        elif tag in BLOCKS:
            for i in range(len(self.open) - 1, 0, -1):
                if self.blocks[self.open[i]].tag == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        block = self.open[-1]
        if not self.pieces or self.pieces[-1][0] != block:
            self.pieces.append((block, []))
        self.pieces[-1][1].append(data)
        shown = len(data.strip())
        self.blocks[block].chars += shown
        self.blocks[block].linked += shown if self.links else 0
        self.blocks[block].marks += sum(map(data.count, ".,;:!?")) if shown else 0

    def features(self) -> np.ndarray:
        """A row per block; the first four columns tell what tags and attributes name."""
        rows, logs = [], np.log1p([b.chars for b in self.blocks]).tolist()
        for b, log in zip(self.blocks, logs, strict=True):
            parent = self.blocks[max(b.parent, 0)]
            rows.append((
                b.aside, b.main, b.in_aside, b.in_main,
                log, b.linked / max(b.chars, 1), b.marks / max(b.chars, 1), b.chars / b.tags,
                b.depth, b.place / max(len(parent.children), 1), b.chars / max(parent.chars, 1), len(b.children),
                len(parent.children), b.tag == "p", b.tag[:1] == "h" and b.tag[1:].isdigit(), b.tag in ("li", "ul", "ol"),
            ))
        return np.array(rows, float)

    def named(self) -> np.ndarray:
        """1 for blocks whose text is mostly in a named article, 0 in another named part, -1 unknown."""
        own = np.zeros((len(self.blocks), 3))
        for block, texts in self.pieces:
            part = 0 if self.blocks[block].in_aside else 1 if self.blocks[block].in_main else 2
            own[block, part] += len("".join(texts).strip())
        for i in range(len(self.blocks) - 1, 0, -1):
            own[self.blocks[i].parent] += own[i]
        most = own.argmax(axis=1)
        return np.where((own.sum(axis=1) == 0) | (most == 2), -1, most)

    def text(self, chances: np.ndarray) -> str:
        """The kept blocks' text: the likeliest choice that keeps nothing inside a rejected block.

        Where that leaves no text, everything outside the parts named otherwise is the article.
        """
        chances = np.clip(chances, 1e-6, 1 - 1e-6)
        keep, drop = np.log(chances).tolist(), np.log(1 - chances).tolist()
        keep[0] = drop[0] = 0.0
        for i in range(len(self.blocks) - 1, 0, -1):
            parent = self.blocks[i].parent
            keep[parent] += max(keep[i], drop[i])
            drop[parent] += drop[i]
        kept = [True]
        for i, block in enumerate(self.blocks[1:], 1):
            kept.append(kept[block.parent] and keep[i] > drop[i])
        whole = [(block, " ".join("".join(texts).split())) for block, texts in self.pieces]
        chosen = [text for block, text in whole if text and kept[block]]
        return "\n\n".join(chosen or [text for block, text in whole if text and not self.blocks[block].in_aside])


@dataclass
class BoostedTrees:
    """Complete binary trees: per inner node a feature and a bound, per leaf a step of the log-odds."""

    start: float
    features: np.ndarray
    bounds: np.ndarray
    leaves: np.ndarray

    def chances(self, rows: np.ndarray) -> np.ndarray:
        odds = np.full(len(rows), self.start)
        each = np.arange(len(rows))
        for features, bounds, leaves in zip(self.features, self.bounds, self.leaves, strict=True):
            at = np.zeros(len(rows), int)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (rows[each, features[at]] > bounds[at])
            odds += leaves[at - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-odds))

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Newton boosting of the logistic loss over ``CUTS`` quantile bounds for each feature."""
        inner, outer = 2**DEPTH - 1, 2**DEPTH
        share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
        model = cls(float(np.log(share / (1 - share))), np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, outer)))
        if not len(labels):
            return model
        cuts = np.quantile(rows, np.linspace(0, 1, CUTS + 1)[:-1], axis=0)
        cells = np.stack([np.searchsorted(np.unique(c), r, side="left") for c, r in zip(cuts.T, rows.T, strict=True)])
        for _ in range(TREES):
            chance = model.chances(rows)
            pull, weight = labels - chance, chance * (1 - chance)
            features, bounds, leaves = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(outer)
            at = np.zeros(len(rows), int)
            for node in range(inner):
                here = np.flatnonzero(at == node)
                best = 1e-6
                for f in range(FEATURES):
                    low = [np.bincount(cells[f, here], x[here], CUTS + 1).cumsum() for x in (pull, weight)]
                    total = [x[-1] for x in low]
                    gain = low[0] ** 2 / (low[1] + 1) + (total[0] - low[0]) ** 2 / (total[1] - low[1] + 1) - total[0] ** 2 / (total[1] + 1)
                    values = np.unique(cuts[:, f])
                    cut = int(gain[: len(values)].argmax())
                    if gain[cut] > best:
                        best, features[node], bounds[node] = gain[cut], f, values[cut]
                at[here] = 2 * node + 1 + (rows[here, features[node]] > bounds[node])
            for leaf in range(outer):
                here = at == inner + leaf
                leaves[leaf] = RATE * pull[here].sum() / (weight[here].sum() + 1)
            model.features = np.vstack([model.features, features])
            model.bounds, model.leaves = np.vstack([model.bounds, bounds]), np.vstack([model.leaves, leaves])
        return model


def fit(pages: DataFrame, sample_pages: int = 500, id_col: str = "page_id", html_col: str = "html") -> BoostedTrees:
    """Trees learned from at most ``sample_pages`` pages, picked by a hash of ``id_col``.

    Without a page that names its parts, every block is as likely as not.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html in batch.column(0).to_pylist():
                page = Page(html)
                rows = page.features()
                labels = page.named()
                known = labels >= 0
                columns = [pa.array(labels[known], pa.int32()), pa.array(list(rows[known]), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["label", "features"])

    usable = pages.where(F.col(html_col).isNotNull())
    chosen = usable.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(sample_pages)
    sample = usable.join(F.broadcast(chosen), id_col, "left_semi").select(html_col)
    found = sample.mapInArrow(blocks, "label int, features array<double>").toPandas()
    if found.empty:
        return BoostedTrees.fit(np.zeros((0, FEATURES)), np.zeros(0))
    rows, labels = np.stack(found["features"]), found["label"].to_numpy(float)
    order = np.lexsort((*rows.T, labels))  # the same trees whatever order the rows came in
    rows, labels = rows[order], labels[order]
    unnamed, article, other = rows.copy(), rows.copy(), rows.copy()
    unnamed[:, NAMED], article[:, NAMED], other[:, NAMED] = (0, 0, 0, 0), (0, 0, 0, 1), (0, 0, 1, 0)
    known = np.concatenate([labels, labels, np.ones(len(labels)), np.zeros(len(labels))])
    return BoostedTrees.fit(np.concatenate([rows, unnamed, article, other]), known)


def extract(pages: DataFrame, model: BoostedTrees, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id_col, text`` per row of ``pages``: its article, one blank line between blocks.

    White space inside a block becomes one blank, and character references are decoded.  A null or
    empty page, or one without an article, has an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for first in range(0, len(batch), PAGES_TOGETHER):
                pages_ = [Page(html.as_py() or "") for html in batch.column(1)[first : first + PAGES_TOGETHER]]
                chances = model.chances(np.concatenate([page.features() for page in pages_]))
                ends = np.cumsum([len(page.blocks) for page in pages_])[:-1]
                texts += [page.text(own) for page, own in zip(pages_, np.split(chances, ends), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[id_col, "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, html_col).mapInArrow(run, f"`{id_col}` {kind}, text string")
