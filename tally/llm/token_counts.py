"""Token counts of whole texts, looked up instead of encoded.

A byte-level tokenizer cuts a text into pre-tokens, such as a word with the blank before it, and
encodes each on its own, so a text has as many tokens as its pre-tokens together.  Two tiers know
the length of a pre-token: a broadcast table of the frequent ones, and a cache in each worker of
those it had to encode.  Texts are counted where they are read; no pre-token leaves its task.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level tokenizers cut a text, and the same for a text of ASCII characters only.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ASCII_PRE_TOKEN = re.compile(
    r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)
# Pre-tokens that a worker remembers besides the frequent ones, and the longest one remembered.
REMEMBERED = 1_000_000
REMEMBERED_LENGTH = 64
# Length of a pre-token that libraries may cut in different places: its text is encoded whole.
DOUBTFUL = 1 << 48


def pre_tokens(text: str) -> list[str]:
    """``text`` cut into pre-tokens; joined, they give the text again."""
    return (ASCII_PRE_TOKEN if text.isascii() else PRE_TOKEN).findall(text)


class PreTokenLengths(dict):
    """Tokens per pre-token: the frequent ones, and those encoded since."""

    def __init__(self, tokenizer_path: str, frequent: dict[str, int]):
        from tokenizers import Tokenizer

        super().__init__(frequent)
        self.frequent = frequent
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        steps = json.loads(self.tokenizer.to_str())
        cut = steps["pre_tokenizer"] or {}
        self.additive = steps["normalizer"] is None and cut == {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": cut.get("trim_offsets"),
            "use_regex": True,
        }
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, part: str) -> int:
        # Character classes are settled for what Unicode 3.2 had; later letters may be unknown to a library.
        if not part.isascii() and any(unicodedata.ucd_3_2_0.category(c) == "Cn" for c in part):
            return DOUBTFUL
        length = self.encoded(part)
        if len(part) <= REMEMBERED_LENGTH:
            if len(self) >= len(self.frequent) + REMEMBERED:
                self.clear()
                self.update(self.frequent)
            self[part] = length
        return length

    def count(self, text: str | None) -> int:
        """Tokens of ``text``, as its tokenizer gives them without extra begin or end tokens."""
        if not text:
            return 0
        if self.additive and not any(s in text for s in self.special):
            total = sum(map(self.__getitem__, pre_tokens(text)))
            if total < DOUBTFUL:
                return total
        return self.encoded(text)


def frequent_lengths(
    docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, sample_docs: int, per_task: int, size: int
) -> dict[str, int]:
    """The ``size`` most frequent pre-tokens of up to ``sample_docs`` rows, with their lengths.

    Rows are picked by a hash of their id.  Each task counts its own rows and sends its ``per_task``
    most frequent pre-tokens, so at most ``sample_docs * per_task`` short rows reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(pre_tokens(text.as_py()))
        lengths = PreTokenLengths(tokenizer_path, {}) if seen else {}
        rows = [(p, lengths[p], n) for p, n in seen.most_common(per_task) if len(p) <= REMEMBERED_LENGTH]
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "length", "n"])

    usable = docs.where(F.col(text_col).isNotNull())
    chosen = usable.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(sample_docs)
    texts = usable.join(F.broadcast(chosen), id_col, "left_semi").select(text_col)
    total: Counter[str] = Counter()
    lengths = {}
    for part, length, n in texts.mapInArrow(count, "part string, length long, n long").collect():
        total[part] += n
        lengths[part] = length
    return {part: lengths[part] for part, _ in total.most_common(size) if lengths[part] < DOUBTFUL}


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    sample_docs: int = 1000,
    per_task: int = 4096,
    table_size: int = 50_000,
) -> DataFrame:
    """``id_col, n_bytes, n_tokens`` per row of ``docs``: UTF-8 bytes and tokens of the whole text.

    The sample (see :func:`frequent_lengths`) decides how fast texts are counted, never the result.
    A null text counts as empty, with no byte and no token; repeated rows are counted one by one.
    Texts that hold a special token's string, and tokenizers that don't work on byte-level
    pre-tokens, are encoded whole.
    """
    frequent = frequent_lengths(docs, tokenizer_path, id_col, text_col, sample_docs, per_task, table_size)
    # The second dict stays with the worker process, and what it has learned serves the next task.
    tiers = docs.sparkSession.sparkContext.broadcast((frequent, {}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, worker = tiers.value
        if "lengths" not in worker:
            worker["lengths"] = PreTokenLengths(tokenizer_path, table)
        count = worker["lengths"].count
        for batch in batches:
            counts = pa.array([count(text.as_py()) for text in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], counts], names=[id_col, "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    rows = docs.select(id_col, size.alias("n_bytes"), text_col)
    return rows.mapInArrow(run, f"`{id_col}` {kind}, n_bytes long, n_tokens long")
