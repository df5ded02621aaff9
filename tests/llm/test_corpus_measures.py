"""Token counts, lexical search and the filter audit against plain Python versions, on made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm import filter_audit, lexical_search, token_counts

SYLLABLES = "ba de ki lo mu ra".split()
ODD_TEXTS = [None, "", " \n\t ", "!?", "É é A.b,C", "日本語 text 日本語", "x" * 5000, "a\x00b\x1cc", "<|endoftext|> end"]


def some_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(11)
    made = [some_text(rng, rng.randint(1, 400)) for _ in range(500)]
    return [*made, *made[:40], *([made[7]] * 60), some_text(rng, 60_000), *ODD_TEXTS, *ODD_TEXTS]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with ids in no order, beside columns whose names the operators use themselves."""
    ids = random.Random(3).sample(range(-50, 5000), len(texts))
    frame = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(5)
    lang = F.when(F.col("doc_id") % 7 == 0, None).otherwise(F.concat(F.lit("l"), F.col("doc_id") % 3))
    extra = {"lang": lang, "n": F.lit("x"), "hash": F.lit(1), "score": F.lit(2), "failed": F.lit(1), "query": F.lit(0)}
    return frame.withColumns(extra).cache()


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("sample_docs", [0, 100])
def test_token_counts_are_the_tokenizers(docs, tokenizer_path, sample_docs):
    library = Tokenizer.from_file(tokenizer_path)
    want = sorted(
        (r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids))
        for r in docs.collect()
    )
    got = token_counts.count_tokens(docs, tokenizer_path, sample_docs=sample_docs)
    assert sorted(map(tuple, got.collect())) == want


def test_token_counts_of_random_strings(tokenizer_path):
    rng = random.Random(5)
    # The last two letters are newer than most libraries' Unicode tables.
    pieces = [*" \t\n\x0b\x1c\x85\xa0　'sdtmlrve12½٣éßİ漢🎉́‍.,<|>՘\U0001e6c0", "'re", "'ll", "  ", "<|endoftext|>"]
    lengths = token_counts.PreTokenLengths(tokenizer_path, {})
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert lengths.count(text) == lengths.encoded(text), repr(text)


def test_other_tokenizers_encode_whole_texts(tokenizer_path):
    lengths = token_counts.PreTokenLengths(os.path.join(os.path.dirname(tokenizer_path), "word_bpe_49k.json"), {})
    assert not lengths.additive
    assert lengths.count("The end. The END") == lengths.encoded("The end. The END")


def test_forgotten_pre_tokens_are_counted_again(tokenizer_path, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    lengths = token_counts.PreTokenLengths(tokenizer_path, {"the": 1})
    text = "the quick brown fox jumps over the lazy dog, the quick brown fox"
    assert lengths.count(text) == lengths.encoded(text)
    assert len(lengths) <= 4


def test_token_counts_of_an_empty_table(docs, tokenizer_path):
    assert token_counts.count_tokens(docs.limit(0), tokenizer_path).collect() == []


def plain_search(docs, items, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    held = [(i, Counter(w.translate(lower) for w in term.findall(text or ""))) for i, text in docs]
    documents, all_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holding = Counter(w for _, c in held for w in c)
    found = []
    for item, text in items:
        wanted = Counter(w.translate(lower) for w in term.findall(text or ""))
        ranked = []
        for i, counts in held:
            m = 75 + 25 * counts.total() * documents // max(all_terms, 1)
            score = sum(
                n * math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 12 * m))
                for w, n in wanted.items()
                if counts[w]
            )
            ranked += [(-score, i)] if score > 0 else []
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(ranked)[:k], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def items(texts):
    rng = random.Random(8)
    asked = [" ".join((texts[i] or "").split()[:25]) for i in range(20)] + [some_text(rng, 5) for _ in range(10)]
    return [*enumerate(asked), (90, None), (91, ""), (92, "?!"), (93, "É 日本語"), (94, "nowhere"), (95, "ba BA ba")]


@pytest.mark.parametrize("leaf, postings, query_bytes", [(128, 4_000_000, 1 << 18), (4, 2000, 700)])
def test_search_ranks_like_a_full_comparison(spark, docs, items, monkeypatch, leaf, postings, query_bytes):
    monkeypatch.setattr(lexical_search, "LEAF_DOCS", leaf)
    monkeypatch.setattr(lexical_search, "TREE_POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    want = plain_search([(r.doc_id, r.text) for r in docs.collect()], items, 7)
    assert sorted(map(tuple, lexical_search.search(docs, asked, k=7).collect())) == want


def test_search_without_documents_or_items(spark, docs, items):
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert lexical_search.search(docs.limit(0), asked).collect() == []
    assert lexical_search.search(docs, asked.limit(0)).collect() == []
    assert lexical_search.search(docs, asked.where("text = '?!'")).collect() == []


def test_balls_hold_their_documents_and_spare_leaves():
    """Bounds are never below a score in the ball, and groups of near copies are mostly skipped."""
    rng = np.random.default_rng(4)
    groups = rng.integers(0, 60, (40, 12))
    rows = [np.unique(np.append(groups[i % 40], rng.integers(0, 60, 1))) for i in range(4000)]
    starts = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    postings = lexical_search.Postings(np.arange(4000), starts, np.concatenate(rows), rng.integers(400_000, 450_000, starts[-1]))
    weights = rng.integers(1, 9000, 60)
    tree = lexical_search.BallTree(postings, weights)
    queries = lexical_search.Queries.build([groups[i].tolist() for i in range(40)], weights)
    scores = np.array([postings.sums(w[postings.terms] * postings.values) for w in queries.weights])
    found = [lexical_search.Best(5) for _ in range(40)]
    opened = tree.search(queries, found)
    for best, score in zip(found, scores):
        assert list(best.ids) == list(np.lexsort((postings.ids, -score))[:5])
    assert opened < 0.5 * 40 * 2**tree.levels
    arranged = tree.docs
    scores = np.array([arranged.sums(w[arranged.terms] * arranged.values) for w in queries.weights])
    bounds = tree.bounds(queries)
    assert (scores.max(axis=1) <= bounds[:, 0]).all()
    assert (np.maximum.reduceat(scores, tree.leaves[:-1], axis=1) <= bounds[:, 2**tree.levels - 1 :]).all()


def plain_audit(docs, labels):
    """All rows of the audit, order by order, for ``(id, text, part)`` and labels by id."""
    firsts: dict[str, int] = {}
    for i, text, _ in sorted(docs, key=lambda d: d[0]):
        firsts.setdefault(text or "", i)
    judged = []
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": firsts[text] < i,
        }
        judged.append((part or "", {x for x, fails in failed.items() if fails}, labels.get(i, (0, 0))))
    rows = []
    for part in {p for p, _, _ in judged}:
        inside = [(failed, label) for p, failed, label in judged if p == part]
        steps, shares = [], Counter()
        for order in permutations("ABCDE"):
            left = inside
            for step, letter in enumerate(order, 1):
                lost = [(failed, label) for failed, label in left if letter in failed]
                left = [(failed, label) for failed, label in left if letter not in failed]
                failing = sum(letter in failed for failed, _ in inside)
                alone = sum(failed == {letter} for failed, _ in inside)
                marked = [sum(label[i] == 1 for _, label in lost) for i in (0, 1)]
                steps.append((part, "".join(order), step, len(left), len(lost), failing - len(lost), alone, *marked))
                shares[letter] += len(lost)
        rows += [(*row, shares[row[1][row[2] - 1]]) for row in steps]
    return sorted(rows)


COLUMNS = "part filter_order step kept removed redundant unique_fails good_lost toxic_lost shapley".split()


def test_audit_counts_every_order(spark, docs):
    rng = random.Random(2)
    extra = [(9000, "A B C # 1", "l1"), (9001, "word | " * 300, None), (9002, "word | " * 300, "")]
    rows = [(r.doc_id, r.text, r.lang) for r in docs.collect()] + extra
    labels = {r[0]: (rng.choice([0, 1, None]), rng.choice([0, 1])) for r in rows if rng.random() < 0.6} | {-999: (1, 1)}
    more = spark.createDataFrame(extra, "doc_id long, text string, lang string")
    table = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit(docs.unionByName(more, allowMissingColumns=True), table)
    assert sorted(map(tuple, got.select(COLUMNS).collect())) == plain_audit(rows, labels)


def test_audit_of_an_empty_table(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(docs.limit(0), labels).collect() == []
