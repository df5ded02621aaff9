"""The text operators against plain Python versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tally.llm import (
    components,
    decontamination,
    html_text,
    language,
    line_dedup,
    piece_sampling,
    queries,
    simhash,
    substring_dedup,
    token_codes,
    toxicity,
    vector_dedup,
)
from tally.llm.tables import stored

WORDS = [a + b for a in "ba de ki lo mu".split() for b in "n s ta re mi".split()]


def some_text(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Ids and texts: copies, near copies, shared passages, null, empty, blank and repetitive texts."""
    rng = random.Random(5)
    texts: list[str | None] = [some_text(rng, rng.randint(1, 200)) for _ in range(40)]
    passage = some_text(rng, 70)
    texts += [texts[0], texts[1], texts[2] + " end", f"{texts[3]} {passage}", f"new {passage} {texts[4]}"]
    texts += [None, "", " \n\t ", "x", "x y " * 90, "z x y " + "x y " * 80, "É é A.b,C", "the\nsame\nlines", "the\nsame\nlines\nand more"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return frame.withColumns({"row": F.lit("kept"), "dropped": F.lit(1), "lines": F.lit(2.5)}).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def linked(n: int, close) -> list[int]:
    """For each of ``n`` items, the smallest one that it reaches."""
    root = list(range(n))
    for _ in range(n):
        for i in range(n):
            for j in range(i):
                if close(i, j):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_components(spark):
    rng = random.Random(1)
    pairs = {(rng.randrange(60), rng.randrange(60)) for _ in range(40)} | {(100 + i, 101 + i) for i in range(30)}
    want = linked(131, lambda i, j: (i, j) in pairs or (j, i) in pairs)
    links = spark.createDataFrame([*pairs, (None, 3)], "a long, b long")
    got = {r.node: r.root for r in components.connected_components(links).collect()}
    assert got == {i: want[i] for p in pairs if p[0] != p[1] for i in p}


@pytest.mark.parametrize("level", [0, 1, 2])
def test_masks_cover_every_difference(level):
    rng = random.Random(level)
    masks = simhash.covering_masks(4, level)
    for _ in range(2000):
        difference = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(difference & m == 0 for m in masks)


def test_fingerprint_links_in_dense_buckets(spark):
    rng = random.Random(2)
    base = rng.getrandbits(62)
    prints = list({base ^ sum(1 << b for b in rng.sample(range(12), rng.randint(0, 6))) for _ in range(150)} | {rng.getrandbits(62) for _ in range(50)})
    want = linked(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 2, bucket_rows=8)
    links = links.collect()
    assert all((r.a ^ r.b).bit_count() <= 2 or want[prints.index(r.a)] == want[prints.index(r.b)] for r in links)
    have = {frozenset((prints.index(r.a), prints.index(r.b))) for r in links}
    assert linked(len(prints), lambda i, j: frozenset((i, j)) in have) == want


def test_near_duplicates(docs, none, rows):
    prints = [simhash.text_fingerprint(t.encode() if t else None, 4) for _, t in rows]
    want = linked(len(rows), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert [got[i] for i, _ in rows] == want
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(want))
    assert simhash.near_duplicate_groups(none).count() == 0


def test_repeated_lines(docs, none, rows):
    seen, want = set(), {}
    for i, text in rows:
        lines = text.split("\n") if text is not None else []
        cut = set()
        for a, pair in enumerate(zip(lines, lines[1:])):
            cut |= {a, a + 1} if pair in seen else set()
            seen.add(pair)
        want[i] = None if text is None else "\n".join(x for a, x in enumerate(lines) if a not in cut)
    got = line_dedup.drop_repeated_lines(docs, 2)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == want and want[len(rows) - 1] == "and more"
    assert line_dedup.drop_repeated_lines(none, 2).count() == 0


def test_a_repeated_line_between_unique_ones(spark, scratch):
    notice = "All rights reserved."
    texts = [f"one\n{notice}\nYes.\n\ntwo", f"three\n{notice}\nfour\nYes.\nfive\n\nsix\n{notice}", notice]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(os.path.join(scratch, "documents.parquet"))
    got = {r.doc_id: r.text for r in queries.documents_without_repeated_lines(spark, scratch).collect()}
    assert got == {0: texts[0], 1: "three\nfour\nYes.\nfive\n\nsix", 2: ""}


@pytest.mark.parametrize("window", [3, 50])
def test_repeated_passages(docs, none, rows, window):
    first, want = {}, {}
    for i, text in rows:
        words = (text or "").encode().split()
        cut = set()
        for a in range(len(words) - window + 1):
            if first.setdefault(tuple(words[a : a + window]), i) < i:
                cut |= set(range(a, a + window))
        want[i] = (len(words), len(cut), b" ".join(w for a, w in enumerate(words) if a not in cut).decode())
    got = substring_dedup.drop_repeated_passages(docs, window)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got.collect()} == want
    assert substring_dedup.drop_repeated_passages(none, window).count() == 0


def test_passage_filter_holds_every_tag_in_little_driver_memory(spark):
    tags = spark.range(200_000).select(F.xxhash64("id").alias("tag"))
    own = tags.toPandas()["tag"].to_numpy().view(np.uint64)
    tracemalloc.start()
    found = substring_dedup._filter(tags)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    want = np.zeros(len(found) * 64, bool)
    want[own & np.uint64(len(want) - 1)] = True
    assert (np.unpackbits(found.view(np.uint8), bitorder="little") == want).all()
    assert peak < 8 * found.nbytes


def test_contamination(spark, docs, none, rows):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items = [(1, " ".join(rows[5][1].upper().split()[:30])), (2, "É É A"), (3, "é a B!"), (4, None), (5, "..."), (12, "x y"), (13, "x y")]
    items += [(20, rows[6][1]), (20, rows[6][1])]
    want = {}
    for i, text in rows:
        own, hit, found = words(text), set(), set()
        for item, wanted in ((k, words(t)) for k, t in items):
            size = min(10, len(wanted))
            for b in range(len(wanted) - size + 1 if size else 0):
                for a in range(len(own) - size + 1):
                    if own[a : a + size] == wanted[b : b + size]:
                        hit |= set(range(a, a + size))
                        found.add(str(item))
        want[i] = (len(own), len(hit), sorted(found))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination(docs, table)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == want
    near, _ = decontamination.benchmark_matches(spark.createDataFrame([(1, "so c b d a now")], "doc_id long, text string"), spark.createDataFrame([(1, "a b c d")], "item_id long, text string"))
    assert [r.kind for r in near.collect()] == ["near"]
    assert decontamination.contamination(none, table).count() == 0
    assert decontamination.drop_contaminated(docs, table.limit(0)).count() == len(rows)


def test_token_ids_equal_the_tokenizers():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, rng = token_codes.TextEncoder(file), random.Random(11)
    parts = [*"aZé İßǅΣσк中ªनक़\u0301\u0307\u0338\u200d\u00a0\x85\x1c\n\t.,!'-<=>&_5٣½’…", "'s", "'LL", "co-op", "THE", "İ.", "<|endoftext|>", "<|EndOfText|>"]
    for _ in range(50_000):
        text = "".join(rng.choice(parts) + rng.choice(("", "", " ")) for _ in range(rng.randint(1, 8)))
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text.encode()).tolist() == want, text


def test_words_are_encoded_once_whatever_ends_them():
    encoder = token_codes.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder._forget()
    words = ["the", "straße", "Été", "corpus", "x", "don't"]
    texts = pa.array(["left out", None, "", *(f" {w}{a}{b}\n{w}" for w in words for a in ".,;:!?" for b in ")]*-"), "a <|EndOfText|> b"])
    got = encoder.encode_all(texts[1:])
    want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts[1:].to_pylist()]
    assert [ids.tolist() for ids in got] == want
    # Five words, 24 endings, the word that holds an apostrophe alone and with each of them, and nothing.
    assert len(encoder.places) <= 5 + 24 + 25 + 1


def test_token_codes(spark, docs, none, rows, scratch):
    from tokenizers import Tokenizer

    ids = np.array([0, 255, 256, 65_535, 65_536, 2**32 - 1, *range(0, 90_000, 61)], np.uint32)
    codes = token_codes.pack_ids(ids)
    assert (token_codes.unpack_ids(codes) == ids).all()
    assert [token_codes.id_at(codes, i) for i in range(len(ids))] == ids.tolist()
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path, at, want = os.path.join(scratch, "tokens"), 0, {}
    token_codes.write_tokens(docs, path, file, end_id=2)
    every = []
    for i, text in rows:
        own = [*Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids, 2]
        want[i] = (at, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
        at += len(own)
        every += own
    got = token_codes.read_documents(spark, path)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in got.collect()} == want
    assert [token_codes.token_at(spark, path, i) for i in (0, 1000, at - 1)] == [every[i] for i in (0, 1000, at - 1)]
    token_codes.write_tokens(none, path + "-none", file, end_id=2)
    assert token_codes.read_documents(spark, path + "-none").count() == 0


def test_sampled_pieces(docs, none, rows):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    samples = piece_sampling.sample_segmentations(docs, file, count=4)
    found = samples.collect()
    assert len({(r.doc_id, tuple(r.ids)) for r in found}) == len(found) and {r.doc_id for r in found} == {i for i, _ in rows}
    decoded = piece_sampling.decode(samples, file).collect()
    assert all(r.text == model.decode(model.encode(rows[r.doc_id][1] or "")) for r in decoded)
    assert piece_sampling.sample_segmentations(none, file).count() == 0
    # Inclusion chances make the samples an unbiased picture of all segmentations.
    vocabulary, draws = piece_sampling.Vocabulary(file), 3000
    shares: dict[tuple, float] = {}
    for _, _, ids, log, inclusion in piece_sampling.sample_texts(["the a"] * draws, list(range(draws)), 2, vocabulary):
        key = tuple(ids.tolist())
        shares[key] = shares.get(key, 0) + float(np.exp(log)) / inclusion / draws
    assert abs(sum(shares.values()) - 1) < 0.05


def test_pieces_are_looked_up_only_where_one_goes_on(monkeypatch):
    vocabulary = piece_sampling.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    looked, find = [], vocabulary.find
    monkeypatch.setattr(vocabulary, "find", lambda hashes: looked.append(len(hashes)) or find(hashes))
    text = "qxzjkvw" * 100
    lattice = piece_sampling.Lattice([text], vocabulary)
    assert sum(looked) < 4 * len(text)
    pieces = {vocabulary.model.id_to_piece(i) for i in range(vocabulary.model.vocab_size())}
    spans = {(a, b) for a in range(len(text)) for b in range(a + 1, a + 17) if b <= len(text) and (b == a + 1 or text[a:b] in pieces)}
    assert set(zip(lattice.begin.tolist(), lattice.end.tolist(), strict=True)) == spans


def test_decoding_equals_the_models():
    rng = random.Random(12)
    vocabulary = piece_sampling.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    letters = [*"abc de ÉßİЖ漢🎉▁\t\n\u00a0\u3000.,1", "the ", " of", "  "]
    texts = ["", " ", "▁", "a", *("".join(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(3000))]
    for _, _, ids, *_ in piece_sampling.sample_texts(texts, [*range(len(texts))], 3, vocabulary):
        assert vocabulary.decode(ids) == vocabulary.model.decode(ids.tolist())


def test_sampled_pieces_come_with_their_text(spark, scratch):
    texts = ["One two", "", "three"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(os.path.join(scratch, "documents.parquet"))
    assert {(r.doc_id, r.text) for r in queries.sampled_pieces(spark, scratch).collect()} == {(0, "One two"), (1, ""), (2, "three")}


def test_languages(spark, none):
    rng = random.Random(3)
    kinds = {"aa": "bato kelu miro".split(), "bb": "strix plomb grunt".split()}
    made = [(i, k, " ".join("".join(rng.choices(kinds[k], k=2)) for _ in range(30))) for i, k in enumerate(["aa", "bb"] * 40)]
    frame = spark.createDataFrame(made, "doc_id long, lang string, text string")
    model = language.fit(frame.where("doc_id < 40").withColumnRenamed("doc_id", "key"))
    odd = spark.createDataFrame([(90, None, "123 ..."), (91, None, None), (92, None, "")], frame.schema)
    got = {r.doc_id: r.lang_pred for r in language.predict(frame.union(odd), model).collect()}
    assert got == {i: k for i, k, _ in made} | {90: "und", 91: "und", 92: "und"}
    assert language.keep_identified(frame.union(odd), model).count() == len(made)
    unlearned = language.fit(frame.limit(0).withColumnRenamed("doc_id", "key"))
    assert {r.lang_pred for r in language.predict(frame, unlearned).collect()} == {"und"}


def test_language_filter_keeps_columns_and_works_without_labels(spark):
    docs = spark.createDataFrame([(1, "bato kelu miro " * 9, None), (2, "12.", None), (3, None, None)], "doc_id long, text string, lang string")
    docs = docs.withColumns({"lettered": F.lit("2025-03-03 01:02:03").cast("timestamp"), "list": F.array(F.lit(1.5))})
    kept = language.keep_identified(docs, language.fit(docs.withColumnRenamed("doc_id", "key")))
    assert kept.schema == docs.schema
    assert kept.collect() == docs.where("doc_id = 1").collect()
    assert language.keep_identified(docs.limit(0), language.fit(docs.withColumnRenamed("doc_id", "key"))).collect() == []


def test_texts_too_short_to_judge_stay(spark):
    known = spark.createDataFrame([(1, "aa", "bato kelu miro " * 20)], "key long, lang string, text string")
    docs = spark.createDataFrame([(1, "Re."), (2, "In. The."), (3, "strix plomb grunt " * 5), (4, "12.")], "doc_id long, text string")
    assert {r.doc_id for r in language.keep_identified(docs, language.fit(known)).collect()} == {1, 2}


def test_more_languages_than_bits_in_a_mask_word(spark):
    rng = random.Random(7)
    made = []
    for i in range(130):
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(6)]
        made += [(2 * i + j, f"l{i:03}", " ".join(rng.choices(words, k=30))) for j in range(2)]
    frame = spark.createDataFrame(made, "doc_id long, lang string, text string")
    model = language.fit(frame.where("doc_id % 2 = 0").withColumnRenamed("doc_id", "key"))
    assert {r.doc_id: r.lang_pred for r in language.predict(frame, model).collect()} == {i: k for i, k, _ in made}


def learn_toxicity(frame):
    keyed = frame.withColumnRenamed("doc_id", "key")
    return toxicity.fit(keyed.select("key", "text"), keyed.select("key", "label"))


def test_toxicity_knows_whole_words_of_any_length(spark):
    """Made-up words: clean and toxic ones of two letters, and ones that differ only after many letters."""
    rng = random.Random(6)
    pairs = [("zu", "zi"), ("extraordinarily", "extraordinarium"), ("ñandúes-é", "ñandúes-è")]
    for clean, toxic in pairs:
        made = [(i, some_text(rng, 40) + f" {toxic if i % 3 == 0 else clean}." + some_text(rng, 9), int(i % 3 == 0)) for i in range(200)]
        frame = spark.createDataFrame(made, "doc_id long, text string, label int")
        scores = toxicity.score(frame, learn_toxicity(frame.where("doc_id < 140"))).where("doc_id >= 140").collect()
        assert all((r.score >= 0.3) == (r.doc_id % 3 == 0) for r in scores), toxic


def test_toxicity(spark, none):
    rng = random.Random(4)
    # Made-up insults stand for toxic wording.
    made = [(i, some_text(rng, 60) + (" zorkhead blug" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(150)]
    frame = spark.createDataFrame([*made, (900, None, 1), (901, "", None)], "doc_id long, text string, label int")
    model = learn_toxicity(frame.where("doc_id < 100 or doc_id >= 900"))
    got = {r.doc_id: r for r in toxicity.score(frame, model).collect()}
    assert all((got[i].score >= 0.3) == bool(y) for i, _, y in made) and got[900].score < 0.3 and got[901].evidence == []
    # The nearest examples are those of a full comparison.
    vectors = model.vocabulary.vectors(np.frombuffer(made[120][1].encode(), np.uint8), np.array([0, len(made[120][1])]))
    near, cosines = model.index.nearest(*vectors.row(0), k=5)
    assert len(near) == 5 and (np.diff(cosines) <= 1e-12).all() and set(model.index.labels[near]) == {1}
    empty = learn_toxicity(frame.limit(0))
    assert {r.score for r in toxicity.score(frame, empty).collect()} == {0.0}


def test_vectors(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((120, 16))
    close = base[:1] + 0.05 * rng.standard_normal((60, 16))
    made = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(np.concatenate([base, close, base[:10] * 2, base[:5]]))]
    odd = [(900, None, 0), (901, [], 0), (902, [0.0] * 16, 0), (903, [float("nan")] * 16, 0), (904, made[0][1], None), (905, [1.0, None], 0), (906, [1.0], 0)]
    frame = spark.createDataFrame([*made, *odd], "vec_id long, embedding array<float>, label int")
    units = np.array([v for _, v, _ in made], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & (np.arange(len(made))[:, None] % 2 == np.arange(len(made)) % 2)
    np.fill_diagonal(near, False)
    root = linked(len(made), lambda i, j: near[i, j])
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicates(frame).collect()}
    assert got == {i: (int(near[i].sum()), root[i]) for i in range(len(made))} | {i: (0, i) for i, _, _ in odd}
    assert vector_dedup.near_duplicates(frame.limit(0)).count() == 0


def test_toxic_words_deep_in_text_without_blanks(spark):
    rng = random.Random(9)
    # Random characters, with one made-up insult in the middle of the toxic texts.
    some = lambda: "".join(chr(rng.randrange(0x4E00, 0x5000)) for _ in range(30))
    made = [(i, some() + ("魑魅" if i % 3 == 0 else "") + some(), int(i % 3 == 0)) for i in range(150)]
    frame = spark.createDataFrame(made, "doc_id long, text string, label int")
    model = learn_toxicity(frame.where("doc_id < 100"))
    assert all((r.score >= 0.3) == (r.doc_id % 3 == 0) for r in toxicity.score(frame, model).collect())


def test_many_close_vectors_are_not_copied_at_every_split(spark, monkeypatch):
    rng = np.random.default_rng(8)
    vectors = np.concatenate([1 + 0.08 * rng.standard_normal((300, 16)), rng.standard_normal((100, 16))])
    written = []

    def counted(df, label):
        table = stored(df, label)
        written.append(table.count() if "vector" in table.columns else 0)
        return table

    monkeypatch.setattr(vector_dedup, "stored", counted)
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", 60)
    monkeypatch.setattr(vector_dedup, "MAX_SPLITS", 3)
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.98
    np.fill_diagonal(near, False)
    root = linked(len(vectors), lambda i, j: near[i, j])
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicates(frame).collect()}
    assert got == {i: (int(near[i].sum()), root[i]) for i in range(len(vectors))} and near.sum() > 40_000
    assert max(written) <= 4 * len(vectors)


def test_page_text(spark):
    # Invented pages: a menu, an advert and a footer around an article.
    body = "<h1>Head &amp; tail</h1><p>One <b>two</b>,\n three.<p>Four five six, seven.<div class='comments'><p>Nice!</p></div>"
    html = "<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav><div class=ad>Buy</div><article>{}</article><footer>(c)</footer>"
    made = [(i, html.format(body)) for i in range(30)] + [(90, None), (91, ""), (92, "<p")]
    pages = spark.createDataFrame(made, "page_id long, html string")
    got = {r.page_id: r.text for r in html_text.extract(pages, html_text.fit(pages)).collect()}
    assert got[3] == "Head & tail\n\nOne two, three.\n\nFour five six, seven." and got[90] == got[91] == ""
    assert html_text.extract(pages.limit(0), html_text.fit(pages.limit(0))).count() == 0


NEWS = "The council met on Monday, and it agreed on a plan for the harbour. Work will begin in spring, said the mayor."
# Invented pages of several templates, and the article that each one holds.
TEMPLATES = {
    "comments inside the article": (
        f"<body class='has-sidebar'><nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{NEWS}<section class=comments><p>{NEWS} No!</section></article>",
        f"Title\n\n{NEWS}",
    ),
    "list of links": (
        f"<article><p>{NEWS}</p><ul><li><a href=a>One</a></li><li><a href=b>Two</a></li></ul><p>End.</p></article><footer>(c)</footer>",
        f"{NEWS}\n\nOne\n\nTwo\n\nEnd.",
    ),
    "formula": ("<main><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></main>", "So x=2 holds."),
    "malformed section": ("<article><p>a<![foo bar]]>b</p><![if x]></article>", "ab"),
    "one short text": ("<html><body><p>Hello</p></body></html>", "Hello"),
    "unnamed parts": (
        f"<div><a href=1>Home</a> <a href=2>News</a></div><div><h1>Harbour plan</h1><p>{NEWS * 3}</p><p>Short one.</p><p>{NEWS * 2}</p></div>",
        f"Harbour plan\n\n{NEWS * 3}\n\nShort one.\n\n{NEWS * 2}",
    ),
    "blog": (
        "<div class='site with-sidebar'><header class=site-header><a href=/>Blog</a></header><main><article class='post comments-open'>"
        f"<header class=entry-header><h1>Title</h1></header><div class=entry-content><p>{NEWS}</p><div class=share-links>Share</div></div></article>"
        f"<div id=comments><article class=comment><p>{NEWS}</p></article></div></main><aside>Side</aside></div>",
        f"Title\n\n{NEWS}",
    ),
    "many inline tags": ("<article><p>" + "<b>a</b> " * 100_000, " ".join("a" * 100_000)),
}


def test_page_texts_of_several_templates(spark, sf001):
    model = html_text.fit(spark.read.parquet(os.path.join(sf001, "pages.parquet")))
    made = [(name, html) for name, (html, _) in TEMPLATES.items()]
    got = html_text.extract(spark.createDataFrame(made, "page_id string, html string"), model)
    assert {r.page_id: r.text for r in got.collect()} == {name: text for name, (_, text) in TEMPLATES.items()}


def test_any_markup_is_read():
    rng = random.Random(1)
    parts = ["<!", "<![", "]]>", "<!--", "-->", "<p", "<p>", ">", "</", "<?", "&", "&#x1F;", "&#99999999;", "'", '"', "=", "a ", "<script>", "<td>", "\0"]
    for _ in range(5_000):
        page = html_text.Page("".join(rng.choice(parts) for _ in range(rng.randint(1, 12))))
        page.text(np.full(len(page.blocks), 0.5))
