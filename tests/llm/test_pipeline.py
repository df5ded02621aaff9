"""The corpus pipeline on a small made-up corpus, with and without language labels."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


@pytest.mark.parametrize("labelled", [True, False])
def test_every_stage_takes_effect(spark, scratch, labelled):
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("aeioubdfgklmnprst", k=rng.randint(3, 8))) for _ in range(600)]
    words = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = words(14)
    texts = [words(80) for _ in range(40)]
    texts[3] = f"{words(30)} {passage} {words(30)}"
    texts[7] = texts[5] + " end"
    texts[9] = f"A line that many pages share\n{words(60)}"
    texts[12] = f"A line that many pages share\n{words(60)}"
    texts += ["123 456", None, ""]
    docs = [(i, t, "xx" if labelled and t else None, "src", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    items = spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string")
    items.write.parquet(os.path.join(scratch, "benchmark.parquet"))

    found = {r.doc_id: r.text for r in corpus_pipeline.run(spark, scratch).where("sample = 0").collect()}
    assert set(found) == set(range(40)) - {3, 7}
    assert found[9] == texts[9] and found[12] == texts[12].split("\n")[1]
    assert found[5] == texts[5]
