"""Reading raw dump text files into numbered lines, independent of how files are split."""

from __future__ import annotations

import os

import pytest

from helpers import spark_rows
from tally.operators import articles
from tally.sources.dump import read_dump_text
from tally.plans import text_reports


@pytest.fixture(scope="module")
def dump_files(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("dumptext"))
    lines = spark.read.parquet(f"{sf001}/dump_lines.parquet").orderBy("line_no").collect()
    with open(os.path.join(folder, "one.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(r.line for r in lines) + "\n")
    return folder, lines


@pytest.mark.parametrize("split_bytes", [4096, 16 << 20])
def test_line_numbers_survive_splits(spark, dump_files, split_bytes):
    folder, lines = dump_files
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        df = read_dump_text(spark, folder)
        got = [(r.line_no, r.line) for r in df.orderBy("line_no").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(r.line_no, r.line) for r in lines]


def test_articles_from_text_files(spark, dump_files, sf001):
    folder, _ = dump_files
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        from_text = articles.assemble_articles(read_dump_text(spark, folder)).drop("file_name")
        want = text_reports.articles_table(spark, sf001).drop("file_name")
        assert spark_rows(from_text) == spark_rows(want)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
