"""Corpus and dictionary loading from raw rows and from text files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from cograph.sources.corpus import corpus_lines, read_corpus
from cograph.sources.dictionary import dictionary_terms, read_dictionary
from cograph.sources.tables import SCHEMAS


def ts(h):
    return dt.datetime(2026, 2, 1, h)


def test_corpus_keeps_earliest_delivery_and_strips_one_cr(spark):
    rows = [
        (1, "c/x/书 一+x.v2.txt", 1, "﻿Ann\r", ts(1)),
        (1, "c/x/书 一+x.v2.txt", 1, "﻿Ann\r", ts(1)),
        (7, "c/x/书 一+x.v2.txt", 1, "later copy", ts(5)),
        (2, "c/x/书 一+x.v2.txt", 2, None, ts(2)),
        (3, "c/y/plain", 1, "two\r\r", ts(3)),
        (9, "c/y/plain", 2, "tie-b", ts(4)),
        (8, "c/y/plain", 2, "tie-a", ts(4)),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["book_lines"])
    got = {(r.file_path, r.line_no): (r.source, r.text) for r in corpus_lines(df).collect()}
    assert got == {
        ("c/x/书 一+x.v2.txt", 1): ("书 一+x", "﻿Ann"),
        ("c/x/书 一+x.v2.txt", 2): ("书 一+x", None),
        ("c/y/plain", 1): ("plain", "two\r"),
        ("c/y/plain", 2): ("plain", "tie-a"),
    }


def test_dictionary_cleaning(spark):
    raw = ["﻿甲乙\r", " Ann\t", "　Bob　", "", "   ", None, "Ann", "K a", "Ann\r\n"]
    df = spark.createDataFrame([(i, "names/main_list.txt", i, t) for i, t in enumerate(raw)], SCHEMAS["name_list"])
    assert sorted(r.term for r in dictionary_terms(df).collect()) == sorted(["甲乙", "Ann", "Bob", "K a"])


def test_text_readers(spark):
    root = tempfile.mkdtemp(prefix="corpus-")
    os.makedirs(os.path.join(root, "shelf"))
    with open(os.path.join(root, "shelf", "书 一+x.v2.txt"), "w", encoding="utf-8") as f:
        f.write("first\r\nsecond\n")
    with open(os.path.join(root, "names.txt"), "w", encoding="utf-8") as f:
        f.write("﻿Ann\r\n\tBob \n\nAnn")
    lines = read_corpus(spark, os.path.join(root, "shelf"))
    got = sorted((r.source, r.line_no, r.text) for r in lines.collect())
    assert got == [("书 一+x", 1, "first"), ("书 一+x", 2, "second")]
    terms = read_dictionary(spark, os.path.join(root, "names.txt"))
    assert sorted(r.term for r in terms.collect()) == ["Ann", "Bob"]


def test_line_numbers_survive_file_splits(spark):
    root = tempfile.mkdtemp(prefix="split-corpus-")
    texts = [f"line {i} " + "x" * (i % 7) for i in range(1, 301)]
    with open(os.path.join(root, "big.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(texts) + "\n")
    with open(os.path.join(root, "small.txt"), "w", encoding="utf-8") as f:
        f.write("only\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        lines = read_corpus(spark, root)
        parts = spark.read.text(root).rdd.getNumPartitions()
        got = sorted((r.source, r.line_no, r.text) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert parts > 2
    assert got == sorted([("big", i + 1, t) for i, t in enumerate(texts)] + [("small", 1, "only")])
