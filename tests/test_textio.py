"""Text formats: literal lines, round trips, delimiter checks and rounding."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from pyspark.sql import functions as F

from cograph.functions.text import fixed4, half_up_units
from cograph.sources import parsers, textio


def text_of(path):
    lines = []
    for f in sorted(glob.glob(os.path.join(path, "**", "part-*"), recursive=True)):
        with open(f, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def scratch():
    return tempfile.mkdtemp(prefix="textio-")


def test_rounding_half_up(spark):
    df = spark.createDataFrame([(1, 32), (1, 160), (1, 4), (3, 3)], "c long, s long")
    got = [r.w for r in df.select(fixed4(half_up_units("c", "s")).alias("w")).collect()]
    assert got == ["0.0313", "0.0063", "0.2500", "1.0000"]


def test_pair_counts_literal_and_sorted(spark):
    counts = spark.createDataFrame([("b", "a", 2), ("a", "b", 2), ("a", "c", 10)], "src string, dst string, cnt long")
    out = scratch() + "/pc"
    textio.write_pair_counts(counts.repartition(3), out)
    assert text_of(out) == ["<a,b>\t2", "<a,c>\t10", "<b,a>\t2"]
    lines = textio.number_lines(textio.read_lines(spark, out), "line_no")
    back = sorted((r.line_no, r.src, r.dst, r.cnt) for r in parsers.parse_count_lines(lines).valid.collect())
    assert back == [(1, "a", "b", 2), (2, "a", "c", 10), (3, "b", "a", 2)]


def test_adjacency_and_rank_state_literal(spark):
    edges = spark.createDataFrame(
        [("a", "c", 0.75), ("a", "b", 0.25), ("b", "a", 1.0)], "src string, dst string, weight double"
    )
    out = scratch()
    textio.write_adjacency(edges, out + "/adj")
    assert text_of(out + "/adj") == ["a\t[b,0.2500|c,0.7500]", "b\t[a,1.0000]"]
    scores = spark.createDataFrame([("a", 1.0425), ("b", 0.1 + 0.2), ("c", 0.15)], "id string, score double")
    textio.write_rank_state(scores, edges, out + "/rs")
    assert text_of(out + "/rs") == ["a\t1.0425#b,0.2500|c,0.7500", "b\t0.30000000000000004#a,1.0000", "c\t0.15"]
    back = parsers.parse_rank_lines(textio.read_lines(spark, out + "/rs").withColumn("step", F.lit(1)))
    assert {r.id: r.score for r in back.valid.collect()} == {"a": 1.0425, "b": 0.1 + 0.2}


def test_labels_and_communities_round_trip(spark):
    hist = spark.createDataFrame(
        [(0, "a", 1), (0, "b", 2), (1, "a", 2), (1, "b", 2)], "round int, id string, label long"
    )
    out = scratch()
    textio.write_labels(hist, out + "/ord", style="ordinal")
    assert sorted(text_of(out + "/ord/round=1")) == ["a\t#2", "b\t#2"]
    back = sorted(tuple(r) for r in textio.read_labels(spark, out + "/ord", style="ordinal").collect())
    assert back == [(0, "a", 1), (0, "b", 2), (1, "a", 2), (1, "b", 2)]
    members = spark.createDataFrame([("x", ["c", "a"], 2), ("b", ["b"], 1)], "label string, members array<string>, size long")
    textio.write_communities(members, out + "/com")
    assert text_of(out + "/com") == ["b\tb", "x\ta|c"]
    got = {r.label: (r.members, r.size) for r in textio.read_communities(spark, out + "/com").collect()}
    assert got == {"b": (["b"], 1), "x": (["a", "c"], 2)}


def test_ranking_overwrites_only_on_request_and_numbers_lines(spark):
    ranked = spark.createDataFrame([("b", 2.0, 1), ("a", 1.0, 2)], "id string, score double, position long")
    out = scratch() + "/rank"
    textio.write_ranking(ranked, out)
    with pytest.raises((PySparkException, Py4JJavaError)):
        textio.write_ranking(ranked, out)
    textio.write_ranking(ranked, out, mode="overwrite")
    assert text_of(out) == ["b\t2.0", "a\t1.0"]
    assert sorted(tuple(r) for r in textio.read_ranking(spark, out).collect()) == [("a", 1.0, 2), ("b", 2.0, 1)]


def test_mentions_per_source(spark):
    rows = spark.createDataFrame(
        [("书 一+x", ["甲", "乙", "甲"]), ("b", ["丙"])], "source string, mentions array<string>"
    )
    out = scratch() + "/m"
    textio.write_mentions(rows, out)
    back = sorted((r.source, tuple(r.mentions)) for r in textio.read_mentions(spark, out).collect())
    assert back == [("b", ("丙",)), ("书 一+x", ("甲", "乙", "甲"))]


@pytest.mark.parametrize(
    "writer",
    [
        lambda s, p: textio.write_pair_counts(
            s.createDataFrame([("a,b", "c", 1)], "src string, dst string, cnt long"), p),
        lambda s, p: textio.write_adjacency(
            s.createDataFrame([("a|b", "c", 1.0)], "src string, dst string, weight double"), p),
        lambda s, p: textio.write_mentions(
            s.createDataFrame([("x", ["a b"])], "source string, mentions array<string>"), p),
        lambda s, p: textio.write_labels(
            s.createDataFrame([(0, "a\tb", "a")], "round int, id string, label string"), p),
    ],
)
def test_writers_refuse_delimiters(spark, writer):
    with pytest.raises((PySparkException, Py4JJavaError)):
        writer(spark, scratch() + "/bad")
