"""Parsers of earlier-run files: valid rows, quarantine and blank lines."""

from __future__ import annotations

import os

from cograph.plans import jobs
from cograph.sources import parsers
from cograph.sources.tables import SCHEMAS, read_table
from cograph.storage import OUTPUT_KEY


def count_rows(spark, lines):
    return spark.createDataFrame(
        [(i, "counts/run-1/part", i, line) for i, line in enumerate(lines)], SCHEMAS["count_lines"]
    )


def test_count_lines(spark):
    lines = [
        "<甲,乙>\t3", "<甲,丙>\t007\r", "", "  \r", "<甲,乙> 3", "<甲,乙>\t3.0", "<甲,乙>\tNaN",
        "甲,乙\t3", "<甲,乙,丙>\t1", "<甲,甲>\t2", "<甲,乙>\t99999999999999999999",
    ]
    parsed = parsers.parse_count_lines(count_rows(spark, lines))
    valid = sorted((r.line_no, r.src, r.dst, r.cnt) for r in parsed.valid.collect())
    assert valid == [(0, "甲", "乙", 3), (1, "甲", "丙", 7)]
    assert sorted(r.line_no for r in parsed.rejects.collect()) == [4, 5, 6, 7, 8, 9, 10]


def test_adjacency_lines(spark):
    lines = [
        "a\t[b,0.2500|c,0.7500]",
        "a\t[b,0.2500|c,0.7500]",
        "e\t[]",
        "f\t[b;0.5000|c,0.5000]",
        "g\t[b,0.5|b,0.5]",
        "h\t[b,1]",
        "h\t[c,1]",
        "",
        "i\t[b,0.1000]\r",
    ]
    df = spark.createDataFrame([(i, "graph/part", l) for i, l in enumerate(lines)], SCHEMAS["graph_lines"])
    parsed = parsers.parse_adjacency_lines(df)
    edges = sorted((r.src, r.dst, r.weight) for r in parsed.valid.collect())
    assert edges == [("a", "b", 0.25), ("a", "c", 0.75), ("i", "b", 0.1)]
    assert sorted(r.line_id for r in parsed.rejects.collect()) == [3, 4, 5, 6]
    assert sorted(r.id for r in parsers.given_vertices(parsed).collect()) == ["a", "b", "c", "e", "i"]


def test_rank_lines(spark):
    lines = ["a\t1.0425#b,0.2500|c,0.7500", "b\t0.5", "c\t1#a,1.0000|", "", "d\t2.5#b,0.5|b,0.5"]
    df = spark.createDataFrame([(i, "rank/part", 7, l) for i, l in enumerate(lines)], SCHEMAS["rank_lines"])
    parsed = parsers.parse_rank_lines(df)
    rows = parsed.valid.collect()
    assert [(r.id, r.score, r.step, [(n.dst, n.weight) for n in r.neighbors]) for r in rows] == [
        ("a", 1.0425, 7, [("b", 0.25), ("c", 0.75)])
    ]
    assert sorted(r.line_id for r in parsed.rejects.collect()) == [1, 2, 4]


def test_label_lines(spark):
    rows = [
        (0, "labels/async-0/data10/p", 10, "a\t#3"),
        (1, "labels/async-0/data10/p", 10, "b\t3"),
        (2, "labels/async-0/data10/p", 10, "c\t"),
        (3, "labels/sync-0/15/p", 15, "a\tb"),
        (4, "labels/sync-0/15/p", 15, "a\tb"),
        (5, "labels/sync-0/15/p", 15, "d\tx"),
        (6, "labels/sync-0/15/p", 15, "d\ty"),
    ]
    parsed = parsers.parse_label_lines(spark.createDataFrame(rows, SCHEMAS["label_lines"]))
    got = sorted((r.file_name, r.id, r.label) for r in parsed.valid.collect())
    assert got == [
        ("labels/async-0/data10/p", "a", "3"),
        ("labels/async-0/data10/p", "b", "3"),
        ("labels/sync-0/15/p", "a", "b"),
    ]
    assert [r.line_id for r in parsed.rejects.collect()] == [2]


def test_hub_lines(spark):
    links = "|".join(f"v{i},0.0001" for i in range(100_000))
    graph = spark.createDataFrame(
        [(0, "graph/part", f"hub\t[{links}]"), (1, "graph/part", f"trailing\t[{links}|]"), (2, "graph/part", f"again\t[{links}|v7,0.5]")],
        SCHEMAS["graph_lines"])
    parsed = parsers.parse_adjacency_lines(graph)
    assert parsed.valid.groupBy("src").count().collect() == [("hub", 100_000)]
    assert sorted(r.line_id for r in parsed.rejects.collect()) == [1, 2]
    ranks = spark.createDataFrame([(0, "rank/part", 7, f"hub\t1.5#{links}"), (1, "rank/part", 7, f"bad\t1.5#{links}|")], SCHEMAS["rank_lines"])
    parsed = parsers.parse_rank_lines(ranks)
    assert [(r.id, len(r.neighbors)) for r in parsed.valid.collect()] == [("hub", 100_000)]
    assert [r.line_id for r in parsed.rejects.collect()] == [1]


def test_a_lone_hash_is_no_label(spark):
    df = spark.createDataFrame([(0, "labels/a", 10, "a\t#"), (1, "labels/a", 10, "b\t##")], SCHEMAS["label_lines"])
    parsed = parsers.parse_label_lines(df)
    assert [(r.id, r.label) for r in parsed.valid.collect()] == [("b", "#")]
    assert [r.line_id for r in parsed.rejects.collect()] == [0]


def test_invalid_lines_are_written_to_quarantine(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    spark.conf.set(OUTPUT_KEY, str(tmp_path))
    invalid = 0
    try:
        for query, table, parse in (
            (jobs.count_lines_valid, "count_lines", parsers.parse_count_lines), (jobs.given_graph_edges, "graph_lines", parsers.parse_adjacency_lines),
            (jobs.checkpoint_state, "rank_lines", parsers.parse_rank_lines), (jobs.label_file_rows, "label_lines", parsers.parse_label_lines),
        ):
            query(spark, tables)
            written = spark.read.parquet(f"{tmp_path}/{table.replace('_', '-')}-*/quarantine")
            expected = parse(read_table(spark, tables, table)).rejects
            assert sorted(r.line_id for r in written.collect()) == sorted(r.line_id for r in expected.collect())
            invalid += expected.count()
    finally:
        spark.conf.unset(OUTPUT_KEY)
    assert invalid > 0


def test_sound_lines_are_not_joined_with_all_ids(spark):
    lines = spark.createDataFrame([(i, "g", f"v{i}\t[v{i + 1},1.0000]") for i in range(50)], "line_id long, file_name string, line string")
    edges = parsers.parse_adjacency_lines(lines).valid
    assert len(edges.collect()) == 50
    assert "Join" not in edges._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_only_ids_with_two_lines_are_rejected(spark):
    texts = ["a\t[b,1.0000]", "a\t[b,1.0000]", "b\t[a,1.0000]", "b\t[c,1.0000]", "c\t[]", "c\tbroken"]
    lines = spark.createDataFrame([(i, "g", x) for i, x in enumerate(texts)], "line_id long, file_name string, line string")
    parsed = parsers.parse_adjacency_lines(lines)
    assert [(r.src, r.dst) for r in parsed.valid.collect()] == [("a", "b")]
    assert {r.id for r in parsed.ids.collect()} == {"a", "c"}
    assert {r.line_id for r in parsed.rejects.collect()} == {2, 3, 5}
