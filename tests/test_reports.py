"""Reports and checks built from small hand-made tables."""

from __future__ import annotations

import os
import tempfile

from cograph.plans import jobs, reports
from cograph.sources import textio


def write_table(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_delimiter_conflicts_and_label_file_changes(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    write_table(spark, [(1, "names/main_list.txt", 1, "甲乙"), (2, "names/main_list.txt", 2, "A,B"),
                        (3, "names/main_list.txt", 3, "x|y")],
                "entry_id long, list_file string, line_no long, raw_term string", folder, "name_list")
    got = sorted((r.term, r.format) for r in jobs.delimiter_conflicts(spark, folder).collect())
    assert got == [("A,B", "adjacency"), ("A,B", "pair_counts"), ("A,B", "rank_state"),
                   ("x|y", "adjacency"), ("x|y", "communities"), ("x|y", "rank_state")]
    labels = [
        (1, "labels/sync-000/14/part-r-00000", 14, "a\tb"),
        (2, "labels/sync-000/14/part-r-00000", 14, "c\tc"),
        (3, "labels/sync-000/15/part-r-00000", 15, "a\ta"),
        (4, "labels/sync-000/15/part-r-00000", 15, "c\tc"),
        (5, "labels/sync-000/15/part-r-00000", 15, "d\tc"),
        (6, "labels/sync-001/14/part-r-00000", 14, "a\tb"),
    ]
    write_table(spark, labels, "line_id long, file_name string, round int, line string", folder, "label_lines")
    got = sorted(tuple(r) for r in reports.label_file_changes(spark, folder).select(
        "run", "id", "label_14", "label_15").collect())
    assert got == [("labels/sync-000", "a", "b", "a"), ("labels/sync-000", "d", None, "c"),
                   ("labels/sync-001", "a", "b", None)]


def test_readers_of_written_formats(spark):
    out = tempfile.mkdtemp(prefix="formats-")
    counts = spark.createDataFrame([("a", "b", 3), ("b", "a", 3)], "src string, dst string, cnt long")
    textio.write_pair_counts(counts, f"{out}/pc")
    parsed = textio.read_pair_counts(spark, f"{out}/pc")
    assert sorted((r.line_no, r.src, r.dst, r.cnt) for r in parsed.valid.collect()) == [(1, "a", "b", 3), (2, "b", "a", 3)]
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "src string, dst string, weight double")
    textio.write_adjacency(edges, f"{out}/adj")
    assert sorted((r.src, r.dst, r.weight) for r in textio.read_adjacency(spark, f"{out}/adj").valid.collect()) == [
        ("a", "b", 1.0), ("b", "a", 1.0)]
    scores = spark.createDataFrame([("a", 0.5), ("b", 1.5)], "id string, score double")
    textio.write_rank_state(scores, edges, f"{out}/rs")
    state = textio.read_rank_state(spark, f"{out}/rs", step=3).valid
    assert sorted((r.id, r.score, r.step) for r in state.collect()) == [("a", 0.5, 3), ("b", 1.5, 3)]
    labels = spark.createDataFrame([("a", 1), ("b", 1)], "id string, label long")
    nodes, links = textio.viewer_tables(edges, scores, labels)
    textio.write_csv(nodes, f"{out}/nodes")
    back = textio.read_csv(spark, f"{out}/nodes", jobs.NODE_SCHEMA)
    assert sorted(tuple(r) for r in back.collect()) == [("a", "a", 0.5, 1), ("b", "b", 1.5, 1)]
    assert links.count() == 2


def test_modularity_of_two_dyads(spark):
    counts = spark.createDataFrame(
        [("a", "b", 1), ("b", "a", 1), ("c", "d", 1), ("d", "c", 1)], "src string, dst string, cnt long"
    )
    labels = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y"), ("d", "y")], "id string, label string")
    row = reports.partition_modularity(counts, labels).first()
    assert row.communities == 2 and abs(row.modularity - 0.5) < 1e-12
    one = spark.createDataFrame([(v, "z") for v in "abcd"], "id string, label string")
    assert abs(reports.partition_modularity(counts, one).first().modularity) < 1e-12
