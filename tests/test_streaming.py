"""Streaming jobs: restarts, late copies and re-sent lines never double count."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cograph.operators import community, rank
from cograph.operators.graph import cooccurrence_counts
from cograph.operators.mentions import extract_mentions
from cograph.sources.corpus import corpus_lines
from cograph.sources.tables import SCHEMAS
from cograph.streaming import corpus_stream, count_merge


def at(day, hour=0):
    return dt.datetime(2026, 2, day, hour)


FIRST = [
    (1, "c/a.txt", 1, "AnnBobCy", at(1)),
    (2, "c/a.txt", 2, "Ann met Bob\r", at(1, 1)),
    (3, "c/b.txt", 1, "Dee and Eve", at(1, 2)),
    (4, "c/b.txt", 2, None, at(1, 3)),
]
# A later delivery: an exact copy, a line re-sent under a new id, and new lines.
SECOND = [
    (2, "c/a.txt", 2, "Ann met Bob\r", at(1, 1)),
    (9, "c/b.txt", 1, "Dee and Eve", at(4)),
    (10, "c/a.txt", 3, "Cy saw Ann", at(5)),
    (11, "c/c.txt", 1, "Bob Bob Eve", at(5, 1)),
]
TERMS = ["Ann", "Bob", "Cy", "Dee", "Eve"]


def deliver(spark, landing, rows, name):
    spark.createDataFrame(rows, SCHEMAS["book_lines"]).write.parquet(f"{landing}/{name}")


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_restart_with_late_copies(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, tags, counts = f"{base}/landing", f"{base}/tags", f"{base}/counts"
    terms = spark.createDataFrame([(t,) for t in TERMS], "term string")
    deliver(spark, landing, FIRST, "d1")
    for _ in range(2):
        rows = corpus_stream.line_stream(spark, f"{landing}/*", files_per_batch=1)
        run(corpus_stream.tag_stream(rows, terms, tags, f"{base}/ck-tags"))
        rows = corpus_stream.line_stream(spark, f"{landing}/*", files_per_batch=1)
        run(corpus_stream.pair_count_stream(rows, terms, counts, f"{base}/ck-counts"))
        if _ == 0:
            deliver(spark, landing, SECOND, "d2")
    everything = spark.createDataFrame(FIRST + SECOND, SCHEMAS["book_lines"])
    batch = extract_mentions(corpus_lines(everything), terms)
    got = sorted((r.file_path, r.line_no, tuple(r.mentions)) for r in spark.read.parquet(tags).collect())
    want = sorted((r.file_path, r.line_no, tuple(r.mentions)) for r in batch.collect())
    assert got == want
    got_counts = {(r.src, r.dst): r.cnt for r in corpus_stream.read_latest(spark, counts, ["src", "dst"]).collect()}
    want_counts = {(r.src, r.dst): r.cnt for r in cooccurrence_counts(batch).collect()}
    assert got_counts == want_counts


def test_count_files_merge_once(spark):
    base = tempfile.mkdtemp(prefix="merge-")
    rows = [
        (1, "counts/r1/part", 1, "<a,b>\t2"),
        (2, "counts/r1/part", 2, "<b,a>\t2"),
        (3, "counts/r2/part", 1, "<a,b>\t5"),
        (4, "counts/r2/part", 2, "<a,b> 5"),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["count_lines"])
    store = f"{base}/store"
    r1 = df.where(F.col("file_name") == "counts/r1/part")
    count_merge.merge_delivery(r1, store)
    count_merge.merge_delivery(df, store)
    count_merge.merge_delivery(r1, store)
    got = {(r.src, r.dst): (r.cnt, r.files) for r in count_merge.merged_counts(spark, store).collect()}
    assert got == {("a", "b"): (7, 2), ("b", "a"): (2, 1)}


def test_count_file_in_parts_delivered_again(spark):
    base = tempfile.mkdtemp(prefix="merge-parts-")
    rows = [(i, "counts/r1/part", i, f"<a{i % 10},b>\t{i}") for i in range(1, 101)]
    df = spark.createDataFrame(rows, SCHEMAS["count_lines"])
    df.repartition(4).write.parquet(f"{base}/landing/first")
    store, checkpoint = f"{base}/store", f"{base}/checkpoint"
    count_merge.merge_delivery(df.where("line_no <= 30"), store)  # a delivery that was cut short
    run(count_merge.count_file_stream(spark, f"{base}/landing/*", store, checkpoint))
    df.repartition(2).write.parquet(f"{base}/landing/again")
    run(count_merge.count_file_stream(spark, f"{base}/landing/*", store, checkpoint))
    got = {r.src: (r.cnt, r.files) for r in count_merge.merged_counts(spark, store).collect()}
    assert got == {f"a{d}": (sum(i for i in range(1, 101) if i % 10 == d), 1) for d in range(10)}


def test_attempts_cut_short_are_not_read(spark):
    log = f"{tempfile.mkdtemp(prefix='log-')}/counts"
    rows = lambda *r: spark.createDataFrame(r, "src string, dst string, cnt long").coalesce(1)
    rows(("a", "b", 1), ("b", "a", 1)).write.parquet(f"{log}/batch=0/attempt=a1")
    rows(("a", "b", 3)).write.parquet(f"{log}/batch=1/attempt=a1")
    rows(("a", "b", 9)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{log}/batch=1/attempt=a2")
    rows(("a", "b", 9)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{log}/batch=2/attempt=a1")
    assert sorted(map(tuple, corpus_stream.read_latest(spark, log, ["src", "dst"]).collect())) == [("a", "b", 3), ("b", "a", 1)]


def refreshed(spark, monkeypatch, start, module, method, **settings):
    """Output folder of a refresh of two separate pairs, in a session that asks for many partitions."""
    base = tempfile.mkdtemp(prefix="refresh-")
    deliver(spark, f"{base}/landing", [(1, "c/a.txt", 1, "Ann met Bob", at(1)), (2, "c/a.txt", 2, "Dee and Eve", at(1))], "d1")
    terms = spark.createDataFrame([(t,) for t in TERMS], "term string")
    adaptive, whole = [], getattr(module, method)

    def noted(edges, **given):
        adaptive.append(edges.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return whole(edges, **given)

    monkeypatch.setattr(module, method, noted)
    key, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(key)
    spark.conf.set(key, 5 * cores)
    try:
        rows = corpus_stream.line_stream(spark, f"{base}/landing/*")
        query = start(rows, terms, f"{base}/counts", f"{base}/out", f"{base}/checkpoint", **settings)
        assert spark.conf.get(key) == str(5 * cores)
        run(query)
    finally:
        spark.conf.set(key, before)
    assert adaptive and set(adaptive) == {"true"}
    assert {o.numShufflePartitions for p in query.recentProgress for o in p.stateOperators} == {2 * cores}
    return f"{base}/out"


def test_ranking_refresh_does_not_pay_for_idle_partitions(spark, monkeypatch):
    out = refreshed(spark, monkeypatch, corpus_stream.ranking_refresh_stream, rank, "pagerank_converged")
    got = {r.id: r.score for r in corpus_stream.latest_ranking(spark, out).collect()}
    assert got == pytest.approx(dict.fromkeys(["Ann", "Bob", "Dee", "Eve"], 1.0), rel=1e-6)


def test_community_refresh_does_not_pay_for_idle_partitions(spark, monkeypatch):
    out = refreshed(spark, monkeypatch, corpus_stream.community_refresh_stream, community, "lpa_sync", rounds=1)
    got = {r.id: r.label for r in corpus_stream.latest_labels(spark, out).collect()}
    assert got == {"Ann": "Bob", "Bob": "Ann", "Dee": "Eve", "Eve": "Dee"}
