"""Every stage of the worked example against its known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cograph.operators import community, rank
from cograph.operators.graph import cooccurrence_counts, normalize_weights, vertex_strength
from cograph.operators.mentions import extract_mentions
from tests import example_graph as ex


@pytest.fixture(scope="module")
def graph(spark):
    lines, terms = ex.frames(spark)
    mentions = extract_mentions(lines, terms)
    return normalize_weights(cooccurrence_counts(mentions)).cache()


@pytest.mark.parametrize("method", ["trie", "regex", "join"])
def test_mentions_in_text_order(spark, method):
    lines, terms = ex.frames(spark)
    got = {
        (r.file_path, r.line_no): r.mentions
        for r in extract_mentions(lines, terms, method=method).collect()
    }
    assert got == {
        ("x/a.v1.txt", 1): ["Bob", "Ann", "Bob"],
        ("x/a.v1.txt", 2): ["Anna", "Bob", "Cy"],
        ("x/a.v1.txt", 4): ["Ann", "Bob"],
        ("x/b.txt", 1): ["Dee", "Eve"],
        ("x/b.txt", 2): ["Zed"],
    }


def test_counts_strength_weights(graph):
    rows = {(r.src, r.dst): (r.cnt, r.weight) for r in graph.collect()}
    expected = {}
    for (a, b), c in ex.COUNTS.items():
        expected[(a, b)] = c
        expected[(b, a)] = c
    assert {k: v[0] for k, v in rows.items()} == expected
    strength = {r.id: r.strength for r in vertex_strength(graph).collect()}
    assert strength == {"Ann": 2, "Anna": 2, "Bob": 4, "Cy": 2, "Dee": 1, "Eve": 1}
    assert rows[("Bob", "Ann")][1] == pytest.approx(0.5)


def test_pagerank_steps(graph):
    one = {r.id: r.score for r in rank.pagerank(graph, iterations=1).collect()}
    fifteen = {r.id: r.score for r in rank.pagerank(graph, iterations=15).collect()}
    assert one == pytest.approx(ex.STEP1)
    assert fifteen == pytest.approx(ex.STEP15, abs=1e-7)
    assert sum(fifteen.values()) == pytest.approx(6.0, abs=1e-6)


def test_sync_rounds(graph):
    hist = community.label_history(graph, mode="sync", rounds=15)
    by_round = {}
    for r in hist.collect():
        by_round.setdefault(r["round"], {})[r.id] = r.label
    assert by_round[1] == ex.SYNC1
    assert by_round[2] == ex.SYNC2
    assert by_round[14] == ex.SYNC14
    assert by_round[15] == ex.SYNC15
    final = {r.id: r.label for r in community.lpa_sync(graph).collect()}
    assert final == ex.SYNC15


def test_async_rounds(graph):
    final = {r.id: r.label for r in community.lpa_async(graph).collect()}
    assert final == ex.ASYNC
    ordinals = {r.id: r.ordinal for r in rank.vertex_ordinals(graph.select(F.col("src").alias("id")).distinct()).collect()}
    assert ordinals == {"Ann": 1, "Anna": 2, "Bob": 3, "Cy": 4, "Dee": 5, "Eve": 6}
