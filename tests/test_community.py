"""Label propagation against short sequential models."""

from __future__ import annotations

import collections
import random

import pytest

from cograph.operators import community
from cograph.operators.loop_edges import LoopEdges


def sequential_async(edges, rounds):
    """One in-place sweep per round, vertices in ascending id order."""
    names = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    out = collections.defaultdict(list)
    for a, b, c in edges:
        if a != b:
            out[a].append((b, c))
    lab = {v: i + 1 for i, v in enumerate(names)}
    for _ in range(rounds):
        for v in names:
            votes = collections.Counter()
            for u, c in out[v]:
                votes[lab[u]] += c
            if votes:
                lab[v] = min(votes, key=lambda k: (-votes[k], k))
    return lab


def sequential_sync(edges, rounds):
    names = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    out = collections.defaultdict(list)
    for a, b, c in edges:
        if a != b:
            out[a].append((b, c))
    lab = {v: v for v in names}
    for _ in range(rounds):
        new = {}
        for v in names:
            votes = collections.Counter()
            for u, c in out[v]:
                votes[lab[u]] += c
            new[v] = min(votes, key=lambda k: (-votes[k], k)) if votes else lab[v]
        lab = new
    return lab


def random_edges(seed, n=25, p=0.15):
    rng = random.Random(seed)
    names = [f"n{i:02d}" for i in range(n)]
    rows = []
    for i in range(n):
        for j in range(i + 1, n):
            if rng.random() < p:
                c = rng.randint(1, 4)
                rows += [(names[i], names[j], c), (names[j], names[i], c)]
    return rows


@pytest.mark.parametrize("seed,parts", [(1, 1), (2, 7), (3, 3)])
def test_async_equals_sequential_sweep(spark, seed, parts):
    rows = random_edges(seed)
    df = spark.createDataFrame(rows, "src string, dst string, cnt long").repartition(parts)
    got = {r.id: r.label for r in community.lpa_async(df, iterations=10).collect()}
    assert got == sequential_async(rows, 10)


def test_async_long_path_in_id_order(spark):
    names = [f"p{i:02d}" for i in range(12)]
    rows = []
    for a, b in zip(names, names[1:]):
        rows += [(a, b, 1), (b, a, 1)]
    rows += [(names[0], names[1], 1)]
    rows = [(a, b, 2 if (a, b) == (names[0], names[1]) else c) for a, b, c in rows[:-1]]
    df = spark.createDataFrame(rows, "src string, dst string, cnt long")
    got = {r.id: r.label for r in community.lpa_async(df, iterations=10).collect()}
    assert got == sequential_async(rows, 10)


@pytest.mark.parametrize("seed", [4, 5])
def test_sync_equals_sequential_model(spark, seed):
    rows = random_edges(seed)
    df = spark.createDataFrame(rows, "src string, dst string, cnt long")
    got = {r.id: r.label for r in community.lpa_sync(df, max_iterations=15).collect()}
    assert got == sequential_sync(rows, 15)


def test_vertex_without_out_edges_keeps_label(spark):
    df = spark.createDataFrame([("a", "b", 1)], "src string, dst string, cnt long")
    assert {r.id: r.label for r in community.lpa_sync(df).collect()} == {"a": "b", "b": "b"}


def test_communities_partition_vertices(spark):
    rows = random_edges(6)
    df = spark.createDataFrame(rows, "src string, dst string, cnt long")
    members = community.community_members(community.lpa_sync(df)).collect()
    flat = [m for r in members for m in r.members]
    assert sorted(flat) == sorted({a for a, _, _ in rows})
    assert all(r.size == len(r.members) and r.members == sorted(r.members) for r in members)


def test_labels_by_community_positions(spark):
    labels = spark.createDataFrame(
        [("d", "b"), ("a", "b"), ("c", "a"), ("b", "c"), ("e", "a")], "id string, label string"
    ).repartition(3)
    got = sorted((r.position, r.label, r.id) for r in community.labels_by_community(labels).collect())
    assert got == [(1, "a", "c"), (2, "a", "e"), (3, "b", "a"), (4, "b", "d"), (5, "c", "b")]


@pytest.mark.parametrize("per_part", [1, 3, 1000])
def test_edges_of_hubs_meet_every_vertex_row_once(spark, per_part):
    rows = [("hub", f"n{i}", i) for i in range(10)] + [("n1", "hub", 5), ("n1", "hub", 5), ("n2", "n3", 1)]
    edges = spark.createDataFrame(rows, "src string, dst string, cnt long")
    vertices = spark.createDataFrame([("hub", 1.5), ("n1", 2.5), ("lonely", 3.5)], "id string, score double")
    kept = LoopEdges(edges, "src", edges_per_part=per_part)
    assert (kept.hubs is None) == (per_part == 1000)
    score = {"hub": 1.5, "n1": 2.5}
    got = sorted((r.src, r.dst, r.cnt, r.score) for r in kept.meet(vertices).collect())
    assert got == sorted((*r, score[r[0]]) for r in rows if r[0] in score)
    assert sorted(map(tuple, kept.rows.collect())) == sorted(rows)
    kept.release()


def test_rounds_with_split_hubs(spark, monkeypatch):
    monkeypatch.setattr(LoopEdges.__init__, "__defaults__", (2,))
    rows = random_edges(8)
    df = spark.createDataFrame(rows, "src string, dst string, cnt long")
    for mode, model in (("sync", sequential_sync), ("async", sequential_async)):
        got = collections.defaultdict(dict)
        for r in community.label_history(df, mode, rounds=5).collect():
            got[r.round][r.id] = r.label
        assert got == {k: model(rows, k) for k in range(6)}
