"""PageRank variants and global positions on small graphs with known answers."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cograph.operators import rank
from cograph.operators.graph import cooccurrence_counts, normalize_weights
from cograph.operators.ordering import global_positions


def edges_of(spark, triples):
    return spark.createDataFrame(triples, "src string, dst string, weight double")


def random_counts(spark, n, p, seed):
    rng = random.Random(seed)
    names = [f"v{i:02d}" for i in range(n)]
    rows = []
    for i in range(n):
        for j in range(i + 1, n):
            if rng.random() < p:
                c = rng.randint(1, 5)
                rows += [(names[i], names[j], c), (names[j], names[i], c)]
    return spark.createDataFrame(rows, "src string, dst string, cnt long")


def test_single_directed_edge(spark):
    edge = edges_of(spark, [("a", "b", 1.0)])
    one = {r.id: r.score for r in rank.pagerank(edge, iterations=1).collect()}
    assert one == pytest.approx({"a": 0.15, "b": 1.0})
    fifteen = {r.id: r.score for r in rank.pagerank(edge, iterations=15).collect()}
    assert fifteen == pytest.approx({"a": 0.15, "b": 0.2775})


def test_star_order_repeats_at_step_one(spark):
    star = edges_of(spark, [("z", "a", 0.5), ("z", "b", 0.5), ("a", "z", 1.0), ("b", "z", 1.0)])
    got = {r.id: (r.score, r.iterations) for r in rank.pagerank_until_stable(star).collect()}
    assert got == {"a": (1.0, 1), "b": (1.0, 1), "z": (1.0, 1)}


def test_converged_matches_linear_solve(spark):
    g = normalize_weights(random_counts(spark, 30, 0.2, 3)).cache()
    rows = g.collect()
    names = sorted({r.src for r in rows} | {r.dst for r in rows})
    idx = {v: i for i, v in enumerate(names)}
    a = np.eye(len(names))
    for r in rows:
        a[idx[r.dst], idx[r.src]] -= 0.85 * r.weight
    exact = np.linalg.solve(a, np.full(len(names), 0.15))
    got = {r.id: r.score for r in rank.pagerank_converged(g).collect()}
    assert max(abs(got[v] - exact[idx[v]]) / exact[idx[v]] for v in names) < 1e-6


def test_quantized_is_integer_fixed_point(spark):
    counts = random_counts(spark, 12, 0.4, 5)
    got = rank.pagerank_quantized(counts).collect()
    assert all(abs(r.score * 10000 - round(r.score * 10000)) < 1e-6 for r in got)
    assert len({r.iterations for r in got}) == 1


def test_quantized_fixed_steps_equal_a_sequential_model(spark):
    counts = random_counts(spark, 12, 0.4, 6)
    edges = {(r.src, r.dst): r.cnt for r in counts.collect()}
    names = {x for pair in edges for x in pair}
    total = {v: sum(c for (s, _), c in edges.items() if s == v) for v in names}
    weight = {(s, d): (2 * 10000 * c + total[s]) // (2 * total[s]) for (s, d), c in edges.items()}
    score = dict.fromkeys(names, 10000)
    for _ in range(15):
        into = dict.fromkeys(names, 0)
        for (s, d), w in weight.items():
            into[d] += (2 * score[s] * w + 10000) // 20000
        score = {v: 1500 + (170 * into[v] + 100) // 200 for v in names}
    got = {r.id: r.score for r in rank.pagerank_quantized(counts, steps=15).collect()}
    assert got == {v: s / 10000 for v, s in score.items()}


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_global_positions_any_partitioning(spark, parts):
    rng = random.Random(parts)
    rows = [(f"k{rng.randint(0, 50):03d}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, i long").repartition(parts)
    got = global_positions(df, [F.col("k").asc(), F.col("i").asc()], "pos", partitions=parts).collect()
    expected = {(k, i): p + 1 for p, (k, i) in enumerate(sorted(rows))}
    assert {(r.k, r.i): r.pos for r in got} == expected


def test_ranking_positions_and_ties(spark):
    scores = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 2.0)], "id string, score double")
    got = sorted((r.position, r.id) for r in rank.rank_vertices(scores).collect())
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_counts_are_symmetric_and_weights_sum_to_one(spark):
    mentions = spark.createDataFrame(
        [(["a", "b", "a", "c"],), (["b", "c"],), (["d"],), (["a", "b"],)], "mentions array<string>"
    )
    counts = {(r.src, r.dst): r.cnt for r in cooccurrence_counts(mentions).collect()}
    assert counts == {
        ("a", "b"): 2, ("b", "a"): 2, ("a", "c"): 1, ("c", "a"): 1, ("b", "c"): 2, ("c", "b"): 2,
    }
    sums = normalize_weights(cooccurrence_counts(mentions)).groupBy("src").agg(F.sum("weight").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-12 for r in sums.collect())
