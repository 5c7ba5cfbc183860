"""Book networks, overlapping names, strong ties, bridges and converged scores against short sequential models."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from cograph.operators import community, rank
from cograph.operators.graph import cooccurrence_counts, normalize_weights, standout_ties
from cograph.operators.mentions import extract_mentions, shadowed_mentions
from cograph.plans import networks
from cograph.plans.networks import rank_each_source
from cograph.sources import textio

LINES = "source string, file_path string, line_no long, text string"


def test_each_book_equals_a_run_on_it_alone(spark, tmp_path):
    rng = random.Random(3)
    rows = [(s, f"{s}/{i % 2}.txt", i, rng.sample("abcdefg", rng.randint(1, 3))) for s in ("x", "y", "z z") for i in range(12)]
    rows.append(("none", "none.txt", 1, ["a"]))
    tagged = spark.createDataFrame(rows, "source string, file_path string, line_no long, mentions array<string>")
    ranked = rank_each_source(tagged)
    found = {}
    for r in ranked.collect():
        found.setdefault(r.source, {})[r.id] = r
    assert set(found) == {"x", "y", "z z"}
    for source, rows in found.items():
        alone = normalize_weights(cooccurrence_counts(tagged.where(F.col("source") == source))).cache()
        scores = {r.id: r.score for r in rank.pagerank(alone, iterations=15).collect()}
        assert {k: r.score for k, r in rows.items()} == pytest.approx(scores)
        assert {k: r.label for k, r in rows.items()} == {r.id: r.label for r in community.lpa_sync(alone).collect()}
        order = sorted(rows, key=lambda k: (-round(rows[k].score, 9), k))
        assert [rows[k].position for k in order] == list(range(1, len(order) + 1))
    textio.write_rankings(ranked, str(tmp_path / "out"))
    lines = [r.value for r in spark.read.text(str(tmp_path / "out" / "source=x")).collect()]
    assert [line.split("\t")[0] for line in lines] == sorted(found["x"], key=lambda k: found["x"][k].position)


def all_places(text, terms):
    return [(i, t) for i in range(len(text or "")) for t in terms if text.startswith(t, i)]


@pytest.mark.parametrize("method", ["trie", "join"])
def test_lost_and_matched_are_all_occurrences(spark, method):
    rng = random.Random(5)
    terms = ["a", "ab", "aba", "bab", "bb", "cab", "abcab", "nn"]
    texts = ["".join(rng.choice("abcn") for _ in range(rng.randint(0, 40))) for _ in range(60)] + [None, "", "nnn"]
    lines = spark.createDataFrame([("s", "f", i, t) for i, t in enumerate(texts)], LINES)
    names = spark.createDataFrame([(t,) for t in terms], "term string")
    expected, on_lines = Counter(), Counter()
    for text in texts:
        matches, here, i = [], set(), 0
        while i < len(text or ""):
            best = max((t for t in terms if text.startswith(t, i)), key=len, default=None)
            if best:
                matches.append((i, best))
            i += len(best or "x")
        for i, t in all_places(text, terms):
            if (i, t) not in matches:
                winner = next(m for j, m in matches if j <= i < j + len(m))
                expected[t, winner] += 1
                here.add((t, winner))
        on_lines.update(here)
    rows = shadowed_mentions(lines, names, method=method).collect()
    assert {(r.term, r.winner): (r.lost, r.lines) for r in rows} == {k: (n, on_lines[k]) for k, n in expected.items()}
    matched = Counter(m for r in extract_mentions(lines, names).collect() for m in r.mentions)
    lost = Counter()
    for r in rows:
        lost[r.term] += r.lost
    assert matched + lost == Counter(t for text in texts for _, t in all_places(text, terms))


def test_overlapping_names(spark):
    lines = spark.createDataFrame([("s", "f", 1, "AnnaBob"), ("s", "f", 2, "aaa")], LINES)
    names = spark.createDataFrame([("Ann",), ("Anna",), ("naBob",), ("aa",)], "term string")
    found = sorted(tuple(r) for r in shadowed_mentions(lines, names).collect())
    assert found == [("Ann", "Anna", 1, 1), ("aa", "aa", 1, 1), ("naBob", "Anna", 1, 1)]
    assert shadowed_mentions(lines, names.where("false")).count() == 0


def test_standout_ties_equal_exact_arithmetic(spark):
    pairs = {("hub", f"n{i:04d}"): 1 + 40 * (i % 500 == 0) for i in range(3000)}
    pairs |= {("p", "q"): 95, ("p", "r"): 5, ("s", "t"): 951, ("s", "u"): 49, ("alone", "two"): 7}
    for i in range(12):
        pairs[f"n{i:04d}", f"n{i + 1:04d}"] = i + 1
    both = {**pairs, **{(b, a): n for (a, b), n in pairs.items()}}
    total, near = Counter(), Counter()
    for (a, _), n in both.items():
        total[a] += n
        near[a] += 1

    def out(a, b):
        return near[a] > 1 and (1 - Fraction(both[a, b], total[a])) ** (near[a] - 1) < Fraction(1, 20)

    expected = {(min(p), max(p), n) for p, n in pairs.items() if out(*p) or out(*p[::-1])}
    assert ("p", "q", 95) not in expected and ("s", "t", 951) in expected and 5 < len(expected) < 50
    counts = spark.createDataFrame([(a, b, n) for (a, b), n in both.items()], "src string, dst string, cnt long")
    assert {tuple(r) for r in standout_ties(counts).collect()} == expected


def test_community_reach(spark):
    pairs = [("a", "b", 2), ("a", "c", 1), ("a", "d", 1), ("b", "c", 5), ("e", "f", 3)]
    edges = spark.createDataFrame(pairs + [(b, a, n) for a, b, n in pairs], "src string, dst string, cnt long")
    labels = {"a": 1, "b": 1, "c": 1, "d": 2, "e": 7, "f": 8}
    for rename in (lambda x: x, lambda x: 100 - x):
        named = spark.createDataFrame([(k, rename(v)) for k, v in labels.items()], "id string, label long")
        rows = {r.id: tuple(r)[1:] for r in community.community_reach(edges, named).collect()}
        assert rows == {"a": (rename(1), 2, 1, 0.375), "b": (rename(1), 1, 0, 0.0), "c": (rename(1), 1, 0, 0.0),
                        "d": (rename(2), 1, 1, 0.0), "e": (rename(7), 1, 3, 0.0), "f": (rename(8), 1, 3, 0.0)}


def weighted(spark, rows):
    return spark.createDataFrame(rows, "src string, dst string, weight double")


def test_converged_scores_equal_a_linear_solve(spark):
    rng = random.Random(2)
    names = [f"v{i}" for i in range(20)]
    rows = []
    for i, a in enumerate(names[:18]):
        others = rng.sample([n for n in names if n != a], 4)
        share = [rng.random() for _ in others]
        rows += [(a, b, round(w / sum(share), 4)) for b, w in zip(others, share)]
    rows += [("wide", "v0", 0.9), ("wide", "v1", 0.9)]  # passes on more than it has, but no circle does
    all_names = names + ["wide"]
    m = np.zeros((21, 21))
    for a, b, w in rows:
        m[all_names.index(b), all_names.index(a)] += 0.85 * w
    exact = np.linalg.solve(np.eye(21) - m, np.full(21, 0.15))
    found = {r.id: r.score for r in rank.pagerank_converged(weighted(spark, rows), rel_error=1e-6).collect()}
    assert {k: found[k] for k in found} == pytest.approx({k: exact[all_names.index(k)] for k in found}, rel=1e-6)


def test_scores_without_a_limit_fail(spark):
    rows = [("a", "b", 1.3), ("b", "a", 1.2), ("a", "c", 0.5), ("c", "d", 1.0), ("d", "c", 0.9)]
    with pytest.raises(ValueError, match="without a finite limit"):
        rank.pagerank_converged(weighted(spark, rows))


def test_names_of_all_books_stay_off_the_driver(spark, monkeypatch):
    plans, whole = [], networks.materialize
    monkeypatch.setattr(networks, "materialize", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or whole(df))
    tagged = spark.createDataFrame([("a", ["Ann", "Bob"]), ("b", ["Ann", "Eve"])], "source string, mentions array<string>")
    assert networks.rank_each_source(tagged).count() == 4
    assert plans and not any("BroadcastHashJoin" in p for p in plans)
