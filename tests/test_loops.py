"""Loops over a graph keep its vertices away from the driver."""

import pytest

from cograph.operators import community, rank
from cograph.storage import StateRing

EDGES = [("a", "b", 2, 0.5), ("a", "c", 2, 0.5), ("b", "a", 2, 1.0), ("c", "a", 2, 1.0)]


@pytest.fixture
def plans(monkeypatch):
    """The plan of every state that a loop writes."""
    seen, put = [], StateRing.put

    def recorded(ring, df, tag):
        seen.append(df._jdf.queryExecution().executedPlan().toString())
        return put(ring, df, tag)

    monkeypatch.setattr(StateRing, "put", recorded)
    return seen


def test_ranking_rounds_broadcast_nothing(spark, plans):
    edges = spark.createDataFrame(EDGES, "src string, dst string, cnt long, weight double")
    scores = {r.id: r.score for r in rank.pagerank_converged(edges).collect()}
    assert scores["b"] == pytest.approx(scores["c"]) and scores["a"] > scores["b"]
    assert len(plans) > 2 and not any("Broadcast" in p for p in plans)


@pytest.mark.parametrize("propagate", [community.lpa_sync, community.lpa_async])
def test_label_rounds_broadcast_nothing(spark, plans, propagate):
    edges = spark.createDataFrame(EDGES, "src string, dst string, cnt long, weight double")
    assert propagate(edges, 2).count() == 3
    assert len(plans) > 1 and not any("Broadcast" in p for p in plans)
