"""Resuming PageRank from written rank state gives the same scores."""

from __future__ import annotations

import tempfile

import pytest

from cograph.operators import rank
from cograph.plans import jobs
from cograph.sources import textio


def test_resume_with_vertices_that_pass_nothing_on(spark, tmp_path):
    rows = [("a", "b", 0.123456), ("a", "c", 0.876544), ("b", "a", 1 / 3), ("b", "sink", 2 / 3), ("c", "a", 1.0)]
    edges = spark.createDataFrame(rows, "src string, dst string, weight double")
    vertices = spark.createDataFrame([(v,) for v in ("a", "b", "c", "sink", "alone")], "id string")
    steps = {}
    rank.pagerank(edges, iterations=6, vertices=vertices, on_step=lambda k, s: steps.update({k: s.toPandas()}))
    direct = dict(zip(steps[6].id, steps[6].score))
    textio.write_rank_state(spark.createDataFrame(steps[2]), edges, str(tmp_path / "state" / "step-002"))
    state = textio.read_rank_state(spark, str(tmp_path / "state" / "step-002"), step=2)
    assert state.rejects.count() == 0
    jobs.resume_pagerank(state.valid, 2, 6, str(tmp_path)).collect()
    for k in range(2, 7):
        again = textio.read_rank_state(spark, str(tmp_path / "state" / f"step-{k:03d}"), step=k).valid
        assert {r.id: r.score for r in jobs.resume_pagerank(again, k, 6, str(tmp_path / f"again-{k}")).collect()} == direct


def test_resume_from_any_written_checkpoint(spark):
    edges = spark.createDataFrame(
        [("a", "b", 0.5), ("a", "c", 0.5), ("b", "a", 1.0), ("c", "a", 0.25), ("c", "b", 0.75)],
        "src string, dst string, weight double",
    )
    out = tempfile.mkdtemp(prefix="resume-")
    step7 = rank.pagerank(edges, iterations=7)
    textio.write_rank_state(step7, edges, f"{out}/start")
    state = textio.read_rank_state(spark, f"{out}/start", step=7).valid
    first = {r.id: r.score for r in jobs.resume_pagerank(state, 7, 15, f"{out}/run1").collect()}
    again = textio.read_rank_state(spark, f"{out}/run1/state/step-010", step=10).valid
    second = {r.id: r.score for r in jobs.resume_pagerank(again, 10, 15, f"{out}/run2").collect()}
    direct = {r.id: r.score for r in rank.pagerank(edges, iterations=15).collect()}
    assert first == pytest.approx(direct, rel=1e-12)
    assert second == pytest.approx(first, rel=1e-12)
