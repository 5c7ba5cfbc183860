"""Weighted PageRank over an edge table, in its fixed, stable and converged forms.

One step maps scores r to

    r'(v) = (1 - d) + d * sum over edges u->v of r(u) * weight(u, v)

with damping ``d`` (0.85). The teleport term is not divided by the vertex
count, so scores sum to about N. A vertex with no in-edges gets ``1 - d``; a
vertex with no out-edges passes nothing on.

A step is one merge join of the score table with the edges, which stay where
they are, and a partial-then-final sum by ``dst`` that every vertex enters with
a zero. The vertices bring what a loop compares with the new scores, so telling
whether anything moved takes no further join.
Edges and vertices are written once; each step's scores are written to the
shared checkpoint folder, which cuts lineage, survives executor loss and
keeps size estimates honest.
"""

from __future__ import annotations

import logging
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cograph.functions.text import half_up_units
from cograph.operators.graph import graph_vertices
from cograph.operators.loop_edges import LoopEdges
from cograph.operators.ordering import ROWS_PER_TASK, counted_positions, global_positions
from cograph.storage import StateRing, materialize

log = logging.getLogger(__name__)

DAMPING = 0.85


def initial_scores(edges: DataFrame) -> DataFrame:
    """Every endpoint of the graph with score 1.0: ``(id, score)``."""
    return graph_vertices(edges).select("id", F.lit(1.0).alias("score"))


def pagerank_step(
    edges: DataFrame,
    scores: DataFrame,
    vertices: DataFrame | None = None,
    damping: float = DAMPING,
) -> DataFrame:
    """One step from ``scores (id, score)`` over ``edges (src, dst, weight)``.

    ``vertices (id)`` lists the vertices to score; by default every scored id
    and every edge endpoint. An edge whose source has no score contributes
    nothing.
    """
    if vertices is None:
        vertices = scores.select("id").unionByName(graph_vertices(edges)).distinct()
    scored = edges.select("src", "dst", "weight").join(scores.select(F.col("id").alias("src"), "score"), on="src")
    return _passed_on(scored, vertices, damping)


def _passed_on(scored: DataFrame, vertices: DataFrame, damping: float, before: str | None = None) -> DataFrame:
    """New scores of ``vertices`` from edges ``(dst, weight, score)`` that carry the score of their source.

    A column of ``vertices`` named by ``before`` is kept as ``_before``.
    """
    contrib = scored.select(F.col("dst").alias("id"), (F.col("score") * F.col("weight")).alias("_c"))
    # Every vertex enters the sum with a zero, so vertices without in-edges
    # get the teleport term; one aggregate replaces a join with the vertices.
    kept = [F.col(before).alias("_before")] if before else []
    zeros = vertices.select("id", F.lit(0.0).alias("_c"), *kept)
    return (
        contrib.unionByName(zeros, allowMissingColumns=True)
        .groupBy("id")
        .agg((F.lit(teleport(damping)) + F.lit(damping) * F.sum("_c")).alias("score"), *[F.max("_before").alias("_before") for _ in kept])
    )


def teleport(damping: float) -> float:
    """``1 - damping`` rounded to the decimal digits of ``damping`` (0.15 for 0.85)."""
    return float(Decimal(1) - Decimal(str(damping)))


def _prepare(edges: DataFrame, vertices: DataFrame | None = None) -> tuple[LoopEdges, DataFrame]:
    """Edges kept by ``src`` (the join key of every step) and the vertex table."""
    e = LoopEdges(edges.select("src", "dst", "weight"), "src")
    v = materialize(vertices.select("id") if vertices is not None else graph_vertices(e.rows))
    return e, v


def pagerank(
    edges: DataFrame,
    iterations: int = 15,
    damping: float = DAMPING,
    initial: DataFrame | None = None,
    vertices: DataFrame | None = None,
    on_step=None,
) -> DataFrame:
    """Scores after a fixed number of double-precision steps: ``(id, score)``.

    ``initial`` defaults to 1.0 for every vertex. ``on_step(k, scores)`` is
    called after each written step (for checkpoint files of a job).
    """
    spark = edges.sparkSession
    e, v = _prepare(edges, vertices)
    ring = StateRing(spark, "pagerank", keep=2)
    scores = v.select("id", F.lit(1.0).alias("score")) if initial is None else initial.select("id", "score")
    scores = ring.put(scores, "step-0")
    for k in range(1, iterations + 1):
        scores = ring.put(_passed_on(e.meet(scores), v, damping), f"step-{k}")
        if on_step is not None:
            on_step(k, scores)
    e.release()
    return scores


def order_key(score: str | Column = "score", decimals: int = 9) -> Column:
    """Score rounded half-up to ``decimals``: the key that orders a ranking."""
    s = F.col(score) if isinstance(score, str) else score
    return F.round(s, decimals)


def score_positions(
    scores: DataFrame, key: Column | None = None, name: str = "pos", rows: int | None = None
) -> DataFrame:
    """Position of every vertex in ascending ``(key, id)`` order: ``(id, score, pos)``."""
    k = order_key() if key is None else key
    ordered = [F.col("_k").asc(), F.col("id").asc()]
    return global_positions(scores.withColumn("_k", k), ordered, name, rows=rows).drop("_k")


def rank_order_changes(before: DataFrame, after: DataFrame, key=None) -> DataFrame:
    """Vertices whose position moves between two score tables: ``(id, old_pos, new_pos)``.

    Orders are ascending by score rounded half-up to nine decimals, then id;
    positions start at 1. ``key`` maps a score column name to the sort key.
    """
    kf = key or (lambda c: order_key(c))
    old = score_positions(before, kf("score"), "old_pos").select("id", "old_pos")
    new = score_positions(after, kf("score"), "new_pos").select("id", "new_pos")
    return old.join(new, on="id").where(F.col("old_pos") != F.col("new_pos"))


def _iterate_until_stable(e, v, scores, step_fn, key_fn, max_iterations, ring, on_step=None):
    """Run ``step_fn`` until the order repeats; returns ``(scores of step k-1, k)``.

    ``step_fn`` gets ``(id, score, pos)`` of every vertex and keeps ``pos`` as ``_before``.

    When the vertex table fits one task (``ROWS_PER_TASK``), each step's
    scores are written already sorted and numbered, so a step costs one
    write and one comparison; larger tables get distributed positions.
    """
    n = v.count()
    single = n <= ROWS_PER_TASK

    def numbered(df: DataFrame) -> DataFrame:
        if single:
            return df.repartition(1).sortWithinPartitions(
                key_fn("score").asc(), F.col("id").asc()
            ).withColumn("pos", (F.monotonically_increasing_id() + 1).cast("long"))
        return score_positions(df, key_fn("score"), "pos", rows=n)

    def put(df: DataFrame, tag: str) -> DataFrame:
        return ring.put(numbered(df), tag) if single else numbered(ring.put(df, tag))

    prev = put(scores, "step-0")
    for k in range(1, max_iterations + 1):
        cur = put(step_fn(prev), f"step-{k}")
        if on_step is not None:
            on_step(k, cur.select("id", "score"))
        if cur.where(F.col("pos") != F.col("_before")).isEmpty():
            return prev.select("id", "score"), k
        prev = cur
    log.warning("ranking order still changing after %d steps; returning the last scores", max_iterations)
    return prev.select("id", "score"), max_iterations


def pagerank_until_stable(
    edges: DataFrame,
    max_iterations: int = 100,
    damping: float = DAMPING,
    vertices: DataFrame | None = None,
    on_step=None,
) -> DataFrame:
    """Step until the ranking order repeats: ``(id, score, iterations)``.

    Step k is the first step whose order (score rounded half-up to nine
    decimals ascending, then id) equals that of step k-1; the scores of step
    k-1 are returned with ``iterations = k``. Without a repeat up to the cap,
    the last step is returned with ``iterations`` equal to the cap.
    """
    spark = edges.sparkSession
    e, v = _prepare(edges, vertices)
    ring = StateRing(spark, "pagerank-stable", keep=3)
    start = v.select("id", F.lit(1.0).alias("score"))
    scores, k = _iterate_until_stable(
        e, v, start, lambda s: _passed_on(e.meet(s.select("id", "score")), s, damping, "pos"), order_key, max_iterations, ring, on_step
    )
    e.release()
    return scores.select("id", "score", F.lit(k).cast("int").alias("iterations"))


def pagerank_quantized(
    edges: DataFrame,
    max_iterations: int = 100,
    vertices: DataFrame | None = None,
    steps: int | None = None,
) -> DataFrame:
    """PageRank in four-decimal fixed point, until the order repeats or for a number of ``steps``.

    ``edges`` carry ``(src, dst, cnt)``; weights are the count shares rounded
    half-up to 0.0001 and held as integers, scores too (10000 at step 0).
    Each contribution is ``round_half_up(s * w / 10000)`` and each new score
    ``1500 + round_half_up(0.85 * S)``, all in exact integer arithmetic, so
    the result does not depend on summation order. Returns ``(id, score,
    iterations)`` with ``score = s / 10000``.
    """
    spark = edges.sparkSession
    total = F.sum("cnt").over(Window.partitionBy("src"))
    w = edges.select("src", "dst", "cnt").withColumn("_t", total).select(
        "src", "dst", half_up_units("cnt", "_t").alias("w")
    )
    e = LoopEdges(w, "src")
    v = materialize(vertices.select("id") if vertices is not None else graph_vertices(e.rows))

    def step(s: DataFrame) -> DataFrame:
        c = F.floor((F.lit(2) * F.col("s") * F.col("w") + F.lit(10000)) / F.lit(20000)).cast("long")
        contrib = e.meet(s.select("id", F.col("score").alias("s"))).select(
            F.col("dst").alias("id"), c.alias("_c")
        )
        # Zeros for every vertex, so vertices without in-edges get the teleport term.
        kept = [F.col("pos").alias("_before")] if "pos" in s.columns else []
        zeros = s.select("id", F.lit(0).cast("long").alias("_c"), *kept)
        S = F.sum("_c")
        return contrib.unionByName(zeros, allowMissingColumns=True).groupBy("id").agg(
            (F.lit(1500) + F.floor((F.lit(170) * S + F.lit(100)) / F.lit(200))).cast("long").alias("score"),
            *[F.max("_before").alias("_before") for _ in kept],
        )

    ring = StateRing(spark, "pagerank-fixed-point", keep=3)
    start = v.select("id", F.lit(10000).cast("long").alias("score"))
    if steps is None:
        scores, k = _iterate_until_stable(e, v, start, step, lambda c: F.col(c), max_iterations, ring)
    else:
        scores, k = ring.put(start, "step-0"), steps
        for i in range(1, steps + 1):
            scores = ring.put(step(scores), f"step-{i}")
    e.release()
    return scores.select(
        "id", (F.col("score") / F.lit(10000.0)).alias("score"), F.lit(k).cast("int").alias("iterations")
    )


def pagerank_converged(
    edges: DataFrame,
    rel_error: float = 1e-6,
    damping: float = DAMPING,
    max_iterations: int = 1000,
    vertices: DataFrame | None = None,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Scores of the fixed point of the step equation, each within ``rel_error`` of its exact value.

    Let T be the step and x positive scores with ``|T(x) - x| <= e * (1 - d)`` at
    every vertex, e < 1. Scores pass on without loss of sign, so each error of x
    is at most e times what the teleport terms add up to there, which is the
    exact score: x and T(x) are within a relative error e on every vertex,
    however large the graph. Such an x also proves that the limit exists, even
    if a vertex's weights sum to more than 1. Iteration stops at half of
    ``rel_error``, which leaves room for rounding.

    Every fourth step an extrapolation ``r_k + rho / (1 - rho) * (r_k -
    r_(k-1))`` is tried, with ``rho`` the ratio of the last two changes (the
    decay rate of the slowest error mode, which it removes); it is kept only if
    it changes less in its own step. ``initial (id, score)`` warm-starts the
    iteration (vertices it lacks start at 1.0).

    Fails without a result if scores grow without limit or the error isn't
    reached within ``max_iterations`` steps.
    """
    spark = edges.sparkSession
    e, v = _prepare(edges, vertices)
    target = teleport(damping) * rel_error * 0.5
    # Where no vertex passes on more than it has, a limit always exists.
    largest = e.rows.groupBy("src").agg(F.sum("weight").alias("s")).agg(F.max("s")).first()[0] or 0.0
    may_grow = damping * float(largest) >= 1.0
    ring = StateRing(spark, "pagerank-converged", keep=6)

    def step(s):
        return _passed_on(e.meet(s.select("id", "score")), s, damping, "score")

    def change(stepped: DataFrame) -> float:
        return float(stepped.agg(F.max(F.abs(F.col("score") - F.col("_before")))).first()[0] or 0.0)

    start = v.select("id", F.lit(1.0).alias("score"))
    if initial is not None:
        # A warm start from earlier scores; the error bound holds from any positive start.
        start = v.join(initial.select("id", F.col("score").alias("_s")), on="id", how="left").select(
            "id", F.greatest(F.coalesce("_s", F.lit(1.0)), F.lit(teleport(damping))).alias("score")
        )

    def extrapolate(stepped: DataFrame, c: float) -> DataFrame:
        moved = F.col("score") + F.lit(c) * (F.col("score") - F.col("_before"))
        return stepped.select("id", F.greatest(moved, F.lit(teleport(damping))).alias("score"))

    def solve() -> DataFrame:
        prev = ring.put(start, "step-0")
        changes: list[float] = []
        for k in range(1, max_iterations + 1):
            cur = ring.put(step(prev), f"step-{k}")
            changes.append(change(cur))
            if changes[-1] <= target:
                return cur
            if may_grow and k % 16 == 0 and _grows_without_limit(e.rows, cur, damping):
                raise ValueError("the weights of some vertices give scores without a finite limit")
            if len(changes) >= 3 and k % 4 == 0:
                # Rate of the slowest error mode, from successive changes.
                rho = changes[-1] / changes[-2] if changes[-2] > 0 else 0.0
                if 0.0 < rho < 1.0:
                    guess = ring.put(extrapolate(cur, rho / (1.0 - rho)), f"guess-{k}")
                    after = ring.put(step(guess), f"guess-step-{k}")
                    of_guess = change(after)
                    if of_guess < changes[-1]:
                        if of_guess <= target:
                            return after
                        cur, changes = after, [of_guess]
            prev = cur
        raise RuntimeError(f"no scores within the stated error after {max_iterations} steps")

    try:
        return solve().select("id", "score")
    finally:
        e.release()


def _grows_without_limit(edges: DataFrame, scores: DataFrame, damping: float) -> bool:
    """Whether the weights prove that scores have no limit.

    If some positive amounts, passed on by one step, come back at least as large
    to every vertex that has them, scores grow forever. The amounts are sought
    from the scores: averaging a few steps evens out swings, then vertices that
    get back less are left out.
    """
    def passed_on(amounts: DataFrame) -> DataFrame:
        got = edges.join(amounts.withColumnRenamed("id", "src"), on="src")
        return got.groupBy(F.col("dst").alias("id")).agg((F.lit(damping) * F.sum(F.col("amount") * F.col("weight"))).alias("back"))

    amounts = scores.select("id", F.col("score").alias("amount"))
    for _ in range(8):
        both = amounts.unionByName(passed_on(amounts).withColumnRenamed("back", "amount"))
        amounts = materialize(both.groupBy("id").agg((F.sum("amount") / 2).alias("amount")))
    size = amounts.count()
    for _ in range(8):
        amounts = materialize(amounts.join(passed_on(amounts), on="id").where("back >= amount").select("id", "amount"))
        left = amounts.count()
        if left in (0, size):
            return left > 0
        size = left
    return False


def rank_vertices(scores: DataFrame) -> DataFrame:
    """Highest score first, exact ties by id: ``(id, score, position)``."""
    return counted_positions(scores, [F.col("score").desc(), F.col("id").asc()], "position").select(
        "id", "score", "position"
    )


def vertex_ordinals(vertices: DataFrame) -> DataFrame:
    """Dense ordinals from 1 in ascending id order: ``(id, ordinal)``."""
    return counted_positions(vertices.select("id"), [F.col("id").asc()], "ordinal").select("id", "ordinal")
