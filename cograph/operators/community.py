"""Community detection by label propagation, synchronous and asynchronous.

Votes of vertex v for label L are the sum of a vote column (``cnt`` for the
corpus graph: exact integers, and dividing by v's own total cannot change
v's winner) over v's own out-edges v->u whose target u holds L. v never votes
for itself, takes the label with the most votes, ties to the smallest label,
and keeps its label when it has no out-edges.

A round is a merge join of the edges with the label table on ``dst``, a two-level
sum by ``(src, label)`` and an arg-max by ``src``. Only the label table moves for
the join, and none of it passes through the driver.

Asynchronous propagation visits vertices in ascending id order and updates
in place. That sweep looks sequential but is the unique fixed point of
"recompute every vertex at once, reading this round's guess for smaller
neighbours and last round's label for larger ones", so each round iterates
that parallel update from ``guess = old`` until nothing changes; the number
of inner steps is at most the longest chain of increasing ids plus one. Only
vertices with a neighbour whose label they read has just changed are computed
again, so the work of a step follows the changes of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.operators.graph import graph_vertices
from cograph.operators.loop_edges import LoopEdges
from cograph.operators.ordering import counted_positions
from cograph.storage import StateRing


def initial_labels(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Every vertex labelled with its own id: ``(id, label)``.

    Vertices are the edge endpoints unless ``vertices (id)`` is given.
    """
    v = graph_vertices(edges) if vertices is None else vertices.select("id")
    return v.select("id", F.col("id").alias("label"))


def label_votes(edges: DataFrame, labels: DataFrame, vote: str = "cnt") -> DataFrame:
    """Votes of each vertex for the labels of its out-neighbours: ``(id, label, votes)``."""
    return _summed(edges.join(labels.select(F.col("id").alias("dst"), "label"), on="dst"), vote)


def _summed(labelled: DataFrame, vote: str) -> DataFrame:
    """Votes from edges that carry the ``label`` of their target: ``(id, label, votes)``."""
    others = labelled.where(F.col("src") != F.col("dst"))
    return others.groupBy(F.col("src").alias("id"), "label").agg(F.sum(vote).alias("votes"))


def _winners(votes: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Arg-max label per vertex, ties to the smallest label: ``(id, label)``.

    With ``labels``, every vertex also enters with its current label at a
    vote below any real vote (votes are never negative), so a vertex without
    out-edges keeps its label, and ``_changed`` tells whether the new label is
    another one; one aggregate replaces two joins.
    """
    votes = votes.select("id", "label", F.negative(F.col("votes")).alias("nv"))
    if labels is not None:
        keep = labels.select("id", "label", F.lit(1).cast(votes.schema["nv"].dataType).alias("nv"))
        votes = votes.unionByName(keep)
    best = F.min(F.struct(F.col("nv"), F.col("label").alias("label")))
    if labels is None:
        return votes.groupBy("id").agg(best["label"].alias("label"))
    current = F.max(F.when(F.col("nv") > 0, F.col("label")))
    return votes.groupBy("id").agg(best["label"].alias("label"), (~best["label"].eqNullSafe(current)).alias("_changed"))


def lpa_step(edges: DataFrame, labels: DataFrame, vote: str = "cnt") -> DataFrame:
    """One synchronous round: ``(id, label)`` for every vertex of ``labels``."""
    return _winners(label_votes(edges, labels, vote), labels).select("id", "label")


def _label_history_sync(edges, labels, rounds, vote, ring, stop_early):
    hist = [ring.put(labels, "round-0")]
    settled = False
    for r in range(1, rounds + 1):
        if settled:
            hist.append(hist[-1])
            continue
        written = ring.put(_winners(_summed(edges.meet(hist[-1]), vote), hist[-1]), f"round-{r}")
        settled = stop_early and written.where("_changed").isEmpty()
        hist.append(written.select("id", "label"))
    return hist


def _prepare(edges: DataFrame, vote: str) -> LoopEdges:
    """Edges kept by ``dst``, the key every round joins the labels on."""
    return LoopEdges(edges.select("src", "dst", vote), "dst")


def lpa_sync(
    edges: DataFrame,
    max_iterations: int = 15,
    vote: str = "cnt",
    vertices: DataFrame | None = None,
) -> DataFrame:
    """Synchronous propagation from own-id labels, at most ``max_iterations`` rounds.

    Stops early at a round that changes nothing (the result is the same).
    Labels may oscillate with period 2, so the parity of the cap matters.
    """
    e = _prepare(edges, vote)
    start = initial_labels(e.rows, vertices)
    ring = StateRing(edges.sparkSession, "lpa-sync", keep=2)
    final = _label_history_sync(e, start, max_iterations, vote, ring, stop_early=True)[-1]
    e.release()
    return final


def label_history(
    edges: DataFrame,
    mode: str = "sync",
    rounds: int | None = None,
    vote: str = "cnt",
    vertices: DataFrame | None = None,
) -> DataFrame:
    """Every round's labels, round 0 included: ``(round, id, label)``.

    ``mode="sync"`` runs 15 rounds of own-id labels; ``mode="async"`` runs 10
    rounds of in-place propagation over ordinal labels. All rounds are
    present even after a fixed point.
    """
    e = _prepare(edges, vote)
    if mode == "sync":
        ring = StateRing(edges.sparkSession, "lpa-history", keep=None)
        hist = _label_history_sync(e, initial_labels(e.rows, vertices), rounds or 15, vote, ring, stop_early=True)
    elif mode == "async":
        hist = _async_rounds(e, rounds or 10, vote, vertices)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    e.release()
    out = None
    for r, df in enumerate(hist):
        tagged = df.select(F.lit(r).cast("int").alias("round"), "id", "label")
        out = tagged if out is None else out.unionByName(tagged)
    return out


def ordinal_labels(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Each vertex labelled with its 1-based position in ascending id order."""
    v = graph_vertices(edges) if vertices is None else vertices.select("id")
    return counted_positions(v, [F.col("id").asc()], "label").select("id", "label")


def _sweep(
    by_dst: LoopEdges, by_src: LoopEdges, before: DataFrame, vote: str, ring: StateRing, first: bool
) -> tuple[DataFrame, int]:
    """One in-place sweep in ascending id order, as a parallel fixed point.

    ``before (id, old, label)`` holds the labels of the last two rounds; the
    result has the same columns one round later. Also returns the number of
    parallel steps taken; one step means the round changed nothing.
    """
    # A label that changed in the last round is new only to smaller vertices: larger ones have read it there.
    moved = None if first else before.where("old != label").select("id")
    reader = F.col("src") < F.col("dst")
    state = before.select("id", F.col("label").alias("old"), "label")
    step = 0
    while True:
        step += 1
        if moved is None:
            seen = by_dst.meet(state)
        else:
            readers = by_dst.meet(moved).where(reader).select(F.col("src").alias("id")).distinct()
            seen = by_src.meet(readers).join(state.withColumnRenamed("id", "dst").hint("merge"), on="dst")
        # A vertex reads this round's label of smaller neighbours, last round's of the rest.
        read = F.when(F.col("dst") < F.col("src"), F.col("label")).otherwise(F.col("old"))
        new = _winners(_summed(seen.select("src", "dst", vote, read.alias("label")), vote))
        written = ring.put(
            state.join(new.withColumnRenamed("label", "_new").hint("merge"), on="id", how="left").select(
                "id", "old", F.coalesce("_new", "label").alias("label"),
                F.coalesce(F.col("_new") != F.col("label"), F.lit(False)).alias("_changed")),
            f"step-{step}")
        state, moved = written.drop("_changed"), written.where("_changed").select("id")
        if moved.isEmpty():
            return state, step
        reader = F.col("src") > F.col("dst")


def _async_rounds(edges: LoopEdges, rounds: int, vote: str, vertices: DataFrame | None = None) -> list[DataFrame]:
    """Labels after every round, round 0 included."""
    spark = edges.rows.sparkSession
    start = ordinal_labels(edges.rows, vertices)
    by_src = LoopEdges(edges.rows, "src")
    hist, state, settled = [start], start.withColumn("old", F.col("label")), False
    for r in range(1, rounds + 1):
        if not settled:
            # Each round's steps get their own folders; the last one is the round's
            # result and stays while later rounds read it.
            state, steps = _sweep(edges, by_src, state, vote, StateRing(spark, f"lpa-async-round-{r}", keep=2), r == 1)
            settled = steps == 1
        hist.append(state.select("id", "label"))
    by_src.release()
    return hist


def lpa_async(
    edges: DataFrame, iterations: int = 10, vote: str = "cnt", vertices: DataFrame | None = None
) -> DataFrame:
    """Asynchronous in-place propagation over ordinal labels: ``(id, label bigint)``.

    The result does not depend on partitioning: each round equals one
    sequential sweep in ascending id order.
    """
    e = _prepare(edges, vote)
    final = _async_rounds(e, iterations, vote, vertices)[-1]
    e.release()
    return final


def label_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Vertices whose label differs: ``(id, old_label, new_label)``."""
    return (
        before.select("id", F.col("label").alias("old_label"))
        .join(after.select("id", F.col("label").alias("new_label")), on="id")
        .where(~F.col("old_label").eqNullSafe(F.col("new_label")))
    )


def round_changes(history: DataFrame) -> DataFrame:
    """Per round r >= 1, vertices whose label differs from round r-1.

    ``(round, id, old_label, new_label)``; a round without rows is a fixed
    point.
    """
    prev = history.select((F.col("round") + 1).alias("round"), "id", F.col("label").alias("old_label"))
    cur = history.select("round", "id", F.col("label").alias("new_label"))
    return prev.join(cur, on=["round", "id"]).where(~F.col("old_label").eqNullSafe(F.col("new_label")))


def community_reach(edges: DataFrame, labels: DataFrame, vote: str = "cnt") -> DataFrame:
    """How each vertex's ties spread over communities.

    Returns ``(id, community, neighbour_communities, outside, participation)``:
    its own label, the number of labels among its neighbours, the votes it
    shares with neighbours of other labels, and ``1 - sum of squared shares`` of
    the labels in its votes. That is 0 exactly when all neighbours have one
    label, and always below 1. Votes are whole numbers and added up exactly, so
    only ``community`` depends on the labels' names.
    """
    votes = label_votes(edges, labels, vote)
    own = labels.select("id", F.col("label").alias("community"))
    strength = edges.where(F.col("src") != F.col("dst")).groupBy(F.col("src").alias("id")).agg(F.sum(vote).alias("_s"))
    v, s = F.col("votes").cast("decimal(18,0)"), F.col("_s").cast("decimal(18,0)")
    return votes.join(own, on="id").join(strength, on="id").groupBy("id", "community", "_s").agg(
        F.count(F.lit(1)).alias("neighbour_communities"),
        F.sum(F.when(F.col("label") != F.col("community"), F.col("votes")).otherwise(0)).cast("long").alias("outside"),
        # Equal to 1 minus the squared shares, without the rounding of a difference.
        F.sum(v * (s - v)).cast("double").alias("_p"),
    ).select("id", "community", "neighbour_communities", "outside",
             (F.col("_p") / F.col("_s").cast("double") / F.col("_s").cast("double")).alias("participation"))


def community_members(labels: DataFrame) -> DataFrame:
    """Vertices grouped by label: ``(label, members sorted, size)``.

    Built for reports and the community file; a huge community makes one
    large array, so algorithms never read this shape.
    """
    return labels.groupBy("label").agg(
        F.array_sort(F.collect_list("id")).alias("members"),
        F.count(F.lit(1)).alias("size"),
    )


def labels_by_community(labels: DataFrame) -> DataFrame:
    """Assignments listed so each community is contiguous: ``(id, label, position)``."""
    return counted_positions(labels.select("id", "label"), [F.col("label").asc(), F.col("id").asc()], "position")
