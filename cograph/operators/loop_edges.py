"""Edges kept ready for loops that join them with a vertex table in every round.

The edges are dealt over partitions once, on the key of the join, and stay
there; each round moves only the vertex table. A hub, whose edges would fill
one partition however many there are, is cut into parts: its edges are dealt by
key and part, and its row of the vertex table goes to every part. Sums over a
hub are then partial sums of its parts, which the next aggregate adds up.

The vertex table is never broadcast: that would send all of it through the
driver in every round. The edges stay sorted on the key, so a merge join only
has to move and sort the vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.storage import co_partitioned, materialize

# Edges of one vertex that stay together.
EDGES_PER_PART = 1_000_000


class LoopEdges:
    """``edges`` persisted by ``key``, one of ``src`` and ``dst``; call :meth:`release` when done."""

    def __init__(self, edges: DataFrame, key: str, edges_per_part: int = EDGES_PER_PART):
        self.key = key
        self.columns = edges.columns
        other = "dst" if key == "src" else "src"
        edges = materialize(edges)
        parts = F.ceil(F.count(F.lit(1)) / F.lit(edges_per_part)).cast("int")
        hubs = materialize(edges.groupBy(key).agg(parts.alias("_parts")).where("_parts > 1"))
        self.hubs = None if hubs.isEmpty() else hubs
        if self.hubs is None:
            self._kept, self._n = co_partitioned(edges, key)
        else:
            part = F.coalesce(F.pmod(F.xxhash64(other), F.col("_parts")), F.lit(0)).cast("int")
            dealt = edges.join(hubs, on=key, how="left").select(*self.columns, part.alias("_part"))
            self._kept, self._n = co_partitioned(materialize(dealt), key, "_part")

    @property
    def rows(self) -> DataFrame:
        return self._kept.select(*self.columns)

    def meet(self, vertices: DataFrame) -> DataFrame:
        """The edges whose ``key`` is an ``id`` of ``vertices``, with the other columns of its row."""
        found = vertices.withColumnRenamed("id", self.key)
        if self.hubs is None:
            return self._kept.join(found.repartition(self._n, self.key).hint("merge"), on=self.key)
        last = F.coalesce(F.col("_parts"), F.lit(1)) - 1
        everywhere = found.join(self.hubs, on=self.key, how="left").withColumn(
            "_part", F.explode(F.sequence(F.lit(0), last))).drop("_parts")
        dealt = everywhere.repartition(self._n, self.key, "_part").hint("merge")
        return self._kept.join(dealt, on=[self.key, "_part"]).drop("_part")

    def release(self) -> None:
        self._kept.unpersist()
