"""From mentions to a weighted directed graph, and between graph shapes.

The edge table ``(src, dst, cnt, weight)`` is the working form of a graph;
nested adjacency lists exist only for the text formats. Counting is a
two-level hash aggregate (partial sums before the shuffle), so a hot pair
(the protagonist with everyone) costs one row per task, not one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cograph.functions.text import half_up_units
from cograph.operators.mentions import mention_pairs


def cooccurrence_counts(mentions: DataFrame) -> DataFrame:
    """Number of distinct units (lines) holding both names: ``(src, dst, cnt)``.

    ``mentions`` has one row per unit; repeats inside a unit count once. The
    result is symmetric and has no self-pairs.
    """
    pairs = mention_pairs(mentions, keep=())
    return _both_directions(pairs.where("src < dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("cnt")))


def grouped_cooccurrence_counts(mentions: DataFrame, group: str) -> DataFrame:
    """Counts of every group (a column of ``mentions``) apart, as one graph: ``(src, dst, cnt)``.

    Vertices are pairs ``(group, name)``, so no edge leaves its group and all
    groups are ranked or clustered by one run of any operator.
    """
    pairs = mention_pairs(mentions, keep=(group,)).where("src < dst").groupBy(group, "src", "dst").agg(F.count(F.lit(1)).alias("cnt"))
    return _both_directions(pairs.select(
        *[F.struct(F.col(group).alias("group"), F.col(end).alias("name")).alias(end) for end in ("src", "dst")], "cnt"))


def _both_directions(counts: DataFrame) -> DataFrame:
    """Mirror counts of ``src < dst``: only one direction of a symmetric count needs a shuffle."""
    ends = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return counts.select(F.explode(ends).alias("_p"), "cnt").select("_p.src", "_p.dst", "cnt")


def basket_counts(items: DataFrame, unit: str, entity: str) -> DataFrame:
    """Pair counts of an item table: entities sharing a unit (an order, a basket).

    Rows with a null unit or entity are ignored; an entity counts once per
    unit. Pairs come from a self-join of the distinct ``(unit, entity)`` rows
    on the unit, so no unit is ever gathered into one array; a very large
    unit is a skewed join partition that adaptive execution splits across
    tasks.
    """
    items = (
        items.select(F.col(unit).alias("_u"), F.col(entity).alias("_e"))
        .where(F.col("_u").isNotNull() & F.col("_e").isNotNull())
        .distinct()
    )
    left = items.select("_u", F.col("_e").alias("src"))
    right = items.select("_u", F.col("_e").alias("dst"))
    pairs = left.join(right, on="_u").where("src < dst")
    return _both_directions(pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("cnt")))


def merge_pair_counts(*counts: DataFrame) -> DataFrame:
    """Sum counts of the same ordered pair over several count tables."""
    merged = counts[0].select("src", "dst", "cnt")
    for c in counts[1:]:
        merged = merged.unionByName(c.select("src", "dst", "cnt"))
    return merged.groupBy("src", "dst").agg(F.sum("cnt").cast("long").alias("cnt"))


def vertex_strength(counts: DataFrame) -> DataFrame:
    """Total count of each source name: ``(id, strength)``."""
    return counts.groupBy(F.col("src").alias("id")).agg(F.sum("cnt").cast("long").alias("strength"))


def normalize_weights(counts: DataFrame, scale: int | None = None) -> DataFrame:
    """Weight each edge by its share of the source's total: ``(src, dst, cnt, weight)``.

    ``scale=None`` keeps full double precision; ``scale=4`` rounds the share
    half-up to four decimals in exact integer arithmetic, as the written
    graph files carry it. The total is a window sum over the source's
    aggregated pairs, so the counts are computed once; a source's group
    holds at most one row per other vertex.
    """
    total = F.sum("cnt").over(Window.partitionBy("src"))
    joined = counts.select("src", "dst", "cnt").withColumn("strength", total)
    if scale is None:
        weight = F.col("cnt") / F.col("strength")
    elif scale == 4:
        weight = half_up_units("cnt", "strength") / F.lit(10000.0)
    else:
        units = 10 ** scale
        weight = half_up_units("cnt", "strength", units) / F.lit(float(units))
    return joined.select("src", "dst", "cnt", weight.cast("double").alias("weight"))


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Every endpoint of some edge: ``(id)``."""
    return (
        edges.select(F.col("src").alias("id"))
        .unionByName(edges.select(F.col("dst").alias("id")))
        .distinct()
    )


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Nest each vertex's out-edges: ``(id, neighbors array<struct<dst, weight>>)``.

    Neighbours are sorted by ``dst``. One list holds all out-edges of a vertex,
    so this shape is for writing files, never for the algorithms.
    """
    return edges.groupBy(F.col("src").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("dst", "weight"))).alias("neighbors")
    )


def adjacency_edges(adjacency: DataFrame) -> DataFrame:
    """Unnest adjacency lists into ``(src, dst, weight)`` rows."""
    return adjacency.select(F.col("id").alias("src"), F.inline("neighbors")).select("src", "dst", "weight")


def corpus_graph(mentions: DataFrame) -> DataFrame:
    """Mentions to the normalised edge table in one plan."""
    return normalize_weights(cooccurrence_counts(mentions))


def standout_ties(counts: DataFrame, level: float = 0.05) -> DataFrame:
    """Pairs that stand out for at least one of their names: ``(src, dst, cnt)`` with ``src < dst``.

    ``counts`` is symmetric. A pair stands out for a name with k > 1 neighbours
    and total count s if ``(1 - cnt / s) ** (k - 1)`` is below ``level``: the
    chance of so large a share if s were split among the neighbours at random.
    Values within a relative 1e-9 of ``level`` are not below it. The power is
    taken through ``log1p``, which stays exact for the tiny shares of a hub.
    """
    ends = counts.groupBy("src").agg(F.count(F.lit(1)).alias("k"), F.sum("cnt").alias("s"))
    pairs = counts.where("src < dst")
    for end in ("src", "dst"):
        pairs = pairs.join(ends.select(F.col("src").alias(end), F.col("k").alias(f"k_{end}"), F.col("s").alias(f"s_{end}")), on=end)

    def stands_out(end: str):
        chance = F.exp((F.col(f"k_{end}") - 1) * F.log1p(-F.col("cnt") / F.col(f"s_{end}")))
        return (F.col(f"k_{end}") > 1) & (chance < level * (1 - 1e-9))

    return pairs.where(stands_out("src") | stands_out("dst")).select("src", "dst", "cnt")
