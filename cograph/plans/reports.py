"""Reports over the corpus graph and its rankings and communities.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. Reports
are aggregates and joins over the tagged lines, the graph and the label
tables; top-k reports use a distributed position, never a one-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cograph.operators import community, rank
from cograph.operators.graph import cooccurrence_counts
from cograph.operators.mentions import name_occurrences
from cograph.plans import corpus_queries as cq
from cograph.sources import parsers
from cograph.sources.tables import read_table
from cograph.storage import materialize


def dictionary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dictionary term: lines and mentions in the corpus, and whether it is a vertex."""
    mentions = materialize(cq.tag_lines(spark, tables_dir))
    per_name = (
        name_occurrences(mentions)
        .groupBy(F.col("name").alias("term"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("k").alias("mentions"))
    )
    vertices = cooccurrence_counts(mentions).select(F.col("src").alias("term")).distinct().withColumn(
        "is_vertex", F.lit(True)
    )
    terms = cq.load_dictionary(spark, tables_dir)
    return (
        terms.join(per_name, on="term", how="left")
        .join(vertices, on="term", how="left")
        .select(
            "term",
            F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
            F.coalesce("mentions", F.lit(0)).cast("long").alias("mentions"),
            F.coalesce("is_vertex", F.lit(False)).alias("is_vertex"),
        )
    )


def mention_totals_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and name: distinct lines mentioning it and occurrences."""
    mentions = cq.tag_lines(spark, tables_dir)
    return (
        name_occurrences(mentions, keep=("source",))
        .groupBy("source", "name")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("k").cast("long").alias("mentions"))
    )


def community_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asynchronous community: size, most central member, its score, score total."""
    graph = cq.corpus_graph(spark, tables_dir)
    scores = materialize(rank.pagerank_until_stable(graph))
    labels = community.lpa_async(graph)
    joined = labels.join(scores, on="id")
    top = F.min(F.struct(F.negative("score").alias("ns"), F.col("id").alias("id")))
    return joined.groupBy("label").agg(
        F.count(F.lit(1)).alias("size"),
        top["id"].alias("top_member"),
        F.max("score").alias("top_score"),
        F.sum("score").alias("score_sum"),
    )


def sync_async_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices per pair of synchronous and asynchronous labels."""
    graph = cq.corpus_graph(spark, tables_dir)
    sync = community.lpa_sync(graph).withColumnRenamed("label", "sync_label")
    asy = community.lpa_async(graph).withColumnRenamed("label", "async_label")
    return sync.join(asy, on="id").groupBy("sync_label", "async_label").agg(F.count(F.lit(1)).alias("vertices"))


def oscillating_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices whose synchronous labels of rounds 14 and 15 differ."""
    hist = materialize(cq.sync_history(spark, tables_dir))
    r14 = hist.where(F.col("round") == 14).select("id", F.col("label").alias("label_14"))
    r15 = hist.where(F.col("round") == 15).select("id", F.col("label").alias("label_15"))
    return r14.join(r15, on="id").where(F.col("label_14") != F.col("label_15"))


def label_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored synchronous run, vertices whose labels of rounds 14 and 15 differ.

    A run is the file path up to the folder naming the round; an id present
    in only one of the two rounds has null on the other side.
    """
    rows = parsers.parse_label_lines(read_table(spark, tables_dir, "label_lines")).valid
    rows = rows.withColumn("run", F.regexp_extract("file_name", r"^(.*)/(?:14|15)/[^/]*$", 1))
    r14 = rows.where((F.col("round") == 14) & (F.col("run") != "")).select(
        "run", "id", F.col("label").alias("label_14")
    )
    r15 = rows.where((F.col("round") == 15) & (F.col("run") != "")).select(
        "run", "id", F.col("label").alias("label_15")
    )
    return r14.join(r15, on=["run", "id"], how="full_outer").where(
        ~F.col("label_14").eqNullSafe(F.col("label_15"))
    )


def strongest_pairs(spark: SparkSession, tables_dir: str, k: int = cq.TOP_PAIRS) -> DataFrame:
    """The ``k`` unordered pairs of names sharing the most lines: ``(position, a, b, cnt)``."""
    counts = cq.pair_counts(spark, tables_dir)
    pairs = counts.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("a"), F.col("dst").alias("b"), "cnt"
    )
    order = [F.col("cnt").desc(), F.col("a").asc(), F.col("b").asc()]
    # Only the k rows that are left are numbered in one task.
    top = pairs.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"), "a", "b", "cnt")


def partition_modularity(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Weighted modularity of a partition of a symmetric count graph: ``(communities, modularity)``.

    With ``2m`` the sum of all directed counts, ``in_c`` the counts of
    directed edges inside community c and ``tot_c`` the strength of its
    members, ``Q = sum_c in_c / 2m - (tot_c / 2m) ** 2``. Each term is an
    aggregate per label; only one row per community is combined at the end.
    """
    lab = labels.select("id", "label")
    edges = counts.select("src", "dst", F.col("cnt").cast("double").alias("w"))
    inside = (
        edges.join(lab.select(F.col("id").alias("src"), F.col("label").alias("ls")), on="src")
        .join(lab.select(F.col("id").alias("dst"), F.col("label").alias("ld")), on="dst")
        .where(F.col("ls") == F.col("ld"))
        .groupBy(F.col("ls").alias("label"))
        .agg(F.sum("w").alias("in_c"))
    )
    strength = edges.groupBy(F.col("src").alias("id")).agg(F.sum("w").alias("s"))
    total = lab.join(strength, on="id", how="left").groupBy("label").agg(
        F.sum(F.coalesce("s", F.lit(0.0))).alias("tot_c")
    )
    # Every member's strength is in exactly one community, so summing tot_c
    # over communities gives 2m without another pass over the edges.
    per = total.join(inside, on="label", how="left")
    terms = per.select(
        "label", F.coalesce("in_c", F.lit(0.0)).alias("in_c"), "tot_c"
    ).agg(
        F.count(F.lit(1)).alias("communities"),
        F.sum("in_c").alias("_in"),
        F.sum(F.col("tot_c") * F.col("tot_c")).alias("_sq"),
        F.sum("tot_c").alias("_two_m"),
    )
    return terms.select(
        "communities",
        (F.col("_in") / F.col("_two_m") - F.col("_sq") / (F.col("_two_m") * F.col("_two_m"))).alias("modularity"),
    )


def community_modularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modularity of the synchronous and asynchronous communities of the corpus graph.

    ``(method, communities, modularity)``: a higher value means denser
    communities than chance; it compares the two propagation methods.
    """
    graph = cq.corpus_graph(spark, tables_dir)
    sync = partition_modularity(graph, community.lpa_sync(graph)).select(F.lit("sync").alias("method"), "*")
    asy = partition_modularity(graph, community.lpa_async(graph)).select(F.lit("async").alias("method"), "*")
    return sync.unionByName(asy)
