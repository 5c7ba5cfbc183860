"""Closer looks at the character network: each book's own, overlapping names, strong ties, and who connects circles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.operators import community, mentions, rank
from cograph.operators.graph import grouped_cooccurrence_counts, normalize_weights, standout_ties
from cograph.operators.ordering import counted_positions
from cograph.plans import corpus_queries as cq
from cograph.sources import textio
from cograph.storage import materialize, output_root

def rank_each_source(tagged: DataFrame) -> DataFrame:
    """Every source's own network, ranked and clustered: ``(source, id, score, position, label)``.

    ``tagged (source, mentions)`` are lines with their names. All sources are
    one graph whose parts don't touch, so a shelf takes as many steps as one
    book. Scores are those of 15 PageRank steps, labels those of 15 synchronous
    rounds. Positions count from 1 in each source, by the score rounded half-up
    to nine decimals, then by name. A source without a pair of names has no rows.
    """
    graph = materialize(normalize_weights(grouped_cooccurrence_counts(tagged, "source")))
    scores = rank.pagerank(graph, iterations=15)
    labels = community.lpa_sync(graph, max_iterations=15)
    found = materialize(scores.join(labels.hint("merge"), on="id").select(
        F.col("id.group").alias("source"), F.col("id.name").alias("id"), "score", F.col("label.name").alias("label")))
    placed = counted_positions(found, [F.col("source").asc(), rank.order_key().desc(), F.col("id").asc()], "_place")
    # A source's names follow each other, so its first place turns places into positions.
    firsts = placed.groupBy("source").agg(F.min("_place").alias("_first"))
    return placed.join(firsts, on="source").select(
        "source", "id", "score", (F.col("_place") - F.col("_first") + 1).alias("position"), "label")


def book_networks(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Who leads each book and which circles form in it; writes one ranking for each book."""
    ranked = materialize(rank_each_source(cq.tag_lines(spark, tables_dir)))
    textio.write_rankings(ranked, out or output_root(spark, "book-rankings"))
    return ranked


def shadowed_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of the list that lose mentions to other names which overlap them in the text."""
    return mentions.shadowed_mentions(cq.load_corpus(spark, tables_dir), cq.load_dictionary(spark, tables_dir))


def viewer_backbone(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The ties that stand out for one of their names: ``(Source, Target, Weight)``, also written as a CSV for a graph viewer."""
    ties = standout_ties(materialize(cq.pair_counts(spark, tables_dir)))
    ties = materialize(ties.select(F.col("src").alias("Source"), F.col("dst").alias("Target"), F.col("cnt").alias("Weight")))
    textio.write_csv(ties, out or output_root(spark, "viewer-backbone"))
    return ties


def bridge_characters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each name's ties reach beyond its own asynchronous community."""
    graph = cq.corpus_graph(spark, tables_dir)
    return community.community_reach(graph, community.lpa_async(graph, iterations=10))
