"""Queries over the corpus tables (``book_lines``, ``name_list``).

Each public function takes ``(spark, tables_dir)``, reads the tables it
needs from that folder and returns a DataFrame. The corpus graph is built
by one plan (load, tag, count, normalise) and written once before any
iterative operator reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.operators import community, rank
from cograph.operators.graph import (
    adjacency_lists,
    cooccurrence_counts,
    graph_vertices,
    normalize_weights,
    vertex_strength,
)
from cograph.operators.mentions import distinct_mentions, extract_mentions, mention_pairs
from cograph.sources.corpus import corpus_lines
from cograph.sources.dictionary import dictionary_terms
from cograph.sources.tables import read_table
from cograph.storage import materialize

# How many of the most central names the top-k report lists.
TOP_K = 20
# How many of the strongest pairs the pair report lists.
TOP_PAIRS = 100


def load_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct corpus lines with their source: ``(source, file_path, line_no, text)``."""
    return corpus_lines(read_table(spark, tables_dir, "book_lines"))


def load_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean distinct dictionary terms: ``(term)``."""
    return dictionary_terms(read_table(spark, tables_dir, "name_list"))


def tag_lines(spark: SparkSession, tables_dir: str, order: str = "text", method: str = "auto") -> DataFrame:
    """Lines with their dictionary mentions: ``(source, file_path, line_no, mentions)``."""
    lines = load_corpus(spark, tables_dir)
    return extract_mentions(lines, load_dictionary(spark, tables_dir), order=order, method=method).select(
        "source", "file_path", "line_no", "mentions"
    )


def tag_lines_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`tag_lines`, mentions sorted by code point, repeats kept."""
    return tag_lines(spark, tables_dir, order="sorted")


def distinct_line_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct name of a tagged line once, sorted."""
    return distinct_mentions(tag_lines(spark, tables_dir))


def line_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs of distinct names per line: ``(file_path, line_no, src, dst)``."""
    return mention_pairs(tag_lines(spark, tables_dir))


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines shared by each ordered pair of names: ``(src, dst, cnt)``."""
    return cooccurrence_counts(tag_lines(spark, tables_dir))


def name_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total co-occurrence count of each name: ``(id, strength)``."""
    return vertex_strength(pair_counts(spark, tables_dir))


def weighted_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus graph: ``(src, dst, cnt, weight)`` with full-precision weights."""
    return normalize_weights(pair_counts(spark, tables_dir))


def weighted_edges_four_decimals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus graph with weights rounded half-up to four decimals."""
    return normalize_weights(pair_counts(spark, tables_dir), scale=4)


def adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vertex's out-edges nested and sorted: ``(id, neighbors)``."""
    return adjacency_lists(weighted_edges(spark, tables_dir))


def corpus_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus graph written once for iterative readers."""
    return materialize(weighted_edges(spark, tables_dir))


def starting_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex of the corpus graph with score 1.0."""
    return rank.initial_scores(weighted_edges(spark, tables_dir))


def pagerank_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores after 15 double-precision PageRank steps: ``(id, score)``."""
    return rank.pagerank(corpus_graph(spark, tables_dir), iterations=15)


def stable_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank until the ranking order repeats: ``(id, score, iterations)``."""
    return rank.pagerank_until_stable(corpus_graph(spark, tables_dir))


def fixed_point_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-decimal fixed-point PageRank, stopping when the order repeats."""
    return rank.pagerank_quantized(corpus_graph(spark, tables_dir))


def fixed_point_pagerank_fifteen_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-decimal fixed-point PageRank after exactly 15 steps: ``(id, score)``."""
    return rank.pagerank_quantized(corpus_graph(spark, tables_dir), steps=15).select("id", "score")


def converged_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank at its fixed point within relative error 1e-6: ``(id, score)``."""
    return rank.pagerank_converged(corpus_graph(spark, tables_dir), rel_error=1e-6)


def first_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices whose ranking position moves between steps 1 and 2."""
    g = corpus_graph(spark, tables_dir)
    step1 = rank.pagerank(g, iterations=1)
    step2 = rank.pagerank(g, iterations=1, initial=step1)
    return rank.rank_order_changes(step1, step2).select("id", "old_pos", "new_pos")


def name_ordinals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ordinals of the vertices in name order: ``(id, ordinal)``."""
    return rank.vertex_ordinals(graph_vertices(corpus_graph(spark, tables_dir)))


def ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full ranking by 15-step PageRank: ``(id, score, position)``."""
    return rank.rank_vertices(pagerank_scores(spark, tables_dir))


def top_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most central names by 15-step PageRank."""
    return ranking(spark, tables_dir).where(F.col("position") <= TOP_K)


def starting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex labelled with its own name."""
    return community.initial_labels(weighted_edges(spark, tables_dir))


def round_one_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes of each vertex per label after synchronous round 1: ``(id, label, votes)``."""
    g = corpus_graph(spark, tables_dir)
    round1 = community.lpa_step(g, community.initial_labels(g))
    return community.label_votes(g, materialize(round1)).select("id", "label", F.col("votes").cast("long"))


def round_one_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels after one synchronous round from own-name labels."""
    g = corpus_graph(spark, tables_dir)
    return community.lpa_step(g, community.initial_labels(g))


def sync_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final labels of synchronous propagation (at most 15 rounds): ``(id, label)``."""
    return community.lpa_sync(corpus_graph(spark, tables_dir), max_iterations=15)


def async_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final ordinal labels of asynchronous propagation (10 rounds): ``(id, label)``."""
    return community.lpa_async(corpus_graph(spark, tables_dir), iterations=10)


def sync_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of synchronous rounds 0 to 15: ``(round, id, label)``."""
    return community.label_history(corpus_graph(spark, tables_dir), mode="sync", rounds=15)


def async_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinal labels of asynchronous rounds 0 to 10: ``(round, id, label)``."""
    return community.label_history(corpus_graph(spark, tables_dir), mode="async", rounds=10)


def sync_label_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per synchronous round, the vertices whose label changed."""
    return community.round_changes(sync_history(spark, tables_dir))


def sync_community_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of the final synchronous labels: ``(label, members, size)``."""
    return community.community_members(sync_communities(spark, tables_dir))


def async_community_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of the final asynchronous labels: ``(label, members, size)``."""
    return community.community_members(async_communities(spark, tables_dir))


def sync_labels_listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final synchronous labels with each community contiguous: ``(id, label, position)``."""
    return community.labels_by_community(sync_communities(spark, tables_dir))
