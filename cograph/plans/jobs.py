"""The batch jobs: each stage of the batch run, the whole run, and text round trips.

Every job takes ``(spark, tables_dir)``, reads its inputs from the stored
tables, writes its text outputs under a fresh folder (``cograph.output.dir``
if set, else under the session's checkpoint folder) and returns the typed
result. Writers fail the job on a name that holds a delimiter of their
format, so no corrupt file is ever written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cograph.functions.text import check_no_delimiter
from cograph.operators import community, rank
from cograph.operators.graph import cooccurrence_counts, merge_pair_counts, normalize_weights
from cograph.operators.mentions import extract_mentions
from cograph.plans import corpus_queries as cq
from cograph.sources import parsers, textio
from cograph.sources.corpus import corpus_lines
from cograph.sources.dictionary import dictionary_terms
from cograph.sources.tables import read_table
from cograph.storage import materialize, output_root


def _checked_terms(spark: SparkSession, tables_dir: str, fmt: str) -> DataFrame:
    """Dictionary terms, failing the job on a term that holds a delimiter of ``fmt``."""
    terms = dictionary_terms(read_table(spark, tables_dir, "name_list"))
    return materialize(terms.select(check_no_delimiter("term", fmt, "term").alias("term")))


# ---- stage jobs -----------------------------------------------------------

def tag_corpus_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stage one: tag each distinct corpus line and write mentions text per source."""
    out = out or output_root(spark, "mentions")
    lines = corpus_lines(read_table(spark, tables_dir, "book_lines"))
    mentions = materialize(
        extract_mentions(lines, _checked_terms(spark, tables_dir, "mentions")).select(
            "source", "file_path", "line_no", "mentions"
        )
    )
    textio.write_mentions(mentions, out)
    return mentions


def corpus_pair_counts_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stages one and two: corpus to the symmetric pair-count file."""
    out = out or output_root(spark, "pair-counts")
    counts = materialize(cq.pair_counts(spark, tables_dir))
    textio.write_pair_counts(counts, out)
    return counts


def count_files_to_graph_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stage three: parse earlier count files, merge repeats, normalise, write the graph.

    Invalid count lines are written to a quarantine folder beside the graph.
    """
    out = out or output_root(spark, "graph")
    parsed = parsers.parse_count_lines(read_table(spark, tables_dir, "count_lines"))
    parsed.rejects.write.parquet(f"{out}/quarantine")
    merged = materialize(merge_pair_counts(parsed.valid))
    textio.write_adjacency(normalize_weights(merged, scale=4), f"{out}/adjacency")
    return normalize_weights(merged)


def _given_graph(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    parsed = parsers.parse_adjacency_lines(read_table(spark, tables_dir, "graph_lines"))
    parsed.rejects.write.parquet(f"{out}/quarantine")
    edges = materialize(parsed.valid)
    vertices = materialize(parsers.given_vertices(parsers.Parsed(edges, parsed.rejects, parsed.ids)))
    return edges, vertices


def rank_stored_graph_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stage four on a stored graph: PageRank until the order repeats, ranking written.

    Rank state is written after every step, so a stopped run can resume.
    """
    out = out or output_root(spark, "rank")
    edges, vertices = _given_graph(spark, tables_dir, out)
    links = materialize(textio.rank_state_links(edges))

    def save_state(k: int, scores: DataFrame) -> None:
        textio.write_rank_state(scores, None, f"{out}/state/step-{k:03d}", links=links)

    scores = rank.pagerank_until_stable(edges, vertices=vertices, on_step=save_state)
    ranked = materialize(rank.rank_vertices(scores.select("id", "score")))
    textio.write_ranking(ranked, f"{out}/ranking")
    its = scores.select("iterations").first()[0]
    return ranked.select("id", "score", "position", F.lit(its).cast("int").alias("iterations"))


def rank_stored_graph_fixed_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stage four on a stored graph in the fixed form: 15 steps, ranking written."""
    out = out or output_root(spark, "rank-fixed")
    edges, vertices = _given_graph(spark, tables_dir, out)
    scores = rank.pagerank(edges, iterations=15, vertices=vertices)
    textio.write_ranking(rank.rank_vertices(scores), f"{out}/ranking")
    return scores


def converged_stored_graph_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stage four on a stored graph, to the limit: scores within a relative error of 1e-6, ranking written.

    Weights count as stored, also where a vertex's don't sum to 1. Fails, and
    writes no ranking, if some vertex has no finite score.
    """
    out = out or output_root(spark, "rank-converged")
    edges, vertices = _given_graph(spark, tables_dir, out)
    scores = rank.pagerank_converged(edges, rel_error=1e-6, vertices=vertices)
    textio.write_ranking(rank.rank_vertices(scores), f"{out}/ranking")
    return scores


def resume_pagerank_job(
    spark: SparkSession, tables_dir: str, out: str | None = None, target_step: int = 15
) -> DataFrame:
    """Resume a stopped PageRank run from its checkpoint and finish it to ``target_step``.

    All valid checkpoint rows must carry the same step. A checkpoint is
    written after each further step, so resuming from any of them gives the
    same result.
    """
    out = out or output_root(spark, "resume")
    parsed = parsers.parse_rank_lines(read_table(spark, tables_dir, "rank_lines"))
    parsed.rejects.write.parquet(f"{out}/quarantine")
    state = materialize(parsed.valid)
    steps = [r[0] for r in state.select("step").distinct().limit(2).collect()]
    if len(steps) != 1:
        raise ValueError(f"checkpoint rows carry different steps: {sorted(steps)}")
    done = int(steps[0])
    return resume_pagerank(state, done, target_step, out)


def resume_pagerank(state: DataFrame, done: int, target_step: int, out: str) -> DataFrame:
    """Apply ``target_step - done`` steps to rank state ``(id, score, neighbors)``."""
    edges = materialize(state.select(F.col("id").alias("src"), F.inline("neighbors")).select("src", "dst", "weight"))
    vertices = materialize(
        state.select("id").unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    )

    links = materialize(textio.rank_state_links(edges))

    def save_state(k: int, scores: DataFrame) -> None:
        textio.write_rank_state(scores, None, f"{out}/state/step-{done + k:03d}", links=links)

    scores = rank.pagerank(
        edges, iterations=max(0, target_step - done), initial=state.select("id", "score"),
        vertices=vertices, on_step=save_state,
    )
    # A vertex named only as a neighbour has no stored score yet; after a step it has one.
    if target_step == done:
        scores = vertices.join(scores, on="id", how="left")
    return scores.select("id", "score", F.lit(target_step).cast("int").alias("step"))


def sync_lpa_stored_graph_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stage five on a stored graph: synchronous propagation, every round written."""
    out = out or output_root(spark, "sync-lpa")
    edges, vertices = _given_graph(spark, tables_dir, out)
    hist = materialize(
        community.label_history(edges, mode="sync", rounds=15, vote="weight_exact", vertices=vertices)
    )
    textio.write_labels(hist, f"{out}/labels", style="name")
    final = hist.where(F.col("round") == 15).select("id", "label")
    textio.write_communities(community.community_members(final), f"{out}/communities")
    return final


def async_lpa_stored_graph_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stage five on a stored graph: asynchronous propagation over ordinal labels."""
    out = out or output_root(spark, "async-lpa")
    edges, vertices = _given_graph(spark, tables_dir, out)
    hist = materialize(
        community.label_history(edges, mode="async", rounds=10, vote="weight_exact", vertices=vertices)
    )
    textio.write_labels(hist, f"{out}/labels", style="ordinal")
    final = hist.where(F.col("round") == 10).select("id", "label")
    textio.write_communities(community.community_members(final), f"{out}/communities")
    return final


def communities_from_label_files_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stage six on stored label files: each file's vertices grouped by label."""
    out = out or output_root(spark, "communities")
    parsed = parsers.parse_label_lines(read_table(spark, tables_dir, "label_lines"))
    parsed.rejects.write.parquet(f"{out}/quarantine")
    groups = materialize(
        parsed.valid.groupBy("file_name", "label").agg(
            F.first("round").alias("round"),
            F.array_sort(F.collect_list("id")).alias("members"),
            F.count(F.lit(1)).alias("size"),
        )
    )
    text = groups.select(
        "file_name",
        F.concat(
            check_no_delimiter("label", "communities", "label"), F.lit("\t"),
            F.array_join(F.transform("members", lambda m: check_no_delimiter(m, "communities")), "|"),
        ).alias("value"),
        "label",
    )
    (
        text.repartition("file_name").sortWithinPartitions("file_name", "label")
        .select("value", F.sha2("file_name", 256).alias("file"))
        .write.partitionBy("file").text(f"{out}/by-file")
    )
    return groups.select("file_name", F.col("round").cast("int"), "label", "members", "size")


# ---- the whole run ----------------------------------------------------------

def analyze_corpus(lines: DataFrame, terms: DataFrame) -> dict[str, DataFrame]:
    """Build the corpus graph once and derive the ranking and both community sets.

    ``lines (source, file_path, line_no, text)`` are distinct corpus lines and
    ``terms (term)`` the dictionary. Returns the named intermediate and final
    tables: ``mentions`` (names sorted per line), ``counts``, ``graph``,
    ``scores`` (PageRank until the order repeats), ``sync_history`` (rounds
    0-15), ``async_history`` (rounds 0-10) and ``result`` with one row per
    vertex ``(id, score, sync_label, async_label)``. Each table is written
    once to the checkpoint folder, so later readers never recompute it.
    """
    mentions = materialize(extract_mentions(lines, terms, order="sorted"))
    counts = materialize(cooccurrence_counts(mentions))
    graph = materialize(normalize_weights(counts))
    return {"mentions": mentions, "counts": counts, "graph": graph} | analyze_graph(graph)


def analyze_graph(edges: DataFrame, vote: str = "cnt", vertices: DataFrame | None = None) -> dict[str, DataFrame]:
    """Rank a graph and cluster it by both methods.

    Returns ``scores``, ``sync_history``, ``async_history`` and ``result`` as
    :func:`analyze_corpus` does. ``vote`` names the edges' column that counts as
    votes; ``vertices (id)`` adds vertices without edges.
    """
    scores = materialize(rank.pagerank_until_stable(edges, vertices=vertices))
    sync_hist = materialize(community.label_history(edges, mode="sync", rounds=15, vote=vote, vertices=vertices))
    async_hist = materialize(community.label_history(edges, mode="async", rounds=10, vote=vote, vertices=vertices))
    sync = sync_hist.where(F.col("round") == 15).select("id", F.col("label").alias("sync_label"))
    asy = async_hist.where(F.col("round") == 10).select("id", F.col("label").alias("async_label"))
    # Merge joins, since a broadcast would send all vertices through the driver.
    result = materialize(scores.select("id", "score").join(sync.hint("merge"), on="id").join(asy.hint("merge"), on="id"))
    return {"scores": scores, "sync_history": sync_hist, "async_history": async_hist, "result": result}


def write_analysis(run: dict[str, DataFrame], out: str) -> None:
    """Write the files of a whole run (see :func:`analyze_corpus`) into folders below ``out``.

    Mentions per source (names sorted), pair counts, the four-decimal graph, and
    what :func:`write_network` writes.
    """
    textio.write_mentions(run["mentions"], f"{out}/mentions", order="sorted")
    textio.write_pair_counts(run["counts"], f"{out}/pair-counts")
    textio.write_adjacency(normalize_weights(run["counts"], scale=4), f"{out}/graph")
    write_network(run, out)


def write_network(run: dict[str, DataFrame], out: str) -> None:
    """Write the ranking, the labels of every round and the communities of both methods."""
    textio.write_ranking(rank.rank_vertices(run["scores"].select("id", "score")), f"{out}/ranking")
    textio.write_labels(run["sync_history"], f"{out}/labels-sync", style="name")
    textio.write_labels(run["async_history"], f"{out}/labels-async", style="ordinal")
    result = run["result"]
    for method in ("sync", "async"):
        final = result.select("id", F.col(f"{method}_label").alias("label"))
        textio.write_communities(community.community_members(final), f"{out}/communities-{method}")


def corpus_graph_analysis_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Corpus and name list to a ranked, twice-clustered network, every file written.

    Returns ``(id, score, sync_label, async_label)``: scores of PageRank until
    the order repeats, labels of 15 synchronous and 10 asynchronous rounds.
    Writes the files of :func:`write_analysis`; a name holding a format
    delimiter fails the job.
    """
    out = out or output_root(spark, "analysis")
    lines = corpus_lines(read_table(spark, tables_dir, "book_lines"))
    run = analyze_corpus(lines, _checked_terms(spark, tables_dir, "mentions"))
    write_analysis(run, out)
    return run["result"]


def corpus_graph_fixed_rounds_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The whole run in fixed form: 15 PageRank steps, 15 synchronous rounds.

    Returns ``(id, score, label)``; writes mentions in text order, pair
    counts, adjacency, ranking (ties by name), labels sorted by label then
    id, and communities.
    """
    out = out or output_root(spark, "fixed-rounds")
    lines = corpus_lines(read_table(spark, tables_dir, "book_lines"))
    terms = _checked_terms(spark, tables_dir, "mentions")
    mentions = materialize(extract_mentions(lines, terms, order="text"))
    textio.write_mentions(mentions, f"{out}/mentions", order="text")
    counts = materialize(cooccurrence_counts(mentions))
    textio.write_pair_counts(counts, f"{out}/pair-counts")
    graph = materialize(normalize_weights(counts))
    textio.write_adjacency(normalize_weights(counts, scale=4), f"{out}/graph")
    scores = rank.pagerank(graph, iterations=15)
    textio.write_ranking(rank.rank_vertices(scores), f"{out}/ranking")
    hist = community.label_history(graph, mode="sync", rounds=15)
    final = materialize(hist.where(F.col("round") == 15).select("id", "label"))
    listed = community.labels_by_community(final)
    line = F.concat(check_no_delimiter("id", "labels"), F.lit("\t"), check_no_delimiter("label", "labels", "label"))
    listed.orderBy("position").select(line.alias("value")).write.text(f"{out}/labels")
    textio.write_communities(community.community_members(final), f"{out}/communities")
    return scores.join(final.hint("merge"), on="id").select("id", "score", "label")


# ---- text round trips -------------------------------------------------------

def mentions_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write mentions per source, read them back as ``(source, mentions)``."""
    out = output_root(spark, "mentions-roundtrip")
    textio.write_mentions(cq.tag_lines(spark, tables_dir), out)
    return textio.read_mentions(spark, out)


def pair_counts_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write pair-count text, parse it back with line numbers in written order."""
    out = output_root(spark, "pair-counts-roundtrip")
    textio.write_pair_counts(cq.pair_counts(spark, tables_dir), out)
    lines = textio.number_lines(textio.read_lines(spark, out), "line_no")
    parsed = parsers.parse_count_lines(lines)
    return parsed.valid.select("src", "dst", "cnt", "line_no")


def adjacency_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write four-decimal adjacency text, parse it back into edges."""
    out = output_root(spark, "adjacency-roundtrip")
    textio.write_adjacency(cq.weighted_edges_four_decimals(spark, tables_dir), out)
    parsed = parsers.parse_adjacency_lines(textio.read_lines(spark, out))
    return parsed.valid.select("src", "dst", "weight")


def rank_state_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write step-15 scores with four-decimal links as rank state, parse it back."""
    out = output_root(spark, "rank-state-roundtrip")
    scores = cq.pagerank_scores(spark, tables_dir)
    textio.write_rank_state(scores, cq.weighted_edges_four_decimals(spark, tables_dir), out)
    lines = textio.read_lines(spark, out).withColumn("step", F.lit(15))
    return parsers.parse_rank_lines(lines).valid.select("id", "score", "neighbors")


def ranking_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ranking in position order, read it back with line numbers as positions."""
    out = output_root(spark, "ranking-roundtrip")
    textio.write_ranking(cq.ranking(spark, tables_dir), out)
    return textio.read_ranking(spark, out)


def labels_roundtrip_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every synchronous round's labels, one folder per round, read them back."""
    out = output_root(spark, "labels-roundtrip")
    textio.write_labels(cq.sync_history(spark, tables_dir), out, style="name")
    return textio.read_labels(spark, out, style="name")


def labels_roundtrip_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every asynchronous round's ordinal labels in ``#`` style, read them back."""
    out = output_root(spark, "ordinal-labels-roundtrip")
    textio.write_labels(cq.async_history(spark, tables_dir), out, style="ordinal")
    return textio.read_labels(spark, out, style="ordinal")


def communities_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write synchronous communities as pipe-joined members, read them back."""
    out = output_root(spark, "communities-roundtrip")
    textio.write_communities(cq.sync_community_members(spark, tables_dir), out)
    return textio.read_communities(spark, out)


# ---- viewer tables ----------------------------------------------------------

NODE_SCHEMA = T.StructType([
    T.StructField("Id", T.StringType()),
    T.StructField("Label", T.StringType()),
    T.StructField("Score", T.DoubleType()),
    T.StructField("Community", T.LongType()),
])

EDGE_SCHEMA = T.StructType([
    T.StructField("Source", T.StringType()),
    T.StructField("Target", T.StringType()),
    T.StructField("Weight", T.DoubleType()),
])


def viewer_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node CSV for a graph viewer: name, stable PageRank score, async community."""
    out = output_root(spark, "viewer-nodes")
    graph = cq.corpus_graph(spark, tables_dir)
    scores = rank.pagerank_until_stable(graph)
    labels = community.lpa_async(graph)
    nodes, _ = textio.viewer_tables(graph, scores, labels)
    textio.write_csv(nodes, out)
    return textio.read_csv(spark, out, NODE_SCHEMA)


def viewer_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge CSV for a graph viewer: every weighted directed edge."""
    out = output_root(spark, "viewer-edges")
    _, edges = textio.viewer_tables(cq.weighted_edges(spark, tables_dir), None, None)
    textio.write_csv(edges, out)
    return textio.read_csv(spark, out, EDGE_SCHEMA)


def delimiter_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms that hold a delimiter of a text format: ``(term, format)``."""
    from cograph.functions.text import DELIMITERS

    terms = dictionary_terms(read_table(spark, tables_dir, "name_list"))
    formats = F.array(*[
        F.struct(F.lit(fmt).alias("format"), F.array(*[F.lit(c) for c in chars]).alias("chars"))
        for fmt, chars in DELIMITERS.items()
    ])
    return (
        terms.select("term", F.explode(formats).alias("f"))
        .where(F.exists(F.col("f.chars"), lambda c: F.instr(F.col("term"), c) > 0))
        .select("term", F.col("f.format").alias("format"))
    )


def _set_aside(spark: SparkSession, parsed: parsers.Parsed, job: str) -> DataFrame:
    """The valid rows; invalid lines are written, as stored, to a quarantine folder of the job."""
    parsed.rejects.write.parquet(f"{output_root(spark, job)}/quarantine")
    return parsed.valid


def given_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid edges of the stored adjacency files: ``(src, dst, weight)``."""
    parsed = parsers.parse_adjacency_lines(read_table(spark, tables_dir, "graph_lines"))
    return _set_aside(spark, parsed, "graph-lines").select("src", "dst", "weight")


def given_graph_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored adjacency lines set aside by the parser, as stored."""
    return parsers.parse_adjacency_lines(read_table(spark, tables_dir, "graph_lines")).rejects


def given_graph_unnested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid adjacency lines nested, then unnested back into edges."""
    from cograph.operators.graph import adjacency_edges, adjacency_lists

    return adjacency_edges(adjacency_lists(given_graph_edges(spark, tables_dir)))


def count_lines_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed valid rows of the stored pair-count lines."""
    return _set_aside(spark, parsers.parse_count_lines(read_table(spark, tables_dir, "count_lines")), "count-lines")


def count_lines_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pair-count lines that cannot be parsed."""
    return parsers.parse_count_lines(read_table(spark, tables_dir, "count_lines")).rejects


def merged_count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the stored count files summed per ordered pair."""
    return merge_pair_counts(count_lines_valid(spark, tables_dir))


def checkpoint_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of the stored PageRank checkpoint: ``(id, score, step, neighbors)``."""
    return _set_aside(spark, parsers.parse_rank_lines(read_table(spark, tables_dir, "rank_lines")), "rank-lines")


def checkpoint_next_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One PageRank step applied to the stored checkpoint's scores and links."""
    state = materialize(checkpoint_state(spark, tables_dir))
    edges = state.select(F.col("id").alias("src"), F.inline("neighbors")).select("src", "dst", "weight")
    vertices = state.select("id").unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    return rank.pagerank_step(edges, state.select("id", "score"), vertices)


def label_file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of the stored label files: ``(file_name, round, id, label)``."""
    return _set_aside(spark, parsers.parse_label_lines(read_table(spark, tables_dir, "label_lines")), "label-lines")

