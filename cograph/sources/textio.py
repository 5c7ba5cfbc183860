"""Writers and readers of the delimited text formats, and the viewer CSVs.

Formats (one record per line, UTF-8, no header):

============  =====================================================
mentions      names joined by one space, one folder per source
pair counts   ``<src,dst>`` TAB count, sorted by src then dst
adjacency     id TAB ``[dst,w|dst,w]``, weights with four decimals
rank state    id TAB score ``#`` ``dst,w|dst,w``
ranking       id TAB score, highest first
labels        id TAB label (or ``#`` ordinal), one folder per round
communities   label TAB members joined by ``|``, sorted by label
============  =====================================================

Delimiters are never escaped, so every writer fails the job (via
``raise_error``) on a name that holds one of its format's delimiters rather
than write a corrupt file. Writers never append: by default they refuse a
path that already exists (``mode="errorifexists"``), and replace it only when
the caller passes ``mode="overwrite"``. The jobs write each run to a fresh
folder.
Sorted files are written after a global sort (range partitioning), so the
part files concatenate in order and no single task sorts everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cograph.functions.text import check_no_delimiter, fixed4
from cograph.operators.ordering import global_positions
from cograph.sources.parsers import Parsed, parse_adjacency_lines, parse_count_lines, parse_rank_lines


def _write_text(
    df: DataFrame, value: Column, path: str, partition_by: str | None = None, mode: str = "errorifexists"
) -> None:
    if mode not in ("errorifexists", "overwrite"):
        raise ValueError("text outputs are never appended to; use 'errorifexists' or 'overwrite'")
    cols = [value.alias("value")] + ([F.col(partition_by)] if partition_by else [])
    writer = df.select(*cols).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``(line_id, file_name, line)``.

    ``file_name`` is the decoded path of the file and ``line_id`` a unique
    id per line.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        full.alias("file_name"),
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def number_lines(lines: DataFrame, name: str = "line_no") -> DataFrame:
    """Number lines from 1 in written order: part files by name, then offset in file.

    Spark packs file splits into tasks by size, so row order across files is
    not file order; the split offset and the per-split line id restore it.
    """
    order = [F.col("file_name").asc(), F.col("_block").asc(), F.col("line_id").asc()]
    return global_positions(lines, order, name).drop("_block")


# ---- mentions -------------------------------------------------------------

def write_mentions(mentions: DataFrame, path: str, order: str = "text", mode: str = "errorifexists") -> None:
    """One line per tagged line: its names joined by single spaces, per source folder.

    ``order="sorted"`` writes each line's names sorted by code point. A
    source without tagged lines gets no folder.
    """
    names = F.col("mentions") if order == "text" else F.array_sort("mentions")
    checked = F.transform(names, lambda n: check_no_delimiter(n, "mentions"))
    rows = mentions.where(F.size("mentions") > 0).sortWithinPartitions("source")
    _write_text(rows, F.array_join(checked, " "), path, partition_by="source", mode=mode)


def read_mentions(spark: SparkSession, path: str) -> DataFrame:
    """``(source, mentions)`` from a folder written by :func:`write_mentions`."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("source", T.StringType())])
    return spark.read.schema(schema).text(path).select("source", F.split("value", " ").alias("mentions"))


# ---- pair counts ----------------------------------------------------------

def write_pair_counts(counts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Lines ``<src,dst>`` TAB cnt sorted by src then dst."""
    line = F.concat(
        F.lit("<"), check_no_delimiter("src", "pair_counts"), F.lit(","),
        check_no_delimiter("dst", "pair_counts"), F.lit(">\t"), F.col("cnt").cast("string"),
    )
    _write_text(counts.orderBy("src", "dst"), line, path, mode=mode)


def read_pair_counts(spark: SparkSession, path: str) -> Parsed:
    """Pair-count text back into ``(file_name, line_no, src, dst, cnt)``; bad lines set aside.

    ``line_no`` numbers the lines in written order across all part files.
    """
    return parse_count_lines(number_lines(read_lines(spark, path), "line_no"))


# ---- adjacency ------------------------------------------------------------

def _entry_list(neighbors: Column, fmt: str) -> Column:
    return F.array_join(
        F.transform(
            neighbors,
            lambda x: F.concat(
                check_no_delimiter(x["dst"], fmt), F.lit(","), fixed4(F.round(x["weight"] * 10000).cast("long"))
            ),
        ),
        "|",
    )


def write_adjacency(edges: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """id TAB ``[dst,w|...]``: neighbours sorted by dst, weights with four decimals.

    ``edges (src, dst, weight)`` should carry weights already rounded to four
    decimals; each is written as the nearest multiple of 0.0001.
    """
    nested = edges.groupBy("src").agg(F.array_sort(F.collect_list(F.struct("dst", "weight"))).alias("nb"))
    line = F.concat(
        check_no_delimiter("src", "adjacency"), F.lit("\t["), _entry_list(F.col("nb"), "adjacency"), F.lit("]")
    )
    _write_text(nested.orderBy("src"), line, path, mode=mode)


def read_adjacency(spark: SparkSession, path: str) -> Parsed:
    """Adjacency text back into edges ``(src, dst, weight, weight_exact)``; bad lines set aside."""
    return parse_adjacency_lines(read_lines(spark, path))


# ---- rank state -----------------------------------------------------------

def plain_decimal(x: str | Column, decimals: int = 18) -> Column:
    """A non-negative double as plain decimal text that reads back to the same double."""
    c = F.col(x) if isinstance(x, str) else x
    s = c.cast(f"decimal(38,{decimals})").cast("string")
    s = F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(s, r"\.$", "")


def rank_state_links(edges: DataFrame) -> DataFrame:
    """Each vertex's links as rank state writes them: ``(id, links)``.

    They don't change from step to step, so a job that writes every step builds
    them once. Weights of up to four decimals are written with four, others in full.
    """
    units = F.round(F.col("weight") * 10000)
    weight = F.when(units / 10000 == F.col("weight"), fixed4(units.cast("long"))).otherwise(plain_decimal("weight", 30))
    entry = F.concat(check_no_delimiter("dst", "rank_state"), F.lit(","), weight)
    return edges.select(F.col("src").alias("id"), F.struct("dst", entry.alias("text")).alias("e")).groupBy("id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("e")), lambda e: e["text"]), "|").alias("links"))


def write_rank_state(
    scores: DataFrame, edges: DataFrame | None, path: str, mode: str = "errorifexists", links: DataFrame | None = None
) -> None:
    """id TAB score ``#`` ``dst,w|...``: a PageRank checkpoint from which a run resumes exactly.

    Scores and weights are written with enough digits to read back the same
    doubles. A vertex without links has just its score. ``links``, from
    :func:`rank_state_links`, takes the place of ``edges``.
    """
    rows = scores.select("id", "score").join(rank_state_links(edges) if links is None else links, on="id", how="left")
    line = F.concat(
        check_no_delimiter("id", "rank_state"), F.lit("\t"), plain_decimal("score"),
        F.coalesce(F.concat(F.lit("#"), F.col("links")), F.lit("")),
    )
    _write_text(rows.orderBy("id"), line, path, mode=mode)


def read_rank_state(spark: SparkSession, path: str, step: int) -> Parsed:
    """Rank state written by :func:`write_rank_state` as ``(id, score, step, neighbors)``; bad lines set aside.

    Vertices written without links have no neighbours.
    """
    parsed = parse_rank_lines(read_lines(spark, path).withColumn("step", F.lit(step).cast("int")))
    alone = F.col("line").rlike(r"^[^\t#]+\t[0-9]+(\.[0-9]+)?\z")
    unlinked = parsed.rejects.where(alone).select(
        F.substring_index("line", "\t", 1).alias("id"), F.substring_index("line", "\t", -1).cast("double").alias("score"), "step",
        F.array().cast(parsed.valid.schema["neighbors"].dataType).alias("neighbors"))
    return Parsed(parsed.valid.unionByName(unlinked), parsed.rejects.where(~alone))


# ---- ranking --------------------------------------------------------------

def write_ranking(ranked: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """id TAB score in position order (highest first), overwriting any earlier run."""
    line = F.concat(check_no_delimiter("id", "ranking"), F.lit("\t"), F.col("score").cast("string"))
    _write_text(ranked.orderBy("position"), line, path, mode=mode)


def write_rankings(ranked: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One ranking for each ``source``, in a folder of its own, highest first."""
    line = F.concat(check_no_delimiter("id", "ranking"), F.lit("\t"), F.col("score").cast("string"))
    _write_text(ranked.orderBy("source", "position"), line, path, partition_by="source", mode=mode)


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """``(id, score, position)`` of a ranking file; position is the line number."""
    lines = number_lines(read_lines(spark, path), "position")
    return lines.select(
        F.substring_index("line", "\t", 1).alias("id"),
        F.substring_index("line", "\t", -1).cast("double").alias("score"),
        "position",
    )


# ---- labels ---------------------------------------------------------------

def write_labels(history: DataFrame, path: str, style: str = "name", mode: str = "errorifexists") -> None:
    """id TAB label, one folder per round; ``style="ordinal"`` writes ``#`` ordinals."""
    label = F.col("label").cast("string")
    if style == "ordinal":
        label = F.concat(F.lit("#"), label)
    elif style == "name":
        label = check_no_delimiter(label, "labels", "label")
    else:
        raise ValueError(f"unknown label style {style!r}")
    line = F.concat(check_no_delimiter("id", "labels"), F.lit("\t"), label)
    _write_text(history.sortWithinPartitions("round", "id"), line, path, partition_by="round", mode=mode)


def read_labels(spark: SparkSession, path: str, style: str = "name") -> DataFrame:
    """``(round, id, label)`` from a folder written by :func:`write_labels`."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("round", T.IntegerType())])
    raw = spark.read.schema(schema).text(path)
    label = F.substring_index("value", "\t", -1)
    if style == "ordinal":
        label = F.regexp_replace(label, "^#", "").cast("long")
    return raw.select("round", F.substring_index("value", "\t", 1).alias("id"), label.alias("label"))


# ---- communities ----------------------------------------------------------

def write_communities(members: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """label TAB members joined by ``|``, members ascending, lines sorted by label."""
    joined = F.array_join(
        F.transform(F.array_sort("members"), lambda m: check_no_delimiter(m, "communities")), "|"
    )
    line = F.concat(
        check_no_delimiter(F.col("label").cast("string"), "communities", "label"), F.lit("\t"), joined
    )
    _write_text(members.orderBy("label"), line, path, mode=mode)


def read_communities(spark: SparkSession, path: str, label_type: str = "string") -> DataFrame:
    """``(label, members, size)`` from a community file."""
    lines = read_lines(spark, path).where(F.col("line") != "")
    members = F.split(F.substring_index("line", "\t", -1), "[|]")
    return lines.select(
        F.substring_index("line", "\t", 1).cast(label_type).alias("label"),
        members.alias("members"),
        F.size(members).cast("long").alias("size"),
    )


# ---- viewer tables --------------------------------------------------------

def viewer_tables(
    edges: DataFrame, scores: DataFrame | None, labels: DataFrame | None
) -> tuple[DataFrame | None, DataFrame]:
    """Node and edge tables for a graph viewer.

    Nodes ``(Id, Label, Score, Community)`` size entities by score and colour
    them by an integer community label; edges ``(Source, Target, Weight)``.
    Without scores and labels only the edge table is built.
    """
    nodes = None
    if scores is not None and labels is not None:
        nodes = scores.join(labels, on="id").select(
            F.col("id").alias("Id"), F.col("id").alias("Label"), F.col("score").alias("Score"),
            F.col("label").cast("long").alias("Community"),
        )
    links = edges.select(F.col("src").alias("Source"), F.col("dst").alias("Target"), F.col("weight").alias("Weight"))
    return nodes, links


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header line; fields holding a comma or quote are quoted, quotes doubled."""
    df.write.mode(mode).option("header", "true").option("escape", '"').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", "true").option("escape", '"').csv(path)
