"""Parsers of text files left by earlier runs, with quarantine of bad lines.

Each parser classifies every stored row in one pass of column expressions
(regular expressions run by the JVM) and returns a :class:`Parsed` pair:
the typed valid rows and the rejected rows exactly as stored. Blank lines
(empty or white space after removing one trailing CR) are neither.
Rules that need more than one line (an id with two different lines, a name
repeated inside one list) are window-free aggregates on the key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.functions.text import strip_one_cr, strip_white_space


@dataclass
class Parsed:
    """Valid typed rows and quarantined raw rows of one parse."""

    valid: DataFrame
    rejects: DataFrame
    ids: DataFrame | None = None


# A name in the graph formats: no tab, comma, pipe or square bracket.
_NAME = r"[^\t,|\[\]]+"
# A decimal number: digits with an optional fraction.
_NUM = r"[0-9]+(?:\.[0-9]+)?"
_ENTRY = rf"^{_NAME},{_NUM}\z"
# Lists are taken whole and checked entry by entry after splitting: a pattern
# that repeats a group recurses once per entry, which a hub's line does not survive.
_ADJ_LINE = rf"^({_NAME})\t\[([^\t\[\]]*)\]\z"
_RANK_LINE = rf"^({_NAME})\t({_NUM})#([^\t\[\]]+)\z"
_COUNT_LINE = r"^<([^<>,\t]+),([^<>,\t]+)>\t([0-9]+)\z"
_LABEL_LINE = r"^([^\t]+)\t(?!#\z)([^\t]+)\z"

WEIGHT_DECIMAL = "decimal(38,18)"


def _clean(df: DataFrame) -> DataFrame:
    return df.withColumn("_line", strip_one_cr("line")).where(strip_white_space("_line") != "")


def parse_count_lines(count_lines: DataFrame) -> Parsed:
    """Pair-count lines ``<src,dst>`` TAB count into ``(file_name, line_no, src, dst, cnt)``.

    Valid lines have non-empty names free of ``<``, ``>``, ``,`` and tab,
    two different names, one tab and an all-digit count that fits a bigint
    (leading zeros allowed).
    """
    rows = _clean(count_lines)
    typed = rows.select(
        "line_id", "file_name", "line_no", "line",
        F.col("_line").rlike(_COUNT_LINE).alias("_match"),
        F.regexp_extract("_line", _COUNT_LINE, 1).alias("src"),
        F.regexp_extract("_line", _COUNT_LINE, 2).alias("dst"),
        F.regexp_extract("_line", _COUNT_LINE, 3).try_cast("long").alias("cnt"),
    )
    ok = F.col("_match") & (F.col("src") != F.col("dst")) & F.col("cnt").isNotNull()
    valid = typed.where(ok).select("file_name", "line_no", "src", "dst", "cnt")
    rejects = typed.where(~ok).select("line_id", "file_name", "line_no", "line")
    return Parsed(valid, rejects)


def _parts(list_text: str) -> F.Column:
    """The entries of ``dst,weight|dst,weight`` as written; an empty list has none, a trailing pipe an empty one."""
    return F.when(F.col(list_text) == "", F.array().cast("array<string>")).otherwise(F.split(F.col(list_text), r"[|]", -1))


def _with_entries(rows: DataFrame) -> DataFrame:
    """Add ``_e``, the entries of ``_list`` as ``(dst, wtext)``, and whether the line is well-formed."""
    rows = rows.withColumn("_parts", _parts("_list")).withColumn("_e", F.transform("_parts", lambda p: F.struct(
        F.substring_index(p, ",", 1).alias("dst"), F.substring_index(p, ",", -1).alias("wtext"))))
    sound = F.forall("_parts", lambda p: p.rlike(_ENTRY))
    once = F.size(F.array_distinct(F.transform("_e", lambda x: x["dst"]))) == F.size("_e")
    return rows.withColumn("_well_formed", (F.col("_id") != "") & sound & once).drop("_parts")


def _unique_id_lines(rows: DataFrame, well_formed: F.Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and rejected by the one-line-per-id rule.

    A well-formed line is valid when no other well-formed line with a
    different text has the same id; verbatim repeats of a valid line are
    kept (and later collapsed) rather than rejected. Only the ids that break
    the rule are joined with the lines, so no table of all ids has to travel.
    """
    marked = rows.withColumn("_wf", well_formed)
    several = (
        marked.where("_wf")
        .groupBy("_id")
        .agg(F.countDistinct("_line").alias("_variants"))
        .where("_variants > 1")
    )
    joined = marked.join(several, on="_id", how="left")
    ok = F.coalesce("_wf", F.lit(False)) & F.col("_variants").isNull()
    return joined.where(ok), joined.where(~ok)


def parse_adjacency_lines(graph_lines: DataFrame) -> Parsed:
    """Adjacency lines ``id`` TAB ``[dst,weight|...]`` into edges.

    ``valid`` holds ``(src, dst, weight double, weight_exact decimal, line_id)``
    for each entry of each valid line (verbatim repeats collapsed);
    a ``[]`` line contributes its id through :func:`given_vertices`.
    """
    rows = _clean(graph_lines).withColumn("_id", F.regexp_extract("_line", _ADJ_LINE, 1))
    rows = _with_entries(rows.withColumn("_list", F.regexp_extract("_line", _ADJ_LINE, 2)))
    good, bad = _unique_id_lines(rows, F.col("_well_formed"))
    good = good.dropDuplicates(["_id"])
    edges = good.select(F.col("_id").alias("src"), F.explode("_e").alias("_x"), "line_id").select(
        "src",
        F.col("_x.dst").alias("dst"),
        F.col("_x.wtext").cast("double").alias("weight"),
        F.col("_x.wtext").cast(WEIGHT_DECIMAL).alias("weight_exact"),
    )
    rejects = bad.select("line_id", "file_name", "line")
    return Parsed(edges, rejects, good.select(F.col("_id").alias("id")))


def given_vertices(parsed: Parsed) -> DataFrame:
    """Vertices of a parsed adjacency file: every valid line id and every dst."""
    return parsed.ids.unionByName(parsed.valid.select(F.col("dst").alias("id"))).distinct()


def parse_rank_lines(rank_lines: DataFrame) -> Parsed:
    """Checkpoint lines ``id`` TAB ``score#dst,weight|...`` into rank state.

    ``valid`` holds ``(id, score, step, neighbors array<struct<dst, weight>>)``
    with neighbours sorted by dst; a line without ``#`` and links, an empty
    entry, a repeated dst or an id with two different lines is rejected.
    """
    rows = _clean(rank_lines).withColumn("_id", F.regexp_extract("_line", _RANK_LINE, 1))
    rows = _with_entries(
        rows.withColumn("_score", F.regexp_extract("_line", _RANK_LINE, 2))
        .withColumn("_list", F.regexp_extract("_line", _RANK_LINE, 3))
    )
    good, bad = _unique_id_lines(rows, F.col("_well_formed"))
    good = good.dropDuplicates(["_id"])
    valid = good.select(
        F.col("_id").alias("id"),
        F.col("_score").cast("double").alias("score"),
        F.col("step").cast("int").alias("step"),
        F.array_sort(
            F.transform("_e", lambda x: F.struct(x["dst"].alias("dst"), x["wtext"].cast("double").alias("weight")))
        ).alias("neighbors"),
    )
    return Parsed(valid, bad.select("line_id", "file_name", "step", "line"))


def parse_label_lines(label_lines: DataFrame) -> Parsed:
    """Label lines ``id`` TAB ``label`` (name or ``#ordinal``) into ``(file_name, round, id, label)``.

    One leading ``#`` of the label is removed. Within one file identical
    repeats count once and an id with two different labels is dropped from
    that file; lines with an empty label are rejected.
    """
    rows = _clean(label_lines)
    ok = F.col("_line").rlike(_LABEL_LINE)
    rows = rows.withColumn("_ok", ok)
    raw_label = F.regexp_extract("_line", _LABEL_LINE, 2)
    good = rows.where("_ok").select(
        "file_name",
        "round",
        F.regexp_extract("_line", _LABEL_LINE, 1).alias("id"),
        F.when(raw_label.startswith("#"), raw_label.substr(F.lit(2), F.length(raw_label)))
        .otherwise(raw_label)
        .alias("label"),
    )
    per_id = good.groupBy("file_name", "id").agg(
        F.first("round").alias("round"),
        F.countDistinct("label").alias("_n"),
        F.first("label").alias("label"),
    )
    valid = per_id.where(F.col("_n") == 1).select("file_name", F.col("round").cast("int"), "id", "label")
    return Parsed(valid, rows.where(~F.col("_ok")).select("line_id", "file_name", "round", "line"))
