"""The corpus: one row per distinct text line, with the source it belongs to.

Lines are the co-occurrence unit. A delivered line table may hold exact copies
(same ``line_id``) and re-sent lines (same file and line number under a new id),
so loading keeps one row per ``(file_path, line_no)``: the earliest delivery,
ties to the smallest ``line_id``. The choice is a window ``row_number`` over
the line key (one hash exchange and one sort, no partial aggregation that
could not shrink mostly-unique keys anyway).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cograph.functions.text import source_name, strip_one_cr


def corpus_lines(book_lines: DataFrame) -> DataFrame:
    """Distinct corpus lines: ``(source, file_path, line_no, text)``.

    ``text`` loses one trailing CR and is otherwise kept as stored (a leading
    BOM stays, null stays null). ``source`` is the file name up to its first
    dot; files of the same name in different folders share a source.
    """
    first = Window.partitionBy("file_path", "line_no").orderBy(
        F.col("arrived_at").asc(), F.col("line_id").asc()
    )
    return (
        book_lines.select("line_id", "file_path", "line_no", "text", "arrived_at")
        .withColumn("_rn", F.row_number().over(first))
        .where(F.col("_rn") == 1)
        .select(
            source_name("file_path").alias("source"),
            "file_path",
            "line_no",
            strip_one_cr("text").alias("text"),
        )
    )


CORPUS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])


def number_file_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the 1-based line number of each row within its file.

    ``lines`` carries ``file_path``, ``_block`` (the start offset of the file
    split the row was read from) and ``_mid`` (``monotonically_increasing_id``
    taken right after the scan, so it rises with line order inside a split).
    Each split's first id and line count form a table with one row per
    split; a window over a file's splits (a few per file, never its lines)
    turns the counts into offsets, and a join adds them back.
    """
    splits = lines.groupBy("file_path", "_block").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (
        lines.join(splits.select("file_path", "_block", "_first", "_offset"), on=["file_path", "_block"])
        .withColumn("line_no", (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
        .drop("_block", "_mid", "_first", "_offset")
    )


def read_corpus(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Scan a folder of UTF-8 text files by line.

    Returns ``(source, file_path, line_no, text)``. Lines end at LF only, so a
    CR of a CRLF file stays on the line and is then removed as in
    :func:`corpus_lines`. Files are split across tasks like any text scan;
    line numbers are restored by :func:`number_file_lines`. Paths are decoded
    from Spark's percent-encoding while a literal ``+`` is kept.
    """
    raw = (
        spark.read.option("recursiveFileLookup", str(recursive).lower())
        .text(path, lineSep="\n")
        .select(
            F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mid"),
            F.col("value").alias("text"),
        )
    )
    return number_file_lines(raw).select(
        source_name("file_path").alias("source"),
        "file_path",
        "line_no",
        strip_one_cr("text").alias("text"),
    )
