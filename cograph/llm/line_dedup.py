"""Removes passages that repeat across documents, by windows of three lines.

Every three consecutive lines of a document form a window, and each window has
a hash. A window found more than once in the corpus stays where it occurs first
(by document id and position); the lines that later occurrences cover are
removed, overlapping ones together. What counts is the length of the whole run of
consecutive windows, so a long passage goes however short its lines are. Lines
are also cut after sentence and clause marks, and white space around them does
not count, so text whose line breaks stand after other marks still matches. A
line break inside a clause makes other lines, which do not match. Clauses that a
few sentences happen to share stay: only a long passage may begin or end inside
a sentence, of a shorter one the whole sentences go.

Only DataFrame functions are used. The windows travel as hashes, and their
first occurrence is found with partial aggregates, so a line that a third of
the corpus repeats is no burden to any one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.sources.tables import read_table
from cograph.storage import materialize

# Where a line is cut: at line breaks, and after marks that end a sentence or clause.
LINE_ENDS = r"(?<=[\n ])(?<=\n|[.!?;:,|] )"
SENTENCE_END = r"(\n|[.!?|] )$"
WHITE_SPACE = " \t\n\r\f\v"
WINDOW = 3
# Runs of windows with fewer characters are left alone: a few short phrases repeat by chance.
LEAST_CHARS = 60
# Runs of so many characters, about 40 words, go whole, also where they begin or end inside a sentence.
LONG_CHARS = 240


def split_lines(text: Column) -> Column:
    """The lines of a text, each with the white space that ends it, so that joining them restores it."""
    return F.split(text, LINE_ENDS)


def _windows(docs: DataFrame) -> DataFrame:
    """``doc, line, hash``: the windows of each document, by the number of their first line."""
    lines = F.transform(split_lines(F.col("text")), lambda x: F.trim(x, F.lit(WHITE_SPACE)))
    # As elements of an array, the hashes are worked out once for each line and not for every window.
    each = F.array(F.transform(lines, lambda x: F.xxhash64(x)))
    windows = F.transform(each, lambda x: F.when(F.size(x) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(x) - WINDOW),
        lambda i: F.xxhash64(*[x[i + k] for k in range(WINDOW)]))))[0]
    return docs.select("doc", F.posexplode(windows).alias("line", "hash"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc, runs``: the first line and the number of lines of each run of repeated windows, in order.

    Windows that begin on consecutive lines form a run. Documents without any are left out.
    ``docs`` has a unique ``doc`` and a ``text``.
    """
    windows = materialize(_windows(docs))  # used twice: to find repeats, and to find where they are
    place = F.struct("doc", "line")
    repeated = materialize(windows.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("_n")).where("_n > 1").select("hash", "first"))
    later = windows.join(repeated, "hash").where(place != F.col("first"))
    starts = later.groupBy("doc").agg(F.array_sort(F.collect_set("line")).alias("starts"))

    def as_runs(x: Column) -> Column:
        size = F.size(x)
        begins = F.filter(x, lambda s, i: (i == 0) | (F.get(x, i - 1) != s - 1))
        ends = F.filter(x, lambda s, i: (i == size - 1) | (F.get(x, i + 1) != s + 1))
        return F.zip_with(begins, ends, lambda b, e: F.struct(b.alias("start"), (e - b + WINDOW).alias("lines")))

    return starts.select("doc", F.transform(F.array("starts"), as_runs)[0].alias("runs"))


def without_runs(text: Column, runs: Column) -> Column:
    """The text without the lines of its runs.

    Runs under ``LONG_CHARS`` characters are first cut down to whole sentences,
    and stay if that leaves fewer than ``LEAST_CHARS``. What stays are the
    stretches from the end of one run to the start of the next; runs that overlap
    or touch have none between them.
    """
    def chars(lines: Column, r: Column) -> Column:
        return F.aggregate(F.slice(lines, r.start + 1, r["lines"]), F.lit(0), lambda n, x: n + F.length(F.trim(x)))

    def long_enough(parts: Column) -> Column:
        lines = parts.lines

        def ends_sentence(i: Column) -> Column:
            """Whether a sentence ends with line ``i``; the text's start and end count, too."""
            return (i < 0) | (i >= F.size(lines) - 1) | F.coalesce(F.get(lines, i).rlike(SENTENCE_END), F.lit(False))

        def whole_sentences(r: Column) -> Column:
            # Ends of sentences from just before the run to its last line; the stretch between the outer two goes.
            ends = F.array(F.filter(F.sequence(r.start - 1, r.start + r["lines"] - 1), ends_sentence))
            return F.transform(ends, lambda e: F.struct(
                (F.coalesce(F.array_min(e), r.start - 1) + 1).alias("start"),
                F.coalesce(F.array_max(e) - F.array_min(e), F.lit(0)).alias("lines")))[0]

        fitted = F.transform(parts.runs, lambda r: F.when(chars(lines, r) >= LONG_CHARS, r).otherwise(whole_sentences(r)))
        return F.struct(lines.alias("lines"), F.filter(fitted, lambda r: (r["lines"] > 0) & (chars(lines, r) >= LEAST_CHARS)).alias("runs"))

    def rest(parts: Column) -> Column:
        stretches = F.arrays_zip(
            F.concat(F.array(F.lit(0)), F.transform(parts.runs, lambda r: r.start + r["lines"])).alias("from"),
            F.concat(parts.runs.start, F.array(F.size(parts.lines))).alias("to"))
        return F.array_join(F.transform(stretches, lambda r: F.array_join(
            F.slice(parts.lines, r["from"] + 1, F.greatest(r.to - r["from"], F.lit(0))), "")), "")

    # As an element of an array, the split text is worked out once and not for every stretch.
    parts = F.array(F.struct(split_lines(text).alias("lines"), runs.alias("runs")))
    return F.transform(F.transform(parts, long_enough), rest)[0]


def remove_repeated_lines(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Take later occurrences of repeated three-line windows out of the texts.

    The text column is replaced and all others pass through. Every occurrence
    but the first goes, also within one document, as far as :func:`without_runs`
    says; of rows that repeat a key, all lose the lines that
    any of them should lose. Null texts stay null,
    texts of fewer than three lines and rows without a key stay as they are,
    and an empty table stays empty. A text whose every line goes becomes empty.
    """
    removed = repeated_lines(docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("doc is not null"))
    # Names longer than any of the table's can't clash with them.
    doc, runs = (name + "_" * max(map(len, docs.columns)) for name in ("doc", "runs"))
    joined = docs.join(removed.select(F.col("doc").alias(doc), F.col("runs").alias(runs)), F.col(key) == F.col(doc), "left")
    return joined.withColumn(text, F.when(F.col(runs).isNull(), F.col(text)).otherwise(
        without_runs(F.col(text), F.col(runs)))).drop(doc, runs)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the passages removed that an earlier document has."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))
