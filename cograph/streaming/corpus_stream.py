"""Structured Streaming jobs over delivered corpus lines.

Delivered lines arrive as Parquet files of ``book_lines`` rows in a landing
folder. Every job first drops repeated deliveries of a line with a
stateful ``dropDuplicates`` on ``(file_path, line_no)`` — no watermark, since
copies may arrive days late — so each distinct line is processed once. The
streaming checkpoint holds that state and the source offsets, so a restart
after a stop neither loses nor repeats a line.

Tables kept up to date by aggregations are written by ``foreachBatch`` as a
change log: each micro-batch writes the rows it changed into a new
``batch=<id>/attempt=<uuid>`` folder. A batch replayed after a failure
writes the same rows again under another attempt; readers take one finished attempt
per batch and the newest batch per key (:func:`read_latest`), so nothing is
counted twice and nothing written earlier is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cograph.operators import community, rank
from cograph.operators.graph import cooccurrence_counts, normalize_weights
from cograph.operators.mentions import extract_mentions, name_occurrences
from cograph.functions.text import source_name, strip_one_cr
from cograph.sources.tables import SCHEMAS
from cograph.storage import paths_like

PARTITIONS_KEY = "spark.sql.shuffle.partitions"
STATE_PARTS_PER_CORE = 2


def line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivered ``book_lines`` rows as a stream, in arrival order of the files."""
    reader = spark.readStream.schema(SCHEMAS["book_lines"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def distinct_line_stream(rows: DataFrame) -> DataFrame:
    """Each distinct line once, whenever its first delivery arrives: ``(source, file_path, line_no, text)``."""
    return rows.dropDuplicates(["file_path", "line_no"]).select(
        source_name("file_path").alias("source"),
        "file_path",
        "line_no",
        strip_one_cr("text").alias("text"),
    )


def _start(spark: SparkSession, df_writer, checkpoint: str, once: bool) -> StreamingQuery:
    """Start a query with state in as many parts as keep every core busy.

    Each micro-batch opens and commits every part of the state, also those without
    new rows, so with many parts a small batch takes as long as a large one. Spark
    fixes their number when a checkpoint is new; a restart keeps it.
    """
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    given = spark.conf.get(PARTITIONS_KEY)
    spark.conf.set(PARTITIONS_KEY, min(int(given), STATE_PARTS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        return w.start()  # the query takes a copy of the settings
    finally:
        spark.conf.set(PARTITIONS_KEY, given)


def tag_stream(
    rows: DataFrame, terms: DataFrame, output: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Append each distinct line's mentions to a Parquet table, exactly once.

    The file sink's commit log and the checkpoint make the output exactly
    once across restarts.
    """
    tagged = extract_mentions(distinct_line_stream(rows), terms).select(
        "source", "file_path", "line_no", "mentions"
    )
    writer = tagged.writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(rows.sparkSession, writer, checkpoint, once)


def _attempt_path(target: str, batch_id: int) -> str:
    return f"{target}/batch={batch_id}/attempt=a{uuid.uuid4().hex}"


def _change_log_writer(spark: SparkSession, target: str, after=None):
    """Writes each micro-batch to the change log, then calls ``after(spark, batch_id)``.

    ``after`` gets the caller's session: in that of a stream with state, Spark turns
    adaptive execution off, and every round of a loop would run its tiny joins and
    write its tables in as many parts as the state has.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(_attempt_path(target, batch_id))
        if after is not None:
            after(spark, batch_id)

    return write


def _finished(spark: SparkSession, path: str) -> DataFrame:
    """Rows of one finished attempt per batch, with their ``batch``.

    An attempt whose write was cut short has no ``_SUCCESS`` file and isn't
    read; finished attempts of a batch hold the same rows.
    """
    marks = paths_like(spark, f"{path}/batch=*/attempt=*/_SUCCESS")
    chosen = {m.split("/")[-3]: m.removesuffix("/_SUCCESS") for m in sorted(marks)}
    if not chosen:
        raise FileNotFoundError(f"no finished batch in {path}")
    return spark.read.option("basePath", path).parquet(*chosen.values()).drop("attempt")


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row per key of a change log written by these jobs."""
    newest = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return _finished(spark, path).withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r", "batch")


def pair_count_stream(
    rows: DataFrame, terms: DataFrame, output: str, checkpoint: str, once: bool = True, after=None
) -> StreamingQuery:
    """Keep ``(src, dst, cnt)`` current: a streaming count over distinct lines.

    The aggregation state lives in the checkpoint; every micro-batch writes
    the pairs whose counts changed to the change log at ``output``.
    """
    mentions = extract_mentions(distinct_line_stream(rows), terms)
    counts = cooccurrence_counts(mentions)
    writer = counts.writeStream.outputMode("update").foreachBatch(_change_log_writer(rows.sparkSession, output, after))
    return _start(rows.sparkSession, writer, checkpoint, once)


def mention_total_stream(
    rows: DataFrame, terms: DataFrame, output: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keep ``(name, lines, mentions)`` current for every mentioned name."""
    mentions = extract_mentions(distinct_line_stream(rows), terms)
    totals = name_occurrences(mentions).groupBy("name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("k").cast("long").alias("mentions")
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(_change_log_writer(rows.sparkSession, output))
    return _start(rows.sparkSession, writer, checkpoint, once)


def ranking_refresh_stream(
    rows: DataFrame,
    terms: DataFrame,
    counts_output: str,
    ranking_output: str,
    checkpoint: str,
    rel_error: float = 1e-6,
    once: bool = True,
) -> StreamingQuery:
    """Keep converged PageRank scores of the growing graph current.

    After each micro-batch updates the pair counts, the ranking is solved
    again to ``rel_error``, starting from the previous scores (new vertices
    start at 1.0), and written as that batch's ranking. A restart resumes
    from the stored counts and the newest stored ranking.
    """

    def refresh(spark: SparkSession, batch_id: int) -> None:
        counts = read_latest(spark, counts_output, ["src", "dst"])
        graph = normalize_weights(counts)
        ranked = paths_like(spark, f"{ranking_output}/batch=*/attempt=*/_SUCCESS")
        previous = latest_ranking(spark, ranking_output) if ranked else None
        scores = rank.pagerank_converged(graph, rel_error=rel_error, initial=previous)
        scores.write.parquet(_attempt_path(ranking_output, batch_id))

    return pair_count_stream(rows, terms, counts_output, checkpoint, once, after=refresh)


def latest_ranking(spark: SparkSession, ranking_output: str) -> DataFrame:
    """Scores of the newest refresh."""
    log = _finished(spark, ranking_output)
    newest = log.agg(F.max("batch")).first()[0]
    return log.where(F.col("batch") == newest).select("id", "score")


def community_refresh_stream(
    rows: DataFrame,
    terms: DataFrame,
    counts_output: str,
    labels_output: str,
    checkpoint: str,
    rounds: int = 15,
    once: bool = True,
) -> StreamingQuery:
    """Keep synchronous label-propagation communities of the growing graph current.

    After each micro-batch updates the pair counts, synchronous propagation
    (own-name start, count votes, at most ``rounds`` rounds) runs on the
    current graph and its labels are written as that batch's labels. The
    result after the last batch equals a batch run on all lines.
    """

    def refresh(spark: SparkSession, batch_id: int) -> None:
        counts = read_latest(spark, counts_output, ["src", "dst"])
        labels = community.lpa_sync(counts, max_iterations=rounds)
        labels.write.parquet(_attempt_path(labels_output, batch_id))

    return pair_count_stream(rows, terms, counts_output, checkpoint, once, after=refresh)


def latest_labels(spark: SparkSession, labels_output: str) -> DataFrame:
    """Labels of the newest refresh: ``(id, label)``."""
    log = _finished(spark, labels_output)
    newest = log.agg(F.max("batch")).first()[0]
    return log.where(F.col("batch") == newest).select("id", "label")
