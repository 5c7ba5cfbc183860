"""Merge pair-count files into a maintained table as they arrive, each file once.

Deliveries of ``count_lines`` rows land as Parquet files in a folder. A
streaming query picks them up; each micro-batch parses the lines and appends
them to the store under their file name and line number. Reading the maintained
table takes every line of a file once and sums up the pairs. A file may
therefore come in several parts, in any order, more than once, or be cut short
and delivered again: no line is lost and none counts twice. Nothing that was
merged before is read again when a delivery comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cograph.sources.parsers import parse_count_lines
from cograph.sources.tables import SCHEMAS

STORE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("cnt", T.LongType()),
])


def merge_delivery(delivery: DataFrame, store: str) -> None:
    """Append the valid lines of one delivery of ``count_lines`` rows to the store."""
    parse_count_lines(delivery).valid.select(*STORE_SCHEMA.names).write.mode("append").parquet(store)


def count_file_stream(
    spark: SparkSession, landing: str, store: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Merge every delivery landing in ``landing`` into ``store``."""
    rows = spark.readStream.schema(SCHEMAS["count_lines"]).parquet(landing)
    writer = (
        rows.writeStream.foreachBatch(lambda batch, _id: merge_delivery(batch, store))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def merged_counts(spark: SparkSession, store: str) -> DataFrame:
    """The maintained table: ``(src, dst, cnt, files)`` summed over the distinct lines of all files."""
    return (
        spark.read.schema(STORE_SCHEMA).parquet(store).dropDuplicates(["file_name", "line_no"])
        .groupBy("src", "dst")
        .agg(F.sum("cnt").cast("long").alias("cnt"), F.count_distinct("file_name").alias("files"))
    )
