"""Declared schemas of the stored input tables and a reader that uses them.

Schemas are declared, never inferred, so a scan reads only the columns a plan
needs and a malformed file fails fast instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "book_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]),
    "name_list": T.StructType([
        T.StructField("entry_id", T.LongType()),
        T.StructField("list_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("raw_term", T.StringType()),
    ]),
    "count_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "graph_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
    "rank_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "label_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "documents": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; known tables use their declared schema."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)
