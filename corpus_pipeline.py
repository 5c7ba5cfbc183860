"""A corpus pipeline: from raw documents to token ids of a clean training set.

Each stage is a function of ``(spark, docs, tables_dir)``. Its result is
written as Parquet and read back before the next stage, so a lost executor
costs at most the work of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm.byte_bpe import encode_texts
from cograph.llm.decontamination import find_questions
from cograph.llm.line_dedup import remove_repeated_lines
from cograph.llm.near_duplicates import near_duplicate_groups
from cograph.llm.quality import judge_quality
from cograph.sources.tables import read_table
from cograph.storage import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or the perplexity band of their language."""
    return judge_quality(docs).where("quality.kept").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that an earlier document has; documents with nothing else go."""
    kept = remove_repeated_lines(docs).where(F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicate_groups(docs, percent=80)
    copies = materialize(groups.where("id <> component_id").select(F.col("id").alias("doc_id")))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a question of the benchmark."""
    leaks = find_questions(docs, read_table(spark, tables_dir, "benchmark")).select(F.col("doc").alias("doc_id")).distinct()
    return docs.join(materialize(leaks), "doc_id", "left_anti").select(*docs.columns)


def encode_as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", "lang", "source", F.col("tokens.ids").alias("ids"), F.size("tokens.ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
