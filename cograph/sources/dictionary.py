"""The name dictionary: a clean set of distinct terms from raw list lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.functions.text import strip_one_bom, strip_white_space


def clean_terms(raw: DataFrame, column: str = "raw_term") -> DataFrame:
    """One row per distinct cleaned term: ``(term)``.

    A leading BOM is removed, then all leading and trailing Unicode white
    space; null and empty results are dropped. Comparison is exact by code
    point, so case and Unicode normal form are kept as written.
    """
    term = strip_white_space(strip_one_bom(F.col(column)))
    return (
        raw.select(term.alias("term"))
        .where(F.col("term").isNotNull() & (F.length("term") > 0))
        .distinct()
    )


def dictionary_terms(name_list: DataFrame) -> DataFrame:
    """Terms of a ``name_list`` table (all list files pooled)."""
    return clean_terms(name_list, "raw_term")


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Terms of one or more plain list files, one name per line."""
    return clean_terms(spark.read.text(path).withColumnRenamed("value", "raw_term"))
