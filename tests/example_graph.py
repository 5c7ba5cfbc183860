"""The small worked example: two files, eight names, known answers."""

from __future__ import annotations

from pyspark.sql import types as T

TERMS = ["Ann", "Anna", "Bob", "Cy", "Dee", "Eve", "Zed", "Unused"]

LINES = [
    ("a", "x/a.v1.txt", 1, "Bob met Ann and Bob left"),
    ("a", "x/a.v1.txt", 2, "AnnaBobCy"),
    ("a", "x/a.v1.txt", 3, "nobody here"),
    ("a", "x/a.v1.txt", 4, "Ann, Bob"),
    ("b", "x/b.txt", 1, "Dee saw Eve"),
    ("b", "x/b.txt", 2, "Zed alone"),
]

LINE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

COUNTS = {
    ("Ann", "Bob"): 2, ("Anna", "Bob"): 1, ("Anna", "Cy"): 1, ("Bob", "Cy"): 1, ("Dee", "Eve"): 1,
}

STEP15 = {"Ann": 0.8025442, "Anna": 0.8289002, "Bob": 1.5396554, "Cy": 0.8289002, "Dee": 1.0, "Eve": 1.0}
STEP1 = {"Ann": 0.575, "Anna": 0.7875, "Bob": 1.85, "Cy": 0.7875, "Dee": 1.0, "Eve": 1.0}
SYNC1 = {"Ann": "Bob", "Anna": "Bob", "Bob": "Ann", "Cy": "Anna", "Dee": "Eve", "Eve": "Dee"}
SYNC2 = {"Ann": "Ann", "Anna": "Ann", "Bob": "Bob", "Cy": "Ann", "Dee": "Dee", "Eve": "Eve"}
SYNC14 = {"Ann": "Ann", "Anna": "Ann", "Bob": "Ann", "Cy": "Ann", "Dee": "Dee", "Eve": "Eve"}
SYNC15 = {"Ann": "Ann", "Anna": "Ann", "Bob": "Ann", "Cy": "Ann", "Dee": "Eve", "Eve": "Dee"}
ASYNC = {"Ann": 3, "Anna": 3, "Bob": 3, "Cy": 3, "Dee": 6, "Eve": 6}


def frames(spark):
    lines = spark.createDataFrame(LINES, LINE_SCHEMA)
    terms = spark.createDataFrame([(t,) for t in TERMS], "term string")
    return lines, terms
