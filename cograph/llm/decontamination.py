"""Finds benchmark questions in documents, also with other names and numbers.

Texts are turned into templates: runs of capitalised words, whole numbers and
units of measure become the placeholders ``<name>``, ``<number>`` and ``<unit>``,
so a value of more words moves nothing. Windows of template words are joined by
hash. Where a document has most windows of a question in their right places, or
a few words off since some were put in or left out, the words behind the placeholders are compared:
a question that was asked with other values has one value for each original
value throughout, while a chance likeness has not.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cograph.sources.tables import read_table
from cograph.storage import materialize

WINDOW = 8
# Windows with fewer ordinary words say too little to be looked for.
LEAST_WORDS = 4
# Share of a question's windows that a document must have.
LEAST_SHARE = 0.5
# Windows of a question may be this many words off from each other.
NEAR = WINDOW - 1
# What parts words: white space and punctuation marks.
PARTING = r"\s.,;:!?\"()\[\]{}"
# Units of measure that become a placeholder after a number.
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams pound pounds ounce ounces ton tons "
         "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
         "month months year years cent cents dollar dollars euro euros percent degree degrees").split()


# Runs of capitalised words, numbers with the marks inside them, and other words.
NAMES = rf"\p{{Lu}}[^{PARTING}]*+(?:\s++\p{{Lu}}[^{PARTING}]*+)*+"
NUMBER = rf"[^{PARTING}\p{{L}}]*\d(?:[^{PARTING}]|[.,:](?=\d))*+"
WORDS = rf"{NAMES}|{NUMBER}|[^{PARTING}]++"


def words_of(text: Column) -> Column:
    """The words of a text; a run of capitalised words is one, and so is a number like 1,200."""
    return F.regexp_extract_all(text, F.lit(WORDS), F.lit(0))


def template_words(text: Column) -> Column:
    """The words of a text with placeholders, one for each word of ``words_of``."""
    def is_number(w: Column) -> Column:
        return w.rlike(r"^[^\p{L}]*\d")

    def template(words: Column) -> Column:
        return F.transform(words, lambda w, i: F.when(w.rlike(r"^\p{Lu}"), "<name>").when(is_number(w), "<number>").when(
            w.isin(UNITS) & (i > 0) & is_number(F.get(words, i - 1)), "<unit>").otherwise(w))

    # As an element of an array, the words are found once and not for every look at the one before.
    return F.transform(F.array(words_of(text)), template)[0]


def _nearest(near: Column, place: Column) -> Column:
    """Each window of the question once, with where the document has it nearest to ``place``."""
    every = F.flatten(F.transform(near, lambda n: F.transform(n.ats, lambda at: F.struct(
        at.alias("at"), F.abs(n.place - place).alias("off"), (n.place + at).alias("now_at")))))
    return F.transform(F.array(F.array_sort(every)), lambda x: F.filter(x, lambda h, i: (i == 0) | (F.get(x, i - 1)["at"] != h["at"])))[0]


def _values(slot: Column) -> Column:
    """What stands for what in a slot: word by word, or what differs if one side has more words."""
    def pair(was: Column, now: Column) -> Column:
        return F.struct(was.alias("was"), now.alias("now"))

    was, now = F.split(slot.was, r"\s+"), F.split(slot.now, r"\s+")
    gone, new = F.array_join(F.array_except(was, now), " "), F.array_join(F.array_except(now, was), " ")
    # A run at either end of the question may go on with capitalised words around it, so it
    # contradicts no other slot: the space sets its value apart.
    at_end = F.when(gone == "", F.array().cast("array<struct<was:string,now:string>>")).otherwise(F.array(pair(F.concat(F.lit(" "), gone), new)))
    return (F.when(F.size(was) == F.size(now), F.zip_with(was, now, pair)).when(slot.at_edge, at_end)
            .when(gone == "", F.array(pair(slot.was, slot.now))).otherwise(F.array(pair(gone, new))))


def _windows(template: Column) -> Column:
    """Hash of the window that begins at each word; null for texts of fewer words."""
    # As an element of an array, the word hashes are worked out once and not for every window.
    hashes = F.array(F.transform(template, lambda w: F.xxhash64(w)))
    return F.transform(hashes, lambda h: F.when(F.size(h) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[h[i + k] for k in range(WINDOW)]))))[0]


def find_questions(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", question: str = "text") -> DataFrame:
    """Each place where a document holds a benchmark question.

    Returns ``doc, item, place`` (number of the word at which the question
    begins, by most of its windows), ``share`` of the question's windows found there, and ``changed``,
    whether names, numbers or units differ. Questions of fewer than ``WINDOW``
    words cannot be told from chance and are not looked for; null texts match
    nothing. Rows that repeat a question or document are taken once. Empty
    tables give an empty result, and other columns are ignored.
    """
    asked = benchmark.select(F.col(item).alias("item"), F.col(question).alias("asked")).where("item is not null and asked is not null").distinct()
    asked = asked.withColumn("_template", template_words(F.col("asked")))
    ordinary = F.transform(F.sequence(F.lit(0), F.size("_template") - 1),
                           lambda i: F.size(F.filter(F.slice("_template", i + 1, WINDOW), lambda w: ~w.startswith("<"))))
    wanted = (
        asked.select("item", ordinary.alias("_ordinary"), F.posexplode(_windows(F.col("_template"))).alias("at", "hash"))
        .where(F.col("_ordinary")[F.col("at")] >= LEAST_WORDS).select("item", "at", "hash")
    )
    # Written first, so that Spark knows its size and sends it to all tasks only when it is small.
    wanted = materialize(wanted)
    windows_of = wanted.groupBy("item").agg(F.count("*").alias("_all"))

    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("doc is not null")
    found = texts.select("doc", F.posexplode(_windows(template_words(F.col("text")))).alias("_at", "hash")).join(wanted, "hash")
    placed = found.groupBy("doc", "item", (F.col("_at") - F.col("at")).alias("place")).agg(F.collect_set("at").alias("_ats"))
    around = Window.partitionBy("doc", "item").orderBy("place").rangeBetween(-NEAR, NEAR)
    near = placed.withColumn("_near", F.collect_list(F.struct("place", "_ats")).over(around)).select(
        "doc", "item", "place", F.transform("_near", lambda n: F.struct(n.place.alias("place"), n._ats.alias("ats"))).alias("_near"))
    most = F.array_max(F.transform("_near", lambda n: F.struct(F.size(n.ats).alias("n"), (-n.place).alias("first"))))
    likely = materialize(
        near.where(F.col("place") == -most["first"]).withColumn("_hits", _nearest(F.col("_near"), F.col("place"))).join(windows_of, "item")
        .withColumn("share", F.size("_hits") / F.col("_all")).where(F.col("share") >= LEAST_SHARE).select("doc", "item", "place", "share", "_hits"))

    # Word for word, but only inside windows that were found: elsewhere the document has text of its own.
    compared = (
        texts.join(likely.select("doc").distinct(), "doc", "left_semi").distinct()
        .select("doc", words_of(F.col("text")).alias("now")).join(likely, "doc")
        .join(asked.select("item", words_of(F.col("asked")).alias("was"), F.col("_template").alias("was_t")), "item")
    )
    slots = F.filter(F.flatten(F.transform("_hits", lambda h: F.transform(F.sequence(F.lit(0), F.lit(WINDOW - 1)), lambda k: F.struct(
        F.get("was_t", h["at"] + k).alias("was_t"), F.get("was", h["at"] + k).alias("was"), F.get("now", h.now_at + k).alias("now"),
        ((h["at"] + k == 0) | (h["at"] + k == F.size("was") - 1)).alias("at_edge"))))),
        lambda s: s.was_t.startswith("<"))
    values = F.array_distinct(F.flatten(F.transform(F.array_distinct(slots), _values)))
    return (
        compared.select("doc", "item", "place", "share", values.alias("_values"))
        .where(F.size("_values") == F.size(F.array_distinct("_values.was")))
        .select("doc", "item", "place", "share", F.exists("_values", lambda v: v.was != v.now).alias("changed"))
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a question of the benchmark, with the question."""
    found = find_questions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.groupBy(F.col("doc").alias("doc_id"), F.col("item").alias("item_id")).agg(
        F.max("share").alias("share"), F.min("changed").alias("changed"))
