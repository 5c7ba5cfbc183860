"""Dictionary tagging of unspaced text, and the per-line mention operators.

Matching rule (leftmost-longest, non-overlapping): scan each text left to
right; at each position take the longest dictionary term that starts there,
record it and continue after it; if none starts there, move one character
on. Matching is exact by code point: case-sensitive, no normalisation and no
word boundaries.

Three matchers implement the same rule:

``trie``
    An Aho-Corasick automaton over the dictionary, built once per Python
    worker and applied to Arrow batches by a pandas UDF. Cost is linear in
    the text length whatever the dictionary size, so it is the default.
``regex``
    A Java regular expression: the quoted terms, longest first, as one
    alternation, run by ``regexp_extract_all`` inside whole-stage code
    generation. No Python, but each position tries every branch, so cost
    grows with the dictionary; good for small dictionaries.
``join``
    For dictionaries too large to ship to every task: every (position,
    length) substring of a line, for the term lengths that occur, is joined
    with the dictionary, and the longest match per position is chosen before
    a greedy left-to-right pass per line. No collect of the dictionary at
    all, at the price of expanding the text.

``auto`` ships the dictionary to the tasks only after checking its size.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cograph.workers import ship_package

# Largest dictionary (terms, and total characters) shipped to every task;
# larger dictionaries are matched by the join matcher.
MAX_SHIPPED_TERMS = 2_000_000
MAX_SHIPPED_CHARS = 64_000_000

_AUTOMATA: dict[tuple, object] = {}


def _automaton(key: tuple, terms: list[str]):
    auto = _AUTOMATA.get(key)
    if auto is None:
        import ahocorasick

        auto = ahocorasick.Automaton()
        for t in terms:
            auto.add_word(t, len(t))
        auto.make_automaton()
        _AUTOMATA.clear()
        _AUTOMATA[key] = auto
    return auto


def leftmost_longest(auto, text: str | None) -> list[str]:
    """Apply the matching rule with an Aho-Corasick automaton.

    ``iter`` reports every occurrence of every term; the longest per start
    position is kept and a greedy pass from the left picks non-overlapping
    matches.
    """
    if not text:
        return []
    longest: dict[int, int] = {}
    for end, size in auto.iter(text):
        start = end - size + 1
        if longest.get(start, 0) < size:
            longest[start] = size
    out: list[str] = []
    pos = 0
    for start in sorted(longest):
        if start >= pos:
            size = longest[start]
            out.append(text[start:start + size])
            pos = start + size
    return out


def _trie_column(text: Column, terms: list[str], spark) -> Column:
    ship_package(spark)
    bc = spark.sparkContext.broadcast(terms)
    key = (len(terms), hashlib.sha1("\n".join(terms).encode("utf-8")).hexdigest())

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def tag(texts: pd.Series) -> pd.Series:
        auto = _automaton(key, bc.value)
        return pd.Series([leftmost_longest(auto, t) for t in texts])

    if not terms:
        return F.array().cast(T.ArrayType(T.StringType()))
    # Declared nondeterministic only so the optimiser never copies the call
    # into a later filter, which would tag every line twice.
    return tag.asNondeterministic()(text)


def _java_quote(term: str) -> str:
    return "".join("\\" + ch if (ch.isascii() and not ch.isalnum()) else ch for ch in term)


def alternation_pattern(terms: list[str]) -> str:
    """One Java regex that applies the matching rule: terms longest first."""
    ordered = sorted(set(terms), key=lambda t: (-len(t), t))
    return "|".join(_java_quote(t) for t in ordered)


def _regex_column(text: Column, terms: list[str]) -> Column:
    if not terms:
        return F.array().cast(T.ArrayType(T.StringType()))
    pattern = alternation_pattern(terms)
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        F.array().cast(T.ArrayType(T.StringType())),
    )


def _collect_terms(terms: DataFrame, check: bool) -> list[str] | None:
    """The dictionary as a list, or None when it is too large to ship."""
    if check:
        stats = terms.agg(F.count("*").alias("n"), F.sum(F.length("term")).alias("c")).first()
        if stats["n"] > MAX_SHIPPED_TERMS or (stats["c"] or 0) > MAX_SHIPPED_CHARS:
            return None
    return sorted(r["term"] for r in terms.select("term").collect())


def _joined_occurrences(lines: DataFrame, key_cols: list[str], terms: DataFrame) -> DataFrame:
    """Every place of every term, for dictionaries of any size: ``(key_cols..., pos, len, term)``, places from 1."""
    # The distinct term lengths are few (bounded by the longest name).
    lens = sorted(r["len"] for r in terms.select(F.length("term").alias("len")).distinct().collect())
    len_array = F.array(*[F.lit(n) for n in lens]).cast("array<int>")
    # Every (position, length) candidate of each line, for the lengths in use.
    cand = (
        lines.where(F.length("text") > 0)
        .select(*key_cols, "text", F.explode(F.sequence(F.lit(1), F.length("text"))).alias("pos"))
        .select(*key_cols, "text", "pos", F.explode(len_array).alias("len"))
        .where(F.col("pos") + F.col("len") - 1 <= F.length("text"))
        .select(*key_cols, "pos", "len", F.substring(F.col("text"), F.col("pos"), F.col("len")).alias("term"))
    )
    return cand.join(terms, on="term", how="inner").select(*key_cols, "pos", "len", "term")


def _join_matches(lines: DataFrame, key_cols: list[str], terms: DataFrame) -> DataFrame:
    """Matcher for dictionaries of any size: the longest term of each place, then a pass from the left."""
    hits = _joined_occurrences(lines, key_cols, terms)
    best = hits.groupBy(*key_cols, "pos").agg(F.max_by("term", "len").alias("term"), F.max("len").alias("len"))
    per_line = best.groupBy(*key_cols).agg(
        F.array_sort(F.collect_list(F.struct("pos", "len", "term"))).alias("hits")
    )
    # Greedy pass: keep a hit when it starts at or after the end of the last kept one.
    greedy = F.aggregate(
        "hits",
        F.struct(F.lit(1).alias("next"), F.array().cast("array<string>").alias("out")),
        lambda acc, h: F.when(
            h["pos"] >= acc["next"],
            F.struct((h["pos"] + h["len"]).alias("next"), F.concat(acc["out"], F.array(h["term"])).alias("out")),
        ).otherwise(acc),
        lambda acc: acc["out"],
    )
    return per_line.select(*key_cols, greedy.alias("mentions"))


def extract_mentions(
    lines: DataFrame,
    terms: DataFrame,
    order: str = "text",
    method: str = "auto",
    keep_empty: bool = False,
    key_cols: tuple[str, ...] = ("file_path", "line_no"),
) -> DataFrame:
    """Tag each line with the dictionary terms it contains.

    ``lines`` needs a ``text`` column (other columns are kept); ``terms`` a
    ``term`` column of distinct names. Adds ``mentions array<string>`` in text
    order (``order="text"``) or sorted by code point (``order="sorted"``),
    repeats kept, and drops lines without a mention unless ``keep_empty``.
    ``key_cols`` identify a line; only the ``join`` matcher needs them.
    """
    if method not in ("auto", "trie", "regex", "join"):
        raise ValueError(f"unknown matcher {method!r}")
    spark = lines.sparkSession
    word_list = None if method == "join" else _collect_terms(terms, check=method == "auto")
    if word_list is None:
        keys = list(key_cols)
        matched = _join_matches(lines.select(*keys, "text"), keys, terms)
        tagged = lines.join(matched, on=keys, how="left").withColumn(
            "mentions", F.coalesce("mentions", F.array().cast("array<string>"))
        )
    elif method == "regex":
        tagged = lines.withColumn("mentions", _regex_column(F.col("text"), word_list))
    else:
        tagged = lines.withColumn("mentions", _trie_column(F.col("text"), word_list, spark))
    if order == "sorted":
        tagged = tagged.withColumn("mentions", F.array_sort("mentions"))
    elif order != "text":
        raise ValueError(f"unknown order {order!r}")
    if not keep_empty:
        tagged = tagged.where(F.size("mentions") > 0)
    return tagged


def distinct_mentions(mentions: DataFrame) -> DataFrame:
    """Each distinct name of a line once, sorted by code point."""
    return mentions.withColumn("mentions", F.array_sort(F.array_distinct("mentions")))


def mention_pairs(mentions: DataFrame, keep: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """All ordered pairs ``(src, dst)`` of distinct names sharing a line.

    A line with k distinct names gives k(k-1) rows, generated inside the task
    that holds the line (no shuffle).
    """
    names = F.array_distinct("mentions")
    return (
        mentions.select(*keep, names.alias("_n"))
        .where(F.size("_n") > 1)
        .select(*keep, F.explode("_n").alias("src"), "_n")
        .select(*keep, "src", F.explode("_n").alias("dst"))
        .where(F.col("src") != F.col("dst"))
    )


def name_occurrences(mentions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line and distinct name with its number of occurrences ``k``.

    ``(keep..., name, k)``; lines are distinct, so counting these rows per
    name gives the lines mentioning it and summing ``k`` its occurrences,
    with no distinct aggregate.
    """
    per_name = F.transform(
        F.array_distinct("mentions"),
        lambda n: F.struct(n.alias("name"), F.size(F.filter("mentions", lambda m: m == n)).alias("k")),
    )
    return mentions.select(*keep, F.explode(per_name).alias("_x")).select(*keep, "_x.name", "_x.k")


def lost_occurrences(text: str | None, hits: list[tuple[int, int]]) -> dict[tuple[str, str], int]:
    """How often each term is lost to the match that covers its first character.

    ``hits`` are start and length of every occurrence of every term in ``text``.
    """
    longest: dict[int, int] = {}
    for start, size in hits:
        longest[start] = max(size, longest.get(start, 0))
    lost: dict[tuple[str, str], int] = {}
    match, end = -1, 0
    for start, size in sorted(hits):
        if start >= end:
            match, end = start, start + longest[start]
        if (start, start + size) != (match, end):
            pair = (text[start:start + size], text[match:end])
            lost[pair] = lost.get(pair, 0) + 1
    return lost


def shadowed_mentions(
    lines: DataFrame, terms: DataFrame, method: str = "auto", key_cols: tuple[str, ...] = ("file_path", "line_no")
) -> DataFrame:
    """Which terms lose occurrences to which matches that overlap them: ``(term, winner, lost, lines)``.

    A term occurs wherever its characters stand. An occurrence that
    :func:`extract_mentions` does not record is lost to the one match that
    covers its first character (else the scan would have taken it). ``lost``
    counts occurrences, ``lines`` the lines with at least one. ``method`` is
    ``trie``, ``join`` or ``auto``, as there.
    """
    if method not in ("auto", "trie", "join"):
        raise ValueError(f"unknown matcher {method!r}")
    spark = lines.sparkSession
    word_list = None if method == "join" else _collect_terms(terms, check=method == "auto")
    ship_package(spark)
    kind = "array<struct<term: string, winner: string, n: long>>"

    def listed(lost: dict[tuple[str, str], int]) -> list[dict]:
        return [{"term": t, "winner": w, "n": n} for (t, w), n in lost.items()]

    if word_list is None:
        keys = list(key_cols)
        hits = _joined_occurrences(lines.select(*keys, "text"), keys, terms).groupBy(*keys).agg(
            F.collect_list(F.col("pos") - 1).alias("starts"), F.collect_list("len").alias("sizes"))

        @F.pandas_udf(kind)
        def resolved(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.Series:
            return pd.Series([listed(lost_occurrences(t, list(zip(a.tolist(), b.tolist())))) for t, a, b in zip(texts, starts, sizes)])

        found = lines.join(hits, on=keys).select(resolved("text", "starts", "sizes").alias("x"))
    else:
        bc = spark.sparkContext.broadcast(word_list)
        key = ("overlaps", len(word_list), hashlib.sha1("\n".join(word_list).encode("utf-8")).hexdigest())

        @F.pandas_udf(kind)
        def scanned(texts: pd.Series) -> pd.Series:
            if not bc.value:
                return pd.Series([[] for _ in texts])
            auto = _automaton(key, bc.value)
            return pd.Series([listed(lost_occurrences(t, [(end - size + 1, size) for end, size in auto.iter(t)] if t else [])) for t in texts])

        found = lines.select(scanned("text").alias("x"))
    return found.select(F.inline("x")).groupBy("term", "winner").agg(
        F.sum("n").alias("lost"), F.count(F.lit(1)).alias("lines"))
