"""Groups of near-duplicate texts by an inverted join of MinHash signatures.

Every text has a set of distinct word shingles and a signature of
``COORDINATES`` minima. Two texts agree in about as many coordinates as their
sets are alike, so those worth comparing agree in ``least_matches`` at least.

* Texts with equal sets form one class; only one of each goes on.
* A class is posted under its rarest coordinate-value pairs. Two signatures that
  agree in ``least_matches`` coordinates have ``COLLISIONS`` pairs in common
  among the ``COORDINATES - least_matches + COLLISIONS`` rarest of each, so the
  frequent ones, from passages that many texts quote, need no posting.
* Two classes that meet under ``COLLISIONS`` pairs are compared. Under a pair
  that more than ``LARGE`` classes have, everything is compared with the most
  typical class alone, which ties a large group of copies together with as many
  comparisons as it has members.
* Classes under such a pair that this leaves in different groups get a longer
  signature, whose coordinates are posted several at a time. A group of texts
  that were all changed in different places then yields few candidates, though
  all its members are somewhat alike.
* Candidates that agree in ``least_matches`` coordinates are confirmed on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm.components import connected_components
from cograph.llm.word_hashes import in_blocks, mixed, window_hashes, word_hashes
from cograph.sources.tables import read_table
from cograph.storage import materialize
from cograph.workers import ship_package

SHINGLE_WORDS = 5
COORDINATES = 128
COLLISIONS = 8
LARGE = 20
# Runs of coordinates of the longer signature.
BANDS = 1000
# Pair frequencies are counted in so many slots; their order decides what is posted.
FREQUENCY_BITS = 18


def least_matches(percent: int) -> int:
    """Coordinates in which all but one in 600,000 pairs of that similarity agree at least."""
    p = percent / 100
    return int(COORDINATES * p - 4.65 * math.sqrt(COORDINATES * p * (1 - p)))


def band_width(percent: int) -> int:
    """Length of a run so that all but one in 20,000 pairs of that similarity share one of ``BANDS`` runs."""
    return int(math.log(10 / BANDS) / math.log(min(percent, 95) / 100))


_ODD = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, sorted within each, and where each text's begin (and the total).

    A text of fewer words than a shingle has one, of all its words; one without words has none.
    """
    words, first = word_hashes(texts)
    counts = np.diff(first)
    windows = window_hashes(words, SHINGLE_WORDS)
    text_of = np.repeat(np.arange(len(texts)), np.maximum(counts - SHINGLE_WORDS + 1, 0))
    at = np.arange(len(text_of)) + np.repeat(first[:-1] - np.cumsum(np.append(0, np.maximum(counts - SHINGLE_WORDS + 1, 0)))[:-1],
                                             np.maximum(counts - SHINGLE_WORDS + 1, 0))
    shingles = windows[at]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        whole = [window_hashes(words[first[i]:first[i + 1]], counts[i])[0] for i in short]
        shingles, text_of = np.append(shingles, np.array(whole, np.uint64)), np.append(text_of, short)
    order = np.lexsort((shingles, text_of))
    shingles, text_of = shingles[order], text_of[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text_of[1:] != text_of[:-1])
    shingles, text_of = shingles[new], text_of[new]
    return shingles, np.searchsorted(text_of, np.arange(len(texts) + 1))


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The upper half of the least value of each scrambled set, for every text that has shingles."""
    begins = starts[:-1][np.diff(starts) > 0]
    out = np.empty((len(begins), COORDINATES), np.uint32)
    for k in range(COORDINATES if len(begins) else 0):
        out[:, k] = np.minimum.reduceat((shingles * _ODD[k]) >> np.uint64(32), begins)
    return out


def _signed(docs: DataFrame) -> DataFrame:
    """``id, n_shingles, digest, signature`` of each row of (id, text)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for block in in_blocks(batch["text"]):
                shingles, starts = shingle_sets(block)
                sizes = np.diff(starts)
                has = sizes > 0
                once, again = (np.add.reduceat(mixed(shingles + np.uint64(k)), starts[:-1][has]) if has.any() else np.zeros(0, np.uint64)
                               for k in (1, 2))
                digest = np.full(len(block), None, object)
                digest[has] = [a.tobytes() + b.tobytes() for a, b in zip(once, again)]
                signature = np.full(len(block), None, object)
                signature[has] = [row.tobytes() for row in signatures(shingles, starts)]
                yield pd.DataFrame({"id": batch["id"].iloc[at:at + len(block)].to_numpy(), "n_shingles": sizes, "digest": digest, "signature": signature})
                at += len(block)

    return docs.mapInPandas(run, "id long, n_shingles long, digest binary, signature binary")


def _pairs_of(signature: bytes) -> np.ndarray:
    """One number for each coordinate and its value."""
    return mixed(np.frombuffer(signature, np.uint32).astype(np.uint64) + (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)))


def _postings(classes: DataFrame, matches: int) -> DataFrame:
    """``pair, id, typical``: each class under its rarest coordinate-value pairs."""
    shift = np.uint64(64 - FREQUENCY_BITS)

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for s in batch["signature"]:
                total[_pairs_of(s) >> shift] += 1
        used = np.flatnonzero(total)
        yield pd.DataFrame({"slot": used, "n": total[used]})

    counted = classes.select("signature").mapInPandas(slots, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    frequency = np.zeros(1 << FREQUENCY_BITS, np.int64)
    frequency[counted.slot] = counted.n
    shared = classes.sparkSession.sparkContext.broadcast(frequency)

    def posted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = COORDINATES - matches + COLLISIONS
        for batch in batches:
            pairs, typical = [], []
            for s in batch["signature"]:
                own = _pairs_of(s)
                often = shared.value[own >> shift]
                pairs.append(own[np.lexsort((own, often))[:n]])
                typical.append(np.log(often).sum())
            yield pd.DataFrame({"pair": np.concatenate(pairs).view(np.int64) if pairs else np.zeros(0, np.int64),
                                "id": np.repeat(batch["id"].to_numpy(), n), "typical": np.repeat(typical, n)})

    return classes.select("id", "signature").mapInPandas(posted, "pair long, id long, typical double")


def _full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, shingles`` of the texts with the given ids."""
    @F.pandas_udf("array<long>")
    def full_set(texts: pd.Series) -> pd.Series:
        out = []
        for block in in_blocks(texts):
            shingles, starts = shingle_sets(block)
            out += np.split(shingles.view(np.int64), starts[1:-1])
        return pd.Series(out, dtype=object)

    return docs.join(ids.distinct(), "id", "left_semi").dropDuplicates(["id"]).select("id", full_set("text").alias("shingles"))


def _both(pairs: DataFrame, values: DataFrame, value: str) -> DataFrame:
    """Add the value of either side as ``_a`` and ``_b``."""
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("id").alias(side), F.col(value).alias(f"_{side}")), side)
    return pairs


def _agreeing(candidates: DataFrame, classes: DataFrame, matches: int) -> DataFrame:
    """The candidates (a, b) whose signatures agree in enough coordinates."""
    @F.pandas_udf("int")
    def agreeing(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), np.uint32).reshape(-1, COORDINATES) for s in (a, b))
        return pd.Series((x == y).sum(1))

    return materialize(_both(candidates, classes, "signature").where(agreeing("_a", "_b") >= matches).select("a", "b"))


def _alike(likely: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are alike on their full sets."""
    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        def test(x: np.ndarray, y: np.ndarray) -> bool:
            common = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * common >= percent * (len(x) + len(y) - common)
        return pd.Series([test(x, y) for x, y in zip(a, b)], dtype=bool)

    return materialize(_both(likely, sets, "shingles").where(alike("_a", "_b")).select("a", "b"))


def _bands(sets: DataFrame, width: int) -> DataFrame:
    """``band, id, group``: each class of (id, group, shingles) under its runs of coordinates."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scramble = mixed(np.arange(1, BANDS * width + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch.iloc[first:first + 500]
                shingles = np.concatenate(rows["shingles"].to_list()).view(np.uint64)
                begins = np.cumsum([0] + [len(x) for x in rows["shingles"]])[:-1]
                keys = np.empty((len(rows), BANDS), np.uint64)
                for b in range(BANDS):
                    key = np.full(len(rows), b, np.uint64)
                    for k in range(b * width, (b + 1) * width):
                        key = mixed(key + np.minimum.reduceat((shingles * scramble[k]) >> np.uint64(32), begins))
                    keys[:, b] = key
                yield pd.DataFrame({"band": keys.ravel().view(np.int64), "id": np.repeat(rows["id"].to_numpy(), BANDS),
                                    "group": np.repeat(rows["group"].to_numpy(), BANDS)})

    return sets.select("id", "group", "shingles").mapInPandas(run, "band long, id long, group long")


def _pair(x: Column, y: Column) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def near_duplicate_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """Group texts whose shingle sets have at least ``percent`` per cent of their union in common.

    Returns one row for each row of ``docs``: ``id, n_shingles, component_id``
    (the smallest id that can be reached over such links, its own included).
    Null and empty texts are linked with nothing. Rows that repeat an id should
    repeat its text, too; each keeps its row. An empty table gives an empty
    result, and other columns are ignored. ``percent`` should be at least 80:
    below that the signatures may miss links.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed = materialize(_signed(texts))
    first = F.min(F.struct("id", "signature")).alias("_first")
    classes = materialize(signed.where("digest is not null").groupBy("digest").agg(first).select("digest", "_first.*"))

    matches = least_matches(percent)
    posted = materialize(_postings(classes, matches))
    hubs = posted.groupBy("pair").agg(F.max(F.struct("typical", F.col("id").alias("hub"))).alias("_h"), F.count("*").alias("_n")).where("_n > 1")
    shared = materialize(posted.join(hubs.select("pair", "_h.hub", "_n"), "pair").select("pair", "id", "hub", "_n"))
    few, many = shared.where(F.col("_n") <= LARGE), shared.where(F.col("_n") > LARGE)
    met = few.select("pair", F.col("id").alias("a")).join(few.select("pair", F.col("id").alias("b")), "pair").where("a < b")
    candidates = met.groupBy("a", "b").count().where(F.col("count") >= COLLISIONS).select("a", "b").unionAll(
        many.where("id <> hub").select(*_pair(F.col("id"), F.col("hub")))).distinct()
    likely = _agreeing(candidates, classes, matches)
    sets = materialize(_full_sets(texts, likely.select(F.explode(F.array("a", "b")).alias("id")).unionAll(many.select("id"))))
    links = _alike(likely, sets, percent)

    tied = materialize(connected_components(links))
    grouped = many.join(tied, "id", "left").select("pair", "id", F.coalesce("component", "id").alias("group"))
    several = grouped.groupBy("pair").agg(F.min("group").alias("_a"), F.max("group").alias("_b")).where("_a <> _b").select("pair")
    apart = grouped.join(several, "pair", "left_semi").select("id", "group").distinct()
    bands = materialize(_bands(sets.join(apart, "id"), band_width(percent)))
    mixed_bands = bands.groupBy("band").agg(F.min("group").alias("_a"), F.max("group").alias("_b")).where("_a <> _b").select("band")
    bands = bands.join(mixed_bands, "band", "left_semi")
    others = bands.select("band", F.col("id").alias("other"), F.col("group").alias("_other"))
    across = bands.join(others, "band").where(F.col("group") < F.col("_other")).select(*_pair(F.col("id"), F.col("other"))).distinct()
    # A shared run of coordinates says more than the short signature, so these go straight to their full sets.
    links = links.unionAll(_alike(across, sets, percent))

    groups = connected_components(links)
    classed = classes.select("digest", "id").join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("_component"))
    return signed.join(classed, "digest", "left").select("id", "n_shingles", F.coalesce("_component", "id").alias("component_id"))


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document; the document with the smallest id of each is kept."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
