"""Quality scores by the votes of the most similar labelled texts.

A text becomes a vector of hashed terms: its words, and short runs of its
outline (letters, capitals, digits, spaces and each punctuation mark), which
tell prose from tables, shouting and symbol noise. Terms weigh more the rarer
they are in the whole corpus. A singular value decomposition of labelled texts
turns these vectors into latent-semantic ones of ``DIMENSIONS`` numbers. Every
text is compared with all labelled texts by exact cosines, in blocks, and the
most similar ones vote with their similarity.

At most ``SAMPLE`` labelled texts are used, so what the tasks share has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm.word_hashes import in_blocks, mixed, word_hashes
from cograph.sources.tables import read_table
from cograph.workers import ship_package

SAMPLE = 6_000
DIMENSIONS = 64
VOTERS = 15
# Columns for hashed words and for hashed runs of the outline.
WORD_BITS = 11
OUTLINE_BITS = 11
OUTLINE_RUN = 4
# Columns for the order of magnitude of the number of words, and for words said twice running.
SIZES = 31
TERMS = (1 << WORD_BITS) + (1 << OUTLINE_BITS) + SIZES + 1
# Texts whose vectors are made at once.
TEXTS_AT_ONCE = 256


def _outline_signs() -> np.ndarray:
    """A number for each byte: one for small letters and all of other scripts, capitals, digits and white space, else its own."""
    signs = np.arange(256, dtype=np.uint8)
    signs[128:] = signs[97:123] = 97
    signs[65:91], signs[48:58], signs[[32, *range(9, 14)]] = 65, 48, 32
    return signs


def term_counts(texts: list[bytes]) -> np.ndarray:
    """How often each text (line) has each term (column)."""
    words, first = word_hashes(texts)
    n_words = np.diff(first)
    row = np.repeat(np.arange(len(texts)), n_words)
    columns = [(words >> np.uint64(64 - WORD_BITS)).astype(np.int64)]
    rows = [row]

    # The outline, with each run of one sign written once.
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    signs = _outline_signs()[joined]
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    kept = np.flatnonzero(np.diff(signs, prepend=0))
    signs, row = signs[kept].astype(np.uint64), np.searchsorted(starts, kept, "right") - 1
    runs = len(signs) - OUTLINE_RUN + 1
    if runs > 0:
        code = sum(signs[k:k + runs] << np.uint64(8 * k) for k in range(OUTLINE_RUN))
        inside = row[:runs] == row[OUTLINE_RUN - 1:]
        columns.append((mixed(code[inside]) >> np.uint64(64 - OUTLINE_BITS)).astype(np.int64) + (1 << WORD_BITS))
        rows.append(row[:runs][inside])

    again = np.flatnonzero(words[1:] == words[:-1])
    again = again[rows[0][again] == rows[0][again + 1]]
    columns += [TERMS - 2 - np.frexp(n_words)[1], np.full(len(again), TERMS - 1)]
    rows += [np.arange(len(texts)), rows[0][again]]
    places = np.concatenate(rows) * TERMS + np.concatenate(columns)
    return np.bincount(places, minlength=len(texts) * TERMS).reshape(len(texts), TERMS)


@dataclass(frozen=True)
class NeighbourVotes:
    """Labelled latent-semantic vectors and what it takes to place other texts among them."""

    rarity: np.ndarray  # weight of each term
    axes: np.ndarray  # terms by dimensions
    vectors: np.ndarray  # one of length 1 for each labelled text
    labels: np.ndarray
    voters: int = VOTERS

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Latent-semantic vectors of texts given by their term counts."""
        return _of_length_one(_weighed(counts, self.rarity) @ self.axes)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Share of the votes for label 1, from 0 to 1; a null text is empty.

        Every labelled text at least as similar as the ``voters``-th votes, so
        ties don't depend on any order. High similarities count much more than
        middling ones. A text like none has the share of label 1 among all.
        """
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        out = []
        for block in in_blocks(texts):
            for start in range(0, len(block), TEXTS_AT_ONCE):
                # Rounded, so that the last bits, which depend on the block, decide nothing.
                alike = np.round(self.place(term_counts(block[start:start + TEXTS_AT_ONCE])) @ self.vectors.T, 5)
                nth = max(0, alike.shape[1] - self.voters)
                least = np.partition(alike, nth, axis=1)[:, nth:nth + 1]
                votes = np.where(alike >= least, np.maximum(alike, 0), 0).astype(np.float64) ** 8
                total = votes.sum(1)
                share = (votes @ self.labels) / np.where(total > 0, total, 1)
                out.append(np.clip(np.where(total > 0, share, self.labels.mean()), 0, 1))
        return np.concatenate(out) if out else np.zeros(0)


def _of_length_one(x: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(x, axis=1, keepdims=True)
    return x / np.where(length > 0, length, 1)


def _weighed(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return _of_length_one(np.log1p(counts.astype(np.float32)) * rarity)


def latent_axes(weighed: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The leading right singular vectors, by power iteration on a random subspace that is the same each time."""
    q = np.random.default_rng(0).normal(size=(weighed.shape[1], dimensions + 10)).astype(np.float32)
    for _ in range(5):
        q, _ = np.linalg.qr(weighed.T @ (weighed @ q))
    return (q @ np.linalg.svd(weighed @ q, full_matrices=False)[2].T)[:, :dimensions]


def term_rarity(docs: DataFrame, *, text: str = "text") -> np.ndarray:
    """Logarithm of how few of all texts have each term. Tasks count on their own; a row for each task and term is added up."""
    ship_package(docs.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, n = np.zeros(TERMS + 1, np.int64), 0
        for batch in batches:
            for block in in_blocks(t.as_py() for t in batch.column(0)):
                for start in range(0, len(block), TEXTS_AT_ONCE):
                    having[:TERMS] += (term_counts(block[start:start + TEXTS_AT_ONCE]) > 0).sum(0)
            n += len(batch)
        having[TERMS] = n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS + 1)), pa.array(having)], ["term", "n"])

    rows = docs.select(text).mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    having = np.zeros(TERMS + 1)
    having[rows.term] = rows.n
    return np.log((having[TERMS] + 1) / (having[:TERMS] + 1)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality",
          sample: int = SAMPLE, dimensions: int = DIMENSIONS, voters: int = VOTERS) -> NeighbourVotes:
    """Place labelled texts among each other.

    Of the rows of ``labels`` that say 1 or 0, at most ``sample`` are used,
    chosen by a hash of the key. Rows without key, label or document are passed
    over. The rarity of terms comes from all of ``docs``. Without any labelled
    text every score is 0.5.
    """
    ship_package(docs.sparkSession)
    marked = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_y")).where("_key is not null and _y in (0, 1)")
    # The sample has a stated number of rows, so every task can hold its keys.
    chosen = marked.orderBy(F.xxhash64("_key"), "_key", "_y").limit(sample)

    @F.pandas_udf("terms array<int>, counts array<int>")
    def terms_of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for block in in_blocks(texts):
            for start in range(0, len(block), TEXTS_AT_ONCE):
                for counts in term_counts(block[start:start + TEXTS_AT_ONCE]):
                    terms = np.flatnonzero(counts)
                    rows.append((terms.astype(np.int32), counts[terms].astype(np.int32)))
        return pd.DataFrame(rows, columns=["terms", "counts"])

    found = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")
    found = found.select("_key", "_y", terms_of("_text").alias("t")).select("_key", "_y", "t.*").toArrow().to_pandas()
    # In one order, whatever the partitions, so that the model is the same each time.
    found["_all"] = [t.tobytes() + c.tobytes() for t, c in zip(found.terms, found["counts"])]
    found = found.sort_values(["_key", "_y", "_all"])
    counts = np.zeros((len(found), TERMS), np.float32)
    for row, terms, n in zip(counts, found.terms, found["counts"]):
        row[terms] = n
    rarity = term_rarity(docs, text=text)
    weighed = _weighed(counts, rarity)
    axes = latent_axes(weighed, dimensions) if len(found) else np.zeros((TERMS, dimensions), np.float32)
    return NeighbourVotes(rarity, axes, _of_length_one(weighed @ axes), found._y.to_numpy(np.float64), voters)


def score_quality(docs: DataFrame, model: NeighbourVotes, *, text: str = "text", into: str = "score") -> DataFrame:
    """Add the share of votes for good quality of every whole text; nothing but the text is looked at.

    Repeated rows and other columns pass through, but for one already named ``into``.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(list(texts)))

    return docs.withColumn(into, scored(F.col(text)))


def documents_quality_votes(spark: SparkSession, tables_dir: str, *, threshold: float = 0.5) -> DataFrame:
    """Quality of every document, by a model that has not seen the labels of one third of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
