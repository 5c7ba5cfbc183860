"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of single words. The factorization machine
also gives every pair of terms a weight, the product of their factor vectors,
so that an insult next to the mention of a group counts for more than the two
apart.

The terms are chosen from counts that Spark takes over the labelled sample; the
machine itself is small (``TERMS`` times ``FACTORS`` numbers) and fitted to a
sample of at most ``SAMPLE_PER_LABEL`` documents of either label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm.word_hashes import NOT_ALPHANUMERIC, in_blocks, word_hashes
from cograph.sources.tables import read_table
from cograph.storage import materialize
from cograph.workers import ship_package

HASH_BITS = 20
SAMPLE_PER_LABEL = 4_000
TERMS = 512
FACTORS = 4
# Least log-likelihood ratio between a term and toxic texts for a term to be used.
# Terms that are commoner in other texts are left out: they mostly tell long from short.
LEAST_ASSOCIATION = 15.0


@dataclass(frozen=True)
class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of factor products)."""

    terms: np.ndarray  # hashed terms, one for each row of weights and factors
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        """A score from 0 to 1 for each text; null and empty texts get that of a text without known terms."""
        column = np.full(1 << HASH_BITS, -1, np.int32)
        column[self.terms] = np.arange(len(self.terms))
        out = []
        for block in in_blocks(texts):
            rows, terms = distinct_terms(block)
            known = column[terms]
            rows, known = rows[known >= 0], known[known >= 0]
            total = np.bincount(rows, self.weights[known], len(block)) + self.bias
            for f in self.factors.T:
                v = f[known]
                total += (np.bincount(rows, v, len(block)) ** 2 - np.bincount(rows, v * v, len(block))) / 2
            out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return np.concatenate(out) if out else np.zeros(0)


def distinct_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text number and hashed term, each once."""
    words, first = word_hashes(texts, NOT_ALPHANUMERIC)
    rows = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(first))
    pairs = np.unique(rows << HASH_BITS | (words >> np.uint64(64 - HASH_BITS)).astype(np.int64))
    return pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)


def fit(present: np.ndarray, toxic: np.ndarray, terms: np.ndarray, *, steps: int = 800,
        rate: float = 0.1, penalty: float = 1e-4, pair_penalty: float = 5e-3) -> FactorizationMachine:
    """Fit by gradient descent with adaptive steps on the log loss.

    ``present`` is 1 where a text (row) has a term (column). The two labels
    weigh the same however rare one is, so a score of 0.5 means no evidence either way.
    Pairs are held back more than single terms, so that they explain only what
    single terms cannot.
    """
    rng = np.random.default_rng(0)
    x, y = present.astype(np.float32), toxic.astype(np.float32)
    weigh = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())).astype(np.float32)
    bias, w = np.zeros(1, np.float32), np.zeros(x.shape[1], np.float32)
    v = rng.normal(0, 0.05, (x.shape[1], FACTORS)).astype(np.float32)
    seen = [np.full(p.shape, 1e-8, np.float32) for p in (bias, w, v)]
    for _ in range(steps):
        summed = x @ v
        total = bias + x @ w + (summed**2 - x @ v**2).sum(1) / 2
        off = weigh * (1 / (1 + np.exp(-np.clip(total, -30, 30))) - y)
        slopes = (off.sum(keepdims=True), x.T @ off + penalty * w,
                  x.T @ (off[:, None] * summed) - v * (x.T @ off)[:, None] + pair_penalty * v)
        for p, g, s in zip((bias, w, v), slopes, seen):
            s += g * g
            p -= rate * g / np.sqrt(s)
    return FactorizationMachine(terms, float(bias[0]), w, v)


def train(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic",
          sample_per_label: int = SAMPLE_PER_LABEL) -> FactorizationMachine:
    """Learn from the documents that ``labels`` marks 1 or 0.

    At most ``sample_per_label`` label rows of either kind are used, chosen by a
    hash of the key. Rows without key, label or document are passed over. With
    no row of one kind the score is the share of the other for every text, and
    0 without any labels.
    """
    spark = docs.sparkSession
    ship_package(spark)
    marked = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_y")).where("_key is not null and _y in (0, 1)")
    counts = {r["_y"]: r["count"] for r in marked.groupBy("_y").count().collect()}
    if len(counts) < 2:
        prior = 0.999999 if 1 in counts else 0.000001
        return FactorizationMachine(np.zeros(0, np.int64), float(np.log(prior / (1 - prior))), np.zeros(0), np.zeros((0, FACTORS)))
    order = [F.xxhash64("_key"), F.col("_key"), F.col("_y")]
    sample = marked.where("_y = 1").orderBy(*order).limit(sample_per_label).unionAll(
        marked.where("_y = 0").orderBy(*order).limit(sample_per_label))

    @F.pandas_udf("array<int>")
    def terms_of(texts: pd.Series) -> pd.Series:
        out = []
        for block in in_blocks(texts):
            rows, terms = distinct_terms(block)
            out += np.split(terms.astype(np.int32), np.searchsorted(rows, np.arange(1, len(block))))
        return pd.Series(out, dtype=object)

    # The sample has a stated number of rows, so every task can hold its keys.
    chosen = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(sample), "_key")
    rows = materialize(chosen.select("_key", "_y", terms_of("_text").alias("_terms")))
    n1, n0 = (rows.where(f"_y = {k}").count() for k in (1, 0))
    found = (
        rows.select("_y", F.explode("_terms").alias("term")).groupBy("term")
        .agg(F.sum("_y").alias("a"), F.sum(1 - F.col("_y")).alias("b"))
        .withColumn("g", _association(F.col("a"), F.col("b"), n1, n0))
        .where((F.col("g") >= LEAST_ASSOCIATION) & (F.col("a") * n0 > F.col("b") * n1)).orderBy(F.desc("g"), "term").limit(TERMS).collect()
    )
    terms = np.array(sorted(r.term for r in found), np.int64)
    used = F.array_intersect("_terms", F.array(*[F.lit(int(t)) for t in terms]) if len(terms) else F.array().cast("array<int>"))
    fitted = rows.select("_y", used.alias("used")).collect()
    present = np.zeros((len(fitted), len(terms)), np.float32)
    for i, r in enumerate(fitted):
        present[i, np.searchsorted(terms, r.used)] = 1
    toxic = np.array([r["_y"] for r in fitted])
    return fit(present, toxic, terms)


def _association(a: Column, b: Column, n1: int, n0: int) -> Column:
    """Log-likelihood ratio of a term that ``a`` of n1 toxic and ``b`` of n0 other texts have."""
    def part(k: Column, expected: Column) -> Column:
        return F.when(k > 0, k * F.log(k / expected)).otherwise(0.0)

    n, has = F.lit(float(n1 + n0)), a + b
    return 2 * (part(a, has * n1 / n) + part(b, has * n0 / n)
                + part(n1 - a, (n - has) * n1 / n) + part(n0 - b, (n - has) * n0 / n))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, *, text: str = "text", into: str = "score") -> DataFrame:
    """Add the model's score of every whole text; nothing but the text is looked at."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(list(texts)))

    return docs.withColumn(into, scored(F.col(text)))


def documents_toxicity(spark: SparkSession, tables_dir: str, *, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of one third of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    model = train(docs, labels.where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
