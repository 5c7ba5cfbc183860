"""Katz backoff language model of words.

An n-gram that was seen in training has its Good-Turing discounted share of its
context. What the discounts free goes to the words not seen there, in
proportion to their probability after the next shorter context. The weight that
does this is worked out from the sums over all words seen in a context, so that
the probabilities of each context add up to one. Words that training never had
count as one further word.

Neither the model nor the corpus has to fit anywhere, nor is either moved n-gram
by n-gram. Texts are packed into blocks. A block asks for each of its distinct
n-grams once, in sorted arrays dealt by ranges of hashes; whoever has a range adds
up the counts of all blocks and answers in the order of the question. Contexts are
summed up in the same way, from what each block knows of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm.word_hashes import in_blocks, mixed, word_hashes
from cograph.sources.tables import read_table
from cograph.storage import materialize, new_run_dir, remove_own_dir, shuffles_removed
from cograph.workers import ship_package

ORDER = 2
# Counts above this are reliable and keep their share.
LARGEST_DISCOUNTED = 5
TEXT_END = np.uint64(1)
TEXT_START = np.uint64(2)
# N-grams of texts in one block, and about as many as one range of hashes gets from all blocks.
BLOCK_ROWS = 1 << 19
RANGE_ROWS = 1 << 21
ANSWER = "kind string, part int, block long, whole binary, real binary"


@dataclass(frozen=True)
class KatzModel:
    """The n-grams to learn from, as ``text_ngrams`` gives them, and the longest length."""

    ngrams: DataFrame
    order: int


def _extended(context: np.ndarray, token: np.ndarray) -> np.ndarray:
    """The n-grams that these contexts make with these last words."""
    return mixed(context * np.uint64(0x9E3779B97F4A7C15) + token)


def _ngram_names(order: int) -> list[str]:
    return ["g1"] + [f"{x}{k}" for k in range(2, order + 1) for x in "gc"]


def _ngrams_of(batches: Iterator[pd.DataFrame], order: int) -> Iterator[pd.DataFrame]:
    """The rows of ``text_ngrams``, in the order of the text; further columns of a text are repeated."""
    for batch in batches:
        at, others = 0, batch.drop(columns="text")
        for block in in_blocks(batch["text"]):
            words, first = word_hashes(block)
            ends = first[1:]
            token = np.insert(words, ends, TEXT_END)
            text_of = np.repeat(np.arange(len(block)), np.diff(first) + 1)
            begins = first[:-1] + np.arange(len(block))
            columns, context = {"g1": token}, None
            for k in range(2, order + 1):
                before = np.roll(token if context is None else context, 1)
                before[begins] = TEXT_START
                context = before if context is None else mixed(before * np.uint64(31) + np.roll(token, 1))
                columns[f"g{k}"], columns[f"c{k}"] = _extended(context, token), context
            _, place, n = np.unique(mixed(columns[f"g{order}"] + text_of.astype(np.uint64)), return_index=True, return_counts=True)
            in_order = np.argsort(place)
            place, n = place[in_order], n[in_order]
            rows = others.iloc[at + text_of[place]].reset_index(drop=True)
            yield rows.assign(n=n, **{k: columns[k][place].view(np.int64) for k in _ngram_names(order)})
            at += len(block)


def text_ngrams(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Distinct n-grams of each row of (id, text): ``id, n, g1, g2, c2, ...``.

    ``g`` identifies the last words up to each length and ``c`` the context
    without the last word; ``n`` is how often the longest occurs in the text.
    Every text ends with one end token, an empty or null one has only that.
    """
    return docs.select("id", "text").mapInPandas(
        lambda batches: _ngrams_of(batches, order), "id long, n long, " + ", ".join(f"{k} long" for k in _ngram_names(order)))


def _packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes; the bytes of equal weight stand together, so small numbers take little."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zlib.compress(planes.tobytes(), 1)


def _unpacked(packed: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def _packed_keys(ascending: np.ndarray) -> bytes:
    return _packed(np.diff(ascending, prepend=np.uint64(0)))


def _unpacked_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(packed, np.uint64), dtype=np.uint64)


BLOCKS = "ids array<long>, learned array<boolean>, asked array<boolean>, sizes array<long>, n binary, known binary, words binary"


def _blocks_of(batches: Iterator[pd.DataFrame], order: int) -> Iterator[pd.DataFrame]:
    """Rows of ``text_ngrams`` with ``learned`` and ``asked``, many to a row.

    ``ids``, ``learned``, ``asked`` and ``sizes`` describe runs of n-grams of one text.
    """
    names = ["g1"] + [f"c{k}" for k in range(2, order + 1)]

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        codes, ids = pd.factorize(rows["id"], use_na_sentinel=False)
        learned, asked = rows["learned"].to_numpy(bool), rows["asked"].to_numpy(bool)
        begins = np.flatnonzero(np.diff(codes * 4 + learned * 2 + asked, prepend=-1))
        known, place = np.unique(np.concatenate([rows[w].to_numpy(np.int64).view(np.uint64) for w in names]), return_inverse=True)
        words = place.astype(np.int32).reshape(order, -1)
        # The word before is nearly always that of the row before, which leaves zeros.
        words[1:2, 1:] -= words[0, :-1]
        return pd.DataFrame({
            "ids": [[None if pd.isna(i) else int(i) for i in ids[codes[begins]]]], "learned": [learned[begins]], "asked": [asked[begins]],
            "sizes": [np.diff(begins, append=len(rows))], "n": [_packed(rows["n"].to_numpy(np.int64))], "known": [_packed_keys(known)],
            "words": [_packed(words.ravel())]})

    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch[["id", "n", *names, "learned", "asked"]])
        size += len(batch)
        if size >= BLOCK_ROWS:
            yield packed(pd.concat(waiting, ignore_index=True))
            waiting, size = [], 0
    if size:
        yield packed(pd.concat(waiting, ignore_index=True))


class _Block:
    """The n-grams of one block: ``keys[kind]`` are the distinct ones, ``place[kind]`` tells which each row has."""

    def __init__(self, row: pd.Series, order: int):
        self.n = _unpacked(row["n"], np.int64)
        self.run = np.repeat(np.arange(len(row["sizes"])), row["sizes"])
        self.learned = np.where(np.asarray(row["learned"], bool)[self.run], self.n, 0)
        known, words = _unpacked_keys(row["known"]), _unpacked(row["words"], np.int32).reshape(order, -1).copy()
        words[1:2, 1:] += words[0, :-1]
        self.keys, self.place = {}, {}
        for kind, at in zip(["g1", *(f"c{k}" for k in range(2, order + 1))], words):
            used = np.zeros(len(known), bool)
            used[at] = True
            self.keys[kind], self.place[kind] = known[used], (np.cumsum(used) - 1)[at]
        for k in range(2, order + 1):
            self.keys[f"g{k}"], self.place[f"g{k}"] = np.unique(_extended(known[words[k - 1]], known[words[0]]), return_inverse=True)

    def questions(self, kind: str, parts: int, whole: np.ndarray, real: np.ndarray | None = None) -> pd.DataFrame:
        """The distinct keys with what this block adds to each, by ranges of keys."""
        keys = self.keys[kind]
        cuts = np.searchsorted(keys, np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts))
        real = np.zeros((len(keys), 0)) if real is None else real
        rows = [(p, _packed_keys(k), _packed(w), _packed(r.ravel())) for p, (k, w, r) in enumerate(
            zip(np.split(keys, cuts), np.split(whole, cuts), np.split(real, cuts))) if len(k)]
        return pd.DataFrame(rows, columns=["part", "keys", "whole", "real"]).assign(kind=kind)


def _counted(rows: pd.DataFrame) -> pd.DataFrame:
    """Answer with twice the count of each n-gram, and one more to one of the blocks that have it.

    The first row also has ``tally``: distinct n-grams, their total, and how many have each small count.
    """
    keys = [_unpacked_keys(k) for k in rows["keys"]]
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    every, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    c = np.zeros(len(every), np.int64)
    np.add.at(c, place, np.concatenate([_unpacked(w, np.int64) for w in rows["whole"]]))
    answer = 2 * c[place]
    answer[first] += 1
    small = np.bincount(c[c <= LARGEST_DISCOUNTED + 1], minlength=LARGEST_DISCOUNTED + 2)
    tally = [[np.count_nonzero(c), c.sum(), *small[1:]]] + [None] * (len(rows) - 1)
    return rows[["kind", "part", "block"]].assign(whole=[_packed(a) for a in np.split(answer, cuts)], real=b"", tally=tally)


def _weighed(rows: pd.DataFrame) -> pd.DataFrame:
    """Answer with the number of words seen after each context, and the weight of those not seen there."""
    keys = [_unpacked_keys(k) for k in rows["keys"]]
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    every, place = np.unique(np.concatenate(keys), return_inverse=True)
    seen = np.zeros(len(every), np.int64)
    np.add.at(seen, place, np.concatenate([_unpacked(w, np.int64) for w in rows["whole"]]))
    real = np.concatenate([_unpacked(r, np.float64) for r in rows["real"]]).reshape(-1, 2)
    kept, lower = (np.bincount(place, real[:, i], len(every)) for i in (0, 1))
    # A context whose every count is kept whole still leaves the chance of one more.
    backoff = np.where(seen > 0, (1 - kept / (seen + 1)) / np.maximum(1 - lower, 1e-12), 1.0)
    return rows[["kind", "part", "block"]].assign(
        whole=[_packed(a) for a in np.split(seen[place], cuts)], real=[_packed(a) for a in np.split(backoff[place], cuts)])


def _discounts(small: list[int]) -> np.ndarray:
    """Good-Turing discount of each count up to the first reliable one; 1 where the counts of counts give none that is usable."""
    top = LARGEST_DISCOUNTED + 1
    found = [0, *small]
    kept = top * found[top] / found[1] if found[1] else 1.0
    out = np.ones(top + 1)
    for r in range(1, top):
        if kept < 1 and found[r] and found[r + 1]:
            d = ((r + 1) * found[r + 1] / (r * found[r]) - kept) / (1 - kept)
            if 0 < d < 1:
                out[r] = d
    return out


@dataclass(frozen=True)
class _Totals:
    """What all n-grams have in common: number and kinds of words, discounts by length, chance of an unknown word."""

    tokens: int
    words: int
    discounts: dict[int, np.ndarray]
    unknown: float

    @staticmethod
    def of(answers: DataFrame, order: int) -> _Totals:
        sums = [F.sum(F.col("tally")[i]).alias(f"t{i}") for i in range(LARGEST_DISCOUNTED + 3)]
        tallies = {r[0]: r[1:] for r in answers.where("tally is not null").groupBy("kind").agg(*sums).collect()}
        nothing = (0,) * (LARGEST_DISCOUNTED + 3)
        discounts = {k: _discounts(tallies.get(f"g{k}", nothing)[2:]) for k in range(1, order + 1)}
        words, tokens, *small = tallies.get("g1", nothing)
        # An unknown word has what the discounts free, and at least the chance of one more count.
        freed = 1 + sum((1 - discounts[1][r]) * r * m for r, m in enumerate(small, start=1))
        return _Totals(tokens, words, discounts, freed / (tokens + 1))

    def kept(self, k: int, counts: np.ndarray) -> np.ndarray:
        return self.discounts[k][np.minimum(counts, LARGEST_DISCOUNTED + 1)] * counts


def _answered(answers: pd.DataFrame) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Whole and real answers for the keys of each kind; for n-grams, real tells which are this block's to add to contexts."""
    whole, real = {}, {}
    for kind, rows in answers.sort_values("part").groupby("kind"):
        whole[kind] = np.concatenate([_unpacked(w, np.int64) for w in rows["whole"]])
        if kind.startswith("c"):
            real[kind] = np.concatenate([_unpacked(r, np.float64) for r in rows["real"]])
        else:
            whole[kind], real[kind] = whole[kind] // 2, whole[kind] % 2
    return whole, real


def _share(block: _Block, whole: dict[str, np.ndarray], totals: _Totals, k: int) -> np.ndarray:
    """Probability of the last ``k`` words of each row as training saw them; 0 if it did not."""
    kept = totals.kept(k, whole[f"g{k}"])[block.place[f"g{k}"]]
    return kept / ((totals.tokens if k == 1 else whole[f"c{k}"][block.place[f"c{k}"]]) + 1)


def _context_questions(order: int, k: int, parts: int, totals: _Totals) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = _Block(blocks.iloc[0], order)
        whole, real = _answered(answers)
        counts, context = whole[f"g{k}"], block.place[f"c{k}"]
        size = len(block.keys[f"c{k}"])
        seen = np.zeros(size, np.int64)
        np.add.at(seen, context, block.learned)
        # Each n-gram adds to its context once, in one block.
        mine = (counts > 0) & (real[f"g{k}"] > 0)
        row_of = np.empty(len(counts), np.int64)
        row_of[block.place[f"g{k}"]] = np.arange(len(context))
        own = row_of[mine]
        sums = [totals.kept(k, counts[mine]), _share(block, whole, totals, k - 1)[own]]
        added = np.column_stack([np.bincount(context[own], x, size) for x in sums])
        return block.questions(f"c{k}", parts, seen, added).assign(block=blocks["block"].iloc[0])

    return run


def _block_scores(order: int, totals: _Totals) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = blocks.iloc[0]
        block = _Block(row, order)
        whole, real = _answered(answers)
        count = whole["g1"][block.place["g1"]]
        chance = np.where(count > 0, _share(block, whole, totals, 1), totals.unknown)
        for k in range(2, order + 1):
            share = _share(block, whole, totals, k)
            chance = np.where(share > 0, share, chance * real[f"c{k}"][block.place[f"c{k}"]])
        base = np.log10((count + 1) / (totals.tokens + totals.words + 1))
        sums = {"n_tokens": block.n, "n_known": np.where(count > 0, block.n, 0), "base_score": block.n * base, "score": block.n * np.log10(chance)}
        runs = pd.DataFrame({"id": pd.array(row["ids"], "Int64"), **{name: np.bincount(block.run, x, len(row["ids"])) for name, x in sums.items()}})
        return runs[np.asarray(row["asked"], bool)].astype({"n_tokens": "int64", "n_known": "int64"})

    return run


def learn_and_score(rows: DataFrame, order: int = ORDER) -> DataFrame:
    """``id, n_tokens, n_known, base_score, score, train_tokens`` of each text that is ``asked`` for.

    ``rows`` has (id, text) or the columns of ``text_ngrams``, and ``learned`` and
    ``asked``: the model learns from the rows that are ``learned``; a text may be both.
    ``score`` is the log10 probability of the text, ``base_score`` that of
    single words with one added to every count.
    """
    spark = rows.sparkSession
    whole_texts = "text" in rows.columns

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _blocks_of(_ngrams_of(batches, order) if whole_texts else batches, order)

    folder = new_run_dir(spark, "katz")
    with shuffles_removed(spark):
        blocks = materialize(rows.mapInPandas(pack, BLOCKS).withColumn("block", F.monotonically_increasing_id()), f"{folder}/blocks")
        size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda x, y: x + y))).first()[0] or 0
        parts = max(8, -(-size // RANGE_ROWS))

        def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, row in batch.iterrows():
                    block = _Block(row, order)
                    for kind in (f"g{k}" for k in range(1, order + 1)):
                        learned = np.zeros(len(block.keys[kind]), np.int64)
                        np.add.at(learned, block.place[kind], block.learned)
                        yield block.questions(kind, parts, learned).assign(block=row["block"])

        question = "kind string, part int, block long, keys binary, whole binary, real binary"
        asked = blocks.mapInPandas(ask, question)
        counted = materialize(asked.groupBy("kind", "part").applyInPandas(_counted, f"{ANSWER}, tally array<long>"), f"{folder}/counts")
        totals = _Totals.of(counted, order)
        answers = [counted.drop("tally")]

        def with_answers(run: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
            return blocks.groupBy("block").cogroup(reduce(DataFrame.unionAll, answers).groupBy("block")).applyInPandas(run, schema)

        for k in range(2, order + 1):
            asked = with_answers(_context_questions(order, k, parts, totals), question)
            answers.append(materialize(asked.groupBy("kind", "part").applyInPandas(_weighed, ANSWER), f"{folder}/contexts{k}"))
        scored = with_answers(_block_scores(order, totals), "id long, n_tokens long, n_known long, base_score double, score double")
        # The n-grams of a text may lie in two blocks.
        sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
        out = materialize(scored.groupBy("id").agg(*sums).withColumn("train_tokens", F.lit(totals.tokens).cast("long")))
    remove_own_dir(spark, folder)
    return out


def train(ngrams: DataFrame, order: int = ORDER) -> KatzModel:
    """A model of the n-grams of ``text_ngrams``; they are counted together with the texts to score. Without any, every word is unknown."""
    return KatzModel(ngrams, order)


def score(ngrams: DataFrame, model: KatzModel) -> DataFrame:
    """The scores of ``learn_and_score`` for each text of ``text_ngrams`` under a model of others."""
    learned = model.ngrams.withColumns({"learned": F.lit(True), "asked": F.lit(False)})
    return learn_and_score(learned.unionByName(ngrams.withColumns({"learned": F.lit(False), "asked": F.lit(True)})), model.order)


def documents_katz_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model that has not seen one seventh of them."""
    ship_package(spark)
    held_out = F.crc32(F.col("id").cast("string")) % 7 == 2
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    learned = F.coalesce(~held_out, F.lit(False))
    scored = learn_and_score(docs.withColumns({"learned": learned, "asked": F.lit(True)}))
    return scored.select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
