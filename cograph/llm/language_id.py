"""Language identification by prediction by partial matching (PPM).

For every language a tree of byte contexts holds how often each byte followed
the last 3, 2, 1 and 0 bytes. A text is coded with the frozen counts of each
language: a byte seen after the longest context costs ``-log2(c / (n + d))``
bits, where the context was followed by ``n`` bytes of ``d`` kinds, ``c`` times
by this one; otherwise an escape of ``-log2(d / (n + d))`` bits is paid and the
next shorter context is asked, down to one that gives all 256 bytes the same
chance. The language with the shortest code wins.

Since the counts are frozen, the cost of a byte depends only on the four bytes
that end with it. The trees of all languages are therefore stored as sorted
arrays of contexts with one cost for each language, which tasks look up for
whole blocks of text at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cograph.llm.context_arrays import ContextArrays, find, recent_in_each, recent_symbols
from cograph.llm.word_hashes import in_blocks
from cograph.sources.tables import read_table
from cograph.storage import materialize
from cograph.workers import ship_package

ORDER = 3
# The model is fitted to about this many bytes of each language. With more than
# LANGUAGES languages each gets a smaller share of the same total, and texts are
# scored by groups of so many, so the size of the model is bounded by the product
# of both, however large the corpus is.
TRAINING_BYTES = 400_000
LANGUAGES = 64
# Longer texts are sampled in pieces of about this many characters.
PIECE = 2_000
UNKNOWN = "und"


@dataclass(frozen=True)
class ContextTrees:
    """The context trees of all languages, in groups with one column of costs for each language."""

    languages: list[str]
    groups: list[ContextArrays]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language (column) needs for each text (row)."""
        # Repeated four-byte strings are looked up once.
        distinct, place = np.unique(recent_in_each(texts, ORDER, 8), return_inverse=True)
        starts = np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]  # a line end is coded too
        return np.stack([np.add.reduceat(column[place], starts, dtype=np.float64) for group in self.groups for column in group.bits(distinct).T], axis=1)


def grow_trees(counts: pd.DataFrame, group_size: int = LANGUAGES) -> ContextTrees:
    """Trees from a table of ``lang``, ``recent`` (four bytes as a number) and ``n``."""
    languages = sorted(set(counts.lang))
    groups = [languages[i:i + group_size] for i in range(0, len(languages), group_size)]
    return ContextTrees(languages, [_grow_group(counts[counts.lang.isin(group)], group) for group in groups])


def _grow_group(counts: pd.DataFrame, languages: list[str]) -> ContextArrays:
    column = counts.lang.map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    recent, n = counts.recent.to_numpy(np.int64), counts.n.to_numpy(np.float64)
    seen, costs, contexts, escapes = [], [], [], []
    for k in range(ORDER + 1):
        keys, row = np.unique(recent & ((1 << 8 * (k + 1)) - 1), return_inverse=True)
        count = np.zeros((len(keys), len(languages)))
        np.add.at(count, (row, column), n)
        above, parent = np.unique(keys >> 8, return_inverse=True)
        total, kinds = np.zeros((len(above), len(languages))), np.zeros((len(above), len(languages)))
        np.add.at(total, parent, count)
        np.add.at(kinds, parent, count > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
            coded = -np.log2(count / (total + kinds)[parent])
        if k:
            at, _ = find(seen[-1], keys & ((1 << 8 * k) - 1))
            shorter = costs[-1][at]
        else:
            shorter = 8.0
        seen.append(keys.astype(np.uint32))
        costs.append(np.where(count > 0, coded, escape[parent] + shorter).astype(np.float32))
        contexts.append(above.astype(np.uint32))
        escapes.append(escape.astype(np.float32))
    return ContextArrays(8, 8.0, seen, costs, contexts, escapes)


def train(docs: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang",
          training_bytes: int = TRAINING_BYTES, languages: int = LANGUAGES) -> ContextTrees:
    """Count the byte contexts of a sample of every language.

    Texts are cut into pieces of about ``PIECE`` characters. These are taken in
    the order of a hash until they have ``training_bytes`` bytes, or less with
    more than ``languages`` languages. Rows without text or language are passed over.
    """
    spark = docs.sparkSession
    ship_package(spark)
    usable = docs.select(F.col(key).alias("_key"), F.col(lang).alias("lang"), F.col(text).alias("_text")).where(
        (F.octet_length("_text") > 0) & F.col("lang").isNotNull())
    sizes = materialize(usable.groupBy("lang").agg(F.sum(F.octet_length("_text").cast("double")).alias("_all")))
    wanted = training_bytes * min(1.0, languages / max(1, sizes.count()))
    n_pieces = F.ceil(F.length("_text") / PIECE).cast("int")
    pieces = usable.select("_key", "lang", (F.octet_length("_text") / n_pieces).alias("_bytes"), F.explode(F.sequence(F.lit(0), n_pieces - 1)).alias("_piece"))
    # About twice as much text as wanted by the hash alone, and some pieces more so that there is always one, then an exact cut of that.
    chance = F.pmod(F.xxhash64("_key", "_piece"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    likely = pieces.join(F.broadcast(sizes), "lang").where(chance * F.col("_all") <= 2 * wanted + 100 * PIECE)
    by_hash = Window.partitionBy("lang").orderBy(chance, "_key", "_piece").rowsBetween(Window.unboundedPreceding, 0)
    sample = likely.withColumn("_upto", F.sum("_bytes").over(by_hash)).where(F.col("_upto") - F.col("_bytes") < wanted)
    sample = sample.groupBy("_key", "lang").agg(F.collect_set("_piece").alias("_pieces"))

    def cut(text: str, chosen: list[int]) -> str:
        n = -(-len(text) // PIECE)
        return "\n".join(text[i * len(text) // n:(i + 1) * len(text) // n] for i in sorted(chosen))

    def contexts(batches):
        for batch in batches:
            for language, rows in batch.groupby("lang"):
                joined = np.frombuffer("\n".join([*map(cut, rows["_text"], rows["_pieces"]), ""]).encode(), np.uint8)
                keys, n = np.unique(recent_symbols(joined, ORDER, 8), return_counts=True)
                yield pd.DataFrame({"lang": language, "recent": keys, "n": n})

    # No text is shorter than a byte, so the sample has a bounded number of keys.
    chosen = usable.join(F.broadcast(materialize(sample)), ["_key", "lang"]).select("lang", "_text", "_pieces")
    counted = chosen.mapInPandas(contexts, "lang string, recent long, n long").groupBy("lang", "recent").agg(F.sum("n").alias("n"))
    return grow_trees(counted.toArrow().to_pandas())


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, trees: ContextTrees, *, text: str = "text", lang_into: str = "lang_pred",
                      score_into: str = "score") -> DataFrame:
    """Add the language of every whole text and how sure it is, from 0 to 1.

    Texts that are null or have no letter get ``und`` and 0, as do all texts
    when no language was learned; equal code lengths go to the first language by
    name. The score is the language's share when each has a weight of 2 to the
    power of minus its code length, divided by the square root of the text's
    bytes since these are not independent.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        model, best, sure = shared.value, [], []
        for block in in_blocks(texts):
            bits = model.code_lengths(block)
            least = bits.min(1, keepdims=True)
            spread = np.sqrt(np.maximum(1, [[len(t)] for t in block]))
            best += [model.languages[i] for i in bits.argmin(1)]
            sure += (1 / np.exp2((least - bits) / spread).sum(1)).tolist()
        return pd.DataFrame({"lang": best, "score": sure})

    if not trees.languages:
        return docs.withColumns({lang_into: F.lit(UNKNOWN), score_into: F.lit(0.0)})
    return docs.withColumn("_identified", identified(F.col(text))).withColumns({
        lang_into: F.when(has_letter(F.col(text)), F.col("_identified.lang")).otherwise(UNKNOWN),
        score_into: F.when(has_letter(F.col(text)), F.col("_identified.score")).otherwise(0.0),
    }).drop("_identified")


def documents_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that has not seen one third of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    trees = train(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), trees).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
