"""Quality rules: simple counts of a text, and how surprising it is for its language.

The surprise of a text is its perplexity under a character n-gram model with
modified Kneser-Ney smoothing. Spark counts the n-grams of the whole corpus,
with repeated passages counted once; the model keeps them in sorted arrays. Characters are folded to ``2**WIDTH``
symbols, so there are at most ``2**(WIDTH * (ORDER + 1))`` n-grams to hold,
whatever the corpus. Each language has its own band of accepted perplexities:
texts far below it repeat themselves, texts far above it are not prose. Copies
and near copies of a text count as one text for the band, so that they cannot
close it around themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm.context_arrays import ContextArrays, find, recent_in_each, recent_symbols
from cograph.llm.word_hashes import WHITE_SPACE, in_blocks, mixed, window_hashes, word_hashes
from cograph.sources.tables import read_table
from cograph.storage import materialize
from cograph.workers import ship_package

ORDER = 3  # symbols of context
WIDTH = 6  # bits of a symbol
# The band reaches this many quartile distances beyond the quartiles of a
# language; that distance counts as LEAST_SPREAD bits per character at least, for
# languages with few different texts. Chance moves the average of a short text more, so the band is wider for it, by SHORT_TEXT
# over the square root of its characters.
REACH = 3.0
LEAST_SPREAD = 0.04
SHORT_TEXT = 4.0
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words
PIECE = 512  # symbols of a piece that is compared with others, on average
SPAN = 24  # symbols that two pieces must share to count as one
SYMBOLS = b"#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, bits double, mark long"


def _folded() -> np.ndarray:
    """Symbol of each byte: letters without case, common signs, and groups of the rest."""
    out = np.full(256, 63, np.uint8)
    out[128:] = 44 + np.arange(128) % 16
    for i, c in enumerate(b"abcdefghijklmnopqrstuvwxyz \n.,;:!?'\"-()|"):
        out[c] = i
    out[65:91] = np.arange(26)
    out[48:58] = 42
    out[list(SYMBOLS.replace(b"|", b""))] = 43
    return out


FOLDED = _folded()


def _joined(texts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)


def marked_pieces(texts: list[bytes]) -> pd.DataFrame:
    """``mark, piece``: the folded texts in pieces, each after the ``ORDER`` symbols before it.

    Texts are cut where a hash of the last symbols says so, which is at the same
    places in every copy. The mark is the smallest hash of ``SPAN`` symbols in a
    row, so a piece with a few changes most likely keeps it.
    """
    edge = b"\n" * SPAN
    symbols = FOLDED[np.frombuffer(edge + edge.join(texts) + edge, np.uint8)]
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(np.append(SPAN, sizes + SPAN))[:-1]
    ends = begins + sizes + 1
    # Rolling brings line ends to the front, where there are line ends already.
    four = recent_symbols(symbols, 3, WIDTH).astype(np.uint64)
    eight = mixed(four | np.roll(four, 4) << np.uint64(4 * WIDTH))
    spans = mixed(eight + np.roll(eight, 8) * np.uint64(3) + np.roll(eight, 16) * np.uint64(5))
    starts = np.union1d(begins, np.flatnonzero(eight % np.uint64(PIECE) == 0) + 1)
    text_of = np.searchsorted(begins, starts, "right") - 1
    inside = (text_of >= 0) & ((starts < ends[text_of]) | (starts == begins[text_of]))
    starts, text_of = starts[inside], text_of[inside]
    stops = np.minimum(np.append(starts[1:], len(symbols)), ends[text_of])
    marks = np.minimum.reduceat(spans, np.stack([starts, stops], axis=1).ravel())[::2]
    folded = symbols.tobytes()
    return pd.DataFrame({"mark": marks.view(np.int64), "piece": [folded[i - ORDER:j] for i, j in zip(starts.tolist(), stops.tolist())]})


def count_ngrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each folded n-gram occurs in all texts, with copies and near copies of a piece counted once."""
    ship_package(docs.sparkSession)

    def cut(batches):
        for batch in batches:
            for block in in_blocks(batch["_text"]):
                yield marked_pieces(block)

    def counted(batches):
        for batch in batches:
            sizes = batch["piece"].str.len().to_numpy(np.int64)
            own = np.ones(sizes.sum(), bool)
            own[((np.cumsum(sizes) - sizes)[:, None] + np.arange(ORDER)).ravel()] = False
            joined = np.frombuffer(b"".join(batch["piece"]), np.uint8)
            keys, n = np.unique(recent_symbols(joined, ORDER, WIDTH)[own], return_counts=True)
            yield pd.DataFrame({"recent": keys.astype(np.int32), "n": n})

    pieces = docs.select(F.col(text).alias("_text")).mapInPandas(cut, "mark long, piece binary")
    once = pieces.groupBy("mark").agg(F.max("piece").alias("piece")).select("piece")
    return once.mapInPandas(counted, "recent int, n long").groupBy("recent").agg(F.sum("n").alias("n"))


def kneser_ney(recent: np.ndarray, n: np.ndarray) -> ContextArrays:
    """Modified Kneser-Ney model from the counts of the longest n-grams.

    Shorter n-grams count by how many different symbols stand before them.
    """
    by_length = [(np.asarray(recent, np.int64), np.asarray(n, np.float64))]
    order = np.argsort(by_length[0][0])
    by_length[0] = tuple(x[order] for x in by_length[0])
    for k in range(ORDER, 0, -1):
        shorter, before = np.unique(by_length[0][0] & ((1 << WIDTH * k) - 1), return_counts=True)
        by_length.insert(0, (shorter, before.astype(np.float64)))
    arrays = ContextArrays(WIDTH, float(WIDTH), [], [], [], [])
    lower = np.zeros(0)
    for k, (keys, count) in enumerate(by_length):
        n1, n2, n3, n4 = ((count == i).sum() + 0.5 for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        off = np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [0.9, 1.8, 2.7])
        taken = off[np.minimum(count, 3).astype(np.int64) - 1]
        above, parent = np.unique(keys >> WIDTH, return_inverse=True)
        total = np.bincount(parent, count, len(above))
        back = np.bincount(parent, taken, len(above)) / total
        if k:
            at, _ = find(by_length[k - 1][0], keys & ((1 << WIDTH * k) - 1))
            below = lower[at]
        else:
            below = 2.0**-WIDTH
        lower = (count - taken) / total[parent] + back[parent] * below
        arrays.seen.append(keys.astype(np.uint32))
        arrays.costs.append(-np.log2(lower)[:, None].astype(np.float32))
        arrays.contexts.append(above.astype(np.uint32))
        arrays.escapes.append(-np.log2(back)[:, None].astype(np.float32))
    return arrays


def text_measures(texts: list[bytes], model: ContextArrays) -> pd.DataFrame:
    """The counts of each text, its bits per character under the model (0 if empty), and a mark.

    The mark is the smallest hash of five words in a row: near copies most likely share it.
    """
    joined, sizes = _joined(texts), np.array([len(t) for t in texts])
    starts = np.cumsum(np.append(0, sizes + 1))[:-1]
    is_space, is_symbol = np.zeros(256, bool), np.zeros(256, bool)
    is_space[list(WHITE_SPACE)], is_symbol[list(SYMBOLS)] = True, True
    in_words = ~is_space[joined] & ((joined & 0xC0) != 0x80)  # first bytes of characters

    words, first = word_hashes(texts, lower=False)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    windows = window_hashes(words, 3)
    whole = np.flatnonzero(text_of[:len(windows)] == text_of[2:]) if len(windows) else np.zeros(0, np.int64)
    own = windows[whole] + text_of[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, group, n = np.unique(own, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words), bool)
    for k in range(3):
        repeated[whole[n[group] > 1] + k] = True

    fives = window_hashes(words, 5)
    inside = np.flatnonzero(text_of[:len(fives)] == text_of[4:]) if len(fives) else np.zeros(0, np.int64)
    marks = np.full(len(texts), np.iinfo(np.uint64).max)
    np.minimum.at(marks, text_of[inside], fives[inside])

    distinct, place = np.unique(recent_in_each(texts, ORDER, WIDTH, FOLDED), return_inverse=True)
    bits = np.add.reduceat(model.bits(distinct)[:, 0][place], starts, dtype=np.float64)
    return pd.DataFrame({
        "n_words": np.diff(first),
        "word_chars": np.add.reduceat(in_words, starts, dtype=np.int64),
        "n_symbols": np.add.reduceat(is_symbol[joined], starts, dtype=np.int64),
        "n_dup_lines": [_repeated_lines(t) for t in texts],
        "n_repeat_words": np.bincount(text_of[repeated], minlength=len(texts)),
        "bits": np.where(sizes > 0, bits / (sizes + 1), 0.0),
        "mark": marks.view(np.int64),
    })


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def judge_quality(docs: DataFrame, *, text: str = "text", lang: str = "lang", keep_text: bool = True) -> DataFrame:
    """Add a struct ``quality`` with the measures of each text, ``base_failed`` and ``kept``.

    A text fails the base rules with under ``LEAST_WORDS`` words, or when more
    than ``MOST_REPEATED`` per cent of its words lie in repeated three-word
    windows. Others are kept if their perplexity lies within the band of their
    language, in which near copies count once; rows without a language form a
    group of their own. Null and empty
    texts fail. Repeated rows are judged alike, an empty table gives an empty
    result, and other columns pass through (a column ``quality`` is replaced).
    ``keep_text=False`` leaves the text out of the result.
    """
    spark = docs.sparkSession
    counts = count_ngrams(docs, text).toArrow().to_pandas()
    model = spark.sparkContext.broadcast(kneser_ney(counts.recent.to_numpy(), counts.n.to_numpy()))

    @F.pandas_udf(MEASURES)
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([text_measures(block, model.value) for block in in_blocks(texts)], ignore_index=True)

    rows = docs.withColumn("quality", measured(F.col(text)))
    # Written once: the bands need every text's perplexity before any can be judged.
    rows = materialize(rows if keep_text else rows.drop(text))
    m = F.col("quality")
    failed = (m.n_words < LEAST_WORDS) | (100 * m.n_repeat_words > MOST_REPEATED * m.n_words)
    middle = F.percentile_approx("_bits", [0.25, 0.75], 1000)
    # One text speaks for all that share its mark, picked by a hash so that neither low nor high values are preferred.
    speaker = F.min(F.struct(F.xxhash64("quality.bits"), m.bits.alias("bits"))).bits
    distinct = rows.where(~failed).groupBy(F.col(lang).alias("_lang"), m.mark).agg(speaker.alias("_bits"))
    bands = distinct.groupBy("_lang").agg(middle.alias("_q"))
    spread = F.greatest(F.col("_q")[1] - F.col("_q")[0], F.lit(LEAST_SPREAD)) * REACH + SHORT_TEXT / F.sqrt(m.word_chars)
    within = m.bits.between(F.col("_q")[0] - spread, F.col("_q")[1] + spread)
    judged = rows.join(bands, F.col(lang).eqNullSafe(F.col("_lang")), "left")
    return judged.withColumn("quality", m.dropFields("mark").withField("base_failed", failed).withField("kept", ~failed & F.coalesce(within, F.lit(False)))).drop("_lang", "_q")


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return judge_quality(docs, keep_text=False).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")],
        F.pow(2.0, "quality.bits").alias("perplexity"))
