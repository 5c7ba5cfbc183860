"""Exact token counts of whole texts under a byte-level BPE tokenizer file.

Huge texts are never encoded in one call. They are cut into overlapping
chunks, each chunk is encoded with token offsets, and neighbouring encodings
are spliced where both have a token boundary at a *stable* position: a
non-space character followed by white space. The tokenizer's split pattern has
no piece that runs from a non-space character into white space, so the text on
either side of such a position is always tokenised on its own. When an overlap
holds no such common boundary it is doubled until it does or until it reaches
the end of the text.

Shorter texts use the same property: they are cut at all stable positions and
the token count of each distinct piece is remembered by the worker.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.sources.tables import read_table
from cograph.workers import ship_package

# Characters encoded in one library call, and shared by neighbouring chunks.
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 256
# Distinct pieces a worker remembers before it starts afresh (about 60 MB).
REMEMBERED_PIECES = 400_000

_PIECES = re.compile(r"[ \t\n\r\f\v]*[^ \t\n\r\f\v]+|[ \t\n\r\f\v]+")
_OTHER_SPACE = re.compile(r"[^\S \t\n\r\f\v]")
_ASCII_SPACE = " \t\n\r\f\v"


class TokenCounter:
    """Counts tokens with one tokenizer file; lives as long as its worker."""

    def __init__(self, tokenizer_json: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one Spark task, one core
        from tokenizers import Tokenizer

        stated = json.loads(tokenizer_json)
        split = stated.get("pre_tokenizer") or {}
        if split.get("type") != "ByteLevel" or not split.get("use_regex", True) or split.get("add_prefix_space") or stated.get("normalizer"):
            raise ValueError("stable boundaries are proven only for byte-level BPE files with the standard split")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk_chars, self.overlap_chars = chunk_chars, overlap_chars
        self.remembered: dict[str, int] = {}
        self.widened = 0

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each text; a null text counts as empty."""
        out: list[int] = []
        for text in texts:
            if not text:
                out.append(0)
            elif len(text) > self.chunk_chars:
                out.append(self.count_huge(text))
            elif _OTHER_SPACE.search(text):
                out.append(self._encoded(text))
            else:
                out.append(self._count_pieces(_PIECES.findall(text)))
        return out

    def _encoded(self, text: str) -> int:
        return len(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0])

    def _count_pieces(self, pieces: list[str]) -> int:
        known = self.remembered
        try:
            return sum(map(known.__getitem__, pieces))
        except KeyError:
            pass
        new = list({p for p in pieces if p not in known})
        if len(known) + len(new) > REMEMBERED_PIECES:
            known.clear()
            new = list(set(pieces))
        known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return sum(map(known.__getitem__, pieces))

    def _boundaries(self, text: str, start: int, stop: int) -> np.ndarray:
        """Start positions, within the whole text, of the tokens of text[start:stop]."""
        offsets = self.tokenizer.encode(text[start:stop], add_special_tokens=False).offsets
        return np.fromiter((a for a, _ in offsets), np.int64, len(offsets)) + start

    def count_huge(self, text: str) -> int:
        """Encode overlapping chunks and splice them at stable common boundaries."""
        total, start, overlap = 0, 0, self.overlap_chars
        stop = min(len(text), self.chunk_chars)
        tokens = self._boundaries(text, start, stop)
        while stop < len(text):
            behind = max(start + 1, stop - overlap)
            ahead = min(len(text), behind + max(self.chunk_chars, 2 * overlap))
            following = self._boundaries(text, behind, ahead)
            common = np.intersect1d(tokens[tokens > behind], following)
            splice = next((int(p) for p in common if text[p] in _ASCII_SPACE and not text[p - 1].isspace()), None)
            if splice is not None:
                total += int(np.searchsorted(tokens, splice))
                tokens = following[np.searchsorted(following, splice):]
                start, stop, overlap = splice, ahead, self.overlap_chars
                continue
            self.widened += 1
            if behind > start + 1:
                overlap *= 2
            else:  # the whole chunk has no stable boundary: take in more text after it
                stop = min(len(text), stop + max(self.chunk_chars, stop - start))
                tokens, overlap = self._boundaries(text, start, stop), self.overlap_chars
        return total + len(tokens)


_COUNTERS: dict[tuple, TokenCounter] = {}


def _counter(tokenizer_json: str, *sizes: int) -> TokenCounter:
    key = (hash(tokenizer_json), *sizes)
    if key not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[key] = TokenCounter(tokenizer_json, *sizes)
    return _COUNTERS[key]


def count_tokens(docs: DataFrame, tokenizer_file: str, *, text: str = "text", into: str = "n_tokens",
                 chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Add the exact number of tokens of every text as column ``into``.

    The tokenizer file is read here and sent to the tasks (its size is that of
    a vocabulary, whatever the corpus holds). Rows are counted where they lie:
    there is no shuffle, repeated rows are each counted, an empty table stays
    empty, and other columns pass through; a column already named ``into`` is
    replaced. Null and empty texts have 0 tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series(_counter(vocabulary.value, chunk_chars, overlap_chars).count(texts), dtype="int64")

    return docs.withColumn(into, counted(F.col(text)))


def document_token_counts(spark: SparkSession, tables_dir: str, *, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
