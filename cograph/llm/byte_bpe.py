"""Byte-level BPE encoding and decoding of whole texts.

Texts are split into pieces without a regular expression. Every character is
mapped to a class, and each class to the transition function of a small
automaton that knows whether a new piece begins there. Function composition is
associative, so the state at every position is a prefix scan over whole
batches of text, done with array look-ups. The pieces are then merged by rank,
each distinct piece once per worker, and the byte offset of every token is
kept, which lets decoding put all tokens in place at once.

The pieces are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cograph.sources.tables import read_table
from cograph.workers import ship_package

# Bytes of text encoded in one pass (some 50 bytes of memory for each); a longer text gets its own.
BLOCK_BYTES = 1 << 20
# Distinct pieces a worker remembers (about 200 bytes each).
REMEMBERED_PIECES = 400_000

# Character classes. A space or other white space counts as LAST when a
# non-space character follows: it then parts from the white space before it.
# A letter after an apostrophe is SHORT when the two may be a contraction, and
# LONG when they may be one together with the letter that follows.
LETTER, NUMBER, OTHER, QUOTE, SPACE, LAST_BLANK, LAST_SPACE, SHORT, LONG, TEXT_END = range(10)
# States: what the piece under way consists of. BLANK has just read the one
# space that joins the next piece, QUOTED an apostrophe that begins a piece,
# HALF a contraction that wants one more letter; after DONE a new piece begins.
DONE, WORD, DIGITS, SIGNS, SPACES, BLANK, QUOTED, HALF = range(8)


def _step(state: int, char: int) -> tuple[int, bool]:
    """The next state, and whether a piece begins at this character."""
    if char == TEXT_END:
        return DONE, True
    if char == SPACE:
        return SPACES, state != SPACES
    if char == LAST_SPACE:
        return DONE, True
    if char == LAST_BLANK:
        return BLANK, True
    if state == HALF:
        return DONE, False
    if state == QUOTED and char in (SHORT, LONG):
        return (DONE if char == SHORT else HALF), False
    if char in (LETTER, SHORT, LONG):
        return WORD, state not in (WORD, BLANK)
    if char == NUMBER:
        return DIGITS, state not in (DIGITS, BLANK)
    joined = state in (SIGNS, QUOTED, BLANK)
    return (QUOTED if char == QUOTE and not joined else SIGNS), not joined


@functools.cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Function of each class, composition table, end state of each function, begins[state, class]."""
    table = [[_step(s, c) for s in range(8)] for c in range(10)]
    found = {tuple(t for t, _ in row): None for row in table}
    functions = list(found)
    number = {f: i for i, f in enumerate(functions)}
    of_class = np.array([number[tuple(t for t, _ in row)] for row in table], np.uint8)
    i = 0
    while i < len(functions):  # close the set under "then one more character"
        for g in of_class:
            then = tuple(functions[g][s] for s in functions[i])
            if then not in number:
                number[then] = len(functions)
                functions.append(then)
        i += 1
    compose = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint8)
    ends = np.array([f[DONE] for f in functions], np.uint8)
    begins = np.array([[table[c][s][1] for c in range(10)] for s in range(8)])
    return of_class, compose, ends, begins


def _prefixes(steps: np.ndarray, compose: np.ndarray, width: int = 128) -> np.ndarray:
    """Composition of all steps up to and including each position."""
    if len(steps) <= width:
        out = steps.copy()
        for i in range(1, len(out)):
            out[i] = compose[out[i - 1], out[i]]
        return out
    rows = -(-len(steps) // width)
    grid = np.zeros(rows * width, np.uint8)
    grid[: len(steps)] = steps
    columns = np.ascontiguousarray(grid.reshape(rows, width).T)
    for i in range(1, width):
        columns[i] = compose[columns[i - 1], columns[i]]
    before = _prefixes(columns[-1].copy(), compose, width)[:-1]
    columns[:, 1:] = compose[before[None, :], columns[:, 1:]]
    return columns.T.reshape(-1)[: len(steps)]


@functools.cache
def _classes() -> np.ndarray:
    """Base class of every code point, by the Unicode version that the tiktoken library knows."""
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single_bytes = {bytes([b]): b for b in range(256)}
    out = np.full(0x110000, OTHER, np.uint8)
    for kind, members in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        found = tiktoken.Encoding("members", pat_str=members, mergeable_ranks=single_bytes, special_tokens={})
        text = bytes(found.encode_ordinary(every)).decode()
        out[np.frombuffer(text.encode("utf-32-le"), np.uint32)] = kind
    out[ord("'")] = QUOTE
    return out


def piece_starts(texts: list[str]) -> tuple[str, np.ndarray]:
    """The texts joined, a NUL after each, and where pieces begin in them (each NUL is one, too)."""
    joined = "\0".join(texts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kind = _classes()[points]
    text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    kind[text_ends] = TEXT_END
    spaces = np.flatnonzero(kind == SPACE)
    following = kind[spaces + 1]  # a text end comes last, so there always is one
    last = spaces[(following != SPACE) & (following != TEXT_END)]
    kind[last] = np.where(points[last] == 32, LAST_BLANK, LAST_SPACE)
    for q in np.flatnonzero(kind == QUOTE).tolist():
        if joined[q + 1] in "stmd":
            kind[q + 1] = SHORT
        elif joined[q + 1:q + 3] in ("re", "ve", "ll"):
            kind[q + 1] = LONG
    of_class, compose, ends, begins = _automaton()
    states = ends[_prefixes(of_class[kind], compose)]
    return joined, np.flatnonzero(begins[np.append(np.uint8(DONE), states[:-1]), kind])


class _Merged(dict):
    """Token ids of each piece, worked out when first asked for; pieces not asked for lately are forgotten."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.older: dict[str, tuple[int, ...]] = {}
        # This pattern matches any text as a whole, so the library only merges.
        self.merge = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if 2 * len(self) >= REMEMBERED_PIECES:
            self.older = dict(self)
            self.clear()
        ids = self[piece] = self.older.get(piece) or tuple(self.merge(piece))
        return ids


class ByteBpe:
    """One vocabulary of byte strings and their ranks."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.merged = _Merged(self.ranks)
        by_id = sorted((i, t) for t, i in self.ranks.items())
        self.sizes = np.zeros(by_id[-1][0] + 1, np.int64)
        self.sizes[[i for i, _ in by_id]] = [len(t) for _, t in by_id]
        self.first = np.cumsum(self.sizes) - self.sizes
        self.all_bytes = np.frombuffer(b"".join(t for _, t in by_id), np.uint8)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Token ids of each text, and the byte of the text at which each token begins."""
        joined, starts = piece_starts(texts)
        limits = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts])).tolist()
        bounds, out = starts.tolist(), []
        for i in range(len(texts)):
            a, b = limits[i], limits[i + 1] - 1  # the NUL after the text is left out
            pieces = [joined[x:y] for x, y in zip(bounds[a:b], bounds[a + 1:b + 1])]
            ids = np.fromiter(chain.from_iterable(map(self.merged.__getitem__, pieces)), np.int32)
            sizes = self.sizes[ids]
            out.append((ids, (np.cumsum(sizes) - sizes).astype(np.int32)))
        return out

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> bytes:
        """Copy every token's bytes to its place."""
        sizes = self.sizes[ids]
        if not len(ids):
            return b""
        source = np.repeat(self.first[ids] - starts, sizes)
        source += np.arange(len(source))
        return self.all_bytes[source].tobytes()


_VOCABULARIES: dict[int, ByteBpe] = {}


def _vocabulary(rank_file: bytes) -> ByteBpe:
    key = hash(rank_file)
    if key not in _VOCABULARIES:
        _VOCABULARIES.clear()
        _VOCABULARIES[key] = ByteBpe(rank_file)
    return _VOCABULARIES[key]


def _shared_ranks(spark: SparkSession, rank_file: str):
    """The rank file, read here and sent to the tasks; its size is that of a vocabulary."""
    ship_package(spark)
    with open(rank_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


TOKENS = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("starts", T.ArrayType(T.IntegerType()))])


def _row_blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and number of rows of runs that hold about ``BLOCK_BYTES`` of text."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = total[first - 1] if first else 0
        stop = max(first + 1, int(np.searchsorted(total, before + BLOCK_BYTES, "right")))
        yield first, stop - first
        first = stop


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(a) for a in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(arrays))


def encode_texts(docs: DataFrame, rank_file: str, *, text: str = "text", into: str = "tokens",
                 decoded_into: str | None = None) -> DataFrame:
    """Add ``into``: a struct of token ``ids`` and the byte offsets ``starts`` at which they begin.

    ``decoded_into`` names a column for the bytes that the tokens stand for,
    decoded again in the same pass. Null and empty texts have no tokens. Rows
    are encoded where they lie, so repeated rows, empty tables and any other
    columns pass through; columns already named like the new ones are replaced.
    """
    ranks = _shared_ranks(docs.sparkSession, rank_file)
    added = [T.StructField(into, TOKENS)] + [T.StructField(n, T.BinaryType()) for n in (decoded_into,) if n]
    kept = [f for f in docs.schema.fields if f.name not in (into, decoded_into)]

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(ranks.value)
        for batch in batches:
            texts = batch.column("_text_to_encode")
            for first, rows in _row_blocks(texts):
                found = bpe.encode([t or "" for t in texts.slice(first, rows).to_pylist()])
                columns = {f.name: batch.column(f.name).slice(first, rows) for f in kept}
                columns[into] = pa.StructArray.from_arrays([_lists([i for i, _ in found]), _lists([s for _, s in found])], ["ids", "starts"])
                if decoded_into:
                    columns[decoded_into] = pa.array([bpe.decode(i, s) for i, s in found], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(text).alias("_text_to_encode")).mapInArrow(
        encoded, T.StructType(kept + added))


def decode_tokens(docs: DataFrame, rank_file: str, *, tokens: str = "tokens", into: str = "decoded") -> DataFrame:
    """Add the bytes that the token struct of ``encode_texts`` stands for; a null struct gives none."""
    ranks = _shared_ranks(docs.sparkSession, rank_file)

    @F.pandas_udf("binary")
    def decoded(ids: pd.Series, starts: pd.Series) -> pd.Series:
        bpe = _vocabulary(ranks.value)
        return pd.Series([b"" if i is None else bpe.decode(i, s) for i, s in zip(ids, starts)], dtype=object)

    return docs.withColumn(into, decoded(F.col(f"{tokens}.ids"), F.col(f"{tokens}.starts")))


def documents_encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, ranks, decoded_into="decoded").select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens.ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
