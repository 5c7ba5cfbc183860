"""Alignment of the tokens that two tokenizers make of the same texts.

To move token-level data (logits, spans, embeddings) from one tokenizer to
another one has to know which of their tokens cover the same bytes. Texts are
encoded by a byte-level BPE file (A) and a sentencepiece file (B), and their
tokens are placed in the text by their lengths in bytes. Then each token's start
looks up the other side's token that covers it, with ``pandas.merge_asof`` keyed
by document. Both directions together give all overlapping tokens. Overlapping
tokens that end together close a group: the shortest stretches that both sides
cut out of the text whole.

Texts are encoded in pieces cut between a character that is no white space and
a space. Neither tokenizer has a token across such a place, so pieces can be
encoded on their own, each distinct one once, and long texts in parts.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cograph.sources.tables import read_table
from cograph.storage import materialize
from cograph.workers import ship_package

# Characters whose tokens are aligned at once.
PART_CHARS = 200_000
# Distinct pieces a worker remembers before it starts afresh (about 50 MB).
REMEMBERED_PIECES = 250_000

_CUT = re.compile(r"(?<=\S)(?= )")
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_ALIGNED = "struct<a_ids: array<int>, b_ids: array<int>, a_ends: array<int>, b_ends: array<int>>"


def byte_level_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves, the other bytes are
    numbered from U+0100 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Side:
    """The tokens of remembered pieces under one tokenizer, in one long array."""

    def __init__(self, encode, token_bytes: list[bytes]):
        self.encode, self.token_bytes = encode, token_bytes
        self.lengths = np.array([len(b) for b in token_bytes], np.int64)
        self.forget()

    def forget(self) -> None:
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, pieces: list[str]) -> bool:
        """Remember the tokens of pieces that can be encoded as one text; tells whether they spell it."""
        text = "".join(pieces)
        found, raw = self.encode(text), text.encode()
        spelled = b"".join(map(self.token_bytes.__getitem__, found)) == raw
        found = np.array(found, np.int32)
        if spelled and len(pieces) > 1:
            # Places of the characters' first bytes turn numbers of characters into bytes.
            characters = np.append(np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80), len(raw))
            stops = characters[np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))]
            stops = np.searchsorted(np.cumsum(self.lengths[found]), stops) + 1
        else:
            stops = np.full(len(pieces), len(found))
        self.ids = np.concatenate([self.ids, found])
        self.ends = np.concatenate([self.ends, self.ends[-1] + stops])
        return spelled

    def tokens(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all tokens of the pieces in a row, and how many each piece has."""
        sizes = self.ends[pieces + 1] - self.ends[pieces]
        before = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(self.ends[pieces] - before, sizes) + np.arange(sizes.sum())], sizes


class Aligner:
    """Aligns texts under two tokenizer files; lives as long as its worker."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one Spark task, one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        level = Tokenizer.from_str(tokenizer_json)
        level.encode_special_tokens = True
        level.no_truncation()
        level.no_padding()
        values, words = byte_level_values(), [b""] * level.get_vocab_size()
        for token, i in level.get_vocab(with_added_tokens=False).items():
            words[i] = bytes(values.get(c, 63) for c in token)
        self.a = _Side(lambda text: level.encode_batch_fast([text], add_special_tokens=False)[0].ids, words)

        pieces = SentencePieceProcessor(model_file=None, model_proto=piece_model)
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        if any(re.search("[^▁]▁", n) for n in names):
            raise ValueError("the sentencepiece file has pieces that run on after a space, so texts can't be cut at spaces")
        raw = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        # The library puts a space before a text. After this letter a piece keeps just its own.
        lead = len(pieces.encode("a"))
        self.b = _Side(lambda text: pieces.encode("a" + text)[lead:], raw)
        self.known: dict[str, int] = {}
        self.faithful = np.zeros(0, bool)

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        """The number of each piece among the remembered ones, after learning new ones."""
        new = [p for p in dict.fromkeys(pieces) if p not in self.known]
        if new and len(self.known) + len(new) > REMEMBERED_PIECES:
            self.known.clear()
            self.a.forget()
            self.b.forget()
            self.faithful = np.zeros(0, bool)
            new = list(dict.fromkeys(pieces))
        # Behind white space, or what a side takes for it, the next piece's space would not stand alone.
        alone = [p for p in new if p[-1].isspace() or "▁" in p]
        together = [p for p in new if not (p[-1].isspace() or "▁" in p)] if alone else new
        for group in [together] * bool(together) + [[p] for p in alone]:
            self.known.update(zip(group, range(len(self.known), len(self.known) + len(group))))
            spelled = self.a.learn(group) & self.b.learn(group)
            self.faithful = np.concatenate([self.faithful, np.full(len(group), spelled)])
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def align(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, ...]]:
        """For each text the ids of A and of B, and for each group the number of A's and of B's tokens up to its end."""
        parts: list[tuple[int, str]] = []
        count, size = 0, 0
        held: dict[int, list] = {}
        for text in texts:
            held[count] = []
            for part in _parts(text):
                parts.append((count, part))
                size += len(part)
                if size >= PART_CHARS:
                    self._align_parts(parts, held)
                    parts, size = [], 0
                    yield from (_joined(held.pop(k)) for k in sorted(held) if k < count)
            count += 1
        self._align_parts(parts, held)
        yield from (_joined(held.pop(k)) for k in sorted(held))

    def _align_parts(self, parts: list[tuple[int, str]], held: dict[int, list]) -> None:
        """Align parts of texts and add the result to what each text already has."""
        if not parts:
            return
        cut = [_pieces(part) for _, part in parts]
        firsts = np.cumsum([0] + [len(c) for c in cut])
        numbers = self._numbers([p for c in cut for p in c])
        whole = np.logical_and.reduceat(self.faithful[numbers], firsts[:-1])
        sides = []
        for side in (self.a, self.b):
            ids, sizes = side.tokens(numbers)
            bounds = np.concatenate([[0], np.cumsum(sizes)])[firsts]
            sides.append((ids, bounds, side.lengths[ids]))
        (a, a_bounds, a_lengths), (b, b_bounds, b_lengths) = sides
        a_last, b_last = _last_of_groups(*(
            pd.DataFrame({"document": np.repeat(np.arange(len(parts)), np.diff(bounds)), "start": np.cumsum(n) - n, "end": np.cumsum(n),
                          "token": np.arange(len(n))}) for _, bounds, n in sides)) if whole.all() else (None, None)
        if a_last is None:  # align the others without the texts that a tokenizer changes
            for (k, _), fine in zip(parts, whole):
                if not fine:
                    held[k].append(None)
            self._align_parts([p for p, fine in zip(parts, whole) if fine], held)
            return
        for i, (k, _) in enumerate(parts):
            (a0, a1), (b0, b1) = a_bounds[i:i + 2], b_bounds[i:i + 2]
            held[k].append((a[a0:a1], b[b0:b1], np.flatnonzero(a_last[a0:a1]) + 1, np.flatnonzero(b_last[b0:b1]) + 1))


def _last_of_groups(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Marks the tokens of either side that end where an overlapping token of the other side ends."""
    under = pd.merge_asof(a, b, on="start", by="document", suffixes=("_a", "_b"))
    over = pd.merge_asof(b, a, on="start", by="document", suffixes=("_b", "_a"))
    marks = np.zeros(len(a), bool), np.zeros(len(b), bool)
    for overlaps in (under, over):
        together = overlaps[overlaps.end_a == overlaps.end_b]
        for mark, token in zip(marks, (together.token_a, together.token_b)):
            mark[token.to_numpy()] = True
    return marks


def _parts(text: str | None) -> Iterator[str]:
    """A space and the text, in parts of about ``PART_CHARS`` that can be encoded on their own."""
    if not text:
        return
    text, start = " " + text, 0
    while start < len(text):
        cut = _CUT.search(text, start + PART_CHARS) if len(text) - start > PART_CHARS else None
        stop = cut.start() if cut else len(text)
        yield text[start:stop]
        start = stop


def _pieces(part: str) -> list[str]:
    """The pieces of a part, each with the space before it."""
    if _SPACE_AFTER_SPACE.search(part):
        return _CUT.split(part)
    return [" " + word for word in part[1:].split(" ")]


def _joined(parts: list[tuple | None]) -> tuple[np.ndarray, ...]:
    if not parts or any(p is None for p in parts):
        return (np.zeros(0, np.int32),) * 4
    a_before = np.cumsum([0] + [len(p[0]) for p in parts])
    b_before = np.cumsum([0] + [len(p[1]) for p in parts])
    return (np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]),
            np.concatenate([p[2] + n for p, n in zip(parts, a_before)]).astype(np.int32),
            np.concatenate([p[3] + n for p, n in zip(parts, b_before)]).astype(np.int32))


_ALIGNERS: dict[int, Aligner] = {}


def align_tokens(docs: DataFrame, tokenizer_file: str, piece_file: str, *, text: str = "text", into: str = "alignment",
                 value=None, kind: str = _ALIGNED) -> DataFrame:
    """Add the token groups of every text under a byte-level BPE file (A) and a sentencepiece file (B).

    Column ``into`` holds ``a_ids`` and ``b_ids``, the tokens of both sides, and
    ``a_ends`` and ``b_ends``, the number of tokens up to the end of each group.
    Who needs less than these arrays passes ``value``, a function of the four
    that gives a dictionary, and its Spark type as ``kind``.

    A encodes a space and the text, B the text, before which it puts a space
    itself; special tokens' strings are plain text. The arrays are empty for null
    and empty texts, and where a side's tokens don't spell the text (B turns
    U+2581 into a space). Rows are aligned where they lie; repeated rows, an empty
    table and other columns pass through, but for one already named ``into``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        files = spark.sparkContext.broadcast((f.read(), g.read()))
    value = value or (lambda *arrays: dict(zip(("a_ids", "b_ids", "a_ends", "b_ends"), arrays)))
    added = F.lit(None).cast(kind)
    schema = docs.withColumn(into, added).schema
    sources = [text, *(c for c in docs.columns if c != into)]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(files.value)
        if key not in _ALIGNERS:
            _ALIGNERS.clear()
            _ALIGNERS[key] = Aligner(*files.value)
        names, column_type = [f.name for f in schema], to_arrow_type(schema[into].dataType)
        for batch in batches:
            start, values, size = 0, [], 0
            for found in _ALIGNERS[key].align(t.as_py() for t in batch.column(0)):
                values.append(value(*found))
                size += len(found[0])
                # Small batches go out, so that a worker never holds the tokens of many texts.
                if size >= PART_CHARS or start + len(values) == len(batch):
                    rows = batch.slice(start, len(values))
                    columns = dict(zip(sources[1:], rows.columns[1:])) | {into: pa.array(values, column_type)}
                    yield pa.RecordBatch.from_arrays([columns[n] for n in names], names=names)
                    start, values, size = start + len(values), [], 0

    return docs.select(F.col(text).alias("_aligned_text"), *[F.col(c) for c in sources[1:]]).mapInArrow(aligned, schema)


@functools.cache
def _marked_ids(count: int) -> dict[str, np.ndarray]:
    """Each id with a sign after it, filled up with zero bytes to one width."""
    return {sign: np.array([f"{i}{sign}".encode() for i in range(count)]) for sign in ",|;"}


def groups_text(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> bytes:
    """Groups as ``a1,a2|b1;a3|b2,b3``."""
    if not len(a):
        return b""
    marked = _marked_ids(1 << max(16, int(max(a.max(), b.max())).bit_length()))
    out = np.empty(len(a) + len(b), marked[","].dtype)
    a_places = np.arange(len(a)) + np.repeat(np.concatenate([[0], b_ends[:-1]]), np.diff(a_ends, prepend=0))
    b_places = np.arange(len(b)) + np.repeat(a_ends, np.diff(b_ends, prepend=0))
    for ids, places, ends, sign in ((a, a_places, a_ends, "|"), (b, b_places, b_ends, ";")):
        out[places] = marked[","][ids]
        out[places[ends - 1]] = marked[sign][ids[ends - 1]]
    return out.tobytes().replace(b"\0", b"")[:-1]


def documents_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of every document align under two tokenizers, and how usual its links are in the corpus.

    A link is a pair of tokens that end together. One of the two is always the
    end of the other, so the number of different links is bounded by the
    lengths of the vocabularies' tokens, whatever the corpus holds: their counts
    are shared with all tasks.
    """
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")

    def described(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> dict:
        digest = hashlib.sha256(groups_text(a, b, a_ends, b_ends)).hexdigest() if len(a) else ""
        return {"n_a": len(a), "n_b": len(b), "groups_sha256": digest, "links": a[a_ends - 1].astype(np.int64) << 32 | b[b_ends - 1]}

    aligned = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), value=described,
                           kind="struct<n_a: long, n_b: long, groups_sha256: string, links: array<long>>")

    found = materialize(aligned.select("doc_id", "alignment.*"))
    counts = found.select(F.explode("links").alias("link")).groupBy("link").count().toPandas().sort_values("link")
    best = counts["count"] == counts.groupby(counts.link & 0xFFFFFFFF)["count"].transform("max")
    shared = spark.sparkContext.broadcast((counts.link.to_numpy(), counts["count"].to_numpy(), best.to_numpy()))

    @F.pandas_udf("n_best long, count_sum long")
    def usual(links: pd.Series) -> pd.DataFrame:
        known, count, is_best = shared.value
        places = [np.searchsorted(known, x) for x in links]
        return pd.DataFrame({"n_best": [int(is_best[p].sum()) for p in places], "count_sum": [int(count[p].sum()) for p in places]})

    n_links = F.size("links").cast("long")
    return found.withColumn("u", usual("links")).select(
        "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "u.n_best", "u.count_sum", "groups_sha256")
