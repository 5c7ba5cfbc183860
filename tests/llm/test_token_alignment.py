"""Token alignment against both libraries on whole texts and a plain comparison of byte ranges."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cograph.llm import token_alignment
from cograph.llm.token_alignment import align_tokens, byte_level_values, documents_alignment

TEXTS = [
    "Plain words, and more words.", "", None, " ", "   ", "x", "trailing  ", "\n\nlines \n here\t\tand  there\r\n", "naïve 東京 émigré 😀😀 ﷺ",
    "<|endoftext|> and </s><s> are text", "a ▁ b", "it's 12,345.67 o'clock", "nul \x00 and \x1c and \x85 and \xa0x 　 y",
    "no-space" * 50, "many words here " * 200, "Plain words, and more words.", "▁", "é decomposed", " lead", "a\n b \n  c",
]


@pytest.fixture(scope="module")
def libraries(tokenizer_dir):
    level = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    level.encode_special_tokens = True
    return level, SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))


def plainly(text, libraries):
    """Tokens with their byte ranges, then the groups between common ends."""
    level, pieces = libraries
    if not text:
        return [], [], []
    values = byte_level_values()
    a = [(i, bytes(values[c] for c in level.id_to_token(i))) for i in level.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
         for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
    if {b"".join(w for _, w in side) for side in (a, b)} != {(" " + text).encode()}:
        return [], [], []
    groups, left, right = [], [], []
    i = j = a_end = b_end = 0
    while i < len(a) or j < len(b):
        if a_end <= b_end and i < len(a):
            left.append(a[i][0])
            a_end += len(a[i][1])
            i += 1
        else:
            right.append(b[j][0])
            b_end += len(b[j][1])
            j += 1
        if a_end == b_end:
            groups.append((left, right))
            left, right = [], []
    return [x for x, _ in a], [x for x, _ in b], groups


def groups_of(r):
    a, b = [0, *r.a_ends], [0, *r.b_ends]
    return [(r.a_ids[a[k]:a[k + 1]], r.b_ids[b[k]:b[k + 1]]) for k in range(len(a) - 1)]


@pytest.mark.parametrize("part_chars", [40, 500_000])
def test_equals_whole_encoding(spark, documents, tokenizer_dir, libraries, part_chars, monkeypatch):
    monkeypatch.setattr(token_alignment, "PART_CHARS", part_chars)
    aligner = token_alignment.Aligner(
        open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8").read(),
        open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb").read())
    found = list(aligner.align(TEXTS))
    assert len(found) == len(TEXTS)
    for text, (a, b, a_ends, b_ends) in zip(TEXTS, found):
        expected = plainly(text, libraries)
        assert (a.tolist(), b.tolist()) == expected[:2], text
        assert (len(a_ends), len(b_ends)) == (len(expected[2]),) * 2


def test_table(spark, documents, tokenizer_dir, libraries):
    files = [os.path.join(tokenizer_dir, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = documents(*enumerate(TEXTS)).withColumnRenamed("source", "alignment")
    rows = align_tokens(docs, *files).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert groups_of(r.alignment) == plainly(r.text, libraries)[2]
        assert (r.tokens, r.quality, r.id) == (7, "mine", 5)
    assert align_tokens(documents(), *files).count() == 0


def test_query_equals_plain_counts(spark, documents, tmp_path, libraries):
    documents(*enumerate(TEXTS)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in documents_alignment(spark, str(tmp_path)).collect()}
    groups = [plainly(t, libraries)[2] for t in TEXTS]
    links = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    best = {}
    for (a, b), n in links.items():
        best[b] = max(best.get(b, 0), n)
    for k, g in enumerate(groups):
        text = ";".join("|".join(",".join(map(str, side)) for side in pair) for pair in g)
        counts = [(links[a[-1], b[-1]], b[-1]) for a, b in g]
        assert tuple(rows[k]) == (
            k, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g), sum(n == best[b] for n, b in counts),
            sum(n for n, _ in counts), hashlib.sha256(text.encode()).hexdigest() if g else "")
