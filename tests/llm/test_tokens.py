"""Token counting and byte-level BPE against the libraries they must equal."""

from __future__ import annotations

import base64
import os
import random

import tiktoken
from tokenizers import Tokenizer

from cograph.llm.byte_bpe import ByteBpe, decode_tokens, encode_texts
from cograph.llm.token_counts import TokenCounter, count_tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", "b", " ", "  ", "\n", "\t", "'", "'s", "'re", "'ll", "'v", "r", "e", "é", "中文", " ", "\x1c", "\x85", "12",
         "!?", "<|endoftext|>", "　", "🙂", "the", " the", "d", "\0"]


def random_texts(count, longest, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, longest))) for _ in range(count)]


def test_spliced_counts_equal_the_library(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        stated = f.read()
    whole = Tokenizer.from_str(stated)
    texts = random_texts(400, 300) + ["x" * 5000, "word " * 3000]
    want = [len(whole.encode(t, add_special_tokens=False)) for t in texts]
    for sizes in ((50_000, 256), (40, 8), (17, 3), (1, 1)):
        counter = TokenCounter(stated, *sizes)
        assert counter.count(texts) == want
    assert counter.widened > 0


def test_count_tokens_of_odd_rows(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    docs = documents((1, None), (2, ""), (3, "one two"), (3, "one two"))
    got = count_tokens(docs, path)
    assert sorted((r.doc_id, r.n_tokens, r.quality) for r in got.collect()) == [(1, 0, "mine"), (2, 0, "mine"), (3, 2, "mine"), (3, 2, "mine")]
    assert count_tokens(docs.limit(0), path).count() == 0


def test_ids_equal_the_library_and_decode(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        raw = f.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    library = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = ByteBpe(raw)
    texts = random_texts(5000, 60, seed=2) + ["", " ", "'s", "a" * 20_000, " " * 500]
    for text, (ids, starts) in zip(texts, bpe.encode(texts), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids, starts) == text.encode()


def test_encode_and_decode_odd_rows(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    docs = documents((1, None), (2, ""), (3, "größer 🙂"), (3, "größer 🙂"))
    encoded = encode_texts(docs, path)
    assert encoded.columns == [c for c in docs.columns if c != "tokens"] + ["tokens"]
    got = sorted((r.doc_id, r.decoded.decode()) for r in decode_tokens(encoded, path).collect())
    assert got == [(1, ""), (2, ""), (3, "größer 🙂"), (3, "größer 🙂")]
    assert encode_texts(docs.limit(0), path, decoded_into="back").collect() == []
