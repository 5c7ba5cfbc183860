"""64-bit hashes of the words of many texts at once, as arrays.

Words are runs of bytes between separators in the UTF-8 form of a text. All
hashes are the same in every task and session.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np

WHITE_SPACE = bytes([32, *range(9, 14)])
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())
# Bytes hashed in one pass; a longer text gets a pass of its own.
BLOCK_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _byte_values(lower: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if lower:
        values[65:91] = values[97:123]
    return values


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    base = 0x5851F42D4C957F2D
    both = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(size, b, np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


def word_hashes(texts: list[bytes], separators: bytes = WHITE_SPACE, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text the index of its first word, with the total at the end.

    ``lower`` ignores the case of A to Z.
    """
    joined = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    apart = np.zeros(256, bool)
    apart[list(separators)] = True
    inside = np.concatenate(([False], ~apart[joined]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[::2], edges[1::2]
    size = max(BLOCK_BYTES * 2, 1 << int(len(joined)).bit_length())
    powers, inverse = _powers(size)
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_byte_values(lower)[joined] * powers[:len(joined)], out=sums[1:])
    words = mixed((sums[ends] - sums[begins]) * inverse[begins])
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return words, np.searchsorted(begins, text_starts)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that begin at each word; the last ``size - 1`` have none."""
    count = max(0, len(words) - size + 1)
    out = words[:count].copy()
    for k in range(1, size):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + words[k:k + count])
    return out


def in_blocks(texts: Iterable[str | None], block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The texts as UTF-8, in order, in lists of about ``block_bytes``; null texts are empty."""
    block, size = [], 0
    for text in texts:
        raw = b"" if text is None else text.encode()
        if block and size + len(raw) > block_bytes:
            yield block
            block, size = [], 0
        block.append(raw)
        size += len(raw) + 1
    if block:
        yield block
