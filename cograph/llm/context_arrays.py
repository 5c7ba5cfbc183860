"""Frozen n-gram models as sorted arrays, looked up for whole blocks of text.

The last few symbols at a position are one number. A model says what each
symbol costs after the longest context it was seen in; where it was not seen
there, the cost of leaving that context is paid and the next shorter one asked.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def recent_symbols(symbols: np.ndarray, order: int, width: int) -> np.ndarray:
    """At each position the symbol and the ``order`` before it, as one number of ``width`` bits each."""
    recent = symbols.astype(np.uint32)
    for k in range(1, order + 1):
        recent[k:] |= symbols[:-k].astype(np.uint32) << np.uint32(width * k)
    return recent


def recent_in_each(texts: list[bytes], order: int, width: int, symbols: np.ndarray | None = None) -> np.ndarray:
    """``recent_symbols`` of all texts in a row, each with a line end behind it.

    Every text starts after line ends, never after another text, so what it gets
    does not depend on its neighbours. ``symbols`` maps bytes to symbols.
    """
    edge = b"\n" * order
    joined = np.frombuffer(edge + edge.join(texts) + edge, np.uint8)
    recent = recent_symbols(joined if symbols is None else symbols[joined], order, width)
    ends = np.cumsum([len(t) + order for t in texts])
    own = np.ones(len(joined), bool)
    own[:order] = False
    own[(ends[:, None] + np.arange(1, order)).ravel()] = False
    return recent[own]


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands among the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass(frozen=True)
class ContextArrays:
    """Costs in bits; arrays of costs have one column for each model that shares the keys."""

    width: int  # bits of a symbol
    unseen: float  # bits for a symbol that no context has
    seen: list[np.ndarray]  # [k]: context of k symbols and the one after it
    costs: list[np.ndarray]  # [k]: bits for that symbol
    contexts: list[np.ndarray]  # [k]: contexts of k symbols
    escapes: list[np.ndarray]  # [k]: bits for leaving that context

    def bits(self, recent: np.ndarray) -> np.ndarray:
        """Bits for each position of ``recent_symbols``."""
        out = np.zeros((len(recent), self.costs[0].shape[1]), np.float32)
        left = np.arange(len(recent))
        for k in range(len(self.seen) - 1, -1, -1):
            keys = recent[left] & np.uint32((1 << self.width * (k + 1)) - 1)
            at, found = find(self.seen[k], keys)
            out[left[found]] += self.costs[k][at[found]]
            left, keys = left[~found], keys[~found]
            at, found = find(self.contexts[k], keys >> np.uint32(self.width))
            out[left[found]] += self.escapes[k][at[found]]
        out[left] += self.unseen
        return out
