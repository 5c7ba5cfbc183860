"""Hard negatives against a plain sequential search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cograph.llm import hard_negatives
from cograph.llm.hard_negatives import mine_hard_negatives, packed_products

SCHEMA = "vec_id long, embedding array<float>, label int, score int, rank string, anchor long"


def searched(rows, is_anchor, positives=5, negatives=10):
    usable = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
              if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (va, la) in usable.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, (v, label) in usable.items() if i != a)
        for s, p, _ in [x for x in scored if x[2] == la][:positives]:
            fit = [(n, t) for t, n, label in scored if label != la and -30 * s <= -100 * t <= -90 * s]
            out += [(a, p, k + 1, n, -s, -t) for k, (n, t) in enumerate(fit[:negatives])]
    return sorted(out)


def mined(spark, rows):
    df = spark.createDataFrame([(i, v, label, 1, "mine", 2) for i, v, label in rows], SCHEMA)
    return sorted(tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 4 == 0).collect())


def made_up(count, size=6, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(count):
        label = int(rng.choice(4, p=[0.5, 0.2, 0.2, 0.1]))
        v = rng.normal(size=size) + np.eye(size)[label]
        rows.append((i, [float(x) for x in (v / np.linalg.norm(v)).astype(np.float32)], label))
    return rows


def test_equals_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    rows = made_up(170)
    rows += [(1000 + i, rows[i % 3][1], i % 2) for i in range(60)]  # many copies, so many ties
    rows += [(2000, None, 1), (2004, [0.1] * 6, None), (2008, [0.1, None] + [0.2] * 4, 1), (2012, [float("nan")] * 6, 2),
             (2016, [float("inf")] * 6, 0), (2020, [], 1), (2024, [0.5, 0.5], 3)]
    expected = searched(rows, lambda i: i % 4 == 0)
    assert len(expected) > 1000
    assert mined(spark, rows) == expected


def test_small_tables(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(4, [1.0, 0.0], 1)]) == []
    few = [(4, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (6, [0.5, 0.1], 2)]
    assert mined(spark, few) == [(4, 5, 1, 6, 65536, 32768)]
    assert mined(spark, few + few) == mined(spark, few)


@pytest.mark.parametrize("largest", [1, 300, 40_000, 3_000_000, 400_000_000])
def test_products_are_exact_at_any_size(largest):
    rng = np.random.default_rng(largest)
    a, r = (rng.integers(-largest, largest, (n, 7), endpoint=True) for n in (5, 23))
    a[0], r[0] = largest, -largest
    assert (packed_products(a, r) == a @ r.T).all()
