"""Graphs of the shared tables: document terms and basket items."""

from __future__ import annotations

import os


def test_basket_graph_counts_each_part_once_per_order(spark):
    items = spark.createDataFrame(
        [(1, 10), (1, 10), (1, 20), (2, 10), (2, 20), (2, 30), (None, 10), (3, None)],
        "l_orderkey long, l_partkey long",
    )
    from cograph.operators.graph import basket_counts

    got = {(r.src, r.dst): r.cnt for r in basket_counts(items, "l_orderkey", "l_partkey").collect()}
    assert got == {(10, 20): 2, (20, 10): 2, (10, 30): 1, (30, 10): 1, (20, 30): 1, (30, 20): 1}
    assert all(isinstance(k[0], int) for k in got)
